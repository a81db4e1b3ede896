"""Applies Python functions to texts through Arrow, in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pagetide.llm.words import null_to_empty
from pagetide.operators.skew import repartition_fixed

GROUP_BYTES = 2**19
GROUP_TEXTS = 256
ARROW_BATCH_BYTES = 2**22
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size: texts fill Spark's 64 MB, and tasks hold several off-heap copies.

    Spark exposes the limit only as a session config. An existing value is not overridden.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def _batch_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text.as_py())
        batch_bytes += len(batch[-1])
        if batch_bytes >= GROUP_BYTES or len(batch) == GROUP_TEXTS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def map_text_groups(
    func: Callable[[list[bytes]], Iterable[Any]], text: Column | str, result_type: str
) -> Column:
    """Compute a column with `func`, which maps a batch of complete texts to one value per text.

    Texts are passed as UTF-8 bytes, with nulls as empty bytes. `func` returns structs as tuples.
    """
    _limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply_to_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(list(func(batch)), arrow_type) for batch in _batch_texts(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return apply_to_texts(encode_utf8(text))


def map_texts(
    func: Callable[[bytes], Any], text: Column | str, result_type: str
) -> Column:
    """Like `map_text_groups`, but apply `func` to one text at a time."""
    return map_text_groups(lambda texts: map(func, texts), text, result_type)


def _iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), GROUP_TEXTS):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, GROUP_TEXTS))
            )


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call `func` with each group's key and sorted non-key values, and return the rows it yields.

    Groups are streamed, so small ones share a batch and none is buffered unless `func` does so.
    """
    _limit_arrow_batch_size(df.sparkSession)
    row_type = to_arrow_type(DataType.fromDDL(schema))
    num_keys = len(keys)

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for key, group in groupby(
                _iter_batch_rows(batches), lambda row: row[:num_keys]
            )
            for result in func(key, (row[num_keys:] for row in group))
        )
        while chunk := list(islice(results, GROUP_TEXTS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    keys_first = df.select(*keys, *[name for name in df.columns if name not in keys])
    sorted_df = repartition_fixed(keys_first, keys).sortWithinPartitions(
        *keys, *order_cols
    )
    return sorted_df.mapInArrow(apply_to_groups, schema)
