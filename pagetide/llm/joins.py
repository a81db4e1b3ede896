"""Join a corpus with derived attributes, shuffling document text only when necessary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.skew import salted_join
from pagetide.storage import materialize_measured

MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32


def materialize_sized(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and estimate their size in bytes as a hash table."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    return materialize_measured(rows, F.zeroifnull(F.sum(row_bytes)))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join many-to-one, using a broadcast join if `lookup` is small and a salted join otherwise."""
    lookup, size_bytes = materialize_sized(lookup)
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def document_key() -> Column:
    """Build a document join key that tolerates null or duplicate IDs. Equal rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def join_document_attributes(
    docs: DataFrame, attributes: DataFrame, key: Column | None = None
) -> DataFrame:
    """Pack each document into a `doc` struct and left join `attributes` on `key`.

    The struct prevents column name collisions between `docs` and `attributes`. The attributes are
    broadcast if they are small enough. Otherwise both sides are shuffled by key.
    """
    attributes, size_bytes = materialize_sized(attributes)
    key = document_key() if key is None else key.alias("key")
    packed = docs.select(F.struct("*").alias("doc"), key)
    return packed.join(
        F.broadcast(attributes) if size_bytes <= MAX_BROADCAST_BYTES else attributes,
        "key",
        "left",
    )


def unpack_documents(joined: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `doc` struct from `join_document_attributes`, adding or replacing `columns`."""
    doc = F.col("doc")
    for name, column in columns.items():
        doc = doc.withField(name, column)
    return joined.select(doc.alias("doc")).select("doc.*")
