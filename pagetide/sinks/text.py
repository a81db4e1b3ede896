"""Writers for newline-delimited JSON and CSV event files."""

import re
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide import storage, transfer
from pagetide.functions.json_fields import field_text, to_single_line

JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_RECORD_END = "\r\n"
CSV_SPECIAL = '[,"\r\n]'
BYTE_ORDER_MARK = "\ufeff"
ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id() % 2**ROW_BITS


def encode_json(df: DataFrame) -> DataFrame:
    """Serialize each row to JSON in `event_json`, preserving null fields and microseconds."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": JSON_TIME_FORMAT}
    return df.select(F.to_json(F.struct("*"), options).alias("event_json"))


def append_ndjson(events: DataFrame, folder: str, **partitions: Column) -> None:
    """Append `event_json` as UTF-8, one event per line, optionally partitioned by `partitions`."""
    lines = events.withColumns(partitions).select(
        to_single_line(F.col("event_json")), *partitions
    )
    if partitions:
        # Without rebalancing, every task would write a small file to every partition directory.
        lines = lines.hint("rebalance", *partitions)
    lines.write.mode("append").partitionBy(*partitions).text(folder)


def write_line_files(lines: DataFrame, folder: str, file_name: Column) -> None:
    """Write `line_text` to one file per `file_name` in a new directory, ordered by `line_seq`.

    Names may include subdirectories. Each file is written and named by the task holding its lines.
    """
    spark = lines.sparkSession
    text = F.col("line_text")
    # Readers strip a file's leading BOM, so add another if the first line already starts with one.
    is_first = F.row_number().over(Window.partitionBy("file").orderBy("line_seq")) == 1
    bom = F.when(
        is_first & text.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    file_lines = lines.withColumn("file", file_name).withColumn(
        "line_text", F.concat(bom, text)
    )
    sorted_lines = file_lines.sortWithinPartitions("file", "line_seq").select(
        "file", text
    )
    folder_uri = storage.qualified_uri(spark, storage.make_folder(spark, folder))
    if transfer.can_reach(folder_uri):
        line_bytes = F.coalesce(text, F.lit("")).cast("binary")
        encoded = sorted_lines.select("file", line_bytes).toDF("file_path", "line")
        write = partial(transfer.write_lines, root_uri=folder_uri)
        encoded.mapInArrow(write, "file_path string").write.format("noop").mode(
            "append"
        ).save()
    else:
        _write_and_rename(sorted_lines, folder)


def _write_and_rename(sorted_lines: DataFrame, folder: str) -> None:
    """Stage and rename files on Hadoop-only filesystems, as Spark cannot set output file names."""
    spark = sorted_lines.sparkSession
    with storage.own_folder(spark, folder, "_parts") as staging_dir:
        sorted_lines.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
            "file"
        ).text(staging_dir)
        for entry in storage.list_names(spark, staging_dir):
            if name := unquote(entry.partition("file=")[2]):
                (part_file,) = storage.list_names(spark, f"{staging_dir}/{entry}")
                storage.move(
                    spark, f"{staging_dir}/{entry}/{part_file}", f"{folder}/{name}"
                )


def _escape_csv_header(name: str) -> str:
    return '"' + name.replace('"', '""') + '"' if re.search(CSV_SPECIAL, name) else name


def _escape_csv_cell(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(CSV_SPECIAL), quoted).otherwise(
        F.coalesce(text, F.lit(""))
    )


def append_csv(events: DataFrame, folder: str, header: Sequence[str]) -> None:
    """Append the top-level fields named in `header` as RFC 4180 CSV, with a header in each file.

    Records are formatted manually because Spark's CSV writer also rewrites line breaks inside
    cells when the line separator is set to CRLF.
    """
    cells = events.select(
        *[field_text(name).alias(f"_{i}") for i, name in enumerate(header)]
    )
    record = F.concat_ws(
        ",", *[_escape_csv_cell(F.col(name)) for name in cells.columns]
    )
    # Quote an empty single-column record so readers do not treat it as a blank line.
    record = (
        F.when(record == "", '""').otherwise(record) if len(header) == 1 else record
    )
    header_line = ",".join(map(_escape_csv_header, header)) + CSV_RECORD_END
    # Rebalance to avoid empty partitions, which would produce files without a header.
    lines = cells.hint("rebalance", *cells.columns).select(
        F.concat(
            F.when(row_index_in_partition() == 0, header_line).otherwise(""), record
        )
    )
    lines.write.mode("append").options(
        lineSep=CSV_RECORD_END, maxRecordsPerFile=0
    ).text(folder)
