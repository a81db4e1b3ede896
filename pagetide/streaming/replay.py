"""Replays repaired dead-letter records to the archiver's writer exactly once.

A replay first persists its resolutions, then delivers their edits to the writer, using the stored
directory name as the batch name. If it is interrupted between the two steps, the next replay
completes the pending delivery first.
"""

import logging
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.functions.json_fields import EVENT_COLUMNS, is_edit
from pagetide.operators.decoding import decode_json, decode_records
from pagetide.operators.ranking import first_per_group
from pagetide.sources.tables import empty_table
from pagetide.streaming.runner import MicroBatch
from pagetide.streaming.writers import EventWriter

log = logging.getLogger(__name__)

POSITION_COLUMNS = ["partition_id", "record_offset"]
_DEAD_LETTERS_SCHEMA = (
    "partition_id bigint, record_offset bigint, reason string, payload binary"
)
_RESOLUTIONS_SCHEMA = "partition_id bigint, record_offset bigint, repair_id bigint, outcome string, event_json string"


def _read_parquet_recursive(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not storage.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def _list_published(spark: SparkSession, folder: str) -> list[str]:
    return [
        name for name in storage.list_names(spark, folder) if not name.startswith("_")
    ]


def read_dead_letters(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return the archiver's dead letters in `job_dir`, with their raw payload and an `outcome`.

    Resolved records have the outcome `archived` or `not_edit`, along with the `repair_id` and
    `event_json` of their repair. Unresolved records have the outcome `dead`.
    """
    storage.require_path(spark, job_dir, "job folder of an archiver")
    dead_letters = _read_parquet_recursive(
        spark, f"{job_dir}/rejects", _DEAD_LETTERS_SCHEMA
    )
    resolutions = _read_parquet_recursive(
        spark, f"{job_dir}/settlements", _RESOLUTIONS_SCHEMA
    )
    return dead_letters.join(resolutions, POSITION_COLUMNS, "left").fillna(
        {"outcome": "dead"}
    )


def _deliver_latest_resolutions(
    spark: SparkSession, writer: EventWriter, job_dir: str
) -> None:
    batch_names = _list_published(spark, f"{job_dir}/settlements")
    folder = f"{job_dir}/settlements/{batch_names[-1]}" if batch_names else None
    if folder and not storage.exists(spark, f"{folder}/_delivered"):
        edits = _read_parquet_recursive(spark, folder, _RESOLUTIONS_SCHEMA).filter(
            "outcome = 'archived'"
        )
        events = decode_json(edits, F.col("event_json")).select(*EVENT_COLUMNS)
        writer.save(events, MicroBatch(len(batch_names) - 1, batch_names[-1]))
        storage.make_folder(spark, f"{folder}/_delivered")


def _build_resolutions(repairs: DataFrame, job_dir: str) -> DataFrame:
    unresolved = read_dead_letters(repairs.sparkSession, job_dir).filter(
        "outcome = 'dead'"
    )
    outcome = F.when(is_edit(), "archived").otherwise("not_edit").alias("outcome")
    valid_repairs = (
        decode_records(repairs)
        .filter("defect IS NULL")
        .select(*POSITION_COLUMNS, "repair_id", outcome, "event_json", "submitted_at")
    )
    earliest_repairs = first_per_group(
        valid_repairs, POSITION_COLUMNS, ["submitted_at", "repair_id"]
    )
    return earliest_repairs.join(unresolved, POSITION_COLUMNS, "left_semi").drop(
        "submitted_at"
    )


def replay_repairs(repairs: DataFrame, writer: EventWriter, job_dir: str) -> int:
    """Apply `repairs` to the stored dead letters, and return the number resolved.

    A repair has a `repair_id`, a `submitted_at` time, the partition and offset of its dead letter
    and a new `payload`. Each dead letter is resolved once, by its earliest repair that is a JSON
    object, and that event is sent to the writer if it is an edit. Other repairs are ignored, so
    replays are idempotent. The topic is not read. The writer is always closed, even on failure.
    """
    spark = repairs.sparkSession
    resolutions_dir = f"{job_dir}/settlements"
    with closing(writer), storage.short_lived_tables(spark):
        _deliver_latest_resolutions(spark, writer, job_dir)
        resolutions = storage.materialize(_build_resolutions(repairs, job_dir))
        if resolved_count := storage.row_count(resolutions):
            # Prefix with the archiver's last batch name so the replay sorts before its next batch.
            last_batch = _list_published(spark, f"{job_dir}/rejects")[-1]
            batch_name = f"{last_batch}-replay-{len(_list_published(spark, resolutions_dir)):06d}"
            storage.publish_once(
                spark, resolutions_dir, batch_name, resolutions.write.parquet
            )
            _deliver_latest_resolutions(spark, writer, job_dir)
    log.info("Settled %d dead letters", resolved_count)
    return resolved_count
