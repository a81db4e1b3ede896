"""Streaming job that consumes the event topic and archives every edit through an `EventWriter`."""

import logging
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.json_fields import EVENT_COLUMNS, is_edit
from pagetide.jobs.event_tables import dead_letters
from pagetide.operators.decoding import decode_records
from pagetide.storage import cached
from pagetide.streaming.rejects import write_rejects_with_metrics
from pagetide.streaming.runner import MicroBatch, run_batches
from pagetide.streaming.writers import EventWriter

log = logging.getLogger(__name__)


@dataclass
class ArchiveRunStats:
    """Record counters for a single run. They start at zero on every run."""

    records_read: int = 0
    edits_written: int = 0
    records_rejected: int = 0


def archive_edits(
    records: DataFrame, writer: EventWriter, job_dir: str, *, every: str | None = None
) -> ArchiveRunStats:
    """Archive the edits in a stream of topic records, resuming from the last checkpoint.

    Duplicate and late edits are kept. Invalid records are dead-lettered to `job_dir` with a reason
    and can be read with `read_rejects`. The writer is always closed, even if the run fails.
    """
    stats = ArchiveRunStats()
    metrics = {
        "read": F.count("*"),
        "edits": F.count("event_json"),
        "rejected": F.count("defect"),
    }

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            counts = write_rejects_with_metrics(
                batch_df, dead_letters, job_dir, batch, **metrics
            )
            if counts["edits"]:
                writer.save(batch_df.select(*EVENT_COLUMNS).dropna(), batch)
        stats.records_read += counts["read"]
        stats.edits_written += counts["edits"]
        stats.records_rejected += counts["rejected"]
        log.info("After batch %d: %s", batch.number, stats)

    with closing(writer):
        # Each batch is decoded once and cached, so keep only the values that the sinks need.
        decoded = decode_records(records).select(
            "partition_id",
            "record_offset",
            "defect",
            F.when(F.col("defect").isNotNull(), F.col("payload")).alias("payload"),
            *[F.when(is_edit(), F.col(name)).alias(name) for name in EVENT_COLUMNS],
        )
        run_batches(decoded, job_dir, process_batch, every)
    log.info("Archived %d edits in this run", stats.edits_written)
    return stats
