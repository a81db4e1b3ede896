"""Relays valid change events from the captured feed to the event topic."""

import logging
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.json_fields import EVENT_COLUMNS, field_string
from pagetide.operators.decoding import decode_feed
from pagetide.storage import cached
from pagetide.streaming.rejects import write_rejects_with_metrics
from pagetide.streaming.runner import MicroBatch, run_batches
from pagetide.streaming.topics import Topic

log = logging.getLogger(__name__)

REJECTED_OUTCOMES = ["error", "empty", "bad_json", "not_object", "bad_meta"]
OUTCOMES = ["relayed", "ignored", *REJECTED_OUTCOMES]


def _filter_rejected_frames(frames: DataFrame) -> DataFrame:
    return frames.filter(F.col("outcome").isin(REJECTED_OUTCOMES)).withColumnRenamed(
        "outcome", "reason"
    )


def relay_feed(
    captures: DataFrame,
    topic: Topic,
    job_dir: str,
    *,
    wiki: str | None = None,
    every: str | None = None,
) -> Counter[str]:
    """Publish valid events from a `feed_text` stream unmodified, and count frames by outcome.

    Error frames and invalid messages are quarantined with a reason (see `read_rejects`), and other
    frames are ignored. If `wiki` is set, events from other wikis are also ignored.
    """
    outcome = F.col("outcome")
    frames = decode_feed(captures)
    if wiki is not None:
        is_other_wiki = (outcome == "relayed") & ~field_string("wiki").eqNullSafe(wiki)
        frames = frames.withColumn(
            "outcome", F.when(is_other_wiki, "ignored").otherwise(outcome)
        )
    outcome_counts = Counter()
    metrics = {name: F.count_if(outcome == name) for name in OUTCOMES}

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            batch_counts = write_rejects_with_metrics(
                batch_df, _filter_rejected_frames, job_dir, batch, **metrics
            )
            if batch_counts["relayed"]:
                payload = F.col("frame_data").cast("binary").alias("payload")
                topic.publish(
                    batch_df.filter(outcome == "relayed").select(payload), batch
                )
        outcome_counts.update(
            {name: count for name, count in batch_counts.items() if count}
        )
        log.info("After batch %d: %s", batch.number, dict(outcome_counts))

    run_batches(frames.drop(*EVENT_COLUMNS, "defect"), job_dir, process_batch, every)
    return outcome_counts
