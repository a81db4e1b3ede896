"""End-to-end event pipeline: feed to topic, topic to archive, archive to report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.jobs.edit_report import most_edited_titles
from pagetide.sources.edit_archive import read_archive
from pagetide.streaming.archiver import archive_edits
from pagetide.streaming.relay import relay_feed
from pagetide.streaming.topics import FolderTopic
from pagetide.streaming.writers import NdjsonWriter


def report_from_feed(captures: DataFrame, flow_dir: str) -> DataFrame:
    """Process the captured feed's backlog and rank titles across the whole archive.

    Each stage has its own checkpoint under `flow_dir` and resumes independently. The topic has no
    global ordering, so ties are broken by title in ascending order.
    """
    spark = captures.sparkSession
    topic = FolderTopic(f"{flow_dir}/topic")
    archive_dir = storage.make_folder(spark, f"{flow_dir}/archive")
    is_resumed = bool(topic.read(spark).inputFiles())
    outcome_counts = relay_feed(captures, topic, f"{flow_dir}/relay")
    # A resumed relay resets its counters and may replay a batch, so get the total from the topic.
    relayed_count = (
        topic.read(spark).count() if is_resumed else outcome_counts["relayed"]
    )
    archive_edits(
        topic.subscribe(spark), NdjsonWriter(archive_dir), f"{flow_dir}/archiver"
    )
    return most_edited_titles(read_archive(spark, archive_dir), ordered=False).select(
        "place",
        "title",
        "edits",
        F.lit(relayed_count).cast("bigint").alias("relayed_events"),
        F.col("total_events").alias("archived_edits"),
    )
