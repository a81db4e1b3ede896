"""End-to-end batch pipeline: fetch, load and audit a set of dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.jobs.audit import audit_dates
from pagetide.jobs.fetch import create_dates_df, fetch_dumps
from pagetide.jobs.load import LATE_DAYS, load_days
from pagetide.sources.view_table import read_views


def refresh_days(
    spark: SparkSession,
    base_url: str,
    archive_dir: str,
    table_dir: str,
    days: Sequence[date],
    late_days: int = LATE_DAYS,
) -> DataFrame:
    """Refresh the archive and the table for `days`, and return one summary row per day.

    Failed downloads and days without data do not fail the job; see `fetch.failed_downloads` for
    details. Previously downloaded files count as fetched and are not requested again, so a rerun
    returns the same summary. The next `late_days` daily directories are also searched for
    late-arriving files. No other date partitions are modified.
    """
    is_failed = F.col("outcome") == "failed"
    file_counts_df = (
        fetch_dumps(create_dates_df(spark, days), base_url, archive_dir)
        .groupBy(F.col("dump_date").alias("view_date"))
        .agg(
            F.count_if(~is_failed).cast("int").alias("files_fetched"),
            F.count_if(is_failed).cast("int").alias("files_failed"),
        )
    )
    load_days(
        spark,
        archive_dir,
        storage.make_folder(spark, table_dir),
        days,
        late_days=late_days,
    )
    audit_df = audit_dates(
        read_views(spark, table_dir).filter(F.col("view_date").isin(*days))
    )
    return file_counts_df.join(audit_df, "view_date", "left").fillna(0)
