"""Flags incoming edits to the most viewed pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.analytics.readership import WIKI_PAGE_KEYS, most_viewed_pages
from pagetide.functions.json_fields import field_text
from pagetide.functions.titles import to_pageview_title
from pagetide.operators.decoding import topic_edits
from pagetide.operators.projection import with_computed_once
from pagetide.storage import materialize
from pagetide.streaming.runner import append_to_table


def flag_popular_edits(
    records: DataFrame,
    views: DataFrame,
    sites: DataFrame,
    job_dir: str,
    *,
    k: int = 100,
    every: str | None = None,
) -> DataFrame:
    """Append edits of each wiki's `k` most viewed pages to a table, and return the table.

    The watchlist is materialized once per run, so batches do not rescan the views and Spark has
    accurate size statistics when deciding whether to broadcast it.
    """
    watchlist = materialize(most_viewed_pages(views, sites, k))
    edits = with_computed_once(
        topic_edits(records), wiki=field_text("wiki"), title=field_text("title")
    )
    flagged_edits = (
        edits.withColumn("page_title", to_pageview_title(F.col("title")))
        .join(watchlist.withColumnRenamed("place", "view_rank"), WIKI_PAGE_KEYS)
        .select(
            "partition_id", "record_offset", "wiki", "title", "view_rank", "total_views"
        )
    )
    return append_to_table(flagged_edits, job_dir, "edits", every=every)
