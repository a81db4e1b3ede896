"""Reports joining edits to page views. `sites` maps each desktop or mobile project to its wiki."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.analytics.traffic import total_views_by
from pagetide.functions.dates import floor_time
from pagetide.functions.json_fields import field_instant, field_string, is_edit
from pagetide.functions.titles import to_pageview_title
from pagetide.operators import changes
from pagetide.operators.changes import WIKI_PAGE
from pagetide.operators.decoding import decode_archive, hourly_views
from pagetide.operators.projection import with_computed_once
from pagetide.operators.ranking import top_per_group

WIKI_PAGE_KEYS = ["wiki", "page_title"]
VIEW_DAY_OFFSETS = {"views_before": -1, "views_on": 0, "views_after": 1}


def with_wiki(views: DataFrame, sites: DataFrame) -> DataFrame:
    """Add `wiki`. Spark broadcasts `sites` if it is small, or else splits skewed partitions."""
    return views.join(sites.select("project", "wiki").dropna(), "project")


def _most_viewed(totals: DataFrame, k: int) -> DataFrame:
    top = top_per_group(totals, ["wiki"], [F.desc("total_views"), "page_title"], k)
    return top.select("wiki", "place", "page_title", "total_views")


def most_viewed_pages(views: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Return each wiki's `k` most viewed pages over all dates, breaking ties by ascending title."""
    return _most_viewed(total_views_by(with_wiki(views, sites), *WIKI_PAGE_KEYS), k)


def most_viewed_unedited(
    views: DataFrame, events: DataFrame, sites: DataFrame, k: int = 20
) -> DataFrame:
    """Return each wiki's `k` most viewed pages that have no edit events."""
    edited_pages = changes.edits(events, *WIKI_PAGE).select(
        "wiki", to_pageview_title(F.col("title")).alias("page_title")
    )
    totals = total_views_by(with_wiki(views, sites), *WIKI_PAGE_KEYS)
    return _most_viewed(
        totals.join(edited_pages.distinct(), WIKI_PAGE_KEYS, "left_anti"), k
    )


def views_around_edits(
    events: DataFrame, views: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return each page's daily edit count with its views on the previous, same and next day."""
    daily_views = total_views_by(with_wiki(views, sites), *WIKI_PAGE_KEYS, "view_date")
    offset = F.col("offset")
    return (
        changes.edits(events, *WIKI_PAGE, "event_time")
        .groupBy(*WIKI_PAGE, F.col("event_time").cast("date").alias("edit_date"))
        .agg(F.count("*").alias("edits"))
        .withColumn("page_title", to_pageview_title(F.col("title")))
        .withColumn("offset", F.explode(F.lit(list(VIEW_DAY_OFFSETS.values()))))
        .withColumn("view_date", F.date_add("edit_date", offset))
        .join(daily_views, [*WIKI_PAGE_KEYS, "view_date"], "left")
        .groupBy(*WIKI_PAGE, "edit_date", "edits")
        .agg(
            *[
                F.zeroifnull(F.sum(F.when(offset == days, F.col("total_views")))).alias(
                    name
                )
                for name, days in VIEW_DAY_OFFSETS.items()
            ]
        )
    )


def views_per_revision(
    archive: DataFrame, dump_lines: DataFrame, sites: DataFrame
) -> DataFrame:
    """Attribute hourly page views to the revision that was current at the start of the hour.

    This is an as-of join. Only the latest edit before each hour can match, so both sides are
    pre-aggregated to one row per page and hour, which bounds window partitions by the time range.
    """
    edits = with_computed_once(
        decode_archive(archive).filter(is_edit()),
        wiki=field_string("wiki"),
        title=field_string("title"),
        edited_at=field_instant("meta", "dt"),
    ).dropna(subset=[*WIKI_PAGE, "edited_at"])
    first_full_hour = floor_time(
        F.col("edited_at") + F.expr("INTERVAL 3599 SECONDS"), 60
    )
    revisions = edits.groupBy(
        "wiki",
        to_pageview_title(F.col("title")).alias("page_title"),
        first_full_hour.alias("file_hour"),
    ).agg(F.max(F.struct("edited_at", "line_seq", "title")).alias("edit"))
    hourly_totals = (
        with_wiki(hourly_views(dump_lines), sites)
        .groupBy(*WIKI_PAGE_KEYS, "file_hour")
        .agg(F.sum("view_counts").alias("views"))
    )
    page_window = Window.partitionBy(*WIKI_PAGE_KEYS).orderBy(
        "file_hour", F.asc_nulls_first("views")
    )
    return (
        revisions.unionByName(hourly_totals, allowMissingColumns=True)
        .withColumn("edit", F.last("edit", ignorenulls=True).over(page_window))
        .dropna()
        .groupBy(*WIKI_PAGE_KEYS, "edit.line_seq", "edit.title", "edit.edited_at")
        .agg(F.sum("views").alias("total_views"), F.count("*").alias("hours_seen"))
        .select("line_seq", *WIKI_PAGE, "edited_at", "total_views", "hours_seen")
    )
