"""Daily page views by category, based on point-in-time category membership."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.analytics.readership import WIKI_PAGE_KEYS, with_wiki
from pagetide.analytics.traffic import total_views_by
from pagetide.functions.titles import to_pageview_title
from pagetide.operators import changes
from pagetide.operators.skew import salted_join
from pagetide.storage import materialize

# Matches the comment of an event that adds a page to, or removes it from, the event's category.
CATEGORY_CHANGE_PATTERN = r"(?s)^\[\[(.+)\]\] (?:filed here|taken out)\z"
CATEGORY_KEYS = ["wiki", "category"]


def membership_periods(events: DataFrame) -> DataFrame:
    """Return category memberships as date intervals [`since`, `until`); `until` is null if open.

    The last event of a day determines membership for that day, so each window partition has at most
    one row per date, however often a page is recategorized.
    """
    comment = F.col("edit_comment")
    category_changes = changes.filter_complete_events(
        events, "wiki", "title", "event_time"
    ).filter(
        (F.col("change_type") == "categorize") & comment.rlike(CATEGORY_CHANGE_PATTERN)
    )
    next_date = F.lead("since").over(
        Window.partitionBy("page_title", *CATEGORY_KEYS).orderBy("since")
    )
    return (
        category_changes.groupBy(
            "wiki",
            F.col("title").alias("category"),
            to_pageview_title(
                F.regexp_extract(comment, CATEGORY_CHANGE_PATTERN, 1)
            ).alias("page_title"),
            F.col("event_time").cast("date").alias("since"),
        )
        .agg(
            F.max_by(
                comment.endswith("filed here"), F.struct("event_time", "seq")
            ).alias("filed")
        )
        .withColumn("until", next_date)
        .filter("filed")
        .drop("filed")
    )


def category_views(events: DataFrame, views: DataFrame, sites: DataFrame) -> DataFrame:
    """Count member pages, viewed pages and total views for each category and date with views.

    A page counts in full toward each of its categories. To avoid exploding memberships by date, the
    member count is computed as a running total of net daily additions and removals.
    """
    periods = materialize(membership_periods(events))
    view_date = F.col("view_date")
    daily_views = total_views_by(with_wiki(views, sites), *WIKI_PAGE_KEYS, "view_date")
    member_views = (
        salted_join(periods, daily_views, WIKI_PAGE_KEYS)
        .filter(
            (view_date >= F.col("since"))
            & (F.isnull("until") | (view_date < F.col("until")))
        )
        .select(*CATEGORY_KEYS, view_date, "total_views")
    )
    deltas = F.stack(F.lit(2), "since", F.lit(1), "until", F.lit(-1)).alias(
        "view_date", "entries"
    )
    member_count = F.sum("entries").over(
        Window.partitionBy(*CATEGORY_KEYS).orderBy(view_date)
    )
    return (
        member_views.unionByName(
            periods.select(*CATEGORY_KEYS, deltas).dropna(), allowMissingColumns=True
        )
        .groupBy(*CATEGORY_KEYS, view_date)
        .agg(
            F.sum("entries").alias("entries"),
            F.count("total_views").alias("viewed_pages"),
            F.sum("total_views").alias("total_views"),
        )
        .select(
            *CATEGORY_KEYS,
            view_date,
            member_count.alias("member_pages"),
            "viewed_pages",
            "total_views"
        )
        .filter("viewed_pages > 0")
    )
