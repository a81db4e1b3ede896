"""Models trained on the standard tables. Those with a `cutoff` hold out all later data."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.models import (
    bots,
    crawlers,
    forecast,
    recommendations,
    reverts,
    rhythms,
    topics,
)
from pagetide.sources.tables import read_table, read_tables

EDITS_CUTOFF = "2024-02-22"
VIEWS_CUTOFF = "2024-02-21"


def bot_edit_classifier(
    spark: SparkSession, data_dir: str, cutoff: str = EDITS_CUTOFF
) -> DataFrame:
    """Predict the bot probability of each edit from `cutoff` onward, using content features."""
    return bots.score_bot_edits(
        read_table(spark, data_dir, "change_events"), cutoff
    ).rows


def revert_risk_model(
    spark: SparkSession, data_dir: str, cutoff: str = EDITS_CUTOFF
) -> DataFrame:
    """Return the revert probability and actual outcome of each edit from `cutoff` onward."""
    return reverts.score_revert_risk(
        read_table(spark, data_dir, "change_events"), cutoff
    ).rows


def page_view_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = VIEWS_CUTOFF
) -> DataFrame:
    """Return forecast and actual views of regularly viewed pages for the week from `cutoff`."""
    return forecast.forecast_views(
        read_table(spark, data_dir, "pageviews"), cutoff
    ).rows


def page_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = EDITS_CUTOFF
) -> DataFrame:
    """Recommend ten pages per active editor, excluding pages they edited before `cutoff`."""
    events = read_table(spark, data_dir, "change_events")
    return recommendations.recommend_pages(events, cutoff).rows


def page_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages into four clusters by their hourly view profile."""
    return rhythms.cluster_hourly_profiles(read_table(spark, data_dir, "dump_lines"))


def automated_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pages whose hourly views suggest crawler traffic, with the supporting signals."""
    return crawlers.detect_crawled_pages(
        *read_tables(spark, data_dir, "dump_lines", "wiki_sites")
    )


def edit_comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edit comment topics per language, with their weekly share and change in share."""
    return topics.topic_trends(
        *read_tables(spark, data_dir, "change_events", "wiki_sites")
    )
