"""Distinct counts, quantiles and frequent items from mergeable sketches and histograms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.analytics.traffic import PAGE_DAY_KEYS, WEEK_DAYS, calendar_window
from pagetide.functions.json_fields import field_string
from pagetide.operators.decoding import decode_archive
from pagetide.operators.projection import with_computed_once
from pagetide.operators.quantiles import histogram, percentile
from pagetide.sinks.parquet import store_partitions

# 2**14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
HLL_PRECISION = 14
PERCENTILES = [50, 90, 99]
# A frequent-items sketch of this size has a count error below 0.03% of its input rows.
TRACKED_TITLES = 10_000
SKETCH_MERGE_GROUPS = 256


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into an HLL sketch, hashing first so empty strings are counted."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_PRECISION)


def write_page_sketches(views: DataFrame, table_dir: str) -> DataFrame:
    """Write daily title sketches per project, overwriting those partitions; return the table."""
    sketches = (
        views.dropna(subset=PAGE_DAY_KEYS)
        .groupBy("project", "view_date")
        .agg(distinct_sketch(F.col("page_title")).alias("titles"))
    )
    return store_partitions(sketches, table_dir, "view_date")


def distinct_pages(sketches: DataFrame) -> DataFrame:
    """Estimate each project's distinct titles per day and rolling week from the daily sketches."""
    week_window = calendar_window("project").rangeBetween(1 - WEEK_DAYS, 0)
    return sketches.select(
        "project",
        "view_date",
        F.hll_sketch_estimate("titles").alias("day_pages"),
        F.hll_sketch_estimate(F.hll_union_agg("titles").over(week_window)).alias(
            "week_pages"
        ),
    )


def view_quantiles(views: DataFrame) -> DataFrame:
    """Compute the percentiles and maximum of hourly view counts per project.

    View counts have low cardinality, so a histogram is both exact and cheaper than a sketch.
    """
    non_null_views = views.filter(F.col("view_counts").isNotNull())
    return (
        histogram(non_null_views, ["project"], F.col("view_counts"))
        .groupBy("project")
        .agg(
            F.sum("count").alias("row_count"),
            *[percentile(percent).alias(f"p{percent}") for percent in PERCENTILES],
            F.max("value").alias("max_views"),
        )
    )


def frequent_titles(archive: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find titles estimated to account for at least `min_share` of archived events with a title.

    Each task shuffles one sketch instead of raw titles. Sketches are merged in two stages so that
    no single task has to read the sketches of every upstream task.
    """
    titles = with_computed_once(decode_archive(archive), title=field_string("title"))
    max_items = F.lit(TRACKED_TITLES)
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    return (
        titles.filter(F.col("title").isNotNull())
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("title"), max_items).alias(
                "sketch"
            ),
            F.count("*").alias("events"),
        )
        # Group by a constant so empty input yields no rows; combining zero sketches is an error.
        .groupBy(F.lit(True))
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), max_items).alias(
                "sketch"
            ),
            F.sum("events").alias("titled_events"),
        )
        .select(F.inline(estimates), "titled_events")
        .toDF("title", "approx_edits", "titled_events")
        .filter(F.col("approx_edits") >= min_share * F.col("titled_events"))
    )
