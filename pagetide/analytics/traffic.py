"""Traffic reports: rankings, trends and turnover from the page-view table.

Every report aggregates the hourly rows first. Window partitions then hold at most one row per date
for a page or project, so their size is bounded by the date range, even for hot keys.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagetide.functions.titles import canonical_title
from pagetide.operators.projection import with_computed_once
from pagetide.operators.ranking import top_per_group
from pagetide.storage import materialize

PAGE_KEYS = ["project", "page_title"]
PAGE_DAY_KEYS = ["view_date", *PAGE_KEYS]
WEEK_DAYS = 7


def filter_valid_views(views: DataFrame) -> DataFrame:
    """Keep rows with a non-null date, project and title, and a positive view count."""
    is_complete = F.col("view_date").isNotNull() & F.col("project").isNotNull()
    return views.filter(
        is_complete & F.col("page_title").isNotNull() & (F.col("view_counts") > 0)
    )


def total_views_by(views: DataFrame, *keys: str) -> DataFrame:
    """Sum the view counts of valid rows into `total_views`, grouped by `keys`."""
    return (
        filter_valid_views(views)
        .groupBy(*keys)
        .agg(F.sum("view_counts").alias("total_views"))
    )


def views_by_hour() -> Column:
    """Aggregate hourly rows into an array of view totals for hours 0 to 23."""
    hour = F.hour("file_hour")
    views = F.col("view_counts")
    return F.array(*[F.sum(F.when(hour == h, views).otherwise(0)) for h in range(24)])


def calendar_window(*keys: str) -> WindowSpec:
    """Return a window whose range frames count calendar days, including days with no rows."""
    # Put the most granular key first: Spark's sort is only fast when the leading column differs.
    return Window.partitionBy(*reversed(keys)).orderBy(F.unix_date("view_date"))


def top_pages(views: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most viewed titles per project and day, breaking ties by ascending title."""
    daily = total_views_by(views, *PAGE_DAY_KEYS)
    top = top_per_group(
        daily, ["view_date", "project"], [F.desc("total_views"), "page_title"], k
    )
    return top.select("view_date", "project", "place", "page_title", "total_views")


def project_traffic(views: DataFrame) -> DataFrame:
    """Compute daily views, traffic share, daily change and rolling 7-day views per project."""
    total = F.col("total_views")
    project_totals = materialize(
        total_views_by(views, *PAGE_DAY_KEYS)
        .groupBy("project", "view_date")
        .agg(F.sum(total).alias("total_views"), F.count("*").alias("distinct_titles"))
    )
    date_totals = project_totals.groupBy("view_date").agg(
        F.sum(total).alias("date_views")
    )
    project_window = calendar_window("project")
    return project_totals.join(date_totals, "view_date").select(
        *project_totals.columns,
        (total / F.col("date_views")).alias("traffic_share"),
        (total - F.sum(total).over(project_window.rangeBetween(-1, -1))).alias(
            "change_views"
        ),
        F.sum(total)
        .over(project_window.rangeBetween(1 - WEEK_DAYS, 0))
        .alias("week_views"),
    )


def site_rollup(views: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up views and distinct titles by site family, language and device.

    `group_level` is the number of grouping columns, which distinguishes subtotals from null values.
    """
    dimensions = ["site_family", "lang_code", "is_mobile"]
    return (
        total_views_by(views, *PAGE_KEYS)
        .join(sites, "project", "left")
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("group_level"),
            F.sum("total_views").alias("total_views"),
            F.count_distinct("page_title").alias("distinct_titles"),
        )
        .select("group_level", *dimensions, "total_views", "distinct_titles")
    )


def trending_pages(views: DataFrame, k: int = 20, smoothing: int = 10) -> DataFrame:
    """Return each day's top `k` pages by lift over their mean daily views in the previous week.

    `smoothing` is added to the numerator and denominator so that a jump from 0 to 3 views does not
    register as a trend. The table's first week has no complete baseline and is not ranked.
    """
    previous_week = calendar_window(*PAGE_KEYS).rangeBetween(-WEEK_DAYS, -1)
    first_date = filter_valid_views(views).agg(F.min("view_date")).scalar()
    # Use a single division of integer values so that equal ratios give exactly equal lifts.
    lift = (WEEK_DAYS * (F.col("day_views").cast("double") + smoothing)) / (
        F.col("prior_views").cast("double") + WEEK_DAYS * smoothing
    )
    scored_pages = (
        total_views_by(views, *PAGE_DAY_KEYS)
        .withColumnRenamed("total_views", "day_views")
        .withColumn("prior_views", F.zeroifnull(F.sum("day_views").over(previous_week)))
        .filter(F.date_diff("view_date", first_date) >= WEEK_DAYS)
        .withColumn("lift", lift)
    )
    return top_per_group(
        scored_pages, ["view_date"], [F.desc("lift"), *PAGE_KEYS], k
    ).select("view_date", "place", *PAGE_KEYS, "day_views", "prior_views", "lift")


def trend_slopes(views: DataFrame) -> DataFrame:
    """Compute each page's mean daily views and least-squares slope over all loaded dates.

    Dates without views contribute nothing to a page's sums, so no zero-filling is needed. The sums
    use exact integer arithmetic, so a flat trend has a slope of exactly 0.
    """
    epoch_day = F.unix_date("view_date")
    valid_views = filter_valid_views(views)
    x = F.col("x").cast("bigint")
    dates = valid_views.select(epoch_day.alias("x")).distinct()
    n, sum_x, sum_xx = (
        v or 0 for v in dates.agg(F.count(x), F.sum(x), F.sum(x * x)).first()
    )

    centered_day = (epoch_day.cast("bigint") * n - sum_x).cast("decimal(15, 0)")
    scaled_covariance = F.sum(
        centered_day * F.col("view_counts").cast("decimal(19, 0)")
    )
    scaled_variance = F.lit(float(n * sum_xx - sum_x**2))
    return valid_views.groupBy(*PAGE_KEYS).agg(
        F.try_divide(F.sum("view_counts"), F.lit(n)).alias("mean_views"),
        F.try_divide(scaled_covariance.cast("double"), scaled_variance).alias("slope"),
    )


def view_streaks(views: DataFrame) -> DataFrame:
    """Count each page's consecutive-day view streaks and return the longest (earliest on ties)."""
    # row_number needs no range frame, so order by date to avoid shuffling an extra day column.
    page_window = calendar_window(*PAGE_KEYS).orderBy("view_date")
    run_id = F.unix_date("view_date") - F.row_number().over(page_window)
    streak = F.struct("start_date", "streak_days", "streak_views")
    longest_first = F.struct(-F.col("streak_days"), "start_date")
    return (
        total_views_by(views, *PAGE_DAY_KEYS)
        .withColumn("run_id", run_id)
        .groupBy(*PAGE_KEYS, "run_id")
        .agg(
            F.min("view_date").alias("start_date"),
            F.count("*").alias("streak_days"),
            F.sum("total_views").alias("streak_views"),
        )
        .groupBy(*PAGE_KEYS)
        .agg(
            F.count("*").alias("streaks"),
            F.min_by(streak, longest_first).alias("longest"),
        )
        .select(*PAGE_KEYS, "streaks", "longest.*")
    )


def page_turnover(views: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned pages per project and day, based on views."""
    gap_days = F.col("pause")
    previous_date = F.lag("view_date").over(calendar_window(*PAGE_KEYS))
    previous_day_pages = F.sum("pages").over(
        calendar_window("project").rangeBetween(-1, -1)
    )
    return (
        filter_valid_views(views)
        .select(*PAGE_DAY_KEYS)
        .distinct()
        .withColumn("pause", F.date_diff("view_date", previous_date))
        .groupBy("project", "view_date")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(gap_days.isNull()).alias("new_pages"),
            F.count_if(gap_days == 1).alias("kept_pages"),
            F.count_if(gap_days > 1).alias("returned_pages"),
        )
        .withColumn(
            "gone_pages", F.zeroifnull(previous_day_pages) - F.col("kept_pages")
        )
        .drop("pages")
    )


def concentration(views: DataFrame) -> DataFrame:
    """Per project, compute the fewest pages covering 50% and 90% of views, and the top 1% share.

    Pages are bucketed by view count rather than sorted. Each bucket has a distinct view count, so
    the window partition for a project with V views has fewer than sqrt(2 V) rows.
    """
    views_per_page = F.col("views_each")
    pages = F.col("pages")
    pages_above = F.col("pages_above")
    views_above = F.col("views_above")
    project_window = Window.partitionBy("project")
    preceding_window = project_window.orderBy(views_per_page.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def ceil_div(dividend: Column, divisor: Column) -> Column:
        return F.call_function("div", dividend + divisor - 1, divisor)

    def count_pages_to_cover(percent: int) -> Column:
        target_views = ceil_div(
            F.col("total_views").cast("decimal(19, 0)") * percent, F.lit(100)
        )
        pages_needed = ceil_div(
            (target_views - views_above).cast("decimal(19, 0)"), views_per_page
        )
        return F.sum(F.least(pages, F.greatest(pages_needed, F.lit(0))))

    remaining_top_pages = ceil_div(F.col("page_count"), F.lit(100)) - pages_above
    top_views = F.sum(
        F.least(pages, F.greatest(remaining_top_pages, F.lit(0))) * views_per_page
    )
    return (
        total_views_by(views, *PAGE_KEYS)
        .groupBy("project", F.col("total_views").alias("views_each"))
        .agg(F.count("*").alias("pages"))
        .select(
            "*",
            F.sum(pages).over(project_window).alias("page_count"),
            F.sum(pages * views_per_page).over(project_window).alias("total_views"),
            F.zeroifnull(F.sum(pages).over(preceding_window)).alias("pages_above"),
            F.zeroifnull(F.sum(pages * views_per_page).over(preceding_window)).alias(
                "views_above"
            ),
        )
        .groupBy("project", "page_count", "total_views")
        .agg(
            count_pages_to_cover(50).alias("pages_for_half"),
            count_pages_to_cover(90).alias("pages_for_ninety"),
            (top_views / F.col("total_views")).alias("top_percent_share"),
        )
    )


def views_by_canonical_title(views: DataFrame) -> DataFrame:
    """Sum views by canonical title, normalizing each distinct title once rather than per row."""
    raw_title_totals = total_views_by(views, *PAGE_KEYS)
    return (
        with_computed_once(
            raw_title_totals, canonical_title=canonical_title(F.col("page_title"))
        )
        .filter(F.col("canonical_title") != "")
        .groupBy("project", "canonical_title")
        .agg(F.count("*").alias("spellings"), F.sum("total_views").alias("total_views"))
    )
