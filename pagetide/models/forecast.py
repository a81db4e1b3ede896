"""Forecasts a week of daily views for every regularly viewed page.

The model uses ln(1 + views) so that news spikes cannot dominate a page's baseline level. A forecast
is the page's level times its project's day-of-week factor: a single page has too little data to
estimate weekly seasonality, so it is estimated per project.
"""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.analytics.traffic import (
    PAGE_KEYS,
    PAGE_DAY_KEYS,
    WEEK_DAYS,
    total_views_by,
    filter_valid_views,
)
from pagetide.functions.dates import parse_day
from pagetide.operators.skew import salted_join
from pagetide.storage import materialize, materialize_measured

log = logging.getLogger(__name__)

HALF_LIFE_DAYS = 21
# Pseudo-count added to every weekday's traffic to shrink a project's weekday factors towards 1.
SMOOTHING_VIEWS = 30.0


@dataclass(frozen=True)
class Forecast:
    """Forecast rows, their RMSLE, and the RMSLE of a seasonal naive baseline that repeats last week."""

    rows: DataFrame
    error: float | None
    baseline_error: float | None


def _recency_weight(days_ahead: Column | int) -> Column | float:
    return 2.0 ** (days_ahead / HALF_LIFE_DAYS)


def _rmsle(forecast_col: str) -> Column:
    return F.sqrt(F.avg((F.log1p(forecast_col) - F.log1p("actual_views")) ** 2))


def _summarize_pages(
    views_df: DataFrame, days_ahead: Column, loaded_offsets: list[int]
) -> DataFrame:
    """Aggregate the model inputs to one row per page. `days_ahead` is the offset from the cutoff."""
    daily_views = F.col("total_views")
    weekday = F.pmod(days_ahead, WEEK_DAYS)
    past_log_views = F.when(days_ahead < 0, F.log1p(daily_views)).otherwise(0)

    def sum_by_day(day: Column, value: Column) -> Column:
        return F.array(
            *[F.sum(F.when(day == n, value).otherwise(0)) for n in range(WEEK_DAYS)]
        )

    total_weight = sum(map(_recency_weight, loaded_offsets)) or 1
    return (
        total_views_by(views_df, *PAGE_DAY_KEYS)
        .groupBy(*PAGE_KEYS)
        .agg(
            F.count_if(days_ahead < 0).alias("days"),
            (F.sum(past_log_views * _recency_weight(days_ahead)) / total_weight).alias(
                "level"
            ),
            sum_by_day(weekday, past_log_views).alias("by_weekday"),
            sum_by_day(days_ahead + WEEK_DAYS, daily_views).alias("last_week"),
            sum_by_day(days_ahead, daily_views).alias("next_week"),
        )
    )


def _weekday_factors(pages_df: DataFrame, loaded_offsets: list[int]) -> DataFrame:
    """Compute each project's traffic on each day of the week, relative to its daily average."""
    weekday_totals = [F.sum(F.col("by_weekday")[n]) for n in range(WEEK_DAYS)]
    daily_mean = sum(weekday_totals) / (len(loaded_offsets) or 1)
    weekday_counts = Counter(offset % WEEK_DAYS for offset in loaded_offsets)
    factors = [
        (traffic + SMOOTHING_VIEWS)
        / (daily_mean * weekday_counts[weekday] + SMOOTHING_VIEWS)
        for weekday, traffic in enumerate(weekday_totals)
    ]
    return pages_df.groupBy("project").agg(F.array(*factors).alias("factors"))


def forecast_views(
    views_df: DataFrame, cutoff: date | str, min_days: int = 10
) -> Forecast:
    """Forecast the seven days from `cutoff` for pages viewed on at least `min_days` days before it.

    A date with no rows is treated as not loaded, so it is skipped rather than counted as zero views.
    """
    cutoff = parse_day(cutoff)
    views_df = filter_valid_views(views_df).filter(
        F.col("view_date") < cutoff + timedelta(days=WEEK_DAYS)
    )
    days_ahead = F.date_diff("view_date", F.lit(cutoff))
    loaded_offsets = [
        offset
        for (offset,) in views_df.filter(days_ahead < 0)
        .select(days_ahead)
        .distinct()
        .collect()
    ]
    pages_df = materialize(
        _summarize_pages(views_df, days_ahead, loaded_offsets).filter(
            F.col("days") >= min_days
        )
    )

    day = F.col("day")
    forecast_df, errors = materialize_measured(
        salted_join(pages_df, _weekday_factors(pages_df, loaded_offsets), ["project"])
        .withColumn("day", F.explode(F.lit(list(range(WEEK_DAYS)))))
        .select(
            *PAGE_KEYS,
            F.date_add(F.lit(cutoff), day).alias("view_date"),
            F.col("next_week")[day].alias("actual_views"),
            F.expm1(F.col("level") * F.col("factors")[day]).alias("forecast_views"),
            F.col("last_week")[day].alias("baseline_views"),
        ),
        F.struct(_rmsle("forecast_views"), _rmsle("baseline_views")),
    )
    log.info(
        "Forecast error is %s, against %s for repeating the previous week", *errors
    )
    return Forecast(forecast_df.drop("baseline_views"), *errors)
