"""Flags pages with crawler-like traffic so they can be excluded from trend lists.

Human traffic has daily seasonality and crawler traffic does not. Each page is tested against two
hypotheses: its views arrive at a constant rate, or they follow a daily cycle, either its audience's
or one from another time zone. The test uses two signals: which of the available hourly files
contain the page, and how its views are distributed over those hours. Low-traffic pages simply
yield weak evidence.
"""

import math
from collections.abc import Callable
from operator import mul

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagetide.analytics.traffic import PAGE_KEYS
from pagetide.operators.decoding import hourly_views
from pagetide.operators.skew import salted_join
from pagetide.storage import materialize, materialize_measured

# The likelihood ratio of crawler to human traffic must be at least e**8, about 3,000.
MIN_EVIDENCE = 8.0
# The expected fraction of pages that are read at different hours from the rest of their language.
OTHER_TIME_ZONES = 0.2
# When estimating the baseline, cap each page's weight at this many views per hour and each hour at
# a multiple of the page's mean, so that large crawlers and news spikes cannot skew the seasonality.
FULL_WEIGHT_VIEWS = 10
PEAK_FACTOR = 4
# The squared coefficient of variation of a constant-rate source, in excess of Poisson noise.
CRAWLER_DISPERSION = 0.05


def _page_window() -> WindowSpec:
    """Return a per-page window. Partitions are bounded because a page has at most one row per hour."""
    return Window.partitionBy(*reversed(PAGE_KEYS))


def _aggregate_page_hours(dump_lines_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Sum `views` per page and hour. `audience` is the page's language, falling back to its project."""
    return (
        hourly_views(dump_lines_df)
        .groupBy(*PAGE_KEYS, "file_hour")
        .agg(F.sum("view_counts").alias("views"))
        .withColumn("level", F.avg("views").over(_page_window()))
        .join(sites_df.select("project", "lang_code"), "project", "left")
        .withColumns(
            {
                "audience": F.coalesce("lang_code", "project"),
                "hour": F.hour("file_hour"),
            }
        )
        .drop("lang_code")
    )


def _estimate_daily_seasonality(
    page_hours_df: DataFrame, files_by_hour: list[int]
) -> DataFrame:
    """Estimate each audience's mean-centred `log_rate` by hour of day, and its variance as `swing`."""
    views, level = F.col("views"), F.col("level")
    capped_views = F.least(views / level, F.lit(PEAK_FACTOR)) * F.least(
        level, F.lit(FULL_WEIGHT_VIEWS)
    )
    audience_hours_df = (
        page_hours_df.groupBy("audience", "hour")
        .agg(F.sum(capped_views).alias("views"))
        .groupBy("audience")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "views"))).alias("views")
        )
        .select("*", F.posexplode(F.lit(files_by_hour)).alias("hour", "files"))
        .filter("files > 0")
    )

    def weighted_mean(value: Column) -> Column:
        weight = F.col("files") / sum(files_by_hour)
        return F.sum(value * weight).over(Window.partitionBy("audience"))

    log_rate = F.ln(
        (F.zeroifnull(views[F.col("hour")]) + F.col("files")) / F.col("files")
    )
    centred_df = audience_hours_df.withColumn(
        "log_rate", log_rate - weighted_mean(log_rate)
    )
    return centred_df.withColumn("swing", weighted_mean(F.col("log_rate") ** 2)).drop(
        "views", "files"
    )


def _presence_variance(num_files: int) -> Column:
    """Return the variance of a sum over a page's hours, if sampled uniformly without replacement."""
    return F.count("*") * (num_files - F.count("*")) / max(num_files - 1, 1)


def _audience_log_likelihood_ratio(num_files: int, dispersion: float) -> Column:
    """Return the log-likelihood ratio of audience seasonality to a constant rate, for overdispersed counts."""
    extra_views = F.col("further")

    def log_likelihood(mean: Column) -> Column:
        log_normaliser = (extra_views + 1 / dispersion) * F.log1p(dispersion * mean)
        return F.zeroifnull(extra_views * F.ln(mean)) - log_normaliser

    presence_llr = F.sum("log_rate") - F.max("swing") / 2 * _presence_variance(
        num_files
    )
    return presence_llr + F.sum(
        log_likelihood(F.col("if_read")) - log_likelihood(F.col("if_crawled"))
    )


def _any_phase_log_likelihood_ratio(
    files_by_hour: list[int], dispersion: float
) -> Column:
    """Return the log-likelihood ratio of a daily sinusoid to a constant rate.

    The sinusoid has the audience's amplitude, and the likelihood is marginalised over its phase.
    """
    num_files = sum(files_by_hour)
    mean = F.col("if_crawled")
    hour_weight = 1 + (F.col("further") - mean) / (1 + dispersion * mean)

    def project_onto(basis_fn: Callable[[float], float]) -> Column:
        basis_values = [basis_fn(hour * math.pi / 12) for hour in range(24)]
        basis_mean = sum(map(mul, basis_values, files_by_hour)) / max(num_files, 1)
        return F.sum(hour_weight * (F.lit(basis_values)[F.col("hour")] - basis_mean))

    count_variance = (F.count("*") - 1) * F.max(mean / (1 + dispersion * mean))
    spectral_power = (
        2 * F.max("swing") * (project_onto(math.cos) ** 2 + project_onto(math.sin) ** 2)
    )
    # Approximates log(I0(sqrt(spectral_power))), where I0 is the modified Bessel function.
    log_bessel = F.sqrt(1 + spectral_power) - 1 - F.log1p(spectral_power) / 4
    return log_bessel - F.max("swing") / 2 * (
        _presence_variance(num_files) + count_variance
    )


def detect_crawled_pages(dump_lines_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Score every viewed page, and flag those that are probably crawled.

    Each audience's daily seasonality, and the overdispersion around it, are estimated across all
    pages. `evidence` is the log-likelihood ratio of constant-rate to seasonal traffic.
    """
    page_hours_df, file_hours = materialize_measured(
        _aggregate_page_hours(dump_lines_df, sites_df), F.collect_set("file_hour")
    )
    files_by_hour = [
        sum(file_hour.hour == hour for file_hour in file_hours) for hour in range(24)
    ]
    seasonality_df = materialize(
        _estimate_daily_seasonality(page_hours_df, files_by_hour)
    )

    # Every dump line has at least one view, so only the extra views add information beyond presence.
    page_hours_df = page_hours_df.withColumns(
        {"further": F.col("views") - 1.0, "if_crawled": F.col("level") - 1}
    )
    extra_views, crawler_mean, human_mean = map(
        F.col, ["further", "if_crawled", "if_read"]
    )
    rate = F.exp("log_rate")
    weight = F.least(human_mean, F.lit(FULL_WEIGHT_VIEWS)) ** 2
    overdispersion = F.try_divide(
        (extra_views - human_mean) ** 2 - extra_views, human_mean**2
    )
    page_hours_df, estimated_dispersion = materialize_measured(
        salted_join(page_hours_df, seasonality_df, ["audience", "hour"]).withColumn(
            "if_read", crawler_mean * rate / F.avg(rate).over(_page_window())
        ),
        F.try_divide(
            F.sum(weight * F.least(overdispersion, F.lit(PEAK_FACTOR))), F.sum(weight)
        ),
    )
    dispersion = max(estimated_dispersion or 0, CRAWLER_DISPERSION)

    audience_llr = math.log(1 - OTHER_TIME_ZONES) + _audience_log_likelihood_ratio(
        len(file_hours), dispersion
    )
    any_phase_llr = math.log(OTHER_TIME_ZONES) + _any_phase_log_likelihood_ratio(
        files_by_hour, dispersion
    )
    evidence = -F.greatest(audience_llr, any_phase_llr) - F.log1p(
        F.exp(-F.abs(audience_llr - any_phase_llr))
    )
    # A news spike fits neither hypothesis, so require low variance as well as a high likelihood ratio.
    level = F.max("level")
    is_steady = F.zeroifnull(F.var_samp("views")) <= 2 * level * (
        1 + CRAWLER_DISPERSION * level
    )
    return page_hours_df.groupBy(*PAGE_KEYS, "audience").agg(
        F.sum("views").alias("total_views"),
        F.count("*").alias("hours_seen"),
        evidence.alias("evidence"),
        (is_steady & (evidence >= MIN_EVIDENCE)).alias("is_automated"),
    )
