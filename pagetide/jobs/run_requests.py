"""Processes a table of fetch and load requests in bulk, deduplicating work for the same day."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.functions import dumps
from pagetide.functions.dates import resolve_request_date
from pagetide.jobs.fetch import FETCH_LAG_DAYS, fetch_dumps
from pagetide.jobs.load import LOAD_LAG_DAYS, SMOKE_HOUR, parse_view_rows
from pagetide.sinks.parquet import replace_partitions
from pagetide.sources.dump_archive import read_dump_lines, repartition_oversized_files

log = logging.getLogger(__name__)

LAG_DAYS = {"fetch": FETCH_LAG_DAYS, "load": LOAD_LAG_DAYS}


def resolve_requests(requests: DataFrame, job_name: str) -> DataFrame:
    """Return a job's requests with their resolved `day`, which is null for rejected requests."""
    day = resolve_request_date(F.col("date_arg"), F.col("run_day"), LAG_DAYS[job_name])
    resolved = requests.filter(F.col("job_name") == job_name).withColumn("day", day)
    rejected = resolved.filter(F.col("day").isNull())
    count, example = rejected.agg(
        F.count("*"), F.min_by("date_arg", "request_id")
    ).first()
    if count:
        log.warning(
            "Rejected %d %s requests for dates such as %r", count, job_name, example
        )
    return resolved


def process_fetch_requests(
    requests: DataFrame, base_url: str, archive_dir: str, **options
) -> DataFrame:
    """Run `fetch_dumps` for every day with a valid fetch request."""
    days = resolve_requests(requests, "fetch").select(F.col("day").alias("dump_date"))
    return fetch_dumps(days, base_url, archive_dir, **options)


def process_load_requests(
    requests: DataFrame, archive_dir: str, table_dir: str
) -> DataFrame:
    """Run the requested loads and return each request's outcome and row count.

    Among a day's requests that match rows, only the latest is `in_effect`, since it would overwrite
    the others. Files are therefore counted once and written once, rather than once per request.
    """
    spark = requests.sparkSession
    loads = resolve_requests(requests, "load").select(
        "request_id",
        F.col("day").alias("load_date"),
        F.date_format("day", dumps.ARCHIVE_DIR_FORMAT).alias("folder"),
        F.col("dev_mode").eqNullSafe(True).alias("single_hour"),
    )
    # Collect one value per calendar day so the driver lists only the requested folders.
    folders = [
        row.folder for row in loads.select("folder").dropna().distinct().collect()
    ]
    is_smoke_file = F.col("file_name").like(
        dumps.name_glob(SMOKE_HOUR).replace("*", "%")
    )
    lines = read_dump_lines(spark, archive_dir, folders)
    counts = storage.materialize(
        lines.filter(~dumps.is_blank(F.col("line_text")))
        .groupBy("folder")
        .agg(
            F.count("*").alias("day_rows"), F.count_if(is_smoke_file).alias("hour_rows")
        )
    )
    rows_loaded = F.when(F.col("single_hour"), F.col("hour_rows")).otherwise(
        F.col("day_rows")
    )
    loads = loads.join(counts, "folder", "left").withColumn(
        "rows_loaded", F.zeroifnull(rows_loaded)
    )

    latest_loads = (
        loads.filter(F.col("rows_loaded") > 0)
        .groupBy("folder")
        .agg(
            F.max("request_id").alias("id"),
            F.max_by("single_hour", "request_id").alias("smoke"),
        )
        .collect()
    )
    is_full_day = F.col("folder").isin(
        [load.folder for load in latest_loads if not load.smoke]
    )
    is_smoke_day = F.col("folder").isin(
        [load.folder for load in latest_loads if load.smoke]
    )
    if latest_loads:
        views = parse_view_rows(
            repartition_oversized_files(
                lines.filter(is_full_day | (is_smoke_day & is_smoke_file))
            )
        )
        replace_partitions(views, table_dir, "view_date")

    outcome = (
        F.when(F.col("load_date").isNull(), "rejected")
        .when(F.col("rows_loaded") > 0, "loaded")
        .otherwise("no_data")
    )
    return loads.select(
        "request_id",
        "load_date",
        outcome.alias("outcome"),
        "rows_loaded",
        F.col("request_id").isin([load.id for load in latest_loads]).alias("in_effect"),
    )
