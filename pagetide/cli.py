"""The command line: one command for each job that is scheduled or run by hand.

Shared arguments can be kept in a file, one per line, and passed as `@file`.
"""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pagetide.errors import PagetideError
from pagetide.functions.dates import day_range, resolve_day
from pagetide.jobs import (
    audit,
    compaction,
    daily_flow,
    edit_report,
    fetch,
    load,
    repair,
)
from pagetide.plans.catalog import all_plans
from pagetide.session import build_session
from pagetide.sources.edit_archive import read_archive
from pagetide.sources.text import stream_captures
from pagetide.storage import require_path, short_lived_tables
from pagetide.streaming.archiver import archive_edits
from pagetide.streaming.relay import relay_feed
from pagetide.streaming.replay import replay_repairs
from pagetide.streaming.topics import FolderTopic, KafkaTopic, Topic
from pagetide.streaming.writers import CsvWriter, EventWriter, NdjsonWriter


def _resolve_days(args: argparse.Namespace) -> list[date]:
    first = resolve_day(args.date, args.today, args.lag_days)
    return day_range(first, args.until or first)


def _create_topic(args: argparse.Namespace) -> Topic:
    if args.servers:
        return KafkaTopic(args.servers, args.topic, args.group)
    return FolderTopic(args.topic)


def _create_writer(args: argparse.Namespace) -> EventWriter:
    return CsvWriter(args.output, args.csv) if args.csv else NdjsonWriter(args.output)


def _show_files(files: DataFrame, group: str, error: str, days: int) -> None:
    files.groupBy(group, "outcome").count().sort(group, "outcome").show(24 * days)
    for path, reason in (
        files.select("file_path", error).dropna().sort("file_path").collect()
    ):
        print(f"Failed: {path}: {reason}")


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch hourly dump files into the archive; by default yesterday's."""
    days = fetch.create_dates_df(spark, args.days)
    files = fetch.fetch_dumps(
        days, args.base_url, args.archive, connections=args.connections
    )
    _show_files(files, "dump_date", "error", len(args.days))


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download missing and damaged dump files again; by default yesterday's."""
    days = fetch.create_dates_df(spark, args.days)
    files = repair.repair_archive(
        days, args.base_url, args.archive, connections=args.connections
    )
    _show_files(files, "found", "error_text", len(args.days))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load dump files into the page-view table; by default those of two days ago."""
    report = load.load_days(
        spark,
        args.archive,
        args.table,
        args.days,
        late_days=None if args.by_folder else args.late_days,
        hour=args.hour,
        project=args.project,
        replace_table=args.replace_table,
        quarantine_dir=args.quarantine,
    )
    print(f"Loaded {report.rows_loaded} rows")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch, load and audit in one run; by default for two days ago."""
    folders = args.archive, args.table
    summary = daily_flow.refresh_days(
        spark, args.base_url, *folders, args.days, args.late_days
    )
    summary.sort("view_date").show(len(args.days), truncate=False)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the page-view table, or one date of it."""
    result = audit.audit_table(spark, args.table, args.date, args.top)
    result.findings().show(args.top + len(result.schema) + 3, truncate=False)
    print(*result.preview, sep="\n")


def _relay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Relay valid events from a folder of feed captures to the topic."""
    captures = stream_captures(spark, args.captures)
    outcomes = relay_feed(
        captures, _create_topic(args), args.job_dir, wiki=args.wiki, every=args.every
    )
    print(f"Relayed {outcomes['relayed']} of {outcomes.total()} frames")


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the topic's edits to an archive of JSON lines, or to a CSV export."""
    records = _create_topic(args).subscribe(spark)
    run = archive_edits(records, _create_writer(args), args.job_dir, every=args.every)
    print(f"Archived {run.edits_written} edits of {run.records_read} records")


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the repaired edits among the archiver's dead letters, each exactly once."""
    require_path(spark, args.repairs, "table of repairs")
    settled = replay_repairs(
        spark.read.parquet(args.repairs), _create_writer(args), args.job_dir
    )
    print(f"Settled {settled} dead letters")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of an archive into large ones, keeping the order of its lines."""
    done = compaction.compact_archive(spark, args.edits, args.target_bytes)
    print(f"Merged {done.files_replaced} files into {done.files_written}")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the most edited titles of an archive."""
    lines = read_archive(spark, args.edits)
    counts = edit_report.count_titles(lines)
    print(
        f"Read {counts.total_events} events and skipped {counts.malformed_lines} malformed lines"
    )
    for row in sorted(counts.top(args.top).collect()):
        print(row.report_line or f"{row.place:2}. {row.edits} edits have a null title")
    if args.skipped:
        edit_report.malformed_lines(lines).select("line_text").write.text(args.skipped)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of the standard tables."""
    result = all_plans()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pagetide", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run, **required: str) -> argparse.ArgumentParser:
        purpose = run.__doc__
        sub = commands.add_parser(
            run.__name__.strip("_"), help=purpose, description=purpose
        )
        sub.set_defaults(run=run)
        for name, meaning in required.items():
            sub.add_argument(f"--{name.replace('_', '-')}", required=True, help=meaning)
        return sub

    def daily(run, lag_days: int, **required: str) -> argparse.ArgumentParser:
        sub = command(run, archive="folder of the dump archive", **required)
        sub.set_defaults(lag_days=lag_days)
        sub.add_argument("--date", help="the day, as YYYY-MM-DD")
        sub.add_argument("--until", help="the last day, to cover a range")
        sub.add_argument(
            "--today", help="the day from which the default is counted back"
        )
        return sub

    def streaming(run, **required: str) -> argparse.ArgumentParser:
        topic = "topic name, or a folder without --servers"
        job_dir = "keeps progress and rejects"
        sub = command(run, topic=topic, job_dir=job_dir, **required)
        sub.add_argument("--servers", help="Kafka bootstrap servers")
        sub.add_argument("--group", help="Kafka consumer group")
        sub.add_argument(
            "--every", help="keep running, with a batch every e.g. '10 seconds'"
        )
        return sub

    publisher = "address under which the dumps are served"
    table = "folder of the page-view table"
    for run in (_fetch, _repair):
        sub = daily(run, fetch.FETCH_LAG_DAYS, base_url=publisher)
        sub.add_argument(
            "--connections", type=int, default=fetch.CONNECTIONS, help="open at once"
        )

    late = {
        "type": int,
        "default": load.LATE_DAYS,
        "help": "later folders to seek files in",
    }
    sub = daily(_load, load.LOAD_LAG_DAYS, table=table)
    sub.add_argument(
        "--hour", type=int, nargs="?", const=load.SMOKE_HOUR, help="one hour only"
    )
    sub.add_argument("--project", help="one project only")
    sub.add_argument("--late-days", **late)
    sub.add_argument(
        "--by-folder",
        action="store_true",
        help="load whatever lies in the day's folder; a late file then replaces its whole date",
    )
    sub.add_argument(
        "--quarantine", help="folder for the lines of files without a date"
    )
    sub.add_argument(
        "--replace-table", action="store_true", help="drop all other dates"
    )

    sub = daily(_refresh, load.LOAD_LAG_DAYS, base_url=publisher, table=table)
    sub.add_argument("--late-days", **late)

    sub = command(_audit, table=table)
    sub.add_argument("--date", help="one date only, as YYYY-MM-DD")
    sub.add_argument(
        "--top", type=int, default=audit.TOP_PROJECTS, help="projects to list"
    )

    sub = streaming(_relay, captures="folder of captured feed text")
    sub.add_argument("--wiki", help="one wiki only")

    output = "folder of the archive or export"
    repairs = "Parquet table of repairs"
    replay = command(
        _replay, repairs=repairs, output=output, job_dir="the archiver's job folder"
    )
    for sub in (streaming(_archive, output=output), replay):
        sub.add_argument(
            "--csv", nargs="+", metavar="FIELD", help="write these fields as CSV"
        )

    sub = command(_compact, edits="folder of JSON lines")
    sub.add_argument(
        "--target-bytes", type=int, default=compaction.TARGET_BYTES, help="per file"
    )

    sub = command(_report, edits="file or folder of JSON lines")
    sub.add_argument(
        "--top", type=int, default=edit_report.REPORT_SIZE, help="titles to list"
    )
    sub.add_argument("--skipped", help="a new folder for the malformed lines")

    sub = command(_query, data="folder of the standard tables")
    sub.add_argument(
        "name", choices=sorted(all_plans()), metavar="NAME", help="%(choices)s"
    )
    sub.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Dates are checked before Spark starts; a usage error gives status 2."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pagetide").setLevel(logging.INFO)
    try:
        if "lag_days" in args:
            args.days = _resolve_days(args)
        spark = SparkSession.getActiveSession() or build_session(
            f"pagetide {args.command}"
        )
        with short_lived_tables(spark):
            args.run(spark, args)
    except PagetideError as error:
        print(f"pagetide: {error}", file=sys.stderr)
        return 2
    except KeyboardInterrupt:
        print(
            "pagetide: interrupted; run the same command again to continue",
            file=sys.stderr,
        )
        return 130
    return 0
