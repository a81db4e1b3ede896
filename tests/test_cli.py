"""End-to-end CLI tests for the pageview and edit pipelines, using synthetic files."""

import pytest

from pagetide.cli import main
from tests import samples
from tests.samples import edit_json


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code=0) -> str:
        assert main(list(map(str, args))) == exit_code
        return "".join(capsys.readouterr())

    return run_command


def test_fetch_load_and_audit(run, tmp_path):
    for hour in (9, 10):
        name = f"2024/2024-03/pageviews-20240301-{hour:02}0000.gz"
        samples.write_gzip(tmp_path / "site" / name, "en A 1 0")
    url_arg = f"--base-url={(tmp_path / 'site').as_uri()}"
    archive_arg = f"--archive={tmp_path}/archive"
    table_arg = f"--table={tmp_path}/views"
    args_file = tmp_path / "shared.args"
    args_file.write_text(f"{archive_arg}\n{table_arg}\n--today=2024-03-03")

    fetch_output = run("fetch", url_arg, archive_arg, "--today=2024-03-02")
    assert "fetched|    2" in fetch_output
    assert "Failed: 2024/03/01/pageviews-20240301-230000.gz: URLError" in fetch_output
    assert "sound|   kept|    2" in run(
        "repair", url_arg, archive_arg, "--date=2024-03-01"
    )
    assert "Loaded 1 rows" in run("load", f"@{args_file}", "--hour")
    assert "Loaded 2 rows" in run(
        "load", f"@{args_file}", "--date=2024-02-28", "--until=2024-03-02"
    )
    assert "|2024-03-01|2 " in run("refresh", url_arg, f"@{args_file}")
    assert "view_date:date" in run("audit", table_arg, "--date=2024-03-01")


def test_relay_archive_and_report(run, tmp_path):
    (tmp_path / "feed").mkdir()
    frames = [
        f"event: message\r\ndata: {edit_json(title)}\r\n\r\n"
        for title in ["B", None, "B"]
    ]
    (tmp_path / "feed" / "capture.txt").write_text("".join(frames) + "data: {")
    (tmp_path / "feed" / "with LF.txt").write_text(
        "event: ping\ndata:\n\n\ndata: {\ndata: }\n"
    )
    topic_arg = f"--topic={tmp_path}/topic"
    edits_dir = tmp_path / "edits"

    relay_output = run(
        "relay",
        topic_arg,
        "--captures",
        tmp_path / "feed",
        "--job-dir",
        tmp_path / "relay",
    )
    assert "Relayed 4 of 6 frames" in relay_output
    archive_output = run(
        "archive", topic_arg, "--output", edits_dir, "--job-dir", tmp_path / "archiver"
    )
    assert "Archived 3 edits" in archive_output
    report = run("report", "--edits", edits_dir)
    assert f" 1. {'B':60} | Edits: 2\n 2. 1 edits have a null title" in report


def test_query_writes_full_result(spark, run, awkward_dir, tmp_path):
    run(
        "query",
        "project_row_ranking",
        "--data",
        awkward_dir,
        "--output",
        tmp_path / "ranking",
    )
    assert spark.read.parquet(str(tmp_path / "ranking")).count() == 8


def test_user_errors_are_reported_without_traceback(run, tmp_path):
    args = ["--archive", tmp_path, "--table", tmp_path, "--date", "2024-02-30"]
    assert "not a real date" in run("load", *args, exit_code=2)
    assert "no edit archive" in run(
        "report", "--edits", tmp_path / "absent", exit_code=2
    )


@pytest.mark.parametrize(
    "command", [["load"], ["refresh", "--base-url=file:///offline"]]
)
def test_late_file_does_not_overwrite_earlier_partition_by_default(
    spark, run, tmp_path, command
):
    for path in (
        "02/pageviews-20240302-00",
        "03/pageviews-20240302-23",
        "03/pageviews-20240303-00",
    ):
        samples.write_gzip(tmp_path / "archive/2024/03" / f"{path}0000.gz", "en A 1 0")
    for day in ("2024-03-02", "2024-03-03"):
        run(
            *command,
            f"--archive={tmp_path}/archive",
            f"--table={tmp_path}/views",
            f"--date={day}",
        )
    days_df = spark.read.parquet(f"{tmp_path}/views").selectExpr("day(view_date)")
    assert sorted(days_df.collect()) == [(2,), (2,), (3,)]


def test_replay_compact_and_list_skipped_lines(spark, run, tmp_path):
    samples.write_rows(
        tmp_path / "topic/0.parquet", "topic_records", samples.records("{")
    )
    repair = (1, samples.START, 0, 0, edit_json("Mended").encode())
    samples.write_rows(tmp_path / "repairs.parquet", "dead_letter_repairs", [repair])
    edits_dir = tmp_path / "edits"
    job_dir_arg = f"--job-dir={tmp_path}/archiver"
    run("archive", f"--topic={tmp_path}/topic", "--output", edits_dir, job_dir_arg)
    assert "Settled 1 " in run(
        "replay",
        f"--repairs={tmp_path}/repairs.parquet",
        "--output",
        edits_dir,
        job_dir_arg,
    )
    (edits_dir / "older.jsonl").write_text("{cut off\n{}\n")
    assert "Merged 2 files into 1" in run("compact", "--edits", edits_dir)
    report = run("report", "--edits", edits_dir, "--skipped", tmp_path / "skipped")
    assert "Read 2 events and skipped 1 malformed lines\n 1. Mended" in report
    assert spark.read.text(f"{tmp_path}/skipped").collect() == [("{cut off",)]
