"""Test how tables persisted between job runs handle reruns, crashes and invalid paths."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from pagetide import storage
from pagetide.errors import MissingInputError, UnsafeLocationError
from pagetide.jobs import edit_report, event_tables, quality, rollups
from pagetide.jobs.edit_report import most_edited_titles
from pagetide.sinks import merged_table
from pagetide.sinks.merged_table import MergedTable, upsert_by, sum_by
from pagetide.sinks.parquet import replace_table
from pagetide.sources.edit_archive import read_archive
from pagetide.sources.tables import literal_table
from tests import samples
from tests.comparison import assert_rows
from tests.samples import edit_json

MONDAY = date(2024, 2, 26)
TUESDAY = date(2024, 2, 27)


def list_input_files(df) -> list[Path]:
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_temporary_tables_are_deleted_unless_retained(spark):
    with storage.short_lived_tables(spark) as retain:
        intermediate_df = storage.materialize(spark.range(3))
        result_df = retain(intermediate_df)
    assert not any(file.exists() for file in list_input_files(intermediate_df))
    assert result_df.count() == 3


def make_fake_session(master: str, checkpoint_dir: str | None):
    """Return a stub session with only the settings that determine the scratch directory."""
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        storage._scratch_root(make_fake_session("yarn", "hdfs:///tmp/"))
        == "hdfs:///tmp/pagetide-app"
    )
    with pytest.raises(UnsafeLocationError):
        storage._scratch_root(make_fake_session("yarn", None))


def test_cluster_rejects_local_dir_unless_shared_with_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "_is_one_machine", lambda spark: False)
    storage.require_shared_storage(spark, f"{tmp_path}/mounted")
    # Skip writing the probe file to simulate a remote executor that cannot see it.
    monkeypatch.setattr(storage, "write_text", lambda *_: None)
    with pytest.raises(UnsafeLocationError, match="do not share"):
        storage.require_shared_storage(spark, f"{tmp_path}/local")
    assert samples.snapshot_files(tmp_path) == {}


def test_replace_table_rejects_dir_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(UnsafeLocationError):
        replace_table(spark.range(1).selectExpr("id", "1 AS day"), str(tmp_path), "day")
    assert samples.snapshot_files(tmp_path) == {"notes.txt": b"keep me"}


@pytest.mark.parametrize(
    ("merge", "expected"),
    [(sum_by("key"), [(0, 12), (1, 9)]), (upsert_by("key"), [(0, 6), (1, 5)])],
)
def test_merged_tables_compact_and_ignore_replays(
    spark, tmp_path, monkeypatch, merge, expected
):
    monkeypatch.setattr(merged_table, "FOLDERS_PER_MERGE", 2)
    table = MergedTable(spark, str(tmp_path), "key int, amount bigint", merge)
    assert table.read().collect() == []
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        table.add(
            literal_table(spark, [(batch_id % 2, batch_id)], table.schema), batch_id
        )
    assert_rows(table.read(), expected)
    assert len({file.parent for file in list_input_files(table.read())}) == 3
    assert_rows(table.read(before=3), [(0, 2), (1, 1)])


def test_page_totals_merge_is_idempotent_and_recovers_from_crash(
    spark, tmp_path, crash
):
    totals = rollups.PageTotals(spark, str(tmp_path / "totals"))
    monday_rows = [
        (MONDAY, "en", "A", 2),
        (MONDAY, "en", "A", 2),
        (MONDAY, "en", "Unread", 0),
    ]
    tuesday_rows = [(TUESDAY, "en", "A", 1), (TUESDAY, "en", "B", 5)]
    combined_df = samples.table(spark, "pageviews", monday_rows + tuesday_rows)

    assert totals.merge(samples.table(spark, "pageviews", monday_rows)) == [MONDAY]
    with crash("totals", "before"):
        totals.merge(combined_df)
    assert_rows(totals.read(), [("en", "A", 4, 1, MONDAY, MONDAY)])
    assert (totals.merge(combined_df), totals.merge(combined_df)) == ([TUESDAY], [])
    assert totals.merged_dates() == [MONDAY, TUESDAY]
    expected = [("en", "A", 5, 2, MONDAY, TUESDAY), ("en", "B", 5, 1, TUESDAY, TUESDAY)]
    assert_rows(totals.read(), expected)


def test_incremental_merge_writes_only_affected_pages(spark, tmp_path):
    totals = rollups.PageTotals(spark, str(tmp_path))
    totals.merge(
        samples.table(
            spark, "pageviews", [(MONDAY, "en", f"P{n}", 1) for n in range(999)]
        )
    )
    snapshot = samples.snapshot_files(tmp_path)
    totals.merge(samples.table(spark, "pageviews", [(TUESDAY, "en", "P7", 1)]))
    new_files = [
        path
        for path in samples.snapshot_files(tmp_path).keys() - snapshot
        if path.endswith(".parquet")
    ]
    assert (
        spark.read.parquet(*[f"{tmp_path}/{path}" for path in new_files]).count() == 2
    )
    assert_rows(
        totals.read().filter("active_days = 2"), [("en", "P7", 2, 2, MONDAY, TUESDAY)]
    )


def test_daily_views_rerun_overwrites_only_input_dates(spark, tmp_path):
    rows = [(MONDAY, "en", "A", 2), (None, None, None, None)]
    for views in (rows + [(TUESDAY, "en", "A", 1)], rows * 2):
        daily_df = rollups.write_daily_views(
            samples.table(spark, "pageviews", views), str(tmp_path)
        )
    null_row = (None, None, None, 2, None, None)
    assert_rows(
        daily_df,
        [(MONDAY, "en", "A", 2, 4, 2), (TUESDAY, "en", "A", 1, 1, 1), null_row],
    )


def test_invalid_dump_lines_are_quarantined_with_reasons(spark, tmp_path):
    lines = [("f", text) for text in ["en A 1 0", " ", " A x 0", " A x 0", "en A 1"]]
    metrics = quality.validate_dump_files(
        samples.table(spark, "dump_lines", lines), str(tmp_path)
    )
    assert_rows(metrics, [("f", 5, 1, 1, 2, 0, 2, 3, 1)])
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("file_path", "line_text", "reasons"),
        [("f", " A x 0", ["null_project", "null_count"])] * 2
        + [("f", "en A 1", ["wrong_width"])],
    )


@pytest.mark.parametrize("name", ["pageviews-20240301-{}0000.gz", "undated-{}.gz"])
def test_revalidating_file_replaces_only_its_quarantined_lines(spark, tmp_path, name):
    def validate(hour: int, line: str) -> list[str]:
        lines = samples.table(spark, "dump_lines", [(name.format(hour), line)])
        quality.validate_dump_files(lines, str(tmp_path))
        return sorted(
            row.line_text for row in spark.read.parquet(str(tmp_path)).collect()
        )

    assert validate(10, "early") == ["early"]
    assert validate(11, "late") == validate(11, "late") == ["early", "late"]
    assert validate(10, "en Repaired 1 0") == ["late"]
    assert validate(11, "en Repaired 1 0") == []


def test_dead_letters_accumulate_without_duplicates_across_same_day_runs(
    spark, tmp_path
):
    for offset in (0, 10, 5000, 5000):
        topic = samples.table(
            spark, "topic_records", samples.records(b"\xff", "{}", first=offset)
        )
        dead_letters = event_tables.write_dead_letters(topic, str(tmp_path))
    expected = [(0, offset, "bad_utf8", b"\xff") for offset in (0, 10, 5000)]
    assert_rows(dead_letters.drop("appended_on"), expected)


def test_edit_table_and_quarantine_can_be_rebuilt(spark, tmp_path):
    meta = {"id": "x", "dt": "2024-03-01T23:59:59Z"}
    lines = [
        edit_json("A", meta=meta),
        edit_json("Again", meta=meta),
        edit_json("B"),
        "7",
        "{",
    ]
    archive = samples.table(spark, "archive_lines", enumerate(lines))
    for _ in range(2):
        edits = event_tables.write_edit_table(
            archive, f"{tmp_path}/edits", f"{tmp_path}/bad"
        )
    assert_rows(
        edits.select("title", "event_date"), [("A", date(2024, 3, 1)), ("B", None)]
    )
    assert (tmp_path / "edits" / "event_date=2024-03-01").is_dir()
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad")
    assert_rows(quarantined_df, [(3, "7", "not_object"), (4, "{", "bad_json")])

    repaired_df = samples.table(
        spark, "archive_lines", enumerate([edit_json("B"), edit_json("C")])
    )
    edits = event_tables.write_edit_table(
        repaired_df, f"{tmp_path}/edits", f"{tmp_path}/bad"
    )
    assert_rows(edits.select("title"), [("B",), ("C",)])
    assert not list((tmp_path / "bad").rglob("*.parquet"))


def test_report_breaks_ties_by_file_order_across_splits(
    spark, tmp_path, settings, caplog
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "1.jsonl").write_text(
        "\n".join([*map(edit_json, "ZYXWVUT"), "{made-up damage"])
    )
    (tmp_path / "2.jsonl").write_text("\n".join(map(edit_json, "AATUVWXYZB")))
    report = most_edited_titles(read_archive(spark, str(tmp_path)))
    assert_rows(report.select("place", "title"), enumerate("ZYXWVUTAB", start=1))
    assert report.first().report_line == " 1. Z" + " " * 59 + " | Edits: 2"
    assert "Skipped 1 malformed lines" in caplog.text


def test_report_on_files_uses_hash_aggregate_without_sort(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_materialize(df, measure):
        df.explain()
        return storage.materialize_measured(df, measure)

    monkeypatch.setattr(edit_report, "materialize_measured", explain_and_materialize)
    (tmp_path / "edits.jsonl").write_text("\n".join(map(edit_json, "BAAB")))
    report = most_edited_titles(read_archive(spark, f"{tmp_path}/edits.jsonl"))
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan
    assert_rows(report.select("place", "title"), [(1, "B"), (2, "A")])


def test_read_archive_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no edit archive"):
        read_archive(spark, str(tmp_path / "absent"))
