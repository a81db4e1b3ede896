"""Tests for loading synthetic gzip dumps into the page-view table and auditing that table."""

import gzip
from datetime import date

import pytest

from pagetide.errors import InvalidDateError, MissingInputError
from pagetide.jobs import load
from pagetide.jobs.audit import audit_table
from pagetide.jobs.run_requests import process_load_requests
from pagetide.sources import dump_archive
from pagetide.sources.view_table import read_views
from pagetide.streaming.dump_ingest import ingest_dumps
from tests import samples
from tests.comparison import assert_rows

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)
FIRST_ROWS = [(FIRST, "en", "A", 1), (FIRST, "en", "A", 1), (FIRST, "de", None, None)]
SECOND_ROWS = [(SECOND, "en", "B", 2)]


class LoadFixture:
    """A two-day dump archive and its target table. The archive root has a date-like name."""

    def __init__(self, spark, root):
        self.spark = spark
        self.archive = root / "19991231"
        self.table = root / "views"
        self.add("01/pageviews-20240301-090000.gz", "en A 1 0", "", "de")
        self.add("01/pageviews-20240301-100000.gz", "en A 1 0")
        self.add("01/pageviews-20240301-110000.gz.tmp", "en Unfinished 1 0")
        self.add("02/pageviews-20240302-000000.gz", "en B 2 0")

    def add(self, path, *lines):
        return samples.write_gzip(self.archive / "2024" / "03" / path, *lines)

    def add_corrupt(self, path):
        file = self.add(path, *["en C 1 0"] * 50)
        file.write_bytes(file.read_bytes()[:-9])

    def load(self, day=None, **options):
        return load.load_day(
            self.spark, str(self.archive), str(self.table), day, **options
        )

    def rows(self):
        return read_views(self.spark, str(self.table))


@pytest.fixture
def site(spark, tmp_path):
    return LoadFixture(spark, tmp_path)


def test_load_overwrites_only_its_date_partition(site):
    for day in (FIRST, SECOND, "2024-03-01"):
        report = site.load(day)
    assert (report.rows_loaded, report.dates, report.empty_days) == (3, [FIRST], [])
    assert sorted(report.sample) == sorted(FIRST_ROWS)
    assert_rows(site.rows(), FIRST_ROWS + SECOND_ROWS)


def test_replace_table_overwrites_all_partitions(site):
    site.load(FIRST)
    assert site.load(SECOND, replace_table=True).rows_loaded == 1
    assert_rows(site.rows(), SECOND_ROWS)


def test_load_defaults_to_two_days_ago(site):
    assert site.load(today=date(2024, 3, 4)).dates == [SECOND]


def test_invalid_date_is_rejected_before_reading():
    with pytest.raises(InvalidDateError):
        load.load_day(None, "no archive", "no table", "2024-02-30")


@pytest.mark.parametrize("replace_table", [False, True])
def test_empty_missing_or_corrupt_input_leaves_table_unchanged(site, replace_table):
    site.load(FIRST)
    before = samples.snapshot_files(site.table)
    site.add("03/pageviews-20240303-000000.gz", "", " ")
    site.add("03/pageviews-20240303-010000.gz").write_bytes(b"")
    for day in ("2024-03-03", "2024-03-04"):
        report = site.load(day, replace_table=replace_table)
        assert (report.rows_loaded, report.empty_days) == (0, [day.replace("-", "/")])
    site.add_corrupt("01/pageviews-20240301-120000.gz")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        site.load(FIRST, replace_table=replace_table)
    assert samples.snapshot_files(site.table) == before


def test_single_hour_load_opens_no_other_files(site):
    site.add_corrupt("01/pageviews-20240301-120000.gz")
    assert site.load(FIRST, single_hour=True).rows_loaded == 1
    assert site.load(FIRST, hour=9).rows_loaded == 2


def test_load_filters_by_project(site):
    site.load(FIRST, project="de")
    assert_rows(site.rows(), FIRST_ROWS[2:])


def test_undated_files_are_loaded_or_quarantined(spark, site, tmp_path):
    site.add("02/latest.gz", "en L 1 0")
    for _ in range(2):
        site.load(SECOND, quarantine_dir=str(tmp_path / "undated"))
    assert_rows(site.rows(), SECOND_ROWS)
    quarantined = spark.read.parquet(str(tmp_path / "undated"))
    assert_rows(quarantined, [("latest.gz", "en L 1 0", "2024/03/02")])
    site.load(SECOND)
    assert_rows(site.rows(), [*SECOND_ROWS, (None, "en", "L", 1)])


def test_late_days_loads_late_files_with_their_date_partition(site, caplog):
    site.add("02/pageviews-20240301-230000.gz", "en Late 1 0")
    late_row = (FIRST, "en", "Late", 1)
    for day in (FIRST, SECOND):
        assert site.load(day, late_days=1).empty_days == []
    assert_rows(site.rows(), [*FIRST_ROWS, late_row, *SECOND_ROWS])
    assert (
        "Left out files of other dates or of none, such as pageviews-20240301-23"
        in caplog.text
    )
    site.load(SECOND)
    assert_rows(site.rows(), [late_row, *SECOND_ROWS])
    assert (
        "Late files from other folders have replaced all of 2024/03/01" in caplog.text
    )


def test_hidden_files_and_byte_order_marks_load_unchanged(spark, site, tmp_path):
    site.add("03/_20240303.gz", "en Underscore 1 0\r", "en Again 1 0")
    site.add("03/.20240303.gz", "en Dot 1 0")
    site.add("03/pageviews-20240303-100000.gz", "\ufeffen Marked 1 0")
    site.add("03/_old/pageviews-20240303-110000.gz", "en Old 1 0")
    hidden_rows = [("en", title) for title in ("Underscore", "Again", "Dot")]
    bom_row = ("\ufeffen", "Marked")
    page_cols = ["project", "page_title"]

    site.load("2024-03-03")
    assert_rows(site.rows().select(*page_cols), [*hidden_rows, bom_row])
    scanned = dump_archive.scan_dumps(spark, str(site.archive)).filter(
        "file_name LIKE '%0303%'"
    )
    assert_rows(scanned.select(*page_cols), [*hidden_rows, bom_row, ("en", "Old")])
    ingested = ingest_dumps(spark, str(site.archive), str(tmp_path / "job"))
    assert_rows(
        ingested.filter("day(view_date) = 3").select(*page_cols),
        [bom_row, ("en", "Old")],
    )


def test_large_file_is_written_by_multiple_tasks(site, monkeypatch):
    monkeypatch.setattr(dump_archive, "LARGE_FILE_BYTES", 200)
    site.add(
        "03/pageviews-20240303-000000.gz", *[f"en P{n} {n} 0" for n in range(50_000)]
    )
    assert site.load("2024-03-03").rows_loaded == 50_000
    assert len(list(site.table.rglob("*.parquet"))) > 1
    assert_rows(site.rows().select("view_counts"), [(n,) for n in range(50_000)])


def test_latest_request_with_data_takes_effect_per_date(spark, site):
    request_args = [
        ("2024-03-01", False),
        ("2024-03-01", True),
        (None, None),
        ("", True),
        ("3/1", False),
    ]
    rows = [(i, "load", *args, date(2024, 3, 4)) for i, args in enumerate(request_args)]
    requests = samples.table(spark, "run_requests", rows)
    assert_rows(
        process_load_requests(requests, str(site.archive), str(site.table)),
        [
            (0, FIRST, "loaded", 3, False),
            (1, FIRST, "loaded", 1, True),
            (2, SECOND, "loaded", 1, True),
            (3, SECOND, "no_data", 0, False),
            (4, None, "rejected", 0, False),
        ],
    )
    assert_rows(site.rows(), [FIRST_ROWS[0], *SECOND_ROWS])


def test_streaming_ingest_loads_each_file_once(spark, site, tmp_path):
    def ingest():
        views = ingest_dumps(
            spark, str(site.archive), str(tmp_path / "job"), files_per_batch=2
        )
        return views.drop("view_hour")

    assert_rows(ingest(), FIRST_ROWS + SECOND_ROWS)
    samples.set_age(
        site.add("02/pageviews-20240301-230000.gz", "en Late 1 0"), days=400
    )
    for _ in range(2):
        assert_rows(ingest(), [*FIRST_ROWS, *SECOND_ROWS, (FIRST, "en", "Late", 1)])


def test_single_date_audit_skips_other_partitions_and_is_read_only(spark, site):
    site.load(FIRST)
    (site.table / "view_date=2024-02-29").mkdir()
    (site.table / "view_date=2024-02-29" / "part-0.parquet").write_text(
        "made-up damage"
    )
    before = samples.snapshot_files(site.table)
    audit = audit_table(spark, str(site.table), "2024-03-01")
    assert audit.schema["view_date"].dataType.simpleString() == "date"
    assert (audit.row_count, audit.null_project_count, audit.null_title_count) == (
        3,
        0,
        1,
    )
    assert len(audit.preview) == 3
    assert_rows(audit.top_projects, [(1, "en", 2), (2, "de", 1)])
    assert samples.snapshot_files(site.table) == before


def test_audit_reports_missing_table_invalid_date_and_missing_partition(
    spark, site, caplog
):
    with pytest.raises(MissingInputError, match="no page-view table"):
        audit_table(spark, str(site.table))
    site.load(FIRST)
    with pytest.raises(InvalidDateError):
        audit_table(spark, str(site.table), "2024-03-01/..")
    assert audit_table(spark, str(site.table), SECOND).top_projects.collect() == []
    assert "2024-03-02 was never loaded" in caplog.text


def test_byte_order_mark_detection_runs_only_on_executors(spark, tmp_path, monkeypatch):
    lines = ["en A 1 0", "\ufeffen B 2 0"]
    (day_dir := tmp_path / "2024" / "03" / "01").mkdir(parents=True)
    for hour, line in enumerate(lines):
        (day_dir / f"pageviews-20240301-0{hour}0000.gz").write_bytes(
            gzip.compress(line.encode())
        )
    # This only affects the driver: tasks run in worker processes with their own `gzip` module.
    monkeypatch.delattr(gzip, "GzipFile")
    result = dump_archive.read_dump_lines(spark, str(tmp_path))
    assert_rows(result.select("line_text"), [(line,) for line in lines])
