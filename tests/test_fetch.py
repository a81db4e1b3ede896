"""Tests for fetching dumps from a fake publisher: a local directory accessed via `file:` URLs."""

import gzip
import io
import sys
from datetime import date

import pyarrow as pa
import pytest
from pyspark import TaskContext, cloudpickle

from pagetide import transfer
from pagetide.errors import PagetideError
from pagetide.jobs.daily_flow import refresh_days
from pagetide.jobs.fetch import (
    TIMEOUT_SECONDS,
    create_dates_df,
    build_dump_manifest,
    failed_downloads,
    fetch_dumps,
)
from pagetide.jobs.load import load_day
from pagetide.jobs.repair import repair_archive
from pagetide.jobs.run_requests import process_fetch_requests
from pagetide.sinks.dump_files import write_dump_files
from tests import samples
from tests.comparison import assert_rows

DAY = date(2024, 3, 1)


def name(hour: int) -> str:
    return f"pageviews-20240301-{hour:02}0000.gz"


@pytest.fixture
def publisher(tmp_path):
    month_dir = tmp_path / "the publisher" / "2024" / "2024-03"
    samples.write_gzip(month_dir / name(0), "en A 1 0", "", "en A 1 0")
    samples.write_gzip(month_dir / name(1), " B 2 0")
    return month_dir.parents[1]


def test_manifest_has_24_files_for_each_distinct_day(spark):
    manifest = build_dump_manifest(create_dates_df(spark, [DAY, DAY, None]))
    expected = [
        (f"2024/03/01/{name(h)}", DAY, h, f"2024/2024-03/{name(h)}") for h in range(24)
    ]
    assert_rows(manifest, expected)


def test_fetch_skips_existing_files_and_leaves_no_partial_files(
    spark, publisher, tmp_path
):
    month_dir = publisher / "2024" / "2024-03"
    archive = tmp_path / "the archive"
    valid_gzip = gzip.compress(b"en C 3 0\nen D 4 0")
    (month_dir / name(2)).write_bytes(valid_gzip[:-6])
    day_dir = archive / "2024" / "03" / "01"
    day_dir.mkdir(parents=True)
    (day_dir / name(1)).touch()

    def fetch():
        report = fetch_dumps(
            create_dates_df(spark, [DAY]), publisher.as_uri(), str(archive)
        )
        return report.select("dump_hour", "outcome", "line_count")

    missing = [(hour, "failed", None) for hour in range(3, 24)]
    assert_rows(
        fetch(),
        [(0, "fetched", 3), (1, "skipped", None), (2, "failed", None), *missing],
    )
    assert samples.snapshot_files(day_dir) == {
        name(0): (month_dir / name(0)).read_bytes(),
        name(1): b"",
    }

    (month_dir / name(2)).write_bytes(valid_gzip)
    assert_rows(
        fetch(),
        [(0, "skipped", None), (1, "skipped", None), (2, "fetched", 2), *missing],
    )


class TruncatedResponse(io.BytesIO):
    """A fake HTTP response whose Content-Length exceeds the size of its body."""

    headers = {"Content-Length": "999"}


class TimeoutResponse(TruncatedResponse):
    def read(self, size):
        raise TimeoutError("timed out")


@pytest.mark.parametrize(
    ("response", "error"),
    [(TimeoutResponse, "timed out"), (TruncatedResponse, "of 999")],
)
def test_download_fails_cleanly_on_timeout_or_truncation(
    monkeypatch, tmp_path, response, error
):
    timeouts = []

    def fake_urlopen(url, timeout):
        timeouts.append(timeout)
        return response(gzip.compress(b"en A 1 0\n"))

    monkeypatch.setattr(transfer, "urlopen", fake_urlopen)
    manifest = pa.record_batch({"source_path": ["a.gz"], "file_path": ["day/a.gz"]})
    base_url = "https://dumps.example"
    (result,) = transfer.download_batches(
        [manifest], base_url, tmp_path.as_uri(), TIMEOUT_SECONDS
    )
    assert error in result["error"][0].as_py()
    assert timeouts == [30]
    assert samples.snapshot_files(tmp_path) == {}


def fail_after_first_attempt(task):
    """Wrap a task so its first attempt fails after finishing its work, forcing a retry."""

    def wrapper(batches, **kwargs):
        yield from task(batches, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return wrapper


def test_task_retries_are_idempotent(spark, tmp_path, monkeypatch):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    for task in ("join_members", "download_batches"):
        monkeypatch.setattr(
            transfer, task, fail_after_first_attempt(getattr(transfer, task))
        )
    lines = samples.table(
        spark, "dump_lines", [(f"2024/2024-03/{name(5)}", "en A 1 0")] * 4
    )
    write_dump_files(lines, str(tmp_path / "site"))
    report = fetch_dumps(
        create_dates_df(spark, [DAY]),
        (tmp_path / "site").as_uri(),
        f"{tmp_path}/archive",
    )
    assert_rows(
        report.filter("error IS NULL").select("outcome", "line_count"), [("fetched", 4)]
    )
    (downloaded,) = samples.snapshot_files(tmp_path / "archive" / "2024").values()
    assert gzip.decompress(downloaded) == b"en A 1 0\n" * 4


def test_url_without_scheme_fails_fast(spark, tmp_path):
    with pytest.raises(PagetideError, match="no address"):
        fetch_dumps(
            create_dates_df(spark, [DAY]), "dumps.example/pageviews", str(tmp_path)
        )


def test_download_rejects_path_traversal(publisher, tmp_path):
    url = (publisher / "2024" / "2024-03" / name(0)).as_uri()
    with pytest.raises(ValueError, match="inside the archive"):
        transfer.download(url, (tmp_path / "archive").as_uri(), "../escaped.gz", 1)


def test_requests_default_to_yesterday_and_log_invalid_dates(
    spark, publisher, tmp_path, caplog
):
    today = date(2024, 3, 2)
    request_args = [
        ("fetch", None),
        ("fetch", ""),
        ("fetch", "1/3/24"),
        ("load", "2024-01-01"),
    ]
    rows = [
        (request_id, *args, None, today) for request_id, args in enumerate(request_args)
    ]
    requests = samples.table(spark, "run_requests", rows)
    report = process_fetch_requests(
        requests, publisher.as_uri(), str(tmp_path / "archive")
    )
    assert_rows(report.groupBy("dump_date").count(), [(DAY, 24)])
    assert "Rejected 1 fetch requests for dates such as '1/3/24'" in caplog.text


def test_daily_flow_is_idempotent(spark, publisher, tmp_path):
    dirs = [str(tmp_path / "archive"), str(tmp_path / "views")]
    days = [DAY, date(2024, 3, 2)]
    expected = [(DAY, 2, 22, 3, 1, 0, "en", 2), (days[1], 0, 24, 0, 0, 0, None, 0)]
    assert_rows(refresh_days(spark, publisher.as_uri(), *dirs, days), expected)
    assert_rows(
        refresh_days(spark, (tmp_path / "offline").as_uri(), *dirs, days), expected
    )


def test_repair_validates_content_and_quarantines_corrupt_files(spark, tmp_path):
    month_dir = tmp_path / "site" / "2024" / "2024-03"
    archive = tmp_path / "archive"
    day_dir = archive / "2024" / "03" / "01"
    valid_gzip = gzip.compress(b"en A 1 0\n\nen B 2 0")
    bad_checksum = valid_gzip[:-8] + bytes(4) + valid_gzip[-4:]
    archive_contents = [
        valid_gzip,
        b"",
        b"busy",
        valid_gzip[:1],
        valid_gzip[:-1],
        bad_checksum,
        valid_gzip[:20],
        b"busy",
        b"busy",
    ]
    source_contents = [b"never asked for", *[valid_gzip] * 5, valid_gzip[:20], b""]
    for directory, contents in [
        (day_dir, archive_contents),
        (month_dir, source_contents),
    ]:
        directory.mkdir(parents=True)
        for hour, content in enumerate(contents):
            (directory / name(hour)).write_bytes(content)

    def repair():
        report = repair_archive(
            create_dates_df(spark, [DAY]), (tmp_path / "site").as_uri(), str(archive)
        )
        rows = sorted(report.collect())
        assert all(bool(row.error_text) == (row.outcome == "failed") for row in rows)
        return [(row.found, row.outcome, row.reason, row.line_count) for row in rows]

    intact = ("sound", "kept", None, 3)
    missing = [("missing", "failed", "not_found", None)] * 15
    assert repair() == [
        intact,
        *[
            (status, "repaired", None, 3)
            for status in ["empty", "not_gzip", *["cut_off"] * 3]
        ],
        ("cut_off", "failed", "damaged_copy", None),
        ("not_gzip", "failed", "damaged_copy", None),
        ("not_gzip", "failed", "not_found", None),
        *missing,
    ]
    assert sorted(file.read_bytes() for file in day_dir.glob("*.damaged")) == sorted(
        archive_contents[1:]
    )
    assert load_day(spark, str(archive), f"{tmp_path}/views", DAY).rows_loaded == 12

    for hour in (6, 7, 8):
        (month_dir / name(hour)).write_bytes(valid_gzip)
    assert repair() == [intact] * 6 + [("missing", "repaired", None, 3)] * 3 + missing
    failures = failed_downloads(spark, str(archive))
    assert failures.count() == 18 + 15
    corrupt_downloads = failures.filter("reason = 'damaged_copy'").select("address")
    assert_rows(
        corrupt_downloads, [((month_dir / name(hour)).as_uri(),) for hour in (6, 7)]
    )
