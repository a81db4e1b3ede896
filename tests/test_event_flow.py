"""Tests for the relay, the archiver, and their writers and topics. All events are synthetic."""

import csv
import io
import json
import threading
import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from pagetide.jobs.edit_report import most_edited_titles
from pagetide.plans import relaying
from pagetide.sources.edit_archive import list_archive_entries, read_archive
from pagetide.sources.text import read_csv_export
from pagetide.streaming.archiver import ArchiveRunStats, archive_edits
from pagetide.streaming.event_flow import report_from_feed
from pagetide.streaming.rejects import read_rejects
from pagetide.streaming.relay import relay_feed
from pagetide.streaming.runner import MicroBatch
from pagetide.streaming.topics import FolderTopic, KafkaTopic
from pagetide.streaming.writers import (
    CsvWriter,
    NdjsonWriter,
    PerEventWriter,
    PerWikiWriter,
)
from tests import samples
from tests.comparison import assert_rows
from tests.samples import edit_json, records


@pytest.fixture
def feed(spark, tmp_path):
    return samples.TableStreamSource(spark, tmp_path, "feed_captures")


@pytest.fixture
def inbox(spark, tmp_path):
    return samples.TableStreamSource(spark, tmp_path, "topic_records")


def capture(*frames: str) -> list[tuple]:
    return [(1, samples.START, "\n\n".join(frames))]


def archived(spark, path: str) -> list[str]:
    return [
        row.line_text for row in read_archive(spark, path).sort("line_seq").collect()
    ]


def count_stages(spark, job, *args, **kwargs) -> int:
    """Count the stages Spark plans while `job` runs. Relies on stage IDs being consecutive."""
    stage_id_rdd = spark.sparkContext.parallelize([0], 1).map(
        lambda _: TaskContext.get().stageId()
    )
    (stage_id_before,) = stage_id_rdd.collect()
    job(*args, **kwargs)
    (stage_id_after,) = stage_id_rdd.collect()
    return stage_id_after - stage_id_before - 1


def test_relay_routes_every_frame(spark, feed, tmp_path):
    valid_payload = '{"type":"log","extra":[1,null],"title":"é"}'
    rejected = {
        "": "empty",
        "{bad": "bad_json",
        "[1]": "not_object",
        '{"meta":null}': "bad_meta",
    }
    messages = [f"data: {data}" for data in [valid_payload, *rejected]]
    feed.deliver(
        capture(*messages, "event: error\ndata: boom", "event: Message\ndata: {}")
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    outcomes = relay_feed(feed.stream(), topic, feed.job_dir)
    assert outcomes == dict.fromkeys(
        ["relayed", "error", "ignored", *rejected.values()], 1
    )
    assert_rows(topic.read(spark).select("payload"), [(valid_payload.encode(),)])
    rejects = read_rejects(spark, feed.job_dir).select("frame_data", "reason")
    assert_rows(rejects, [*rejected.items(), ("boom", "error")])


@pytest.mark.parametrize("when", ["before", "after"])
@pytest.mark.parametrize("stage", ["topic", "archive"])
def test_flow_resumes_after_crash_in_each_stage(feed, crash, stage, when):
    feed.deliver(capture(f"data: {edit_json('B')}", 'data: {"type":"new","title":"B"}'))
    assert_rows(report_from_feed(feed.stream(), feed.job_dir), [(1, "B", 1, 2, 1)])
    feed.deliver(
        capture(f"data: {edit_json(None)}"), capture(f"data: {edit_json('A')}")
    )
    with crash(stage, when):
        report_from_feed(feed.stream(), feed.job_dir)
    expected = [(1, "A", 1, 4, 3), (2, "B", 1, 4, 3), (3, None, 1, 4, 3)]
    assert_rows(report_from_feed(feed.stream(), feed.job_dir), expected)


def test_batch_is_read_once_per_output(spark, feed, tmp_path):
    feed.deliver(capture(f"data: {edit_json('A')}", "data: {bad"))
    topic = FolderTopic(f"{tmp_path}/topic")
    writer = NdjsonWriter(f"{tmp_path}/edits")
    assert (
        count_stages(spark, relay_feed, feed.stream(), topic, f"{tmp_path}/relay") == 2
    )
    assert (
        count_stages(spark, archive_edits, topic.subscribe(spark), writer, feed.job_dir)
        == 2
    )


def test_new_flow_runs_only_four_write_stages_and_report(spark, feed):
    feed.deliver(capture(f"data: {edit_json('A')}"))
    flow_stages = count_stages(spark, report_from_feed, feed.stream(), feed.job_dir)
    lines = read_archive(spark, f"{feed.job_dir}/archive")
    assert flow_stages == 4 + count_stages(
        spark, most_edited_titles, lines, ordered=False
    )


def test_flow_totals_handle_null_duplicate_and_empty_captures(feed):
    dupes = 2 * capture(
        f"data: {edit_json(None)}", 'data: {"type":"edit"}', "data: {}", "data:"
    )
    feed.deliver(dupes, [], [(2, samples.START, None)], capture(""), dupes)
    assert_rows(report_from_feed(feed.stream(), feed.job_dir), [(1, None, 4, 12, 8)])


@pytest.mark.parametrize("when", ["before", "after"])
@pytest.mark.parametrize("output", ["relay/rejects", "topic"])
def test_flow_counts_first_batch_exactly_once_after_crash(
    spark, feed, crash, output, when
):
    feed.deliver(capture(f"data: {edit_json('A')}", "data: {bad"), capture("data: {}"))
    with crash(output, when):
        report_from_feed(feed.stream(), feed.job_dir)
    assert_rows(report_from_feed(feed.stream(), feed.job_dir), [(1, "A", 1, 2, 1)])
    assert_rows(
        read_rejects(spark, f"{feed.job_dir}/relay").select("reason"), [("bad_json",)]
    )


@pytest.mark.parametrize("when", ["before", "after"])
@pytest.mark.parametrize("output", ["rejects", "edits"])
def test_archiver_counts_replayed_batch_in_full(
    spark, inbox, tmp_path, crash, output, when
):
    writer = NdjsonWriter(str(tmp_path / "edits"))
    inbox.deliver(2 * records(edit_json("A"), None, "", "{}"), [])
    with crash(output, when):
        archive_edits(inbox.stream(), writer, inbox.job_dir)
    assert archive_edits(inbox.stream(), writer, inbox.job_dir) == ArchiveRunStats(
        8, 2, 4
    )
    assert archived(spark, writer.path) == [edit_json("A")] * 2
    assert read_rejects(spark, inbox.job_dir).count() == 4


def test_archiver_appends_and_resets_stats_per_run(spark, inbox, tmp_path):
    writer = NdjsonWriter(str(tmp_path / "edits"))
    Path(writer.path).mkdir()
    Path(writer.path, "0-earlier.jsonl").write_text("earlier\n\n")
    multiline = json.dumps(
        {"type": "edit", "title": "line\nbreak", "gone": None}, indent=1
    )

    inbox.deliver(
        records(edit_json("A"), '{"type":"Edit"}', b"\xff"), records(multiline, first=3)
    )
    assert archive_edits(inbox.stream(), writer, inbox.job_dir) == ArchiveRunStats(
        4, 2, 1
    )
    before = samples.snapshot_files(Path(writer.path))
    inbox.deliver(records(edit_json("A"), first=4))
    assert archive_edits(inbox.stream(), writer, inbox.job_dir) == ArchiveRunStats(
        1, 1, 0
    )
    assert archive_edits(inbox.stream(), writer, inbox.job_dir) == ArchiveRunStats(
        0, 0, 0
    )

    assert before.items() < samples.snapshot_files(Path(writer.path)).items()
    lines = archived(spark, writer.path)
    assert lines[:3] + lines[4:] == ["earlier", "", edit_json("A"), edit_json("A")]
    assert json.loads(lines[3]) == json.loads(multiline)
    assert_rows(read_rejects(spark, inbox.job_dir), [(0, 2, "bad_utf8", b"\xff")])


def test_resumed_runs_count_each_archive_file_once(spark, tmp_path, monkeypatch):
    scans = []

    def spy_read_archive(*args, **kwargs):
        lines = read_archive(*args, **kwargs)
        scans.append(set(lines.inputFiles()))
        return lines

    monkeypatch.setattr(relaying, "read_archive", spy_read_archive)
    edits = records(edit_json("A"), edit_json("B"))
    data_dir = samples.write_tables(
        tmp_path, topic_records=edits, archive_lines=[(1, "earlier")]
    )
    runs = relaying.stream_archive_resume(spark, data_dir, stop_at=str(samples.at(1)))
    assert_rows(runs, [(1, 1, 1, 2), (2, 1, 1, 3), (3, 0, 0, 3)])
    assert len(scans) == 2 and scans[0].isdisjoint(scans[1])


def test_archive_totals_handle_blank_and_duplicate_lines_and_run_without_edits(
    spark, tmp_path
):
    data_dir = samples.write_tables(
        tmp_path,
        topic_records=2 * records(None, "", edit_json(None)),
        archive_lines=[(1, ""), (2, None), (3, "{bad"), (3, "{bad")],
    )
    runs = relaying.stream_archive_resume(spark, data_dir, stop_at=str(samples.at(2)))
    assert_rows(runs, [(1, 4, 0, 4), (2, 2, 2, 6), (3, 0, 0, 6)])


def test_read_archive_reads_only_selected_entries(spark, tmp_path):
    for path in ["a/1", "b/deep/2", "b/_hidden", "[a]", "_staging/3", ".crc"]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(f"{path}\n")
    assert list_archive_entries(spark, str(tmp_path)) == {"a", "b", "[a]"}
    lines = read_archive(spark, str(tmp_path), only={"b", "[a]"}).sort("line_seq")
    assert [row.line_text for row in lines.collect()] == ["[a]", "b/deep/2"]
    assert read_archive(spark, str(tmp_path), only=[]).count() == 0


def test_two_consumers_share_archive_without_collisions(spark, inbox, tmp_path):
    writer = NdjsonWriter(str(tmp_path / "edits"))
    inbox.deliver(records(edit_json("A")))
    for consumer in ("one", "two"):
        archive_edits(inbox.stream(), writer, str(tmp_path / consumer))
    assert archived(spark, writer.path) == [edit_json("A")] * 2


def test_archiver_keeps_running_with_trigger_interval(spark, inbox, tmp_path):
    writer = NdjsonWriter(str(tmp_path / "edits"))
    args = (inbox.stream(), writer, inbox.job_dir)
    thread = threading.Thread(
        target=archive_edits, args=args, kwargs={"every": "1 second"}
    )
    thread.start()
    try:
        for offset, title in enumerate("AB"):
            inbox.deliver(records(edit_json(title), first=offset))
            deadline = time.monotonic() + 60
            while len(list(Path(writer.path).glob("[0-9]*"))) <= offset:
                assert time.monotonic() < deadline
                time.sleep(0.1)
        spark.streams.active[0].processAllAvailable()
    finally:
        for query in spark.streams.active:
            query.stop()
        thread.join()
    assert archived(spark, writer.path) == [edit_json("A"), edit_json("B")]


def test_csv_writer_round_trips_special_characters(spark, inbox, tmp_path):
    titles = [
        'a"b,c',
        "l1\nl2",
        "l1\r\nl2",
        "\r",
        " p ",
        "\\",
        '\\"',
        "#c",
        "🌋",
        '""',
        "",
        None,
    ]
    edits = [edit_json(title, bot=True, meta={"dt": "nested"}) for title in titles]
    inbox.deliver(records(*edits[:5]), records("{bad"), records(*edits[5:]))
    writer = CsvWriter(str(tmp_path / "csv"), ["title", "meta.dt", "bot", "a,b"])
    archive_edits(inbox.stream(), writer, inbox.job_dir)

    written_rows = []
    for file in Path(writer.path).rglob("part-*"):
        text = file.read_bytes().decode()
        assert text.startswith('title,meta.dt,bot,"a,b"\r\n') and text.endswith("\r\n")
        written_rows += list(csv.reader(io.StringIO(text, newline="")))[1:]
    assert sorted(written_rows) == sorted(
        [title or "", "", "true", ""] for title in titles
    )
    read_back = read_csv_export(spark, writer.path, ["a", "b", "c", "d"])
    assert_rows(read_back, [(title or None, None, "true", None) for title in titles])


def test_csv_record_with_single_empty_field_is_preserved(spark, inbox, tmp_path):
    inbox.deliver(records(edit_json(None), edit_json("A")))
    writer = CsvWriter(str(tmp_path / "csv"), ["title"])
    archive_edits(inbox.stream(), writer, inbox.job_dir)
    assert_rows(read_csv_export(spark, writer.path, ["title"]), [(None,), ("A",)])


def test_partitioning_by_wiki_is_path_safe_and_idempotent(
    spark, inbox, tmp_path, crash
):
    wikis = ["enwiki", "enwiki", "../up", "w" * 300, "", None]
    inbox.deliver(records(*[edit_json("A", wiki=wiki) for wiki in wikis]))
    writer = PerWikiWriter(str(tmp_path / "edits"))
    with crash("edits", "after"):
        archive_edits(inbox.stream(), writer, inbox.job_dir)
    archive_edits(inbox.stream(), writer, inbox.job_dir)
    assert len(archived(spark, writer.path)) == len(wikis)
    assert len(list(Path(writer.path).glob("*/wiki=*"))) == 4


def test_per_event_writer_runs_client_on_executors(inbox, tmp_path):
    class FakeClient(list):
        save = list.append

        def close(self):
            (tmp_path / "saved.json").write_text(json.dumps(self))

    inbox.deliver(records(edit_json("A", gone=None), '{"type":"log"}'))
    archive_edits(inbox.stream(), PerEventWriter(FakeClient), inbox.job_dir)
    saved = json.loads((tmp_path / "saved.json").read_text())
    assert saved == [{"type": "edit", "title": "A", "gone": None}]


class FailingWriter:
    closed = 0

    def save(self, events, batch):
        raise RuntimeError("made-up failure")

    def close(self):
        self.closed += 1


def test_writer_is_closed_on_failure_or_interrupt(spark, inbox, monkeypatch):
    def raise_interrupt(query):
        raise KeyboardInterrupt

    writer = FailingWriter()
    inbox.deliver(records(edit_json("A")))
    with pytest.raises(Exception, match="made-up failure"):
        archive_edits(inbox.stream(), writer, inbox.job_dir)
    monkeypatch.setattr(
        "pyspark.sql.streaming.StreamingQuery.awaitTermination", raise_interrupt
    )
    with pytest.raises(KeyboardInterrupt):
        archive_edits(inbox.stream(), writer, inbox.job_dir)
    assert (writer.closed, spark.streams.active) == (2, [])


def test_kafka_publish_uses_acks_all(spark, monkeypatch):
    """No broker is available, so check the options and rows passed to Spark's connector."""
    seen = {}
    monkeypatch.setattr(
        DataFrameWriter, "options", lambda self, **kw: seen.update(kw) or self
    )
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: seen.update(rows=self._df.collect())
    )
    records_df = samples.table(spark, "topic_records", records("{}"))
    KafkaTopic("broker.example:9092", "changes").publish(
        records_df, MicroBatch(0, "first")
    )
    assert [row.asDict() for row in seen.pop("rows")] == [{"value": b"{}"}]
    assert seen == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "changes",
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.retry.backoff.ms": "1000",
    }


def test_kafka_subscribe_starts_from_earliest_offset(spark, monkeypatch):
    """No broker is available, so stub the source with one row in the connector's schema."""
    options = {}
    stub_df = spark.sql("SELECT 3, 7L, timestamp_seconds(60), X'31'")
    stub_df = stub_df.toDF("partition", "offset", "timestamp", "value")
    monkeypatch.setattr(
        DataStreamReader, "load", lambda self, **kw: options.update(kw) or stub_df
    )
    consumed = KafkaTopic("broker.example:9092", "changes", "archivers").subscribe(
        spark
    )
    assert consumed.dtypes == samples.table(spark, "topic_records", []).dtypes
    assert_rows(consumed, [(3, 7, datetime(1970, 1, 1, 0, 1), b"1")])
    expected = {
        "subscribe": "changes",
        "startingOffsets": "earliest",
        "kafka.group.id": "archivers",
    }
    assert expected.items() <= options.items()


def test_topic_file_with_old_mtime_is_consumed_once(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    writer = NdjsonWriter(f"{tmp_path}/edits")
    for offset, age_days in enumerate([0, 400]):
        file = Path(topic.path, f"{offset}.parquet")
        samples.write_rows(
            file, "topic_records", records(edit_json(age_days), first=offset)
        )
        samples.set_age(file, days=age_days)
        runs = [
            archive_edits(topic.subscribe(spark), writer, f"{tmp_path}/job")
            for _ in range(2)
        ]
        assert [run.records_read for run in runs] == [1, 0]
    assert archived(spark, writer.path) == [edit_json(0), edit_json(400)]


def test_delivery_without_broker_writes_no_offsets(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(relaying, "scratch_folder", lambda *_: str(tmp_path))
    delivery_stats = relaying.stream_broker_delivery(spark, awkward_dir).collect()
    assert delivery_stats and all(
        row.lost == row.repeated == 0 for row in delivery_stats
    )
    assert spark.read.parquet(
        f"{tmp_path}/topic", recursiveFileLookup=True
    ).columns == ["payload"]
