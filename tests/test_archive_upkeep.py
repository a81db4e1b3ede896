"""Tests for edit archive compaction and dead-letter replay. All test data is synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pagetide import storage
from pagetide.jobs.compaction import CompactionResult, compact_archive
from pagetide.plans import events
from pagetide.sinks.text import write_line_files
from pagetide.sources.edit_archive import read_archive, read_archive_with_line_numbers
from pagetide.streaming.archiver import archive_edits
from pagetide.streaming.replay import read_dead_letters, replay_repairs
from pagetide.streaming.writers import NdjsonWriter
from tests import samples
from tests.comparison import assert_rows, fetch
from tests.samples import at, edit_json, records

TARGET_SIZE = 1000


def read_archive_lines(spark, folder) -> list[str]:
    return [
        row.line_text
        for row in read_archive(spark, str(folder)).sort("line_seq").collect()
    ]


def read_visible_files(folder: Path) -> dict[str, bytes]:
    files = samples.snapshot_files(folder).items()
    visible_files = [
        (path, data)
        for path, data in files
        if "/_" not in f"/{path}" and "/." not in f"/{path}"
    ]
    return dict(sorted(visible_files, key=lambda file: file[0].split("/")))


class ArchiveFixture:
    def __init__(self, folder: Path):
        self.folder = folder
        self.lines = []
        self._random = random.Random(0)

    def add(self, path: str, count: int) -> None:
        choices = ["", " ", "{", "\ufeff{}", "é🌋", edit_json("Same")]
        lines = [
            self._random.choice([*choices, edit_json(len(self.lines) + n)])
            for n in range(count)
        ]
        (self.folder / path).parent.mkdir(parents=True, exist_ok=True)
        (self.folder / path).write_text(
            "".join(f"{line}\n" for line in ["first", *lines])
        )
        self.lines += ["first", *lines]


@pytest.fixture
def archive(tmp_path):
    archive = ArchiveFixture(tmp_path / "the 100% archive é")
    for i in range(24):
        archive.add(f"batch {i // 8}/{i:02}.jsonl", 12)
    return archive


def test_compaction_resizes_files_and_skips_those_near_target_size(
    spark, archive, small_slices
):
    for name, count in [
        ("c", 60),
        ("d", 400),
        ("d-1", 60),
        ("e", 1),
        ("e [1]", 60),
        ("f", 60),
        ("g", 1),
    ]:
        archive.add(name, count)
    before = read_visible_files(archive.folder)
    assert compact_archive(spark, str(archive.folder), TARGET_SIZE).files_replaced == 27
    assert read_archive_lines(spark, archive.folder) == archive.lines

    after = read_visible_files(archive.folder)
    assert [path for path in after if after[path] == before.get(path)] == [
        "c",
        "d-1",
        "f",
        "g",
    ]
    assert all(
        TARGET_SIZE / 2 - 40 <= len(data) <= TARGET_SIZE + 40
        for data in list(after.values())[:-1]
    )
    assert compact_archive(spark, str(archive.folder), TARGET_SIZE) == CompactionResult(
        0, 0
    )
    assert read_visible_files(archive.folder) == after

    compact_archive(spark, str(archive.folder), 100 * TARGET_SIZE)
    assert len(read_visible_files(archive.folder)) == 1
    assert read_archive_lines(spark, archive.folder) == archive.lines


@pytest.mark.parametrize("when", ["before", "after", "while setting aside"])
def test_compaction_crash_does_not_drop_or_duplicate_lines(
    spark, archive, crash, monkeypatch, when
):
    if when == "while setting aside":
        original_move = storage.move

        def move_or_fail(spark, source, target):
            if source.endswith("09.jsonl"):
                raise RuntimeError("made-up crash")
            original_move(spark, source, target)

        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(storage, "move", move_or_fail)
            compact_archive(spark, str(archive.folder), TARGET_SIZE)
    else:
        with crash("batch 2", when):
            compact_archive(spark, str(archive.folder), TARGET_SIZE)
    archive.add("batch 3/00.jsonl", 5)
    assert read_archive_lines(spark, archive.folder) == archive.lines
    compact_archive(spark, str(archive.folder), TARGET_SIZE)
    assert read_archive_lines(spark, archive.folder) == archive.lines
    assert len(read_visible_files(archive.folder)) <= 6


def count_tasks(spark, job_group: str, action) -> int:
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(stage.numCompletedTasks for stage in stages if stage)


def test_compaction_avoids_per_file_tasks_and_moves(spark, tmp_path, monkeypatch):
    lines = [(seq, edit_json(seq)) for seq in range(600)]
    input_dir = samples.write_tables(tmp_path, archive_lines=lines)
    original_move, moves, rows = storage.move, [], []
    monkeypatch.setattr(
        storage, "move", lambda *args: moves.append(original_move(*args))
    )

    def compact() -> None:
        rows.extend(
            events.compact_edit_archive(
                spark, input_dir, TARGET_SIZE, lines_per_file=1
            ).collect()
        )

    task_count = count_tasks(spark, "many files", compact)
    assert [(row.line_no - 1, row.line_text) for row in sorted(rows)] == lines
    assert len(moves) <= 2
    assert 0 < task_count < 100


def test_reading_compacted_files_avoids_per_file_tasks(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    lines = [(seq, edit_json(seq)) for seq in range(600)]
    input_dir = samples.write_tables(tmp_path, archive_lines=lines)
    rows = []

    def compact() -> None:
        rows.extend(
            events.compact_edit_archive(spark, input_dir, target_bytes=100).collect()
        )

    task_count = count_tasks(spark, "many merged files", compact)
    assert [(row.line_no - 1, row.line_text) for row in sorted(rows)] == lines
    assert 0 < task_count < 50 < len({row.file_no for row in rows})


def test_file_listing_avoids_per_directory_tasks(spark, tmp_path):
    archive = ArchiveFixture(tmp_path)
    for i in range(80):
        archive.add(f"{i:02}/a", 1)

    def read() -> None:
        assert read_archive_lines(spark, tmp_path) == archive.lines

    assert 0 < count_tasks(spark, "many folders", read) < 40


def test_line_numbering_spans_splits_and_skips_replaced_files(
    spark, archive, crash, settings, small_slices
):
    with crash("batch 2", "after"):
        compact_archive(spark, str(archive.folder), TARGET_SIZE)
    archive.add("c", 200)
    (archive.folder / "d").write_bytes(b"one\r\n" + b"x" * 900 + b"\r\nunended")
    archive.lines += ["one", "x" * 900, "unended"]
    archive.add("e", 1)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )

    rows = sorted(read_archive_with_line_numbers(spark, str(archive.folder)).collect())
    assert [(row.line_no, row.line_text) for row in rows] == list(
        enumerate(archive.lines, 1)
    )
    file_nos = [row.file_no for row in rows]
    assert file_nos == sorted(file_nos) and set(file_nos) == set(
        range(1, file_nos[-1] + 1)
    )


def test_non_adjacent_file_groups_are_compacted_in_one_pass(spark, tmp_path):
    archive = ArchiveFixture(tmp_path)
    for i in range(20):
        for name in "abc":
            archive.add(f"{i:02}/{name}", 1)
        for name in "de":
            (tmp_path / f"{i:02}/{name}").write_text(name * 700 + "\n")
            archive.lines.append(name * 700)

    def compact() -> None:
        assert compact_archive(spark, str(tmp_path), TARGET_SIZE) == CompactionResult(
            80, 20
        )

    assert 0 < count_tasks(spark, "many stretches", compact) < 40
    assert read_archive_lines(spark, tmp_path) == archive.lines
    assert len(read_visible_files(tmp_path)) == 40


def test_task_failure_while_moving_replaced_files_loses_no_data(spark, archive):
    for i in range(24):
        archive.add(f"batch 3/{i:02}.jsonl", 2)
    storage.write_text(spark, f"{archive.folder}/batch 3/24.jsonl", "last\n")
    archive.lines.append("last")
    before = samples.snapshot_files(archive.folder)
    conflicting_file = archive.folder / "_replaced/batch 3/12.jsonl"
    conflicting_file.parent.mkdir(parents=True)
    conflicting_file.write_text("set aside earlier")

    with pytest.raises(Exception, match="Could not move"):
        compact_archive(spark, str(archive.folder), TARGET_SIZE)
    assert conflicting_file.read_text() == "set aside earlier"
    assert read_archive_lines(spark, archive.folder) == archive.lines

    conflicting_file.unlink()
    assert compact_archive(spark, str(archive.folder), TARGET_SIZE) == CompactionResult(
        0, 0
    )
    assert read_archive_lines(spark, archive.folder) == archive.lines
    assert (
        before.items() <= samples.snapshot_files(archive.folder / "_replaced").items()
    )
    assert not before.keys() & samples.snapshot_files(archive.folder).keys()


def test_compaction_supports_hadoop_only_filesystems(spark, tmp_path):
    archive = ArchiveFixture(tmp_path / "edits")
    for i in range(40):
        archive.add(f"{i:02}.jsonl", 5)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.upkeep.link./all", tmp_path.as_uri()
    )
    viewfs_uri = "viewfs://upkeep/all/edits"
    result = compact_archive(spark, viewfs_uri, TARGET_SIZE)
    assert result == CompactionResult(40, len(read_visible_files(archive.folder)))
    assert read_archive_lines(spark, viewfs_uri) == archive.lines


def test_write_line_files_preserves_bytes_across_arrow_batches(
    spark, tmp_path, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    raw_lines = [b" a ", b"", b"\xff", None, "é".encode(), b"z"]
    df = spark.createDataFrame(
        [*enumerate(raw_lines)][::-1], "line_seq long, line_text binary"
    )
    df = df.withColumn("line_text", F.col("line_text").cast("string"))
    write_line_files(
        df, str(tmp_path), F.when(F.col("line_seq") < 5, "a").otherwise("b/c")
    )
    assert samples.snapshot_files(tmp_path) == {
        "a": b" a \n\n\xff\n\n\xc3\xa9\n",
        "b/c": b"z\n",
    }


def test_compacting_standard_archive_preserves_line_order(spark, data_dir):
    rows = sorted(events.compact_edit_archive(spark, data_dir).collect())
    expected = fetch(
        "SELECT row_number() OVER (ORDER BY line_seq), line_text FROM archive_lines",
        data_dir,
    )
    assert [(row.line_no, row.line_text) for row in rows] == sorted(expected)
    file_nos = [row.file_no for row in rows]
    line_sizes = [len(row.line_text.encode()) + 1 for row in rows]
    assert file_nos == sorted(file_nos) and file_nos[0] == 1 < file_nos[-1]
    for file_no in range(1, file_nos[-1] + 1):
        file_size = sum(size for size, n in zip(line_sizes, file_nos) if n == file_no)
        assert 2**17 - max(line_sizes) <= file_size <= 2**18 + max(line_sizes)


@pytest.mark.parametrize("folder", ["settlements", "edits"])
def test_dead_letters_are_resolved_once_by_earliest_valid_repair(
    spark, tmp_path, crash, folder
):
    source = samples.TableStreamSource(spark, tmp_path, "topic_records")
    writer = NdjsonWriter(f"{tmp_path}/edits")
    source.deliver(records(edit_json("Sound"), "{", b"\xff", None, "7"))
    archive_edits(source.stream(), writer, source.job_dir)

    submitted_repairs = [
        (0, 1, "{still broken"),
        (2, 1, edit_json("Later")),
        (1, 1, '{"type": "edit",\n"title": "Earliest"}'),
        (1, 1, edit_json("Tied")),
        (0, 2, "{}"),
        (0, 0, edit_json("Not dead")),
        (0, None, edit_json("Nowhere")),
        (-9, 2, edit_json("After it was settled")),
        (5, 3, edit_json("Sound")),
    ]
    rows = [
        (n, at(minute), 0, offset, text.encode())
        for n, (minute, offset, text) in enumerate(submitted_repairs)
    ]

    def replay(count: int) -> int:
        repairs_df = samples.table(spark, "dead_letter_repairs", rows[:count])
        return replay_repairs(repairs_df, writer, source.job_dir)

    for when in ("before", "after"):
        with crash(folder, when):
            replay(7)
    assert [replay(9), replay(9)] == [1, 0]
    source.deliver(records(edit_json("Next"), first=5))
    archive_edits(source.stream(), writer, source.job_dir)
    assert read_archive_lines(spark, writer.path) == list(
        map(edit_json, ["Sound", "Earliest", "Sound", "Next"])
    )
    assert_rows(
        read_dead_letters(spark, source.job_dir).select(
            "record_offset", "payload", "outcome", "repair_id"
        ),
        [
            (1, b"{", "archived", 2),
            (2, b"\xff", "not_edit", 4),
            (3, None, "archived", 8),
            (4, b"7", "dead", None),
        ],
    )
