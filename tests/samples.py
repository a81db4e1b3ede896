"""Test data builders. All names, events and malformed lines are synthetic."""

import gzip
import json
import os
import random
import time
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.sources.tables import SCHEMAS, literal_table, stream_table

START = datetime(2024, 2, 21, 22)
EVENT_COLUMNS = (
    "seq received_at meta wiki change_type ns title user_name is_bot is_minor edit_comment "
    "old_bytes new_bytes parent_rev_id rev_id log_action move_target"
).split()


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return literal_table(spark, rows, SCHEMAS[name])


def write_rows(path: Path, name: str, rows: Iterable[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_gzip(path: Path, *lines: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return path


def set_age(path: Path, days: float) -> None:
    """Backdate a file's modification time. File stream sources process the oldest files first."""
    mtime = time.time() - days * 86400
    os.utime(path, (mtime, mtime))


class TableStreamSource:
    """A streaming source for a standard table. Each appended file becomes one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, name: str):
        self.spark, self.name = spark, name
        self.data_dir = str(folder / "data")
        self.job_dir = str(folder / "job")
        self._files = folder / "data" / f"{name}.parquet"
        self._files.mkdir(parents=True)

    def deliver(self, *batches: Iterable[tuple]) -> None:
        for rows in batches:
            file_no = len(list(self._files.iterdir()))
            write_rows(self._files / f"{file_no}.parquet", self.name, rows)
            set_age(self._files / f"{file_no}.parquet", days=1 - file_no / 100)

    def stream(self) -> DataFrame:
        return stream_table(self.spark, self.data_dir, self.name, batch_bytes=1)


def snapshot_files(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under `folder`, keyed by relative path."""
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def event(
    seq: int, minutes: float | None = 0, event_id: str | None = None, **overrides
) -> tuple:
    """Build a `change_events` row `minutes` after START, defaulting to an edit of page A."""
    row = {
        "seq": seq,
        "received_at": at(minutes or 0),
        "meta": {"id": event_id, "dt": None if minutes is None else at(minutes)},
        "wiki": "enwiki",
        "change_type": "edit",
        "title": "A",
        "user_name": "Ada",
    } | overrides
    return tuple(row.get(name) for name in EVENT_COLUMNS)


def records(*payloads: str | bytes | None, first: int = 0) -> list[tuple]:
    """Build `topic_records` rows with consecutive offsets starting at `first`."""
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    return [
        (0, offset, at(offset), payload)
        for offset, payload in enumerate(encoded, first)
    ]


def edit_json(title: object, **fields) -> str:
    return json.dumps({"type": "edit", "title": title, **fields})


TITLES = ["Hot page"] * 6 + [
    "Hot_page",
    "A",
    "a",
    "",
    " A",
    "Ｚ",
    "🌋 B",
    "é",
    "e\u0301",
    "C",
    None,
]
WIKIS = ["enwiki"] * 5 + ["dewiki", "dewiki", "", "../x", None]
USERS = ["Busy"] * 5 + ["Ada", "Bo", "Cy", "~guest", "🌋", "Ｚ", "", None]
BROKEN_JSON = [
    *[
        "",
        "  ",
        "7",
        "null",
        "[1]",
        '"edit"',
        "{bad",
        "{'title':'q'}",
        '{"title":"n","v":NaN}',
    ],
    *[
        '{"type":"edit"} x',
        '{"type":"edit"}{"type":"edit"}',
        '{"type":"edit"},0] x',
        '{"a":1,}',
    ],
    *[
        '{"type":"log","type":"edit","title":"x","title":"A"}',
        '{"type":"edit","Title":"U"}',
    ],
    '{"type":"edit","meta.dt":"flat","meta/id":"a","meta":{"id":"b"},"title":{"b":1,"a":5.0}}',
]


def generate_edge_case_events(rng: random.Random, count: int) -> list[tuple]:
    choice, rows = rng.choice, []
    for seq in rng.sample(range(-50, 10 * count), count):
        minutes = choice([-20000, -9000, 0, 0, 0, 0, 3000]) + choice(
            [5, 10]
        ) * rng.randrange(40)
        minutes += choice([0] * 9 + [1 / 60_000_000])
        rev_id = rng.randrange(count)
        overrides = {
            "received_at": at(
                minutes + choice([0, 0, 0.001, 1, 60, -60, 61, -0.00001, -61, 4000])
            ),
            "wiki": choice(WIKIS),
            "change_type": choice(
                ["edit"] * 9 + ["new", "log", "log", "categorize", "Edit", None]
            ),
            "title": choice(TITLES),
            "user_name": choice(USERS),
            "is_bot": choice([False, False, False, True, None]),
            "edit_comment": choice(
                ["", 'a "b",\r\nc\\', "/* Plot */ typo fix", " \x00", None]
            ),
            "old_bytes": choice([1, 1, 2, 2, 2**40, None]),
            "new_bytes": choice([1, 1, 2, 2, 2**40, None]),
            "rev_id": choice([rev_id] * 9 + [None]),
            "parent_rev_id": choice(
                [rev_id - 1] * 6 + [1, 1, 1, rev_id, rev_id + 1, None]
            ),
            "log_action": choice(["move", "move", "move", "delete", None]),
            "move_target": choice(TITLES),
        } | choice([{}] * 20 + [{"meta": None}])
        event_id = choice([f"id{rng.randrange(count)}"] * 4 + ["hot", "", None])
        rows.append(event(seq, choice([minutes] * 20 + [None]), event_id, **overrides))
    return rows


def _generate_edge_case_category_events(rng: random.Random, count: int) -> list[tuple]:
    choice = rng.choice
    suffixes = (
        ["filed here"] * 3
        + ["taken out"] * 2
        + [
            "filed here\n",
            "Filed here",
        ]
    )
    return [
        event(
            10**6 + n,
            choice([-30_000, -20_000, -9000, 0, 7000, None]),
            change_type="categorize",
            wiki=choice(WIKIS),
            title=choice(["Tides", "Mills", None]),
            edit_comment=f"[[{choice([*TITLES, 'a]] filed here', chr(10)])}]] {choice(suffixes)}",
        )
        for n in range(count)
    ]


def generate_edge_case_json(rng: random.Random, indent: int | None = None) -> str:
    choice = rng.choice
    if rng.random() < 0.2:
        return choice(BROKEN_JSON)
    times = [
        "01T09:00:00Z",
        "01T09:00:01Z",
        "01T10:00:00Z",
        "02T09:59:59Z",
        "01T24:00:00Z",
    ]
    meta = {
        "id": choice([f"id{rng.randrange(60)}"] * 5 + [5, "5", "", None]),
        "dt": choice(
            [f"2024-03-{choice(times)}"] * 6
            + ["2024-02-30T00:00:00Z", "2024-03-01", None]
        ),
    }
    fields = {
        "meta": choice([meta] * 9 + [{}, None, "withheld", [meta]]),
        "id": choice([1, 2**40, 1.5, None]),
        "type": choice(["edit"] * 6 + ["new", "Edit", ["edit"], None]),
        "wiki": choice(WIKIS + [7]),
        "title": choice(TITLES + [5, "5", 5.0, True, ["é", 2], "x" * 70]),
        "user": choice(USERS),
        "comment": choice(
            ["", " p ", 'a"b,c', "l1\nl2", "l1\r\nl2", "\r", "\\", "#c", None]
        ),
        "length": choice(
            [{"old": 5, "new": 2}, {"old": 1, "new": 3.0}, {"old": "1", "new": 3}, 4]
        ),
    }
    sampled_fields = {
        key: value for key, value in fields.items() if rng.random() < 0.92
    }
    return json.dumps(sampled_fields, ensure_ascii=choice([True, False]), indent=indent)


def generate_edge_case_records(rng: random.Random, count: int) -> list[tuple]:
    def generate_payload() -> bytes | None:
        utf8_payload = generate_edge_case_json(
            rng, rng.choice([None, None, 1])
        ).encode()
        return rng.choice(
            [utf8_payload] * 15 + [None, b'{"type":"edit","title":"\xff"}']
        )

    noon = datetime(2024, 3, 2, 12)
    return [
        (
            n % 3,
            n // 3,
            noon + timedelta(hours=rng.randrange(-3, 3)),
            generate_payload(),
        )
        for n in range(count)
    ]


def _generate_sse_capture(rng: random.Random) -> str:
    headers = ["event: message\n"] * 6 + [
        "",
        "event:\n",
        "event: error\n",
        "event:ping\n",
        ":ok\n",
    ]
    blocks = [rng.choice(["", ": remark", "id: 1", "data", "event: x\nevent\ndata:{}"])]
    for _ in range(rng.randrange(6)):
        lines = generate_edge_case_json(rng, rng.choice([None, None, 1])).split("\n")
        blocks.append(
            rng.choice(headers) + "\n".join(f"data: {line}" for line in lines)
        )
    text = rng.choice(["\n\n", "\n\n\n"]).join(blocks) + rng.choice(["", "\n", "\n\n"])
    return text.replace("\n", rng.choice(["\n", "\r\n"]))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    projects = ["en"] * 4 + ["en.m", "de", "EN", "zz", "lost", "", None]
    titles = [title and title.replace(" ", "_") for title in TITLES]
    titles += ["%C3%A9", "%c3%a9_", "100%", "%FF", "a+b", "%2541", "__", '"Q', "%-1"]
    days = [
        date(2024, 2, day) for day in (1, 2, 3, 8, 9, 14, 15, 16, 25, 26, 27, 28, 29)
    ] + [None]
    hours = [
        (2, 28, 3),
        (2, 29, 10),
        (3, 1, 9),
        (3, 1, 10),
        (3, 1, 11),
        (3, 2, 10),
        (3, 3, 0),
    ]
    files = [
        f"2024/{m:02}/{d:02}/pageviews-2024{m:02}{d:02}-{h:02}0000.gz"
        for m, d, h in hours
    ]
    files += [
        "2024/03/03/pageviews-20240302-230000.gz",
        "2024/03/01/pageviews-20240301-240000.gz",
        "2024/03/01/pageviews-20240230-100000.gz",
        "2024/03/01/pageviews-20240301-040000.gz.tmp",
        "2024/03/01/old 240301+%41.gz",
        "2024/03/01/nested/pageviews-20240301-100000.gz",
        "12345678/a=b/pageviews-latest.gz",
        "pageviews-20240310-020000.gz",
        "2024/03/01/_20240301 [1].gz",
        "2024/03/02/.{a,b}.gz",
        "2024/03/02/[a]*.gz",
        "_old,1/.older/pageviews-20240311-020000.gz",
    ]
    counts = [
        "1",
        "2",
        "3",
        "+4",
        "007",
        "0",
        "-1",
        str(2**33),
        "1.5",
        "x",
        "9" * 20,
        "5\t",
    ]

    def generate_dump_line() -> str:
        fields = [
            choice(projects) or "",
            choice(titles) or "",
            choice(counts),
            "0",
            "extra",
        ]
        line = " ".join(fields[: choice([4] * 9 + [1, 2, 3, 5])])
        return choice([line] * 20 + ["", "  ", "\t", "en\tA\t1\t0", "\x00 A\x00 ５ 0"])

    today = date(2024, 3, 2)
    date_args = [
        None,
        "",
        "2024-03-01",
        "2024-03-03",
        "2024-02-28",
        "2024-02-30",
        "2024-3-1",
    ]
    date_args += ["1500-02-28", "2024-03-01\n"]
    return {
        "pageviews": [
            (
                choice(days),
                choice(projects),
                choice(titles),
                choice([1, 1, 2, 3, 2**33, 0, -1, None]),
            )
            for _ in range(1500)
        ],
        "dump_lines": [(choice(files), generate_dump_line()) for _ in range(900)]
        + [("2024/03/04/pageviews-20240304-000000.gz", " ")]
        + [("2024/03/01/pageviews-20240301-080000.gz", "\ufeffen A 1 0")] * 2,
        "landed_files": [
            (files[0], 0, START),
            (files[1], 9, START),
            (f"{files[2]}.tmp", 9, START),
        ],
        "run_requests": [
            (
                n,
                choice(["fetch", "load"]),
                choice(date_args),
                choice([True, False, None]),
                today,
            )
            for n in range(40)
        ],
        "wiki_sites": [
            ("en", "enwiki", "en", "wiki", False),
            ("en.m", "enwiki", "en", "wiki", True),
            ("de", "dewiki", None, "wiki", None),
            ("lost", None, "xx", None, False),
        ],
        "feed_captures": [(n, at(n), _generate_sse_capture(rng)) for n in range(80)],
        "topic_records": (topic_rows := generate_edge_case_records(rng, 300)),
        "archive_lines": [
            (seq, generate_edge_case_json(rng)) for seq in rng.sample(range(10**6), 300)
        ],
        "change_events": generate_edge_case_events(rng, 1500)
        + _generate_edge_case_category_events(rng, 200),
        "dead_letter_repairs": [
            (
                n,
                at(choice([0, 0, 1, 20_000])),
                choice([partition, partition, None]),
                offset,
                payload,
            )
            for n, ((partition, offset, _, _), (*_, payload)) in enumerate(
                zip(
                    rng.choices(topic_rows, k=400), generate_edge_case_records(rng, 400)
                )
            )
        ],
    }
