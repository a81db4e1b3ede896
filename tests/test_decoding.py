"""Tests for parsing dump lines, JSON, SSE frames, dates and titles. Invalid input is synthetic."""

import json
import re
import unicodedata
from datetime import date, datetime
from urllib.parse import unquote

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetide.errors import InvalidDateError
from pagetide.functions import dates, dumps
from pagetide.functions.json_fields import (
    field_exists,
    field_integer,
    field_text,
    field_value,
    variant_type,
)
from pagetide.functions.titles import canonical_title
from pagetide.operators.decoding import (
    decode_dump_lines,
    decode_feed,
    decode_json,
    decode_records,
)
from pagetide.sources.tables import literal_table
from tests import samples
from tests.comparison import assert_rows

TEXT_COLUMN = "line_text"
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def texts(spark, values):
    return literal_table(spark, [(value,) for value in values], f"{TEXT_COLUMN} string")


def evaluate(spark, column_fn, values) -> dict:
    return dict(
        texts(spark, values)
        .select(TEXT_COLUMN, column_fn(F.col(TEXT_COLUMN)))
        .collect()
    )


def text_lists_strategy(tokens: list[str]):
    """Return a strategy for lists of unique strings built by concatenating the given tokens."""
    text_strategy = st.lists(st.sampled_from(tokens), max_size=12).map("".join)
    return st.lists(text_strategy, min_size=40, max_size=80, unique=True)


def test_decode_dump_lines(spark):
    expected = {
        "en A 5 0": ("en", "A", 5, 0),
        'en "Q" 2 0': ("en", '"Q"', 2, 0),
        'en "Open 3 0': ("en", '"Open', 3, 0),
        "en A\\ +007 -1": ("en", "A\\", 7, -1),
        "de Short": ("de", "Short", None, None),
        "de Bad x 0": ("de", "Bad", None, 0),
        "fr Extra 1 0 9": ("fr", "Extra", 1, 0),
        " NoProject 1 0": (None, "NoProject", 1, 0),
        "en  7 0": ("en", None, 7, 0),
        f"en Big {2**63} {2**63 - 1}": ("en", "Big", None, 2**63 - 1),
        "en Tab 5\t 1.0": ("en", "Tab", None, None),
        "\t": ("\t", None, None, None),
    }
    assert_rows(
        decode_dump_lines(texts(spark, [*expected, "", "   "])), expected.values()
    )


def test_parses_date_and_hour_from_filename(spark):
    expected = {
        "pageviews-20240310-020000.gz": (date(2024, 3, 10), datetime(2024, 3, 10, 2)),
        "pageviews-20240301-240000.gz": (date(2024, 3, 1), None),
        "pageviews-20240301-100000.gz\n": (date(2024, 3, 1), None),
        "pageviews-20240230-100000.gz": (None, None),
        "00000101-20240301.gz": (None, None),
        "pageviews-latest.gz": (None, None),
    }

    def parse_date_and_hour(filename):
        return F.struct(
            dumps.parse_filename_date(filename), dumps.parse_filename_hour(filename)
        )

    assert evaluate(spark, parse_date_and_hour, expected) == expected


def test_date_parsing_is_strict_in_python_and_spark(spark):
    invalid = [
        "2024-3-1",
        " 2024-03-01",
        "20240301",
        "2023-02-29",
        "2024-03-01T00",
        "0000-01-01",
    ]
    for text in invalid:
        with pytest.raises(InvalidDateError):
            dates.parse_day(text)
    assert dates.parse_day("2024-02-29") == date(2024, 2, 29)
    parsed = evaluate(spark, dates.strict_date, [*invalid, "2024-02-29"])
    assert parsed == dict.fromkeys(invalid) | {"2024-02-29": date(2024, 2, 29)}


def test_time_arithmetic_ignores_daylight_saving(spark):
    times = [
        datetime(2024, 3, 10, 2, 44, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    df = literal_table(spark, [(t,) for t in times], "t timestamp_ntz")
    ts = F.col("t")
    assert_rows(
        df.select(
            dates.from_epoch_micros(dates.epoch_micros(ts)), dates.floor_time(ts, 15)
        ),
        zip(times, [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 45)]),
    )


def test_extracts_json_fields_as_text(spark):
    expected = {
        '{"title":"A"}': (True, "A"),
        '{"title":null}': (True, None),
        '{"Title":"A"}': (False, "missing"),
        '{"title":5}': (True, "5"),
        '{"title":5.0}': (True, "5.0"),
        '{"title":{"b": 1, "a": ["\\u00e9", null]}}': (True, '{"b":1,"a":["é",null]}'),
        '{"title":"a","title":"b"}': (True, "b"),
        '{"title":[1],"title":[2]}': (True, "[2]"),
        '["title"]': (False, "missing"),
    }
    events_df = decode_json(texts(spark, expected), F.col(TEXT_COLUMN))
    fields = F.struct(field_exists("title"), field_text("title", if_missing="missing"))
    assert dict(events_df.select(TEXT_COLUMN, fields).collect()) == expected


def test_json_keys_match_literally_and_integers_are_not_coerced(spark):
    event = '{"a.b":"flat","a":{"b":"nested"},"it\'s?":1,"n":2.0,"m":"3"}'
    fields = [
        field_text("a.b"),
        field_text("a", "b"),
        *map(field_integer, ["it's?", "n", "m"]),
    ]
    decoded_df = decode_json(texts(spark, [event]), F.col(TEXT_COLUMN))
    assert_rows(decoded_df.select(*fields), [("flat", "nested", 1, None, None)])


def reference_json_defect(text: str) -> str | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return "bad_json"
    return None if isinstance(value, dict) else "not_object"


@few_examples
@given(
    values=text_lists_strategy(
        ['{"a":1}', "{}", "[", "]", ",", "0", '"', " ", "\n", "NaN", "null", "'"]
    )
)
@example(
    values=[
        *samples.BROKEN_JSON,
        ' \t{"a":1}\r\n',
        '\ufeff{"a":1}',
        '{"a":"\t"}',
        "1,2",
    ]
)
def test_json_validation_matches_strict_parser(spark, values):
    decoded_df = decode_json(texts(spark, values), F.col(TEXT_COLUMN))
    assert_rows(
        decoded_df.select(TEXT_COLUMN, "defect"),
        [(v, reference_json_defect(v)) for v in values],
    )


def test_decode_records_classifies_invalid_payloads(spark):
    payloads = [None, b"", b'"\xff"', b'"\xed\xa0\x80"', " ", "7", "{\n}"]
    decoded_df = decode_records(
        samples.table(spark, "topic_records", samples.records(*payloads))
    )
    defects = [
        "no_payload",
        "no_payload",
        "bad_utf8",
        "bad_utf8",
        "bad_json",
        "not_object",
        None,
    ]
    assert_rows(decoded_df.select("record_offset", "defect"), enumerate(defects))


def reference_sse_frames(text: str):
    event_name, data_lines = "", []
    for line in [*re.split(r"\r?\n", text), ""]:
        field, _, value = line.partition(":")
        if field == "event":
            event_name = value.removeprefix(" ")
        elif field == "data":
            data_lines.append(value.removeprefix(" "))
        elif not line:
            if data_lines:
                yield event_name or "message", "\n".join(data_lines)
            event_name, data_lines = "", []


@few_examples
@given(
    values=text_lists_strategy(
        ["data", "\ndata:", "\nevent:", ":", " ", "x", "\n", "\n\n", "\r\n", "\r"]
    )
)
@example(values=["event: a\nevent\ndata:  b c\ndata\n\n\n:data\n\ndatax\n\ndata:d"])
def test_sse_frames_match_reference_parser(spark, values):
    captures_df = texts(spark, values).withColumn("feed_text", F.col(TEXT_COLUMN))
    assert_rows(
        decode_feed(captures_df).select(
            TEXT_COLUMN, "frame_no", "frame_name", "frame_data"
        ),
        [
            (v, n, *frame)
            for v in values
            for n, frame in enumerate(reference_sse_frames(v), 1)
        ],
    )


def reference_canonical_title(title: str) -> str:
    try:
        if not re.search("%(?![0-9A-Fa-f]{2})", title):
            title = unquote(title, errors="strict")
    except UnicodeDecodeError:
        pass
    return re.sub("[ _]+", "_", unicodedata.normalize("NFC", title)).strip("_")


@few_examples
@given(
    values=text_lists_strategy(
        ["%", "%20", "%c3", "%A9", "%25", "%EF%BF%BD", "e", "\u0301", "_", " ", "+"]
    )
)
@example(
    values=[
        "%-0",
        "%+1",
        "\ufffd%20x",
        "\ufffd%FF",
        "%ED%A0%80",
        "%2541",
        "\N{OHM SIGN}",
    ]
)
def test_canonical_titles_match_standard_library(spark, values):
    assert evaluate(spark, canonical_title, values) == {
        v: reference_canonical_title(v) for v in values
    }


OVERSIZED_JSON = {
    "number": "9" * 5000,
    "nested arrays": "[" * 100_000 + "]" * 100_000,
    "nested objects": '{"a":' * 1000 + "0" + "}" * 1000,
    "deepest variant": '{"a":' * 997 + "0" + "}" * 997,
    "key": '{"' + 'k\\"🌋' * 20_000 + '" : 0}',
    "string": '"' + "s" * 20_000_001 + '"',
}


@pytest.mark.parametrize("kind", OVERSIZED_JSON)
def test_oversized_json_is_accepted_unless_malformed(spark, kind):
    def make_event(title: str) -> str:
        return f'{{"extra": {OVERSIZED_JSON[kind]}, "title": {title}}}'

    malformed = [
        make_event("NaN"),
        make_event("'A'"),
        make_event("1,"),
        make_event("1") + "x",
        make_event("1")[:-1],
    ]
    malformed += [make_event("1") + ",2", make_event("1") + ',"b":2']
    decoded_df = decode_json(
        texts(spark, [make_event('"A"'), make_event("[5.0]"), *malformed]),
        F.col(TEXT_COLUMN),
    )
    assert_rows(
        decoded_df.select("defect", field_text("title"), variant_type(field_value())),
        [(None, "A", "OBJECT"), (None, "[5.0]", "OBJECT")]
        + [("bad_json", None, None)] * 7,
    )
