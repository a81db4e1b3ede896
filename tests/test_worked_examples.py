"""Test each report against small synthetic inputs with hand-computed expected results.

The inputs cover edge cases: ties, null grouping keys, missing dates and boundary values.
"""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pagetide.analytics.delivery import reconcile_deliveries
from pagetide.operators.decoding import decode_records
from pagetide.plans.catalog import all_plans
from tests import samples
from tests.comparison import assert_rows
from tests.samples import at, edit_json, event, records

PLANS = all_plans()
SITES = [
    ("en", "enwiki", "en", "wiki", False),
    ("en.m", "enwiki", "en", "wiki", True),
    ("de", "dewiki", None, "wiki", False),
]
# In minutes. Sample events start on February 21 at 22:00, so midnight is at offset 120.
MIDNIGHT, DAY = 120, 24 * 60


def feb(day: int) -> date:
    return date(2024, 2, day)


def views(*lines: str) -> list[tuple]:
    """Build `pageviews` rows from "day project title count" lines.

    Also appends invalid rows that every report must filter out.
    """
    rows = [(feb(int(d)), p, t, int(n)) for d, p, t, n in map(str.split, lines)]
    invalid_rows = [
        (feb(20), "en", "A", 0),
        (feb(20), "en", "A", -5),
        (feb(20), None, "A", 9),
    ]
    return rows + invalid_rows + [(feb(20), "en", None, 9), (None, "en", "A", 9)]


def dump(date_hour: str, *lines: str) -> list[tuple]:
    return [(f"any/folder/pageviews-{date_hour}0000.gz", line) for line in lines]


def timed(event_id: str, time: str, title: str = "A", **fields) -> str:
    return edit_json(title, meta={"id": event_id, "dt": f"2024-03-{time}Z"}, **fields)


def feed(*payloads: str) -> list[tuple]:
    return [(1, at(0), "".join(f"data: {payload}\n\n" for payload in payloads))]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: PLANS[name](
        spark, samples.write_tables(tmp_path, **tables)
    )


def test_top_viewed_pages(report):
    tied = [f"1 en {title} 1" for title in "aJIHGFEDCB"]
    result = report(
        "top_viewed_pages", pageviews=views("1 en Z 1", "1 en Z 1", *tied, "1 EN Z 7")
    )
    ranked_ties = [
        (feb(1), "en", n, title, 1) for n, title in enumerate("BCDEFGHIJ", start=2)
    ]
    assert_rows(
        result, [(feb(1), "en", 1, "Z", 2), *ranked_ties, (feb(1), "EN", 1, "Z", 7)]
    )


def test_project_daily_traffic(report):
    rows = views(
        "1 en A 1",
        "1 en A 2",
        "1 de A 1",
        "2 en A 1",
        "2 en B 4",
        "7 en A 10",
        "8 en A 2",
    )
    assert_rows(
        report("project_daily_traffic", pageviews=rows),
        [
            ("de", feb(1), 1, 1, 0.25, None, 1),
            ("en", feb(1), 3, 1, 0.75, None, 3),
            ("en", feb(2), 5, 2, 1.0, 2, 8),
            ("en", feb(7), 10, 1, 1.0, None, 18),
            ("en", feb(8), 2, 1, 1.0, -8, 17),
        ],
    )


def test_site_traffic_rollup(report):
    rows = views("1 en A 1", "2 en.m A 2", "1 de B 4", "1 unlisted A 8")
    assert_rows(
        report("site_traffic_rollup", pageviews=rows, wiki_sites=SITES),
        [
            (3, "wiki", "en", False, 1, 1),
            (3, "wiki", "en", True, 2, 1),
            (3, "wiki", None, False, 4, 1),
            (3, None, None, None, 8, 1),
            (2, "wiki", "en", None, 3, 1),
            (2, "wiki", None, None, 4, 1),
            (2, None, None, None, 8, 1),
            (1, "wiki", None, None, 7, 2),
            (1, None, None, None, 8, 1),
            (0, None, None, None, 15, 2),
        ],
    )


def test_hourly_page_series(report):
    lines = dump("20240201-00", "en A 1 0") + dump(
        "20240201-02", "en A 2 0", "en A 2 0", "en B 0 0"
    )
    lines += dump("20240201-23", "en A 4 0") + dump("20240201-24", "en A 9 0")
    series = "1,0,4," + "0," * 20 + "4"
    assert_rows(
        report("hourly_page_series", dump_lines=lines),
        [(feb(1), "en", "A", series, 9, 2)],
    )


def test_trending_viewed_pages(report):
    rows = views("1 en A 70", "7 en C 99", "8 en A 30", "8 de B 10", "9 en A 5")
    assert_rows(
        report("trending_viewed_pages", pageviews=rows),
        [
            (feb(8), 1, "de", "B", 10, 0, 2.0),
            (feb(8), 2, "en", "A", 30, 70, 2.0),
            (feb(9), 1, "en", "A", 5, 30, 1.05),
        ],
    )


def test_page_trend_slopes(report):
    rows = views(
        "1 en Flat 7",
        "2 en Flat 7",
        "4 en Flat 7",
        "2 en Up 3",
        "4 en Up 9",
        "1 en Down 21",
    )
    expected = [
        ("en", "Flat", 7.0, 0.0),
        ("en", "Up", 4.0, 3.0),
        ("en", "Down", 7.0, -6.0),
    ]
    assert_rows(report("page_trend_slopes", pageviews=rows), expected)


def test_page_view_streaks(report):
    rows = views(
        "1 en A 9",
        "3 en A 1",
        "4 en A 2",
        "4 en A 2",
        "18 en A 8",
        "19 en A 8",
        "21 en A 1",
    )
    assert_rows(
        report("page_view_streaks", pageviews=rows), [("en", "A", 4, feb(3), 2, 5)]
    )


def test_page_view_streaks_handles_duplicates_empty_strings_and_pre_epoch_dates(report):
    days = [date(1970, 1, 3), date(1970, 1, 1), date(1969, 12, 31)]
    rows = 2 * [(day, "", "", 1) for day in days] + [
        (date(1970, 1, 2), "", "", None),
        *views(),
    ]
    assert_rows(
        report("page_view_streaks", pageviews=rows), [("", "", 2, days[-1], 2, 4)]
    )


def test_daily_page_turnover(report):
    rows = views(
        "1 en A 1",
        "1 en B 1",
        "2 en A 1",
        "2 en A 1",
        "2 en C 1",
        "4 en A 1",
        "4 de A 1",
    )
    expected = [
        ("en", feb(1), 2, 0, 0, 0),
        ("en", feb(2), 1, 1, 0, 1),
        ("en", feb(4), 0, 0, 1, 0),
    ]
    assert_rows(
        report("daily_page_turnover", pageviews=rows),
        [*expected, ("de", feb(4), 1, 0, 0, 0)],
    )


def test_view_concentration(report):
    rows = views("1 en A 25", "2 en A 25", "1 en B 40", "1 en C 10")
    rows += [(feb(1), "de", f"P{n}", 1) for n in range(101)]
    expected = [("en", 3, 100, 1, 2, 0.5), ("de", 101, 101, 51, 91, 2 / 101)]
    assert_rows(report("view_concentration", pageviews=rows), expected)


def test_daily_top_edited_pages(report):
    events = [
        event(1, 0, "x", is_bot=True),
        event(2, 9, "x", title="Z"),
        event(3, 0, "x"),
    ]
    events += [
        event(4, 0, user_name=None),
        event(5, MIDNIGHT),
        event(6, MIDNIGHT, user_name="Bo"),
    ]
    expected = [
        (feb(21), 1, "Z", 1, 1),
        (feb(21), 2, "A", 1, 0),
        (feb(22), 1, "A", 2, 2),
    ]
    assert_rows(
        report("daily_top_edited_pages", change_events=events).drop("wiki"), expected
    )


def test_wiki_daily_activity(report):
    events = [
        event(1, old_bytes=1, new_bytes=8, is_bot=True),
        event(2, old_bytes=5, new_bytes=2),
    ]
    events += [event(3, new_bytes=99, user_name=None), event(4, user_name="Bo")]
    events += [
        event(5, change_type="new", old_bytes=0, new_bytes=50),
        event(6, change_type="Edit"),
    ]
    events += [
        event(7, None, wiki=None, change_type=None),
        event(8, None, wiki=None, change_type="log"),
    ]
    assert_rows(
        report("wiki_daily_activity", change_events=events),
        [
            ("enwiki", feb(21), 4, 1, 0, 0, 1, 2, 0.25, 7, 3),
            (None, None, 0, 0, 0, 1, 1, 0, None, 0, 0),
        ],
    )


def test_page_size_history(report):
    sizes = [(3, 10), (0, 10), (1, 99), (1, 10), (2, 20), (4, None)]
    events = [
        event(seq, minute, new_bytes=size) for seq, (minute, size) in enumerate(sizes)
    ]
    assert_rows(
        report("page_size_history", change_events=events).drop("wiki", "title"),
        [(1, 10, at(0), at(2)), (2, 20, at(2), at(3)), (3, 10, at(3), None)],
    )


def test_editor_retention(report):
    monday = MIDNIGHT + 4 * DAY
    events = [
        event(1, 0),
        event(2, monday + 7 * DAY, wiki="dewiki"),
        event(3, monday, is_bot=True),
    ]
    events += [
        event(4, monday - 0.01, user_name="Bo"),
        event(5, monday, user_name="Cy"),
    ]
    assert_rows(
        report("editor_retention", change_events=events),
        [(feb(19), 0, 2, 2, 1.0), (feb(19), 2, 1, 2, 0.5), (feb(26), 0, 1, 1, 1.0)],
    )


def test_cross_wiki_titles(report):
    events = [
        event(1, 9),
        event(2, 5, wiki="frwiki"),
        event(3, 5),
        event(4, MIDNIGHT, wiki="dewiki"),
    ]
    events += [event(5, 0, title="a", wiki="dewiki"), event(6, 0, title="a", wiki=None)]
    expected = [(feb(21), "A", 2, 3, at(5), "frwiki")]
    assert_rows(report("cross_wiki_titles", change_events=events), expected)


def test_edits_versus_views(report):
    events = [
        event(1, title="A b"),
        event(2, title="A b"),
        event(3, title="A b", wiki="unlisted"),
    ]
    rows = views(
        "19 en A_b 1", "21 en A_b 2", "21 en.m A_b 4", "21 de A_b 8", "22 en A_b 16"
    )
    assert_rows(
        report(
            "edits_versus_views", change_events=events, pageviews=rows, wiki_sites=SITES
        ),
        [
            ("enwiki", "A b", feb(21), 2, 0, 6, 16),
            ("unlisted", "A b", feb(21), 1, 0, 0, 0),
        ],
    )


def test_popular_unedited_pages(report):
    events = [event(1, None, title="A b"), event(2, title="C", change_type="new")]
    rows = views(
        "1 en A_b 9",
        "1 de A_b 1",
        "1 en C 1",
        "2 en.m C 1",
        "1 en B 2",
        "1 unlisted D 9",
    )
    assert_rows(
        report(
            "popular_unedited_pages",
            change_events=events,
            pageviews=rows,
            wiki_sites=SITES,
        ),
        [("enwiki", 1, "B", 2), ("enwiki", 2, "C", 2), ("dewiki", 1, "A_b", 1)],
    )


def test_views_by_revision(report):
    times = ["01T01:00:00", "01T01:00:00", "01T02:00:01", "01T09:00:00"]
    archive = enumerate(timed("x", time, "A b", wiki="enwiki") for time in times)
    lines = [
        row
        for hour in range(4)
        for row in dump(f"20240301-0{hour}", f"en A_b {2**hour} 0")
    ]
    lines += dump("20240301-01", "en.m A_b 16 0")
    result = report(
        "views_by_revision", archive_lines=archive, dump_lines=lines, wiki_sites=SITES
    )
    assert_rows(
        result.drop("wiki"),
        [
            (1, "A b", datetime(2024, 3, 1, 1), 22, 2),
            (2, "A b", datetime(2024, 3, 1, 2, 0, 1), 8, 1),
        ],
    )


def test_category_daily_views(report):
    category_changes = [
        (0, "Tides", "[[A b]] filed here"),
        (0, "Tides", "[[Unread]] taken out"),
        (0, "Tides", "[[Unread]] filed here"),
        (0, "Tides", "[[C]] filed here, twice"),
        (0, "Tides", "[[]] filed here"),
        (MIDNIGHT, "Tides", "[[A_b]] filed here"),
        (MIDNIGHT, "Tides", "[[C]] filed here"),
        (MIDNIGHT, "Mills", "[[C]] filed here"),
        (MIDNIGHT + 2 * DAY - 1, "Tides", "[[A b]] taken out"),
    ]
    events = [
        event(
            seq, minute, change_type="categorize", title=category, edit_comment=comment
        )
        for seq, (minute, category, comment) in enumerate(category_changes)
    ]
    rows = views(
        "20 en A_b 1", "21 en A_b 2", "21 en.m A_b 4", "21 en C 8", "22 en A_b 16"
    )
    rows += views("22 en C 32", "22 de C 64", "23 en A_b 128", "25 en C 256")
    result = report(
        "category_daily_views", change_events=events, pageviews=rows, wiki_sites=SITES
    )
    assert_rows(
        result.drop("wiki"),
        [
            ("Tides", feb(21), 2, 1, 6),
            ("Tides", feb(22), 3, 2, 48),
            ("Tides", feb(25), 2, 1, 256),
            ("Mills", feb(22), 1, 1, 32),
            ("Mills", feb(25), 1, 1, 256),
        ],
    )


def test_event_field_census(report):
    payloads = [
        '{"a": 1, "a": null}',
        '{"A": [{"b": 1}]}',
        '{"a": {"b": {"c": 1}}}',
        '{"a": null}',
    ]
    assert_rows(
        report("event_field_census", topic_records=records(*payloads, "[]", "{")),
        [
            ("a", "null", 2, 0.5, at(0), at(3)),
            ("A", "array", 1, 0.25, at(1), at(1)),
            ("a", "object", 1, 0.25, at(2), at(2)),
            ("a/b", "object", 1, 0.25, at(2), at(2)),
        ],
    )


def test_delivery_reconciliation(report):
    ok, lost, duplicated, not_in_feed = (
        timed(key, "02T00:00:00") for key in ("f", "l", "t", "u")
    )
    too_early = timed("e", "01T23:59:59")
    result = report(
        "delivery_reconciliation",
        feed_captures=feed(ok, lost, duplicated),
        topic_records=records(ok, duplicated, not_in_feed, too_early),
        archive_lines=enumerate([ok, duplicated, duplicated, not_in_feed, too_early]),
    )
    expected = [
        ("l", 1, 0, 0, "lost"),
        ("t", 1, 1, 2, "repeated"),
        ("u", 0, 1, 1, "upstream_mismatch"),
    ]
    assert_rows(result, expected)


def test_reconcile_deliveries_detects_lost_and_duplicate_records(spark):
    a = edit_json("A")
    b = edit_json("B")
    log = json.dumps({"type": "log"})
    sent, received = (
        decode_records(samples.table(spark, "topic_records", records(*payloads)))
        for payloads in ([a, b, log, log], [a, a, log, log])
    )
    assert_rows(
        reconcile_deliveries(sent, received),
        [("edit", 2, 2, 1, 1), ("log", 2, 2, 0, 0)],
    )


def test_arrival_lag_profile(report):
    def make_event(seq: int, minute: int, lag_micros: int) -> tuple:
        received_at = at(minute) + timedelta(microseconds=lag_micros)
        return event(seq, minute, wiki=None, received_at=received_at)

    events = [
        make_event(1, 5, -1),
        make_event(2, 5, 999),
        make_event(3, 4, 3_600_000_999),
    ]
    events += [make_event(4, 6, 3_600_001_000), event(5, None)]
    expected = [(None, 4, 1, 1, 1, 0, 3_600_001, 3_600_001)]
    assert_rows(report("arrival_lag_profile", change_events=events), expected)


def test_feed_outages(report):
    event_and_arrival_minutes = [
        (5, 0),
        (0, 10),
        (5, 10),
        (9, 21),
        (10, 11),
        (None, 21),
    ]
    events = [
        event(n, m, received_at=at(r))
        for n, (m, r) in enumerate(event_and_arrival_minutes)
    ]
    assert_rows(
        report("feed_outages", change_events=events),
        [
            (1, at(0), at(10), 600_000, 2),
            (2, at(11), at(21), 600_000, 0),
            (3, at(10), at(11), 60_000, 0),
        ],
    )


def test_load_completeness(report):
    def make_landed_file(day: int, hour: int) -> tuple:
        tmp_suffix = ".tmp" if (day, hour) == (2, 23) else ""
        path = f"2024/02/0{day}/pageviews-2024020{day}-{hour:02}0000.gz{tmp_suffix}"
        return path, 0 if (day, hour) == (2, 0) else 1, at(0)

    files = [make_landed_file(day, hour) for day in (1, 2, 3) for hour in range(24)]
    rows = [(feb(1), None, None, None), (feb(2), "en", "A", 1), (feb(2), "EN", "A", 0)]
    result = report("load_completeness", landed_files=files, pageviews=rows)
    assert result.count() == 29
    assert_rows(
        result.filter(F.col("hours_present") > 0),
        [
            (feb(1), 24, "", 1, 0, "complete"),
            (feb(2), 22, "00,23", 2, 2, "partial"),
            (feb(3), 24, "", 0, 0, "not_loaded"),
        ],
    )


def test_reload_diff(report):
    rows = views("1 en Same 3", "1 en Changed 1", "1 en Removed 1", "2 en Undumped 1")
    lines = dump(
        "20240201-00", "en Same 1 0", "en Changed 2 0", "en Added 1 0", "en Removed 0 0"
    )
    lines += dump("20240201-01", "en Same 2 0") + dump("20240220-00", "en Unloaded 1 0")
    assert_rows(
        report("reload_diff", pageviews=rows, dump_lines=lines).drop(
            "view_date", "project"
        ),
        [
            ("Changed", 1, 2, "changed"),
            ("Added", None, 1, "added"),
            ("Removed", 1, None, "removed"),
        ],
    )


def test_edit_progress_log(report):
    topic_records = [
        (1, 5, at(0), edit_json(None, meta={"id": None}).encode()),
        (0, 9, at(0), b'{"type": "edit", "meta": 3}'),
        (0, 1, at(1), edit_json("", meta={"id": 7}).encode()),
        (0, 2, at(0), b'{"type": "Edit"}'),
    ]
    expected = [(0, 9, 1, "N/A", "N/A"), (1, 5, 2, None, None), (0, 1, 3, "7", "")]
    assert_rows(report("edit_progress_log", topic_records=topic_records), expected)


def test_export_events_ndjson(report):
    comment = 'a "quote",\r\na \\ and 🌋'
    events = [
        event(1, -30 * DAY - 1e-7, "x", edit_comment=comment),
        event(2, meta=None, title=""),
    ]
    expected = [
        (1, "x", at(-30 * DAY - 1e-7), "A", comment, 9),
        (2, None, None, "", None, 11),
    ]
    assert_rows(report("export_events_ndjson", change_events=events), expected)


def test_stream_wiki_relay(report):
    lines = ['{"wiki": "enwiki"}'] * 2 + [
        timed("x", "", 5, wiki="enwiki"),
        '{"wiki": "ENWIKI"}',
    ]
    captures = feed(
        *lines, '{"wiki": "enwiki", "meta": null}', '{"wiki": "enwiki"}\nevent: error'
    )
    expected = [(None, None, None), (None, None, None), ("x", "edit", "5")]
    assert_rows(report("stream_wiki_relay", feed_captures=captures), expected)


def test_stream_trending_pages(report):
    events = [event(1, 45, title="Z"), event(2, 14.99), event(3, 60, title="Z")]
    result = report("stream_trending_pages", change_events=events).drop("wiki")
    only_a = [(at(minute), 1, "A", 1) for minute in (-45, -30, -15)]
    only_z = [(at(minute), 1, "Z", 2) for minute in (15, 30, 45)] + [
        (at(60), 1, "Z", 1)
    ]
    assert_rows(result, [*only_a, (at(0), 1, "Z", 1), (at(0), 2, "A", 1), *only_z])
