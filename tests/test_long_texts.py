"""Tests that 1 MB strings aren't truncated, using synthetic single- and multi-byte text."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from pagetide.functions.comments import comment_words
from pagetide.plans.catalog import all_plans, sql_of
from tests import samples
from tests.comparison import assert_matches_sql, assert_rows

LONG_TEXT = "a\N{GOTHIC LETTER AHSA}é" * 150_000


@pytest.fixture(scope="module")
def long_dir(spark, tmp_path_factory):
    titles = [LONG_TEXT + suffix for suffix in ("x", "x", "%79", "y")]
    events = [
        json.dumps({"type": "edit", "title": t}, ensure_ascii=False) for t in titles
    ]
    file_path = "2024/03/01/pageviews-20240301-100000.gz"
    return samples.write_tables(
        tmp_path_factory.mktemp("long"),
        pageviews=[(date(2024, 2, 1), "en", title, 1) for title in titles],
        dump_lines=[(file_path, f"en {title} 1 0") for title in titles],
        feed_captures=[
            (1, samples.START, "".join(f"data: {event}\n\n" for event in events))
        ],
        topic_records=samples.records(*events),
        archive_lines=list(enumerate(events)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_daily_pageviews",
        "canonical_title_views",
        "feed_to_edit_report",
        "stream_edit_csv",
        "top_edited_titles",
    ],
)
def test_long_titles_differing_only_by_suffix_match_reference_sql(
    spark, long_dir, name
):
    plan = all_plans()[name]
    assert_matches_sql(plan(spark, long_dir), sql_of(plan), long_dir)


def test_comment_words_includes_last_word_of_long_comment(spark):
    words = comment_words(F.lit(f"{LONG_TEXT} End"))
    assert_rows(
        spark.range(1).select(F.size(words), F.element_at(words, -1)), [(2, "end")]
    )
