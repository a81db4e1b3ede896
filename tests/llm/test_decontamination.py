"""Benchmark decontamination tests against brute-force and SQL references, using synthetic data."""

import random

import pytest
from pyspark.sql import functions as F

from pagetide.llm import decontamination, plans
from pagetide.llm.decontamination import (
    remove_contaminated_documents,
    remove_contaminated_spans,
    with_contamination,
)
from pagetide.sources.tables import literal_table
from tests.comparison import assert_rows
from tests.llm import corpus
from tests.llm.corpus import documents, reference_tokenize


def benchmark(spark, rows):
    return literal_table(spark, rows, "item_id bigint, text string")


def brute_force_contamination(text, items, window_words):
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        n = min(window_words, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n])
            for i in range(len(item_words) - n + 1)
            if item_words
        }
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return words, hit_positions, sorted(matched_ids - {None})


@pytest.mark.parametrize("strain", ["none", "parts and segments", "colliding hashes"])
def test_random_texts_match_brute_force(spark, monkeypatch, strain):
    if strain == "parts and segments":
        monkeypatch.setattr(decontamination, "MAX_WINDOW_SET_BYTES", 2000)
        monkeypatch.setattr(decontamination, "_SEGMENT_WORDS", 3)
    if strain == "colliding hashes":
        monkeypatch.setattr(
            decontamination, "_window_hash", lambda lengths: F.col("length") % 2
        )
    rng = random.Random(0)

    def generate_text(max_words: int) -> str:
        words = rng.choices(
            ["a", "B", "b", "é", "É", "7", "ab"], k=rng.randint(0, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(n % 9, generate_text(12)) for n in range(12)] + [
        (None, "7 7"),
        (20, None),
        (21, "?"),
    ]
    rows = [(n, generate_text(40)) for n in range(150)] + [
        (None, "7 7"),
        (None, "x"),
        (0, "7 7"),
        (1, None),
    ]
    docs_df = documents(spark, rows + rows[:3])
    benchmark_df = benchmark(spark, items)
    annotated_rows = with_contamination(docs_df, benchmark_df, 4).collect()
    assert (
        len(annotated_rows) == len(rows) + 3
        and 20 < sum(row.n_hit > 0 for row in annotated_rows) < 150
    )
    for row in annotated_rows:
        words, hit_positions, matched_ids = brute_force_contamination(
            row.text, items, 4
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            matched_ids,
        )
        assert [i for span in row.hit_spans for i in range(*span)] == sorted(
            hit_positions
        )
    for row in remove_contaminated_spans(
        docs_df.withColumn("was", F.col("text")), benchmark_df, 4
    ).collect():
        words, hit_positions, _ = brute_force_contamination(row.was, items, 4)
        assert reference_tokenize(row.text) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]
        assert hit_positions or row.text == row.was


def test_removes_documents_or_spans_and_preserves_other_columns(spark):
    rows = [
        (1, "«Keep» this: Two, PLUS two! And this."),
        (2, "two plus"),
        (3, None),
        (4, ""),
    ]
    docs_df = corpus.with_clashing_columns(documents(spark, rows))
    benchmark_df = benchmark(spark, [(1, "two plus two")])
    filtered_df = remove_contaminated_documents(docs_df, benchmark_df)
    redacted_df = remove_contaminated_spans(docs_df, benchmark_df)
    assert_rows(filtered_df.select("doc_id", "text"), rows[1:])
    assert_rows(
        redacted_df.select("doc_id", "text"), [(1, "«Keep» this: And this."), *rows[1:]]
    )
    for result_df in (filtered_df, redacted_df):
        assert result_df.dtypes == docs_df.dtypes
        corpus.assert_clashing_columns_survive(result_df)


def test_detects_contamination_at_end_of_long_text(spark):
    rng = random.Random(1)
    item_text = corpus.prose(rng, 12)
    docs_df = documents(spark, [(1, f"{corpus.prose(rng, 200_000)} {item_text}")])
    annotated_df = with_contamination(docs_df, benchmark(spark, [(7, item_text)])).drop(
        "text"
    )
    assert_rows(annotated_df, [(1, 200_012, 12, [(200_000, 200_012)], [7])])


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    benchmark_df = benchmark(spark, [(1, "a b")])
    assert_rows(
        with_contamination(docs_df, benchmark_df.limit(0)), [(1, "a b", 2, 0, [], [])]
    )
    assert with_contamination(docs_df.limit(0), benchmark_df).collect() == []


def test_overlaps_in_standard_documents_match_sql(spark, data_dir):
    expected = corpus.query_corpus(
        plans.BENCHMARK_OVERLAPS_SQL, data_dir, "documents", "benchmark"
    )
    result_df = plans.benchmark_overlaps(spark, data_dir)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())
    assert not result_df.filter("contaminated").isEmpty()
