"""Tests for line-level deduplication, using synthetic texts with injected duplicate passages."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from pagetide.llm import joins, plans
from pagetide.llm.line_dedup import (
    ChunkingConfig,
    drop_repeated_chunks,
    remove_repeated_chunks,
)
from pagetide.llm.tables import read_corpus_table
from tests.comparison import assert_rows
from tests.llm import corpus
from tests.llm.corpus import documents, prose


def lines(rng: random.Random, count: int, fewest: int = 3, most: int = 25) -> list[str]:
    return [prose(rng, rng.randint(fewest, most)) for _ in range(count)]


def collect_texts(df) -> dict:
    return dict(df.select("doc_id", "text").collect())


def test_chunk_hashes_are_shift_invariant():
    rng = random.Random(0)
    body = lines(rng, 300, 2, 6)
    original_hashes, shifted_hashes = (
        {
            chunk_hash
            for *_, chunk_hash in ChunkingConfig().chunks("\n".join(text).encode())
        }
        for text in (body, lines(rng, 7, 2, 6) + body)
    )
    assert len(original_hashes) == len(body) - 1 and original_hashes <= shifted_hashes


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_keeps_only_first_occurrence_of_repeated_passage(
    spark, monkeypatch, small_slices, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    passages = [
        lines(rng, 20, 2, 5),
        lines(rng, 5, 12, 30),
        lines(rng, 2, 26, 30),
        [prose(rng, 51)],
    ]
    rows, expected = [], []
    for doc_id in range(120):
        prefix = lines(rng, rng.randint(0, 9))
        suffix = lines(rng, rng.randint(1, 9))
        passage = passages[doc_id % 4]
        rows.append((doc_id, "\n".join(prefix + passage + suffix)))
        deduped_row = (doc_id, "\n".join(prefix + suffix), len(passage))
        expected.append((*rows[-1], 0) if doc_id < 4 else deduped_row)
    rng.shuffle(rows)
    assert_rows(remove_repeated_chunks(documents(spark, rows)), expected)


def test_preserves_single_lines_and_short_runs(spark):
    rng = random.Random(2)
    common = [prose(rng, 50)], ["Yes.", "No.", "Maybe."]
    rows = [
        (n, "\n".join(lines(rng, 2) + common[n % 2] + lines(rng, 2))) for n in range(40)
    ]
    assert_rows(drop_repeated_chunks(documents(spark, rows)), rows)


def test_hash_collisions_do_not_remove_distinct_text(spark):
    class CollidingHashConfig(ChunkingConfig):
        def chunks(self, text):
            return [(start, end, 0) for start, end, _ in super().chunks(text)]

    rng = random.Random(3)
    first, other = prose(rng, 60), prose(rng, 60)
    result = remove_repeated_chunks(
        documents(spark, enumerate([first, other, first])), CollidingHashConfig()
    )
    assert collect_texts(result) == {0: first, 1: other, 2: ""}


def test_removes_duplicates_within_long_document(spark):
    rng = random.Random(4)
    unique_lines = lines(rng, 20_000, 3, 9)
    repeated_line = prose(rng, 30)
    text = "\n".join(unique_lines + [repeated_line] * 5_000 + unique_lines[100:200])
    assert collect_texts(remove_repeated_chunks(documents(spark, [(1, text)]))) == {
        1: "\n".join([*unique_lines, repeated_line])
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = random.Random(5)
    first = lines(rng, 6, 20)
    second = lines(rng, 6, 20)
    unchanged = [
        (None, "\n".join(first)),
        (2, None),
        (3, ""),
        (4, "\n \n"),
        (5, "Another text"),
    ]
    unchanged += [(5, "\n".join(second))] * 2
    duplicates = [
        (1, "\n" + "\n\n".join(first) + "\n"),
        (6, "\nOwn.\n\n" + "\n".join(second)),
    ]
    docs = corpus.with_clashing_columns(documents(spark, unchanged + duplicates))
    deduped_df = remove_repeated_chunks(docs)
    filtered_df = drop_repeated_chunks(docs)
    assert_rows(
        deduped_df.select("doc_id", "text"), [*unchanged, (1, ""), (6, "\nOwn.\n")]
    )
    assert_rows(filtered_df.select("doc_id", "text"), [*unchanged, (6, "\nOwn.\n")])
    assert filtered_df.dtypes == docs.dtypes
    corpus.assert_clashing_columns_survive(filtered_df)
    assert remove_repeated_chunks(docs.limit(0)).collect() == []


def test_standard_corpus_keeps_distinct_lines_and_empties_duplicate_documents(
    spark, data_dir
):
    before = collect_texts(read_corpus_table(spark, data_dir, "documents"))
    after = collect_texts(plans.deduplicated_lines(spark, data_dir))
    seen_lines, seen_texts = set(), set()
    for doc_id, text in sorted(before.items()):
        doc_lines = set(filter(str.strip, text.split("\n")))
        assert doc_lines - set(after[doc_id].split("\n")) <= seen_lines
        if text in seen_texts and len(text.split()) > 50:
            assert after[doc_id] == ""
        seen_lines |= doc_lines
        seen_texts.add(text)
    assert "" in after.values()


def test_deduplicates_short_blocks_and_short_documents(spark):
    rng = random.Random(6)
    blocks = [
        ["En laleenéelle la des et. Enmentai. Réleou eauoué.", "Les."],
        ["Erreth was ofretihaou the that edouhe.", "Of, edti oner."],
    ]
    rows = [(10, "Hi\nBye"), (11, "Hi\nBye")]
    expected = [(10, "Hi\nBye", 0), (11, "", 2)]
    for doc_id in range(5):
        prefix = lines(rng, doc_id)
        suffix = lines(rng, 4 - doc_id)
        rows.append((doc_id, "\n".join(prefix + blocks[doc_id % 2] + suffix)))
        expected.append(
            (*rows[-1], 0) if doc_id < 2 else (doc_id, "\n".join(prefix + suffix), 2)
        )
    assert_rows(remove_repeated_chunks(documents(spark, rows)), expected)


def test_deduplicates_most_frequent_short_blocks_in_standard_corpus(spark, data_dir):
    result = plans.deduplicated_lines(spark, str(Path(data_dir).with_name("sf0.1")))
    texts = (
        filter(str.strip, text.split("\n")) for text in collect_texts(result).values()
    )
    pair_counts = Counter(pair for text in texts for pair in pairwise(text))
    assert (
        pair_counts["En laleenéelle la des et. Enmentai. Réleou eauoué.", "Les."] == 1
    )
    assert pair_counts["Erreth was ofretihaou the that edouhe.", "Of, edti oner."] == 1


def test_removes_runs_of_single_word_lines_by_document_frequency(spark):
    menus = [(n, f"Home\nHelp\nPage {n}") for n in range(21)]
    answers = [(n, f"Yes.\nNo.\nPage {n}\nYes.\nNo.") for n in range(21, 41)] * 2
    expected = [menus[0], *[(n, f"Page {n}") for n in range(1, 21)], *answers]
    assert_rows(drop_repeated_chunks(documents(spark, menus + answers)), expected)


def test_removes_all_repeated_passages_of_short_lines(spark):
    rng = random.Random(7)
    shapes = [(4, 13), (11, 5), (17, 3), (26, 2), (51, 1)] * 80
    passages = [
        lines(rng, num_lines, num_words, num_words) for num_lines, num_words in shapes
    ]
    passages.append(rng.choices("0123456789", k=51))
    rows, expected = [], []
    for doc_id, passage in enumerate(passages * 2):
        prefix = lines(rng, 3, 3, 5)
        suffix = lines(rng, 3, 3, 5)
        rows.append((doc_id, "\n".join(prefix + passage + suffix)))
        deduped_row = (doc_id, "\n".join(prefix + suffix), len(passage))
        expected.append((*rows[-1], 0) if doc_id < len(passages) else deduped_row)
    assert_rows(remove_repeated_chunks(documents(spark, rows)), expected)
