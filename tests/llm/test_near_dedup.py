"""Tests for BagMinHash and near-duplicate clustering against brute force on synthetic texts."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pagetide.llm import bag_minhash, joins, near_dedup, plans, private_tokens
from pagetide.llm.bag_minhash import ShingleBag, shingle_bag, compute_signatures
from pagetide.llm.near_dedup import drop_near_duplicates, with_duplicate_classes
from pagetide.llm.tables import read_corpus_table
from pagetide.sources.tables import empty_table
from tests.comparison import assert_rows
from tests.llm import corpus
from tests.llm.corpus import documents, reference_tokenize, prose


def brute_force_duplicates(rows) -> list[tuple[int, int]]:
    """Return (doc_id, class_id) pairs, clustered by exact weighted Jaccard over shingles."""
    inverted_index = defaultdict(list)
    sizes = {}
    classes = {}
    for doc_id, text in rows:
        words, overlaps = reference_tokenize(text), Counter()
        bag = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for shingle, count in bag.items():
            for other_id, other_count in inverted_index[shingle]:
                overlaps[other_id] += min(count, other_count)
            inverted_index[shingle].append((doc_id, count))
        sizes[doc_id], merged = bag.total(), {doc_id}
        for other_id, overlap in overlaps.items():
            if 5 * overlap >= 4 * (sizes[doc_id] + sizes[other_id] - overlap):
                merged |= classes[other_id]
        classes.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(members)) for doc_id, members in classes.items()]


def assign_duplicate_classes(spark, rows):
    return with_duplicate_classes(documents(spark, rows)).select("doc_id", "class_id")


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = prose(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    ("shingles", "heaviest"), [(1, 9), (5, 3), (40, 1000), (3000, 4)]
)
def test_weighted_jaccard_estimate_is_unbiased(shingles, heaviest):
    rng, errors = np.random.default_rng(0), []
    for _ in range(60):
        hashes = np.unique(rng.integers(2**63, size=shingles, dtype=np.uint64))
        a, b = rng.integers(1, heaviest + 1, (2, shingles))
        sig_a, sig_b = compute_signatures(
            [ShingleBag(hashes, a), ShingleBag(hashes, b)], 256
        )
        errors.append(
            np.mean(sig_a == sig_b) - np.minimum(a, b).sum() / np.maximum(a, b).sum()
        )
    max_std = 0.5 / 256**0.5
    assert (
        abs(np.mean(errors)) < 3.5 * max_std / 60**0.5
        and np.std(errors) < 1.3 * max_std
    )


def test_signatures_are_independent_of_batching(monkeypatch):
    rng = random.Random(0)
    bags = [
        shingle_bag(prose(rng, num_words).encode(), 5)
        for num_words in (0, 1, 30, 4000, 0, 6)
    ]
    unbatched = np.concatenate([compute_signatures([bag], 160) for bag in bags])
    monkeypatch.setattr(bag_minhash, "_PROCESSES_AT_ONCE", 700)
    assert (compute_signatures(bags, 160) == unbatched).all()


def test_clustering_is_threshold_inclusive_count_weighted_and_transitive(spark):
    words = prose(random.Random(1), 200).split()
    phrase = "tra la li lo lu "
    rows = [
        (1, words[:44]),
        (2, words[:54]),
        (3, words[:66]),
        (4, words[100:143]),
        (5, words[100:154]),
    ]
    rows = [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]
    rows += [(6, phrase * 10), (7, phrase * 20), (8, phrase.upper() * 22)]
    assert_rows(
        assign_duplicate_classes(spark, rows),
        zip(range(1, 9), [1, 1, 1, 4, 5, 6, 7, 7]),
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_large_groups_near_threshold_match_brute_force(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 240)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(private_tokens, "TOKENS_AT_ONCE", 500)
    rng = random.Random(2)
    base = prose(rng, 120)
    passage = prose(rng, 60)
    edit_chain = [prose(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(90)
    ] + edit_chain
    texts += [f"{passage} {prose(rng, rng.randint(3, 40))}" for _ in range(60)]
    texts += [prose(rng, 30)] * 90 + [prose(rng, 30) for _ in range(20)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows(assign_duplicate_classes(spark, rows), brute_force_duplicates(rows))


def test_cross_block_comparison_finds_pairs_missed_within_blocks(spark, monkeypatch):
    within_blocks = near_dedup._links_within_blocks
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 100)
    monkeypatch.setattr(
        near_dedup, "_links_within_blocks", lambda *a: within_blocks(*a).limit(0)
    )
    rng = random.Random(3)
    base = prose(rng, 120)
    rows = [(n, apply_random_edits(rng, base, rng.randint(1, 4))) for n in range(40)]
    assert_rows(assign_duplicate_classes(spark, rows), brute_force_duplicates(rows))


def test_common_passage_produces_no_cross_block_candidates(spark, monkeypatch):
    candidate_counts = []

    def record_candidate_count(texts, candidates, similarity):
        candidate_counts.append(candidates.count())
        return empty_table(spark, "a bigint, b bigint")

    monkeypatch.setattr(near_dedup, "_links_across_blocks", record_candidate_count)
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(private_tokens, "TOKENS_AT_ONCE", 2000)
    rng = random.Random(5)
    passage = prose(rng, 70)
    rows = [(n, f"{passage} {prose(rng, 20)}") for n in range(300)]
    assert_rows(assign_duplicate_classes(spark, rows), [(n, n) for n in range(300)])
    assert candidate_counts == [0]


def test_compares_long_texts_without_truncation(spark):
    rng = random.Random(4)
    prefix = prose(rng, 200_000)
    suffix = prose(rng, 150_000)
    rows = [
        (1, f"{prefix} {suffix}"),
        (2, f"{apply_random_edits(rng, prefix, 3000)} {suffix}"),
        (3, f"{prefix} {suffix[::-1]}"),
    ]
    assert_rows(assign_duplicate_classes(spark, rows), [(1, 1), (2, 1), (3, 3)])


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    expected = [
        (None, "Same"),
        (None, "Same"),
        (1, None),
        (3, "?"),
        (4, "!"),
        (5, "Same"),
        (7, "a b"),
    ]
    duplicates = [(2, ""), (5, "Same"), (6, "same!"), (7, "c d"), (8, "C D")]
    docs = corpus.with_clashing_columns(documents(spark, expected + duplicates))
    assert_rows(
        with_duplicate_classes(docs).select("doc_id", "class_id").distinct(),
        [(None, None), (1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 5), (7, 7), (8, 7)],
    )
    deduped_df = drop_near_duplicates(docs)
    assert_rows(deduped_df.select("doc_id", "text"), expected)
    assert deduped_df.dtypes == docs.dtypes
    corpus.assert_clashing_columns_survive(deduped_df)
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_standard_corpus_classes_match_brute_force(spark, data_dir):
    rows = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, label, doc_id == label)
        for doc_id, label in brute_force_duplicates(rows)
    ]
    assert_rows(plans.near_duplicate_classes(spark, data_dir), expected)
