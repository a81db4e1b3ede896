"""Tests for the tokenization, sampling and size-aware join helpers shared by corpus operators."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagetide.llm import joins, words
from pagetide.llm.sampling import balanced_sample, label_counts
from tests.comparison import assert_rows
from tests.llm.corpus import documents, reference_tokenize

# Synthetic texts covering every ASCII character and letters that Unicode lowercasing would change.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "".join(map(chr, range(128))),
    "İÉ ǅ K ΣAς_b 🌋X\u00a0y",
]


def test_column_expressions_match_reference_tokenizer(spark):
    result_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        words.words("text"), words.word_count("text")
    )
    assert_rows(
        result_df,
        [
            (reference_tokenize(text), len(reference_tokenize(text)))
            for text in EDGE_CASE_TEXTS
        ],
    )


@given(st.text("aZ9 _-\nÉ🌋"), st.integers(1, 9))
def test_words_are_not_split_across_chunks(text, chunk_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(words, "PIECE_BYTES", chunk_bytes)
        actual = [
            word.decode()
            for chunk in words.iter_word_chunks(text.encode())
            for word in chunk
        ]
    assert actual == reference_tokenize(text)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label_expr = "CASE WHEN id < 5 THEN 'rare' WHEN id < 200 THEN 'some' ELSE 'most' END AS label"
    df = spark.range(5000).selectExpr(label_expr, "string(id) AS text")
    counts = label_counts(df, 3)
    sample = balanced_sample(df, counts, 90).collect()
    assert Counter(row.label for row in sample) == {"rare": 5, "some": 30, "most": 30}
    assert_rows(balanced_sample(df.repartition(7), counts, 90), sample)
    with pytest.raises(ValueError, match="more than 2"):
        label_counts(df, 2)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (10, False)])
def test_attributes_are_broadcast_only_within_size_limit(
    spark, monkeypatch, settings, capsys, limit, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    docs_df = documents(
        spark, [(None, "a"), (None, "b"), (1, None), (1, "a"), (1, "a")]
    )
    attributes_df = (
        docs_df.filter("text <=> 'a'").select(joins.document_key(), "doc_id").distinct()
    )
    joined_df = joins.join_document_attributes(
        docs_df, attributes_df.selectExpr("key", "true AS known")
    )
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert_rows(
        joined_df.select("doc.*", "known"),
        [
            (None, "a", True),
            (None, "b", None),
            (1, None, None),
            (1, "a", True),
            (1, "a", True),
        ],
    )
