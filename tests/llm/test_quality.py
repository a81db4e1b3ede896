"""Held-out accuracy tests for the positive-unlabelled quality classifier, using synthetic texts."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.llm import plans
from pagetide.llm.quality import (
    filter_by_quality,
    quality_score,
    text_features,
    train_quality_model,
)
from pagetide.llm.sampling import balanced_sample
from pagetide.llm.tables import read_corpus_table
from tests.comparison import assert_rows
from tests.llm import corpus
from tests.llm.corpus import documents, prose


def generate_good_text(rng: random.Random) -> str:
    return " ".join(
        f"{prose(rng, rng.randint(4, 15)).capitalize()}."
        for _ in range(rng.randint(4, 20))
    )


def generate_junk_text(rng: random.Random) -> str:
    words = generate_good_text(rng).split()
    return rng.choice(
        [
            " $$$ ".join(words),
            " ".join(words).upper(),
            " ".join(words[:3] * 30),
            " ".join(str(rng.randrange(10**6)) for _ in words),
            " ".join(
                f"{word} {rng.choice(['casino', 'bonus', 'pills'])}" for word in words
            ),
        ]
    )


def train_sample_model(spark, good_share: float):
    rng = random.Random(0)
    unlabelled = [
        generate_good_text(rng) if n < 1000 * good_share else generate_junk_text(rng)
        for n in range(1000)
    ]
    positives = [generate_good_text(rng) for _ in range(500)] + [None, ""]
    return train_quality_model(
        *(documents(spark, enumerate(texts)) for texts in (positives, unlabelled))
    )


@pytest.mark.parametrize("good_share", [0.3, 0.6, 0.9])
def test_learns_prior_and_classes_without_negative_labels(spark, good_share):
    model = train_sample_model(spark, good_share)
    rng = random.Random(1)
    assert good_share - 0.12 < model.prior <= good_share
    assert (
        np.mean(
            model.scores([generate_good_text(rng).encode() for _ in range(300)]) >= 0.3
        )
        >= 0.97
    )
    assert (
        np.mean(
            model.scores([generate_junk_text(rng).encode() for _ in range(300)]) < 0.3
        )
        >= 0.97
    )


def test_feature_statistics_and_prior_include_unsampled_texts(spark):
    rng = random.Random(4)
    positives_df = documents(spark, [(n, generate_good_text(rng)) for n in range(200)])
    unlabelled = [
        generate_good_text(rng) if n % 5 else generate_junk_text(rng)
        for n in range(1000)
    ]
    unlabelled_df = documents(spark, enumerate(unlabelled)).withColumn(
        "label", F.lit("unlabelled")
    )
    sampled = {
        row.text
        for row in balanced_sample(unlabelled_df, {"unlabelled": 1000}, 200).collect()
    }
    # The sample is mostly high quality, but every unsampled text is low quality.
    texts = sorted(sampled | set(unlabelled[::5]))
    model = train_quality_model(
        positives_df, documents(spark, enumerate(texts + texts[:50])), 400
    )
    features = np.array([text_features(text.encode()) for text in texts], np.float64)
    assert model.centre == pytest.approx(features.mean(axis=0), abs=1e-5)
    assert model.spread == pytest.approx(
        np.maximum(features.std(axis=0), 0.05), abs=1e-5
    )
    good_share = len(sampled - set(unlabelled[::5])) / len(texts)
    assert good_share - 0.2 < model.prior <= good_share


def test_handles_edge_case_rows_long_texts_and_column_name_collisions(spark):
    model = train_sample_model(spark, 0.7)
    rng = random.Random(2)
    expected = [(None, generate_good_text(rng))] + [(1, generate_good_text(rng))] * 2
    trailing_spam_text = (
        " ".join(generate_good_text(rng) for _ in range(50)) + " BUY $$$" * 300_000
    )
    rows = [*expected, (2, None), (3, ""), (4, "?!"), (5, trailing_spam_text)]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    result = filter_by_quality(docs, model, 0.3)
    assert_rows(result.select("doc_id", "text"), expected)
    corpus.assert_clashing_columns_survive(result)
    assert filter_by_quality(docs.limit(0), model, 0.3).collect() == []


def test_returns_neutral_score_without_positive_examples(spark):
    docs = documents(spark, [(1, "Some words"), (2, None)])
    model = train_quality_model(docs.limit(0), docs)
    assert_rows(docs.select("doc_id", quality_score(model)), [(1, 0.5), (2, 0.0)])


def test_retains_most_documents_in_high_quality_corpus(spark):
    rng = random.Random(3)
    docs = documents(spark, [(n, generate_good_text(rng)) for n in range(30)])
    model = train_quality_model(docs.filter("doc_id < 8"), docs)
    assert filter_by_quality(docs, model, 0.3).count() >= 28


def test_scores_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    labels_df = read_corpus_table(spark, data_dir, "labels")
    ground_truth = dict(labels_df.select("doc_id", "quality").collect())
    rows = plans.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in held_out
                    if ground_truth.get(r.doc_id) == label
                ]
            )
            >= 0.9
        )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out]).cast("int")
    flipped_labels_df = labels_df.withColumn(
        "quality", F.col("quality").bitwiseXOR(is_held_out)
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(plans.quality_scores(spark, str(tmp_path)), rows)
