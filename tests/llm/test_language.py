"""Tests for language identification, measured by held-out accuracy."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.llm import language, plans
from pagetide.llm.language import train_language_model, with_language
from pagetide.llm.tables import read_corpus_table
from pagetide.sources.tables import literal_table
from tests.comparison import assert_rows
from tests.llm import corpus

# Synthetic languages. Languages in the same family share all but two of their syllables.
NORDIC = "sk or en et ig ar de ne"
SLAVIC = "pr ov ni je st la ko ve"
SYLLABLES = {
    "da": f"{NORDIC} øj hed",
    "nb": f"{NORDIC} øy het",
    "sv": f"{NORDIC} öj och",
    "cs": f"{SLAVIC} ře ů",
    "sk": f"{SLAVIC} ľa ô",
    "el": "και το να ση με",
}


def generate_text(lang: str, rng: random.Random, word_count: int = 25) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(word_count)
    )


def make_labelled_df(spark, rows):
    return literal_table(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(lang, generate_text(lang, rng)) for lang in SYLLABLES for _ in range(40)]
    return train_language_model(
        make_labelled_df(spark, [*rows, (None, "ab"), ("xx", None), ("yy", "12")])
    )


def test_distinguishes_languages_within_family(spark, model):
    assert [family.languages for family in model.families] == [
        ["cs", "sk"],
        ["da", "nb", "sv"],
        ["el"],
    ]
    assert [family.pair_weights.shape[1] for family in model.families] == [1, 3, 0]
    rng = random.Random(1)
    held_out_df = make_labelled_df(
        spark,
        [(lang, generate_text(lang, rng)) for lang in SYLLABLES for _ in range(50)],
    )
    predictions = with_language(held_out_df, model).collect()
    assert np.mean([row.lang == row.lang_pred for row in predictions]) >= 0.98
    assert all(0 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text_of_long_document(model):
    rng = random.Random(2)
    text = generate_text("cs", rng, 50_000) + generate_text("sv", rng, 400_000)
    assert model.predict(text.encode())[0] == "sv"


def test_chunking_has_negligible_effect_on_features(monkeypatch):
    text = generate_text("da", random.Random(3), 3000)
    vectors = np.zeros((2, 2**language.HASH_BITS))
    for vector, chunk_chars in zip(vectors, [10**6, 1000]):
        monkeypatch.setattr(language, "_PIECE_CHARS", chunk_chars)
        buckets, values = language.ngram_features(text)
        vector[buckets] = values
    assert vectors[0] @ vectors[1] > 0.998


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (None, ""), (2, "12 ?! ²½ 🌋"), (3, "το"), (3, "το")]
    result_df = with_language(
        corpus.with_clashing_columns(corpus.documents(spark, rows)), model
    )
    corpus.assert_clashing_columns_survive(result_df)
    predictions_df = result_df.select("lang_pred", F.col("score") == 0)
    assert_rows(predictions_df, [("und", True)] * 3 + [("el", False)] * 2)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("en", "a")], ("en", 1.0))]
)
def test_trains_on_empty_or_single_row_input(spark, rows, expected):
    model = train_language_model(make_labelled_df(spark, rows))
    assert_rows(
        with_language(make_labelled_df(spark, [(None, "b")]), model),
        [(None, "b", *expected)],
    )
    assert with_language(make_labelled_df(spark, []), model).collect() == []


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    true_labels = dict(docs_df.select("doc_id", "lang").collect())
    predictions = plans.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.98
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out])
    mislabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(plans.document_languages(spark, str(tmp_path)), predictions)
