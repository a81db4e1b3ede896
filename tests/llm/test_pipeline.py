"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import pytest

import corpus_pipeline
from pagetide.llm.tables import read_corpus_table
from pagetide.sources.tables import literal_table
from pagetide.storage import materialize
from tests.comparison import assert_rows
from tests.llm import corpus

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
JUNK, COPY, ORIGINAL, NEAR_COPY, LEAK, QUOTING = range(10**6, 10**6 + 6)


def make_documents_df(spark, rows):
    rows = [
        (doc_id, text, "en", "planted", text and len(text) or 0)
        for doc_id, text in rows
    ]
    return literal_table(spark, rows, DOCUMENTS_SCHEMA)


def test_each_stage_removes_its_injected_document(spark, data_dir):
    corpus_df = read_corpus_table(spark, data_dir, "documents")
    positives_df = read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    english_rows = (
        corpus_df.filter("lang = 'en'")
        .join(positives_df, "doc_id")
        .sort("doc_id")
        .collect()
    )
    rng = random.Random(0)
    words = [word for row in english_rows for word in row.text.split()]
    benchmark_text = read_corpus_table(spark, data_dir, "benchmark").first().text

    def generate_paragraph(num_words: int = 200) -> str:
        """Generate a paragraph by sampling words from high-quality English documents."""
        return " ".join(rng.choices(words, k=num_words))

    original_text = generate_paragraph()
    unique_text = generate_paragraph()
    injected_docs = {
        JUNK: "$$$ ".join(generate_paragraph().upper().split()),
        ORIGINAL: original_text,
        NEAR_COPY: f"{original_text} {generate_paragraph(5)}",
        LEAK: f"{generate_paragraph()} {benchmark_text} {generate_paragraph()}",
        QUOTING: f"{unique_text}\n{original_text}",
        COPY: next(row.text for row in english_rows if 1000 < row.n_chars < 3000),
    }
    docs = corpus_df.union(make_documents_df(spark, injected_docs.items()))
    for (_, stage), removed_id in zip(
        corpus_pipeline.STAGES, [JUNK, COPY, NEAR_COPY, LEAK]
    ):
        input_ids, docs = {row.doc_id for row in docs.collect()}, materialize(
            stage(spark, docs, data_dir)
        )
        output_by_id = {row.doc_id: row for row in docs.collect()}
        assert docs.dtypes == corpus_df.dtypes and docs.count() == len(
            output_by_id
        ) > 0.8 * len(input_ids)
        assert (input_ids - output_by_id.keys()) & injected_docs.keys() == {removed_id}
    assert (output_by_id[ORIGINAL].text, output_by_id[QUOTING].text) == (
        original_text,
        unique_text,
    )
    assert all(row.n_chars == len(row.text) for row in output_by_id.values())


def test_full_pipeline_upsamples_low_resource_languages(spark, data_dir):
    corpus_df = read_corpus_table(spark, data_dir, "documents")
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == [*corpus_df.columns, "copy"]
    english_fractions = [
        df.selectExpr("avg(int(lang = 'en'))").first()[0] for df in (corpus_df, result)
    ]
    assert english_fractions[1] < english_fractions[0] - 0.1


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, name, stage
):
    rows = [(None, None, None, None, None), (-1, "", "en", "a", 0)] + [
        (-2, "Twice.", None, None, 6)
    ] * 2
    docs = corpus.with_clashing_columns(literal_table(spark, rows, DOCUMENTS_SCHEMA))
    result = stage(spark, docs, data_dir)
    expected_by_stage = {
        "line_dedup": rows,
        "near_dedup": rows[:3],
        "decontamination": rows,
    }
    assert_rows(result.select(*docs.columns[:5]), expected_by_stage.get(name, rows[2:]))
    corpus.assert_clashing_columns_survive(result)
    assert stage(spark, docs.limit(0), data_dir).collect() == []
