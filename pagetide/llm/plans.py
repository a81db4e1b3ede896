"""Predefined pipelines that run the corpus operators on the standard tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.decontamination import with_contamination
from pagetide.llm.joins import join_lookup
from pagetide.llm.language import train_language_model, with_language
from pagetide.llm.licenses import with_licenses
from pagetide.llm.line_dedup import remove_repeated_chunks
from pagetide.llm.main_text.extraction import (
    generate_synthetic_pages,
    train_extractor,
    with_main_text,
)
from pagetide.llm.mixing import train_domain_classifier, with_mixing_rates
from pagetide.llm.near_dedup import with_duplicate_classes
from pagetide.llm.neighbours import nearest_neighbours
from pagetide.llm.quality import QualityModel, quality_score, train_quality_model
from pagetide.llm.tables import read_corpus_table

MIN_QUALITY = 0.3


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 25% of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    model = train_language_model(docs.filter(~held_out))
    return with_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    item_list = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return with_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAPS_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
item_starts AS (SELECT *, unnest(range(1, len(words) - n + 2)) AS i FROM items WHERE n > 0),
doc_starts AS (
    SELECT *, unnest(range(1, len(words) - n + 2)) AS i
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM item_starts)) AS n FROM docs)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(d.i, d.i + d.n)) AS place
    FROM doc_starts d JOIN item_starts b
    ON d.words[d.i : d.i + d.n - 1] = b.words[b.i : b.i + b.n - 1]),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any line sequences that occur earlier in the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads, comments and markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return with_main_text(
        pages, train_extractor(generate_synthetic_pages(spark))
    ).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that upsample underrepresented languages."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_mixing_rates(docs, train_domain_classifier(docs, "lang")).drop("text")


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base phrase positions and the licenses it names or quotes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        _join_distinct_labels(F.col("phrases.label")).alias("base_labels"),
        _join_distinct_labels(F.concat("phrases.label", "licenses.label")).alias(
            "labels"
        ),
        F.coalesce(F.array_max("licenses.confidence"), F.lit(0.0)).alias("score"),
    )


# Reference SQL for the `document_licenses` columns that do not depend on the signature rules.
LICENSE_PHRASES_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, i, CASE
        WHEN words[i + 1 : i + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN words[i + 1 : i + 4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN words[i + 1 : i + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
    FROM (SELECT *, unnest(range(len(words))) AS i FROM docs)),
found AS (
    SELECT doc_id, count(*) AS n, min(i) AS first_word, max(i) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM places WHERE label IS NOT NULL GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM docs LEFT JOIN found USING (doc_id)
"""


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality classifier with `quality = 1` as positives, holding out 20% of `docs`."""
    train_docs = docs.filter(~_in_fold(5, 0)).select("doc_id", "text")
    positive_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    return train_quality_model(
        join_lookup(train_docs, positive_ids, ["doc_id"], "left_semi"), train_docs
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it meets `MIN_QUALITY`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = quality_score(quality_model(spark, docs, data_dir))
    scored = docs.select(
        "doc_id", _in_fold(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate class and flag the canonical document to keep."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    is_canonical = (F.col("class_id") == F.col("doc_id")).alias("keep")
    return with_duplicate_classes(docs).select("doc_id", "class_id", is_canonical)
