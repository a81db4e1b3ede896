"""Five-stage pipeline that builds a training corpus from a data directory's `documents` table.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns. See the operators in `pagetide.llm` for how null, empty
and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.decontamination import remove_contaminated_documents
from pagetide.llm.line_dedup import drop_repeated_chunks
from pagetide.llm.mixing import mix_documents, train_domain_classifier
from pagetide.llm.near_dedup import drop_near_duplicates
from pagetide.llm.plans import MIN_QUALITY, quality_model
from pagetide.llm.quality import filter_by_quality
from pagetide.llm.tables import read_corpus_table
from pagetide.storage import short_lived_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no words or fail a quality classifier trained on `labels`."""
    return filter_by_quality(docs, quality_model(spark, docs, sf_dir), MIN_QUALITY)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and drop documents left empty."""
    deduplicated = drop_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the `benchmark` table."""
    return remove_contaminated_documents(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to give low-resource languages more tokens. Adds a `copy` column."""
    return mix_documents(docs, train_domain_classifier(docs, "lang"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the corpus, materializing each stage's output as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with short_lived_tables(spark) as materialize_output:
            docs = materialize_output(stage(spark, docs, sf_dir))
    return docs
