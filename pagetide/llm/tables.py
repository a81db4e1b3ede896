"""Reads corpus tables from a data directory, where each is stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from pagetide import storage


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns. Raise if the table does not exist.

    Tables and their columns:

    - `documents`: doc_id, text, lang
    - `labels`: doc_id, quality
    - `benchmark`: item_id, text
    - `embeddings`: vec_id, embedding
    - `pages`: page_id, url, html
    - `conversations`: conv_id, turn, role, text
    """
    path = f"{data_dir}/{name}.parquet"
    storage.require_path(spark, path, f"table {name}")
    return spark.read.parquet(path)
