"""Deterministic, size-bounded sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DRAW_BITS = 53
# Sample twice the quota before ranking so that enough rows remain after deduplication.
_OVERSAMPLING = 2


def uniform_draw(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _DRAW_BITS) / 2.0**_DRAW_BITS


def label_counts(labelled_df: DataFrame, max_labels: int) -> dict[str, int]:
    """Count rows per `label`, sorted by label. Raise if there are more than `max_labels` labels."""
    counts = labelled_df.groupBy("label").count().limit(max_labels + 1).collect()
    if len(counts) > max_labels:
        raise ValueError(f"There are more than {max_labels} different labels")
    return dict(sorted(counts))


def balanced_sample(
    labelled_df: DataFrame, counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` distinct (`label`, `text`) rows, with an equal quota per label.

    Rows are sampled during the scan, so only about twice `sample_size` rows are shuffled. The
    sample does not depend on partitioning. Every label gets a quota of at least one row.
    """
    examples_df = labelled_df.select("label", "text")
    if not counts:
        return examples_df.limit(0)
    quota = max(sample_size // len(counts), 1)
    oversampled_quota = _OVERSAMPLING * quota + 20
    fractions = F.map_from_arrays(
        F.lit(list(counts)), F.lit([oversampled_quota / n for n in counts.values()])
    )
    sample_key = uniform_draw("label", "text")
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(sample_key))
    sampled_df = examples_df.filter(sample_key < fractions[F.col("label")]).distinct()
    return (
        sampled_df.withColumn("place", row_number)
        .filter(F.col("place") <= quota)
        .drop("place")
    )
