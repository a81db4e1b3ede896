"""Deterministic sampling for tables without a unique key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.ranking import top_per_group
from pagetide.storage import materialize, materialize_measured

OVERSAMPLING = 1.5


def _exponential_variate(*hash_inputs: Column) -> Column:
    """Derive a deterministic standard exponential variate from `hash_inputs`."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*hash_inputs), 11) + 1) / float(2**53)
    return -F.ln(uniform)


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Sample `k` rows per stratum (all if fewer), with an inverse-probability `sample_weight`.

    Each row gets an exponentially distributed sort key derived from its values, and the `k`
    smallest are selected, so the sample is independent of input partitioning and order. Duplicate
    rows are separate candidates but are never fully expanded: among `n` copies, the smallest key is
    exponential with rate `n`, the gap to the next has rate `n - 1`, and at most `k` are needed.

    Only rows whose key is within a threshold are ranked. A row whose single-copy key is m times the
    threshold needs m copies to qualify. Rows are therefore first counted in key bands, too narrow
    to reach the required count by chance, and only rows in bands that reach it are shuffled. The
    number of bands per stratum is logarithmic in its size.
    """
    size = F.col("_size")
    copies = F.col("_copies")
    band = F.col("_band")
    # xxhash64 skips nulls, so hash each column's null flag as well.
    fingerprint = F.xxhash64(F.lit(seed), *rows.columns, *map(F.isnull, rows.columns))
    band_scale = 2 * OVERSAMPLING * (k + 10)

    def key_gap(copy_index: Column, copies: Column = copies) -> Column:
        return _exponential_variate(fingerprint, copy_index.cast("bigint")) / (
            copies - copy_index
        )

    single_copy_key = F.greatest(key_gap(F.lit(0), F.lit(1)), F.lit(2.0**-53))
    banded = rows.withColumns(
        {
            "_stratum": F.struct(*strata),
            "_band": F.floor(F.ln(single_copy_key) * band_scale),
        }
    )
    counts = materialize(
        banded.groupBy("_stratum", band).agg(F.count("*").alias("_rows"))
    )
    sizes, target_count = materialize_measured(
        counts.groupBy("_stratum").agg(F.sum("_rows").alias("_size")),
        F.zeroifnull(F.sum(F.least(size, F.lit(k)))),
    )

    def draw_sample(expected_candidates: float) -> tuple[DataFrame, int]:
        """Sample with a threshold expected to admit `expected_candidates` rows per stratum."""
        copy_indices = F.sequence(F.lit(0), F.col("_copy"))
        sort_key = F.aggregate(
            copy_indices, F.lit(0.0), lambda acc, i: acc + key_gap(i)
        )
        threshold = F.when(
            size > expected_candidates, -F.log1p(-expected_candidates / size)
        )
        threshold = threshold.otherwise(math.inf)
        is_dense = F.col("_rows") * threshold >= F.exp((band - 0.5) / band_scale)
        # Materialize so that Spark knows whether the table is small enough to broadcast.
        dense_bands = materialize(
            counts.join(sizes, "_stratum").filter(is_dense).drop("_rows")
        )
        candidates = (
            banded.join(dense_bands, ["_stratum", "_band"])
            .groupBy(*rows.columns, size)
            .agg(F.count("*").alias("_copies"))
            .filter(key_gap(F.lit(0)) <= threshold)
            .withColumn(
                "_copy", F.explode(F.sequence(F.lit(0), F.least(copies, F.lit(k)) - 1))
            )
            .withColumn("_arrival", sort_key)
            .filter(F.col("_arrival") <= threshold)
        )
        weight = (size / F.least(size, F.lit(k))).alias("sample_weight")
        selected = top_per_group(candidates, strata, ["_arrival", *rows.columns], k)
        return materialize_measured(
            selected.select(*rows.columns, weight), F.count("*")
        )

    # Retry with a higher threshold if too few rows qualify. This does not affect the final sample.
    expected_candidates = OVERSAMPLING * (k + 10)
    while True:
        sample, sample_count = draw_sample(expected_candidates)
        if sample_count == target_count:
            return sample
        expected_candidates *= 4
