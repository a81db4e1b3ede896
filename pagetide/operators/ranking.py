"""Top-k selection and deduplication that limit each group before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: Columns, k: int) -> DataFrame:
    """Return the top `k` rows, ranked from 1 in `place`. The limit is applied before the window."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, keys: Columns, order_by: Columns, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1 in `rank_col`.

    Spark plans this filter as a `WindowGroupLimit` on both sides of the shuffle, so no task sends
    more than `k` rows per group, regardless of group size. This only applies up to a threshold on
    `k`. Above it, each group is first salted across partitions and limited to `k` rows per salt.
    """
    conf = df.sparkSession.conf

    def take_top_k(df: DataFrame, *salt: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys, *salt).orderBy(*order_by))
        return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)

    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        df = take_top_k(df, F.pmod(F.xxhash64(F.struct("*").cast("string")), num_salts))
    return take_top_k(df)


def first_per_group(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def deduplicate_events(df: DataFrame, id_col: str, position_col: str) -> DataFrame:
    """Deduplicate on `id_col`, keeping the lowest `position_col` and all rows with a null id."""
    null_id_key = F.when(F.col(id_col).isNull(), F.col(position_col))
    return first_per_group(df, [id_col, null_id_key], [position_col])
