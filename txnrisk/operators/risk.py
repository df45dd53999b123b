"""Group fraud rates and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rate_by_group(df: DataFrame, key: str, label: str = "class",
                  min_rows: int = 0) -> DataFrame:
    """Rows, positives and mean label per group with at least ``min_rows`` rows."""
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col(label) == 1).alias("frauds"),
        F.avg(F.col(label).cast("double")).alias("fraud_rate"))
    return agg.where(F.col("transactions") >= F.lit(min_rows)) if min_rows > 0 else agg


def top_k(df: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a bounded top-k)."""
    return df.orderBy(*order).limit(k)


def top_k_ranked(df: DataFrame, k: int, order: list, rank_col: str = "rank",
                 partition_by: list | None = None) -> DataFrame:
    """First ``k`` rows per partition with a 1-based rank column.

    Rows are first cut to ``k`` per partition by ``row_number`` over the
    already aggregated (small) input.
    """
    w = Window.partitionBy(*(partition_by or [])).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k)
