"""Order-dependent computations without a single global partition.

A window ordered over a whole table (or over a class or a model) puts every
row of that table into one task.  These helpers instead cut the rows into
evenly filled buckets by group and order value, aggregate each bucket (a table
of a few rows for each task), take the order-dependent step over that small
table, and finish with a window inside each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.session import work_path
from txnrisk.sources.sinks import write_table


def join_groups(df: DataFrame, other: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on group keys, where NULL is a group like any other."""
    names = {k: f"__key_{i}" for i, k in enumerate(keys)}
    condition = F.lit(True)
    for key, name in names.items():
        condition = condition & F.col(key).eqNullSafe(F.col(name))
    return df.join(other.withColumnsRenamed(names), condition, how).drop(*names.values())


def with_bucket(df: DataFrame, group_cols: Sequence[str], order_col: str, bucket_col: str,
                tie_cols: Sequence[str] = ()) -> DataFrame:
    """Attach a bucket number that grows with ``order_col`` within each group.

    Buckets are the ranges that Spark cuts from a sample of the rows, one for
    each shuffle partition, so they are evenly filled however the values are
    spread.  Rows without an order value come first.  The result is written,
    since a second run could cut it elsewhere.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = df.repartitionByRange(n, *group_cols, order_col, *tie_cols)
    return write_table(cut.withColumn(bucket_col, F.spark_partition_id().cast("long")), work_path(spark, "ordered-rows"))


def add_next_value(df: DataFrame, order_col: str, out_col: str,
                   group_cols: Sequence[str] = ()) -> DataFrame:
    """Add the next larger value of ``order_col`` (NULL for the largest).

    ``df`` must hold each ``order_col`` value once per group.
    """
    g = list(group_cols)
    b = "__bucket"
    df = with_bucket(df, g, order_col, b)
    within = F.lead(order_col).over(Window.partitionBy(*g, b).orderBy(order_col))
    df = df.withColumn(out_col, within)
    first = (df.groupBy(*g, b).agg(F.min(order_col).alias("__bucket_min"))
             .withColumn("__next_bucket_min",
                         F.lead("__bucket_min").over(Window.partitionBy(*g).orderBy(b)))
             .drop("__bucket_min"))
    df = join_groups(df, first, g + [b], "left")
    return df.withColumn(out_col, F.coalesce(F.col(out_col), F.col("__next_bucket_min"))) \
             .drop("__next_bucket_min", b)


def add_running(df: DataFrame, order_col: str, cols: dict[str, str],
                group_cols: Sequence[str] = (), descending: bool = False,
                agg: str = "sum", inclusive: bool = True,
                tie_cols: Sequence[str] = ()) -> DataFrame:
    """Running ``agg`` ('sum' or 'max') of ``cols`` (source -> output) in order.

    ``df`` should hold each ``order_col`` value once per group; otherwise
    ``tie_cols`` order equal values (a row-at-a-time frame, so every row
    gets its own running value).  ``descending`` runs from the
    largest value down; ``inclusive=False`` covers only strictly earlier rows
    (NULL for a sum or max over nothing, reported as 0 for sums).
    """
    fn = {"sum": F.sum, "max": F.max}[agg]
    g = list(group_cols)
    b = "__bucket"
    key = "__order_key"
    df = df.withColumn(key, -F.col(order_col) if descending else F.col(order_col))
    df = with_bucket(df, g, key, b, tie_cols)
    totals = df.groupBy(*g, b).agg(*[fn(src).alias(f"__tot_{src}") for src in cols])
    before = Window.partitionBy(*g).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, b, *[fn(f"__tot_{src}").over(before).alias(f"__off_{src}")
                                     for src in cols])
    df = join_groups(df, offsets, g + [b], "inner")
    end = 0 if inclusive else -1
    upto = Window.partitionBy(*g, b).orderBy(key, *tie_cols).rowsBetween(Window.unboundedPreceding, end)
    for src, out in cols.items():
        within = fn(src).over(upto)
        off = F.col(f"__off_{src}")
        if agg == "sum":
            value = F.coalesce(off, F.lit(0)) + F.coalesce(within, F.lit(0))
        else:
            value = F.greatest(off, within)
        df = df.withColumn(out, value)
    return df.drop(key, b, *[f"__off_{src}" for src in cols])


def add_row_number(df: DataFrame, order_col: str, out_col: str, group_cols: Sequence[str] = (),
                   tie_cols: Sequence[str] = ()) -> DataFrame:
    """1-based position of each row in ``order_col`` (then ``tie_cols``)
    order within its group, without a single-partition window.

    The rows are shuffled and written once: every task numbers its sorted rows, and
    a small table tells how far a group's numbers in a task are off.
    """
    spark, g, b, at = df.sparkSession, list(group_cols), "__bucket", "__at"
    order = [*g, order_col, *tie_cols]
    cut = df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    cut = write_table(cut.select("*", F.monotonically_increasing_id().alias(at), F.spark_partition_id().alias(b)),
                      work_path(spark, "numbered-rows"))
    parts = cut.groupBy(*g, b).agg(F.count(F.lit(1)).alias("__rows"), F.min(at).alias("__first"))
    before = F.sum("__rows").over(Window.partitionBy(*g).orderBy(b).rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(*g, b, (F.coalesce(before, F.lit(0)) + 1 - F.col("__first")).alias("__shift"))
    # One row for each task, and one more for each further group in it.
    placed = join_groups(cut, F.broadcast(parts), [*g, b], "inner")
    return placed.withColumn(out_col, F.col(at) + F.col("__shift")).drop(at, b, "__shift")
