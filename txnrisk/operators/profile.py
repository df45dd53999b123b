"""Profiling aggregates: shapes, missing values, repeats, summaries, value
counts, exact quantiles, histograms, densities, box plots and correlations.

Wide tables are unpivoted into ``(column_name, value)`` rows so the number
of Spark jobs does not grow with the number of columns.  Exact quantiles are
found among the few values that a sketch leaves in question, so no task ever
holds all values of a column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions import is_missing
from txnrisk.operators.ordering import join_groups
from txnrisk.session import work_path
from txnrisk.sources.sinks import write_table


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def unpivot(df: DataFrame, cols: Sequence[str], value_type: str | None = None,
            keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column: ``keep..., column_name, value``."""
    def v(c):
        return F.col(c).cast(value_type) if value_type else F.col(c)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), v(c).alias("value")) for c in cols])
    return df.select(*keep, F.explode(pairs).alias("__p")).select(*keep, "__p.column_name", "__p.value")


def overview(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: position, type name and non-missing count, with the row count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(~is_missing(f.name, _is_double(df, f.name))).alias(f"__nm{i}")
        for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"__nm{i}").alias("non_missing"))
                     for i, f in enumerate(fields)])
    return wide.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("rows"),
                       F.explode(rows).alias("c")).select(
        "table_name", "c.column_name", "c.position", "c.data_type", "c.non_missing", "rows")


def missing_counts(df: DataFrame) -> DataFrame:
    """``column_name, missing, rows`` for every column (NULL, or NaN in a
    floating-point column) from one aggregate."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[
        F.count_if(is_missing(f.name, _is_double(df, f.name))).alias(f"__m{i}")
        for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"__m{i}").alias("missing"))
                     for i, f in enumerate(fields)])
    return wide.select(F.explode(rows).alias("c"), F.col("__rows").alias("rows")) \
        .select("c.column_name", "c.missing", "rows")


def missing_report(df: DataFrame, table_name: str, only_missing: bool = False) -> DataFrame:
    """Missing count and percentage per column."""
    m = missing_counts(df).select(
        F.lit(table_name).alias("table_name"), "column_name", "missing",
        (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("missing_pct"))
    if only_missing:
        m = m.where(F.col("missing") > 0).orderBy(F.desc("missing"), "column_name")
    return m


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Stored rows, distinct rows and repeats (NULL equals NULL, NaN equals NaN)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.lit(table_name).alias("table_name"),
                      F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"),
                      F.count(F.lit(1)).alias("distinct_rows")) \
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def repeated_row_count(df: DataFrame) -> int:
    return int(duplicate_summary(df, "t").first()["repeated_rows"])


def repeated_rows(df: DataFrame) -> DataFrame:
    """Distinct rows stored at least twice, with their number of copies."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def value_frequencies(long: DataFrame, keys: Sequence[str] = ("column_name", "value")) -> DataFrame:
    return long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties by smallest)
    and its frequency per text column."""
    freq = value_frequencies(unpivot(df, cols).where(F.col("value").isNotNull()))
    summary = freq.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("distinct_values"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").alias("top_freq"))
    names = F.array(*[F.lit(c) for c in cols])
    every = df.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    return every.join(summary, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "top", "top_freq")


#: Rank error of the quantile sketch, as a share of the rows.
SKETCH_ERROR = 1e-5


def exact_quantiles(long: DataFrame, group_cols: Sequence[str], value_col: str,
                    qs: dict[str, float], error: float = SKETCH_ERROR) -> DataFrame:
    """Quantiles by linear interpolation at position q * (n - 1).

    A sketch of each group gives two values that the quantile lies between or
    next to.  Only the few values from one to the other are ordered; the rows
    below and above are two groups with a count and a range.  Groups with no
    values are absent.
    """
    g = list(group_cols)
    value = F.col(value_col).cast("double")
    rows = long.where(F.col(value_col).isNotNull()).select(*g, value.alias(value_col))
    edges = [min(max(q + side * 2 * error, 0.0), 1.0) for q in qs.values() for side in (-1, 1)]
    sketch = F.percentile_approx(value_col, edges, max(1, round(1 / error)))
    groups = rows.groupBy(*g).agg(F.count(F.lit(1)).alias("__n"), sketch.alias("__edges"),
                                  F.min(value_col).alias("__min"), F.max(value_col).alias("__max"))

    def between(i: int, name: str, q: float) -> Column:
        """The quantile's position, and the two values around it."""
        low = F.when(F.lit(edges[2 * i] > 0), F.col("__edges")[2 * i]).otherwise(F.col("__min"))
        high = F.when(F.lit(edges[2 * i + 1] < 1), F.col("__edges")[2 * i + 1]).otherwise(F.col("__max"))
        return F.struct(F.lit(name).alias("q"), (F.lit(float(q)) * (F.col("__n") - 1)).alias("pos"),
                        F.col("__n").alias("n"), low.alias("low"), high.alias("high"))

    wanted = groups.select(*g, F.array(*[between(i, *item) for i, item in enumerate(qs.items())]).alias("__wanted"))
    spark = long.sparkSession
    # One row for each group, written so that Spark knows its size.
    wanted = write_table(wanted, work_path(spark, "quantile-edges"))
    v, low, high = F.col(value_col), F.col("__w.low"), F.col("__w.high")
    side = F.when(v < low, -1).when(v > high, 1).otherwise(0).alias("__side")
    counts = (join_groups(rows, wanted, g, "inner").select(*g, value_col, F.explode("__wanted").alias("__w"))
              .groupBy(*g, "__w", side, F.when((v >= low) & (v <= high), v).alias("__v"))
              .agg(F.count(F.lit(1)).alias("__c"), F.min(v).alias("__least"), F.max(v).alias("__most")))
    counts = write_table(counts, work_path(spark, "quantile-values"))

    upto = F.sum("__c").over(Window.partitionBy(*g, "__w.q").orderBy("__side", "__v"))
    ranked = counts.withColumn("__upto", upto)
    first = F.floor("__w.pos").cast("long")
    second = F.least(first + 1, F.col("__w.n") - 1)

    def at(rank: Column) -> Column:
        """The value at a rank, known also for the first and last row of a range."""
        inside = (F.col("__upto") - F.col("__c") <= rank) & (rank < F.col("__upto"))
        value = F.when((rank == F.col("__upto") - F.col("__c")) | (F.col("__side") == 0), F.col("__least"))
        return F.max(F.when(inside, value.when(rank == F.col("__upto") - 1, F.col("__most"))))

    picked = ranked.groupBy(*g, F.col("__w.q").alias("q"), F.col("__w.pos").alias("__pos")).agg(
        at(first).alias("__v0"), at(second).alias("__v1"))
    picked = write_table(picked, work_path(spark, "quantile-neighbours"))
    if error < 1 and not picked.where("__v0 IS NULL OR __v1 IS NULL").isEmpty():
        return exact_quantiles(long, group_cols, value_col, qs, error * 100)
    frac = F.col("__pos") - F.floor("__pos")
    # Interpolate from the nearer order statistic, as NumPy does.
    value = F.when(frac >= 0.5, F.col("__v1") - (F.col("__v1") - F.col("__v0")) * (1 - frac)) \
        .otherwise(F.col("__v0") + (F.col("__v1") - F.col("__v0")) * frac)
    value = F.when(F.col("__v0") == F.col("__v1"), F.col("__v0")).otherwise(value)
    long_q = picked.select(*g, "q", value.alias("__qv"))
    return long_q.groupBy(*g).pivot("q", list(qs)).agg(F.first("__qv"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column;
    NULL and NaN are skipped."""
    long = unpivot(df, cols, "double").withColumn(
        "value", F.when(~F.isnan("value"), F.col("value")))
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = exact_quantiles(long, ["column_name"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    names = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    out = names.join(moments, "column_name", "left").join(q, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).alias("count"),
                      "mean", "std", "min", "p25", "p50", "p75", "max")


def class_shares(long: DataFrame, label: str) -> DataFrame:
    """Per (column_name, value): rows and the share of label 0 and label 1."""
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 0).alias("__n0"), F.count_if(F.col(label) == 1).alias("__n1")
    ).select("column_name", "value", "rows",
             (F.col("__n0") / F.col("rows")).alias("share_legit"),
             (F.col("__n1") / F.col("rows")).alias("share_fraud"))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both are present; NULL when either
    side is constant or fewer than two rows remain."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlations_with(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """``feature, correlation`` of each column with ``target`` from one aggregate."""
    wide = df.agg(*[pearson(F.col(c).cast("double"), F.col(target).cast("double")).alias(c)
                    for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("correlation"))
                      for c in cols])
    return wide.select(F.explode(pairs).alias("p")).select("p.feature", "p.correlation")


def histogram(long: DataFrame, bins: dict[str, int], class_col: str | None = None) -> DataFrame:
    """Equal-width histograms of ``value`` per ``feature`` (and class).

    Edges come from the minimum and maximum of each feature over all its rows
    (both classes); a constant feature is widened by 0.5 each side.  Bin i
    holds lower <= x < upper, the last bin also the maximum; empty bins are
    listed with 0 rows.
    """
    spark = long.sparkSession
    vals = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    cls = F.col(class_col) if class_col else F.lit(None).cast("int")
    vals = vals.select("feature", cls.alias("class"), "value")
    nbins = spark.createDataFrame(list(bins.items()), "feature string, n int")
    edges = vals.groupBy("feature").agg(F.min("value").alias("__lo0"), F.max("value").alias("__hi0"))
    same = F.col("__lo0") == F.col("__hi0")
    edges = edges.join(F.broadcast(nbins), "feature").select(
        "feature", "n",
        F.when(same, F.col("__lo0") - 0.5).otherwise(F.col("__lo0")).alias("lo"),
        F.when(same, F.col("__hi0") + 0.5).otherwise(F.col("__hi0")).alias("hi"))

    def lower(i):
        return F.col("lo") + (i - 1) * (F.col("hi") - F.col("lo")) / F.col("n")

    # One row per feature: at most len(bins) rows.
    e = F.broadcast(edges)
    guess = F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.col("n")) + 1
    b0 = F.least(F.greatest(guess, F.lit(1)), F.col("n"))
    b1 = F.when(F.col("value") < lower(b0), b0 - 1).otherwise(b0)
    b2 = F.when((b1 < F.col("n")) & (F.col("value") >= lower(b1 + 1)), b1 + 1).otherwise(b1)
    counted = vals.join(e, "feature").select("feature", "class", b2.cast("int").alias("bin")) \
        .groupBy("feature", "class", "bin").agg(F.count(F.lit(1)).alias("rows"))
    classes = vals.select("feature", "class").distinct()
    grid = classes.join(e, "feature").select(
        "feature", "class", "lo", "hi", "n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("bin"))
    grid = grid.select("feature", "class", F.col("bin").cast("int").alias("bin"),
                       lower(F.col("bin")).alias("lower"), lower(F.col("bin") + 1).alias("upper"))
    cond = ((grid["feature"] == counted["feature"]) & grid["class"].eqNullSafe(counted["class"])
            & (grid["bin"] == counted["bin"]))
    return grid.join(counted, cond, "left").select(
        grid["feature"], grid["class"], grid["bin"], "lower", "upper",
        F.coalesce(counted["rows"], F.lit(0)).alias("rows"))


#: Cells of the density sums are this many to a bandwidth, and each keeps so many
#: moments: enough for twelve digits at any distance.
_CELLS, _MOMENTS = 16, 18
#: Bandwidths from which on the kernel is zero in double precision.
_REACH = 39


def density_curves(long: DataFrame, bins: dict[str, int], points: int = 200) -> DataFrame:
    """Gaussian kernel densities at ``points`` evenly spaced points over each
    feature's range, scaled to the count scale of its ``bins``-bin histogram.

    Values are combined into cells much narrower than the bandwidth h.  With
    distances in units of h, a value at u from its cell's centre adds
    exp(-(t - u)^2 / 2) to a point at t, which is exp(-t^2 / 2) times the sum of
    t^k / k! times u^k exp(-u^2 / 2).  So the sums of the latter over a cell,
    one for each k, stand for all of its values, and cells times points within
    reach are bounded however many values there are.
    """
    spark = long.sparkSession
    vals = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    stats = vals.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    nbins = spark.createDataFrame(list(bins.items()), "feature string, nb int")
    # One row per feature.
    stats = F.broadcast(stats.join(F.broadcast(nbins), "feature").where(F.col("s") > 0).select(
        "feature", "n", "lo", "hi", "nb",
        (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h")))

    centre = F.col("lo") + (F.col("cell") + 0.5) * F.col("h") / _CELLS
    placed = vals.join(stats, "feature").withColumn(
        "cell", F.floor((F.col("value") - F.col("lo")) / F.col("h") * _CELLS)).select(
        "feature", "cell", ((F.col("value") - centre) / F.col("h")).alias("u"))
    terms = [F.exp(-F.col("u") * F.col("u") / 2)]
    for _ in range(_MOMENTS - 1):
        terms.append(terms[-1] * F.col("u"))
    cells = placed.groupBy("feature", "cell").agg(*[F.sum(t).alias(f"m{k}") for k, t in enumerate(terms)])

    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    first = F.greatest(F.ceil((centre - _REACH * F.col("h") - F.col("lo")) / step) + 1, F.lit(1))
    last = F.least(F.floor((centre + _REACH * F.col("h") - F.col("lo")) / step) + 1, F.lit(points))
    x = F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    near = cells.join(stats, "feature").where(first <= last).withColumn(
        "point", F.explode(F.sequence(first, last))).withColumn("t", (x - centre) / F.col("h"))
    series = F.col(f"m{_MOMENTS - 1}")
    for k in reversed(range(_MOMENTS - 1)):
        series = F.col(f"m{k}") + series * F.col("t") / (k + 1)
    summed = near.groupBy("feature", "point").agg(F.sum(F.exp(-F.col("t") * F.col("t") / 2) * series).alias("k"))

    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(points).cast("long"))))
    width = (F.col("hi") - F.col("lo")) / F.col("nb")
    density = F.coalesce("k", F.lit(0.0)) / (F.col("h") * F.lit(math.sqrt(2 * math.pi))) * width
    return grid.join(summed, ["feature", "point"], "left").select(
        "feature", F.col("point").cast("int").alias("point"), x.alias("x"), density.alias("density"))


def box_stats(long: DataFrame) -> DataFrame:
    """Per (feature, class): rows, quartiles, whiskers within 1.5 IQR and the
    number of values outside them."""
    vals = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    q = exact_quantiles(vals, ["feature", "class"], "value",
                        {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("__iqr", F.col("q3") - F.col("q1"))
    # One row per feature and class.
    withq = vals.join(F.broadcast(q), ["feature", "class"])
    lo_f = F.col("q1") - 1.5 * F.col("__iqr")
    hi_f = F.col("q3") + 1.5 * F.col("__iqr")
    whisk = withq.groupBy("feature", "class", "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.when(F.col("value") >= lo_f, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi_f, F.col("value"))).alias("upper_whisker"),
        F.count_if(F.col("value") < lo_f).alias("__below_fence"),
        F.count_if(F.col("value") > hi_f).alias("__above_fence"))
    return whisk.select("feature", "class", "rows", "q1", "median", "q3", "lower_whisker",
                        "upper_whisker", (F.col("__below_fence") + F.col("__above_fence")).alias("outliers"))
