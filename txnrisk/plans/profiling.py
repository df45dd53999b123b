"""Exploration jobs over the raw purchase and card tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import cyclic_hour, hour_of_day, nan_to_null, parse_timestamp
from txnrisk.operators import profile as P
from txnrisk.operators.risk import top_k_ranked
from txnrisk.plans.inputs import engineered_numerics, raw, with_time
from txnrisk.plans.purchases import ENGINEERED_SQL_CTE
from txnrisk.session import work_path
from txnrisk.sources.sinks import write_table
from txnrisk.sources.tables import CARD_COMPONENTS, CARD_FEATURES, RAW_TABLES

PURCHASE_NUMERICS = ["user_id", "purchase_value", "age", "class"]
PURCHASE_TEXTS = ["signup_time", "purchase_time", "device_id", "ip_address", "source", "browser", "sex"]
CARD_COLUMNS = CARD_FEATURES + ["Class"]
PURCHASE_HIST_BINS = {"purchase_value": 50, "age": 30}
SIGNUP_GAP_BINS = {"time_since_signup_hours": 50}
CARD_HIST_BINS = {"Time": 100, "hour_of_day_cyclic": 48, "Amount": 100}


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, column types and non-missing counts of the raw purchase and card tables."""
    return P.overview(raw(spark, data_dir, "purchases"), "purchases").unionByName(
        P.overview(raw(spark, data_dir, "card_transactions"), "card_transactions"))


def missing_value_report(spark: SparkSession, data_dir: str, only_missing: bool = False) -> DataFrame:
    """Missing count and percentage for every column of the raw purchase and card tables."""
    return P.missing_report(raw(spark, data_dir, "purchases"), "purchases", only_missing).unionByName(
        P.missing_report(raw(spark, data_dir, "card_transactions"), "card_transactions", only_missing))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored, distinct and repeated rows of each raw table."""
    parts = [P.duplicate_summary(raw(spark, data_dir, t), t) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in RAW_TABLES)


def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchases stored more than once, with their number of copies."""
    return P.repeated_rows(raw(spark, data_dir, "purchases"))


REPEATED_ROWS_SQL = "SELECT *, count(*) AS copies FROM purchases GROUP BY ALL HAVING count(*) > 1"


def describe_purchase_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of the numeric purchase columns."""
    return P.describe_numeric(raw(spark, data_dir, "purchases"), PURCHASE_NUMERICS)


def _describe_sql(table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        v = f'CAST("{c}" AS DOUBLE)'
        parts.append(
            f"SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, "
            f"min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, "
            f"quantile_cont(x, 0.75) AS p75, max(x) AS max "
            f"FROM (SELECT CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS x FROM {table}) t")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_PURCHASE_NUMERICS_SQL = _describe_sql("purchases", PURCHASE_NUMERICS)


def describe_card_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every column of the raw card table."""
    return P.describe_numeric(raw(spark, data_dir, "card_transactions"), CARD_COLUMNS)


DESCRIBE_CARD_COLUMNS_SQL = _describe_sql("card_transactions", CARD_COLUMNS)


def describe_purchase_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count, distinct values, most frequent value and its count per text column."""
    return P.describe_categorical(raw(spark, data_dir, "purchases"), PURCHASE_TEXTS)


DESCRIBE_PURCHASE_CATEGORIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, (SELECT count({c}) FROM purchases) AS count,
  (SELECT count(DISTINCT {c}) FROM purchases) AS distinct_values,
  (SELECT {c} FROM purchases WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1) AS top,
  (SELECT count(*) FROM purchases WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS top_freq"""
    for c in PURCHASE_TEXTS)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each source, browser, sex and purchase hour among raw purchases."""
    p = raw(spark, data_dir, "purchases").withColumn(
        "hour_of_day", hour_of_day(parse_timestamp("purchase_time")).cast("string"))
    long = P.unpivot(p, ["source", "browser", "sex", "hour_of_day"]).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


CATEGORY_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM purchases "
     f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in ("source", "browser", "sex")]
    + ["SELECT 'hour_of_day', CAST(hour(try_strptime(purchase_time, '%Y-%m-%d %H:%M:%S')) AS VARCHAR), "
       "count(*) FROM purchases WHERE regexp_matches(purchase_time, "
       "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
       "AND try_strptime(purchase_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 2"])


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of each label in the raw purchase and card tables."""
    e = raw(spark, data_dir, "purchases").select(F.lit("ecommerce").alias("dataset"),
                                                 F.col("class").alias("label"))
    c = raw(spark, data_dir, "card_transactions").select(F.lit("cards").alias("dataset"),
                                                         F.col("Class").alias("label"))
    counts = e.unionByName(c).where(F.col("label").isNotNull()) \
        .groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("dataset").agg(F.sum("rows").alias("__total"))
    return counts.join(totals, "dataset").select(
        "dataset", "label", "rows", (F.lit(100.0) * F.col("rows") / F.col("__total")).alias("pct"))


CLASS_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT 'ecommerce' AS dataset, class AS label, count(*) AS rows FROM purchases WHERE class IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'cards', Class, count(*) FROM card_transactions WHERE Class IS NOT NULL GROUP BY 2)
SELECT dataset, label, rows, 100.0 * rows / sum(rows) OVER (PARTITION BY dataset) AS pct FROM c"""


def class_share_by_source_and_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of legitimate and fraud purchases within each source and browser."""
    p = raw(spark, data_dir, "purchases")
    return P.class_shares(P.unpivot(p, ["source", "browser"], keep=["class"]), "class")


CLASS_SHARE_BY_SOURCE_AND_BROWSER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows, "
    f"count_if(class = 0) / count(*) AS share_legit, count_if(class = 1) / count(*) AS share_fraud "
    f"FROM purchases WHERE {c} IS NOT NULL GROUP BY {c}" for c in ("source", "browser"))


def _purchase_hist_long(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    p = raw(spark, data_dir, "purchases")
    flat = P.unpivot(p, list(PURCHASE_HIST_BINS), "double").withColumnRenamed("column_name", "feature")
    gap = engineered_gap(spark, data_dir, 500.0)
    return flat, gap


def engineered_gap(spark: SparkSession, data_dir: str, below: float) -> DataFrame:
    t = with_time(spark, data_dir)
    return t.where(F.col("time_since_signup_hours") < below).select(
        F.lit("time_since_signup_hours").alias("feature"), "class",
        F.col("time_since_signup_hours").alias("value"))


def purchase_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of value and age over stored purchases, and of the signup
    gap below 500 hours by class over clean purchases."""
    flat, gap = _purchase_hist_long(spark, data_dir)
    return P.histogram(flat, PURCHASE_HIST_BINS).unionByName(
        P.histogram(gap, SIGNUP_GAP_BINS, class_col="class"))


def _card_long(spark: SparkSession, data_dir: str) -> DataFrame:
    c = raw(spark, data_dir, "card_transactions").withColumn("hour_of_day_cyclic", cyclic_hour("Time"))
    return P.unpivot(c, list(CARD_HIST_BINS), "double").withColumnRenamed("column_name", "feature")


def card_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of elapsed time, hour of day and amount over stored card payments."""
    return P.histogram(_card_long(spark, data_dir), CARD_HIST_BINS)


def _hist_sql(source: str, feature_bins: dict[str, int], by_class: bool) -> str:
    parts = []
    for f, n in feature_bins.items():
        cls = "class" if by_class else "CAST(NULL AS INTEGER)"
        parts.append(f"""
SELECT feature, class, bin, lower, upper, COALESCE(rows, 0) AS rows FROM (
  SELECT g.feature, g.class, g.bin, g.lower, g.upper, c.rows FROM (
    SELECT '{f}' AS feature, k.class, b.bin,
           e.lo + (b.bin - 1) * (e.hi - e.lo) / {n} AS lower, e.lo + b.bin * (e.hi - e.lo) / {n} AS upper
    FROM e_{f} e, (SELECT DISTINCT {cls} AS class FROM v_{f}) k,
         (SELECT range::INTEGER AS bin FROM range(1, {n} + 1)) b) g
  LEFT JOIN (
    SELECT class, bin, count(*) AS rows FROM (
      SELECT {cls} AS class,
        CASE WHEN x >= e.lo + LEAST(GREATEST(floor((x - e.lo) / (e.hi - e.lo) * {n}) + 1, 1), {n}) * (e.hi - e.lo) / {n}
                  AND LEAST(GREATEST(floor((x - e.lo) / (e.hi - e.lo) * {n}) + 1, 1), {n}) < {n}
             THEN LEAST(GREATEST(floor((x - e.lo) / (e.hi - e.lo) * {n}) + 1, 1), {n}) + 1
             WHEN x < e.lo + (LEAST(GREATEST(floor((x - e.lo) / (e.hi - e.lo) * {n}) + 1, 1), {n}) - 1) * (e.hi - e.lo) / {n}
             THEN LEAST(GREATEST(floor((x - e.lo) / (e.hi - e.lo) * {n}) + 1, 1), {n}) - 1
             ELSE LEAST(GREATEST(floor((x - e.lo) / (e.hi - e.lo) * {n}) + 1, 1), {n}) END AS bin
      FROM v_{f}, e_{f} e) t GROUP BY ALL) c
  ON g.bin = c.bin AND g.class IS NOT DISTINCT FROM c.class) z""")
    ctes = []
    for f in feature_bins:
        ctes.append(f"v_{f} AS (SELECT * FROM ({source.format(f=f)}) s WHERE x IS NOT NULL AND NOT isnan(x))")
        ctes.append(f"e_{f} AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo, "
                    f"CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v_{f})")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


PURCHASE_HISTOGRAMS_SQL = "SELECT * FROM (" + _hist_sql(
    "SELECT CAST({f} AS DOUBLE) AS x FROM purchases", PURCHASE_HIST_BINS, False) + \
    ") a UNION ALL SELECT * FROM (WITH " + ENGINEERED_SQL_CTE + ", " + _hist_sql(
    "SELECT time_since_signup_hours AS x, class FROM feats WHERE time_since_signup_hours < 500",
    SIGNUP_GAP_BINS, True)[len("WITH "):] + ") b"

CARD_HISTOGRAMS_SQL = _hist_sql(
    "SELECT CAST(CASE '{f}' WHEN 'Time' THEN Time WHEN 'Amount' THEN Amount "
    "ELSE Time / 3600.0 - 24.0 * floor(Time / 3600.0 / 24.0) END AS DOUBLE) AS x FROM card_transactions",
    CARD_HIST_BINS, False)


def density_curves(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Kernel density curves over the unsplit purchase and card histograms, in counts."""
    p = raw(spark, data_dir, "purchases")
    flat = P.unpivot(p, list(PURCHASE_HIST_BINS), "double").withColumnRenamed("column_name", "feature")
    return P.density_curves(flat, PURCHASE_HIST_BINS, points).unionByName(
        P.density_curves(_card_long(spark, data_dir), CARD_HIST_BINS, points))


#: Box-plot features: stored purchase columns, engineered ones with the value they stay below, and card columns.
BOX_PURCHASE = ["purchase_value", "age"]
BOX_ENGINEERED = {"time_since_signup_hours": 1000, "device_transaction_count": 30, "user_transaction_count": 10}
BOX_CARD = ["Amount"] + CARD_COMPONENTS[:8]


def box_stats_by_class(spark: SparkSession, data_dir: str, features: list[str] | None = None) -> DataFrame:
    """Box-plot numbers per class for the compared purchase and card features,
    or for some ``features`` of them; only their tables are then read."""
    def chosen(names) -> list[str]:
        return [n for n in names if features is None or n in features]

    def long(table: DataFrame, names: list[str], label: str = "class") -> DataFrame:
        return P.unpivot(table, names, "double", keep=[label]).select(
            F.col("column_name").alias("feature"), F.col(label).alias("class"), "value")

    parts = []
    if names := chosen(BOX_PURCHASE):
        parts.append(long(raw(spark, data_dir, "purchases"), names))
    if names := chosen(BOX_ENGINEERED):
        counts = set(names) - {"time_since_signup_hours"}
        e = (engineered_numerics if counts else with_time)(spark, data_dir)
        capped = e.select("class", *[F.when(F.col(n) < BOX_ENGINEERED[n], F.col(n)).alias(n) for n in names])
        # Quartiles and whiskers take several passes.
        parts.append(long(write_table(capped, work_path(spark, "box-values")), names))
    if names := chosen(BOX_CARD):
        parts.append(long(raw(spark, data_dir, "card_transactions"), names, "Class"))
    return P.box_stats(reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull()))


def card_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each card column with the fraud label."""
    return P.correlations_with(raw(spark, data_dir, "card_transactions"), CARD_FEATURES, "Class")


def _corr_sql(c: str) -> str:
    return (f"regr_sxy(Class::DOUBLE, \"{c}\") / "
            f"NULLIF(sqrt(regr_sxx(Class::DOUBLE, \"{c}\") * regr_syy(Class::DOUBLE, \"{c}\")), 0)")


CARD_LABEL_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {_corr_sql(c)} AS correlation FROM card_transactions" for c in CARD_FEATURES)


def top_label_correlated_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` card columns with the largest absolute correlation with fraud."""
    corr = card_label_correlations(spark, data_dir).withColumn("abs_correlation", F.abs("correlation"))
    ranked = top_k_ranked(corr, k, [F.desc_nulls_last("abs_correlation"), F.asc("feature")])
    return ranked.select("feature", "correlation", "abs_correlation", F.col("rank").cast("int").alias("rank"))


TOP_LABEL_CORRELATED_FEATURES_SQL = f"""
WITH c AS ({CARD_LABEL_CORRELATIONS_SQL})
SELECT feature, correlation, abs(correlation) AS abs_correlation, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature ASC) AS INTEGER) AS rank
  FROM c) t WHERE rank <= 10"""


def approx_distinct_keys(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Sketch-based distinct counts of accounts, devices and addresses."""
    p = raw(spark, data_dir, "purchases")
    cols = ["user_id", "device_id", "ip_address"]
    wide = p.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("approx_distinct"))
                      for c in cols])
    return wide.select(F.explode(pairs).alias("p")).select("p.column_name", "p.approx_distinct")


def approx_purchase_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based quartiles of purchase value and of the signup gap."""
    p = raw(spark, data_dir, "purchases").select(
        F.lit("purchase_value").alias("feature"), nan_to_null("purchase_value").alias("value"))
    g = with_time(spark, data_dir).select(
        F.lit("time_since_signup_hours").alias("feature"), F.col("time_since_signup_hours").alias("value"))
    q = p.unionByName(g).where(F.col("value").isNotNull()).groupBy("feature").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("feature", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` stored purchases by purchase time text, user and the
    remaining columns (NULL last)."""
    p = raw(spark, data_dir, "purchases")
    order = ["purchase_time", "user_id"] + [c for c in p.columns if c not in ("purchase_time", "user_id")]
    return p.orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)


PREVIEW_ROWS_SQL = """
SELECT * FROM purchases
ORDER BY purchase_time NULLS LAST, user_id NULLS LAST, signup_time NULLS LAST, purchase_value NULLS LAST,
  device_id NULLS LAST, ip_address NULLS LAST, source NULLS LAST, browser NULLS LAST, sex NULLS LAST,
  age NULLS LAST, class NULLS LAST
LIMIT 5"""

