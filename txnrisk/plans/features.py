"""Model-ready feature tables and the fitted transforms, splits and weights
that produce them."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.cleaning import PURCHASE_COLUMNS, distinct_rows
from txnrisk.operators.encoding import (ScalerModel, category_positions, category_table, fit_one_hot, fit_scaler,
                                         number_categories)
from txnrisk.operators.profile import repeated_row_count
from txnrisk.operators.sampling import sample_exact, skip_rows, stratified_folds, stratified_split
from txnrisk.plans.inputs import engineered, raw
from txnrisk.plans.purchases import CATEGORICAL_FEATURES, ENGINEERED_SQL_CTE, NUMERIC_FEATURES
from txnrisk.session import work_path
from txnrisk.sources.sinks import finish_run, new_run, write_table
from txnrisk.sources.tables import CARD_FEATURES

log = logging.getLogger(__name__)

CARD_COLUMNS = CARD_FEATURES + ["Class"]


def standard_scale_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted standardiser of the seven numeric purchase features."""
    return fit_scaler(engineered(spark, data_dir), NUMERIC_FEATURES).to_frame(spark)


STANDARD_SCALE_NUMERICS_SQL = "WITH " + ENGINEERED_SQL_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {i + 1} AS position, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_pop({c}::DOUBLE) AS std FROM feats" for i, c in enumerate(NUMERIC_FEATURES))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted categories of the four categorical purchase features."""
    return category_table(engineered(spark, data_dir), CATEGORICAL_FEATURES).drop("__col_order")


ONE_HOT_CATEGORIES_SQL = "WITH " + ENGINEERED_SQL_CTE + """,
c AS (""" + "\n  UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS category FROM feats" for c in CATEGORICAL_FEATURES) + """),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY category ASC NULLS LAST) AS INTEGER) AS position FROM c)
SELECT column_name, category, position, position = 1 AS dropped,
  CASE WHEN position > 1 THEN column_name || '=' || COALESCE(category, 'NULL') END AS indicator
FROM r"""


def purchase_model_matrix(feats: DataFrame):
    """Scaled numerics, indicator names and label, with the fitted transforms."""
    scaler = fit_scaler(feats, NUMERIC_FEATURES)
    encoder = fit_one_hot(feats, CATEGORICAL_FEATURES)
    matrix = feats.select(*[scaler.scaled(c).alias(c) for c in NUMERIC_FEATURES],
                          encoder.indicators().alias("indicators"), "class")
    return matrix, scaler, encoder


def build_purchase_model_matrix(spark: SparkSession, data_dir: str,
                                output_path: str | None = None) -> DataFrame:
    """Model-ready purchase table: seven standardised numerics, one-hot
    indicator names (first category dropped) and the label.

    The table and the fitted means, deviations and category lists are
    written below ``output_path`` (a fresh folder under the shared work
    folder by default) and the written table is returned.
    """
    feats = engineered(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    matrix, scaler, encoder = purchase_model_matrix(feats)
    home = output_path or work_path(spark, "purchase_model_matrix")
    out = new_run(home)
    scaler.save(spark, f"{out}/scaler")
    category_table(feats, CATEGORICAL_FEATURES).drop("__col_order") \
        .coalesce(1).write.parquet(f"{out}/categories")
    result = write_table(matrix, f"{out}/table")
    finish_run(spark, home, out)
    feats.unpersist()
    return result


BUILD_PURCHASE_MODEL_MATRIX_SQL = "WITH " + ENGINEERED_SQL_CTE + """,
st AS (SELECT """ + ", ".join(
    f"avg({c}::DOUBLE) AS m_{c}, stddev_pop({c}::DOUBLE) AS s_{c}" for c in NUMERIC_FEATURES) + """ FROM feats),
firsts AS (SELECT """ + ", ".join(
    f"(SELECT {c} FROM feats ORDER BY {c} ASC NULLS LAST LIMIT 1) AS f_{c}" for c in CATEGORICAL_FEATURES) + """)
SELECT """ + ", ".join(
    f"CASE WHEN s_{c} = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END ELSE ({c} - m_{c}) / s_{c} END AS {c}"
    for c in NUMERIC_FEATURES) + """,
  list_filter([""" + ", ".join(
    f"CASE WHEN {c} IS NOT DISTINCT FROM f_{c} THEN NULL ELSE '{c}=' || COALESCE({c}, 'NULL') END"
    for c in CATEGORICAL_FEATURES) + """], lambda x: x IS NOT NULL) AS indicators,
  class
FROM feats, st, firsts"""


#: Categorical columns of the sparse vectors, devices included.
SPARSE_CATEGORIES = [*CATEGORICAL_FEATURES, "device_id"]


def encode_sparse(feats: DataFrame, run: str) -> DataFrame:
    """Engineered purchases as sparse vectors, by the scaling and dictionary saved in ``run``.

    ``positions`` are those that are set and ``values`` their values: the
    numeric features first, null where missing, then 1 for each category.
    Categories that the dictionary doesn't have are left out.
    """
    spark = feats.sparkSession
    scaler = ScalerModel.load(spark, f"{run}/scaler")
    found = category_positions(feats, spark.read.parquet(f"{run}/dictionary"), SPARSE_CATEGORIES)
    numbers = F.array(*[scaler.scaled(c) for c in NUMERIC_FEATURES])
    return found.select(
        F.concat(F.array(*[F.lit(i) for i in range(len(NUMERIC_FEATURES))]), "positions").alias("positions"),
        F.concat(numbers, F.transform("positions", lambda p: F.lit(1.0))).alias("values"), "class")


def build_sparse_purchase_matrix(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Purchases as sparse training vectors, whose columns can have very many categories.

    The vectors with their labels, the dictionary of categories and the scaling
    are written below ``output_path`` (by default a fresh folder under the
    shared work folder); :func:`encode_sparse` applies them to later purchases.
    """
    home = output_path or work_path(spark, "sparse_purchase_matrix")
    out = new_run(home)
    feats = write_table(engineered(spark, data_dir), work_path(spark, "engineered-purchases"))
    fit_scaler(feats, NUMERIC_FEATURES).save(spark, f"{out}/scaler")
    write_table(number_categories(feats, SPARSE_CATEGORIES, len(NUMERIC_FEATURES)), f"{out}/dictionary")
    result = write_table(encode_sparse(feats, out), f"{out}/table")
    finish_run(spark, home, out)
    return result


def card_model_matrix(cards: DataFrame):
    """Distinct card rows with every feature standardised over those rows."""
    d = distinct_rows(cards.select(*CARD_COLUMNS))
    scaler = fit_scaler(d, CARD_FEATURES)
    return d.select(*[scaler.scaled(c).alias(c) for c in CARD_FEATURES], "Class"), scaler


def build_card_model_matrix(spark: SparkSession, data_dir: str, output_path: str | None = None,
                            report: bool = True) -> DataFrame:
    """Model-ready card table: distinct rows, every feature standardised.

    The repeated-row count is reported before removal; the table and its
    scaling statistics are written below ``output_path`` and the written
    table is returned.
    """
    cards = raw(spark, data_dir, "card_transactions")
    if report:
        log.info("repeated card rows before removal: %d", repeated_row_count(cards))
    matrix, scaler = card_model_matrix(cards)
    home = output_path or work_path(spark, "card_model_matrix")
    out = new_run(home)
    scaler.save(spark, f"{out}/scaler")
    result = write_table(matrix, f"{out}/table")
    finish_run(spark, home, out)
    return result


BUILD_CARD_MODEL_MATRIX_SQL = """
WITH d AS (SELECT DISTINCT * FROM card_transactions),
st AS (SELECT """ + ", ".join(
    f'avg("{c}") AS m_{c}, stddev_pop("{c}") AS s_{c}' for c in CARD_FEATURES) + """ FROM d)
SELECT """ + ", ".join(
    f'CASE WHEN s_{c} = 0 THEN 0.0 ELSE ("{c}" - m_{c}) / s_{c} END AS "{c}"' for c in CARD_FEATURES) + """, Class
FROM d, st"""


def stratified_split_cards(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                           seed: int = 42) -> DataFrame:
    """Distinct card rows tagged train or test, exact test size per class."""
    d = distinct_rows(raw(spark, data_dir, "card_transactions"))
    return stratified_split(d, "Class", fraction, seed)


def stratified_folds_purchases(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Distinct raw purchases with a stratified, shuffled fold number."""
    d = distinct_rows(raw(spark, data_dir, "purchases").select(*PURCHASE_COLUMNS))
    return stratified_folds(d, "class", k, seed)


def sample_rows_exact(spark: SparkSession, data_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct card rows, seeded."""
    return sample_exact(distinct_rows(raw(spark, data_dir, "card_transactions")), n, seed)


def skip_first_rows(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """Rows of both model-ready tables after their first ``n``, the stand-in
    test rows of the explanation step.

    Positions follow a stated order: purchases by user, purchase time and the
    remaining columns; card rows by Time, then V1 ... V28, Amount, Class.
    """
    feats = write_table(engineered(spark, data_dir), work_path(spark, "engineered-purchases"))
    order = ["user_id", "purchase_time", "signup_time", "purchase_value", "device_id", "ip_address",
             "source", "browser", "sex", "age", "class"]
    _, scaler, encoder = purchase_model_matrix(feats)
    p = skip_rows(feats.drop("ip_address_int"), n, order).select(
        F.lit("ecommerce").alias("dataset"), "position", F.col("class").alias("label"),
        F.array(*[scaler.scaled(c) for c in NUMERIC_FEATURES]).alias("features"), encoder.indicators().alias("indicators"))
    cards, _ = card_model_matrix(raw(spark, data_dir, "card_transactions"))
    c = skip_rows(cards, n, CARD_COLUMNS).select(
        F.lit("cards").alias("dataset"), "position", F.col("Class").alias("label"),
        F.array(*[F.col(x) for x in CARD_FEATURES]).alias("features"),
        F.lit(None).cast("array<string>").alias("indicators"))
    return p.unionByName(c)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    e = distinct_rows(raw(spark, data_dir, "purchases")).select(
        F.lit("ecommerce").alias("dataset"), F.col("class").alias("label"))
    c = distinct_rows(raw(spark, data_dir, "card_transactions")).select(
        F.lit("cards").alias("dataset"), F.col("Class").alias("label"))
    return e.unionByName(c).where(F.col("label").isNotNull())


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight per dataset and label that balances the classes of distinct rows."""
    counts = _labels(spark, data_dir).groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("dataset").agg(F.sum("rows").alias("__n"), F.count(F.lit(1)).alias("__k"))
    return counts.join(totals, "dataset").select(
        "dataset", "label", "rows", (F.col("__n") / (F.col("__k") * F.col("rows"))).alias("weight"))


BALANCED_CLASS_WEIGHTS_SQL = """
WITH l AS (
  SELECT 'ecommerce' AS dataset, class AS label FROM (SELECT DISTINCT * FROM purchases) a
  UNION ALL SELECT 'cards', Class FROM (SELECT DISTINCT * FROM card_transactions) b),
c AS (SELECT dataset, label, count(*) AS rows FROM l WHERE label IS NOT NULL GROUP BY ALL)
SELECT dataset, label, rows,
  sum(rows) OVER (PARTITION BY dataset) / (count(*) OVER (PARTITION BY dataset) * rows) AS weight
FROM c"""


def positive_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives over positives per dataset, the boosted models' fraud weight."""
    return _labels(spark, data_dir).groupBy("dataset").agg(
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.count_if(F.col("label") == 1).alias("positives")).select(
        "dataset", "negatives", "positives",
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).alias("positive_weight"))


POSITIVE_CLASS_WEIGHT_SQL = """
WITH l AS (
  SELECT 'ecommerce' AS dataset, class AS label FROM (SELECT DISTINCT * FROM purchases) a
  UNION ALL SELECT 'cards', Class FROM (SELECT DISTINCT * FROM card_transactions) b)
SELECT dataset, count_if(label = 0) AS negatives, count_if(label = 1) AS positives,
  CASE WHEN count_if(label = 1) > 0 THEN count_if(label = 0) / count_if(label = 1) END AS positive_weight
FROM l GROUP BY dataset"""
