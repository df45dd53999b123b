"""End-to-end runs: loading the raw tables, the whole preparation run, and
risk scoring of purchases with rule flags."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.cleaning import PURCHASE_COLUMNS
from txnrisk.operators.encoding import category_table
from txnrisk.operators.profile import missing_counts, repeated_row_count
from txnrisk.operators.risk import rate_by_group, top_k
from txnrisk.operators.trees import score
from txnrisk.plans.explanation import PURCHASE_MODEL, load_model
from txnrisk.plans.features import card_model_matrix, purchase_model_matrix
from txnrisk.plans.inputs import engineered, raw
from txnrisk.plans.purchases import CATEGORICAL_FEATURES, device_velocity
from txnrisk.session import work_path
from txnrisk.sources.sinks import finish_run, new_run, write_table
from txnrisk.sources.tables import RAW_TABLES, SCHEMAS, read_csv, read_table, table_path

log = logging.getLogger(__name__)


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the three raw tables, each read with its
    declared schema (a missing or mistyped column fails the run)."""
    parts = []
    for name in RAW_TABLES:
        df = read_table(spark, data_dir, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(SCHEMAS[name].fields)).cast("int").alias("column_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({len(SCHEMAS[t].fields)} AS INTEGER) AS column_count "
    f"FROM {t}" for t in RAW_TABLES)


def import_csv_exports(spark: SparkSession, csv_dir: str, output_path: str | None = None,
                       line_breaks: bool = True) -> str:
    """Import ``<csv_dir>/<table>.csv`` of the three raw tables.

    All of them are written as typed tables below ``output_path``.  Returns
    their folder, which every job takes as its data folder.  With
    ``line_breaks=False``, for exports without any in their fields, large files
    are read by many tasks.
    """
    home = output_path or work_path(spark, "imported")
    run = new_run(home)
    for name in RAW_TABLES:
        table = read_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name, line_breaks=line_breaks)
        write_table(table, table_path(run, name))
    finish_run(spark, home, run)
    return run


def preprocess_all_datasets(spark: SparkSession, data_dir: str, output_path: str | None = None,
                            min_rows: int = 50, k: int = 10) -> DataFrame:
    """The whole preparation run.

    Loads and reports the raw tables, cleans and enriches purchases (the
    enriched table is written once and reused), reports the riskiest
    countries, and writes both model-ready tables with their fitted scaling
    statistics and category lists below ``output_path``.  Returns the
    riskiest countries.
    """
    home = output_path or work_path(spark, "prepared")
    out = new_run(home)
    shapes = {r["table_name"]: (r["row_count"], r["column_count"])
              for r in load_raw_tables(spark, data_dir).collect()}
    log.info("raw table shapes: %s", shapes)
    purchases = raw(spark, data_dir, "purchases")
    log.info("purchases missing per column: %s",
             {r["column_name"]: r["missing"] for r in missing_counts(purchases).collect()})
    log.info("repeated purchase rows before cleaning: %d", repeated_row_count(purchases))
    feats = write_table(engineered(spark, data_dir), f"{out}/engineered_purchases")
    risky = top_k(rate_by_group(feats, "country", min_rows=min_rows)
                  .select("country", "fraud_rate", "transactions"), k,
                  F.desc("fraud_rate"), F.asc("country"))
    risky = write_table(risky, f"{out}/top_risky_countries")
    matrix, scaler, _ = purchase_model_matrix(feats)
    write_table(matrix, f"{out}/purchase_features")
    scaler.save(spark, f"{out}/purchase_scaler")
    category_table(feats, CATEGORICAL_FEATURES).drop("__col_order").coalesce(1) \
        .write.parquet(f"{out}/purchase_categories")
    cards = raw(spark, data_dir, "card_transactions")
    log.info("repeated card rows before removal: %d", repeated_row_count(cards))
    card_matrix, card_scaler = card_model_matrix(cards)
    write_table(card_matrix, f"{out}/card_features")
    card_scaler.save(spark, f"{out}/card_scaler")
    finish_run(spark, home, out)
    return risky


def score_and_flag_purchases(spark: SparkSession, data_dir: str, output_path: str | None = None,
                             window_hours: float = 4.0) -> DataFrame:
    """Clean, enrich and score purchases with the saved e-commerce model,
    attach the quick-purchase and device-velocity flags, and write the table."""
    ens = load_model(spark, data_dir, PURCHASE_MODEL)
    feats = engineered(spark, data_dir)
    model_inputs = {f"__m_{f}": F.col(f).cast("double") for f in ens.features}
    renamed = type(ens)(ens.name, list(model_inputs), ens.base_margin, ens.trees)
    index = dict(zip(ens.features, model_inputs))
    for t in renamed.trees:
        t.feature = {n: index.get(f, f) for n, f in t.feature.items()}
    scored = score(feats.withColumns(model_inputs), renamed)
    h = F.col("time_since_signup_hours")
    flagged = device_velocity(raw(spark, data_dir, "purchases")).select(
        "device_id", F.lit(True).alias("__flagged"))
    out = scored.join(flagged, "device_id", "left").select(
        *PURCHASE_COLUMNS, "country", "probability", "prediction",
        ((h >= 0) & (h <= F.lit(window_hours))).alias("quick_purchase"),
        F.coalesce(F.col("__flagged"), F.lit(False)).alias("device_flagged"))
    home = output_path or work_path(spark, "scored_purchases")
    run = new_run(home)
    result = write_table(out, f"{run}/table")
    finish_run(spark, home, run)
    return result
