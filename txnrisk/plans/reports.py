"""Exploration reports: many profiles of one table gathered into a single
long table ``section, item, metric, value`` that a notebook or dashboard can
pivot.  Each section is one of the profiling jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.plans import geolocation, profiling, purchases


def to_report(df: DataFrame, section: str, keys: list[str], metrics: list[str]) -> DataFrame:
    """Long form: one row per input row and metric."""
    item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]) \
        if keys else F.lit("")
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in metrics])
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.explode(pairs).alias("p")) \
        .select("section", "item", "p.metric", "p.value")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def explore_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, missing values, repeats, summaries, category counts, class
    balance, country rates, histograms, box plots and crosstabs of purchases."""
    d = data_dir
    return _union([
        to_report(profiling.column_overview(spark, d).where(F.col("table_name") == "purchases"),
                  "overview", ["column_name", "data_type"], ["position", "non_missing", "rows"]),
        to_report(profiling.missing_value_report(spark, d).where(F.col("table_name") == "purchases"),
                  "missing", ["column_name"], ["missing", "missing_pct"]),
        to_report(profiling.duplicate_row_count(spark, d).where(F.col("table_name") == "purchases"),
                  "repeats", ["table_name"], ["rows", "distinct_rows", "repeated_rows"]),
        to_report(profiling.describe_purchase_numerics(spark, d), "numeric_summary", ["column_name"],
                  ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        to_report(profiling.describe_purchase_categories(spark, d), "text_summary", ["column_name", "top"],
                  ["count", "distinct_values", "top_freq"]),
        to_report(profiling.category_value_counts(spark, d), "value_counts", ["column_name", "value"], ["rows"]),
        to_report(profiling.class_distribution(spark, d).where(F.col("dataset") == "ecommerce"),
                  "class_balance", ["label"], ["rows", "pct"]),
        to_report(geolocation.fraud_rate_by_country(spark, d), "country_rates", ["country"],
                  ["transactions", "frauds", "fraud_rate"]),
        to_report(profiling.purchase_histograms(spark, d), "histograms", ["feature", "class", "bin"],
                  ["lower", "upper", "rows"]),
        to_report(profiling.box_stats_by_class(spark, d, ["purchase_value", "age", "time_since_signup_hours"]),
            "box_plots", ["feature", "class"],
            ["rows", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]),
        to_report(profiling.class_share_by_source_and_browser(spark, d), "crosstabs", ["column_name", "value"],
                  ["rows", "share_legit", "share_fraud"]),
    ])


def explore_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, missing values, repeats, summaries, class balance, time and
    amount histograms, box plots and label correlations of card payments."""
    d = data_dir
    return _union([
        to_report(profiling.column_overview(spark, d).where(F.col("table_name") == "card_transactions"),
                  "overview", ["column_name", "data_type"], ["position", "non_missing", "rows"]),
        to_report(profiling.missing_value_report(spark, d).where(F.col("table_name") == "card_transactions"),
                  "missing", ["column_name"], ["missing", "missing_pct"]),
        to_report(profiling.duplicate_row_count(spark, d).where(F.col("table_name") == "card_transactions"),
                  "repeats", ["table_name"], ["rows", "distinct_rows", "repeated_rows"]),
        to_report(profiling.describe_card_columns(spark, d), "summary", ["column_name"],
                  ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        to_report(profiling.class_distribution(spark, d).where(F.col("dataset") == "cards"),
                  "class_balance", ["label"], ["rows", "pct"]),
        to_report(profiling.card_histograms(spark, d), "histograms", ["feature", "bin"], ["lower", "upper", "rows"]),
        to_report(profiling.box_stats_by_class(spark, d, profiling.BOX_CARD),
            "box_plots", ["feature", "class"],
            ["rows", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]),
        to_report(profiling.card_label_correlations(spark, d), "label_correlations", ["feature"], ["correlation"]),
    ])


def explore_engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by hour, weekday and class; signup-gap and frequency
    distributions under their caps; country fraud rates."""
    d = data_dir
    return _union([
        to_report(purchases.counts_by_hour_weekday_class(spark, d), "time_patterns",
                  ["dimension", "value", "class"], ["rows"]),
        to_report(profiling.box_stats_by_class(spark, d, list(profiling.BOX_ENGINEERED)),
            "capped_distributions", ["feature", "class"],
            ["rows", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]),
        to_report(profiling.purchase_histograms(spark, d).where(F.col("feature") == "time_since_signup_hours"),
                  "signup_gap_histogram", ["class", "bin"], ["lower", "upper", "rows"]),
        to_report(geolocation.top_risky_countries(spark, d), "top_risky_countries", ["country"],
                  ["fraud_rate", "transactions"]),
    ])
