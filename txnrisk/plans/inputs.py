"""Shared first steps of the purchase jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.cleaning import clean_purchases
from txnrisk.operators.features import ENGINEERED_FROM, add_time_features, engineer_purchases
from txnrisk.operators.geo import lookup_contain
from txnrisk.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, typed purchases."""
    return clean_purchases(raw(spark, data_dir, "purchases"))


def with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned purchases with the country of the containing block."""
    return lookup_contain(cleaned(spark, data_dir), "ip_address_int",
                          raw(spark, data_dir, "ip_ranges"), "country")


def with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned purchases with time features (no country or frequencies)."""
    return add_time_features(cleaned(spark, data_dir))


def engineered_numerics(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Cleaned purchases with every engineered feature but the country.

    With ``columns``, other columns of the purchases are left out, unless a
    feature is made of them.
    """
    clean = cleaned(spark, data_dir)
    if columns is not None:
        clean = clean.select(*[c for c in clean.columns if c in columns or c in ENGINEERED_FROM])
    return engineer_purchases(clean, None)


def engineered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned purchases with every engineered feature."""
    return engineer_purchases(cleaned(spark, data_dir), raw(spark, data_dir, "ip_ranges"))
