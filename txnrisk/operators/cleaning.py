"""Typing and de-duplication of raw purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnrisk.functions import ip_to_int, nan_to_null, parse_timestamp

PURCHASE_COLUMNS = ["user_id", "signup_time", "purchase_time", "purchase_value", "device_id",
                    "ip_address", "source", "browser", "sex", "age", "class"]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column kept once (NULL equals NULL, NaN equals NaN).

    A hash aggregate with map-side combining, so even a group of copies that
    holds a large share of the table collapses before the shuffle.
    """
    return df.dropDuplicates()


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Distinct raw purchases, typed: timestamps parsed, NaN value to NULL,
    and the address text as an integer in ``ip_address_int``."""
    d = distinct_rows(purchases.select(*PURCHASE_COLUMNS))
    return d.select(
        "user_id",
        parse_timestamp("signup_time").alias("signup_time"),
        parse_timestamp("purchase_time").alias("purchase_time"),
        nan_to_null("purchase_value").alias("purchase_value"),
        "device_id", "ip_address", "source", "browser", "sex", "age", "class",
        ip_to_int("ip_address").alias("ip_address_int"),
    )
