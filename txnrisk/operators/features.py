"""Derived purchase features: country, time parts, signup gap, frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import day_of_week, hour_of_day, hours_between
from txnrisk.operators.geo import lookup_contain
from txnrisk.session import work_path
from txnrisk.sources.sinks import write_table

#: Columns of clean purchases that the engineered features but the country are made of.
ENGINEERED_FROM = ("user_id", "device_id", "signup_time", "purchase_time")


def attach_group_count(df: DataFrame, key: str, out_col: str, counted: DataFrame | None = None) -> DataFrame:
    """Rows sharing ``key`` counted over the whole table, on every row.

    ``counted`` may give the same rows in a form that is cheaper to read.

    Counted as a pre-aggregated group-by joined back rather than a window, so
    a hot key is combined map-side.  The counts are written first: Spark splits
    the join of a hot key only where nothing but a scan is on the other side.
    A NULL key gets a NULL count.
    """
    counts = (df if counted is None else counted).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out_col))
    counts = write_table(counts, work_path(df.sparkSession, out_col))
    return df.join(counts, key, "left").select(*df.columns, out_col)


def count_so_far(df: DataFrame, key: str, time_col: str, out_col: str) -> DataFrame:
    """Rows sharing ``key`` up to each row's own time, itself and others of that
    moment included.  A NULL key gets a NULL count.

    Rows are counted per moment first, so the running sum of a hot key is as
    long as the time covered, not as its rows.
    """
    moments = df.where(F.col(key).isNotNull()).groupBy(key, time_col).agg(F.count(F.lit(1)).alias(out_col))
    so_far = F.sum(out_col).over(Window.partitionBy(key).orderBy(time_col))
    return df.join(moments.withColumn(out_col, so_far), [key, time_col], "left").select(*df.columns, out_col)


def add_time_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "hour_of_day": hour_of_day("purchase_time"),
        "day_of_week": day_of_week("purchase_time"),
        "time_since_signup_hours": hours_between("purchase_time", "signup_time"),
    })


def engineer_purchases(clean: DataFrame, ranges: DataFrame | None) -> DataFrame:
    """Country by containing block, time features and purchase frequencies.

    Without ``ranges`` there is no country column.  The clean rows are written
    first, as both counts and the result read them.
    """
    clean = write_table(clean, work_path(clean.sparkSession, "clean-purchases"))
    enriched = clean if ranges is None else lookup_contain(clean, "ip_address_int", ranges, "country")
    enriched = add_time_features(enriched)
    enriched = attach_group_count(enriched, "user_id", "user_transaction_count", clean)
    return attach_group_count(enriched, "device_id", "device_transaction_count", clean)
