"""Purchase preparation jobs: cleaning, derived features, frequencies,
imputation and the rule flags."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import (cyclic_hour, day_name, day_of_week, hour_of_day,
                               hours_between, parse_timestamp)
from txnrisk.operators.cleaning import PURCHASE_COLUMNS, distinct_rows
from txnrisk.operators.imputation import fit_imputer
from txnrisk.operators.profile import missing_counts, repeated_row_count
from txnrisk.plans.geolocation import CLEAN_PURCHASES_CTE, CONTAIN_CTE
from txnrisk.plans.inputs import cleaned, engineered, raw, with_country, with_time

log = logging.getLogger(__name__)

NUMERIC_FEATURES = ["purchase_value", "age", "hour_of_day", "day_of_week",
                    "time_since_signup_hours", "user_transaction_count",
                    "device_transaction_count"]
CATEGORICAL_FEATURES = ["source", "browser", "sex", "country"]

ENGINEERED_SQL_CTE = CLEAN_PURCHASES_CTE + """,
addr AS (SELECT ip_address_int FROM clean), """ + CONTAIN_CTE.strip() + """,
feats AS (
  SELECT c.*, COALESCE(w.country, 'Unknown') AS country,
    CAST(hour(c.purchase_time) AS INTEGER) AS hour_of_day,
    CAST(isodow(c.purchase_time) - 1 AS INTEGER) AS day_of_week,
    date_diff('microsecond', c.signup_time, c.purchase_time) / 3.6e9 AS time_since_signup_hours,
    count(*) OVER (PARTITION BY c.user_id) AS user_transaction_count,
    CASE WHEN c.device_id IS NOT NULL THEN count(*) OVER (PARTITION BY c.device_id) END
      AS device_transaction_count
  FROM clean c LEFT JOIN won w ON c.ip_address_int = w.x)"""


def clean_purchases(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """Distinct, typed raw purchases; missing values are reported, not handled.

    With ``report`` the missing count per column and the repeated-row count
    before and after cleaning are computed and logged first.
    """
    purchases = raw(spark, data_dir, "purchases")
    result = cleaned(spark, data_dir)
    if report:
        missing = {r["column_name"]: r["missing"] for r in missing_counts(purchases).collect()}
        before = repeated_row_count(purchases)
        after = repeated_row_count(result.drop("ip_address_int"))
        log.info("purchases missing per column before cleaning: %s", missing)
        log.info("repeated purchase rows before cleaning: %d, after: %d", before, after)
    return result


CLEAN_PURCHASES_SQL = "WITH " + CLEAN_PURCHASES_CTE + "\nSELECT * FROM clean"


def engineer_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchases with country, time parts, signup gap and frequencies."""
    return engineered(spark, data_dir)


ENGINEER_PURCHASE_FEATURES_SQL = "WITH " + ENGINEERED_SQL_CTE + "\nSELECT * FROM feats"


def purchase_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday number and weekday name of each distinct parseable purchase time."""
    texts = raw(spark, data_dir, "purchases").select("purchase_time").distinct()
    ts = parse_timestamp("purchase_time")
    return (texts.withColumn("__ts", ts).where(F.col("__ts").isNotNull())
            .select("purchase_time", hour_of_day("__ts").alias("hour_of_day"),
                    day_of_week("__ts").alias("day_of_week"), day_name("__ts").alias("day_name")))


_TS_OK = "regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')"

PURCHASE_TIME_PARTS_SQL = f"""
WITH t AS (
  SELECT purchase_time, try_strptime(purchase_time, '%Y-%m-%d %H:%M:%S') AS ts
  FROM (SELECT DISTINCT purchase_time FROM purchases) d WHERE {_TS_OK.format(c='purchase_time')})
SELECT purchase_time, CAST(hour(ts) AS INTEGER) AS hour_of_day,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, strftime(ts, '%a') AS day_name
FROM t WHERE ts IS NOT NULL"""


def hours_since_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed fractional hours from signup to purchase per distinct parseable text pair."""
    pairs = raw(spark, data_dir, "purchases").select("signup_time", "purchase_time").distinct()
    hours = hours_between(parse_timestamp("purchase_time"), parse_timestamp("signup_time"))
    return (pairs.withColumn("time_since_signup_hours", hours)
            .where(F.col("time_since_signup_hours").isNotNull()))


HOURS_SINCE_SIGNUP_SQL = f"""
WITH t AS (
  SELECT signup_time, purchase_time,
    CASE WHEN {_TS_OK.format(c='signup_time')} THEN try_strptime(signup_time, '%Y-%m-%d %H:%M:%S') END AS s,
    CASE WHEN {_TS_OK.format(c='purchase_time')} THEN try_strptime(purchase_time, '%Y-%m-%d %H:%M:%S') END AS p
  FROM (SELECT DISTINCT signup_time, purchase_time FROM purchases) d)
SELECT signup_time, purchase_time, date_diff('microsecond', s, p) / 3.6e9 AS time_since_signup_hours
FROM t WHERE s IS NOT NULL AND p IS NOT NULL"""


def card_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed hours and hour of the day for each distinct card payment second."""
    times = raw(spark, data_dir, "card_transactions").select("Time").distinct()
    return times.select("Time", (F.col("Time") / F.lit(3600.0)).alias("time_hours"),
                        cyclic_hour("Time").alias("hour_of_day_cyclic"))


CARD_HOUR_OF_DAY_SQL = """
SELECT Time, Time / 3600.0 AS time_hours,
       Time / 3600.0 - 24.0 * floor(Time / 3600.0 / 24.0) AS hour_of_day_cyclic
FROM (SELECT DISTINCT Time FROM card_transactions) t"""


def purchase_frequency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchases per user and per device over the whole table."""
    d = distinct_rows(raw(spark, data_dir, "purchases"))
    pairs = d.select(F.explode(F.array(
        F.struct(F.lit("user_id").alias("entity"), F.col("user_id").cast("string").alias("value")),
        F.struct(F.lit("device_id").alias("entity"), F.col("device_id").alias("value")),
    )).alias("e")).select("e.entity", "e.value").where(F.col("value").isNotNull())
    return pairs.groupBy("entity", "value").agg(F.count(F.lit(1)).alias("transactions"))


PURCHASE_FREQUENCY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchases)
SELECT 'user_id' AS entity, CAST(user_id AS VARCHAR) AS value, count(*) AS transactions
FROM d GROUP BY user_id
UNION ALL
SELECT 'device_id', device_id, count(*) FROM d WHERE device_id IS NOT NULL GROUP BY device_id"""


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of the engineered purchases with gaps filled: numeric by the
    column mean, categorical by the most frequent value."""
    feats = engineered(spark, data_dir).select(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "class")
    imputer = fit_imputer(feats, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    return imputer.transform(feats).select(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "class")


IMPUTE_MISSING_VALUES_SQL = "WITH " + ENGINEERED_SQL_CTE + """,
m AS (SELECT """ + ", ".join(f"avg({c}::DOUBLE) AS m_{c}" for c in NUMERIC_FEATURES) + """ FROM feats),
modes AS (
  SELECT col, value FROM (
    SELECT col, value, row_number() OVER (PARTITION BY col ORDER BY n DESC, value ASC) AS rn FROM (
      SELECT col, value, count(*) AS n FROM (
        """ + "\n        UNION ALL ".join(
    f"SELECT '{c}' AS col, {c} AS value FROM feats WHERE {c} IS NOT NULL" for c in CATEGORICAL_FEATURES) + """
      ) u GROUP BY col, value) g) r WHERE rn = 1)
SELECT """ + ", ".join(f"COALESCE({c}::DOUBLE, m.m_{c}) AS {c}" for c in NUMERIC_FEATURES) + ", " + ", ".join(
    f"COALESCE({c}, (SELECT value FROM modes WHERE col = '{c}')) AS {c}" for c in CATEGORICAL_FEATURES) + """,
  class
FROM feats, m"""


def counts_by_hour_weekday_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchase counts by hour of day and by weekday, split by class."""
    t = with_time(spark, data_dir).where(F.col("purchase_time").isNotNull())
    dims = t.select("class", F.explode(F.array(
        F.struct(F.lit("hour_of_day").alias("dimension"), F.col("hour_of_day").alias("value")),
        F.struct(F.lit("day_of_week").alias("dimension"), F.col("day_of_week").alias("value")),
    )).alias("d")).select("d.dimension", "d.value", "class")
    return dims.groupBy("dimension", "value", "class").agg(F.count(F.lit(1)).alias("rows"))


COUNTS_BY_HOUR_WEEKDAY_CLASS_SQL = "WITH " + ENGINEERED_SQL_CTE + """
SELECT 'hour_of_day' AS dimension, hour_of_day AS value, class, count(*) AS rows
FROM feats WHERE purchase_time IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'day_of_week', day_of_week, class, count(*) FROM feats WHERE purchase_time IS NOT NULL GROUP BY ALL"""


def flag_quick_purchases(spark: SparkSession, data_dir: str, window_hours: float = 4.0) -> DataFrame:
    """Clean purchases flagged when made within ``window_hours`` after signup."""
    t = with_time(spark, data_dir)
    h = F.col("time_since_signup_hours")
    return t.select(*PURCHASE_COLUMNS, "time_since_signup_hours",
                    ((h >= 0) & (h <= F.lit(window_hours))).alias("quick_purchase"))


FLAG_QUICK_PURCHASES_SQL = "WITH " + ENGINEERED_SQL_CTE + """
SELECT user_id, signup_time, purchase_time, purchase_value, device_id, ip_address, source, browser,
       sex, age, class, time_since_signup_hours,
       time_since_signup_hours >= 0 AND time_since_signup_hours <= 4 AS quick_purchase
FROM feats"""


def device_velocity(purchases: DataFrame, max_per_day: int = 5, min_users: int = 2) -> DataFrame:
    """Devices with more than ``max_per_day`` distinct purchases on one date or
    purchases from at least ``min_users`` accounts."""
    d = distinct_rows(purchases.select(*PURCHASE_COLUMNS))
    d = (d.withColumn("__day", F.to_date(parse_timestamp("purchase_time")))
         .where(F.col("device_id").isNotNull() & F.col("__day").isNotNull()))
    daily = d.groupBy("device_id", "__day").agg(F.count(F.lit(1)).alias("__n"))
    busiest = daily.groupBy("device_id").agg(
        F.max("__n").alias("max_daily_transactions"),
        F.min_by("__day", F.struct(-F.col("__n"), F.col("__day"))).alias("busiest_day"))
    users = d.groupBy("device_id").agg(F.count_distinct("user_id").alias("distinct_users"))
    out = busiest.join(users, "device_id").select(
        "device_id", "max_daily_transactions", "busiest_day", "distinct_users",
        (F.col("max_daily_transactions") > max_per_day).alias("many_per_day"),
        (F.col("distinct_users") >= min_users).alias("shared"))
    return out.where(F.col("many_per_day") | F.col("shared"))


def flag_device_velocity(spark: SparkSession, data_dir: str, max_per_day: int = 5,
                         min_users: int = 2) -> DataFrame:
    """Devices busy on one day or shared by several accounts."""
    return device_velocity(raw(spark, data_dir, "purchases"), max_per_day, min_users)


FLAG_DEVICE_VELOCITY_SQL = f"""
WITH d AS (
  SELECT *, CAST(try_strptime(purchase_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
  FROM (SELECT DISTINCT * FROM purchases) x
  WHERE device_id IS NOT NULL AND {_TS_OK.format(c='purchase_time')}),
daily AS (SELECT device_id, day, count(*) AS n FROM d WHERE day IS NOT NULL GROUP BY ALL),
b AS (
  SELECT device_id, max(n) AS max_daily_transactions,
         min(day) FILTER (WHERE n = mx) AS busiest_day
  FROM (SELECT *, max(n) OVER (PARTITION BY device_id) AS mx FROM daily) t GROUP BY device_id),
u AS (SELECT device_id, count(DISTINCT user_id) AS distinct_users FROM d WHERE day IS NOT NULL GROUP BY device_id)
SELECT b.device_id, max_daily_transactions, busiest_day, distinct_users,
       max_daily_transactions > 5 AS many_per_day, distinct_users >= 2 AS shared
FROM b JOIN u USING (device_id)
WHERE max_daily_transactions > 5 OR distinct_users >= 2"""


def flag_risky_countries(spark: SparkSession, data_dir: str, min_rows: int = 50,
                         threshold: float | None = None) -> DataFrame:
    """Risk score per country: its fraud rate when it has ``min_rows`` clean
    purchases, else the overall rate; risky at or above ``threshold``
    (default twice the overall rate)."""
    return country_risk(with_country(spark, data_dir), min_rows, threshold)


def country_risk(purchases: DataFrame, min_rows: int = 50, threshold: float | None = None) -> DataFrame:
    """:func:`flag_risky_countries` for clean purchases that have their ``country``."""
    per = purchases.groupBy("country").agg(F.count(F.lit(1)).alias("transactions"),
                                   F.sum(F.col("class").cast("double")).alias("__frauds"),
                                   F.avg(F.col("class").cast("double")).alias("fraud_rate"))
    # The overall rate from the (small) per-country table, as a window over it.
    everything = Window.partitionBy()
    out = per.withColumn("overall_rate", F.sum("__frauds").over(everything)
                         / F.sum("transactions").over(everything))
    score = F.when(F.col("transactions") >= min_rows, F.col("fraud_rate")).otherwise(F.col("overall_rate"))
    limit = F.lit(threshold) if threshold is not None else 2 * F.col("overall_rate")
    return out.select("country", "transactions", "fraud_rate", "overall_rate",
                      score.alias("risk_score"), (score >= limit).alias("risky"))


FLAG_RISKY_COUNTRIES_SQL = "WITH " + ENGINEERED_SQL_CTE + """,
o AS (SELECT avg(class::DOUBLE) AS overall_rate FROM feats),
p AS (SELECT country, count(*) AS transactions, avg(class::DOUBLE) AS fraud_rate FROM feats GROUP BY country)
SELECT country, transactions, fraud_rate, overall_rate,
       CASE WHEN transactions >= 50 THEN fraud_rate ELSE overall_rate END AS risk_score,
       CASE WHEN transactions >= 50 THEN fraud_rate ELSE overall_rate END >= 2 * overall_rate AS risky
FROM p, o"""
