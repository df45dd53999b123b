"""Geolocation jobs: address parsing, the two lookup rules, their comparison,
block validation and the country fraud-rate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import ip_to_int
from txnrisk.operators.geo import lookup_asof, lookup_contain, validate_ranges
from txnrisk.operators.risk import rate_by_group, top_k, top_k_ranked
from txnrisk.plans.inputs import raw, with_country

# DuckDB statements computing the same results, used as independent checks.
# Shared pieces: cleaned purchases and the winning containing block per address.
_IP_RE = r"^\s*([0-9]+)\s*\.\s*([0-9]+)\s*\.\s*([0-9]+)\s*\.\s*([0-9]+)\s*$"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

IP_TO_INT_SQL_EXPR = (
    f"CASE WHEN regexp_matches({{c}}, '{_IP_RE}') THEN "
    f"TRY_CAST(regexp_extract({{c}}, '{_IP_RE}', 1) AS BIGINT) * 16777216 + "
    f"TRY_CAST(regexp_extract({{c}}, '{_IP_RE}', 2) AS BIGINT) * 65536 + "
    f"TRY_CAST(regexp_extract({{c}}, '{_IP_RE}', 3) AS BIGINT) * 256 + "
    f"TRY_CAST(regexp_extract({{c}}, '{_IP_RE}', 4) AS BIGINT) END")

CLEAN_PURCHASES_CTE = f"""
clean AS (
  SELECT user_id,
    CASE WHEN regexp_matches(signup_time, '{_TS_RE}') THEN try_strptime(signup_time, '%Y-%m-%d %H:%M:%S') END AS signup_time,
    CASE WHEN regexp_matches(purchase_time, '{_TS_RE}') THEN try_strptime(purchase_time, '%Y-%m-%d %H:%M:%S') END AS purchase_time,
    CASE WHEN isnan(purchase_value) THEN NULL ELSE purchase_value END AS purchase_value,
    device_id, ip_address, source, browser, sex, age, class,
    {IP_TO_INT_SQL_EXPR.format(c='ip_address')} AS ip_address_int
  FROM (SELECT DISTINCT * FROM purchases) d)"""

CONTAIN_CTE = """
blocks AS (
  SELECT DISTINCT lower_bound_ip_address AS lo, upper_bound_ip_address AS hi, country
  FROM ip_ranges WHERE lower_bound_ip_address <= upper_bound_ip_address),
won AS (
  SELECT x, country FROM (
    SELECT a.x, b.country, row_number() OVER (
      PARTITION BY a.x ORDER BY b.lo DESC, b.hi ASC, b.country ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT ip_address_int AS x FROM addr WHERE ip_address_int IS NOT NULL) a
    JOIN blocks b ON a.x BETWEEN b.lo AND b.hi) t
  WHERE rn = 1)"""

ASOF_CTE = """
r AS (SELECT lower_bound_ip_address AS lo, upper_bound_ip_address AS hi, country FROM ip_ranges),
pl AS (
  SELECT lo, country FROM (
    SELECT lo, country, row_number() OVER (
      PARTITION BY lo ORDER BY hi DESC, (country IS NULL) DESC, country DESC) AS rn FROM r) t
  WHERE rn = 1),
first_block AS (SELECT country FROM r ORDER BY lo, hi, country ASC NULLS LAST LIMIT 1),
last_block AS (SELECT country FROM pl ORDER BY lo DESC LIMIT 1),
asof_pick AS (
  SELECT a.x, CASE WHEN a.x IS NULL THEN (SELECT country FROM last_block)
                   WHEN p.lo IS NULL THEN (SELECT country FROM first_block)
                   ELSE p.country END AS country
  FROM (SELECT DISTINCT ip_address_int AS x FROM addr) a
  ASOF LEFT JOIN pl p ON a.x > p.lo)"""

WITH_COUNTRY_SQL = f"""
WITH {CLEAN_PURCHASES_CTE},
addr AS (SELECT ip_address_int FROM clean), {CONTAIN_CTE},
feats AS (
  SELECT c.*, COALESCE(w.country, 'Unknown') AS country
  FROM clean c LEFT JOIN won w ON c.ip_address_int = w.x)"""


def ip_address_to_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct address text with its integer value (NULL if malformed)."""
    p = raw(spark, data_dir, "purchases")
    texts = p.select("ip_address").where(F.col("ip_address").isNotNull()).distinct()
    return texts.select("ip_address", ip_to_int("ip_address").alias("ip_address_int"))


IP_ADDRESS_TO_INTEGER_SQL = f"""
SELECT ip_address, {IP_TO_INT_SQL_EXPR.format(c='ip_address')} AS ip_address_int
FROM (SELECT DISTINCT ip_address FROM purchases WHERE ip_address IS NOT NULL) t"""


def ip_country_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct address with the country of its containing block."""
    addrs = ip_address_to_integer(spark, data_dir)
    return lookup_contain(addrs, "ip_address_int", raw(spark, data_dir, "ip_ranges"))


IP_COUNTRY_BY_RANGE_SQL = f"""
WITH addr AS (
  SELECT ip_address, {IP_TO_INT_SQL_EXPR.format(c='ip_address')} AS ip_address_int
  FROM (SELECT DISTINCT ip_address FROM purchases WHERE ip_address IS NOT NULL) t), {CONTAIN_CTE}
SELECT a.ip_address, a.ip_address_int, COALESCE(w.country, 'Unknown') AS country
FROM addr a LEFT JOIN won w ON a.ip_address_int = w.x"""


def ip_country_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct address with the country the as-of rule assigns."""
    addrs = ip_address_to_integer(spark, data_dir)
    return lookup_asof(addrs, "ip_address_int", raw(spark, data_dir, "ip_ranges"))


IP_COUNTRY_AS_CODED_SQL = f"""
WITH addr AS (
  SELECT ip_address, {IP_TO_INT_SQL_EXPR.format(c='ip_address')} AS ip_address_int
  FROM (SELECT DISTINCT ip_address FROM purchases WHERE ip_address IS NOT NULL) t), {ASOF_CTE}
SELECT a.ip_address, a.ip_address_int, COALESCE(s.country, 'Unknown') AS country
FROM addr a JOIN asof_pick s ON a.ip_address_int IS NOT DISTINCT FROM s.x"""


def geolocation_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored purchases per (as-of country, containing country) pair that differ.

    Purchases are first counted per address text (combined map-side), so
    both lookups run once per distinct address rather than once per row.
    """
    per_text = (raw(spark, data_dir, "purchases").groupBy("ip_address")
                .agg(F.count(F.lit(1)).alias("__rows")))
    ranges = raw(spark, data_dir, "ip_ranges")
    keyed = per_text.withColumn("ip_address_int", ip_to_int("ip_address"))
    both = lookup_asof(keyed, "ip_address_int", ranges, "country_as_coded")
    both = lookup_contain(both, "ip_address_int", ranges, "country_by_range")
    return (both.where(F.col("country_as_coded") != F.col("country_by_range"))
            .groupBy("country_as_coded", "country_by_range")
            .agg(F.sum("__rows").alias("purchases")))


GEOLOCATION_DISAGREEMENTS_SQL = f"""
WITH addr AS (SELECT {IP_TO_INT_SQL_EXPR.format(c='ip_address')} AS ip_address_int FROM purchases),
{CONTAIN_CTE.strip()}, {ASOF_CTE.strip()}
SELECT COALESCE(s.country, 'Unknown') AS country_as_coded,
       COALESCE(w.country, 'Unknown') AS country_by_range, count(*) AS purchases
FROM addr a
JOIN asof_pick s ON a.ip_address_int IS NOT DISTINCT FROM s.x
LEFT JOIN won w ON a.ip_address_int = w.x
WHERE COALESCE(s.country, 'Unknown') <> COALESCE(w.country, 'Unknown')
GROUP BY 1, 2"""


def ip_range_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct address blocks that are repeated, inverted, overlapping or lack a country."""
    return validate_ranges(raw(spark, data_dir, "ip_ranges"))


IP_RANGE_VALIDATION_SQL = """
WITH d AS (
  SELECT lower_bound_ip_address AS lo, upper_bound_ip_address AS hi, country, count(*) AS copies
  FROM ip_ranges GROUP BY ALL),
o AS (
  SELECT a.lo, a.hi, a.country, bool_or(b.lo IS NOT NULL) AS overlapping
  FROM d a LEFT JOIN d b
    ON a.lo <= a.hi AND b.lo <= b.hi AND a.lo <= b.hi AND b.lo <= a.hi
   AND NOT (a.lo = b.lo AND a.hi = b.hi AND a.country IS NOT DISTINCT FROM b.country)
  GROUP BY ALL)
SELECT d.lo AS lower_bound_ip_address, d.hi AS upper_bound_ip_address, d.country, d.copies,
       d.copies > 1 AS repeated, d.lo > d.hi AS inverted, o.overlapping,
       d.country IS NULL AS country_missing
FROM d JOIN o ON d.lo = o.lo AND d.hi = o.hi AND d.country IS NOT DISTINCT FROM o.country
WHERE d.copies > 1 OR d.lo > d.hi OR o.overlapping OR d.country IS NULL"""


def fraud_rate_by_country(spark: SparkSession, data_dir: str, min_rows: int = 50) -> DataFrame:
    """Rows, frauds and fraud rate of every country with at least ``min_rows`` clean purchases."""
    return rate_by_group(with_country(spark, data_dir), "country", min_rows=min_rows) \
        .select("country", "transactions", "frauds", "fraud_rate")


FRAUD_RATE_BY_COUNTRY_SQL = WITH_COUNTRY_SQL + """
SELECT country, count(*) AS transactions, count_if(class = 1) AS frauds,
       avg(class::DOUBLE) AS fraud_rate
FROM feats GROUP BY country HAVING count(*) >= 50"""


def top_risky_countries(spark: SparkSession, data_dir: str, min_rows: int = 50,
                        k: int = 10) -> DataFrame:
    """The ``k`` countries with at least ``min_rows`` clean purchases and the
    highest fraud rate, ties by country."""
    rates = rate_by_group(with_country(spark, data_dir), "country", min_rows=min_rows)
    return top_k(rates.select("country", "fraud_rate", "transactions"), k,
                 F.desc("fraud_rate"), F.asc("country"))


TOP_RISKY_COUNTRIES_SQL = WITH_COUNTRY_SQL + """
SELECT country, avg(class::DOUBLE) AS fraud_rate, count(*) AS transactions
FROM feats GROUP BY country HAVING count(*) >= 50
ORDER BY fraud_rate DESC, country ASC LIMIT 10"""


def top_countries_by_volume(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most clean purchases, ranked."""
    counts = with_country(spark, data_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("transactions"))
    ranked = top_k_ranked(counts, k, [F.desc("transactions"), F.asc("country")])
    return ranked.select("country", "transactions", F.col("rank").cast("int").alias("rank"))


TOP_COUNTRIES_BY_VOLUME_SQL = WITH_COUNTRY_SQL + """
SELECT country, transactions, rank FROM (
  SELECT country, count(*) AS transactions,
         CAST(row_number() OVER (ORDER BY count(*) DESC, country ASC) AS INTEGER) AS rank
  FROM feats GROUP BY country) t
WHERE rank <= 10"""


def distinct_country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of different countries the clean purchases map to."""
    return with_country(spark, data_dir).agg(
        F.count_distinct("country").alias("distinct_countries"))


DISTINCT_COUNTRY_COUNT_SQL = WITH_COUNTRY_SQL + """
SELECT count(DISTINCT country) AS distinct_countries FROM feats"""
