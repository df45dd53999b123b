"""Jobs on how accounts and devices behave together: rings of accounts that
share devices, and what was known of both at the moment of a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import hours_between
from txnrisk.operators.cleaning import PURCHASE_COLUMNS, distinct_rows
from txnrisk.operators.graph import components
from txnrisk.plans.geolocation import CLEAN_PURCHASES_CTE
from txnrisk.plans.inputs import cleaned, raw
from txnrisk.session import work_path
from txnrisk.sources.sinks import write_table


def _used_devices(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each account and device that it bought on, with its purchases and frauds
    there, and each device with its number of accounts and the first of them.

    Both are written, so Spark can split their joins where a device has very
    many accounts.
    """
    spark = purchases.sparkSession
    used = write_table(purchases.where(F.col("device_id").isNotNull()).groupBy("device_id", "user_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_if(F.col("class") == 1).alias("frauds")),
        work_path(spark, "used-devices"))
    devices = write_table(used.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("first")),
                          work_path(spark, "devices"))
    return used, devices


def _ring_members(used: DataFrame, devices: DataFrame, max_accounts: int) -> DataFrame:
    """``user_id`` and ``ring_id`` of all accounts that share a device, directly or through others."""
    # Links to a device's first account connect all of its accounts.
    few = devices.where((F.col("n") > 1) & (F.col("n") <= max_accounts))
    links = used.join(few, "device_id").where("user_id != first").select(
        F.col("user_id").alias("a"), F.col("first").alias("b")).distinct()
    found = components(links)
    return found.select(F.col("node").alias("user_id"), F.col("root").alias("ring_id")).unionByName(
        found.select(F.col("root").alias("user_id"), F.col("root").alias("ring_id")).distinct())


def find_account_rings(spark: SparkSession, data_dir: str, max_accounts: int = 20) -> DataFrame:
    """Accounts tied together by shared devices, with their ring's purchases and frauds.

    A device that more than ``max_accounts`` accounts bought on is a fingerprint
    that many devices share, and ties nobody together;
    :func:`list_crowded_device_accounts` lists its accounts.
    """
    purchases = distinct_rows(raw(spark, data_dir, "purchases"))
    members = _ring_members(*_used_devices(purchases), max_accounts)
    accounts = purchases.groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"),
                                                F.count_if(F.col("class") == 1).alias("frauds"))
    rings = members.join(accounts, "user_id").groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("ring_accounts"), F.sum("purchases").alias("ring_purchases"),
        F.sum("frauds").alias("ring_frauds"))
    return members.join(rings, "ring_id").select(
        "user_id", "ring_id", "ring_accounts", "ring_purchases", "ring_frauds",
        (F.col("ring_frauds") / F.col("ring_purchases")).alias("ring_fraud_rate"))


def list_crowded_device_accounts(spark: SparkSession, data_dir: str, max_accounts: int = 20) -> DataFrame:
    """Accounts seen on devices with more than ``max_accounts`` accounts, for review.

    Says how many such devices each account used, its purchases and frauds on
    them, and the ring that it is in through other devices, if any.
    """
    used, devices = _used_devices(distinct_rows(raw(spark, data_dir, "purchases")))
    crowded = devices.where(F.col("n") > max_accounts).select("device_id")
    found = used.join(crowded, "device_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("crowded_devices"), F.sum("purchases").alias("crowded_purchases"),
        F.sum("frauds").alias("crowded_frauds"))
    return found.join(_ring_members(used, devices, max_accounts), "user_id", "left")


def _account_history(timed: DataFrame) -> DataFrame:
    """Per account and second: its earlier purchases and the hours since the last."""
    so_far = Window.partitionBy("user_id").orderBy("purchase_time")
    seconds = timed.groupBy("user_id", "purchase_time").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    return seconds.select("user_id", "purchase_time", F.coalesce(earlier, F.lit(0)).alias("user_earlier"),
                          hours_between(F.col("purchase_time"), F.lag("purchase_time").over(so_far))
                          .alias("hours_since_previous"))


def _device_history(timed: DataFrame, hours: int) -> DataFrame:
    """Per device and second: earlier purchases, and those and their accounts
    within the last ``hours``.

    All three are running sums of events: a purchase adds itself when it is
    made and takes itself back ``hours`` later, and an account does so when it
    comes and when it has been away that long.  Events are summed per second
    first, so the longest sum is bounded by the time covered, not by the rows.
    """
    span = F.make_dt_interval(hours=F.lit(hours))
    visits = Window.partitionBy("device_id", "user_id").orderBy("purchase_time")
    at = F.col("purchase_time")
    seen = (timed.where(F.col("device_id").isNotNull()).groupBy("device_id", "user_id", "purchase_time")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("comes", F.coalesce(F.lag(at).over(visits) + span < at, F.lit(True)).cast("long"))
            .withColumn("goes", F.coalesce(at + span < F.lead(at).over(visits), F.lit(True)).cast("long")))

    def event(when, made, recent, accounts):
        return F.struct(when.alias("purchase_time"), made.alias("made"), recent.alias("recent"),
                        accounts.alias("accounts"))

    n, none = F.col("n"), F.lit(0).cast("long")
    events = seen.select("device_id", F.explode(F.array(
        event(at, n, n, F.col("comes")), event(at + span, none, -n, -F.col("goes")))).alias("e"))
    events = events.groupBy("device_id", "e.purchase_time").agg(
        *[F.sum(f"e.{c}").alias(c) for c in ("made", "recent", "accounts")])
    before = Window.partitionBy("device_id").orderBy("purchase_time").rowsBetween(Window.unboundedPreceding, -1)
    return events.select("device_id", "purchase_time", *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(name) for c, name in
        (("made", "device_earlier"), ("recent", "device_last_day"), ("accounts", "device_users_last_day"))])


def prior_activity_features(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Clean purchases with what was known of account and device just before.

    Purchases of the same second don't count each other.  All features are
    null without a purchase time, those of the device also without a device.
    """
    clean = cleaned(spark, data_dir).select(*PURCHASE_COLUMNS)
    timed = clean.where(F.col("purchase_time").isNotNull())
    return (clean.join(_account_history(timed), ["user_id", "purchase_time"], "left")
            .join(_device_history(timed, hours), ["device_id", "purchase_time"], "left")
            .select(*PURCHASE_COLUMNS, "user_earlier", "hours_since_previous", "device_earlier",
                    "device_last_day", "device_users_last_day"))


_EARLIER = "FROM clean o WHERE o.{key} = c.{key} AND o.purchase_time < c.purchase_time"
_LAST_DAY = _EARLIER.format(key="device_id") + " AND o.purchase_time >= c.purchase_time - INTERVAL 24 HOURS"
_ON_DEVICE = "CASE WHEN c.device_id IS NOT NULL AND c.purchase_time IS NOT NULL THEN (SELECT {what}) END"

PRIOR_ACTIVITY_FEATURES_SQL = "WITH " + CLEAN_PURCHASES_CTE + f"""
SELECT c.* EXCLUDE (ip_address_int),
  CASE WHEN c.purchase_time IS NOT NULL THEN (SELECT count(*) {_EARLIER.format(key='user_id')}) END AS user_earlier,
  date_diff('microsecond', (SELECT max(o.purchase_time) {_EARLIER.format(key='user_id')}), c.purchase_time) / 3.6e9
    AS hours_since_previous,
  {_ON_DEVICE.format(what='count(*) ' + _EARLIER.format(key='device_id'))} AS device_earlier,
  {_ON_DEVICE.format(what='count(*) ' + _LAST_DAY)} AS device_last_day,
  {_ON_DEVICE.format(what='count(DISTINCT o.user_id) ' + _LAST_DAY)} AS device_users_last_day
FROM clean c"""
