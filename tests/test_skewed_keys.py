"""Plans and buckets when one key or value stands out."""

import pytest
from pyspark.sql import functions as F

from txnrisk.operators.features import attach_group_count
from txnrisk.operators.ordering import add_running, with_bucket
from txnrisk.operators.profile import exact_quantiles


@pytest.fixture
def small_partitions(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB"}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


def test_counts_of_a_hot_device_are_joined_in_parts(spark, small_partitions):
    rows = spark.range(300_000, numPartitions=8).select(
        "id", F.when(F.col("id") % 5 > 0, "hot").otherwise(F.concat(F.lit("d"), "id")).alias("device"))
    counted = attach_group_count(rows, "device", "n")
    assert {r["n"] for r in counted.select("n").distinct().collect()} == {1, 240_000}
    counted.collect()
    assert "skew=true" in counted._jdf.queryExecution().executedPlan().toString()


def test_buckets_are_evenly_filled(spark):
    # Most values crowd near 0, and one lies far away.
    rows = spark.range(80_000).select(F.lit("a").alias("g"), F.exp(-F.col("id") / 1000).alias("x")).unionByName(
        spark.createDataFrame([("a", 1e12), ("b", None)], "g string, x double"))
    cut = with_bucket(rows, ["g"], "x", "bucket")
    sizes = [r["count"] for r in cut.groupBy("bucket").count().collect()]
    assert max(sizes) < 3 * 80_002 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = add_running(rows.withColumn("one", F.lit(1)), "x", {"one": "n"}, group_cols=["g"]).where("x = 1e12").first()
    assert total["n"] == 80_001


def test_quantiles_hold_however_coarse_the_sketch_is(spark):
    rows = spark.range(50_000).select(F.lit(1).alias("g"), (F.col("id") * 7919 % 50_000).cast("double").alias("x")).unionByName(
        spark.createDataFrame([(1, 1e12)], "g int, x double"))
    for error in (0.2, 1e-3, 1e-5):
        found = exact_quantiles(rows, ["g"], "x", {"low": 0.0, "mid": 0.5, "p999": 0.999, "high": 1.0}, error).first()
        assert tuple(found)[1:] == (0.0, 25_000.0, 49_950.0, 1e12)
