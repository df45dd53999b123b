"""Steps that read or shuffle large tables no more often than they need to."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from txnrisk.operators import features
from txnrisk.operators.ordering import add_row_number
from txnrisk.plans import profiling, purchases
from txnrisk.sources.tables import CARD_FEATURES, CARD_TRANSACTIONS, PURCHASES


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_numbered_rows_are_not_shuffled_again(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 7 > 0, F.col("id") % 7).alias("g"),
                                    F.when(F.col("id") % 5 > 0, F.col("id") % 50).alias("x"), "id")
    got = add_row_number(rows, "x", "n", ["g"], ["id"])
    # The only window runs over the small table of counts.
    assert plan(got).count("Window [") == 1
    want = rows.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("x", "id")))
    assert sorted(map(repr, got.collect())) == sorted(repr(r) for r in want.select(*got.columns).collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Purchases and payments made up for the test."""
    home = str(tmp_path_factory.mktemp("boxes"))
    rows = [(i % 40, "2026-01-01 00:00:00", f"2026-01-0{2 + i % 7} {i % 24:02d}:00:00", float(i % 31), f"d{i % 9}", None,
             "A", "B", "M", 20 + i % 40, int(i % 6 == 0)) for i in range(200)]
    spark.createDataFrame(rows, PURCHASES).write.parquet(f"{home}/purchases.parquet")
    cards = [(*(float(i * k % 17) for k in range(len(CARD_FEATURES))), i % 2) for i in range(60)]
    spark.createDataFrame(cards, CARD_TRANSACTIONS).write.parquet(f"{home}/card_transactions.parquet")
    return home


@pytest.mark.parametrize("features", [["purchase_value", "age", "time_since_signup_hours"], list(profiling.BOX_ENGINEERED)])
def test_box_plots_of_some_features_read_only_their_tables(spark, folder, features):
    some = profiling.box_stats_by_class(spark, folder, features)
    assert "V1" not in plan(some)
    every = profiling.box_stats_by_class(spark, folder).where(F.col("feature").isin(features))
    assert sorted(map(repr, some.collect())) == sorted(map(repr, every.collect())) != []


def test_country_risk_needs_no_second_lookup(spark):
    rows = spark.range(400).select(F.when(F.col("id") % 4 > 0, F.lit("X")).otherwise(F.lit("Y")).alias("country"),
                                   (F.col("id") % 4 == 0).cast("int").alias("class"))
    assert {(r["country"], r["transactions"], r["risky"]) for r in purchases.country_risk(rows).collect()} == {
        ("X", 300, False), ("Y", 100, True)}
