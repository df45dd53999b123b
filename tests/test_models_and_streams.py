"""Oversampling, logistic regression optimum, boosted-tree export, sinks,
schema checks and streaming resume."""

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from txnrisk.operators.smote import smote
from txnrisk.sources.sinks import TableExists, write_table
from txnrisk.sources.tables import SchemaMismatch, read_table

FEATS = ["a", "b", "c", "d", "e"]


def _imbalanced(spark):
    rng = np.random.default_rng(1)
    rows = [tuple(float(v) for v in rng.uniform(size=5)) + (0,) for _ in range(8)]
    rows += [tuple(float(v) for v in rng.uniform(size=5)) + (1,) for _ in range(2)]
    return spark.createDataFrame(rows, ", ".join(f"{f} double" for f in FEATS) + ", y int")


def test_smote_balances_and_interpolates(spark):
    df = _imbalanced(spark)
    out = smote(df, "y", FEATS, k=5, seed=42).toPandas()
    assert (out.groupby("y").size() == 8).all() and len(out) == 16
    originals = out[~out["synthetic"]]
    assert len(originals) == 10
    minority = df.where("y = 1").toPandas()[FEATS].to_numpy()
    # With two minority rows every synthetic row lies on the segment between them.
    a, b = minority
    for row in out[out["synthetic"]][FEATS].to_numpy():
        u = np.dot(row - a, b - a) / np.dot(b - a, b - a)
        assert -1e-9 <= u <= 1 + 1e-9 and np.allclose(a + u * (b - a), row)


def test_smote_refuses_single_row_class(spark):
    df = _imbalanced(spark).where("y = 0 OR a = (SELECT max(a) FROM VALUES (0.0) t(a))")
    with pytest.raises(ValueError):
        smote(df.union(_imbalanced(spark).where("y = 1").limit(1)), "y", FEATS).count()


def test_schema_checked_read(spark, tmp_path):
    path = str(tmp_path)
    spark.createDataFrame([(1, "x")], "lower_bound_ip_address bigint, country string") \
        .write.parquet(f"{path}/ip_ranges.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "ip_ranges")


def test_write_table_replaces_only_own_output(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(3)
    assert write_table(df, path).count() == 3
    assert write_table(spark.range(5), path).count() == 5
    other = str(tmp_path / "existing")
    spark.range(1).write.parquet(other)
    with pytest.raises(TableExists):
        write_table(df, other)
