"""Density curves against the kernel's sum over all values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.operators.profile import density_curves


def plain_density(values, bins, points):
    lo, hi, n = values.min(), values.max(), len(values)
    h = values.std(ddof=1) * n ** -0.2
    x = np.linspace(lo, hi, points)
    total = np.exp(-((x[:, None] - values) ** 2) / (2 * h * h)).sum(axis=1)
    return x, total / (h * np.sqrt(2 * np.pi)) * (hi - lo) / bins


def test_curves_equal_the_sum_over_all_values(spark):
    rng = np.random.default_rng(5)
    features = {
        "many": np.concatenate([rng.normal(size=20_000), rng.exponential(3, 10_000)]),
        "far": np.append(rng.normal(size=5_000), [1e4, -3e3]),
        "whole": rng.integers(18, 80, 3_000).astype(float),
        "two": np.array([1.0, 2.0]),
    }
    rows = [(f, float(v)) for f, values in features.items() for v in values]
    rows += [("same", 4.0), ("same", 4.0), ("one", 1.0), ("many", None), ("many", float("nan"))]
    long = spark.createDataFrame(rows, "feature string, value double")
    found = {}
    for r in density_curves(long, dict.fromkeys([*features, "same", "one"], 50)).orderBy("point").collect():
        found.setdefault(r["feature"], []).append((r["x"], r["density"]))
    assert found.keys() == features.keys()
    for f, values in features.items():
        x, density = plain_density(values, 50, 200)
        got = np.array(found[f])
        assert got[:, 0] == pytest.approx(x, rel=1e-12, abs=1e-12)
        assert got[:, 1] == pytest.approx(density, rel=1e-9, abs=1e-200)


def test_rows_do_not_grow_with_the_values(spark):
    """Half a million distinct values reach the grid as a bounded number of rows."""
    long = spark.range(500_000).select(F.lit("f").alias("feature"), F.randn(3).alias("value"))
    curves = density_curves(long, {"f": 50})
    curves.collect()
    made = _generated_rows(curves._jdf.queryExecution().executedPlan())
    assert 200 < made < 500_000


def _generated_rows(plan) -> int:
    """Rows that the plan's Generate nodes made."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _generated_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _generated_rows(plan.plan())
    own = plan.metrics().apply("numOutputRows").value() if plan.nodeName() == "Generate" else 0
    children = plan.children()
    return own + sum(_generated_rows(children.apply(i)) for i in range(children.size()))
