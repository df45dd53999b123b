import numpy as np
import pytest

from txnrisk.operators.profile import box_stats, exact_quantiles

GROUPS = {
    "skewed": [0.0] * 300 + [float(x) for x in np.random.default_rng(1).exponential(50, 701)],
    "constant": [2.5] * 7,
    "single": [-1.0],
    "pair": [1.0, 2.0],
    "far": [1.0, 2.0, 3.0, 1e12],
}


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame([(g, 0, x) for g, xs in GROUPS.items() for x in xs + [None]],
                                 "feature string, class int, value double").repartition(5)


def test_quantiles_match_numpy(values):
    qs = {"low": 0.0, "q1": 0.25, "p90": 0.9, "high": 1.0}
    found = {r["feature"]: r for r in exact_quantiles(values, ["feature"], "value", qs).collect()}
    assert found.keys() == GROUPS.keys()
    for group, xs in GROUPS.items():
        assert [found[group][q] for q in qs] == pytest.approx(np.quantile(xs, list(qs.values())))


def test_box_stats_match_numpy(values):
    found = {r["feature"]: r for r in box_stats(values).collect()}
    for group, xs in GROUPS.items():
        xs, row = np.array(xs), found[group]
        q1, median, q3 = np.quantile(xs, [0.25, 0.5, 0.75])
        inside = xs[(xs >= q1 - 1.5 * (q3 - q1)) & (xs <= q3 + 1.5 * (q3 - q1))]
        assert [row[c] for c in ("q1", "median", "q3", "lower_whisker", "upper_whisker")] == pytest.approx(
            [q1, median, q3, inside.min(), inside.max()])
        assert (row["rows"], row["outliers"]) == (len(xs), len(xs) - len(inside))
