"""Nearest neighbours against a comparison of all points."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.operators.smote import Blocks, nearest_neighbours


def points(spark, vectors):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "id long, v array<double>")


def plain_neighbours(vectors, k):
    d = np.sqrt(((vectors[:, None] - vectors[None]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    return {(q, r + 1): int(n) for q, row in enumerate(np.argsort(d, axis=1, kind="stable")[:, :k]) for r, n in enumerate(row)}


@pytest.fixture(scope="module")
def clusters():
    rng = np.random.default_rng(6)
    around = rng.normal(0, 40, (12, 4))[rng.integers(0, 12, 500)] + rng.normal(0, 1, (500, 4))
    # Many equal points, and one far from all others.
    return np.concatenate([around, np.ones((60, 4)), [[1e6] * 4]])


def test_neighbours_match_a_comparison_of_all_points(spark, clusters):
    found = nearest_neighbours(points(spark, clusters).repartition(3), 5, block_rows=40).collect()
    assert {(r["qid"], r["rank"]): r["nid"] for r in found} == plain_neighbours(clusters, 5)
    few = nearest_neighbours(points(spark, clusters[:3]), 2, block_rows=1).collect()
    assert {(r["qid"], r["rank"]): r["nid"] for r in few} == plain_neighbours(clusters[:3], 2)


def test_blocks_out_of_reach_are_skipped(spark, clusters):
    blocks = Blocks(points(spark, clusters), 40)
    asked = blocks.open_pairs(blocks.rows.withColumn("reach", F.lit(3.0))).select("block", "other").distinct().count()
    assert asked < len(blocks.ids) * (len(blocks.ids) - 1) / 3
