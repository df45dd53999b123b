"""Sparse purchase vectors against a plain encoder."""

import pytest
from pyspark.sql import functions as F

from txnrisk.plans import features
from txnrisk.plans.inputs import engineered
from txnrisk.plans.purchases import NUMERIC_FEATURES
from txnrisk.sources.sinks import current_run

COLUMNS = ["source", "browser", "sex", "country", "device_id"]


def plain_positions(rows):
    position, at = {}, len(NUMERIC_FEATURES)
    for c in COLUMNS:
        found = sorted({r[c] for r in rows}, key=lambda v: (v is None, (v or "").encode()))
        position |= {(c, v): at + i for i, v in enumerate(found[1:])}
        at += len(found) - 1
    return position


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vectors_match_a_plain_encoder(spark, data_root, tmp_path, folder):
    rows = engineered(spark, f"{data_root}/{folder}").collect()
    position = plain_positions(rows)
    want = sorted([*range(7), *(position[c, r[c]] for c in COLUMNS if (c, r[c]) in position)] + [r["class"]] for r in rows)
    found = features.build_sparse_purchase_matrix(spark, f"{data_root}/{folder}", str(tmp_path)).collect()
    assert sorted(r["positions"] + [r["class"]] for r in found) == want
    assert all(len(r["values"]) == len(r["positions"]) and set(r["values"][7:]) <= {1.0} for r in found)
    for i in range(7):
        known = [r["values"][i] for r in found if r["values"][i] is not None]
        assert sum(known) / len(known) == pytest.approx(0, abs=1e-9)

    # Later purchases go by what was saved; a new browser has no position.
    later = engineered(spark, f"{data_root}/{folder}").limit(20).withColumn("browser", F.lit("new"))
    for r in features.encode_sparse(later, current_run(spark, str(tmp_path))).collect():
        assert not set(r["positions"]) & {p for (c, _), p in position.items() if c == "browser"}


def test_a_million_categories_stay_a_table(spark):
    rows = spark.range(1_000_000).select(F.concat(F.lit("d"), "id").alias("device"), F.lit("x").alias("kind"))
    dictionary = features.number_categories(rows, ["kind", "device"], 3)
    assert dictionary.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()[:] == (3, 1_000_001, 999_999)
