"""Tables that change, folders that are written again, rows with gaps."""

import pytest

from txnrisk.functions import parse_timestamp
from txnrisk.operators.geo import lookup_contain
from txnrisk.plans import features, pipeline
from txnrisk.sources.sinks import current_run


def test_lookup_reads_blocks_that_were_overwritten(spark, tmp_path):
    path, found = str(tmp_path / "blocks"), []
    rows = spark.createDataFrame([(15,)], "address bigint")
    for country in ("Chile", "Ghana"):
        spark.createDataFrame([(10, 20, country)], "lower_bound_ip_address bigint, upper_bound_ip_address bigint, "
                              "country string").write.mode("overwrite").parquet(path)
        for most in (0, 10):  # by shuffle and by broadcast
            found.append(lookup_contain(rows, "address", spark.read.parquet(path), broadcast_max_rows=most).first()[1])
    assert found == ["Chile", "Chile", "Ghana", "Ghana"]


def test_timestamp_with_a_final_newline_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2026-01-05 10:00:00",), ("2026-01-05 10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp("t")).collect()] == [False, True]


@pytest.mark.parametrize("job, table", [
    (features.build_purchase_model_matrix, "table"), (features.build_card_model_matrix, "table"),
    (pipeline.preprocess_all_datasets, "top_risky_countries"), (pipeline.score_and_flag_purchases, "table")])
def test_a_second_run_replaces_the_first(spark, data_root, tmp_path, job, table):
    out = str(tmp_path)
    job(spark, f"{data_root}/odd", output_path=out)
    second = job(spark, f"{data_root}/sf0.001", output_path=out)
    assert spark.read.parquet(f"{current_run(spark, out)}/{table}").exceptAll(second).count() == 0
    assert second.count() > 0
