import pytest
from pyspark.errors import PySparkException

from txnrisk.plans.pipeline import import_csv_exports, load_raw_tables
from txnrisk.sources.tables import (CARD_TRANSACTIONS, IP_RANGES, MISSING_WORDS, PURCHASES, SchemaMismatch,
                                    read_csv, read_table)

HEADER = ",".join(PURCHASES.names)
ROW = '7,2015-01-01 00:00:00,2015-01-02 00:00:00,{value},{device},1.2.3.4,SEO,Chrome,M,{age},0'


def purchases(tmp_path, *rows, header=HEADER):
    path = tmp_path / "purchases.csv"
    path.write_text("\n".join([header, *rows]) + "\n", encoding="utf-8", newline="")
    return str(path)


def test_missing_words_are_null_in_every_column(spark, tmp_path):
    words = ["", '""', *MISSING_WORDS]
    path = purchases(tmp_path, *[ROW.format(value=w, device=w, age=w) for w in words])
    rows = read_csv(spark, path, "purchases").select("purchase_value", "device_id", "age").collect()
    assert [tuple(r) for r in rows] == [(None, None, None)] * len(words)


def test_other_text_stays_as_it_is(spark, tmp_path):
    texts = ["unknown", " NA ", "Null", "Zoë, \"x\"", "a\nb", "back\\slash", "\\\"", "  two  "]
    quoted = ['"' + t.replace('"', '""') + '"' for t in texts]
    path = purchases(tmp_path, *[ROW.format(value=0.1, device=t, age=3) for t in quoted])
    rows = read_csv(spark, path, "purchases").collect()
    assert [r["device_id"] for r in rows] == texts
    assert {(r["purchase_value"], r["age"], r["class"]) for r in rows} == {(0.1, 3, 0)}


def test_files_without_line_breaks_are_split(spark, tmp_path):
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    path = purchases(tmp_path, *[ROW.format(value=i, device='"a, ""b"""', age=3) for i in range(20_000)])
    whole, split = (read_csv(spark, path, "purchases", line_breaks=b) for b in (True, False))
    try:
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert sorted(map(repr, whole.collect())) == sorted(map(repr, split.collect()))
    finally:
        spark.conf.set(size, before)


def test_wrong_files_fail(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="missing column class"):
        read_csv(spark, purchases(tmp_path, "7", header="user_id"), "purchases")
    with pytest.raises(PySparkException):
        read_csv(spark, purchases(tmp_path, ROW.format(value="much", device="d", age=3)), "purchases").collect()
    with pytest.raises(PySparkException):
        read_csv(spark, str(tmp_path / "none.csv"), "purchases")


def test_imported_tables_are_a_data_folder(spark, tmp_path):
    purchases(tmp_path, ROW.format(value=1, device="d", age=3), ROW.format(value=1, device="d", age=3))
    (tmp_path / "ip_ranges.csv").write_text(",".join(IP_RANGES.names) + "\n1,2,Peru\n")
    cards = CARD_TRANSACTIONS.names
    (tmp_path / "card_transactions.csv").write_text(",".join(cards) + "\n" + ",".join(["1"] * len(cards)) + "\n")
    for _ in range(2):
        folder = import_csv_exports(spark, str(tmp_path), str(tmp_path / "imported"))
        assert {r["table_name"]: r["row_count"] for r in load_raw_tables(spark, folder).collect()} == {
            "purchases": 2, "ip_ranges": 1, "card_transactions": 1}
    assert read_table(spark, folder, "ip_ranges").first()["country"] == "Peru"
