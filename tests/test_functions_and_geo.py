"""Address parsing, time parts and both lookup rules on hand-built rows."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txnrisk.functions import cyclic_hour, day_of_week, hours_between, ip_to_int, parse_timestamp
from txnrisk.operators import geo
from txnrisk.operators.geo import lookup_asof, lookup_contain, validate_ranges

RANGES = [(3232235777, 3232237823, "United States"), (167772160, 184549375, "United States"),
          (2886729728, 2887778303, "Canada")]

# Address text -> (integer, as-of country, containing country).
CASES = {
    "192.168.1.1": (3232235777, "Canada", "United States"),
    "10.0.0.1": (167772161, "United States", "United States"),
    "172.16.0.1": (2886729729, "Canada", "Canada"),
    "172.16.0.0": (2886729728, "United States", "Canada"),
    "172.31.255.255": (2887778303, "Canada", "Canada"),
    "172.32.0.0": (2887778304, "Canada", "Unknown"),
    "0.0.0.1": (1, "United States", "Unknown"),
    "255.255.255.255": (4294967295, "United States", "Unknown"),
    "300.0.0.1": (5033164801, "United States", "Unknown"),
    " 10.0.0.1 ": (167772161, "United States", "United States"),
    "1.2.3": (None, "United States", "Unknown"),
    "a.b.c.d": (None, "United States", "Unknown"),
    "": (None, "United States", "Unknown"),
    "1.2.3.4,5.6.7.8": (None, "United States", "Unknown"),
    "::1": (None, "United States", "Unknown"),
}


def _ranges(spark, rows=RANGES):
    return spark.createDataFrame(rows, "lower_bound_ip_address bigint, upper_bound_ip_address bigint, country string")


def test_ip_to_int_cases(spark):
    df = spark.createDataFrame([(k,) for k in CASES] + [(None,)], "ip string")
    got = {r["ip"]: r["v"] for r in df.select("ip", ip_to_int("ip").alias("v")).collect()}
    assert got[None] is None
    for text, (value, _, _) in CASES.items():
        assert got[text] == value, text


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 999), min_size=4, max_size=4))
def test_ip_to_int_matches_integer_arithmetic(spark, parts):
    text = ".".join(str(p) for p in parts)
    got = spark.createDataFrame([(text,)], "ip string").select(ip_to_int("ip")).first()[0]
    assert got == parts[0] * 2**24 + parts[1] * 2**16 + parts[2] * 2**8 + parts[3]


def test_lookups_on_fixture(spark):
    keyed = spark.createDataFrame([(k,) for k in CASES] + [(None,)], "ip string") \
        .withColumn("x", ip_to_int("ip"))
    asof = {r["ip"]: r["country"] for r in lookup_asof(keyed, "x", _ranges(spark)).collect()}
    contain = {r["ip"]: r["country"] for r in lookup_contain(keyed, "x", _ranges(spark)).collect()}
    for text, (_, j1, d1) in CASES.items():
        assert asof[text] == j1, text
        assert contain[text] == d1, text
    assert asof[None] == "United States" and contain[None] == "Unknown"


def test_asof_clamps_are_distinct(spark):
    ranges = _ranges(spark, [(100, 199, "A"), (300, 399, "B"), (500, 599, "C")])
    keys = spark.createDataFrame([(50,), (100,), (101,), (300,), (450,), (999,), (None,)], "x bigint")
    got = {r["x"]: r["country"] for r in lookup_asof(keys, "x", ranges).collect()}
    assert got == {50: "A", 100: "A", 101: "A", 300: "A", 450: "B", 999: "C", None: "C"}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 10_000), min_size=1, max_size=30, unique=True),
       st.lists(st.integers(-5, 10_100), min_size=1, max_size=30))
def test_asof_matches_sorted_search(spark, lowers, keys):
    lowers = sorted(lowers)
    ranges = _ranges(spark, [(lo, lo + 3, f"c{i}") for i, lo in enumerate(lowers)])
    df = spark.createDataFrame([(k,) for k in keys], "x bigint")
    got = sorted((r["x"], r["country"]) for r in lookup_asof(df, "x", ranges).collect())
    idx = np.clip(np.searchsorted(np.array(lowers), np.array(keys)) - 1, 0, None)
    want = sorted((k, f"c{i}") for k, i in zip(keys, idx))
    assert got == want


def test_contain_prefers_innermost_block(spark):
    ranges = _ranges(spark, [(0, 1000, "Outer"), (100, 200, "Inner"), (100, 200, "Inner"),
                             (150, 160, None), (900, 800, "Inverted")])
    keys = spark.createDataFrame([(50,), (100,), (155,), (201,), (850,), (2000,)], "x bigint")
    got = {r["x"]: r["country"] for r in lookup_contain(keys, "x", ranges).collect()}
    assert got == {50: "Outer", 100: "Inner", 155: "Unknown", 201: "Outer", 850: "Outer", 2000: "Unknown"}
    flags = {(r[0], r[1], r[2]): tuple(r[3:]) for r in validate_ranges(ranges).collect()}
    assert flags[(100, 200, "Inner")] == (2, True, False, True, False)
    assert flags[(900, 800, "Inverted")] == (1, False, True, False, False)
    assert flags[(150, 160, None)] == (1, False, False, True, True)


def test_time_parts(spark):
    df = spark.createDataFrame([("2023-01-01 10:00:00", "2023-01-01 11:30:00"),
                                ("2023-01-03 09:00:00", "2023-01-02 21:00:00"),
                                ("bad", "2023-02-30 10:00:00")], "s string, p string")
    rows = df.select(hours_between(parse_timestamp("p"), parse_timestamp("s")).alias("h"),
                     day_of_week(parse_timestamp("p")).alias("d")).collect()
    assert [r["h"] for r in rows] == [1.5, -12.0, None]
    assert [r["d"] for r in rows] == [6, 0, None]
    hours = spark.createDataFrame([(-5400.0,), (90000.0,)], "t double").select(cyclic_hour("t")).collect()
    assert [r[0] for r in hours] == [22.5, 1.0]


@pytest.mark.parametrize("chunk", [7, 1000])
def test_wide_overlapping_blocks_give_few_intervals(spark, chunk):
    rng = random.Random(4)
    blocks = [(i * 3, 60_000 - rng.randint(0, 40_000), rng.choice(["A", "B", "C", None])) for i in range(300)]
    blocks += [(x, x + rng.randint(0, 40), "D") for x in rng.sample(range(70_000), 200)] + [(5, 4, "E"), blocks[0], blocks[9]]
    ranges = spark.createDataFrame(blocks, f"{geo.LOWER} long, {geo.UPPER} long, {geo.COUNTRY} string")
    found = sorted(geo.contain_intervals(ranges, chunk).collect())
    assert len(found) <= 2 * len(blocks) + 4 * len(blocks) / chunk
    assert all(a["end"] < b["start"] for a, b in zip(found, found[1:]))
    for address in (*range(0, 2000, 7), *(x for a, b, _ in blocks for x in (a, b, b + 1))):
        around = [(-a, b, c is None, c or "", c) for a, b, c in blocks if a <= address <= b]
        hit = [r[geo.COUNTRY] for r in found if r["start"] <= address <= r["end"]]
        assert hit == ([min(around)[4]] if around else [])
