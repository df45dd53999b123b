"""Address-to-country lookups against a table of address blocks.

Both lookup rules are first turned, on the small dimension side, into a table
of *disjoint* integer intervals ``[start, end] -> country``.  The fact side
then needs exactly one equi-join: the address key is cut into buckets
(``key >> shift``), each interval is listed once per bucket it touches, and
the join matches on the bucket with ``start <= key <= end`` as a residual.
Because the intervals are disjoint every fact row matches at most one
interval, so no per-row de-duplication or aggregation follows the join.

``shift`` is chosen from the interval count so that the bucketed interval
table has at most ``2 n + 2`` rows; that proven bound decides between a
broadcast hash join and a shuffled (skew-split by adaptive execution) join.

Rules
-----
* ``contain``: the block containing the address; among several, the one with
  the greatest lower bound, then the smallest upper bound, then the smallest
  country (NULL last).  No block gives 'Unknown'.
* ``asof``: the last block (ordered by lower, upper, country with NULL last)
  whose lower bound is strictly below the address; the first block when none
  is; the last block for a NULL address.  Upper bounds are not read.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.ordering import add_next_value, add_running
from txnrisk.session import work_path
from txnrisk.sources.sinks import write_table

LOWER = "lower_bound_ip_address"
UPPER = "upper_bound_ip_address"
COUNTRY = "country"
UNKNOWN = "Unknown"

#: Bounds of blocks that one task goes through.
CHUNK = 200_000
#: Largest bucketed interval table that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def _nulls_last_key(*cols):
    """Struct whose ordering sorts by ``cols`` with NULL text after values."""
    fields = []
    for c in cols:
        fields.append(F.col(c).isNull())
        fields.append(F.col(c))
    return F.struct(*fields)


def asof_intervals(ranges: DataFrame) -> DataFrame:
    """Disjoint intervals reproducing the as-of rule.

    Returns ``start, end, country, kind`` where ``kind`` is 'low' for the
    clamp-below interval, 'high' for the clamp-above / NULL-address interval
    and 'mid' otherwise.  Keys must be clamped into ``[min start, max end]``
    (see :func:`lookup_asof`).
    """
    r = ranges.select(LOWER, UPPER, COUNTRY)
    last_per_lower = r.groupBy(LOWER).agg(
        F.max_by(COUNTRY, F.struct(F.col(UPPER), _nulls_last_key(COUNTRY))).alias(COUNTRY))
    with_next = add_next_value(last_per_lower, LOWER, "__next")
    mid = with_next.select(
        (F.col(LOWER) + 1).alias("start"),
        F.coalesce(F.col("__next"), F.col(LOWER) + 1).alias("end"),
        F.col(COUNTRY),
        F.when(F.col("__next").isNull(), F.lit("high")).otherwise(F.lit("mid")).alias("kind"))
    low = r.agg(
        F.min(LOWER).alias("start"), F.min(LOWER).alias("end"),
        F.min_by(COUNTRY, F.struct(F.col(LOWER), F.col(UPPER), _nulls_last_key(COUNTRY))).alias(COUNTRY),
    ).where(F.col("start").isNotNull()).withColumn("kind", F.lit("low"))
    return mid.unionByName(low)


def _winning_blocks(blocks: pd.DataFrame, start: int, end: int) -> Iterator[tuple[int, int, str | None]]:
    """Intervals from ``start`` to ``end`` and the country of the block that wins there.

    Goes through the bounds in order with all open blocks on a heap.
    """
    blocks = blocks.sort_values(LOWER)
    opened, waiting, last = [], 0, None
    lowers, uppers = blocks[LOWER].to_numpy(), blocks[UPPER].to_numpy()
    countries = blocks[COUNTRY].astype(object).where(blocks[COUNTRY].notna(), None)
    keys = [(-low, up, c is None, c or "") for low, up, c in zip(lowers.tolist(), uppers.tolist(), countries)]
    bounds = np.unique(np.concatenate([[start], lowers, uppers + 1]))
    bounds = bounds[(bounds >= start) & (bounds <= end)].tolist()
    for at, stop in zip(bounds, [*bounds[1:], end + 1]):
        while waiting < len(keys) and -keys[waiting][0] <= at:
            heapq.heappush(opened, keys[waiting])
            waiting += 1
        while opened and opened[0][1] < at:
            heapq.heappop(opened)
        country = (None if opened[0][2] else opened[0][3],) if opened else None
        if last and last[2] == country:
            last = last[0], stop - 1, country
            continue
        if last and last[2]:
            yield last[0], last[1], last[2][0]
        last = at, stop - 1, country
    if last and last[2]:
        yield last[0], last[1], last[2][0]


def contain_intervals(ranges: DataFrame, chunk: int = CHUNK, span: tuple[int, int, int] | None = None) -> DataFrame:
    """Disjoint intervals reproducing the containment rule.

    The address line is cut into chunks with about ``chunk`` bounds of blocks,
    and one task goes through each.  Blocks that look the same from inside a
    chunk are reduced to their winner before they are sent there, so wide
    blocks don't multiply.  Addresses in no block are absent.  ``span`` (number
    of blocks, lowest and highest address) may be passed when already known.
    Returns ``start, end, country``.
    """
    blocks = ranges.select(LOWER, UPPER, COUNTRY).where(F.col(LOWER) <= F.col(UPPER))
    n, first, last = span or _span(blocks, LOWER, UPPER)
    cuts = [first]
    if 2 * n > chunk:
        parts = -(-2 * n // chunk)
        shares = [i / parts for i in range(1, parts)]
        bounds = blocks.select(F.explode(F.array(LOWER, UPPER)).alias("bound"))
        cuts = sorted({first, *bounds.agg(F.percentile_approx("bound", shares, 100 * parts)).first()[0]})
    starts = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    ends = F.array(*[F.lit(c - 1) for c in cuts[1:]], F.lit(last)).cast("array<bigint>")
    parts = F.filter(F.arrays_zip(starts.alias("start"), ends.alias("end")),
                     lambda c: (c["start"] <= F.col(UPPER)) & (F.col(LOWER) <= c["end"]))
    inner = [F.when(F.col(LOWER) > F.col("part.start"), F.col(LOWER)).alias("from"),
             F.when(F.col(UPPER) < F.col("part.end"), F.col(UPPER)).alias("to")]
    key = F.struct((-F.col(LOWER)).alias("before"), UPPER, F.col(COUNTRY).isNull().alias("none"), COUNTRY)
    sent = (blocks.select(LOWER, UPPER, COUNTRY, F.explode(parts).alias("part")).groupBy("part", *inner)
            .agg(F.min(key).alias("best"))
            .select("part.start", "part.end", (-F.col("best.before")).alias(LOWER), f"best.{UPPER}", f"best.{COUNTRY}"))

    def sweep(rows: pd.DataFrame) -> pd.DataFrame:
        found = _winning_blocks(rows, int(rows["start"].iloc[0]), int(rows["end"].iloc[0]))
        return pd.DataFrame(found, columns=["start", "end", COUNTRY])

    return sent.groupBy("start", "end").applyInPandas(sweep, f"start long, end long, {COUNTRY} string")


def materialize(df: DataFrame) -> DataFrame:
    """Write a small derived table once, so its size check and the join that
    follows read it instead of recomputing it."""
    return write_table(df, work_path(df.sparkSession, "intervals"))


def _span(df: DataFrame, start: str, end: str) -> tuple[int, int, int]:
    row = df.agg(F.count(F.lit(1)), F.min(start), F.max(end)).first()
    return int(row[0]), int(row[1] or 0), int(row[2] or 0)


def _shift_for(span: int, n: int) -> int:
    """Smallest shift with at most ``n`` buckets across ``span``."""
    shift = 0
    while (span >> shift) > n:
        shift += 1
    return shift


def built_intervals(ranges: DataFrame, rule: str) -> tuple[DataFrame, int, int, int]:
    """The written interval table of ``rule`` for what ``ranges`` holds now,
    with a bound of its count and its span."""
    if rule == "contain":
        n, first, last = span = _span(ranges.where(F.col(LOWER) <= F.col(UPPER)), LOWER, UPPER)
        # Each bound of a block starts one interval at most.
        return materialize(contain_intervals(ranges, span=span)), 2 * n, first, last
    intervals = materialize(asof_intervals(ranges))
    return intervals, *_span(intervals, "start", "end")


def lookup_intervals(df: DataFrame, key: str, intervals: DataFrame, out_col: str,
                     default: str | None = UNKNOWN, key_expr=None,
                     broadcast_max_rows: int = BROADCAST_MAX_ROWS,
                     span: tuple[int, int, int] | None = None) -> DataFrame:
    """Left-join each row of ``df`` to the disjoint interval containing its key.

    ``intervals`` has ``start, end, country``; the matched country (or
    ``default``) lands in ``out_col``.  ``key_expr`` overrides the key column
    (used for clamping); the row count of ``df`` is unchanged.  ``span``
    (count, lowest start, highest end) may be passed when already known.
    """
    if span is None:
        intervals = materialize(intervals)
        span = _span(intervals, "start", "end")
    n, lo, hi = span
    shift = _shift_for(hi - lo if n else 0, max(n, 1))
    bucketed = intervals.select(
        F.explode(F.sequence(F.shiftright("start", shift), F.shiftright("end", shift))).alias("__iv_b"),
        F.col("start").alias("__iv_start"), F.col("end").alias("__iv_end"),
        F.col(COUNTRY).alias("__iv_value"))
    # (span >> shift) <= n, so the bucketed table has at most 2 n + 2 rows.
    if 2 * n + 2 <= broadcast_max_rows:
        bucketed = F.broadcast(bucketed)
    k = key_expr if key_expr is not None else F.col(key)
    keyed = df.withColumn("__iv_key", k)
    joined = keyed.join(
        bucketed,
        (F.shiftright(keyed["__iv_key"], shift) == bucketed["__iv_b"])
        & (bucketed["__iv_start"] <= keyed["__iv_key"]) & (keyed["__iv_key"] <= bucketed["__iv_end"]),
        "left")
    value = F.coalesce(F.col("__iv_value"), F.lit(default)) if default is not None else F.col("__iv_value")
    return joined.select(*[keyed[c] for c in df.columns], value.alias(out_col))


def lookup_contain(df: DataFrame, key: str, ranges: DataFrame, out_col: str = COUNTRY,
                   broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Country of the block containing ``key``, else 'Unknown'."""
    intervals, n, lo, hi = built_intervals(ranges, "contain")
    return lookup_intervals(df, key, intervals, out_col, broadcast_max_rows=broadcast_max_rows,
                            span=(n, lo, hi))


def lookup_asof(df: DataFrame, key: str, ranges: DataFrame, out_col: str = COUNTRY,
                broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Country by the as-of rule, with its clamps; 'Unknown' for a NULL country."""
    intervals, n, lo, hi = built_intervals(ranges, "asof")
    if n == 0:
        return df.withColumn(out_col, F.lit(UNKNOWN))
    clamped = F.least(F.greatest(F.coalesce(F.col(key), F.lit(hi)), F.lit(lo)), F.lit(hi))
    return lookup_intervals(df, key, intervals.drop("kind"), out_col, key_expr=clamped,
                            broadcast_max_rows=broadcast_max_rows, span=(n, lo, hi))


def validate_ranges(ranges: DataFrame) -> DataFrame:
    """Distinct blocks with at least one problem, and which problems.

    ``overlapping`` is decided by a sweep over lower bounds: a block overlaps
    another when another block starts at the same address, when the next
    larger start lies within it, or when a block starting earlier reaches it.
    """
    distinct = ranges.groupBy(LOWER, UPPER, COUNTRY).agg(F.count(F.lit(1)).alias("copies"))
    valid = distinct.where(F.col(LOWER) <= F.col(UPPER))
    per_lower = valid.groupBy(LOWER).agg(F.count(F.lit(1)).alias("__same"),
                                         F.max(UPPER).alias("__max_upper"))
    per_lower = add_next_value(per_lower, LOWER, "__next_lower")
    per_lower = add_running(per_lower, LOWER, {"__max_upper": "__reach_before"},
                            agg="max", inclusive=False)
    flags = valid.join(per_lower, LOWER, "inner").select(
        F.col(LOWER).alias("__lo"), F.col(UPPER).alias("__hi"), F.col(COUNTRY).alias("__c"),
        ((F.col("__same") > 1)
         | (F.coalesce(F.col("__next_lower") <= F.col(UPPER), F.lit(False)))
         | (F.coalesce(F.col("__reach_before") >= F.col(LOWER), F.lit(False)))).alias("overlapping"))
    out = distinct.join(flags, (distinct[LOWER] == flags["__lo"]) & (distinct[UPPER] == flags["__hi"])
                        & distinct[COUNTRY].eqNullSafe(flags["__c"]), "left")
    result = out.select(
        LOWER, UPPER, COUNTRY, "copies",
        (F.col("copies") > 1).alias("repeated"),
        (F.col(LOWER) > F.col(UPPER)).alias("inverted"),
        F.coalesce(F.col("overlapping"), F.lit(False)).alias("overlapping"),
        F.col(COUNTRY).isNull().alias("country_missing"))
    return result.where(F.col("repeated") | F.col("inverted") | F.col("overlapping")
                        | F.col("country_missing"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
