"""Synthetic minority oversampling (SMOTE) with exact nearest neighbours.

Each smaller class is grown to the majority count with rows
x + u * (x' - x), where x is a row of the class, x' one of its k nearest
other rows of the class (Euclidean) and u in [0, 1).  Originals are kept.

Neighbours are exact.  A class's rows are dealt to the nearest of a few pivots
and into blocks of about ``block_rows`` rows.  Each row first looks for
neighbours in its own block.  Another block is only searched if it can hold a
closer one: by the triangle inequality none is closer than the distance to the
block's pivot less the block's radius.  No task holds more than two blocks.
The candidates are then merged to the k best by (distance, id).

Synthetic rows are generated in parallel from ``spark.range``: a seeded
hash of the row index picks x, the neighbour rank and u, so the result does
not depend on partitioning.
"""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.ordering import add_row_number
from txnrisk.session import work_path
from txnrisk.sources.sinks import write_table

log = logging.getLogger(__name__)

#: Pivots at most; larger classes have several blocks around each.
MOST_PIVOTS = 2048
#: Rows whose distances to a block are held at once.
SLICE = 128
#: Share of a distance that is added against rounding.
SLACK = 1e-9


def _nearest(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the k nearest candidates of each query, by
    (distance, id); missing ones are at infinity.  A row is no neighbour of itself."""
    candidates = candidates.sort_values("id")
    q, c = np.stack(queries["v"].to_numpy()), np.stack(candidates["v"].to_numpy())
    ids, own = candidates["id"].to_numpy(), queries["id"].to_numpy()
    near, far = np.zeros((len(q), k), np.int64), np.full((len(q), k), np.inf)
    for at in range(0, len(q), SLICE):
        part = slice(at, at + SLICE)
        d = np.sqrt(((q[part, None, :] - c[None, :, :]) ** 2).sum(axis=2))
        d[own[part, None] == ids[None, :]] = np.inf
        order = np.argsort(d, axis=1, kind="stable")[:, :k]
        near[part, :order.shape[1]], far[part, :order.shape[1]] = ids[order], np.take_along_axis(d, order, axis=1)
    return near, far


def _as_rows(queries: pd.DataFrame, near: np.ndarray, far: np.ndarray) -> pd.DataFrame:
    found = np.isfinite(far)
    return pd.DataFrame({"qid": np.repeat(queries["id"].to_numpy(), found.sum(axis=1)), "nid": near[found], "d": far[found]})


def _distances(vectors: pd.Series, pivots: np.ndarray) -> np.ndarray:
    """Distances of some vectors to all pivots."""
    v = np.stack(vectors.to_numpy())
    return np.concatenate([np.sqrt(((v[at:at + SLICE, None, :] - pivots[None, :, :]) ** 2).sum(axis=2))
                           for at in range(0, len(v), SLICE)])


class Blocks:
    """Points in blocks around pivots: ``rows`` with ``id``, ``v`` and ``block``,
    and the pivot and radius of each block."""

    def __init__(self, points: DataFrame, block_rows: int):
        spark = points.sparkSession
        count = min(MOST_PIVOTS, math.ceil(2 * points.count() / block_rows))
        # At most MOST_PIVOTS rows.
        pivots = np.array([r["v"] for r in points.orderBy(F.xxhash64("id"), "id").limit(count).collect()])

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                d = _distances(batch["v"], pivots)
                yield batch.assign(pivot=d.argmin(axis=1), gap=d.min(axis=1))

        dealt = write_table(points.select("id", "v").mapInPandas(deal, "id long, v array<double>, pivot int, gap double"),
                            work_path(spark, "dealt-points"))
        sizes = dealt.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("parts"))
        # One row for each pivot.
        part = F.pmod(F.xxhash64("id"), F.col("parts"))
        rows = dealt.join(F.broadcast(sizes), "pivot").withColumn("block", F.col("pivot") * F.lit(1 << 32) + part)
        found = rows.groupBy("block").agg(F.first("pivot").alias("pivot"), F.max("gap").alias("radius")).collect()
        self.ids = np.array([r["block"] for r in found], np.int64)
        self.pivots = pivots[[r["pivot"] for r in found]]
        self.radii = np.array([r["radius"] for r in found])
        self.rows = rows.select("id", "v", "block")

    def open_pairs(self, reached: DataFrame) -> DataFrame:
        """``reached`` once for each other block that can hold a point within ``reach``."""
        ids, pivots, radii = self.ids, self.pivots, self.radii

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                d = _distances(batch["v"], pivots)
                least = d - radii - SLACK * (d + radii)
                query, other = np.nonzero((least <= batch["reach"].to_numpy()[:, None])
                                          & (ids[None, :] != batch["block"].to_numpy()[:, None]))
                yield batch.iloc[query].assign(other=ids[other])

        return reached.mapInPandas(run, "id long, v array<double>, block long, reach double, other long")


def nearest_neighbours(points: DataFrame, k: int, block_rows: int = 2048) -> DataFrame:
    """Exact k nearest other points: ``qid, rank, nid, d``.

    ``points`` has ``id`` (unique) and ``v`` (array<double>).
    """
    spark = points.sparkSession
    blocks = Blocks(points, block_rows)

    def within(rows: pd.DataFrame) -> pd.DataFrame:
        near, far = _nearest(rows, rows, k)
        return rows.assign(reach=far[:, -1], near=list(near), far=list(far))

    own = write_table(blocks.rows.groupBy("block").applyInPandas(
        within, "id long, v array<double>, block long, reach double, near array<long>, far array<double>"),
        work_path(spark, "block-neighbours"))
    asked = write_table(blocks.open_pairs(own.drop("near", "far")), work_path(spark, "open-blocks"))
    pairs = asked.select(F.col("block").alias("asking"), F.col("other").alias("searched")).distinct()
    others = blocks.rows.join(pairs, F.col("block") == F.col("searched")).drop("block")

    def across(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"qid": [], "nid": [], "d": []})
        return _as_rows(queries, *_nearest(queries, candidates, k))

    found = asked.groupBy("block", "other").cogroup(others.groupBy("asking", "searched")).applyInPandas(
        across, "qid long, nid long, d double")
    inside = own.select(F.col("id").alias("qid"), F.explode(F.arrays_zip("near", "far")).alias("n")).select(
        "qid", F.col("n.near").alias("nid"), F.col("n.far").alias("d")).where(F.col("d") < float("inf"))
    w = Window.partitionBy("qid").orderBy("d", "nid")
    return inside.unionByName(found).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _uniform(seed: int, tag: str, i) -> F.Column:
    bits = F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), i), F.lit(1 << 53))
    return bits.cast("double") / F.lit(float(1 << 53))


def smote(df: DataFrame, label: str, features: list[str], k: int = 5, seed: int = 42,
          block_rows: int = 2048, flag: str = "synthetic") -> DataFrame:
    """``df`` with every smaller class grown to the majority count.

    Returns the input rows (``flag`` false) and synthetic rows (``flag`` true),
    columns in input order.
    """
    spark = df.sparkSession
    cols = df.columns
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("class counts before oversampling: %s", counts)
    out = df.withColumn(flag, F.lit(False))
    if not counts:
        return out
    majority = max(counts.values())
    for cls, m in sorted(counts.items(), key=lambda kv: str(kv[0])):
        if m >= majority:
            continue
        if m < 2:
            raise ValueError(f"class {cls!r} has {m} row(s); oversampling needs at least 2")
        kk = min(k, m - 1)
        rows = df.where(F.col(label) == F.lit(cls))
        rows = add_row_number(rows.withColumn("__h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])),
                              "__h", "id", tie_cols=cols).drop("__h")
        pts = rows.select(F.col("id").cast("long").alias("id"),
                          F.array(*[F.col(f).cast("double") for f in features]).alias("v"))
        knn = nearest_neighbours(pts, kk, block_rows).select("qid", "rank", "nid")
        need = majority - m
        i = F.col("id")
        gen = spark.range(need).select(
            (F.pmod(F.xxhash64(F.lit(seed), F.lit("base"), i), F.lit(m)) + 1).alias("qid"),
            (F.pmod(F.xxhash64(F.lit(seed), F.lit("pick"), i), F.lit(kk)) + 1).cast("int").alias("rank"),
            _uniform(seed, "gap", i).alias("u"))
        base = pts.select(F.col("id").alias("qid"), F.col("v").alias("bv"))
        nb = pts.select(F.col("id").alias("nid"), F.col("v").alias("nv"))
        syn = gen.join(knn, ["qid", "rank"]).join(base, "qid").join(nb, "nid")
        vals = F.zip_with("bv", "nv", lambda a, b: a + F.col("u") * (b - a))
        syn = syn.select(vals.alias("__v"))
        syn = syn.select(*[F.col("__v")[j].alias(f) for j, f in enumerate(features)])
        for c in cols:
            if c == label:
                syn = syn.withColumn(c, F.lit(cls).cast(df.schema[c].dataType))
            elif c not in features:
                syn = syn.withColumn(c, F.lit(None).cast(df.schema[c].dataType))
        out = out.unionByName(syn.select(*cols).withColumn(flag, F.lit(True)))
    return out


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


cloudpickle.register_pickle_by_value(sys.modules[__name__])
