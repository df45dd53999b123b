"""Vectorised kernels over a saved tree ensemble: scoring and TreeSHAP.

Scoring walks every tree of the ensemble at once for a batch of rows: the
node positions of all trees advance one level per step with NumPy gathers,
so a 200-tree model costs depth-many vector steps per batch, with no
per-model code generation.

Path-dependent TreeSHAP attributions are computed as follows.

For one leaf with value v whose root path tests the features U (a feature
tested twice on the path is merged: its "follow x" indicators and its cover
ratios multiply), the leaf's share of f_S(x) is the product game

    g(S) = v * prod_{f in U} (o_f if f in S else z_f)

where o_f is 1 when x follows the path at every test of f and z_f is the
product of cover ratios along the path.  Its Shapley value for j in U is

    (o_j - z_j) * v * sum_k k!(|U|-k-1)!/|U|! * e_k(other features)

with e_k the degree-k coefficient of prod_{i != j} (z_i + o_i t).  Padding
every path to the same width with dummy features (o = z = 1) leaves these
values unchanged.  Summing over leaves gives the model's attributions;
``base_value + sum(shap)`` equals the margin.

A row's attributions depend only on which way it goes at each test.  Trees are
therefore cut into parts of few tests, and the sums over a part's leaves are
tabulated for all outcomes of its tests.  Values between the same two thresholds
of a feature pass the same tests, so the outcomes are looked up as well.  A row
then costs two lookups for each part and feature, however many tests and leaves
there are.

Both kernels run in ``mapInPandas``: Spark partitions the rows and each
task holds only the model's arrays (a bounded size fixed by the model).
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.operators.trees import Ensemble

#: Rows whose attributions are summed up at once.
SUMMED_ROWS = 4096


@dataclass
class NodeArrays:
    """All nodes of an ensemble in one flat table (global node positions)."""

    roots: np.ndarray        # (T,) position of each tree's root
    feat: np.ndarray         # (G,) feature index, 0 at leaves
    thr: np.ndarray          # (G,)
    left: np.ndarray         # (G,) position of the left child (self at leaves)
    right: np.ndarray        # (G,)
    default_left: np.ndarray  # (G,)
    leaf: np.ndarray         # (G,) node is a leaf
    value: np.ndarray        # (G,) leaf value, 0 at inner nodes
    depth: int
    base_margin: float


def build_nodes(ens: Ensemble) -> NodeArrays:
    index = {f: i for i, f in enumerate(ens.features)}
    pos: dict[tuple[int, int], int] = {}
    for ti, t in enumerate(ens.trees):
        for n in t.cover:
            pos[(ti, n)] = len(pos)
    sentinel = len(pos)
    g = sentinel + 1
    feat = np.zeros(g, dtype=np.int64)
    thr = np.zeros(g)
    left = np.arange(g)
    right = np.arange(g)
    defl = np.zeros(g, dtype=bool)
    leaf = np.ones(g, dtype=bool)
    value = np.zeros(g)
    depth = 0
    for ti, t in enumerate(ens.trees):
        stack = [(0, 0)]
        while stack:
            n, d = stack.pop()
            depth = max(depth, d)
            i = pos[(ti, n)]
            if t.is_leaf(n):
                value[i] = t.leaf_value.get(n, 0.0)
                continue
            leaf[i] = False
            feat[i], defl[i] = index.get(t.feature[n], len(index)), t.default_left[n]
            thr[i] = np.nan if t.threshold[n] is None else t.threshold[n]
            # A child missing from the table acts as a leaf worth 0.
            left[i] = pos.get((ti, t.left[n]), sentinel)
            right[i] = pos.get((ti, t.right[n]), sentinel)
            stack += [(c, d + 1) for c in (t.left[n], t.right[n]) if (ti, c) in pos]
    roots = np.array([pos[(ti, 0)] for ti in range(len(ens.trees))], dtype=np.int64)
    return NodeArrays(roots, feat, thr, left, right, defl, leaf, value, depth, ens.base_margin)


def margin_batch(x: np.ndarray, nodes: NodeArrays) -> np.ndarray:
    """Margins (B,) for rows ``x`` (B, M); NaN marks a missing value.
    A feature below the threshold goes left, a missing one follows the
    node's default side."""
    x = np.concatenate([x, np.full((x.shape[0], 1), np.nan)], axis=1)
    idx = np.broadcast_to(nodes.roots[None, :], (x.shape[0], nodes.roots.size)).copy()
    rows = np.arange(x.shape[0])[:, None]
    for _ in range(nodes.depth):
        v = x[rows, nodes.feat[idx]]
        with np.errstate(invalid="ignore"):
            go_left = np.where(np.isnan(v), nodes.default_left[idx], v < nodes.thr[idx])
        idx = np.where(go_left, nodes.left[idx], nodes.right[idx])
    return nodes.base_margin + nodes.value[idx].sum(axis=1)


def score_frame_fn(nodes: NodeArrays, features: list[str], threshold: float = 0.5):
    """A ``mapInPandas`` function appending margin, probability and prediction."""
    def run(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=np.float64, na_value=np.nan)
            margin = margin_batch(x, nodes)
            prob = 1.0 / (1.0 + np.exp(-margin))
            res = pdf.copy()
            res["margin"] = margin
            res["probability"] = prob
            res["prediction"] = (prob > threshold).astype(np.int32)
            yield res
    return run


def with_scores(df, ens: Ensemble, threshold: float = 0.5):
    """Append ``margin``, ``probability`` and ``prediction`` to ``df``, which
    must hold the model's feature columns (numeric; NULL is missing)."""
    nodes = build_nodes(ens)
    schema = T.StructType(df.schema.fields + [
        T.StructField("margin", T.DoubleType()), T.StructField("probability", T.DoubleType()),
        T.StructField("prediction", T.IntegerType())])
    return df.mapInPandas(score_frame_fn(nodes, ens.features, threshold), schema)


#: Tests of one part of a tree at most, unless a single path has more.
PART_TESTS = 10


@dataclass
class PathArrays:
    """Parts of the trees of an ensemble, with their attributions for all outcomes of their tests.

    A part has tests ``(feature, threshold, missing goes left)``, the features it
    attributes to, and a table with a line for each of these and a column for each
    outcome; the first test is the highest bit of the column's number.

    ``bounds`` has the thresholds of each feature in order, and ``outcomes`` for each
    part and feature tested there the bits that a value sets: below the first
    threshold, from each threshold on, and if it is missing.
    """

    parts: list[tuple[list[tuple[int, float, bool]], list[int], np.ndarray]]
    base_value: float
    n_features: int
    bounds: list[np.ndarray]
    outcomes: list[list[tuple[int, np.ndarray]]]


def _pattern_table(slot_z: np.ndarray, leaf_value: np.ndarray) -> np.ndarray:
    """Attributions of every leaf's product game for every follow pattern."""
    n_leaves, n_slots = slot_z.shape
    patterns = np.arange(2 ** n_slots)
    o = ((patterns[:, None] >> np.arange(n_slots)[None, :]) & 1).astype(np.float64)  # (P, S)
    o = np.broadcast_to(o[None], (n_leaves, o.shape[0], n_slots))
    z = np.broadcast_to(slot_z[:, None, :], o.shape)
    weights = np.array([factorial(k) * factorial(n_slots - k - 1) / factorial(n_slots)
                        for k in range(n_slots)])
    out = np.empty(o.shape)
    for j in range(n_slots):
        poly = np.zeros(o.shape[:2] + (n_slots,))
        poly[..., 0] = 1.0
        for i in range(n_slots):
            if i == j:
                continue
            shifted = np.zeros_like(poly)
            shifted[..., 1:] = poly[..., :-1] * o[..., i:i + 1]
            poly = poly * z[..., i:i + 1] + shifted
        out[..., j] = (o[..., j] - z[..., j]) * (poly @ weights)
    return out * leaf_value[:, None, None]


def _tree_parts(t, index: dict[str, int]):
    """Parts of a tree: its tests by node, and the path ``(node, went left, cover ratio)`` and value of each leaf."""
    def inner(node: int) -> list[int]:
        if node not in t.cover or t.is_leaf(node):
            return []
        return [node, *inner(t.left[node]), *inner(t.right[node])]

    def steps(node: int, path: list) -> list:
        ratio = {c: (t.cover[c] / t.cover[node]) if t.cover[node] else 0.0 for c in (t.left[node], t.right[node]) if c in t.cover}
        return [(c, [*path, (node, c == t.left[node], r)]) for c, r in ratio.items()]

    def leaves(node: int, path: list) -> list:
        if t.is_leaf(node):
            return [(path, t.leaf_value.get(node, 0.0))]
        return [leaf for child, longer in steps(node, path) for leaf in leaves(child, longer)]

    open_nodes = [(0, [])]
    while open_nodes:
        node, path = open_nodes.pop()
        tests = [n for n, _, _ in path] + inner(node)
        if t.is_leaf(node) or len(tests) <= PART_TESTS:
            yield {n: (index.get(t.feature[n], len(index)), np.nan if t.threshold[n] is None else t.threshold[n],
                       t.default_left[n]) for n in tests}, leaves(node, path)
        else:
            open_nodes += steps(node, path)


def build_paths(ens: Ensemble) -> PathArrays:
    index = {f: i for i, f in enumerate(ens.features)}
    parts, base = [], ens.base_margin
    for t in ens.trees:
        for tests, leaves in _tree_parts(t, index):
            features = sorted({f for f, _, _ in tests.values()})
            outcomes = np.arange(2 ** len(tests))
            went_left = {n: (outcomes >> (len(tests) - 1 - i)) & 1 == 1 for i, n in enumerate(tests)}
            table = np.zeros((len(features), len(outcomes)))
            for path, value in leaves:
                slots = list(dict.fromkeys(tests[n][0] for n, _, _ in path))
                z, failed = np.ones(len(slots)), np.zeros(len(outcomes), np.int64)
                for n, left, ratio in path:
                    s = slots.index(tests[n][0])
                    z[s] *= ratio
                    failed |= (went_left[n] != left).astype(np.int64) << s
                base += value * float(np.prod(z))
                if slots:
                    shares = _pattern_table(z[None], np.array([value]))[0]
                    for s, f in enumerate(slots):
                        table[features.index(f)] += shares[(len(shares) - 1) & ~failed, s]
            known = [i for i, f in enumerate(features) if f < len(index)]
            parts.append((list(tests.values()), [features[i] for i in known], table[known]))
    thresholds = [set() for _ in range(len(index) + 1)]
    for tests, _, _ in parts:
        for feature, threshold, _ in tests:
            if not np.isnan(threshold):
                thresholds[feature].add(threshold)
    bounds = [np.array(sorted(t), dtype=np.float64) for t in thresholds]
    return PathArrays(parts, base, len(index), bounds, [_outcome_bits(tests, bounds) for tests, _, _ in parts])


def _outcome_bits(tests: list[tuple[int, float, bool]], bounds: list[np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """The ``outcomes`` of a part with these tests."""
    bits: dict[int, np.ndarray] = {}
    for i, (feature, threshold, default_left) in enumerate(tests):
        left = np.concatenate([[-np.inf], bounds[feature], [np.nan]]) < threshold
        left[-1] = default_left
        bits[feature] = bits.get(feature, 0) | left.astype(np.intp) << (len(tests) - 1 - i)
    return list(bits.items())


def shap_batch(x: np.ndarray, p: PathArrays) -> np.ndarray:
    """Attributions (B, M) for rows ``x`` (B, M); NaN marks a missing value."""
    values = np.concatenate([x.T, np.full((1, x.shape[0]), np.nan)])
    places = [np.where(np.isnan(v), len(b) + 1, np.searchsorted(b, v, side="right")) for v, b in zip(values, p.bounds)]
    out = np.zeros((p.n_features, x.shape[0]))
    for (_, features, table), outcomes in zip(p.parts, p.outcomes):
        outcome = np.zeros(x.shape[0], np.intp)
        for feature, bits in outcomes:
            outcome |= bits[places[feature]]
        for feature, line in zip(features, table):
            out[feature] += line[outcome]
    return out.T


def shap_frame_fn(paths: PathArrays, features: list[str], batch_rows: int = SUMMED_ROWS):
    """A ``mapInPandas`` function appending ``base_value`` and ``shap``."""
    def run(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=np.float64, na_value=np.nan)
            out = np.empty((len(pdf), len(features)))
            for start in range(0, len(pdf), batch_rows):
                out[start:start + batch_rows] = shap_batch(x[start:start + batch_rows], paths)
            res = pdf.copy()
            res["base_value"] = paths.base_value
            res["shap"] = pd.Series(list(out), index=pdf.index)
            yield res
    return run


def _spread(df):
    """``df`` in at least two partitions for each task slot, or as many as shuffles have."""
    spark = df.sparkSession
    return df.repartition(max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def _batch_sums(x: np.ndarray, shap: np.ndarray, shift: np.ndarray) -> dict[str, np.ndarray]:
    """What the means and correlations of :func:`shap_statistics` are made of, per feature."""
    known = ~np.isnan(x)
    v, s = np.where(known, x - shift, 0.0), np.where(known, shap, 0.0)
    return {"rows": np.full(x.shape[1], len(x)), "positive": (shap > 0).sum(axis=0), "known": known.sum(axis=0),
            "shap": shap.sum(axis=0), "size": np.abs(shap).sum(axis=0), "v": v.sum(axis=0), "vv": (v * v).sum(axis=0),
            "s": s.sum(axis=0), "ss": (s * s).sum(axis=0), "vs": (v * s).sum(axis=0),
            "v_least": np.where(known, x, np.inf).min(axis=0), "v_most": np.where(known, x, -np.inf).max(axis=0),
            "s_least": np.where(known, shap, np.inf).min(axis=0), "s_most": np.where(known, shap, -np.inf).max(axis=0)}


def shap_statistics(df, ens: Ensemble, batch_rows: int = SUMMED_ROWS):
    """Per feature, over all rows: ``mean_abs_shap``, ``mean_shap``, the share of
    positive attributions and their correlation with the feature's values.

    Each batch is summed up where it is attributed, so only sums leave the
    task.  The correlation covers rows that have the value, and is NULL if
    value or attribution never changes.
    """
    paths, names = build_paths(ens), list(ens.features)
    # Sums of squares stay exact enough if values are counted from a typical one.
    splits = [[x for t in ens.trees for n, x in t.threshold.items() if t.feature[n] == f and x is not None and np.isfinite(x)]
              for f in names]
    shift = np.array([np.median(t) if len(t) else 0.0 for t in splits])

    def run(batches):
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=np.float64, na_value=np.nan)
            for at in range(0, len(x), SUMMED_ROWS):
                part = x[at:at + SUMMED_ROWS]
                shap = np.concatenate([shap_batch(part[i:i + batch_rows], paths) for i in range(0, len(part), batch_rows)])
                yield pd.DataFrame({"feature": names} | _batch_sums(part, shap, shift))

    whole = ("rows", "positive", "known")
    sums = ("shap", "size", "v", "vv", "s", "ss", "vs")
    ends = ("v_least", "v_most", "s_least", "s_most")
    schema = ", ".join(["feature string", *(f"`{c}` long" for c in whole), *(f"`{c}` double" for c in (*sums, *ends))])
    total = _spread(df.select(*names)).mapInPandas(run, schema).groupBy("feature").agg(
        *[F.sum(c).alias(c) for c in (*whole, *sums)], *[(F.min if "least" in c else F.max)(c).alias(c) for c in ends])

    def spread_of(a: str, b: str, product: str):
        return F.col(product) - F.col(a) * F.col(b) / F.col("known")

    varies = (F.col("v_least") < F.col("v_most")) & (F.col("s_least") < F.col("s_most"))
    correlation = spread_of("v", "s", "vs") / F.sqrt(spread_of("v", "v", "vv") * spread_of("s", "s", "ss"))
    return total.select(
        "feature", (F.col("size") / F.col("rows")).alias("mean_abs_shap"), (F.col("shap") / F.col("rows")).alias("mean_shap"),
        (F.col("positive") / F.col("rows")).alias("share_positive"), F.when(varies, correlation).alias("value_shap_correlation"))


def with_shap(df, ens: Ensemble, batch_rows: int = SUMMED_ROWS, spread: bool = True):
    """Append ``base_value`` and ``shap`` (array in feature order) to ``df``.

    ``df`` must hold the model's feature columns (numeric; NULL is missing).
    Attribution costs far more per row than reading it, so with ``spread``
    the rows are first spread evenly over the cluster's task slots.
    """
    paths = build_paths(ens)
    if spread:
        df = _spread(df)
    schema = T.StructType(df.schema.fields + [T.StructField("base_value", T.DoubleType()),
                                              T.StructField("shap", T.ArrayType(T.DoubleType()))])
    return df.mapInPandas(shap_frame_fn(paths, ens.features, batch_rows), schema)


# Ship this module by value with the kernel, so Python workers need not have
# the package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
