"""Saved boosted-tree ensembles: loading, scoring and split-gain importance.

A model is stored as one row per node (``tree_nodes``) plus a registry row
with its feature order and base margin.  A model is a bounded object (its
tree count and depth are fixed at training time), so its nodes are collected
once to build either

* flat node arrays for the batch scoring kernel, or
* root-to-leaf path arrays for the attribution kernel.

A 200-tree model written as one nested CASE expression takes longer to
compile than to evaluate, so both kernels run as Arrow-batched
``mapInPandas`` steps instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Tree:
    """One tree as node-id keyed maps."""

    feature: dict[int, str] = field(default_factory=dict)
    threshold: dict[int, float] = field(default_factory=dict)
    left: dict[int, int] = field(default_factory=dict)
    right: dict[int, int] = field(default_factory=dict)
    default_left: dict[int, bool] = field(default_factory=dict)
    cover: dict[int, float] = field(default_factory=dict)
    leaf_value: dict[int, float] = field(default_factory=dict)

    def is_leaf(self, node: int) -> bool:
        return node not in self.feature or self.feature[node] is None


@dataclass
class Ensemble:
    name: str
    features: list[str]
    base_margin: float
    trees: list[Tree]


def load_ensemble(tree_nodes: DataFrame, registry: DataFrame, model: str) -> Ensemble:
    """Collect one saved model (its registry row and its nodes)."""
    reg = registry.where(F.col("model") == model).first()
    if reg is None:
        raise KeyError(f"model {model!r} is not registered")
    nodes = (tree_nodes.where(F.col("model") == model).dropDuplicates(["tree_id", "node_id"])
             .select("tree_id", "node_id", "feature", "threshold", "left_child", "right_child",
                     "default_left", "cover", "leaf_value").collect())
    by_tree: dict[int, Tree] = {}
    for r in nodes:
        t = by_tree.setdefault(r["tree_id"], Tree())
        n = r["node_id"]
        t.cover[n] = r["cover"]
        if r["feature"] is not None:
            t.feature[n] = r["feature"]
            t.threshold[n] = r["threshold"]
            t.left[n] = r["left_child"]
            t.right[n] = r["right_child"]
            t.default_left[n] = bool(r["default_left"])  # unknown direction: right
        else:
            t.leaf_value[n] = r["leaf_value"] if r["leaf_value"] is not None else 0.0
    trees = [by_tree[k] for k in sorted(by_tree)]
    return Ensemble(model, list(reg["feature_names"] or []), float(reg["base_margin"] or 0.0), trees)


def score(df: DataFrame, ens: Ensemble, threshold: float = 0.5) -> DataFrame:
    """Append ``margin`` (base margin plus reached leaves), ``probability``
    (its logistic) and ``prediction`` (probability above ``threshold``)."""
    from txnrisk.operators.tree_kernels import with_scores
    return with_scores(df, ens, threshold)


def gain_importance(tree_nodes: DataFrame, registry: DataFrame) -> DataFrame:
    """Mean split gain per feature of each boosted model, normalised to sum
    to one over the model's features (0 for features never split on)."""
    feats = registry.where(F.col("feature_names").isNotNull()).select(
        "model", F.explode("feature_names").alias("feature"))
    gains = (tree_nodes.dropDuplicates(["model", "tree_id", "node_id"])
             .where(F.col("feature").isNotNull())
             .groupBy("model", "feature").agg(F.avg("gain").alias("__raw")))
    raw = feats.join(gains, ["model", "feature"], "left").withColumn(
        "__raw", F.coalesce("__raw", F.lit(0.0)))
    total = F.sum("__raw").over(Window.partitionBy("model"))
    return raw.select("model", "feature", F.try_divide(F.col("__raw"), total).alias("importance"))
