"""Tree scoring and TreeSHAP against brute force on small hand-built trees."""

import itertools
import math

import numpy as np

from txnrisk.operators.tree_kernels import build_nodes, build_paths, margin_batch, shap_batch
from txnrisk.operators.trees import Ensemble, Tree


def _random_tree(rng, n_features, depth):
    t = Tree()
    counter = itertools.count()

    def grow(node, d, cover):
        t.cover[node] = cover
        if d == depth or rng.random() < 0.2:
            t.leaf_value[node] = float(rng.normal())
            return
        t.feature[node] = f"f{rng.integers(n_features)}"
        t.threshold[node] = float(rng.normal())
        t.default_left[node] = bool(rng.random() < 0.5)
        share = rng.uniform(0.1, 0.9)
        left, right = next(counter), next(counter)
        t.left[node], t.right[node] = left, right
        grow(left, d + 1, cover * share)
        grow(right, d + 1, cover * (1 - share))

    next(counter)
    grow(0, 0, 100.0)
    return t


def _walk(t, x, names, node=0):
    while not t.is_leaf(node):
        v = x[names.index(t.feature[node])]
        left = t.default_left[node] if np.isnan(v) else v < t.threshold[node]
        node = t.left[node] if left else t.right[node]
    return t.leaf_value[node]


def _expected(t, x, names, s, node=0):
    if t.is_leaf(node):
        return t.leaf_value[node]
    j = names.index(t.feature[node])
    if j in s:
        v = x[j]
        left = t.default_left[node] if np.isnan(v) else v < t.threshold[node]
        return _expected(t, x, names, s, t.left[node] if left else t.right[node])
    c = t.cover[node]
    return sum(t.cover[ch] / c * _expected(t, x, names, s, ch) for ch in (t.left[node], t.right[node]))


def test_scoring_and_shap_match_brute_force():
    rng = np.random.default_rng(7)
    m = 4
    names = [f"f{i}" for i in range(m)]
    ens = Ensemble("toy", names, -0.3, [_random_tree(rng, m, 4) for _ in range(3)])
    x = rng.normal(size=(6, m))
    x[0, 1] = np.nan
    margins = margin_batch(x, build_nodes(ens))
    paths = build_paths(ens)
    phi = shap_batch(x, paths)
    for b in range(x.shape[0]):
        assert abs(margins[b] - (ens.base_margin + sum(_walk(t, x[b], names) for t in ens.trees))) < 1e-12
        assert abs(paths.base_value + phi[b].sum() - margins[b]) < 1e-9
        for j in range(m):
            want = 0.0
            others = [i for i in range(m) if i != j]
            for size in range(m):
                for s in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                    gain = sum(_expected(t, x[b], names, set(s) | {j}) - _expected(t, x[b], names, set(s))
                               for t in ens.trees)
                    want += w * gain
            assert abs(phi[b, j] - want) < 1e-9


def test_a_part_stands_for_many_leaves():
    rng = np.random.default_rng(3)
    ens = Ensemble("toy", ["f0", "f1", "f2"], 0.0, [_random_tree(rng, 3, 6) for _ in range(20)])
    leaves = sum(len(t.leaf_value) for t in ens.trees)
    parts = build_paths(ens).parts
    assert len(parts) < leaves / 3
    assert max(len(tests) for tests, _, _ in parts) <= 10


def test_outcomes_are_looked_up_for_each_feature():
    rng = np.random.default_rng(5)
    names = ["f0", "f1"]
    ens = Ensemble("toy", names, 0.0, [_random_tree(rng, 2, 5) for _ in range(5)])
    ens.trees[0].threshold[0] = None  # unknown: only a missing value can go left
    paths = build_paths(ens)
    assert any(len(tests) > 2 for tests, _, _ in paths.parts)
    assert all(len(outcomes) <= 2 for outcomes in paths.outcomes)
    # On a threshold, right beside it, beyond all of them, and missing.
    marks = np.concatenate(paths.bounds)
    edges = np.concatenate([marks, np.nextafter(marks, -np.inf), [-np.inf, np.inf, np.nan]])
    x = rng.choice(edges, size=(300, 2))
    assert np.allclose(paths.base_value + shap_batch(x, paths).sum(axis=1), margin_batch(x, build_nodes(ens)))
