"""Ranked search against plain scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from txnrisk.llm import ranked_search
from txnrisk.llm.ranked_search import BallTree, best_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, top):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    n_docs, words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    rows = []
    for query in dict.fromkeys(q for q, _ in queries):
        terms = {t for q, text in queries if q == query for t in plain_terms(text)}
        scores = []
        for i, c in counts:
            damping, score = 50 + (50 * sum(c.values()) * n_docs) // max(words, 1), 0
            for t in terms & c.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in counts) + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 20 * damping))
            if score > 0:
                scores.append((-score, i is None, i))
        rows += [(query, r, i, -s) for r, (s, _, i) in enumerate(sorted(scores)[:top], 1)]
    return rows


def ranked(docs, queries, top=50):
    return [tuple(r) for r in best_documents(docs, queries, top).collect()]


def test_ranking_matches_plain_scoring(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAF", 4)
    rng = random.Random(5)
    words = ["Ärger", "the", "The", "x1", "12", "naïve"] + [f"w{i}" for i in range(60)]
    texts = [None, "", " -- ", "the " * 30_000, "W1,w2;w3"] + ["w1 w2 same words"] * 40
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(300)]
    docs = list(enumerate(texts)) + [(7, texts[7]), (None, "w1 w9")]
    queries = [(1, "W1 w2, w2 unknown"), (2, None), (3, "naïve ärger Ärger"), (4, "w9"), (4, "w10"), (1, "W1 w2, w2 unknown"),
               (5, "the x1 w3 w4 w5 w6 w7 w8"), (None, "w11")]
    doc_df = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, id string, score int")
    query_df = spark.createDataFrame(queries, "item_id long, text string")
    for top in (7, 50):
        got = ranked(doc_df.repartition(3), query_df, top)
        assert sorted(got, key=str) == sorted(plain_ranking(docs, queries, top), key=str)
    assert ranked(doc_df.limit(0), query_df) == [] == ranked(doc_df, query_df.limit(0))


def test_queries_in_blocks_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i % 7} w{i % 5} w{i % 3}") for i in range(60)], "doc_id long, text string")
    queries = spark.createDataFrame([(i, f"w{i} w{i + 1}") for i in range(6)], "item_id long, text string")
    whole = ranked(docs, queries)
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 10)
    assert sorted(ranked(docs, queries)) == sorted(whole)


def test_balls_that_cannot_reach_the_list_stay_closed():
    rng = np.random.default_rng(3)
    # Forty topics with ten terms each.
    terms = np.concatenate([np.sort(rng.choice(10, 8, replace=False)) + 10 * (d % 40) for d in range(4000)])
    tree = BallTree(np.arange(4000) * 8, terms, rng.integers(300_000, 400_000, len(terms)), 400)
    best = []
    opened = tree.search(np.arange(50, 60), np.full(10, 5000), list(range(4000)), best, 20)
    assert len(best) == 20 and all(doc % 40 == 5 for _, _, doc in best)
    assert opened < len(tree.leaves) / 2
