import random
from collections import Counter

import numpy as np

from txnrisk.llm.substring_dedup import drop_repeated_bytes, suffix_array


def brute_force(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def test_suffix_array_matches_sorting():
    rng = random.Random(3)
    for _ in range(300):
        signs = rng.choice([1, 2, 3, 26])
        s = np.array([rng.randint(1, signs) for _ in range(rng.randint(0, 60))] + [0], np.int16)
        assert suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())


def test_removed_bytes_match_brute_force(spark):
    rng = random.Random(5)
    words = ["ab", "é", "xyz", "lorem", "q", "the"]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passage, other = text(120), text(90)
    texts = [text(300), None, "", "short", "a" * 450, " " * 199, passage, text(50) + passage + text(40),
             passage[:210], "x" + passage[5:300], other + text(9) + other, other[40:] + passage[:230]]
    texts += [passage[:k] + "#" + passage[k:] for k in range(30, 300, 15)]  # near copies
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, "short", "clash"), (None, passage, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = Counter((r["id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
                  for r in drop_repeated_bytes(docs).collect())
    want = Counter((row[0], *found) for row, found in zip(rows, brute_force([r[1] for r in rows], 200)))
    assert got == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_bytes(docs).collect() == []


def test_many_texts_around_one_passage(spark):
    """Runs that are too many for one suffix array give the same answer."""
    rng = random.Random(7)

    def noise(n):
        return "".join(rng.choice("abcdef é") for _ in range(n))

    passages = [noise(n) for n in (199, 200, 201, 260, 700)]
    texts = [noise(rng.randint(0, 150)) + p + noise(rng.randint(0, 150)) for p in passages for _ in range(12)]
    texts += [noise(20) + passages[4][k:k + 230] for k in range(0, 400, 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [(i, *found) for i, found in enumerate(brute_force(texts, 200))]
    for crowded in (1, 5, 10_000):
        got = drop_repeated_bytes(docs, crowded=crowded).orderBy("id").collect()
        assert [(r["id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got] == want
