"""Near copies, benchmark leaks and licenses on small rows."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from txnrisk.llm import decontamination, licenses, simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id that links of two bits or fewer lead to."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[b] < root[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a], changed = root[b], True
    return root


def test_near_copies_match_brute_force(spark):
    rng = random.Random(1)
    base = ["w%d" % rng.randint(0, 99) for _ in range(300)]
    texts = [None, "", " \t", "One", "one two", "É é", "x" * 200_000]
    for _ in range(80):
        words = list(base)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(300)] = "edit"
        texts.append(" ".join(words))
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r["id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    root = plain_components(prints)
    assert got == {i: (prints[i], root[i]) for i in prints}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("longest_list", [0, 64])
@pytest.mark.parametrize("bits", [1, 2])
def test_links_connect_all_within_the_distance(spark, monkeypatch, longest_list, bits):
    monkeypatch.setattr(simhash, "LONGEST_LIST", longest_list)
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for _ in range(3):
        prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in rng.sample(sorted(prints), 20)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), bits)
    found = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    root = {p: p for p in signed}
    for _ in prints:
        for a in signed:
            for b in signed:
                if ((a ^ b) % (1 << 64)).bit_count() <= bits:
                    root[a] = min(root[a], root[b])
    assert {p: found.get(p, p) for p in signed} == root


def test_leaks_are_found_with_replaced_words(spark):
    rng = random.Random(3)

    def words(n):
        return [f"t{rng.randint(0, 3000)}" for _ in range(n)]

    items = [words(rng.randint(15, 60)) for _ in range(30)] + [words(9), words(5)]
    docs, want = [], set()
    for doc in range(200):
        text = words(rng.randint(0, 200))
        if doc % 2:
            item = rng.randrange(len(items))
            copy = list(items[item])
            for at in range(rng.randint(3, 9), len(copy) - 1, 9):
                copy[at] = "new"
            text[len(text) // 2:len(text) // 2] = items[item] if len(copy) < 15 else copy
            if len(copy) >= decontamination.MIN_ITEM:
                want.add((doc, item))
        docs.append((doc, ", ".join(text).upper()))
    docs += [(900, None), (901, ""), (902, "t1 " * 100_000)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (98, " ".join(items[0])),
                                   (99, None)], "item_id long, text string")
    found = decontamination.find_leaks(table, bench).collect()
    assert {(r["id"], r["item"]) for r in found} == want
    left = {r["doc_id"] for r in decontamination.drop_leaking(table, bench).collect()}
    assert left == {d for d, _ in docs} - {d for d, _ in want}
    assert decontamination.find_leaks(table, bench.limit(0)).count() == 0


def test_up_to_one_word_in_five_may_be_replaced_anywhere():
    rng = random.Random(5)

    def hashes(n):
        return " ".join(f"t{rng.randint(0, 10**6)}" for _ in range(n)).encode()

    for size in [*range(8, 31), 60]:
        items = [hashes(size) for _ in range(40)]
        bench = decontamination.Benchmark.of(list(enumerate(items)))
        for i, item in enumerate(items):
            copy = item.split()
            # Every fifth word, or as many anywhere.
            for at in range(i % 5, size - size % 5, 5) if i < 5 else rng.sample(range(size), size // 5):
                copy[at] = b"new"
            text = b" ".join([hashes(30), *copy, hashes(30)])
            found = bench.overlaps(decontamination.word_hashes(text, decontamination.WordHashes()))
            assert [(f[0], f[3]) for f in found] == [(i, size - size // 5)]
            assert 30 <= found[0][1] <= found[0][2] < 30 + size


def test_equal_benchmark_items_take_no_room(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 100)
    text = "one two three four five six seven eight nine ten"
    rows = [(i, text if i % 2 else text.upper().replace(" ", ", ")) for i in range(9, 200)]
    bench = spark.createDataFrame(rows, "item_id long, text string")
    assert [b.ids for b in decontamination._blocks(bench, "item_id", "text")] == [[9]]
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [r["item"] for r in decontamination.find_leaks(docs, bench).collect()] == [9]


def test_masks_fit_whichever_words_are_replaced():
    masks = [int(m, 2) for m in decontamination.MASKS]
    for size in range(decontamination.MIN_ITEM, 2 * decontamination.MIN_WORDS):
        placed = [m << i for m in masks for i in range(size - m.bit_length() + 1)]
        for gone in combinations(range(size), size // 5):
            replaced = sum(1 << g for g in gone)
            assert any(not p & replaced for p in placed)


def test_license_templates(spark):
    templates = (("gpl", "general public license"), ("mine", "granted [free of charge] to {2} users [only]"))
    texts = ["General  public-LICENSE, general public license", "granted to users", "granted free of charge to all my users only",
             "granted free to users", "granted to a b c users", "general public", None, "", "é general public license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["id"]: (r["n_words"], Counter(tuple(p) for p in r["places"]), r["covered"])
           for r in licenses.scan_licenses(docs, templates).collect()}
    want = {0: (6, [("gpl", 0, 3), ("gpl", 3, 6)], 6), 1: (3, [("mine", 0, 3)], 3), 2: (9, [("mine", 0, 9)], 9),
            3: (4, [], 0), 4: (6, [], 0), 5: (2, [], 0), 6: (0, [], 0), 7: (0, [], 0), 8: (4, [("gpl", 1, 4)], 3)}
    assert got == {i: (n, Counter(p), c) for i, (n, p, c) in want.items()}
    with pytest.raises(ValueError):
        licenses.Automaton("[may] not start so")


def test_whole_license_texts_are_told_by_each_mandatory_word(spark):
    rng = random.Random(11)
    templates = licenses.whole_texts()
    assert {"apache-2.0-text", "bsd-text", "isc-text", "mit-text"} <= {label for label, _ in templates}
    docs, want = [], []
    for label, template in templates:
        required = template
        while "[" in required:
            required = re.sub(r"\[[^\[\]]*\]", " ", required)
        for text in (re.sub(r"[\[\]]", " ", template), required):
            # Names and years are made up.
            named = re.sub(r"\{\d+\}", lambda _: rng.choice(["Ada Ltd.", "2031 the Owners", "X"]), text)
            docs.append(f"Copyright 2031 Ada Ltd.\n\n/* {named} */ more")
            want.append([label])
        # One other word in place of a mandatory one is enough to tell.
        words = re.sub(r"\{\d+\}", "X", required)
        places = [m.span() for m in re.finditer(r"[A-Za-z0-9]+", words) if m[0] != "X"]
        for start, end in rng.sample(places, 15):
            docs.append(f"{words[:start]}changed{words[end:]}")
            want.append([])
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = {r["id"]: [p["label"] for p in r["places"]] for r in licenses.scan_licenses(table, templates).collect()}
    assert [got[i] for i in range(len(docs))] == want


def test_automata_match_regular_expressions():
    rng = random.Random(12)
    for _ in range(300):
        parts, depth = ["a"], 0
        for _ in range(rng.randint(1, 8)):
            parts.append(rng.choice(["a", "b", "{2}", "[", "]"]))
            depth += {"[": 1, "]": -1}.get(parts[-1], 0)
            if depth < 0:
                parts.pop()
                depth = 0
        parts += ["]"] * depth
        pattern = "".join({"[": "(?:", "]": ")?", "{2}": ".{0,2}"}.get(p, p) for p in parts)
        automaton = licenses.Automaton(" ".join(parts))
        for _ in range(20):
            text = "".join(rng.choice("abc") for _ in range(rng.randint(1, 9)))
            ends = [e for e in range(1, len(text) + 1) if re.fullmatch(pattern, text[:e])]
            found = automaton.accept([c.encode() for c in text], 0) if text[0] == "a" else None
            assert found == max(ends, default=None), (parts, text)


def test_license_scan_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "cc by " * 50_000, 3, 4)], "doc_id long, text string, id int, places int")
    found = licenses.scan_licenses(docs, (("cc", "cc by"),)).collect()
    assert [(r["id"], r["n_words"], len(r["places"]), r["covered"]) for r in found] == [(1, 100_000, 50_000, 100_000)]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
