"""URL rules, exact copies, mixing, repeated lines and chats on small rows."""

import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from txnrisk.llm import chat, exact_dedup, line_dedup, mixing, url_filter

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def judge(url, rules):
    """Plain version of the rules for hosts and paths."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate(LOWER), found[2]) if found else ("", "")
    fits = [(len(h) + len(p), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_urls_match_the_plain_version(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("a.net", "/es/ab", "allow"), ("x+y.org", "", "block")]
    hosts = ["example.com", "www.example.com", "m.EXAMPLE.com", "notexample.com", "a.net", "b.a.net", "x+y.org",
             "xxy.org", "com", "é.com", "example.com:80", ""]
    paths = ["", "/", "/en/", "/en/1?x=/es/", "/EN/1", "/english", "/es/abc", "/es/#a", "?q=/en/", "/x://y/en/"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "example.com/en/", "://", "http://com/" + "a/" * 9999]
    pages = spark.createDataFrame([(u, "clash") for u in urls + urls], "url string, rule string")
    table = url_filter.host_rules(spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in url_filter.judge_urls(pages, table).collect()}
    assert got == {u: judge(u, rules) for u in urls}
    words = url_filter.judge_urls(spark.createDataFrame([("http://a.org/Casino-1",), ("http://casinos.org/",)], "url string"),
                                  url_filter.word_rules(spark)).collect()
    assert {(r["path"], r["verdict"]) for r in words} == {("/Casino-1", "block"), ("/", "allow")}
    assert url_filter.judge_urls(pages.limit(0), table).count() == 0


def test_rules_are_read_from_text_files(spark, tmp_path):
    # Made-up sites and words.
    (tmp_path / "sites.txt").write_text("# sites\n\n allow Example.com/En/ \nblock example.com\n")
    (tmp_path / "words.txt").write_text("block *Lottery*\n")
    rules = url_filter.read_rules(spark, str(tmp_path))
    want = {"http://www.example.com/En/lottery": "allow", "http://example.com/en/": "block", "http://example.com": "block",
            "http://a.org/LOTTERY-1": "block", "http://a.org/lotteryx": "allow", "http://notexample.com/": "allow"}
    found = url_filter.judge_urls(spark.createDataFrame([(u,) for u in want], "url string"), rules).collect()
    assert {r["url"]: r["verdict"] for r in found} == want
    (tmp_path / "more.txt").write_text("deny example.org\n")
    with pytest.raises(Exception, match="not a rule: deny example.org"):
        url_filter.read_rules(spark, str(tmp_path)).collect()


def test_exact_groups_match_plain_grouping(spark):
    rng = random.Random(2)
    start = "Same start " * 30
    texts = [start + "a", start + "B", start + "b", "É x", "é x", "É X", None, "", " ", "long" * 50_000, "LONG" * 50_000]
    texts += [rng.choice(["x", "X", "y", "zz"]) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate(LOWER)].append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_groups(docs).collect()}
    assert got == want
    odd = exact_dedup.exact_groups(spark.createDataFrame(
        [(None, "a"), (None, "b"), (None, "b"), (4, "b"), (4, "b")], "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["kept"]) for r in odd) == Counter(
        {(None, None, True): 1, (None, 4, False): 2, (4, 4, True): 2})
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def test_few_texts_without_a_copy_are_looked_at_again(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") % 100 == 0, F.col("id") % 1000).otherwise(F.col("id")).alias("v"))
    rows = rows.withColumn("v", F.when(F.col("v") != 7, F.col("v")))
    flagged = exact_dedup._with_shared(rows, F.col("v"), 60_000 * 8 // exact_dedup.MAP_BITS + 1, "shared")
    copies = F.col("v") % 100 == 0
    counts = flagged.agg(F.count_if(copies & F.col("shared")), F.count_if(copies),
                         F.count_if(~copies & F.col("shared")), F.count_if(F.col("v").isNull() & F.col("shared"))).first()
    assert counts[0] == counts[1] == 600 and counts[2] < 60_000 / 7 and counts[3] == 0


def test_budget_is_shared_until_all_fit():
    sizes, weights = {"a": 100, "b": 1000, None: 1000, "d": 0}, {"a": 5, "b": 2, None: 1, "d": 3}
    target = mixing.split_budget(sizes, weights, 3150, 2)
    assert target == {"a": 200, "b": pytest.approx(2950 * 2 / 3), None: pytest.approx(2950 / 3), "d": 0}
    assert mixing.split_budget({}, {}, 0, 2) == {}


def test_mix_takes_each_target_exactly(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randint(1, 3) for _ in range(rng.randint(0, 300))),
             rng.choice(["big"] * 5 + ["s1", "s2", None])) for i in range(400)]
    rows += [(None, "a b", "s1"), (7, None, "s2"), (9, "x\u00a0y\x0bz", "nbsp"), (9, "x\u00a0y\x0bz", "nbsp")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weigh = lambda sources: {s: 5 if s == "s1" else 1 for s in sources}
    got = mixing.mix(docs, weigh).collect()
    assert len(got) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    taken, target = Counter(), {r["source"]: r["target"] for r in got}
    for r in got:
        taken[r["source"]] += r["taken"]
    assert {s: int(t) for s, t in target.items()} == dict(taken)
    assert {r["size"] for r in got if r["source"] == "nbsp"} == {2}
    again = mixing.mix(docs.repartition(3), weigh).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))
    assert mixing.mix(docs.limit(0), weigh).count() == 0


def plain_line_dedup(rows, least):
    """Each run of lines with at least ``least`` words goes if it stood earlier,
    and blank lines go with what is around them."""
    seen, out = {}, []
    for doc, text in rows:
        lines = (text or "").split("\n")
        full = [i for i, x in enumerate(lines) if x.split()]
        gone = set()
        for at in range(len(full)):
            words, key = 0, 0
            for end in range(at, len(full)):
                words += len(lines[full[end]].split())
                key = hash((key, lines[full[end]].strip(" ")))
                if words >= least:
                    first = seen.setdefault(key, (doc, full[at], full[end]))
                    if first[:2] != (doc, full[at]):
                        start = max(full[at], first[2] + 1) if first[0] == doc else full[at]
                        gone |= set(range(start, full[end] + 1))
        if gone:
            for at, end in zip([-1, *full], [*full, len(lines)]):
                if {at, end} <= gone | {-1, len(lines)}:
                    gone |= set(range(at + 1, end))
        out.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if text is not None else None)
    return out


def test_repeated_lines_match_the_plain_version(spark):
    rng = random.Random(6)
    lines = ["one two three", " four five ", "six", "", "seven eight nine ten eleven twelve", "a b c d e f g h i j"]
    rows = [(i, "\n".join(rng.choice(lines) + rng.choice(["", "", " x"]) for _ in range(rng.randint(1, 9))))
            for i in range(60)] + [(60, None), (61, ""), (62, "same line again\n" * 400)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, lines_removed int")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == dict(zip([r[0] for r in rows], plain_line_dedup(rows, line_dedup.MIN_WORDS)))
    twice = spark.createDataFrame([(1, lines[5]), (1, lines[5]), (None, "x")], "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(twice).where("lines_removed = 0").count() == 3
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_later_copies_lose_their_short_last_lines(spark):
    line = "a line of eight words or more stands here"
    text = f"{line}\n\n{line} too\n\nthen\n\nan end\n\n"
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"new\n{text}more")], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: (text, 0), 2: ("", 9), 3: ("new\n\nmore", 7)}


def test_chats_are_read_back_as_they_were(spark):
    # Made-up turns that hold control strings and the escape sign.
    odd = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant<|im_sep|>", "\\<\\\\|im_sep|>", "<<SYS>>$1\\", "",
           None, "é😀" * 5, "<|im_<|im_end|>end|>", "a" * 100_000]
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant", None, "<|im_sep|>"]), rng.choice(odd))
            for c in range(30) for t in range(rng.randint(1, 6))] + [(1, None, "user", "x"), (1, None, "user", "x")]
    records = chat.conversations_as_records(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = chat.format_chats(records).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss")).alias("loss")).collect()
    want = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        want[c].append((role or "", text or ""))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in got} == want
    for r in got:
        assert r["loss"] == "".join(t for role, t in want[r["conv_id"]] if role == "assistant")
        assert len(re.findall(chat.CONTROL, r["formatted"])) == 3 * len(want[r["conv_id"]])


def test_layouts_become_the_same_turns(spark):
    records = ['{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
               '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
               '{"instruction": "q", "output": "a"}', '{"prompt": "q", "completion": "a"}', '{"answer": "a", "question": "q"}',
               '{"instruction": "q", "input": null, "output": "a"}', '{"other": 1}', None]
    turns = spark.createDataFrame([(r,) for r in records], "r string").select(
        chat.to_turns(F.try_parse_json("r")).alias("t")).collect()
    assert [t["t"] and [tuple(x) for x in t["t"]] for t in turns] == [[("user", "q"), ("assistant", "a")]] * 6 + [None] * 2


def test_columns_that_clash_survive_the_pipeline_stages(spark):
    line = "these eight words stand in both of them"
    rows = [(1, f"{line}\nfirst", "en", 7, 8, 9), (2, f"{line}\nsecond", None, 7, 8, 9), (3, None, "en", 7, 8, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found int, removed int, key int")
    docs = docs.withColumn("n_chars", F.length("text"))
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert left.columns == docs.columns
    assert [tuple(r)[1:] for r in left.orderBy("doc_id").collect()] == [
        (f"{line}\nfirst", "en", 7, 8, 9, len(line) + 6), ("second", None, 7, 8, 9, 6), (None, "en", 7, 8, 9, None)]
    known = corpus_pipeline.keep_known_languages(spark, docs, "").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["lang"], r["found"]) for r in known] == [(1, "en", 7), (2, "en", 7)]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rng = random.Random(3)
    a, b, c, d = (" ".join(f"w{rng.randint(0, 9999)}" for _ in range(50)) for _ in range(4))
    # Repeated rows, rows without an id, and one id on two texts.
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert Counter(map(tuple, left.collect())) == Counter([(1, a), (None, b), (2, c), (3, d)])


def test_mix_gives_the_texts_it_takes(spark):
    rng = random.Random(7)
    rows = [(i % 50, rng.choice(["", " "]) + "".join(rng.choice("abc") + rng.choice([" ", "\n", " \t"]) for _ in range(i % 9)),
             rng.choice("xyz"), "kept", i) for i in range(100)] + [(7, "a b c", "x", "kept", 5)] * 9 + [(8, None, "x", "kept", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, number string, taken int")
    weigh = lambda sources: {s: 9 if s == "x" else 1 for s in sources}
    got = mixing.mix_documents(docs, weigh).collect()
    counts = mixing.mix(docs, weigh).where("taken > 0").collect()
    assert Counter((r["doc_id"], r["size"], r["taken"]) for r in got) == Counter(
        (r["doc_id"], r["size"], r["taken"]) for r in counts)
    assert any(r["taken"] % r["size"] for r in got)
    for r in got:
        repeats, rest = divmod(r["taken"], r["size"])
        assert r["number"] == "kept" and r["mixed"][:repeats] == [r["text"]] * repeats
        assert [p.split() for p in r["mixed"][repeats:]] == ([r["text"].split()[:rest]] if rest else [])
        assert all(r["text"].startswith(p) for p in r["mixed"])
    left = corpus_pipeline.mix_sources(spark, docs, "")
    assert set(docs.columns) | {"mixed"} <= set(left.columns)
