"""Spelling variants against a comparison of all words."""

import random

import pytest

from txnrisk.llm.spelling import count_words, group_variants, near_words, words_of


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_groups(words):
    forms, rows = {}, []
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if one_edit(word, other))
        if near and -near[0][0] >= 2 * n:
            forms[word] = near[0][1]
        rows.append((word, n, len(near)))

    def root(word):
        return root(forms[word]) if word in forms else word

    return sorted((w, forms.get(w), root(w), n, near, words.get(forms.get(w))) for w, n, near in rows)


@pytest.fixture
def vocabulary():
    rng = random.Random(2)
    words = {"".join(rng.choices("abeéñ÷", k=rng.randint(5, 7))) for _ in range(700)}
    for base in ("x" * 31, "y" * 32, "ab" * 17, "q" * 20_000):
        words |= {base, base + "a", base[:-1], base[1:] + "b", "c" + base, base[:9] + "d" + base[9:], base[:9] + "e" + base[10:]}
    # Counts that double make long chains of forms.
    return {w: 3 * 2 ** rng.randint(0, 9) for w in sorted(words)}


def test_variants_match_a_comparison_of_all_words(spark, vocabulary):
    words = spark.createDataFrame(list(vocabulary.items()), "word string, n int").repartition(5)
    want = plain_groups(vocabulary)
    for symbols in (1, 6):
        assert sorted(map(tuple, group_variants(words, symbols).collect()), key=lambda r: r[0]) == want
    assert any(r[1] and r[2] != r[1] for r in want)


def test_each_pair_is_found_once(spark, vocabulary):
    words = spark.createDataFrame(list(vocabulary.items()), "word string, n long")
    pairs = [tuple(sorted((r["word"], r["other"]))) for r in near_words(words, 3).collect()]
    assert len(pairs) == len(set(pairs))


def test_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([(1, "Maßen ÉCOLE école-école apple1Apple aPPle", "x"), (2, None, "x"), (3, "", "x"),
                                  (1, "apple four FOUR four " + "z" * 50_000, "x")], "doc_id long, text string, word string")
    assert {tuple(r) for r in count_words(words_of(docs), least_count=2).collect()} == {("apple", 4), ("école", 2)}
    assert group_variants(count_words(words_of(docs.limit(0)))).collect() == []
