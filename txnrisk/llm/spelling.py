"""Spelling variants: words that differ by one letter, grouped around the common form.

Words are first spelled in a reduced alphabet: each letter is hashed to one of a
few symbols.  Then a word has few possible neighbours, so all of them can be
listed and joined with the reduced vocabulary.  Two words one edit apart are at
most one edit apart in the reduced alphabet too, so none is missed; pairs that
only look alike there are sorted out by their real letters.

Of each two reduced words only one lists the other: the longer one, or the one
with the smaller symbol.  Very long words would have very many neighbours.
They are met by the half that one edit leaves as it was.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.shared import ascii_lower, written

#: A word is a run of Latin letters.
LETTERS = r"[a-zÀ-ÿ]+"
#: Symbols of the reduced alphabet.
SYMBOLS = 8
#: Letters of a word up to which its neighbours are listed.
LONG = 32

_BASE = 0x9E3779B97F4A7C15


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``word`` of every word in the texts, A-Z in lower case.

    Null texts have no words.
    """
    words = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(words).alias("word"))


def count_words(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n`` of all words that are long and common enough."""
    return (words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def reduced(codes: np.ndarray, symbols: int = SYMBOLS) -> np.ndarray:
    """The symbol from 1 up for each letter's code point."""
    return ((codes.astype(np.uint64) * np.uint64(_BASE)) >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)


def neighbour_keys(signs: np.ndarray, symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of reduced words of one length, a row each, and of their neighbours.

    Gives the words' own keys, then the row and the key of each neighbour that
    has a larger symbol in one place or lacks one symbol.  No row lists a key twice.
    """
    n, length = signs.shape
    powers = np.array([pow(_BASE, i, 1 << 64) for i in range(length + 1)], np.uint64)
    steps = np.multiply.outer(powers, np.arange(symbols, dtype=np.uint64))
    before = np.zeros((n, length + 1), np.uint64)
    for i in range(length):
        before[:, i + 1] = before[:, i] * powers[1] + signs[:, i]
    own, rows, keys = before[:, -1], [], []
    for i in range(length):
        place = powers[length - 1 - i]
        for more in range(1, symbols):
            fits = np.flatnonzero(signs[:, i] + np.uint64(more) <= symbols)
            rows.append(fits)
            keys.append(own[fits] + steps[length - 1 - i, more])
        # Of a run of equal symbols only the first one is left out.
        first = np.flatnonzero(signs[:, i] != signs[:, i - 1]) if i else np.arange(n)
        rows.append(first)
        keys.append(before[first, i] * place + own[first] - before[first, i + 1] * place)
    return own.view(np.int64), np.concatenate(rows), np.concatenate(keys).view(np.int64)


def _keyed(words: DataFrame, symbols: int, neighbours: bool) -> DataFrame:
    """``words`` by the key of their reduced form, and also by those of its
    neighbours if wanted.  ``own`` tells the two apart."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["word"].str.len()):
                letters = np.frombuffer("".join(part["word"]).encode("utf-32-le"), np.uint32)
                keys, rows, near = neighbour_keys(reduced(letters, symbols).reshape(-1, length), symbols)
                yield part.assign(key=keys, own=True)
                if neighbours:
                    yield part.iloc[rows].assign(key=near, own=False)

    return words.mapInPandas(run, "word string, n long, key long, own boolean")


def _by_halves(words: DataFrame, longest: int) -> DataFrame:
    """Words of ``longest`` letters or more, keyed by each half that a single
    edit can leave as it was.  Keys also name the length of the longer word."""
    length, word = F.char_length("word"), F.col("word")

    def halves(longer: Column) -> Column:
        half = F.floor(longer / 2).cast("int")
        rest = longer - 1 - half
        keys = F.array(F.xxhash64(longer, F.lit("start"), F.substring(word, F.lit(1), half)),
                       F.xxhash64(longer, F.lit("end"), F.substring(word, length - rest + 1, rest)))
        return F.when(longer > longest, keys).otherwise(F.array().cast("array<bigint>"))

    return words.where(length >= longest).select(
        "word", "n", F.explode(F.concat(halves(length), halves(length + 1))).alias("key"), F.lit(True).alias("own"))


def near_words(words: DataFrame, symbols: int = SYMBOLS, longest: int = LONG) -> DataFrame:
    """Each two words of a vocabulary that are one edit apart, once:
    ``word``, ``n``, ``other`` and ``other_n``."""
    def one_edit(a: DataFrame, b: DataFrame) -> DataFrame:
        b = b.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "key")
        # Words with the same own key meet twice.
        once = ~F.col("own") | (F.col("word") < F.col("other"))
        return a.join(b, "key").where(once & (F.levenshtein("word", "other", 1) == 1)).drop("key", "own")

    short = words.where(F.char_length("word") <= longest)
    pairs = one_edit(_keyed(short, symbols, True), _keyed(short, symbols, False))
    long = _by_halves(words, longest)
    either_long = F.greatest(F.char_length("word"), F.char_length("other")) > longest
    return pairs.unionByName(one_edit(long, long).where(either_long).distinct())


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that the forms of a word lead to.

    Each round doubles how far it looks.  Forms are at least twice as common as
    their words, so a few rounds are enough.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        next_roots = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = written(roots.join(next_roots, "root", "left"), "word-roots")
        if found.where("further IS NOT NULL").isEmpty():
            return roots
        roots = found.select("word", F.coalesce("further", "root").alias("root"))


def group_variants(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """The common form of each word of a vocabulary with ``word`` and ``n``.

    ``n_near`` counts the words that are one inserted, deleted or replaced
    letter away.  The most common of them is the word's ``form``, if it is at
    least twice as common as the word; of equally common ones the first in
    code-point order.  ``form_n`` says how common it is.  ``root`` is where
    following the forms ends, the word itself if it has none.  Words must be
    different and not null.
    """
    words = written(words.select("word", F.col("n").cast("long").alias("n")), "words")
    pairs = near_words(words, symbols)
    both = F.array(F.struct("word", "n", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                            F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"))).alias("best")
    near = (pairs.select(F.inline(both)).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best)
            .select("word", "n_near", F.when(-F.col("best.rank") >= 2 * F.col("n"), F.col("best")).alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n")))
    near = written(near, "near-words")
    roots = _last_forms(near.where("form IS NOT NULL"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
