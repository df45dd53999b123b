"""Language identification with a word-first backoff model.

A known word adds its log frequency in each language.  An unseen word is
scored by its longest known character n-grams instead: those of five letters,
or else of four, and so on.  The language with the highest sum is predicted.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.shared import broadcast_up_to, written

#: Longest n-grams; words are padded with one sign at either end.
LONGEST = 5
#: The model learns from about this many different texts of each language.
TRAIN_ROWS = 500
#: Share of a language's words (or n-grams of one length) from which on an
#: entry is kept: so no more than 1 / share of each language and length are.
MIN_SHARE = 5e-5
UNKNOWN = "und"
#: Scores of unseen words that a task remembers, over all languages.
REMEMBERED = 1_000_000


@dataclass
class Model:
    """``table[entries[n][gram]]`` has an n-gram's log frequency in each
    language; ``entries[0]`` are whole words."""

    languages: list[str]
    entries: list[dict[str, int]]
    table: np.ndarray


def _ngrams(word: Column, n: int) -> Column:
    """The word's n-grams, each after a tab."""
    found = F.transform(F.sequence(F.lit(1), F.length(word) - (n - 1)), lambda i: F.concat(
        F.lit("\t"), F.substring(word, i, F.lit(n))))
    return F.when(F.length(word) >= n, found).otherwise(F.array().cast("array<string>"))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = TRAIN_ROWS,
          min_share: float = MIN_SHARE) -> Model:
    """Learn from the documents whose text and language are not null.

    Equal texts of a language count once.  Of languages with more than ``rows``
    texts a share is taken by their hash.  Without labelled words the model has
    no languages.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    texts = labelled.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = written(texts.groupBy("lang").agg(
        F.least(F.lit(1.0), F.lit(float(rows)) / F.count(F.lit(1))).alias("share")), "language-shares")
    taken = labelled.join(broadcast_up_to(sizes, 10_000), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("lang", "text").distinct()
    words = (taken.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("word"))
             .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    padded = F.concat(F.lit("_"), F.col("word"), F.lit("_"))
    pieces = [_ngrams(padded, n) for n in range(1, LONGEST + 1)]
    grams = words.select("lang", "n", F.explode(F.concat(F.array("word"), *pieces)).alias("gram"))
    size = F.when(F.col("gram").startswith("\t"), F.length("gram") - 1).otherwise(0)
    counts = written(grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("size", size), "gram-counts")
    totals = counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    kept = (counts.join(F.broadcast(totals), ["lang", "size"]).where(F.col("n") >= min_share * F.col("total"))
            .toArrow().to_pandas().sort_values(["gram", "lang"]))

    grams, rows = np.unique(kept["gram"], return_index=True)
    languages, columns = np.unique(kept["lang"], return_inverse=True)
    sizes = kept["size"].to_numpy()[rows]
    table = np.zeros((len(grams), len(languages)))
    table[np.searchsorted(grams, kept["gram"]), columns] = kept["n"]
    total = kept.pivot_table("total", "size", "lang", "first", fill_value=0)
    # Half a count more for every entry, so none is impossible in a language.
    for size in np.unique(sizes):
        entries = sizes == size
        table[entries] = np.log((table[entries] + 0.5) / (total.loc[size].to_numpy() + 0.5 * entries.sum()))
    entries: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
    for row, (gram, size) in enumerate(zip(grams, sizes)):
        entries[size][gram.removeprefix("\t")] = row
    return Model(languages.tolist(), entries, table)


_WORDS = re.compile(r"[^\W\d_]+")


class Scores(dict):
    """Each word's row in ``table``, which holds its score in each language.

    Unseen words get a row when they are first met, until the table is full;
    then all of them are forgotten and it starts again.
    """

    def __init__(self, model: Model) -> None:
        super().__init__(model.entries[0])
        self.model, self.blank = model, len(model.table)
        self.used = self.blank + 1
        self.room = max(1_000, REMEMBERED // max(1, len(model.languages)))
        self.table = np.vstack([model.table, np.zeros((1 + self.room, len(model.languages)))])

    def back_off(self, word: str) -> list[int]:
        """Rows of the word's longest known n-grams; a row of zeros if it has none."""
        for size in range(min(LONGEST, len(word)), 0, -1):
            grams = self.model.entries[size]
            if found := [grams[g] for i in range(len(word) - size + 1) if (g := word[i:i + size]) in grams]:
                return found
        return [self.blank]

    def add(self, words: list[str]) -> None:
        """Give each unseen word the mean score of its longest known n-grams."""
        grams = [self.back_off(f"_{w}_") for w in words]
        sizes = np.array([len(g) for g in grams])
        sums = np.add.reduceat(self.table[list(chain.from_iterable(grams))], sizes.cumsum() - sizes)
        self.table[self.used:self.used + len(words)] = sums / sizes[:, None]
        self.update(zip(words, range(self.used, self.used + len(words))))
        self.used += len(words)

    def of(self, words: dict[str, int]) -> np.ndarray:
        """The sum over ``words`` with their counts."""
        total, items = np.zeros(len(self.model.languages)), iter(words.items())
        while part := dict(islice(items, self.room)):
            if self.used + len(part) > len(self.table):
                self.clear()
                self.update(self.model.entries[0])
                self.used = self.blank + 1
            if unseen := [w for w in part if w not in self]:
                self.add(unseen)
            total += np.array(list(part.values()), float) @ self.table[[self[w] for w in part]]
        return total


def predict(scores: Scores, text: str | None) -> tuple[str, float]:
    """The language of ``text`` and its probability against the others."""
    languages = scores.model.languages
    if not text or not languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    score = scores.of(Counter(_WORDS.findall(text.lower())))
    best = int(score.argmax())
    return languages[best], float(1 / np.exp(score - score[best]).sum())


def predict_language(model: Model, text: Column) -> Column:
    """``lang`` and ``score`` of each whole text.

    The score is the probability of the language against the others, from 0
    to 1.  Text that is null or has no letter is ``und`` with a score of 0.
    """
    @F.pandas_udf("lang string, score double")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = Scores(model)
        for batch in texts:
            yield pd.DataFrame([predict(scores, t) for t in batch], columns=["lang", "score"])

    # A deterministic function would run again for each filter on its result.
    return run.asNondeterministic()(text)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
