"""Finding benchmark passages in training documents by spaced seeds.

A seed is a fixed mask over a few words in a row.  Only the words at its set
positions are hashed, so a copy is still found where the others were replaced.
The seeds of the benchmark are looked up in the documents' seeds; around each
hit the two word sequences are compared, and the hit counts if they agree in
four of five words over a long enough stretch.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from txnrisk.llm.shared import ascii_lower, written

#: Set positions of the masks.  Whichever words are replaced, up to one in
#: five, at least one mask fits somewhere in a passage of 8 to 23 words.  Longer
#: ones hold such a passage of ``MIN_WORDS`` or more.
MASKS = ("1101111", "1100010111", "11110011", "111111", "1110001011")
#: Words that must lie in the overlap, or the whole item if it has fewer.
MIN_WORDS = 12
#: Items with fewer words than this are too common to tell anything.
MIN_ITEM = 8
#: Agreeing words that make up for a replaced one: overlaps keep four in five.
COST = 4
#: Benchmark words that a task holds at once; larger benchmarks go in blocks.
BLOCK_WORDS = 1_000_000

#: Letters and digits of ASCII are kept in lower case, other ASCII separates.
_PLAIN = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
               for c in range(256))
#: The same separators in lower-case text.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class WordHashes(dict):
    """Hashes of words, each computed once until too many are remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def word_hashes(text: bytes | None, known: WordHashes) -> np.ndarray:
    words = (text or b"").translate(_PLAIN).split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the mask's set positions at each word that it fits after."""
    size = len(words) - len(mask) + 1
    found = np.full(max(size, 0), len(mask), np.uint64)
    if size > 0:
        for i, bit in enumerate(mask):
            if bit == "1":
                found = (found ^ words[i:i + size]) * np.uint64(0x9E3779B97F4A7C15)
                found ^= found >> np.uint64(29)
    return found


@dataclass
class Benchmark:
    """Items as word hashes, and their seeds in order with item and position."""

    ids: list
    items: list[np.ndarray]
    seeds: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list[tuple[object, bytes | None]]) -> Benchmark:
        known, items = WordHashes(), {}
        for item, text in rows:
            words = word_hashes(text, known)
            if len(words) >= MIN_ITEM:
                items.setdefault(words.tobytes(), (item, words))  # the same text once
        ids, texts = [i for i, _ in items.values()], [w for _, w in items.values()]
        found = []
        for mask in MASKS:
            per = [seeds(w, mask) for w in texts]
            hashes = np.concatenate([np.zeros(0, np.uint64), *per])
            order = np.argsort(hashes, kind="stable")
            near = np.zeros(1 << 20, bool)
            near[hashes >> np.uint64(44)] = True
            found.append((hashes[order], np.repeat(np.arange(len(per)), [len(p) for p in per])[order],
                          np.concatenate([np.zeros(0, int), *[np.arange(len(p)) for p in per]])[order], near))
        return cls(ids, texts, found)

    def overlaps(self, words: np.ndarray) -> list[tuple[int, int, int, int]]:
        """The longest overlap with each item: (item, first and last word of
        the document, agreeing words)."""
        best: dict[int, tuple[int, int, int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for mask, (hashes, items, places, near) in zip(MASKS, self.seeds):
            own = seeds(words, mask)
            at = np.flatnonzero(near[own >> np.uint64(44)])
            first, last = (np.searchsorted(hashes, own[at], side) for side in ("left", "right"))
            for here, a, b in zip(at[first < last], first[first < last], last[first < last]):
                for item, place in zip(items[a:b].tolist(), places[a:b].tolist()):
                    shift = int(here) - place
                    if (item, shift) in tried:
                        continue
                    tried.add((item, shift))
                    if found := self._overlap(words, item, shift):
                        best[item] = max(best.get(item, (item, 0, 0, 0)), (item, *found), key=lambda x: x[3])
        return list(best.values())

    def _overlap(self, words: np.ndarray, item: int, shift: int) -> tuple[int, int, int] | None:
        """The longest stretch with four in five words agreeing, if it is long
        enough: its first and last agreeing word, and how many there are.

        Replaced words at its ends count for its length.
        """
        other = self.items[item]
        least, low, high = min(MIN_WORDS, len(other)), max(0, -shift), min(len(other), len(words) - shift)
        same = other[low:high] == words[low + shift:high + shift]
        if high - low < least or (COST + 1) * np.count_nonzero(same) < COST * least:
            return None
        score = np.concatenate([[0], np.where(same, 1, -COST).cumsum()])
        # A stretch will do if the score is no lower after it than before.
        highest = np.maximum.accumulate(score[::-1])
        ends = len(same) - np.searchsorted(highest, score)
        sizes = ends - np.arange(len(score))
        start = int(sizes.argmax())
        if sizes[start] < least:
            return None
        agree = start + low + shift + np.flatnonzero(same[start:ends[start]])
        return int(agree[0]), int(agree[-1]), len(agree)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Benchmark]:
    """The benchmark in blocks small enough to be held by every task.

    Of items with the same words only the one with the smallest id is taken.
    """
    words = F.trim(F.regexp_replace(ascii_lower(F.col(text_col).cast("string")), _SEPARATORS, " "))
    items = benchmark.groupBy(words.alias("words")).agg(
        F.min(F.struct(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))).alias("item"))
    rows = written(items.select("item.id", "item.text", F.xxhash64("words").alias("hash")), "benchmark-items")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / (6 * BLOCK_WORDS)))
    for part in range(parts):
        block = rows.where(F.pmod("hash", F.lit(parts)) == part).select("id", "text").orderBy("id").collect()
        yield Benchmark.of([(r[0], r[1]) for r in block])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds a passage of:
    ``id``, ``item``, ``first_word``, ``last_word`` and ``same_words``.

    Words are runs of letters and digits without regard to A-Z's case, counted
    from 0.  Null texts have no words.  Of items with the same words the one
    with the smallest id is named.  Documents without leaks have no row.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    item = benchmark.schema[item_col].dataType
    item_type = to_arrow_type(item)
    schema = (f"id {texts.schema['id'].dataType.simpleString()}, item {item.simpleString()}, "
              "first_word long, last_word long, same_words long")

    def search(block: Benchmark) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = WordHashes()
            for batch in batches:
                found = [(i, block.ids[o[0]], *o[1:]) for i, t in enumerate(batch["text"])
                         for o in block.overlaps(word_hashes(t.as_py(), known))]
                rows, items, *numbers = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(rows, pa.int64())), pa.array(items, item_type),
                     *[pa.array(n, pa.int64()) for n in numbers]],
                    ["id", "item", "first_word", "last_word", "same_words"])

        return texts.mapInArrow(run, schema)

    blocks = _blocks(benchmark, item_col, item_text)
    return reduce(DataFrame.unionByName, (written(search(b), "leaks") for b in blocks))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                 item_text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    for block in _blocks(benchmark, item_col, item_text):
        def run(batches: Iterator[pa.RecordBatch], block: Benchmark = block) -> Iterator[pa.RecordBatch]:
            known = WordHashes()
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text_col))
                clean = [not block.overlaps(word_hashes((t.as_py() or "").encode(), known)) for t in texts]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


cloudpickle.register_pickle_by_value(sys.modules[__name__])
