"""Near duplicates by SimHash fingerprints.

A fingerprint has eight bytes, so two that differ in a few bits agree in most
of their bytes, position by position.  An inverted index lists fingerprints
under the bytes they have at given positions.  Pairs that meet there are kept
if they share as many bytes as the distance guarantees, and then verified bit
by bit.

The index keys hold several positions at once: a list for one byte alone
would hold one in 256 of all fingerprints and grow with the corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.shared import written
from txnrisk.operators.graph import components

#: Lists longer than this are not paired; see ``_crowded_links``.
LONGEST_LIST = 64

_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b - 1], 42) for a, b in zip(starts, ends[size - 1:])), np.uint64)
    columns = hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    counts = np.concatenate([np.bincount(c, minlength=256) @ _BITS for c in columns])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` of each document; null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array((fingerprint(t.as_py() or b"", shingle) for t in batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], found], ["id", "fingerprint"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, fingerprint long")


def _masks(max_bits: int) -> list[int]:
    """Byte positions that index keys hold, as bit masks.

    The eight bytes fall into two blocks more than bits may differ, so any two
    fingerprints to be linked agree in two whole blocks at least.
    """
    blocks = [sum(0xFF << 8 * int(b) for b in part) for part in np.array_split(np.arange(8), max_bits + 2)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _crowded_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints of crowded lists, without pairing them.

    Each names itself and the 64 values that differ in one bit.  Two that name
    the same value differ in two bits at most, and two that differ in two bits
    name two values in common.  No value is named more than 65 times.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << b)).cast("long") for b in range(64)])
    named = prints.select("fingerprint", F.explode(F.transform(
        flips, lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("value"))
    if max_bits == 1:
        members = prints.select(F.col("fingerprint").alias("value"))
        return named.join(members, "value").select(F.col("value").alias("a"), F.col("fingerprint").alias("b"))
    least = named.groupBy("value").agg(F.min("fingerprint").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return named.join(least, "value").select("a", F.col("fingerprint").alias("b"))


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``a`` and ``b`` of enough linked pairs to connect all that are linked.

    ``prints`` has each ``fingerprint`` once.  ``max_bits`` is 1 or 2.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    keys = F.array(*[F.struct(F.lit(i).alias("at"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bytes"))
                     for i, m in enumerate(_masks(max_bits))])
    index = written(prints.select("fingerprint", F.explode(keys).alias("key"))
                    .select("fingerprint", "key.at", "key.bytes"), "simhash-index")
    lists = index.groupBy("at", "bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    listed = index.join(lists, ["at", "bytes"])
    short = listed.where(F.col("n") <= LONGEST_LIST)
    a, b = (short.select("at", "bytes", F.col("fingerprint").alias(c)) for c in "ab")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum((F.shiftright(differ, 8 * i).bitwiseAND(F.lit(0xFF)) == 0).cast("int") for i in range(8))
    pairs = (a.join(b, ["at", "bytes"]).where("a < b").where(shared >= 8 - max_bits)
             .where(F.bit_count(differ) <= max_bits).select("a", "b"))
    crowded = listed.where(F.col("n") > LONGEST_LIST).select("fingerprint").distinct()
    return pairs.unionByName(_crowded_links(crowded, max_bits)).where("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of each document.

    Fingerprints link at ``max_bits`` differing bits or fewer; the component's
    id is the smallest id of a document that links lead to.  Null and blank
    texts have fingerprint 0 and link like any other.  Ids that are null name
    no component unless all of its documents have none.
    """
    prints = written(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    found = components(links(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(found, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint") \
                 .select("id", "fingerprint", "component_id")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
