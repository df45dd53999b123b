"""Mixing sources of documents to target weights.

Documents get hash-random keys.  Within each source they are ranged by key,
and running sums of their words tell which of them fit into the budget.  The
sums are distributed: keys fall into ranges, a source's range totals are
summed first, and then each range sums its own documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.shared import WORD, broadcast_up_to, free_name, numbered, written

#: Documents that a range of keys holds on average, up to 2^16 ranges a source.
RANGE_ROWS = 8192
#: Between the last character of a word and the white space after it.
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def split_budget(sizes: dict, weights: dict, budget: float, most: float) -> dict:
    """Share ``budget`` between sources by weight.

    No source gets more than ``most`` times its size; what it can't use is
    shared again between the others by weight, until all of them fit.
    Sources with no weight get nothing.
    """
    target = {s: 0.0 for s in sizes}
    free = {s for s in sizes if weights.get(s, 0) > 0}
    left = float(budget)
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if most * sizes[s] <= unit * weights[s]}
        if not full:
            return target | {s: unit * weights[s] for s in free}
        target |= {s: float(most * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


def mix(docs: DataFrame, weigh, share: float = 1.5, most: float = 2.0, seed: int = 42,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        keep: tuple[str, ...] = ()) -> DataFrame:
    """How many words of each document a mix of ``share`` times all words takes.

    ``weigh`` gets the list of sources and returns a weight for each; sources
    are what people name and weigh, so there are few enough for that.  The
    result has one row for each document: its id, ``source``, ``size`` in
    words, ``source_size``, ``target`` (words wanted from the source) and
    ``taken``: whole repeats first, then the documents of lowest key until the
    target is used up, the last one in part.  Columns in ``keep`` stay.

    Null text has no words, null is a source like any other, and repeated rows
    are documents of their own.  The choice depends on seed, id and text only.
    """
    rows = written(docs.select(
        F.col(id_col), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("key"), *keep), "mix-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    sizes = {r["source"]: r["size"] for r in totals}
    target = split_budget(sizes, weigh(list(sizes)), share * sum(sizes.values()), most)
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], target[s]) for s in sizes], "of string, source_size long, target double")
    largest = max((r["rows"] for r in totals), default=0)
    bits = min(16, math.ceil(math.log2(max(1, largest / RANGE_ROWS))))

    rows = (rows.join(broadcast_up_to(plan, 100_000), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("range", F.shiftright("key", 64 - bits) if bits else F.lit(0)))
    ranged = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.select(F.col("source").alias("of"), F.col("range").alias("in"),
                           F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("skipped"))
    rows = rows.join(ranged, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
    within = (Window.partitionBy("source", "range").orderBy("key", id_col, "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("skipped") + F.coalesce(F.sum("size").over(within), F.lit(0))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor("target") - repeats * F.col("source_size")
    return rows.select(
        id_col, "source", "size", "source_size", "target",
        (repeats * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - before))).cast("long").alias("taken"),
        *keep)


def mixed_texts(text: Column, size: Column, taken: Column) -> Column:
    """The texts that make up ``taken`` words of a text of ``size`` words: the
    whole of it for each repeat, then its first words as far as they are taken."""
    size = F.greatest(size, F.lit(1))
    rest = (taken % size).cast("int")
    part = F.array_join(F.slice(F.split(text, _WORD_END), F.lit(1), rest), "")
    whole = F.array_repeat(text, F.floor(taken / size).cast("int"))
    return F.when(rest > 0, F.concat(whole, F.array(part))).otherwise(whole)


def mix_documents(docs: DataFrame, weigh, share: float = 1.5, most: float = 2.0, seed: int = 42,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents that ``mix`` takes words of, with all of their columns.

    Added are ``size``, ``source_size``, ``target`` and ``taken`` as ``mix``
    gives them, and ``mixed``, the list of texts to train on.  They replace
    columns of these names.
    """
    number, found = free_name(docs, "number"), free_name(docs, "found")
    rows = numbered(docs, number)
    added = ["size", "source_size", "target", "taken"]
    counts = mix(rows, weigh, share, most, seed, id_col, text_col, source_col, keep=(number,)).where("taken > 0")
    joined = rows.join(counts.select(number, F.struct(*added).alias(found)), number)
    texts = mixed_texts(F.col(text_col), F.col(found)["size"], F.col(found)["taken"])
    return joined.select(*[c for c in docs.columns if c not in (*added, "mixed")],
                         *[F.col(found)[c].alias(c) for c in added], texts.alias("mixed"))
