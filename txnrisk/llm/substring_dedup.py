"""Removing byte strings that stand in more than one place.

A byte goes if some string of ``WINDOW`` bytes that covers it also starts in
another place, in the same text or any other.  Suffix arrays find such strings,
but no task can hold the suffixes of a whole corpus, so they are dealt out:

1. Each window is named by its anchor, the short string in it with the
   smallest hash.  Equal windows have equal anchors, and neighbouring windows
   mostly share theirs, so a text falls into runs of about a hundred windows.
2. Runs whose anchor stands nowhere else hold no repeats.  Runs with the same
   anchor and the same bytes are repeats as a whole.  What is left are runs
   that agree only in part, at the edges of repeated passages.
3. The bytes of those runs are dealt out by anchor, and each shard gets a
   suffix array.  It is built by induced sorting; the prefix that each suffix
   has in common with the one before it shows which windows are repeated.

Very many different texts can stand around one passage.  Where an anchor has
more runs than a suffix array should hold, they are cut into narrower runs and
named by the longer string that all windows of such a run share.  Those go
through step 2 again, which leaves only the few at the passage's very edge.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.shared import written

WINDOW = 200
#: Bytes of an anchor: long enough not to recur by chance.
ANCHOR = 32
#: Windows that are looked at together, which bounds the memory of a task.
PIECE = 1 << 18
#: Bytes of a suffix array, more only where one anchor has more.
SHARD = 1 << 19
#: Different runs of one anchor that a suffix array holds at most.
CROWDED = 4096
#: Windows of the narrower runs that crowded ones are cut into, step by step.
#: Runs of one window are named by all of it, so none of them is left over.
NARROWER = (13, 1)

_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_PLACE = np.uint64((1 << 20) - 1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values, done = np.minimum(values[:-done], values[done:]), done * 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def _string_hashes(part: bytes) -> np.ndarray:
    """Hashes of the strings of ``ANCHOR`` bytes, without the bits for a place."""
    hashes, size = _BYTES[np.frombuffer(part, np.uint8)], 1
    while size < ANCHOR:
        hashes, size = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + hashes[size:], size * 2
        hashes = hashes ^ (hashes >> np.uint64(31))
    return hashes * np.uint64(0xD6E8FEB86659FD93) & ~_PLACE


def _name(part: bytes) -> int:
    return xxhash.xxh3_64_intdigest(part) >> 1


def anchored_runs(text: bytes, window: int = WINDOW) -> list[tuple[int, int, int, int]]:
    """Runs of windows with one anchor: (start, windows, anchor, hash of the bytes)."""
    runs = []
    for begin in range(0, len(text) - window + 1, PIECE):
        part = text[begin:begin + PIECE + window - 1]
        hashes = _string_hashes(part)
        # Equal hashes are told apart by place, so the first one is the anchor.
        least = _smallest(hashes | np.arange(len(hashes), dtype=np.uint64), window - ANCHOR + 1)
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        counts = np.diff(starts, append=len(least))
        anchors = (least[starts] >> np.uint64(20)).tolist()
        runs += [(begin + s, n, a, _name(part[s:s + n + window - 1]))
                 for s, n, a in zip(starts.tolist(), counts.tolist(), anchors)]
    return runs


def narrower_runs(run: bytes, width: int, window: int = WINDOW) -> list[tuple[int, int, int, int]]:
    """The run cut into runs of up to ``width`` windows, given in the same way.

    Cuts depend on how far into a window the anchor stands, so equal windows
    fall into runs of the same name: the hash of what all windows between two
    cuts have in common.
    """
    anchor, last = int(_string_hashes(run).argmin()), len(run) - window
    runs = []
    for band in range(max(0, anchor - last) // width, anchor // width + 1):
        least, most = band * width, (band + 1) * width - 1
        start, end = max(0, anchor - most), min(last, anchor - least)
        runs.append((start, end - start + 1, _name(run[anchor - least:anchor - most + window]),
                     _name(run[start:end + window])))
    return runs


def _induce(s: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes of ``s`` from ``seeds``, its leftmost-smaller
    suffixes in order.

    Suffixes stand in one bucket for each first sign.  A bucket that is done
    settles, in its own order, where the suffixes one place before go.  That
    is done for a whole bucket at once: first upwards for suffixes larger than
    the next one, then downwards for the smaller ones.
    """
    sizes = np.bincount(s)
    ends = sizes.cumsum()
    starts = ends - sizes
    order = np.empty(len(s), np.int64)
    seeds = seeds[np.argsort(s[seeds], kind="stable")]
    seed_ends = np.bincount(s[seeds], minlength=len(sizes)).cumsum()
    tails = [seeds[a:b] for a, b in zip([0, *seed_ends[:-1]], seed_ends)]

    def deal(found: np.ndarray, up: bool) -> None:
        found = found[np.argsort(s[found], kind="stable")]
        counts = np.bincount(s[found], minlength=len(sizes))
        at = 0
        for sign in np.flatnonzero(counts).tolist():
            new, to = found[at:at + counts[sign]], filled[sign]
            at += len(new)
            if up:
                order[to:to + len(new)] = new
                filled[sign] += len(new)
            else:
                order[to - len(new):to] = new[::-1]
                filled[sign] -= len(new)

    larger = np.zeros_like(starts)
    for up in (True, False):
        filled = starts.copy() if up else ends.copy()
        if not up:  # nothing stands after the last suffix to settle it
            order[0], filled[0] = len(s) - 1, 0
        for sign in (range(len(sizes)) if up else range(len(sizes) - 1, -1, -1)):
            if not sizes[sign]:
                continue
            first, done = (starts if up else ends)[sign], (starts if up else ends)[sign]
            while done != filled[sign]:  # neighbours of the same sign go on in this bucket
                new = order[done:filled[sign]] if up else order[filled[sign]:done][::-1]
                done = filled[sign]
                before = new[new > 0] - 1
                deal(before[s[before] == sign], up)
            if up:
                larger[sign] = filled[sign]
                settled = np.concatenate([order[first:done], tails[sign]])
            else:
                settled = np.concatenate([order[done:first][::-1], order[starts[sign]:larger[sign]][::-1]])
            before = settled[settled > 0] - 1
            deal(before[s[before] > sign if up else s[before] < sign], up)
    return order


def suffix_array(s: np.ndarray) -> np.ndarray:
    """The suffixes of ``s`` in order; its last sign is smaller than all others."""
    if len(s) < 2:
        return np.arange(len(s))
    steps = np.sign(np.diff(s.astype(np.int32)))
    turn = np.where(steps != 0, np.arange(len(steps)), len(steps))
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    smaller = np.append(steps[np.minimum(turn, len(steps) - 1)] > 0, True)
    least = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    # Order the leftmost-smaller substrings and give equal ones the same name.
    number = np.full(len(s), -1)
    number[least] = np.arange(len(least))
    by_substring = number[_induce(s, least)]
    by_substring = by_substring[by_substring >= 0]
    length = np.diff(least, append=len(s) - 1) + 1
    a, b = by_substring[:-1], by_substring[1:]
    same = length[a] == length[b]
    alive, at = np.flatnonzero(same), 0
    while len(alive):
        equal = s[least[a[alive]] + at] == s[least[b[alive]] + at]
        same[alive[~equal]] = False
        at += 1
        alive = alive[equal & (length[a[alive]] > at)]
    names = np.empty(len(least), np.int64)
    names[by_substring] = np.append(0, (~same).cumsum())

    # Sort the names recursively: by pairs, then by pairs of pairs, and so on.
    reach = 1
    while names.max(initial=0) + 1 < len(names):
        pairs = (names << 32) + np.append(names[reach:] + 1, np.zeros(min(reach, len(names)), np.int64))
        order = np.argsort(pairs)
        names[order] = np.append(0, (np.diff(pairs[order]) != 0).cumsum())
        reach *= 2
    return _induce(s, least[np.argsort(names)])


def common_prefixes(s: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in ``s`` the suffix before its own in ``order``, and the
    length of the prefix that both have in common.

    Where the signs before both places are equal, the length is one less than
    that of the place before, so only the others are compared.
    """
    before = np.empty(len(s), np.int64)
    before[order[1:]], before[order[0]] = order[:-1], len(s) - 1
    new = np.append(True, (before[1:] == 0) | (s[:-1] != s[before[1:] - 1]))
    places = np.flatnonzero(new)
    common, alive = np.zeros(len(s), np.int64), places
    at = 0
    while len(alive):
        alive = alive[np.maximum(alive, before[alive]) + at < len(s)]
        alive = alive[s[alive + at] == s[before[alive] + at]]
        at += 1
        common[alive] = at
    last = places[new.cumsum() - 1]
    return before, np.maximum(common[last] - (np.arange(len(s)) - last), 0)


def repeated_windows(texts: list[bytes], window: int = WINDOW) -> list[np.ndarray]:
    """For each text, which of its windows also stand in another place."""
    s = np.ones(sum(len(t) + 1 for t in texts) + 1, np.int16)
    starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
    for text, start in zip(texts, starts):
        s[start:start + len(text)] = np.frombuffer(text, np.uint8).astype(np.int16) + 2
    s[-1] = 0
    before, common = common_prefixes(s, suffix_array(s))
    # A text's end can agree with another's; a window must not reach across it.
    left = np.repeat(starts[1:] - 1, np.diff(starts)) - np.arange(len(s) - 1)
    found = np.flatnonzero((np.minimum(common[:-1], left) >= window))
    repeated = np.zeros(len(s), bool)
    repeated[found] = repeated[before[found]] = True
    return [repeated[a:a + max(0, len(t) - window + 1)] for a, t in zip(starts, texts)]


def _runs_of(docs: DataFrame, window: int) -> DataFrame:
    """Every run of windows: ``text`` key, start, windows, anchor, hash of its bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *r) for row, t in enumerate(batch["bytes"]) for r in anchored_runs(t.as_py(), window)]
            rows, *rest = np.array(found, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(rows)), *map(pa.array, rest)],
                                             ["key", "start", "windows", "anchor", "body"])

    return docs.select("key", "bytes").mapInArrow(
        run, "key long, start long, windows long, anchor long, body long")


def _compare_parts(parts: DataFrame, window: int) -> DataFrame:
    """Repeated windows of runs that stand in one place only.

    ``parts`` has the bytes of each different run, dealt out by anchor.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for key, start, copies, flags in zip(rows["key"], rows["start"], rows["copies"],
                                             repeated_windows(rows["bytes"].tolist(), window)):
            if copies == 1:
                turns = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
                found += [(key, start + a, b - a) for a, b in turns.reshape(-1, 2)]
        return pd.DataFrame(found, columns=["key", "start", "windows"], dtype="int64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            # All runs of one anchor meet in one suffix array, with whole others.
            if sum(b["bytes"].str.len().sum() for b in held) >= SHARD:
                rows = pd.concat(held)
                last = rows["anchor"] == rows["anchor"].iloc[-1]
                held = [rows[last]]
                yield from (compare(s) for s in _shards(rows[~last]))
        if held:
            yield from (compare(s) for s in _shards(pd.concat(held)))

    return (parts.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(run, "key long, start long, windows long"))


def _shards(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows in shards of about ``SHARD`` bytes that keep anchors together."""
    size = rows["bytes"].str.len().groupby(rows["anchor"]).transform("sum")
    first = ~rows["anchor"].duplicated()
    shard = (size.where(first, 0).cumsum() // SHARD)
    for _, part in rows.groupby(shard.groupby(rows["anchor"]).transform("first")):
        yield part


def _narrowed(parts: DataFrame, width: int, window: int) -> DataFrame:
    """The runs in ``parts`` cut into narrower ones, whose ``origin`` is where their part starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, start.as_py(), start.as_py() + at, *rest)
                     for row, (start, part) in enumerate(zip(batch["start"], batch["bytes"]))
                     for at, *rest in narrower_runs(part.as_py(), width, window)]
            rows, *rest = np.array(found, np.int64).reshape(-1, 6).T
            key, copies = (batch[c].take(pa.array(rows)) for c in ("key", "copies"))
            yield pa.RecordBatch.from_arrays([key, *map(pa.array, rest), copies],
                                             ["key", "origin", "start", "windows", "anchor", "body", "copies"])

    return parts.select("key", "start", "copies", "bytes").mapInArrow(
        run, "key long, origin long, start long, windows long, anchor long, body long, copies long")


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with compressed ``bytes``, since whole texts are dealt out by key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            packed = pa.array([pack(t.as_py()) for t in batch["bytes"]], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("bytes"), "bytes", packed)

    return docs.mapInArrow(run, docs.schema)


def _bytes_of(bodies: DataFrame, sources: DataFrame, window: int, packed: bool) -> DataFrame:
    """``bodies`` with the bytes that each run covers.

    They are cut from ``sources``, which start at ``origin`` in the text ``key``.
    """
    wanted = bodies.groupBy(F.col("place.key").alias("of"), F.col("place.origin").alias("from")).agg(
        F.collect_list(F.struct("anchor", "copies", "crowded", "place.start", "windows")).alias("runs"))
    texts = sources.join(wanted, (F.col("key") == F.col("of")) & (F.col("origin") == F.col("from")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress if packed else bytes
        for batch in batches:
            rows, found = [], []
            for row, (text, origin, runs) in enumerate(zip(batch["bytes"], batch["origin"], batch["runs"])):
                text, origin = unpack(text.as_py()), origin.as_py()
                for r in runs.as_py():
                    at = r["start"] - origin
                    rows.append(row)
                    found.append((r["start"], r["anchor"], r["copies"], r["crowded"], text[at:at + r["windows"] + window - 1]))
            columns = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(rows, pa.int64())), *map(pa.array, columns, types)], names)

    names = ["key", "start", "anchor", "copies", "crowded", "bytes"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
    return texts.select("key", "origin", "bytes", "runs").mapInArrow(
        run, "key long, start long, anchor long, copies long, crowded boolean, bytes binary")


def _repeated(runs: DataFrame, sources: DataFrame, window: int, crowded: int, narrower: tuple[int, ...],
              packed: bool = False) -> DataFrame:
    """``key``, ``start`` and ``windows`` of what is repeated among ``runs``."""
    shared = (runs.groupBy(F.col("anchor").alias("of"))
              .agg(F.count(F.lit(1)).alias("n"), (F.min("body") == F.max("body")).alias("alike")).where("n > 1"))
    # A written table lets Spark split the join where one anchor has very many runs.
    shared = written(shared, "shared-anchors")
    found = written(runs.join(shared, F.col("anchor") == F.col("of")).drop("of", "n"), "shared-runs")
    whole = found.where("alike").select("key", "start", "windows")

    bodies = (found.where("NOT alike").groupBy("anchor", "body", "windows")
              .agg(F.sum("copies").alias("copies"), F.min(F.struct("key", "origin", "start")).alias("place")))
    bodies = written(bodies, "run-bodies")
    copied = bodies.where("copies > 1").select("anchor", "body", "windows")
    whole = whole.unionByName(found.join(copied, ["anchor", "body", "windows"]).select("key", "start", "windows"))

    # Only anchors with a run that has no copy are left to look at.  Their bytes
    # are fetched once, and narrower runs are cut from these.
    left = written(bodies.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("copies").alias("least"))
                   .where("least = 1").select("anchor", (F.col("n") > crowded).alias("crowded")), "anchors-left")
    parts = written(_bytes_of(bodies.join(left, "anchor"), sources, window, packed), "run-bytes")
    whole = whole.unionByName(_compare_parts(parts.where("NOT crowded").drop("crowded"), window))
    many = parts.where("crowded")
    if many.isEmpty():
        return whole
    runs = written(_narrowed(many, narrower[0], window), "narrower-runs")
    parts = many.select("key", F.col("start").alias("origin"), "bytes")
    return whole.unionByName(_repeated(runs, parts, window, crowded, narrower[1:]))


def repeated_runs(docs: DataFrame, window: int = WINDOW, crowded: int = CROWDED) -> DataFrame:
    """``key``, ``start`` and ``windows`` of all windows that stand in another
    place too, for documents with ``key`` and ``bytes``."""
    runs = written(_runs_of(docs, window), "anchored-runs")
    runs = runs.withColumns({"origin": F.lit(0).cast("long"), "copies": F.lit(1).cast("long")})
    texts = _packed(docs.select("key", F.lit(0).cast("long").alias("origin"), "bytes"))
    return _repeated(runs, texts, window, crowded, NARROWER, packed=True)


def drop_repeated_bytes(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                        text_col: str = "text", crowded: int = CROWDED) -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` of each document.

    ``kept`` are the bytes that are left of the text in UTF-8, joined; cuts can
    fall inside a character.  ``n_spans`` counts the stretches taken out.  All
    places of a repeated string lose it, the first one too.  Null counts as
    empty, and equal rows are places of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), text.alias("bytes"))
    gone = (repeated_runs(rows, window, crowded).groupBy(F.col("key").alias("of"))
            .agg(F.collect_set(F.struct("start", "windows")).alias("gone")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, unpack = [], zstandard.ZstdDecompressor().decompress
            for text, gone in zip(batch["bytes"], batch["gone"]):
                text, edges = unpack(text.as_py()), []
                for start, end in sorted((g["start"], g["start"] + g["windows"] + window - 1)
                                         for g in gone.as_py() or ()):
                    if edges and start <= edges[-1][1]:
                        edges[-1][1] = max(end, edges[-1][1])
                    else:
                        edges.append([start, end])
                places = [0, *[x for e in edges for x in e], len(text)]
                kept = b"".join(text[a:b] for a, b in zip(places[::2], places[1::2]))
                out.append((len(text), len(text) - len(kept), len(edges), kept))
            *numbers, kept = zip(*out) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *[pa.array(n, pa.int64()) for n in numbers], pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return _packed(rows).join(gone, F.col("key") == F.col("of"), "left").select("id", "bytes", "gone").mapInArrow(
        run, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
