"""The documents that match each query best, found exactly.

A document is a sparse vector with one number for each query term in it, and a
query is the vector of its terms' weights, so a score is an inner product.
Each task keeps its documents in ball trees.  A ball has a centre and a radius,
and no document in it can score more than the centre does plus the radius
times the length of the query.  Each query opens the most promising ball first
and stops where no ball left can reach its list of best documents.

Bounds are rounded upwards, and scores at the leaves are whole numbers, so
nothing is lost to rounding.  Equal scores are ordered by document id.
"""

from __future__ import annotations

import heapq
import math
import sys
from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from txnrisk.llm.shared import written

#: Documents that are scored one by one once their ball is opened.
LEAF = 64
#: Bytes of query texts that are searched for at once, which bounds what tasks hold.
QUERY_BLOCK = 4_000_000
#: Steps towards the direction in which the documents of a ball differ most.
TURNS = 4
#: Share of a bound that is added against rounding.
SLACK = 1e-9

#: ASCII letters in lower case, digits and all bytes of other characters; the rest parts terms.
_TERM_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)).lower() + bytes(range(128, 256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_scores(times: np.ndarray, length: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What a term adds for each unit of weight: more for more occurrences, up
    to a limit, and less in long documents."""
    damping = 50 + 50 * length * documents // words
    return 1_000_000_000 * times // (1000 * times + 20 * damping)


class BallTree:
    """Documents as sparse vectors of whole numbers, in nested balls.

    ``starts`` says where the terms and values of each document begin; each
    document has at least one.
    """

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
        self.starts, self.terms, self.values, self.n_terms = starts, terms, values, n_terms
        self.counts = np.diff(starts, append=len(terms))
        self.squares = np.add.reduceat(values.astype(float) ** 2, starts)
        self.centres, self.radii, self.inner, self.leaves = [], [], {}, {}
        self._add(np.arange(len(starts)))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _part(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, terms and values of some documents."""
        counts = self.counts[docs]
        starts = counts.cumsum() - counts
        at = np.arange(counts.sum()) + np.repeat(self.starts[docs] - starts, counts)
        return starts, self.terms[at], self.values[at]

    def _add(self, docs: np.ndarray) -> int:
        node = len(self.centres)
        starts, terms, values = self._part(docs)
        # Any centre will do, so that it is rounded does no harm.
        centre = (np.bincount(terms, values, self.n_terms) / len(docs)).astype(np.float32)
        point = centre.astype(float)
        size = float(point @ point)
        apart = self.squares[docs] - 2 * np.add.reduceat(values * point[terms], starts) + size
        apart = np.maximum(apart, 0) + SLACK * (self.squares[docs] + size)
        self.centres.append(centre)
        self.radii.append(math.sqrt(apart.max()))
        if len(docs) <= LEAF:
            self.leaves[node] = docs, starts, terms, values
            return node
        # Cut the ball across the direction in which its documents differ most.
        along, counts = apart - apart.mean(), self.counts[docs]
        for _ in range(TURNS):
            direction = np.bincount(terms, values * np.repeat(along, counts), self.n_terms) - point * along.sum()
            direction /= math.sqrt(float(direction @ direction)) or 1
            along = np.add.reduceat(values * direction[terms], starts) - point @ direction
        in_order, half = docs[np.argsort(along, kind="stable")], len(docs) // 2
        self.inner[node] = self._add(in_order[:half]), self._add(in_order[half:])
        return node

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: list, best: list, top: int) -> int:
        """Add documents to ``best``, the sorted list of the ``top`` best ones as
        (-score, id is null, id).  Gives the number of leaves that were opened."""
        bounds = self.centres[:, terms] @ weights.astype(float) + self.radii * math.sqrt(float(weights @ weights))
        bounds = bounds * (1 + SLACK) + 1
        query = np.zeros(self.n_terms, np.int64)
        query[terms] = weights
        waiting, opened = [(-bounds[0], 0)], 0
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < (-best[-1][0] if len(best) == top else 1):
                break
            if node in self.inner:
                for child in self.inner[node]:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            opened += 1
            docs, starts, terms_in, values = self.leaves[node]
            scores = np.add.reduceat(query[terms_in] * values, starts)
            for at in np.flatnonzero(scores >= (-best[-1][0] if len(best) == top else 1)).tolist():
                doc = ids[docs[at]]
                insort(best, (-int(scores[at]), doc is None, doc))
                del best[top:]
        return opened


def _query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[dict]:
    """The terms of each query, some queries at a time."""
    rows = queries.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // QUERY_BLOCK)
    for part in range(parts):
        block = defaultdict(set)
        for query, text in rows.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).collect():
            block[query].update(terms_of(text))
        yield block


def _term_counts(texts: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, number of terms, and which terms of the vocabulary each text has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times, ends = [], [], [], [0]
            for text in batch["text"]:
                words = terms_of(text.as_py())
                found = Counter(filter(vocabulary.__contains__, words))
                sizes.append(len(words))
                terms.extend(map(vocabulary.__getitem__, found))
                times.extend(found.values())
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), *lists],
                                             ["id", "size", "terms", "times"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, size long, terms array<int>, times array<int>")


def _search_block(texts: DataFrame, block: dict, query_type: pa.DataType, schema: str, top: int) -> DataFrame:
    """The best documents of each task for each query of a block."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*block.values())))}
    docs = written(_term_counts(texts, vocabulary), "query-terms")
    documents, words = docs.where("size > 0").agg(F.count(F.lit(1)), F.sum("size")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the block's queries.
    for term, holding in docs.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(documents, holding)
    queries = [(query, np.array(sorted(vocabulary[t] for t in terms), np.int64)) for query, terms in block.items() if terms]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in queries]
        for batch in batches:
            terms, times = batch["terms"], batch["times"]
            counts = np.diff(terms.offsets.to_numpy())
            size = np.repeat(batch["size"].to_numpy(), counts)
            values = term_scores(times.flatten().to_numpy().astype(np.int64), size, documents, words)
            tree = BallTree(counts.cumsum() - counts, terms.flatten().to_numpy(), values, len(weights))
            ids = batch["id"].to_pylist()
            for (_, wanted), found in zip(queries, best):
                tree.search(wanted, weights[wanted], ids, found, top)
        rows = [(query, doc, -score) for (query, _), found in zip(queries, best) for score, _, doc in found]
        query, doc, score = zip(*rows) if rows else [()] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(query, query_type), pa.array(doc, id_type), pa.array(score, pa.int64())], ["query", "id", "score"])

    id_type = to_arrow_type(texts.schema["id"].dataType)
    return docs.where(F.size("terms") > 0).mapInArrow(run, schema)


def best_documents(docs: DataFrame, queries: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query``, ``rank`` from 1, ``id`` and ``score`` of the ``top`` documents for each query.

    A document scores for each different term that it shares with the query:
    more for rare terms and repeated ones, less if it is long.  Only documents
    with a score above 0 are listed.  Null texts have no terms.  Query rows with
    the same id are one query; repeated documents are listed one by one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    query = queries.schema[query_id].dataType
    schema = f"query {query.simpleString()}, id {texts.schema['id'].dataType.simpleString()}, score long"
    found = [_search_block(texts, block, to_arrow_type(query), schema, top)
             for block in _query_blocks(queries, query_id, query_text) if any(block.values())]
    empty = docs.sparkSession.createDataFrame([], schema)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (reduce(DataFrame.unionByName, found, empty).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).select("query", "rank", "id", "score"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
