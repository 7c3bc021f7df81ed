"""The best documents for each query text, found by searching two trees at once.

A document's score for a query adds up, over the query's terms, the term's weight
times its share in the document, lower in long documents. So it is the product of a row
of term counts (the query) and a row of contributions (the document).

Both sides form trees whose nodes hold the greatest value of each term below
them. The product of two nodes' maxima is a bound: no query under the one scores
higher with any document under the other. If that is below what the weakest of these
queries' best documents scores, the pair is passed over with all that is under it.
The result is the same as that of scoring every pair. Scores are whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.columns import SLICE_ROWS
from orderlake.sources.tables import Lake

#: Queries are searched in blocks of about so many rows and bytes, so a block's terms fit a task.
BLOCK_QUERIES, BLOCK_BYTES = 4_096, 8_000_000
#: Children of a tree's node, and cells of the matrix of documents that a task searches at once.
FAN_OUT, MATRIX_CELLS = 8, 4_000_000

#: ASCII letters in lower case; all other ASCII characters but digits separate terms.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256)
)
#: A term's greatest contribution is below this; whole numbers up to 2^53 are exact as doubles.
_MOST_WEIGHT, _EXACT = 50_000 * 1_000_000, 1 << 53


def terms(text: str | None) -> list[bytes]:
    """A text's terms: runs of letters, digits and characters beyond ASCII; only A-Z are lowered."""
    return (text or "").encode().translate(_TERM_BYTES).split()


class Corpus(NamedTuple):
    """Counts over all documents."""

    documents: int  #: with at least one term
    terms: int  #: of all documents, repeats included


def weight(corpus: Corpus, documents: int) -> int:
    """The weight of a term that so many documents hold."""
    return floor(1000 * log((2 * corpus.documents + 2) / (2 * documents + 1)))


def _maxima(rows: np.ndarray) -> np.ndarray:
    """Per node over up to FAN_OUT rows: the greatest value of each term."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), FAN_OUT), axis=0)


class Queries:
    """The tree over a block of queries, and the best documents that a task has found for each."""

    def __init__(self, counts: np.ndarray, k: int) -> None:
        # Alike queries side by side make tight maxima: sorted by their first terms.
        self.order = np.lexsort(counts.T[:50]) if len(counts) and counts.shape[1] else np.arange(len(counts))
        self.leaves = counts[self.order]
        self.nodes = _maxima(self.leaves)
        self.tops = _maxima(self.nodes)
        self.used = [np.flatnonzero(node) for node in self.nodes]
        self.k = k
        self.scores = np.zeros((len(counts), k), counts.dtype)
        self.ids = np.full((len(counts), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, shares: np.ndarray) -> None:
        """Take documents (a row of contributions each) into the best of every query."""
        order = np.lexsort((ids, shares.argmax(axis=1)))  # by strongest term
        ids, shares = ids[order], shares[order]
        nodes = _maxima(shares)
        # A score must at least equal the weakest kept one; an equal one may win by its id.
        weakest = np.maximum(self.scores[:, -1], 1)
        per_node = np.minimum.reduceat(weakest, np.arange(0, len(weakest), FAN_OUT))
        per_top = np.minimum.reduceat(per_node, np.arange(0, len(per_node), FAN_OUT))
        open_tops = self.tops @ _maxima(nodes).T >= per_top[:, None]
        for top in np.flatnonzero(open_tops.any(axis=1)):
            below = np.repeat(open_tops[top], FAN_OUT)[: len(nodes)].nonzero()[0]
            for node in range(top * FAN_OUT, min((top + 1) * FAN_OUT, len(self.nodes))):
                used = self.used[node]
                bound = nodes[np.ix_(below, used)] @ self.nodes[node, used]
                reached = below[bound >= per_node[node]]
                if len(reached):
                    rows = (reached[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                    rows = rows[rows < len(ids)]
                    self._take(node, ids[rows], shares[np.ix_(rows, used)], used)

    def _take(self, node: int, ids: np.ndarray, shares: np.ndarray, used: np.ndarray) -> None:
        queries = slice(node * FAN_OUT, (node + 1) * FAN_OUT)
        found = self.leaves[queries][:, used] @ shares.T
        for query, scores in enumerate(found, node * FAN_OUT):
            better = np.flatnonzero(scores >= max(self.scores[query, -1], 1))
            if len(better):
                both = np.append(self.scores[query], scores[better])
                names = np.append(self.ids[query], ids[better])
                best = np.lexsort((names, -both))[: self.k]
                self.scores[query], self.ids[query] = both[best], names[best]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, document id and score of all that was found."""
        query, place = np.nonzero(self.scores)
        return self.order[query], self.ids[query, place], self.scores[query, place].astype(np.int64)


def _count_terms(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per document: its number of terms, and which terms of the vocabulary it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: i for i, term in enumerate(shared.value)}
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(begin, SLICE_ROWS)
                sizes, held, times = [], [], []
                for text in part.column(1).to_pylist():
                    found = terms(text)
                    counts = [(place[t], n) for t, n in Counter(found).items() if t in place]
                    sizes.append(len(found))
                    held.append([t for t, _ in counts])
                    times.append([n for _, n in counts])
                yield pa.record_batch(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                     pa.array(times, pa.list_(pa.int64()))], names=["doc_id", "size", "held", "times"],
                )

    return docs.mapInArrow(run, "doc_id long, size long, held array<int>, times array<long>")


def _search_block(docs: DataFrame, texts: list[str | None], k: int, lake: Lake, name: str) -> DataFrame:
    """The best documents for a block of query texts: (query, doc_id, score), query by position."""
    counts = [Counter(terms(t)) for t in texts]
    vocabulary = sorted(set().union(*counts))
    counted = lake.write_new(_count_terms(docs, vocabulary), name)
    corpus = Corpus(*counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first())
    # At most a row per term of the block.
    holding = dict(counted.select(F.explode("held").alias("term")).groupBy("term").count().collect())
    weights = np.array([weight(corpus, holding.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    longest = max((c.total() for c in counts), default=0)
    kind = np.float64 if longest * _MOST_WEIGHT < _EXACT else np.int64
    place = {term: i for i, term in enumerate(vocabulary)}
    asked = [{place[t]: n for t, n in c.items()} for c in counts]
    step = max(FAN_OUT, MATRIX_CELLS // max(len(vocabulary), 1))
    shared = docs.sparkSession.sparkContext.broadcast((asked, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = shared.value
        matrix = np.zeros((len(asked), len(weights)), kind)
        for query, held in enumerate(asked):
            matrix[query, list(held)] = list(held.values())
        queries = Queries(matrix, k)
        for batch in batches:
            for begin in range(0, batch.num_rows, step):
                ids, size, held, times = batch.slice(begin, step).columns
                size, tf = size.to_numpy(), times.flatten().to_numpy()
                row = np.repeat(np.arange(len(size)), held.value_lengths().to_numpy())
                term = held.flatten().to_numpy()
                penalty = 25 + 75 * size * corpus.documents // corpus.terms
                shares = np.zeros((len(size), len(weights)), kind)
                shares[row, term] = weights[term] * (10**9 * tf // (1000 * tf + 8 * penalty[row]))
                queries.search(ids.to_numpy(), shares)
        yield pa.record_batch([pa.array(c, pa.int64()) for c in queries.found()], names=["query", "doc_id", "score"])

    if not vocabulary or not corpus.terms:
        return docs.sparkSession.createDataFrame([], "query long, doc_id long, score long")
    matching = counted.where((F.size("held") > 0) & F.col("doc_id").isNotNull())
    return matching.mapInArrow(run, "query long, doc_id long, score long")


def rank_documents(
    docs: DataFrame, queries: DataFrame, lake: Lake, k: int = 10,
    doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: (item_id, rank, doc_id, score).

    Only scores above 0 count; equal ones are ranked by ascending ``doc_id``, a
    whole number. Documents without an id count in the statistics but aren't
    ranked, and repeated rows are ranked one by one, queries too. NULL and empty texts
    have no terms. All documents are searched for all queries, a block of
    queries at a time. A block's term counts are written to ``lake``.
    """
    spark = docs.sparkSession
    size = queries.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    blocks = 1 + max(size[0] // BLOCK_QUERIES, size[1] // BLOCK_BYTES)
    asked = queries.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    read = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    parts = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = _search_block(read, [r["text"] for r in rows], k, lake, f"term_counts_{block}")
        names = spark.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(rows)], f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}"
        )
        # Each task gives k rows a query at most; Spark cuts them to k again before it shuffles.
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        best = found.withColumn("rank", place).where(F.col("rank") <= k)
        parts.append(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, parts)
