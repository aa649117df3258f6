"""Exact ranked search: the documents whose words fit each of many query texts best.

Queries and documents are vectors over the terms that occur in the queries.
A hierarchy over either side holds, for each node, the greatest value of
every coordinate among its members.  The product of two nodes' maxima
is an upper bound for all pairs below them, and where it does not reach the weakest kth
score of the node's queries, none of these pairs is looked at.  All values are
whole numbers below 2**53, so sums of doubles are exact and so is the pruning.

Queries are searched in blocks of ``ITEMS_TOGETHER``, each over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xylem.llm.arrow import pieces

#: Queries searched in one pass over the documents.
ITEMS_TOGETHER = 10_000
#: Members of a leaf of either hierarchy.
LEAF = 20
#: Parts into which a node of a hierarchy is divided.
PARTS = 6
#: Cells (documents times terms) of the document vectors that a task holds at once.
CELLS = 4_000_000
#: Documents searched beforehand, so that no task begins without a score to beat.
FIRST_DOCS = 2_000
NO_ID = 2**63 - 1

_LETTERS = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
_PLAIN = bytes(b if b in _LETTERS else 0x20 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and all other characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


@dataclass
class Node:
    """Members ``low`` to ``high`` of a hierarchy, the greatest value of each coordinate, and where it isn't 0."""

    low: int
    high: int
    top: np.ndarray
    terms: np.ndarray
    parts: list[Node] = field(default_factory=list)


def _divide(vectors: np.ndarray, traits: np.ndarray, order: np.ndarray, low: int, high: int) -> Node:
    """The node of the members ``low`` to ``high`` of ``order``, which is put in the order of its parts."""
    members = order[low:high]
    if high - low <= LEAF:
        top = vectors[members].max(axis=0)
        return Node(low, high, top, np.flatnonzero(top))
    own = traits[members]
    like = [own @ own[0]]
    while len(like) < PARTS:
        like.append(own @ own[np.argmin(np.max(like, axis=0))])
    part = np.argmax(like, axis=0)
    if not part.any():
        part = np.arange(len(members)) * PARTS // len(members)
    order[low:high] = members[np.argsort(part, kind="stable")]
    cuts = low + np.r_[0, np.cumsum(np.bincount(part, minlength=PARTS))]
    parts = [_divide(vectors, traits, order, a, b) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True) if b > a]
    top = np.max([p.top for p in parts], axis=0)
    return Node(low, high, top, np.flatnonzero(top), parts)


def hierarchy(vectors: np.ndarray, traits: np.ndarray) -> tuple[Node, np.ndarray]:
    """A tree over the rows of ``vectors``, and the order in which it has them.

    A node's members are parted by which of a few unlike ones they resemble most in their ``traits``.
    """
    order = np.arange(len(vectors))
    traits = traits / np.maximum(1e-9, np.linalg.norm(traits, axis=1, keepdims=True))
    return _divide(vectors, traits, order, 0, len(vectors)), order


class Best:
    """The k best documents of each query so far: greatest score first, then least id."""

    def __init__(self, queries: int, k: int, weakest: np.ndarray):
        self.k, self.weakest = k, weakest.copy()
        self.found: list[list[tuple[int, int]]] = [[] for _ in range(queries)]

    def offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores > 0) & (scores >= self.weakest[query])
        if good.any():
            new = zip((-scores[good]).astype(np.int64).tolist(), ids[good].tolist(), strict=True)
            self.found[query] = sorted(chain(self.found[query], new))[:self.k]
            if len(self.found[query]) == self.k:
                self.weakest[query] = max(self.weakest[query], -self.found[query][-1][0])


class Queries:
    """A block of queries as 0/1 vectors over their terms, with the hierarchy over them."""

    def __init__(self, texts: list[str | None]):
        sets = [set(terms_of(t)) for t in texts]
        self.column = {t: i for i, t in enumerate(sorted(set().union(*sets)))}
        holds = np.zeros((len(texts), len(self.column)), np.float64)
        for i, terms in enumerate(sets):
            holds[i, [self.column[t] for t in terms]] = 1
        self.tree, self.order = hierarchy(holds, holds)
        self.groups = np.array([part.top for half in self.tree.parts or [self.tree] for part in half.parts or [half]])
        self.holds = holds[self.order]

    def search(self, docs: np.ndarray, ids: np.ndarray, best: Best) -> None:
        """Offer to ``best`` what the documents (rows of weighted term values) score, but for pairs that can't get in."""
        tree, order = hierarchy(docs, docs @ self.groups.T)
        self._meet(self.tree, tree, docs[order], ids[order], best)

    # A method, since a nested function that calls itself would keep the vectors until a garbage collection.
    def _meet(self, query: Node, doc: Node, docs: np.ndarray, ids: np.ndarray, best: Best) -> None:
        bound = doc.top[query.terms] @ query.top[query.terms]
        if not bound or bound < best.weakest[query.low:query.high].min():
            return
        if query.parts and (not doc.parts or query.high - query.low >= doc.high - doc.low):
            for part in query.parts:
                self._meet(part, doc, docs, ids, best)
        elif doc.parts:
            for part in sorted(doc.parts, key=lambda d: -(d.top[query.terms] @ query.top[query.terms])):
                self._meet(query, part, docs, ids, best)
        else:
            scores = docs[doc.low:doc.high, query.terms] @ self.holds[query.low:query.high, query.terms].T
            for i in np.flatnonzero(scores.max(axis=0) >= best.weakest[query.low:query.high]).tolist():
                best.offer(query.low + i, scores[:, i], ids[doc.low:doc.high])


def corpus_figures(docs: DataFrame, column: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all terms with repeats, and in how many documents each known term is."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(column) + 2, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                terms = terms_of(text.as_py())
                sums[[-2, -1]] += bool(terms), len(terms)
                sums[[column[t] for t in column.keys() & set(terms)]] += 1
        at = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(at), pa.array(sums[at])], names=["at", "n"])

    sums = np.zeros(len(column) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        sums[row["at"]] = row["n"]
    return int(sums[-2]), int(sums[-1]), sums[:-2]


def _search(docs: DataFrame, queries: Queries, item_ids: list, id_type: str, figures: tuple[int, int, np.ndarray],
            k: int, weakest: np.ndarray) -> DataFrame:
    """(item, item_id, doc, score): each task's k best documents of each query."""
    n_docs, n_terms, held = figures
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    column, together = queries.column, max(LEAF, CELLS // max(1, len(queries.column)))

    def vectors(texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), len(column)), np.float64)
        for row, text in zip(out, texts, strict=True):
            terms = terms_of(text)
            at, tf = np.unique(np.array([column[t] for t in terms if t in column], np.int64), return_counts=True)
            m = 10 + 90 * len(terms) * n_docs // n_terms if terms else 0
            row[at] = weight[at] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        return out

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(item_ids), k, weakest)
        for batch in pieces(batches):
            for i in range(0, batch.num_rows, together):
                part = batch.slice(i, together)
                queries.search(vectors(part.column("text").to_pylist()), part.column("id").to_numpy(), best)
        found = [(item, doc, -score) for item, docs_ in enumerate(best.found) for score, doc in docs_]
        item, doc, score = (pa.array([f[i] for f in found], pa.int64()) for i in range(3))
        yield pa.record_batch([item, doc, score], names=["item", "doc", "score"])

    rows = docs.mapInArrow(search, "item long, doc long, score long")
    names = docs.sparkSession.createDataFrame([(i, item_ids[at]) for i, at in enumerate(queries.order.tolist())],
                                              f"item long, item_id {id_type}")
    return rows.join(F.broadcast(names), "item")


def best_documents(items: DataFrame, docs: DataFrame, k: int = 10, text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each row of ``items``: (item_id, rank, doc_id, score).

    Rare terms weigh more, repeats of a term in a document count less and less, and terms of long
    documents less than those of short ones.  Only scores above 0 count, so a
    query may get fewer than ``k`` documents, or none if it has no terms.  Equal scores go
    by ascending doc_id, a NULL doc_id last.  Repeated rows, on either side, are separate.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    asked = items.select("item_id", F.col(text).alias("text"))
    blocks, found = max(1, -(-asked.count() // ITEMS_TOGETHER)), []
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        queries = Queries([r["text"] for r in part]) if part else None
        if not queries or not queries.column:
            continue
        figures = corpus_figures(rows, queries.column)
        if not figures[0]:
            continue
        ids = [r["item_id"] for r in part]
        # The kth best of any documents is a score that the kth best of all documents reaches.
        first = _search(rows.sample(min(1.0, FIRST_DOCS / figures[0]), seed=5).repartition(1), queries, ids, id_type, figures, k,
                        np.zeros(len(ids)))
        weakest = np.zeros(len(ids))
        for r in first.groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).collect():
            weakest[r["item"]] = r["least"] if r["n"] == k else 0
        found.append(_search(rows, queries, ids, id_type, figures, k, weakest).withColumn("block", F.lit(block)))
    if not found:
        return asked.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                                     F.lit(0).cast("long").alias("score"))
    best = Window.partitionBy("block", "item").orderBy(F.desc("score"), "doc")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "score"))
