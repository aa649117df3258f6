"""Runs: stretches of a text that repeat the same few words again and again.

A run of period q begins at two equal suffixes q words apart.  Suffixes with a
common prefix form classes, which grow as the prefix gets shorter: the edges
between neighbours of the suffix order are taken by falling length of
their common prefix, as Kruskal's algorithm takes edges by weight, and each
unites two classes.  A class keeps its positions in order.  Two positions that
become neighbours in a class, no further apart than their common prefix is
long, are one period apart; a run's first two positions always meet so.

A run of at least ``MIN_WORDS`` words and ``MIN_REPEATS`` periods has a common prefix of
``MIN_PREFIX`` words there.  The union stops at that length, and only
documents that hold any ``MIN_PREFIX`` words twice are sorted at all.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.llm.arrow import merged
from xylem.llm.shingles import mix

#: Least words and least repeats of its period that make a stretch a run.
MIN_WORDS, MIN_REPEATS = 24, 3
#: Least common prefix of a run's first two positions: the least of max(24, 3q) - q over all periods q.
MIN_PREFIX = MIN_WORDS - MIN_WORDS // MIN_REPEATS
#: Bytes of text whose words are compared at once.
TOGETHER = 4_000_000

RUNS_TYPE = "array<struct<start:long,length:long,period:long>>"


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes in lexicographic order, and each suffix's place in it."""
    n = len(words)
    rank, known = np.unique(words, return_inverse=True)[1] + 1, 1
    while True:
        key = rank * (n + 2)
        key[:max(n - known, 0)] += rank[known:]
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.r_[True, key[1:] != key[:-1]]
        rank[order] = np.cumsum(new)
        if new.all():
            return order, rank - 1
        known *= 2


def common_prefixes(words: list[int], order: list[int], place: list[int]) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` and the one before it."""
    n, same = len(words), 0
    out = np.zeros(n, np.int64)
    for i, at in enumerate(place):
        if not at:
            same = 0
            continue
        j = order[at - 1]
        end = n - max(i, j)
        while same < end and words[i + same] == words[j + same]:
            same += 1
        out[at] = same
        if same:
            same -= 1
    return out


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a document's word numbers, in order."""
    order, place = suffix_order(words)
    words, order = words.tolist(), order.tolist()
    prefixes = common_prefixes(words, order, place.tolist())
    edges = np.flatnonzero(prefixes >= MIN_PREFIX)
    edges = edges[np.argsort(-prefixes[edges], kind="stable")]
    # A class is a stretch of the suffix order; each of its two ends finds it.
    ends: dict[int, tuple[int, int, list[int]]] = {}
    runs = []
    for edge, prefix in zip(edges.tolist(), prefixes[edges].tolist(), strict=True):
        low, _, large = ends.pop(edge - 1, None) or (edge - 1, edge - 1, [order[edge - 1]])
        _, high, small = ends.pop(edge, None) or (edge, edge, [order[edge]])
        if len(small) > len(large):
            small, large = large, small
        if 8 * len(small) > len(large):
            large = sorted(large + small)
        else:
            for p in small:
                insort(large, p)
        ends[low] = ends[high] = low, high, large
        moved = set(small)
        for p in small:
            i = bisect_left(large, p)
            for a, b in ((large[i - 1] if i else p, p), (p, large[i + 1] if i + 1 < len(large) else p)):
                period = b - a
                # Positions that were in one class before met at a longer prefix.
                if 0 < period and MIN_REPEATS * period <= period + prefix >= MIN_WORDS and not (a in moved and b in moved):
                    if not a or words[a - 1] != words[b - 1]:
                        runs.append((a, period + prefix, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _repeating(numbers: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The documents that hold some ``MIN_PREFIX`` neighbouring words twice, and perhaps a few more."""
    grams, length = mix(numbers.astype(np.uint64) + mix(doc.astype(np.uint64))), 1
    while 2 * length <= MIN_PREFIX and len(grams) > length:
        grams = mix(grams[:-length] * np.uint64(3) + grams[length:])
        length *= 2
    if 2 * length <= MIN_PREFIX:
        return doc[:0]
    order = np.argsort(grams)
    return np.unique(doc[order[1:][grams[order[1:]] == grams[order[:-1]]]])


def runs_of(texts: list[str]) -> Iterator[tuple[list[tuple[int, int, int]], str | None]]:
    """The runs of each text, and what is left of it when each run keeps one period; None where no run is."""
    split = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    ids: dict[bytes, int] = {}
    numbers = np.array([ids.setdefault(w, len(ids)) for words in split for w in words], np.int64)
    bounds = np.cumsum([0, *map(len, split)])
    worth = set(_repeating(numbers, np.repeat(np.arange(len(split)), np.diff(bounds))).tolist())
    for i, words in enumerate(split):
        runs = find_runs(numbers[bounds[i]:bounds[i + 1]]) if i in worth else []
        if not runs:
            yield runs, None
            continue
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        kept = np.cumsum(change[:-1]) == 0
        yield runs, b" ".join([w for w, k in zip(words, kept.tolist(), strict=True) if k]).decode("utf-8", "surrogatepass")


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``: the text with one period of each run.

    Words are parted by ASCII white space.  A run is as long as its period lasts, has its smallest
    period, and is listed by start, then period.  Runs may overlap; a word is dropped
    if any run has it after that run's first period.  ``collapsed`` is NULL where
    there is no run, as the text stays as it is.  NULL and empty texts have no
    runs; all rows stay.  Columns with the names of the new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    rows = docs.select(*[f"`{c}`" for c in kept])
    schema = rows.withColumn("runs", F.lit(None).cast(RUNS_TYPE)).withColumn("collapsed", F.lit(None).cast("string")).schema
    runs_type = pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged(batches, text, TOGETHER):
            found = list(runs_of([t or "" for t in batch.column(text).to_pylist()]))
            runs = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs] for runs, _ in found]
            yield pa.record_batch([*batch.columns, pa.array(runs, runs_type), pa.array([c for _, c in found], pa.string())],
                                  names=[*kept, "runs", "collapsed"])

    return rows.mapInArrow(search, schema)


def run_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document: its number of runs, the most repetitive one, and digests of all runs and of the collapsed words.

    The most repetitive run has the greatest length for its period (ties: the
    first).  ``exponent_milli`` is that ratio in thousandths, rounded down.
    """
    better = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    found = with_runs(docs.select("doc_id", F.col(text).alias("text"))).select(
        "doc_id", "text", "runs", "collapsed",
        F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), better).alias("top"))
    line = lambda r: F.concat(F.concat_ws(",", *[r[k].cast("string") for k in ("start", "length", "period")]), F.lit("\n"))
    words = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), "^ | $", "")
    sha = lambda c: F.sha2(c.cast("binary"), 256)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[F.col(f"top.{k}").alias(k) for k in ("start", "length", "period")],
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        sha(F.concat_ws("", F.transform("runs", line))).alias("runs_sha256"),
        sha(F.coalesce("collapsed", words)).alias("collapsed_sha256"))
