"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once.  The top bits of the hash choose one of
``BINS`` bins, which keeps its smallest hash.  Empty bins borrow from filled
ones by optimal densification: bin and attempt number are hashed to a bin
until that is a filled one, so two documents borrow alike as often as they are alike.
Of each bin only the low ``BITS`` bits are stored, and the likeness is
corrected for the bits that agree by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.llm.arrow import pieces
from xylem.llm.common import shuffle_partitions
from xylem.llm.shingles import mix, shingle_hashes

BINS = 512
BITS = 2
#: A text without words has no bins to compare.
EMPTY = b""
_ATTEMPTS = 32


def fingerprint(shingles: np.ndarray) -> bytes:
    """Packed low bits of the densified bins; empty for no shingles."""
    if not len(shingles):
        return EMPTY
    ordered = np.sort(shingles)
    bins = (ordered >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.r_[True, bins[1:] != bins[:-1]]
    value, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    value[bins[first]], filled[bins[first]] = ordered[first], True
    empty, attempt = np.flatnonzero(~filled), 0
    source = np.arange(BINS)
    while len(empty):
        tries = np.arange(attempt, attempt + _ATTEMPTS, dtype=np.uint64)[:, None]
        to = (mix(empty.astype(np.uint64) + tries * np.uint64(BINS) + np.uint64(1)) % np.uint64(BINS)).astype(np.int64)
        hit = filled[to]
        found = hit.any(axis=0)
        source[empty[found]] = to[hit.argmax(axis=0), np.arange(len(empty))][found]
        empty, attempt = empty[~found], attempt + _ATTEMPTS
    # Hashed with the bin's number, else bins that borrow from the same bin agree by chance all at once.
    own = mix(value[source] ^ (np.arange(BINS, dtype=np.uint64) << np.uint64(40)))
    low = (own & np.uint64((1 << BITS) - 1)).astype(np.uint8).reshape(-1, 8 // BITS)
    return (low << np.arange(0, 8, BITS, dtype=np.uint8)).sum(axis=1, dtype=np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated Jaccard similarity of the shingle sets behind two fingerprints, 0 to 1.

    Equal fingerprints give 1, also two of texts without words.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    differ = np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)
    groups = np.zeros_like(differ)
    for bit in range(BITS):
        groups |= differ >> np.uint8(bit)
    marks = np.uint8(sum(1 << i for i in range(0, 8, BITS)))
    same = 1 - int(np.bitwise_count(groups & marks).sum()) / BINS
    chance = 2.0**-BITS
    return min(1.0, max(0.0, (same - chance) / (1 - chance)))


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a binary column; a column of that name is replaced."""
    @F.pandas_udf("binary")
    def of(texts):
        import pandas as pd
        return pd.Series([fingerprint(s) for s in shingle_hashes(pa.array(texts, pa.string(), from_pandas=True))],
                         dtype=object)

    return docs.withColumn(name, of(F.col(text)))


def _places(docs: DataFrame, n: int) -> tuple[np.ndarray, dict[int, int]]:
    """Upper id of each of about ``n`` buckets of ids, and the buckets whose last row each head follows.

    Both hold one entry per bucket.  A head is the largest id of a bucket: in
    descending order it comes right after the rows of the bucket above.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).filter("doc_id is not null")
    cuts = ids.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 10 * n)).first()[0] or []
    bounds = np.unique(np.array(cuts, np.int64))

    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            bucket = np.searchsorted(bounds, own)
            order = np.lexsort((own, bucket))
            last = np.flatnonzero(np.r_[bucket[order][1:] != bucket[order][:-1], True][:len(order)])
            yield pa.record_batch([pa.array(bucket[order][last]), pa.array(own[order][last])], names=["bucket", "head"])

    heads = sorted(tuple(r) for r in ids.mapInArrow(largest, "bucket long, head long")
                   .groupBy("bucket").agg(F.max("head")).collect())
    above = [heads[(i + 1) % len(heads)][0] for i in range(len(heads))]
    return bounds, {head: bucket for (_, head), bucket in zip(heads, above, strict=True)}


def compare_edited(docs: DataFrame, text: str = "text") -> DataFrame:
    """Fingerprints of each text, of an edited copy, and their likeness.

    The edited copy has its last third replaced by the start of the next
    document in descending order of ids; the last document is followed by
    the first.  Returns doc_id, n_chars, edited_sha256, fingerprint and
    edited_fingerprint (hex), near_edited and near_next.

    Texts move once, into buckets of neighbouring ids; only the first
    document of each bucket is sent twice, to be the next one of the bucket
    above.  NULL texts are empty, NULL ids come last and follow each other, and
    rows with the same id are ordered by text.
    """
    n = shuffle_partitions(docs.sparkSession)
    lowest = -(2**63)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    bounds, follows = _places(rows.select(F.col("id").alias("doc_id")), 4 * n)

    @F.pandas_udf("array<struct<bucket:long,extra:boolean>>")
    def places(ids):
        import pandas as pd
        own = np.searchsorted(bounds, ids.to_numpy())
        return pd.Series([[{"bucket": b, "extra": False}] + (
            [{"bucket": follows[i], "extra": True}] if i in follows else [])
            for i, b in zip(ids.tolist(), own.tolist(), strict=True)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row before, which waits for its next document
        for batch in pieces(batches):
            shingles = shingle_hashes(batch.column("text"))
            waiting = []
            for bucket, extra, own, body, found in zip(
                    *(batch.column(c).to_pylist() for c in ("bucket", "extra", "id", "text")), shingles, strict=True):
                row = (bucket, extra, own, body, fingerprint(found))
                if held is not None and not held[1] and held[0] == bucket:
                    waiting.append((held, row))
                held = row
            edited = []
            for (_, _, _, body, _), (_, _, _, following, _) in waiting:
                cut = len(body) // 3
                edited.append(body[:len(body) - cut] + following[:cut])
            prints = [fingerprint(s) for s in shingle_hashes(pa.array(edited, pa.string()))]
            yield pa.record_batch([
                pa.array([a[2] if a[2] != lowest else None for a, _ in waiting], pa.int64()),
                pa.array([len(a[3]) for a, _ in waiting], pa.int64()),
                pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                pa.array([a[4].hex() for a, _ in waiting], pa.string()),
                pa.array([p.hex() for p in prints], pa.string()),
                pa.array([likeness(a[4], p) for (a, _), p in zip(waiting, prints, strict=True)], pa.float64()),
                pa.array([likeness(a[4], b[4]) for a, b in waiting], pa.float64()),
            ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return (rows.withColumn("at", F.explode(places("id"))).select("at.bucket", "at.extra", "id", "text")
            .repartition(n, "bucket").sortWithinPartitions("bucket", "extra", F.desc("id"), "text")
            .mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double"))
