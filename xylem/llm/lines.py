"""Line dedup: a line stays in the document with the smallest id only.

Line hashes are range-partitioned and sorted by hash, document and position,
so equal lines lie next to each other, the first occurrence first.  What
leaves the stream is not text but one compressed bitmap per document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.llm.common import SPACE_CHARS, free_name, shuffle_partitions
from xylem.session import materialize

#: Shorter lines (code points, trimmed) are never dropped.
MIN_LINE_CHARS = 10
NO_ID = 2**63 - 1

LINES_SCHEMA = "h1 long, h2 long, doc long, version long, at array<int>, dropped boolean"


def _line_rows(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """A row for each distinct line of a document: its hash and its positions.

    Within a batch, a line already held by a smaller document is certain to
    go; it is marked here and needs no further comparison.  A line that a
    large part of the corpus shares thus reaches the sort once per batch.
    """
    schema = pa.schema([("h1", pa.int64()), ("h2", pa.int64()), ("doc", pa.int64()),
                        ("version", pa.int64()), ("at", pa.list_(pa.int32())), ("dropped", pa.bool_())])
    for batch in batches:
        rows: list[tuple[bytes, int, int, list[int]]] = []
        least: dict[bytes, int] = {}
        for doc, version, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            places: dict[bytes, list[int]] = {}
            for i, line in enumerate(text.split("\n")):
                key = line.strip(SPACE_CHARS)
                if len(key) >= min_chars:
                    places.setdefault(xxhash.xxh3_128_digest(key.encode().lower()), []).append(i)
            for digest, at in places.items():
                rows.append((digest, doc, version, at))
                if least.get(digest, NO_ID) >= doc:
                    least[digest] = doc
        digests = np.frombuffer(b"".join(r[0] for r in rows), dtype="<i8").reshape(-1, 2)
        yield pa.record_batch([
            pa.array(digests[:, 0]), pa.array(digests[:, 1]),
            pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64()),
            pa.array([r[3] for r in rows], pa.list_(pa.int32())),
            pa.array([least[r[0]] < r[1] for r in rows], pa.bool_())], schema=schema)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by hash and document, those after the first document of their hash."""
    last, first_doc = (None, None), None
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, doc = (batch.column(i).to_numpy() for i in range(3))
        new = np.empty(len(h1), bool)
        new[0] = (h1[0], h2[0]) != last
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        run = np.cumsum(new)  # 0: continues the previous batch's last line
        firsts = np.concatenate([[first_doc if first_doc is not None else 0], doc[new]])
        keep = doc != firsts[run]
        last, first_doc = (h1[-1], h2[-1]), firsts[run[-1]]
        yield batch.select(["doc", "version", "at"]).filter(pa.array(keep))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for at in batch.column(2).to_pylist():
            places = np.concatenate([np.asarray(x, np.int64) for x in at])
            keep = np.ones(int(places.max()) // 8 * 8 + 8, bool)  # whole bytes: padding means keep
            keep[places] = False
            maps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(maps, pa.binary())],
                              names=["doc", "version", "keep"])


def line_keep_bitmaps(docs: DataFrame, text: str = "text", min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """(doc, version, keep): which lines stay, for each document that loses any.

    ``doc`` is the id (a NULL id counts as one id after all others) and
    ``version`` the text's hash, which tells rows with a repeated id apart.
    ``keep`` is a zlib-compressed bitmap, one bit per line, lowest bit
    first; lines past its end stay.
    """
    spark = docs.sparkSession
    rows = docs.select(*_address(text), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Stored, so that finding the ranges doesn't hash all lines twice.
    lines = materialize(rows.mapInArrow(lambda it: _line_rows(it, min_chars), LINES_SCHEMA))
    order = ["h1", "h2", "doc", "version"]
    repeats = (lines.filter(~F.col("dropped")).drop("dropped")
               .repartitionByRange(shuffle_partitions(spark), "h1", "h2").sortWithinPartitions(*order)
               .mapInArrow(_repeats, "doc long, version long, at array<int>"))
    dropped = lines.filter("dropped").select("doc", "version", "at").unionByName(repeats)
    return (dropped.groupBy("doc", "version").agg(F.collect_list("at").alias("at"))
            .mapInArrow(_bitmaps, "doc long, version long, keep binary"))


def _address(text: str) -> list:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
            F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("version")]


def keep_lines(text: str, keep: bytes) -> tuple[str, int]:
    """``text`` with only the lines that the bitmap keeps, and the number of lines dropped."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")
    lines = text.split("\n")
    gone = set(np.flatnonzero(bits[:len(lines)] == 0).tolist())
    return "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)


def with_kept_lines(docs: DataFrame, text: str = "text", name: str = "kept",
                    min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """``docs`` with the text that is left of ``text`` in ``name``, and ``n_dropped``.

    A line goes if a document with a smaller id also has it.  Lines are
    compared trimmed of ASCII white space and with A-Z in lower case, and only
    those of ``min_chars`` code points or more.  All rows stay; NULL texts stay
    NULL, and a text that loses all its lines becomes empty.  Rows that share
    an id are one document.  Columns with the names of the new ones are replaced.
    """
    @F.pandas_udf("kept string, n_dropped long")
    def apply(texts: pd.Series, keeps: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(t, 0) if k is None or t is None else keep_lines(t, k)
                             for t, k in zip(texts, keeps, strict=True)], columns=["kept", "n_dropped"])

    bitmaps = line_keep_bitmaps(docs, text, min_chars).alias("b")
    doc, version = _address(text)
    others = [F.col(f"d.`{c}`") for c in docs.columns if c not in (name, "n_dropped")]
    joined = docs.alias("d").join(bitmaps, (doc == F.col("b.doc")) & (version == F.col("b.version")), "left")
    return joined.select(*others, apply(F.col(f"d.`{text}`"), F.col("b.keep")).alias("_new")).select(
        *[f"`{c}`" for c in docs.columns if c not in (name, "n_dropped")],
        F.col("_new.kept").alias(name), F.col("_new.n_dropped").alias("n_dropped"))


def drop_repeated_lines(docs: DataFrame, text: str = "text", min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``; see ``with_kept_lines``."""
    kept = free_name(docs, "kept")
    new = with_kept_lines(docs.select(*[F.col(f"`{c}`").alias(f"c{i}") if c not in ("doc_id", text) else f"`{c}`"
                                        for i, c in enumerate(docs.columns)]), text, kept, min_chars)
    return new.select(*[F.col(f"`{kept}`").alias(c) if c == text else F.col("doc_id") if c == "doc_id"
                        else F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])
