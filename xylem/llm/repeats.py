"""Removal of passages that repeat, byte by byte, anywhere in a corpus.

Every byte covered by a window of ``WINDOW`` bytes that also starts earlier goes.

A window is filed under the least hashed gram of ``GRAM`` bytes in it, so equal windows are
filed together.  Neighbouring windows with the same gram form a piece, of which first only hashes
travel.  A piece without a partner is done with, and an equal copy of an
earlier piece goes as a whole.  What is left, pieces that share their gram but differ,
is sorted by its suffixes: windows that begin neighbours in that order with a long enough common
prefix are equal, and all but the earliest go.

A gram in very many different pieces would make one task long.  The windows of
such pieces are filed under their own hashes instead and so spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.llm.arrow import merged
from xylem.llm.common import free_name, release_finished, shuffle_partitions
from xylem.llm.shingles import mix
from xylem.llm.suffixes import suffix_array
from xylem.session import materialize

#: Bytes of the shortest passage that counts as repeated, and of the grams that windows are filed under.
WINDOW, GRAM = 100, 64
#: Letters that equal windows share when their gram counts as one letter.
SHARED = WINDOW - GRAM + 1
#: Different pieces with the same gram that one task compares.
MAX_PIECES = 2_000
#: Letters sorted at once, unless the pieces of one gram have more.
SORTED_TOGETHER = 200_000
#: Bytes of a list by document that are few enough to send to all executors.
BROADCAST_BYTES = 50_000_000
NO_ID = 2**63 - 1

PIECE = np.dtype([("key", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("version", "<i8"), ("start", "<u4"), ("n", "u1"), ("at", "u1")])
SPAN = np.dtype([("doc", "<i8"), ("version", "<i8"), ("start", "<u4"), ("end", "<u4")])
#: What travels: packed rows of a kind, for one task.
PACKED = "kind string, part int, rows binary, texts binary"

_BASE = 0xD1342543DE82EF95  # odd, so that it has an inverse modulo 2**64
_CODE = np.random.default_rng(77).integers(1, 2**63, 256, dtype=np.uint64)


def _pack(rows: np.ndarray) -> bytes:
    """Rows as compressed planes of bytes: high bytes of ids and places are mostly equal."""
    return zstandard.compress(np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1).T.tobytes(), 1)


def _unpack(packed: bytes, kind: np.dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _dealt(kind: str, rows: np.ndarray, by: str, n: int, texts: list[bytes] | None = None) -> Iterator[pa.RecordBatch]:
    """``rows`` packed for the ``n`` tasks that they belong to by their column ``by``."""
    part = (mix(rows[by].astype(np.uint64)) % np.uint64(n)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(n + 1)).tolist()
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if b > a:
            own = order[a:b]
            joined = None if texts is None else zstandard.compress(b"".join([texts[k] for k in own.tolist()]), 1)
            yield pa.record_batch([pa.array([kind]), pa.array([i], pa.int32()), pa.array([_pack(rows[own])], pa.binary()),
                                   pa.array([joined], pa.binary())], names=["kind", "part", "rows", "texts"])


class _Hashes:
    """Hashes of any stretches of a group of texts."""

    up = down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if len(self.up) <= n:
            powers = np.full((2, max(n + 1, 2_000_000)), 1, np.uint64)
            powers[0, 1:], powers[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
            _Hashes.up, _Hashes.down = np.multiply.accumulate(powers, axis=1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODE[data] * self.up[:n], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[:len(self.sums)][start])


def cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All pieces of ``texts``, and the number of the text that each is from."""
    size = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(size) - size
    data = np.frombuffer(b"".join(texts), np.uint8)
    if size.max(initial=0) < WINDOW:
        return np.zeros(0, PIECE), np.zeros(0, np.int64)
    hashes = _Hashes(data)
    grams = hashes.of(slice(0, len(data) - GRAM + 1), slice(GRAM, len(data) + 1))
    # High half of the hash, then the place: the least gram, and the first of equal ones.
    least, length = grams & np.uint64(0xFFFFFFFF << 32) | np.arange(len(grams), dtype=np.uint64), 1
    while length < SHARED:
        step = min(length, SHARED - length)
        least, length = np.minimum(least[:-step], least[step:]), length + step
    gram = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.zeros(len(gram) + 1, np.int32)
    whole = size >= WINDOW
    change[begin[whole]] = 1
    change[(begin + size - WINDOW + 1)[whole]] -= 1
    inside = np.cumsum(change[:-1]) > 0
    first = inside & np.r_[True, (gram[1:] != gram[:-1]) | ~inside[:-1]]
    last = inside & np.r_[first[1:] | ~inside[1:], True]
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    text = np.searchsorted(begin, start, side="right") - 1
    rows = np.zeros(len(start), PIECE)
    rows["n"], rows["at"], rows["key"] = end - start + 1, gram[start] - start, grams[gram[start]]
    rows["content"], rows["start"] = hashes.of(start, end + WINDOW), start - begin[text]
    return rows, text


def _first_of_each(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``rows`` in order of gram, content and place without copies, and the spans that the copies lose."""
    rows = rows[np.lexsort([rows[k] for k in ("start", "version", "doc", "content", "key")])]
    new = np.r_[True, (rows["key"][1:] != rows["key"][:-1]) | (rows["content"][1:] != rows["content"][:-1])][:len(rows)]
    head = rows[new][np.cumsum(new) - 1]
    # Rows with the same id and text stand at one place, and none of them is earlier.
    later = (rows["doc"] != head["doc"]) | (rows["version"] != head["version"]) | (rows["start"] != head["start"])
    return rows[new], _spans(rows[later], rows["start"][later], rows["n"][later])


def _spans(of: np.ndarray, start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    out = np.zeros(len(of), SPAN)
    out["doc"], out["version"], out["start"] = of["doc"], of["version"], start
    out["end"] = start + windows.astype(np.int64) + WINDOW - 1
    return out


def _shared_keys(rows: np.ndarray) -> np.ndarray:
    """The rows whose gram another row has too."""
    if not len(rows):
        return rows
    order = np.argsort(rows["key"])
    key = rows["key"][order]
    same = np.r_[False, key[1:] == key[:-1], False]
    return rows[order[same[1:] | same[:-1]]]


def repeated_windows(pieces: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Spans of all windows that start earlier in another of the ``pieces``; equal grams must be neighbours."""
    letters, ends, begins = [], [], []
    grams = np.cumsum(np.r_[True, pieces["key"][1:] != pieces["key"][:-1]]).tolist()
    for i, (gram, at, text) in enumerate(zip(grams, pieces["at"].tolist(), texts, strict=True)):
        begins.append(len(letters))
        letters += text[:at]
        letters.append(255 + gram)
        letters += text[at + GRAM:]
        ends.append(len(letters))
        letters.append(-1 - i)
    order, letters_ = np.array(suffix_array(letters, ends)), np.array(letters)
    same = np.arange(1, len(order))
    for i in range(SHARED):
        same = same[letters_[order[same] + i] == letters_[order[same - 1] + i]]
    new = np.ones(len(order), bool)
    new[same] = False
    group, equal = np.cumsum(new), np.zeros(len(order), bool)
    equal[same] = equal[same - 1] = True
    at, group = order[equal], group[equal]
    piece = np.searchsorted(begins, at, side="right") - 1
    start = pieces["start"][piece] + (at - np.array(begins)[piece])
    by_place = np.lexsort([start, pieces["version"][piece], pieces["doc"][piece], group])
    later = by_place[1:][group[by_place[1:]] == group[by_place[:-1]]]
    # Neighbouring windows make one span.
    later = later[np.argsort(at[later])]
    at, piece, start = at[later], piece[later], start[later]
    first = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(piece) != 0)][:len(at)])
    return _spans(pieces[piece[first]], start[first], np.diff(np.r_[first, len(at)]))


def _hashed_pieces(docs: DataFrame, n: int) -> DataFrame:
    """The pieces of (id, version, text) for the tasks that compare them, and spans already known to go."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged(batches):
            ids, versions = (batch.column(c).to_numpy() for c in ("id", "version"))
            texts = [t.as_buffer().to_pybytes() for t in batch.column("text")]
            found, at, held = [], 0, 0
            for i, text in enumerate([*texts, None]):
                if text is None or held and held + len(text) > 1_000_000:
                    rows, of = cut(texts[at:i])
                    rows["doc"], rows["version"] = ids[at + of], versions[at + of]
                    found.append(rows)
                    at, held = i, 0
                held += len(text or b"")
            rows, gone = _first_of_each(np.concatenate([np.zeros(0, PIECE), *found]))
            yield from _dealt("piece", rows, "key", n)
            yield from _dealt("gone", gone, "doc", n)

    return docs.mapInArrow(send, PACKED)


def _compared(packed: DataFrame, n: int) -> DataFrame:
    """What the pieces that meet in a task lose (``gone``), and those whose texts must be compared (``open``, ``crowded``)."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sorted_ = [np.zeros(0, PIECE)], []
        for batch in batches:
            for i, kind in enumerate(batch.column("kind").to_pylist()):
                if kind == "gone":
                    yield batch.slice(i, 1)
                    continue
                rows = _unpack(batch.column("rows")[i].as_py(), PIECE)
                if kind == "piece":
                    held.append(rows)
                else:
                    text, size = zstandard.decompress(batch.column("texts")[i].as_py()), rows["n"].astype(np.int64) + WINDOW - 1
                    cuts = np.cumsum(np.r_[0, size]).tolist()
                    sorted_ += zip(rows, [text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], strict=True)
        rows, gone = _first_of_each(_shared_keys(np.concatenate(held)))
        yield from _dealt("gone", gone, "doc", n)
        key = rows["key"]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
        contents = np.repeat(np.diff(np.r_[first, len(key)]), np.diff(np.r_[first, len(key)]))
        yield from _dealt("open", rows[(contents > 1) & (contents <= MAX_PIECES)], "doc", n)
        yield from _dealt("crowded", rows[contents > MAX_PIECES], "doc", n)

        # Equal rows with one id have sent the same pieces.
        sorted_ = sorted({tuple(p)[:5]: (p, t) for p, t in sorted_}.values(), key=lambda x: int(x[0]["key"]))
        start, letters = 0, 0
        for i in range(1, len(sorted_) + 1):
            letters += len(sorted_[i - 1][1]) - GRAM + 2
            if i == len(sorted_) or letters > SORTED_TOGETHER and sorted_[i][0]["key"] != sorted_[i - 1][0]["key"]:
                part = sorted_[start:i]
                yield from _dealt("gone", repeated_windows(np.array([p for p, _ in part], PIECE), [t for _, t in part]), "doc", n)
                start, letters = i, 0

    return packed.repartition(n, "part").mapInArrow(meet, PACKED)


def _by_document(packed: DataFrame, kind: np.dtype, n: int) -> DataFrame:
    """(id, version, kind, rows): the packed rows of each document, overlapping spans united."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        for batch in batches:
            for name, rows in zip(batch.column("kind").to_pylist(), batch.column("rows").to_pylist(), strict=True):
                held.setdefault(name, []).append(_unpack(rows, kind))
        for name, parts in held.items():
            rows = np.concatenate(parts)  # never empty: a block has rows
            rows = rows[np.lexsort([rows[k] for k in ("start", "version", "doc")])]
            new = np.r_[True, (rows["doc"][1:] != rows["doc"][:-1]) | (rows["version"][1:] != rows["version"][:-1])]
            if kind is SPAN:
                reach = np.maximum.accumulate(rows["end"] + (np.cumsum(new) << 33)) & ((1 << 33) - 1)
                begins = new | np.r_[True, rows["start"][1:] > reach[:-1]]
                at = np.flatnonzero(begins)
                rows, new = rows[at], new[at]
                rows["end"] = reach[np.r_[at[1:], len(reach)] - 1]
            cuts = [*np.flatnonzero(new).tolist(), len(rows)]
            yield pa.record_batch([
                pa.array(rows["doc"][cuts[:-1]]), pa.array(rows["version"][cuts[:-1]]), pa.array([name] * (len(cuts) - 1)),
                pa.array([rows[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                names=["id", "version", "kind", "rows"])

    return packed.select("kind", "part", "rows").repartition(n, "part").mapInArrow(
        gather, "id long, version long, kind string, rows binary")


def _small(df: DataFrame) -> DataFrame:
    """``df``, which is stored, to be sent to all executors if its packed rows take few bytes."""
    held = df.agg(F.sum(F.length("rows") + 40)).first()[0] or 0
    return F.broadcast(df) if held <= BROADCAST_BYTES else df


def _texts_to_compare(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """The bytes of the ``wanted`` pieces, by gram; of crowded grams, the hash of each window."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged(batches):
            pieces, texts, windows = [np.zeros(0, PIECE)], [], [np.zeros(0, PIECE)]
            for kind, packed, text in zip(batch.column("kind").to_pylist(), batch.column("rows").to_pylist(), batch.column("text"), strict=True):
                rows, text = np.frombuffer(packed, PIECE), text.as_buffer().to_pybytes()
                if kind == "open":
                    pieces.append(rows)
                    texts += [text[a:a + n_ + WINDOW - 1] for a, n_ in zip(rows["start"].tolist(), rows["n"].tolist(), strict=True)]
                else:
                    of = np.repeat(np.arange(len(rows)), rows["n"])
                    start = rows["start"][of] + np.arange(len(of)) - (np.cumsum(rows["n"], dtype=np.int64) - rows["n"])[of]
                    each = rows[of]
                    each["start"], each["n"], each["at"] = start, 1, 0
                    each["key"] = each["content"] = _Hashes(np.frombuffer(text, np.uint8)).of(start, start + WINDOW)
                    windows.append(each)
            yield from _dealt("text", np.concatenate(pieces), "key", n, texts)
            yield from _dealt("piece", np.concatenate(windows), "key", n)

    return docs.join(_small(wanted), ["id", "version"]).select("text", "kind", "rows").mapInArrow(fetch, PACKED)


def _addressed(docs: DataFrame, text: str, id_: str, version: str) -> DataFrame:
    """``docs`` with an id, NULL after all others, and a version that tells texts with a repeated id apart."""
    rows = docs.withColumn(id_, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    repeated = materialize(rows.groupBy(id_).count().filter("count > 1").select(id_, F.lit(True).alias(version)))
    if repeated.isEmpty():
        return rows.withColumn(version, F.lit(0).cast("long"))
    return rows.join(repeated, id_, "left").withColumn(
        version, F.when(F.col(version), F.xxhash64(F.coalesce(F.col(text), F.lit("")))).otherwise(F.lit(0).cast("long")))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, version, rows): the byte spans that each document of (id, version, text) loses, packed as ``SPAN``."""
    spark = docs.sparkSession
    n = shuffle_partitions(spark)
    first = materialize(_compared(_hashed_pieces(docs, n), n))
    release_finished(spark)
    wanted = materialize(_by_document(first.filter("kind != 'gone'"), PIECE, n))
    second = _compared(_texts_to_compare(docs, wanted, n), n)
    gone = first.filter("kind = 'gone'").unionByName(second)
    spans = materialize(_by_document(gone, SPAN, n).drop("kind"))
    release_finished(spark)
    return spans


def without_repeats(docs: DataFrame, text: str = "text", name: str = "kept") -> DataFrame:
    """``docs`` with what is left of ``text``, as bytes, in ``name``, and ``n_removed`` and ``n_spans``.

    A byte goes if a window of ``WINDOW`` bytes over it also starts earlier: in a document
    with a smaller id, or before in the same one.  Windows never span documents and
    are judged on the texts as they come in.  What is left may begin or end within a
    character.  A NULL text counts as empty.  A NULL doc_id comes after all others;
    different texts with one id are ordered by their hashes, and rows that are equal in both get the
    same result.  All rows stay; columns with the names of the new ones are replaced.
    """
    id_, version, rows_ = (free_name(docs, f"span_{c}") for c in ("id", "version", "rows"))
    kept = [c for c in docs.columns if c not in (name, "n_removed", "n_spans")]
    addressed = _addressed(docs, text, id_, version)
    spans = repeated_spans(addressed.select(F.col(id_).alias("id"), F.col(version).alias("version"),
                                            F.coalesce(F.col(text), F.lit("")).alias("text")))
    rows = addressed.join(_small(spans).select(F.col("id").alias(id_), F.col("version").alias(version), F.col("rows").alias(rows_)),
                          [id_, version], "left").select(*[f"`{c}`" for c in kept], rows_)
    schema = (rows.drop(rows_).withColumn(name, F.lit(None).cast("binary"))
              .withColumns({c: F.lit(None).cast("long") for c in ("n_removed", "n_spans")}).schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged(batches, text):
            left, removed, counts = [], [], []
            for value, packed in zip(batch.column(text), batch.column(rows_).to_pylist(), strict=True):
                value = value.as_buffer().to_pybytes() if value.is_valid else b""
                gone = np.frombuffer(packed or b"", SPAN)
                start, end = gone["start"].tolist(), gone["end"].tolist()
                left.append(b"".join([value[a:b] for a, b in zip([0, *end], [*start, len(value)], strict=True)]))
                removed.append(len(value) - len(left[-1]))
                counts.append(len(gone))
            yield pa.record_batch([*batch.select(kept).columns, pa.array(left, pa.binary()), pa.array(removed, pa.int64()),
                                   pa.array(counts, pa.int64())], names=[*kept, name, "n_removed", "n_spans"])

    return rows.mapInArrow(apply, schema)
