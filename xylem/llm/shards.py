"""Token shards: raw token ids with a minimal perfect hash index.

A shard is a pair of files.  ``NAME.ids`` holds the ids of its documents one
after another, as little-endian unsigned integers of 16 bits, or of 32 where the
vocabulary needs them.  ``NAME.npz`` holds their width, the document ids in order and
an index from a document to its place.

The index is a minimal perfect hash: keys are hashed into a bit array, those
that meet another key go on to the next, smaller one, and a key's number is
the count of set bits before its own.  Under that number stand a 32-bit
fingerprint of the key, which tells strangers apart, and the document's
offset and length.  A lookup so takes constant time, whatever the shard's size.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from xylem.llm.arrow import pieces
from xylem.llm.common import shuffle_partitions
from xylem.llm.shingles import mix
from xylem.session import materialize

#: Appended to each document.
END_ID = 1
#: Words whose ids a worker remembers before it starts anew.
MAX_KNOWN = 1_000_000
#: Stands for a NULL document id in a shard.
NO_ID = -(2**63)
_LEVELS = 64


def _keys(doc: np.ndarray, copy: np.ndarray) -> np.ndarray:
    return mix(mix(doc.astype(np.int64).view(np.uint64)) + copy.astype(np.uint64))


def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ mix(np.full(1, level + 1, np.uint64))) % np.uint64(size)).astype(np.int64)


@dataclass
class ShardIndex:
    """Place of each document of a shard; ``copy`` numbers the rows that share an id."""

    sizes: np.ndarray
    bits: np.ndarray
    before: np.ndarray
    prints: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, doc: np.ndarray, copy: np.ndarray, lengths: np.ndarray) -> ShardIndex:
        keys, left, sizes, parts = _keys(doc, copy), np.arange(len(doc)), [], []
        while len(left):
            if len(sizes) == _LEVELS:
                raise ValueError("two documents of a shard have the same 64-bit key")
            size = max(64, -(-2 * len(left) // 64) * 64)
            slot = _slot(keys[left], len(sizes), size)
            alone = np.bincount(slot, minlength=size) == 1
            sizes.append(size)
            parts.append(alone)
            left = left[~alone[slot]]
        bits = np.packbits(np.concatenate([*parts, np.zeros(0, bool)]), bitorder="little").view(np.uint64)
        counts = np.bitwise_count(bits).astype(np.int64)
        index = cls(np.array(sizes, np.int64), bits, np.cumsum(counts) - counts, *[np.zeros(0, np.int64)] * 3)
        number = index.numbers(keys)
        offsets = np.cumsum(lengths) - lengths
        index.prints = np.empty(len(doc), np.uint32)
        index.offsets, index.lengths = np.empty(len(doc), np.int64), np.empty(len(doc), np.int64)
        index.prints[number] = (keys >> np.uint64(32)).astype(np.uint32)
        index.offsets[number], index.lengths[number] = offsets, lengths
        return index

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, -1 for most keys that the shard doesn't hold."""
        out, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = base + _slot(keys[left], level, size)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (self.before[at >> 6] + below)[hit]
            left, base = left[~hit], base + size
        return out

    def lookup(self, doc: np.ndarray, copy: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(offset, length) in ids of each document; -1 and 0 for ids that the shard doesn't hold."""
        keys = _keys(doc, np.zeros(len(doc), np.int64) if copy is None else copy)
        number = self.numbers(keys)
        known = number >= 0
        known[known] = self.prints[number[known]] == (keys[known] >> np.uint64(32)).astype(np.uint32)
        offsets, lengths = np.full(len(doc), -1, np.int64), np.zeros(len(doc), np.int64)
        offsets[known], lengths[known] = self.offsets[number[known]], self.lengths[number[known]]
        return offsets, lengths


def copies(doc: np.ndarray) -> np.ndarray:
    """Number of each row among neighbours with the same id, from 0."""
    index = np.arange(len(doc))
    new = np.r_[True, doc[1:] != doc[:-1]][:len(doc)]
    return index - np.maximum.accumulate(np.where(new, index, 0))


def id_type(vocabulary: int) -> np.dtype:
    """The narrowest type for the ids of a vocabulary."""
    return np.dtype("<u2" if vocabulary <= 2**16 else "<u4")


class WordEncoder:
    """A tokenizer that encodes each distinct word once.

    For tokenizers that drop white space: a text's ids are those of its
    words, cut at spaces and line ends, one after another.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[str, bytes] = {"": b""}
        self.kind = id_type(self.tokenizer.get_vocab_size())

    def learn(self, words: list[str], together: int = 100) -> None:
        for i in range(0, len(words), together):
            part = words[i:i + together]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids = np.array(found.ids, self.kind)
            begins = np.cumsum([0, *(len(w) + 1 for w in part)])
            owner = np.searchsorted([a for a, _ in found.offsets], begins)
            raw, cuts = ids.tobytes(), (ids.itemsize * owner).tolist()
            self.known.update((w, raw[a:b]) for w, a, b in zip(part, cuts[:-1], cuts[1:], strict=True))

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > MAX_KNOWN:
            self.known = {"": b""}
        self.learn(list(set().union(*split) - self.known.keys()))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and file."""
    return WordEncoder(path)


def write_token_shards(docs: DataFrame, tokenizer: str, out_dir: str, text: str = "text",
                       end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` as token shards under ``out_dir``, in ascending order of doc_id.

    ``tokenizer`` is the path of a word-level-split BPE file that every machine
    has; ``out_dir`` is a shared folder by path or URI.  Returns the list of
    shards (name, first, last, n_docs, n_ids), which readers need: a task
    that runs twice writes two pairs of files, and only one pair is listed.
    NULL texts count as empty and hold only the end id.  A NULL doc_id comes
    first; rows with the same id are ordered by text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        end = np.array([end_id], encoder.kind).tobytes()
        store, folder = fs.FileSystem.from_uri(out_dir)
        name, docs_seen, lengths = uuid.uuid4().hex, [], []
        stream = None
        for batch in pieces(batches):
            if stream is None:
                store.create_dir(folder, recursive=True)
                stream = store.open_output_stream(f"{folder}/{name}.ids")
            for ids in encoder.encode_batch(batch.column("text").to_pylist()):
                stream.write(ids)
                stream.write(end)
                lengths.append(len(ids) // len(end) + 1)
            docs_seen.append(batch.column("id").to_numpy())
        if stream is None:
            return
        stream.close()
        doc, sizes = np.concatenate(docs_seen), np.array(lengths, np.int64)
        held = io.BytesIO()
        np.savez(held, width=len(end), doc=doc, **vars(ShardIndex.build(doc, copies(doc), sizes)))
        with store.open_output_stream(f"{folder}/{name}.npz") as file:
            file.write(held.getvalue())
        yield pa.record_batch([pa.array([x]) for x in (name, int(doc[0]), int(doc[-1]), len(doc), int(sizes.sum()))],
                              names=["name", "first", "last", "n_docs", "n_ids"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    return materialize(rows.repartitionByRange(shuffle_partitions(docs.sparkSession), "id")
                       .sortWithinPartitions("id", "text")
                       .mapInArrow(write, "name string, first long, last long, n_docs long, n_ids long"))


class Shard:
    """A shard opened for reading by document id."""

    def __init__(self, out_dir: str, name: str):
        self.store, folder = fs.FileSystem.from_uri(out_dir)
        with self.store.open_input_file(f"{folder}/{name}.npz") as file:
            held = dict(np.load(io.BytesIO(file.read())))
        self.doc, self.width = held.pop("doc"), int(held.pop("width"))
        self.index = ShardIndex(**held)
        self.ids = self.store.open_input_file(f"{folder}/{name}.ids")

    def read(self, offset: int, length: int) -> np.ndarray:
        """``length`` ids from the place ``offset`` on, as 32-bit integers."""
        self.ids.seek(self.width * offset)
        return np.frombuffer(self.ids.read(self.width * length), f"<u{self.width}").astype("<u4")

    def ids_of(self, doc_id: int, copy: int = 0) -> np.ndarray | None:
        """Token ids of a document, None if the shard doesn't hold it."""
        (offset,), (length,) = self.index.lookup(np.array([doc_id]), np.array([copy]))
        return None if offset < 0 else self.read(int(offset), int(length))


def read_token_shards(shards: DataFrame, out_dir: str) -> DataFrame:
    """Every document of the listed shards: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it.  Documents are
    found through the index and their ids read from the payload.
    """
    spark = shards.sparkSession
    listed, start = [], 0
    for row in sorted(shards.collect(), key=lambda r: r["first"]):  # one row per shard
        listed.append((row["name"], start))
        start += row["n_ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                shard = Shard(out_dir, name)
                offsets, lengths = shard.index.lookup(shard.doc, copies(shard.doc))
                sums = [zlib.crc32(shard.read(a, n)) for a, n in zip(offsets.tolist(), lengths.tolist(), strict=True)]
                yield pa.record_batch([
                    pa.array(shard.doc, mask=shard.doc == NO_ID), pa.array(base + offsets), pa.array(lengths),
                    pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    table = spark.createDataFrame(listed, "name string, start long").repartition(max(1, len(listed)))
    return table.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
