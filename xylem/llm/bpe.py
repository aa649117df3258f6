"""Byte-level BPE over the distinct words of a partition.

Merging word by word looks the same pairs up again and again.  Here all
distinct words of a piece of a partition lie in one array, and an index
maps each pair of neighbouring tokens to every place where it occurs.  The
ranks that occur are applied in ascending order, each to all its places at
once, and only the pairs beside a merge are entered anew.  A token is made by
one merge alone, so pairs holding it always rank higher, and one pass in
rank order gives each word the tokens that merging it alone would give.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.llm.arrow import merged, release_unused

#: How this kind of tokenizer splits text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space before anything but white space always begins a word, so texts can be cut there first.
CUT = re.compile(r" (?=\S)")
OTHER_SPACE = re.compile(r" \s")
#: Bytes of cuttings and their ids that a worker remembers before it starts anew.
KNOWN_BYTES = 60_000_000
#: Bytes that a remembered cutting takes besides its text and ids.
ENTRY_BYTES = 180
#: Bytes of text that are encoded at once; their cuttings and pairs take many times as much memory.
ENCODED_TOGETHER = 2_000_000
#: Words that are merged at once; each of their letters takes up to a hundred bytes meanwhile.
WORDS_TOGETHER = 60_000
#: Letters whose pairs are indexed at once.
ENTERED_TOGETHER = 100_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary, and its byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairIndexBpe:
    """Encoder and decoder for a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.size = len(self.bytes_of)
        self.of_byte = np.full(256, -1, np.int32)
        for letter, b in letters.items():
            self.of_byte[b] = vocab[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        codes = self.left * self.size + self.right
        self.rank_order = np.argsort(codes)
        self.codes = codes[self.rank_order]
        special = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.split_special = regex.compile(f"({special})") if special else None
        self.find_words = regex.compile(WORDS).findall
        self.forget()

    def forget(self) -> None:
        """Drop the remembered ids of cuttings, by cutting; one at a text's start is a 1-tuple."""
        self.known: dict[str | tuple[str], bytes] = {}
        self.held = 0

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where it never merges."""
        code = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where((self.codes[at] == code) & (left >= 0) & (right >= 0), self.rank_order[at], -1)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
        token = self.of_byte[text]
        ends = np.cumsum(lengths + 1)  # the gap after each word; one more lies before the first
        token[0], token[ends] = -1, -1
        after = np.arange(1, len(token) + 1, dtype=np.int32)
        before = np.arange(-1, len(token) - 1, dtype=np.int32)
        places: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Index the pairs that start at ``at``."""
            found = self.ranks(token[at], token[after[at]])
            at, found = at[found >= 0], found[found >= 0]
            if not len(at):
                return
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for rank, group in zip(found[np.r_[0, cuts]].tolist(), np.split(at, cuts), strict=True):
                if rank in places:
                    places[rank].append(group)
                else:
                    places[rank] = [group]
                    heapq.heappush(queue, rank)

        for i in range(0, len(token) - 1, ENTERED_TOGETHER):
            enter(np.arange(i, min(i + ENTERED_TOGETHER, len(token) - 1), dtype=np.int32))
        while queue:
            rank = heapq.heappop(queue)
            groups = places.pop(rank)
            at = np.sort(np.concatenate(groups))
            at = at[np.r_[True, at[1:] != at[:-1]]]  # a pair between two merges was entered by both
            left, right = self.left[rank], self.right[rank]
            at = at[(token[at] == left) & (token[after[at]] == right)]
            if left == right and len(at) > 1:
                # In a row of equal tokens, every other pair merges, from the left.
                chained = np.r_[False, after[at[:-1]] == at[1:]]
                index = np.arange(len(at))
                start = np.maximum.accumulate(np.where(chained, 0, index))
                at = at[(index - start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone] = self.made[rank], -2
            after[at] = after[gone]
            before[after[at]] = at
            enter(np.concatenate([before[at], at]))
        alive = token >= 0
        counts = np.cumsum(alive)[ends]
        raw, bounds = token[alive].astype("<u4").tobytes(), (4 * np.r_[0, counts]).tolist()
        return [raw[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def cuttings(self, text: str) -> list[str | tuple[str]]:
        """``text`` cut before words, without the spaces at the cuts; a special token stands alone."""
        parts = [text]
        if self.split_special is not None and any(t in text for t in self.special):
            parts = self.split_special.split(text)
        out: list[str | tuple[str]] = []
        for part in parts:
            # Without double spaces the plain split, which is faster, cuts at the same places.
            first, *rest = CUT.split(part) if OTHER_SPACE.search(part) else part.split(" ")
            out.append((first,))
            out += rest
        return out

    def learn(self, cuttings: list[str | tuple[str]]) -> None:
        """Encode new cuttings and remember their ids."""
        split = [([] if c[0] in self.special else self.find_words(c[0])) if isinstance(c, tuple)
                 else self.find_words(f" {c}") for c in cuttings]
        words, ids = list(set().union(*split)), {}
        for i in range(0, len(words), WORDS_TOGETHER):
            some = words[i:i + WORDS_TOGETHER]
            ids |= zip(some, self.encode_words([w.encode() for w in some]), strict=True)
        for cutting, found in zip(cuttings, split, strict=True):
            self.known[cutting] = packed = b"".join([ids[w] for w in found])
            self.held += len(packed) + len(cutting if isinstance(cutting, str) else cutting[0]) + ENTRY_BYTES
        for token, i in self.special.items():
            self.known[(token,)] = np.array([i], "<u4").tobytes()

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text, as little-endian 32-bit integers.

        Texts are cut twice, which is fast: the cuttings of all of them take many times the memory of the texts.
        """
        if self.held > KNOWN_BYTES:
            self.forget()
        new: set[str | tuple[str]] = set()
        for text in texts:
            new.update(c for c in self.cuttings(text) if c not in self.known)
        waiting = list(new)
        del new
        while waiting:
            self.learn(waiting[-WORDS_TOGETHER:])
            del waiting[-WORDS_TOGETHER:]
            release_unused()  # merging leaves many times the memory of the words behind
        for text in texts:
            yield b"".join(map(self.known.__getitem__, self.cuttings(text)))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> PairIndexBpe:
    """One encoder per Python worker and file."""
    return PairIndexBpe(path)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``ids``, packed as little-endian 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE file that every machine
    has.  Special tokens written out in a text become their ids.  NULL texts
    count as empty and get no ids; a column named ``ids`` is replaced.
    """
    kept = [c for c in docs.columns if c != ids]
    schema = docs.select(*[f"`{c}`" for c in kept]).withColumn(ids, F.lit(b"")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer)
        for batch in merged(batches, text, ENCODED_TOGETHER):
            found = list(bpe.encode_batch([t or "" for t in batch.column(text).to_pylist()]))
            yield pa.record_batch([*batch.columns, pa.array(found, pa.binary())], names=[*kept, ids])
        bpe.forget()  # the worker may wait long for its next task, or get one of another kind

    return docs.select(*[f"`{c}`" for c in kept]).mapInArrow(encode, schema)


def round_trip(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Encode and decode each text: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    ``ids_sha256`` is taken over the decimal ids joined by commas,
    ``decoded_sha256`` over the decoded text in UTF-8.  NULL texts count as
    empty; repeated rows get a row each.
    """

    # In one step: two would run two Python workers in each task, each with its own vocabulary.
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer)
        decimal = [str(i) for i in range(bpe.size)]
        for batch in merged(batches, "text", ENCODED_TOGETHER):
            sizes, of_ids, of_text = [], [], []
            for packed in bpe.encode_batch([t or "" for t in batch.column("text").to_pylist()]):
                ids = np.frombuffer(packed, "<u4").tolist()
                sizes.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                of_text.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()),
                                   pa.array(of_text, pa.string())],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(
        digests, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                 "n_tokens long, ids_sha256 string, decoded_sha256 string")
