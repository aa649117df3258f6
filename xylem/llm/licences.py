"""Licence scans with a positional index of rare words.

A template is a known licence phrase.  The rarest words in the corpus of its
first mandatory phrase are its anchors; where they stand in a text at the distances they have in
the template, the template is laid over the text and compared word by word.
It counts if its first mandatory phrase stands there exactly and the others
stand near their places; all other words may differ and only set the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.llm.arrow import pieces

#: ASCII letters and digits, and everything beyond ASCII, in lower-case UTF-8.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+").findall
#: Rare words of a template that are looked up.
ANCHORS = 3
#: Words by which a further mandatory phrase may be off its place: notices add and leave out words.
MAX_SHIFT = 8


@dataclass(frozen=True)
class Template:
    """A licence phrase and the parts of it that must stand in a text word for word."""

    label: str
    phrase: str
    mandatory: tuple[str, ...] = ()


#: Phrases that count wherever they stand.
BASE = (
    Template("cc-by", "cc by", ("cc by",)),
    Template("gpl", "general public license", ("general public license",)),
    Template("reserved", "all rights reserved", ("all rights reserved",)),
)

#: Notices by which works commonly name their licence.
NOTICES = (
    Template("mit", "released under the mit license", ("mit license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files", ("permission is hereby granted", "free of charge")),
    Template("apache", "licensed under the apache license version 2 0", ("apache license",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             ("redistribution and use", "source and binary forms")),
    Template("mpl", "subject to the terms of the mozilla public license", ("mozilla public license",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
                    "fee is hereby granted", ("permission to use copy modify", "with or without fee")),
    Template("cc0", "to the extent possible under law the author has waived all copyright and related or "
                    "neighboring rights", ("waived all copyright",)),
)


@dataclass
class Index:
    """Templates by anchor word: word -> (template number, the word's place in it)."""

    templates: tuple[Template, ...]
    words: list[list[bytes]] = field(default_factory=list)
    fixed: list[list[tuple[int, bytes]]] = field(default_factory=list)
    near: list[list[tuple[int, list[bytes]]]] = field(default_factory=list)
    anchors: dict[bytes, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))
    needed: list[int] = field(default_factory=list)


def build_index(templates: tuple[Template, ...], idf: dict[bytes, float]) -> Index:
    """Anchor each template at the words of highest ``idf`` of its first mandatory phrase.

    These words are in every true match, so no match can be missed.
    """
    index = Index(templates)
    for number, template in enumerate(templates):
        words = template.phrase.encode().split()
        parts = []
        for phrase in template.mandatory:
            part = phrase.encode().split()
            parts.append((next(i for i in range(len(words)) if words[i:i + len(part)] == part), part))
        fixed = [(at + i, w) for at, part in parts[:1] for i, w in enumerate(part)]
        index.words.append(words)
        index.fixed.append(fixed)
        index.near.append(parts[1:])
        rare = sorted(fixed, key=lambda x: (-idf.get(x[1], math.inf), x[0]))[:ANCHORS]
        for place, word in rare:
            index.anchors[word].append((number, place))
        index.needed.append(len(rare))
    return index


def _stands_near(words: list[bytes], at: int, part: list[bytes]) -> bool:
    """Whether ``part`` stands in ``words`` at most ``MAX_SHIFT`` words from ``at``."""
    return any(words[i:i + len(part)] == part for i in range(max(0, at - MAX_SHIFT), at + MAX_SHIFT + 1))


def find(index: Index, words: list[bytes]) -> list[tuple[int, int, float]]:
    """Matches as (start, template number, share of its words in place), by start."""
    anchors = index.anchors
    votes: Counter = Counter()
    for at in [i for i, w in enumerate(words) if w in anchors]:
        for number, place in anchors[words[at]]:
            votes[(at - place, number)] += 1
    out = []
    for (start, number), n in votes.items():
        # A notice may begin before the text does; its mandatory words can't.
        if n == index.needed[number] and all(
                0 <= start + i < len(words) and words[start + i] == w for i, w in index.fixed[number]) and all(
                _stands_near(words, start + i, part) for i, part in index.near[number]):
            template = index.words[number]
            same = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(template))
            out.append((start, number, same / len(template)))
    return sorted(out)


def _split(texts: pa.Array) -> Iterator[list[bytes]]:
    # bytes.lower() changes A-Z only.
    return (WORDS(t.as_buffer().to_pybytes().lower()) if t.is_valid else [] for t in texts)


def word_idf(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> dict[bytes, float]:
    """Inverse document frequency over all of ``docs`` of each word in ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        rows = 0
        for batch in pieces(batches):
            rows += batch.num_rows
            for words in _split(batch.column(0)):
                found.update(vocabulary.intersection(words))
        yield pa.record_batch([pa.array([b"", *found], pa.binary()), pa.array([rows, *found.values()], pa.int64())],
                              names=["word", "n"])

    counts = {bytes(r["word"]): r["n"] for r in
              docs.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect()}  # no more rows than the vocabulary has words
    total = counts.pop(b"", 0)
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) for w in vocabulary}


def scan_licences(docs: DataFrame, text: str = "text", base: tuple[Template, ...] = BASE,
                  notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Licence phrases of each document.

    Returns doc_id, n_words, n_base (places of ``base`` phrases), first_word
    and last_word (the least and greatest start of these, NULL if none),
    base_labels and labels (distinct, sorted, comma-joined; the latter with
    the notices), and score, the best share of a found template's words in place.
    NULL and empty texts have no words and score 0; repeated rows get a row each.
    """
    templates = (*base, *notices)
    index = build_index(templates, word_idf(docs, {w for t in templates for w in t.phrase.encode().split()}, text))
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, "
              "last_word long, base_labels string, labels string, score double")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for words in _split(batch.column("text")):
                found = find(index, words)
                at = [start for start, number, _ in found if number < len(base)]
                labels = [{templates[n].label for _, n, _ in found if n < top} for top in (len(base), len(templates))]
                rows.append((len(words), len(at), min(at, default=None), max(at, default=None),
                             *(",".join(sorted(x)) for x in labels), max((s for *_, s in found), default=0.0)))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(scan, schema)
