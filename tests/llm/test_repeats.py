"""Removal of repeated passages against a search of all windows, and the suffix sort below it."""

import random

import pytest
from pyspark.sql import functions as F

from xylem.llm import repeats
from xylem.llm.suffixes import suffix_array


def test_suffix_order():
    draw = random.Random(2)
    for _ in range(400):
        letters, ends = [], []
        for text in range(draw.randint(1, 4)):
            letters += [draw.randint(1, draw.choice([1, 2, 20])) for _ in range(draw.randint(0, 40))]
            ends.append(len(letters))
            letters.append(-text)
        assert suffix_array(letters, ends) == sorted(range(len(letters)), key=lambda i: letters[i:])


def expected(docs):
    """(id, removed bytes, spans, what is left) of each (id, text); ids are unique."""
    seen, out = set(), []
    for i, text in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - 99):
            window = data[a:a + 100]
            if window in seen:
                gone[a:a + 100] = b"\1" * 100
            seen.add(window)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    prose = lambda n: " ".join(draw.choice(["to", "the", "é", "日本", "over", "under", "x", "passages"]) + str(draw.randint(0, 99)) for _ in range(n))
    passage, long = prose(45), prose(200)
    docs = [(i, prose(10) + passage[draw.randint(0, 90):] + prose(8)) for i in range(60)]
    for i in range(60, 100):  # near copies
        copy = list(long)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(len(copy))] = draw.choice("äb ")
        docs.append((i, "".join(copy)))
    return docs + [(100, "-" * 500), (101, "ab" * 130 + "c" + "ab" * 130), (102, None), (103, ""), (104, "=" * 99), (105, "=" * 99), (106, "=" * 100),
                   (107, "\0" * 150), (-5, long), (None, long[40:]), (108, "x" + long * 3)]


@pytest.mark.parametrize(("most", "small"), [(2_000, 50_000_000), (3, 0)])
def test_bytes_left_are_those_of_a_full_search(spark, texts, most, small, monkeypatch):
    monkeypatch.setattr(repeats, "BROADCAST_BYTES", small)
    monkeypatch.setattr(repeats, "MAX_PIECES", most)
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("id", "version", "rows", "kept")})
    found = repeats.without_repeats(docs.repartition(5))
    assert found.columns == ["doc_id", "text", "id", "version", "rows", "kept", "n_removed", "n_spans"]
    assert sorted(((r["doc_id"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found.collect()), key=str) == expected(texts)


def test_repeated_ids_and_rows(spark):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(60))
    rows = [(1, text), (1, text), (1, text + "!"), (2, text), (None, text), (None, text)]
    found = [(r["doc_id"], r["n_removed"]) for r in
             repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    gone = len(text)
    # One of the two texts with id 1 is the first, and both of its rows if it has two.
    assert sorted(found, key=str) in ([(1, 0), (1, 0), (1, gone), (2, gone), (None, gone), (None, gone)],
                                      [(1, 0), (1, gone), (1, gone), (2, gone), (None, gone), (None, gone)])
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
