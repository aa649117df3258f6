"""Ranked search against scoring every document for every query."""

import gc
import math
import random
import re
import weakref
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from xylem.llm import lexical

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(items, docs, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score:
                scores.append((-score, i is None, i))
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "日本", "ÀB", "x9"]
    text = lambda n: draw.choice(" ,-\n").join(draw.choices(words, weights=range(1, 65), k=n))
    docs = [(i, text(draw.randint(0, 40))) for i in range(300)]
    # Ties, repeated rows and ids, missing values, a long text.
    docs += [(1000 + i, "tied words here") for i in range(15)] + [(7, "rare TIED"), (7, "rare TIED"), (None, "rare tied"), (None, None),
                                                                 (400, ""), (401, "--- \n"), (402, "w3 long " * 20_000)]
    items = [(i, text(12)) for i in range(40)] + [(50, "Tied"), (51, None), (52, ""), (53, "nowhere"), (54, "rare"), (54, "rare"), (None, "w1 w2")]
    return items, docs


@pytest.mark.parametrize("together", [10_000, 17])
def test_ranks_are_those_of_all_pairs(spark, texts, together, monkeypatch):
    monkeypatch.setattr(lexical, "ITEMS_TOGETHER", together)
    monkeypatch.setattr(lexical, "FIRST_DOCS", 50)
    items, docs = texts
    found = lexical.best_documents(spark.createDataFrame(items, "item_id long, text string"),
                                   spark.createDataFrame(docs, "doc_id long, text string")
                                   .withColumn("score", F.lit("x")).repartition(3))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(items, docs)


def test_empty_tables(spark, texts):
    items = spark.createDataFrame(texts[0], "item_id long, text string")
    docs = spark.createDataFrame(texts[1], "doc_id long, text string")
    assert lexical.best_documents(items.limit(0), docs).isEmpty()
    assert lexical.best_documents(items, docs.limit(0)).isEmpty()
    assert lexical.best_documents(items, docs.filter("doc_id = 401")).isEmpty()


def test_bounds_prune_most_pairs(texts):
    queries = lexical.Queries([f"topic{i % 20} word{i}" for i in range(200)])
    docs = np.zeros((480, len(queries.column)))
    for i, row in enumerate(docs):
        row[queries.column[b"topic%d" % (i % 20)]] = 1000 + i
    best, offered = lexical.Best(200, 2, np.zeros(200)), []
    best.offer = lambda q, scores, ids: (offered.append(len(ids)), lexical.Best.offer(best, q, scores, ids))
    queries.search(docs, np.arange(480), best)
    assert sum(offered) < 200 * 480 / 4
    assert best.found[0] == sorted((-1000 - i, i) for i in range(480) if i % 20 == queries.order[0] % 20)[:2]


def test_a_search_keeps_no_vectors():
    queries = lexical.Queries([f"w{i} w{i + 1}" for i in range(100)])
    docs = np.tile(np.eye(len(queries.column)), (3, 1))
    kept = weakref.ref(docs)
    gc.disable()
    try:
        queries.search(docs, np.arange(len(docs)), lexical.Best(100, 10, np.zeros(100)))
        del docs
        assert kept() is None
    finally:
        gc.enable()
