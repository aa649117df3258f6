"""Runs found by joining suffix classes against a search of every period."""

import random

import numpy as np
from pyspark.sql import functions as F

from xylem.llm.periodic import find_runs, with_runs


def search(words):
    out = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length, run = j + q - i, words[i:j + q]
            if j > i and length >= max(24, 3 * q) and not any(run[r:] == run[:-r] for r in range(1, q)):
                out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_all_runs_are_found():
    draw, found = random.Random(1), 0
    for _ in range(600):
        words = [draw.randrange(draw.choice([1, 2, 3, 30])) for _ in range(draw.randint(1, 150))]
        for _ in range(draw.randint(0, 3)):
            a, p = draw.randrange(len(words)), draw.randint(1, 20)
            for i in range(a, min(len(words), a + draw.randint(0, 90))):
                words[i] = words[a + (i - a) % p]
        expected = search(words)
        assert find_runs(np.array(words)) == expected
        found += len(expected)
    assert found > 200


def test_one_period_of_each_run_stays(spark):
    rows = [(1, "start " + "a b " * 20 + "end"), (1, "start " + "a b " * 20 + "end"), (None, "no run"), (2, None), (3, ""), (4, "so " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(1)).withColumn("collapsed", F.lit(1))
    found = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in with_runs(docs).collect()), key=str)
    assert found == [(1, [(1, 40, 2)], "start a b end")] * 2 + [(2, [], None), (3, [], None), (4, [(0, 50_000, 1)], "so"), (None, [], None)]
    assert with_runs(docs.limit(0)).isEmpty()
