"""Quality rules as a short-circuit cascade.

Each rule states what makes a document unfit.  ``order_rules`` measures the
rules on a bounded sample, each one's time and the share it rejects, and
sorts them by rejections per second; ``apply_rules`` then tries them in that
order and stops at a document's first failure.  The order changes the cost
only: a document is kept when it fails no rule, whichever comes first.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xylem.llm.common import SPACE_CHARS, SPACES, let

#: Fewest words of a kept document.
MIN_WORDS = 50
#: Highest share, in percent, of words inside repeated three-word windows.
MAX_REPEAT_PCT = 50
#: Rows in the sample on which rules are timed.
SAMPLE_ROWS = 2000


def words(text: Column) -> Column:
    """The words of ``text``: runs of anything but ASCII white space; none for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"[{SPACES}]+"))


def n_symbols(text: Column) -> Column:
    """Characters of ``text`` that stand for markup, prices or code."""
    return F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line of the same text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def n_repeat_words(tokens: Column) -> Column:
    """Words lying in a three-word window that the text holds twice or more.

    Windows are hashed and sorted with their positions, so equal ones become
    neighbours; the positions found then cover up to three words each.
    """
    windows = let(
        F.transform(tokens, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))))

    def positions(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: (
                F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))),
            lambda x: x["i"])))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, i: F.least(
            F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)

    return let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)
    ).otherwise(let(positions(h), covered))).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named test that is true for documents to reject.

    ``rejects`` sees the text and its words; ``measured`` names the column
    that already holds its figure, if the caller has computed it.
    """

    name: str
    rejects: object


def standard_rules() -> list[Rule]:
    """Rules that reject short, repetitive, symbol-ridden or unwordlike texts."""
    return [
        Rule("too_few_words", lambda d: d["n_words"] < MIN_WORDS),
        Rule("repeated_windows",
             lambda d: 100 * d["n_repeat_words"] > MAX_REPEAT_PCT * d["n_words"]),
        Rule("symbols", lambda d: d["n_symbols"] * 5 > d["n_words"] * 2),
        Rule("word_length", lambda d: (d["word_chars"] < 2 * d["n_words"])
             | (d["word_chars"] > 25 * d["n_words"])),
        Rule("repeated_lines", lambda d: 2 * d["n_dup_lines"] > F.size(F.split(d["text"], "\n"))),
        Rule("few_letters", lambda d: 2 * F.length(F.regexp_replace(d["text"], r"[^\p{L}]+", ""))
             < d["word_chars"]),
    ]


def measures(text: Column) -> dict[str, Column]:
    """The figures that rules compare, as expressions over a text and its words."""
    tokens = words(text)
    return {
        "n_words": F.size(tokens).cast("long"),
        "word_chars": F.length(F.array_join(tokens, "")).cast("long"),
        "n_symbols": n_symbols(text),
        "n_dup_lines": n_dup_lines(text),
        "n_repeat_words": n_repeat_words(tokens),
    }


def order_rules(docs: DataFrame, rules: list[Rule], text: str = "text",
                sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> list[Rule]:
    """``rules`` by rejections per second, the most first, as a sample shows them.

    About ``sample_rows`` rows are drawn from the whole table and stored for
    the measurement; each rule is then run alone over them, its figures
    included.  An empty table leaves the order as it is.
    """
    total = docs.count()
    if not total:
        return list(rules)
    sample = docs.select(F.col(text).alias("text")).sample(
        fraction=min(1.0, sample_rows / total), seed=seed).persist()
    try:
        n = max(sample.count(), 1)
        figures = measures(F.col("text"))
        scored = []
        for rank, rule in enumerate(rules):
            test = F.coalesce(rule.rejects({**figures, "text": F.col("text")}), F.lit(False))
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(test)).first()[0]
            seconds = max(time.perf_counter() - began, 1e-6)
            scored.append((-(rejected / n) / seconds, rank, rule))
    finally:
        sample.unpersist()
    return [rule for _, _, rule in sorted(scored, key=lambda s: s[:2])]


def failed_rule(rules: list[Rule], figures: dict[str, Column]) -> Column:
    """Name of the first rule that rejects a document, NULL if none does.

    A CASE expression tries its branches in order, so later rules are not
    computed for a document that an earlier one rejects.
    """
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(figures), F.lit(rule.name)).otherwise(verdict)
    return verdict


def with_quality(docs: DataFrame, rules: list[Rule] | None = None,
                 text: str = "text") -> DataFrame:
    """One row per document with its figures and the verdict of the cascade.

    Returns ``doc_id``, the figures of ``measures`` (each NULL text counts as
    empty), ``base_failed`` (too few words, or too many in repeated windows)
    and ``kept``.  Repeated rows get a row each.
    """
    rules = order_rules(docs, standard_rules(), text) if rules is None else rules
    tokens = words(F.col("text"))
    # The struct of figures hangs on one lambda variable holding the words,
    # so the text is split once.
    figures = let(tokens, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        n_repeat_words(w).alias("n_repeat_words")))
    measured = docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "doc_id", F.inline(F.array(F.struct(
            F.col("text"), figures.alias("f"), n_symbols(F.col("text")).alias("n_symbols"),
            n_dup_lines(F.col("text")).alias("n_dup_lines")))))
    named = {k: F.col(f"f.{k}") for k in ("n_words", "word_chars", "n_repeat_words")}
    named |= {k: F.col(k) for k in ("n_symbols", "n_dup_lines", "text")}
    base = [r for r in standard_rules() if r.name in ("too_few_words", "repeated_windows")]
    base_failed = F.lit(False)
    for rule in base:
        base_failed = base_failed | rule.rejects(named)
    return measured.select(
        "doc_id", named["n_words"], named["word_chars"], "n_symbols", "n_dup_lines",
        named["n_repeat_words"], base_failed.alias("base_failed"),
        (~base_failed & failed_rule(rules, named).isNull()).alias("kept"))


def keep_good(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text") -> DataFrame:
    """``docs`` without the documents that a rule rejects, columns unchanged.

    The figures are computed beside each row, so no join is needed and
    repeated or NULL ids are no special case.
    """
    rules = order_rules(docs, standard_rules(), text) if rules is None else rules
    body = F.coalesce(F.col(text), F.lit(""))
    verdict = let(body, lambda t: let(words(t), lambda w: failed_rule(rules, {
        "text": t, "n_words": F.size(w), "word_chars": F.length(F.array_join(w, "")),
        "n_symbols": n_symbols(t), "n_dup_lines": n_dup_lines(t),
        "n_repeat_words": n_repeat_words(w)})))
    return docs.filter(verdict.isNull())
