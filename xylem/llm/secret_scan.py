"""Secret scans over a content-addressed ledger.

Each version of a file is addressed by the SHA-256 of its text.  The ledger
notes which rule versions have run on which blob and what they found, so a
text is scanned once however many paths and versions hold it, and a new
rule version runs alone.  Findings are joined back to every path.  All of
it is built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xylem.llm.common import let

#: A finding, with the id of the rule version that made it.
SPAN = "struct<start:int,end:int,kind:string,rule:string>"
LEDGER_SCHEMA = f"blob string, ran array<string>, found array<{SPAN}>"
#: Matches placed in one fold: each of its steps copies what it has gathered so far.
TOGETHER = 256


@dataclass(frozen=True)
class SecretRule:
    """A pattern for one kind of secret.

    A match counts when its group ``value`` has ``min_length`` characters
    or more.  Raise ``version`` with any change, so that old blobs are
    scanned again by this rule.
    """

    kind: str
    pattern: str
    value: int = 0
    min_length: int = 1
    version: int = 1

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


#: In the order in which spans with the same start are listed.
RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"([A-Za-z0-9+/_.=-]+)", value=2, min_length=6),
    # Shorter runs never count, so the length is part of these two patterns.
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def blob_id(text: Column) -> Column:
    """Content address of a text; NULL counts as the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def spans(text: Column, rule: SecretRule) -> Column:
    """Matches of ``rule`` from left to right, as ``SPAN`` in code points.

    Spark returns matches without their places.  Splitting at the same
    pattern gives the text between them, and the lengths of both add up.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern), lambda x: F.length(x)).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda x: F.length(x)).alias("whole"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value)),
                    lambda x: F.length(x)).alias("value"))
    none = F.array().cast(f"array<{SPAN}>")
    length = lambda part: part["gap"] + F.coalesce(part["whole"], F.lit(0))

    def step(acc: Column, part: Column) -> Column:
        begin, end = acc["at"] + part["gap"], acc["at"] + length(part)
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"), F.lit(rule.id).alias("rule")).cast(SPAN)
        return F.struct(end.alias("at"), F.when(part["value"] >= rule.min_length, F.array_append(acc["out"], span))
                        .otherwise(acc["out"]).alias("out"))

    def placed(parts: Column) -> Column:
        block = lambda k: F.slice(parts, k * TOGETHER + 1, F.lit(TOGETHER))
        total = lambda values, of: F.aggregate(values, F.lit(0), lambda at, x: at + of(x))
        blocks = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / TOGETHER).cast("int"))
        return let(F.transform(blocks, lambda k: total(block(k), length)), lambda lengths: F.flatten(F.transform(lengths, lambda _, k: F.aggregate(
            block(k), F.struct(total(F.slice(lengths, F.lit(1), k), lambda x: x).alias("at"), none.alias("out")), step, lambda acc: acc["out"]))))

    return F.when(F.rlike(text, pattern), let(parts, placed)).otherwise(none)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, text: str = "text",
                rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """New ledger rows: each blob of ``docs`` scanned by the rules that have not yet run on it.

    Append the rows to the table that ``ledger`` is read from; a blob has a
    row for each time that something new ran on it.  Copies are dropped
    before and after the shuffle, so a much-copied text is moved and
    scanned once.
    """
    blobs = (docs.select(blob_id(F.col(text)).alias("blob"),
                         F.coalesce(F.col(text), F.lit("")).alias("text"))
             .dropDuplicates(["blob"]))
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("ran")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn(
            "seen", F.coalesce("seen", F.array().cast("array<string>")))
        ids = F.array(*[F.lit(r.id) for r in rules])
        blobs = blobs.filter(F.size(F.array_except(ids, F.col("seen"))) > 0)
    due = [~F.array_contains("seen", r.id) for r in rules]
    none = F.array().cast(f"array<{SPAN}>")
    return blobs.select(
        "blob",
        F.array_compact(F.array(*[F.when(d, F.lit(r.id)) for d, r in zip(due, rules, strict=True)])).alias("ran"),
        F.concat(*[F.when(d, spans(F.col("text"), r)).otherwise(none) for d, r in zip(due, rules, strict=True)]).alias("found"))


def findings_by_path(docs: DataFrame, ledger: DataFrame, key: str = "doc_id", text: str = "text",
                     rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` as (key, found), the ledger's findings for its text.

    ``found`` is sorted by start, then by the order of ``rules``; only what the
    current versions of the rules found counts, and clean texts get an empty array.
    """
    current = F.array(*[F.lit(r.id) for r in rules])
    ranked = F.transform(F.filter("found", lambda s: F.array_contains(current, s["rule"])), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(current, s["rule"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    hits = (ledger.filter(F.size("found") > 0).select("blob", ranked.alias("found"))
            .groupBy("blob").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found")))
    return (docs.select(F.col(key), blob_id(F.col(text)).alias("blob")).join(hits, "blob", "left")
            .select(key, F.coalesce("found", F.array().cast(hits.schema["found"].dataType)).alias("found")))


def spans_text(found: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
