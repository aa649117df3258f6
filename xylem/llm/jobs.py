"""One job per operator, over the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xylem.llm import bpe, fingerprints, lexical, licences, lines, mixing, quality, repeats, secret_scan, shards, similar
from xylem.llm.common import read_documents
from xylem.session import materialize, scratch_path

#: Sources that editors maintain; all others are crawled.
CURATED = ("src1", "src2", "src3", "src4")
#: Target weights by path from the root of the domain, language and source tree; others weigh 1.
WEIGHTS = {("crawled",): 2.0, ("curated",): 1.0, ("crawled", "en"): 3.0, ("curated", "en"): 2.0}


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def mixing_levels() -> dict[str, Column]:
    """The tree over which a corpus is mixed: domain, language, source."""
    return {"domain": F.when(F.col("source").isin(*CURATED), "curated").otherwise("crawled"),
            "lang": F.col("lang"), "source": F.col("source")}


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn to the target weights, small sources up to four times."""
    docs = read_documents(spark, tables_dir)
    return mixing.mix(docs, mixing_levels(), WEIGHTS, budget_share=1.0, max_epochs=4, seed=17).select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "taken_tokens")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of each document, and whether the rules keep it."""
    return quality.with_quality(read_documents(spark, tables_dir))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text they decode to."""
    return bpe.round_trip(read_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json", tokenizer_dir))


def unique_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of each document and a digest of its text without repeated lines."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    n_lines = lambda c: F.size(F.split(F.coalesce(c, F.lit("")), "\n")).cast("long")
    return lines.with_kept_lines(docs, "text", "kept").select(
        "doc_id", n_lines(F.col("text")).alias("n_lines"), "n_dropped",
        F.sha2(F.coalesce("kept", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def licence_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of each document."""
    return licences.scan_licences(read_documents(spark, tables_dir))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar.similar_groups(read_documents(spark, tables_dir))


def token_shards(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Write all documents as token shards and account for each, read back from them.

    Without ``out_dir`` the shards go to a new folder under ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or scratch_path(spark, "token-shards")
    written = shards.write_token_shards(read_documents(spark, tables_dir),
                                        _tokenizer("word_bpe_49k.json", tokenizer_dir), out_dir)
    return shards.read_token_shards(written, out_dir)


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return fingerprints.compare_edited(read_documents(spark, tables_dir))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, scanned once per distinct text."""
    docs = read_documents(spark, tables_dir)
    found = secret_scan.findings_by_path(docs, materialize(secret_scan.scan_unseen(docs)))
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base), F.sha2(secret_scan.spans_text(
        F.filter("found", lambda s: s["kind"].isin(*base))).cast("binary"), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("found")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when passages of 100 bytes or more stay only where they come first."""
    left = repeats.without_repeats(read_documents(spark, tables_dir).select("doc_id", "text"))
    return left.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return lexical.best_documents(items, read_documents(spark, tables_dir))
