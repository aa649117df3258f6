"""From raw documents to token ids: the corpus pipeline.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame.  ``run``
stores each stage's result before the next one reads it, so a stage that
fails can be repeated alone and later stages start from stored rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from xylem.llm import bpe, lines, mixing, quality, similar
from xylem.llm.common import read_documents
from xylem.llm.jobs import WEIGHTS, mixing_levels
from xylem.session import scratch_path

#: Times that a document of a small source may come in the mixture.
MAX_EPOCHS = 4


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has."""
    return lines.drop_repeated_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return similar.one_per_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mixed to the target weights of domains, languages and sources.

    Small branches reach their share by repeated documents, as far as
    ``MAX_EPOCHS`` allows; no document is left out.
    """
    return mixing.mix(docs, mixing_levels(), WEIGHTS, budget_share=None, max_epochs=MAX_EPOCHS, seed=17).select(
        *docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the byte-level BPE ids of their texts."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing to target weights", mixed),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    base = scratch_path(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs
