"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and writes what it
keeps; the last one returns where every document's tokens lie in the sequences.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportsframe.llm.common import drop_rows, read_table, stage
from sportsframe.llm.exact_dedup import drop_exact_copies
from sportsframe.llm.language_id import fit_languages, predict_languages
from sportsframe.llm.packing import pack_documents
from sportsframe.llm.secret_scan import redact_secrets
from sportsframe.llm.simhash import drop_near_copies
from sportsframe.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: those whose text is null or has no letter."""
    langs, probs = fit_languages(docs)
    if not langs:  # without labels every text with a letter counts as one unnamed language
        langs, probs = ["unnamed"], np.ones((len(probs), 1))
    return drop_rows(docs, predict_languages(docs, langs, probs, digest=True).where(F.col("lang_pred") == "und"))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_copies(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    clean = redact_secrets(docs, run_dir(spark, "secret-ledger"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of at most 2,048 tokens."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_equal_texts),
    ("near_dedup", drop_similar_texts),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"corpus-{name}")
    return docs
