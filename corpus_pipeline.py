"""Prepare a document table for training: five stages, each reading what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakestage.llm import bpe, mixture, quality, secrets, simhash
from lakestage.llm.text import stored, table
from lakestage.session import fresh_dir

VOCABULARY = "byte_bpe_50k.json"  # in the folder that TOKENIZER_DIR names


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out the documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every group linked by 3-word SimHash fingerprints at most two bits apart."""
    return simhash.one_per_group(docs, words_per_shingle=3, distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return secrets.redacted(docs, secrets.update_ledger(docs, fresh_dir(spark, "secret-ledger")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out, keep or repeat documents so that each source meets its target, in training order."""
    return mixture.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit numbers."""
    return bpe.encode(docs, bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("source mixture", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents`` in the folder ``tables``; each result is written before the next starts."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
