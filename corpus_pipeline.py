"""From crawled documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), works on all that the one before kept, and gives back documents with the
columns it was given; the last gives the packed pieces. Every stage is written to the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripkit.llm.mixing import mixed_documents
from tripkit.llm.packing import pack_documents
from tripkit.llm.quality_rules import keep_good
from tripkit.llm.secrets import redacted
from tripkit.llm.simhash import keep_first_of_each_group
from tripkit.llm.staging import staged


def drop_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the standard quality policy."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints lie within two bits."""
    return keep_first_of_each_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return docs.withColumn("text", redacted("text"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents left out or repeated so that their sources reach their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1024 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_bad_documents),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
