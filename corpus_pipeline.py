"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept: junk goes, one document of each group
of near copies stays, secrets are taken out of the texts, sources are mixed to their target weights,
and the mixture is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatfold.llm import jaccard, mixing, packing, quality, secrets
from flatfold.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the latest quality policy."""
    return quality.passing(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by similar five-word shingles."""
    return jaccard.one_of_each(docs, length=5, percent=80)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by their kind."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents, each as often as its source's target weight asks for."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of the mixture as pieces of full training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each result stored before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
