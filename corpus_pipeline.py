"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept, as a table read
back from storage, and all but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlake.llm import mixing, packing, quality, simhash, toxicity
from patronlake.llm.tables import read_table
from patronlake.session import written


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or unlike their language and source."""
    return quality.good_documents(docs)


def toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read as toxic; the labels in ``folder`` teach what is."""
    return toxicity.harmless_documents(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mixed_texts(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into sequences; one row per piece."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxic_documents),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
