"""Toxicity scores from a recurrent network that reads every text in overlapping windows.

The network (see :mod:`patronlake.llm.gru`) is fitted on the driver from a
bounded sample of labelled documents and sent to the tasks; its size is fixed.
A text is as toxic as its worst window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronlake.llm.encoding import slices_of
from patronlake.llm.gru import WindowNetwork, train, windows_of, words_of
from patronlake.llm.tables import read_table

# The most labelled documents of each kind, and windows of each, that the network learns from.
TOXIC_TEXTS = 1000
CLEAN_TEXTS = 2000
TEXT_WINDOWS = 16
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning; rows without an id are."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def _sampled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        windows = []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            words = words_of(text or b"")
            places = windows_of(len(words))
            chosen = np.random.default_rng(zlib.crc32(text or b"")).permutation(len(places))[:TEXT_WINDOWS]
            windows.append([b" ".join(words[i] for i in places[k] if i >= 0) for k in chosen])
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(windows, pa.list_(pa.binary()))],
                                         ["toxic", "windows"])


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> WindowNetwork | float:
    """Learn from labelled documents (doc_id, toxic) outside the held-out fold.

    Where texts of one kind are missing there is nothing to tell apart, and the
    share of toxic labels (0 without any) is returned as everyone's score.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        ~held_out(F.col("doc_id"))).distinct()
    order = F.xxhash64("doc_id")
    sample = (known.where("toxic = 1").orderBy(order).limit(TOXIC_TEXTS)
              .union(known.where("toxic = 0").orderBy(order).limit(CLEAN_TEXTS)))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    rows = texts.mapInArrow(_sampled_windows, "toxic int, windows array<binary>").collect()
    marks = [r["toxic"] for r in rows]
    if len(set(marks)) < 2:
        return float(np.mean(marks)) if marks else 0.0
    return train([[bytes(w).split() for w in r["windows"]] for r in rows], marks)


def _scores(network: WindowNetwork | float, texts: list[bytes | None]) -> np.ndarray:
    if isinstance(network, float):
        return np.full(len(texts), network)
    split = [words_of(t or b"") for t in texts]
    number: dict[bytes, int] = {}
    for words in split:
        number.update(dict.fromkeys(words, 0))
    number = dict(zip(number, range(len(number))))
    windows, owner = [], []
    for k, words in enumerate(split):
        places = windows_of(len(words))
        windows.append(np.array([*map(number.__getitem__, words), -1])[places])
        owner.append(np.full(len(places), k))
    odds = np.full(len(texts), -np.inf)
    np.maximum.at(odds, np.concatenate(owner),
                  network.log_odds(network.gates(network.embed(list(number))), np.concatenate(windows)))
    return 1 / (1 + np.exp(-odds))


def with_toxicity(documents: DataFrame, network: WindowNetwork | float, keep_text: bool = True) -> DataFrame:
    """Add ``toxicity``, from 0 to 1; a null or empty text scores as a text without any word."""
    kept = [c for c in documents.columns if c != "toxicity" and (keep_text or c != "text")]
    schema = T.StructType([*documents.select(*kept).schema, T.StructField("toxicity", T.DoubleType())])
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            parts = [_scores(shared.value, texts[rows]) for rows in slices_of(texts, 2_000_000)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.concatenate([np.zeros(0), *parts]))], [*kept, "toxicity"])

    return documents.select(*dict.fromkeys([*kept, "text"])).mapInArrow(score, schema)


def harmless_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not read as toxic, with all their columns."""
    scored = with_toxicity(documents.withColumnRenamed("toxicity", "own_toxicity"), fit_toxicity(documents, labels))
    return scored.where("toxicity < 0.5").drop("toxicity").withColumnRenamed("own_toxicity", "toxicity")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document of the corpus."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    network = fit_toxicity(documents, read_table(spark, folder, "labels"))
    return with_toxicity(documents, network, keep_text=False).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
