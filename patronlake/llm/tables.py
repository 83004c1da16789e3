"""Small helpers shared by the corpus operators: input tables, tokenizer files, words."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# A word is a run of characters other than the ASCII space and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def let_workers_import(spark: SparkSession) -> None:
    """Add the folder that holds this library to the import path of Python workers started from now on.

    That serves sessions whose driver found the library by its own path; a
    cluster on which it is installed or shipped is not affected.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = [p for p in spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in known:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([*known, root])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    let_workers_import(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
