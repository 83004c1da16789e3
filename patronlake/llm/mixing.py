"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often: the source's
target over its size. Laid end to end in order of size, the expected copies
cover a line; shifted by one random offset per source, a document is taken once
for every whole number that its stretch of the line crosses. Copies are thus
spread evenly over short and long documents, and what is taken differs from the
target by no more than about the longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronlake.llm.tables import WORD, read_table
from patronlake.operators.core import ordered_positions
from patronlake.session import written

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MOST_COPIES = 2
_OFFSET_STEPS = 2**20


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """The size each source should have in the mix, from one row (source, source_size) each.

    Sources in code-point order, null last, weigh ``weights`` in turn, and
    share ``share`` times the total. None gets over ``most_copies`` times its
    size; what it can't take goes to the others by weight. With the sources in
    order of size per weight, those that are full come first, so running sums
    give the level that the others reach: the first that does not fill the next one.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.get(F.lit([float(w) for w in weights]), turn % len(weights)))
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = by_need.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (share * F.sum("source_size").over(everything)
            - most_copies * F.coalesce(F.sum("source_size").over(fuller), F.lit(0)))
    level = weighted.withColumn("level", left / F.sum("weight").over(rest))
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= most_copies * F.col("source_size"), F.col("level")))
    return (level.withColumn("level", open_level.over(everything))
            .select("source", "source_size",
                    F.least(most_copies * F.col("source_size").cast("double"),
                            F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf")))).alias("target")))


def mix_sources(documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                most_copies: int = MOST_COPIES, seed: int = 7, tie: str | None = None) -> DataFrame:
    """Say how often each document goes into the mix.

    ``documents`` has the columns source and size (not null, 0 or more); all
    its columns stay, and source_size, target and copies are added. The same
    rows and ``seed`` always give the same copies. Equal rows are sampled each
    on their own; a null source is a source of its own. ``tie`` names a column that
    orders documents of one size, by default a hash of the whole row.
    """
    rows = documents.drop("source_size", "target", "copies")
    ties = F.col(tie) if tie else F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    placed = ordered_positions(rows.withColumn("mix_tie", ties), ["size", "mix_tie"], ["source"], "mix_place")
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share,
                             most_copies).withColumnRenamed("source", "mix_source")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.col("mix_place") * rate + offset
    copies = F.floor((F.col("mix_place") + 1) * rate + offset) - F.floor(start)
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("mix_source")))
            .withColumn("copies", F.least(copies, F.lit(most_copies)).cast("int"))
            .select(*rows.columns, "source_size", "target", "copies"))


def with_size(documents: DataFrame) -> DataFrame:
    """Add ``size``, the number of words of the text (null: 0)."""
    return documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def mixed_texts(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken.

    Only numbers are sorted; the texts then meet their number of copies unsorted.
    """
    rows = with_size(documents.select(F.struct(*documents.columns).alias("whole"), "source", "text")).drop("text")
    rows = written(rows.withColumn("tie", F.xxhash64("whole", "source", "size")).withColumn("row", F.monotonically_increasing_id()),
                   "documents-to-mix")
    taken = mix_sources(rows.select("row", "source", "size", "tie"), tie="tie").where("copies > 0").select("row", "copies")
    return (rows.select("row", "whole").join(taken.hint("shuffle_hash"), "row")
            .select("whole", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("whole.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of the corpus takes."""
    sizes = written(with_size(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
                    .drop("text"), "document-sizes")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target",
                                     (F.col("copies") * F.col("size")).alias("taken"))
