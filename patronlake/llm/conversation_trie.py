"""Conversations as a trie of their shared beginnings.

Every turn gets a number from its role and text. The turns of a conversation
lie side by side in blocks of eight columns, and one ROLLUP over these columns
counts the members of all prefixes at once; ``grouping_id`` tells how deep each
one is. A longer conversation goes on in another block, which is keyed by the
node that its earlier blocks lead to. A second ROLLUP, over the nodes, sums
their subtrees. Nodes of later blocks reach the earlier ones through the
smallest conversation that passes them, so no step depends on the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronlake.llm.tables import WORD, read_table
from patronlake.operators.core import ordered_positions
from patronlake.session import written

BLOCK_TURNS = 8
TURNS = [f"t{i}" for i in range(BLOCK_TURNS)]
# Blocks of one conversation are summed in stretches of this many.
STRETCH_BLOCKS = 1024
# Ids are joined to texts of this many before the last step puts them together.
JOINED_IDS = 10_000
_TIE_CHARS = 32


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place (0, 1, ...) and turn of each row of ``conversations`` (conv_id, turn, role, text).

    Turns are in ascending order, null first; equal ones are ordered by role
    and text. A null role or text is empty. The new ``turn`` holds two hashes of
    role and text, which tell different turns apart, and the words of the text.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
                    F.regexp_count(text, F.lit(WORD)).cast("int").alias("words"))
    rows = conversations.select("conv_id", F.col("turn").alias("at"), role.alias("role"),
                                F.left(text, F.lit(_TIE_CHARS)).alias("tie"), turn.alias("turn"))
    return ordered_positions(rows, ["at", "role", "tie", "turn"], ["conv_id"], "place").select("conv_id", "place", "turn")


def with_shared_starts(turns: DataFrame, every: int = 20, most: int = 3) -> DataFrame:
    """Let conversations begin like the first one of their group of ``every``.

    The first h turns of conversation c are replaced by those of conversation
    c - c % every, or as many as that one has; h is crc32(c) % (most + 1). A
    conversation left without turns keeps one row, whose place and turn are null.
    """
    base, shared = F.expr(f"conv_id - conv_id % {every}"), F.crc32(F.col("conv_id").cast("string")) % (most + 1)
    heads = (turns.where((F.col("conv_id") % every == 0) & (F.col("place") < most)).groupBy(F.col("conv_id").alias("base"))
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "turn"))), lambda x: x["turn"]).alias("head")))
    starts = (turns.select("conv_id").distinct().withColumn("base", base).join(heads, "base", "left")
              .select("conv_id", F.slice(F.coalesce("head", F.array()), F.lit(1), shared.cast("int")).alias("head")))
    own = (turns.where(F.col("place") >= shared)
           .join(starts.select("conv_id", F.size("head").alias("taken")), "conv_id")
           .select("conv_id", (F.col("place") - shared + F.col("taken")).alias("place"), "turn"))
    return starts.select("conv_id", F.posexplode_outer("head").alias("place", "turn")).union(own)


def _path(place: Column, turn: str) -> list[Column]:
    """What a turn adds to the two numbers that name a node; nothing where it is null."""
    return [F.when(F.col(turn).isNotNull(), F.xxhash64(place.cast("long"), f"{turn}.{half}"))
            for half in ("a", "b")]


def _gathered(rows: DataFrame, values: dict[str, Column], before: bool) -> DataFrame:
    """Add aggregates of ``values`` over a conversation's blocks before (or after) each row's.

    Stretches of blocks are gathered first, so that even one conversation of
    very many turns is never sorted whole.
    """
    order, stretch = F.col("block") if before else -F.col("block"), F.floor(F.col("block") / STRETCH_BLOCKS)
    rows = rows.withColumn("stretch", stretch)
    totals = rows.groupBy("conv_id", "stretch").agg(*[v.alias(f"all_{n}") for n, v in values.items()])
    earlier = (Window.partitionBy("conv_id").orderBy(F.col("stretch") if before else -F.col("stretch"))
               .rowsBetween(Window.unboundedPreceding, -1))
    inside = Window.partitionBy("conv_id", "stretch").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    fold = F.bit_xor if before else F.sum
    shifts = totals.select("conv_id", "stretch", *[fold(f"all_{n}").over(earlier).alias(f"far_{n}") for n in values])
    near = rows.select("*", *[v.over(inside).alias(f"near_{n}") for n, v in values.items()])
    both = {n: (F.coalesce(f"far_{n}", F.lit(0)), F.coalesce(f"near_{n}", F.lit(0))) for n in values}
    return near.join(shifts, ["conv_id", "stretch"]).select(
        *[c for c in rows.columns if c != "stretch"],
        *[(a.bitwiseXOR(b) if before else a + b).alias(n) for n, (a, b) in both.items()])


def _blocks(turns: DataFrame) -> DataFrame:
    """conv_id, block, the node before it (key_a, key_b) and its turns side by side."""
    places = [F.max(F.when(F.col("place") % BLOCK_TURNS == i, F.col("turn"))).alias(t) for i, t in enumerate(TURNS)]
    a, b = _path(F.col("place"), "turn")
    rows = (turns.groupBy("conv_id", F.coalesce(F.floor(F.col("place") / BLOCK_TURNS), F.lit(0)).alias("block"))
            .agg(*places, F.coalesce(F.bit_xor(a), F.lit(0)).alias("own_a"), F.coalesce(F.bit_xor(b), F.lit(0)).alias("own_b")))
    return _gathered(rows, {"key_a": F.bit_xor("own_a"), "key_b": F.bit_xor("own_b")}, before=True)


def _node_ids(depth: Column, names: tuple[str, str]) -> list[Column]:
    """The two numbers that name the prefix of ``depth`` turns in the block."""
    ids = []
    for half, (key, name) in enumerate(zip(("key_a", "key_b"), names)):
        node = F.col(key)
        for i, turn in enumerate(TURNS):
            step = _path(F.col("block") * BLOCK_TURNS + i, turn)[half]
            node = node.bitwiseXOR(F.when(depth > i, step).otherwise(F.lit(0)))
        ids.append(node.alias(name))
    return ids


def _rolled_up(rows: DataFrame, measures: str) -> DataFrame:
    """``measures`` of every prefix in every block; ``level`` is how many of the block's turns it has."""
    turns = ", ".join(TURNS)
    grouped = rows.sparkSession.sql(
        f"SELECT key_a, key_b, block, {turns}, {BLOCK_TURNS} - bit_count(grouping_id()) AS level, {measures} "
        f"FROM {{rows}} GROUP BY key_a, key_b, block, ROLLUP({turns})", rows=rows)
    last = F.get(F.array(*TURNS), F.col("level") - 1)
    real = F.when(F.col("level") == 0, F.col("block") == 0).otherwise(last.isNotNull())
    return grouped.withColumn("last", last).where(real)


def _joined_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending conv_ids that end at each node (id_a, id_b).

    Sorted ranges are joined to long texts first, so the task that hashes a node
    reads few rows and keeps none, however many conversations end there.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.int64()), pa.array([ids[0]], pa.int64()),
                 pa.array([",".join(map(str, ids))], pa.string())], ["id_a", "id_b", "first", "ids"])

        for batch in batches:
            for a, b, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (node != (a, b) or len(ids) == JOINED_IDS):
                    yield out()
                    ids = []
                node = (a, b)
                ids.append(conv)
        if ids:
            yield out()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, found = None, None, []
        for batch in batches:
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == (a, b):
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    found.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], t) for i, t in enumerate(types)], names)
            found = []
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*node, state.hexdigest()), types)], names)

    names, types = ["id_a", "id_b", "ends_sha256"], [pa.int64(), pa.int64(), pa.string()]
    order = ["id_a", "id_b", "conv_id"]
    pieces = (ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(join, "id_a long, id_b long, first long, ids string"))
    return (pieces.repartition("id_a", "id_b").sortWithinPartitions("id_a", "id_b", "first")
            .mapInArrow(digest, "id_a long, id_b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, place, turn).

    Places run from 0 without gaps; a conversation without turns has one row
    with a null place. The root, at depth 0, stands for the empty beginning. An
    empty table gives no rows. Repeated conversations share their nodes.
    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens and ends_sha256.
    """
    blocks = written(_blocks(turns), "turn-blocks")
    level = F.col("level")
    nodes = written(
        _rolled_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs")
        .select("*", (F.col("block") * BLOCK_TURNS + level).alias("depth"), *_node_ids(level, ("id_a", "id_b")),
                *_node_ids(level - 1, ("up_a", "up_b")),
                ((F.col("n_convs") - 1) * F.coalesce("last.words", F.lit(0))).alias("saved")), "trie-nodes")
    node, up = ["id_a", "id_b"], [F.col("up_a").alias("id_a"), F.col("up_b").alias("id_b")]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = written(nodes.join(children, node, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                    .withColumn("leaf", (F.col("n_children") == 0).cast("long")), "trie-children")

    # What later blocks add to the prefixes of a block comes in by the conversations that stand for their nodes.
    keys, sums = ["conv_id", "block"], {"saved": F.sum("saved"), "leaf": F.sum("leaf")}
    placed = nodes.groupBy(*keys).agg(*[v.alias(n) for n, v in sums.items()])
    long = blocks.join(blocks.where("block > 0").select("conv_id").distinct(), "conv_id", "left_semi")
    later = _gathered(long.join(placed, keys, "left").withColumnsRenamed({"saved": "own_saved", "leaf": "own_leaf"}),
                      {"saved": F.sum("own_saved"), "leaf": F.sum("own_leaf")}, before=False)
    shape = ["key_a", "key_b", "block", *TURNS, "saved", "leaf"]
    subtrees = _rolled_up(nodes.select(*shape).union(later.select(*shape)),
                          "sum(leaf) AS n_leaves, sum(saved) AS saved_tokens")
    subtrees = subtrees.select(*_node_ids(level, ("id_a", "id_b")), "n_leaves", "saved_tokens")

    a, b = _path(F.col("place"), "turn")
    ends = turns.groupBy("conv_id").agg(F.coalesce(F.bit_xor(a), F.lit(0)).alias("id_a"),
                                        F.coalesce(F.bit_xor(b), F.lit(0)).alias("id_b"))
    parents = nodes.where("n_children > 0").select(F.col("id_a").alias("up_a"), F.col("id_b").alias("up_b"),
                                                   F.col("conv_id").alias("parent_conv_id"))
    named = nodes.where("depth > 0").join(parents, ["up_a", "up_b"]).select(*node, "parent_conv_id")
    return (nodes.join(subtrees, node).join(_joined_ids(ends), node, "left").join(named, node, "left")
            .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, each begun like the first of its group of twenty."""
    turns = written(numbered_turns(read_table(spark, folder, "conversations")), "conversation-turns")
    return prefix_trie(written(with_shared_starts(turns), "rebuilt-turns"))
