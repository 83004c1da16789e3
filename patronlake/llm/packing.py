"""Packing documents into training sequences of a fixed number of tokens.

All that matters for packing is how many pieces there are of each length, and
there are at most as many lengths as a sequence has places. The driver packs
these counts, and its plan says where the first, second, ... piece of a length
goes. The tasks number the pieces of each length and look their places up, so
one plan over the whole corpus costs no shuffle of its texts.

The plan treats pieces longer than a third of a sequence first: no more than
two of them fit together, so each is matched with the longest partner that
fits. The shorter ones follow, longest first, each into the tightest gap left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronlake.llm.encoding import END_OF_DOCUMENT, slices_of, worker_encoder
from patronlake.llm.tables import read_table, tokenizer_path
from patronlake.session import written

SEQUENCE_TOKENS = 1024
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_LENGTH_UNIT = 2**48


def cut_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                  end: int = END_OF_DOCUMENT) -> DataFrame:
    """The token ids of each text in pieces of at most ``capacity`` ids.

    Texts that fit stay whole. Of the others, the first piece takes what full
    pieces leave over. ``ids`` holds little-endian unsigned 32-bit integers. A
    null or empty text is one piece with the ``end`` id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for rows in slices_of(texts):
                owner, piece, start, length, payload = [], [], [], [], []
                for at, ids in enumerate(encoder.encode(texts[rows], end), rows.start):
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        owner.append(at)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        payload.append(ids[4 * a:4 * b])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(payload, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


def plan_sequences(counts: Mapping[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go.

    Returns rows (length, first, per_sequence, sequence, offset): the pieces of
    that length from number ``first`` on fill ``per_sequence`` neighbouring
    places from ``offset`` on in ``sequence``, then in the next one, and so on.
    """
    left = [0] * (capacity + 1)
    for n, count in counts.items():
        left[n] = count
    given = [0] * (capacity + 1)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free places -> (first sequence, how many)
    plan, opened = [], 0

    def put(n: int, sequence: int, sequences: int, each: int, room: int) -> int:
        plan.append((n, given[n], each, sequence, capacity - room))
        given[n] += sequences * each
        left[n] -= sequences * each
        return room - each * n

    for n in range(capacity, capacity // 3, -1):
        while left[n]:
            partner = next((p for p in range(min(n, capacity - n), capacity // 3, -1) if left[p] > (p == n)), None)
            if partner is None:
                sequences = left[n]
                room = put(n, opened, sequences, 1, capacity)
            elif partner == n:
                sequences = left[n] // 2
                room = put(n, opened, sequences, 2, capacity)
            else:
                sequences = min(left[n], left[partner])
                room = put(partner, opened, sequences, 1, put(n, opened, sequences, 1, capacity))
            gaps[room].append((opened, sequences))
            opened += sequences
    for n in range(capacity // 3, 0, -1):
        while left[n]:
            room = next((g for g in range(n, capacity) if gaps[g]), capacity)
            each = min(room // n, left[n])
            if room == capacity:
                gaps[room].append((opened, left[n] // each))
                opened += left[n] // each
            sequence, there = gaps[room].pop()
            sequences = min(there, left[n] // each)
            gaps[put(n, sequence, sequences, each, room)].append((sequence, sequences))
            if sequences < there:
                gaps[room].append((sequence + sequences, there - sequences))
    return plan


def _appended(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], [*batch.schema.names, *columns])


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its sequence: adds ``sequence_id`` and ``offset`` (columns of these names are replaced).

    ``pieces`` has a column ``length``, from 1 to ``capacity``. Pieces share a
    sequence without gaps or overlaps. Rows with another or no length take no
    place: both new columns are null. Equal rows are packed each on their own.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    numbered_schema = T.StructType([*pieces.schema, T.StructField("pack_task", T.IntegerType()),
                                    T.StructField("pack_number", T.LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column("length").fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            lengths = np.where((lengths < 1) | (lengths > capacity), 0, lengths)
            order = np.argsort(lengths, kind="stable")
            counts = np.bincount(lengths, minlength=capacity + 1)
            numbers = np.empty(len(lengths), dtype=np.int64)
            numbers[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield _appended(batch, pack_task=pa.array(np.full(len(lengths), task), pa.int32()),
                            pack_number=pa.array(numbers + seen[lengths], pa.int64()))
            seen += counts

    numbered = written(pieces.mapInArrow(number, numbered_schema), "pieces")
    per_task = written(numbered.where(F.col("length").between(1, capacity)).groupBy("length", "pack_task").count(),
                       "piece-counts")
    counts = {r["length"]: r["total"] for r in per_task.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    plan = np.array(sorted(plan_sequences(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    keys = plan[:, 0] * _LENGTH_UNIT + plan[:, 1]

    earlier = Window.partitionBy("length").orderBy("pack_task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "pack_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("pack_before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.column("pack_before")
            none = before.is_null().to_numpy(zero_copy_only=False)
            lengths = np.where(none, 0, batch.column("length").fill_null(0).to_numpy(zero_copy_only=False)).astype(np.int64)
            numbers = batch.column("pack_number").to_numpy() + before.fill_null(0).to_numpy()
            sequence = offset = np.zeros(len(lengths), dtype=np.int64)
            if len(plan):
                row = plan[np.maximum(np.searchsorted(keys, lengths * _LENGTH_UNIT + numbers, "right") - 1, 0)]
                steps = numbers - row[:, 1]
                sequence, offset = row[:, 3] + steps // row[:, 2], row[:, 4] + steps % row[:, 2] * lengths
            kept = batch.select(names)
            yield _appended(kept, sequence_id=pa.array(sequence, pa.int64(), mask=none),
                            offset=pa.array(offset, pa.int64(), mask=none))

    placed_schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()),
                                  T.StructField("offset", T.LongType())])
    return numbered.join(before, ["length", "pack_task"], "left").mapInArrow(place, placed_schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """The packed pieces joined to whole sequences: sequence_id, ids (one binary of at most the capacity)."""
    parts = packed.where("sequence_id IS NOT NULL").groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.expr(
        "aggregate(parts, CAST('' AS binary), (whole, part) -> concat(whole, part.ids))").alias("ids"))


def pack_texts(documents: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack all texts and return one row per piece, its ids given by their checksum."""
    pieces = cut_documents(documents, tokenizer_path("byte_bpe_50k.json", tokenizer_folder))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus in sequences of 1024 tokens."""
    return pack_texts(read_table(spark, folder, "documents"))
