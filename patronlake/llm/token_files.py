"""Token-id files of a corpus with keyed access.

The documents are dealt into ranges of ``doc_id``; each task encodes its range
and writes one shard: the raw ids of its documents one after another, and an
index. The index maps a document id through a minimal perfect hash to a slot,
where a stored fingerprint tells a known id from an unknown one and a position
leads to the document's first token and length. The manifest tells which ids
each shard holds, so an id leads to its shard and from there to its tokens.
Shards are named anew in every attempt and only those of finished tasks are
listed in the manifest, so lost executors and repeated tasks leave no
half-written shard in use.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlake.llm.encoding import END_OF_DOCUMENT, slices_of, worker_encoder
from patronlake.llm.perfect_hash import PerfectHash, mix64
from patronlake.llm.tables import read_table, tokenizer_path
from patronlake.session import fresh_path

MANIFEST_SCHEMA = "shard int, file string, documents long, ids long, first_doc long, last_doc long"
_NO_KEY = np.int64(-(2**63))
_FINGERPRINT_SEED = 1_000
_READ_IDS = 4_000_000
_MANIFEST = "manifest.json"


def _open(path: str):
    where, inner = fs.FileSystem.from_uri(path)
    return where, inner


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return mix64(keys, _FINGERPRINT_SEED).astype(np.uint32)


class TokenShard:
    """One shard: documents by their id, without reading the others' tokens."""

    def __init__(self, path: str):
        self._where, self._path = _open(path)
        with self._where.open_input_file(self._path + ".index") as file:
            index = np.load(io.BytesIO(file.read()), allow_pickle=False)
            self.doc_ids, self.starts = index["doc_ids"], index["starts"]
            self._width, self._prints, self._positions = np.dtype(str(index["width"])), index["prints"], index["positions"]
            sizes = np.cumsum(index["level_sizes"])
            cells = np.unpackbits(index["levels"])[: int(sizes[-1]) if len(sizes) else 0].astype(bool)
            self._hash = PerfectHash(np.split(cells, sizes[:-1]) if len(sizes) else [])

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from place ``first`` up to ``last`` of the shard."""
        with self._where.open_input_file(self._path) as file:
            file.seek(first * self._width.itemsize)
            return np.frombuffer(file.read((last - first) * self._width.itemsize), dtype=self._width).astype("<u4")

    def find(self, doc_ids: np.ndarray) -> np.ndarray:
        """The places of all documents with these distinct ids; ids that the shard lacks have none."""
        keys = doc_ids.view(np.uint64)
        slots = self._hash.slots(keys)
        known = slots >= 0
        known[known] = self._prints[slots[known]] == _fingerprints(keys[known])
        first = self._positions[slots[known]].astype(np.int64)
        # Fingerprints may agree by chance; the stored id decides.
        same = self.doc_ids[first] == doc_ids[known]
        first = first[same]
        # Documents that share an id lie side by side.
        counts = np.searchsorted(self.doc_ids, self.doc_ids[first], "right") - first
        return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())

    def read(self, places: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """Documents at ascending ``places`` and their ids, neighbours read together up to a bounded size."""
        for run in np.split(places, np.flatnonzero(np.diff(places) != 1) + 1) if len(places) else []:
            first, end = int(run[0]), int(run[-1]) + 1
            while first < end:
                last = int(np.searchsorted(self.starts, self.starts[first] + _READ_IDS, "right")) - 1
                last = min(max(first + 1, last), end)
                values = self.ids(int(self.starts[first]), int(self.starts[last]))
                cuts = self.starts[first:last + 1] - self.starts[first]
                yield np.arange(first, last), [values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                first = last


def _write_index(where, path: str, doc_ids: np.ndarray, starts: np.ndarray, width: str) -> None:
    distinct, first = np.unique(doc_ids, return_index=True)
    keys = distinct.view(np.uint64)
    hashed = PerfectHash.build(keys)
    slots = hashed.slots(keys)
    prints, positions = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.uint32)
    prints[slots] = _fingerprints(keys)
    positions[slots] = first
    levels = np.concatenate(hashed.levels) if hashed.levels else np.zeros(0, bool)
    buffer = io.BytesIO()
    np.savez(buffer, doc_ids=doc_ids, starts=starts, width=np.array(width), prints=prints, positions=positions,
             levels=np.packbits(levels), level_sizes=np.array([len(x) for x in hashed.levels], dtype=np.int64))
    with where.open_output_stream(path + ".index") as file:
        file.write(buffer.getvalue())


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str,
                      end: int = END_OF_DOCUMENT, width: str = "<u2") -> list[tuple]:
    """Write every text of ``documents`` (doc_id, text) and return the manifest.

    Shards follow each other in ascending ``doc_id`` order, null ids first. A
    null or empty text is the ``end`` id alone; rows with the same id are all
    written. ``width`` is the stored integer type; it must hold the largest id.
    An empty table gives an empty manifest. ``folder`` is on storage that all
    executors share. The manifest has one row per shard and is also written to
    the folder, where :func:`read_manifest` finds it.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file)
        shard = TaskContext.get().partitionId()
        path = f"{folder}/ids-{shard:06d}-{uuid.uuid4().hex[:12]}"
        where, inner = _open(path)
        doc_ids, lengths, out = [], [], None
        for batch in batches:
            if batch.num_rows and out is None:
                out = where.open_output_stream(inner)
            texts = batch.column("text").to_pylist()
            doc_ids.append(batch.column("doc_id").fill_null(int(_NO_KEY)).to_numpy(zero_copy_only=False))
            for rows in slices_of(texts):
                for ids in encoder.encode(texts[rows], end):
                    values = np.frombuffer(ids, dtype="<u4")
                    if values.max(initial=0) > np.iinfo(width).max:
                        raise ValueError(f"token ids do not fit {width}")
                    out.write(values.astype(width).tobytes())
                    lengths.append(len(values))
        if out is not None:
            out.close()
            stored = np.concatenate(doc_ids)
            _write_index(where, inner, stored, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64), width)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "file": [path],
                "documents": pa.array([len(lengths)], pa.int64()), "ids": pa.array([sum(lengths)], pa.int64()),
                "first_doc": pa.array(stored[:1], pa.int64()), "last_doc": pa.array(stored[-1:], pa.int64())})

    where, inner = _open(folder)
    where.create_dir(inner, recursive=True)
    # Repeated ids are told apart by their text, so one id's rows can spread over shards.
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))
    manifest = sorted(tuple(r) for r in ordered.mapInArrow(write, MANIFEST_SCHEMA).collect())
    with where.open_output_stream(f"{inner}/{_MANIFEST}") as file:
        file.write(json.dumps(manifest).encode())
    return manifest


def read_manifest(folder: str) -> list[tuple]:
    where, inner = _open(folder)
    with where.open_input_file(f"{inner}/{_MANIFEST}") as file:
        return [tuple(shard) for shard in json.loads(file.read())]


def find_documents(keys: DataFrame, manifest: list[tuple]) -> DataFrame:
    """The stored documents whose id is among ``keys`` (doc_id; null finds those without an id).

    Returns doc_id, start (ids of all documents before it) and ids (little-endian
    uint32 bytes), one row per stored document however often its id is asked
    for. Each key goes to the shards that may hold it, and each shard is read by
    one task, a bounded piece at a time. Unknown ids give no row.
    """
    files = [m[1] for m in manifest]
    before = np.concatenate([[0], np.cumsum([m[3] for m in manifest])]).astype(np.int64)
    firsts, lasts = (np.array([m[i] for m in manifest], dtype=np.int64) for i in (4, 5))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(int(_NO_KEY)).to_numpy(zero_copy_only=False)
            # An id that ends one shard may go on in the next ones.
            low, high = np.searchsorted(lasts, ids, "left"), np.searchsorted(firsts, ids, "right")
            counts = np.maximum(high - low, 0)
            shards = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), pa.array(np.repeat(ids, counts), pa.int64())], ["shard", "doc_id"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = -1, None
        for batch in batches:
            wanted, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "doc_id"))
            for new in np.unique(wanted):
                if new != number:
                    number, shard = int(new), TokenShard(files[new])
                for places, stored in shard.read(shard.find(ids[wanted == new])):
                    doc_ids = shard.doc_ids[places]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(doc_ids, pa.int64(), mask=doc_ids == _NO_KEY),
                        "start": pa.array(shard.starts[places] + before[number], pa.int64()), "ids": pa.array(stored, pa.binary())})

    sent = keys.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().mapInArrow(send, "shard int, doc_id long")
    return (sent.repartitionById(max(len(files), 1), F.col("shard")).sortWithinPartitions("shard", "doc_id")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def document_token_index(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode every document into token files and look each one up in them by its id.

    Returns doc_id, start, n_tokens (end id included) and ids_crc32 per document.
    """
    documents = read_table(spark, folder, "documents")
    manifest = write_token_files(documents, fresh_path(spark, "corpus", "token-files"),
                                 tokenizer_path("word_bpe_49k.json", tokenizer_folder))
    stored = find_documents(documents, manifest)
    return stored.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))
