"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in two bits at most differ in one bit
at most in their left or in their right half. On each half, anchors are the
words of a covering code: the 31-bit Hamming code, beside the 32nd bit as it
is. No half is further than one bit from an anchor, its home. So halves one bit
apart meet when each fingerprint waits at its home and also visits every anchor
within two bits, the covering radius plus the threshold. Only fingerprints that
meet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronlake.llm.components import connected_components
from patronlake.llm.tables import read_table
from patronlake.session import written

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
_CODE_BITS = 31


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the hashes of all word runs of the lower-cased text."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace ``text`` by ``simhash`` (the fingerprint as a signed long); a null text counts as empty."""
    kept = [c for c in documents.columns if c not in ("text", "simhash")]
    schema = T.StructType([*documents.select(*kept).schema, T.StructField("simhash", T.LongType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), dtype=np.uint64,
                                 count=len(texts))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(prints.view(np.int64))],
                                             [*kept, "simhash"])

    return documents.select(*kept, "text").mapInArrow(convert, schema)


def _syndromes(halves: np.ndarray) -> np.ndarray:
    """Which of the places 1..31 to flip to reach the code; 0 for words of the code."""
    found = np.zeros(len(halves), dtype=np.int64)
    for place in range(1, _CODE_BITS + 1):
        found ^= place * ((halves >> (place - 1)) & 1)
    return found


def _flip(place: np.ndarray | int) -> np.ndarray:
    """The bit of a place, nothing for place 0."""
    return (np.int64(1) << np.asarray(place, dtype=np.int64)) >> 1


def home_anchors(halves: np.ndarray) -> np.ndarray:
    return halves ^ _flip(_syndromes(halves))


def near_anchors(halves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All anchors within two bits of each half, as pairs (rows, anchors)."""
    syndromes = _syndromes(halves)
    homes = halves ^ _flip(syndromes)
    everyone = np.arange(len(halves))
    yield everyone, homes
    yield everyone, homes ^ (1 << _CODE_BITS)
    for place in range(1, _CODE_BITS + 1):
        other = syndromes ^ place
        rows = np.flatnonzero((syndromes > 0) & (other > place))
        yield rows, halves[rows] ^ _flip(place) ^ _flip(other[rows])


def _at_anchors(prints: DataFrame, visiting: bool) -> DataFrame:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for side in (0, 1):
                halves = (values >> (32 * side)) & 0xFFFFFFFF
                stops = near_anchors(halves) if visiting else [(slice(None), home_anchors(halves))]
                for rows, anchors in stops:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors | (side << 32)), pa.array(values[rows])], ["anchor", "print"])

    return prints.mapInArrow(deal, "anchor long, print long")


def similar_fingerprints(prints: DataFrame) -> DataFrame:
    """All pairs (a, b) of different fingerprints at most MOST_BITS bits apart; ``prints`` has one distinct column."""
    homes = _at_anchors(prints, visiting=False).withColumnRenamed("print", "a")
    visits = _at_anchors(prints, visiting=True).withColumnRenamed("print", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS
    # Each fingerprint makes dozens of visits, so the small file it comes from says nothing about the size of a side.
    return homes.hint("merge").join(visits, (homes["anchor"] == visits["anchor"]) & (F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and component of every document.

    All columns but the text stay. Added are simhash, simhash_root (the
    smallest fingerprint of the component, a key for it) and component_id (its
    smallest doc_id; null only if none of its documents has an id). Equal
    fingerprints are one node, however many documents share them; empty texts
    share fingerprint zero.
    """
    rows = written(with_fingerprints(documents.drop("simhash_root", "component_id"), shingle_words), "fingerprints")
    prints = written(rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    members = connected_components(similar_fingerprints(prints.select("simhash")))
    rooted = written(prints.join(members, prints["simhash"] == members["node"], "left")
                     .select("simhash", "first_id", F.coalesce("root", "simhash").alias("simhash_root")), "fingerprint-roots")
    first = rooted.groupBy("simhash_root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(first, "simhash_root").select("simhash", "simhash_root", "component_id"), "simhash")


def one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without near duplicates: of each component the row with the smallest id stays."""
    numbered = written(documents.select(F.struct(*documents.columns).alias("whole"), F.monotonically_increasing_id().alias("near_row")),
                       "numbered-documents")
    found = near_duplicates(numbered.select("near_row", "whole.doc_id", "whole.text"), shingle_words)
    first = found.groupBy("simhash_root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "near_row")).alias("first")).select("first.near_row")
    # The kept numbers are looked up as they are, so the texts need no sorting.
    return numbered.join(first.hint("shuffle_hash"), "near_row", "left_semi").select("whole.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole corpus."""
    found = near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
