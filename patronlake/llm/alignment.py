"""Aligning the tokens that two tokenizers make of the same text.

Every token covers a range of the text's bytes. ``merge_asof`` finds for each
token the one of the other tokenizer that covers its first byte; both
directions together are all overlaps. Where two overlapping tokens end at the
same byte, the text can be cut for both tokenizers: the tokens between two cuts
are a group, and all its ids are linked across. How many documents of a corpus
link two ids says how well they translate into each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronlake.llm.encoding import slices_of
from patronlake.llm.tables import read_table, tokenizer_path
from patronlake.session import written

# So many of the most frequent id pairs are sent to all tasks; the others are joined.
FREQUENT_PAIRS = 2**20
# Groups with more links than this first put equal ids together.
_MANY_LINKS = 1024
# Both vocabularies part a text before a space that follows another character, so the units between are remembered.
_UNITS = re.compile(r"(?<=\S)(?= )")
MEMO_UNITS = 400_000
# What byte-level vocabularies of this kind never merge across.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
ADDED = {"n_a": T.LongType(), "n_b": T.LongType(), "n_groups": T.LongType(), "n_links": T.LongType(),
         "groups": T.StringType(), "pairs": T.BinaryType(), "times": T.BinaryType()}


def _spelled_bytes() -> dict[str, int]:
    """How byte-level vocabularies spell the 256 bytes: printable ones as themselves, the others from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Groups and links of the tokens of ``byte_file`` (side a) and ``piece_file`` (side b).

    The byte-level vocabulary numbers its entries in the order of their merges.
    """

    def __init__(self, byte_file: str, piece_file: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        spelled, vocabulary = _spelled_bytes(), Tokenizer.from_file(byte_file)
        entries = sorted(vocabulary.get_vocab().items(), key=lambda entry: entry[1])
        self._bytes_a = [bytes(spelled[c] for c in token) for token, _ in entries]
        ranks = {token: i for i, token in enumerate(self._bytes_a) if i not in vocabulary.get_added_tokens_decoder()}
        self._a = tiktoken.Encoding(byte_file, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_file=piece_file)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("pieces with a space inside are not supported")
        self._space = pieces.index("▁")
        self._memo: dict[str, tuple[bytes, bytes] | None] = {}
        self._bytes_b = [bytes([int(code[1], 16)]) if (code := _BYTE_PIECE.fullmatch(piece)) else piece.replace("▁", " ").encode()
                         for piece in pieces]
        if max(len(self._bytes_a), len(self._bytes_b)) > 2**16:
            raise ValueError("vocabularies may have 65,536 entries at most")
        self._sizes = [np.array([len(x) for x in side]) for side in (self._bytes_a, self._bytes_b)]
        self._names = [{sep: np.array([f"{i}{sep}" for i in range(len(side))], dtype=object) for sep in (",", last)}
                       for side, last in ((self._bytes_a, "|"), (self._bytes_b, ";"))]

    def _encode_new(self, units: list[str]) -> dict[str, tuple[bytes, bytes] | None]:
        """Both sides' ids of texts that begin with a space; None where a side's bytes differ from the text.

        They are encoded as one text, halved again and again where its bytes don't come back.
        """
        text = "".join(units)
        # The piece model puts a space before a text by itself, but not before an empty one.
        coded = [self._a.encode_to_numpy(text, disallowed_special=()),
                 np.array(self._b.encode(text[1:], num_threads=1) or [self._space] * (text == " "), dtype="<u4")]
        if any(b"".join(map(known.__getitem__, ids.tolist())) != text.encode()
               for ids, known in zip(coded, (self._bytes_a, self._bytes_b))):
            half = len(units) // 2
            return self._encode_new(units[:half]) | self._encode_new(units[half:]) if half else {text: None}
        ends = np.cumsum([len(u.encode()) for u in units])
        sides = []
        for ids, sizes in zip(coded, self._sizes):
            stops = (4 * np.searchsorted(np.cumsum(sizes[ids]), ends, "right")).tolist()
            packed = ids.tobytes()
            sides.append([packed[x:y] for x, y in zip([0, *stops], stops)])
        return dict(zip(units, zip(*sides)))

    def _tokens(self, texts: Sequence[str | None]) -> list[pd.DataFrame]:
        """The tokens of each side: doc (place in ``texts``), id, start and end; none where bytes don't come back."""
        split, known = [_UNITS.split(" " + t) if t else [] for t in texts], self._memo
        new = {unit for units in split for unit in units if unit not in known}
        # White space at the end of a text must stay there.
        last = {unit for unit in new if unit[-1].isspace()}
        known.update(self._encode_new(list(new - last)))
        for unit in last:
            known.update(self._encode_new([unit]))
        coded: tuple[list[bytes], list[bytes]] = ([], [])
        for units in split:
            pairs = [known[unit] for unit in units]
            for side, ids in zip(coded, zip(*pairs) if pairs and None not in pairs else ((), ())):
                side.append(b"".join(ids))
        if len(known) > MEMO_UNITS:
            for unit in new:
                del known[unit]
        sides = []
        for rows, sizes in zip(coded, self._sizes):
            ids = np.frombuffer(b"".join(rows), dtype="<u4").astype(np.int64)
            ends = np.cumsum(sizes[ids])
            sides.append(pd.DataFrame({"doc": np.repeat(np.arange(len(rows)), [len(r) // 4 for r in rows]), "id": ids,
                                       "start": ends - sizes[ids], "end": ends}))
        return sides

    def _links(self, a: pd.DataFrame, b: pd.DataFrame, group_a: np.ndarray, group_b: np.ndarray,
               groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct linked id pairs of each document: documents, pairs, and how often each is linked."""
        in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        many = in_a * in_b > _MANY_LINKS
        partners = np.where(many, 0, in_b)[group_a]
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) + np.repeat(first_b[group_a] - (np.cumsum(partners) - partners), partners)
        ids_a, ids_b, docs = a["id"].to_numpy(), b["id"].to_numpy(), a["doc"].to_numpy()
        keys, times = np.unique(docs[left] << 32 | ids_a[left] << 16 | ids_b[right], return_counts=True)
        if many.any():
            more = [(keys, times)]
            for g in np.flatnonzero(many):
                x, x_times = np.unique(ids_a[first_a[g]:first_a[g] + in_a[g]], return_counts=True)
                y, y_times = np.unique(ids_b[first_b[g]:first_b[g] + in_b[g]], return_counts=True)
                more.append(((docs[first_a[g]] << 32 | x[:, None] << 16 | y).ravel(), np.outer(x_times, y_times).ravel()))
            all_keys, all_times = map(np.concatenate, zip(*more))
            order = np.argsort(all_keys, kind="stable")
            keys, firsts = np.unique(all_keys[order], return_index=True)
            times = np.add.reduceat(all_times[order], firsts)
        return keys >> 32, keys & (2**32 - 1), times

    def align(self, texts: Sequence[str | None]) -> dict[str, list]:
        """The columns ADDED for each text."""
        a, b = self._tokens(texts)
        covering = [pd.merge_asof(x.rename(columns={"end": "own_end"})[["doc", "start", "own_end"]], y[["doc", "start", "end"]],
                                  on="start", by="doc") for x, y in ((a, b), (b, a))]
        overlaps = pd.concat(covering)
        cut = np.zeros(a["end"].max() + 1 if len(a) else 0, dtype=bool)
        cut[overlaps.loc[overlaps["own_end"] == overlaps["end"], "own_end"].to_numpy()] = True
        cuts = np.flatnonzero(cut)
        group_a, group_b = (np.searchsorted(cuts, side["end"].to_numpy()) for side in (a, b))
        in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        before_a, before_b = np.cumsum(in_a), np.cumsum(in_b) - in_b

        # Both sides' ids in their order in the groups, each with the character that follows it.
        spelled = np.empty(len(a) + len(b), dtype=object)
        for side, group, shift, names, last in ((a, group_a, before_b, self._names[0], "|"), (b, group_b, before_a, self._names[1], ";")):
            ends = np.append(group[1:] != group[:-1], True)[:len(group)]
            ids = side["id"].to_numpy()
            spelled[np.arange(len(side)) + shift[group]] = np.where(ends, names[last][ids], names[","][ids])

        count = len(texts)
        n_a, n_b = (np.bincount(side["doc"], minlength=count) for side in (a, b))
        group_doc = a["doc"].to_numpy()[before_a - 1]
        n_groups = np.bincount(group_doc, minlength=count)
        n_links = np.zeros(count, dtype=np.int64)
        np.add.at(n_links, group_doc, in_a * in_b)
        docs, pairs, times = self._links(a, b, group_a, group_b, len(cuts))
        bounds, tokens = np.searchsorted(docs, np.arange(count + 1)), np.append(0, np.cumsum(n_a + n_b))
        pairs, times = pairs.astype("<u4"), times.astype("<u4")
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
                "groups": ["".join(spelled[x:y].tolist())[:-1] for x, y in zip(tokens[:-1], tokens[1:])],
                **{name: [values[x:y].tobytes() for x, y in zip(bounds[:-1], bounds[1:])]
                   for name, values in (("pairs", pairs), ("times", times))}}


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def with_alignment(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Replace ``text`` by its alignment.

    Added are the number of tokens of each side, groups and links; ``groups`` as
    text, ``a1,a2|b1;a3|b2,b3`` in ids; and the distinct linked ``pairs`` (a's
    id times 65,536 plus b's id) with how many ``times`` each is linked, as
    packed little-endian unsigned 32-bit integers. Null and empty texts, and those that a
    tokenizer does not give back byte by byte, have no tokens. All rows stay;
    columns with the names of added ones are replaced.
    """
    kept = [c for c in documents.columns if c != "text" and c not in ADDED]
    schema = T.StructType([*documents.select(*kept).schema, *[T.StructField(n, t) for n, t in ADDED.items()]])
    types = dict(zip(ADDED, [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_file, piece_file)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for rows in slices_of(texts):
                found = aligner.align(texts[rows])
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *(pa.array(found[n], types[n]) for n in ADDED)],
                                                 [*kept, *ADDED])

    return documents.select(*kept, "text").mapInArrow(convert, schema)


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """In how many documents each id pair is linked (docs), and whether no pair of its a id is in more (best)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, docs = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(docs.astype(np.int64))], ["pair", "docs"])

    counts = written(aligned.select("pairs").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
                     .withColumn("a", F.shiftright("pair", 16)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    # At most one row per entry of a's vocabulary.
    return counts.join(F.broadcast(most), "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def link_counts(aligned: DataFrame, links: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Of each row of ``aligned`` (row, pairs, times) the links that are their a id's best, and the sum of all links' docs.

    ``row`` tells rows apart. The ``frequent_pairs`` most frequent pairs at
    most are looked up in every task; the rest is joined.
    """
    levels = links.agg(*[F.count_if(F.col("docs") >= 2**i) for i in range(63)]).first()
    least = 2 ** next((i for i, n in enumerate(levels) if n <= frequent_pairs), 63)
    table = links.where(F.col("docs") >= least).orderBy("pair").toArrow()
    # An entry behind the last one, which no pair equals.
    known = [np.append(table.column(i).to_numpy(), end) for i, end in enumerate((np.int64(-1), np.int64(0), False))]
    known = aligned.sparkSession.sparkContext.broadcast(known)
    schema = "row long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>"
    rare_type = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, docs, best = known.value
        for batch in batches:
            sums, rare = np.zeros((2, batch.num_rows), dtype=np.int64), []
            for i, packed in enumerate(zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist())):
                pairs, times = (np.frombuffer(x, dtype="<u4").astype(np.int64) for x in packed)
                at = np.searchsorted(pair[:-1], pairs)
                found = pair[at] == pairs
                sums[:, i] = times[found] @ best[at[found]], times[found] @ docs[at[found]]
                rare.append([{"pair": p, "times": t} for p, t in zip(pairs[~found].tolist(), times[~found].tolist())])
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums), pa.array(rare, rare_type)],
                                             ["row", "n_best", "count_sum", "rare"])

    looked_up = written(aligned.select("row", "pairs", "times").mapInArrow(look_up, schema), "link-counts")
    others = (looked_up.select("row", F.inline("rare")).join(links.where(F.col("docs") < least), "pair")
              .select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                      (F.col("times") * F.col("docs")).alias("count_sum")))
    return looked_up.select("row", "n_best", "count_sum").union(others).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_alignments(spark: SparkSession, folder: str, tokenizer_folder: str | None = None,
                        frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary align in every document."""
    files = [tokenizer_path(name, tokenizer_folder) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = written(with_alignment(read_table(spark, folder, "documents").select("doc_id", "text"), *files)
                      .withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id()), "alignments")
    links = written(linked_pairs(aligned), "linked-pairs")
    return (aligned.join(link_counts(aligned, links, frequent_pairs), "row")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
