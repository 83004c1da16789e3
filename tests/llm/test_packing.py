from __future__ import annotations

import os
import random
import zlib

from corpus_rows import DOCUMENTS
from patronlake.llm.encoding import TextEncoder
from patronlake.llm.packing import assemble_sequences, cut_documents, pack_pieces, packed_documents, plan_sequences


def filled(plan, counts, capacity):
    """Each sequence's places, one piece at a time."""
    rows = sorted(plan)
    sequences = {}
    for n, count in counts.items():
        own = [r for r in rows if r[0] == n]
        for number in range(count):
            _, first, each, sequence, offset = [r for r in own if r[1] <= number][-1]
            step = number - first
            sequences.setdefault(sequence + step // each, []).append((offset + step % each * n, n))
    for places in sequences.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end <= capacity
    return len(sequences)


def test_plan_fills_sequences_without_gaps():
    rnd = random.Random(3)
    for _ in range(60):
        capacity = rnd.choice([1, 2, 7, 30, 64])
        counts = {rnd.randint(1, capacity): rnd.randint(1, 40) for _ in range(rnd.randint(0, 20))}
        used = filled(plan_sequences(counts, capacity), counts, capacity)
        total = sum(n * c for n, c in counts.items())
        assert -(-total // capacity) <= used <= 1.5 * total / capacity + 1


def test_long_pieces_meet_their_best_partner():
    assert filled(plan_sequences({6: 1, 4: 1, 5: 2, 9: 1, 1: 1}, 10), {6: 1, 4: 1, 5: 2, 9: 1, 1: 1}, 10) == 3


def test_odd_documents_come_back_whole(spark, tokenizer_folder):
    path = os.path.join(tokenizer_folder, "byte_bpe_50k.json")
    texts = ["", None, "a b c", "a b c", "word, " * 700, "x" * 5000, "one two three four five six seven"]
    df = spark.createDataFrame([(i // 2, t, "en", None, 1) for i, t in enumerate(texts)] + [(None, "no id", "en", "s", 1)],
                               DOCUMENTS).selectExpr("*", "'clash' AS length", "1 AS piece", "2 AS offset")
    packed = pack_pieces(cut_documents(df, path, 64), 64)
    rows = packed.collect()
    encoder = TextEncoder(path)
    want = sorted(zlib.crc32(encoder.encode([t])[0]) for t in [*texts, "no id"])
    whole, last = [], b""
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id, len(r.ids) if r.piece == 0 else 0)):
        assert r.length == len(r.ids) // 4 and (r.piece == 0 or r.length == 64)
    single = [r for r in rows if sum(x.doc_id == r.doc_id for x in rows) == 1]
    assert all(zlib.crc32(r.ids) in want for r in single)
    long = sorted((r for r in rows if r.doc_id == 2), key=lambda r: r.start)
    both = b"".join(encoder.encode([texts[4]])) , b"".join(encoder.encode([texts[5]]))
    assert sum(r.length for r in long) * 4 == sum(map(len, both))
    joined = {r.sequence_id: bytes(r.ids) for r in assemble_sequences(packed).collect()}
    for r in rows:
        assert joined[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == r.ids
    assert all(len(x) <= 64 * 4 for x in joined.values())


def test_rows_without_a_valid_length_take_no_place(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 0), (4, 11), (5, 5)], "doc_id int, length int")
    got = {r.doc_id: (r.sequence_id, r.offset) for r in pack_pieces(df, 10).collect()}
    assert got[2] == got[3] == got[4] == (None, None) and {got[1][1], got[5][1]} == {0, 5}
    assert pack_pieces(df.where("false"), 10).count() == 0


def test_corpus_is_packed_tightly(spark, small_tables):
    rows = packed_documents(spark, small_tables).collect()
    sequences = len({r.sequence_id for r in rows})
    total = sum(r.length for r in rows)
    assert sequences <= 1.01 * total / 1024 + 1
