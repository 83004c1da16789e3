from __future__ import annotations

import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_rows import DOCUMENTS
from patronlake.llm.encoding import TextEncoder
from patronlake.llm.perfect_hash import PerfectHash
from patronlake.llm.token_files import find_documents, read_manifest, write_token_files

# Invented texts with odd white space, marks and special-token spellings.
ODD_TEXTS = ["Hello  world", "", None, "a\n\n \n b", "it's they'll  I'M", "x\x1cy \x1f z", "tab\t\tend ", " lead",
             "<|endoftext|> as text", "a <|endoftext|><|startoftext|>b\n <|EndOfText|>", "é é İ ΣΑΣ ß", "　wide gap\x85\xa0x", "word " * 3000, "👍👍 #|#"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("memo", [0, 3, 1000])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_ids_equal_those_of_the_whole_text(tokenizer_folder, name, memo, specials_as_text):
    path = os.path.join(tokenizer_folder, name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = specials_as_text
    encoder = TextEncoder(path, memo, specials_as_text)
    for _ in range(2):
        got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(ODD_TEXTS)]
        assert got == [plain.encode(t or "", add_special_tokens=False).ids + [2] for t in ODD_TEXTS]


def test_perfect_hash_fills_every_slot_once():
    keys = np.random.default_rng(5).choice(10**12, 5000, replace=False).astype(np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(5000))
    assert PerfectHash.build(keys[:0]).slots(keys[:3]).tolist() == [-1] * 3


def test_files_round_trip_in_id_order(spark, tokenizer_folder):
    path = os.path.join(tokenizer_folder, "word_bpe_49k.json")
    rows = [(100 - i, t, "en", "s", 0) for i, t in enumerate(ODD_TEXTS)] + [(99, "repeated id", None, None, None),
                                                                         (None, "no id", "en", "s", 1)]
    df = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'x' AS ids", "1 AS start")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_token_files(df, folder, path)
    manifest = read_manifest(folder)
    got = find_documents(df, manifest).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    encoder = TextEncoder(path)
    want = sorted((r[0] or -1, encoder.encode([r[1]])[0]) for r in rows)
    assert sorted((r.doc_id or -1, bytes(r.ids)) for r in got) == want
    total = 0
    for r in got:
        assert r.start == total
        total += len(r.ids) // 4
    asked = spark.createDataFrame([(95,), (12345,), (99,), (95,), (-3,)], "doc_id int")
    found = sorted((r.doc_id, zlib.crc32(r.ids)) for r in find_documents(asked, manifest).collect())
    assert found == sorted((r[0], zlib.crc32(encoder.encode([r[1]])[0])) for r in rows if r[0] in (95, 99))


def test_one_id_over_many_shards(spark, tokenizer_folder):
    """A third of all rows share an id and spread over several files; all of them are found by it."""
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, 7, id) AS doc_id", "concat('text ', id) AS text")
    # Small ranges would be joined into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        manifest = write_token_files(df, tempfile.mkdtemp(prefix="run-", dir="/tmp"), os.path.join(tokenizer_folder, "word_bpe_49k.json"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(m[4] <= 7 <= m[5] for m in manifest) > 1
    got = find_documents(df, manifest)
    assert got.count() == 3000 and got.select("start").distinct().count() == 3000
    assert find_documents(df.where("doc_id = 7"), manifest).count() == df.where("doc_id = 7").count()


def test_no_documents_give_no_files(spark, tokenizer_folder):
    empty = spark.createDataFrame([], DOCUMENTS)
    manifest = write_token_files(empty, tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                                 os.path.join(tokenizer_folder, "word_bpe_49k.json"))
    assert manifest == [] and find_documents(empty, manifest).count() == 0
