from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from patronlake.llm import alignment
from patronlake.llm.alignment import document_alignments


@pytest.fixture(scope="module")
def token_bytes(tokenizer_folder):
    """Two functions from a text to its tokens as (id, bytes)."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a = Tokenizer.from_file(os.path.join(tokenizer_folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(tokenizer_folder, "piece_bpe_32k.model"))
    assert ByteLevel().decode(["Ġa"]) == " a"

    def side_a(text):
        found = a.encode(" " + text, add_special_tokens=False)
        # Offsets are in characters; bytes of one character may be spread over tokens, so the lengths come from the entries.
        return [(i, len(t)) for i, t in zip(found.ids, found.tokens)]

    def side_b(text):
        return [(i, 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())) for i in b.encode(text)]

    return side_a, side_b


def brute_force(texts, token_bytes):
    documents = []
    for text in texts:
        size = len((" " + (text or "")).encode())
        sides = [side(text) if text and "▁" not in text else [] for side in token_bytes]
        ends = []
        for side in sides:
            assert sum(n for _, n in side) in (0, size)
            ends.append([sum(n for _, n in side[:i + 1]) for i in range(len(side))])
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[i for (i, _), end in zip(side, at) if low < end <= high] for side, at in zip(sides, ends)]
                  for low, high in zip([0, *cuts], cuts)]
        documents.append((sides, groups, [(x, y) for a, b in groups for x in a for y in b]))
    counts, most = Counter(pair for *_, links in documents for pair in set(links)), defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    out = []
    for sides, groups, links in documents:
        spelled = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        out.append((len(sides[0]), len(sides[1]), len(groups), len(links), sum(counts[x] == most[x[0]] for x in links),
                    sum(counts[x] for x in links), hashlib.sha256(spelled.encode()).hexdigest() if spelled else ""))
    return out


@pytest.mark.parametrize("frequent, many", [(2**20, 1024), (40, 3), (0, 1024)])
def test_alignment_equals_brute_force(spark, tmp_path, token_bytes, monkeypatch, frequent, many):
    monkeypatch.setattr(alignment, "_MANY_LINKS", many)
    rng = random.Random(2)
    parts = ["the", "straightforward", " ", "  ", "\n", "\t", "é", "𝄞", "日本語", "-----", "=" * 9, "don't", "<|endoftext|>", "<s>", "</s>", "2024",
             "\x1c", " ", "Ġ", "\x00"]
    texts = [None, "", " ", "▁ is not a space", "same", "same", "=" * 700]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, document_alignments(spark, str(tmp_path), frequent_pairs=frequent).collect()))
    assert [r[1:] for r in found] == brute_force(texts, token_bytes)


def test_no_documents_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_alignments(spark, str(tmp_path)).collect() == []
