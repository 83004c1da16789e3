from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from patronlake.llm import conversation_trie
from patronlake.llm.conversation_trie import conversation_prefixes, numbered_turns, prefix_trie, with_shared_starts

TURNS = "conv_id long, turn long, role string, text string, place string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def rebuilt(rows):
    """Each conversation's turns (role, text), begun like the first one of its group of twenty."""
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    out = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        out[c] = own.get(c - c % 20, [])[:h] + turns[h:]
    return out


def brute_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(convs) - 1) * words
    return sorted((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children.get(node, 0), leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest())
                  for node, convs in members.items())


def spark_trie(spark, rows):
    turns = numbered_turns(spark.createDataFrame(rows, TURNS))
    return sorted(map(tuple, prefix_trie(with_shared_starts(turns)).select(*COLUMNS).collect()))


def test_trie_equals_brute_force_on_odd_conversations(spark, monkeypatch):
    # Made-up turns from few texts, so that many beginnings are shared; some conversations run over several blocks.
    monkeypatch.setattr(conversation_trie, "STRETCH_BLOCKS", 2)
    monkeypatch.setattr(conversation_trie, "JOINED_IDS", 3)
    rng = random.Random(5)
    rows = []
    for conv in rng.sample(range(130), 90):
        for turn in range(rng.choice([1, 1, 2, 3, 5, 9, 30, 60])):
            role, text = rng.choice([("user", "a b"), ("user", "a b"), ("user", "a b"), (None, "c d e"), ("", None)])
            rows.append((conv, turn, role, text, "x"))
        if rng.random() < 0.3:
            rows.append((conv, None, "user", "first of all", "x"))
        if rng.random() < 0.2:
            rows.append(rows[-1])
    long = [(conv, turn, "user", "same", "x") for conv in range(200, 212) for turn in range(45)]
    assert spark_trie(spark, rows + long) == brute_trie(rebuilt(rows + long))


def test_conversation_of_one_turn_may_lose_it_and_no_rows_give_none(spark):
    assert zlib.crc32(b"1") % 4 and zlib.crc32(b"2") % 4
    rows = [(1, 0, "user", "x", ""), (2, 5, "user", "y", "")]
    ((conv, depth, parent, members, children, leaves, saved, ends),) = spark_trie(spark, rows)
    assert (conv, depth, parent, members, children, leaves, saved) == (1, 0, None, 2, 0, 1, 0)
    assert ends == hashlib.sha256(b"1,2").hexdigest()
    assert spark_trie(spark, []) == []


def test_tables_match_brute_force(spark, small_tables):
    for folder in (small_tables, os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        rows = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
        found = conversation_prefixes(spark, folder)
        assert found.where(F.col("conv_id").isNull()).isEmpty()
        assert sorted(map(tuple, found.select(*COLUMNS).collect())) == brute_trie(rebuilt(rows))
