from __future__ import annotations

import random

import numpy as np
import xxhash

from corpus_rows import DOCUMENTS
from patronlake.llm.components import connected_components
from patronlake.llm.simhash import fingerprint, near_duplicates, one_of_each, similar_fingerprints


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(r, seed=42).intdigest() for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_long_paths_stars_and_repeats(spark):
    rnd = random.Random(8)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7), (300, 299), (299, 300)]
    links += [(rnd.randint(1000, 1100), rnd.randint(1000, 1100)) for _ in range(70)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in components(links, {n for x in links for n in x}).items() if n in nodes}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_close_pair_is_found(spark):
    rnd = random.Random(1)
    values = {rnd.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for v in list(values):
        for bits in (1, 1, 2, 2, 2, 3):
            values.add(v ^ sum(1 << k for k in rnd.sample(range(64), bits)))
    signed = [int(np.uint64(v).view(np.int64)) for v in values]
    found = similar_fingerprints(spark.createDataFrame([(v,) for v in signed], "simhash long")).distinct().collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert {tuple(r) for r in found} == want and len(want) > 200


def test_documents_equal_a_plain_comparison(spark):
    rnd = random.Random(3)
    # Invented texts: copies, texts with one word changed, empty and odd ones.
    base = [" ".join(rnd.choice(["sun", "Moon", "étoile", "star", "sky", "x"]) for _ in range(n)) for n in (1, 2, 3, 90, 400, 700)]
    texts = [None, "", " \t\n", "\xa0", *base, *base, *(b + " end" for b in base), *(b.upper() for b in base), "word " * 5000]
    rows = [(50 - i if i % 9 else None, t, "en", "s", 1) for i, t in enumerate(texts)] + [(3, "sun moon", "en", "s", 1)] * 2
    assert all(fingerprint((t or "").encode()) == plain_fingerprint(t) for t in texts)
    df = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'x' AS simhash", "1 AS component_id")
    prints = [plain_fingerprint(r[1]) for r in rows]
    links = [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 2]
    root = components(links, prints)
    first = {}
    for r, p in zip(rows, prints):
        first.setdefault(root[p], []).append(r[0])
    want = sorted((repr(r[0]), p, repr(min((x for x in first[root[p]] if x is not None), default=None)))
                  for r, p in zip(rows, prints))
    got = near_duplicates(df).collect()
    assert sorted((repr(r.doc_id), r.simhash & (2**64 - 1), repr(r.component_id)) for r in got) == want
    left = one_of_each(df)
    assert left.columns == df.columns and left.count() == len(first)
    assert near_duplicates(df.where("false")).count() == 0


def test_visits_to_anchors_are_not_broadcast(spark, capsys):
    similar_fingerprints(spark.range(3).toDF("simhash")).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
