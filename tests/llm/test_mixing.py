from __future__ import annotations

import random
from collections import Counter, defaultdict

from corpus_rows import DOCUMENTS
from patronlake.llm.mixing import mix_sources, mixed_texts, source_targets


def shared_out(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by giving out what is left, again and again, to the sources that are not full."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, full = {}, set()
    while len(full) < len(names):
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        level = left / sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and level * weight[s] > most * sizes[s]}
        if not over:
            return targets | {s: level * weight[s] for s in names if s not in full} | {s: most * sizes[s] for s in full}
        full |= over
    return {s: most * sizes[s] for s in names}


def test_targets_equal_repeated_sharing(spark):
    rnd = random.Random(2)
    for case in range(8):
        sizes = {f"s{i}": rnd.choice([0, 1, 50, rnd.randint(1, 10**6)]) for i in range(rnd.randint(1, 9))} | {None: 40 * case}
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        want = shared_out(sizes)
        assert {r.source for r in rows} == set(sizes)
        assert all(abs(r.target - want[r.source]) <= 1e-6 * (1 + want[r.source]) for r in rows)


def test_mix_comes_near_its_targets(spark):
    rnd = random.Random(6)
    rows = [(i, rnd.choice(["hot"] * 6 + ["b", "c", None]), rnd.choice([0, 3, rnd.randint(1, 900)])) for i in range(3000)]
    df = spark.createDataFrame(rows + rows[:50], "doc_id long, source string, size long").selectExpr("*", "'x' AS target")
    first, again = mix_sources(df).collect(), mix_sources(df.repartition(3)).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again)) and len(first) == 3050
    taken, targets = defaultdict(int), {}
    for r in first:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
        targets[r.source] = r.target
    assert all(abs(taken[s] - targets[s]) <= 900 for s in targets)


def test_mixed_texts_repeat_whole_rows(spark):
    rows = [(i, "w " * (i % 7), "en", "ab"[i % 2], i) for i in range(40)] + [(None, None, None, None, None)]
    df = spark.createDataFrame(rows, DOCUMENTS)
    got = Counter(tuple(r) for r in mixed_texts(df).collect())
    assert set(got) <= set(rows) and max(got.values()) <= 2 and mixed_texts(df).columns == df.columns
    assert mixed_texts(df.where("false")).count() == 0
    clashing = df.selectExpr("*", "1 AS size", "'x' AS target", "2 AS copies")
    assert mixed_texts(clashing).columns == clashing.columns and mixed_texts(clashing).count() == sum(got.values())
