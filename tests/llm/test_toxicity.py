from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from corpus_rows import DOCUMENTS
from patronlake.llm import gru
from patronlake.llm.toxicity import fit_toxicity, harmless_documents, held_out, with_toxicity


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.WindowNetwork()
    for k, v in network.weights.items():
        network.weights[k] = rng.normal(0, 0.3, v.shape)
    words, labels = [b"ab", b"clown", b"zzz"], np.array([1, 0, 1, 0.0])
    numbers = np.full((4, gru.WINDOW), -1)
    for row, places in enumerate(([0, 1, 2], [1, 1], [2, 0, 0, 1, 2], [0])):
        numbers[row, :len(places)] = places

    def loss():
        odds = network._attend(network._read(network.gates(network.embed(words)), numbers), numbers)[2]
        return np.mean(np.log1p(np.exp(odds)) - labels * odds)

    gradients, codes = network.gradients(words, numbers, labels), gru.character_runs(words)[0]
    for k, v in network.weights.items():
        at = (codes[0], 3) if k == "table" else tuple(s // 2 for s in v.shape)
        old = v[at]
        v[at] = old + 1e-2
        up = loss()
        v[at] = old - 1e-2
        assert abs((up - loss()) / 2e-2 - gradients[k][at]) < 1e-4
        v[at] = old


def test_windows_overlap_and_cover_all_words():
    for n in (0, 1, 63, 64, 65, 96, 97, 500):
        places = gru.windows_of(n)
        assert set(places[places >= 0]) == set(range(n)) and (places[1:, 0] < places[:-1, 0] + gru.WINDOW).all()
    assert gru.words_of(b"A-b, " + b"x" * 50) == [b"a", b"b", b"x" * 24, b"x" * 24, b"xx"]


def test_held_out_texts_are_told_apart(spark):
    rnd = random.Random(5)
    common = ["".join(rnd.choice("abdegilnorst") for _ in range(rnd.randint(2, 8))) for _ in range(400)]
    rows, marks = [], []
    for i in range(700):
        words = [rnd.choice(common) for _ in range(rnd.choice([30, 120, 400]))]
        if i % 3 == 0:
            for _ in range(len(words) // 25 + 1):
                words[rnd.randrange(len(words))] = "zumpf" + rnd.choice(["er", "ig", "", "los", "en"])  # an invented insult
        rows.append((i, " ".join(words), "en", "s", 1))
        marks.append((i, 1, int(i % 3 == 0)))
    df = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame(marks + [(None, 1, 1), (1, 1, None)], "doc_id long, quality int, toxic int")
    network = fit_toxicity(df, labels)
    scored = with_toxicity(df, network).withColumn("held_out", held_out(F.col("doc_id"))).where("held_out").collect()
    right = sum((r.toxicity >= 0.5) == (r.doc_id % 3 == 0) for r in scored)
    assert len(scored) > 90 and right >= 0.95 * len(scored)


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, "en", "s", 1), (1, "", "en", "s", 1), (None, "a b", None, None, None), (3, "word " * 9000, "en", "s", 1)]
    df = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "7 AS toxicity")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.toxicity for r in with_toxicity(df, fit_toxicity(df, none)).collect()] == [0.0] * 4
    scores = [r.toxicity for r in with_toxicity(df, gru.WindowNetwork()).collect()]
    assert all(0 <= s <= 1 for s in scores)
    clean = harmless_documents(df, none)
    assert sorted(clean.columns) == sorted(df.columns) and clean.count() == 4
    assert with_toxicity(df.where("false"), gru.WindowNetwork()).count() == 0
