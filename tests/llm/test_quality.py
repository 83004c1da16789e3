from __future__ import annotations

import random
import re
from collections import Counter

from corpus_rows import DOCUMENTS
from patronlake.llm.quality import good_documents, judge_quality, text_statistics

ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d e f g h " * 3, "x\n x\nx\n\n\nx\r\n", "no\xa0break\x1cwords <|> 50% & #*$",
             "a b c d e f g h i a b c d e f g h j b c d e f g h j", "👍 👍\n👍 👍\n", "w " * 30, "1 2 3 4 5 6 7 8"]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_plain_counts(spark):
    rnd = random.Random(4)
    texts = ODD_TEXTS + [" ".join(rnd.choice("ab") for _ in range(rnd.randint(0, 40))) for _ in range(60)]
    df = spark.createDataFrame([(i, t, None, None, 1) for i, t in enumerate(texts)], DOCUMENTS)
    rows = text_statistics(df.selectExpr("*", "'clash' AS n_words")).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} \
        == {i: counted(t) for i, t in enumerate(texts)}


def invented(rnd, n):
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 9))) for _ in range(n)) + "."


def test_junk_is_rejected_and_clean_texts_stay(spark):
    rnd = random.Random(9)
    rows = [(i, invented(rnd, rnd.randint(25, 300)), "en", None if i % 2 else "s", 1) for i in range(400)]
    rows += [(1000 + i, invented(rnd, 80).replace(" ", "### "), "en", "s", 1) for i in range(40)]
    rows += [(2000, "too short", "en", "s", 1), (2001, None, "xx", "small group", 1),
             (2002, "### " + invented(rnd, 60).replace(" ", "### "), "xx", "small group", 1)]
    df = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 AS distance", "'x' AS kept")
    kept = {r.doc_id for r in judge_quality(df).where("kept").collect()}
    assert kept == {*range(400)}
    good = good_documents(df)
    assert good.columns == df.columns and {r.doc_id for r in good.collect()} == kept


def test_small_groups_are_measured_against_their_language_or_all(spark):
    rnd = random.Random(5)
    # Invented texts. Language "a" is full of signs everywhere, "b" has none, and "c" has two documents in all.
    def signs(n):
        return invented(rnd, n).replace(" ", "# ")
    rows = [(i, signs(80), "a", f"s{i % 20}", 1) for i in range(100)]
    rows += [(100 + i, invented(rnd, 80), "b", f"s{i % 20}", 1) for i in range(300)]
    rows += [(1000, signs(80), "b", "s1", 1), (1001, invented(rnd, 80).replace(" ", "### "), "c", "s1", 1),
             (1002, invented(rnd, 80), "c", "s2", 1)]
    judged = judge_quality(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert all(r.distance is not None for r in judged)
    assert {r.doc_id for r in judged if not r.kept} == {1000, 1001}


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert judge_quality(empty).count() == 0 and good_documents(empty).columns == empty.columns


def test_verdicts_need_no_python_workers(spark):
    df = spark.createDataFrame([(1, "a", "en", "s", 1)], DOCUMENTS)
    plan = judge_quality(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
