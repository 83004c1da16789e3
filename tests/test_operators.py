"""Operators against brute-force versions on small rows built here."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronlake.operators import core
from patronlake.session import fresh_path
from patronlake.sources.sinks import list_files, sink_csv_export


def test_pivot_keeps_greatest_value_and_aliases(spark):
    eav = spark.createDataFrame(
        [(1, "city", "Pune"), (1, "city", "Agra"), (1, "linked_in", "b"), (1, "linkedin", "a"),
         (2, "city", None), (3, "other", "x")], "e int, k string, v string")
    out = core.pivot_eav(eav, "e", "k", "v", {"city": "city", "li": ("linked_in", "linkedin")})
    rows = {r["e"]: (r["city"], r["li"]) for r in out.collect()}
    assert rows == {1: ("Pune", "b"), 2: (None, None)}


def test_latest_per_key_nulls_lose_and_ties_break(spark):
    df = spark.createDataFrame(
        [("a", None, 5, "x"), ("a", 2, 1, "y"), ("a", 2, 3, "z"), ("b", None, 1, "w")],
        "k string, m int, i int, v string")
    out = core.latest_per_key(df, ["k"], [F.col("m"), F.col("i")], ["m", "i", "v"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", 2, 3, "z"), ("b", None, 1, "w")]


def test_dense_keys_are_gap_free_over_many_ranges(spark):
    df = spark.range(300_000).selectExpr("concat('id-', lpad(id * 7, 8, '0')) AS u", "id", "repeat('x', 40) AS filler")
    keyed = core.dense_keys(df.repartition(5), "u", "k")
    assert keyed.columns == ["u", "id", "filler", "k"]
    assert keyed.where("k <> id + 1").count() == 0 and keyed.count() == 300_000


def test_positions_start_anew_in_every_group(spark):
    rows = [(g, i) for g in ("a", "b", None) for i in range(50)] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(4)
    got = {(r.g, r.v): r.position for r in core.ordered_positions(df, ["v"], ["g"]).collect()}
    want = {(g, i): i + (g == "a") for g in ("a", "b", None) for i in range(50)} | {("a", None): 0}
    assert got == want


def test_upsert_is_idempotent_and_treats_null_key_as_empty(spark):
    target = spark.createDataFrame([("s", "1", None, "old"), ("s", "2", "p", "keep")],
                                   "store string, o string, p string, v string")
    batch = spark.createDataFrame([("s", "1", "", "new")], "store string, o string, p string, v string")
    once = core.upsert_by_key(target, batch, ["store", "o", "p"], nullable_keys=["p"])
    twice = core.upsert_by_key(once, batch, ["store", "o", "p"], nullable_keys=["p"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [
        ("s", "1", "", "new"), ("s", "2", "p", "keep")]


def test_append_new_only_keeps_batch_repeats_and_reruns_add_nothing(spark):
    target = spark.createDataFrame([(1, "a")], "id int, v string")
    batch = spark.createDataFrame([(1, "dup"), (2, "b"), (2, "b")], "id int, v string")
    once = core.append_new_only(target, batch, "id")
    assert sorted(map(tuple, once.collect())) == [(1, "a"), (2, "b"), (2, "b")]
    assert once.count() == core.append_new_only(once, batch, "id").count()


def test_checks_count_repeated_values_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    u, n = core.check_column(df, "t", "k", ["unique", "not_null"]).collect()
    assert (u["check"], u["violations"]) == ("unique", 1)
    assert (n["check"], n["violations"]) == ("not_null", 2)


def test_larger_tables_are_dealt_to_more_tasks(spark):
    small, large = spark.range(0, 100, 1, 2), spark.range(0, 100, 1, 6)
    assert core.shuffle_tasks(small) == 32 and core.shuffle_tasks(small, large) == 96


def test_csv_export_makes_its_rows_in_many_tasks(spark):
    path = fresh_path(spark, "exports", "parts")
    sink_csv_export(spark.range(0, 40, 1, 4).select("id", F.spark_partition_id().alias("task")), path)
    assert sum(name.endswith(".csv") for name in list_files(spark, path)) == 1
    rows = spark.read.option("header", "true").csv(path).collect()
    assert len(rows) == 40 and {r["task"] for r in rows} == {"0", "1", "2", "3"}
