"""Invariants of the table pipelines at sf0.01 and plan checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from patronlake.plans import events, loads, orders
from patronlake.sources.landing import type_store_lines
from patronlake.sources.raw import RawTables
from patronlake.operators.core import upsert_by_key
from patronlake.session import written
from patronlake.sources.sinks import KeyedTable, SnapshotTable


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_upsert_twice_equals_once(spark, sf001, tmp_path):
    lines = RawTables(spark, sf001).store_order_lines
    root = str(tmp_path / "orders")
    once = written(orders.upsert_store_batch(spark, lines, root), "once")
    n1 = once.count()
    twice = orders.upsert_store_batch(spark, lines, root)
    assert twice.count() == n1
    assert twice.exceptAll(once).count() == 0
    keys = once.select("source_store", "order_id", "product_id").distinct().count()
    assert keys == n1


def test_store_upsert_in_any_batch_order(spark, sf001, tmp_path):
    lines = RawTables(spark, sf001).store_order_lines
    files = sorted(r[0] for r in lines.select("_file_name").distinct().collect())
    half = set(files[::2])
    first = lines.where(F.col("_file_name").isin(*half))
    second = lines.where(~F.col("_file_name").isin(*half))
    root = str(tmp_path / "two_batches")
    orders.upsert_store_batch(spark, second, root)
    merged = orders.upsert_store_batch(spark, first, root)
    whole = orders.merge_store_orders(None, type_store_lines(lines))
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_small_batch_replaces_only_its_folders(spark, tmp_path):
    def files():
        return {str(p): p.stat().st_mtime_ns for p in (tmp_path / "t").rglob("*.parquet")}

    def newest(kept, new):
        return new if kept is None else upsert_by_key(kept, new, ["id"])

    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], folders=16)
    assert table.read() is None and table.upsert(spark.createDataFrame([], "id long, v string"), newest).count() == 0
    table.upsert(spark.range(500).selectExpr("id", "'old' AS v"), newest)
    before, batch = files(), spark.createDataFrame([(7, "new"), (900, "new")], "id long, v string")
    for _ in range(2):
        rows = table.upsert(batch, newest)
        assert rows.count() == 501 and sorted(r.id for r in rows.where("v = 'new'").collect()) == [7, 900]
    after = files()
    assert len(before.keys() - after.keys()) in (1, 2) and all(before[f] == after[f] for f in before.keys() & after.keys())
    # A run that stopped between its note and the end of the replacement is finished by the next reader.
    note = max((p for p in (tmp_path / "t-log").iterdir() if p.name.endswith("-done")), key=lambda p: p.name)
    note.unlink()
    assert table.read().count() == 501 and note.exists()


def test_crm_landing_advances_cursor_and_resumes(spark, sf001, tmp_path):
    source = RawTables(spark, sf001).crm_contact_versions
    at = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    base = str(tmp_path)
    first = loads.land_crm_increment(spark, source, f"{base}/log", f"{base}/state", "r1", at)
    assert first.count() == source.where(F.col("modified_at").isNotNull()).count()
    cursor = loads.stored_cursor(spark, f"{base}/state", "crm", "contacts")
    second = loads.land_crm_increment(spark, source, f"{base}/log", f"{base}/state", "r2", at)
    # Only boundary rows (modified exactly at the cursor) come again.
    assert second.count() == source.where(F.col("modified_at") >= F.lit(cursor)).count()
    assert loads.read_crm_log(spark, f"{base}/log").count() == first.count() + second.count()


def test_form_entry_append_is_rerun_safe(spark, sf001, tmp_path):
    entries = RawTables(spark, sf001).form_entries
    cutoff = F.lit(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    target = entries.where(F.col("date_created") < cutoff)
    batch = entries.where(F.col("date_created") >= cutoff - F.expr("INTERVAL 30 DAYS"))
    batch = batch.unionByName(batch.where(F.col("id") % 50 == 0))
    first = loads.append_form_entries(spark, target, batch, str(tmp_path / "a"))
    again = loads.append_form_entries(spark, first, batch, str(tmp_path / "b"))
    assert again.count() == first.count()
    dup_ids = batch.where((F.col("id") % 50 == 0) & (F.col("date_created") >= cutoff)).select("id").distinct().count()
    assert first.count() == entries.count() + dup_ids


def test_snapshot_table_keeps_previous_version_until_commit(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    table.publish(spark.range(3))
    table.publish(spark.range(5))
    assert table.read().count() == 5


def test_event_grain_conserves_revenue_and_lists_are_disjoint(spark, sf001):
    fact = orders.fact_orders_from(spark, sf001)
    rows = events.participation_from(spark, sf001)
    tickets = fact.where(F.col("product_name").isNotNull())
    from patronlake.functions.taxonomy import product_type
    expected = tickets.where(product_type(F.col("product_name")) == "event").agg(
        F.sum(F.when(F.col("is_completed"), F.col("net_revenue"))).alias("paid"),
        F.sum(F.when(F.col("is_refunded"), F.col("net_revenue"))).alias("refunded")).first()
    got = rows.agg(F.sum("revenue_paid").alias("paid"), F.sum("revenue_refunded").alias("refunded")).first()
    assert got["paid"] == expected["paid"] and got["refunded"] == expected["refunded"]
    rollup = events.event_rollup_from(rows)
    overlap = rollup.where(F.size(F.array_intersect("paid_event_names", "registered_event_names")) > 0)
    assert overlap.count() == 0


def test_date_dimension_covers_every_day(spark):
    d = loads.date_dimension(spark)
    assert d.count() == 6209
    row = d.where(F.col("date_key") == 20240401).first()
    assert (row["fiscal_year"], row["fiscal_quarter"], row["is_weekend"]) == (2024, 1, False)
    january = d.where(F.col("date_key") == 20240101).first()
    assert (january["fiscal_year"], january["fiscal_quarter"]) == (2023, 4)
