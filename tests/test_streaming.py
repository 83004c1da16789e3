"""Streaming jobs reach the batch result whatever the arrival order, and a
restart over the same checkpoint neither loses nor double-counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from patronlake.operators.core import latest_per_key
from patronlake.plans import crm, marketing
from patronlake.sources.landing import STORE_TEXT_COLUMNS, merge_store_orders, type_store_lines
from patronlake.sources.raw import RawTables
from patronlake.sources.sinks import ChangeTable
from patronlake.streaming import jobs


def _split(df, folder, files, seed):
    (df.withColumn("_r", F.rand(seed)).repartitionByRange(files, "_r").drop("_r")
     .write.parquet(folder))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_crm_stream_equals_batch_and_restart_is_stable(spark, sf001, tmp_path):
    log = RawTables(spark, sf001).crm_contact_versions
    base = str(tmp_path)
    _split(log, f"{base}/in", 5, 1)
    streamed = jobs.stream_crm_contacts(spark, f"{base}/in", log.schema, f"{base}/ck", f"{base}/t")
    batch = crm.current_crm_contacts(log).select("crm_contact_id", "email", "modified_at")
    assert _same(streamed.select("crm_contact_id", "email", "modified_at"), batch)
    again = jobs.stream_crm_contacts(spark, f"{base}/in", log.schema, f"{base}/ck", f"{base}/t")
    assert _same(again, streamed)


def test_delivery_flag_stream_equals_touchpoint_flags(spark, sf001, tmp_path):
    raw = RawTables(spark, sf001)
    base = str(tmp_path)
    _split(raw.mail_metrics, f"{base}/in", 4, 2)
    state = jobs.stream_delivery_flag_state(spark, f"{base}/in", raw.mail_metrics.schema, f"{base}/ck",
                                            f"{base}/t")
    streamed = jobs.delivery_flags_for(raw.mail_deliveries, state).drop("first_open_at")
    batch = marketing.touchpoints(raw.mail_deliveries, raw.mail_metrics, None).select(
        F.col("touchpoint_id").alias("delivery_id"), *marketing.DELIVERY_METRICS)
    assert _same(streamed, batch)


def test_newsletter_daily_stream_counts_late_events_on_their_day(spark, sf001, tmp_path):
    metrics = RawTables(spark, sf001).mail_metrics
    base = str(tmp_path)
    _split(metrics, f"{base}/in", 4, 3)
    streamed = jobs.stream_newsletter_daily(spark, f"{base}/in", metrics.schema, f"{base}/ck", f"{base}/t")
    from patronlake.functions.dates import utc_date
    m = metrics.where(F.col("newsletter_id").isNotNull()).withColumn("event_date", utc_date(F.col("created_at")))
    batch = m.groupBy("event_date", "newsletter_id").agg(
        F.count_distinct(F.when(F.col("metric") == "opened", F.col("delivery_id"))).alias("opens"),
        F.count_distinct(F.when(F.col("metric") == "clicked", F.col("delivery_id"))).alias("clicks"),
        F.count_if(F.col("metric") == "opened").alias("open_events")) \
        .where((F.col("opens") > 0) | (F.col("clicks") > 0))
    assert _same(streamed, batch)


def test_store_stream_equals_batch_upsert(spark, sf001, tmp_path):
    lines = RawTables(spark, sf001).store_order_lines
    base = str(tmp_path)
    lines.repartition("_file_name").write.partitionBy("_file_name").parquet(f"{base}/in")
    schema = lines.drop("_file_name").schema.add("_file_name", "string")
    streamed = jobs.stream_store_order_files(spark, f"{base}/in", schema, f"{base}/ck", f"{base}/t",
                                             files_per_batch=40)
    assert _same(streamed, merge_store_orders(None, type_store_lines(lines)))


def test_store_stream_batches_follow_the_size_of_the_files_not_their_number(spark, tmp_path):
    # Made-up order lines: each of 40 small export files holds a newer load of one line.
    row = {c: None for c in STORE_TEXT_COLUMNS} | {"source_store": "shop", "product_id": "1"}
    rows = [row | {"order_id": str(i % 4), "quantity": str(i), "_file_name": f"f{i:02d}", "_ingested_at": dt.datetime(2024, 1, 1 + i % 28, i // 28)}
            for i in range(40)]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in STORE_TEXT_COLUMNS) + ", _ingested_at timestamp")
    lines.repartition("_file_name").write.partitionBy("_file_name").parquet(f"{tmp_path}/in")
    schema = lines.drop("_file_name").schema.add("_file_name", "string")
    size = sum(f.stat().st_size for f in (tmp_path / "in").rglob("*.parquet"))
    streamed = jobs.stream_store_order_files(spark, f"{tmp_path}/in", schema, f"{tmp_path}/ck", f"{tmp_path}/t", bytes_per_batch=size // 2)
    assert _same(streamed, merge_store_orders(None, type_store_lines(lines)))
    assert 2 <= len([p for p in (tmp_path / "ck" / "commits").iterdir() if p.name.isdigit()]) <= 4


def test_batches_write_only_their_rows_and_repeats_change_nothing(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path / "t"), lambda rows: latest_per_key(rows, ["k"], ["_batch"]), compact_after=3)
    assert table.read() is None
    table.add(spark.range(1000).selectExpr("id AS k", "0 AS v"), 0)
    for batch in (1, 2, 2, 3, 4):
        table.add(spark.createDataFrame([(7, batch), (2000 + batch, batch)], "k long, v int"), batch)
    rows = {r.k: r.v for r in table.read().collect()}
    assert len(rows) == 1004 and rows[7] == 4 and rows[8] == 0 and rows[2002] == 2
    parts = [p for p in (tmp_path / "t").iterdir() if "-part-" in p.name and not p.name.startswith("000000000000")]
    assert all(spark.read.parquet(str(p)).count() == 2 for p in parts) and len(parts) == 5
