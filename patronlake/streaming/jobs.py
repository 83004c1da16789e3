"""Structured Streaming versions of the incremental jobs.

Each job reads files as they land in a folder, keeps per-key state in a
streaming aggregation (checkpointed, so a restart resumes exactly where it
stopped), and adds every micro-batch's updated keys to a table of changes.
Update output carries the full current value of each changed key, so a replayed
micro-batch gives the same table. No watermark
is set: events may arrive a year late and must still count, so state is kept
for every key (use the RocksDB state store for large state).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronlake.functions.contact import normalize_email
from patronlake.functions.dates import utc_date
from patronlake.operators.core import latest_per_key
from patronlake.plans.marketing import DELIVERY_METRICS
from patronlake.sources.landing import STORE_ORDER_COLUMNS, merge_store_orders, type_store_lines
from patronlake.sources.sinks import ChangeTable


def _keyed_table(spark: SparkSession, root: str, keys: Sequence[str]) -> ChangeTable:
    """A table in which the rows of a later batch replace those with the same keys."""
    return ChangeTable(spark, root, lambda rows: latest_per_key(rows, keys, ["_batch"]))


def run_available(stream_writer) -> None:
    """Process every file available now, in as many micro-batches as needed, then stop."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int,
                 bytes_per_batch: int | None = None) -> DataFrame:
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(folder)


# ----------------------------------------------------------- CRM contacts
def stream_crm_contacts(spark: SparkSession, folder: str, schema: T.StructType, checkpoint: str,
                        table_root: str, files_per_batch: int = 1) -> DataFrame:
    """Keep the current CRM contact per id while versions stream in out of
    order and repeated; returns the current table (tombstoned ids removed).

    Per id the state keeps the newest version (modified time, NULLs losing,
    then load time) and whether any version was archived.
    """
    versions = _file_stream(spark, folder, schema, files_per_batch)
    order = F.struct(F.col("modified_at"), F.col("_ingested_at"))
    payload = F.struct(F.col("email"), F.col("modified_at"),
                       F.coalesce(F.col("archived"), F.lit(False)).alias("archived"))
    state = versions.groupBy(F.col("id").alias("crm_contact_id")).agg(
        F.max_by(payload, order).alias("newest"),
        F.max(F.coalesce(F.col("archived"), F.lit(False))).alias("archived_seen"))
    table = _keyed_table(spark, table_root, ["crm_contact_id"])
    run_available(state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(table.add))
    current = table.read()
    return current.where(~F.col("newest.archived")).select(
        "crm_contact_id", normalize_email(F.col("newest.email")).alias("email"),
        F.col("newest.modified_at").alias("modified_at"), "archived_seen")


# --------------------------------------------------------- delivery flags
def stream_delivery_flag_state(spark: SparkSession, folder: str, schema: T.StructType, checkpoint: str,
                               table_root: str, files_per_batch: int = 1) -> DataFrame:
    """Per-delivery engagement flags kept current as delivery events stream
    in; repeated events count once and late events still set their flag."""
    events = _file_stream(spark, folder, schema, files_per_batch)
    aggs = [F.max((F.col("metric") == m).cast("int")).alias(m) for m in DELIVERY_METRICS]
    aggs.append(F.min(F.when(F.col("metric") == "opened", F.col("created_at"))).alias("first_open_at"))
    state = events.groupBy("delivery_id").agg(*aggs)
    table = _keyed_table(spark, table_root, ["delivery_id"])
    run_available(state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(table.add))
    return table.read()


def delivery_flags_for(deliveries: DataFrame, flag_state: DataFrame | None) -> DataFrame:
    """Flags of every known delivery (0 without events); unknown deliveries' events are ignored."""
    base = deliveries.select("delivery_id")
    if flag_state is None:
        return base.select("delivery_id", *[F.lit(0).alias(m) for m in DELIVERY_METRICS],
                           F.lit(None).cast("timestamp").alias("first_open_at"))
    j = base.join(flag_state, "delivery_id", "left")
    return j.select("delivery_id", *[F.coalesce(F.col(m), F.lit(0)).cast("int").alias(m)
                                     for m in DELIVERY_METRICS], "first_open_at")


# ----------------------------------------------- newsletter daily engagement
def stream_newsletter_daily(spark: SparkSession, folder: str, schema: T.StructType, checkpoint: str,
                            table_root: str, files_per_batch: int = 1) -> DataFrame:
    """Daily newsletter opens and clicks, updating past days as late events arrive.

    The state is per (day, newsletter, delivery): the number of open events and
    whether a click happened. Distinct counts are not streaming aggregates, so
    the day totals are a plain aggregation over the merged state table.
    """
    events = _file_stream(spark, folder, schema, files_per_batch) \
        .where(F.col("newsletter_id").isNotNull() & F.col("metric").isin("opened", "clicked"))
    state = events.groupBy(utc_date(F.col("created_at")).alias("event_date"), "newsletter_id", "delivery_id").agg(
        F.count_if(F.col("metric") == "opened").alias("open_events"),
        F.max((F.col("metric") == "clicked").cast("int")).alias("clicked"))
    keys = ["event_date", "newsletter_id", "delivery_id"]
    table = _keyed_table(spark, table_root, keys)
    run_available(state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(table.add))
    return daily_engagement(table.read())


def daily_engagement(state: DataFrame) -> DataFrame:
    return state.groupBy("event_date", "newsletter_id").agg(
        F.count_if(F.col("open_events") > 0).cast("bigint").alias("opens"),
        F.count_if(F.col("clicked") == 1).cast("bigint").alias("clicks"),
        F.sum("open_events").cast("bigint").alias("open_events"))


# ------------------------------------------------------------ store orders
def stream_store_order_files(spark: SparkSession, folder: str, schema: T.StructType, checkpoint: str,
                             table_root: str, files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Upsert store order lines as export files arrive.

    The file source's checkpoint records every processed file, so none is
    applied twice; each micro-batch is typed, deduplicated and merged with the
    newest load winning (by load time, not by arrival), so the final table is
    the same whatever order the files arrive in.

    With ``bytes_per_batch`` a micro-batch takes files up to that size in all
    instead of a number of files. Shops export many small files, and each
    micro-batch costs seconds, so a backlog then takes time by its size.
    """
    lines = _file_stream(spark, folder, schema, files_per_batch, bytes_per_batch)
    table = ChangeTable(spark, table_root, lambda rows: merge_store_orders(None, rows.drop("_batch")))

    def land(batch: DataFrame, batch_id: int) -> None:
        table.add(type_store_lines(batch), batch_id)

    run_available(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land))
    return table.read().select(*STORE_ORDER_COLUMNS)
