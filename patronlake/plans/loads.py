"""Loads and exports: raw-table copies, snapshot loading, incremental CRM
landing, append-only form entries, partitioned event tables, CSV lead lists,
activation outboxes and data-quality checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronlake.functions.contact import is_junk_email, is_valid_email, normalize_email
from patronlake.functions.dates import utc_date
from patronlake.operators.core import append_new_only, check_column, pivot_eav
from patronlake.session import fresh_path
from patronlake.sources.raw import RawTables
from patronlake.sources.sinks import KeyedTable, SnapshotTable, list_files, sink_csv_export, sink_partitioned

# ------------------------------------------------------------ table copies
COPY_SOURCES = ("site_users", "site_usermeta", "form_definitions", "form_entries", "form_entry_meta")

COPY_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_copied", T.LongType()),
    T.StructField("replaced", T.BooleanType())])


def copy_tables(spark: SparkSession, sources: dict[str, DataFrame], target_root: str) -> DataFrame:
    """Copy each source whole into the raw table of the same name.

    A non-empty source replaces its table (a new committed snapshot); an empty
    source leaves the existing table as it was, so a failed extract never
    blanks a table. Returns one report row per source.
    """
    report = []
    for name, df in sources.items():
        if df.isEmpty():
            report.append((name, 0, False))
            continue
        written = SnapshotTable(spark, f"{target_root}/{name}").publish(df)
        report.append((name, written.count(), True))
    return spark.createDataFrame(report, COPY_REPORT_SCHEMA)


def copy_site_tables(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return copy_tables(spark, {n: raw.table(n) for n in COPY_SOURCES}, fresh_path(spark, "raw_copies"))


# -------------------------------------------------------- snapshot loading
SNAPSHOT_REPORT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("files", T.LongType()),
    T.StructField("rows", T.LongType())])


def load_snapshots(spark: SparkSession, folder: str, kinds: tuple[str, ...], prefix: str,
                   target_root: str, version_tag: str = "v5") -> DataFrame:
    """Load every ``<kind>_<version>_*.parquet`` file of a snapshot folder into
    the table ``<prefix><kind>`` (full replace); kinds without files are
    skipped. Returns one report row per loaded kind."""
    names = list_files(spark, folder)
    report = []
    for kind in kinds:
        stem = f"{kind}_{version_tag}_"
        files = [n for n in names if n.startswith(stem) and n.endswith(".parquet")]
        if not files:
            continue
        df = spark.read.option("pathGlobFilter", f"{stem}*.parquet").parquet(folder)
        written = SnapshotTable(spark, f"{target_root}/{prefix}{kind}").publish(df)
        report.append((kind, len(files), written.count()))
    return spark.createDataFrame(report, SNAPSHOT_REPORT_SCHEMA)


# Snapshot kinds the marketing platform exports.
MARKETING_KINDS = ("people", "attributes", "deliveries", "metrics", "outputs", "subjects",
                   "campaigns", "newsletters", "segments", "actions", "content")


# ------------------------------------------------------- CRM incremental load
CRM_LANDED_COLUMNS = (
    "id", "owner_id", "created_at", "modified_at", "email", "first_name", "last_name", "phone",
    "job_title", "company_name", "lifecycle_stage", "archived", "properties_json", "associations_json",
    "_source", "_ingestion_id", "_loaded_at",
)

# CRM property keys flattened into columns when landing contacts.
CRM_CONTACT_PROPERTIES = {
    "email": "email", "first_name": "firstname", "last_name": "lastname", "phone": "phone",
    "job_title": "jobtitle", "company_name": "company", "lifecycle_stage": "lifecyclestage",
}

CURSOR_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("object", T.StringType()),
    T.StructField("last_modified_at", T.TimestampType()), T.StructField("updated_at", T.TimestampType())])


def stored_cursor(spark: SparkSession, state_root: str, source: str, obj: str):
    """Newest stored cursor of one object, or None."""
    state = SnapshotTable(spark, f"{state_root}/ingest_state").read()
    if state is None:
        return None
    row = (state.where((F.col("source") == source) & (F.col("object") == obj))
           .agg(F.max_by("last_modified_at", "updated_at").alias("c")).first())
    return row["c"] if row else None


def flatten_crm_contacts(changed: DataFrame, run_id: str, at: dt.datetime) -> DataFrame:
    props = {out: F.get_json_object(F.col("properties_json"), f"$.{key}")
             for out, key in CRM_CONTACT_PROPERTIES.items()}
    return changed.select(
        "id", "owner_id", "created_at", "modified_at", *[c.alias(n) for n, c in props.items()],
        F.coalesce(F.col("archived"), F.lit(False)).alias("archived"),
        "properties_json", "associations_json", F.lit("crm").alias("_source"),
        F.lit(run_id).alias("_ingestion_id"), F.lit(at).cast("timestamp").alias("_loaded_at"))


def land_crm_increment(spark: SparkSession, source: DataFrame, log_root: str, state_root: str,
                       run_id: str, at: dt.datetime, lookback_days: int = 3650) -> DataFrame:
    """Land CRM contact versions changed since the stored cursor.

    Rows modified at or after the cursor are flattened, stamped and appended to
    the raw log (new columns allowed); then the batch's newest modified time
    is stored as the next cursor. The cursor moves only after the batch is
    written, so a run that stops half way is repeated from the same cursor;
    boundary rows may land twice and the current-state model removes repeats.
    """
    cursor = stored_cursor(spark, state_root, "crm", "contacts") or (at - dt.timedelta(days=lookback_days))
    changed = source.where(F.col("modified_at") >= F.lit(cursor).cast("timestamp"))
    batch = flatten_crm_contacts(changed, run_id, at).select(*CRM_LANDED_COLUMNS)
    written = SnapshotTable(spark, f"{log_root}/batches/{run_id}").publish(batch)
    newest = written.agg(F.max("modified_at").alias("m")).first()["m"]
    if newest is not None:
        state = SnapshotTable(spark, f"{state_root}/ingest_state")
        previous = state.read()
        row = spark.createDataFrame([("crm", "contacts", newest, at)], CURSOR_SCHEMA)
        state.publish(row if previous is None else previous.unionByName(row))
    return written


# Fixed load time and run id of the registered landing job, so reruns agree.
DEFAULT_LOAD_TIME = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_RUN_ID = "crm-contacts-20260701"


def land_crm_contact_versions(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    base = fresh_path(spark, "crm_landing")
    return land_crm_increment(spark, raw.crm_contact_versions, f"{base}/log", f"{base}/state",
                              DEFAULT_RUN_ID, DEFAULT_LOAD_TIME)


def read_crm_log(spark: SparkSession, log_root: str) -> DataFrame:
    """All landed CRM batches as one log (schemas merged)."""
    return spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true") \
        .parquet(f"{log_root}/batches")


# -------------------------------------------------------- form entry appends
def append_form_entries(spark: SparkSession, target: DataFrame, batch: DataFrame, table_root: str) -> DataFrame:
    """Append batch entries whose id is not in the target yet and commit the
    result as the new table; repeats inside the batch stay, re-runs add nothing."""
    return SnapshotTable(spark, table_root).publish(append_new_only(target, batch, "id"))


# ------------------------------------------------------------- event sink
def metrics_by_day(spark: SparkSession, mail_metrics: DataFrame, path: str) -> DataFrame:
    """Write delivery events partitioned by UTC event day and clustered by
    delivery inside each day, then report rows per day from the written table."""
    events = mail_metrics.withColumn("event_date", utc_date(F.col("created_at")))
    sink_partitioned(events, path, ["event_date"], ["delivery_id"])
    written = spark.read.parquet(path)
    return written.groupBy("event_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("delivery_id").cast("bigint").alias("deliveries"),
        F.count_if(F.col("metric") == "opened").cast("bigint").alias("opens"))


def sink_metrics_by_day(spark, root: str) -> DataFrame:
    return metrics_by_day(spark, RawTables(spark, root).mail_metrics, fresh_path(spark, "mail_metrics_by_day"))


# ------------------------------------------------------------- lead export
def city_leads(site_users: DataFrame, site_usermeta: DataFrame, city: str) -> DataFrame:
    """Website users whose billing city (trimmed) equals ``city`` ignoring case."""
    attrs = pivot_eav(site_usermeta, "user_id", "meta_key", "meta_value",
                      {"city": "billing_city", "first_name": "first_name", "last_name": "last_name",
                       "company": "billing_company"})
    hits = attrs.where(F.lower(F.trim(F.col("city"))) == city.lower())
    users = site_users.select(F.col("ID").alias("user_id"), normalize_email(F.col("user_email")).alias("email"))
    return users.join(hits, "user_id").select("user_id", "email", "first_name", "last_name", "company")


def export_city_leads(spark: SparkSession, site_users: DataFrame, site_usermeta: DataFrame,
                      city: str, path: str) -> DataFrame:
    leads = city_leads(site_users, site_usermeta, city)
    sink_csv_export(leads, path)
    return leads


def export_city_leads_csv(spark, root: str, city: str = "Bengaluru") -> DataFrame:
    raw = RawTables(spark, root)
    return export_city_leads(spark, raw.site_users, raw.site_usermeta, city, fresh_path(spark, "exports", "leads"))


# ------------------------------------------------------- activation outbox
def activation_cohort(reach: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` alphabetically first e-mails of each reachability tier with a
    JSON attribute body for the marketing tool.

    ``row_number() <= n`` lets Spark keep only the first ``n`` rows per tier
    inside every task before the shuffle, so a tier holding most people does
    not land in one task.
    """
    w = Window.partitionBy("reachability").orderBy(F.col("email").asc())
    top = reach.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    body = F.to_json(F.struct(F.col("email").alias("email"), F.col("reachability").alias("tier"),
                              F.col("whatsapp_optin").alias("whatsapp_optin")))
    return top.select("email", F.col("reachability").alias("tier"), body.alias("body"))


def activation_payloads(spark, root: str, n: int = 5) -> DataFrame:
    from patronlake.plans.profiles import reachability
    raw = RawTables(spark, root)
    cohort = activation_cohort(reachability(raw.site_users, raw.mail_people, raw.mail_attributes), n)
    return SnapshotTable(spark, fresh_path(spark, "outbox", "activation")).publish(cohort)


# ------------------------------------------------------------ junk filter
def keep_real_contacts(profiles: DataFrame) -> DataFrame:
    """Profiles with a valid, non-test e-mail and a first name free of 'test'
    (case matters: 'Test' passes)."""
    e = F.col("email")
    keep = (e.isNotNull() & F.coalesce(is_valid_email(e), F.lit(False)) & ~is_junk_email(e)
            & ~F.coalesce(F.col("first_name"), F.lit("")).contains("test"))
    return profiles.where(keep)


def filter_junk_contacts(spark, root: str) -> DataFrame:
    from patronlake.plans.profiles import site_user_profiles
    raw = RawTables(spark, root)
    return keep_real_contacts(site_user_profiles(raw.site_users, raw.site_usermeta)).select(
        "user_id", "email", "first_name")


def city_distribution(profiles: DataFrame, k: int = 15) -> DataFrame:
    city = F.trim(F.col("billing_city"))
    return (profiles.select(city.alias("city")).where(F.col("city").isNotNull() & (F.col("city") != ""))
            .groupBy("city").agg(F.count(F.lit(1)).cast("bigint").alias("profiles"))
            .orderBy(F.col("profiles").desc(), F.col("city").asc()).limit(k))


def report_city_distribution(spark, root: str) -> DataFrame:
    from patronlake.plans.profiles import site_user_profiles
    raw = RawTables(spark, root)
    return city_distribution(site_user_profiles(raw.site_users, raw.site_usermeta))


# ------------------------------------------------------------ form rollup
def form_rollup(submissions: DataFrame) -> DataFrame:
    return submissions.groupBy("email").agg(
        F.count(F.lit(1)).cast("bigint").alias("submissions"),
        F.count_distinct("form_name").cast("bigint").alias("distinct_forms"),
        F.max("submitted_at").alias("last_submitted_at"))


def form_rollup_per_person(spark, root: str) -> DataFrame:
    from patronlake.plans.forms import form_submissions
    raw = RawTables(spark, root)
    return form_rollup(form_submissions(raw.form_entries, raw.form_entry_meta, raw.form_definitions))


# ------------------------------------------------------------ date dimension
def date_dimension(spark: SparkSession, start: str = "2014-01-01", end: str = "2030-12-31") -> DataFrame:
    """Every day between ``start`` and ``end``: calendar parts, names, weekend
    flag and the April-start fiscal year, named by the year it starts in, and quarter."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)),
                                                      F.expr("interval 1 day"))).alias("date"))
    d = F.col("date")
    month = F.month(d)
    return days.select(
        (F.year(d) * 10000 + month * 100 + F.dayofmonth(d)).cast("int").alias("date_key"), d.alias("date"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), month.alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int").alias("week_of_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.when(month >= 4, F.year(d)).otherwise(F.year(d) - 1).alias("fiscal_year"),
        (F.floor(((month + 8) % 12) / 3) + 1).cast("int").alias("fiscal_quarter"))


# ------------------------------------------------------------ quality checks
def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Unique and not-NULL checks on the declared keys of the built tables.

    ``tables`` maps table names to DataFrames; checks on missing tables are
    skipped. Each column is read once, by one small aggregation.
    """
    specs = [
        ("dim_contact", "contact_key", ("unique", "not_null")),
        ("contact_360", "contact_key", ("unique", "not_null")),
        ("fact_form_submissions", "entry_id", ("unique", "not_null")),
        ("fact_marketing_touchpoints", "touchpoint_id", ("unique", "not_null")),
        ("crm_contacts_latest", "crm_contact_id", ("unique", "not_null")),
        ("dim_company", "company_key", ("unique", "not_null")),
        ("dim_date", "date_key", ("unique", "not_null")),
        ("fact_orders", "order_key", ("not_null",)),
        ("fact_orders", "order_id", ("not_null",)),
        ("crm_contacts_latest", "email", ("not_null",)),
    ]
    parts = [check_column(tables[table], table, column, checks) for table, column, checks in specs if table in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


class DataQualityError(RuntimeError):
    """Raised when a published table breaks one of its declared checks."""


def enforce(report: DataFrame) -> DataFrame:
    """Fail the run when any check failed; returns the (small) report."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        detail = ", ".join(f"{r['table_name']}.{r['column_name']} {r['check']} ({r['violations']})" for r in failed)
        raise DataQualityError(f"data quality checks failed: {detail}")
    return report


def data_quality_checks(spark, root: str) -> DataFrame:
    from patronlake.plans.companies import company_dimension
    from patronlake.plans.crm import current_crm_contacts
    from patronlake.plans.forms import form_submissions
    from patronlake.plans.marketing import touchpoints_from
    from patronlake.plans.orders import fact_orders_from
    raw = RawTables(spark, root)
    return quality_report({
        "fact_form_submissions": form_submissions(raw.form_entries, raw.form_entry_meta, raw.form_definitions),
        "fact_marketing_touchpoints": touchpoints_from(raw),
        "crm_contacts_latest": current_crm_contacts(raw.crm_contact_versions),
        "dim_company": company_dimension(raw.directory_companies),
        "dim_date": date_dimension(spark),
        "fact_orders": fact_orders_from(spark, root),
    })


# ---------------------------------------------------------------- payments
PAYMENTS_FLOOR = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)


def land_payments(spark: SparkSession, payloads: DataFrame, table_root: str) -> DataFrame:
    """Land gateway payments created at or after the table's newest creation
    time (floored at 2000-01-01), flattened, one row per payment id, upserted
    by id into a table that lies together by payment.

    Later changes to payments older than the high-water mark are not seen;
    the mark is one aggregated value of the current table.
    """
    from patronlake.operators.core import latest_per_key, upsert_by_key
    from patronlake.sources.landing import flatten_payments
    table = KeyedTable(spark, table_root, ["payment_id"])
    current = table.read()
    newest = current.agg(F.max("paid_at")).first()[0] if current is not None else None
    flat = flatten_payments(payloads).where(F.col("paid_at") >= F.lit(newest or PAYMENTS_FLOOR).cast("timestamp"))
    batch = latest_per_key(flat, ["payment_id"], ["paid_at", "payload"])
    return table.upsert(batch, lambda kept, new: new if kept is None else upsert_by_key(kept, new, ["payment_id"]))


# ------------------------------------------------- result as a SQL statement
# DuckDB statement stating the per-day report of the event sink (UTC session).
METRICS_BY_DAY_SQL = """
SELECT CAST(created_at AS DATE) AS event_date, count(*)::BIGINT AS events,
       count(DISTINCT delivery_id)::BIGINT AS deliveries, (count(*) FILTER (WHERE metric = 'opened'))::BIGINT AS opens
FROM mail_metrics GROUP BY 1
"""

CITY_LEADS_SQL = """
WITH m AS (SELECT user_id,
    max(meta_value) FILTER (WHERE meta_key = 'billing_city') AS city,
    max(meta_value) FILTER (WHERE meta_key = 'first_name') AS first_name,
    max(meta_value) FILTER (WHERE meta_key = 'last_name') AS last_name,
    max(meta_value) FILTER (WHERE meta_key = 'billing_company') AS company
  FROM site_usermeta GROUP BY user_id)
SELECT u.ID AS user_id, lower(regexp_replace(u.user_email, '^\\s+|\\s+$', '', 'g')) AS email,
       m.first_name, m.last_name, m.company
FROM site_users u JOIN m ON m.user_id = u.ID WHERE lower(trim(m.city)) = 'bengaluru'
"""
