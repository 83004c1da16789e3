"""Event participation: registrations from forms and tickets from orders.

A person's identity in these tables is the e-mail-made unified id
(``uc-`` + MD5 of the normalized address), which is exactly the id identity
resolution gives every record with a valid e-mail; records without one share
a NULL person and collapse per franchise, year and role.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlake.functions import taxonomy
from patronlake.functions.contact import is_valid_email, normalize_email
from patronlake.functions.dates import utc_date
from patronlake.plans.forms import form_submissions
from patronlake.plans.orders import fact_orders_from
from patronlake.sources.raw import RawTables

MONEY = "decimal(18,2)"


def person_id(email):
    """Unified person id of an e-mail (NULL unless the address is valid)."""
    e = normalize_email(email)
    return F.when(is_valid_email(e), F.concat(F.lit("uc-"), F.md5(e)))


# ------------------------------------------------------------- attendance
def event_attendance(submissions: DataFrame) -> DataFrame:
    """Submissions of event and program forms, all marked registered; three
    categories are paid events."""
    s = submissions.where(F.col("category").isin(*taxonomy.EVENT_FORM_CATEGORIES))
    name = "form_name"
    return s.select(
        "entry_id", "form_id", "email", person_id(F.col("email")).alias("unified_contact_id"),
        F.col("form_name").alias("event_name"), "category", "subcategory",
        taxonomy.event_franchise(name).alias("franchise"), taxonomy.event_format(name).alias("event_format"),
        taxonomy.event_role(name).alias("role"),
        F.col("category").isin(*taxonomy.PAID_EVENT_FORM_CATEGORIES).alias("is_paid_event"),
        (F.col("category") == "Program").alias("is_program"),
        F.lit("registered").alias("attendance_status"), "submitted_at", "date_key")


def fact_event_attendance(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return event_attendance(form_submissions(raw.form_entries, raw.form_entry_meta, raw.form_definitions))


# ---------------------------------------------------------- participation
# Rank of a pass tier (higher wins when choosing a grain's representative row).
PASS_RANK = {tier: len(taxonomy.PASS_TIER_WORDS) - i for i, tier in enumerate(taxonomy.PASS_TIER_WORDS)}

EVENT_COLUMNS = (
    "event_key", "unified_contact_id", "email", "franchise", "edition_year", "role", "event_name",
    "event_format", "pass_tier", "status", "is_paid", "is_program", "interaction_date", "revenue_paid",
    "revenue_refunded", "source_rows",
)


def _ticket_rows(fact: DataFrame) -> DataFrame:
    tickets = fact.where(taxonomy.product_type("product_name") == "event")
    name = "product_name"
    status = (F.when(F.col("is_completed"), F.lit("paid")).when(F.col("is_refunded"), F.lit("refunded"))
              .when(F.col("is_cancelled"), F.lit("cancelled")).otherwise(F.lit("pending")))
    tier_text = F.regexp_extract(F.col(name), r"(?i)-\s*([^-]*)$", 1)
    return tickets.select(
        person_id(F.col("email")).alias("unified_contact_id"), normalize_email(F.col("email")).alias("email"),
        taxonomy.event_franchise(name).alias("franchise"),
        F.year(utc_date(F.col("order_date"))).alias("edition_year"), F.lit("attendee").alias("role"),
        F.col(name).alias("event_name"), taxonomy.event_format(name).alias("event_format"),
        taxonomy.pass_tier(F.when(tier_text != "", tier_text).otherwise(F.col(name))).alias("pass_tier"),
        status.alias("status"), F.col("is_completed").alias("is_paid"),
        (taxonomy.event_format(name) == "program").alias("is_program"),
        utc_date(F.col("order_date")).alias("interaction_date"),
        F.when(F.col("is_completed"), F.col("net_revenue")).otherwise(F.lit(0)).cast(MONEY).alias("revenue_paid"),
        F.when(F.col("is_refunded"), F.col("net_revenue")).otherwise(F.lit(0)).cast(MONEY).alias("revenue_refunded"),
        F.concat(F.lit("order:"), F.col("source_store"), F.lit(":"), F.col("order_id"), F.lit(":"),
                 F.coalesce(F.col("product_id"), F.lit(""))).alias("source_ref"))


def _registration_rows(attendance: DataFrame) -> DataFrame:
    return attendance.select(
        "unified_contact_id", "email", "franchise", F.year(utc_date(F.col("submitted_at"))).alias("edition_year"),
        "role", "event_name", "event_format", F.lit(None).cast("string").alias("pass_tier"),
        F.lit("registered").alias("status"), F.lit(False).alias("is_paid"), "is_program",
        utc_date(F.col("submitted_at")).alias("interaction_date"),
        F.lit(0).cast(MONEY).alias("revenue_paid"), F.lit(0).cast(MONEY).alias("revenue_refunded"),
        F.concat(F.lit("form:"), F.col("entry_id").cast("string")).alias("source_ref"))


def participation(attendance: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per person, franchise, edition year and role.

    The representative row is paid first, then the highest pass tier, then
    the newest interaction; paid and refunded revenue are summed over every
    row of the grain. Written as one aggregation (no window), it combines
    partially before the shuffle even when one grain holds most rows.
    """
    rows = _registration_rows(attendance).unionByName(_ticket_rows(fact))
    rank = F.coalesce(F.try_element_at(
        F.create_map(*[x for k, v in PASS_RANK.items() for x in (F.lit(k), F.lit(v))]), F.col("pass_tier")),
        F.lit(0))
    order = F.struct(F.col("is_paid"), rank, F.col("interaction_date"), F.col("source_ref"))
    payload = F.struct("email", "event_name", "event_format", "pass_tier", "status", "is_paid", "is_program",
                       "interaction_date")
    grain = ["unified_contact_id", "franchise", "edition_year", "role"]
    g = rows.groupBy(*grain).agg(
        F.max_by(payload, order).alias("r"),
        F.sum("revenue_paid").cast(MONEY).alias("revenue_paid"),
        F.sum("revenue_refunded").cast(MONEY).alias("revenue_refunded"),
        F.count(F.lit(1)).cast("bigint").alias("source_rows"))
    key = F.md5(F.concat_ws("|", F.coalesce(F.col("unified_contact_id"), F.lit("")),
                            F.coalesce(F.col("franchise"), F.lit("")),
                            F.coalesce(F.col("edition_year").cast("string"), F.lit("")), F.col("role")))
    return g.select(key.alias("event_key"), *grain, "r.*", "revenue_paid", "revenue_refunded",
                    "source_rows").select(*EVENT_COLUMNS)


def participation_from(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    att = event_attendance(form_submissions(raw.form_entries, raw.form_entry_meta, raw.form_definitions))
    return participation(att, fact_orders_from(spark, root))


def event_participation(spark, root: str) -> DataFrame:
    return participation_from(spark, root)


# --------------------------------------------------------------- calendar
def edition_dates(events: DataFrame) -> DataFrame:
    """Per franchise and year of an edition that sold tickets: the date of the
    first sale, and that of the next such edition. The calendar holds one row
    per franchise and year, so the ordered window over it is small."""
    cal = events.where("is_paid AND franchise IS NOT NULL AND edition_year IS NOT NULL").groupBy(
        "franchise", "edition_year").agg(F.min("interaction_date").alias("edition_date"))
    w = Window.partitionBy("franchise").orderBy("edition_year")
    return cal.withColumn("next_edition_date", F.lead("edition_date").over(w))


def edition_calendar(spark, root: str) -> DataFrame:
    return edition_dates(participation_from(spark, root))


# ----------------------------------------------------------------- rollup
def event_rollup_from(events: DataFrame) -> DataFrame:
    """Per person: paid and free event counts, franchises, editions, years,
    revenue, refunds, last date, and disjoint paid and registered name lists.
    Programs are only counted, apart from all of these."""
    p = events.where(F.col("unified_contact_id").isNotNull())
    not_prog = ~F.col("is_program")
    edition = F.concat_ws(" ", F.col("franchise"), F.col("edition_year").cast("string"))
    counts = p.groupBy("unified_contact_id").agg(
        F.count_if(F.col("is_paid") & not_prog).cast("bigint").alias("paid_events"),
        F.count_if(~F.col("is_paid") & not_prog).cast("bigint").alias("free_events"),
        F.count_if(F.col("is_program")).cast("bigint").alias("programs"),
        F.count_if((F.col("role") == "attendee") & not_prog).cast("bigint").alias("total_event_orders"),
        F.size(F.collect_set(F.when(not_prog, F.col("franchise")))).cast("bigint").alias("distinct_franchises"),
        F.size(F.collect_set(F.when(not_prog, edition))).cast("bigint").alias("distinct_editions"),
        F.min(F.when(not_prog, F.col("edition_year"))).alias("first_event_year"),
        F.max(F.when(not_prog, F.col("edition_year"))).alias("last_event_year"),
        F.array_sort(F.collect_set(F.when(F.col("is_paid") & not_prog, F.col("edition_year")))).alias("paid_years"),
        F.sum(F.when(not_prog, F.col("revenue_paid")).otherwise(0)).cast(MONEY).alias("event_revenue"),
        F.sum(F.when(not_prog, F.col("revenue_refunded")).otherwise(0)).cast(MONEY).alias("event_refunds"),
        F.max(F.when(not_prog, F.col("interaction_date"))).alias("last_event_date"))
    per_edition = (p.where(not_prog).groupBy("unified_contact_id", "franchise", "edition_year")
                   .agg(F.bool_or("is_paid").alias("paid")))
    name = F.concat_ws(" ", F.col("franchise"), F.col("edition_year").cast("string"))
    lists = per_edition.groupBy("unified_contact_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("paid"), name))).alias("paid_event_names"),
        F.array_sort(F.collect_set(F.when(~F.col("paid"), name))).alias("registered_event_names"))
    lists = lists.withColumn("paid_event_count", F.size("paid_event_names").cast("bigint")) \
        .withColumn("registered_event_count", F.size("registered_event_names").cast("bigint"))
    return counts.join(lists, "unified_contact_id", "left")


def event_rollup(spark, root: str) -> DataFrame:
    return event_rollup_from(participation_from(spark, root))


def validity_anchors(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per person, for paid and free rows apart: the latest of the next
    edition's date, else the interaction date plus twelve months."""
    j = events.where(F.col("unified_contact_id").isNotNull()).join(
        calendar.select("franchise", "edition_year", "next_edition_date"), ["franchise", "edition_year"], "left")
    valid_until = F.coalesce(F.col("next_edition_date"), F.add_months(F.col("interaction_date"), 12))
    return j.groupBy("unified_contact_id").agg(
        F.max(F.when(F.col("is_paid"), valid_until)).alias("paid_event_anchor"),
        F.max(F.when(~F.col("is_paid"), valid_until)).alias("free_event_anchor"))


DEFAULT_AS_OF = dt.date(2026, 7, 1)
