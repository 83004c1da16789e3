"""What people did with us, put together over all channels, and what it led to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlake.functions.contact import is_valid_email, normalize_email
from patronlake.functions.dates import utc_date
from patronlake.operators.core import dense_keys, latest_per_key
from patronlake.plans.events import person_id
from patronlake.plans.forms import form_submissions
from patronlake.plans.identity import identity_records
from patronlake.plans.orders import ORDER_FACT_SQL, fact_orders_from
from patronlake.plans.profiles import email_reachability, mail_profiles
from patronlake.session import fresh_path
from patronlake.sources.raw import RawTables
from patronlake.sources.sinks import SnapshotTable

MONEY = "decimal(18,2)"


# ------------------------------------------------------ engagement platform
EXPORT_EMAILS = ("email_standard", "work_email", "personal_email", "plus_email", "secondary_email")


def engagement_profiles(export: DataFrame) -> DataFrame:
    """The profile seen last for each e-mail of the engagement platform, all values from that one row."""
    kept = ["user_creation_source", "install_status", "reachability_push", "reachability_push_android", "reachability_push_ios",
            "reachability_push_web", "email_opt_in_status", "hard_bounce", "spam", "unsubscribe", "sms_subscription_status",
            "web_push_subscription_status", "whatsapp_subscription_status", "last_known_city", "last_known_state",
            "last_known_country", "last_known_pincode"]

    def number(c: str, pattern: str, kind: str):
        return F.when(F.trim(c).rlike(pattern), F.trim(c)).try_cast(kind).alias(c)

    return last_seen_profiles(export, [number("ltv", r"^-?[0-9]+([.][0-9]+)?$", "double"),
                                       *[number(c, "^-?[0-9]+$", "bigint") for c in ("no_of_sessions", "no_of_conversions")], *kept])


def last_seen_profiles(export: DataFrame, values: list[Column | str]) -> DataFrame:
    """``values`` of the export row seen last per e-mail, the greater id where two were seen at once."""
    emails = [F.col(c) for c in EXPORT_EMAILS]
    email = F.lower(F.trim(F.coalesce(*[F.when(F.trim(e) != "", e) for e in emails])))
    rows = export.select(email.alias("email"), "id", "first_seen", "last_seen", *values)
    return latest_per_key(rows.where("email IS NOT NULL"), ["email"], ["last_seen", "id"], [c for c in rows.columns if c not in ("email", "id")])


def engagement_export_profile(spark, root: str) -> DataFrame:
    return engagement_profiles(RawTables(spark, root).engagement_export)


# ------------------------------------------------------------- interactions
def all_interactions(orders: DataFrame, submissions: DataFrame, raw: RawTables) -> DataFrame:
    """One row per order line, form submission and marketing message, with the person behind it."""
    nothing = F.lit(0).cast(MONEY)
    bought = orders.select(
        F.lit("order").alias("kind"), F.concat_ws(":", "source_store", "order_id", F.coalesce("product_id", F.lit(""))).alias("source_id"),
        "email", F.col("order_date").alias("happened_at"), F.col("product_name").alias("item"), F.col("is_completed").alias("engaged"),
        F.when(F.col("is_completed"), F.col("net_revenue")).otherwise(nothing).cast(MONEY).alias("revenue"))
    filled = submissions.select(F.lit("form"), F.col("entry_id").cast("string"), "email", "submitted_at", "form_name", F.lit(True), nothing)
    opened = raw.mail_metrics.where("metric IN ('opened', 'clicked')").select("delivery_id").distinct().withColumn("engaged", F.lit(True))
    profiles = raw.mail_people.select("internal_customer_id", F.col("email_addr").alias("email"))
    names = raw.mail_campaigns.select("campaign_id", "name")
    sent = (raw.mail_deliveries.join(opened, "delivery_id", "left").join(profiles, "internal_customer_id", "left").join(names, "campaign_id", "left")
            .select(F.lit("message"), "delivery_id", "email", "created_at", F.coalesce("name", F.col("newsletter_id").cast("string")),
                    F.coalesce("engaged", F.lit(False)), nothing))
    rows = bought.union(filled).union(sent).withColumn("email", normalize_email(F.col("email")))
    return rows.select("kind", "source_id", person_id(F.col("email")).alias("unified_contact_id"), "email", "happened_at", "item", "engaged", "revenue")


def person_interactions(spark, root: str) -> DataFrame:
    """Write the table of all interactions and return it."""
    raw = RawTables(spark, root)
    rows = all_interactions(fact_orders_from(spark, root), form_submissions(raw.form_entries, raw.form_entry_meta, raw.form_definitions), raw)
    return SnapshotTable(spark, fresh_path(spark, "person-interactions")).publish(rows)


# -------------------------------------------------------------- person keys
def interaction_keys(interactions: DataFrame, records: DataFrame) -> DataFrame:
    """The integer key of the person behind every interaction; NULL where identity records lack the person.

    Keys number the persons with a valid e-mail in the order of their ids.
    """
    persons = records.select(person_id(F.col("email")).alias("unified_contact_id")).where("unified_contact_id IS NOT NULL").distinct()
    keys = dense_keys(persons, "unified_contact_id", "contact_key")
    return interactions.join(keys, "unified_contact_id", "left").select("kind", "source_id", "contact_key")


def fact_contact_keys(spark, root: str) -> DataFrame:
    return interaction_keys(person_interactions(spark, root), identity_records(spark, root))


# -------------------------------------------------------------- attribution
def attributed_revenue(raw: RawTables, orders: DataFrame, window_days: int = 90) -> DataFrame:
    """Completed sales credited to the sender of the message that the buyer clicked last before buying.

    Clicks and sales of a buyer are put in order of time, and each sale looks
    back to the click before it, so no sale meets every click.
    """
    sender = F.when(F.col("campaign_id").isNotNull(), F.struct(F.lit("campaign").alias("kind"), F.col("campaign_id").alias("sender_id"))
                    ).when(F.col("newsletter_id").isNotNull(), F.struct(F.lit("newsletter").alias("kind"), F.col("newsletter_id").alias("sender_id")))
    sent = raw.mail_deliveries.select("delivery_id", "internal_customer_id", sender.alias("sender")).where("sender IS NOT NULL")
    clicks = sent.join(raw.mail_metrics.where("metric = 'clicked'").select("delivery_id", F.col("created_at").alias("at")).distinct(), "delivery_id")
    people = raw.mail_people.select("internal_customer_id", normalize_email(F.col("email_addr")).alias("email")).where("email IS NOT NULL")
    none = F.lit(None)
    steps = clicks.join(people, "internal_customer_id").select(
        "email", "at", F.struct("at", "delivery_id", "sender").alias("click"), none.cast(MONEY).alias("revenue")).unionByName(
        orders.where("is_completed AND order_date IS NOT NULL AND email IS NOT NULL").select(
            normalize_email(F.col("email")).alias("email"), F.col("order_date").alias("at"),
            F.coalesce("net_revenue", F.lit(0)).cast(MONEY).alias("revenue")), allowMissingColumns=True)
    so_far = Window.partitionBy("email").orderBy("at", F.col("click").isNull(), "click.delivery_id").rowsBetween(Window.unboundedPreceding, 0)
    sales = steps.withColumn("click", F.last("click", ignorenulls=True).over(so_far)).where(
        F.col("revenue").isNotNull() & (F.col("at") <= F.col("click.at") + F.make_dt_interval(F.lit(window_days))))
    credited = sales.groupBy(F.col("click.sender").alias("sender")).agg(F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue"))
    clicked = clicks.groupBy("sender").agg(F.count_distinct("delivery_id").alias("clicked"))
    names = raw.mail_campaigns.select(F.lit("campaign").alias("kind"), F.col("campaign_id").alias("sender_id"), "name")
    return (sent.groupBy("sender").agg(F.count(F.lit(1)).alias("deliveries")).join(clicked, "sender", "left").join(credited, "sender", "left")
            .select("sender.*", "deliveries", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("clicked", "sales")],
                    F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))
            .join(names, ["kind", "sender_id"], "left")
            .select("kind", "sender_id", F.when(F.col("kind") == "newsletter", F.col("sender_id").cast("string")).otherwise(F.col("name")).alias("name"),
                    "deliveries", "clicked", "sales", "revenue"))


def campaign_revenue_attribution(spark, root: str) -> DataFrame:
    return attributed_revenue(RawTables(spark, root), fact_orders_from(spark, root))


# --------------------------------------------------------- lifecycle stages
def stage_transitions(log: DataFrame) -> DataFrame:
    """Every change of a CRM contact's lifecycle stage, with the days spent in the stage before."""
    stage = F.lower(F.trim("lifecycle_stage"))
    versions = log.select("id", "modified_at", "_ingested_at", F.when(stage != "", stage).alias("to_stage"), "owner_id",
                          F.get_json_object("properties_json", "$.hubspotscore").try_cast(MONEY).alias("crm_score"))
    counted = latest_per_key(versions.where("modified_at IS NOT NULL AND to_stage IS NOT NULL"), ["id", "modified_at"], ["_ingested_at"],
                             ["to_stage", "owner_id", "crm_score"])
    history = Window.partitionBy("id").orderBy("modified_at")
    entered = counted.withColumn("from_stage", F.lag("to_stage").over(history)).where("from_stage IS NULL OR from_stage <> to_stage")
    days = F.datediff(utc_date(F.col("modified_at")), utc_date(F.lag("modified_at").over(history))).alias("days_in_previous_stage")
    return entered.select(F.col("id").alias("crm_contact_id"), F.col("modified_at").alias("transitioned_at"), "from_stage", "to_stage",
                          days, "crm_score", "owner_id").where("from_stage IS NOT NULL")


def crm_stage_transitions(spark, root: str) -> DataFrame:
    return stage_transitions(RawTables(spark, root).crm_contact_versions)


# ------------------------------------------------------------ distributions
# Words of a product name that tell how long its membership runs; the first found counts.
DURATIONS = {"3 year": "3 Year", "2 year": "2 Year", "yearly": "Annual", "annual": "Annual", "quarterly": "Quarterly",
             "monthly": "Monthly", "trial": "Trial", "free": "Trial"}


def report_audience_distributions(spark, root: str) -> DataFrame:
    """Persons by number of source systems, reachability and newsletters, and order lines by membership duration."""
    raw = RawTables(spark, root)

    def counts(name: str, items: DataFrame) -> DataFrame:
        return items.toDF("item").where("item IS NOT NULL").groupBy(F.col("item").cast("string").alias("item")).agg(
            F.count(F.lit(1)).alias("total")).select(F.lit(name).alias("distribution"), "item", "total")

    records = identity_records(spark, root).select(normalize_email(F.col("email")).alias("email"), "source_system").where(is_valid_email(F.col("email")))
    sources = records.groupBy("email").agg(F.count_distinct("source_system").alias("n")).select("n")
    topics = [F.coalesce(F.max((F.col(f"topic_{i}") == "subscribed").cast("int")), F.lit(0)) for i in range(1, 7)]
    newsletters = mail_profiles(raw.mail_people, raw.mail_attributes).where(is_valid_email(F.col("email"))).groupBy("email").agg(
        sum(topics[1:], topics[0]).alias("n")).select("n")
    duration = F.coalesce(*[F.when(F.lower("product_name").contains(word), label) for word, label in DURATIONS.items()])
    return (counts("sources", sources).union(counts("reachability", email_reachability(spark, root).select("reachability")))
            .union(counts("newsletters", newsletters)).union(counts("duration", fact_orders_from(spark, root).select(duration))))


# ------------------------------------------------- result as a SQL statement
# DuckDB statements over the landed tables stating what the queries above return.
STAGE_TRANSITIONS_SQL = """
WITH v AS (SELECT id, modified_at, arg_max(struct_pack(s := lower(trim(lifecycle_stage)), j := properties_json, o := owner_id), _ingested_at) AS r
           FROM crm_contact_versions WHERE modified_at IS NOT NULL AND trim(lifecycle_stage) <> '' GROUP BY id, modified_at),
l AS (SELECT *, lag(r.s) OVER (PARTITION BY id ORDER BY modified_at) AS before FROM v),
e AS (SELECT *, lag(modified_at) OVER (PARTITION BY id ORDER BY modified_at) AS since FROM l WHERE before IS NULL OR before <> r.s)
SELECT id AS crm_contact_id, modified_at AS transitioned_at, before AS from_stage, r.s AS to_stage,
       date_diff('day', since::DATE, modified_at::DATE)::INT AS days_in_previous_stage,
       TRY_CAST(json_extract_string(r.j, '$.hubspotscore') AS DECIMAL(18,2)) AS crm_score, r.o AS owner_id
FROM e WHERE before IS NOT NULL
"""

ENGAGEMENT_PROFILES_SQL = """
WITH e AS (SELECT *, lower(trim(coalesce(nullif(trim(email_standard), ''), nullif(trim(work_email), ''), nullif(trim(personal_email), ''),
                  nullif(trim(plus_email), ''), nullif(trim(secondary_email), '')))) AS email FROM engagement_export)
SELECT email, first_seen, last_seen, CASE WHEN regexp_full_match(trim(ltv), '-?[0-9]+([.][0-9]+)?') THEN trim(ltv)::DOUBLE END AS ltv,
       CASE WHEN regexp_full_match(trim(no_of_sessions), '-?[0-9]+') THEN TRY_CAST(trim(no_of_sessions) AS BIGINT) END AS no_of_sessions,
       CASE WHEN regexp_full_match(trim(no_of_conversions), '-?[0-9]+') THEN TRY_CAST(trim(no_of_conversions) AS BIGINT) END AS no_of_conversions,
       user_creation_source, install_status, reachability_push, reachability_push_android, reachability_push_ios, reachability_push_web,
       email_opt_in_status, hard_bounce, spam, unsubscribe, sms_subscription_status, web_push_subscription_status,
       whatsapp_subscription_status, last_known_city, last_known_state, last_known_country, last_known_pincode
FROM e WHERE email IS NOT NULL QUALIFY row_number() OVER (PARTITION BY email ORDER BY last_seen DESC NULLS LAST, id DESC) = 1
"""

ATTRIBUTION_SQL = f"""
WITH o AS ({ORDER_FACT_SQL}),
d AS (SELECT delivery_id, internal_customer_id, CASE WHEN campaign_id IS NOT NULL THEN 'campaign' ELSE 'newsletter' END AS kind,
             coalesce(campaign_id, newsletter_id) AS sender_id FROM mail_deliveries WHERE coalesce(campaign_id, newsletter_id) IS NOT NULL),
c AS (SELECT d.*, m.created_at AS at FROM d JOIN mail_metrics m USING (delivery_id) WHERE metric = 'clicked'),
s AS (SELECT row_number() OVER () AS sale, lower(trim(email)) AS email, order_date, net_revenue FROM o
      WHERE is_completed AND order_date IS NOT NULL AND email IS NOT NULL),
credited AS (SELECT s.sale, s.net_revenue, c.kind, c.sender_id FROM s JOIN mail_people p ON lower(trim(p.email_addr)) = s.email
             JOIN c ON c.internal_customer_id = p.internal_customer_id AND c.at <= s.order_date AND c.at >= s.order_date - INTERVAL 90 DAY
             QUALIFY row_number() OVER (PARTITION BY s.sale ORDER BY c.at DESC, c.delivery_id DESC) = 1),
x AS (SELECT kind, sender_id, count(*) AS sales, sum(net_revenue) AS revenue FROM credited GROUP BY ALL),
y AS (SELECT kind, sender_id, count(DISTINCT delivery_id) AS clicked FROM c GROUP BY ALL),
z AS (SELECT kind, sender_id, count(*) AS deliveries FROM d GROUP BY ALL)
SELECT z.kind, z.sender_id, CASE WHEN z.kind = 'newsletter' THEN z.sender_id::VARCHAR ELSE n.name END AS name, deliveries::BIGINT AS deliveries,
       coalesce(clicked, 0)::BIGINT AS clicked, coalesce(sales, 0)::BIGINT AS sales, coalesce(revenue, 0)::DECIMAL(18,2) AS revenue
FROM z LEFT JOIN x USING (kind, sender_id) LEFT JOIN y USING (kind, sender_id) LEFT JOIN mail_campaigns n ON z.kind = 'campaign' AND n.campaign_id = z.sender_id
"""
