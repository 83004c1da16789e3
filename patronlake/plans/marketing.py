"""Marketing-mail pipelines: delivery flags, touchpoint fact, rollups, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlake.functions.dates import ts_date_key, utc_date
from patronlake.plans.identity import identity_records_from, resolve_identities
from patronlake.plans.orders import fact_orders_from, order_rollup
from patronlake.plans.profiles import mail_profiles
from patronlake.sources.raw import RawTables

# Delivery events that become one 0/1 flag per delivery, in output order.
DELIVERY_METRICS = ("sent", "delivered", "opened", "clicked", "bounced", "unsubscribed", "dropped")


def delivery_flags(mail_metrics: DataFrame) -> DataFrame:
    """Per delivery id: one 0/1 flag per metric and the first open time.

    Repeated and late events count once. The aggregation combines partially
    before the shuffle, so a delivery with many repeated opens costs little.
    """
    aggs = [F.max((F.col("metric") == m).cast("int")).alias(m) for m in DELIVERY_METRICS]
    aggs.append(F.min(F.when(F.col("metric") == "opened", F.col("created_at"))).alias("first_open_at"))
    return mail_metrics.groupBy("delivery_id").agg(*aggs)


TOUCHPOINT_COLUMNS = (
    "touchpoint_id", "internal_customer_id", "unified_contact_id", "activity_date_key", "campaign_id",
    "newsletter_id", "campaign_name", "channel", *DELIVERY_METRICS,
)


def touchpoints(mail_deliveries: DataFrame, mail_metrics: DataFrame, xref: DataFrame | None) -> DataFrame:
    """One row per delivery with seven event flags, channel, date key and the
    unified person of its marketing profile (left NULL when ``xref`` is None).
    Events of unknown deliveries are ignored; campaign names fall back to the
    newsletter id."""
    flags = delivery_flags(mail_metrics)
    d = mail_deliveries.join(flags, "delivery_id", "left")
    if xref is None:
        d = d.withColumn("unified_contact_id", F.lit(None).cast("string"))
    else:
        persons = (xref.where(F.col("source_system") == "mail")
                   .select(F.col("source_id").alias("internal_customer_id"), "unified_contact_id"))
        d = d.join(persons, "internal_customer_id", "left")
    return d.select(
        F.col("delivery_id").alias("touchpoint_id"), "internal_customer_id", "unified_contact_id",
        ts_date_key(F.col("created_at")).alias("activity_date_key"), "campaign_id", "newsletter_id",
        F.col("newsletter_id").cast("string").alias("campaign_name"),
        F.col("delivery_type").alias("channel"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("int").alias(m) for m in DELIVERY_METRICS],
        "first_open_at", F.col("created_at").alias("delivered_at"))


def touchpoints_from(raw: RawTables, xref: DataFrame | None = None) -> DataFrame:
    xref = xref if xref is not None else resolve_identities(identity_records_from(raw))
    return touchpoints(raw.mail_deliveries, raw.mail_metrics, xref)


def fact_marketing_touchpoints(spark, root: str) -> DataFrame:
    return touchpoints_from(RawTables(spark, root)).select(*TOUCHPOINT_COLUMNS)


def marketing_rollup(tp: DataFrame) -> DataFrame:
    """Per unified person: opened, clicked, unsubscribed and bounced deliveries,
    touchpoints, and the delivery date of the last opened message."""
    return tp.groupBy("unified_contact_id").agg(
        F.sum("opened").cast("bigint").alias("opens"),
        F.sum("clicked").cast("bigint").alias("clicks"),
        F.sum("unsubscribed").cast("bigint").alias("unsubscribes"),
        F.sum("bounced").cast("bigint").alias("bounces"),
        F.count(F.lit(1)).cast("bigint").alias("touchpoints"),
        F.max(F.when(F.col("opened") == 1, F.col("activity_date_key"))).cast("int").alias("last_open_date_key"))


def marketing_rollup_per_person(spark, root: str) -> DataFrame:
    return marketing_rollup(touchpoints_from(RawTables(spark, root)))


def email_funnel(tp: DataFrame) -> DataFrame:
    """Sent, delivered, opened, clicked and bounced deliveries with open and
    click rates over delivered and bounce rate over sent (0 without a base)."""
    sums = tp.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m)
                    for m in ("sent", "delivered", "opened", "clicked", "bounced")])

    def pct(num, den):
        return F.when(F.col(den) == 0, F.lit(0.0)).otherwise(
            F.lit(100.0) * F.col(num).cast("double") / F.col(den).cast("double"))

    return sums.select("*", pct("opened", "delivered").alias("open_rate_pct"),
                       pct("clicked", "delivered").alias("click_rate_pct"),
                       pct("bounced", "sent").alias("bounce_rate_pct"))


def report_email_funnel(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    # The funnel needs only the flags, so the person link is not built.
    return email_funnel(touchpoints(raw.mail_deliveries, raw.mail_metrics, None))


# ---------------------------------------------------------- audience reports
def newsletter_audience(profiles: DataFrame) -> DataFrame:
    """Subscribers per newsletter topic, WhatsApp opt-ins and global
    unsubscribes: always eight rows."""
    measures = [(f"topic_{i}", F.col(f"topic_{i}") == "subscribed") for i in range(1, 7)]
    measures += [("whatsapp", F.col("whatsapp_optin") == "Yes"),
                 ("unsubscribed", F.col("unsubscribed") == F.lit(True))]
    counts = profiles.agg(*[F.count_if(cond).alias(name) for name, cond in measures])
    rows = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).cast("bigint").alias("profiles"))
                     for name, _ in measures])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def report_newsletter_audience(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return newsletter_audience(mail_profiles(raw.mail_people, raw.mail_attributes))


def newsletter_conversion(profiles: DataFrame, rollup: DataFrame, topics: int = 5) -> DataFrame:
    """Share of each topic's subscribers who have a completed order."""
    payers = rollup.where(F.col("completed_lines") > 0).select(F.col("email").alias("_payer")).distinct()
    p = profiles.join(payers, profiles["email"] == payers["_payer"], "left") \
        .withColumn("_pays", F.col("_payer").isNotNull())
    names = [f"topic_{i}" for i in range(1, topics + 1)]
    counts = p.agg(*[x for n in names for x in (
        F.count_if(F.col(n) == "subscribed").alias(f"{n}_s"),
        F.count_if((F.col(n) == "subscribed") & F.col("_pays")).alias(f"{n}_p"))])
    rows = F.array(*[F.struct(F.lit(n).alias("topic"), F.col(f"{n}_s").cast("bigint").alias("subscribers"),
                              F.col(f"{n}_p").cast("bigint").alias("paying")) for n in names])
    out = counts.select(F.explode(rows).alias("r")).select("r.*")
    exact = (F.col("paying").cast("decimal(20,0)") * 100) / F.col("subscribers").cast("decimal(20,0)")
    return out.withColumn("conversion_pct",
                          F.when(F.col("subscribers") > 0, F.round(exact, 1).cast("double")))


def report_newsletter_conversion(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    profiles = mail_profiles(raw.mail_people, raw.mail_attributes)
    return newsletter_conversion(profiles, order_rollup(fact_orders_from(spark, root)))


# ----------------------------------------------------------- approximate reach
def approx_reach(mail_metrics: DataFrame) -> DataFrame:
    """Distinct opening profiles per newsletter and month, estimated cheaply.

    A sketch per (month, newsletter) is merged across tasks, so the shuffle
    carries one sketch per group and task instead of every profile. Sketches
    hold small sets as they are, which makes small counts exact.
    """
    opens = mail_metrics.where((F.col("metric") == "opened") & F.col("newsletter_id").isNotNull()
                               & F.col("internal_customer_id").isNotNull())
    return opens.groupBy(F.trunc(utc_date(F.col("created_at")), "month").alias("month"), "newsletter_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("internal_customer_id", 14)).cast("bigint").alias("openers_estimate"))


def approx_newsletter_reach(spark, root: str) -> DataFrame:
    return approx_reach(RawTables(spark, root).mail_metrics)


# ------------------------------------------------- result as a SQL statement
# DuckDB statements over the landed tables stating what the reports return
# (the session time zone of the DuckDB connection is UTC).
EMAIL_FUNNEL_SQL = """
WITH f AS (
  SELECT delivery_id, max((metric = 'sent')::INT) AS sent, max((metric = 'delivered')::INT) AS delivered,
         max((metric = 'opened')::INT) AS opened, max((metric = 'clicked')::INT) AS clicked,
         max((metric = 'bounced')::INT) AS bounced
  FROM mail_metrics GROUP BY delivery_id),
t AS (SELECT coalesce(f.sent, 0) AS sent, coalesce(f.delivered, 0) AS delivered, coalesce(f.opened, 0) AS opened,
             coalesce(f.clicked, 0) AS clicked, coalesce(f.bounced, 0) AS bounced
      FROM mail_deliveries d LEFT JOIN f ON f.delivery_id = d.delivery_id),
s AS (SELECT sum(sent)::BIGINT AS sent, sum(delivered)::BIGINT AS delivered, sum(opened)::BIGINT AS opened,
             sum(clicked)::BIGINT AS clicked, sum(bounced)::BIGINT AS bounced FROM t)
SELECT *, CASE WHEN delivered = 0 THEN 0.0 ELSE 100.0 * opened / delivered END AS open_rate_pct,
          CASE WHEN delivered = 0 THEN 0.0 ELSE 100.0 * clicked / delivered END AS click_rate_pct,
          CASE WHEN sent = 0 THEN 0.0 ELSE 100.0 * bounced / sent END AS bounce_rate_pct
FROM s
"""

NEWSLETTER_REACH_SQL = """
SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month, newsletter_id,
       count(DISTINCT internal_customer_id)::BIGINT AS openers_estimate
FROM mail_metrics
WHERE metric = 'opened' AND newsletter_id IS NOT NULL AND internal_customer_id IS NOT NULL
GROUP BY ALL
"""


def _conversion_sql() -> str:
    from patronlake.plans.orders import ORDER_ROLLUP_SQL
    from patronlake.plans.profiles import MAIL_PROFILES_SQL
    topics = " UNION ALL ".join(
        f"SELECT 'topic_{i}' AS topic, count(*) FILTER (WHERE topic_{i} = 'subscribed')::BIGINT AS subscribers, "
        f"count(*) FILTER (WHERE topic_{i} = 'subscribed' AND pays)::BIGINT AS paying FROM j" for i in range(1, 6))
    return f"""
WITH p AS ({MAIL_PROFILES_SQL}), r AS ({ORDER_ROLLUP_SQL}),
payers AS (SELECT DISTINCT email FROM r WHERE completed_lines > 0),
j AS (SELECT p.*, payers.email IS NOT NULL AS pays FROM p LEFT JOIN payers ON payers.email = p.email),
t AS ({topics})
SELECT topic, subscribers, paying,
  CASE WHEN subscribers > 0 THEN CAST(round(CAST(paying AS DECIMAL(20,0)) * 100 / subscribers, 1) AS DOUBLE) END
    AS conversion_pct
FROM t
"""


NEWSLETTER_CONVERSION_SQL = _conversion_sql()
