"""Per-system profiles pivoted out of key-value attribute tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlake.functions.contact import is_valid_email, normalize_email
from patronlake.functions.text import strip_ws
from patronlake.operators.core import latest_per_key, pivot_eav
from patronlake.sources.raw import RawTables

# Website attribute keys pivoted into profile columns. A tuple lists alias
# keys read together; ``designation`` prefers the billing key (see below).
SITE_PROFILE_KEYS = {
    "first_name": "first_name",
    "last_name": "last_name",
    "billing_phone": "billing_phone",
    "billing_company": "billing_company",
    "billing_city": "billing_city",
    "billing_state": "billing_state",
    "billing_country": "billing_country",
    "_billing_designation": "billing_designation",
    "_user_designation": "_user_designation",
    "linkedin_url": ("linkedin_profile", "linked_in", "linkedin"),
    "signup_source": "signup_source",
    "_money_spent": "_money_spent",
}

SITE_PROFILE_COLUMNS = (
    "user_id", "email", "registered_at", "first_name", "last_name", "billing_phone",
    "billing_company", "billing_city", "billing_state", "billing_country", "designation",
    "linkedin_url", "signup_source", "money_spent",
)


def site_user_profiles(site_users: DataFrame, site_usermeta: DataFrame) -> DataFrame:
    """One profile row per website account, accounts without attributes included.

    Each attribute is the greatest non-NULL value among the account's rows of
    that key (plain text order), so a repeated key resolves to the greatest
    value rather than the newest one.
    """
    pivot = pivot_eav(site_usermeta, "user_id", "meta_key", "meta_value", SITE_PROFILE_KEYS)
    users = site_users.select(F.col("ID").alias("user_id"),
                              normalize_email(F.col("user_email")).alias("email"),
                              F.col("user_registered").alias("registered_at"))
    joined = users.join(pivot, "user_id", "left")
    return joined.select(
        "user_id", "email", "registered_at", "first_name", "last_name", "billing_phone",
        "billing_company", "billing_city", "billing_state", "billing_country",
        F.coalesce("_billing_designation", "_user_designation").alias("designation"),
        "linkedin_url", "signup_source",
        (F.col("_money_spent")).try_cast("decimal(18,2)").alias("money_spent"),
    )


def pivot_site_user_profiles(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return site_user_profiles(raw.site_users, raw.site_usermeta)


# --------------------------------------------------------------- marketing
# Marketing attribute names pivoted into profile columns.
MAIL_PROFILE_KEYS = {
    "first_name": "First_Name",
    "last_name": "Last_Name",
    "phone": "Phone Number",
    "_company_a": "Company_Name",
    "_company_b": "Company Name",
    "designation": "Designation",
    "city": "cio_city",
    "state": "cio_region",
    "country": "cio_country",
    "membership_type": "Plus_Membership_Type",
    "_membership_start": "Plus_Membership_Start_Date",
    "_membership_expiry": "Plus_Membership_Expiry_Date",
    "_unsubscribed": "unsubscribed",
    "_whatsapp": "Whatsapp_Optin",
    "_preferences": "cio_subscription_preferences",
    "user_type": "User_Type",
    "seniority": "Seniority",
    "industry": "Industry",
    "linkedin_url": "LinkedIn_Profile_URL",
    "signup_source": "Register_Source",
    "registered_date": "Registered_Date",
}

# Attribute values that stand for nothing (trimmed, case ignored).
NOTHING_VALUES = ("none", "nan", "n/a")

TOPIC_SCHEMA = "struct<topics: struct<topic_1: boolean, topic_2: boolean, topic_3: boolean, " \
               "topic_4: boolean, topic_5: boolean, topic_6: boolean>>"

MAIL_PROFILE_COLUMNS = (
    "internal_customer_id", "email", "suppressed", "first_name", "last_name", "phone", "company",
    "designation", "city", "membership_type", "membership_expiry", "unsubscribed",
    "whatsapp_optin", "topic_1", "topic_2", "topic_3", "topic_4", "topic_5", "topic_6",
    "topics_subscribed",
)


def _nothing_to_null(c):
    t = strip_ws(c)
    return F.when((t != "") & ~F.lower(t).isin(*NOTHING_VALUES), c)


def mail_profiles_wide(mail_people: DataFrame, mail_attributes: DataFrame) -> DataFrame:
    """One row per marketing profile with every pivoted attribute, typed."""
    attrs = mail_attributes.select(
        "internal_customer_id", "attribute_name",
        _nothing_to_null(F.col("attribute_value")).alias("attribute_value"))
    pivot = pivot_eav(attrs, "internal_customer_id", "attribute_name", "attribute_value",
                      MAIL_PROFILE_KEYS)
    people = mail_people.select("internal_customer_id", "email_addr", "suppressed",
                                "customer_id", "created_at", "updated_at")
    p = people.join(pivot, "internal_customer_id", "left")
    prefs = F.from_json(F.col("_preferences"), TOPIC_SCHEMA)
    topics = []
    for i in range(1, 7):
        v = prefs["topics"][f"topic_{i}"]
        topics.append(F.when(v, F.lit("subscribed")).when(~v, F.lit("unsubscribed"))
                      .otherwise(F.lit("unknown")).alias(f"topic_{i}"))
    unsub = F.lower(strip_ws(F.col("_unsubscribed")))
    wide = p.select(
        "internal_customer_id",
        normalize_email(F.col("email_addr")).alias("email"),
        "suppressed", "customer_id", "created_at", "updated_at",
        "first_name", "last_name", "phone",
        F.coalesce("_company_a", "_company_b").alias("company"),
        "designation", "city", "state", "country", "membership_type",
        F.try_to_date(strip_ws(F.col("_membership_start")), "yyyy-MM-dd").alias("membership_start"),
        F.try_to_date(strip_ws(F.col("_membership_expiry")), "yyyy-MM-dd").alias("membership_expiry"),
        F.when(unsub.isin("true", "1"), F.lit(True)).when(unsub.isin("false", "0"), F.lit(False))
        .alias("unsubscribed"),
        F.when(F.lower(strip_ws(F.col("_whatsapp"))).isin("yes", "true"), F.lit("Yes"))
        .otherwise(F.lit("No")).alias("whatsapp_optin"),
        *topics,
        "user_type", "seniority", "industry", "linkedin_url", "signup_source", "registered_date",
    )
    return wide.withColumn(
        "topics_subscribed",
        sum((F.col(f"topic_{i}") == "subscribed").cast("int") for i in range(1, 7)).cast("int"))


def mail_profiles(mail_people: DataFrame, mail_attributes: DataFrame) -> DataFrame:
    """One row per marketing profile: names, company, membership dates,
    unsubscribe flag and newsletter topic subscriptions."""
    return mail_profiles_wide(mail_people, mail_attributes).select(*MAIL_PROFILE_COLUMNS)


def pivot_mail_profiles(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return mail_profiles(raw.mail_people, raw.mail_attributes)


# ---------------------------------------------------------- reachability
def reachability(site_users: DataFrame, mail_people: DataFrame,
                 mail_attributes: DataFrame) -> DataFrame:
    """Whether marketing can reach each valid website e-mail.

    The matching marketing profile is the one with that normalized address and
    the greatest profile id. First match wins: unsubscribed, suppressed,
    reachable (a profile exists), else not_in_marketing.
    """
    profiles = mail_profiles(mail_people, mail_attributes).where(F.col("email").isNotNull())
    best = latest_per_key(profiles, ["email"], ["internal_customer_id"],
                          ["internal_customer_id", "unsubscribed", "suppressed", "whatsapp_optin"])
    emails = (site_users.select(normalize_email(F.col("user_email")).alias("email"))
              .where(is_valid_email(F.col("email"))).distinct())
    j = emails.join(best, "email", "left")
    reach = (F.when(F.col("unsubscribed") == F.lit(True), F.lit("unsubscribed"))
             .when(F.col("suppressed") == F.lit(True), F.lit("suppressed"))
             .when(F.col("internal_customer_id").isNotNull(), F.lit("reachable"))
             .otherwise(F.lit("not_in_marketing")))
    return j.select("email", "internal_customer_id", reach.alias("reachability"),
                    F.coalesce(F.col("whatsapp_optin"), F.lit("No")).alias("whatsapp_optin"))


def email_reachability(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return reachability(raw.site_users, raw.mail_people, raw.mail_attributes)


# -------------------------------------------------------------- profiling
def field_population(eavs: dict[str, tuple[DataFrame, str, str, str]]) -> DataFrame:
    """How often each key of key-value tables occurs, is filled, and how many
    entities carry it (and carry it more than once).

    ``eavs`` maps a source label to ``(table, key column, entity column, value column)``.
    Two aggregation levels replace distinct counts: per (source, key, entity)
    first, then per (source, key); both combine partially before shuffling.
    """
    parts = []
    for source, (df, key, entity, value) in eavs.items():
        parts.append(df.select(
            F.lit(source).alias("source"), F.col(key).alias("key_name"),
            F.col(entity).cast("string").alias("entity"),
            (F.col(value).isNotNull() & (strip_ws(F.col(value)) != "")).cast("long").alias("filled")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    per_entity = union.groupBy("source", "key_name", "entity").agg(
        F.count(F.lit(1)).alias("n"), F.sum("filled").alias("filled"))
    return per_entity.groupBy("source", "key_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("filled").cast("bigint").alias("filled"),
        F.count(F.lit(1)).cast("bigint").alias("entities"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_entities"))


def profile_field_population(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return field_population({
        "site": (raw.site_usermeta, "meta_key", "user_id", "meta_value"),
        "mail": (raw.mail_attributes, "attribute_name", "internal_customer_id", "attribute_value"),
    })


# ------------------------------------------------- result as a SQL statement
# DuckDB statements over the landed tables stating what the queries above return.
SITE_PROFILES_SQL = """
WITH m AS (
  SELECT user_id,
    max(meta_value) FILTER (WHERE meta_key = 'first_name') AS first_name,
    max(meta_value) FILTER (WHERE meta_key = 'last_name') AS last_name,
    max(meta_value) FILTER (WHERE meta_key = 'billing_phone') AS billing_phone,
    max(meta_value) FILTER (WHERE meta_key = 'billing_company') AS billing_company,
    max(meta_value) FILTER (WHERE meta_key = 'billing_city') AS billing_city,
    max(meta_value) FILTER (WHERE meta_key = 'billing_state') AS billing_state,
    max(meta_value) FILTER (WHERE meta_key = 'billing_country') AS billing_country,
    max(meta_value) FILTER (WHERE meta_key = 'billing_designation') AS bd,
    max(meta_value) FILTER (WHERE meta_key = '_user_designation') AS ud,
    max(meta_value) FILTER (WHERE meta_key IN ('linkedin_profile', 'linked_in', 'linkedin')) AS linkedin_url,
    max(meta_value) FILTER (WHERE meta_key = 'signup_source') AS signup_source,
    max(meta_value) FILTER (WHERE meta_key = '_money_spent') AS ms
  FROM site_usermeta GROUP BY user_id)
SELECT u.ID AS user_id, lower(regexp_replace(u.user_email, '^\\s+|\\s+$', '', 'g')) AS email,
       u.user_registered AS registered_at, m.first_name, m.last_name, m.billing_phone, m.billing_company,
       m.billing_city, m.billing_state, m.billing_country, coalesce(m.bd, m.ud) AS designation,
       m.linkedin_url, m.signup_source, TRY_CAST(m.ms AS DECIMAL(18,2)) AS money_spent
FROM site_users u LEFT JOIN m ON m.user_id = u.ID
"""

FIELD_POPULATION_SQL = """
WITH kv AS (
  SELECT 'site' AS source, meta_key AS key_name, CAST(user_id AS VARCHAR) AS entity, meta_value AS value
  FROM site_usermeta
  UNION ALL
  SELECT 'mail', attribute_name, internal_customer_id, attribute_value FROM mail_attributes),
per AS (
  SELECT source, key_name, entity, count(*) AS n,
         count(*) FILTER (WHERE value IS NOT NULL AND regexp_replace(value, '^\\s+|\\s+$', '', 'g') <> '') AS f
  FROM kv GROUP BY ALL)
SELECT source, key_name, sum(n)::BIGINT AS rows, sum(f)::BIGINT AS filled, count(*)::BIGINT AS entities,
       (count(*) FILTER (WHERE n > 1))::BIGINT AS repeated_entities
FROM per GROUP BY ALL
"""

JUNK_FILTER_SQL = f"""
WITH p AS ({SITE_PROFILES_SQL})
SELECT user_id, email, first_name FROM p
WHERE email IS NOT NULL AND regexp_matches(email, '^[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{{2,}}$')
  AND NOT (contains(email, 'test') OR contains(email, 'example') OR contains(email, 'sample')
           OR contains(email, 'mailinator') OR starts_with(email, './') OR starts_with(email, '../'))
  AND NOT contains(coalesce(first_name, ''), 'test')
"""

CITY_DISTRIBUTION_SQL = f"""
WITH p AS ({SITE_PROFILES_SQL})
SELECT trim(billing_city) AS city, count(*)::BIGINT AS profiles FROM p
WHERE billing_city IS NOT NULL AND trim(billing_city) <> ''
GROUP BY 1 ORDER BY profiles DESC, city ASC LIMIT 15
"""

_NOTHING = "CASE WHEN regexp_replace({v}, '^\\s+|\\s+$', '', 'g') = '' OR lower(regexp_replace({v}, '^\\s+|\\s+$', '', 'g')) IN ('none', 'nan', 'n/a') THEN NULL ELSE {v} END"


def _topic(i: int) -> str:
    t = f"TRY(CAST(json_extract(prefs, '$.topics.topic_{i}') AS BOOLEAN))"
    return f"CASE WHEN {t} THEN 'subscribed' WHEN NOT {t} THEN 'unsubscribed' ELSE 'unknown' END AS topic_{i}"


MAIL_PROFILES_SQL = f"""
WITH a AS (
  SELECT internal_customer_id, attribute_name, {_NOTHING.format(v='attribute_value')} AS v FROM mail_attributes),
m AS (
  SELECT internal_customer_id,
    max(v) FILTER (WHERE attribute_name = 'First_Name') AS first_name,
    max(v) FILTER (WHERE attribute_name = 'Last_Name') AS last_name,
    max(v) FILTER (WHERE attribute_name = 'Phone Number') AS phone,
    max(v) FILTER (WHERE attribute_name = 'Company_Name') AS ca,
    max(v) FILTER (WHERE attribute_name = 'Company Name') AS cb,
    max(v) FILTER (WHERE attribute_name = 'Designation') AS designation,
    max(v) FILTER (WHERE attribute_name = 'cio_city') AS city,
    max(v) FILTER (WHERE attribute_name = 'Plus_Membership_Type') AS membership_type,
    max(v) FILTER (WHERE attribute_name = 'Plus_Membership_Expiry_Date') AS expiry,
    max(v) FILTER (WHERE attribute_name = 'unsubscribed') AS unsub,
    max(v) FILTER (WHERE attribute_name = 'Whatsapp_Optin') AS wa,
    max(v) FILTER (WHERE attribute_name = 'cio_subscription_preferences') AS prefs
  FROM a GROUP BY internal_customer_id),
j AS (SELECT p.internal_customer_id, p.email_addr, p.suppressed, m.* EXCLUDE (internal_customer_id)
      FROM mail_people p LEFT JOIN m ON m.internal_customer_id = p.internal_customer_id),
t AS (
  SELECT internal_customer_id, lower(regexp_replace(email_addr, '^\\s+|\\s+$', '', 'g')) AS email, suppressed,
    first_name, last_name, phone, coalesce(ca, cb) AS company, designation, city, membership_type,
    CAST(try_strptime(regexp_replace(expiry, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') AS DATE) AS membership_expiry,
    CASE WHEN lower(regexp_replace(unsub, '^\\s+|\\s+$', '', 'g')) IN ('true', '1') THEN true
         WHEN lower(regexp_replace(unsub, '^\\s+|\\s+$', '', 'g')) IN ('false', '0') THEN false END AS unsubscribed,
    CASE WHEN lower(regexp_replace(wa, '^\\s+|\\s+$', '', 'g')) IN ('yes', 'true') THEN 'Yes' ELSE 'No' END
      AS whatsapp_optin,
    {', '.join(_topic(i) for i in range(1, 7))}
  FROM j)
SELECT *, ({' + '.join(f"(topic_{i} = 'subscribed')::INT" for i in range(1, 7))})::INT AS topics_subscribed FROM t
"""

REACHABILITY_SQL = f"""
WITH p AS ({MAIL_PROFILES_SQL}),
best AS (SELECT * FROM p WHERE email IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY email ORDER BY internal_customer_id DESC) = 1),
e AS (SELECT DISTINCT lower(regexp_replace(user_email, '^\\s+|\\s+$', '', 'g')) AS email FROM site_users)
SELECT e.email, b.internal_customer_id,
  CASE WHEN b.unsubscribed THEN 'unsubscribed' WHEN b.suppressed THEN 'suppressed'
       WHEN b.internal_customer_id IS NOT NULL THEN 'reachable' ELSE 'not_in_marketing' END AS reachability,
  coalesce(b.whatsapp_optin, 'No') AS whatsapp_optin
FROM e LEFT JOIN best b ON b.email = e.email
WHERE regexp_matches(e.email, '^[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{{2,}}$')
"""

NEWSLETTER_AUDIENCE_SQL = f"""
WITH p AS ({MAIL_PROFILES_SQL})
SELECT measure, profiles FROM (
  {' UNION ALL '.join(f"SELECT 'topic_{i}' AS measure, count(*) FILTER (WHERE topic_{i} = 'subscribed')::BIGINT AS profiles FROM p" for i in range(1, 7))}
  UNION ALL SELECT 'whatsapp', count(*) FILTER (WHERE whatsapp_optin = 'Yes')::BIGINT FROM p
  UNION ALL SELECT 'unsubscribed', count(*) FILTER (WHERE unsubscribed)::BIGINT FROM p)
"""
