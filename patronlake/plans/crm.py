"""Current CRM tables rebuilt from the append-only version logs.

The CRM log holds one row per loaded version of a record; the newest version
(modified time, NULLs last, then load time) is the current state, and an
archived newest version is a tombstone that removes the record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlake.functions.contact import legacy_linkedin_slug, normalize_email, normalize_phone
from patronlake.functions.text import strip_ws
from patronlake.functions.dates import parse_flag
from patronlake.operators.core import latest_per_key
from patronlake.sources.raw import RawTables

ASSOCIATIONS_SCHEMA = ("struct<companies: struct<results: array<struct<id: string, type: string>>>, "
                       "contacts: struct<results: array<struct<id: string, type: string>>>>")


def association_ids(c, kind: str):
    """Ordered ids of ``<kind>.results[]``; an empty list when absent."""
    parsed = F.from_json(c, ASSOCIATIONS_SCHEMA)
    ids = F.transform(parsed[kind]["results"], lambda r: r["id"])
    return F.coalesce(ids, F.array().cast("array<string>"))


def json_property(c, key: str):
    """Scalar text of one key of a JSON property bag (NULL when missing or malformed)."""
    return F.get_json_object(c, f"$.{key}")


def latest_versions(log: DataFrame, key: str = "id") -> DataFrame:
    """Newest version per record, tombstones dropped.

    Newest means greatest modified time (a NULL modified time loses), then
    greatest load time; rows tied on both are exact repeats of one version.
    """
    columns = [c for c in log.columns if c != key]
    newest = latest_per_key(log, [key], ["modified_at", "_ingested_at"], columns)
    return newest.where(~F.coalesce(F.col("archived"), F.lit(False)))


CRM_CONTACT_COLUMNS = (
    "crm_contact_id", "email", "first_name", "last_name", "full_name", "phone_raw", "phone_e164",
    "linkedin_slug", "job_title", "company_name", "lifecycle_stage", "lead_status", "crm_score",
    "owner_id", "company_ids", "created_at", "modified_at",
)


def current_crm_contacts(log: DataFrame) -> DataFrame:
    """Current CRM contacts with cleaned e-mail, full name, phone, slug, score
    and associated company ids."""
    cur = latest_versions(log)
    full = F.trim(F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "),
                           F.coalesce("last_name", F.lit(""))))
    return cur.select(
        F.col("id").alias("crm_contact_id"),
        normalize_email(F.col("email")).alias("email"),
        "first_name", "last_name", full.alias("full_name"),
        F.col("phone").alias("phone_raw"),
        normalize_phone("phone", strip_zeros=False).alias("phone_e164"),
        legacy_linkedin_slug(F.col("linkedin_url")).alias("linkedin_slug"),
        "job_title", "company_name", "lifecycle_stage", "lead_status",
        json_property(F.col("properties_json"), "hubspotscore").try_cast("decimal(18,2)").alias("crm_score"),
        "owner_id",
        association_ids(F.col("associations_json"), "companies").alias("company_ids"),
        "created_at", "modified_at",
        # Extra attributes used downstream (not part of the published table).
        F.col("industry").alias("_industry"), F.col("city").alias("_city"),
        F.col("state").alias("_state"), F.col("country").alias("_country"),
        F.col("linkedin_url").alias("_linkedin_url"),
        F.col("lead_source").alias("_lead_source"), F.col("mobile_phone").alias("_mobile_phone"),
    )


def crm_contacts_latest(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return current_crm_contacts(raw.crm_contact_versions).select(*CRM_CONTACT_COLUMNS)


# --------------------------------------------------------------- companies
def current_crm_companies(company_log: DataFrame) -> DataFrame:
    """Current CRM companies from a company version log.

    The log has the CRM object columns (id, timestamps, archived, properties)
    plus ``name``, ``domain``, ``industry``, ``employee_count``,
    ``annual_revenue``, ``city``, ``state``, ``country``, ``founded_year``,
    ``lifecycle_stage`` and ``type`` as text.
    """
    cur = latest_versions(company_log)
    return cur.select(
        F.col("id").alias("crm_company_id"), "name",
        F.lower(strip_ws(F.col("name"))).alias("match_name"),
        F.regexp_replace(F.lower(strip_ws(F.col("domain"))), r"^(https?://)?(www\.)?|/+$", "").alias("domain"),
        "industry",
        F.col("employee_count").try_cast("bigint").alias("employee_count"),
        F.col("annual_revenue").try_cast("decimal(18,2)").alias("annual_revenue"),
        "city", "state", "country",
        F.col("founded_year").try_cast("bigint").alias("founded_year"),
        "lifecycle_stage", F.col("type").alias("company_type"),
        "owner_id", "created_at", "modified_at",
        association_ids(F.col("associations_json"), "contacts").alias("contact_ids"),
    )


def current_crm_deals(deal_log: DataFrame) -> DataFrame:
    """Current CRM deals from a deal version log.

    The log has the CRM object columns plus ``deal_name``, ``amount``,
    ``pipeline``, ``deal_stage``, ``deal_type``, ``is_closed``,
    ``is_closed_won``, ``probability`` and ``close_date``.
    """
    cur = latest_versions(deal_log)
    amount = F.col("amount").try_cast("decimal(18,2)")
    probability = F.col("probability").try_cast("double")
    return cur.select(
        F.col("id").alias("crm_deal_id"), "deal_name", amount.alias("amount"), "pipeline",
        "deal_stage", "deal_type",
        F.coalesce(parse_flag(F.col("is_closed")), F.lit(False)).alias("is_closed"),
        F.coalesce(parse_flag(F.col("is_closed_won")), F.lit(False)).alias("is_closed_won"),
        probability.alias("probability"),
        (amount * probability).cast("decimal(18,2)").alias("forecast_amount"),
        "close_date", "owner_id", "created_at", "modified_at",
        association_ids(F.col("associations_json"), "contacts").alias("contact_ids"),
        association_ids(F.col("associations_json"), "companies").alias("company_ids"),
    )


def crm_companies_latest_from(company_log: DataFrame) -> DataFrame:
    return current_crm_companies(company_log)


def crm_deals_latest_from(deal_log: DataFrame) -> DataFrame:
    return current_crm_deals(deal_log)


def deal_fact(deals: DataFrame, crm_contacts: DataFrame, crm_companies: DataFrame,
              dim_contact: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Each current deal with its first associated contact resolved to a
    person key by e-mail and its first company resolved to a directory key by
    name; the full id lists are kept.

    Directory names can repeat, so the most recently modified record per name
    is used; every lookup side is reduced to one row per key before joining.
    """
    from patronlake.plans.companies import match_name
    first = deals.select("*", F.get(F.col("contact_ids"), 0).alias("_contact"),
                         F.get(F.col("company_ids"), 0).alias("_company"))
    contact_email = crm_contacts.select(F.col("crm_contact_id").alias("_contact"), F.col("email").alias("_email"))
    person = dim_contact.select(F.col("email").alias("_email"), "contact_key")
    company_name = crm_companies.select(F.col("crm_company_id").alias("_company"),
                                        F.col("match_name").alias("_match"))
    directory = latest_per_key(dim_company.select("company_key", "last_modified_date",
                                                  match_name(F.col("name")).alias("_match")),
                               ["_match"], ["last_modified_date", "company_key"], ["company_key"])
    j = (first.join(contact_email, "_contact", "left").join(person, "_email", "left")
         .join(company_name, "_company", "left").join(directory, "_match", "left"))
    return j.select("crm_deal_id", "deal_name", "amount", "pipeline", "deal_stage", "deal_type", "is_closed",
                    "is_closed_won", "probability", "forecast_amount", "close_date",
                    F.col("_contact").alias("primary_contact_id"), "contact_key",
                    F.col("_company").alias("primary_company_id"), "company_key",
                    "contact_ids", "company_ids", "created_at", "modified_at")


# ------------------------------------------------- result as a SQL statement
# DuckDB statement over the landed log stating what crm_contacts_latest returns.
CRM_CONTACTS_LATEST_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_at DESC NULLS LAST, _ingested_at DESC) AS rn
  FROM crm_contact_versions),
cur AS (SELECT *, regexp_replace(phone, '[\\s\\-().+]', '', 'g') AS d FROM r
        WHERE rn = 1 AND NOT coalesce(archived, false))
SELECT id AS crm_contact_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, first_name, last_name,
  trim(coalesce(first_name, '') || ' ' || coalesce(last_name, '')) AS full_name, phone AS phone_raw,
  CASE WHEN regexp_matches(d, '^91[6-9][0-9]{9}$') THEN '+' || d
       WHEN regexp_matches(d, '^[6-9][0-9]{9}$') THEN '+91' || d END AS phone_e164,
  regexp_replace(regexp_replace(lower(regexp_replace(linkedin_url, '^\\s+|\\s+$', '', 'g')),
                 'https?://(www\\.)?linkedin\\.com/in/', '', 'g'), '[/?].*$', '', 's') AS linkedin_slug,
  job_title, company_name, lifecycle_stage, lead_status,
  TRY_CAST(json_extract_string(properties_json, '$.hubspotscore') AS DECIMAL(18,2)) AS crm_score,
  owner_id,
  coalesce(TRY(json_extract_string(associations_json, '$.companies.results[*].id')), []::VARCHAR[]) AS company_ids,
  created_at, modified_at
FROM cur
"""
