"""Cleaning reports: every distinct raw value of a field next to its cleaned form.

These jobs let a data team audit a cleaner over the whole history of a field:
one row per distinct raw value, with the cleaned value and how many source
rows hold it. Distinct values are found with a partial aggregation, so a
value repeated millions of times costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlake.functions import contact, location, taxonomy, text
from patronlake.sources.raw import RawTables


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _meta_values(raw: RawTables, keys: tuple[str, ...], source: str = "site") -> DataFrame:
    return (raw.site_usermeta.where(F.col("meta_key").isin(*keys))
            .select(F.lit(source).alias("source"), F.col("meta_value").alias("raw")))


def _mail_values(raw: RawTables, names: tuple[str, ...]) -> DataFrame:
    return (raw.mail_attributes.where(F.col("attribute_name").isin(*names))
            .select(F.lit("mail").alias("source"), F.col("attribute_value").alias("raw")))


def _store_values(raw: RawTables, column: str) -> DataFrame:
    return raw.store_order_lines.select(F.lit("store").alias("source"), F.col(column).alias("raw"))


def _crm_values(raw: RawTables, column: str) -> DataFrame:
    return raw.crm_contact_versions.select(F.lit("crm").alias("source"), F.col(column).alias("raw"))


def _distinct_raw(values: DataFrame, name: str) -> DataFrame:
    """Distinct non-NULL raw values (any source) with their row counts."""
    return (values.where(F.col("raw").isNotNull()).groupBy("raw")
            .agg(F.count(F.lit(1)).alias("rows")).withColumnRenamed("raw", name))


# ------------------------------------------------------------------ emails
def email_audit(site_users: DataFrame, mail_people: DataFrame, store_lines: DataFrame) -> DataFrame:
    parts = [
        site_users.select(F.lit("site").alias("source"), F.col("user_email").alias("raw_email")),
        mail_people.select(F.lit("mail").alias("source"), F.col("email_addr").alias("raw_email")),
        store_lines.select(F.lit("store").alias("source"), F.col("billing_email").alias("raw_email")),
    ]
    counted = (_union(parts).where(F.col("raw_email").isNotNull())
               .groupBy("source", "raw_email").agg(F.count(F.lit(1)).alias("rows")))
    norm = contact.normalize_email(F.col("raw_email"))
    return counted.select("source", "raw_email", norm.alias("email_norm"),
                          F.coalesce(contact.is_valid_email(norm), F.lit(False)).alias("is_valid"),
                          F.col("rows").cast("bigint"))


def normalize_emails(spark, root: str) -> DataFrame:
    """Every stored e-mail address of the website, marketing and store systems,
    trimmed and lower-cased, with its validity and row count."""
    raw = RawTables(spark, root)
    return email_audit(raw.site_users, raw.mail_people, raw.store_order_lines)


# ------------------------------------------------------------------ phones
def normalize_phones(spark, root: str) -> DataFrame:
    """Every stored phone in ``+91`` form, with placeholders rejected and the
    CRM variant that keeps leading zeros."""
    raw = RawTables(spark, root)
    values = _union([_meta_values(raw, ("billing_phone",)), _store_values(raw, "billing_phone"),
                     _mail_values(raw, ("Phone Number",))])
    distinct = values.where(F.col("raw").isNotNull()).select(F.col("raw").alias("raw_phone")).distinct()
    e164 = contact.normalize_phone("raw_phone")
    return distinct.select("raw_phone", e164.alias("e164"),
                           contact.reject_fake_phone(e164).alias("phone"),
                           contact.normalize_phone("raw_phone", strip_zeros=False).alias("crm_e164"))


# ---------------------------------------------------------------- linkedin
def linkedin_slugs(spark, root: str) -> DataFrame:
    """Every stored LinkedIn URL with its strict handle and the older slug."""
    raw = RawTables(spark, root)
    values = _union([_meta_values(raw, ("linkedin_profile", "linked_in", "linkedin")),
                     _crm_values(raw, "linkedin_url")])
    distinct = values.where(F.col("raw").isNotNull()).select(F.col("raw").alias("raw_url")).distinct()
    return distinct.select("raw_url", contact.linkedin_slug(F.col("raw_url")).alias("strict_slug"),
                           contact.legacy_linkedin_slug_min3(F.col("raw_url")).alias("legacy_slug"))


# ------------------------------------------------------------------- names
def clean_person_names(spark, root: str) -> DataFrame:
    """Every stored first and last name, placeholders dropped, title-cased."""
    raw = RawTables(spark, root)
    values = _union([_meta_values(raw, ("first_name", "last_name")),
                     _mail_values(raw, ("First_Name", "Last_Name")),
                     _store_values(raw, "billing_first_name"), _store_values(raw, "billing_last_name")])
    distinct = values.where(F.col("raw").isNotNull()).select(F.col("raw").alias("raw_name")).distinct()
    return distinct.select("raw_name", text.title_case_clean("raw_name").alias("clean_name"))


def normalize_user_types(spark, root: str) -> DataFrame:
    """Every marketing user-type label (NULL included) and its singular form."""
    raw = RawTables(spark, root)
    distinct = (raw.mail_attributes.where(F.col("attribute_name") == "User_Type")
                .select(F.col("attribute_value").alias("raw_user_type")).distinct())
    return distinct.select("raw_user_type",
                           taxonomy.normalize_user_type("raw_user_type").alias("user_type"))


# ------------------------------------------------ by-purpose classifier audits
def clean_company_names(spark, root: str) -> DataFrame:
    """Every stored company name with its cleaned form (NULL when it is not a company)."""
    raw = RawTables(spark, root)
    values = _union([_meta_values(raw, ("billing_company",)),
                     _mail_values(raw, ("Company_Name", "Company Name")),
                     _store_values(raw, "billing_company"), _crm_values(raw, "company_name")])
    counted = _distinct_raw(values, "raw_company")
    return counted.select("raw_company", text.scrub_company_name("raw_company").alias("clean_company"),
                          F.col("rows").cast("bigint"))


def normalize_locations(spark, root: str) -> DataFrame:
    """Every stored country, state and city with its normalized name."""
    raw = RawTables(spark, root)
    kinds = {
        "country": [_meta_values(raw, ("billing_country",)), _mail_values(raw, ("cio_country",)),
                    _store_values(raw, "billing_country"),
                    raw.directory_companies.select(F.lit("directory").alias("source"),
                                                   F.col("country").alias("raw"))],
        "state": [_meta_values(raw, ("billing_state",)), _mail_values(raw, ("cio_region",)),
                  _store_values(raw, "billing_state"),
                  raw.directory_companies.select(F.lit("directory").alias("source"),
                                                 F.col("state").alias("raw"))],
        "city": [_meta_values(raw, ("billing_city",)), _mail_values(raw, ("cio_city",)),
                 _store_values(raw, "billing_city"),
                 raw.directory_companies.select(F.lit("directory").alias("source"),
                                                F.col("city").alias("raw"))],
    }
    fns = {"country": location.normalize_country, "state": location.normalize_state,
           "city": location.normalize_city}
    parts = []
    for kind, values in kinds.items():
        counted = _distinct_raw(_union(values), "raw_value")
        parts.append(counted.select(F.lit(kind).alias("kind"), "raw_value",
                                    fns[kind](F.col("raw_value")).alias("normalized"),
                                    F.col("rows").cast("bigint")))
    return _union(parts)


def classify_seniority(spark, root: str) -> DataFrame:
    """Every stored seniority answer and its level (NULL when rejected)."""
    raw = RawTables(spark, root)
    counted = _distinct_raw(_meta_values(raw, ("billing_seniority",)), "raw_seniority")
    return counted.select("raw_seniority", taxonomy.normalize_seniority("raw_seniority").alias("seniority"),
                          F.col("rows").cast("bigint"))


def classify_job_function(spark, root: str) -> DataFrame:
    """Every stored job-function and job-title text and its job function."""
    raw = RawTables(spark, root)
    values = _union([_meta_values(raw, ("company_function", "_user_working_designation")),
                     _crm_values(raw, "job_title")])
    counted = _distinct_raw(values, "raw_function")
    return counted.select("raw_function", taxonomy.normalize_job_function("raw_function").alias("job_function"),
                          F.col("rows").cast("bigint"))


def normalize_designations(spark, root: str) -> DataFrame:
    """Every stored designation and its canonical title."""
    raw = RawTables(spark, root)
    values = _union([_meta_values(raw, ("billing_designation", "_user_designation")),
                     _mail_values(raw, ("Designation",)), _crm_values(raw, "job_title")])
    counted = _distinct_raw(values, "raw_designation")
    return counted.select("raw_designation",
                          text.normalize_designation("raw_designation").alias("designation"),
                          taxonomy.normalize_seniority("raw_designation").alias("seniority_from_title"),
                          F.col("rows").cast("bigint"))


def classify_event_names(spark, root: str) -> DataFrame:
    """Event series, format, participant role and pass tier of every product
    and form name."""
    raw = RawTables(spark, root)
    values = _union([
        raw.store_order_lines.select(F.lit("store").alias("source"), F.col("product_name").alias("raw")),
        raw.form_definitions.select(F.lit("forms").alias("source"),
                                    F.coalesce(F.col("title"), F.col("form_id").cast("string")).alias("raw")),
    ])
    counted = (values.where(F.col("raw").isNotNull()).groupBy("source", "raw")
               .agg(F.count(F.lit(1)).alias("rows")).withColumnRenamed("raw", "name"))
    n = F.col("name")
    return counted.select("source", "name", taxonomy.event_franchise(n).alias("franchise"),
                          taxonomy.event_format(n).alias("event_format"),
                          taxonomy.event_role(n).alias("role"),
                          taxonomy.pass_tier(F.regexp_extract(n, r"(?i)-\s*([^-]*pass[^-]*)$", 1)).alias("pass_tier"),
                          taxonomy.event_edition(n).alias("edition"),
                          F.col("rows").cast("bigint"))


def classify_products(spark, root: str) -> DataFrame:
    """Canonical name, type and membership duration of every store product."""
    raw = RawTables(spark, root)
    counted = (raw.store_order_lines.groupBy(F.col("product_name").alias("raw_product_name"))
               .agg(F.count(F.lit(1)).alias("rows")))
    n = F.col("raw_product_name")
    return counted.select("raw_product_name", taxonomy.product_canonical_name(n).alias("product_name"),
                          taxonomy.product_type(n).alias("product_type"),
                          taxonomy.membership_duration(n).alias("membership_duration"),
                          F.col("rows").cast("bigint"))


def classify_form_names(spark, root: str) -> DataFrame:
    """Category, subcategory and edition of every form from its name (the
    form id stands in for a missing title)."""
    raw = RawTables(spark, root)
    forms = raw.form_definitions.select(
        "form_id", F.coalesce(F.col("title"), F.col("form_id").cast("string")).alias("form_name"))
    n = F.col("form_name")
    return forms.select("form_id", "form_name", taxonomy.form_category(n).alias("category"),
                        taxonomy.form_subcategory(n).alias("subcategory"),
                        taxonomy.form_edition(n).alias("edition"))


# ------------------------------------------------- result as a SQL statement
# DuckDB statements over the landed tables (registered as views under their
# names) that state what the audits above return; tests compare the two.
_TRIM = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
_VALID = "'^[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{2,}$'"

EMAIL_AUDIT_SQL = f"""
WITH src AS (
  SELECT 'site' AS source, user_email AS raw_email FROM site_users
  UNION ALL SELECT 'mail', email_addr FROM mail_people
  UNION ALL SELECT 'store', billing_email FROM store_order_lines)
SELECT source, raw_email, lower({_TRIM.format('raw_email')}) AS email_norm,
       coalesce(regexp_matches(lower({_TRIM.format('raw_email')}), {_VALID}), false) AS is_valid,
       count(*)::BIGINT AS rows
FROM src WHERE raw_email IS NOT NULL GROUP BY source, raw_email
"""

USER_TYPE_AUDIT_SQL = """
SELECT DISTINCT attribute_value AS raw_user_type,
  CASE WHEN attribute_value IS NULL OR regexp_replace(attribute_value, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
       ELSE CASE replace(attribute_value, '_', ' ')
         WHEN 'Early Stage Startups' THEN 'Early Stage Startup'
         WHEN 'Growth Stage Startups' THEN 'Growth Stage Startup'
         WHEN 'Growth Stage Startup' THEN 'Growth Stage Startup'
         WHEN 'Late Stage Startups' THEN 'Late Stage Startup'
         WHEN 'Listed Startups' THEN 'Listed Startup'
         WHEN 'Indian Corporates' THEN 'Indian Corporate'
         WHEN 'Investors' THEN 'Investor'
         ELSE replace(attribute_value, '_', ' ') END END AS user_type
FROM mail_attributes WHERE attribute_name = 'User_Type'
"""

_PHONE_LIST = ", ".join(f"'{p}'" for p in (
    "+919999999999", "+910000000000", "+911111111111", "+919999988888", "+919999999990",
    "+919999999991", "+919999999998", "+919999900000", "+919999911111", "+919999990000"))

PHONE_AUDIT_SQL = f"""
WITH v AS (
  SELECT meta_value AS raw FROM site_usermeta WHERE meta_key = 'billing_phone'
  UNION SELECT billing_phone FROM store_order_lines
  UNION SELECT attribute_value FROM mail_attributes WHERE attribute_name = 'Phone Number'),
d AS (SELECT raw, regexp_replace(regexp_replace(raw, '[\\s\\-().+]', '', 'g'), '^0+', '') AS d,
             regexp_replace(raw, '[\\s\\-().+]', '', 'g') AS dz FROM v WHERE raw IS NOT NULL),
e AS (SELECT raw,
  CASE WHEN regexp_matches(d, '^91[6-9][0-9]{{9}}$') THEN '+' || d
       WHEN regexp_matches(d, '^[6-9][0-9]{{9}}$') THEN '+91' || d END AS e164,
  CASE WHEN regexp_matches(dz, '^91[6-9][0-9]{{9}}$') THEN '+' || dz
       WHEN regexp_matches(dz, '^[6-9][0-9]{{9}}$') THEN '+91' || dz END AS crm FROM d)
SELECT raw AS raw_phone, e164,
  CASE WHEN e164 IN ({_PHONE_LIST}) OR length(regexp_replace(e164, '[^0-9]', '', 'g')) < 10 THEN NULL
       ELSE e164 END AS phone,
  crm AS crm_e164
FROM e
"""

LINKEDIN_AUDIT_SQL = """
WITH v AS (
  SELECT meta_value AS raw FROM site_usermeta WHERE meta_key IN ('linkedin_profile', 'linked_in', 'linkedin')
  UNION SELECT linkedin_url FROM crm_contact_versions),
s AS (SELECT raw, lower(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')) AS low FROM v WHERE raw IS NOT NULL),
t AS (SELECT raw, regexp_extract(low, 'linkedin\\.com/in/([^/?#]*)', 1) AS strict,
             regexp_replace(regexp_replace(low, 'https?://(www\\.)?linkedin\\.com/in/', '', 'g'), '[/?].*$', '', 's')
               AS legacy FROM s)
SELECT raw AS raw_url, CASE WHEN length(strict) > 2 THEN strict END AS strict_slug,
       CASE WHEN length(legacy) > 2 THEN legacy END AS legacy_slug FROM t
"""
