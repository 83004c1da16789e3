"""Identity resolution: one unified person id per source record.

Records from the website, CRM, marketing, store and form systems are matched
by e-mail, then phone, then given a singleton id. Matching needs no join for
e-mail (the id is a hash of the address); phone matching is one aggregation
(the owner per phone) and one equi-join back. A phone shared by a third of
all records makes that join skewed; adaptive execution splits the skewed
partition, and the owner table holds one row per phone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlake.functions.contact import VALID_EMAIL, is_valid_email, normalize_email, normalize_phone
from patronlake.operators.core import pivot_eav
from patronlake.plans.crm import current_crm_contacts
from patronlake.plans.forms import detect_fields
from patronlake.session import fresh_path
from patronlake.sources.raw import RawTables
from patronlake.sources.sinks import SnapshotTable

RECORD_COLUMNS = ("source_system", "source_id", "email", "first_name", "last_name", "phone",
                  "company_name")

# Order in which systems supply a person's representative attributes.
SYSTEM_ORDER = ("site", "crm", "mail", "store", "forms")


def _nonempty(c):
    return F.when(c != "", c)


def _records(df: DataFrame, system: str, source_id, email, first, last, phone, company) -> DataFrame:
    return df.select(F.lit(system).alias("source_system"), source_id.cast("string").alias("source_id"),
                     _nonempty(email).alias("email"), _nonempty(first).alias("first_name"),
                     _nonempty(last).alias("last_name"), _nonempty(phone).alias("phone"),
                     _nonempty(company).alias("company_name"))


def site_records(site_users: DataFrame, site_usermeta: DataFrame) -> DataFrame:
    attrs = pivot_eav(site_usermeta, "user_id", "meta_key", "meta_value",
                      {"first_name": "first_name", "last_name": "last_name",
                       "phone": "billing_phone", "company": "billing_company"})
    u = site_users.select(F.col("ID").alias("user_id"), "user_email").join(attrs, "user_id", "left")
    return _records(u, "site", F.col("user_id"), F.col("user_email"), F.col("first_name"),
                    F.col("last_name"), F.col("phone"), F.col("company"))


def crm_records(crm_current: DataFrame) -> DataFrame:
    return _records(crm_current, "crm", F.col("crm_contact_id"), F.col("email"), F.col("first_name"),
                    F.col("last_name"), F.col("phone_raw"), F.col("company_name"))


def mail_records(mail_people: DataFrame, mail_attributes: DataFrame) -> DataFrame:
    attrs = pivot_eav(mail_attributes, "internal_customer_id", "attribute_name", "attribute_value",
                      {"first_name": "First_Name", "last_name": "Last_Name",
                       "phone": "Phone Number", "company": "Company_Name"})
    p = mail_people.select("internal_customer_id", "email_addr").join(attrs, "internal_customer_id", "left")
    return _records(p, "mail", F.col("internal_customer_id"), F.col("email_addr"), F.col("first_name"),
                    F.col("last_name"), F.col("phone"), F.col("company"))


def store_records(store_lines: DataFrame) -> DataFrame:
    """One record per store order, with the greatest non-empty buyer details of its lines."""
    cols = ["billing_email", "billing_first_name", "billing_last_name", "billing_phone", "billing_company"]
    per_order = store_lines.groupBy("source_store", "order_id").agg(
        *[F.max(_nonempty(F.col(c))).alias(c) for c in cols])
    return _records(per_order, "store", F.concat_ws(":", "source_store", "order_id"),
                    F.col("billing_email"), F.col("billing_first_name"), F.col("billing_last_name"),
                    F.col("billing_phone"), F.col("billing_company"))


def form_records(form_entries: DataFrame, form_entry_meta: DataFrame) -> DataFrame:
    """One record per active entry of a form with a detected e-mail field."""
    det = detect_fields(form_entry_meta).where(F.col("kind") == "email").select("form_id", "meta_key")
    answers = (form_entry_meta.join(det, ["form_id", "meta_key"])
               .groupBy("entry_id").agg(F.max("meta_value").alias("email")))
    entries = (form_entries.where(F.col("status") == "active")
               .select(F.col("id").alias("entry_id"), "form_id")
               .join(det.select("form_id"), "form_id", "left_semi"))
    e = entries.join(answers, "entry_id", "left")
    null = F.lit(None).cast("string")
    return _records(e, "forms", F.col("entry_id"), F.col("email"), null, null, null, null)


def identity_records_from(raw: RawTables, crm_current: DataFrame | None = None) -> DataFrame:
    """All identity records of the five systems, one per source record."""
    crm_current = crm_current if crm_current is not None else current_crm_contacts(raw.crm_contact_versions)
    parts = [
        site_records(raw.site_users, raw.site_usermeta),
        crm_records(crm_current),
        mail_records(raw.mail_people, raw.mail_attributes),
        store_records(raw.store_order_lines),
        form_records(raw.form_entries, raw.form_entry_meta),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*RECORD_COLUMNS)


def identity_records(spark, root: str) -> DataFrame:
    return identity_records_from(RawTables(spark, root))


# ------------------------------------------------------------------- match
XREF_COLUMNS = ("unified_contact_id", "source_system", "source_id", "email", "phone", "first_name",
                "last_name", "company_name")


def resolve_identities(records: DataFrame) -> DataFrame:
    """Assign every record a unified person id; one output row per record.

    1. A valid e-mail gives ``uc-`` + MD5 of the normalized address.
    2. Otherwise a valid phone joins the smallest e-mail-made id among records
       with that phone, else ``uc-ph-`` + MD5 of the phone.
    3. Otherwise ``uc-unk-`` + MD5 of ``system-id``.
    Two valid e-mails sharing a phone stay two people; nothing is merged
    transitively.
    """
    email_clean = normalize_email(F.col("email"))
    staged = records.select(
        "*", email_clean.alias("_email_clean"),
        F.coalesce(is_valid_email(email_clean), F.lit(False)).alias("_valid"),
        normalize_phone("phone").alias("_phone"))
    staged = staged.withColumn(
        "_email_id", F.when(F.col("_valid"), F.concat(F.lit("uc-"), F.md5(F.col("_email_clean")))))
    owners = (staged.where(F.col("_valid") & F.col("_phone").isNotNull())
              .groupBy(F.col("_phone").alias("_owner_phone"))
              .agg(F.min("_email_id").alias("_phone_owner")))
    # Only records with a phone and no valid e-mail look up the owner of their
    # phone; all others, most of the input, stay out of the shuffle.
    asks = ~F.col("_valid") & F.col("_phone").isNotNull()
    found = staged.where(asks).join(owners, F.col("_phone") == F.col("_owner_phone"), "left").drop("_owner_phone")
    allrec = staged.where(~asks).withColumn("_phone_owner", F.lit(None).cast("string")).unionByName(found)
    uid = F.coalesce(
        F.col("_email_id"),
        F.when(F.col("_phone").isNotNull(),
               F.coalesce(F.col("_phone_owner"), F.concat(F.lit("uc-ph-"), F.md5(F.col("_phone"))))),
        F.concat(F.lit("uc-unk-"), F.md5(F.concat(F.coalesce("source_system", F.lit("")), F.lit("-"),
                                                   F.coalesce("source_id", F.lit(""))))))
    return allrec.select(
        uid.alias("unified_contact_id"), "source_system", "source_id",
        F.when(F.col("_valid"), F.col("_email_clean")).otherwise(F.col("email")).alias("email"),
        F.col("_phone").alias("phone"), "first_name", "last_name", "company_name")


def identity_xref(spark, root: str) -> DataFrame:
    """Write the cross-reference table and return it."""
    return SnapshotTable(spark, fresh_path(spark, "warehouse", "contact_source_xref")).publish(
        resolve_identities(identity_records(spark, root)))


# ----------------------------------------------------------------- persons
UNIFIED_COLUMNS = ("unified_contact_id", "primary_email", "first_name", "last_name", "phone",
                   "company_name", "source_count", "found_in_systems", "all_emails", "all_phones")


def unify_persons(xref: DataFrame) -> DataFrame:
    """One row per person: representative attributes, record count and the
    sorted sets of systems, e-mails and phones.

    Each representative value comes from the best record holding one:
    valid-e-mail records first, then system order, then source id, so the
    choice is stable across runs and partitionings.
    """
    rank = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in SYSTEM_ORDER]),
                                       F.col("source_system")), F.lit(99))
    valid = F.coalesce(F.regexp_like(F.col("email"), F.lit(VALID_EMAIL)), F.lit(False))

    def pick(c: str):
        order = F.struct(F.col(c).isNull(), ~valid, rank, F.col("source_id"))
        return F.min_by(F.col(c), order).alias(c)

    agg = xref.groupBy("unified_contact_id").agg(
        pick("email"), pick("first_name"), pick("last_name"), pick("phone"), pick("company_name"),
        F.count(F.lit(1)).alias("source_count"),
        F.array_sort(F.collect_set("source_system")).alias("found_in_systems"),
        F.array_sort(F.collect_set("email")).alias("all_emails"),
        F.array_sort(F.collect_set("phone")).alias("all_phones"))
    return agg.select("unified_contact_id", F.col("email").alias("primary_email"), "first_name",
                      "last_name", "phone", "company_name", F.col("source_count").cast("bigint"),
                      "found_in_systems", "all_emails", "all_phones")


def unified_contacts(spark, root: str) -> DataFrame:
    """Write the person table and return it."""
    return SnapshotTable(spark, fresh_path(spark, "warehouse", "unified_contacts")).publish(unify_persons(identity_xref(spark, root)))


# ------------------------------------------------------------------ report
def match_report(xref: DataFrame) -> DataFrame:
    """Coverage of identity resolution as (metric, item, value) rows."""
    email_matched = F.coalesce(F.regexp_like(F.col("email"), F.lit(VALID_EMAIL)), F.lit(False))
    unknown = F.col("unified_contact_id").startswith("uc-unk-")
    method = (F.when(email_matched, F.lit("email")).when(unknown, F.lit("none"))
              .otherwise(F.lit("phone")))
    per_system = xref.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("records"), F.count("phone").alias("valid_phone"))
    records = per_system.select(F.lit("records").alias("metric"), F.col("source_system").alias("item"),
                                F.col("records").cast("bigint").alias("value"))
    phones = per_system.select(F.lit("valid_phone").alias("metric"), F.col("source_system").alias("item"),
                               F.col("valid_phone").cast("bigint").alias("value"))
    methods = xref.select(method.alias("m")).agg(
        *[F.count_if(F.col("m") == m).alias(m) for m in ("email", "phone", "none")])
    methods = methods.select(F.explode(F.array(*[
        F.struct(F.lit("method").alias("metric"), F.lit(m).alias("item"), F.col(m).cast("bigint").alias("value"))
        for m in ("email", "phone", "none")])).alias("r")).select("r.*")
    per_person = xref.groupBy("unified_contact_id").agg(F.count(F.lit(1)).alias("n"))
    histogram = per_person.groupBy("n").agg(F.count(F.lit(1)).alias("persons")).select(
        F.lit("persons_by_records").alias("metric"), F.col("n").cast("string").alias("item"),
        F.col("persons").cast("bigint").alias("value"))
    persons = per_person.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("persons").alias("metric"), F.lit("all").alias("item"), F.col("value").cast("bigint"))
    return records.unionByName(phones).unionByName(methods).unionByName(histogram).unionByName(persons)


def identity_match_report(spark, root: str) -> DataFrame:
    return match_report(identity_xref(spark, root))


# --------------------------------------------------------------------- run
def run_identity_resolution(spark, raw: RawTables, warehouse_root: str) -> DataFrame:
    """Rebuild current CRM contacts, resolve identities and publish the
    cross-reference and person tables (full replace), then report coverage.

    Each published table is read back before the next step, which cuts the
    lineage: the report scans the written cross-reference instead of
    recomputing the whole match, and a lost executor only repeats one step.
    Ids are pure functions of the input, so a second run over unchanged input
    writes identical tables.
    """
    crm = SnapshotTable(spark, f"{warehouse_root}/crm_contacts_latest").publish(
        current_crm_contacts(raw.crm_contact_versions))
    xref = SnapshotTable(spark, f"{warehouse_root}/contact_source_xref").publish(
        resolve_identities(identity_records_from(raw, crm)))
    SnapshotTable(spark, f"{warehouse_root}/unified_contacts").publish(unify_persons(xref))
    return match_report(xref)


def identity_resolution_run(spark, root: str) -> DataFrame:
    return run_identity_resolution(spark, RawTables(spark, root), fresh_path(spark, "warehouse"))


# ------------------------------------------------- result as a SQL statement
# DuckDB statements over the landed tables stating what the identity queries
# return (the phone owner is the smallest e-mail-made id, as chosen above).
def _records_sql() -> str:
    from patronlake.plans.crm import CRM_CONTACTS_LATEST_SQL
    from patronlake.plans.forms import DETECTED_FIELDS_SQL
    return f"""
WITH s AS (
  SELECT user_id, max(meta_value) FILTER (WHERE meta_key = 'first_name') AS fn,
         max(meta_value) FILTER (WHERE meta_key = 'last_name') AS ln,
         max(meta_value) FILTER (WHERE meta_key = 'billing_phone') AS ph,
         max(meta_value) FILTER (WHERE meta_key = 'billing_company') AS co
  FROM site_usermeta GROUP BY user_id),
a AS (
  SELECT internal_customer_id, max(attribute_value) FILTER (WHERE attribute_name = 'First_Name') AS fn,
         max(attribute_value) FILTER (WHERE attribute_name = 'Last_Name') AS ln,
         max(attribute_value) FILTER (WHERE attribute_name = 'Phone Number') AS ph,
         max(attribute_value) FILTER (WHERE attribute_name = 'Company_Name') AS co
  FROM mail_attributes GROUP BY internal_customer_id),
crm AS ({CRM_CONTACTS_LATEST_SQL}),
det AS (SELECT form_id, meta_key FROM ({DETECTED_FIELDS_SQL}) WHERE kind = 'email'),
ans AS (SELECT m.entry_id, max(m.meta_value) AS email FROM form_entry_meta m
        JOIN det d ON d.form_id = m.form_id AND d.meta_key = m.meta_key GROUP BY m.entry_id)
SELECT 'site' AS source_system, CAST(u.ID AS VARCHAR) AS source_id, nullif(u.user_email, '') AS email,
       nullif(s.fn, '') AS first_name, nullif(s.ln, '') AS last_name, nullif(s.ph, '') AS phone,
       nullif(s.co, '') AS company_name
FROM site_users u LEFT JOIN s ON s.user_id = u.ID
UNION ALL
SELECT 'crm', crm_contact_id, nullif(email, ''), nullif(first_name, ''), nullif(last_name, ''),
       nullif(phone_raw, ''), nullif(company_name, '') FROM crm
UNION ALL
SELECT 'mail', p.internal_customer_id, nullif(p.email_addr, ''), nullif(a.fn, ''), nullif(a.ln, ''),
       nullif(a.ph, ''), nullif(a.co, '')
FROM mail_people p LEFT JOIN a ON a.internal_customer_id = p.internal_customer_id
UNION ALL
SELECT 'store', source_store || ':' || order_id, max(nullif(billing_email, '')), max(nullif(billing_first_name, '')),
       max(nullif(billing_last_name, '')), max(nullif(billing_phone, '')), max(nullif(billing_company, ''))
FROM store_order_lines GROUP BY source_store, order_id
UNION ALL
SELECT 'forms', CAST(e.id AS VARCHAR), nullif(ans.email, ''), NULL, NULL, NULL, NULL
FROM form_entries e JOIN (SELECT DISTINCT form_id FROM det) f ON f.form_id = e.form_id
LEFT JOIN ans ON ans.entry_id = e.id WHERE e.status = 'active'
"""


def _xref_sql() -> str:
    return f"""
WITH r AS ({_records_sql()}),
s AS (SELECT *, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS ec,
             regexp_replace(regexp_replace(phone, '[\\s\\-().+]', '', 'g'), '^0+', '') AS d FROM r),
t AS (SELECT *, coalesce(regexp_matches(ec, '^[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{{2,}}$'), false) AS valid,
             CASE WHEN regexp_matches(d, '^91[6-9][0-9]{{9}}$') THEN '+' || d
                  WHEN regexp_matches(d, '^[6-9][0-9]{{9}}$') THEN '+91' || d END AS ph FROM s),
o AS (SELECT ph, min('uc-' || md5(ec)) AS owner FROM t WHERE valid AND ph IS NOT NULL GROUP BY ph)
SELECT CASE WHEN t.valid THEN 'uc-' || md5(t.ec)
            WHEN t.ph IS NOT NULL THEN coalesce(o.owner, 'uc-ph-' || md5(t.ph))
            ELSE 'uc-unk-' || md5(coalesce(t.source_system, '') || '-' || coalesce(t.source_id, '')) END
         AS unified_contact_id,
       t.source_system, t.source_id, CASE WHEN t.valid THEN t.ec ELSE t.email END AS email, t.ph AS phone,
       t.first_name, t.last_name, t.company_name
FROM t LEFT JOIN o ON o.ph = t.ph AND NOT t.valid
"""


IDENTITY_RECORDS_SQL = _records_sql()
IDENTITY_XREF_SQL = _xref_sql()

MATCH_REPORT_SQL = f"""
WITH x AS ({IDENTITY_XREF_SQL}),
m AS (SELECT *, CASE WHEN coalesce(regexp_matches(email, '^[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{{2,}}$'), false)
                     THEN 'email' WHEN starts_with(unified_contact_id, 'uc-unk-') THEN 'none'
                     ELSE 'phone' END AS method FROM x),
p AS (SELECT unified_contact_id, count(*) AS n FROM x GROUP BY 1)
SELECT 'records' AS metric, source_system AS item, count(*)::BIGINT AS value FROM x GROUP BY 2
UNION ALL SELECT 'valid_phone', source_system, count(phone)::BIGINT FROM x GROUP BY 2
UNION ALL SELECT 'method', k, (SELECT count(*) FROM m WHERE method = k)::BIGINT
          FROM (VALUES ('email'), ('phone'), ('none')) v(k)
UNION ALL SELECT 'persons_by_records', CAST(n AS VARCHAR), count(*)::BIGINT FROM p GROUP BY n
UNION ALL SELECT 'persons', 'all', count(*)::BIGINT FROM p
"""
