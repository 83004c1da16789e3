"""Form plugin pipelines: field definitions, field detection, submissions.

Forms store answers as key-value rows ``(entry, field id, value)``. Field
definitions say what most fields are, but e-mail fields are often typed as
plain text with unhelpful labels, so the e-mail and LinkedIn fields are also
detected from the answers themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlake.functions import taxonomy
from patronlake.functions.contact import normalize_email
from patronlake.functions.dates import ts_date_key
from patronlake.functions.sqlfn import case_words, q
from patronlake.operators.core import latest_per_key
from patronlake.sources.raw import RawTables

_INPUT = "struct<id: string, label: string, customLabel: string, name: string>"
_FIELD = (f"struct<id: string, type: string, label: string, adminLabel: string, inputName: string, "
          f"inputs: array<{_INPUT}>>")
DISPLAY_META_SCHEMA = f"struct<title: string, fields: array<{_FIELD}>>"


# ------------------------------------------------------------- definitions
def form_fields(form_definitions: DataFrame) -> DataFrame:
    """One row per form field and per sub-input of a field.

    Sub-inputs (ids like ``4.3``) inherit the parent's type; their label is the
    custom label when set, else the label. Malformed definitions give no rows.
    """
    # Ids may be bare JSON numbers; they are quoted first so that, for example,
    # 4.10 is kept as written instead of being read back as 4.1.
    quoted = F.regexp_replace(F.col("display_meta"), r'"id"\s*:\s*(-?[0-9][0-9.eE+-]*)', '"id":"$1"')
    parsed = form_definitions.select(
        "form_id", F.col("title").alias("form_title"),
        F.from_json(quoted, DISPLAY_META_SCHEMA)["fields"].alias("fields"))
    fields = parsed.select("form_id", "form_title", F.explode("fields").alias("f"))
    top = fields.select(
        "form_id", "form_title", F.col("f.id").alias("field_id"),
        F.lit(None).cast("string").alias("parent_field_id"),
        F.col("f.type").alias("field_type"), F.col("f.label").alias("label"),
        F.col("f.adminLabel").alias("admin_label"), F.col("f.inputName").alias("input_name"),
        F.lit(None).cast("string").alias("parent_field_type"))
    subs = fields.select("form_id", "form_title", "f", F.explode("f.inputs").alias("i")).select(
        "form_id", "form_title", F.col("i.id").alias("field_id"),
        F.col("f.id").alias("parent_field_id"), F.col("f.type").alias("field_type"),
        F.when(F.col("i.customLabel") != "", F.col("i.customLabel")).otherwise(F.col("i.label")).alias("label"),
        F.lit(None).cast("string").alias("admin_label"), F.col("i.name").alias("input_name"),
        F.col("f.type").alias("parent_field_type"))
    return top.unionByName(subs)


PARSED_FIELD_COLUMNS = ("form_id", "form_title", "field_id", "parent_field_id", "field_type",
                        "label", "admin_label", "input_name")


def parse_form_definitions(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return form_fields(raw.form_definitions).select(*PARSED_FIELD_COLUMNS)


# What the typed fields and the parts of composite ones hold. A part is known by
# the number after the dot of its id.
FIELD_OF_TYPE = {"email": "email", "phone": "phone", "name": "full_name"}
FIELD_OF_PART = {("name", "3"): "first_name", ("name", "6"): "last_name",
                 ("address", "3"): "city", ("address", "4"): "state", ("address", "6"): "country"}

# Words of the labels that other fields carry, and the contact field they ask
# for. E-mail comes first: a "company email" is an address, not a company.
FIELD_LABEL_WORDS = {
    "email": ("email", "e mail", "mail", "work id"),
    "linkedin_url": ("linkedin",),
    "phone": ("phone", "mobile", "contact", "whatsapp"),
    "first_name": ("first name", "first"),
    "last_name": ("last name", "last", "surname"),
    "company_name": ("company", "organisation", "organization"),
    "designation": ("designation", "job title"),
    "seniority": ("seniority",),
    "full_name": ("name",),
    "city": ("city",),
    "state": ("state",),
    "country": ("country",),
    "industry": ("industry", "sector"),
    "lead_source": ("hear about us", "referral", "source"),
}
CANONICAL_FIELDS = tuple(FIELD_LABEL_WORDS)


def canonical_field(field_type: str, parent_type: str, field_id: str, label_lc: str):
    """Canonical contact field of one form field, or NULL (arguments are SQL
    expressions; the whole choice is one ``CASE``)."""
    typed = [f"WHEN {parent_type} IS NULL AND {field_type} = {q(kind)} THEN {q(field)}" for kind, field in FIELD_OF_TYPE.items()]
    parts = [f"WHEN {parent_type} = {q(kind)} AND substring_index({field_id}, '.', -1) = {q(part)} THEN {q(field)}"
             for (kind, part), field in FIELD_OF_PART.items()]
    asked = f"WHEN {field_type} IN ('checkbox', 'textarea') THEN NULL"
    return F.expr(f"CASE {' '.join([*typed, *parts, asked])} ELSE {case_words(label_lc, FIELD_LABEL_WORDS)} END")


def field_map(form_definitions: DataFrame) -> DataFrame:
    """Every form field mapped to one of fourteen canonical contact fields."""
    fields = form_fields(form_definitions).withColumn(
        "_label_lc", F.expr("lower(coalesce(nullif(admin_label, ''), nullif(label, ''), input_name, ''))"))
    return fields.where(F.col("field_id").isNotNull()).select(
        "form_id", "field_id", "field_type", "parent_field_type", "label", "admin_label", "input_name",
        canonical_field("field_type", "parent_field_type", "field_id", "_label_lc").alias("canonical_field"))


def map_form_fields(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return field_map(raw.form_definitions)


# --------------------------------------------------------------- detection
EMAIL_LIKE = r"@[A-Za-z0-9.\-]+\."
LINKEDIN_MARK = "linkedin.com/in/"

# (kind, minimum rows exclusive, minimum share, share inclusive?)
DETECTION_RULES = (("email", 50, 0.5, False), ("linkedin", 20, 0.7, True))


def detect_fields(form_entry_meta: DataFrame, integer_keys_only: bool = False) -> DataFrame:
    """Each form's e-mail and LinkedIn field, found from the answers.

    Per (form, key): rows and rows that look like an e-mail or a LinkedIn
    profile URL. A key qualifies for e-mail with more than 50 rows and over
    half matching, for LinkedIn with more than 20 rows and at least 70 %
    matching; per form and kind the key with most matches wins (ties to the
    smaller key). The per-key counts are a small table, so picking the winner
    with a window costs nothing.
    """
    meta = form_entry_meta
    if integer_keys_only:
        meta = meta.where(F.regexp_replace(F.col("meta_key"), r"\.", "").rlike(r"^[0-9]+$"))
    stats = meta.groupBy("form_id", "meta_key").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("meta_value").rlike(EMAIL_LIKE)).alias("email_matches"),
        F.count_if(F.lower(F.col("meta_value")).contains(LINKEDIN_MARK)).alias("linkedin_matches"))
    parts = []
    for kind, min_rows, share, inclusive in DETECTION_RULES:
        m = F.col(f"{kind}_matches")
        ratio_ok = (m >= F.col("total") * share) if inclusive else (m > F.col("total") * share)
        parts.append(stats.where((F.col("total") > min_rows) & ratio_ok).select(
            "form_id", F.lit(kind).alias("kind"), "meta_key", m.cast("bigint").alias("matches"),
            F.col("total").cast("bigint").alias("total")))
    cand = parts[0].unionByName(parts[1])
    w = Window.partitionBy("form_id", "kind").orderBy(F.col("matches").desc(), F.col("meta_key").asc())
    return cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def detect_form_fields(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return detect_fields(raw.form_entry_meta)


def pair_detected_fields(form_entries: DataFrame, form_entry_meta: DataFrame) -> DataFrame:
    """Newest LinkedIn URL per e-mail from entries answering both detected fields.

    Instead of pairing every e-mail row with every LinkedIn row of an entry,
    each entry contributes one LinkedIn value (its greatest valid one); the
    choice among pairs of one entry is free, so the result is the same while
    no entry can multiply rows.
    """
    det = detect_fields(form_entry_meta)
    email_key = det.where(F.col("kind") == "email").select("form_id", F.col("meta_key").alias("ek"))
    li_key = det.where(F.col("kind") == "linkedin").select("form_id", F.col("meta_key").alias("lk"))
    both = email_key.join(li_key, "form_id")
    meta = form_entry_meta.join(both, "form_id")
    emails = (meta.where((F.col("meta_key") == F.col("ek")) & F.col("meta_value").contains("@"))
              .select("form_id", "entry_id", normalize_email(F.col("meta_value")).alias("email")))
    links = (meta.where((F.col("meta_key") == F.col("lk"))
                        & F.lower(F.col("meta_value")).contains(LINKEDIN_MARK))
             .groupBy("form_id", "entry_id").agg(F.max("meta_value").alias("linkedin_url")))
    entries = form_entries.select(F.col("id").alias("entry_id"), "form_id",
                                  F.col("date_created").alias("submitted_at"))
    pairs = emails.join(links, ["form_id", "entry_id"]).join(entries, ["form_id", "entry_id"])
    return latest_per_key(pairs, ["email"], ["submitted_at", "linkedin_url"],
                          ["linkedin_url", "submitted_at"])


def pair_detected_form_fields(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return pair_detected_fields(raw.form_entries, raw.form_entry_meta)


# ------------------------------------------------------------- submissions
FORM_SUBMISSION_COLUMNS = ("entry_id", "form_id", "form_name", "email", "submitted_at", "date_key",
                           "category", "subcategory")


def form_submissions(form_entries: DataFrame, form_entry_meta: DataFrame,
                     form_definitions: DataFrame) -> DataFrame:
    """One row per active entry of a form with a detected e-mail field.

    The e-mail field is detected among keys that are integers once dots are
    removed. Entries of forms named like a test are dropped.
    """
    det = (detect_fields(form_entry_meta, integer_keys_only=True)
           .where(F.col("kind") == "email").select("form_id", "meta_key"))
    answers = (form_entry_meta.join(det, ["form_id", "meta_key"])
               .groupBy("entry_id").agg(F.max("meta_value").alias("_email")))
    forms = form_definitions.select(
        "form_id", F.coalesce(F.col("title"), F.col("form_id").cast("string")).alias("form_name"))
    entries = (form_entries.where(F.col("status") == "active")
               .select(F.col("id").alias("entry_id"), "form_id", F.col("date_created").alias("submitted_at"))
               .join(det.select("form_id"), "form_id", "left_semi"))
    j = entries.join(answers, "entry_id", "left").join(forms, "form_id", "left")
    name = "form_name"
    out = j.select(
        "entry_id", "form_id", "form_name", normalize_email(F.col("_email")).alias("email"),
        "submitted_at", ts_date_key(F.col("submitted_at")).alias("date_key"),
        taxonomy.form_category(name).alias("category"),
        taxonomy.form_subcategory(name).alias("subcategory"),
        taxonomy.form_edition(F.col(name)).alias("edition"))
    return out.where(~F.lower(F.coalesce(F.col(name), F.lit(""))).contains("test"))


def fact_form_submissions(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return form_submissions(raw.form_entries, raw.form_entry_meta,
                            raw.form_definitions).select(*FORM_SUBMISSION_COLUMNS)


# ------------------------------------------------------------ pivoted entries
PIVOT_FIELDS = tuple(f for f in CANONICAL_FIELDS if f != "lead_source")


def pivot_entries(form_entries: DataFrame, form_entry_meta: DataFrame,
                  form_definitions: DataFrame) -> DataFrame:
    """Active entries pivoted by canonical field into thirteen contact columns,
    newest entry per e-mail."""
    fmap = field_map(form_definitions).where(F.col("canonical_field").isNotNull()) \
        .select("form_id", F.col("field_id").alias("meta_key"), "canonical_field")
    active = form_entries.where(F.col("status") == "active").select(
        F.col("id").alias("entry_id"), "form_id", F.col("date_created").alias("submitted_at"))
    meta = form_entry_meta.join(fmap, ["form_id", "meta_key"]).join(active, ["entry_id", "form_id"])
    aggs = [F.max(F.when(F.col("canonical_field") == f, F.col("meta_value"))).alias(f) for f in PIVOT_FIELDS]
    per_entry = meta.groupBy("entry_id", "submitted_at").agg(*aggs) \
        .withColumn("email", normalize_email(F.col("email"))) \
        .where(F.col("email").contains("@"))
    cols = [f for f in PIVOT_FIELDS if f != "email"] + ["submitted_at", "entry_id"]
    return latest_per_key(per_entry, ["email"], ["submitted_at", "entry_id"], cols)


def pivot_form_entries(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return pivot_entries(raw.form_entries, raw.form_entry_meta, raw.form_definitions)


# ------------------------------------------------- result as a SQL statement
# DuckDB statement over the landed answers stating what detect_form_fields returns.
DETECTED_FIELDS_SQL = """
WITH s AS (
  SELECT form_id, meta_key, count(*) AS total,
         count(*) FILTER (WHERE regexp_matches(meta_value, '@[A-Za-z0-9.\\-]+\\.')) AS em,
         count(*) FILTER (WHERE contains(lower(meta_value), 'linkedin.com/in/')) AS li
  FROM form_entry_meta GROUP BY ALL),
c AS (
  SELECT form_id, 'email' AS kind, meta_key, em AS matches, total FROM s WHERE total > 50 AND em > 0.5 * total
  UNION ALL
  SELECT form_id, 'linkedin', meta_key, li, total FROM s WHERE total > 20 AND li >= 0.7 * total)
SELECT form_id, kind, meta_key, matches::BIGINT AS matches, total::BIGINT AS total FROM c
QUALIFY row_number() OVER (PARTITION BY form_id, kind ORDER BY matches DESC, meta_key ASC) = 1
"""
