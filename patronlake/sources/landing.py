"""Landing jobs: type raw extracts, deduplicate and merge them into tables.

Every landing job is a pure ``DataFrame -> DataFrame`` typing step plus a
merge whose result is written as a new snapshot, so a job that stops half way
leaves the previous snapshot intact and a re-run reaches the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlake.functions.contact import is_valid_email, normalize_email
from patronlake.functions.dates import parse_amount, parse_plain_timestamp, parse_quantity, parse_timestamp, utc_date
from patronlake.functions.sqlfn import column_ref, q
from patronlake.operators.core import latest_per_key

STORE_TEXT_COLUMNS = (
    "source_store", "order_id", "order_date", "date_paid", "order_status", "order_total_inr",
    "item_total_inr", "discount_amount", "refund_total", "billing_email", "billing_first_name",
    "billing_last_name", "billing_phone", "billing_company", "billing_city", "billing_state",
    "billing_country", "product_id", "sku", "product_name", "quantity", "coupon_code",
    "payment_method", "_file_name",
)

STORE_ORDER_COLUMNS = (
    "source_store", "order_id", "product_id", "order_date", "date_paid", "order_status",
    "order_total_inr", "item_total_inr", "discount_amount", "refund_total", "billing_email",
    "billing_first_name", "billing_last_name", "billing_phone", "billing_company", "billing_city",
    "billing_state", "billing_country", "sku", "product_name", "quantity", "coupon_code",
    "payment_method", "order_year", "_file_name", "_ingested_at",
)

STORE_KEY = ("source_store", "order_id", "product_id")


def clean_cell_sql(x: str) -> str:
    return f"nullif(regexp_replace(replace({x}, char(0), ''), {q(r'^\s+|\s+$')}, ''), '')"


def clean_cell(c):
    """Cell text with NUL characters removed and white space trimmed; empty is NULL.
    Given a column name, the expression is built as one SQL expression."""
    if isinstance(c, str):
        return F.expr(clean_cell_sql(column_ref(c)))
    t = F.regexp_replace(F.regexp_replace(c, "\u0000", ""), r"^\s+|\s+$", "")
    return F.when(t != "", t)


def type_store_lines(lines: DataFrame) -> DataFrame:
    """Typed and cleaned store order lines (one output row per input row).

    Cells are cleaned first and typed in a second projection (Catalyst
    collapses the two into one).
    """
    cells = lines.select(*[clean_cell(c).alias(c) for c in STORE_TEXT_COLUMNS], "_ingested_at")
    typed = cells.select(
        "source_store", "order_id", "product_id",
        parse_timestamp("order_date").alias("order_date"), parse_timestamp("date_paid").alias("date_paid"),
        "order_status",
        *[parse_amount(c).alias(c) for c in ("order_total_inr", "item_total_inr", "discount_amount",
                                             "refund_total")],
        F.lower(F.col("billing_email")).alias("billing_email"),
        "billing_first_name", "billing_last_name", "billing_phone", "billing_company", "billing_city",
        "billing_state", "billing_country", "sku", "product_name",
        parse_quantity(F.col("quantity")).alias("quantity"), "coupon_code", "payment_method",
        "_file_name", "_ingested_at")
    return typed.withColumn("order_year", F.year(utc_date(F.col("order_date"))).cast("int"))


# The newest load of a line wins: greatest load time, then file name, then
# item total, then quantity (NULLs lose); remaining ties are equal rows.
STORE_ORDER_PREFERENCE = ("_ingested_at", "_file_name", "item_total_inr", "quantity")


def newest_per_line(typed: DataFrame) -> DataFrame:
    """One row per (store, order, product): the newest load of that line."""
    cols = [c for c in STORE_ORDER_COLUMNS if c not in STORE_KEY]
    order = [*STORE_ORDER_PREFERENCE, *cols]
    return latest_per_key(typed, list(STORE_KEY), order, cols).select(*STORE_ORDER_COLUMNS)


def merge_store_orders(target: DataFrame | None, batch_typed: DataFrame) -> DataFrame:
    """Upsert a typed batch into the order table.

    The batch is deduplicated by key first; then, per key, the newest of the
    target row and the batch row survives, so batches may arrive in any order
    and re-applying one changes nothing. An empty product id equals a NULL one
    (cleaning turns both into NULL).
    """
    batch = newest_per_line(batch_typed)
    if target is None:
        return batch
    return newest_per_line(target.select(*STORE_ORDER_COLUMNS).unionByName(batch))


# ----------------------------------------------------------- ticket history
TICKET_COLUMNS = ("order_id", "order_date", "order_status", "email", "product_name", "order_total",
                  "item_total", "refund_amount", "source_file")


def clean_ticket_history(lines: DataFrame) -> DataFrame:
    """Historical ticket export rows with parsed amounts and dates, a derived
    refund, and junk or invalid buyer e-mails dropped."""
    email = normalize_email(F.col("billing_email"))
    refund = parse_amount(clean_cell(F.col("refund_total")))
    total = parse_amount(clean_cell(F.col("order_total_inr")))
    status = F.lower(F.regexp_replace(F.col("order_status"), r"^\s+|\s+$", ""))
    refund_amount = (F.when(refund > 0, refund)
                     .when(status.isin("refunded", "wc-refunded"), total)
                     .otherwise(F.lit(0).cast("decimal(18,2)")))
    rows = lines.select(
        clean_cell(F.col("order_id")).alias("order_id"),
        parse_plain_timestamp(clean_cell(F.col("order_date"))).alias("order_date"),
        clean_cell(F.col("order_status")).alias("order_status"),
        email.alias("email"), clean_cell(F.col("product_name")).alias("product_name"),
        total.alias("order_total"), parse_amount(clean_cell(F.col("item_total_inr"))).alias("item_total"),
        refund_amount.cast("decimal(18,2)").alias("refund_amount"),
        F.col("_file_name").alias("source_file"))
    keep = (F.coalesce(is_valid_email(F.col("email")), F.lit(False))
            & ~F.col("email").contains("test") & ~F.col("email").contains("example"))
    return rows.where(keep)


# ------------------------------------------------------- survey responses
# Canonical survey columns and the question labels (lower-cased, in order of
# preference) that fill each; the first alias with an answer wins.
RESPONSE_ALIASES = {
    "first_name": ("first name", "first", "given name"),
    "last_name": ("last name", "last", "surname"),
    "email": ("email", "email address", "personal email", "your email"),
    "work_email": ("work email", "official mail", "official email", "business email"),
    "phone": ("phone", "phone number", "mobile", "mobile number", "contact number"),
    "whatsapp_number": ("whatsapp", "whatsapp number"),
    "company_name": ("company name", "company", "organisation", "organization", "startup name"),
    "designation": ("designation", "job title", "title", "role"),
    "seniority": ("seniority", "seniority level", "level"),
    "linkedin_url": ("linkedin profile", "linkedin", "linkedin url"),
    "revenue_fy24": ("revenue fy24", "fy24 revenue"),
    "revenue_fy25": ("revenue fy25", "fy25 revenue"),
    "funding": ("funding", "total funding", "funding raised"),
    "valuation": ("valuation",),
    "team_size": ("team size", "employees", "number of employees"),
    "city": ("city", "location", "town"),
    "sector": ("sector", "industry", "vertical"),
}


def flatten_form_responses(responses: DataFrame, answers: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per completed, non-draft survey response with seventeen
    canonical columns and every answer kept as JSON.

    ``responses``: response_id, form_id, submitted_at, is_completed, is_draft.
    ``answers``: response_id, question_id, answer, formatted_answer, position.
    ``questions``: form_id, question_id, title (a small table, joined by
    equality so Spark may broadcast it). The formatted answer is preferred; a
    label answered twice keeps its last answer.
    """
    kept = responses.where(F.coalesce(F.col("is_completed"), F.lit(False))
                           & ~F.coalesce(F.col("is_draft"), F.lit(False)))
    a = (answers.join(kept.select("response_id", "form_id"), "response_id")
         .join(questions, ["form_id", "question_id"], "left")
         .select("response_id", F.coalesce(F.col("title"), F.col("question_id")).alias("label"),
                 F.coalesce(F.when(F.col("formatted_answer") != "", F.col("formatted_answer")),
                            F.col("answer")).alias("value"), "position"))
    per_label = a.groupBy("response_id", "label").agg(F.max_by("value", "position").alias("value"))
    low = F.lower(F.trim(F.col("label")))
    picks = []
    for column, aliases in RESPONSE_ALIASES.items():
        rank = None
        for i, alias in enumerate(aliases):
            cond = (low == alias) & F.col("value").isNotNull() & (F.col("value") != "")
            rank = F.when(cond, F.lit(i)) if rank is None else rank.when(cond, F.lit(i))
        # Labels that differ only in case or spaces are tried in order of their spelling.
        picks.append(F.min_by(F.col("value"), F.when(rank.isNotNull(), F.struct(rank, F.col("label")))).alias(column))
    wide = per_label.groupBy("response_id").agg(
        *picks, F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("label", "value")))))
        .alias("all_answers_json"))
    return kept.select("response_id", "form_id", "submitted_at").join(wide, "response_id", "left")


# ---------------------------------------------------------------- payments
# Where each text of a payment lies in the gateway's record.
PAYMENT_TEXTS = {
    "payment_id": "$.id", "gateway_order": "$.order_id", "state": "$.status", "currency": "$.currency",
    "paid_by": "$.method", "payer_phone": "$.contact",
    "buyer_first_name": "$.notes.first_name", "buyer_last_name": "$.notes.last_name", "buyer_phone": "$.notes.phone",
    "store_order": "$.notes.wc_order_id",
    "card_digits": "$.card.last4", "card_brand": "$.card.network", "card_bank": "$.card.issuer",
    "upi_address": "$.vpa", "net_bank": "$.bank", "failure": "$.error_code", "failure_text": "$.error_description",
}
PAYMENT_EMAILS = {"payer_email": "$.email", "buyer_email": "$.notes.email"}
# Amounts come in hundredths of a rupee. A missing amount is 0; a charge of 0 is no charge.
PAYMENT_AMOUNTS = {"paid_inr": "$.amount", "refunded_inr": "$.amount_refunded"}
PAYMENT_CHARGES = {"gateway_fee_inr": "$.fee", "fee_tax_inr": "$.tax"}


def flatten_payments(payloads: DataFrame) -> DataFrame:
    """One typed row per gateway record, given as JSON text in the column ``payload``, which stays."""
    def field(path: str) -> Column:
        return F.get_json_object("payload", path)

    def rupees(path: str) -> Column:
        return (field(path).try_cast("decimal(18,0)") / 100).cast("decimal(18,2)")

    return payloads.select(
        *[field(path).alias(name) for name, path in PAYMENT_TEXTS.items()],
        *[F.lower(field(path)).alias(name) for name, path in PAYMENT_EMAILS.items()],
        *[F.coalesce(rupees(path), F.lit(0).cast("decimal(18,2)")).alias(name) for name, path in PAYMENT_AMOUNTS.items()],
        *[F.nullif(rupees(path), F.lit(0)).alias(name) for name, path in PAYMENT_CHARGES.items()],
        field("$.captured").try_cast("boolean").alias("is_captured"),
        F.timestamp_seconds(field("$.created_at").try_cast("bigint")).alias("paid_at"), "payload")
