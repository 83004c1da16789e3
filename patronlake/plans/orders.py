"""Store orders: the typed order table, the line-level order fact and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlake.functions.contact import normalize_email
from patronlake.functions.dates import ts_date_key, utc_text
from patronlake.session import fresh_path
from patronlake.sources.landing import clean_ticket_history, merge_store_orders, type_store_lines, TICKET_COLUMNS
from patronlake.sources.raw import RawTables
from patronlake.sources.sinks import KeyedTable

# Buyers on this domain are staff, not customers.
STAFF_DOMAIN = "newsdeskhq.in"

MONEY = "decimal(18,2)"


def upsert_store_batch(spark: SparkSession, lines: DataFrame, table_root: str) -> DataFrame:
    """Type a batch of landed store lines and upsert it into the order table at
    ``table_root``, whose lines lie together by order; returns the new table."""
    return KeyedTable(spark, table_root, ["source_store", "order_id"]).upsert(type_store_lines(lines), merge_store_orders)


def land_store_order_csv(spark, root: str) -> DataFrame:
    """Type and clean every landed store line and upsert them into a fresh order table."""
    raw = RawTables(spark, root)
    return upsert_store_batch(spark, raw.store_order_lines, fresh_path(spark, "warehouse", "store_orders"))


def land_ticket_history_csv(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return clean_ticket_history(raw.store_order_lines).select(*TICKET_COLUMNS)


# -------------------------------------------------------------- order fact
FACT_ORDER_COLUMNS = (
    "order_key", "source_store", "order_id", "product_id", "product_name", "order_date",
    "order_date_key", "status", "email", "order_total", "net_revenue", "is_completed",
    "is_successful", "is_refunded", "is_cancelled", "billing_company", "billing_city",
)


def stable_order_key(order_id, product_name, order_date):
    """The numeric order id where it fits a bigint, else the first 15 hex digits of
    an MD5 of the line identity read as an integer (always non-negative)."""
    text = F.concat_ws("|", F.coalesce(order_id, F.lit("")), F.coalesce(product_name, F.lit("")),
                       F.coalesce(utc_text(order_date), F.lit("")))
    hashed = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
    return F.coalesce(F.when(order_id.rlike(r"^[0-9]+$"), order_id.try_cast("bigint")), hashed)


def order_fact(orders: DataFrame) -> DataFrame:
    """Line-level order fact from the typed order table: staff buyers removed,
    revenue measures, outcome flags, stable key and date key.

    Order totals repeat on every line of an order; revenue is the line's item
    total floored at 0. Processing orders count as completed.
    """
    kept = orders.where(F.col("order_id").isNotNull() & F.col("product_name").isNotNull()
                        & ~F.coalesce(F.col("billing_email").endswith("@" + STAFF_DOMAIN), F.lit(False)))
    status = F.regexp_replace(F.lower(F.col("order_status")), r"^wc-", "")
    s = kept.withColumn("status", status)
    return s.select(
        stable_order_key(F.col("order_id"), F.col("product_name"), F.col("order_date")).alias("order_key"),
        "source_store", "order_id", "product_id", "product_name", "order_date",
        ts_date_key(F.col("order_date")).alias("order_date_key"), "status",
        F.col("billing_email").alias("email"),
        F.col("order_total_inr").cast(MONEY).alias("order_total"),
        F.greatest(F.coalesce(F.col("item_total_inr"), F.lit(0)), F.lit(0)).cast(MONEY).alias("net_revenue"),
        F.coalesce(F.col("status").isin("completed", "processing"), F.lit(False)).alias("is_completed"),
        F.coalesce(F.col("status").isin("completed", "processing"), F.lit(False)).alias("is_successful"),
        F.coalesce(F.col("status") == "refunded", F.lit(False)).alias("is_refunded"),
        F.coalesce(F.col("status") == "cancelled", F.lit(False)).alias("is_cancelled"),
        "billing_company", "billing_city", "quantity", "order_year", "coupon_code", "payment_method")


def fact_orders_from(spark, root: str) -> DataFrame:
    """The order fact over the order table of the landed lines (newest load per line)."""
    raw = RawTables(spark, root)
    return order_fact(merge_store_orders(None, type_store_lines(raw.store_order_lines)))


def fact_orders(spark, root: str) -> DataFrame:
    return fact_orders_from(spark, root).select(*FACT_ORDER_COLUMNS)


# ---------------------------------------------------------------- rollups
def order_rollup(fact: DataFrame) -> DataFrame:
    """Per buyer e-mail: line counts by outcome, revenue, refunds, net lifetime
    value and last order dates. Abandoned lines are those neither completed nor
    refunded (cancelled included); net value subtracts refunded lines even
    though they never counted as revenue."""
    rev = F.col("net_revenue")
    zero = F.lit(0).cast(MONEY)
    g = fact.groupBy(normalize_email(F.col("email")).alias("email")).agg(
        F.count_if("is_completed").alias("completed_lines"),
        F.count(F.lit(1)).alias("attempted_lines"),
        F.count_if(~F.col("is_completed") & ~F.col("is_refunded")).alias("abandoned_lines"),
        F.count_if("is_refunded").alias("refunded_lines"),
        F.count_if("is_cancelled").alias("cancelled_lines"),
        F.coalesce(F.sum(F.when(F.col("is_completed"), rev)), zero).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("is_refunded"), rev)), zero).alias("refunds"),
        F.max("order_date_key").alias("last_order_date_key"),
        F.max(F.when(F.col("is_completed"), F.col("order_date_key"))).alias("last_completed_date_key"))
    return g.select(
        "email", *[F.col(c).cast("bigint").alias(c) for c in
                   ("completed_lines", "attempted_lines", "abandoned_lines", "refunded_lines",
                    "cancelled_lines")],
        F.col("revenue").cast(MONEY).alias("revenue"), F.col("refunds").cast(MONEY).alias("refunds"),
        (F.col("revenue") - F.col("refunds")).cast(MONEY).alias("net_ltv"),
        F.col("last_order_date_key").cast("int"), F.col("last_completed_date_key").cast("int"))


def order_rollup_per_person(spark, root: str) -> DataFrame:
    return order_rollup(fact_orders_from(spark, root))


def whole_rupees(c):
    return F.round(c, 0).cast(MONEY)


def top_spenders(rollup: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` buyers with the most completed revenue (positive revenue only)."""
    return (rollup.where(F.col("email").isNotNull() & (F.col("revenue") > 0))
            .orderBy(F.col("revenue").desc(), F.col("email").asc()).limit(k)
            .select("email", "completed_lines", whole_rupees(F.col("revenue")).alias("revenue")))


def report_top_spenders(spark, root: str, k: int = 20) -> DataFrame:
    return top_spenders(order_rollup_per_person(spark, root), k)


def revenue_report(fact: DataFrame) -> DataFrame:
    """Headline order figures in one row."""
    rev = F.col("net_revenue")
    return fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_lines"),
        F.count_if("is_completed").cast("bigint").alias("completed"),
        F.count_if("is_refunded").cast("bigint").alias("refunded"),
        F.count_if("is_cancelled").cast("bigint").alias("cancelled"),
        whole_rupees(F.coalesce(F.sum(F.when(F.col("is_completed"), rev)), F.lit(0))).alias("revenue"),
        whole_rupees(F.avg(F.when(F.col("is_completed"), rev))).alias("avg_completed"))


def report_revenue(spark, root: str) -> DataFrame:
    return revenue_report(fact_orders_from(spark, root))


def product_performance(fact: DataFrame) -> DataFrame:
    rev = F.col("net_revenue")
    return (fact.groupBy("product_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if("is_completed").cast("bigint").alias("completed"),
        F.count_if("is_refunded").cast("bigint").alias("refunded"),
        F.count_if("is_cancelled").cast("bigint").alias("cancelled"),
        whole_rupees(F.coalesce(F.sum(F.when(F.col("is_completed"), rev)), F.lit(0))).alias("revenue"))
        .orderBy(F.col("lines").desc(), F.col("product_name").asc()))


def report_product_performance(spark, root: str) -> DataFrame:
    return product_performance(fact_orders_from(spark, root))


def order_status_distribution(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
            .orderBy(F.col("lines").desc(), F.col("status").asc_nulls_first()))


def report_order_status(spark, root: str) -> DataFrame:
    return order_status_distribution(fact_orders_from(spark, root))


# ------------------------------------------------- result as a SQL statement
# DuckDB statements over the landed store lines stating what the order table,
# the order fact and the order reports return (UTC session).
def _cell(c: str) -> str:
    return f"nullif(regexp_replace(replace({c}, chr(0), ''), '^\\s+|\\s+$', '', 'g'), '')"


def _amount(c: str) -> str:
    return f"TRY_CAST(nullif(regexp_replace({_cell(c)}, '[₹,\\s]', '', 'g'), '') AS DECIMAL(18,2))"


def _ts(c: str) -> str:
    t = _cell(c)
    return f"""coalesce(
      CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')
           THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_matches({t}, '^\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}$')
           THEN try_strptime({t}, '%d/%m/%Y %H:%M') END,
      CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}[+-]\\d{{2}}:\\d{{2}}$')
           THEN CAST(try_strptime({t}, '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMP) END,
      CASE WHEN regexp_matches({t}, '^\\d{{13}}$') THEN make_timestamp(CAST({t} AS BIGINT) * 1000) END,
      CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime({t}, '%Y-%m-%d') END)"""


STORE_ORDERS_SQL = f"""
WITH typed AS (
  SELECT {_cell('source_store')} AS source_store, {_cell('order_id')} AS order_id,
    {_cell('product_id')} AS product_id, {_ts('order_date')} AS order_date, {_ts('date_paid')} AS date_paid,
    {_cell('order_status')} AS order_status, {_amount('order_total_inr')} AS order_total_inr,
    {_amount('item_total_inr')} AS item_total_inr, {_amount('discount_amount')} AS discount_amount,
    {_amount('refund_total')} AS refund_total, lower({_cell('billing_email')}) AS billing_email,
    {_cell('billing_first_name')} AS billing_first_name, {_cell('billing_last_name')} AS billing_last_name,
    {_cell('billing_phone')} AS billing_phone, {_cell('billing_company')} AS billing_company,
    {_cell('billing_city')} AS billing_city, {_cell('billing_state')} AS billing_state,
    {_cell('billing_country')} AS billing_country, {_cell('sku')} AS sku, {_cell('product_name')} AS product_name,
    CASE WHEN regexp_matches({_cell('quantity')}, '^\\d+(\\.0+)?$')
         THEN CAST(regexp_replace({_cell('quantity')}, '\\.0+$', '') AS BIGINT) END AS quantity,
    {_cell('coupon_code')} AS coupon_code, {_cell('payment_method')} AS payment_method,
    {_cell('_file_name')} AS _file_name, _ingested_at
  FROM store_order_lines)
SELECT source_store, order_id, product_id, order_date, date_paid, order_status, order_total_inr, item_total_inr,
  discount_amount, refund_total, billing_email, billing_first_name, billing_last_name, billing_phone,
  billing_company, billing_city, billing_state, billing_country, sku, product_name, quantity, coupon_code,
  payment_method, CAST(year(order_date) AS INT) AS order_year, _file_name, _ingested_at
FROM typed
QUALIFY row_number() OVER (PARTITION BY source_store, order_id, product_id
  ORDER BY _ingested_at DESC NULLS LAST, _file_name DESC NULLS LAST, item_total_inr DESC NULLS LAST,
           quantity DESC NULLS LAST, order_date DESC NULLS LAST, date_paid DESC NULLS LAST,
           order_status DESC NULLS LAST, order_total_inr DESC NULLS LAST, discount_amount DESC NULLS LAST,
           refund_total DESC NULLS LAST, billing_email DESC NULLS LAST, billing_first_name DESC NULLS LAST,
           billing_last_name DESC NULLS LAST, billing_phone DESC NULLS LAST, billing_company DESC NULLS LAST,
           billing_city DESC NULLS LAST, billing_state DESC NULLS LAST, billing_country DESC NULLS LAST,
           sku DESC NULLS LAST, product_name DESC NULLS LAST, coupon_code DESC NULLS LAST,
           payment_method DESC NULLS LAST) = 1
"""

ORDER_FACT_SQL = f"""
WITH o AS ({STORE_ORDERS_SQL}),
k AS (SELECT *, regexp_replace(lower(order_status), '^wc-', '') AS status FROM o
      WHERE order_id IS NOT NULL AND product_name IS NOT NULL
        AND NOT coalesce(ends_with(billing_email, '@newsdeskhq.in'), false))
SELECT
  CASE WHEN regexp_matches(order_id, '^[0-9]+$') THEN CAST(order_id AS BIGINT)
       ELSE CAST(('0x' || substr(md5(order_id || '|' || product_name || '|' ||
                  coalesce(strftime(order_date, '%Y-%m-%d %H:%M:%S'), '')), 1, 15)) AS BIGINT) END AS order_key,
  source_store, order_id, product_id, product_name, order_date,
  CAST(strftime(order_date, '%Y%m%d') AS INT) AS order_date_key, status, billing_email AS email,
  order_total_inr AS order_total, CAST(greatest(coalesce(item_total_inr, 0), 0) AS DECIMAL(18,2)) AS net_revenue,
  coalesce(status IN ('completed', 'processing'), false) AS is_completed,
  coalesce(status IN ('completed', 'processing'), false) AS is_successful,
  coalesce(status = 'refunded', false) AS is_refunded, coalesce(status = 'cancelled', false) AS is_cancelled,
  billing_company, billing_city
FROM k
"""

ORDER_ROLLUP_SQL = f"""
WITH f AS ({ORDER_FACT_SQL})
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email,
  count(*) FILTER (WHERE is_completed)::BIGINT AS completed_lines, count(*)::BIGINT AS attempted_lines,
  count(*) FILTER (WHERE NOT is_completed AND NOT is_refunded)::BIGINT AS abandoned_lines,
  count(*) FILTER (WHERE is_refunded)::BIGINT AS refunded_lines,
  count(*) FILTER (WHERE is_cancelled)::BIGINT AS cancelled_lines,
  coalesce(sum(net_revenue) FILTER (WHERE is_completed), 0)::DECIMAL(18,2) AS revenue,
  coalesce(sum(net_revenue) FILTER (WHERE is_refunded), 0)::DECIMAL(18,2) AS refunds,
  (coalesce(sum(net_revenue) FILTER (WHERE is_completed), 0)
   - coalesce(sum(net_revenue) FILTER (WHERE is_refunded), 0))::DECIMAL(18,2) AS net_ltv,
  max(order_date_key)::INT AS last_order_date_key,
  (max(order_date_key) FILTER (WHERE is_completed))::INT AS last_completed_date_key
FROM f GROUP BY 1
"""

TOP_SPENDERS_SQL = f"""
WITH r AS ({ORDER_ROLLUP_SQL})
SELECT email, completed_lines, round(revenue, 0)::DECIMAL(18,2) AS revenue FROM r
WHERE email IS NOT NULL AND revenue > 0 ORDER BY revenue DESC, email ASC LIMIT 20
"""

REVENUE_REPORT_SQL = f"""
WITH f AS ({ORDER_FACT_SQL})
SELECT count(*)::BIGINT AS total_lines, count(*) FILTER (WHERE is_completed)::BIGINT AS completed,
  count(*) FILTER (WHERE is_refunded)::BIGINT AS refunded, count(*) FILTER (WHERE is_cancelled)::BIGINT AS cancelled,
  round(coalesce(sum(net_revenue) FILTER (WHERE is_completed), 0), 0)::DECIMAL(18,2) AS revenue,
  round(avg(net_revenue) FILTER (WHERE is_completed), 0)::DECIMAL(18,2) AS avg_completed
FROM f
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH f AS ({ORDER_FACT_SQL})
SELECT product_name, count(*)::BIGINT AS lines, count(*) FILTER (WHERE is_completed)::BIGINT AS completed,
  count(*) FILTER (WHERE is_refunded)::BIGINT AS refunded, count(*) FILTER (WHERE is_cancelled)::BIGINT AS cancelled,
  round(coalesce(sum(net_revenue) FILTER (WHERE is_completed), 0), 0)::DECIMAL(18,2) AS revenue
FROM f GROUP BY product_name ORDER BY lines DESC, product_name ASC
"""

ORDER_STATUS_SQL = f"""
WITH f AS ({ORDER_FACT_SQL})
SELECT status, count(*)::BIGINT AS lines FROM f GROUP BY status ORDER BY lines DESC, status ASC NULLS FIRST
"""

TICKET_HISTORY_SQL = """
WITH c AS (
  SELECT nullif(regexp_replace(order_id, '^\\s+|\\s+$', '', 'g'), '') AS order_id,
    nullif(regexp_replace(order_date, '^\\s+|\\s+$', '', 'g'), '') AS od,
    nullif(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g'), '') AS order_status,
    lower(regexp_replace(billing_email, '^\\s+|\\s+$', '', 'g')) AS email,
    nullif(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g'), '') AS product_name,
    TRY_CAST(nullif(regexp_replace(order_total_inr, '[₹,\\s]', '', 'g'), '') AS DECIMAL(18,2)) AS order_total,
    TRY_CAST(nullif(regexp_replace(item_total_inr, '[₹,\\s]', '', 'g'), '') AS DECIMAL(18,2)) AS item_total,
    TRY_CAST(nullif(regexp_replace(refund_total, '[₹,\\s]', '', 'g'), '') AS DECIMAL(18,2)) AS refund,
    _file_name AS source_file
  FROM store_order_lines)
SELECT order_id,
  coalesce(CASE WHEN regexp_matches(od, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$') THEN try_strptime(od, '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_matches(od, '^\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}$') THEN try_strptime(od, '%d/%m/%Y %H:%M') END,
           CASE WHEN regexp_matches(od, '^\\d{4}-\\d{2}-\\d{2}$') THEN try_strptime(od, '%Y-%m-%d') END) AS order_date,
  order_status, email, product_name, order_total, item_total,
  CAST(CASE WHEN refund > 0 THEN refund
            WHEN lower(order_status) IN ('refunded', 'wc-refunded') THEN order_total ELSE 0 END AS DECIMAL(18,2))
    AS refund_amount,
  source_file
FROM c
WHERE regexp_matches(email, '^[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{2,}$')
  AND NOT contains(email, 'test') AND NOT contains(email, 'example')
"""
