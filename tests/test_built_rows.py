"""Table builders on small hand-made inputs whose results are plain to see."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from patronlake.plans import companies, events, identity, marketing
from patronlake.sources.landing import flatten_payments
from patronlake.sources.sinks import sink_partitioned
from patronlake.session import fresh_path

EVENTS = ("unified_contact_id string, franchise string, edition_year int, role string, is_paid boolean, is_program boolean, "
          "interaction_date date, revenue_paid decimal(18,2), revenue_refunded decimal(18,2)")


def day(year, month=1):
    return dt.date(year, month, 1)


def test_calendar_skips_editions_without_sales(spark):
    rows = [("p", "Summit", 2022, "attendee", True, False, day(2022, 3), Decimal(5), Decimal(0)),
            ("q", "Summit", 2023, "registrant", False, False, day(2023, 2), Decimal(0), Decimal(0)),
            ("p", "Summit", 2024, "attendee", True, False, day(2024, 5), Decimal(5), Decimal(0)),
            ("p", "Summit", None, "attendee", True, False, day(2021), Decimal(5), Decimal(0))]
    df = spark.createDataFrame(rows, EVENTS)
    calendar = events.edition_dates(df)
    assert sorted(map(tuple, calendar.collect())) == [
        ("Summit", 2022, day(2022, 3), day(2024, 5)), ("Summit", 2024, day(2024, 5), None)]
    anchors = {r.unified_contact_id: r for r in events.validity_anchors(df, calendar).collect()}
    assert anchors["p"].paid_event_anchor == day(2025, 5) and anchors["q"].free_event_anchor == day(2024, 2)


def test_programs_leave_event_years_and_money_alone(spark):
    rows = [("p", "Summit", 2023, "attendee", True, False, day(2023), Decimal(100), Decimal(7)),
            ("p", "Cohort", 2019, "attendee", True, True, day(2026), Decimal(900), Decimal(50))]
    got = events.event_rollup_from(spark.createDataFrame(rows, EVENTS)).first()
    assert (got.paid_events, got.programs, got.first_event_year, got.last_event_year) == (1, 1, 2023, 2023)
    assert (got.event_revenue, got.event_refunds, got.last_event_date) == (Decimal(100), Decimal(7), day(2023))
    assert got.paid_years == [2023] and got.paid_event_names == ["Summit 2023"]


def test_only_event_and_program_forms_register_people(spark):
    from patronlake.functions.taxonomy import form_category
    names = ["Plus Membership Trial", "Speaker Nomination 2024", "Cloud Summit 2024 Registration", "Investor Connect Program"]
    df = spark.createDataFrame([(i, 1, "a@b.in", n) for i, n in enumerate(names)], "entry_id long, form_id long, email string, form_name string")
    submissions = df.withColumns({"category": form_category(F.col("form_name")), "subcategory": F.lit(None).cast("string"),
                                  "submitted_at": F.current_timestamp(), "date_key": F.lit(20240101)})
    got = {r.event_name: (r.is_paid_event, r.is_program) for r in events.event_attendance(submissions).collect()}
    assert got == {names[2]: (True, False), names[3]: (False, True)}


def test_reach_is_exact_when_small_and_close_when_large(spark):
    sizes = {1: 1, 2: 60, 3: 99, 4: 100_000}
    rows = spark.range(sum(sizes.values())).withColumn("newsletter_id", F.expr(
        "CASE WHEN id < 1 THEN 1 WHEN id < 61 THEN 2 WHEN id < 160 THEN 3 ELSE 4 END"))
    opened = rows.select("newsletter_id", F.concat(F.lit("c"), "id").alias("internal_customer_id"), F.lit("opened").alias("metric"),
                         F.lit(dt.datetime(2024, 5, 9)).alias("created_at"))
    got = {r.newsletter_id: r.openers_estimate for r in marketing.approx_reach(opened.union(opened)).collect()}
    assert {k: got[k] for k in (1, 2, 3)} == {k: sizes[k] for k in (1, 2, 3)} and abs(got[4] - 100_000) < 5_000


def test_portfolios_name_the_companies(spark):
    investors = spark.createDataFrame([("P-1", "Asha"), ("F-2", "Fund")], "investor_id string, name string")
    made = spark.createDataFrame([("r1", "P-1"), ("r1", "P-1"), ("r2", "P-1"), ("r3", "P-1"), ("r3", "F-2")], "round_id string, investor_id string")
    rounds = spark.createDataFrame([("r1", "Acme"), ("r2", "Acme"), ("r3", "Bolt")], "round_id string, company_name string")
    assert [tuple(r) for r in companies.person_portfolio(investors, made, rounds).collect()] == [("1", "Asha", 3, ["Acme", "Bolt"])]


def test_portfolios_of_many_files_are_dealt_to_more_tasks(spark, capsys):
    investors = spark.createDataFrame([("P-1", "Asha")], "investor_id string, name string")
    made = spark.range(0, 60, 1, 6).selectExpr("concat('r', id) AS round_id", "'P-1' AS investor_id")
    rounds = spark.range(60).selectExpr("concat('r', id) AS round_id", "concat('c', id % 2) AS company_name")
    got = companies.person_portfolio(investors, made, rounds)
    got.explain()
    assert "hashpartitioning(round_id" in (plan := capsys.readouterr().out) and ", 96)" in plan
    assert [tuple(r) for r in got.collect()] == [("1", "Asha", 60, ["c0", "c1"])]


def test_shared_phone_of_many_records_is_one_person(spark):
    schema = "source_system string, source_id string, email string, phone string, first_name string, last_name string, company_name string"
    rows = [("forms", str(i), None, "9876543210", None, None, None) for i in range(300)]
    rows += [("site", "a", "z@x.in", "+91 98765 43210", None, None, None), ("site", "b", None, None, None, None, None)]
    got = identity.resolve_identities(spark.createDataFrame(rows, schema)).groupBy("unified_contact_id").count().collect()
    assert sorted(r["count"] for r in got) == [1, 301]


def test_payment_records_become_typed_rows(spark):
    # Made-up gateway records.
    payloads = ['{"id": "pay_1", "amount": 129900, "fee": 0, "tax": 50, "email": "A@B.in", "captured": true, "created_at": 1700000000, '
                '"notes": {"wc_order_id": "77"}, "card": {"last4": "4242"}}', '{"id": "pay_2"}', "broken"]
    rows = {r.payment_id: r for r in flatten_payments(spark.createDataFrame([(p,) for p in payloads], "payload string")).collect()}
    one, two = rows["pay_1"], rows["pay_2"]
    assert (one.paid_inr, one.gateway_fee_inr, one.fee_tax_inr, one.payer_email) == (Decimal("1299.00"), None, Decimal("0.50"), "a@b.in")
    assert (one.store_order, one.card_digits, one.is_captured, one.paid_at) == ("77", "4242", True, dt.datetime(2023, 11, 14, 22, 13, 20))
    assert (two.paid_inr, two.refunded_inr, two.paid_at) == (Decimal(0), Decimal(0), None)


def test_a_day_with_most_rows_is_written_by_several_tasks(spark):
    df = spark.range(60_000).select(F.when(F.col("id") % 10 == 0, "2024-01-02").otherwise("2024-01-01").alias("day"),
                                    F.sha2(F.col("id").cast("string"), 256).alias("key"))
    path = fresh_path(spark, "days")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sink_partitioned(df, path, ["day"], ["key"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = spark.read.parquet(path).withColumn("file", F.input_file_name()).groupBy("day").agg(
        F.count_distinct("file").alias("files"), F.count("*").alias("rows"))
    got = {str(r.day): (r.files, r.rows) for r in files.collect()}
    assert got["2024-01-01"][0] > 1 and got["2024-01-01"][1] == 54_000 and got["2024-01-02"][1] == 6_000


def test_order_keys_are_never_null(spark):
    from patronlake.plans.orders import stable_order_key
    rows = [("42", "x", None), ("9" * 30, "x", None), ("WC-1", None, dt.datetime(2024, 1, 2)), ("", "x", None)]
    df = spark.createDataFrame(rows, "order_id string, product_name string, order_date timestamp")
    keys = [r[0] for r in df.select(stable_order_key(*map(F.col, df.columns))).collect()]
    assert keys[0] == 42 and keys[1] == int(hashlib.md5(f"{'9' * 30}|x|".encode()).hexdigest()[:15], 16) and None not in keys


def test_companies_without_dated_rounds_or_profit(spark):
    rounds = spark.createDataFrame([(1, Decimal(5), None, "B", "x"), (2, Decimal(5), None, "C", "y"), (2, Decimal(1), day(2020), None, "z")],
                                   "company_id long, amount decimal(18,2), round_date date, stage string, round_type string")
    assert sorted(map(tuple, companies.funding_rollup(rounds).collect()), key=lambda r: r[0]) == [
        (1, Decimal(5), 1, None, None, None), (2, Decimal(6), 2, day(2020), None, "z")]
    statements = spark.createDataFrame(
        [(1, "consolidated", day(2020), Decimal(1), None, 1, 1), (2, "standalone", day(2020), Decimal(3), Decimal(1), 1, 1),
         (2, "standalone", day(2020), Decimal(4), Decimal(-1), 1, 1), (2, "standalone", day(2020), Decimal(4), Decimal(2), 1, 1)],
        "company_id long, kind string, as_of date, revenue decimal(18,2), profit decimal(18,2), _tb1 long, _tb2 long")
    assert sorted((r.company_id, r.revenue, r.is_profitable) for r in companies.preferred_statement(statements).collect()) == [
        (1, Decimal(1), False), (2, Decimal(4), True)]
