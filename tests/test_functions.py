"""Edge cases of the column cleaners, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patronlake.functions import contact, dates, taxonomy


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_and_validate_email(spark):
    # Made-up addresses for the test.
    values = ["  Asha@Example.IN ", "x at y.com", "./a@b.co", "a@b", "a b@c.io", None, "a.b+c@d-e.co.in"]
    norm = apply(spark, contact.normalize_email, values)
    assert norm == ["asha@example.in", "x at y.com", "./a@b.co", "a@b", "a b@c.io", None, "a.b+c@d-e.co.in"]
    valid = apply(spark, lambda c: contact.is_valid_email(contact.normalize_email(c)), values)
    assert valid == [True, False, False, False, False, None, True]


def test_junk_email_markers(spark):
    values = ["contest@x.in", "real@x.in", "../a@b.in", "mailinator.user@x.in"]
    assert apply(spark, contact.is_junk_email, values) == [True, False, True, True]


@pytest.mark.parametrize("raw, expected, crm", [
    ("+91-98765-43210", "+919876543210", "+919876543210"),
    ("098765 43210", "+919876543210", None),
    ("919876543210", "+919876543210", "+919876543210"),
    ("(718) 367-8562", "+917183678562", "+917183678562"),
    ("5876543210", None, None),
    ("12345", None, None),
    ("", None, None),
])
def test_phone_normalization(spark, raw, expected, crm):
    assert apply(spark, contact.normalize_phone, [raw]) == [expected]
    assert apply(spark, lambda c: contact.normalize_phone(c, strip_zeros=False), [raw]) == [crm]


def test_fake_phones_rejected(spark):
    assert apply(spark, contact.reject_fake_phone, ["+919999999999", "+919876543210"]) == [None, "+919876543210"]


def test_linkedin_slugs(spark):
    values = ["https://in.linkedin.com/in/Asha-K-12/?x=1", "linkedin.com/in/ab/", "https://www.linkedin.com/company/x",
              "www.linkedin.com/in/ravi#top"]
    assert apply(spark, contact.linkedin_slug, values) == ["asha-k-12", None, None, "ravi"]
    # The older rule only strips the scheme-and-www prefix, so other forms keep
    # their host and collapse to the text before the first slash.
    assert apply(spark, contact.legacy_linkedin_slug, values) == ["https:", "linkedin.com", "https:",
                                                                   "www.linkedin.com"]


def test_seniority_rule_order(spark):
    values = ["Vice President", "Product Owner", "5 years", "[a, b]", "Senior Manager", "Intern", "Other", "Sr. Manager"]
    assert apply(spark, taxonomy.normalize_seniority, values) == [
        "VP/Director", "Manager", None, None, "Senior", "Intern", None, "Senior"]


def test_job_function_open_set(spark):
    values = ["Software Engineer", "growth hacking", "customer_success-team", "others"]
    assert apply(spark, taxonomy.normalize_job_function, values) == [
        "Engineering", "Marketing", "Customer Success Team", None]


def test_user_types(spark):
    values = ["Growth_Stage_Startups", "investors", "Investors", " ", None, "Working_Professional"]
    assert apply(spark, taxonomy.normalize_user_type, values) == [
        "Growth Stage Startup", "investors", "Investor", None, None, "Working Professional"]


def test_event_and_product_classifiers(spark):
    names = ["D2C Summit 2024 - Delegate", "Select Pass", "Webinar - Unit Economics", "", "Founders Retreat 2025"]
    assert apply(spark, taxonomy.event_franchise, names) == [
        "D2C Summit", "Startup Summit", "Webinars", None, "Founders Retreat"]
    assert apply(spark, taxonomy.event_format, names) == ["summit", "event", "webinar", None, "retreat"]
    assert apply(spark, taxonomy.pass_tier, ["All-Access Pass", "founders pass", None]) == [
        "All-Access Pass", "Founders", None]
    products = ["Plus Quarterly", "Data Addon", "Test Product", "", "Startup Summit 2024 - Select Pass"]
    assert apply(spark, taxonomy.product_type, products) == ["membership", "addon", "test", "unknown", "event"]
    assert apply(spark, taxonomy.membership_duration, products) == ["Quarterly", None, None, None, None]


def test_form_categories_test_first(spark):
    names = ["Latest Report Download", "Daily Newsletter Signup", "Contact Us", "Quiz Contest 2022"]
    assert apply(spark, taxonomy.form_category, names) == ["Test", "Newsletter", "Contact", "Test"]


def test_timestamp_parsing_is_utc(spark):
    values = ["2024-03-05 14:22:00", "05/03/2024 14:22", "2024-03-05T19:52:00+05:30", "1709648520000",
              "2024-03-05", "garbage", ""]
    got = apply(spark, lambda c: dates.utc_text(dates.parse_timestamp(c)), values)
    assert got == ["2024-03-05 14:22:00"] * 4 + ["2024-03-05 00:00:00", None, None]


def test_amounts_and_quantities(spark):
    assert apply(spark, dates.parse_amount, ["₹1,299", "2,999.50 ", "", "abc"]) == [
        Decimal("1299.00"), Decimal("2999.50"), None, None]
    assert apply(spark, dates.parse_quantity, ["2", "2.0", "2.5", ""]) == [2, 2, None, None]


def test_date_keys_and_calendar_months(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2023, 12, 1))], "a date, b date")
    row = df.select(dates.date_key(F.col("a")), dates.months_between_calendar(F.col("a"), F.col("b"))).first()
    assert tuple(row) == (20240131, 1)
    assert apply(spark, dates.date_from_key, [20240229, 0, 20231331], "int") == [dt.date(2024, 2, 29), None, None]


@pytest.mark.parametrize("fn", [
                                taxonomy.normalize_seniority, taxonomy.normalize_job_function,
                                 taxonomy.event_franchise,
                                taxonomy.product_type, taxonomy.form_category, taxonomy.normalize_user_type,
                                contact.normalize_phone, dates.parse_amount])
def test_column_and_name_forms_agree(spark, fn):
    # Odd values made up for the test: blanks, placeholders, punctuation, mixed case.
    values = ["  mary-jane o'neil ", "N/A", "", None, "Vice President", "co-founder & ceo", "BLR", "u.s.a.",
              "Select Pass", "Plus Trial", "Daily Newsletter", "Growth_Stage_Startups", "+91 98765-43210",
              "₹1,299", "HP", "x" * 130, "tab\there"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(fn(F.col("v")).alias("a"), fn("v").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)


def test_form_field_ids_kept_as_written(spark):
    from patronlake.plans.forms import form_fields
    # A made-up form definition with numeric and quoted sub-input ids.
    meta = ('{"fields":[{"id":4,"type":"name","label":"Name","inputs":['
            '{"id":4.10,"label":"First","customLabel":""},{"id":"4.6","label":"Last","customLabel":"Surname"}]},'
            '{"id":7,"type":"email","label":"Email","inputs":null}]}')
    defs = spark.createDataFrame([(1, "T", meta), (2, "Broken", "{not json")], "form_id long, title string, display_meta string")
    rows = sorted((r["form_id"], r["field_id"], r["parent_field_id"], r["field_type"], r["label"])
                  for r in form_fields(defs).collect())
    assert rows == [(1, "4", None, "name", "Name"), (1, "4.10", "4", "name", "First"),
                    (1, "4.6", "4", "name", "Surname"), (1, "7", None, "email", "Email")]
