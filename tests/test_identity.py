"""Identity resolution on small records built here, and invariants at sf0.01."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from patronlake.plans import identity

COLUMNS = "source_system string, source_id string, email string, first_name string, last_name string, " \
          "phone string, company_name string"


def md5(s: str) -> str:
    return hashlib.md5(s.encode()).hexdigest()


def test_cascade_email_then_phone_then_singleton(spark):
    # Made-up people for the test.
    records = spark.createDataFrame([
        ("site", "1", " Asha@Mail.IN ", "asha", None, "98765 43210", None),
        ("crm", "c1", "asha@mail.in", "Asha", "K", None, "Acme"),
        ("store", "s:1", "asha at mail", None, None, "+91 98765-43210", None),
        ("mail", "m1", "ravi@mail.in", "Ravi", None, "9876543210", None),
        ("forms", "9", None, None, None, "9123456789", None),
        ("forms", "10", None, None, None, None, None),
    ], COLUMNS)
    xref = {(r["source_system"], r["source_id"]): r for r in identity.resolve_identities(records).collect()}
    asha = "uc-" + md5("asha@mail.in")
    ravi = "uc-" + md5("ravi@mail.in")
    assert xref[("site", "1")]["unified_contact_id"] == asha
    assert xref[("crm", "c1")]["unified_contact_id"] == asha
    # The phone is shared by two valid e-mails; the smallest e-mail-made id wins.
    assert xref[("store", "s:1")]["unified_contact_id"] == min(asha, ravi)
    assert xref[("store", "s:1")]["email"] == "asha at mail"
    assert xref[("forms", "9")]["unified_contact_id"] == "uc-ph-" + md5("+919123456789")
    assert xref[("forms", "10")]["unified_contact_id"] == "uc-unk-" + md5("forms-10")
    # Two valid e-mails sharing a phone stay two people.
    assert xref[("mail", "m1")]["unified_contact_id"] == ravi


def test_unified_sets_are_sorted_and_counts_are_records(spark):
    records = spark.createDataFrame([
        ("site", "1", "a@b.in", None, "Z", "9876543210", None),
        ("crm", "2", "a@b.in", "Ann", None, None, "Acme"),
        ("site", "3", "a@b.in", "Anna", None, "9123456789", None),
    ], COLUMNS)
    person = identity.unify_persons(identity.resolve_identities(records)).first()
    assert person["source_count"] == 3
    assert person["found_in_systems"] == ["crm", "site"]
    assert person["all_phones"] == ["+919123456789", "+919876543210"]
    assert person["first_name"] == "Anna"  # site records come before CRM ones
    assert person["company_name"] == "Acme"


def test_xref_has_one_row_per_record_and_ids_survive_repartitioning(spark, sf001):
    records = identity.identity_records(spark, sf001)
    xref = identity.resolve_identities(records)
    assert xref.count() == records.count()
    assert xref.select("source_system", "source_id").distinct().count() == records.count()
    shuffled = identity.resolve_identities(records.repartition(13, F.rand(3)))
    a = xref.select("source_system", "source_id", "unified_contact_id")
    b = shuffled.select("source_system", "source_id", "unified_contact_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_match_report_accounts_for_every_record(spark, sf001):
    report = {(r["metric"], r["item"]): r["value"] for r in identity.identity_match_report(spark, sf001).collect()}
    records = sum(v for (m, _), v in report.items() if m == "records")
    methods = sum(v for (m, _), v in report.items() if m == "method")
    persons_by_records = sum(int(i) * v for (m, i), v in report.items() if m == "persons_by_records")
    assert records == methods == persons_by_records
    assert report[("persons", "all")] == sum(v for (m, _), v in report.items() if m == "persons_by_records")
    assert all(report.get(("method", m), 0) > 0 for m in ("email", "phone", "none"))
