"""CRM changes, school groups, titles and person keys on small hand-made records."""

from __future__ import annotations

import datetime as dt
import hashlib

from patronlake.plans import crm_sync, directory, interactions

CONTACTS = "crm_contact_id string, email string, first_name string, last_name string, phone_raw string, company_name string"
PROFILES = ("user_id long, email string, registered_at timestamp, first_name string, last_name string, billing_phone string, "
            "billing_company string")


def test_only_gaps_and_spellings_are_written_and_a_second_run_is_quiet(spark):
    # Made-up contacts.
    contacts = [("1", "a@x.in", "ASHA", None, "098450 12345", " "), ("2", "b@x.in", "Ravi", "Rao", None, "Acme"),
                ("3", "not an address", "X", "Y", None, None), ("4", "c@x.in", None, None, None, None)]
    profiles = [(1, "a@x.in", dt.datetime(2020, 1, 1), "Old", "Old", None, "Old"), (2, "a@x.in", dt.datetime(2021, 1, 1), "asha", "menon",
                "9845012345", " Bolt "), (3, "a@x.in", None, "Never", None, None, None), (4, "b@x.in", None, "Ravindra", "rao", "12", "acme")]
    contacts, profiles = spark.createDataFrame(contacts, CONTACTS), spark.createDataFrame(profiles, PROFILES)
    changes = crm_sync.sync_changes(contacts, profiles).collect()
    ids = {(str(i), "unified_contact_id", None, "uc-" + hashlib.md5(e.encode()).hexdigest(), "always")
           for i, e in ((1, "a@x.in"), (2, "b@x.in"), (4, "c@x.in"))}
    assert set(map(tuple, changes)) == ids | {
        ("1", "first_name", "ASHA", "Asha", "standardized"), ("1", "last_name", None, "Menon", "absent"),
        ("1", "phone", "098450 12345", "+919845012345", "standardized"), ("1", "company_name", " ", "Bolt", "absent")}
    columns = {field: own for field, (own, *_) in crm_sync.SYNCED_FIELDS.items()}
    rows = {r.crm_contact_id: r.asDict() for r in contacts.collect()}
    for change in changes:
        if change.field in columns:
            rows[change.crm_contact_id][columns[change.field]] = change.new_value
    again = spark.createDataFrame([tuple(r.values()) for r in rows.values()], CONTACTS)
    assert set(map(tuple, crm_sync.sync_changes(again, profiles).collect())) == ids


def test_school_groups_by_whole_words_in_any_entry(spark):
    people = spark.createDataFrame(
        [("p", [("Some School",), ("AIT, Jaipur",)]), ("q", [("Waiting Simply",), (None,)]), ("r", None), ("s", [("Eastmarch Business School",)])],
        "person_uuid string, education array<struct<education_details: string>>")
    matches = spark.createDataFrame([(f"{p}@x.in", p) for p in "pqrs"] + [("t@x.in", "gone")], "email string, person_uuid string")
    found = {r.email[0]: {k for k, v in r.asDict().items() if v is True} for r in directory.school_flags(matches, people).collect()}
    assert found == {"p": {"is_ait_alumni", "is_premier_institute_alumni"}, "q": set(), "r": set(), "t": set(),
                     "s": {"is_global_top_alumni", "is_premier_institute_alumni"}}


def test_titles_that_repeat_the_company_give_way(spark):
    people = spark.createDataFrame([("a@acme.co.in", "ACME"), ("b@acme.in", None), ("c@x.in", "X"), ("d@acme.in", "acme"), ("e@acme.in", "Acme Lead")],
                                   "email string, own_designation string")
    matches = spark.createDataFrame([("a@acme.co.in", "CTO"), ("b@acme.in", "CEO"), ("e@acme.in", "CFO")], "email string, job_title string")
    got = {r.email[0]: (r.designation, r.designation_source) for r in directory.repaired_designations(people, matches).collect()}
    assert got == {"a": ("CTO", "directory"), "b": ("CEO", "directory"), "c": ("X", "own"), "d": (None, None), "e": ("Acme Lead", "own")}


def test_every_interaction_keeps_one_row_with_its_persons_key(spark):
    uid = {e: "uc-" + hashlib.md5(e.encode()).hexdigest() for e in ("a@x.in", "b@x.in", "z@x.in")}
    rows = [("order", "1", uid["a@x.in"]), ("form", "1", uid["b@x.in"]), ("message", "1", None), ("message", "2", uid["z@x.in"])]
    found = interactions.interaction_keys(spark.createDataFrame(rows, "kind string, source_id string, unified_contact_id string"),
                                          spark.createDataFrame([("A@x.in ",), ("a@x.in",), ("b@x.in",), ("bad",), (None,)], "email string"))
    keys = {u: i for i, u in enumerate(sorted((uid["a@x.in"], uid["b@x.in"])), 1)}
    assert sorted(map(tuple, found.collect())) == sorted(
        (("order", "1", keys[uid["a@x.in"]]), ("form", "1", keys[uid["b@x.in"]]), ("message", "1", None), ("message", "2", None)))
