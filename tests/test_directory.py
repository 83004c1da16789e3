"""Directory people and companies on small hand-made records."""

from __future__ import annotations

import datetime as dt

from patronlake.plans import directory

JOB = ("struct<id: bigint, company_uuid: string, name: string, job_title: string, job_seniority: string, job_function: string, "
       "primary_organisation: string, start_date: date, end_date: date>")
PEOPLE = (f"person_uuid string, name string, linkedin string, last_modified_date timestamp, jobs array<{JOB}>, "
          "education array<struct<id: bigint, education_details: string, degree_details: string, start_date: date>>")


def job(number, name, start=None, end=None, primary=None, title=None):
    return (number, None, name, title, None, None, primary, start, end)


def day(year):
    return dt.date(year, 6, 30)


def test_careers(spark):
    stamp = dt.datetime(2025, 1, 1)
    jobs = [job(1, "Acme", day(2016), day(2020)), job(2, "Acme", day(2016), day(2020)), job(3, "Bolt ", day(2022), None, "1", "CTO"),
            job(4, "Core", day(2025), dt.date(2024, 1, 1)), job(5, " Bolt", None, None, "x"), job(6, " ", day(2015), day(2015))]
    rows = [("a", "A", None, stamp, jobs, [(1, "Old", "BA", day(2010)), (2, "New", "MA", day(2012)), (3, "None", "x", None)]),
            ("b", "B", None, stamp, None, None), ("c", "C", None, stamp, [], [])]
    got = {r.person_uuid: tuple(r)[1:] for r in directory.career_summaries(spark.createDataFrame(rows, PEOPLE)).collect()}
    assert got["a"] == (8, "Bolt ", "CTO", ["Acme", "Core"], "New", "MA")
    assert got["b"] == got["c"] == (0, None, None, [], None, None)


def test_people_match_by_handle_to_the_newest_record(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    people = spark.createDataFrame([
        ("p1", "Old Ira", "https://linkedin.com/in/ira-1", new, [], None), ("p2", "Ira", "LinkedIn.com/in/Ira-1/", new, [job(1, "Acme")], None),
        ("p3", "Older Ira", "https://www.linkedin.com/in/ira-1", old, None, None), ("p4", "Nobody", None, new, None, None)], PEOPLE)
    handles = spark.createDataFrame([("ira@x.in", "ira-1", "VP"), ("z@x.in", "zed-9", None), ("n@x.in", None, None)],
                                    "email string, handle string, own_seniority string")
    rows = directory.match_people(handles, people).collect()
    assert [(r.email, r.person_uuid, r.company_name, r.seniority) for r in rows] == [("ira@x.in", "p2", "Acme", "VP/Director")]


def test_employers_by_domain_before_name(spark):
    stamp = dt.datetime(2025, 1, 1)
    companies = spark.createDataFrame([
        ("c1", "Acme Pvt. Ltd.", "Acme Private Limited", "https://www.acme.in/about", stamp), ("c2", "Bolt", None, "bolt.io", stamp),
        ("c3", "ACME", None, None, stamp), ("c4", "Pvt Ltd", None, "http://", stamp)],
        "company_uuid string, name string, legal_name string, website string, last_modified_date timestamp")
    people = spark.createDataFrame([("a@acme.in", "Bolt"), ("b@gmail.com", "acme  llp"), ("b@gmail.com", None), ("c@else.in", "Pvt Ltd")],
                                   "email string, company_name string")
    got = {r.email: (r.company_uuid, r.matched_by) for r in directory.employers(people, companies).collect()}
    assert got == {"a@acme.in": ("c1", "domain"), "b@gmail.com": ("c3", "name")}
