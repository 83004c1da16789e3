"""People and companies of the startup directory: careers, trends, syndicates, and who of our people they are."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlake.functions.contact import is_valid_email, linkedin_slug, normalize_email
from patronlake.functions.taxonomy import normalize_seniority
from patronlake.functions.text import strip_ws
from patronlake.operators.core import latest_per_key
from patronlake.plans.crm import current_crm_contacts
from patronlake.plans.events import person_id
from patronlake.plans.identity import identity_records
from patronlake.plans.profiles import mail_profiles_wide, site_user_profiles
from patronlake.sources.raw import RawTables

CAREERS_AS_OF = dt.date(2026, 6, 30)


def _entries(c: str) -> Column:
    return F.coalesce(F.col(c), F.array())


def current_job(jobs: Column) -> Column:
    """The job marked as primary, then the one begun last, then the one entered last; NULL without jobs."""
    ranked = F.transform(jobs, lambda j: F.struct(
        F.coalesce(F.trim(j["primary_organisation"]).try_cast("bigint"), F.lit(0)).alias("primary"),
        j["start_date"].alias("start"), j["id"].alias("id"), j.alias("job")))
    return F.array_max(ranked)["job"]


# ----------------------------------------------------------------- careers
def career_summaries(people: DataFrame, as_of: dt.date = CAREERS_AS_OF) -> DataFrame:
    """Experience, current and earlier companies, and the latest school of each directory person.

    Jobs entered twice count once; overlapping ones each count in full.
    """
    fields = [f.name for f in people.schema["jobs"].dataType.elementType.fields if f.name != "id"]
    def newest_of(jobs: Column) -> Column:
        # Of jobs equal in all but the id, the one with the greatest id stays.
        same = lambda a, b: F.struct(*[a[f] for f in fields]).eqNullSafe(F.struct(*[b[f] for f in fields]))
        return F.filter(jobs, lambda j: ~F.exists(jobs, lambda other: (other["id"] > j["id"]) & same(j, other)))

    until = lambda j: F.least(F.coalesce(j["end_date"], F.lit(as_of)), F.lit(as_of))
    days = F.aggregate("jobs", F.lit(0), lambda total, j: total + F.greatest(
        F.lit(0), F.coalesce(F.datediff(until(j), j["start_date"]), F.lit(0))))
    others = F.transform(F.filter("jobs", lambda j: j["id"] != F.col("now.id")), lambda j: F.trim(j["name"]))
    earlier = F.filter(F.array_distinct(others), lambda n: (n != "") & ~n.eqNullSafe(F.trim(F.col("now.name"))))
    school = F.array_max(F.transform("education", lambda e: F.struct(
        e["start_date"].alias("start"), e["id"].alias("id"), e["education_details"].alias("institution"),
        e["degree_details"].alias("degree"))))
    return (people.select("person_uuid", newest_of(_entries("jobs")).alias("jobs"), _entries("education").alias("education"))
            .withColumns({"now": current_job(F.col("jobs")), "school": school})
            .select("person_uuid", F.floor(days / 365).cast("bigint").alias("total_years_experience"),
                    F.col("now.name").alias("current_company"), F.col("now.job_title").alias("current_title"),
                    F.array_sort(earlier).alias("previous_companies"),
                    F.col("school.institution").alias("institution"), F.col("school.degree").alias("degree")))


def career_profiles(spark, root: str) -> DataFrame:
    return career_summaries(RawTables(spark, root).directory_people)


# ------------------------------------------------------------------ trends
def value_trends(history: DataFrame) -> DataFrame:
    """Revenue, employees and web visits of each company over time, each value beside the one before.

    A company with consolidated statements is judged by those alone.
    """
    def values(entries: str, value: str, kind: Column) -> DataFrame:
        e = history.select("company_uuid", F.explode(entries).alias("e")).select("company_uuid", "e.*")
        return e.select("company_uuid", "as_of_date", F.col(value).cast("decimal(18,2)").alias("value"), "id", kind.alias("whole")
                        ).where(F.col("value").isNotNull() & F.col("as_of_date").isNotNull())

    statements = values("statements", "revenue_from_operations", F.coalesce(F.col("financial_type") == "Consolidated", F.lit(False)))
    of_company = Window.partitionBy("company_uuid")
    statements = statements.withColumn("best", F.max("whole").over(of_company)).where("whole = best").drop("best")
    rows = statements.withColumn("measure", F.lit("revenue"))
    for measure, entries, value in (("employees", "headcounts", "employee_count_number"), ("visits", "traffic", "monthly_visits")):
        rows = rows.unionByName(values(entries, value, F.lit(False)).withColumn("measure", F.lit(measure)))
    dated = latest_per_key(rows, ["company_uuid", "measure", "as_of_date"], ["id"], ["value"])
    before = F.lag("value").over(Window.partitionBy("company_uuid", "measure").orderBy("as_of_date"))
    previous, value = F.col("previous_value").cast("double"), F.col("value").cast("double")
    return dated.withColumn("previous_value", before).select(
        "company_uuid", "measure", "as_of_date", "value", "previous_value",
        F.when(previous != 0, 100 * (value - previous) / previous).alias("growth_pct"))


def company_trends(spark, root: str) -> DataFrame:
    return value_trends(RawTables(spark, root).directory_company_history)


# -------------------------------------------------------------- syndicates
def syndicates(history: DataFrame) -> DataFrame:
    """Every two investors that took part in a common funding round, with what they share.

    Investors meet inside single rounds, which few investors share, so pairs
    stay in proportion to the rounds however often one investor occurs.
    """
    rounds = history.select("company_uuid", F.explode("funding").alias("r")).select(
        "company_uuid", "r.funding_uuid", "r.funding_date").groupBy("company_uuid", "funding_uuid").agg(F.max("funding_date").alias("day"))
    links = history.select("company_uuid", F.explode("investments").alias("i")).select(
        "company_uuid", "i.funding_uuid", "i.investor_uuid", "i.investor_name").where(
        "investor_uuid IS NOT NULL AND investor_name IS NOT NULL")
    names = links.groupBy("investor_uuid").agg(F.max("investor_name").alias("name"))
    took_part = links.join(rounds, ["company_uuid", "funding_uuid"]).groupBy("company_uuid", "funding_uuid", "day").agg(
        F.array_sort(F.collect_set("investor_uuid")).alias("investors"))
    pairs = (took_part.select("*", F.posexplode("investors").alias("at", "investor_a"))
             .select("company_uuid", "funding_uuid", "day", "investor_a",
                     F.explode(F.expr("slice(investors, at + 2, size(investors))")).alias("investor_b")))
    shared = pairs.groupBy("investor_a", "investor_b").agg(
        F.count_distinct("funding_uuid").alias("shared_rounds"), F.count_distinct("company_uuid").alias("shared_companies"),
        F.min("day").alias("first_date"), F.max("day").alias("last_date"))
    for side in ("a", "b"):
        shared = shared.join(names.select(F.col("investor_uuid").alias(f"investor_{side}"), F.col("name").alias(f"name_{side}")),
                             f"investor_{side}")
    return shared.select("investor_a", "investor_b", "name_a", "name_b", "shared_rounds", "shared_companies", "first_date", "last_date")


def investor_syndicates(spark, root: str) -> DataFrame:
    return syndicates(RawTables(spark, root).directory_company_history)


# ------------------------------------------------------------ people match
def match_people(handles: DataFrame, people: DataFrame) -> DataFrame:
    """Directory person and current job of everyone whose LinkedIn handle the directory knows.

    ``handles`` has email, handle and own_seniority. Of directory records with
    one handle the newest counts.
    """
    known = people.select(linkedin_slug(F.col("linkedin")).alias("handle"), "person_uuid", F.col("name").alias("person_name"),
                          "last_modified_date", current_job(_entries("jobs")).alias("job")).where("handle IS NOT NULL")
    newest = latest_per_key(known, ["handle"], ["last_modified_date", "person_uuid"], ["person_uuid", "person_name", "job"])
    return handles.where("handle IS NOT NULL").join(newest, "handle").select(
        "email", person_id(F.col("email")).alias("unified_contact_id"), "handle", "person_uuid", "person_name",
        *[F.col(f"job.{c}").alias(c) for c in ("job_title", "job_seniority", "job_function", "company_uuid")],
        F.col("job.name").alias("company_name"),
        F.coalesce(normalize_seniority(F.col("own_seniority")), normalize_seniority(F.col("job.job_seniority"))).alias("seniority"))


def matched_people(raw: RawTables, crm_current: DataFrame | None = None) -> DataFrame:
    """Website, marketing and CRM people found in the directory by their LinkedIn handle."""
    seniority = raw.site_usermeta.where("meta_key = 'billing_seniority'").groupBy("user_id").agg(F.max("meta_value").alias("own_seniority"))
    site = site_user_profiles(raw.site_users, raw.site_usermeta).join(seniority, "user_id", "left")
    mail = mail_profiles_wide(raw.mail_people, raw.mail_attributes)
    crm = crm_current if crm_current is not None else current_crm_contacts(raw.crm_contact_versions)
    none = F.lit(None).cast("string")
    parts = [site.select("email", F.lit(2).alias("source"), F.col("linkedin_url").alias("url"), "own_seniority"),
             mail.select("email", F.lit(1), "linkedin_url", none), crm.select("email", F.lit(0), "_linkedin_url", none)]
    seen = parts[0].union(parts[1]).union(parts[2]).where(is_valid_email(F.col("email")))
    filled = F.trim("url") != ""
    best = seen.groupBy("email").agg(F.max(F.when(filled, F.struct("source", "url")))["url"].alias("url"),
                                     F.max("own_seniority").alias("own_seniority"))
    return match_people(best.withColumn("handle", linkedin_slug(F.col("url"))), raw.directory_people)


def directory_people_match(spark, root: str) -> DataFrame:
    return matched_people(RawTables(spark, root))


# ----------------------------------------------------------------- schools
_TOP_FIVE = {
    "is_ait_alumni": ("aravalli institute of technology", "ait*"),
    "is_sim_alumni": ("satpura institute of management", "sim*"),
    "is_kaveri_alumni": ("kaveri school of business",),
    "is_coromandel_alumni": ("coromandel institute of science",),
    "is_sahyadri_alumni": ("sahyadri college of commerce",),
}
# What names each school group in an education entry; terms with a star are whole words.
SCHOOL_TERMS = _TOP_FIVE | {
    "is_global_top_alumni": ("lakeshore university", "northmere", "eastmarch"),
    "is_premier_institute_alumni": (*(t for terms in _TOP_FIVE.values() for t in terms), "northmere", "eastmarch",
                                    "institute of tax accountants"),
}


def school_flags(matches: DataFrame, people: DataFrame, groups: Mapping[str, Sequence[str]] = SCHOOL_TERMS) -> DataFrame:
    """Add one flag per school group to people with a ``person_uuid``: true where any education entry names the group."""
    def pattern(terms: Sequence[str]) -> str:
        return "|".join(rf"(?<![a-z0-9_]){re.escape(t[:-1])}(?![a-z0-9_])" if t.endswith("*") else re.escape(t) for t in terms)

    # Entries side by side, each on its own line, so that no term runs over two of them.
    schools = F.array_join(F.transform(_entries("education"), lambda e: F.lower(e["education_details"])), "\n")
    flags = people.select("person_uuid", *[schools.rlike(pattern(terms)).alias(flag) for flag, terms in groups.items()])
    return matches.join(flags, "person_uuid", "left").select(*matches.columns, *[F.coalesce(f, F.lit(False)).alias(f) for f in groups])


def alumni_flags_from_education(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return school_flags(matched_people(raw).select("email", "person_uuid"), raw.directory_people)


def alumni_flags(spark, root: str) -> DataFrame:
    """School groups per unified person."""
    raw = RawTables(spark, root)
    return school_flags(matched_people(raw).select("unified_contact_id", "person_uuid"), raw.directory_people).drop("person_uuid")


# ------------------------------------------------------------ designations
def repaired_designations(people: DataFrame, matches: DataFrame) -> DataFrame:
    """A usable job title for each person.

    ``people`` has email and own_designation. A title that is missing, or only
    repeats the company in the e-mail address, gives way to the directory's.
    """
    employer = F.regexp_extract("email", "@([^.]*)", 1)
    void = (F.length("own_designation") > 1) & (F.lower("own_designation") == F.lower(employer))
    own = F.when(~void, F.col("own_designation"))
    both = people.join(matches.select("email", "job_title"), "email", "left")
    return both.select("email", "own_designation", F.coalesce(own, "job_title").alias("designation"),
                       F.when(own.isNotNull(), "own").when(F.col("job_title").isNotNull(), "directory").alias("designation_source"))


def own_designations(raw: RawTables) -> DataFrame:
    """The greatest title that each person's website profiles hold, else their marketing profiles, else the CRM."""
    site = site_user_profiles(raw.site_users, raw.site_usermeta).select("email", F.lit(2).alias("source"), "designation")
    mail = mail_profiles_wide(raw.mail_people, raw.mail_attributes).select("email", F.lit(1), "designation")
    crm = current_crm_contacts(raw.crm_contact_versions).select("email", F.lit(0), "job_title")
    title = strip_ws(F.col("designation"))
    seen = site.union(mail).union(crm).where(is_valid_email(F.col("email")))
    return seen.groupBy("email").agg(F.max(F.when(title != "", F.struct("source", title.alias("title"))))["title"].alias("own_designation"))


def repair_designations(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return repaired_designations(own_designations(raw), matched_people(raw))


# ------------------------------------------------------ employers by domain
def company_core(name: Column) -> Column:
    """A company's name without its legal form, for comparing."""
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower(name), "[.,]", ""), r"\s+", " "))
    core = F.trim(F.regexp_replace(plain, r"(?:(?:^| )(?:private|pvt|limited|ltd|llp))+$", ""))
    return F.when(core != "", core)


def website_host(website: Column) -> Column:
    host = F.regexp_extract(F.lower(F.trim(website)), r"^(?:https?://)?(?:www\.)?([^/?#:]*)", 1)
    return F.when(host != "", host)


def employers(people: DataFrame, directory: DataFrame) -> DataFrame:
    """The directory company of each person (email, company_name: one row per name they gave).

    A company whose website is the domain of the person's e-mail beats one of
    the same name; then the record changed last counts.
    """
    persons = people.select("email").distinct()
    domain, name = F.substring_index("email", "@", -1), company_core(F.col("company_name"))
    order = ["last_modified_date", "company_uuid"]
    by_host = latest_per_key(directory.withColumn("key", website_host(F.col("website"))).where("key IS NOT NULL"), ["key"], order,
                             ["name", *order])
    cores = directory.select("*", F.explode(F.array_distinct(F.array(company_core(F.col("name")), company_core(F.col("legal_name"))))).alias("key"))
    by_name = latest_per_key(cores.where("key IS NOT NULL"), ["key"], order, ["name", *order])
    found = persons.withColumn("key", domain).join(by_host, "key").withColumn("rank", F.lit(1)).unionByName(
        people.select("email", name.alias("key")).distinct().join(by_name, "key").withColumn("rank", F.lit(0)))
    best = latest_per_key(found, ["email"], ["rank", *order], ["rank", "company_uuid", "name"])
    return best.select("email", person_id(F.col("email")).alias("unified_contact_id"), "company_uuid", F.col("name").alias("company_name"),
                       F.when(F.col("rank") == 1, "domain").otherwise("name").alias("matched_by"))


def company_resolution_by_domain(spark, root: str) -> DataFrame:
    records = identity_records(spark, root).select(normalize_email(F.col("email")).alias("email"), "company_name")
    return employers(records.where(is_valid_email(F.col("email"))), RawTables(spark, root).directory_companies)


# ------------------------------------------------- result as a SQL statement
# DuckDB statements over the landed tables stating what the queries above return.
COMPANY_TRENDS_SQL = """
WITH s AS (SELECT company_uuid, unnest(statements) AS e FROM directory_company_history),
c AS (SELECT company_uuid, e.id AS id, e.as_of_date AS d, e.revenue_from_operations AS v, e.financial_type IS NOT DISTINCT FROM 'Consolidated' AS whole
      FROM s WHERE e.revenue_from_operations IS NOT NULL AND e.as_of_date IS NOT NULL),
r AS (SELECT company_uuid, 'revenue' AS measure, id, d, v FROM c
      WHERE whole = (SELECT max(x.whole) FROM c x WHERE x.company_uuid = c.company_uuid)),
h AS (SELECT company_uuid, unnest(headcounts) AS e FROM directory_company_history),
t AS (SELECT company_uuid, unnest(traffic) AS e FROM directory_company_history),
u AS (SELECT * FROM r
      UNION ALL SELECT company_uuid, 'employees', e.id, e.as_of_date, e.employee_count_number FROM h
      UNION ALL SELECT company_uuid, 'visits', e.id, e.as_of_date, e.monthly_visits FROM t),
o AS (SELECT company_uuid, measure, d AS as_of_date, arg_max(v, id)::DECIMAL(18,2) AS value FROM u
      WHERE v IS NOT NULL AND d IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(value) OVER (PARTITION BY company_uuid, measure ORDER BY as_of_date) AS previous_value FROM o)
SELECT *, CASE WHEN previous_value <> 0 THEN 100 * (value::DOUBLE - previous_value::DOUBLE) / previous_value::DOUBLE END AS growth_pct FROM p
"""

INVESTOR_SYNDICATES_SQL = """
WITH f AS (SELECT DISTINCT company_uuid, e.funding_uuid AS f, e.funding_date AS d
           FROM (SELECT company_uuid, unnest(funding) AS e FROM directory_company_history)),
i AS (SELECT company_uuid, e.funding_uuid AS f, e.investor_uuid AS i, e.investor_name AS n
      FROM (SELECT company_uuid, unnest(investments) AS e FROM directory_company_history)
      WHERE e.investor_uuid IS NOT NULL AND e.investor_name IS NOT NULL),
names AS (SELECT i, max(n) AS n FROM i GROUP BY i),
l AS (SELECT DISTINCT i.company_uuid, i.f, i.i, f.d FROM i JOIN f USING (company_uuid, f))
SELECT a.i AS investor_a, b.i AS investor_b, any_value(x.n) AS name_a, any_value(y.n) AS name_b, count(DISTINCT a.f)::BIGINT AS shared_rounds,
       count(DISTINCT a.company_uuid)::BIGINT AS shared_companies, min(a.d) AS first_date, max(a.d) AS last_date
FROM l a JOIN l b ON a.company_uuid = b.company_uuid AND a.f = b.f AND a.i < b.i JOIN names x ON x.i = a.i JOIN names y ON y.i = b.i GROUP BY a.i, b.i
"""
