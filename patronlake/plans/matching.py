"""Persons without e-mail and phone, matched by how their name and company are spelled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlake.functions.contact import is_valid_email
from patronlake.functions.text import strip_ws
from patronlake.operators.similar import similar_values
from patronlake.plans.identity import identity_xref
from patronlake.session import written

NAME_EDITS = 2
COMPANY_EDITS = 3


def fuzzy_matches(xref: DataFrame, name_edits: int = NAME_EDITS, company_edits: int = COMPANY_EDITS) -> DataFrame:
    """The known person most like each record that neither e-mail nor phone could match.

    ``xref`` is the cross-reference of identity resolution. First names may
    differ by ``name_edits`` and companies by ``company_edits`` characters, case
    and outer spaces aside; a record without either takes no part. The smallest
    sum of both distances wins, then the smallest name distance, then the
    smallest id. Names and companies are compared once per spelling, and their
    spellings are looked up together, so a name or company that very many
    records share costs no more than others.
    """
    records = xref.select("unified_contact_id", "source_system", "source_id", F.col("email"),
                          F.lower(strip_ws(F.col("first_name"))).alias("name"), F.lower(strip_ws(F.col("company_name"))).alias("company")
                          ).where("name <> '' AND company <> ''")
    lost = records.where(F.col("unified_contact_id").startswith("uc-unk-"))
    known = written(records.where(is_valid_email(F.col("email"))).groupBy("name", "company")
                    .agg(F.min("unified_contact_id").alias("matched_contact_id")), "known-persons")
    asked = written(lost.select("name", "company").distinct(), "unmatched-persons")
    names = similar_values(asked.select("name"), known.select("name"), name_edits).toDF("name", "known_name", "name_distance")
    companies = similar_values(asked.select("company"), known.select("company"), company_edits).toDF(
        "company", "known_company", "company_distance")
    candidates = (asked.join(companies, "company").join(names, "name")
                  .join(known.toDF("known_name", "known_company", "matched_contact_id"), ["known_name", "known_company"]))
    best = candidates.groupBy("name", "company").agg(F.min(F.struct(
        (F.col("name_distance") + F.col("company_distance")).alias("sum"), "name_distance", "matched_contact_id", "company_distance")
    ).alias("best"))
    return lost.join(best, ["name", "company"]).select(
        "source_system", "source_id", "best.matched_contact_id", "best.name_distance", "best.company_distance")


def fuzzy_person_matches(spark, root: str) -> DataFrame:
    return fuzzy_matches(identity_xref(spark, root))


# ------------------------------------------------- result as a SQL statement
def _fuzzy_sql() -> str:
    from patronlake.plans.identity import IDENTITY_XREF_SQL
    return f"""
WITH x AS (SELECT unified_contact_id, source_system, source_id, email, lower(regexp_replace(first_name, '^\\s+|\\s+$', '', 'g')) AS n,
                  lower(regexp_replace(company_name, '^\\s+|\\s+$', '', 'g')) AS c FROM ({IDENTITY_XREF_SQL})),
k AS (SELECT n, c, min(unified_contact_id) AS id FROM x
      WHERE regexp_matches(email, '^[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{{2,}}$') AND n <> '' AND c <> '' GROUP BY n, c)
SELECT source_system, source_id, k.id AS matched_contact_id, levenshtein(x.n, k.n)::INT AS name_distance,
       levenshtein(x.c, k.c)::INT AS company_distance
FROM x JOIN k ON levenshtein(x.n, k.n) < 3 AND levenshtein(x.c, k.c) < 4
WHERE unified_contact_id LIKE 'uc-unk-%' AND x.n <> '' AND x.c <> ''
QUALIFY row_number() OVER (PARTITION BY source_system, source_id
  ORDER BY levenshtein(x.n, k.n) + levenshtein(x.c, k.c), levenshtein(x.n, k.n), k.id) = 1
"""


FUZZY_MATCHES_SQL = _fuzzy_sql()
