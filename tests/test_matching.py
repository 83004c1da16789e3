"""Matching by similar spelling against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from patronlake.operators.similar import similar_values
from patronlake.plans.matching import fuzzy_matches

XREF = "unified_contact_id string, source_system string, source_id string, email string, phone string, first_name string, " \
       "last_name string, company_name string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_no_similar_text_is_missed(spark, most):
    rng = random.Random(most)
    texts = [["".join(rng.choice("abé") for _ in range(rng.randrange(9))) for _ in range(150)] + ["", None, "a" * 40, "a" * 38 + "b"]
             for _ in range(2)]
    asked, known = (spark.createDataFrame([(t,) for t in side], "t string") for side in texts)
    found = similar_values(asked, known, most)
    assert sorted(map(tuple, found.collect())) == sorted(
        (a, b, edits(a, b)) for a in set(texts[0]) for b in set(texts[1]) if a and b and edits(a, b) <= most)


def test_closest_person_wins_and_no_pair_is_compared_in_vain(spark):
    # Made-up persons; most share one first name.
    rng = random.Random(9)
    def spelled(text):
        at = rng.randrange(len(text))
        return rng.choice([text, text[:at] + text[at + 1:], text[:at] + "x" + text[at:], text.upper(), f" {text} "])

    rows = []
    for i in range(400):
        name, company = rng.choice(["rahul", "rahul", "rahul", "rohan", "li", "maya"]), rng.choice(["acme", "acme labs", "bolt", "northwind", ""])
        known = i % 2
        rows.append((f"uc-{i:03d}" if known else f"uc-unk-{i}", "site", str(i), f"p{i}@x.in" if known else None, None,
                     spelled(name), None, spelled(company) if company else None))
    found = fuzzy_matches(spark.createDataFrame(rows, XREF))
    want = []
    for record in rows:
        options = []
        for person in rows:
            if record[3] or not person[3] or not record[7] or not person[7]:
                continue
            (a, b), (c, d) = ((r[5].strip().lower(), r[7].strip().lower()) for r in (record, person))
            if all((a, b, c, d)) and edits(a, c) < 3 and edits(b, d) < 4:
                options.append((edits(a, c) + edits(b, d), edits(a, c), person[0], edits(b, d)))
        if options:
            _, name_distance, person, company_distance = min(options)
            want.append((record[1], record[2], person, name_distance, company_distance))
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 100
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
