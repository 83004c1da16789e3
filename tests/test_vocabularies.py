"""Vocabularies on values as people and shops write them."""

from __future__ import annotations

import pytest
from patronlake.plans.forms import canonical_field


def test_form_fields_by_type_part_and_label(spark):
    rows = [("email", None, "2", "official mail", "email"), ("text", None, "3", "your work id", "email"), ("text", None, "4", "designation", "designation"),
            ("name", "name", "1.3", "first", "first_name"), ("name", "name", "1.6", "last", "last_name"), ("address", "address", "9.4", "x", "state"),
            ("website", None, "5", "linkedin profile", "linkedin_url"), ("text", None, "6", "company name", "company_name"),
            ("text", None, "7", "contact", "phone"), ("textarea", None, "8", "message", None), ("select", None, "9", "ticket type", None)]
    df = spark.createDataFrame(rows, "kind string, parent string, id string, label string, want string")
    for r in df.withColumn("got", canonical_field("kind", "parent", "id", "label")).collect():
        assert r.got == r.want, r
