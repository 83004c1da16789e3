"""Changes that bring the CRM up to date with what the website knows about its contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlake.functions.contact import is_valid_email, normalize_phone, reject_fake_phone
from patronlake.functions.text import strip_ws, title_case_clean
from patronlake.operators.core import latest_per_key
from patronlake.plans.crm import crm_contacts_latest
from patronlake.plans.events import person_id
from patronlake.plans.profiles import pivot_site_user_profiles
from patronlake.session import fresh_path
from patronlake.sources.sinks import SnapshotTable


def _real_phone(c: str) -> Column:
    return reject_fake_phone(normalize_phone(c))


def _filled(c: str) -> Column:
    return F.when(strip_ws(F.col(c)) != "", strip_ws(F.col(c)))


# CRM field: its column, the website profile's, and how values are cleaned.
SYNCED_FIELDS = {
    "first_name": ("first_name", "site_first_name", title_case_clean),
    "last_name": ("last_name", "site_last_name", title_case_clean),
    "phone": ("phone_raw", "site_billing_phone", _real_phone),
    "company_name": ("company_name", "site_billing_company", _filled),
}


def sync_changes(contacts: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per field of a CRM contact that should be written.

    The person id always is. Another field is written where the CRM has nothing
    and the contact's newest website profile does ('absent'), or where cleaning
    the CRM's value gives the profile's ('standardized'). A value that
    contradicts the profile is left alone, so once the changes are applied only
    the ids come again.
    """
    columns = [site.removeprefix("site_") for _, site, _ in SYNCED_FIELDS.values()]
    newest = latest_per_key(profiles.where(F.col("email").isNotNull()), ["email"], ["registered_at", "user_id"], columns)
    both = contacts.where(is_valid_email(F.col("email"))).join(
        newest.withColumnsRenamed({c: f"site_{c}" for c in columns}), "email", "left")
    cleaned = both.select("crm_contact_id", person_id(F.col("email")).alias("person"), *[
        F.struct(F.col(own).alias("old"), clean(own).alias("own"), clean(site).alias("new")).alias(field)
        for field, (own, site, clean) in SYNCED_FIELDS.items()])
    none = F.lit(None).cast("string")
    fields = [F.struct(F.lit("unified_contact_id").alias("field"), none.alias("old_value"), F.col("person").alias("new_value"),
                       F.lit("always").alias("reason"))]
    for field in SYNCED_FIELDS:
        old, own, new = (F.col(f"{field}.{part}") for part in ("old", "own", "new"))
        reason = (F.when(new.isNull(), none).when(F.coalesce(strip_ws(old), F.lit("")) == "", "absent")
                  .when((old != new) & (own == new), "standardized"))
        fields.append(F.struct(F.lit(field).alias("field"), old.alias("old_value"), new.alias("new_value"), reason.alias("reason")))
    return cleaned.select("crm_contact_id", F.inline(F.array(*fields))).where("reason IS NOT NULL")


def crm_sync_changes(spark, root: str) -> DataFrame:
    """Write the outbox of CRM changes and return it."""
    changes = sync_changes(crm_contacts_latest(spark, root), pivot_site_user_profiles(spark, root))
    return SnapshotTable(spark, fresh_path(spark, "outbox", "crm")).publish(changes)
