"""E-mail, phone and LinkedIn normalizers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronlake.functions.sqlfn import call, define, in_list, q

# A usable address: local part, '@', domain and a top-level domain of two or
# more letters, in a restricted ASCII set, after trimming and lower-casing.
VALID_EMAIL = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}$"

# Marker substrings of addresses that belong to tests or tools, not people.
JUNK_EMAIL_MARKERS = ("test", "testing", "example", "sample", "mailinator")

# Normalized numbers that are placeholders rather than real phones.
FAKE_PHONES = (
    "+919999999999", "+910000000000", "+911111111111", "+919999988888",
    "+919999999990", "+919999999991", "+919999999998", "+919999900000",
    "+919999911111", "+919999990000",
)


def normalize_email(c: Column) -> Column:
    """Trim white space at both ends and lower-case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def is_valid_email(normalized: Column) -> Column:
    """True when an already normalized address is well formed (NULL stays NULL)."""
    return F.regexp_like(normalized, F.lit(VALID_EMAIL))


def _junk_sql(x: str) -> str:
    markers = " OR ".join(f"contains({x}, {q(m)})" for m in JUNK_EMAIL_MARKERS)
    return f"({markers} OR startswith({x}, './') OR startswith({x}, '../'))"


def _phone_sql(x: str, strip_zeros: bool) -> str:
    d = f"regexp_replace({x}, {q(r'[\s\-().+]')}, '')"
    if strip_zeros:
        d = f"regexp_replace({d}, '^0+', '')"
    return (f"CASE WHEN {d} RLIKE '^91[6-9][0-9]{{9}}$' THEN concat('+', {d}) "
            f"WHEN {d} RLIKE '^[6-9][0-9]{{9}}$' THEN concat('+91', {d}) END")


define("pl_junk_email", "s STRING", "BOOLEAN", lambda s: _junk_sql(s))
define("pl_phone", "s STRING", "STRING", lambda s: _phone_sql(s, True))
define("pl_phone_keep_zeros", "s STRING", "STRING", lambda s: _phone_sql(s, False))
define("pl_real_phone", "s STRING", "STRING", lambda s: (
    f"CASE WHEN NOT coalesce({in_list(s, FAKE_PHONES)}, false) "
    f"AND length(regexp_replace({s}, '[^0-9]', '')) >= 10 THEN {s} END"))


def is_junk_email(normalized: Column) -> Column:
    """Addresses of tests or tools: containing test, example, sample or
    mailinator, or starting with ``./`` or ``../``."""
    return call("pl_junk_email", normalized)


def normalize_phone(c: Column, strip_zeros: bool = True) -> Column:
    """Indian mobile number in ``+91XXXXXXXXXX`` form, else NULL.

    Ten digits starting 6-9, optionally preceded by 91, are accepted. The CRM
    variant (``strip_zeros=False``) keeps leading zeros, so those numbers fail.
    """
    return call("pl_phone" if strip_zeros else "pl_phone_keep_zeros", c)


def reject_fake_phone(e164: Column) -> Column:
    """NULL for placeholder numbers and numbers with fewer than ten digits."""
    return call("pl_real_phone", e164)


def linkedin_slug(c: Column) -> Column:
    """Profile handle of a LinkedIn ``/in/`` URL, strictly; NULL otherwise.

    Any subdomain (``www.``, ``in.``, none) and scheme are accepted; the handle
    ends at the first ``/``, ``?`` or ``#``; handles of two characters or fewer
    are NULL.
    """
    low = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    slug = F.regexp_extract(low, r"linkedin\.com/in/([^/?#]*)", 1)
    return F.when(F.length(slug) > 2, slug)


def legacy_linkedin_slug(c: Column) -> Column:
    """The older prefix-stripping slug rule.

    Every ``http(s)://(www.)linkedin.com/in/`` is removed, then everything from
    the first ``/`` or ``?``. Unrelated URLs therefore come out as ``https:``;
    kept because CRM records and match reports were built with it.
    """
    low = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    stripped = F.regexp_replace(low, r"https?://(www\.)?linkedin\.com/in/", "")
    return F.regexp_replace(stripped, r"(?s)[/?].*$", "")


def legacy_linkedin_slug_min3(c: Column) -> Column:
    s = legacy_linkedin_slug(c)
    return F.when(F.length(s) > 2, s)
