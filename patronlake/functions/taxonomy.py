"""Classifiers that map free text to closed vocabularies.

Each vocabulary is an ordered list of words per label (first match wins) kept
as data, so a team can extend it without touching the query code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronlake.functions.sqlfn import call, case_like, case_words, define, in_list, map_literal, q
from patronlake.functions.text import ODD_ANSWER, scrub_sql, strip_sql, strip_ws, title_case_sql

# ---------------------------------------------------------------- seniority
# Answers to "seniority" that name no level.
NO_SENIORITY = ("other", "others", "yes", "no")

# Words that show a level, from the answers and job titles people give. Levels
# are tried from the top, so a "Founder & CEO" is a founder; longer titles that
# contain a higher level's word come first (a vice president is no president).
SENIORITY_WORDS = {
    "Founder": ("founder", "cofounder", "founders", "business owner", "proprietor"),
    "VP/Director": ("vp", "avp", "svp", "vice president", "director", "gm", "general manager", "head"),
    "C-Suite": ("ceo", "cfo", "cto", "coo", "cmo", "cxo", "c level", "chief", "president", "senior management"),
    "Partner": ("partner",),
    "Investor": ("investor", "investment analyst"),
    "Intern": ("intern", "internship"),
    "Student": ("student",),
    "Consultant": ("consultant", "advisor"),
    "Researcher": ("researcher", "professor", "journalist"),
    "Government": ("government", "civil servant"),
    "Startup Enthusiast": ("enthusiast",),
    "Senior": ("senior", "sr", "principal", "lead"),
    "Manager": ("manager", "mid level", "product owner"),
    "Associate": ("associate", "analyst", "executive", "engineer", "sde"),
    "Junior": ("junior", "entry level", "trainee"),
}
SENIORITY_LEVELS = tuple(SENIORITY_WORDS)


def seniority_sql(x: str) -> str:
    t = strip_sql(x)
    return (f"CASE WHEN ({scrub_sql(x)}) IS NULL THEN NULL WHEN {in_list(f'lower({t})', NO_SENIORITY)} THEN NULL "
            f"WHEN lower({t}) RLIKE {q(ODD_ANSWER)} THEN NULL "
            f"ELSE {case_words(f'lower({x})', SENIORITY_WORDS)} END")


define("pl_seniority", "s STRING", "STRING", lambda s: seniority_sql(s))


def normalize_seniority(c: Column) -> Column:
    """One of fifteen seniority levels, or NULL.

    Placeholders, level-free answers, year counts ("5 years") and bracketed
    lists are rejected before the ordered buckets are tried.
    """
    return call("pl_seniority", c)


# ----------------------------------------------------------- job function
# Words that show a job function, from the functions and job titles people give.
JOB_FUNCTION_WORDS = {
    "Founders Office": ("founders office", "founder s office", "chief of staff"),
    "Product": ("product",),
    "R&D": ("r&d", "research and development"),
    "Engineering": ("engineering", "engineer", "software", "sde", "developer", "cto"),
    "Design": ("design", "designer", "ux"),
    "Data": ("data", "analytics", "machine learning"),
    "Marketing": ("marketing", "growth", "cmo"),
    "Sales & BD": ("sales", "business development", "partnerships"),
    "Finance & Accounting": ("finance", "accounts", "accounting", "cfo"),
    "HR": ("hr", "people", "talent", "recruiting"),
    "Legal & Compliance": ("legal", "compliance"),
    "Consulting": ("consulting", "consultant"),
    "Research": ("research", "researcher"),
    "Operations": ("operations", "general management", "coo"),
}


def job_function_sql(x: str) -> str:
    t = strip_sql(x)
    fallback = title_case_sql(f"regexp_replace(lower({t}), {q('[_-]+')}, ' ')")
    return (f"CASE WHEN ({scrub_sql(x)}) IS NULL THEN NULL "
            f"WHEN {in_list(f'lower({t})', ('other', 'others', 'none', 'n/a', 'na'))} THEN NULL "
            f"ELSE {case_words(f'lower({x})', JOB_FUNCTION_WORDS, fallback)} END")


define("pl_job_function", "s STRING", "STRING", lambda s: job_function_sql(s))


def normalize_job_function(c: Column) -> Column:
    """One of fourteen job functions; unmatched text is title-cased with
    ``_`` and ``-`` read as spaces, so the set stays open."""
    return call("pl_job_function", c)


# ----------------------------------------------------------------- events
# The series that products and forms are named after. A bare pass ("Select
# Pass") is one of the Startup Summit, which alone sells passes without its name.
EVENT_SERIES_WORDS = {
    "D2C Summit": ("d2c summit",),
    "GenAI Summit": ("genai summit",),
    "Cloud Summit": ("cloud summit",),
    "Startup Summit": ("startup summit", "startup leaders pass", "select pass"),
    "Founders Retreat": ("founders retreat",),
    "Founders Meetup": ("founders meetup",),
    "Conclave": ("conclave",),
    "Leadership Show": ("leadership show",),
    "Roundtable": ("roundtable",),
    "Workshops": ("workshop",),
    "Webinars": ("webinar",),
    "Investor Programs": ("investor program", "connect program"),
}

# What kind of gathering a name speaks of.
EVENT_FORMAT_WORDS = {kind: (kind,) for kind in (
    "summit", "retreat", "conclave", "workshop", "webinar", "meetup", "roundtable", "show", "program")}

# In which part somebody comes; everyone else is a registrant.
EVENT_ROLE_WORDS = {
    "speaker": ("speaker",),
    "sponsor": ("sponsor",),
    "volunteer": ("volunteer",),
    "applicant": ("application",),
    "attendee": ("pass", "delegate"),
}

# Passes on sale, dearest first.
PASS_TIER_WORDS = {
    "Investor": ("investor",),
    "Founders": ("founders",),
    "Startup Leaders": ("startup leaders",),
    "Select": ("select",),
    "Delegate": ("delegate",),
}


def _blank_sql(x: str) -> str:
    return f"({x} IS NULL OR {strip_sql(x)} = '')"


define("pl_event_franchise", "s STRING", "STRING", lambda s: (
    f"CASE WHEN {_blank_sql(s)} THEN NULL ELSE {case_words(f'lower({s})', EVENT_SERIES_WORDS, q('Other Events'))} END"))
define("pl_event_format", "s STRING", "STRING", lambda s: (
    f"CASE WHEN {_blank_sql(s)} THEN NULL ELSE {case_words(f'lower({s})', EVENT_FORMAT_WORDS, q('event'))} END"))
define("pl_event_role", "s STRING", "STRING", lambda s: (
    f"CASE WHEN {_blank_sql(s)} THEN 'registrant' "
    f"ELSE {case_words(f'lower({s})', EVENT_ROLE_WORDS, q('registrant'))} END"))
define("pl_pass_tier", "s STRING", "STRING", lambda s: (
    f"CASE WHEN {_blank_sql(s)} THEN NULL "
    f"ELSE {case_words(f'lower({s})', PASS_TIER_WORDS, title_case_sql(strip_sql(s)))} END"))


def _blank(c: Column) -> Column:
    return c.isNull() | (strip_ws(c) == "")


def event_franchise(c: Column) -> Column:
    """Event series of a product or form name; NULL for blanks."""
    return call("pl_event_franchise", c)


def event_format(c: Column) -> Column:
    return call("pl_event_format", c)


def event_role(c: Column) -> Column:
    return call("pl_event_role", c)


def pass_tier(c: Column) -> Column:
    """Pass tier of a ticket name; unknown tiers are title-cased."""
    return call("pl_pass_tier", c)


def event_edition(c: Column) -> Column:
    """Edition named in an event title: its year, else its number ("Edition 2",
    "Cohort 4"), else its city."""
    found = F.regexp_extract(c, r"(?i)(?:\b(20\d\d)\b|((?:edition|cohort) \d+)|\b(bengaluru|mumbai|delhi)\b)", 0)
    return F.when(found != "", F.initcap(found))


# --------------------------------------------------------------- products
# Product families of the store (LIKE patterns on the lower-cased name); other products keep their own name.
PRODUCT_NAME_RULES = (
    (("plus", "plus %"), "Plus Membership"),
    (("data addon%",), "Data Addon"),
    (("report addon%",), "Report Addon"),
    (("test %",), "Test"),
)

# Product types: memberships, add-ons, event tickets, tests (LIKE patterns).
PRODUCT_TYPE_RULES = (
    (("%addon%",), "addon"),
    (("plus", "plus %"), "membership"),
    (("%summit%", "% pass%", "pass %", "%retreat%", "%workshop%", "%conclave%",
      "%delegate%", "%webinar%"), "event"),
    (("%test%",), "test"),
)

# Membership durations named in a product (LIKE patterns).
DURATION_RULES = (
    (("%3 year%",), "3 Year"),
    (("%2 year%",), "2 Year"),
    (("%yearly%", "%annual%"), "Annual"),
    (("%quarterly%",), "Quarterly"),
    (("%monthly%",), "Monthly"),
    (("%trial%", "%free%"), "Trial"),
)


def _product_type_sql(x: str) -> str:
    return (f"CASE WHEN {_blank_sql(x)} OR lower({x}) LIKE 'unknown%' THEN 'unknown' "
            f"ELSE {case_like(f'lower({x})', PRODUCT_TYPE_RULES, q('other'))} END")


define("pl_product_name", "s STRING", "STRING", lambda s: (
    f"CASE WHEN {_blank_sql(s)} THEN 'Unknown' ELSE {case_like(f'lower({s})', PRODUCT_NAME_RULES, strip_sql(s))} END"))
define("pl_product_type", "s STRING", "STRING", lambda s: _product_type_sql(s))
define("pl_membership_duration", "s STRING", "STRING", lambda s: (
    f"CASE WHEN ({_product_type_sql(s)}) = 'membership' THEN {case_like(f'lower({s})', DURATION_RULES)} END"))


def product_canonical_name(c: Column) -> Column:
    return call("pl_product_name", c)


def product_type(c: Column) -> Column:
    return call("pl_product_type", c)


def membership_duration(c: Column) -> Column:
    """Duration of a membership product; NULL for other products."""
    return call("pl_membership_duration", c)


# ------------------------------------------------------------------ forms
# Ordered form categories over the lower-cased form name (LIKE patterns).
# Test comes first: any name containing "test" is a test form, even
# "Latest report"; the pattern is kept deliberately broad.
FORM_CATEGORY_RULES = (
    (("%test%",), "Test"),
    (("%newsletter%", "%digest%"), "Newsletter"),
    (("%nomination%", "%award%"), "Nomination"),
    (("%sponsor%", "%contact%", "%advertise%", "%partnership%"), "Contact"),
    (("%job application%", "%volunteer%"), "Careers"),
    (("%summit%", "%conclave%"), "Summit"),
    (("%workshop%",), "Workshop"),
    (("%retreat%",), "Retreat"),
    (("%webinar%",), "Webinar"),
    (("%meetup%", "%roundtable%"), "Meetup"),
    (("% show %",), "Show"),
    (("%program%",), "Program"),
    (("%report%",), "Report Download"),
    (("%membership%",), "Membership"),
    (("%survey%", "%quiz%"), "Survey"),
    (("%listing%", "%launch%"), "Startup Listing"),
    (("%community%",), "Community"),
)
FORM_CATEGORIES = tuple(label for _, label in FORM_CATEGORY_RULES)

# Categories whose submissions are event or program registrations, and the
# ones whose events sell tickets.
EVENT_FORM_CATEGORIES = ("Summit", "Workshop", "Retreat", "Webinar", "Meetup", "Show", "Program")
PAID_EVENT_FORM_CATEGORIES = ("Summit", "Workshop", "Retreat")

# Ordered subcategories; independent of the category rules (LIKE patterns).
FORM_SUBCATEGORY_RULES = (
    (("%daily%newsletter%",), "Daily"),
    (("%weekly%",), "Weekly"),
    (("%newsletter%", "%digest%"), "Newsletter"),
    (("%registration%",), "Registration"),
    (("%delegate%", "%pass%"), "Pass"),
    (("%application%", "%apply%"), "Application"),
    (("%speaker%",), "Speaker"),
    (("%sponsor%",), "Sponsor"),
    (("%nomination%",), "Nomination"),
    (("%fintech%",), "Fintech"),
    (("%healthtech%",), "Healthtech"),
    (("%ev %", "ev report%"), "EV"),
    (("%ecosystem%",), "Ecosystem"),
    (("%advertis%", "%brand%"), "Advertising"),
    (("%contact%",), "General"),
)


define("pl_form_category", "s STRING", "STRING", lambda s: case_like(f"lower({s})", FORM_CATEGORY_RULES, q("Other")))
define("pl_form_subcategory", "s STRING", "STRING", lambda s: case_like(f"lower({s})", FORM_SUBCATEGORY_RULES))


def form_category(name: Column) -> Column:
    return call("pl_form_category", name)


def form_subcategory(name: Column) -> Column:
    return call("pl_form_subcategory", name)


def form_edition(name: Column) -> Column:
    """Edition of a form: year (with quarter or half when named), else a city,
    else the newsletter cadence."""
    low = F.lower(name)
    year = F.regexp_extract(name, r"\b(20\d{2})\b", 1)
    quarter = F.regexp_extract(name, r"\b([QH][1-4])\b", 1)
    edition_no = F.regexp_extract(low, r"edition\s*(\d+)", 1)
    return (F.when((year != "") & (quarter != ""), F.concat(quarter, F.lit(" "), year))
            .when(year != "", year)
            .when(edition_no != "", F.concat(F.lit("Edition "), edition_no))
            .when(low.rlike("mumbai"), F.lit("Mumbai"))
            .when(low.rlike("bengaluru|bangalore"), F.lit("Bengaluru"))
            .when(low.rlike(r"\bdelhi\b"), F.lit("Delhi"))
            .when(low.rlike(r"daily"), F.lit("Daily"))
            .when(low.rlike(r"weekly"), F.lit("Weekly")))


# ------------------------------------------------------------- user types
# Plural marketing user-type labels and their singular form.
USER_TYPE_SINGULAR = {
    "Early Stage Startups": "Early Stage Startup",
    "Growth Stage Startups": "Growth Stage Startup",
    "Growth Stage Startup": "Growth Stage Startup",
    "Late Stage Startups": "Late Stage Startup",
    "Listed Startups": "Listed Startup",
    "Indian Corporates": "Indian Corporate",
    "Investors": "Investor",
}


define("pl_user_type", "s STRING", "STRING", lambda s: (
    f"CASE WHEN {_blank_sql(s)} THEN NULL ELSE coalesce(try_element_at({map_literal(USER_TYPE_SINGULAR)}, "
    f"replace({s}, '_', ' ')), replace({s}, '_', ' ')) END"))


def normalize_user_type(c: Column) -> Column:
    """Underscores to spaces; six plural labels to singular; blanks to NULL.
    Matching is exact, so case and inner spaces matter."""
    return call("pl_user_type", c)
