"""Startup-directory pipelines: company dimension, funding, financials, tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlake.functions.contact import is_valid_email
from patronlake.functions.text import strip_ws
from patronlake.operators.core import dense_keys, latest_per_key, shuffle_tasks
from patronlake.plans.orders import MONEY, fact_orders_from
from patronlake.plans.profiles import site_user_profiles
from patronlake.sources.raw import RawTables


def comma_list(c):
    """Items of a comma list, trimmed, empties dropped, in order."""
    items = F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda x: strip_ws(x))
    return F.filter(items, lambda x: x != "")


def match_name(c):
    """Company name as compared across systems: trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def website_domain(c):
    """Website with a leading ``http://`` or ``https://`` removed; ``www.`` and paths stay."""
    return F.regexp_replace(c, r"^https?://", "")


def _has_tag(tags, tag: str):
    return F.exists(tags, lambda t: F.lower(t) == tag.lower())


DIM_COMPANY_COLUMNS = (
    "company_key", "company_uuid", "name", "match_name", "website_domain", "sector", "sub_sector", "city",
    "founded_year", "total_funding_inr", "is_funded", "tag_list", "is_unicorn", "is_soonicorn",
    "is_profitable",
)


def company_attributes(directory: DataFrame) -> DataFrame:
    """One row per directory record with cleaned domain, funding and tag flags."""
    tags = comma_list(F.col("tags"))
    return directory.select(
        "company_uuid", "name", match_name(F.col("name")).alias("match_name"),
        website_domain(F.col("website")).alias("website_domain"), "sector", "sub_sector", "city",
        "state", "country", "business_model", "company_status", "employee_count",
        F.when(F.col("founded_year") != 0, F.col("founded_year")).alias("founded_year"),
        "total_funding_inr", F.coalesce(F.col("total_funding_inr") > 0, F.lit(False)).alias("is_funded"),
        tags.alias("tag_list"),
        _has_tag(tags, "Unicorn").alias("is_unicorn"), _has_tag(tags, "Soonicorn").alias("is_soonicorn"),
        _has_tag(tags, "Profitable").alias("is_profitable"),
        "last_funding_stage", "last_funding_date", "key_investors", "linkedin", "slug",
        "last_modified_date")


def company_dimension(directory: DataFrame) -> DataFrame:
    """The companies' attributes with dense keys in company-id order."""
    return dense_keys(company_attributes(directory), "company_uuid", "company_key")


def dim_company(spark, root: str) -> DataFrame:
    return company_dimension(RawTables(spark, root).directory_companies).select(*DIM_COMPANY_COLUMNS)


def company_overview(dim: DataFrame) -> DataFrame:
    return dim.agg(F.count(F.lit(1)).cast("bigint").alias("total"),
                   F.count_if("is_funded").cast("bigint").alias("funded"),
                   F.count_if("is_profitable").cast("bigint").alias("profitable"),
                   F.count_if("is_unicorn").cast("bigint").alias("unicorns"),
                   F.count_if("is_soonicorn").cast("bigint").alias("soonicorns"))


def report_company_overview(spark, root: str) -> DataFrame:
    return company_overview(company_attributes(RawTables(spark, root).directory_companies))


def screen(dim: DataFrame, sector: str = "tech", min_funding: float = 0, tag: str = "Unicorn",
           k: int = 500) -> DataFrame:
    """Companies matching a sector text, minimum funding and tag ('All' for any):
    the ``k`` best funded, each row carrying the total number of matches."""
    cond = F.lit(True)
    if sector:
        cond = cond & F.coalesce(F.lower(F.col("sector")).contains(sector.lower()), F.lit(False))
    if min_funding:
        cond = cond & F.coalesce(F.col("total_funding_inr") >= F.lit(min_funding), F.lit(False))
    if tag != "All":
        cond = cond & _has_tag(F.col("tag_list"), tag)
    matches = dim.where(cond)
    # The total is one row; it is attached by an equi-join on a constant key.
    total = matches.agg(F.count(F.lit(1)).cast("bigint").alias("matches")).withColumn("_one", F.lit(1))
    top = (matches.orderBy(F.col("total_funding_inr").desc_nulls_last(), F.col("company_uuid").asc())
           .limit(k).withColumn("_one", F.lit(1)))
    return top.join(F.broadcast(total), "_one").select(
        "company_uuid", "name", "sector", "total_funding_inr", "matches")


def screen_companies(spark, root: str) -> DataFrame:
    return screen(company_attributes(RawTables(spark, root).directory_companies))


def investor_lists(directory: DataFrame) -> DataFrame:
    """Distinct key investors per company (sorted) and their count."""
    names = F.array_sort(F.array_distinct(comma_list(F.col("key_investors"))))
    out = directory.select("company_uuid", names.alias("investors"))
    return out.where(F.size("investors") > 0).withColumn("investor_count", F.size("investors").cast("int"))


def company_investor_lists(spark, root: str) -> DataFrame:
    return investor_lists(RawTables(spark, root).directory_companies)


def tags_by_funding(directory: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` tags carrying the most funding; each tag gets the full amount
    of every company that carries it (a repeated tag counts once)."""
    per = directory.select(F.explode(F.array_distinct(comma_list(F.col("tags")))).alias("tag"),
                           F.coalesce(F.col("total_funding_inr"), F.lit(0)).alias("amount"))
    g = per.groupBy("tag").agg(F.count(F.lit(1)).cast("bigint").alias("companies"),
                               F.sum("amount").cast(MONEY).alias("funding"))
    return g.orderBy(F.col("funding").desc(), F.col("companies").desc(), F.col("tag").asc()).limit(k)


def top_tags_by_funding(spark, root: str) -> DataFrame:
    return tags_by_funding(RawTables(spark, root).directory_companies)


# --------------------------------------------------------------- accounts
def account_rollup_from(directory: DataFrame, profiles: DataFrame, fact: DataFrame) -> DataFrame:
    """Per directory record: known people working there, their order lines of
    any status, and completed revenue.

    A person is a valid website e-mail; they belong to every record whose
    match name equals their billing company's. Orders are rolled up per e-mail
    before the join, so a company with many people never fans out lines.
    """
    people = (profiles.where(F.coalesce(is_valid_email(F.col("email")), F.lit(False)))
              .select("email", match_name(F.col("billing_company")).alias("match_name"))
              .where(F.col("match_name").isNotNull() & (F.col("match_name") != "")).distinct())
    records = directory.select("company_uuid", match_name(F.col("name")).alias("match_name"))
    members = records.join(people, "match_name").select("company_uuid", "email").distinct()
    per_email = fact.groupBy("email").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("is_completed"), F.col("net_revenue"))).alias("revenue"))
    j = members.join(per_email, "email", "left")
    return j.groupBy("company_uuid").agg(
        F.count(F.lit(1)).cast("bigint").alias("contacts"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("order_lines"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("completed_revenue"))


def account_rollup(spark, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return account_rollup_from(raw.directory_companies,
                               site_user_profiles(raw.site_users, raw.site_usermeta),
                               fact_orders_from(spark, root))


# ------------------------------------------------- funding and financials
def funding_rollup(rounds: DataFrame) -> DataFrame:
    """Per company over rounds with an amount: total raised, round count, last
    round date, and the greatest stage and type among rounds on that date.

    ``rounds`` has company_id, amount, round_date, stage and round_type.
    """
    # The greatest (date, stage) pair holds the last date and the greatest stage
    # on it, so one aggregation pass needs no join back to the rounds.
    r = rounds.where(F.col("amount").isNotNull())
    g = r.groupBy("company_id").agg(
        F.sum("amount").alias("total_raised"), F.count(F.lit(1)).cast("bigint").alias("rounds"),
        F.max("round_date").alias("last_round_date"),
        *[F.max(F.when(F.col("round_date").isNotNull(), F.struct("round_date", c))).alias(n)
          for c, n in (("stage", "_s"), ("round_type", "_t"))])
    return g.select("company_id", "total_raised", "rounds", "last_round_date",
                    F.col("_s.stage").alias("last_stage"), F.col("_t.round_type").alias("last_round_type"))


def lineitem_rounds(lineitem: DataFrame) -> DataFrame:
    """Funding rounds standing in from order lines: one round per line of
    supplier ``l_suppkey`` with the line's price, ship date and flags."""
    return lineitem.where(F.col("l_suppkey").isNotNull()).select(
                           F.col("l_suppkey").alias("company_id"),
                           F.col("l_extendedprice").cast("decimal(18,2)").alias("amount"),
                           F.to_date(F.col("l_shipdate")).alias("round_date"),
                           F.col("l_returnflag").alias("stage"), F.col("l_linestatus").alias("round_type"))


def funding_summary(spark, root: str) -> DataFrame:
    out = funding_rollup(lineitem_rounds(RawTables(spark, root).lineitem))
    return out.select("company_id", F.col("total_raised").cast("decimal(38,2)"), "rounds",
                      "last_round_date", "last_stage", "last_round_type")


def preferred_statement(statements: DataFrame) -> DataFrame:
    """Per company, the preferred profit-and-loss statement: consolidated beats
    standalone, then newest, then the given tiebreakers, greatest revenue and profit."""
    kind_rank = F.when(F.col("kind") == "consolidated", F.lit(1)).otherwise(F.lit(0))
    cols = ["kind", "as_of", "revenue", "profit"]
    best = latest_per_key(statements, ["company_id"],
                          [kind_rank, "as_of", "_tb1", "_tb2", "revenue", "profit"], cols)
    return best.withColumn("is_profitable", F.coalesce(F.col("profit") > 0, F.lit(False)))


def lineitem_statements(lineitem: DataFrame) -> DataFrame:
    """Statements standing in from order lines: one per line of supplier
    ``l_suppkey``, consolidated when the line status is F."""
    price = F.col("l_extendedprice")
    return lineitem.where(F.col("l_suppkey").isNotNull()).select(
        F.col("l_suppkey").alias("company_id"),
        F.when(F.col("l_linestatus") == "F", F.lit("consolidated")).otherwise(F.lit("standalone")).alias("kind"),
        F.to_date(F.col("l_shipdate")).alias("as_of"),
        price.cast("decimal(18,2)").alias("revenue"),
        (price * (F.col("l_discount") - F.col("l_tax"))).cast("decimal(18,2)").alias("profit"),
        F.col("l_orderkey").alias("_tb1"), F.col("l_linenumber").alias("_tb2"))


def preferred_company_financials(spark, root: str) -> DataFrame:
    return preferred_statement(lineitem_statements(RawTables(spark, root).lineitem)).select(
        "company_id", "kind", "as_of", "revenue", "profit", "is_profitable")



# ------------------------------------------------------ investor portfolio
def person_portfolio(investors: DataFrame, investments: DataFrame, rounds: DataFrame) -> DataFrame:
    """For each person investor (ids prefixed ``P-``), the distinct rounds and
    companies invested in, keyed by the id without its prefix.

    ``investors``: investor_id, name; ``investments``: round_id, investor_id;
    ``rounds``: round_id, company_name.
    """
    persons = investors.where(F.col("investor_id").startswith("P-"))
    tasks = shuffle_tasks(investments, rounds)
    made = investments.repartition(tasks, "round_id").join(rounds.repartition(tasks, "round_id"), "round_id")
    # Equal rows already lie in one task. Few tasks hold a pair twice, so pairs are counted only once they are dealt anew.
    held_rounds = made.select("round_id", "investor_id", "company_name").distinct().repartition(tasks, "investor_id", "company_name")
    pairs = held_rounds.groupBy("investor_id", "company_name").agg(F.count(F.lit(1)).alias("rounds"))
    held = pairs.groupBy("investor_id").agg(F.sum("rounds").cast("bigint").alias("rounds"),
                                            F.array_sort(F.collect_list("company_name")).alias("companies"))
    return persons.join(held, "investor_id").select(
        F.regexp_replace(F.col("investor_id"), r"^P-", "").alias("person_id"),
        F.col("name").alias("investor_name"), "rounds", "companies")


# ------------------------------------------------- result as a SQL statement
# DuckDB statements over the landed tables stating what the queries above return.
_TAGS = ("list_filter(list_transform(string_split(coalesce({}, ''), ','), "
         "lambda s: regexp_replace(s, '^\\s+|\\s+$', '', 'g')), lambda s: s <> '')")

DIM_COMPANY_SQL = f"""
WITH t AS (SELECT *, {_TAGS.format('tags')} AS tl FROM directory_companies)
SELECT row_number() OVER (ORDER BY company_uuid)::BIGINT AS company_key, company_uuid, name,
  lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS match_name,
  regexp_replace(website, '^https?://', '') AS website_domain, sector, sub_sector, city,
  CASE WHEN founded_year <> 0 THEN founded_year END AS founded_year, total_funding_inr,
  coalesce(total_funding_inr > 0, false) AS is_funded, tl AS tag_list,
  list_contains(list_transform(tl, lambda x: lower(x)), 'unicorn') AS is_unicorn,
  list_contains(list_transform(tl, lambda x: lower(x)), 'soonicorn') AS is_soonicorn,
  list_contains(list_transform(tl, lambda x: lower(x)), 'profitable') AS is_profitable
FROM t
"""

COMPANY_OVERVIEW_SQL = f"""
WITH d AS ({DIM_COMPANY_SQL})
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE is_funded)::BIGINT AS funded,
  count(*) FILTER (WHERE is_profitable)::BIGINT AS profitable,
  count(*) FILTER (WHERE is_unicorn)::BIGINT AS unicorns, count(*) FILTER (WHERE is_soonicorn)::BIGINT AS soonicorns
FROM d
"""

SCREEN_COMPANIES_SQL = f"""
WITH d AS ({DIM_COMPANY_SQL}),
m AS (SELECT * FROM d WHERE contains(lower(sector), 'tech') AND is_unicorn)
SELECT company_uuid, name, sector, total_funding_inr, (SELECT count(*) FROM m)::BIGINT AS matches
FROM m ORDER BY total_funding_inr DESC NULLS LAST, company_uuid LIMIT 500
"""

INVESTOR_LISTS_SQL = f"""
WITH x AS (SELECT company_uuid, list_sort(list_distinct({_TAGS.format('key_investors')})) AS inv
           FROM directory_companies)
SELECT company_uuid, inv AS investors, len(inv)::INT AS investor_count FROM x WHERE len(inv) > 0
"""

TAGS_BY_FUNDING_SQL = f"""
WITH t AS (SELECT unnest(list_distinct({_TAGS.format('tags')})) AS tag,
                  coalesce(total_funding_inr, 0) AS amount FROM directory_companies)
SELECT tag, count(*)::BIGINT AS companies, sum(amount)::DECIMAL(18,2) AS funding FROM t
GROUP BY tag ORDER BY funding DESC, companies DESC, tag LIMIT 15
"""

FUNDING_SUMMARY_SQL = """
WITH r AS (SELECT l_suppkey AS company_id, CAST(l_extendedprice AS DECIMAL(18,2)) AS amount,
                  CAST(l_shipdate AS DATE) AS round_date, l_returnflag AS stage, l_linestatus AS round_type
           FROM lineitem WHERE l_extendedprice IS NOT NULL AND l_suppkey IS NOT NULL),
t AS (SELECT company_id, sum(amount) AS total_raised, count(*) AS rounds, max(round_date) AS last_round_date
      FROM r GROUP BY company_id)
SELECT t.company_id, t.total_raised::DECIMAL(38,2) AS total_raised, t.rounds::BIGINT AS rounds,
       t.last_round_date, max(r.stage) AS last_stage, max(r.round_type) AS last_round_type
FROM t LEFT JOIN r ON r.company_id = t.company_id AND r.round_date = t.last_round_date
GROUP BY t.company_id, t.total_raised, t.rounds, t.last_round_date
"""

PREFERRED_FINANCIALS_SQL = """
SELECT l_suppkey AS company_id,
  CASE WHEN l_linestatus = 'F' THEN 'consolidated' ELSE 'standalone' END AS kind,
  CAST(l_shipdate AS DATE) AS as_of, CAST(l_extendedprice AS DECIMAL(18,2)) AS revenue,
  CAST(l_extendedprice * (l_discount - l_tax) AS DECIMAL(18,2)) AS profit,
  coalesce(CAST(l_extendedprice * (l_discount - l_tax) AS DECIMAL(18,2)) > 0, false) AS is_profitable
FROM lineitem WHERE l_suppkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l_suppkey
  ORDER BY (coalesce(l_linestatus, '') = 'F') DESC, CAST(l_shipdate AS DATE) DESC NULLS LAST, l_orderkey DESC NULLS LAST,
           l_linenumber DESC NULLS LAST, revenue DESC NULLS LAST, profit DESC NULLS LAST) = 1
"""


def _account_sql() -> str:
    from patronlake.plans.orders import ORDER_FACT_SQL
    from patronlake.plans.profiles import SITE_PROFILES_SQL
    return f"""
WITH p AS ({SITE_PROFILES_SQL}), f AS ({ORDER_FACT_SQL}),
people AS (SELECT DISTINCT email, lower(regexp_replace(billing_company, '^\\s+|\\s+$', '', 'g')) AS m FROM p
           WHERE regexp_matches(email, '^[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{{2,}}$')
             AND billing_company IS NOT NULL
             AND regexp_replace(billing_company, '^\\s+|\\s+$', '', 'g') <> ''),
members AS (SELECT DISTINCT d.company_uuid, people.email FROM directory_companies d
            JOIN people ON people.m = lower(regexp_replace(d.name, '^\\s+|\\s+$', '', 'g'))),
per AS (SELECT email, count(*) AS lines, sum(net_revenue) FILTER (WHERE is_completed) AS revenue FROM f GROUP BY email)
SELECT company_uuid, count(*)::BIGINT AS contacts, coalesce(sum(lines), 0)::BIGINT AS order_lines,
       coalesce(sum(revenue), 0)::DECIMAL(18,2) AS completed_revenue
FROM members LEFT JOIN per ON per.email = members.email GROUP BY company_uuid
"""


ACCOUNT_ROLLUP_SQL = _account_sql()
