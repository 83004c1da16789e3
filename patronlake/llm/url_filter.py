"""Filtering web pages by rules on their address and by the reputation of their host.

Pages that a rule allows or blocks are known outcomes. They tell how good the
other pages of the same host are likely to be, but most hosts have few. So
reputations shrink towards each other by empirical Bayes: a suffix starts from
all outcomes, a registered domain from its suffix, a host from its domain. How
strongly each level holds on to the one above follows from how much its members
differ (beta-binomial moments). A page without a rule is blocked if even the
upper bound of its host's share of good pages is too low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlake.llm.tables import read_table
from patronlake.session import written

# (verdict, host and path): a rule holds for the host and all its subdomains.
ADDRESS_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
                 ("allow", "com/fr/"), ("block", "com/de/"))
LEAST_GOOD = 0.5
BOUND_DEVIATIONS = 1.64
# How alike the pages of one member are, from 0 to 1, where too few outcomes tell; and the range it is held to.
DEFAULT_LIKENESS = 0.1
MOST_SHRINKAGE, LEAST_SHRINKAGE = 0.001, 0.9
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host, and path; both empty for a null or an address without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.regexp_extract(url, _ADDRESS, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls."""
    rule = verdict = F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def _shrunk(members: DataFrame, level: str) -> DataFrame:
    """Add the expected share ``mean_<level>`` and its certainty ``size_<level>`` (in pages).

    ``members`` has good and known pages of each member and ``prior``, the mean
    it starts from.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    excess, room = members.where("known > 1").agg(
        F.sum(F.pow(F.col("good") - F.col("known") * F.col("prior"), 2) / F.col("known") - spread),
        F.sum(spread * (F.col("known") - 1))).first()
    likeness = min(max(excess / room, MOST_SHRINKAGE), LEAST_SHRINKAGE) if room else DEFAULT_LIKENESS
    weight = 1 / likeness - 1
    size = F.col("known") + weight
    return members.withColumns({f"size_{level}": size, f"mean_{level}": (F.col("good") + weight * F.col("prior")) / size}).drop("prior")


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """Expected share of good pages per host, with its upper bound, from rows (host, good: 1, 0 or null).

    Registered domains are the last two names of a host, suffixes the last.
    Without any outcome the share is a half.
    """
    hosts = written(outcomes.groupBy("host").agg(F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.count("good").alias("known"))
                    .withColumn("domain", F.substring_index("host", ".", -2))
                    .withColumn("suffix", F.substring_index("host", ".", -1)), "host-outcomes")

    def totals(*by: str) -> DataFrame:
        return hosts.groupBy(*by).agg(F.sum("good").alias("good"), F.sum("known").alias("known"))

    good, known = totals().first()
    suffixes = _shrunk(totals("suffix").withColumn("prior", F.lit(((good or 0) + 1) / ((known or 0) + 2))), "suffix")
    domains = _shrunk(totals("suffix", "domain").join(
        suffixes.select("suffix", F.col("mean_suffix").alias("prior")), "suffix"), "domain")
    found = _shrunk(hosts.join(domains.select("domain", F.col("mean_domain").alias("prior")), "domain"), "host")
    deviation = F.sqrt(F.col("mean_host") * (1 - F.col("mean_host")) / (F.col("size_host") + 1))
    return written(found.select("host", F.col("mean_host").alias("good_share"), F.least(
        F.lit(1.0), F.col("mean_host") + BOUND_DEVIATIONS * deviation).alias("good_share_bound")), "host-reputations")


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str]] = ADDRESS_RULES) -> DataFrame:
    """Add host, path, rule, verdict and the host's good_share and good_share_bound to rows with ``url``.

    Columns of these names are replaced. Repeated pages count as often as they occur.
    """
    host, path = address_parts(F.col("url"))
    plain = pages.drop("host", "path", "rule", "verdict", "good_share", "good_share_bound")
    split = plain.withColumns({"host": host, "path": path})
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = split.withColumns({"rule": rule, "verdict": verdict})
    outcomes = ruled.select("host", F.when(F.col("verdict") == "allow", 1).when(F.col("verdict") == "block", 0).alias("good"))
    expected = F.when(F.col("good_share_bound") < LEAST_GOOD, "block").otherwise("allow")
    return (ruled.join(host_reputations(outcomes), "host", "left")
            .withColumn("verdict", F.coalesce("verdict", expected))
            .select(*plain.columns, "host", "path", "rule", "verdict", "good_share", "good_share_bound"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page of the crawl."""
    return judge_addresses(read_table(spark, folder, "pages").select("page_id", "url")).drop("url")
