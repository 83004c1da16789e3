"""Quality rules: fixed limits on repetition and length, then robust outlier detection.

What is usual differs between languages and sources, and junk must not shift
the yardstick it is measured with. So each language and source gets its own
minimum-covariance-determinant estimate: centre and covariance of the part of
its documents that lie closest together. Starting from medians, every step
measures all documents against the current estimate, keeps the nearest share of
each group, and estimates anew from those. Documents far from the centre by
Mahalanobis distance are rejected.

Groups too small for an estimate are measured against that of their language,
and languages too small against that of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlake.llm.tables import WORD, read_table
from patronlake.session import written

GROUPS = ["lang", "source"]
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

CORE_SHARE = 0.75
CONCENTRATION_STEPS = 4
LEAST_GROUP_ROWS = 50
# Squared distance, in units where the median document of a group lies at 1.
MOST_DISTANCE = 50.0
# Words of average make-up that each text is blended with, which steadies the rates of short texts.
PRIOR_WORDS = 50
# A spread below this is taken as this: many groups hold no symbol or repeated line at all.
LEAST_SPREAD = {"log_word_length": 0.03, "symbol_rate": 0.05, "repeat_rate": 0.1, "line_rate": 0.1}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur more than once, given the hash of each window."""
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(
            F.lit(WINDOW_WORDS), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def in_order(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda x, i: (F.coalesce(F.get(pairs, i - 1)["h"] == x["h"], F.lit(False))
                                              | F.coalesce(F.get(pairs, i + 1)["h"] == x["h"], F.lit(False))))
        return _let(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(pairs, in_order))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long) and n_lines; a null text has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    windows = _let(F.transform("qs_words", lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.when(F.size(h) >= WINDOW_WORDS, F.sequence(F.lit(1), F.size(h) - WINDOW_WORDS + 1))
        .otherwise(F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice(h, i, WINDOW_WORDS))))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return (documents
            .withColumn("qs_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
            .withColumn("qs_lines", lines)
            .withColumn("n_words", F.size("qs_words").cast("long"))
            .withColumn("word_chars", F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"))
            .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
            .withColumn("n_lines", F.size("qs_lines").cast("long"))
            .withColumn("n_dup_lines", (F.size("qs_lines") - F.size(F.array_distinct("qs_lines"))).cast("long"))
            .withColumn("n_repeat_words", _let(windows, _repeated_words).cast("long"))
            .drop("qs_words", "qs_lines"))


def shape_columns() -> dict[str, Column]:
    """The statistics that outliers are judged by, transformed towards a bell shape."""
    words = F.col("n_words") + PRIOR_WORDS
    return {
        "log_word_length": F.log((F.col("word_chars") + 6 * PRIOR_WORDS) / words),
        "symbol_rate": F.sqrt(F.col("n_symbols") / words),
        "repeat_rate": F.sqrt(F.col("n_repeat_words") / words),
        "line_rate": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5)),
    }


def _distance(names: Sequence[str]) -> Column:
    """Squared Mahalanobis distance, by forward substitution through the Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"centre_{i}")
        for j, earlier in enumerate(solved):
            rest = rest - F.col(f"factor_{i}_{j}") * earlier
        solved.append(rest / F.col(f"factor_{i}_{i}"))
    return sum((x * x for x in solved[1:]), solved[0] * solved[0])


def _with_factor(groups: DataFrame, names: Sequence[str], spreads: Sequence[float]) -> DataFrame:
    """Replace the covariances ``cov_i_j`` of each group by their Cholesky factor."""
    for i in range(len(names)):
        for j in range(i + 1):
            value = F.coalesce(F.col(f"cov_{i}_{j}"), F.lit(0.0)) + (spreads[i] ** 2 if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"factor_{i}_{k}") * F.col(f"factor_{j}_{k}")
            value = F.sqrt(F.greatest(value, F.lit(1e-12))) if i == j else value / F.col(f"factor_{j}_{j}")
            groups = groups.withColumn(f"factor_{i}_{j}", value)
    return groups.drop(*[c for c in groups.columns if c.startswith("cov_")])


def _measured(rows: DataFrame, estimates: DataFrame, groups: Sequence[str], names: Sequence[str]) -> DataFrame:
    match = reduce(and_, [F.col(name).eqNullSafe(F.col(f"group_{i}")) for i, name in enumerate(groups)], F.lit(True))
    return rows.join(estimates, match, "left").withColumn("distance", _distance(names))


def robust_estimates(rows: DataFrame, groups: Sequence[str], spreads: dict[str, float],
                     core_share: float = CORE_SHARE, steps: int = CONCENTRATION_STEPS) -> DataFrame:
    """Centre, Cholesky factor and scale of the core of each group, one written row per group.

    The keys of ``spreads`` name the measured columns, its values their least
    spread. Groups under LEAST_GROUP_ROWS rows are too small for an estimate
    and get no row. Null group values form groups of their own. Without
    ``groups`` all rows are one group, which gets its estimate at any size.
    """
    names, least = list(spreads), list(spreads.values())
    keys = [f"group_{i}" for i in range(len(groups))]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]

    def beside(estimates: DataFrame, more: DataFrame, column: str) -> DataFrame:
        same = reduce(and_, [estimates[k].eqNullSafe(more[k]) for k in keys], F.lit(True))
        return written(estimates.join(more, same).select(estimates["*"], column), "quality-estimates")

    middle = rows.groupBy(*[F.col(name).alias(key) for name, key in zip(groups, keys)]).agg(
        F.count(F.lit(1)).alias("group_rows"),
        *[F.percentile_approx(x, F.lit([0.25, 0.5, 0.75]), 1000).alias(f"quarters_{i}") for i, x in enumerate(names)])
    start = middle.where(F.col("group_rows") >= (LEAST_GROUP_ROWS if groups else 1)).select(
        *keys, *[F.col(f"quarters_{i}")[1].alias(f"centre_{i}") for i in range(len(names))],
        *[(F.pow((F.col(f"quarters_{i}")[2] - F.col(f"quarters_{i}")[0]) / 1.35, 2) if i == j else F.lit(0.0))
          .alias(f"cov_{i}_{j}") for i, j in pairs])
    estimates = written(_with_factor(start, names, least), "quality-estimates")
    for _ in range(steps):
        limits = _measured(rows, estimates, groups, names).groupBy(*keys).agg(
            F.percentile_approx("distance", F.lit(core_share), 1000).alias("core_limit"))
        near = beside(estimates, limits, "core_limit")
        core = _measured(rows, near, groups, names).where(F.col("distance") <= F.col("core_limit")).groupBy(*keys).agg(
            *[F.avg(x).alias(f"centre_{i}") for i, x in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"cov_{i}_{j}") for i, j in pairs])
        estimates = written(_with_factor(core, names, least), "quality-estimates")
    medians = _measured(rows, estimates, groups, names).groupBy(*keys).agg(
        F.greatest(F.percentile_approx("distance", F.lit(0.5), 1000), F.lit(1.0)).alias("scale"))
    return beside(estimates, medians, "scale")


def robust_distances(rows: DataFrame, estimates: DataFrame, groups: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Add ``distance``: how far each row lies from the core of its group, squared, null without an estimate.

    The scale makes the median row of a group lie at 1 at most.
    """
    return _measured(rows, estimates, groups, names).select(
        *[F.col(f"`{c}`") for c in rows.columns], (F.col("distance") / F.col("scale")).alias("distance"))


def _described(documents: DataFrame) -> DataFrame:
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    return text_statistics(documents).withColumns({**shape_columns(), "base_failed": failed})


def _estimates(rows: DataFrame) -> list[DataFrame]:
    """Estimates per language and source, then, as far as small groups need them, per language and of all rows."""
    found = [robust_estimates(rows, GROUPS, LEAST_SPREAD)]
    for kept in range(len(GROUPS), 0, -1):
        if rows.groupBy(*GROUPS[:kept]).count().where(F.col("count") < LEAST_GROUP_ROWS).isEmpty():
            break
        found.append(robust_estimates(rows, GROUPS[:kept - 1], LEAST_SPREAD))
    return found


def _judged(described: DataFrame, estimates: Sequence[DataFrame]) -> DataFrame:
    """Add ``distance``, by the finest estimate there is for a document, and ``kept``."""
    columns, distances = described.columns, [f"distance_{i}" for i in range(len(estimates))]
    for i, (name, level) in enumerate(zip(distances, estimates)):
        described = robust_distances(described, level, GROUPS[:len(GROUPS) - i], list(LEAST_SPREAD)).withColumnRenamed(
            "distance", name)
    return described.select(*columns, F.coalesce(*distances).alias("distance")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= MOST_DISTANCE))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Statistics, distance and verdict (``kept``) of every document, without its text.

    Every document is tested: those of small groups against their language or
    the whole corpus.
    """
    rows = written(_described(documents.select("doc_id", "text", *GROUPS)).drop("text"), "text-statistics")
    return _judged(rows, _estimates(rows))


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    The texts are described once more here, which is cheaper than moving them
    to meet their verdicts.
    """
    rows = written(_described(documents.select("text", *GROUPS)).select(*GROUPS, *LEAST_SPREAD), "text-statistics")
    estimates = _estimates(rows)
    plain = documents.select(F.struct(*documents.columns).alias("whole"), "text", *GROUPS)
    return _judged(_described(plain), estimates).where("kept").select("whole.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict of every document of the corpus."""
    return judge_quality(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
