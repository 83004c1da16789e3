"""Cleaners as session SQL functions.

Each cleaner's body is SQL text generated from the rule data in this
package and registered once per session as a temporary SQL function.
Calling it costs one expression on the driver, whatever the size of its
vocabulary, and Spark inlines the body into the plan, so it runs inside
whole-stage generated code like any built-in expression.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_DEFINITIONS: dict[str, tuple[str, str, Callable[..., str]]] = {}
_REGISTERED: dict[str, set[str]] = {}


def q(text: str) -> str:
    """A SQL string literal of ``text`` (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(x: str, values: Iterable[str]) -> str:
    return f"{x} IN ({', '.join(q(v) for v in values)})"


def map_literal(mapping: Mapping[str, str]) -> str:
    return "map(" + ", ".join(f"{q(k)}, {q(v)}" for k, v in mapping.items()) + ")"


def case_rlike(subject: str, rules: Iterable[tuple[str, str]], default: str = "NULL") -> str:
    """``CASE`` returning the label of the first regex found in ``subject``."""
    whens = " ".join(f"WHEN {subject} RLIKE {q(p)} THEN {q(label)}" for p, label in rules)
    return f"CASE {whens} ELSE {default} END" if whens else default


def case_words(subject: str, vocabulary: Mapping[str, Iterable[str]], default: str = "NULL") -> str:
    """``CASE`` returning the first label one of whose words stands in the lower-case ``subject``.

    Words are whole words; the parts of a phrase may be joined by spaces, dots, hyphens or underscores.
    """
    def pattern(words: Iterable[str]) -> str:
        return "(?<![a-z0-9])(" + "|".join(re.escape(w).replace("\\ ", "[ ._-]+") for w in words) + ")(?![a-z0-9])"

    return case_rlike(subject, [(pattern(words), label) for label, words in vocabulary.items()], default)


def case_like(subject: str, rules: Iterable[tuple[Iterable[str], str]], default: str = "NULL") -> str:
    """``CASE`` returning the label of the first rule with a matching LIKE pattern."""
    parts = []
    for patterns, label in rules:
        cond = " OR ".join(f"{subject} LIKE {q(p)}" for p in patterns)
        parts.append(f"WHEN {cond} THEN {q(label)}")
    return f"CASE {' '.join(parts)} ELSE {default} END" if parts else default


def define(name: str, params: str, returns: str, body: Callable[..., str]) -> None:
    """Declare a SQL function; ``body(x, ...)`` builds its SQL text over
    argument expressions (``s`` when registered as a function)."""
    _DEFINITIONS[name] = (params, returns, body)


def _ensure(spark: SparkSession, name: str) -> None:
    # Temporary functions belong to one session of one application; a session's own setting tells it apart.
    session = spark.conf.get("patronlake.session", None)
    if session is None:
        session = uuid.uuid4().hex
        spark.conf.set("patronlake.session", session)
    done = _REGISTERED.setdefault(f"{spark.sparkContext.applicationId}/{session}", set())
    if name in done:
        return
    params, returns, body = _DEFINITIONS[name]
    names = [p.split()[0] for p in params.split(",")]
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} "
              f"RETURN {body(*names)}")
    done.add(name)


def column_ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def call(name: str, *cols: Column | str) -> Column:
    """Apply a declared SQL function.

    Given column names, its SQL text is inlined over them (one expression
    parse on the driver); given Columns, the function is registered in the
    active session once and called.
    """
    params, returns, body = _DEFINITIONS[name]
    if all(isinstance(c, str) for c in cols):
        return F.expr(f"CAST(({body(*[column_ref(c) for c in cols])}) AS {returns})")
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    _ensure(spark, name)
    return F.call_function(name, *[F.col(c) if isinstance(c, str) else c for c in cols])
