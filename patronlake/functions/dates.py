"""Date keys, UTC calendar dates, lenient timestamp and amount parsing.

All conversions are independent of the session time zone: timestamps are
instants, and their calendar date is taken in UTC from the epoch offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronlake.functions.sqlfn import call, define, q

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an instant's UTC wall clock, whatever the
    session time zone."""
    secs = F.pmod(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), F.lit(86400))
    clock = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"), (F.pmod(secs, 3600) / 60).cast("int"),
                            F.pmod(secs, 60).cast("int"))
    return F.when(ts.isNotNull(), F.concat_ws(" ", F.date_format(utc_date(ts), "yyyy-MM-dd"), clock))


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` integer of a date (NULL stays NULL)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def ts_date_key(ts: Column) -> Column:
    """``yyyyMMdd`` integer of the UTC date of an instant."""
    return date_key(utc_date(ts))


def date_from_key(k: Column) -> Column:
    """Date of a ``yyyyMMdd`` key; zero or invalid keys give NULL."""
    return F.when(k > 0, F.try_to_date(k.cast("string"), "yyyyMMdd"))


def _utc_parse_sql(t: str, pattern: str) -> str:
    # An explicit UTC offset is appended so the parse never depends on the session zone.
    return f"try_to_timestamp(concat({t}, ' +0000'), {q(pattern + ' Z')})"


def _timestamp_sql(x: str, with_iso_and_epoch: bool) -> str:
    t = f"regexp_replace({x}, {q(r'^\s+|\s+$')}, '')"
    parts = [
        f"CASE WHEN {t} RLIKE {q(r'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')} "
        f"THEN {_utc_parse_sql(t, 'yyyy-MM-dd HH:mm:ss')} END",
        f"CASE WHEN {t} RLIKE {q(r'^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$')} "
        f"THEN {_utc_parse_sql(t, 'dd/MM/yyyy HH:mm')} END",
    ]
    if with_iso_and_epoch:
        iso_formats = ("yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                       "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "yyyy-MM-dd'T'HH:mmXXX", "yyyy-MM-dd'T'HH:mm:ssXX")
        iso = ", ".join(f"try_to_timestamp({t}, {q(f)})" for f in iso_formats)
        parts.append(f"CASE WHEN {t} RLIKE "
                     f"{q(r'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?([+-]\d{2}:?\d{2}|Z)$')} "
                     f"THEN coalesce({iso}) END")
        parts.append(f"CASE WHEN {t} RLIKE {q(r'^\d{13}$')} THEN timestamp_millis(try_cast({t} AS BIGINT)) END")
    parts.append(f"CASE WHEN {t} RLIKE {q(r'^\d{4}-\d{2}-\d{2}$')} THEN {_utc_parse_sql(t, 'yyyy-MM-dd')} END")
    return f"coalesce({', '.join(parts)})"


define("pl_timestamp", "s STRING", "TIMESTAMP", lambda s: _timestamp_sql(s, True))
define("pl_plain_timestamp", "s STRING", "TIMESTAMP", lambda s: _timestamp_sql(s, False))
define("pl_amount", "s STRING", "DECIMAL(18,2)", lambda s: (
    f"try_cast(nullif(regexp_replace({s}, {q('[₹,\\s]')}, ''), '') AS DECIMAL(18,2))"))


def parse_timestamp(c: Column) -> Column:
    """Instant from mixed text formats, else NULL.

    Accepted: ``yyyy-MM-dd HH:mm:ss``, ``dd/MM/yyyy HH:mm``, ISO 8601 with an
    offset (converted to UTC), 13-digit epoch milliseconds and ``yyyy-MM-dd``.
    Plain texts are read as UTC.
    """
    return call("pl_timestamp", c)


def parse_plain_timestamp(c: Column) -> Column:
    """Instant from ``yyyy-MM-dd HH:mm:ss``, ``dd/MM/yyyy HH:mm`` or
    ``yyyy-MM-dd`` (first that fits, read as UTC), else NULL."""
    return call("pl_plain_timestamp", c)


def parse_amount(c: Column) -> Column:
    """Money text to ``decimal(18,2)``: the rupee sign, thousands commas and
    spaces are removed; anything else unparseable becomes NULL."""
    return call("pl_amount", c)


def parse_quantity(c: Column) -> Column:
    """Whole quantity from ``2`` or ``2.0``; anything else is NULL."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^\d+(\.0+)?$"), (F.regexp_replace(t, r"\.0+$", "")).try_cast("bigint"))


def parse_flag(c: Column) -> Column:
    """``true``/``1``/``yes`` to true, ``false``/``0``/``no`` to false, else NULL."""
    low = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return (F.when(low.isin("true", "1", "yes"), F.lit(True))
            .when(low.isin("false", "0", "no"), F.lit(False)))


def months_between_calendar(as_of: Column, d: Column) -> Column:
    """Whole calendar months from ``d`` to ``as_of`` (month boundaries crossed)."""
    return (F.year(as_of) - F.year(d)) * 12 + F.month(as_of) - F.month(d)
