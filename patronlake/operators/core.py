"""Reusable DataFrame operators.

All operators are lazy ``DataFrame -> DataFrame`` functions. The ones that
pick rows per key are written as aggregations (``max_by`` over an ordering
struct) rather than windows: aggregations combine partially before the
shuffle, so one hot key holding a third of all rows costs one small partial
row per map task instead of one giant sort in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patronlake.functions.sqlfn import column_ref, q
from patronlake.session import written


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ------------------------------------------------------------------ pivots
def pivot_eav(eav: DataFrame, entity: str, key: str, value: str,
              spec: Mapping[str, Sequence[str] | str]) -> DataFrame:
    """Pivot an entity-attribute-value table into one row per entity.

    ``spec`` maps each output column to one key or a set of alias keys; the
    output holds the greatest non-NULL value (plain text order) among the
    entity's rows with those keys, so repeated keys resolve to the greatest
    value, not the newest. Rows of other keys are filtered out before the
    shuffle, which Catalyst cannot infer from the conditional aggregates.
    """
    keys: list[str] = []
    for ks in spec.values():
        keys.extend([ks] if isinstance(ks, str) else list(ks))
    k, v = column_ref(key), column_ref(value)
    wanted = ", ".join(q(x) for x in sorted(set(keys)))
    rows = eav.where(F.expr(f"{k} IN ({wanted})")).select(entity, key, value)
    aggs = []
    for out, ks in spec.items():
        ks = [ks] if isinstance(ks, str) else list(ks)
        aggs.append(f"max(CASE WHEN {k} IN ({', '.join(q(x) for x in ks)}) THEN {v} END) AS {column_ref(out)}")
    return rows.groupBy(entity).agg(*[F.expr(a) for a in aggs])


# ------------------------------------------------------- size of a shuffle
def shuffle_tasks(*tables: DataFrame, per_piece: int = 16) -> int:
    """How many tasks to deal ``tables`` to, so that a task's share stays the same however large they grow.

    Each piece that Spark reads at once (128 MB of files by default) is dealt to ``per_piece`` tasks.
    """
    return per_piece * max(t.rdd.getNumPartitions() for t in tables)


# ------------------------------------------------------------ top-1 per key
def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``order`` is compared left to right like a struct; NULL sorts lowest, so a
    NULL ordering value loses to any non-NULL one ("NULLs last" when newest
    first). For ascending preferences pass a negated or inverted expression.
    Ties in the whole tuple pick any one of the tied rows, so callers end
    ``order`` with a unique tiebreaker when the choice must be stable.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    if all(isinstance(o, str) for o in order):
        ordering = F.expr("struct(" + ", ".join(f"{column_ref(o)} AS o{i}" for i, o in enumerate(order)) + ")")
    else:
        ordering = F.struct(*[_col(o).alias(f"o{i}") for i, o in enumerate(order)])
    payload = F.expr("struct(" + ", ".join(column_ref(c) for c in columns) + ")")
    picked = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_pick"))
    return picked.selectExpr(*[column_ref(k) for k in keys],
                             *[f"_pick.{column_ref(c)} AS {column_ref(c)}" for c in columns])


# --------------------------------------------------------- ordered positions
def ordered_positions(df: DataFrame, order: Sequence[str], within: Sequence[str] = (),
                      name: str = "position") -> DataFrame:
    """Add each row's place 0, 1, 2, ... in ``order`` among the rows equal in ``within``.

    A plain ``row_number`` would pull a whole group into one task. Here rows
    are dealt into sorted ranges and written once together with their range
    and place in it, so counting and numbering see the very same ranges. The
    counts, one small row per range and group, then say how many rows of the
    group come in earlier ranges. NULLs come first and are equal to each other.
    """
    keys = [*within, *order]
    place = F.monotonically_increasing_id()
    ranged = written(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", place), "ordered")
    ranged = ranged.withColumn("_range", F.shiftright("_place", 33))
    counts = ranged.groupBy("_range", *within).agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    earlier = (Window.partitionBy(*within).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    shifts = counts.select(F.col("_range").alias("_of"), *[F.col(c).alias(f"_of_{i}") for i, c in enumerate(within)],
                           (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = F.col("_range") == F.col("_of")
    for i, c in enumerate(within):
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{i}"))
    return (ranged.join(shifts, same).withColumn(name, F.col("_place") + F.col("_shift"))
            .select(*df.columns, name))


def dense_keys(df: DataFrame, order_col: str, key_name: str) -> DataFrame:
    """Add dense keys 1..N in ``order_col`` order (values must be unique).

    Keys change when rows are inserted.
    """
    return (ordered_positions(df, [order_col], name=key_name)
            .withColumn(key_name, F.col(key_name) + 1))


# ------------------------------------------------------------------ merges
def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  nullable_keys: Iterable[str] = ()) -> DataFrame:
    """Rows of ``batch`` replace target rows with the same key; others are added.

    Keys listed in ``nullable_keys`` compare NULL equal to empty text. The
    batch must already hold one row per key.
    """
    nullable = set(nullable_keys)

    def keyexpr(df: DataFrame, k: str) -> Column:
        c = df[k]
        return F.coalesce(c, F.lit("")) if k in nullable else c

    cond = None
    for k in keys:
        eq = keyexpr(target, k).eqNullSafe(keyexpr(batch, k))
        cond = eq if cond is None else (cond & eq)
    kept = target.join(batch, cond, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def append_new_only(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target plus the batch rows whose key is absent from the target.

    Repeats inside the batch stay repeated; re-applying the same batch to the
    result adds nothing.
    """
    fresh = batch.join(target.select(key).distinct(), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


# ------------------------------------------------------------------ checks
def check_column(df: DataFrame, table: str, column: str, checks: Sequence[str]) -> DataFrame:
    """One row per check of a key column: its name, the column's and the violations.

    ``unique`` counts distinct values that occur more than once, ``not_null``
    counts NULLs. The column is read once for both.
    """
    values = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    found = {"unique": F.count_if(F.col("value").isNotNull() & (F.col("rows") > 1)),
             "not_null": F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0))}
    report = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check"),
                                F.col(check).alias("violations")) for check in checks])
    return values.agg(*[found[check].cast("bigint").alias(check) for check in checks]).select(F.inline(report))


def coalesce_nonblank(*cols: Column) -> Column:
    """First value that is neither NULL nor empty text."""
    return F.coalesce(*[F.when(c != "", c) for c in cols])
