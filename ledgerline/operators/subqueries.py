"""Subqueries whose SQL meaning Spark has no direct call for.

Spark SQL has no ``> ALL (subquery)`` or ``> SOME (subquery)``, and its plan
for ``NOT IN (subquery)`` is a nested-loop join once the subquery is too big to
broadcast.  These functions aggregate the subquery once into a one-row
summary, use it as a scalar subquery, and keep every comparison on the big
table a plain filter or a hash-partitioned join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPS = {
    ">": lambda x, v: x > v,
    ">=": lambda x, v: x >= v,
    "<": lambda x, v: x < v,
    "<=": lambda x, v: x <= v,
}


def value_summary(values: DataFrame, column: str) -> DataFrame:
    """One row: n rows, nn non-NULL values, lo and hi of ``column``."""
    v = F.col(column)
    return values.agg(F.count(F.lit(1)).alias("n"), F.count(v).alias("nn"),
                      F.min(v).alias("lo"), F.max(v).alias("hi"))


def _summary_scalars(values: DataFrame, column: str) -> dict[str, Column]:
    summary = value_summary(values, column)
    return {name: summary.select(name).scalar() for name in ("n", "nn", "lo", "hi")}


def compare_all(x: Column, values: DataFrame, column: str, op: str = ">") -> Column:
    """Three-valued ``x op ALL (SELECT column FROM values)``.

    TRUE on an empty set; FALSE when some value fails the comparison; NULL when
    ``x`` is NULL or the set holds a NULL; otherwise TRUE.
    """
    s = _summary_scalars(values, column)
    # For > and >= the value that can fail the test is the largest one.
    bound = s["hi"] if op in (">", ">=") else s["lo"]
    cmp = _OPS[op](x, bound)
    return (F.when(s["n"] == 0, F.lit(True))
            .when(~cmp, F.lit(False))
            .when(x.isNull() | (s["nn"] < s["n"]), F.lit(None).cast("boolean"))
            .otherwise(F.lit(True)))


def compare_some(x: Column, values: DataFrame, column: str, op: str = ">") -> Column:
    """Three-valued ``x op SOME (SELECT column FROM values)`` (ANY is the same).

    FALSE on an empty set; TRUE when the comparison holds for some non-NULL
    value; NULL when ``x`` is NULL or the set holds a NULL; otherwise FALSE.
    """
    s = _summary_scalars(values, column)
    bound = s["lo"] if op in (">", ">=") else s["hi"]
    cmp = _OPS[op](x, bound)
    return (F.when(s["n"] == 0, F.lit(False))
            .when(cmp, F.lit(True))
            .when(x.isNull() | (s["nn"] < s["n"]), F.lit(None).cast("boolean"))
            .otherwise(F.lit(False)))


def compare_scalar(x: Column, values: DataFrame, column: str, agg: str = "max",
                   op: str = ">") -> Column:
    """``x op (SELECT agg(column) FROM values)``; NULL when the aggregate is NULL."""
    scalar = values.agg(getattr(F, agg)(F.col(column))).scalar()
    return _OPS[op](x, scalar)


def lookup_scalar(values: DataFrame, column: str) -> Column:
    """A one-value subquery as a column.

    Like SQL, zero rows give NULL and more than one row is an error at run time.
    """
    return values.select(column).scalar()


def not_in(df: DataFrame, key: str, values: DataFrame, value_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NOT IN the ``value_key`` column of ``values``.

    SQL meaning: an empty subquery keeps every row (NULL keys included); a
    subquery holding a NULL keeps none; otherwise rows with a non-NULL key that
    matches no value.  Written as a hash anti join plus a one-row guard, so it
    scales with both sides instead of becoming a nested-loop join.
    """
    s = _summary_scalars(values, value_key)
    guarded = df.filter((s["n"] == 0) | ((s["nn"] == s["n"]) & F.col(key).isNotNull()))
    distinct_values = values.select(F.col(value_key).alias("_nin_key")).distinct()
    return guarded.join(distinct_values, F.col(key) == F.col("_nin_key"), "left_anti")


def semi_join(df: DataFrame, key: str, values: DataFrame, value_key: str) -> DataFrame:
    """``key IN (SELECT value_key ...)`` or ``= ANY``: each row of ``df`` at most once.

    The subquery is reduced to its distinct values first (a partial aggregate),
    so a value repeated in a third of its rows reaches the join once.
    """
    right = values.select(F.col(value_key).alias("_in_key")).distinct()
    return df.join(right, F.col(key) == F.col("_in_key"), "left_semi")
