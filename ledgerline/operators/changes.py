"""Table changes: update, delete, insert and generated keys.

Parquet tables cannot be changed in place, so each function returns the
table's next state (or the new rows) as a DataFrame; callers write it to a new
location with ``sources.write_table`` or append with ``sources.append_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.totals import number_rows


def _hit(predicate: Column) -> Column:
    # A predicate that is NULL counts as false, as in SQL's WHERE.
    return F.coalesce(predicate, F.lit(False))


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE df SET c = e, ... WHERE predicate``.

    The predicate and every right-hand side see the old row (assignments are
    simultaneous); results are cast back to the column's type.  Rows where the
    predicate is NULL or false are unchanged.
    """
    types = dict(df.dtypes)
    hit = "_update_hit"
    marked = df.withColumn(hit, _hit(predicate))
    changed = marked.withColumns({
        name: F.when(F.col(hit), expr.cast(types[name])).otherwise(F.col(name))
        for name, expr in assignments.items()
    })
    return changed.drop(hit)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE FROM df WHERE predicate``: rows where it is NULL stay."""
    return df.filter(~_hit(predicate))


def conform(rows: DataFrame, target: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Shape ``rows`` like ``target``: named columns cast to the target's types,
    missing columns from ``defaults`` or NULL, in the target's column order."""
    defaults = defaults or {}
    present = set(rows.columns)
    cols = []
    for name, dtype in target.dtypes:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        elif name in defaults:
            cols.append(defaults[name].cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return rows.select(*cols)


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT INTO table VALUES ...``: rows matched to columns by position."""
    renamed = rows.toDF(*table.columns)
    return table.unionByName(conform(renamed, table))


def assign_ids(rows: DataFrame, order_column: str, id_column: str, base: int) -> DataFrame:
    """Number rows ``base + 1, base + 2, ...`` in ascending ``order_column``, which
    must be unique.  The result equals a global ``row_number``, without one task
    seeing all rows (``totals.number_rows``)."""
    return number_rows(rows, [order_column], id_column, base, job="assign_ids")
