"""Writes through views.

A Spark view is read-only.  ``WritableView`` describes a simple view — a base
table, derived columns and a row predicate — and turns an UPDATE, DELETE or
INSERT against the view into the base table's next state, as a database does
for an updatable view.  Only rows the view shows can be changed or removed; a
changed row may leave the view unless the check option is on, in which case
the whole write is rejected.  Views with DISTINCT, aggregates, grouping or
UNION cannot be described here, which is exactly what makes such views
read-only in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.changes import conform


class ViewCheckError(ValueError):
    """A write through a view with check option would move rows out of the view."""

    def __init__(self, key_column: str, offending: DataFrame, total: int):
        """``offending`` holds the key of every row that would leave the view."""
        self.key_column = key_column
        self.offending = offending
        self.total = total
        first = offending.agg(F.min(key_column)).first()[0]
        others = f" and {total - 1} more" if total > 1 else ""
        super().__init__(f"write rejected by check option: {key_column} {first}{others} would leave the view")


class WritableView:
    """An updatable view: ``SELECT base.*, derived... FROM base WHERE predicate``.

    ``derived`` maps view-only column names to expressions over base columns;
    ``predicate`` may use both.  ``key`` names the base key used in error
    reports.
    """

    def __init__(self, base: DataFrame, predicate: Column, derived: dict[str, Column] | None = None,
                 key: str | None = None, columns: list[str] | None = None):
        self.base = base
        self.predicate = predicate
        self.derived = derived or {}
        self.key = key or base.columns[0]
        self.columns = columns

    def _with_derived(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.derived) if self.derived else df

    def _visible(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))

    def rows(self) -> DataFrame:
        """The rows and columns the view shows."""
        shown = self._with_derived(self.base).filter(self._visible())
        return shown.select(*(self.columns or shown.columns))

    def create(self, name: str) -> DataFrame:
        """Save the view in the session catalog under ``name`` and return it."""
        self.rows().createOrReplaceTempView(name)
        return self.base.sparkSession.table(name)

    def update(self, where: Column, assignments: dict[str, Column],
               check_option: bool = False) -> DataFrame:
        """Next base state after ``UPDATE view SET ... WHERE where``.

        The view predicate and ``where`` are judged on the old row.  With the
        check option, any changed row that would no longer be visible rejects
        the whole write with ``ViewCheckError``.
        """
        for name in assignments:
            if name in self.derived:
                raise ValueError(f"{name} is derived and cannot be assigned")
        types = dict(self.base.dtypes)
        staged = (self._with_derived(self.base)
                  .withColumn("_hit", self._visible() & F.coalesce(where, F.lit(False))))
        changed = staged.withColumns({
            name: F.when(F.col("_hit"), expr.cast(types[name])).otherwise(F.col(name))
            for name, expr in assignments.items()
        }).drop(*self.derived)
        if check_option:
            recheck = self._with_derived(changed).filter(F.col("_hit") & ~self._visible())
            self._reject_if_any(recheck)
        return changed.drop("_hit")

    def delete(self, where: Column) -> DataFrame:
        """Next base state after ``DELETE FROM view WHERE where``."""
        staged = self._with_derived(self.base)
        kept = staged.filter(~(self._visible() & F.coalesce(where, F.lit(False))))
        return kept.drop(*self.derived)

    def insert(self, rows: DataFrame, check_option: bool = False) -> DataFrame:
        """Next base state after ``INSERT INTO view``: view columns map back to base
        columns, derived columns are dropped, base columns the view hides take NULL."""
        mapped = conform(rows.drop(*[c for c in self.derived if c in rows.columns]), self.base)
        if check_option:
            self._reject_if_any(self._with_derived(mapped).filter(~self._visible()))
        return self.base.unionByName(mapped)

    def _reject_if_any(self, offending: DataFrame) -> None:
        total = offending.count()
        if total:
            raise ViewCheckError(self.key, offending.select(self.key), total)


def restricted_view(base: DataFrame, predicate: Column, columns: dict[str, Column | str]) -> DataFrame:
    """A read-only view that hides rows and columns and publishes stable names.

    ``columns`` maps the names readers use to base columns or expressions, so a
    base column can be renamed later without breaking readers.
    """
    exprs = [(F.col(e) if isinstance(e, str) else e).alias(name) for name, e in columns.items()]
    return base.filter(F.coalesce(predicate, F.lit(False))).select(*exprs)
