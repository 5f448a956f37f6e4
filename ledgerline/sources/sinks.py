"""Writing tables: next states, appends, typed tables and quarantines.

Parquet files cannot be updated in place, so a change writes the table's next
state to a new folder and returns it read back.  Reading the written files
back cuts the lineage, so a chain of changes never re-runs its history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import new_output_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the written table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result to the shared folder and return it read back.

    Later steps then read files instead of running the plan again, and a lost
    executor costs a re-read, not a recomputation.
    """
    return write_table(df, new_output_dir(df.sparkSession, job))


def append_rows(table_path: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to the Parquet table at ``table_path`` without rewriting it.

    New files are added next to the old ones; existing files stay untouched.
    Returns the whole table afterwards.
    """
    rows.write.mode("append").parquet(table_path)
    return rows.sparkSession.read.parquet(table_path)


def violation_column(schema: T.StructType, max_lengths: dict[str, int] | None = None) -> Column:
    """A column naming the first declared rule a row breaks, NULL when it breaks none."""
    checks = []
    for field in schema.fields:
        if not field.nullable:
            checks.append((F.col(field.name).isNull(), f"{field.name} is NULL"))
    for name, limit in (max_lengths or {}).items():
        checks.append((F.char_length(F.col(name)) > limit,
                       f"{name} longer than {limit} characters"))
    if not checks:
        return F.lit(None).cast("string")
    return reduce(lambda acc, c: acc.when(c[0], F.lit(c[1])),
                  checks[1:], F.when(checks[0][0], F.lit(checks[0][1])))


# Folder names of the two sides of a typed write.
TYPED_TABLE = "table"
QUARANTINE = "quarantine"


def write_typed(df: DataFrame, schema: T.StructType, path: str,
                max_lengths: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Store rows under a declared schema, quarantining rows that break it.

    Values are cast to the declared types (ANSI mode makes a lossy cast fail).
    A row with NULL in a NOT NULL column, or a string longer than its declared
    length, is quarantined with the rule it broke; every other row is stored
    once per occurrence.  One pass over the input writes both sides, as the
    folders ``path/outcome=table`` (the typed table) and
    ``path/outcome=quarantine``; nothing is cached.  Returns (table,
    quarantine).
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    rule = violation_column(schema, max_lengths)
    tagged = typed.withColumns({
        "rule": rule,
        "outcome": F.when(rule.isNull(), F.lit(TYPED_TABLE)).otherwise(F.lit(QUARANTINE)),
    })
    tagged.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    stored = df.sparkSession.read.schema(tagged.schema).parquet(path)
    table = stored.filter(F.col("outcome") == TYPED_TABLE).select(*[f.name for f in schema.fields])
    quarantine = stored.filter(F.col("outcome") == QUARANTINE).drop("outcome")
    return table, quarantine
