"""File layouts that let scans skip data.

Parquet has no indexes; the equivalent is to write a copy whose files (or
partition folders) each hold a narrow slice of the lookup key.  Partition
folders give exact pruning for equality lookups; range-clustered files give
disjoint min/max statistics that Parquet filter pushdown uses to skip row
groups for range and prefix lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows aimed at one output file.
ROWS_PER_FILE = 1_000_000
FEWEST_FILES = 8


def file_count(df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Files for a rewrite of ``df``, from its rows alone: about ``rows_per_file``
    each, and ``FEWEST_FILES`` if the table is smaller, so a lookup can skip some."""
    return max(FEWEST_FILES, -(-df.count() // rows_per_file))


def folder_key(code: Column) -> Column:
    """A text as a partition key.  The fixed first letter keeps an empty text
    apart from NULL and '01' apart from 1 in folder names."""
    return F.concat(F.lit("k"), code)


def write_partitioned(df: DataFrame, path: str, key: str, key_expr: Column,
                      tiebreak: list[str], num_files: int | None = None,
                      rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write ``df`` into one folder per value of ``key_expr`` (stored as ``key``).

    Rows are range-partitioned on (key, tiebreak...), so a key holding a third
    of the table spans many tasks and files while rare keys share one task;
    each task writes files for only the one or two keys in its range.  NULL
    keys get their own folder.  Returns the written table, which prunes
    folders on ``key``.
    """
    keyed = df.withColumn(key, key_expr)
    files = num_files or file_count(df, rows_per_file)
    (keyed.repartitionByRange(files, F.col(key), *[F.col(c) for c in tiebreak])
     .write.partitionBy(key).parquet(path))
    return df.sparkSession.read.schema(keyed.schema).parquet(path)


def write_range_clustered(df: DataFrame, path: str, order: list[str | Column],
                          num_files: int | None = None, partition_by: str | None = None,
                          rows_per_file: int = ROWS_PER_FILE,
                          tiebreak: list[str] | None = None) -> DataFrame:
    """Write ``df`` range-partitioned and sorted on ``order``.

    Every file covers a disjoint range of the leading sort key and is sorted
    within, so min/max statistics let a range filter skip whole files and row
    groups.  ``tiebreak`` columns extend the range key so that many rows with
    one value of ``order`` are still cut into several files.  With
    ``partition_by``, files are also split into folders.
    """
    files = num_files or file_count(df, rows_per_file)
    cols = [F.col(c) if isinstance(c, str) else c for c in list(order) + list(tiebreak or [])]
    if partition_by:
        clustered = df.repartitionByRange(files, F.col(partition_by), *cols)
        clustered = clustered.sortWithinPartitions(F.col(partition_by), *cols)
        clustered.write.partitionBy(partition_by).parquet(path)
    else:
        clustered = df.repartitionByRange(files, *cols).sortWithinPartitions(*cols)
        clustered.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prefix_key(c: str | Column, length: int) -> Column:
    """The lower-cased first ``length`` characters of a string, for prefix layouts."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.left(col, F.lit(length)))


# Each column of a Z-order is cut into 2 to this power ranges of about equal rows.
Z_BITS = 6
FEWEST_Z_FILES = 16


def _range_number(value: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` (2^n - 1 of them) lie below ``value``, by halving."""
    held = F.array(*[F.lit(b) for b in bounds])
    steps = F.array(*[F.lit(1 << n) for n in reversed(range(Z_BITS))])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(value > F.element_at(held, at + step), step).otherwise(0))


def z_order(df: DataFrame, keys: list[Column]) -> Column:
    """The place of a row on a curve that keeps rows close in all numeric ``keys`` together.

    Each key is replaced by the number of its range among 64 ranges of about equal
    rows, so a busy value takes no more room than others; then the numbers' bits
    alternate.  NULL counts as the lowest value.
    """
    shares = [n / (1 << Z_BITS) for n in range(1, 1 << Z_BITS)]
    found = df.agg(*[F.percentile_approx(key, shares, 10_000) for key in keys]).first()
    place = F.lit(0)
    for k, (key, bounds) in enumerate(zip(keys, found)):
        number = F.coalesce(_range_number(key, bounds), F.lit(0)) if bounds else F.lit(0)
        for bit in range(Z_BITS):
            place = place + F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(keys) + k)
    return place


def write_z_ordered(df: DataFrame, path: str, keys: list[Column], tiebreak: list[str]) -> DataFrame:
    """Write ``df`` so that a filter on any one of ``keys`` skips files.

    Every file covers a patch that is narrow in each key.  ``tiebreak`` columns
    spread rows that share a patch.  Returns the written table.
    """
    files = max(FEWEST_Z_FILES, file_count(df))
    order = [F.col("_z"), *[F.col(c) for c in tiebreak]]
    placed = df.withColumn("_z", z_order(df, keys)).repartitionByRange(files, *order)
    placed.sortWithinPartitions(*order).drop("_z").write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
