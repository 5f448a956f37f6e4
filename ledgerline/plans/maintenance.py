"""Audit-table maintenance: typed writes with quarantine, yearly retention and
the archive report.

The clock is never read: the run time is the ``as_of`` argument, so a rerun
for the same day does the same thing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import ntz
from ledgerline.operators.layout import file_count
from ledgerline.session import new_output_dir
from ledgerline.sources.sinks import write_typed
from ledgerline.sources.parts import live_parts, new_part, publish, read_parts
from ledgerline.sources.stored import stored_copy
from ledgerline.sources.tables import PAYMENTS_AUDIT_MAX_LENGTHS, PAYMENTS_AUDIT_SCHEMA, read_table, table_path

RUN_TIME = dt.datetime(2025, 1, 1)
RETENTION_YEARS = 1


def one_year_before(as_of: dt.datetime, years: int = RETENTION_YEARS) -> dt.datetime:
    """``as_of - INTERVAL n YEAR``; 29 February becomes 28 February."""
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)


def write_payments_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store audit rows under the audit table's declared types and NOT NULL rules.

    Rows with a NULL or an over-long action type are quarantined with the rule
    they broke; every other row is written once per occurrence.
    """
    out = new_output_dir(spark, "payments_audit_typed")
    written, _ = write_typed(read_table(spark, data_dir, "payments_audit"), PAYMENTS_AUDIT_SCHEMA,
                             out, PAYMENTS_AUDIT_MAX_LENGTHS)
    return written


WRITE_PAYMENTS_AUDIT_SQL = """
SELECT * FROM payments_audit
WHERE client_id IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL
  AND action_type IS NOT NULL AND action_date IS NOT NULL AND length(action_type) <= 50
"""


def write_by_year(audit: DataFrame, path: str) -> DataFrame:
    """Write audit rows into one folder per year of ``action_date`` and return them read back.

    Rows are range-partitioned on the action time first (other columns break
    ties, so many rows at one instant still spread over tasks), so each task
    holds a contiguous stretch of time and writes files for one or two years,
    instead of every task writing a small file into every year.
    """
    by_year = (audit.repartitionByRange(file_count(audit), "action_date", "client_id", "date", "amount")
               .withColumn("action_year", F.year("action_date")))
    by_year.write.partitionBy("action_year").parquet(path)
    return audit.sparkSession.read.schema(by_year.schema).parquet(path)


def purge_before(audit: DataFrame, cutoff: dt.datetime, column: str = "action_date") -> DataFrame:
    """Audit rows kept by retention: those on or after ``cutoff``.

    The comparison is on the bare column, so it reaches the Parquet scan.
    """
    return audit.filter(F.col(column) >= ntz(cutoff))


def store_audit(audit: DataFrame, table: str) -> None:
    """Store audit rows at ``table`` as a table with a part per month of ``action_date``."""
    folder = new_part(table)
    dated = audit.filter("action_date IS NOT NULL").withColumn("action_month", F.trunc(F.to_date("action_date"), "month"))
    # Ordered by time first, so each task writes into one or two months.
    dated.repartitionByRange("action_date", "client_id", "date", "amount").write.partitionBy("action_month").parquet(folder)
    months = audit.sparkSession.read.schema(dated.schema).parquet(folder).select("action_month").distinct().collect()
    publish(audit.sparkSession, table,
            {f"{month:%Y-%m-%d}": f"{folder}/action_month={month:%Y-%m-%d}" for (month,) in months})


def purge_stored_audit(spark: SparkSession, table: str, cutoff: dt.datetime) -> list[str]:
    """Remove the rows before ``cutoff`` from an audit log stored by ``store_audit``.

    Months before the cutoff leave the table's list of parts, the month that holds
    it is written anew without the old rows, and later months stay as they are.
    Returns the months that were written; without anything to remove, nothing is.
    The files of removed months are left to whoever looks after the storage.
    """
    parts = live_parts(spark, table)
    first = f"{cutoff:%Y-%m}-01"
    kept = {month: folder for month, folder in parts.items() if month >= first}
    written = []
    if first in kept:
        rows = read_parts(spark, PAYMENTS_AUDIT_SCHEMA, [kept[first]])
        if not rows.filter(F.col("action_date") < ntz(cutoff)).isEmpty():
            folder = new_part(table)
            purge_before(rows, cutoff).write.parquet(folder)
            kept[first] = folder
            written.append(first)
    if kept != parts:
        publish(spark, table, kept)
    return written


def audit_retention_purge(spark: SparkSession, data_dir: str, as_of: dt.datetime = RUN_TIME,
                          table: str | None = None) -> DataFrame:
    """Remove audit rows more than one year older than ``as_of``; a row exactly
    on the cutoff stays.

    ``table`` is where the job keeps its audit log between runs; the first run
    fills it.  Without one, a stored table of this cutoff is used.  Running again
    with the same ``as_of`` writes nothing.
    """
    cutoff = one_year_before(as_of)
    kept = purge_before(read_table(spark, data_dir, "payments_audit"), cutoff)
    if table is None:
        table = stored_copy(spark, f"payments_audit_from_{cutoff:%Y%m%d%H%M%S%f}", [table_path(data_dir, "payments_audit")],
                            lambda folder: store_audit(kept, folder))
    elif not live_parts(spark, table):
        store_audit(kept, table)
    purge_stored_audit(spark, table, cutoff)
    return read_parts(spark, kept.schema, list(live_parts(spark, table).values()))


AUDIT_RETENTION_PURGE_SQL = """
SELECT * FROM payments_audit WHERE action_date >= TIMESTAMP '2024-01-01 00:00:00'
"""


def audit_archive_report(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime = RUN_TIME) -> DataFrame:
    """Copy stale audit rows (older than one year before ``as_of``) to an archive
    partitioned by year, then report them by year and action from the archive."""
    cutoff = one_year_before(as_of)
    audit = read_table(spark, data_dir, "payments_audit")
    stale = audit.filter(F.col("action_date") < ntz(cutoff))
    out = new_output_dir(spark, "payments_audit_archive")
    archive = write_by_year(stale, out)
    return (archive.groupBy("action_year", "action_type")
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("amount").alias("amount_total"))
            .select(F.col("action_year").cast("int"), "action_type", "row_count", "amount_total"))


AUDIT_ARCHIVE_REPORT_SQL = """
SELECT CAST(year(action_date) AS INTEGER) AS action_year, action_type, count(*) AS row_count,
       sum(amount) AS amount_total
FROM payments_audit WHERE action_date < TIMESTAMP '2024-01-01 00:00:00'
GROUP BY ALL
"""
