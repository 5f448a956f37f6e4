"""Layouts that make lookups read less, and the profiles that choose them.

Each layout job writes a reorganised copy of a table to a fresh folder and
serves one lookup from it.  A layout never changes a result: every lookup
returns the same rows as the same filter on the original table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import dates, text
from ledgerline.operators import layout, profile
from ledgerline.session import new_output_dir
from ledgerline.sources.stored import stored_copy
from ledgerline.sources.tables import CUSTOMERS_COLUMNS, read_table, table_path

_STATE_SQL = "upper(regexp_replace(state, '^\\s+|\\s+$', '', 'g'))"


def layout_customers_by_state(spark: SparkSession, data_dir: str, state: str = "CA") -> DataFrame:
    """Customers written one folder per normalised state; a state lookup reads
    only that state's folder."""
    copy = layout.write_partitioned(read_table(spark, data_dir, "customers"),
                                    new_output_dir(spark, "customers_by_state"),
                                    "state_key", layout.folder_key(text.normalized_code("state")), ["customer_id"])
    return copy.filter(F.col("state_key") == layout.folder_key(F.lit(state.upper()))).select(*CUSTOMERS_COLUMNS)


LAYOUT_CUSTOMERS_BY_STATE_SQL = f"SELECT * FROM customers WHERE {_STATE_SQL} = 'CA'"


def layout_customers_state_points(spark: SparkSession, data_dir: str, state: str = "CA",
                                  min_points: int = 1000) -> DataFrame:
    """Customers in state folders, range-clustered and sorted on points inside
    each; a lookup on state and a points range prunes folders and skips files."""
    customers = read_table(spark, data_dir, "customers").withColumn(
        "state_key", layout.folder_key(text.normalized_code("state")))
    copy = layout.write_range_clustered(customers, new_output_dir(spark, "customers_state_points"),
                                        ["points"], partition_by="state_key",
                                        tiebreak=["customer_id"])
    return (copy.filter((F.col("state_key") == layout.folder_key(F.lit(state.upper())))
                        & (F.col("points") > F.lit(min_points)))
            .select(*CUSTOMERS_COLUMNS))


LAYOUT_CUSTOMERS_STATE_POINTS_SQL = f"""
SELECT * FROM customers WHERE {_STATE_SQL} = 'CA' AND points > 1000
"""

AUDIT_RANGE = (dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1))


AUDIT_COLUMNS = ["client_id", "date", "amount", "action_type", "action_date"]


def _month_start(value: dt.datetime) -> dt.date:
    return dt.date(value.year, value.month, 1)


def layout_audit_by_time(spark: SparkSession, data_dir: str,
                         lo: dt.datetime = AUDIT_RANGE[0], hi: dt.datetime = AUDIT_RANGE[1]) -> DataFrame:
    """The audit log rewritten into one folder per month of action time, each
    range-clustered and sorted on the time, so every file covers a disjoint
    time range; a read of ``[lo, hi)`` opens only the folders of its months.

    Month folders do the skipping because Parquet readers do not filter row
    groups on a timestamp without time zone; a DATE partition column prunes
    whole folders before any file is opened.
    """
    audit = read_table(spark, data_dir, "payments_audit").withColumn(
        "action_month", F.trunc(F.to_date("action_date"), "month"))
    copy = layout.write_range_clustered(audit, new_output_dir(spark, "payments_audit_by_time"),
                                        ["action_date"], partition_by="action_month",
                                        tiebreak=["client_id", "date", "amount"])
    last_month = _month_start(hi - dt.timedelta(microseconds=1))
    months = (F.col("action_month") >= F.lit(_month_start(lo))) & (F.col("action_month") <= F.lit(last_month))
    in_range = (F.col("action_date") >= dates.ntz(lo)) & (F.col("action_date") < dates.ntz(hi))
    return copy.filter(months & in_range).select(*AUDIT_COLUMNS)


LAYOUT_AUDIT_BY_TIME_SQL = """
SELECT * FROM payments_audit
WHERE action_date >= TIMESTAMP '2024-01-01 00:00:00' AND action_date < TIMESTAMP '2024-02-01 00:00:00'
"""



def write_audit_client_time(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the audit log to ``path`` in Z-order of client and day.

    The day is stored as a column of its own, since scans skip nothing on a
    timestamp without time zone.
    """
    audit = read_table(spark, data_dir, "payments_audit").withColumn("action_day", F.to_date("action_date"))
    return layout.write_z_ordered(audit, path, [F.col("client_id"), F.unix_date("action_day")],
                                  ["client_id", "action_date", "amount"])


def audit_client_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored copy of the audit log that serves lookups by client and by time."""
    return spark.read.parquet(stored_copy(spark, "payments_audit_client_time", [table_path(data_dir, "payments_audit")],
                                          lambda path: write_audit_client_time(spark, data_dir, path)))


def in_time(lo: dt.datetime, hi: dt.datetime) -> Column:
    """``action_date`` in ``[lo, hi)``, with the days that let a scan skip files."""
    last_day = (hi - dt.timedelta(microseconds=1)).date()
    return (F.col("action_day").between(F.lit(lo.date()), F.lit(last_day))
            & (F.col("action_date") >= dates.ntz(lo)) & (F.col("action_date") < dates.ntz(hi)))


def layout_audit_client_time(spark: SparkSession, data_dir: str, client: int = 5,
                             lo: dt.datetime = AUDIT_RANGE[0], hi: dt.datetime = AUDIT_RANGE[1]) -> DataFrame:
    """Audit rows of one client or of one stretch of time, from one copy of the log
    that is clustered for both; each of the two reads skips files."""
    copy = audit_client_time(spark, data_dir)
    of_client, timely = F.col("client_id").eqNullSafe(F.lit(client)), F.coalesce(in_time(lo, hi), F.lit(False))
    by_client = copy.filter(F.col("client_id") == client).select(
        *AUDIT_COLUMNS, F.lit(True).alias("by_client"), timely.alias("by_time"))
    by_time = copy.filter(in_time(lo, hi) & ~of_client).select(
        *AUDIT_COLUMNS, F.lit(False).alias("by_client"), F.lit(True).alias("by_time"))
    return by_client.unionByName(by_time)


LAYOUT_AUDIT_CLIENT_TIME_SQL = """
SELECT * FROM (
  SELECT *, coalesce(client_id = 5, false) AS by_client,
         coalesce(action_date >= TIMESTAMP '2024-01-01 00:00:00' AND action_date < TIMESTAMP '2024-02-01 00:00:00', false)
         AS by_time
  FROM payments_audit)
WHERE by_client OR by_time
"""

NAME_KEY_LENGTH = 5


def layout_name_prefix(spark: SparkSession, data_dir: str, prefix: str = "a") -> DataFrame:
    """Customers keyed and range-clustered by the lower-cased first five letters
    of last_name; a prefix search filters the key (pushed to the scan as a
    starts-with) and rechecks the stored name."""
    customers = read_table(spark, data_dir, "customers").withColumn(
        "name_key", layout.prefix_key("last_name", NAME_KEY_LENGTH))
    copy = layout.write_range_clustered(customers, new_output_dir(spark, "customers_by_name"),
                                        ["name_key"], tiebreak=["customer_id"])
    probe = prefix.lower()[:NAME_KEY_LENGTH]
    return (copy.filter(F.col("name_key").startswith(probe)
                        & text.starts_with_ci("last_name", prefix))
            .select("customer_id", "first_name", "last_name"))


LAYOUT_NAME_PREFIX_SQL = """
SELECT customer_id, first_name, last_name FROM customers WHERE starts_with(lower(last_name), 'a')
"""

# ---------------------------------------------------------------------------
# Profiles.


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row, NULL and distinct counts for every column of customers."""
    return profile.column_cardinality(read_table(spark, data_dir, "customers"))


PROFILE_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM customers" for c in CUSTOMERS_COLUMNS)


def profile_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts for every column of order_items and payments_audit."""
    parts = [profile.approx_cardinality(read_table(spark, data_dir, t), t)
             for t in ("order_items", "payments_audit")]
    return reduce(DataFrame.unionByName, parts)


def profile_prefix_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased last-name prefixes for lengths 1 to 10."""
    return profile.prefix_selectivity(read_table(spark, data_dir, "customers"), "last_name", 10)


PROFILE_PREFIX_SELECTIVITY_SQL = """
SELECT CAST(n AS INTEGER) AS prefix_length, count(DISTINCT lower(left(last_name, n))) AS distinct_prefixes,
       (SELECT count(DISTINCT lower(last_name)) FROM customers) AS distinct_values
FROM customers, range(1, 11) t(n) WHERE last_name IS NOT NULL GROUP BY n
"""


def profile_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows touched by a state-and-name lookup under either column order."""
    return profile.key_order_touch(
        read_table(spark, data_dir, "customers"),
        ("state", text.code_equals("state", "CA")),
        ("last_name", text.starts_with_ci("last_name", "a")))


PROFILE_KEY_ORDER_SQL = f"""
SELECT 'state' AS leading_column, count(*) FILTER (WHERE {_STATE_SQL} = 'CA') AS rows_touched,
       count(*) FILTER (WHERE {_STATE_SQL} = 'CA' AND starts_with(lower(last_name), 'a')) AS rows_returned
FROM customers
UNION ALL
SELECT 'last_name', count(*) FILTER (WHERE starts_with(lower(last_name), 'a')),
       count(*) FILTER (WHERE {_STATE_SQL} = 'CA' AND starts_with(lower(last_name), 'a'))
FROM customers
"""


PROFILED_VALUES = {"customers": ["points"], "order_items": ["quantity", "unit_price"], "invoices": ["invoice_total"],
                   "payments_audit": ["amount"]}


def value_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summaries of the large tables' numeric columns; ``profile.estimate_range``
    tells from them how many rows a range filter would touch."""
    parts = [spark.read.parquet(stored_copy(
        spark, f"{table}_value_summaries", [table_path(data_dir, table)],
        lambda path, table=table, columns=columns: profile.value_summaries(
            read_table(spark, data_dir, table), table, columns).write.parquet(path)))
        for table, columns in PROFILED_VALUES.items()]
    return reduce(DataFrame.unionByName, parts)


def profile_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value at every fifth percent of the large tables' numeric columns, by stored summaries."""
    return profile.quantiles(value_summaries(spark, data_dir), list(range(5, 100, 5)))


def customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(``group``, ``customer_id``): who is in California, has over 1000 points, has a
    last name in 'a', or ordered in a year."""
    customers = read_table(spark, data_dir, "customers")
    rules = {"CA": text.code_equals("state", "CA"), "points": F.col("points") > 1000,
             "name": text.starts_with_ci("last_name", "a")}
    by_rule = customers.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("group"), F.when(rule, F.col("customer_id")).alias("customer_id"))
        for name, rule in rules.items()])).alias("member")).select("member.*")
    years = (read_table(spark, data_dir, "store_orders").filter("order_date IS NOT NULL")
             .select(F.date_format("order_date", "yyyy").alias("group"), "customer_id").distinct()
             .join(customers.select("customer_id"), "customer_id", "left_semi"))
    return by_rule.unionByName(years.select("group", "customer_id"))


def customer_group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many customers any two groups share, from one stored summary per group."""
    folder = stored_copy(spark, "customer_group_summaries",
                         [table_path(data_dir, "customers"), table_path(data_dir, "store_orders")],
                         lambda path: profile.group_summaries(
                             customer_groups(spark, data_dir), "group", "customer_id").write.parquet(path))
    return profile.group_overlaps(spark.read.parquet(folder)).withColumnRenamed("members_both", "customers_both")


CUSTOMER_GROUP_OVERLAP_SQL = f"""
WITH members AS (
  SELECT 'CA' AS name, customer_id FROM customers WHERE {_STATE_SQL} = 'CA'
  UNION SELECT 'points', customer_id FROM customers WHERE points > 1000
  UNION SELECT 'name', customer_id FROM customers WHERE starts_with(lower(last_name), 'a')
  UNION SELECT CAST(year(order_date) AS VARCHAR), customer_id FROM store_orders JOIN customers USING (customer_id)
        WHERE order_date IS NOT NULL),
names AS (SELECT DISTINCT name FROM members UNION SELECT unnest(['CA', 'points', 'name']))
SELECT a.name AS group_a, b.name AS group_b,
       (SELECT count(*) FROM members x JOIN members y USING (customer_id) WHERE x.name = a.name AND y.name = b.name)
       AS customers_both
FROM names a JOIN names b ON a.name < b.name
"""
