"""Invoicing reports: sales per client, open balances, unpaid invoices,
quantified comparisons between invoices, and payment reports.

Each report is a function ``(spark, data_dir) -> DataFrame`` over the Parquet
tables in ``data_dir``.  A ``*_SQL`` constant next to a report states the same
result in plain SQL over tables registered under their own names; the test
suite runs it in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import running_totals
from ledgerline.operators.subqueries import compare_all, compare_scalar, compare_some, semi_join
from ledgerline.operators.views import WritableView
from ledgerline.sources.tables import INVOICES_SCHEMA, read_table, read_typed, table_path

# ---------------------------------------------------------------------------
# Sales per client: the saved view every later sales report builds on.


def sales_by_client_frame(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Total invoiced amount per client that exists, with the client's name.

    Invoices are summed per client before the join, so the join sees one row
    per client and a client with a large share of all invoices is collapsed
    by the map-side partial aggregate instead of skewing a join partition.
    """
    totals = (invoices.groupBy("client_id")
              .agg(F.sum("invoice_total").alias("total_sales")))
    names = customers.select(
        F.col("customer_id").alias("client_id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"))
    return totals.join(names, "client_id").select("client_id", "name", "total_sales")


def sales_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create (or replace) the session view ``sales_by_client`` and read it."""
    frame = sales_by_client_frame(read_table(spark, data_dir, "customers"),
                                  read_table(spark, data_dir, "invoices"))
    frame.createOrReplaceTempView("sales_by_client")
    return spark.table("sales_by_client")


def write_sales_totals(invoices: DataFrame, table: str) -> None:
    """Store the sales of every client at ``table``, to be kept current by ``refresh_sales``."""
    running_totals.start_totals(invoices, "client_id", "invoice_total", table)


def refresh_sales(spark: SparkSession, data_dir: str, table: str, changes: DataFrame) -> DataFrame:
    """Bring stored sales up to date with changed invoices and return ``sales_by_client`` from them.

    Invoices that did not change are not read.  ``changes`` is shaped as
    ``running_totals.apply_changes`` says; delivering it again changes nothing.
    """
    running_totals.apply_changes(changes, table)
    totals = running_totals.read_totals(spark, table).select(
        F.col("key").alias("client_id"), F.col("total").cast("decimal(19,2)").alias("total_sales"))
    names = read_table(spark, data_dir, "customers").select(
        F.col("customer_id").alias("client_id"), F.concat("first_name", F.lit(" "), "last_name").alias("name"))
    return totals.join(names, "client_id").select("client_id", "name", "total_sales")


SALES_BY_CLIENT_SQL = """
SELECT c.customer_id AS client_id, c.first_name || ' ' || c.last_name AS name,
       SUM(i.invoice_total) AS total_sales
FROM invoices i JOIN customers c ON i.client_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
"""


def top_clients_by_sales(spark: SparkSession, data_dir: str,
                         threshold: Decimal = Decimal("500.00")) -> DataFrame:
    """Clients whose total sales exceed ``threshold``, largest first.

    Reads the ``sales_by_client`` view; ties are broken by client id so the
    order is total.
    """
    view = sales_by_client(spark, data_dir)
    return (view.filter(F.col("total_sales") > F.lit(threshold))
            .orderBy(F.desc("total_sales"), F.asc("client_id")))


TOP_CLIENTS_BY_SALES_SQL = f"""
SELECT * FROM ({SALES_BY_CLIENT_SQL}) s WHERE total_sales > 500
ORDER BY total_sales DESC, client_id ASC
"""


def client_sales_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` clients with the most and the ``k`` with the least sales.

    Each side is a sorted limit, which Spark runs as a per-partition top-k
    followed by one small merge, never a global sort.
    """
    view = sales_by_client(spark, data_dir)

    def side(label: str, order) -> DataFrame:
        top = view.orderBy(order, F.asc("client_id")).limit(k)
        rank = Window.orderBy(order, F.asc("client_id"))
        return top.select(F.lit(label).alias("side"),
                          F.row_number().over(rank).cast("int").alias("sales_rank"),
                          "client_id", "name", "total_sales")

    return side("most", F.desc("total_sales")).unionByName(side("least", F.asc("total_sales")))


CLIENT_SALES_TOP_K_SQL = f"""
WITH s AS ({SALES_BY_CLIENT_SQL}),
r AS (SELECT 'most' AS side, row_number() OVER (ORDER BY total_sales DESC, client_id) AS sales_rank,
             client_id, name, total_sales FROM s
      UNION ALL
      SELECT 'least', row_number() OVER (ORDER BY total_sales ASC, client_id), client_id, name, total_sales
      FROM s)
SELECT side, CAST(sales_rank AS INTEGER) AS sales_rank, client_id, name, total_sales
FROM r WHERE sales_rank <= 10
"""

# ---------------------------------------------------------------------------
# Open balances: the invoices_with_balance view.

INVOICES_WITH_BALANCE_COLUMNS = ["invoice_id", "number", "client_id", "invoice_total",
                                 "payment_total", "balance", "invoice_date", "due_date",
                                 "payment_date"]


def balance_view(invoices: DataFrame) -> WritableView:
    """The open-balance view over ``invoices`` as an updatable view."""
    return WritableView(
        invoices,
        predicate=F.col("balance") > 0,
        derived={"balance": F.col("invoice_total") - F.col("payment_total")},
        key="invoice_id",
        columns=INVOICES_WITH_BALANCE_COLUMNS)


def invoices_with_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices with a positive balance, saved as the view ``invoices_with_balance``."""
    return balance_view(read_table(spark, data_dir, "invoices")).create("invoices_with_balance")


INVOICES_WITH_BALANCE_SQL = """
SELECT invoice_id, number, client_id, invoice_total, payment_total,
       invoice_total - payment_total AS balance, invoice_date, due_date, payment_date
FROM invoices WHERE invoice_total - payment_total > 0
"""

# ---------------------------------------------------------------------------
# Summary statistics and unpaid invoices.


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremes, average, count and exact total over all invoices, in one pass."""
    inv = read_table(spark, data_dir, "invoices")
    total = F.sum("invoice_total")
    return inv.agg(F.max("invoice_total").alias("highest"),
                   F.min("invoice_total").alias("lowest"),
                   (total.cast("double") / F.count(F.lit(1))).alias("average_total"),
                   F.count(F.lit(1)).alias("invoice_count"),
                   total.alias("total_sum"))


INVOICE_SUMMARY_SQL = """
SELECT max(invoice_total) AS highest, min(invoice_total) AS lowest,
       CAST(sum(invoice_total) AS DOUBLE) / count(*) AS average_total,
       count(*) AS invoice_count, sum(invoice_total) AS total_sum
FROM invoices
"""


def _unpaid(inv: DataFrame) -> DataFrame:
    return inv.filter(F.col("payment_total") == 0)


def unpaid_invoices_for_client(spark: SparkSession, data_dir: str, client_id: int = 3) -> DataFrame:
    """Count and total of one client's unpaid invoices, also published as the
    session variables ``invoices_count`` and ``invoices_total`` for later SQL."""
    inv = read_table(spark, data_dir, "invoices")
    result = (_unpaid(inv).filter(F.col("client_id") == F.lit(client_id))
              .agg(F.count(F.lit(1)).alias("invoices_count"),
                   F.sum("invoice_total").alias("invoices_total")))
    result.createOrReplaceTempView("_unpaid_for_client")
    spark.sql("DECLARE OR REPLACE VARIABLE invoices_count BIGINT")
    spark.sql("DECLARE OR REPLACE VARIABLE invoices_total DECIMAL(19,2)")
    spark.sql("SET VAR (invoices_count, invoices_total) = "
              "(SELECT invoices_count, invoices_total FROM _unpaid_for_client)")
    return spark.sql("SELECT invoices_count, invoices_total")


UNPAID_INVOICES_FOR_CLIENT_SQL = """
SELECT count(*) AS invoices_count, sum(invoice_total) AS invoices_total
FROM invoices WHERE client_id = 3 AND payment_total = 0
"""


def unpaid_invoices_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpaid invoice count and total for every client id found in invoices."""
    inv = read_table(spark, data_dir, "invoices")
    unpaid = F.col("payment_total") == 0
    return inv.groupBy("client_id").agg(
        F.count_if(unpaid).alias("invoices_count"),
        F.sum(F.when(unpaid, F.col("invoice_total"))).alias("invoices_total"))


UNPAID_INVOICES_BY_CLIENT_SQL = """
SELECT client_id, count(*) FILTER (WHERE payment_total = 0) AS invoices_count,
       sum(invoice_total) FILTER (WHERE payment_total = 0) AS invoices_total
FROM invoices GROUP BY client_id
"""

# ---------------------------------------------------------------------------
# Comparisons with another client's invoices.


def _client_invoices(inv: DataFrame, client_id: int) -> DataFrame:
    return inv.filter(F.col("client_id") == F.lit(client_id)).select("invoice_total")


def invoices_above_client_max(spark: SparkSession, data_dir: str, client_id: int = 3) -> DataFrame:
    """Invoices larger than the largest invoice of ``client_id`` (none if it has none)."""
    inv = read_table(spark, data_dir, "invoices")
    cond = compare_scalar(F.col("invoice_total"), _client_invoices(inv, client_id),
                          "invoice_total", "max", ">")
    return inv.filter(cond).select("invoice_id", "client_id", "invoice_total")


INVOICES_ABOVE_CLIENT_MAX_SQL = """
SELECT invoice_id, client_id, invoice_total FROM invoices
WHERE invoice_total > (SELECT max(invoice_total) FROM invoices WHERE client_id = 3)
"""


def invoices_above_all(spark: SparkSession, data_dir: str, client_id: int = 3) -> DataFrame:
    """Invoices larger than every invoice of ``client_id`` (all of them if it has none)."""
    inv = read_table(spark, data_dir, "invoices")
    cond = compare_all(F.col("invoice_total"), _client_invoices(inv, client_id), "invoice_total", ">")
    return inv.filter(cond).select("invoice_id", "client_id", "invoice_total")


INVOICES_ABOVE_ALL_SQL = """
SELECT invoice_id, client_id, invoice_total FROM invoices
WHERE invoice_total > ALL (SELECT invoice_total FROM invoices WHERE client_id = 3)
"""


def invoices_above_some(spark: SparkSession, data_dir: str, client_id: int = 3) -> DataFrame:
    """Invoices larger than at least one invoice of ``client_id``."""
    inv = read_table(spark, data_dir, "invoices")
    cond = compare_some(F.col("invoice_total"), _client_invoices(inv, client_id), "invoice_total", ">")
    return inv.filter(cond).select("invoice_id", "client_id", "invoice_total")


INVOICES_ABOVE_SOME_SQL = """
SELECT invoice_id, client_id, invoice_total FROM invoices
WHERE invoice_total > ANY (SELECT invoice_total FROM invoices WHERE client_id = 3)
"""


def clients_with_two_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose id is IN the clients having at least two invoices."""
    customers = read_table(spark, data_dir, "customers")
    repeat = (read_table(spark, data_dir, "invoices").groupBy("client_id").count()
              .filter(F.col("count") >= 2))
    return semi_join(customers, "customer_id", repeat, "client_id")


CLIENTS_WITH_TWO_INVOICES_SQL = """
SELECT * FROM customers WHERE customer_id IN
  (SELECT client_id FROM invoices GROUP BY client_id HAVING count(*) >= 2)
"""


def customers_with_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers for which at least one invoice exists (a correlated EXISTS)."""
    customers = read_table(spark, data_dir, "customers")
    return semi_join(customers, "customer_id", read_table(spark, data_dir, "invoices"), "client_id")


CUSTOMERS_WITH_INVOICES_SQL = """
SELECT * FROM customers c WHERE EXISTS (SELECT 1 FROM invoices i WHERE i.client_id = c.customer_id)
"""

# ---------------------------------------------------------------------------
# Payments against invoices.


def reconcile_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose stored paid total differs from the sum of their payments.

    Payments are summed per invoice first (partial aggregation collapses hot
    invoices), then joined to invoices on the unique invoice id.
    """
    inv = read_table(spark, data_dir, "invoices")
    sums = (read_table(spark, data_dir, "payments").groupBy("invoice_id")
            .agg(F.sum(F.coalesce(F.col("amount"), F.lit(Decimal("0.00")))).alias("_sum")))
    joined = inv.join(sums, "invoice_id", "left")
    payments_sum = F.coalesce(F.col("_sum"), F.lit(Decimal("0.00"))).cast("decimal(19,2)")
    return (joined.select("invoice_id", "client_id", "payment_total",
                          payments_sum.alias("payments_sum"))
            .filter(F.col("payment_total") != F.col("payments_sum"))
            .withColumn("difference",
                        (F.col("payment_total") - F.col("payments_sum")).cast("decimal(20,2)")))


RECONCILE_INVOICE_TOTALS_SQL = """
WITH s AS (SELECT invoice_id, sum(coalesce(amount, 0)) AS paid FROM payments GROUP BY invoice_id)
SELECT i.invoice_id, i.client_id, i.payment_total, coalesce(s.paid, 0) AS payments_sum,
       i.payment_total - coalesce(s.paid, 0) AS difference
FROM invoices i LEFT JOIN s ON s.invoice_id = i.invoice_id
WHERE i.payment_total <> coalesce(s.paid, 0)
"""


def payments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with the client's name and the invoice number (a fact table joined
    to two dimensions on their unique keys)."""
    pay = read_table(spark, data_dir, "payments")
    cust = read_table(spark, data_dir, "customers").select(
        F.col("customer_id").alias("client_id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("client_name"))
    inv = read_table(spark, data_dir, "invoices").select(
        "invoice_id", F.col("number").alias("invoice_number"))
    return (pay.join(cust, "client_id").join(inv, "invoice_id")
            .select("payment_id", "date", "amount", "client_name", "invoice_number",
                    "payment_method"))


PAYMENTS_REPORT_SQL = """
SELECT p.payment_id, p.date, p.amount, c.first_name || ' ' || c.last_name AS client_name,
       i.number AS invoice_number, p.payment_method
FROM payments p JOIN customers c ON p.client_id = c.customer_id
JOIN invoices i ON p.invoice_id = i.invoice_id
"""


def payments_matching_invoice_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments joined to their invoice on both invoice and client id."""
    pay = read_table(spark, data_dir, "payments")
    inv = read_table(spark, data_dir, "invoices").select("invoice_id", "client_id", "invoice_total")
    return (pay.join(inv, ["invoice_id", "client_id"])
            .select("payment_id", "invoice_id", "client_id", "amount", "invoice_total"))


PAYMENTS_MATCHING_INVOICE_CLIENT_SQL = """
SELECT p.payment_id, p.invoice_id, p.client_id, p.amount, i.invoice_total
FROM payments p JOIN invoices i ON p.invoice_id = i.invoice_id AND p.client_id = i.client_id
"""

# ---------------------------------------------------------------------------
# Typed read.


def read_invoices_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice, read under the declared invoice schema (no silent casts)."""
    return read_typed(spark, table_path(data_dir, "invoices"), INVOICES_SCHEMA)


READ_INVOICES_TYPED_SQL = "SELECT * FROM invoices"

# ---------------------------------------------------------------------------
# Reports built on the open-balance view and on payments.

AGING_AS_OF = dt.date(2024, 12, 31)

# Aging buckets of an open balance: (label, last day past due in the bucket).
AGING_BUCKETS = [("current", 0), ("1-30", 30), ("31-60", 60), ("61-90", 90)]
AGING_LAST = "over 90"


def aging_bucket(days_past_due):
    """The aging label of an open invoice from its days past due."""
    expr = None
    for label, last in AGING_BUCKETS:
        expr = F.when(days_past_due <= last, label) if expr is None else expr.when(days_past_due <= last, label)
    return expr.otherwise(AGING_LAST)


def invoice_aging_report(spark: SparkSession, data_dir: str, as_of: dt.date = AGING_AS_OF) -> DataFrame:
    """Open balances per client and aging bucket (days past due on ``as_of``).

    Reads the open-balance view; counts and sums per (client, bucket) are
    partial aggregates, so a client with many open invoices is combined on
    every task before the shuffle.
    """
    view = invoices_with_balance(spark, data_dir)
    days = F.datediff(F.lit(as_of), F.col("due_date"))
    return (view.withColumn("bucket", aging_bucket(days))
            .groupBy("client_id", "bucket")
            .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum("balance").alias("balance_total")))


INVOICE_AGING_REPORT_SQL = """
SELECT client_id,
       CASE WHEN DATE '2024-12-31' - due_date <= 0 THEN 'current'
            WHEN DATE '2024-12-31' - due_date <= 30 THEN '1-30'
            WHEN DATE '2024-12-31' - due_date <= 60 THEN '31-60'
            WHEN DATE '2024-12-31' - due_date <= 90 THEN '61-90' ELSE 'over 90' END AS bucket,
       count(*) AS invoice_count, sum(invoice_total - payment_total) AS balance_total
FROM invoices WHERE invoice_total - payment_total > 0
GROUP BY ALL
"""

# Payment method codes and their names; any other code is reported as unknown.
PAYMENT_METHOD_NAMES = {1: "Card", 2: "Cash", 3: "Transfer"}
UNKNOWN_METHOD = "Unknown"


def payment_method_name(code_col: str = "payment_method"):
    code = F.col(code_col)
    expr = None
    for value, name in PAYMENT_METHOD_NAMES.items():
        expr = F.when(code == value, name) if expr is None else expr.when(code == value, name)
    return expr.otherwise(UNKNOWN_METHOD)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per month and payment method: count, exact total, and how many
    lack an amount.  Method names come from a fixed code list, so no join is
    needed; unknown codes are kept under their own name."""
    pay = read_table(spark, data_dir, "payments")
    return (pay.groupBy(F.trunc("date", "month").alias("month"),
                        payment_method_name().alias("method"))
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum("amount").alias("amount_total"),
                 F.count_if(F.col("amount").isNull()).alias("missing_amounts")))


PAYMENT_METHOD_MIX_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       CASE payment_method WHEN 1 THEN 'Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'Transfer' ELSE 'Unknown' END
         AS method,
       count(*) AS payment_count, sum(amount) AS amount_total,
       count(*) FILTER (WHERE amount IS NULL) AS missing_amounts
FROM payments GROUP BY ALL
"""


def invoice_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each invoice's payments first covered it, and how late that was.

    Payments are summed per invoice and day first, so payments of one day count
    together and an invoice's running total has one step a day.
    """
    invoices = read_table(spark, data_dir, "invoices").select("invoice_id", "client_id", "invoice_total", "due_date")
    daily = (read_table(spark, data_dir, "payments").filter("date IS NOT NULL").groupBy("invoice_id", "date")
             .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("paid")))
    so_far = F.sum("paid").over(Window.partitionBy("invoice_id").orderBy("date"))
    covered = (daily.withColumn("so_far", so_far).join(invoices.select("invoice_id", "invoice_total"), "invoice_id")
               .filter(F.col("so_far") >= F.col("invoice_total")).groupBy("invoice_id").agg(F.min("date").alias("settled_on")))
    return invoices.join(covered, "invoice_id", "left").withColumn("days_late", F.date_diff("settled_on", "due_date"))


INVOICE_SETTLEMENT_SQL = """
WITH daily AS (SELECT invoice_id, date, coalesce(sum(amount), 0) AS paid FROM payments GROUP BY ALL),
running AS (SELECT invoice_id, date, sum(paid) OVER (PARTITION BY invoice_id ORDER BY date) AS so_far FROM daily),
settled AS (SELECT i.invoice_id, min(r.date) AS settled_on FROM invoices i JOIN running r USING (invoice_id)
            WHERE so_far >= invoice_total GROUP BY ALL)
SELECT invoice_id, client_id, invoice_total, due_date, settled_on, date_diff('day', due_date, settled_on) AS days_late
FROM invoices LEFT JOIN settled USING (invoice_id)
"""
