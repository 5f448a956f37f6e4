"""Further reports and jobs on order lines, clients and staff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import dates, text
from ledgerline.operators.baskets import bought_together
from ledgerline.operators.totals import running_total
from ledgerline.plans.store import drop_client_functions, register_client_functions
from ledgerline.session import new_output_dir
from ledgerline.sources.sinks import stage, write_table
from ledgerline.sources.tables import read_table


def order_lines_with_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its notes, a left join on the two shared column names."""
    items, notes = read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "order_item_notes")
    return items.join(notes, ["order_id", "product_id"], "left")


ORDER_LINES_WITH_NOTES_SQL = "SELECT * FROM order_items LEFT JOIN order_item_notes USING (order_id, product_id)"


def order_lines_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines sold at the catalogue price: the natural join of lines and products."""
    items, products = read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "products")
    shared = [name for name in products.columns if name in items.columns]
    return items.join(products, shared).select("product_id", "unit_price", "order_id", "quantity", "name",
                                               "quantity_in_stock")


ORDER_LINES_AT_LIST_PRICE_SQL = """
SELECT product_id, unit_price, order_id, quantity, name, quantity_in_stock FROM order_items NATURAL JOIN products
"""


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and revenue of every product, sold or not.

    Lines are summed per product before the right join, so a popular product
    reaches it as one row.
    """
    sums = read_table(spark, data_dir, "order_items").groupBy("product_id").agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("units_sold"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    products = read_table(spark, data_dir, "products").select("product_id", "name")
    return sums.join(products, "product_id", "right").select(
        "product_id", "name", F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("units_sold", F.lit(0)).alias("units_sold"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(30,2)").alias("revenue"))


PRODUCT_SALES_SQL = """
SELECT p.product_id, p.name, count(i.product_id), coalesce(sum(i.quantity), 0),
       coalesce(sum(i.quantity * i.unit_price), 0)
FROM order_items i RIGHT JOIN products p ON i.product_id = p.product_id GROUP BY p.product_id, p.name
"""


def customer_name_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last names trimmed on one side, and slices that are safe at any position."""
    name = F.col("last_name")
    return read_table(spark, data_dir, "customers").select(
        "customer_id", F.ltrim(name).alias("left_trimmed"), F.rtrim(name).alias("right_trimmed"),
        text.slice_from(name, 4).alias("from_4"), text.slice_from(name, 4, 6).alias("from_4_len_6"),
        text.slice_from(name, 0).alias("from_0"), text.slice_from(name, -5, 4).alias("back_5_len_4"))


CUSTOMER_NAME_SLICES_SQL = """
SELECT customer_id, ltrim(last_name, ' '), rtrim(last_name, ' '), substr(last_name, 4), substr(last_name, 4, 6), '',
       CASE WHEN length(last_name) >= 5 THEN substr(last_name, length(last_name) - 4, 4) ELSE '' END
FROM customers
"""


def client_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clients, marked if the function for one state returns them too; both are
    called by name as SQL table functions."""
    drop_client_functions(spark)
    register_client_functions(spark, read_table(spark, data_dir, "customers"))
    return spark.sql("""
        SELECT c.*, s.customer_id IS NOT NULL AS in_state FROM get_clients() c
        LEFT JOIN (SELECT DISTINCT customer_id FROM get_clients_by_state('CA')) s ON c.customer_id = s.customer_id""")


CLIENT_FUNCTIONS_SQL = r"""
SELECT *, coalesce(upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) = 'CA', false) FROM customers
"""


def open_order_snapshot(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime | None = dt.datetime(2025, 1, 1, 13, 30, 5)) -> DataFrame:
    """Open orders stamped with the run's time; without ``as_of`` the clock is read once, in UTC."""
    now = dates.clock(as_of or dt.datetime.now(dt.timezone.utc))
    return read_table(spark, data_dir, "store_orders").filter("status = 1").select(
        "order_id", now["now"].alias("run_at"), now["current_date"].alias("run_date"),
        now["current_time"].alias("run_time"), F.datediff(now["current_date"], "order_date").alias("days_open"))


OPEN_ORDER_SNAPSHOT_SQL = """
SELECT order_id, TIMESTAMP '2025-01-01 13:30:05', DATE '2025-01-01', '13:30:05', DATE '2025-01-01' - order_date
FROM store_orders WHERE status = 1
"""


def employees_paid_above_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees who earn more than their manager: a comma join with its condition in WHERE."""
    return spark.sql("""
        SELECT e.employee_id, e.salary, m.employee_id AS manager_id, m.salary AS manager_salary
        FROM {staff} e, {staff} m WHERE e.reports_to = m.employee_id AND e.salary > m.salary""",
                     staff=read_table(spark, data_dir, "employees"))


EMPLOYEES_PAID_ABOVE_MANAGER_SQL = """
SELECT e.employee_id, e.salary, m.employee_id, m.salary FROM employees e, employees m
WHERE e.reports_to = m.employee_id AND e.salary > m.salary
"""


def client_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each client was invoiced, paid and owed, month by month.

    Both tables are summed per client and month first; the running balance then
    orders one row per month of a client.
    """
    nothing = F.lit(0).cast("decimal(9,2)")

    def entries(table: str, day: str, invoiced: Column, received: Column) -> DataFrame:
        return read_table(spark, data_dir, table).select(
            "client_id", F.trunc(day, "month").alias("month"), invoiced.alias("invoiced"), received.alias("received"))

    both = entries("invoices", "invoice_date", F.col("invoice_total"), nothing).unionByName(
        entries("payments", "date", nothing, F.coalesce("amount", nothing)))
    months = both.groupBy("client_id", "month").agg(
        F.sum("invoiced").cast("decimal(19,2)").alias("invoiced"),
        F.sum("received").cast("decimal(19,2)").alias("received"))
    months = stage(months.withColumns({"change": F.col("invoiced") - F.col("received"), "year": F.year("month")}),
                   "statement_months")
    opened = running_total(months, "client_id", "year", ["month"], "change", "opening")
    opening = F.col("opening").cast("decimal(20,2)")
    return opened.select("client_id", "month", opening.alias("opening_balance"), "invoiced", "received",
                         (opening + F.col("change")).cast("decimal(20,2)").alias("closing_balance"))


CLIENT_MONTHLY_STATEMENT_SQL = """
WITH m AS (
  SELECT client_id, month, sum(i) AS i, sum(r) AS r FROM (
    SELECT client_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, invoice_total AS i, 0 AS r FROM invoices
    UNION ALL
    SELECT client_id, CAST(date_trunc('month', date) AS DATE), 0, coalesce(amount, 0) FROM payments)
  GROUP BY client_id, month)
SELECT client_id, month, sum(i - r) OVER w - (i - r), i, r, sum(i - r) OVER w
FROM m WINDOW w AS (PARTITION BY client_id ORDER BY month)
"""


def restore_order_item_key(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Order lines under a unique (order, product) key.

    Equal lines count as one.  If different versions of a key remain, all go to
    ``out/quarantine`` and none to ``out/order_items``, which is returned.
    """
    out = out or new_output_dir(spark, "order_item_key")
    lines = stage(read_table(spark, data_dir, "order_items").distinct(), "order_item_versions")
    versions = lines.groupBy("order_id", "product_id").count()
    disputed = versions.filter("count > 1").select("order_id", "product_id")
    write_table(lines.join(disputed, ["order_id", "product_id"], "left_semi"), f"{out}/quarantine")
    return write_table(lines.join(disputed, ["order_id", "product_id"], "left_anti"), f"{out}/order_items")


RESTORE_ORDER_ITEM_KEY_SQL = """
SELECT order_id, product_id, any_value(quantity), any_value(unit_price) FROM (SELECT DISTINCT * FROM order_items)
GROUP BY order_id, product_id HAVING count(*) = 1
"""


def allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each product's stock to its open orders, oldest first.

    The earlier requests of a product are a running total cut by order date, so
    a product that most orders ask for is not summed in one task.
    """
    orders = read_table(spark, data_dir, "store_orders").filter("status = 1").select("order_id", "order_date")
    lines = read_table(spark, data_dir, "order_items").groupBy("order_id", "product_id").agg(
        F.sum(F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))).alias("requested")).filter("requested > 0")
    requests = stage(lines.join(orders, "order_id"), "stock_requests")
    earlier = running_total(requests, "product_id", "order_date", ["order_id"], "requested", "earlier")
    stock = stage(read_table(spark, data_dir, "products").select("product_id", "quantity_in_stock"), "stock")
    left = F.greatest(F.coalesce("quantity_in_stock", F.lit(0)) - F.col("earlier"), F.lit(0))
    return earlier.join(stock, "product_id", "left").select(
        "order_id", "product_id", "requested", F.least("requested", left).cast("bigint").alias("allocated"))


ALLOCATE_STOCK_SQL = """
WITH r AS (
  SELECT o.order_id, o.order_date, i.product_id, sum(greatest(coalesce(i.quantity, 0), 0)) AS requested
  FROM order_items i JOIN store_orders o ON i.order_id = o.order_id WHERE o.status = 1
  GROUP BY ALL HAVING requested > 0)
SELECT r.order_id, r.product_id, requested,
       least(requested, greatest(greatest(coalesce(p.quantity_in_stock, 0), 0)
         - (sum(requested) OVER (PARTITION BY r.product_id ORDER BY order_date, r.order_id) - requested), 0))
FROM r LEFT JOIN products p ON r.product_id = p.product_id
"""


def products_bought_together(spark: SparkSession, data_dir: str, take: int = 5) -> DataFrame:
    """The ``take`` products most often bought on the same orders as each product."""
    best = bought_together(read_table(spark, data_dir, "order_items"), "order_id", "product_id", take)
    return best.select(F.col("item").alias("product_id"), "partner_rank", F.col("partner").alias("other_product_id"),
                       F.col("together").alias("orders_together"), F.col("baskets").alias("product_orders"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM order_items),
pairs AS (
  SELECT a.product_id, b.product_id AS other, count(*) AS together
  FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, other) AS place FROM pairs)
SELECT r.product_id, place, other, together, (SELECT count(*) FROM l WHERE l.product_id = r.product_id)
FROM ranked r WHERE place <= 5
"""
