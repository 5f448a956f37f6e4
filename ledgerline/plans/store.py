"""Store reports: customers, orders, order lines, products and shippers.

Each report is a function ``(spark, data_dir) -> DataFrame`` over the Parquet
tables in ``data_dir``.  A ``*_SQL`` constant next to a report states the
same result in plain SQL; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import dates, text
from ledgerline.operators.joins import left_join_many
from ledgerline.operators.sequence import page
from ledgerline.operators.subqueries import lookup_scalar, not_in
from ledgerline.session import shared_dir
from ledgerline.sources.bucketed import bucket_count, read_bucketed
from ledgerline.sources.tables import read_table, register_in_namespace, table_path

# The status codes of store orders and their names.
ORDER_STATUS_NAMES = {1: "Open", 2: "In transit", 3: "Fulfilled"}

# SQL for "state trimmed, ignoring case"; DuckDB and Spark agree on it.
_STATE_SQL = "upper(regexp_replace(state, '^\\s+|\\s+$', '', 'g'))"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------------------
# Projections and filters.


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the exact line total, a 10% raised price and a constant label."""
    items = _t(spark, data_dir, "order_items")
    return items.select(
        "order_id", "product_id", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(20,2)").alias("total_price"),
        (F.col("unit_price") * F.lit(Decimal("1.1"))).alias("raised_price"),
        F.lit("line").alias("label"))


ORDER_ITEM_TOTALS_SQL = """
SELECT order_id, product_id, quantity, unit_price, quantity * unit_price AS total_price,
       unit_price * 1.1 AS raised_price, 'line' AS label
FROM order_items
"""


def distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored state value, NULL included once."""
    return _t(spark, data_dir, "customers").select("state").distinct()


DISTINCT_STATES_SQL = "SELECT DISTINCT state FROM customers"


def customers_compound_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """(born after 1990-01-01 OR (over 2000 points AND in VA)) AND NOT 100..300 points."""
    c = _t(spark, data_dir, "customers")
    cond = ((F.col("birth_date") > F.lit(dt.date(1990, 1, 1)))
            | ((F.col("points") > 2000) & text.code_equals("state", "VA"))) \
        & ~F.col("points").between(100, 300)
    return c.filter(cond)


CUSTOMERS_COMPOUND_FILTER_SQL = f"""
SELECT * FROM customers
WHERE (birth_date > DATE '1990-01-01' OR points > 2000 AND {_STATE_SQL} = 'VA')
  AND NOT (points BETWEEN 100 AND 300)
"""


def orders_in_date_range(spark: SparkSession, data_dir: str, lo: dt.date = dt.date(2024, 1, 1),
                         hi: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Orders with ``lo <= order_date < hi``; both bounds reach the Parquet scan."""
    o = _t(spark, data_dir, "store_orders")
    return o.filter((F.col("order_date") >= F.lit(lo)) & (F.col("order_date") < F.lit(hi)))


ORDERS_IN_DATE_RANGE_SQL = """
SELECT * FROM store_orders WHERE order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01'
"""


def order_lines_above_value(spark: SparkSession, data_dir: str, order_id: int = 6,
                            value: Decimal = Decimal("30")) -> DataFrame:
    """Lines of one order whose quantity times price exceeds ``value``."""
    items = _t(spark, data_dir, "order_items")
    return items.filter((F.col("order_id") == F.lit(order_id))
                        & (F.col("quantity") * F.col("unit_price") > F.lit(value)))


ORDER_LINES_ABOVE_VALUE_SQL = """
SELECT * FROM order_items WHERE order_id = 6 AND quantity * unit_price > 30
"""


def customers_in_states(spark: SparkSession, data_dir: str,
                        states: tuple[str, ...] = ("VA", "FL", "GA")) -> DataFrame:
    """Each customer with a known state, flagged as in or not in ``states``."""
    c = _t(spark, data_dir, "customers")
    member = text.code_in("state", list(states))
    return (c.select("customer_id", "state", member.alias("member"))
            .filter(F.col("member").isNotNull()))


CUSTOMERS_IN_STATES_SQL = f"""
SELECT customer_id, state, {_STATE_SQL} IN ('VA', 'FL', 'GA') AS member
FROM customers WHERE state IS NOT NULL
"""


def customers_name_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last names matching LIKE patterns for a prefix, a substring and a fixed width."""
    c = _t(spark, data_dir, "customers")
    flags = {"p_prefix": text.like_ci("last_name", "b%"),
             "p_contains": text.like_ci("last_name", "%ar%"),
             "p_width": text.like_ci("last_name", "_____y")}
    out = c.select("customer_id", "last_name", *[v.alias(k) for k, v in flags.items()])
    return out.filter(reduce(lambda a, b: a | b, [F.col(k) for k in flags]))


CUSTOMERS_NAME_LIKE_SQL = """
SELECT * FROM (
  SELECT customer_id, last_name, last_name ILIKE 'b%' AS p_prefix,
         last_name ILIKE '%ar%' AS p_contains, last_name ILIKE '_____y' AS p_width
  FROM customers) WHERE p_prefix OR p_contains OR p_width
"""

# Regular expressions of the last-name search: anchors, alternation, classes, ranges.
NAME_PATTERNS = {"r_start": "^ka", "r_end": "ar$", "r_alt": "mo|zen|tor",
                 "r_class": "[gim]e", "r_range": "[a-h]an"}


def customers_name_regexp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last names matching regular expressions, ignoring case."""
    c = _t(spark, data_dir, "customers")
    out = c.select("customer_id", "last_name",
                   *[text.regexp_ci("last_name", p).alias(k) for k, p in NAME_PATTERNS.items()])
    return out.filter(reduce(lambda a, b: a | b, [F.col(k) for k in NAME_PATTERNS]))


CUSTOMERS_NAME_REGEXP_SQL = "SELECT * FROM (SELECT customer_id, last_name, " + ", ".join(
    f"regexp_matches(last_name, '{p}', 'i') AS {k}" for k, p in NAME_PATTERNS.items()
) + " FROM customers) WHERE " + " OR ".join(NAME_PATTERNS)


def customers_without_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose phone IS NULL (an empty string is a value)."""
    return _t(spark, data_dir, "customers").filter(F.col("phone").isNull())


CUSTOMERS_WITHOUT_PHONE_SQL = "SELECT * FROM customers WHERE phone IS NULL"


def orders_not_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with no shipper yet."""
    return _t(spark, data_dir, "store_orders").filter(F.col("shipper_id").isNull())


ORDERS_NOT_SHIPPED_SQL = "SELECT * FROM store_orders WHERE shipper_id IS NULL"

# ---------------------------------------------------------------------------
# Grouping, sorting, paging and unions.


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer id, and whether the customer bought at least twice."""
    counts = _t(spark, data_dir, "store_orders").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"))
    return counts.withColumn("repeat_buyer", F.col("order_count") >= 2)


ORDERS_PER_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS order_count, count(*) >= 2 AS repeat_buyer
FROM store_orders GROUP BY customer_id
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct states, last names and first letters of last names, in one pass."""
    c = _t(spark, data_dir, "customers")
    return c.agg(F.count_distinct("state").alias("distinct_states"),
                 F.count_distinct("last_name").alias("distinct_last_names"),
                 F.count_distinct(F.left("last_name", F.lit(1))).alias("distinct_prefixes"))


DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT state) AS distinct_states, count(DISTINCT last_name) AS distinct_last_names,
       count(DISTINCT left(last_name, 1)) AS distinct_prefixes
FROM customers
"""


def sorted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers by normalised state descending (NULL last), lower-cased first
    name ascending, then customer id."""
    c = _t(spark, data_dir, "customers")
    return c.orderBy(text.normalized_code("state").desc_nulls_last(),
                     F.lower("first_name").asc(), F.col("customer_id").asc())


SORTED_CUSTOMERS_SQL = f"""
SELECT * FROM customers
ORDER BY {_STATE_SQL} DESC NULLS LAST, lower(first_name) ASC, customer_id ASC
"""


def customers_page(spark: SparkSession, data_dir: str, skip: int = 6, take: int = 3) -> DataFrame:
    """One page of customers in customer id order: skip ``skip`` rows, return
    ``take``; each task keeps only the rows up to the page's end."""
    return page(_t(spark, data_dir, "customers"), "customer_id", skip, take)


CUSTOMERS_PAGE_SQL = "SELECT * FROM customers ORDER BY customer_id LIMIT 3 OFFSET 6"


def orders_labelled_union(spark: SparkSession, data_dir: str,
                          cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Orders labelled Active (on or after ``cutoff``) or Archived, duplicates removed."""
    o = _t(spark, data_dir, "store_orders").select("order_id", "order_date")
    label = F.when(F.col("order_date") >= F.lit(cutoff), "Active").otherwise("Archived")
    return o.filter(F.col("order_date").isNotNull()).withColumn("label", label).distinct()


ORDERS_LABELLED_UNION_SQL = """
SELECT order_id, order_date, 'Active' AS label FROM store_orders WHERE order_date >= DATE '2024-01-01'
UNION
SELECT order_id, order_date, 'Archived' FROM store_orders WHERE order_date < DATE '2024-01-01'
"""


def customers_ca_or_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in CA or with more than 1000 points, merged from two filters."""
    c = _t(spark, data_dir, "customers").select("customer_id", "state", "points")
    return c.filter(text.code_equals("state", "CA") | (F.col("points") > 1000)).distinct()


CUSTOMERS_CA_OR_POINTS_SQL = f"""
SELECT customer_id, state, points FROM customers WHERE {_STATE_SQL} = 'CA'
UNION
SELECT customer_id, state, points FROM customers WHERE points > 1000
"""

# ---------------------------------------------------------------------------
# Scalar functions.


def product_price_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices rounded (halves away from zero), ceiling, floor and absolute value."""
    p = _t(spark, data_dir, "products")
    price = F.col("unit_price")
    return p.select("product_id", "unit_price",
                    F.round(price, 0).alias("round0"), F.round(price, 1).alias("round1"),
                    F.ceil(price).alias("ceiling_price"), F.floor(price).alias("floor_price"),
                    F.abs(price).alias("abs_price"))


PRODUCT_PRICE_ROUNDING_SQL = """
SELECT product_id, unit_price, round(unit_price, 0) AS round0, round(unit_price, 1) AS round1,
       ceil(unit_price) AS ceiling_price, floor(unit_price) AS floor_price, abs(unit_price) AS abs_price
FROM products
"""


def customer_name_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lengths, case, trimming, slices, search, replace and concatenation on last names."""
    c = _t(spark, data_dir, "customers")
    name = F.col("last_name")
    return c.select(
        "customer_id",
        F.char_length(name).alias("char_length"),
        F.octet_length(name).alias("byte_length"),
        F.upper(name).alias("upper_name"),
        F.lower(name).alias("lower_name"),
        F.trim(name).alias("trimmed"),
        F.left(name, F.lit(3)).alias("left3"),
        F.right(name, F.lit(3)).alias("right3"),
        F.substring(name, 2, 3).alias("middle"),
        F.locate("ar", F.lower(name)).alias("ar_position"),
        F.replace(name, F.lit("ar"), F.lit("AR")).alias("replaced"),
        F.concat(F.col("first_name"), F.lit(" "), name).alias("full_name"))


CUSTOMER_NAME_FUNCTIONS_SQL = """
SELECT customer_id, CAST(length(last_name) AS INTEGER) AS char_length,
       CAST(strlen(last_name) AS INTEGER) AS byte_length, upper(last_name) AS upper_name,
       lower(last_name) AS lower_name, trim(last_name) AS trimmed, left(last_name, 3) AS left3,
       right(last_name, 3) AS right3, substring(last_name, 2, 3) AS middle,
       CAST(strpos(lower(last_name), 'ar') AS INTEGER) AS ar_position,
       replace(last_name, 'ar', 'AR') AS replaced, first_name || ' ' || last_name AS full_name
FROM customers
"""


def order_date_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date parts, full month and weekday names, and date arithmetic."""
    o = _t(spark, data_dir, "store_orders")
    d = F.col("order_date")
    return o.select("order_id", F.year(d).alias("order_year"), F.month(d).alias("order_month"),
                    F.dayofmonth(d).alias("order_day"), dates.month_name(d).alias("month_name"),
                    dates.day_name(d).alias("day_name"), F.date_add(d, 2).alias("plus_two_days"),
                    dates.minus_years(d, 1).alias("minus_one_year"))


ORDER_DATE_FUNCTIONS_SQL = """
SELECT order_id, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month, CAST(day(order_date) AS INTEGER) AS order_day,
       monthname(order_date) AS month_name, dayname(order_date) AS day_name,
       CAST(order_date + INTERVAL 2 DAY AS DATE) AS plus_two_days,
       CAST(order_date - INTERVAL 1 YEAR AS DATE) AS minus_one_year
FROM store_orders
"""

AS_OF = dt.datetime(2023, 6, 15)


def order_age_labels(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Orders labelled by age relative to ``as_of`` (two-way and multi-way), with a
    filled-in shipper label."""
    o = _t(spark, data_dir, "store_orders")
    year = F.year("order_date")
    this_year = F.when(year == as_of.year, "Active").otherwise("Archived")
    age = (F.when(year == as_of.year, "Active")
           .when(year == as_of.year - 1, "Last Year")
           .when(year < as_of.year - 1, "Archived")
           .otherwise("Future"))
    return o.select("order_id", this_year.alias("this_year"), age.alias("age_label"),
                    F.coalesce(F.col("shipper_id").cast("string"), F.lit("Not assigned"))
                    .alias("shipper_label"),
                    dates.in_year_of("order_date", as_of).alias("in_as_of_year"))


ORDER_AGE_LABELS_SQL = """
SELECT order_id,
       CASE WHEN year(order_date) = 2023 THEN 'Active' ELSE 'Archived' END AS this_year,
       CASE WHEN year(order_date) = 2023 THEN 'Active' WHEN year(order_date) = 2022 THEN 'Last Year'
            WHEN year(order_date) < 2022 THEN 'Archived' ELSE 'Future' END AS age_label,
       coalesce(CAST(shipper_id AS VARCHAR), 'Not assigned') AS shipper_label,
       year(order_date) = 2023 AS in_as_of_year
FROM store_orders
"""


def orders_current_year(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Orders placed in ``as_of``'s calendar year; the clock is read once, as ``as_of``."""
    o = _t(spark, data_dir, "store_orders")
    return (o.filter(dates.in_year_of("order_date", as_of))
            .select("order_id", "order_date", F.lit(as_of.date()).alias("as_of_date")))


ORDERS_CURRENT_YEAR_SQL = """
SELECT order_id, order_date, DATE '2023-06-15' AS as_of_date FROM store_orders
WHERE year(order_date) = 2023
"""


def customers_random_value(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every customer with a random double in [0, 1), reproducible for a seed."""
    return _t(spark, data_dir, "customers").select("customer_id", F.rand(seed).alias("r"))


# ---------------------------------------------------------------------------
# Joins.


def _shippers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "shippers").select("shipper_id", F.col("name").alias("shipper_name"))


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's name (inner equi-join)."""
    o = _t(spark, data_dir, "store_orders").select("order_id", "customer_id")
    c = _t(spark, data_dir, "customers").select("customer_id", "first_name", "last_name")
    return o.join(c, "customer_id").select("order_id", "customer_id", "first_name", "last_name")


ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.customer_id, c.first_name, c.last_name
FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
"""


def shipper_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipper with every product; Spark
    broadcasts the shippers, which are few, so the products are never shuffled."""
    p = _t(spark, data_dir, "products").select("product_id", F.col("name").alias("product_name"))
    return (_shippers(spark, data_dir).crossJoin(p)
            .select("shipper_id", "shipper_name", "product_id", "product_name"))


SHIPPER_PRODUCT_PAIRS_SQL = """
SELECT s.shipper_id, s.name AS shipper_name, p.product_id, p.name AS product_name
FROM shippers s CROSS JOIN products p
"""


def customers_orders_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers with their orders, customers without orders kept.

    Written so that a customer with a large share of all orders is split
    across tasks (see ``operators.joins.left_join_many``).
    """
    c = _t(spark, data_dir, "customers").select("customer_id", "first_name")
    o = _t(spark, data_dir, "store_orders").select("customer_id", "order_id")
    return left_join_many(c, o, "customer_id").select("customer_id", "first_name", "order_id")


CUSTOMERS_ORDERS_LEFT_SQL = """
SELECT c.customer_id, c.first_name, o.order_id
FROM customers c LEFT JOIN store_orders o ON c.customer_id = o.customer_id
"""


def customers_orders_left_then_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers left-joined to orders, then inner-joined to shippers."""
    c = _t(spark, data_dir, "customers").select("customer_id")
    o = _t(spark, data_dir, "store_orders").select("customer_id", "order_id", "shipper_id")
    return (c.join(o, "customer_id", "left").join(_shippers(spark, data_dir), "shipper_id")
            .select("customer_id", "order_id", "shipper_name"))


CUSTOMERS_ORDERS_LEFT_THEN_INNER_SQL = """
SELECT c.customer_id, o.order_id, s.name AS shipper_name
FROM customers c LEFT JOIN store_orders o ON c.customer_id = o.customer_id
JOIN shippers s ON o.shipper_id = s.shipper_id
"""


def customers_orders_left_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers left-joined to orders and then to shippers; nothing is dropped."""
    c = _t(spark, data_dir, "customers").select("customer_id")
    o = _t(spark, data_dir, "store_orders").select("customer_id", "order_id", "shipper_id")
    return (left_join_many(c, o, "customer_id").join(_shippers(spark, data_dir), "shipper_id", "left")
            .select("customer_id", "order_id", "shipper_name"))


CUSTOMERS_ORDERS_LEFT_CHAIN_SQL = """
SELECT c.customer_id, o.order_id, s.name AS shipper_name
FROM customers c LEFT JOIN store_orders o ON c.customer_id = o.customer_id
LEFT JOIN shippers s ON o.shipper_id = s.shipper_id
"""


def _status_name():
    pairs = list(ORDER_STATUS_NAMES.items())
    expr = F.when(F.col("status") == pairs[0][0], pairs[0][1])
    for code, name in pairs[1:]:
        expr = expr.when(F.col("status") == code, name)
    return expr


def order_shipping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their customer (required), shipper (optional) and status name."""
    o = _t(spark, data_dir, "store_orders").select(
        "order_id", "customer_id", "order_date", "shipper_id", "status")
    c = _t(spark, data_dir, "customers").select("customer_id", "first_name")
    return (o.join(c, "customer_id").join(_shippers(spark, data_dir), "shipper_id", "left")
            .select("order_date", "order_id", "first_name", "shipper_name",
                    _status_name().alias("status_name")))


ORDER_SHIPPING_REPORT_SQL = """
SELECT o.order_date, o.order_id, c.first_name, s.name AS shipper_name,
       CASE o.status WHEN 1 THEN 'Open' WHEN 2 THEN 'In transit' WHEN 3 THEN 'Fulfilled' END AS status_name
FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN shippers s ON o.shipper_id = s.shipper_id
"""


def orders_join_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined to customers and shippers by shared column names (USING)."""
    o = _t(spark, data_dir, "store_orders").select("order_id", "customer_id", "shipper_id")
    c = _t(spark, data_dir, "customers").select("customer_id", "first_name")
    return (o.join(c, ["customer_id"]).join(_shippers(spark, data_dir), ["shipper_id"], "left")
            .select("customer_id", "shipper_id", "order_id", "first_name", "shipper_name"))


ORDERS_JOIN_USING_SQL = """
SELECT customer_id, o.shipper_id, o.order_id, c.first_name, s.name AS shipper_name
FROM store_orders o JOIN customers c USING (customer_id) LEFT JOIN shippers s USING (shipper_id)
"""


def products_cross_namespace(spark: SparkSession, data_dir: str,
                             namespace: str = "inventory") -> DataFrame:
    """Order lines joined to the product catalogue registered in another namespace.

    ``products`` becomes the external table ``inventory.products`` (no copy);
    ``order_items`` is a view in the current namespace.
    """
    location = f"{shared_dir(spark)}/ledgerline/catalog/{namespace}.db"
    qualified = register_in_namespace(spark, namespace, "products",
                                      table_path(data_dir, "products"), location)
    _t(spark, data_dir, "order_items").createOrReplaceTempView("order_items")
    return spark.sql(f"""
        SELECT oi.order_id, oi.product_id, oi.quantity, p.name
        FROM order_items oi JOIN {qualified} p ON oi.product_id = p.product_id""")


PRODUCTS_CROSS_NAMESPACE_SQL = """
SELECT oi.order_id, oi.product_id, oi.quantity, p.name
FROM order_items oi JOIN products p ON oi.product_id = p.product_id
"""

# ---------------------------------------------------------------------------
# Parameterised customer lookups (the get-clients-by-state procedures).

DEFAULT_STATE = "CA"


def customers_in_state(customers: DataFrame, state: str | None) -> DataFrame:
    """Customers whose trimmed state equals ``state`` ignoring case."""
    return customers.filter(text.code_equals("state", state))


def customers_by_state(spark: SparkSession, data_dir: str, state: str = "CA") -> DataFrame:
    """Customers of one state."""
    return customers_in_state(_t(spark, data_dir, "customers"), state)


CUSTOMERS_BY_STATE_SQL = f"SELECT * FROM customers WHERE {_STATE_SQL} = 'CA'"


def customers_by_state_default(spark: SparkSession, data_dir: str,
                               state: str | None = None) -> DataFrame:
    """Customers of one state; a missing argument means the default state, CA."""
    return customers_in_state(_t(spark, data_dir, "customers"),
                              state if state is not None else DEFAULT_STATE)


def customers_by_state_optional(spark: SparkSession, data_dir: str,
                                state: str | None = None) -> DataFrame:
    """Customers of one state; a missing argument returns every customer."""
    c = _t(spark, data_dir, "customers")
    return c if state is None else customers_in_state(c, state)


CUSTOMERS_BY_STATE_OPTIONAL_SQL = "SELECT * FROM customers"


def customers_by_state_ifnull(spark: SparkSession, data_dir: str,
                              state: str | None = None) -> DataFrame:
    """``state = IFNULL(argument, state)``: a missing argument keeps every customer
    whose state is not NULL."""
    c = _t(spark, data_dir, "customers")
    arg = F.lit(state).cast("string")
    target = F.coalesce(arg, F.col("state"))
    return c.filter(text.normalized_code("state") == text.normalized_code(target))


CUSTOMERS_BY_STATE_IFNULL_SQL = "SELECT * FROM customers WHERE state IS NOT NULL"

# ---------------------------------------------------------------------------
# Subqueries.


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose id appears on no order (an anti join against the
    distinct customer ids of orders, so a busy customer's orders are combined
    before the shuffle)."""
    c = _t(spark, data_dir, "customers")
    o = _t(spark, data_dir, "store_orders").select("customer_id").distinct()
    return c.join(o, "customer_id", "left_anti")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c.* FROM customers c LEFT JOIN store_orders o ON c.customer_id = o.customer_id
WHERE o.order_id IS NULL
"""


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose id is NOT IN the product ids of order lines, NULL-aware."""
    p = _t(spark, data_dir, "products").select("product_id", "name")
    return not_in(p, "product_id", _t(spark, data_dir, "order_items"), "product_id")


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT product_id, name FROM products WHERE product_id NOT IN (SELECT product_id FROM order_items)
"""


def products_pricier_than(spark: SparkSession, data_dir: str, product_id: int = 3) -> DataFrame:
    """Products priced above the price of product ``product_id`` (a scalar subquery)."""
    p = _t(spark, data_dir, "products")
    ref = lookup_scalar(p.filter(F.col("product_id") == F.lit(product_id)), "unit_price")
    return p.filter(F.col("unit_price") > ref).select("product_id", "name", "unit_price")


PRODUCTS_PRICIER_THAN_SQL = """
SELECT product_id, name, unit_price FROM products
WHERE unit_price > (SELECT unit_price FROM products WHERE product_id = 3)
"""

# ---------------------------------------------------------------------------
# Key checks.


def order_item_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line keys (order_id, product_id) held by two or more rows, with the
    number of distinct versions among them (NULL equal to NULL).

    Equal lines are counted before the shuffle, so a line repeated any number
    of times reaches the next task as one row per earlier task.
    """
    items = _t(spark, data_dir, "order_items")
    versions = items.groupBy("order_id", "product_id", "quantity", "unit_price").agg(
        F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("order_id", "product_id")
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("row_count") >= 2))


ORDER_ITEM_KEY_CHECK_SQL = """
SELECT order_id, product_id, sum(n) AS row_count, count(*) AS versions
FROM (SELECT order_id, product_id, quantity, unit_price, count(*) AS n
      FROM order_items GROUP BY ALL)
GROUP BY order_id, product_id HAVING sum(n) >= 2
"""

# The relations the store, invoicing and HR tables should honour:
# (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("store_orders", "customer_id", "customers", "customer_id"),
    ("store_orders", "shipper_id", "shippers", "shipper_id"),
    ("order_items", "order_id", "store_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("invoices", "client_id", "customers", "customer_id"),
    ("payments", "invoice_id", "invoices", "invoice_id"),
    ("payments", "client_id", "customers", "customer_id"),
    ("employees", "reports_to", "employees", "employee_id"),
]


def missing_references(tables: dict[str, DataFrame], relations: list[tuple[str, str, str, str]]) -> DataFrame:
    """Values without a parent row, per relation (child, column, parent, column),
    and how many child rows hold each.

    A child table is read once for all its relations and counted per value, so
    the one anti join sees a row per distinct value however skewed the table
    is.  Each parent key is read once too.
    """
    held = []
    for child in dict.fromkeys(r[0] for r in relations):
        references = [F.struct(F.lit(f"{child}.{column}->{parent}.{key}").alias("relation"),
                               F.lit(f"{parent}.{key}").alias("parent"),
                               F.col(column).cast("bigint").alias("missing_id"))
                      for name, column, parent, key in relations if name == child]
        held.append(tables[child].select(F.explode(F.array(*references)).alias("r")).select("r.*"))
    counts = (reduce(DataFrame.unionByName, held).filter(F.col("missing_id").isNotNull())
              .groupBy("relation", "parent", "missing_id").agg(F.count("*").alias("row_count")))
    keys = reduce(DataFrame.unionByName, [
        tables[parent].select(F.lit(f"{parent}.{key}").alias("parent"), F.col(key).cast("bigint").alias("missing_id"))
        for parent, key in dict.fromkeys(r[2:] for r in relations)])
    return counts.join(keys, ["parent", "missing_id"], "left_anti").select("relation", "missing_id", "row_count")


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to rows that do not exist, for every relation in ``FOREIGN_KEYS``."""
    names = {name for child, _, parent, _ in FOREIGN_KEYS for name in (child, parent)}
    return missing_references({name: _t(spark, data_dir, name) for name in names}, FOREIGN_KEYS)


FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}->{parent}.{pcol}' AS relation, {col} AS missing_id, count(*) AS row_count "
    f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} "
    f"WHERE {pcol} IS NOT NULL) GROUP BY {col}"
    for child, col, parent, pcol in FOREIGN_KEYS)

# ---------------------------------------------------------------------------
# Reusable SQL table functions (the get-clients procedures as SQL).

CLIENT_FUNCTIONS = ("get_clients", "get_clients_by_state")

# "state trimmed, ignoring case" in Spark SQL text (string literals unescape backslashes).
_STATE_SPARK_SQL = r"upper(regexp_replace(state, '^\\s+|\\s+$', ''))"


def register_client_functions(spark: SparkSession, customers: DataFrame,
                              view_name: str = "customers_for_functions") -> None:
    """Define ``get_clients()`` and ``get_clients_by_state(state)`` as SQL table
    functions over ``customers``; drop them with ``drop_client_functions``."""
    customers.createOrReplaceTempView(view_name)
    columns = ", ".join(f"{name} {dtype.upper()}" for name, dtype in customers.dtypes)
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION get_clients()
        RETURNS TABLE ({columns}) RETURN SELECT * FROM {view_name}""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION get_clients_by_state(p_state STRING)
        RETURNS TABLE ({columns})
        RETURN SELECT * FROM {view_name} WHERE {_STATE_SPARK_SQL} = upper(trim(p_state))""")


def drop_client_functions(spark: SparkSession) -> None:
    for name in CLIENT_FUNCTIONS:
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")


# ---------------------------------------------------------------------------
# Order fulfilment by year.


def order_status_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per order year and status name, with how many have shipped and
    the average days from order to shipment (NULL when none shipped)."""
    o = _t(spark, data_dir, "store_orders")
    shipped = F.col("shipped_date").isNotNull()
    return (o.groupBy(F.year("order_date").alias("order_year"), _status_name().alias("status_name"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.count_if(shipped).alias("shipped_count"),
                 F.avg(F.datediff("shipped_date", "order_date")).alias("avg_days_to_ship")))


ORDER_STATUS_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CASE status WHEN 1 THEN 'Open' WHEN 2 THEN 'In transit' WHEN 3 THEN 'Fulfilled' END AS status_name,
       count(*) AS order_count, count(shipped_date) AS shipped_count,
       avg(shipped_date - order_date) AS avg_days_to_ship
FROM store_orders GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Revenue by month.


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue (exact sum of quantity x unit price) and order count per month of
    order date, over order lines whose order exists.

    Lines are summed per order before the join, so the join sees one row per
    order; lines of missing orders drop out in the join, and lines with a NULL
    quantity or price add nothing.
    """
    per_order = (_t(spark, data_dir, "order_items").groupBy("order_id")
                 .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("_revenue")))
    orders = _t(spark, data_dir, "store_orders").select(
        "order_id", F.trunc("order_date", "month").alias("month"))
    return (orders.join(per_order, "order_id")
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("_revenue").cast("decimal(38,2)").alias("revenue")))


MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS order_count,
       sum(r.revenue) AS revenue
FROM store_orders o
JOIN (SELECT order_id, sum(quantity * unit_price) AS revenue FROM order_items GROUP BY order_id) r
  ON r.order_id = o.order_id
GROUP BY ALL
"""


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order as one document with its lines inside and their exact total.

    Orders and lines are stored in equally many buckets of ``order_id``, so the
    lines are gathered and joined without a shuffle.
    """
    tables = [read_table(spark, data_dir, name) for name in ("store_orders", "order_items")]
    buckets = bucket_count(tables)
    orders, lines = (read_bucketed(spark, data_dir, name, "order_id", buckets) for name in ("store_orders", "order_items"))
    value = F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0)).cast("decimal(20,2)")
    gathered = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("product_id", "quantity", "unit_price"))).alias("items"),
        F.sum(value).alias("order_total"))
    empty = F.array().cast("array<struct<product_id:bigint,quantity:int,unit_price:decimal(9,2)>>")
    return orders.join(gathered, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "status", F.coalesce("items", empty).alias("items"),
        F.coalesce(F.col("order_total"), F.lit(0)).cast("decimal(30,2)").alias("order_total"))


ORDER_DOCUMENTS_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, o.status,
       coalesce((SELECT list({'product_id': product_id, 'quantity': quantity, 'unit_price': unit_price}
                             ORDER BY product_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST)
                 FROM order_items i WHERE i.order_id = o.order_id), []) AS items,
       coalesce((SELECT sum(coalesce(quantity * unit_price, 0)) FROM order_items i WHERE i.order_id = o.order_id), 0)
       AS order_total
FROM store_orders o
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each starting month order again in the months after.

    A customer's months are gathered once; there are few, however many orders.
    """
    months = (read_table(spark, data_dir, "store_orders").groupBy("customer_id")
              .agg(F.collect_set(F.trunc("order_date", "month")).alias("months")))
    active = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count("*").alias("customers_active")))
    sizes = active.filter("month = cohort_month").select("cohort_month", F.col("customers_active").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "customers_active")


CUSTOMER_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM store_orders),
started AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM months)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since,
       (SELECT count(DISTINCT customer_id) FROM started s WHERE s.cohort_month = t.cohort_month) AS cohort_size,
       count(*) AS customers_active
FROM started t GROUP BY cohort_month, month
"""
