"""Equivalent formulations give the same rows: comma joins, right joins,
natural joins, anti joins written as left joins, = ANY, views that are
replaced and dropped, and SQL table functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import invoicing, store
from ledgerline.sources.tables import read_table
from tests.conftest import assert_same, data_dir

FOLDERS = ["sf0.01", "odd"]


def _views(spark, folder):
    for t in ("customers", "store_orders", "invoices", "shippers"):
        read_table(spark, folder, t).createOrReplaceTempView(t)


@pytest.mark.parametrize("name", FOLDERS)
def test_comma_join_equals_inner_join(spark, name):
    folder = data_dir(name)
    _views(spark, folder)
    comma = spark.sql("""SELECT o.order_id, o.customer_id, c.first_name, c.last_name
                         FROM store_orders o, customers c WHERE o.customer_id = c.customer_id""")
    assert_same(store.orders_with_customers(spark, folder).collect(), comma.collect())
    assert "CartesianProduct" not in comma._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FOLDERS)
def test_right_join_equals_left_join(spark, name):
    folder = data_dir(name)
    c = read_table(spark, folder, "customers").select("customer_id", "first_name")
    o = read_table(spark, folder, "store_orders").select("customer_id", "order_id")
    right = o.join(c, "customer_id", "right").select("customer_id", "first_name", "order_id")
    assert_same(store.customers_orders_left(spark, folder).collect(), right.collect())


@pytest.mark.parametrize("name", FOLDERS)
def test_natural_join_uses_customer_id_only(spark, name):
    folder = data_dir(name)
    _views(spark, folder)
    natural = spark.sql("""SELECT customer_id, order_id, first_name
                           FROM store_orders NATURAL JOIN customers""")
    using = store.orders_join_using(spark, folder).select("customer_id", "order_id", "first_name")
    assert_same(using.collect(), natural.collect())


@pytest.mark.parametrize("name", FOLDERS)
def test_anti_join_equals_left_join_with_null(spark, name):
    folder = data_dir(name)
    c = read_table(spark, folder, "customers")
    o = read_table(spark, folder, "store_orders").select(F.col("customer_id").alias("k"), "order_id")
    by_null = c.join(o, c.customer_id == o.k, "left").filter(F.col("order_id").isNull()).select(*c.columns)
    assert_same(store.customers_without_orders(spark, folder).collect(), by_null.collect())


@pytest.mark.parametrize("name", FOLDERS)
def test_eq_any_equals_in(spark, name):
    folder = data_dir(name)
    _views(spark, folder)
    eq_any = spark.sql("""SELECT * FROM customers WHERE customer_id IN
                          (SELECT client_id FROM invoices GROUP BY client_id HAVING count(*) >= 2)""")
    assert_same(invoicing.clients_with_two_invoices(spark, folder).collect(), eq_any.collect())


def test_view_replace_and_drop(spark):
    folder = data_dir("sf0.01")
    first = invoicing.sales_by_client(spark, folder).count()
    over = spark.table("sales_by_client").filter(F.col("total_sales") > 500).count()
    assert over <= first
    invoicing.sales_by_client(spark, folder)
    assert spark.table("sales_by_client").count() == first
    assert spark.catalog.dropTempView("sales_by_client")
    assert not spark.catalog.tableExists("sales_by_client")


def test_state_default_equals_explicit_ca(spark):
    folder = data_dir("odd")
    assert_same(store.customers_by_state_default(spark, folder).collect(),
                store.customers_by_state(spark, folder, "CA").collect())


def test_sql_table_functions(spark):
    folder = data_dir("odd")
    customers = read_table(spark, folder, "customers")
    store.register_client_functions(spark, customers)
    try:
        assert spark.sql("SELECT * FROM get_clients()").count() == customers.count()
        assert_same(spark.sql("SELECT * FROM get_clients_by_state('ca')").collect(),
                    store.customers_by_state(spark, folder, "CA").collect())
    finally:
        store.drop_client_functions(spark)
    with pytest.raises(Exception):
        spark.sql("SELECT * FROM get_clients()").collect()


def test_command_line_runs_a_report(spark, capsys):
    from ledgerline.__main__ import main

    assert main(["invoicing.invoice_summary", data_dir("sf0.01"), "--show", "1"]) == 0
    assert "invoice_count" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["invoicing.no_such_report", data_dir("sf0.01")])
