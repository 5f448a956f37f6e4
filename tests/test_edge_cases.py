"""Small hand-built tables for the cases where SQL look-alikes differ: NULLs,
empty sets, rows leaving a view, rejected writes and all-or-nothing loads.

Each test writes the few rows it needs as Parquet tables in a fresh folder and
runs the library's report or job over that folder.  All names, amounts and
texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import subqueries
from ledgerline.operators.changes import assign_ids, delete_where, update_where
from ledgerline.operators.views import ViewCheckError
from ledgerline.plans import blog, changes, hr, invoicing, maintenance, store
from ledgerline.plans.invoicing import balance_view

D = Decimal
CUSTOMERS = ("customer_id long, first_name string, last_name string, birth_date date, "
             "phone string, state string, points int")
INVOICES = ("invoice_id long, number string, client_id long, invoice_total decimal(9,2), "
            "payment_total decimal(9,2), invoice_date date, due_date date, payment_date date")
PAYMENTS = ("payment_id long, client_id long, invoice_id long, date date, amount decimal(9,2), "
            "payment_method int")
CHANGES = ("change_id long, batch_id long, action_type string, payment_id long, client_id long, "
           "invoice_id long, date date, amount decimal(9,2), payment_method int, changed_at timestamp")
DAY = dt.date(2024, 3, 1)


def tables(spark, **frames) -> str:
    """Write each (rows, schema) as ``<name>.parquet`` in a new folder."""
    folder = tempfile.mkdtemp(prefix="edge-")
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def invoice(i, total, paid, client=3):
    return (i, f"INV-{i}", client, D(total), D(paid), DAY, DAY, None)


def one(spark, values, schema="v int"):
    return spark.createDataFrame([(v,) for v in values], schema)


# --- NOT IN against the anti join -------------------------------------------------------------

def test_not_in_with_null_in_subquery_returns_nothing(spark):
    left = one(spark, [1, 2, None], "k int")
    right = one(spark, [1, None], "v int")
    assert subqueries.not_in(left, "k", right, "v").count() == 0
    anti = left.join(right, left.k == right.v, "left_anti")
    assert sorted(r.k for r in anti.collect() if r.k is not None) == [2]
    assert anti.count() == 2


def test_not_in_empty_subquery_keeps_null_keys(spark):
    left = one(spark, [1, None], "k int")
    assert subqueries.not_in(left, "k", one(spark, [], "v int"), "v").count() == 2


# --- quantified comparisons -------------------------------------------------------------------

@pytest.mark.parametrize("values,above_max,above_all,above_some", [
    ([], False, True, False),
    ([1, None], True, False, True),
    ([1, 7], False, False, True),
    ([None], False, False, False),
])
def test_quantified(spark, values, above_max, above_all, above_some):
    x = one(spark, [5], "x int")
    s = one(spark, values)
    assert (x.filter(subqueries.compare_scalar(F.col("x"), s, "v", "max")).count() == 1) == above_max
    assert (x.filter(subqueries.compare_all(F.col("x"), s, "v")).count() == 1) == above_all
    assert (x.filter(subqueries.compare_some(F.col("x"), s, "v")).count() == 1) == above_some


def test_correlated_average_ignores_null_office(spark):
    folder = tables(spark, employees=(
        [(1, "A", "B", "t", 10, None, None), (2, "C", "D", "t", 30, None, None)],
        "employee_id long, first_name string, last_name string, job_title string, salary int, "
        "reports_to long, office_id long"))
    assert hr.employees_above_office_average(spark, folder).count() == 0


# --- optional arguments -----------------------------------------------------------------------

def test_optional_and_ifnull_arguments_differ_on_null_state(spark):
    folder = tables(spark, customers=(
        [(1, "A", "B", None, None, " ca", 1), (2, "C", "D", None, None, None, 2)], CUSTOMERS))
    assert store.customers_by_state_optional(spark, folder).count() == 2
    assert store.customers_by_state_ifnull(spark, folder).count() == 1
    assert store.customers_by_state_default(spark, folder).count() == 1
    assert store.customers_by_state(spark, folder, "ca").count() == 1


# --- update and delete ------------------------------------------------------------------------

def test_null_predicate_leaves_row_alone(spark):
    df = spark.createDataFrame([(1, 5), (None, 6)], "k int, v int")
    updated = update_where(df, F.col("k") == 1, {"v": F.col("v") + 10}).orderBy("v").collect()
    assert [r.v for r in updated] == [6, 15]
    assert delete_where(df, F.col("k") == 1).collect()[0].v == 6


# --- writes through the open-balance view -----------------------------------------------------

def test_update_through_view_can_move_row_out(spark):
    base = spark.createDataFrame([invoice(1, "100.00", "40.00")], INVOICES)
    view = balance_view(base)
    nxt = view.update(F.col("invoice_id") == 1, {"payment_total": F.col("invoice_total")})
    assert nxt.first().payment_total == D("100.00")
    assert balance_view(nxt).rows().count() == 0


def test_check_option_rejects_and_keeps_base(spark):
    folder = tables(spark, invoices=([invoice(3, "100.00", "40.00")], INVOICES))
    with pytest.raises(ViewCheckError) as err:
        balance_view(spark.read.parquet(f"{folder}/invoices.parquet")).update(
            F.col("invoice_id") == 3, {"payment_total": F.col("invoice_total")}, check_option=True)
    assert [r[0] for r in err.value.offending.collect()] == [3]
    after = changes.view_check_option_payment(spark, folder).first()
    assert after.payment_total == D("40.00")


def test_delete_through_view_keeps_paid_invoice(spark):
    folder = tables(spark, invoices=([invoice(1, "100.00", "100.00")], INVOICES))
    assert changes.view_delete_invoice(spark, folder).count() == 1


def test_view_update_due_date_only_for_visible_rows(spark):
    folder = tables(spark, invoices=([invoice(2, "100.00", "100.00"), invoice(5, "10.00", "0.00")],
                                     INVOICES))
    rows = {r.invoice_id: r.due_date for r in
            changes.view_update_due_date(spark, folder, F.col("invoice_id").isin(2, 5)).collect()}
    assert rows == {2: DAY, 5: DAY + dt.timedelta(days=2)}


# --- make payment, triggers and validation ----------------------------------------------------

def _feed(*rows):
    return list(rows)


def test_overwrite_versus_add(spark):
    folder = tables(
        spark,
        invoices=([invoice(1, "100.00", "40.00")], INVOICES),
        payments=([], PAYMENTS),
        payment_changes=(_feed((1, 0, "Insert", 50, 3, 1, DAY, D("10.00"), 1, None)), CHANGES))
    assert changes.make_payment(spark, folder).first().payment_total == D("10.00")
    assert changes.apply_payment_inserts(spark, folder).first().payment_total == D("50.00")


def test_invalid_amounts_are_rejected(spark):
    feed = [(i, 0, "Insert", 100 + i, 3, 1, DAY, amt, 1, None)
            for i, amt in enumerate([D("-100.00"), D("0.00"), None, D("0.01")])]
    folder = tables(spark, payment_changes=(feed, CHANGES))
    rows = changes.validate_payment_requests(spark, folder).orderBy("change_id").collect()
    assert [r.accepted for r in rows] == [False, False, False, True]
    assert {r.error_code for r in rows if not r.accepted} == {"22003"}
    assert rows[3].error_message is None


def test_unpaid_summary(spark):
    folder = tables(spark, invoices=([invoice(1, "200.00", "0.00"), invoice(2, "86.08", "0.00"),
                                      invoice(3, "50.00", "50.00"), invoice(4, "9.00", "1.00", 4)],
                                     INVOICES))
    r = invoicing.unpaid_invoices_for_client(spark, folder).first()
    assert (r.invoices_count, r.invoices_total) == (2, D("286.08"))
    assert spark.sql("SELECT invoices_count").first()[0] == 2
    r4 = invoicing.unpaid_invoices_for_client(spark, folder, client_id=4).first()
    assert (r4.invoices_count, r4.invoices_total) == (0, None)


def test_delete_of_missing_payment_changes_nothing(spark):
    folder = tables(
        spark,
        invoices=([invoice(1, "100.00", "40.00")], INVOICES),
        payments=([(9, 3, 1, DAY, D("40.00"), 1)], PAYMENTS),
        payment_changes=(_feed((1, 0, "Delete", 777, None, None, None, None, None, None)), CHANGES))
    assert changes.apply_payment_deletes(spark, folder).first().payment_total == D("40.00")
    assert changes.payment_audit_log(spark, folder).count() == 0


def test_insert_then_delete_gives_two_audit_rows_and_no_diff(spark):
    ts = dt.datetime(2024, 10, 1, 12, 0)
    folder = tables(
        spark,
        invoices=([invoice(1, "100.00", "0.00")], INVOICES),
        payments=([], PAYMENTS),
        payment_changes=(_feed((1, 0, "Insert", 5, 3, 1, DAY, D("10.00"), 1, ts),
                               (1, 0, "Insert", 5, 3, 1, DAY, D("10.00"), 1, ts),
                               (2, 0, "Delete", 5, None, None, None, None, None, ts)), CHANGES))
    audit = changes.payment_audit_log(spark, folder).orderBy("action_type").collect()
    assert [(r.action_type, r.amount) for r in audit] == [("Delete", D("10.00")), ("Insert", D("10.00"))]
    assert audit[0].action_date == ts
    assert changes.payment_snapshot_diff(spark, folder).count() == 0


# --- retention --------------------------------------------------------------------------------

def test_row_exactly_one_year_old_is_kept_and_rerun_is_noop(spark):
    audit_schema = ("client_id long, date date, amount decimal(9,2), action_type string, "
                    "action_date timestamp_ntz")
    rows = [(1, DAY, D("1.00"), "Insert", dt.datetime(2024, 1, 1)),
            (1, DAY, D("1.00"), "Insert", dt.datetime(2023, 12, 31, 23, 59, 59)),
            (1, DAY, D("1.00"), "Insert", dt.datetime(2024, 1, 1))]
    folder = tables(spark, payments_audit=(rows, audit_schema))
    kept = maintenance.audit_retention_purge(spark, folder)
    assert kept.count() == 2
    again = tempfile.mkdtemp(prefix="edge-rerun-")
    kept.write.parquet(os.path.join(again, "payments_audit.parquet"))
    assert maintenance.audit_retention_purge(spark, again).count() == 2


# --- all-or-nothing order loads ---------------------------------------------------------------

def test_order_with_one_bad_item_or_no_items_does_not_load(spark):
    schema = ("intake_id long, customer_id long, order_date date, status int, submitted_at timestamp_ntz, "
              "items array<struct<product_id:long,quantity:int,unit_price:decimal(9,2)>>")
    now = dt.datetime(2024, 12, 20)
    good = (1, 10, D("2.00"))
    rows = [(1, 5, DAY, 1, now, [good, (2, 0, D("1.00"))]),
            (2, 5, DAY, 1, now, []),
            (3, 5, DAY, 1, now, [good, (4, 2, D("3.00"))]),
            (3, 5, DAY, 1, now, [good, (4, 2, D("3.00"))]),
            (4, 5, DAY, 1, now, [good, good])]
    orders_schema = ("order_id long, customer_id long, order_date date, status int, comments string, "
                     "shipped_date date, shipper_id long")
    folder = tables(spark, order_intake=(rows, schema),
                    store_orders=([(41, 5, DAY, 3, None, None, None)], orders_schema))
    lines = changes.load_order_intake(spark, folder).collect()
    assert sorted((r.order_id, r.intake_id, r.product_id) for r in lines) == [(42, 3, 1), (42, 3, 4)]


# --- accumulating increments and generated ids ------------------------------------------------

def test_two_sessions_both_count(spark):
    customers = spark.createDataFrame([(1, "A", "B", None, None, "VA", 2273)], CUSTOMERS)
    session = spark.createDataFrame([(1, 10)], "customer_id long, increment int")
    result = changes.accumulate(customers, "customer_id", "points", [session, session])
    assert result.first().points == 2293


def test_assign_ids_equals_global_row_number(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k"))
    numbered = assign_ids(rows.repartition(7), "k", "new_id", 100)
    got = sorted((r.k, r.new_id) for r in numbered.collect())
    assert got == [(k, 101 + i) for i, k in enumerate(sorted(r[0] for r in got))]


# --- search -----------------------------------------------------------------------------------

def test_phrase_split_across_columns_does_not_match(spark):
    folder = tables(spark, posts=([(1, "alpha beta", "gamma delta"), (2, "x", "Beta, GAMMA!"),
                                   (3, None, None)], "post_id long, title string, body string"))
    ids = [r.post_id for r in blog.post_search_phrase(spark, folder, "beta gamma").collect()]
    assert ids == [2]


def test_excluding_a_word_removes_the_post(spark):
    folder = tables(spark, posts=([(1, "amber lantern", "x"), (2, "Amber meadow", "harvest")],
                                  "post_id long, title string, body string"))
    got = {r.post_id for r in blog.post_search_exclude(spark, folder, "amber", "lantern").collect()}
    assert got == {2}


# --- empty tables and the clock -----------------------------------------------------------------

def test_summaries_of_empty_tables(spark):
    folder = tables(spark, invoices=([], INVOICES))
    r = invoicing.invoice_summary(spark, folder).first()
    assert (r.invoice_count, r.highest, r.lowest, r.average_total, r.total_sum) == (0, None, None, None, None)
    assert invoicing.unpaid_invoices_by_client(spark, folder).count() == 0
    u = invoicing.unpaid_invoices_for_client(spark, folder).first()
    assert (u.invoices_count, u.invoices_total) == (0, None)
    assert invoicing.invoices_above_all(spark, folder).count() == 0


def test_clock_reads_the_run_time(spark):
    from ledgerline.functions.dates import clock

    row = spark.range(1).select(*[c.alias(k) for k, c in clock(dt.datetime(2000, 6, 15, 8, 30, 5)).items()]).first()
    assert row.now == dt.datetime(2000, 6, 15, 8, 30, 5)
    assert row.current_date == dt.date(2000, 6, 15)
    assert row.current_time == "08:30:05"


# --- quantified comparisons against DuckDB's own ALL and ANY ----------------------------------

VALUE_SETS = [[], [None], [1], [5], [9], [1, None], [5, None], [9, None], [1, 9], [1, 5, 9],
              [5, 5], [None, None], [1, 9, None]]
XS = [None, 1, 5, 9]


@pytest.mark.parametrize("op", [">", ">=", "<", "<="])
def test_quantified_match_duckdb(spark, op):
    import duckdb

    con = duckdb.connect()
    for values in VALUE_SETS:
        s = one(spark, values)
        con.execute("CREATE OR REPLACE TABLE s (v INTEGER)")
        if values:
            con.executemany("INSERT INTO s VALUES (?)", [(v,) for v in values])
        frame = spark.createDataFrame([(i, x) for i, x in enumerate(XS)], "i int, x int")
        got = {r.i: (r.a, r.s) for r in frame.select(
            "i", subqueries.compare_all(F.col("x"), s, "v", op).alias("a"),
            subqueries.compare_some(F.col("x"), s, "v", op).alias("s")).collect()}
        for i, x in enumerate(XS):
            want = con.execute(
                f"SELECT ?::INTEGER {op} ALL (SELECT v FROM s), ?::INTEGER {op} ANY (SELECT v FROM s)",
                [x, x]).fetchone()
            assert got[i] == want, (op, x, values)


def test_insert_by_position_and_by_name(spark):
    from ledgerline.operators.changes import conform, insert_rows

    table = spark.createDataFrame([(1, "a", D("1.00"))], "id long, name string, price decimal(9,2)")
    by_position = spark.createDataFrame([(2, "b", 3)], "x int, y string, z int")
    after = insert_rows(table, by_position).orderBy("id").collect()
    assert [(r.id, r.name, r.price) for r in after] == [(1, "a", D("1.00")), (2, "b", D("3.00"))]
    named = conform(spark.createDataFrame([("c",)], "name string"), table, {"price": F.lit(0)})
    assert named.dtypes == table.dtypes
    assert named.first().asDict() == {"id": None, "name": "c", "price": D("0.00")}


def test_deep_page_equals_sorted_offset(spark):
    from ledgerline.operators.sequence import page

    df = spark.range(0, 2000).select(((F.col("id") * 7919) % 10007).alias("k"), F.col("id").alias("v"))
    shallow = df.orderBy("k").offset(1500).limit(40).collect()
    assert page(df, "k", 1500, 40).collect() == shallow
    before = df.orderBy("k").offset(1499).first().k
    assert page(df, "k", 0, 40, after=before).collect() == shallow
    assert page(df, "k", 1995, 40).count() == 5
