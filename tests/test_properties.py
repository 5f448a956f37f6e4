"""Results that SQL cannot state exactly, checked by bounds, round trips and
brute force; and plan checks that filters reach the scan and layouts prune."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import propagate
from ledgerline.plans import changes, layout, store
from ledgerline.streaming import payments as stream
from ledgerline.sources.sinks import write_typed
from ledgerline.sources.tables import (INVOICES_SCHEMA, PAYMENTS_AUDIT_MAX_LENGTHS, PAYMENTS_AUDIT_SCHEMA,
                                       PAYMENTS_SCHEMA, read_table, read_typed)
from tests.conftest import assert_same, data_dir, duck


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_random_values_bounded_and_reproducible(spark, folder):
    where = data_dir(folder)
    first = store.customers_random_value(spark, where)
    rows = first.collect()
    assert len(rows) == read_table(spark, where, "customers").count()
    assert all(0.0 <= r.r < 1.0 for r in rows)
    again = {r.customer_id: r.r for r in store.customers_random_value(spark, where).collect()}
    assert again == {r.customer_id: r.r for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_cardinality_within_five_percent(spark, folder):
    where = data_dir(folder)
    got = {(r.table_name, r.column_name): r for r in layout.profile_cardinality_approx(spark, where).collect()}
    con = duck(where)
    for table in ("order_items", "payments_audit"):
        cols = [c for c in read_table(spark, where, table).columns]
        for c in cols:
            exact, rows = con.execute(f"SELECT count(DISTINCT {c}), count(*) FROM {table}").fetchone()
            r = got[(table, c)]
            assert r.row_count == rows
            assert abs(r.approx_distinct - exact) <= 0.05 * exact, (table, c, r.approx_distinct, exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_diff_round_trip(spark, folder):
    """Applying the change log to the old snapshot gives the new snapshot."""
    where = data_dir(folder)
    old = read_table(spark, where, "payments")
    new = propagate.final_payments(old, read_table(spark, where, "payment_changes"))
    diff = changes.payment_snapshot_diff(spark, where)
    value_schema = T.StructType([f for f in PAYMENTS_SCHEMA.fields if f.name != "payment_id"])
    replaced = diff.filter(F.col("action_type") != "Insert").select(F.col("key_value").alias("payment_id"))
    added = (diff.filter(F.col("action_type") != "Delete")
             .select(F.col("key_value").alias("payment_id"),
                     F.from_json("new_values", value_schema).alias("v"))
             .select("payment_id", "v.*"))
    rebuilt = old.join(replaced, "payment_id", "left_anti").unionByName(added)
    assert rebuilt.exceptAll(new).count() == 0
    assert new.exceptAll(rebuilt).count() == 0
    assert diff.select("key_value").distinct().count() == diff.count()


def test_typed_read_fails_on_type_mismatch(spark):
    folder = tempfile.mkdtemp(prefix="typed-")
    bad = os.path.join(folder, "invoices.parquet")
    spark.createDataFrame([(1, "n", 2, 1.5, 0.0, None, None, None)],
                          "invoice_id long, number string, client_id long, invoice_total double, "
                          "payment_total double, invoice_date date, due_date date, payment_date date"
                          ).write.parquet(bad)
    with pytest.raises(TypeError, match="invoice_total"):
        read_typed(spark, bad, INVOICES_SCHEMA)


def test_typed_write_quarantines_broken_rows(spark):
    # Made-up audit rows: one clean, one with a NULL, one with an over-long action type.
    rows = [(1, None, Decimal("1.00"), "Insert", None),
            (2, None, Decimal("1.00"), "x" * 51, None),
            (3, None, None, "Insert", None)]
    df = spark.createDataFrame(rows, "client_id long, date date, amount decimal(9,2), "
                                     "action_type string, action_date timestamp_ntz")
    df = df.withColumn("date", F.lit("2024-01-01").cast("date")).withColumn(
        "action_date", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    folder = tempfile.mkdtemp(prefix="typed-write-")
    good, bad = write_typed(df, PAYMENTS_AUDIT_SCHEMA, f"{folder}/t", PAYMENTS_AUDIT_MAX_LENGTHS)
    assert [r.client_id for r in good.collect()] == [1]
    assert sorted(r.rule for r in bad.collect()) == ["action_type longer than 50 characters",
                                                     "amount is NULL"]


def test_filters_reach_the_scan(spark):
    where = data_dir("sf0.01")
    plan = _plan(store.orders_in_date_range(spark, where))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan
    plan = _plan(store.order_shipping_report(spark, where))
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan


def test_reports_use_no_python_udf(spark):
    where = data_dir("sf0.01")
    for report in (store.customer_name_functions, store.customers_name_regexp, layout.profile_key_order):
        plan = _plan(report(spark, where))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_state_layout_prunes_partitions(spark):
    where = data_dir("sf0.01")
    df = layout.layout_customers_by_state(spark, where)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(state_key" in plan
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "= kCA)" in partition_filters


def _scan_rows_and_files(df) -> tuple[int, int]:
    """Rows and files the Parquet scans of an executed plan read."""
    df.collect()
    stack, rows, files = [df._jdf.queryExecution().executedPlan()], 0, 0
    while stack:
        node = stack.pop()
        metrics = node.metrics()
        if "Scan" in node.nodeName() and metrics.contains("numOutputRows"):
            rows += metrics.apply("numOutputRows").value()
            files += metrics.apply("numFiles").value() if metrics.contains("numFiles") else 0
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
    return rows, files


def test_layouts_read_less(spark):
    where = data_dir("sf0.01")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        audit_rows = read_table(spark, where, "payments_audit").count()
        customer_rows = read_table(spark, where, "customers").count()
        for report, total in ((layout.layout_audit_by_time, audit_rows),
                              (layout.layout_customers_by_state, customer_rows),
                              (layout.layout_customers_state_points, customer_rows),
                              (layout.layout_name_prefix, customer_rows)):
            rows, _ = _scan_rows_and_files(report(spark, where))
            assert rows < total / 2, (report.__name__, rows, total)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_time_layout_prunes_month_folders(spark):
    plan = _plan(layout.layout_audit_by_time(spark, data_dir("sf0.01")))
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "action_month" in partition_filters


def test_typed_read_fails_when_one_file_differs(spark):
    folder = tempfile.mkdtemp(prefix="typed-files-")
    table = os.path.join(folder, "invoices.parquet")
    good = read_table(spark, data_dir("odd"), "invoices").limit(3)
    good.write.parquet(table)
    good.withColumn("client_id", F.col("client_id").cast("int")).write.mode("append").parquet(table)
    with pytest.raises(Exception):
        read_typed(spark, table, INVOICES_SCHEMA).collect()


@pytest.mark.parametrize("change,problem", [
    (lambda df: df.drop("invoice_date"), "missing column invoice_date"),
    (lambda df: df.withColumn("payment_total", F.col("payment_total").cast("decimal(8,2)")),
     r"payment_total is decimal\(8,2\)"),
])
def test_typed_read_fails_when_one_file_lacks_or_narrows_a_column(spark, change, problem):
    table = os.path.join(tempfile.mkdtemp(prefix="typed-files-"), "invoices.parquet")
    good = read_table(spark, data_dir("odd"), "invoices").limit(3).coalesce(1)
    good.write.parquet(table)
    assert read_typed(spark, table, INVOICES_SCHEMA).count() == 3
    change(good).write.mode("append").parquet(table)
    with pytest.raises(TypeError, match=problem):
        read_typed(spark, table, INVOICES_SCHEMA)


def test_previous_in_key_equals_lag_with_a_hot_key(spark):
    from pyspark.sql import Window

    from ledgerline.operators.sequence import previous_in_key

    # One key holds most rows; order values are unique and unevenly spread.
    rows = [(7 if i % 3 else i % 11, i * 3 + (i % 5), f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, o long, v string")
    got = previous_in_key(df, "k", "o", ["v"], width=17, low=0)
    want = df.withColumn("_prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("o")))
    assert sorted(got.collect()) == sorted(want.collect())
    auto = previous_in_key(df, "k", "o", ["v"])
    assert sorted(auto.collect()) == sorted(want.collect())


def test_hot_key_spans_several_files(spark):
    from ledgerline.functions.text import normalized_code
    from ledgerline.operators.layout import write_partitioned

    # A third of the rows share one state.
    rows = [(i, "CA" if i % 3 == 0 else f"S{i % 40}") for i in range(3000)]
    df = spark.createDataFrame(rows, "customer_id long, state string")
    folder = tempfile.mkdtemp(prefix="hot-layout-")
    written = write_partitioned(df, f"{folder}/t", "state_key", normalized_code("state"),
                                ["customer_id"], num_files=12)
    ca_files = [f for f in os.listdir(f"{folder}/t/state_key=CA") if f.endswith(".parquet")]
    assert len(ca_files) >= 3
    assert written.filter(F.col("state_key") == "CA").count() == 1000


def test_left_join_many_equals_left_join_with_a_hot_key(spark):
    from ledgerline.operators.joins import left_join_many

    one = spark.createDataFrame([(k, f"name{k}") for k in range(50)] + [(None, "no key")],
                                "k long, name string")
    # Key 7 holds a third of the facts; some facts name no dimension row.
    many = spark.createDataFrame([(7 if i % 3 == 0 else i % 90, i) for i in range(3000)],
                                 "k long, v long")
    got = left_join_many(one, many, "k")
    want = one.join(many, "k", "left").select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_insert_then_delete_restores_totals(spark):
    where = data_dir("sf0.01")
    feed = read_table(spark, where, "payment_changes")
    inserts = feed.filter((F.col("action_type") == "Insert") & F.col("amount").isNotNull()).distinct()
    top = inserts.agg(F.max("change_id")).first()[0]
    deletes = inserts.select(
        (F.col("change_id") + F.lit(top)).alias("change_id"), "batch_id", F.lit("Delete").alias("action_type"),
        "payment_id", *[F.lit(None).cast(t).alias(c) for c, t in
                        [("client_id", "bigint"), ("invoice_id", "bigint"), ("date", "date"),
                         ("amount", "decimal(9,2)"), ("payment_method", "int")]],
        "changed_at")
    both = inserts.unionByName(deletes)
    invoices = read_table(spark, where, "invoices")
    effects = stream.settle(stream.resolve_histories(stream.in_blocks(both)), read_table(spark, where, "payments"))
    after = stream.invoice_totals(invoices, effects)
    assert after.exceptAll(invoices).count() == 0
    assert effects.count() == 2 * inserts.count()


def test_append_rows_adds_files_without_rewriting(spark):
    from ledgerline.sources.sinks import append_rows

    folder = tempfile.mkdtemp(prefix="append-")
    table = f"{folder}/t"
    spark.createDataFrame([(1, "a")], "k long, v string").write.parquet(table)
    before = set(os.listdir(table))
    after = append_rows(table, spark.createDataFrame([(2, "b")], "k long, v string"))
    assert sorted(r.k for r in after.collect()) == [1, 2]
    assert before <= set(os.listdir(table))


def test_searches_through_the_written_index(spark):
    from ledgerline.plans import blog

    where = data_dir("sf0.01")
    index_path = tempfile.mkdtemp(prefix="post-index-") + "/index"
    index = blog.write_post_index(spark, where, index_path)
    for report in (blog.post_search_any, blog.post_relevance, blog.post_search_exclude,
                   blog.post_search_require, blog.post_search_phrase):
        assert_same(report(spark, where, index=index_path).collect(), report(spark, where).collect())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows, _ = _scan_rows_and_files(spark.read.parquet(index_path)
                                       .filter(F.col("term").isin(blog.ANY_WORDS)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert rows < index.count() / 2


def test_look_back_chooses_its_blocks(spark):
    from pyspark.sql import Window

    from ledgerline.operators.sequence import previous_in_key

    # One key holds most rows.
    rows = [(7 if i % 3 else i % 11, i * 3 + (i % 5), f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, o long, v string")
    want = df.withColumn("_prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("o")))
    got = previous_in_key(df, "k", "o", ["v"])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_time_layout_files_cover_disjoint_ranges(spark):
    from ledgerline.operators.layout import write_range_clustered

    audit = read_table(spark, data_dir("sf0.01"), "payments_audit")
    folder = tempfile.mkdtemp(prefix="time-layout-") + "/t"
    copy = write_range_clustered(audit, folder, ["action_date"], num_files=8,
                                 tiebreak=["client_id", "date", "amount"])
    spans = sorted((r.lo, r.hi) for r in copy.groupBy(F.input_file_name().alias("f"))
                   .agg(F.min("action_date").alias("lo"), F.max("action_date").alias("hi")).collect())
    assert len(spans) > 1
    assert all(prev_hi <= lo for (_, prev_hi), (lo, _) in zip(spans, spans[1:]))
    assert copy.count() == audit.count()


def test_state_layout_keeps_null_states_as_their_own_group(spark):
    from ledgerline.functions.text import normalized_code
    from ledgerline.operators.layout import write_partitioned

    customers = read_table(spark, data_dir("odd"), "customers")
    folder = tempfile.mkdtemp(prefix="state-layout-") + "/t"
    copy = write_partitioned(customers, folder, "state_key", normalized_code("state"), ["customer_id"])
    nulls = customers.filter(F.col("state").isNull()).count()
    assert nulls > 0
    assert copy.filter(F.col("state_key").isNull()).count() == nulls
    assert any("__HIVE_DEFAULT_PARTITION__" in d for d in os.listdir(folder))
    assert copy.count() == customers.count()
