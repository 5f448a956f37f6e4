"""Jobs that read back what they wrote: empty tables, unusual codes, side outputs."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import dates
from ledgerline.operators import profile
from ledgerline.operators.views import ViewCheckError, WritableView
from ledgerline.plans import blog, changes, layout, maintenance
from ledgerline.sources.tables import read_grown, read_table, register_in_namespace
from tests.conftest import data_dir
from tests.test_edge_cases import tables

AUDIT = "client_id long, date date, amount decimal(9,2), action_type string, action_date timestamp_ntz"
CUSTOMERS = ("customer_id long, first_name string, last_name string, birth_date date, phone string, "
             "state string, points int")


def audit_row(year):
    return (1, dt.date(year, 5, 1), D("1.00"), "Insert", dt.datetime(year, 5, 1))


@pytest.mark.parametrize("years, kept, stale", [([], 0, 0), ([2024], 1, 0), ([2020], 0, 1), ([2020, 2024], 1, 1)])
def test_retention_when_one_side_is_empty(spark, years, kept, stale):
    folder = tables(spark, payments_audit=([audit_row(y) for y in years], AUDIT))
    assert maintenance.audit_retention_purge(spark, folder).count() == kept
    assert maintenance.audit_archive_report(spark, folder).count() == stale
    assert maintenance.write_payments_audit(spark, folder).count() == len(years)
    assert layout.layout_audit_by_time(spark, folder).count() == 0


def test_state_lookups_keep_codes_apart(spark):
    states = ["", "01", "1", None, "1"]
    rows = [(i, "a", "b", None, None, state, 2000) for i, state in enumerate(states)]
    folder = tables(spark, customers=(rows, CUSTOMERS))
    for lookup in (layout.layout_customers_by_state, layout.layout_customers_state_points):
        assert [r.customer_id for r in lookup(spark, folder, "01").collect()] == [1]
        assert sorted(r.customer_id for r in lookup(spark, folder, "1").collect()) == [2, 4]
        assert [r.customer_id for r in lookup(spark, folder, "").collect()] == [0]
    assert layout.layout_customers_by_state(spark, tables(spark, customers=([], CUSTOMERS))).count() == 0


def test_a_rejected_write_names_every_row(spark):
    base = spark.range(50).select(F.col("id").alias("k"), F.lit(1).alias("open"))
    with pytest.raises(ViewCheckError) as error:
        WritableView(base, F.col("open") == 1).update(F.lit(True), {"open": F.lit(0)}, check_option=True)
    assert error.value.total == 50 and error.value.offending.count() == 50


def test_profiles_count_empty_strings_and_empty_tables(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,), ("",)], "name string")
    assert profile.approx_cardinality(df, "t").first().approx_distinct == 3
    empty = profile.prefix_selectivity(df.limit(0), "name").orderBy("prefix_length").collect()
    assert [tuple(r) for r in empty] == [(n, 0, 0) for n in range(1, 11)]


def test_years_before_a_timestamp_keep_the_time(spark):
    row = spark.sql("SELECT TIMESTAMP_NTZ '2024-05-01 13:30:00' AS t, DATE '2024-02-29' AS d").select(
        dates.minus_years("t", 1), dates.minus_years("d", 1)).first()
    assert tuple(row) == (dt.datetime(2023, 5, 1, 13, 30), dt.date(2023, 2, 28))


def test_a_required_word_that_no_index_holds_matches_nothing(spark):
    folder = tables(spark, posts=([(1, "amber", "meadow")], "post_id long, title string, body string"))
    found = blog.post_search_require(spark, folder, required="zz", excluded="other", optional="amber")
    assert found.count() == 0


def test_registering_leaves_other_tables_alone(spark, tmp_path):
    source = str(tmp_path / "products")
    spark.range(3).write.parquet(source)
    register_in_namespace(spark, "kept_apart", "made", source, str(tmp_path / "db"))
    register_in_namespace(spark, "kept_apart", "made", source, str(tmp_path / "db"))
    spark.range(7).write.saveAsTable("kept_apart.own")
    with pytest.raises(ValueError):
        register_in_namespace(spark, "kept_apart", "own", source, str(tmp_path / "db"))
    assert spark.table("kept_apart.own").count() == 7 and glob.glob(os.path.join(str(tmp_path), "db", "own", "*"))


def test_an_order_load_leaves_orders_lines_and_rejections(spark, tmp_path):
    source, out = data_dir("sf0.01"), str(tmp_path / "load")
    lines = changes.load_order_intake(spark, source, out=out)
    intake = read_table(spark, source, "order_intake").select("intake_id").distinct().count()
    rejected = spark.read.parquet(f"{out}/rejected")
    orders = spark.read.parquet(f"{out}/store_orders_added")
    assert rejected.count() > 0 and rejected.filter("reason IS NULL").count() == 0
    assert orders.count() + rejected.count() == intake
    assert orders.join(lines, "order_id", "left_anti").count() == 0
    assert spark.read.parquet(f"{out}/order_items_added").count() == lines.count()
    grown = read_grown(spark, source, "store_orders", f"{out}/store_orders_added")
    assert grown.count() == grown.select("order_id").distinct().count()


def test_the_audit_job_appends_and_quarantines(spark, tmp_path):
    source, out = data_dir("sf0.01"), str(tmp_path / "audit")
    added = changes.payment_audit_log(spark, source, out=out)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == quarantined.filter("action_type = 'Insert' AND amount IS NULL").count() > 0
    grown = read_grown(spark, source, "payments_audit", f"{out}/audit_added")
    assert grown.count() == read_table(spark, source, "payments_audit").count() + added.count()


def test_a_rejected_view_write_leaves_its_report(spark, tmp_path):
    out = str(tmp_path / "view")
    changes.view_check_option_payment(spark, data_dir("sf0.01"), predicate=F.lit(True), out=out)
    report = spark.read.parquet(f"{out}/rejected")
    assert report.count() > 50 and report.select("invoice_id").distinct().count() == report.count()
