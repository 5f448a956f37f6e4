"""Stored totals, digests, layouts and summaries against plain recomputation."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerline.operators import profile, replicas, running_totals
from ledgerline.plans import invoicing, layout, maintenance, store
from ledgerline.sources.parts import live_parts
from ledgerline.sources.tables import read_table
from tests.conftest import data_dir

CHANGES = "row_id string, old_key long, old_value decimal(9,2), new_key long, new_value decimal(9,2)"


def rows_read(df) -> int:
    """Rows that the Parquet scans of ``df`` return."""
    df.collect()

    def walk(node):
        name = node.nodeName()
        found = node.metrics().apply("numOutputRows").value() if name.startswith("Scan parquet") else 0
        children = node.children()
        nested = [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nested = [node.executedPlan()]
        elif name.endswith("QueryStage"):
            nested = [node.plan()]
        return found + sum(map(walk, nested))

    return walk(df._jdf.queryExecution().executedPlan())


def test_stored_sales_follow_random_changes(spark, tmp_path):
    rng = random.Random(4)
    folder, table = str(tmp_path), str(tmp_path / "totals")
    schema = "invoice_id long, client_id long, invoice_total decimal(9,2)"
    live = {i: (rng.randint(1, 12), D(rng.randint(-500, 5000)) / 100) for i in range(60)}
    spark.createDataFrame([(i, *v) for i, v in live.items()], schema).write.parquet(f"{folder}/invoices.parquet")
    spark.createDataFrame([(i, "Ann", f"L{i}") for i in range(1, 11)], "customer_id long, first_name string, last_name string"
                          ).write.parquet(f"{folder}/customers.parquet")
    invoicing.write_sales_totals(read_table(spark, folder, "invoices"), table)
    for step in range(12):
        changes = []
        for i in rng.sample(range(60 + 5 * step), 12):
            old = live.pop(i, None)
            new = None if old and rng.random() < 0.5 else (rng.randint(1, 12), D(rng.randint(0, 5000)) / 100)
            if new:
                live[i] = new
            changes.append((f"{step}-{i}", *(old or (None, None)), *(new or (None, None))))
        batch = spark.createDataFrame(changes + changes[:3], CHANGES)
        for _ in range(rng.choice([1, 2])):  # delivered again now and then
            found = invoicing.refresh_sales(spark, folder, table, batch)
        whole = invoicing.sales_by_client_frame(read_table(spark, folder, "customers"),
                                                spark.createDataFrame([(i, *v) for i, v in live.items()], schema))
        assert sorted(found.collect()) == sorted(whole.collect())
        assert not any("/invoices.parquet" in path for path in found.inputFiles())
    assert len(set(live_parts(spark, table).values())) <= running_totals.MERGED


def test_only_differing_blocks_are_compared(spark):
    rng = random.Random(6)
    schema = "id long, a string, b string, c int"
    rows = {i: (i, rng.choice(["x", None]), rng.choice(["x", None]), rng.choice([1, None])) for i in range(1000)}
    other = {i: r for i, r in rows.items() if i not in (5, 17, 950)} | {
        1203: (1203, "new", None, 0), 420: (420, rows[420][2] or "y", None, None), 421: (421, None, "x", 7)}
    a, b = (spark.createDataFrame(list(side.values()), schema) for side in (rows, other))
    blocks = replicas.differing_blocks(replicas.block_digests(a, "id"), replicas.block_digests(b.repartition(5), "id"))
    found = {r["block"]: tuple(r)[1:] for r in replicas.compare_blocks(a, b, blocks, "id").collect()}
    expected = {}
    for block in range(13):
        x, y = ({i: r for i, r in side.items() if i // 100 == block} for side in (rows, other))
        if x != y:
            expected[block] = (len(x), len(y), len(x.keys() - y.keys()), len(y.keys() - x.keys()),
                               sum(x[i] != y[i] for i in x.keys() & y.keys()))
    assert found == expected and len(found) == 4
    swapped = spark.createDataFrame([(1, None, "x", 1)], schema), spark.createDataFrame([(1, "x", None, 1)], schema)
    assert replicas.differing_blocks(*[replicas.block_digests(side, "id") for side in swapped]).count() == 1


def test_each_lookup_skips_part_of_the_audit_log(spark):
    copy = layout.audit_client_time(spark, data_dir("sf0.1"))
    total = copy.count()
    by_client = rows_read(copy.filter("client_id = 5").select("amount"))
    by_time = rows_read(copy.filter(layout.in_time(*layout.AUDIT_RANGE)).select("amount"))
    assert 0 < by_client < total / 2 and 0 < by_time < total / 2, (by_client, by_time, total)


def test_a_purge_writes_only_the_month_of_the_cutoff(spark, tmp_path):
    where, table = data_dir("sf0.01"), str(tmp_path / "audit")
    audit = read_table(spark, where, "payments_audit")
    maintenance.audit_retention_purge(spark, where, dt.datetime(2023, 3, 1), table=table)
    before = live_parts(spark, table)
    cutoff = dt.datetime(2023, 7, 10, 12)
    kept = maintenance.audit_retention_purge(spark, where, dt.datetime(2024, 7, 10, 12), table=table)
    after = live_parts(spark, table)
    assert sorted(kept.collect()) == sorted(maintenance.purge_before(audit, cutoff).collect())
    assert {month for month in after if after[month] != before[month]} == {"2023-07-01"}
    assert min(before) == "2022-03-01" and min(after) == "2023-07-01"
    assert maintenance.purge_stored_audit(spark, table, cutoff) == [] and live_parts(spark, table) == after
    assert maintenance.purge_stored_audit(spark, table, dt.datetime(2030, 1, 1)) == []
    assert live_parts(spark, table) == {}


def test_estimated_rows_of_ranges(spark):
    where = data_dir("sf0.01")
    summaries = layout.value_summaries(spark, where)
    for table, column, low, high in [("customers", "points", 0, 1000), ("order_items", "unit_price", 2.5, 7),
                                     ("invoices", "invoice_total", 100, 100000), ("payments_audit", "amount", 50.01, 60)]:
        values = read_table(spark, where, table).filter(F.col(column).isNotNull())
        exact = values.filter(F.col(column).between(low, high)).count()
        assert abs(profile.estimate_range(summaries, table, column, low, high) - exact) <= 0.01 * values.count()
    for r in layout.profile_value_ranges(spark, where).collect():
        values = read_table(spark, where, r["table_name"]).filter(F.col(r["column_name"]).isNotNull())
        below, up_to, equal, n = values.agg(*[F.count_if(c) for c in (
            F.col(r["column_name"]) < r["value"], F.col(r["column_name"]) <= r["value"],
            F.col(r["column_name"]) == r["value"], F.lit(True))]).first()
        assert n == r["value_count"] and equal > 0
        assert below <= (r["percent"] + 1) * n / 100 and up_to >= (r["percent"] - 1) * n / 100
    nothing = profile.value_summaries(spark.createDataFrame([], "v int"), "none", ["v"])
    assert [tuple(r) for r in profile.quantiles(nothing, [50]).collect()] == [("none", "v", 50, 0, None)]


def test_overlaps_of_large_groups(spark):
    groups = {"a": (0, 120_000), "b": (100_000, 250_000), "c": (300_000, 300_010), "d": (119_999, 300_005)}
    ids = F.explode(F.sequence(F.col("low"), F.col("high") - 1)).alias("id")
    members = spark.createDataFrame([(g, *r) for g, r in groups.items()], "name string, low long, high long").select("name", ids)
    members = members.unionByName(spark.createDataFrame([("e", None)], "name string, id long"))
    found = {(r[0], r[1]): r[2] for r in profile.group_overlaps(profile.group_summaries(members, "name", "id")).collect()}
    assert len(found) == 10 and found["a", "e"] == 0
    for (x, y), both in found.items():
        if "e" not in (x, y):
            (a, b), (c, d) = groups[x], groups[y]
            shared = max(0, min(b, d) - max(a, c))
            assert abs(both - shared) <= 0.03 * (b - a + d - c - shared)


def test_stored_orders_and_lines_join_without_a_shuffle(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = store.order_documents(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
