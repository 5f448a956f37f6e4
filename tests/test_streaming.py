"""The payment change stream equals the batch rules, survives a replayed batch
and a stop/restart, whatever batch the changes arrive in."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import changes
from ledgerline.plans.streams import invoices_so_far, payment_change_stream, run_change_stream
from ledgerline.session import RECOMMENDED_CONF
from ledgerline.sources.tables import read_table, table_path
from ledgerline.streaming import payments as stream
from tests.conftest import assert_same, data_dir, duck

INVOICE_SQL = changes.PAYMENT_CHANGE_STREAM_SQL
AUDIT_SQL = changes.PAYMENT_AUDIT_LOG_SQL
CHANGES = ("change_id long, batch_id long, action_type string, payment_id long, client_id long, "
           "invoice_id long, date date, amount decimal(9,2), payment_method int, changed_at timestamp")
PAYMENTS = ("payment_id long, client_id long, invoice_id long, date date, amount decimal(9,2), "
            "payment_method int")
INVOICES = ("invoice_id long, number string, client_id long, invoice_total decimal(9,2), "
            "payment_total decimal(9,2), invoice_date date, due_date date, payment_date date")


def _split_by_arrival(spark, folder: str, target: str) -> list[str]:
    """Write the change feed as one file folder per arrival batch, in batch order."""
    feed = read_table(spark, folder, "payment_changes")
    batches = sorted(r[0] for r in feed.select("batch_id").distinct().collect())
    paths = []
    for b in batches:
        path = os.path.join(target, f"batch_{b:04d}")
        feed.filter(F.col("batch_id") == b).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths: list[str], watched: str) -> None:
    """Expose arrival batches to the stream one file each, oldest first."""
    os.makedirs(watched, exist_ok=True)
    for p in paths:
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(watched, os.path.basename(p) + ".parquet"))


def _results(spark, folder, state):
    effects = stream.current_effects(spark, state, table_path(folder, "payments"))
    invoices = stream.invoice_totals(read_table(spark, folder, "invoices"), effects).collect()
    return invoices, stream.audit_rows(effects).collect()


def test_stream_with_restart_equals_batch(spark):
    folder = data_dir("sf0.01")
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    paths = _split_by_arrival(spark, folder, os.path.join(scratch, "split"))
    watched = os.path.join(scratch, "incoming")
    state = os.path.join(scratch, "state")
    half = len(paths) // 2
    _stage(paths[:half], watched)
    run_change_stream(spark, watched, state, max_files_per_trigger=3)
    _stage(paths[half:], watched)
    run_change_stream(spark, watched, state, max_files_per_trigger=3)

    invoices, audit = _results(spark, folder, state)
    con = duck(folder)
    assert_same(invoices, con.execute(INVOICE_SQL).fetchall())
    assert_same(audit, con.execute(AUDIT_SQL).fetchall())
    epochs = spark.read.parquet(os.path.join(state, "deltas")).select("epoch").distinct().count()
    assert epochs > 2


def test_job_resumes_and_totals_are_current_between_runs(spark):
    folder = data_dir("sf0.01")
    scratch = tempfile.mkdtemp(prefix="stream-resume-")
    state = os.path.join(scratch, "state")
    for table in ("invoices", "payments"):
        os.symlink(table_path(folder, table), table_path(scratch, table))
    arrived = table_path(scratch, "payment_changes")
    paths = _split_by_arrival(spark, folder, os.path.join(scratch, "split"))
    half = len(paths) // 2
    for part in (paths[:half], paths[half:]):
        _stage(part, arrived)
        invoices = payment_change_stream(spark, scratch, state).collect()
        con = duck(folder)
        con.execute(f"CREATE OR REPLACE VIEW payment_changes AS SELECT * FROM read_parquet('{arrived}/*.parquet')")
        assert_same(invoices, con.execute(INVOICE_SQL).fetchall())
        assert_same(invoices_so_far(spark, scratch, state).collect(), invoices)
    assert len(os.listdir(os.path.join(state, "deltas", "level=0"))) == 2


def test_reader_opens_merged_folders(spark):
    folder = data_dir("sf0.01")
    scratch = tempfile.mkdtemp(prefix="stream-merge-")
    paths = _split_by_arrival(spark, folder, os.path.join(scratch, "split"))
    watched, state = os.path.join(scratch, "incoming"), os.path.join(scratch, "state")
    _stage(paths[:stream.MERGED + 2], watched)
    run_change_stream(spark, watched, state, max_files_per_trigger=1)
    folders = [os.path.relpath(f, state) for f in stream.recorded_folders(spark, state)]
    assert folders == ["deltas/level=1/run=0", "deltas/level=0/run=8", "deltas/level=0/run=9"]
    con = duck(folder)
    con.execute(f"CREATE OR REPLACE VIEW payment_changes AS SELECT * FROM read_parquet('{watched}/*.parquet')")
    assert_same(_results(spark, folder, state)[0], con.execute(INVOICE_SQL).fetchall())


def test_replayed_batch_changes_nothing(spark):
    folder = data_dir("sf0.01")
    scratch = tempfile.mkdtemp(prefix="stream-replay-")
    paths = _split_by_arrival(spark, folder, os.path.join(scratch, "split"))
    watched = os.path.join(scratch, "incoming")
    state = os.path.join(scratch, "state")
    _stage(paths, watched)
    run_change_stream(spark, watched, state, max_files_per_trigger=10)
    once = _results(spark, folder, state)
    # Forget that the last batch finished, as after a crash before its commit:
    # the restarted query runs that batch again from the same state version.
    commits = os.path.join(state, "_checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for marker in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, marker)):
            os.remove(os.path.join(commits, marker))
    run_change_stream(spark, watched, state, max_files_per_trigger=10)
    assert max(int(f) for f in os.listdir(commits) if f.isdigit()) == last
    twice = _results(spark, folder, state)
    assert_same(once[0], twice[0])
    assert_same(once[1], twice[1])
    assert_same(once[0], duck(folder).execute(INVOICE_SQL).fetchall())


def test_late_insert_makes_earlier_delete_effective(spark):
    scratch = tempfile.mkdtemp(prefix="stream-late-")
    base_path = os.path.join(scratch, "payments")
    spark.createDataFrame([(1, 10, 100, None, None, 1)], PAYMENTS).write.parquet(base_path)
    watched = os.path.join(scratch, "incoming")
    state = os.path.join(scratch, "state")
    ts = dt.datetime(2024, 11, 2, 9, 30)
    # Made-up changes: the delete (change 2) arrives first; the insert it removes (change 1) later.
    spark.createDataFrame([(2, 0, "Delete", 7, None, None, None, None, None, ts)], CHANGES) \
        .coalesce(1).write.mode("append").parquet(watched)
    run_change_stream(spark, watched, state)
    assert stream.current_effects(spark, state, base_path).count() == 0
    spark.createDataFrame([(1, 1, "Insert", 7, 10, 100, None, Decimal("5.00"), 1, ts)], CHANGES) \
        .coalesce(1).write.mode("append").parquet(watched)
    run_change_stream(spark, watched, state)
    effects = stream.current_effects(spark, state, base_path)
    audit = stream.audit_rows(effects).orderBy("action_type").collect()
    assert [(r.action_type, r.amount, r.action_date) for r in audit] == [
        ("Delete", Decimal("5.00"), ts), ("Insert", Decimal("5.00"), ts)]
    invoices = spark.createDataFrame([(100, "n", 10, Decimal("50.00"), Decimal("0.00"), None, None, None)],
                                     INVOICES)
    assert stream.invoice_totals(invoices, effects).first().payment_total == 0
    base = spark.read.parquet(base_path)
    assert [r.payment_id for r in stream.payments_state(base, effects).collect()] == [1]


def test_a_payment_with_very_many_changes_is_many_small_entries(spark):
    scratch = tempfile.mkdtemp(prefix="stream-busy-")
    base_path, watched, state = (os.path.join(scratch, name) for name in ("payments", "incoming", "state"))
    spark.createDataFrame([(7, 10, 100, None, Decimal("3.00"), 1)], PAYMENTS).write.parquet(base_path)
    count = 100_000
    # Made-up feed: one payment is deleted and entered again for ever, in two deliveries that mix up the order.
    feed = spark.range(1, count + 1).select(
        F.col("id").alias("change_id"), F.lit(0).cast("long").alias("batch_id"),
        F.when(F.col("id") % 2 == 1, "Delete").otherwise("Insert").alias("action_type"), F.lit(7).cast("long").alias("payment_id"),
        *[F.when(F.col("id") % 2 == 0, F.lit(v).cast(t)).alias(n) for n, v, t in (
            ("client_id", 10, "long"), ("invoice_id", 100, "long"), ("date", None, "date"), ("amount", 2, "decimal(9,2)"),
            ("payment_method", 1, "int"))], F.lit(dt.datetime(2024, 11, 2)).alias("changed_at"))
    assert stream.in_blocks(feed).agg(F.max(F.size("history"))).first()[0] <= stream.BLOCK_CHANGES
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, RECOMMENDED_CONF[provider])
    try:
        for part in (feed.filter("change_id % 3 = 0"), feed.filter("change_id % 3 != 0 OR change_id < 50")):
            part.coalesce(1).write.mode("append").parquet(watched)
            run_change_stream(spark, watched, state)
    finally:
        spark.conf.set(provider, before)
    effects = stream.current_effects(spark, state, base_path)
    found = effects.groupBy("action_type").agg(F.count("*"), F.sum("amount")).collect()
    assert sorted(map(tuple, found)) == [("Delete", count // 2, Decimal(count + 1)), ("Insert", count // 2, Decimal(count))]
    assert effects.select("change_id").distinct().count() == count
