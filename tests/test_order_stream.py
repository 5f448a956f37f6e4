"""Orders loaded from a stream: each once and whole, through restarts, copies and a failing batch."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerline.plans import streams
from ledgerline.sources.tables import table_path
from ledgerline.streaming import orders

DAY = dt.date(2024, 6, 3)
INTAKE = ("intake_id long, customer_id long, order_date date, status int, submitted_at timestamp_ntz, "
          "items array<struct<product_id: bigint, quantity: int, unit_price: decimal(9,2)>>")
ORDERS = ("order_id long, customer_id long, order_date date, status int, comments string, shipped_date date, "
          "shipper_id long")


def submission(intake_id, *items):
    return intake_id, 7, DAY, 1, dt.datetime(2024, 6, 3), [(p, q, Decimal("2.50")) for p, q in items]


@pytest.fixture()
def shop(spark, tmp_path):
    """A data folder with one stored order, and a function that delivers a file of submissions."""
    folder = str(tmp_path / "tables")
    spark.createDataFrame([(40, 7, DAY, 3, None, None, None)], ORDERS).write.parquet(table_path(folder, "store_orders"))

    def deliver(*submissions):
        spark.createDataFrame(submissions, INTAKE).coalesce(1).write.mode("append").parquet(
            table_path(folder, "order_intake"))

    return folder, str(tmp_path / "state"), deliver


def lines(df):
    return sorted((r.order_id, r.intake_id, r.product_id) for r in df.collect())


def test_restart_continues_ids_and_drops_copies(spark, shop):
    folder, state, deliver = shop
    deliver(submission(5, (1, 1), (2, 3)), submission(3, (9, 1)), submission(4), submission(5, (1, 1), (2, 3)))
    first = [(41, 3, 9), (42, 5, 1), (42, 5, 2)]
    assert lines(streams.order_intake_stream(spark, folder, state)) == first
    # A copy of a loaded submission, one of a rejected one, a lower id that comes late, and a bad item.
    deliver(submission(5, (1, 1), (2, 3)), submission(4), submission(1, (6, 2)), submission(8, (6, 0)))
    assert lines(streams.order_intake_stream(spark, folder, state)) == first + [(43, 1, 6)]
    assert lines(streams.order_intake_stream(spark, folder, state)) == first + [(43, 1, 6)]
    rejected = orders.judged(spark, state).filter("order_id IS NULL").collect()
    assert sorted((r.intake_id, r.reason) for r in rejected) == [(4, "no items"), (8, "invalid item")]
    stored = streams.orders_so_far(spark, folder, state)
    assert stored.columns == [c.split()[0] for c in ORDERS.split(", ")]
    assert sorted(r.order_id for r in stored.collect()) == [40, 41, 42, 43]


def test_a_batch_without_orders_keeps_the_numbering(spark, shop):
    folder, state, deliver = shop
    for part in ([submission(2, (1, 1))], [submission(4)], [submission(6, (1, 1))]):
        deliver(*part)
        streams.run_order_stream(spark, folder, state)
    assert lines(streams.order_intake_stream(spark, folder, state)) == [(41, 2, 1), (42, 6, 1)]


def test_failed_batch_is_loaded_once(spark, shop, monkeypatch):
    """A batch that fails before it is published shows nothing and later gets the same ids."""
    folder, state, deliver = shop
    deliver(submission(1, (1, 1)))
    streams.run_order_stream(spark, folder, state)
    deliver(submission(2, (1, 1), (3, 1)))
    write = orders.write_table

    def write_and_fail(df, path):
        write(df, path)
        raise RuntimeError("made-up failure after the rows were written")

    monkeypatch.setattr(orders, "write_table", write_and_fail)
    with pytest.raises(Exception, match="made-up failure"):
        streams.run_order_stream(spark, folder, state)
    assert [r.order_id for r in orders.judged(spark, state).collect()] == [41]
    monkeypatch.undo()
    assert lines(streams.order_intake_stream(spark, folder, state)) == [(41, 1, 1), (42, 2, 1), (42, 2, 3)]


def test_published_batch_that_runs_again_changes_nothing(spark, shop):
    folder, state, deliver = shop
    for n in (1, 2):
        deliver(submission(n, (1, 1)))
        streams.run_order_stream(spark, folder, state)
    before = {r.folder for r in spark.read.parquet(f"{state}/published").collect()}
    # Forget that the last batch finished, as after a crash between publishing and Spark's own commit.
    commits = os.path.join(state, "_checkpoint", "commits")
    for name in ("1", ".1.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert lines(streams.order_intake_stream(spark, folder, state)) == [(41, 1, 1), (42, 2, 1)]
    assert {r.folder for r in spark.read.parquet(f"{state}/published").collect()} == before
