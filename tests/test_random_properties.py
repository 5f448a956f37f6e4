"""Randomised checks against brute force: the change-feed rules replayed one
change at a time in Python, a plain window look-back, and a plain global
numbering.  All feeds and tables here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.changes import assign_ids
from ledgerline.operators.sequence import previous_in_key
from ledgerline.streaming import payments as stream

# Derandomised: the same examples every run, so the suite is repeatable.
SETTINGS = settings(max_examples=12, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
PAYMENTS = ("payment_id long, client_id long, invoice_id long, date date, amount decimal(9,2), "
            "payment_method int")
CHANGES = ("change_id long, batch_id long, action_type string, payment_id long, client_id long, "
           "invoice_id long, date date, amount decimal(9,2), payment_method int, changed_at timestamp")
DAY = dt.date(2024, 5, 1)
T0 = dt.datetime(2024, 10, 1)

amounts = st.one_of(st.none(), st.integers(-500, 5000).map(lambda c: Decimal(c).scaleb(-2)))
change = st.tuples(st.sampled_from(["Insert", "Delete"]), st.integers(1, 6), st.integers(1, 3), amounts)


def replay(base: dict, feed: list) -> list:
    """Apply the feed in change order, one change at a time: the audit rows."""
    state = dict(base)
    audit = []
    for change_id, action, pid, invoice, amount in sorted(feed):
        if action == "Insert":
            if amount is None:
                continue
            state[pid] = (invoice, amount)
            audit.append((action, pid, invoice, amount))
        elif pid in state:
            invoice_was, amount_was = state.pop(pid)
            audit.append((action, pid, invoice_was, amount_was))
    return sorted(audit, key=repr)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 10_000)), max_size=60, unique_by=lambda r: r[1]),
       width=st.integers(1, 50))
def test_blocked_look_back_equals_lag(spark, rows, width):
    df = spark.createDataFrame([(k, o, f"v{o}") for k, o in rows], "k long, o long, v string")
    got = previous_in_key(df, "k", "o", ["v"], width=width, low=0)
    want = df.withColumn("_prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("o")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@SETTINGS
@given(keys=st.sets(st.integers(-10**12, 10**12), max_size=80), start=st.integers(0, 10**6))
def test_generated_ids_equal_a_global_numbering(spark, keys, start):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.new_id for r in assign_ids(df, "k", "new_id", start).collect()}
    assert got == {k: start + i + 1 for i, k in enumerate(sorted(keys))}


@SETTINGS
@given(base_ids=st.sets(st.integers(1, 6), max_size=4), feed=st.lists(change, max_size=14),
       replays=st.lists(st.integers(0, 13), max_size=3), width=st.integers(1, 15))
def test_stream_resolution_matches_a_replay(spark, base_ids, feed, replays, width):
    base = {pid: (1 + pid % 3, Decimal(pid * 10)) for pid in base_ids}
    numbered = [(i + 1, action, pid, invoice, amount) for i, (action, pid, invoice, amount) in enumerate(feed)]
    rows = [(cid, 0, action, pid, 7, invoice if action == "Insert" else None, DAY if action == "Insert" else None,
             amount if action == "Insert" else None, 1 if action == "Insert" else None, T0)
            for cid, action, pid, invoice, amount in numbered]
    rows += [rows[i] for i in replays if i < len(rows)]
    recorded = stream.resolve_histories(stream.in_blocks(spark.createDataFrame(rows, CHANGES), width))
    stored = spark.createDataFrame([(pid, 7, invoice, DAY, amount, 1) for pid, (invoice, amount) in base.items()], PAYMENTS)
    got = [(r.action_type, r.payment_id, r.invoice_id, r.amount) for r in stream.settle(recorded, stored).collect()]
    want = replay(base, numbered)
    assert sorted(got, key=repr) == want
