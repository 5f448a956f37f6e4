"""Change propagation for payments: what the insert and delete triggers do.

A change feed row is an ``Insert`` (a new payment with all its values) or a
``Delete`` (only a payment id).  Rows are applied in ``change_id`` order
whatever batch they arrived in; replayed copies (same ``change_id``) count
once.  An insert with a NULL amount is quarantined and has no effect.  An
insert adds its payment and its amount to its invoice's paid total; a delete
removes the payment if it exists at that point — from the base table or from
an earlier insert — and subtracts its amount (NULL counting 0); otherwise it
does nothing.  Every effective change yields one audit row.

The order of a payment's changes is resolved in ``streaming.payments``, for
streams and whole tables alike.  Here, invoice deltas are summed per invoice
(map-side partial aggregation collapses busy invoices), and only invoices that a
change touches are joined, never the whole payment table with itself.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_wall_time

INSERT = "Insert"
DELETE = "Delete"
PAYMENT_VALUES = ["client_id", "invoice_id", "date", "amount", "payment_method"]


def zero() -> Column:
    """Decimal zero, the amount a NULL counts as."""
    return F.lit(Decimal("0.00"))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``.

    Rows sharing a change id are exact copies (replays), so a hash distinct on
    the whole row removes them; unlike keeping the first row per id, it runs
    as a code-generated hash aggregate with map-side combining and no sort.
    """
    return changes.distinct()


def is_quarantined(action: str = "action_type", amount: str = "amount") -> Column:
    """An insert without an amount cannot be applied."""
    return (F.col(action) == INSERT) & F.col(amount).isNull()


def split_inserts(changes: DataFrame, deduplicated: bool = False) -> tuple[DataFrame, DataFrame]:
    """Distinct inserts of the feed: (applicable, quarantined)."""
    inserts = changes.filter(F.col("action_type") == INSERT)
    if not deduplicated:
        inserts = distinct_changes(inserts)
    return (inserts.filter(F.col("amount").isNotNull()),
            inserts.filter(F.col("amount").isNull())
            .withColumn("rule", F.lit("amount is NULL")))


def apply_deltas(invoices: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add per-invoice ``delta`` sums to ``payment_total``, keeping the type.

    ``deltas`` has columns (invoice_id, delta) with any number of rows per
    invoice; they are summed first, so the join sees one row per invoice.
    Invoices without deltas are unchanged; deltas naming no invoice vanish.
    """
    per_invoice = deltas.groupBy("invoice_id").agg(F.sum("delta").alias("_delta"))
    joined = invoices.join(per_invoice, "invoice_id", "left")
    total_type = dict(invoices.dtypes)["payment_total"]
    new_total = (F.col("payment_total") + F.coalesce(F.col("_delta"), zero())).cast(total_type)
    return joined.withColumn("payment_total", new_total).select(*invoices.columns)


def apply_inserts(invoices: DataFrame, inserts: DataFrame) -> DataFrame:
    """After-insert trigger over a batch: each invoice gains the sum of its inserts."""
    return apply_deltas(invoices, inserts.select("invoice_id", F.col("amount").alias("delta")))


def insert_audit(inserts: DataFrame) -> DataFrame:
    """One audit row per applied insert, timed by the change, not the clock."""
    return inserts.select("client_id", "date", "amount", F.lit(INSERT).alias("action_type"),
                          utc_wall_time("changed_at").alias("action_date"))


def touched_versions(base: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """For the payments the feed names: (their ids, their rows before, their rows after).

    Per payment the last valid change decides: an insert leaves its row, a
    delete leaves nothing.  The last change is a ``max_by`` per payment id, a
    partial aggregate, so only one row per payment crosses the shuffle.
    """
    valid = distinct_changes(changes).filter(~is_quarantined())
    last = (valid.groupBy("payment_id")
            .agg(F.max_by(F.struct("action_type", *PAYMENT_VALUES), F.col("change_id")).alias("_l")))
    touched = last.select("payment_id")
    before = base.join(touched, "payment_id", "left_semi")
    after = (last.filter(F.col("_l.action_type") == INSERT)
             .select("payment_id", *[F.col(f"_l.{c}").alias(c) for c in PAYMENT_VALUES])
             .select(*base.columns))
    return touched, before, after


def final_payments(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The payments table after the whole feed; payments no change names stay."""
    touched, _, after = touched_versions(base, changes)
    untouched = base.join(touched, "payment_id", "left_anti")
    return untouched.select(*base.columns).unionByName(after)


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, table_name: str,
                  candidates: DataFrame | None = None) -> DataFrame:
    """Generic change log between two snapshots of one table.

    One row per key whose row differs: 'Insert' (only new), 'Delete' (only
    old) or 'Update' (both, some column differs, NULL equal to NULL), with
    the old and new rows as JSON text.  When ``candidates`` (keys that may
    have changed) is given, only those keys are compared, so an unchanged
    bulk of the table is never shuffled.
    """
    values = [c for c in old.columns if c != key]
    if candidates is not None:
        keys = candidates.select(key).distinct()
        old = old.join(keys, key, "left_semi")
        new = new.join(keys, key, "left_semi")
    o = old.select(key, F.struct(*values).alias("_old"), F.lit(True).alias("_in_old"))
    n = new.select(key, F.struct(*values).alias("_new"), F.lit(True).alias("_in_new"))
    both = o.join(n, key, "full_outer")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    same = F.col("_old").eqNullSafe(F.col("_new"))
    action = (F.when(in_old & in_new & ~same, "Update")
              .when(in_new & ~in_old, INSERT)
              .when(in_old & ~in_new, DELETE))
    return (both.withColumn("action_type", action).filter(F.col("action_type").isNotNull())
            .select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"),
                    "action_type",
                    F.when(in_old, F.to_json("_old")).alias("old_values"),
                    F.when(in_new, F.to_json("_new")).alias("new_values")))
