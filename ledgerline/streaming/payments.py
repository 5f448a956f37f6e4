"""Keep invoice paid totals and the payment audit log current from a stream of
payment changes.

Each payment's changes are kept by Spark's own streaming aggregation, cut into
blocks of ``BLOCK_CHANGES`` change numbers: ``groupBy(payment_id,
block).agg(collect_set(...))`` in update mode holds one small buffer per payment
and block in the state store.  A payment with any number of changes is thus many
state entries, never a large one, and a micro-batch touches only the blocks its
changes fall into.  A set drops replayed copies on arrival.  ``foreachBatch``
resolves each touched block in change order with array functions, all on the JVM,
so a batch costs work in proportion to the changes it brings.

Within a block every effect is known but one: a delete that is the block's first
valid change removes what the payment was before.  The block records that delete
as open, and its own last valid change for later blocks.  Readers settle the open
deletes: the last change of the nearest earlier block decides, and without one
the row of the base payments table, if there is one.

A change that arrives late (in a later batch than its change order) lands in its
block at the right place, and what the latest batch recorded for a block replaces
earlier records.  Signed sums commute, so invoice totals are the base totals plus
the current effects, and no watermark is needed.

Each batch writes one folder named by its batch id, with overwrite, so a
batch Spark replays after a failure rewrites the same folder.  Every
``MERGED`` folders are merged into one of the next level, which keeps only the
latest rows of each block, so a reader opens a few folders (their number
grows with the logarithm of the batches) and sees the totals of the last
finished batch at any time, while the stream runs too.  The query's
checkpoint holds the progress and the state, so a stopped stream restarts
where it left off.  State does not expire: a delete may come weeks after its
insert.  The session's recommended settings keep it in RocksDB, outside the
executors' heap.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import propagate

INSERT, DELETE = propagate.INSERT, propagate.DELETE
VALUES = ["client_id", "invoice_id", "date", "amount", "payment_method"]
# change_id leads, so sorting the history structs sorts by change order.
HISTORY_FIELDS = ["change_id", "action_type", "changed_at", *VALUES]

# Folders merged into one of the next level.
MERGED = 8

# Change numbers in a block of a payment's history.
BLOCK_CHANGES = 1024
BLOCK = ["payment_id", "block"]

# Kinds of rows a batch records for each block it touched.
TOUCHED, EFFECT, OPEN, LAST, QUARANTINE = "touched", "effect", "open", "last", "quarantine"


def _quarantined(c: Column) -> Column:
    return (c["action_type"] == INSERT) & c["amount"].isNull()


def _effect(c: Column, i: Column) -> Column:
    """The effect of the ``i``-th (0-based) change of a sorted valid history."""
    prev = F.when(i > 0, F.element_at(F.col("_valid"), i))
    is_insert = c["action_type"] == INSERT
    prev_insert = F.coalesce(prev["action_type"] == INSERT, F.lit(False))
    kind = (F.when(is_insert, F.lit(EFFECT))
            .when(prev.isNull(), F.lit(OPEN))
            .when(prev_insert, F.lit(EFFECT)))
    values = {v: F.when(is_insert, c[v]).when(prev_insert, prev[v]) for v in VALUES}
    return F.struct(kind.alias("kind"), c["change_id"].alias("change_id"),
                    c["action_type"].alias("action_type"), c["changed_at"].alias("changed_at"),
                    *[col.alias(v) for v, col in values.items()])


def _field_types(histories: DataFrame) -> dict[str, str]:
    element = histories.schema["history"].dataType.elementType
    return {f.name: f.dataType.simpleString() for f in element.fields}


def resolve_histories(histories: DataFrame) -> DataFrame:
    """Rows recorded for blocks with the given changes.

    For each block: one ``touched`` row, one ``effect`` row per effective change
    (with the payment row it adds or removes), an ``open`` row for a delete that
    comes first (what it removes lies before the block), a ``last`` row with the
    last valid change, and a ``quarantine`` row per insert without an amount.
    """
    staged = (histories
              .withColumn("_all", F.array_distinct("history"))
              .withColumn("_valid", F.array_sort(F.filter("_all", lambda c: ~_quarantined(c))))
              .withColumn("_bad", F.filter("_all", _quarantined)))
    effects = F.filter(F.transform("_valid", _effect), lambda e: e["kind"].isNotNull())
    quarantine = F.transform("_bad", lambda c: F.struct(
        F.lit(QUARANTINE).alias("kind"), *[c[f].alias(f) for f in HISTORY_FIELDS]))
    touched = F.array(F.struct(
        F.lit(TOUCHED).alias("kind"),
        *[F.lit(None).cast(t).alias(f) for f, t in _field_types(histories).items()]))
    last = F.transform(F.slice("_valid", F.greatest(F.size("_valid"), F.lit(1)), 1), lambda c: F.struct(
        F.lit(LAST).alias("kind"), *[c[f].alias(f) for f in HISTORY_FIELDS]))
    rows = F.concat(touched, effects, last, quarantine)
    return staged.select(*BLOCK, F.explode(rows).alias("r")).select(*BLOCK, "r.*")


def settle(rows: DataFrame, base: DataFrame) -> DataFrame:
    """The effects among the recorded ``rows`` of all blocks, with the open deletes
    filled in from the payment's earlier blocks or its row in ``base``."""
    change = ["payment_id", "change_id", "action_type", "changed_at"]
    in_order = Window.partitionBy("payment_id").orderBy("block", F.col("kind") == LAST)
    before = F.lag(F.struct("action_type", *VALUES)).over(in_order)
    opened = (rows.filter(F.col("kind").isin(OPEN, LAST)).withColumn("_before", before)
              .filter(F.col("kind") == OPEN))
    earlier = opened.filter(F.col("_before.action_type") == INSERT).select(
        *change, *[F.col(f"_before.{v}").alias(v) for v in VALUES])
    stored = (opened.filter(F.col("_before").isNull()).select(*change)
              .join(base.select("payment_id", *VALUES), "payment_id"))
    return (rows.filter(F.col("kind") == EFFECT).select(*change, *VALUES)
            .unionByName(earlier).unionByName(stored))


class HistorySink:
    """``foreachBatch``: resolve the updated blocks and write them under the batch id."""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")

    def __call__(self, histories: DataFrame, epoch: int) -> None:
        spark = histories.sparkSession
        (resolve_histories(histories).withColumn("epoch", F.lit(epoch))
         .write.mode("overwrite").parquet(_folder(self.state_dir, 0, epoch)))
        level, done = 1, epoch + 1
        while done % MERGED == 0:
            done //= MERGED
            parts = [_folder(self.state_dir, level - 1, run) for run in range((done - 1) * MERGED, done * MERGED)]
            _newest(spark.read.parquet(*parts)).write.mode("overwrite").parquet(
                _folder(self.state_dir, level, done - 1))
            level += 1
        # One file, which appears at once: readers look for nothing that isn't named here.
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{self.state_dir}/finished/epoch={epoch}")


def _folder(state_dir: str, level: int, run: int) -> str:
    """Where batches ``run * MERGED**level`` to ``(run + 1) * MERGED**level - 1`` are recorded."""
    return f"{state_dir.rstrip('/')}/deltas/level={level}/run={run}"


def _newest(rows: DataFrame) -> DataFrame:
    """The rows recorded by the latest batch that touched each block."""
    latest = rows.filter(F.col("kind") == TOUCHED).groupBy(*BLOCK).agg(F.max("epoch").alias("epoch"))
    return rows.join(latest, [*BLOCK, "epoch"], "left_semi")


def recorded_folders(spark: SparkSession, state_dir: str) -> list[str]:
    """The fewest folders that together hold every finished batch."""
    # The names of the files are enough; none is read.
    files = spark.read.parquet(f"{state_dir.rstrip('/')}/finished").inputFiles()
    batches = 1 + max(int(re.search(r"/epoch=(\d+)/", file)[1]) for file in files)
    folders, start, level = [], 0, 0
    while MERGED ** (level + 1) <= batches:
        level += 1
    while start < batches:
        width = MERGED ** level
        if start + width <= batches:
            folders.append(_folder(state_dir, level, start // width))
            start += width
        else:
            level -= 1
    return folders


def in_blocks(changes: DataFrame, width: int = BLOCK_CHANGES) -> DataFrame:
    """The changes of each payment, gathered in blocks of ``width`` change numbers."""
    block = F.floor(F.col("change_id") / width).alias("block")
    return changes.groupBy("payment_id", block).agg(F.collect_set(F.struct(*HISTORY_FIELDS)).alias("history"))


def start(changes_stream: DataFrame, state_dir: str,
          available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what is there and stops."""
    writer = (in_blocks(changes_stream).writeStream.outputMode("update")
              .foreachBatch(HistorySink(state_dir))
              .option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _recorded(spark: SparkSession, state_dir: str) -> DataFrame:
    return _newest(spark.read.parquet(*recorded_folders(spark, state_dir)))


def current_effects(spark: SparkSession, state_dir: str, base_payments_path: str) -> DataFrame:
    """The effective changes as of the last processed batch."""
    return settle(_recorded(spark, state_dir), spark.read.parquet(base_payments_path))


def quarantined(spark: SparkSession, state_dir: str) -> DataFrame:
    """Inserts received without an amount; they had no effect."""
    return _recorded(spark, state_dir).filter(F.col("kind") == QUARANTINE).drop("kind", "epoch", "block")


def audit_rows(effects: DataFrame) -> DataFrame:
    """The audit log rows of every current effect, each exactly once."""
    return effects.select("client_id", "date", "amount", "action_type",
                          propagate.utc_wall_time("changed_at").alias("action_date"))


def invoice_totals(invoices: DataFrame, effects: DataFrame) -> DataFrame:
    """Invoices with paid totals brought up to date by the current effects."""
    sign = F.when(F.col("action_type") == INSERT, F.lit(1)).otherwise(F.lit(-1))
    deltas = effects.select("invoice_id",
                            (F.coalesce(F.col("amount"), propagate.zero()) * sign).alias("delta"))
    return propagate.apply_deltas(invoices, deltas)


def payments_state(base: DataFrame, effects: DataFrame) -> DataFrame:
    """The payments table after every change received so far: per payment the
    last effective change decides (an insert leaves its row, a delete none);
    payments without effects keep their base row."""
    last = (effects.groupBy("payment_id")
            .agg(F.max_by(F.struct("action_type", *VALUES), F.col("change_id")).alias("_l")))
    kept = (last.filter(F.col("_l.action_type") == INSERT)
            .select("payment_id", *[F.col(f"_l.{c}").alias(c) for c in VALUES]))
    untouched = base.join(last.select("payment_id"), "payment_id", "left_anti")
    return untouched.select(*base.columns).unionByName(kept.select(*base.columns))
