"""Load submitted orders from a stream, each whole and exactly once.

A submission and all its items arrive, are judged and are stored as one row, so
no crash leaves an order without its lines.  Copies are dropped by the stream's
state, whichever batch they arrive in.

Each batch writes its rows to a folder of its own and then publishes that folder
with the last order id it gave out, in one small file.  Readers see published
folders only.  If Spark runs a batch again after a failure, a published one is
left as it is; an unpublished one starts over from the ids of the batch before.
So order ids have no gaps and never change, and nothing is overwritten.

One stream at a time gives out order ids.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.changes import assign_ids
from ledgerline.sources.sinks import stage, write_table

PUBLISHED = "folder string, last_order_id long"


def _published(spark: SparkSession, state_dir: str, epoch: int) -> Row | None:
    """What batch ``epoch`` published, or None."""
    try:
        return spark.read.schema(PUBLISHED).parquet(f"{state_dir}/published/epoch={epoch}").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class OrderSink:
    """``foreachBatch``: give accepted submissions their order ids and publish the batch."""

    def __init__(self, state_dir: str, reason: Column, last_order_id: int):
        self.state_dir, self.reason, self.last_order_id = state_dir.rstrip("/"), reason, last_order_id

    def __call__(self, submissions: DataFrame, epoch: int) -> None:
        spark = submissions.sparkSession
        # A batch that runs again is read whole too: only then does the stream's state follow.
        checked = stage(submissions.withColumn("reason", self.reason), "checked_submissions")
        if _published(spark, self.state_dir, epoch):
            return
        last = _published(spark, self.state_dir, epoch - 1).last_order_id if epoch else self.last_order_id
        accepted = assign_ids(checked.filter("reason IS NULL"), "intake_id", "order_id", last)
        rejected = checked.filter("reason IS NOT NULL").withColumn("order_id", F.lit(None).cast("long"))
        folder = f"{self.state_dir}/batches/{uuid.uuid4().hex}"
        written = write_table(accepted.unionByName(rejected), folder)
        last = written.agg(F.max("order_id")).first()[0] or last
        spark.createDataFrame([(folder, last)], PUBLISHED).coalesce(1).write.mode("append").parquet(
            f"{self.state_dir}/published/epoch={epoch}")


def start(submissions: DataFrame, state_dir: str, reason: Column, last_order_id: int,
          available_now: bool = True) -> StreamingQuery:
    """Start loading the streaming ``submissions``.

    ``reason`` says why a submission can't load and is NULL for one that can.
    The first batch numbers its orders after ``last_order_id``, later ones after
    the batch before.  With ``available_now`` the stream stops when it has
    processed what is there.
    """
    writer = (submissions.dropDuplicates(["intake_id"]).writeStream
              .foreachBatch(OrderSink(state_dir, reason, last_order_id))
              .option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def judged(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every submission of the published batches, with its ``order_id`` or the ``reason`` it has none."""
    batches = spark.read.schema(PUBLISHED).parquet(f"{state_dir.rstrip('/')}/published").select("folder").collect()
    return spark.read.parquet(*[row.folder for row in batches])
