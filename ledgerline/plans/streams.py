"""The streams of payment changes and submitted orders as jobs over the tables in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.changes import conform
from ledgerline.plans.changes import LOAD_ORDER_INTAKE_SQL, intake_rejection_reason
from ledgerline.session import new_output_dir
from ledgerline.sources.sinks import write_table
from ledgerline.sources.tables import read_table, table_path
from ledgerline.streaming import orders
from ledgerline.streaming import payments as stream


def watch(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows in the files under ``path``, present and future.

    ``path`` is a folder the files arrive in (a single local file is watched
    through its folder).
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = path.rstrip("/")
    if os.path.isfile(source):
        source, name = os.path.split(source)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(source)


def finish(query: StreamingQuery) -> None:
    """Wait for a stream that stops by itself, and raise what it failed with."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_change_stream(spark: SparkSession, changes_path: str, state_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every change file under ``changes_path`` that is not yet processed.

    Restarting with the same ``state_dir`` continues from the checkpoint.
    """
    finish(stream.start(watch(spark, changes_path, max_files_per_trigger), state_dir))


def invoices_so_far(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """The invoices with paid totals as of the last finished batch; may be read while the stream runs."""
    return stream.invoice_totals(read_table(spark, data_dir, "invoices"), stream.current_effects(
        spark, state_dir, table_path(data_dir, "payments")))


def payment_change_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream payment_changes into invoice totals, the audit log, the quarantine
    and the payments state; return the invoices after the whole stream.

    With the ``state_dir`` of an earlier run, only changes that arrived since
    are processed.
    """
    out = new_output_dir(spark, "payment_change_stream")
    state = state_dir or f"{out}/state"
    changes_path = table_path(data_dir, "payment_changes")
    run_change_stream(spark, changes_path, state)
    effects = write_table(stream.current_effects(spark, state, table_path(data_dir, "payments")), f"{out}/effects")
    write_table(stream.audit_rows(effects), f"{out}/audit_added")
    write_table(stream.quarantined(spark, state), f"{out}/quarantine")
    write_table(stream.payments_state(read_table(spark, data_dir, "payments"), effects), f"{out}/payments")
    return write_table(stream.invoice_totals(read_table(spark, data_dir, "invoices"), effects),
                       f"{out}/invoices")


def run_order_stream(spark: SparkSession, data_dir: str, state_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Load every file of submitted orders that is not yet loaded.

    Order ids continue after the largest one in store_orders; a restart with the
    same ``state_dir`` continues after the last one given out.
    """
    last = read_table(spark, data_dir, "store_orders").agg(F.max("order_id")).first()[0] or 0
    submissions = watch(spark, table_path(data_dir, "order_intake"), max_files_per_trigger)
    finish(orders.start(submissions, state_dir, intake_rejection_reason(), last))


def orders_so_far(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """store_orders with the orders loaded by the last published batch; may be read while the stream runs."""
    stored = read_table(spark, data_dir, "store_orders")
    loaded = orders.judged(spark, state_dir).filter("order_id IS NOT NULL")
    return stored.unionByName(conform(loaded, stored))


def order_intake_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Lines of all submitted orders, loaded as a stream under new order ids.

    With the ``state_dir`` of an earlier run, only submissions that arrived since
    are loaded; the lines of earlier ones are returned too, under their old ids.
    """
    state = state_dir or new_output_dir(spark, "order_intake_stream")
    run_order_stream(spark, data_dir, state)
    loaded = orders.judged(spark, state).filter("order_id IS NOT NULL")
    return loaded.select("order_id", "intake_id", "customer_id", "order_date", "status",
                         F.inline("items").alias("product_id", "quantity", "unit_price"))


# All submissions that arrive at once get the ids of the batch job.
ORDER_INTAKE_STREAM_SQL = LOAD_ORDER_INTAKE_SQL
