"""Table-change jobs: updates, deletes, appends with generated keys, order
loads, payment triggers, payment requests and writes through views.

Every job writes its results to a fresh folder under the shared output
location (``session.new_output_dir``), or to the folder given as ``out``, and
returns the written table read back, so the input files are never overwritten
and later steps start from the written state instead of re-running the whole
lineage.  Side outputs have fixed names below that folder, such as
``rejected``, ``quarantine`` and ``<table>_added``; ``sources.tables.read_grown``
reads a table together with the rows added to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import propagate
from ledgerline.operators.changes import assign_ids, conform, delete_where, update_where
from ledgerline.operators.sequence import number_in_key, previous_in_key
from ledgerline.operators.views import ViewCheckError, restricted_view
from ledgerline.plans.invoicing import balance_view
from ledgerline.session import new_output_dir
from ledgerline.sources.sinks import stage, write_table
from ledgerline.sources.tables import read_table, table_path
from ledgerline.streaming.payments import QUARANTINE, audit_rows, in_blocks, resolve_histories, settle


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _max_id(df: DataFrame, column: str) -> int:
    """Largest id of a table, 0 when it is empty (one value to the driver)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


# ---------------------------------------------------------------------------
# Updates and deletes.


def update_customer_points(spark: SparkSession, data_dir: str,
                           predicate: Column | None = None,
                           added_points: int = 10) -> DataFrame:
    """``UPDATE customers SET points = points + n WHERE predicate`` into a new location."""
    cond = predicate if predicate is not None else F.col("customer_id") == 1
    nxt = update_where(_t(spark, data_dir, "customers"), cond,
                       {"points": F.col("points") + F.lit(added_points)})
    return write_table(nxt, new_output_dir(spark, "customers"))


UPDATE_CUSTOMER_POINTS_SQL = """
SELECT customer_id, first_name, last_name, birth_date, phone, state,
       CASE WHEN customer_id = 1 THEN points + 10 ELSE points END AS points
FROM customers
"""


def delete_payment_where(spark: SparkSession, data_dir: str,
                         predicate: Column | None = None) -> DataFrame:
    """``DELETE FROM payments WHERE predicate``; rows where it is NULL stay."""
    cond = predicate if predicate is not None else F.col("payment_id") == 9
    nxt = delete_where(_t(spark, data_dir, "payments"), cond)
    return write_table(nxt, new_output_dir(spark, "payments"))


DELETE_PAYMENT_WHERE_SQL = "SELECT * FROM payments WHERE NOT coalesce(payment_id = 9, false)"


def accumulate(table: DataFrame, key: str, column: str, sessions: list[DataFrame]) -> DataFrame:
    """Apply increments from several sessions to ``column`` without losing any.

    Each session is a DataFrame of (key, increment) rows.  All increments are
    summed per key first (partial aggregation), then added in one join, so
    two sessions adding 10 to 2273 give 2293 whatever order they ran in.
    Keys without a row in ``table`` are ignored.
    """
    union = sessions[0]
    for more in sessions[1:]:
        union = union.unionByName(more)
    sums = union.groupBy(key).agg(F.sum("increment").alias("_inc"))
    col_type = dict(table.dtypes)[column]
    joined = table.join(sums, key, "left")
    return joined.withColumn(
        column, (F.col(column) + F.coalesce(F.col("_inc"), F.lit(0))).cast(col_type)
    ).select(*table.columns)


# ---------------------------------------------------------------------------
# Appends with generated keys.

PAYMENT_COLUMNS = ["payment_id", "client_id", "invoice_id", "date", "amount", "payment_method"]


def append_payments_generated_ids(spark: SparkSession, data_dir: str,
                                  out: str | None = None) -> DataFrame:
    """Append the feed's inserted payments to payments under newly generated ids.

    New ids continue after the largest existing id in ascending change order.
    The new rows are written as new files next to the table; old files are
    not rewritten.  Returns the whole table afterwards.
    """
    payments = _t(spark, data_dir, "payments")
    out = out or new_output_dir(spark, "payments_added")
    # Numbering reads its input several times; stage the deduplicated inserts once.
    new = write_table(propagate.distinct_changes(
        _t(spark, data_dir, "payment_changes").filter(F.col("action_type") == propagate.INSERT)),
        f"{out}/staged")
    numbered = assign_ids(new.drop("payment_id"), "change_id", "payment_id",
                          _max_id(payments, "payment_id"))
    rows = conform(numbered, payments)
    added = f"{out}/rows"
    rows.write.parquet(added)
    return spark.read.parquet(table_path(data_dir, "payments"), added).select(*PAYMENT_COLUMNS)


APPEND_PAYMENTS_GENERATED_IDS_SQL = """
SELECT * FROM payments
UNION ALL
SELECT (SELECT coalesce(max(payment_id), 0) FROM payments) + row_number() OVER (ORDER BY change_id),
       client_id, invoice_id, date, amount, payment_method
FROM (SELECT DISTINCT ON (change_id) * FROM payment_changes WHERE action_type = 'Insert')
"""


def append_orders_named_columns(spark: SparkSession, data_dir: str,
                                out: str | None = None) -> DataFrame:
    """Append one order header per submission, naming only customer, date and status.

    The other columns take their default (NULL) and order ids continue after
    the largest existing id in ascending intake order.  Returns the appended
    rows; they are written as new files of the orders table.
    """
    orders = _t(spark, data_dir, "store_orders")
    out = out or new_output_dir(spark, "store_orders_added")
    # Copies of a submission are equal rows, so the projected header dedups them
    # without shuffling the item lists; numbering reads its input several times,
    # so the headers are staged once.
    intake = write_table(_t(spark, data_dir, "order_intake")
                         .select("intake_id", "customer_id", "order_date", "status").distinct(),
                         f"{out}/staged")
    numbered = assign_ids(intake, "intake_id", "order_id", _max_id(orders, "order_id"))
    rows = conform(numbered.drop("intake_id"), orders)
    return write_table(rows, f"{out}/rows")


APPEND_ORDERS_NAMED_COLUMNS_SQL = """
SELECT (SELECT coalesce(max(order_id), 0) FROM store_orders) + row_number() OVER (ORDER BY intake_id)
         AS order_id,
       customer_id, order_date, status, CAST(NULL AS VARCHAR) AS comments,
       CAST(NULL AS DATE) AS shipped_date, CAST(NULL AS BIGINT) AS shipper_id
FROM (SELECT DISTINCT ON (intake_id) * FROM order_intake)
"""


def intake_rejection_reason() -> Column:
    """Why a submission cannot load, or NULL when it can (first failing rule)."""
    items = F.col("items")
    bad_item = F.exists(items, lambda i: i["product_id"].isNull() | i["unit_price"].isNull()
                        | i["quantity"].isNull() | (i["quantity"] < 1))
    ids = F.transform(items, lambda i: i["product_id"])
    repeated = F.size(F.array_distinct(ids)) < F.size(ids)
    return (F.when(F.size(items) == 0, "no items")
            .when(bad_item, "invalid item")
            .when(repeated, "product listed twice"))


def load_order_intake(spark: SparkSession, data_dir: str,
                      out: str | None = None) -> DataFrame:
    """Load submitted orders with their lines under new order ids, all or nothing.

    A submission is checked whole, on its own row (the item list is an array,
    so no shuffle is needed to validate it).  Accepted submissions get order
    ids after the largest existing one in ascending intake order; their items
    become order lines with that id.  Headers, lines and rejected submissions
    are written together; there is never an order without lines or a line
    without its order.  Returns the loaded lines.
    """
    orders = _t(spark, data_dir, "store_orders")
    intake = (_t(spark, data_dir, "order_intake").distinct()
              .withColumn("reason", intake_rejection_reason()))
    out = out or new_output_dir(spark, "order_intake_load")
    checked = write_table(intake, f"{out}/checked")
    write_table(checked.filter(F.col("reason").isNotNull()), f"{out}/rejected")
    accepted = checked.filter(F.col("reason").isNull()).drop("reason")
    numbered = write_table(assign_ids(accepted, "intake_id", "order_id", _max_id(orders, "order_id")),
                           f"{out}/numbered")
    lines = (numbered.select("order_id", "intake_id", "customer_id", "order_date", "status",
                             F.explode("items").alias("item"))
             .select("order_id", "intake_id", "customer_id", "order_date", "status",
                     F.col("item.product_id").alias("product_id"),
                     F.col("item.quantity").alias("quantity"),
                     F.col("item.unit_price").alias("unit_price")))
    written = write_table(lines, f"{out}/lines")
    write_table(written.select("order_id", "product_id", "quantity", "unit_price"),
                f"{out}/order_items_added")
    # Headers come last: an order is there only once all its lines are.
    write_table(conform(numbered.select("order_id", "customer_id", "order_date", "status"), orders),
                f"{out}/store_orders_added")
    return written


LOAD_ORDER_INTAKE_SQL = """
WITH s AS (SELECT DISTINCT ON (intake_id) * FROM order_intake),
ok AS (
  SELECT * FROM s
  WHERE len(items) > 0
    AND NOT list_bool_or(list_transform(items, lambda i: i.product_id IS NULL OR i.unit_price IS NULL
                                        OR i.quantity IS NULL OR i.quantity < 1))
    AND len(list_distinct(list_transform(items, lambda i: i.product_id))) = len(items)),
n AS (SELECT (SELECT coalesce(max(order_id), 0) FROM store_orders)
             + row_number() OVER (ORDER BY intake_id) AS order_id, * FROM ok)
SELECT order_id, intake_id, customer_id, order_date, status, u.item.product_id AS product_id,
       u.item.quantity AS quantity, u.item.unit_price AS unit_price
FROM n, (SELECT unnest(n.items) AS item) u
"""

# ---------------------------------------------------------------------------
# Payment triggers and the audit log.


def apply_payment_inserts(spark: SparkSession, data_dir: str,
                          out: str | None = None) -> DataFrame:
    """After-insert trigger for the feed's inserts: raise invoice paid totals,
    log each applied insert, quarantine inserts without an amount."""
    invoices = _t(spark, data_dir, "invoices")
    out = out or new_output_dir(spark, "apply_payment_inserts")
    # The feed is deduplicated once; the three outputs read the staged inserts.
    inserts = write_table(propagate.distinct_changes(
        _t(spark, data_dir, "payment_changes").filter(F.col("action_type") == propagate.INSERT)),
        f"{out}/inserts")
    applicable, quarantined = propagate.split_inserts(inserts, deduplicated=True)
    write_table(quarantined, f"{out}/quarantine")
    write_table(propagate.insert_audit(applicable), f"{out}/audit_added")
    return write_table(propagate.apply_inserts(invoices, applicable), f"{out}/invoices")


APPLY_PAYMENT_INSERTS_SQL = """
WITH ins AS (SELECT DISTINCT ON (change_id) * FROM payment_changes
             WHERE action_type = 'Insert' AND amount IS NOT NULL),
d AS (SELECT invoice_id, sum(amount) AS delta FROM ins GROUP BY invoice_id)
SELECT i.invoice_id, i.number, i.client_id, i.invoice_total,
       CAST(i.payment_total + coalesce(d.delta, 0) AS DECIMAL(9,2)) AS payment_total,
       i.invoice_date, i.due_date, i.payment_date
FROM invoices i LEFT JOIN d ON d.invoice_id = i.invoice_id
"""


def apply_payment_deletes(spark: SparkSession, data_dir: str,
                          out: str | None = None) -> DataFrame:
    """After-delete trigger for the feed's deletes of existing payments: remove
    them, lower their invoices' paid totals and log each removal."""
    invoices = _t(spark, data_dir, "invoices")
    payments = _t(spark, data_dir, "payments")
    # One row per deleted id, timed by its first delete; replayed copies change
    # neither the id set nor the first delete, so no separate dedup is needed.
    deletes = (_t(spark, data_dir, "payment_changes").filter(F.col("action_type") == propagate.DELETE)
               .groupBy("payment_id").agg(F.min_by("changed_at", "change_id").alias("changed_at")))
    out = out or new_output_dir(spark, "apply_payment_deletes")
    # The removed payments are found once and staged; every output reads them.
    removed = write_table(payments.join(deletes, "payment_id"), f"{out}/removed")
    write_table(payments.join(removed.select("payment_id"), "payment_id", "left_anti"), f"{out}/payments")
    write_table(removed.select("client_id", "date", "amount",
                               F.lit(propagate.DELETE).alias("action_type"),
                               propagate.utc_wall_time("changed_at").alias("action_date")),
                f"{out}/audit_added")
    deltas = removed.select("invoice_id", (-F.coalesce(F.col("amount"), propagate.zero())).alias("delta"))
    return write_table(propagate.apply_deltas(invoices, deltas), f"{out}/invoices")


APPLY_PAYMENT_DELETES_SQL = """
WITH del AS (SELECT DISTINCT payment_id FROM payment_changes WHERE action_type = 'Delete'),
gone AS (SELECT p.* FROM payments p JOIN del USING (payment_id)),
d AS (SELECT invoice_id, sum(coalesce(amount, 0)) AS delta FROM gone GROUP BY invoice_id)
SELECT i.invoice_id, i.number, i.client_id, i.invoice_total,
       CAST(i.payment_total - coalesce(d.delta, 0) AS DECIMAL(9,2)) AS payment_total,
       i.invoice_date, i.due_date, i.payment_date
FROM invoices i LEFT JOIN d ON d.invoice_id = i.invoice_id
"""


def payment_audit_log(spark: SparkSession, data_dir: str,
                      out: str | None = None) -> DataFrame:
    """Audit rows for every effective insert and delete of the feed, in change
    order; appended to the audit table as new files, with inserts that lack an
    amount quarantined.  Returns the new audit rows."""
    out = out or new_output_dir(spark, "payment_audit_log")
    # Resolved once, by the rules of the payment stream; both outputs read what was written.
    resolved = write_table(resolve_histories(in_blocks(_t(spark, data_dir, "payment_changes"))), f"{out}/resolved")
    write_table(resolved.filter(F.col("kind") == QUARANTINE).drop("kind", "block")
                .withColumn("rule", F.lit("amount is NULL")), f"{out}/quarantine")
    return write_table(audit_rows(settle(resolved, _t(spark, data_dir, "payments"))), f"{out}/audit_added")


# Effective changes in change order: a delete counts when the payment's previous
# change is an insert, or when it is the first change and the payment exists.
_RESOLVED_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM payment_changes
           WHERE NOT (action_type = 'Insert' AND amount IS NULL)),
s AS (SELECT c.*, lag(action_type) OVER w AS prev_type, lag(client_id) OVER w AS prev_client,
             lag(invoice_id) OVER w AS prev_invoice, lag(date) OVER w AS prev_date,
             lag(amount) OVER w AS prev_amount, lag(payment_method) OVER w AS prev_method
      FROM c WINDOW w AS (PARTITION BY payment_id ORDER BY change_id)),
r AS (SELECT s.change_id, s.payment_id, s.action_type, s.changed_at,
             CASE WHEN s.action_type = 'Insert' THEN s.client_id
                  WHEN s.prev_type = 'Insert' THEN s.prev_client ELSE p.client_id END AS client_id,
             CASE WHEN s.action_type = 'Insert' THEN s.invoice_id
                  WHEN s.prev_type = 'Insert' THEN s.prev_invoice ELSE p.invoice_id END AS invoice_id,
             CASE WHEN s.action_type = 'Insert' THEN s.date
                  WHEN s.prev_type = 'Insert' THEN s.prev_date ELSE p.date END AS date,
             CASE WHEN s.action_type = 'Insert' THEN s.amount
                  WHEN s.prev_type = 'Insert' THEN s.prev_amount ELSE p.amount END AS amount
      FROM s LEFT JOIN payments p ON p.payment_id = s.payment_id
      WHERE s.action_type = 'Insert' OR s.prev_type = 'Insert'
         OR (s.prev_type IS NULL AND p.payment_id IS NOT NULL))
"""

PAYMENT_AUDIT_LOG_SQL = _RESOLVED_SQL + """
SELECT client_id, date, amount, action_type, CAST(timezone('UTC', changed_at) AS TIMESTAMP) AS action_date
FROM r
"""

PAYMENT_CHANGE_STREAM_SQL = _RESOLVED_SQL + """,
d AS (SELECT invoice_id, sum(CASE WHEN action_type = 'Insert' THEN coalesce(amount, 0)
                                  ELSE -coalesce(amount, 0) END) AS delta
      FROM r GROUP BY invoice_id)
SELECT i.invoice_id, i.number, i.client_id, i.invoice_total,
       CAST(i.payment_total + coalesce(d.delta, 0) AS DECIMAL(9,2)) AS payment_total,
       i.invoice_date, i.due_date, i.payment_date
FROM invoices i LEFT JOIN d ON d.invoice_id = i.invoice_id
"""


def payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every payment with the time it began and ended.

    A stored payment is its first version, each insert begins one, and the next
    effective change of the payment ends it, so the payments of any moment are the
    versions that hold then.
    """
    payments = _t(spark, data_dir, "payments")
    valid = stage(propagate.distinct_changes(_t(spark, data_dir, "payment_changes"))
                  .filter(F.col("action_type").isin(propagate.INSERT, propagate.DELETE) & ~propagate.is_quarantined())
                  .withColumn("_from_last", -F.col("change_id")), "payment_versions")
    # Looking back from the last change finds the one that follows.
    inserts = (previous_in_key(valid, "payment_id", "_from_last", ["changed_at"], prefix="next_")
               .filter(F.col("action_type") == propagate.INSERT))
    numbered = number_in_key(inserts, "payment_id", "change_id", "version")
    stored = numbered.select("payment_id").distinct().join(payments, "payment_id", "left_semi").withColumn("_stored", F.lit(1))
    values = ["client_id", "invoice_id", "date", "amount", "payment_method"]
    begun = numbered.join(stored, "payment_id", "left").select(
        "payment_id", (F.col("version") + F.coalesce("_stored", F.lit(0))).cast("int").alias("version"), *values,
        F.col("changed_at").alias("valid_from"), F.col("next_changed_at").alias("valid_to"))
    ended = valid.groupBy("payment_id").agg(F.min_by("changed_at", "change_id").alias("valid_to"))
    first = payments.join(ended, "payment_id", "left").select(
        "payment_id", F.lit(1).alias("version"), *values, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    return first.unionByName(begun)


PAYMENT_HISTORY_SQL = """
WITH events AS (
  SELECT payment_id, NULL AS change_id, 'Insert' AS action_type, client_id, invoice_id, date, amount, payment_method,
         NULL AS changed_at
  FROM payments
  UNION ALL
  SELECT payment_id, change_id, action_type, client_id, invoice_id, date, amount, payment_method, changed_at
  FROM (SELECT DISTINCT * FROM payment_changes)
  WHERE action_type = 'Delete' OR (action_type = 'Insert' AND amount IS NOT NULL)),
spans AS (SELECT *, lead(changed_at) OVER (PARTITION BY payment_id ORDER BY change_id NULLS FIRST) AS valid_to FROM events)
SELECT payment_id, row_number() OVER (PARTITION BY payment_id ORDER BY change_id NULLS FIRST) AS version,
       client_id, invoice_id, date, amount, payment_method, changed_at AS valid_from, valid_to
FROM spans WHERE action_type = 'Insert'
"""


def payment_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic change log between payments before and after the feed.

    Only payment ids the feed names are compared; all other rows are equal in
    both snapshots by construction, so the bulk of the table is read once by a
    semi join and never shuffled.
    """
    _, before, after = propagate.touched_versions(_t(spark, data_dir, "payments"),
                                                  _t(spark, data_dir, "payment_changes"))
    return propagate.snapshot_diff(before, after, "payment_id", "payments")


# ---------------------------------------------------------------------------
# Payment requests (the make-payment procedure).

INVALID_AMOUNT_CODE = "22003"
INVALID_AMOUNT_MESSAGE = "Invalid payment amount"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Mark each request accepted, or rejected with SQLSTATE 22003.

    A NULL, zero or negative amount is rejected, before anything changes.
    """
    ok = F.coalesce(F.col("amount") > 0, F.lit(False))
    return requests.withColumns({
        "accepted": ok,
        "error_code": F.when(~ok, F.lit(INVALID_AMOUNT_CODE)),
        "error_message": F.when(~ok, F.lit(INVALID_AMOUNT_MESSAGE)),
    })


def _payment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment requests: the feed's inserts, one per change id."""
    return propagate.distinct_changes(
        _t(spark, data_dir, "payment_changes").filter(F.col("action_type") == propagate.INSERT)
    ).select("change_id", "invoice_id", "amount", "date")


def validate_payment_requests(spark: SparkSession, data_dir: str,
                              out: str | None = None) -> DataFrame:
    """Every payment request marked accepted or rejected; rejected ones also go to
    a quarantine with their code and message."""
    checked = validate_requests(_payment_requests(spark, data_dir)).drop("date")
    out = out or new_output_dir(spark, "payment_requests")
    written = write_table(checked, f"{out}/checked")
    write_table(written.filter(~F.col("accepted")), f"{out}/quarantine")
    return written


VALIDATE_PAYMENT_REQUESTS_SQL = """
SELECT change_id, invoice_id, amount, coalesce(amount > 0, false) AS accepted,
       CASE WHEN coalesce(amount > 0, false) THEN NULL ELSE '22003' END AS error_code,
       CASE WHEN coalesce(amount > 0, false) THEN NULL ELSE 'Invalid payment amount' END AS error_message
FROM (SELECT DISTINCT ON (change_id) * FROM payment_changes WHERE action_type = 'Insert')
"""


def make_payments(invoices: DataFrame, requests: DataFrame, sequence: str = "change_id") -> DataFrame:
    """Overwrite paid total and payment date from accepted requests.

    Per invoice the accepted request with the greatest ``sequence`` wins
    (``max_by``, a partial aggregate, so a busy invoice never gathers its
    requests in one place).
    """
    latest = (requests.filter("accepted").groupBy("invoice_id")
              .agg(F.max_by(F.struct("amount", "date"), F.col(sequence)).alias("_req")))
    joined = invoices.join(latest, "invoice_id", "left")
    hit = F.col("_req").isNotNull()
    total_type = dict(invoices.dtypes)["payment_total"]
    return joined.withColumns({
        "payment_total": F.when(hit, F.col("_req.amount").cast(total_type)).otherwise(F.col("payment_total")),
        "payment_date": F.when(hit, F.col("_req.date")).otherwise(F.col("payment_date")),
    }).select(*invoices.columns)


def make_payment(spark: SparkSession, data_dir: str,
                 out: str | None = None) -> DataFrame:
    """Apply payment requests that overwrite invoice paid totals and dates.

    Requests are validated first and written with their verdict; rejected
    ones stay in a quarantine and change nothing.  Returns the next invoices.
    """
    out = out or new_output_dir(spark, "make_payment")
    checked = write_table(validate_requests(_payment_requests(spark, data_dir)), f"{out}/requests")
    write_table(checked.filter(~F.col("accepted")), f"{out}/rejected")
    return write_table(make_payments(_t(spark, data_dir, "invoices"), checked), f"{out}/invoices")


MAKE_PAYMENT_SQL = """
WITH r AS (SELECT DISTINCT ON (change_id) * FROM payment_changes
           WHERE action_type = 'Insert' AND amount > 0),
w AS (SELECT invoice_id, arg_max(struct_pack(amount := amount, date := date), change_id) AS req
      FROM r GROUP BY invoice_id)
SELECT i.invoice_id, i.number, i.client_id, i.invoice_total,
       CASE WHEN w.invoice_id IS NULL THEN i.payment_total ELSE CAST(w.req.amount AS DECIMAL(9,2)) END,
       i.invoice_date, i.due_date,
       CASE WHEN w.invoice_id IS NULL THEN i.payment_date ELSE w.req.date END
FROM invoices i LEFT JOIN w ON w.invoice_id = i.invoice_id
"""

# ---------------------------------------------------------------------------
# Writes through the open-balance view.


def view_update_due_date(spark: SparkSession, data_dir: str, predicate: Column | None = None,
                         days: int = 2) -> DataFrame:
    """``UPDATE invoices_with_balance SET due_date = due_date + days WHERE predicate``."""
    cond = predicate if predicate is not None else F.col("invoice_id") == 2
    view = balance_view(_t(spark, data_dir, "invoices"))
    nxt = view.update(cond, {"due_date": F.date_add("due_date", days)})
    return write_table(nxt, new_output_dir(spark, "invoices"))


VIEW_UPDATE_DUE_DATE_SQL = """
SELECT invoice_id, number, client_id, invoice_total, payment_total, invoice_date,
       CASE WHEN invoice_id = 2 AND invoice_total - payment_total > 0
            THEN CAST(due_date + INTERVAL 2 DAY AS DATE) ELSE due_date END AS due_date,
       payment_date
FROM invoices
"""


def view_delete_invoice(spark: SparkSession, data_dir: str,
                        predicate: Column | None = None) -> DataFrame:
    """``DELETE FROM invoices_with_balance WHERE predicate``: only visible rows go."""
    cond = predicate if predicate is not None else F.col("invoice_id") == 1
    nxt = balance_view(_t(spark, data_dir, "invoices")).delete(cond)
    return write_table(nxt, new_output_dir(spark, "invoices"))


VIEW_DELETE_INVOICE_SQL = """
SELECT * FROM invoices WHERE NOT (invoice_id = 1 AND invoice_total - payment_total > 0)
"""


def view_check_option_payment(spark: SparkSession, data_dir: str,
                              predicate: Column | None = None,
                              assignments: dict[str, Column] | None = None,
                              out: str | None = None) -> DataFrame:
    """Set paid totals through the open-balance view WITH CHECK OPTION.

    A write that would move any row out of the view is rejected whole: the
    offending invoice ids are written as the error report and invoices are
    returned exactly as they were.
    """
    cond = predicate if predicate is not None else F.col("invoice_id") == 3
    sets = assignments or {"payment_total": F.col("invoice_total")}
    invoices = _t(spark, data_dir, "invoices")
    out = out or new_output_dir(spark, "view_check_option")
    try:
        nxt = balance_view(invoices).update(cond, sets, check_option=True)
    except ViewCheckError as err:
        report = err.offending.select(F.lit(str(err)).alias("error"), "invoice_id")
        write_table(report, f"{out}/rejected")
        return invoices
    return write_table(nxt, f"{out}/invoices")


# With the default arguments the write would empty invoice 3's balance, so the
# check option rejects it whenever invoice 3 is in the view: invoices stay as they are.
VIEW_CHECK_OPTION_PAYMENT_SQL = "SELECT * FROM invoices"


def view_restricted_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reader-facing view of invoices: payment columns hidden, overpaid
    invoices (data errors under review) hidden, and the published column names
    fixed so the base table can be renamed without breaking readers."""
    invoices = _t(spark, data_dir, "invoices")
    view = restricted_view(
        invoices, F.col("payment_total") <= F.col("invoice_total"),
        {"invoice_id": "invoice_id", "number": "number", "client_id": "client_id",
         "invoice_total": "invoice_total", "invoice_date": "invoice_date", "due_date": "due_date"})
    view.createOrReplaceTempView("invoices_restricted")
    return spark.table("invoices_restricted")


VIEW_RESTRICTED_INVOICES_SQL = """
SELECT invoice_id, number, client_id, invoice_total, invoice_date, due_date
FROM invoices WHERE payment_total <= invoice_total
"""


def insert_through_view(invoices: DataFrame, rows: DataFrame, check_option: bool = False) -> DataFrame:
    """``INSERT INTO invoices_with_balance``: view columns map back to invoices."""
    return balance_view(invoices).insert(rows, check_option=check_option)

