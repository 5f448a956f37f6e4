"""Every report with a SQL statement of its result is compared with DuckDB.

Both engines read the same Parquet tables; rows are compared as bags (or in
order where the order is part of the result), decimals by value and doubles
to six places.  Runs on the sf0.01 tables and on the small table set with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from ledgerline.plans import blog, changes, fulfilment, hr, invoicing, layout, maintenance, store, streams
from tests.conftest import assert_same, data_dir, duck

# (report, SQL, order matters)
CASES = [
    (fulfilment.order_lines_with_notes, fulfilment.ORDER_LINES_WITH_NOTES_SQL, False),
    (fulfilment.order_lines_at_list_price, fulfilment.ORDER_LINES_AT_LIST_PRICE_SQL, False),
    (fulfilment.product_sales, fulfilment.PRODUCT_SALES_SQL, False),
    (fulfilment.customer_name_slices, fulfilment.CUSTOMER_NAME_SLICES_SQL, False),
    (fulfilment.client_functions, fulfilment.CLIENT_FUNCTIONS_SQL, False),
    (fulfilment.open_order_snapshot, fulfilment.OPEN_ORDER_SNAPSHOT_SQL, False),
    (fulfilment.employees_paid_above_manager, fulfilment.EMPLOYEES_PAID_ABOVE_MANAGER_SQL, False),
    (fulfilment.client_monthly_statement, fulfilment.CLIENT_MONTHLY_STATEMENT_SQL, False),
    (fulfilment.restore_order_item_key, fulfilment.RESTORE_ORDER_ITEM_KEY_SQL, False),
    (fulfilment.allocate_stock, fulfilment.ALLOCATE_STOCK_SQL, False),
    (fulfilment.products_bought_together, fulfilment.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    (invoicing.sales_by_client, invoicing.SALES_BY_CLIENT_SQL, False),
    (invoicing.top_clients_by_sales, invoicing.TOP_CLIENTS_BY_SALES_SQL, True),
    (invoicing.client_sales_top_k, invoicing.CLIENT_SALES_TOP_K_SQL, False),
    (invoicing.invoices_with_balance, invoicing.INVOICES_WITH_BALANCE_SQL, False),
    (invoicing.invoice_summary, invoicing.INVOICE_SUMMARY_SQL, False),
    (invoicing.unpaid_invoices_for_client, invoicing.UNPAID_INVOICES_FOR_CLIENT_SQL, False),
    (invoicing.unpaid_invoices_by_client, invoicing.UNPAID_INVOICES_BY_CLIENT_SQL, False),
    (invoicing.invoices_above_client_max, invoicing.INVOICES_ABOVE_CLIENT_MAX_SQL, False),
    (invoicing.invoices_above_all, invoicing.INVOICES_ABOVE_ALL_SQL, False),
    (invoicing.invoices_above_some, invoicing.INVOICES_ABOVE_SOME_SQL, False),
    (invoicing.clients_with_two_invoices, invoicing.CLIENTS_WITH_TWO_INVOICES_SQL, False),
    (invoicing.customers_with_invoices, invoicing.CUSTOMERS_WITH_INVOICES_SQL, False),
    (invoicing.reconcile_invoice_totals, invoicing.RECONCILE_INVOICE_TOTALS_SQL, False),
    (invoicing.payments_report, invoicing.PAYMENTS_REPORT_SQL, False),
    (invoicing.payments_matching_invoice_client, invoicing.PAYMENTS_MATCHING_INVOICE_CLIENT_SQL, False),
    (invoicing.read_invoices_typed, invoicing.READ_INVOICES_TYPED_SQL, False),
    (store.order_item_totals, store.ORDER_ITEM_TOTALS_SQL, False),
    (store.distinct_states, store.DISTINCT_STATES_SQL, False),
    (store.customers_compound_filter, store.CUSTOMERS_COMPOUND_FILTER_SQL, False),
    (store.orders_in_date_range, store.ORDERS_IN_DATE_RANGE_SQL, False),
    (store.order_lines_above_value, store.ORDER_LINES_ABOVE_VALUE_SQL, False),
    (store.customers_in_states, store.CUSTOMERS_IN_STATES_SQL, False),
    (store.customers_name_like, store.CUSTOMERS_NAME_LIKE_SQL, False),
    (store.customers_name_regexp, store.CUSTOMERS_NAME_REGEXP_SQL, False),
    (store.customers_without_phone, store.CUSTOMERS_WITHOUT_PHONE_SQL, False),
    (store.orders_not_shipped, store.ORDERS_NOT_SHIPPED_SQL, False),
    (store.orders_per_customer, store.ORDERS_PER_CUSTOMER_SQL, False),
    (store.distinct_counts, store.DISTINCT_COUNTS_SQL, False),
    (store.sorted_customers, store.SORTED_CUSTOMERS_SQL, True),
    (store.customers_page, store.CUSTOMERS_PAGE_SQL, True),
    (store.orders_labelled_union, store.ORDERS_LABELLED_UNION_SQL, False),
    (store.customers_ca_or_points, store.CUSTOMERS_CA_OR_POINTS_SQL, False),
    (store.product_price_rounding, store.PRODUCT_PRICE_ROUNDING_SQL, False),
    (store.customer_name_functions, store.CUSTOMER_NAME_FUNCTIONS_SQL, False),
    (store.order_date_functions, store.ORDER_DATE_FUNCTIONS_SQL, False),
    (store.order_age_labels, store.ORDER_AGE_LABELS_SQL, False),
    (store.orders_current_year, store.ORDERS_CURRENT_YEAR_SQL, False),
    (store.orders_with_customers, store.ORDERS_WITH_CUSTOMERS_SQL, False),
    (store.shipper_product_pairs, store.SHIPPER_PRODUCT_PAIRS_SQL, False),
    (store.customers_orders_left, store.CUSTOMERS_ORDERS_LEFT_SQL, False),
    (store.customers_orders_left_then_inner, store.CUSTOMERS_ORDERS_LEFT_THEN_INNER_SQL, False),
    (store.customers_orders_left_chain, store.CUSTOMERS_ORDERS_LEFT_CHAIN_SQL, False),
    (store.order_shipping_report, store.ORDER_SHIPPING_REPORT_SQL, False),
    (store.orders_join_using, store.ORDERS_JOIN_USING_SQL, False),
    (store.products_cross_namespace, store.PRODUCTS_CROSS_NAMESPACE_SQL, False),
    (store.customers_by_state, store.CUSTOMERS_BY_STATE_SQL, False),
    (store.customers_by_state_default, store.CUSTOMERS_BY_STATE_SQL, False),
    (store.customers_by_state_optional, store.CUSTOMERS_BY_STATE_OPTIONAL_SQL, False),
    (store.customers_by_state_ifnull, store.CUSTOMERS_BY_STATE_IFNULL_SQL, False),
    (store.customers_without_orders, store.CUSTOMERS_WITHOUT_ORDERS_SQL, False),
    (store.products_never_ordered, store.PRODUCTS_NEVER_ORDERED_SQL, False),
    (store.products_pricier_than, store.PRODUCTS_PRICIER_THAN_SQL, False),
    (store.order_item_key_check, store.ORDER_ITEM_KEY_CHECK_SQL, False),
    (store.foreign_key_check, store.FOREIGN_KEY_CHECK_SQL, False),
    (hr.employees_with_managers, hr.EMPLOYEES_WITH_MANAGERS_SQL, False),
    (hr.employees_above_office_average, hr.EMPLOYEES_ABOVE_OFFICE_AVERAGE_SQL, False),
    (hr.manager_team_rollup, hr.MANAGER_TEAM_ROLLUP_SQL, False),
    (changes.update_customer_points, changes.UPDATE_CUSTOMER_POINTS_SQL, False),
    (changes.delete_payment_where, changes.DELETE_PAYMENT_WHERE_SQL, False),
    (changes.append_payments_generated_ids, changes.APPEND_PAYMENTS_GENERATED_IDS_SQL, False),
    (changes.append_orders_named_columns, changes.APPEND_ORDERS_NAMED_COLUMNS_SQL, False),
    (changes.load_order_intake, changes.LOAD_ORDER_INTAKE_SQL, False),
    (changes.apply_payment_inserts, changes.APPLY_PAYMENT_INSERTS_SQL, False),
    (changes.apply_payment_deletes, changes.APPLY_PAYMENT_DELETES_SQL, False),
    (changes.payment_audit_log, changes.PAYMENT_AUDIT_LOG_SQL, False),
    (changes.validate_payment_requests, changes.VALIDATE_PAYMENT_REQUESTS_SQL, False),
    (changes.make_payment, changes.MAKE_PAYMENT_SQL, False),
    (changes.view_update_due_date, changes.VIEW_UPDATE_DUE_DATE_SQL, False),
    (changes.view_delete_invoice, changes.VIEW_DELETE_INVOICE_SQL, False),
    (changes.view_restricted_invoices, changes.VIEW_RESTRICTED_INVOICES_SQL, False),
    (maintenance.write_payments_audit, maintenance.WRITE_PAYMENTS_AUDIT_SQL, False),
    (maintenance.audit_retention_purge, maintenance.AUDIT_RETENTION_PURGE_SQL, False),
    (maintenance.audit_archive_report, maintenance.AUDIT_ARCHIVE_REPORT_SQL, False),
    (layout.layout_customers_by_state, layout.LAYOUT_CUSTOMERS_BY_STATE_SQL, False),
    (layout.layout_customers_state_points, layout.LAYOUT_CUSTOMERS_STATE_POINTS_SQL, False),
    (layout.layout_audit_by_time, layout.LAYOUT_AUDIT_BY_TIME_SQL, False),
    (layout.layout_audit_client_time, layout.LAYOUT_AUDIT_CLIENT_TIME_SQL, False),
    (layout.customer_group_overlap, layout.CUSTOMER_GROUP_OVERLAP_SQL, False),  # small groups are exact
    (changes.payment_history, changes.PAYMENT_HISTORY_SQL, False),
    (invoicing.invoice_settlement, invoicing.INVOICE_SETTLEMENT_SQL, False),
    (store.customer_retention, store.CUSTOMER_RETENTION_SQL, False),
    (store.order_documents, store.ORDER_DOCUMENTS_SQL, False),
    (layout.layout_name_prefix, layout.LAYOUT_NAME_PREFIX_SQL, False),
    (layout.profile_cardinality, layout.PROFILE_CARDINALITY_SQL, False),
    (layout.profile_prefix_selectivity, layout.PROFILE_PREFIX_SELECTIVITY_SQL, False),
    (layout.profile_key_order, layout.PROFILE_KEY_ORDER_SQL, False),
    (blog.post_postings, blog.POST_POSTINGS_SQL, False),
    (blog.post_word_positions, blog.POST_WORD_POSITIONS_SQL, False),
    (blog.post_search_any, blog.POST_SEARCH_ANY_SQL, False),
    (blog.post_relevance, blog.POST_RELEVANCE_SQL, True),
    (blog.post_search_exclude, blog.POST_SEARCH_EXCLUDE_SQL, False),
    (blog.post_search_require, blog.POST_SEARCH_REQUIRE_SQL, False),
    (blog.post_search_phrase, blog.POST_SEARCH_PHRASE_SQL, False),
    (blog.posts_like_phrase, blog.POSTS_LIKE_PHRASE_SQL, False),
    (streams.payment_change_stream, changes.PAYMENT_CHANGE_STREAM_SQL, False),
    (streams.order_intake_stream, streams.ORDER_INTAKE_STREAM_SQL, False),
    (invoicing.invoice_aging_report, invoicing.INVOICE_AGING_REPORT_SQL, False),
    (invoicing.payment_method_mix, invoicing.PAYMENT_METHOD_MIX_SQL, False),
    (store.order_status_by_year, store.ORDER_STATUS_BY_YEAR_SQL, False),
    (store.monthly_revenue, store.MONTHLY_REVENUE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, report, sql, ordered):
    where = data_dir(folder)
    got = report(spark, where).collect()
    want = duck(where).execute(sql).fetchall()
    assert_same(got, want, ordered=ordered)
