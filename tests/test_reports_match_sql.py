"""Each report against its reference SQL, on the odd tables and two scales."""

import pytest

from ordersmith.plans import calendar_reports as cal
from ordersmith.plans import catalog_reports as cat
from ordersmith.plans import join_reports as jr
from ordersmith.plans import line_reports as lr
from ordersmith.plans import order_reports as orr
from tests.oracle import assert_same_rows

CASES = {
    "order_status_counts": (orr.order_status_counts, orr.ORDER_STATUS_COUNTS_SQL, False),
    "distinct_order_row_count": (orr.distinct_order_row_count, orr.DISTINCT_ORDER_ROW_COUNT_SQL, False),
    "order_years": (orr.order_years, orr.ORDER_YEARS_SQL, False),
    "finished_orders_of_month": (orr.finished_orders_of_month, orr.FINISHED_ORDERS_OF_MONTH_SQL, False),
    "orders_of_statuses": (orr.orders_of_statuses, orr.ORDERS_OF_STATUSES_SQL, False),
    "orders_with_missing_values": (orr.orders_with_missing_values, orr.ORDERS_WITH_MISSING_VALUES_SQL, False),
    "orders_complete_rows": (orr.orders_complete_rows, orr.ORDERS_COMPLETE_ROWS_SQL, False),
    "orders_cleaned": (orr.orders_cleaned, orr.ORDERS_CLEANED_SQL, False),
    "orders_standard_columns": (orr.orders_standard_columns, orr.ORDERS_STANDARD_COLUMNS_SQL, False),
    "orders_sql_view": (orr.orders_sql_view, orr.ORDERS_SQL_VIEW_SQL, False),
    "order_status_actions": (orr.order_status_actions, orr.ORDER_STATUS_ACTIONS_SQL, False),
    "order_status_flags": (orr.order_status_flags, orr.ORDER_STATUS_FLAGS_SQL, False),
    "order_text_slices": (orr.order_text_slices, orr.ORDER_TEXT_SLICES_SQL, False),
    "orders_to_json_lines": (orr.orders_to_json_lines, orr.ORDERS_TO_JSON_LINES_SQL, False),
    "order_age_days": (cal.order_age_days, cal.ORDER_AGE_DAYS_SQL, False),
    "order_line_count": (lr.order_line_count, lr.ORDER_LINE_COUNT_SQL, False),
    "min_subtotal_per_order": (lr.min_subtotal_per_order, lr.MIN_SUBTOTAL_PER_ORDER_SQL, False),
    "cheapest_item_of_one_order": (lr.cheapest_item_of_one_order, lr.CHEAPEST_ITEM_OF_ONE_ORDER_SQL, False),
    "cheapest_item_per_order": (lr.cheapest_item_per_order, lr.CHEAPEST_ITEM_PER_ORDER_SQL, False),
    "products_per_order": (lr.products_per_order, lr.PRODUCTS_PER_ORDER_SQL, False),
    "distinct_order_lines": (lr.distinct_order_lines, lr.DISTINCT_ORDER_LINES_SQL, False),
    "describe_order_lines": (lr.describe_order_lines, lr.DESCRIBE_ORDER_LINES_SQL, False),
    "order_items_ranked_within_order": (
        lr.order_items_ranked_within_order, lr.ORDER_ITEMS_RANKED_WITHIN_ORDER_SQL, False),
    "lines_above_subtotal": (lr.lines_above_subtotal, lr.LINES_ABOVE_SUBTOTAL_SQL, False),
    "order_lines_repartition": (lr.order_lines_repartition, lr.ALL_ORDER_LINES_SQL, False),
    "order_lines_coalesce": (lr.order_lines_coalesce, lr.ALL_ORDER_LINES_SQL, False),
    "orders_items_inner": (jr.orders_items_inner, jr.ORDERS_ITEMS_INNER_SQL, False),
    "orders_items_left": (jr.orders_items_left, jr.ORDERS_ITEMS_LEFT_SQL, False),
    "items_orders_right": (jr.items_orders_right, jr.ITEMS_ORDERS_RIGHT_SQL, False),
    "orders_items_full": (jr.orders_items_full, jr.ORDERS_ITEMS_FULL_SQL, False),
    "orders_without_items": (jr.orders_without_items, jr.ORDERS_WITHOUT_ITEMS_SQL, False),
    "customers_without_orders": (jr.customers_without_orders, jr.CUSTOMERS_WITHOUT_ORDERS_SQL, False),
    "customers_left_join_orders": (jr.customers_left_join_orders, jr.CUSTOMERS_LEFT_JOIN_ORDERS_SQL, False),
    "customer_order_join_counts": (jr.customer_order_join_counts, jr.CUSTOMER_ORDER_JOIN_COUNTS_SQL, False),
    "items_of_month": (jr.items_of_month, jr.ITEMS_OF_MONTH_SQL, False),
    "products_sold_either_month": (jr.products_sold_either_month, jr.PRODUCTS_SOLD_EITHER_MONTH_SQL, False),
    "products_sold_both_months_all": (
        jr.products_sold_both_months_all, jr.PRODUCTS_SOLD_BOTH_MONTHS_ALL_SQL, False),
    "products_sold_both_months": (jr.products_sold_both_months, jr.PRODUCTS_SOLD_BOTH_MONTHS_SQL, False),
    "products_sold_first_month_only": (
        jr.products_sold_first_month_only, jr.PRODUCTS_SOLD_FIRST_MONTH_ONLY_SQL, False),
    "products_by_price": (cat.products_by_price, cat.PRODUCTS_BY_PRICE_SQL, False),
    "products_by_category_price": (cat.products_by_category_price, cat.PRODUCTS_BY_CATEGORY_PRICE_SQL, False),
    "top_priced_products": (cat.top_priced_products, cat.TOP_PRICED_PRODUCTS_SQL, True),
    "product_price_rank_in_category": (
        cat.product_price_rank_in_category, cat.PRODUCT_PRICE_RANK_IN_CATEGORY_SQL, False),
    "books_per_author": (cat.books_per_author, cat.BOOKS_PER_AUTHOR_SQL, False),
    "book_theme_counts": (cat.book_theme_counts, cat.BOOK_THEME_COUNTS_SQL, False),
    "shopper_name_text": (cat.shopper_name_text, cat.SHOPPER_NAME_TEXT_SQL, False),
    "order_date_int_keys": (cal.order_date_int_keys, cal.ORDER_DATE_INT_KEYS_SQL, False),
    "order_calendar_fields": (cal.order_calendar_fields, cal.ORDER_CALENDAR_FIELDS_SQL, False),
    "order_epoch_seconds": (cal.order_epoch_seconds, cal.ORDER_EPOCH_SECONDS_SQL, False),
    "order_time_zones": (cal.order_time_zones, cal.ORDER_TIME_ZONES_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, tables, name):
    fn, sql, ordered = CASES[name]
    assert_same_rows(fn(spark, tables), tables, sql, ordered=ordered)


def test_products_come_in_the_promised_order(spark, tables):
    prices = [r["price"] for r in cat.products_by_price(spark, tables).collect()]
    assert prices == sorted(prices)
    keys = [(r["product_category_id"], -r["price"]) for r in cat.products_by_category_price(spark, tables).collect()]
    assert keys == sorted(keys)
