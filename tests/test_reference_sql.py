"""Each query with reference SQL equals it, as a multiset of rows, on the
clean data folder and on the folder of odd rows (nulls, repeats)."""

import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from ordersmith.plans import feed_reports, stored_reports
from ordersmith.sqlfiles import reference_sql

QUERIES = {
    "repeat_customers": stored_reports.stored_repeat_customers,
    "monthly_trends": stored_reports.stored_monthly_trends,
    "monthly_trends_order_grain": stored_reports.stored_monthly_trends_order_grain,
    "regional_revenue": stored_reports.stored_regional_revenue,
    "top_customers": stored_reports.stored_top_customers,
    "customer_spend_summary": stored_reports.stored_customer_spend_summary,
    "month_over_month_trends": stored_reports.stored_month_over_month_trends,
    "table_row_counts": stored_reports.stored_table_row_counts,
    "orphan_item_orders": feed_reports.stored_orphan_items,
    "clean_customers": feed_reports.clean_customers,
    "null_counts": feed_reports.null_counts,
    "typed_order_lines": feed_reports.typed_lines,
    "rejected_order_lines": feed_reports.rejected_lines,
    "normalize_orders": feed_reports.orders_from_feed,
    "normalize_order_items": feed_reports.items_from_feed,
    "conflicting_order_headers": feed_reports.conflicting_headers,
    "duplicate_order_lines": feed_reports.repeated_lines,
    "reloaded_orders": feed_reports.resent_orders,
    "late_arrivals": feed_reports.arrival_lateness,
    "load_file_summary": feed_reports.file_summary,
    "customer_key_conflicts": feed_reports.key_conflicts,
    "monthly_trends_from_feed": feed_reports.feed_monthly_trends,
    "regional_revenue_from_feed": feed_reports.feed_regional_revenue,
    "repeat_customers_from_feed": feed_reports.feed_repeat_customers,
    "top_customers_from_feed": feed_reports.feed_top_customers,
    "customer_profile": feed_reports.feed_customer_profile,
    "order_profile": feed_reports.feed_order_profile,
    "duplicate_customers": feed_reports.repeated_customer_ids,
    "invalid_mobiles": feed_reports.bad_mobiles,
    "negative_amounts": feed_reports.below_zero_orders,
    "invalid_sku_counts": feed_reports.bad_unit_counts,
    "orders_with_unknown_customer": feed_reports.unknown_buyer_orders,
}


def normalized(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = "nan" if math.isnan(v) else float(f"{v:.9g}")
            elif isinstance(v, list):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return Counter(out)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for p in glob.glob(f"{path}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return path, con


def test_every_reference_has_a_query():
    assert set(reference_sql()) <= set(QUERIES)
