"""Landed files loaded into the stored tables, against a row-by-row replay of
the same files."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from ordersmith.config import CUSTOMER_FIELDS, ORDER_TAGS
from ordersmith.plans import file_loads
from ordersmith.sources.feed_files import customer_records, order_elements
from ordersmith.sources.tables import StoredTables

from brute_force import clean_customer, daily_loads, type_line


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_are_loaded_and_reported(spark, data_dir, tmp_path, folder):
    base = f"{data_dir}/{folder}"
    table = lambda name: pq.read_table(f"{base}/{name}.parquet").to_pylist()
    customers, lines, expected = [], [], {}
    for file in table("landed_files"):
        placed = {"file_name": file["file_name"], "load_date": file["load_date"]}
        if file["feed"] == "customers":
            rows = [dict(zip((*CUSTOMER_FIELDS, "line_no"), r), **placed) for r in customer_records(file["body"], "")]
            customers += rows
            kept = sum(clean_customer(r) is not None for r in rows)
        else:
            found = order_elements(file["body"])
            rows = [dict(zip((*ORDER_TAGS, "line_no"), r), **placed) for r in found or []]
            lines += rows
            kept = sum(type_line(r) is not None for r in rows)
        malformed = file["feed"] == "orders" and found is None
        expected[file["file_name"]] = ["malformed" if malformed else "loaded", len(rows), kept, len(rows) - kept, file]
    state, orders, items, log = daily_loads(
        table("stored_customers"), {r["order_id"]: (r["mobile_number"], r["order_date_time"], r["total_amount"]) for r in table("stored_orders")},
        [(r["order_id"], r["sku_id"], r["sku_count"]) for r in table("stored_order_items")], customers, lines)
    refused = {day["load_date"] for day in log if day["status"] == "orders_refused"}
    for outcome in expected.values():
        file = outcome.pop()
        if outcome[0] == "loaded" and file["feed"] == "orders" and file["load_date"] in refused:
            outcome[0] = "refused"

    report = file_loads.load_landed_files(spark, base, f"{tmp_path}/load")
    assert report.columns == ["file_name", "feed", "load_date", "status", "records", "accepted", "rejected"]
    assert {r.file_name: [r.status, r.records, r.accepted, r.rejected] for r in report.collect()} == expected
    assert {"malformed", "loaded"} <= {outcome[0] for outcome in expected.values()}
    tables = StoredTables.read_published(spark, f"{tmp_path}/load/tables")
    assert Counter(r.customer_id for r in tables.customers.collect()) == Counter(state.keys())
    assert {r.order_id: [r.mobile_number, r.order_date_time, r.total_amount] for r in tables.orders.collect()} == orders
    assert Counter(tuple(r) for r in tables.items.collect()) == Counter(items)
    assert spark.read.parquet(f"{tmp_path}/load/findings").count() > 0
