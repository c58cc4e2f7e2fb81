"""Customer, order and item merges, checked against hand-worked cases and
against a row-by-row replay of every daily load."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordersmith.operators.merge import replace_order_items, upsert_customers, upsert_orders
from ordersmith.operators.order_lines import RejectedLinesError, annotate_order_lines, typed_with_quarantine
from ordersmith.plans import loads
from ordersmith.sources.tables import StoredTables, read_table

from brute_force import daily_loads

CUSTOMER = "customer_id string, customer_name string, mobile_number string, region string"
FEED = CUSTOMER + ", file_name string, line_no int"


def merged(spark, stored, batch):
    s = spark.createDataFrame([(i, n, p, "R") for i, p, n in stored], CUSTOMER)
    b = spark.createDataFrame([(i, n, p, "R", "f1", k) for k, (i, p, n) in enumerate(batch)], FEED)
    result = upsert_customers(s, b).customers
    return sorted((r.customer_id, r.mobile_number, r.customer_name) for r in result.collect())


@pytest.mark.parametrize("stored,batch,expected", [
    ([("A", "1", "old")], [("A", "2", "x")], [("A", "1", "x")]),
    ([("A", "1", "old")], [("B", "1", "x")], [("A", "1", "x")]),
    ([("A", "1", "old"), ("B", "2", "old")], [("A", "2", "x")], [("A", "1", "x"), ("B", "2", "old")]),
    ([], [("A", "1", "x"), ("B", "1", "y"), ("B", "2", "z")], [("A", "1", "y"), ("B", "2", "z")]),
    ([("A", "1", "y"), ("B", "2", "z")], [("A", "1", "x"), ("B", "1", "y"), ("B", "2", "z")],
     [("A", "1", "x"), ("B", "2", "z")]),
    # A chain that needs several matching rounds.
    ([], [("A", "2", "a"), ("A", "1", "b"), ("B", "1", "c"), ("B", "3", "d"), ("C", "3", "e")],
     [("A", "2", "b"), ("B", "1", "d"), ("C", "3", "e")]),
])
def test_customer_merge_cases(spark, stored, batch, expected):
    assert merged(spark, stored, batch) == expected


LINE = ("order_id string, mobile_number string, order_date_time timestamp_ntz, sku_id string, "
        "sku_count int, total_amount decimal(18,2), file_name string, line_no int")


def test_order_reload_keeps_phone_and_takes_latest_file(spark):
    import datetime as dt
    from decimal import Decimal
    stored = spark.createDataFrame([("O1", "111", dt.datetime(2025, 1, 5), Decimal("10.00"))],
                                   "order_id string, mobile_number string, order_date_time timestamp_ntz, "
                                   "total_amount decimal(18,2)")
    items = spark.createDataFrame([("O1", "S1", 1), ("O1", "S2", 1), ("O9", "S9", 1)],
                                  "order_id string, sku_id string, sku_count int")
    lines = spark.createDataFrame([
        ("O1", "222", dt.datetime(2025, 1, 1), "S3", 2, Decimal("7.00"), "b.xml", 1),
        ("O2", "333", dt.datetime(2025, 2, 1), "S4", 1, Decimal("5.00"), "a.xml", 1),
        ("O2", "444", dt.datetime(2025, 2, 2), "S5", 1, Decimal("6.00"), "a.xml", 2),
        ("O2", "555", dt.datetime(2025, 2, 3), "S6", 1, Decimal("8.00"), "c.xml", 4),
        ("O2", "555", dt.datetime(2025, 2, 3), "S6", 1, Decimal("8.00"), "c.xml", 5),
    ], LINE)
    orders = {r.order_id: (r.mobile_number, r.order_date_time, r.total_amount)
              for r in upsert_orders(stored, lines).collect()}
    assert orders == {"O1": ("111", dt.datetime(2025, 1, 1), Decimal("7.00")),
                      "O2": ("333", dt.datetime(2025, 2, 3), Decimal("8.00"))}
    got = Counter(tuple(r) for r in replace_order_items(items, lines).collect())
    assert got == Counter([("O9", "S9", 1), ("O1", "S3", 2), ("O2", "S6", 1), ("O2", "S6", 1)])
    twice = upsert_orders(upsert_orders(stored, lines), lines)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, upsert_orders(stored, lines).collect()))


def _rows(path):
    return pq.read_table(path).to_pylist()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_day_by_day_loads(spark, data_dir, scratch, folder):
    base = os.path.join(data_dir, folder)
    result = loads.replay_from_folder(spark, base, f"{scratch}/replay-{folder}")
    stored_orders = {r["order_id"]: (r["mobile_number"], r["order_date_time"], r["total_amount"])
                     for r in _rows(f"{base}/stored_orders.parquet")}
    stored_items = [(r["order_id"], r["sku_id"], r["sku_count"]) for r in _rows(f"{base}/stored_order_items.parquet")]
    state, orders, items, log = daily_loads(
        _rows(f"{base}/stored_customers.parquet"), stored_orders, stored_items,
        _rows(f"{base}/customer_feed.parquet"), _rows(f"{base}/order_lines.parquet"))
    t = result.tables
    assert sorted((r.customer_id, r.mobile_number, r.customer_name, r.region) for r in t.customers.collect()) == \
        sorted((k, v[0], v[1], v[2]) for k, v in state.items())
    assert {r.order_id: (r.mobile_number, r.order_date_time, r.total_amount) for r in t.orders.collect()} == \
        {k: tuple(v) for k, v in orders.items()}
    assert Counter(tuple(r) for r in t.items.collect()) == Counter(items)
    got_log = sorted(tuple(r) for r in result.log.select(*loads.LOG_COLUMNS).collect())
    assert got_log == sorted(tuple(d[c] for c in loads.LOG_COLUMNS) for d in log)
    assert {d["status"] for d in log} == {"loaded", "orders_refused"} or folder == "sf0.001"


def test_daily_load_is_repeatable(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    first = loads.daily_load(spark, base, out_dir=f"{scratch}/day-a").collect()
    second = loads.daily_load(spark, base, out_dir=f"{scratch}/day-b").collect()
    assert first == second
    a = StoredTables.read_published(spark, f"{scratch}/day-a/tables")
    b = StoredTables.read_published(spark, f"{scratch}/day-b/tables")
    for x, y in ((a.customers, b.customers), (a.orders, b.orders), (a.items, b.items)):
        assert x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()
    assert read_table(spark, base, "stored_orders").count() <= a.orders.count()


def test_daily_load_quarantines_and_validates(spark, data_dir, scratch):
    base = os.path.join(data_dir, "odd")
    rejects = annotate_order_lines(read_table(spark, base, "order_lines")).where("failed_fields <> ''")
    day = rejects.agg(F.min("load_date")).first()[0]
    log = loads.daily_load(spark, base, day, out_dir=f"{scratch}/odd-day").first()
    kept = spark.read.parquet(f"{scratch}/odd-day/quarantine")
    assert kept.count() == log.rejected_lines == rejects.where(F.col("load_date") == F.lit(day)).count() > 0
    findings = {(r.table_name, r.rule): r.violations for r in spark.read.parquet(f"{scratch}/odd-day/findings").collect()}
    assert findings["order_lines", "rejected_line"] == log.rejected_lines
    with pytest.raises(RejectedLinesError):
        loads.daily_load(spark, base, day, out_dir=f"{scratch}/strict-day", strict=True)
    assert not os.path.exists(f"{scratch}/strict-day")


def test_load_log_deals_lines_to_more_tasks_as_they_grow(spark, data_dir, monkeypatch):
    base = f"{data_dir}/sf0.001"
    written, cut_lineage = [], loads.cut_lineage
    monkeypatch.setattr(loads, "cut_lineage", lambda df: written.append(df) or cut_lineage(df))
    monkeypatch.setattr(loads, "LINES_PER_PART", 100)
    lines = typed_with_quarantine(read_table(spark, base, "order_lines"))
    loads.load_days(read_table(spark, base, "stored_customers"), read_table(spark, base, "customer_feed"), lines)
    plan = written[-1]._jdf.queryExecution().optimizedPlan().toString()
    assert f", {lines.count() // 100 + 1}" in plan and "RepartitionByExpression" in plan
