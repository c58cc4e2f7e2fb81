"""Orders of refused days, and the history of regions, against the feed rules
applied row by row."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordersmith.plans import loads, reports
from ordersmith.sources.tables import StoredTables, read_table

from brute_force import clean_customer, type_line, upsert_customer_rows


def customers_by_day(base):
    """The customers before the first load and after each date: id -> [phone, name, region]."""
    state = {r["customer_id"]: [r["mobile_number"], r["customer_name"], r["region"]]
             for r in pq.read_table(f"{base}/stored_customers.parquet").to_pylist()}
    days = {None: {k: list(v) for k, v in state.items()}}
    rows = {(r["load_date"], r["file_name"], r["line_no"]): r for r in pq.read_table(f"{base}/customer_feed.parquet").to_pylist()}
    for day in sorted({key[0] for key in rows}):
        cleaned = [clean_customer(rows[key]) for key in sorted(rows) if key[0] == day]
        upsert_customer_rows(state, [c for c in cleaned if c])
        days[day] = {k: list(v) for k, v in state.items()}
    return days


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recovered_orders(spark, data_dir, scratch, folder):
    base = os.path.join(data_dir, folder)
    phones = {c[0] for c in list(customers_by_day(base).values())[-1].values()}
    versions = {}
    for line in filter(None, map(type_line, pq.read_table(f"{base}/order_lines.parquet").to_pylist())):
        versions.setdefault(line["order_id"], {}).setdefault((line["load_date"], line["file_name"]), []).append(line)
    expected = {r["order_id"]: ["loaded", r["mobile_number"], r["order_date_time"], r["total_amount"], 0, 0]
                for r in pq.read_table(f"{base}/stored_orders.parquet").to_pylist()}
    items = {}
    for r in pq.read_table(f"{base}/stored_order_items.parquet").to_pylist():
        items.setdefault(r["order_id"], []).append(r["sku_count"])
    for order, files in versions.items():
        header = {f: min(lines, key=lambda x: x["line_no"]) for f, lines in files.items()}
        held = sorted(f for f in files if header[f]["mobile_number"] in phones)
        if not held and order in expected:
            continue
        taken = held or sorted(files)
        last = header[taken[-1]]
        phone = expected[order][1] if order in expected else header[taken[0]]["mobile_number"]
        expected[order] = ["loaded" if held else "waiting", phone, last["order_date_time"], last["total_amount"], 0, 0]
        items[order] = [x["sku_count"] for x in files[taken[-1]]]
    for order, row in expected.items():
        row[4:] = len(items.get(order, [])), sum(items.get(order, []))
    out = f"{scratch}/recovered-{folder}"
    rows = loads.recover_from_folder(spark, base, out).collect()
    assert Counter(tuple(r) for r in rows) == Counter((k, *v) for k, v in expected.items())
    assert spark.read.parquet(f"{out}/quarantine").count() > 0
    loaded = {r.order_id for r in rows if r.status == "loaded"}
    assert {r.order_id for r in reports.replay_all(spark, base).collect()} <= loaded


def test_waiting_orders_load_when_their_buyer_comes(spark, data_dir, scratch):
    base = os.path.join(data_dir, "odd")
    out = f"{scratch}/waiting"
    waiting = loads.recover_from_folder(spark, base, out).where("status = 'waiting'").collect()
    assert waiting
    tables = StoredTables.read_published(spark, f"{out}/tables")
    feed, lines = read_table(spark, base, "customer_feed"), read_table(spark, base, "order_lines")
    phone = waiting[0].mobile_number
    # A made-up customer with the phone of a waiting order.
    buyer = spark.createDataFrame([("NEW", "New", phone, "West", "z.csv", 2)], "customer_id string, customer_name string, "
                                  "mobile_number string, region string, file_name string, line_no int").withColumn(
        "load_date", F.lit("2030-01-01").cast("date"))
    later = loads.recover_refused_orders(tables, feed.limit(0).unionByName(buyer.select(
        *[F.col(f.name).cast(f.dataType) for f in feed.schema])), lines.limit(0), f"{out}-later", spark.read.parquet(f"{out}/waiting"))
    status = {r.order_id: tuple(r)[1:] for r in later.collect()}
    assert status[waiting[0].order_id] == ("loaded", *tuple(waiting[0])[2:])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revenue_by_region_then_and_now(spark, data_dir, scratch, folder):
    base = os.path.join(data_dir, folder)
    days = customers_by_day(base)
    dates = [d for d in days if d]
    now = days[dates[-1]]
    ids = {}
    for customer, (phone, _, _) in now.items():
        ids.setdefault(phone, []).append(customer)
    expected = {}
    for r in reports.merged_orders(spark, base).collect():
        for customer in ids.get(r.mobile_number, []):
            past = [d for d in days if (d is None or d <= r.order_date_time.date()) and customer in days[d]]
            then = past[-1] if past else next(d for d in days if customer in days[d])
            for side, region in enumerate((days[then][customer][2], now[customer][2])):
                row = expected.setdefault((f"{r.order_date_time:%Y-%m}", region), [0, 0, 0, 0])
                row[2 * side] += 1
                row[2 * side + 1] += r.total_amount
    found = reports.regional_revenue_history(spark, base, f"{scratch}/regions-{folder}").collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {k: tuple(map(float, v)) for k, v in expected.items()}
    history = spark.read.parquet(f"{scratch}/regions-{folder}")
    assert history.where("valid_to is null").count() == len(now)
    assert history.where("valid_to <= valid_from").isEmpty()
