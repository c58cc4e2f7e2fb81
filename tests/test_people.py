"""People behind several ids and phones, against a plain union of records.
All ids and phones are made up."""

import datetime as dt
import random
from decimal import Decimal

from ordersmith.operators.people import unified_customers

ORDERS = "order_id string, mobile_number string, order_date_time timestamp_ntz, total_amount decimal(18,2)"


def plain_report(records, orders):
    """Unite records one after another."""
    people = []
    for cid, phone in records:
        keys = {("id", (cid or "").strip()), ("phone", (phone or "").strip())} - {("id", ""), ("phone", "")}
        touched = [p for p in people if p & keys]
        people = [p for p in people if not p & keys] + [keys.union(*touched)]
    report = {}
    for person in people:
        phones = {v for kind, v in person if kind == "phone"}
        if phones:
            own = [amount for phone, amount in orders if phone.strip() in phones]
            report[min(phones)] = (len(person) - len(phones), len(phones), len(own), float(sum(own)))
    return report


def report(spark, records, orders):
    table = spark.createDataFrame(records, "customer_id string, mobile_number string")
    rows = [(str(n), phone, dt.datetime(2025, 4, 1), Decimal(amount)) for n, (phone, amount) in enumerate(orders)]
    return {r.main_phone: tuple(r)[1:] for r in unified_customers(table, spark.createDataFrame(rows, ORDERS)).collect()}


def test_people_equal_a_plain_union(spark):
    draw = random.Random(1)
    records = [(f"R{draw.randrange(150)}", f"5{draw.randrange(150):03}") for _ in range(90)]
    # A long chain, a phone shared by very many ids, and an id with very many phones.
    records += [(f"L{n // 2}", f"7{(n + 1) // 2:03}") for n in range(120)]
    records += [(f"H{n}", "8000") for n in range(300)] + [("H7", "8001"), ("many", "0900")] + [("many", f"09{n:02}") for n in range(60)]
    records += [(None, "1"), ("", "1 "), (" ", "2"), ("only id", None), ("only id", ""), (" only id ", " "), (None, None), (" H1", "\t8002")]
    orders = [(f"5{draw.randrange(170):03}", draw.randrange(1, 90)) for _ in range(200)]
    orders += [("8000", 2)] * 400 + [(" 8001 ", 5), ("7000", 1), ("7060", 1), ("nobody", 9), ("", 9)]
    found = report(spark, records, orders)
    assert found == plain_report(records, orders)
    assert found["8000"] == (300, 3, 401, 805.0) and found["7000"][:2] == (60, 61)


def test_no_records_and_no_orders(spark):
    assert report(spark, [("A", None)], [("1", 1)]) == {}
    assert report(spark, [("A", "1")], []) == {"1": (1, 1, 0, 0.0)}
