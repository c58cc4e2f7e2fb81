"""Repeated purchases, products bought together and the reorder forecast,
compared with direct statements over small random rows."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ordersmith.operators import forecast, purchases

ORDERS = "order_id string, mobile_number string, order_date_time timestamp_ntz, total_amount decimal(18,2)"
ITEMS = "order_id string, sku_id string, sku_count int"
START = dt.datetime(2025, 1, 1)


def random_rows(seed):
    """Orders of few phones, amounts and products, so that many are alike."""
    rng = random.Random(seed)
    orders = [(f"O{i:03}", rng.choice("ab"), START + dt.timedelta(hours=6 * rng.randrange(40)), Decimal(rng.choice([5, 7])))
              for i in range(120)]
    items = [(o[0], rng.choice(["x", "X", "é"]), rng.choice([1, 2])) for o in orders for _ in range(rng.randrange(3))]
    return orders, items


def test_double_entered_orders(spark):
    orders, items = random_rows(1)
    contents = {o[0]: Counter(i[1:] for i in items if i[0] == o[0]) for o in orders}
    expected = {}
    for order in orders:
        earlier = [(o[2], o[0]) for o in orders
                   if (o[1], o[3], contents[o[0]]) == (order[1], order[3], contents[order[0]]) and (o[2], o[0]) < (order[2], order[0])
                   and order[2] - o[2] <= dt.timedelta(hours=24)]
        if earlier:
            expected[order[0]] = max(earlier)[1]
    found = purchases.double_entered_orders(spark.createDataFrame([*orders, ("none", None, START, Decimal(5))], ORDERS),
                                            spark.createDataFrame(items, ITEMS))
    rows = found.collect()
    assert {r.order_id: r.repeats for r in rows} == expected and len(rows) == len(expected) > 10


def test_products_bought_together(spark):
    _, items = random_rows(2)
    baskets = {}
    for order, sku, _ in items:
        baskets.setdefault(order, set()).add(sku)
    holding = Counter(sku for skus in baskets.values() for sku in skus)
    together = Counter(pair for skus in baskets.values() for pair in itertools.combinations(sorted(skus), 2))
    rows = purchases.products_bought_together(spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.sku_a, r.sku_b): (r.orders_together, r.orders_a, r.orders_b, round(r.lift, 9)) for r in rows} == {
        (a, b): (n, holding[a], holding[b], round(n * len(baskets) / (holding[a] * holding[b]), 9)) for (a, b), n in together.items()}
    assert purchases.products_bought_together(spark.createDataFrame([], ITEMS)).isEmpty()


def test_forecast_learns_from_the_past_only(spark):
    as_of = START + dt.timedelta(days=70)
    # Half of the buyers order every week, the others every fifth week.
    weekly = [(f"{b}-{d}", f"buyer {b}", START + dt.timedelta(days=d), Decimal(1))
              for b in range(40) for d in (range(b % 7, 80, 7) if b % 2 else range(3 * b % 35, 80, 35))]
    edges = [("e1", "at the start", as_of, Decimal(1)), ("e2", "until the end", as_of - dt.timedelta(days=7), Decimal(1)),
             ("e3", "until the end", as_of + dt.timedelta(days=7), Decimal(1))]
    orders = spark.createDataFrame(weekly + edges, ORDERS)
    rows = {r.mobile_number: r for r in forecast.reorder_forecast(orders, str(as_of)).collect()}
    past, coming = Counter(), set()
    for _, buyer, time, _ in weekly + edges:
        past[buyer] += time < as_of
        coming |= {buyer} if as_of <= time < as_of + dt.timedelta(days=7) else set()
    assert {b: (r.past_orders, r.ordered_again) for b, r in rows.items()} == {b: (n, b in coming) for b, n in past.items() if n}
    again = sum(r.ordered_again for r in rows.values()) / len(rows)
    error = sum((r.ordered_again - r.reorder_probability) ** 2 for r in rows.values()) / len(rows)
    assert error < again * (1 - again) / 2
    assert min(rows[f"buyer {b}"].reorder_probability for b in range(1, 40, 2)) > 0.7
    without = forecast.reorder_forecast(orders.where(F.col("order_date_time") < F.lit(as_of)), str(as_of)).collect()
    assert {r.mobile_number: r.reorder_probability for r in without} == {b: r.reorder_probability for b, r in rows.items()}
    first = forecast.reorder_forecast(spark.createDataFrame(edges[1:2], ORDERS), str(as_of)).collect()
    assert [r.reorder_probability for r in first] == [0.5]
