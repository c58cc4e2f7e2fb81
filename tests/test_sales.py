"""Reports on merged orders, on small rows worked out by hand."""

from decimal import Decimal

from ordersmith.operators import sales
from ordersmith.plans import feed_reports, reports

ORDERS = "order_id string, mobile_number string, order_date_time string, total_amount decimal(18,2)"


def orders(spark, *rows):
    df = spark.createDataFrame([(o, m, t, Decimal(a)) for o, m, t, a in rows], ORDERS)
    return df.withColumn("order_date_time", df.order_date_time.cast("timestamp_ntz"))


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_retention(spark):
    given = orders(spark, ("1", "a", "2024-12-31", 5), ("2", "a", "2025-02-01", 7), ("3", "b", "2024-12-01", 1),
                   ("4", "c", "2025-02-03", 2), ("5", "c", "2025-02-04", 2))
    assert rows(sales.buyer_retention(given)) == [
        ("2024-12", 0, 2, 2, 2, 6.0, 1.0), ("2024-12", 2, 2, 1, 1, 7.0, 0.5), ("2025-02", 0, 1, 1, 2, 4.0, 1.0)]


def test_sku_sales(spark):
    customers = spark.createDataFrame([("A", "a", "West"), ("B", "b", "West"), ("C", "c", "west")],
                                      "customer_id string, mobile_number string, region string")
    given = orders(spark, ("1", "a", "2025-01-01", 1), ("2", "a", "2025-01-01", 1), ("3", "b", "2025-01-01", 1),
                   ("4", "c", "2025-01-01", 1), ("5", "unknown", "2025-01-01", 1))
    items = spark.createDataFrame([("1", "x", 2), ("1", "x", 2), ("2", "x", 1), ("3", "x", -1), ("4", "x", 0), ("5", "x", 9),
                                   ("none", "x", 9)], "order_id string, sku_id string, sku_count int")
    assert rows(sales.sku_sales_by_region(customers, given, items)) == [("x", "West", 3, 2, 4), ("x", "west", 1, 1, 0)]


def test_restatement(spark):
    before = orders(spark, ("1", "a", "2025-01-01", 5), ("2", "a", "2025-01-02", 7))
    after = orders(spark, ("1", "a", "2025-02-01", 6), ("2", "a", "2025-01-02", 7), ("3", "b", "2025-02-02", 1))
    assert rows(sales.revenue_restatement(before, after)) == [
        ("2025-01", 2, 1, 12.0, 7.0, 0, 0, 1, 0), ("2025-02", 0, 2, 0.0, 7.0, 1, 1, 0, 1)]


def test_over_a_folder(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    merged = reports.merged_orders(spark, base)
    assert reports.buyer_retention(spark, base).agg({"orders": "sum"}).first()[0] == merged.count()
    assert reports.sku_sales_by_region(spark, base).count() > 0
    for r in reports.revenue_restatement(spark, base).collect():
        assert r.orders_after == r.orders_before + r.added_orders + r.moved_in - r.moved_out


def test_lines_are_typed_once(spark, data_dir, monkeypatch):
    typings = []
    for name in ("annotate_order_lines", "typed_with_quarantine"):
        typing = getattr(feed_reports, name)
        monkeypatch.setattr(feed_reports, name, lambda *args, typing=typing: typings.append(1) or typing(*args))
    reports.sku_sales_by_region(spark, f"{data_dir}/sf0.001")
    assert len(typings) == 1
