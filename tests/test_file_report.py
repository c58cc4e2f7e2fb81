"""Landed files straight to the KPIs, on a small case worked out by hand.
Customers and orders are made up for the test."""

from ordersmith.plans.reports import report_from_files

CUSTOMERS = "customer_id,customer_name,mobile_number,region\n" + "".join(
    f"C{i},Name {i},900000000{i},{region}\n" for i, region in enumerate(["West", "North", "South", "West", "Central"], 1))
# Order, customer, local time, amount, units of each line.
ORDERS = [(1, 1, "2025-10-12T09:15:32", 7450, (2, 1, 3)), (2, 1, "2025-11-01T14:22:10", 5299, (1, 2, 1)),
          (3, 2, "2025-09-30T18:45:55", 8930, (4, 1, 2, 1)), (4, 3, "2025-10-15T11:05:20", 3200, (1, 2)),
          (5, 4, "2025-09-20T09:30:00", 1500, (1,)), (6, 5, "2025-10-28T20:10:05", 6600, (2, 1))]


def orders_xml():
    lines = [f"<order><order_id>O{o}</order_id><mobile_number>900000000{c}</mobile_number>"
             f"<order_date_time>{time}</order_date_time><sku_id>S{o}{i}</sku_id><sku_count>{units}</sku_count>"
             f"<total_amount>{amount}</total_amount></order>"
             for o, c, time, amount, counts in ORDERS for i, units in enumerate(counts)]
    return "<orders>" + "".join(lines) + "</orders>"


def test_files_to_kpis(spark, scratch):
    files = spark.sql("select 'c.csv' file_name, 'customers' feed, date'2025-11-02' load_date, :c body union all "
                      "select 'o.xml', 'orders', date'2025-11-02', :o union all "
                      "select 'cut.xml', 'orders', date'2025-11-02', '<orders>'", args={"c": CUSTOMERS, "o": orders_xml()})
    out = f"{scratch}/file-report"
    rows = {r.kpi: (r.rows, r.amount) for r in report_from_files(files, out, "2025-11-11 09:15:32").collect()}
    assert rows == {"repeat_customers": (1, 12749.0), "monthly_trends": (3, 95067.0), "regional_revenue": (4, 32979.0),
                    "top_customers": (3, 22549.0)}
    assert [r.file_name for r in spark.read.parquet(f"{out}/malformed_files").collect()] == ["cut.xml"]
    west = spark.read.parquet(f"{out}/regional_revenue").where("region = 'West'").first()
    assert (west.customer_count, west.order_count, west.total_revenue, west.max_order_value) == (2, 3, 14249.0, 7450.0)
    months = {r.month: (r.order_count, r.total_items, r.total_revenue) for r in spark.read.parquet(f"{out}/monthly_trends").collect()}
    assert months == {"2025-11": (1, 3, 15897.0), "2025-10": (3, 7, 41950.0), "2025-09": (2, 5, 37220.0)}
