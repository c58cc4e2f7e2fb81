"""Every stream, stopped after some days and started again, ends with what
the batch queries make of the same days."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from ordersmith.operators.cleaning import clean_customers
from ordersmith.operators.merge import upsert_customers
from ordersmith.operators.order_lines import rejected_order_lines, typed_with_quarantine
from ordersmith.plans import loads
from ordersmith.sources.tables import StoredTables, read_table, store_by_day
from ordersmith.streaming.tables import StreamedTables


def rows(df):
    """Rows in one order, doubles to nine digits."""
    plain = [tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row) for row in df.collect()]
    return sorted(plain, key=repr)


def same_tables(found, expected):
    assert rows(loads.final_orders_with_items(found)) == rows(loads.final_orders_with_items(expected))
    assert rows(found.customers) == rows(expected.customers)


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    """The first load dates of both feeds, after a day without rows."""
    base = f"{data_dir}/sf0.001"
    customers, lines = read_table(spark, base, "customer_feed"), read_table(spark, base, "order_lines")
    first = lines.agg(F.min("load_date")).first()[0]
    days = [first + timedelta(days=n) for n in range(-1, 4)]
    window = F.col("load_date").isin(days)
    return StoredTables.read(spark, base), customers.where(window), lines.where(window), days


def landed_in_two_runs(spark, folder, lines, days, run):
    """Store the lines of the later days first, run, then those of the earlier ones, and run again."""
    for part in (days[3:], days[:3]):
        store_by_day(lines.where(F.col("load_date").isin(part)), f"{folder}/feed")
        result = run(spark.readStream.schema(lines.schema).parquet(f"{folder}/feed"), f"{folder}/state", f"{folder}/checkpoint")
    return result


def test_tables_after_each_batch_equal_daily_loads(spark, feeds, tmp_path):
    """Merged copies or not, a repeated micro-batch included."""
    stored, customers, lines, days = feeds
    tables, expected = StreamedTables(stored, str(tmp_path), merge_every=2), stored
    for number, day in enumerate(days[1:4]):
        chosen = F.col("load_date") == F.lit(day)
        for _ in range(2):
            tables.add(customers.where(chosen), typed_with_quarantine(lines.where(chosen)), number)
        expected = loads.apply_loads(expected, customers.where(chosen), lines.where(chosen)).tables
        same_tables(tables.current(), expected)
        assert tables.last_day() == day


# Files made up for the test.
CUSTOMERS = "customer_id,customer_name,mobile_number,region\nC{0},Name {0},900000000{0},West\n"
ORDER = ("<order><order_id>O{0}</order_id><mobile_number>900000000{1}</mobile_number><order_date_time>2025-04-0{0}T10:00:00"
         "</order_date_time><sku_id>S1</sku_id><sku_count>{2}</sku_count><total_amount>{0}.50</total_amount></order>")
