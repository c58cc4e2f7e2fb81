"""KPI reports over the stored tables of a data folder.

Each function takes a session and the folder holding the tables and returns
the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.config import LOOKBACK_DAYS, STORED_AS_OF, TOP_N
from ordersmith.operators import kpis
from ordersmith.sources.tables import StoredTables


def stored_repeat_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = StoredTables.read(spark, base_dir)
    return kpis.repeat_customers(t.customers, t.orders)


def stored_monthly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    t = StoredTables.read(spark, base_dir)
    return kpis.monthly_trends(t.orders, t.items, revenue_grain="line")


def stored_monthly_trends_order_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    t = StoredTables.read(spark, base_dir)
    return kpis.monthly_trends(t.orders, t.items, revenue_grain="order")


def stored_regional_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = StoredTables.read(spark, base_dir)
    return kpis.regional_revenue(t.customers, t.orders)


def stored_top_customers(spark: SparkSession, base_dir: str, as_of: str = STORED_AS_OF,
                         days: int = LOOKBACK_DAYS, top_n: int = TOP_N) -> DataFrame:
    t = StoredTables.read(spark, base_dir)
    return kpis.top_customers(t.customers, t.orders, as_of=as_of, days=days, top_n=top_n)


def stored_customer_spend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = StoredTables.read(spark, base_dir)
    return kpis.customer_spend_summary(t.customers, t.orders)


def stored_month_over_month_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    t = StoredTables.read(spark, base_dir)
    return kpis.month_over_month_trends(t.orders)


def stored_table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each stored table, one row per table."""
    t = StoredTables.read(spark, base_dir)
    return table_row_counts(t)


def table_row_counts(tables: StoredTables) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in (("customers", tables.customers), ("orders", tables.orders),
                         ("order_items", tables.items))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
