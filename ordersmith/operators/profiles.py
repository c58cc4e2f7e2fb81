"""One-row profiles of the cleaned and normalized feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.config import CUSTOMER_FIELDS, ITEM_COLUMNS, ORDER_COLUMNS
from ordersmith.operators.single_rows import combine_single_rows


def _sorted_regions(customers: DataFrame) -> DataFrame:
    """The distinct region texts as one sorted array (code-point order).
    Regions are de-duplicated in a distributed step before collecting."""
    return customers.select("region").distinct().agg(
        F.array_sort(F.collect_list("region")).alias("regions"))


def customer_profile(customers: DataFrame) -> DataFrame:
    """Rows, distinct ids and the sorted distinct regions."""
    counts = customers.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_records"),
        F.count_distinct("customer_id").cast("bigint").alias("unique_customers"),
    )
    return combine_single_rows(counts, _sorted_regions(customers))


def _order_stats(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.count_distinct("mobile_number").cast("bigint").alias("unique_customers"),
        F.min("order_date_time").alias("first_order_date"),
        F.max("order_date_time").alias("last_order_date"),
        F.sum("total_amount").cast("double").alias("total_revenue"),
    )


def order_profile(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, item rows, distinct buyers, date range and true revenue."""
    lines = items.agg(F.count(F.lit(1)).cast("bigint").alias("total_line_items"))
    return combine_single_rows(_order_stats(orders), lines).select(
        "total_orders", "total_line_items", "unique_customers", "first_order_date",
        "last_order_date", "total_revenue")


def _names(cols) -> F.Column:
    return F.array(*[F.lit(x) for x in cols])


def dataset_summary(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Counts, regions, date range, revenue, distinct SKUs and the column
    names of the three loaded tables."""
    c = customers.agg(F.count(F.lit(1)).cast("bigint").alias("customer_count"))
    i = items.agg(
        F.count(F.lit(1)).cast("bigint").alias("item_count"),
        F.count_distinct("sku_id").cast("bigint").alias("unique_skus"),
    )
    return combine_single_rows(c, _sorted_regions(customers), _order_stats(orders), i).select(
        "customer_count",
        "regions",
        F.col("total_orders").alias("order_count"),
        "first_order_date",
        "last_order_date",
        "total_revenue",
        "item_count",
        "unique_skus",
        _names(CUSTOMER_FIELDS).alias("customer_columns"),
        _names(ORDER_COLUMNS).alias("order_columns"),
        _names(ITEM_COLUMNS).alias("item_columns"),
    )
