"""From valid order lines to the order and order-item tables.

Each XML element is one line item that repeats its order's header. The
header of an order is taken from its first line in file order (file name,
then line number); DataFrames have no row order, so the order is always
explicit. All aggregations here are partial (map-side) aggregations, so a
hot order id or phone does not concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.config import ITEM_COLUMNS


def _file_order() -> F.Column:
    return F.struct("file_name", "line_no")


def normalize_orders(typed_lines: DataFrame) -> DataFrame:
    """One header per order id from its first valid line in file order;
    ``first_file`` is that line's file."""
    first = F.min_by(
        F.struct("mobile_number", "order_date_time", "total_amount", "file_name"), _file_order())
    return typed_lines.groupBy("order_id").agg(first.alias("h")).select(
        "order_id",
        F.col("h.mobile_number").alias("mobile_number"),
        F.col("h.order_date_time").alias("order_date_time"),
        F.col("h.total_amount").alias("total_amount"),
        F.col("h.file_name").alias("first_file"),
    )


def normalize_order_items(typed_lines: DataFrame) -> DataFrame:
    """Every valid line as an item; nothing is summed or deduplicated."""
    return typed_lines.select(*ITEM_COLUMNS)


def file_order_headers(typed_lines: DataFrame) -> DataFrame:
    """Per file and order: the header of its first line in that file, the
    file's load date and the order's line count and units in that file."""
    first = F.min_by(F.struct("mobile_number", "order_date_time", "total_amount"), F.col("line_no"))
    return typed_lines.groupBy("file_name", "order_id").agg(
        first.alias("h"),
        F.max("load_date").alias("load_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sku_count").alias("units"),
    ).select(
        "file_name",
        "order_id",
        F.col("h.mobile_number").alias("mobile_number"),
        F.col("h.order_date_time").alias("order_date_time"),
        F.col("h.total_amount").alias("total_amount"),
        "load_date",
        "lines",
        "units",
    )
