"""Reports on merged orders: buyer retention, products by region and how the
loads restate monthly revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.functions import month_of


def _month_count(month: F.Column) -> F.Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def buyer_retention(orders: DataFrame) -> DataFrame:
    """Per cohort (month of a phone's first order) and month with orders: how
    many of its buyers ordered, how often and for how much. Orders are reduced
    to a row per phone and month before anything is compared."""
    monthly = orders.groupBy("mobile_number", month_of("order_date_time").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    placed = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("mobile_number")))
    rows = placed.groupBy("cohort", "month").agg(
        F.count("*").alias("active_buyers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_buyers"))).over(Window.partitionBy("cohort"))
    return rows.withColumn("cohort_size", size).select(
        "cohort", (_month_count(F.col("month")) - _month_count(F.col("cohort"))).alias("month_number"), "cohort_size",
        "active_buyers", "orders", F.col("revenue").cast("double").alias("revenue"),
        (F.col("active_buyers") / F.col("cohort_size")).alias("retention"))


def sku_sales_by_region(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, buyers and units per SKU and customer region. ``customers``
    hold each phone once and ``orders`` each order once, as the merges leave
    them. A phone brings one row per SKU to the join with customers."""
    per_order = items.groupBy("sku_id", "order_id").agg(F.sum("sku_count").alias("units"))
    per_phone = per_order.join(orders.select("order_id", "mobile_number"), "order_id").groupBy(
        "sku_id", "mobile_number").agg(F.count("*").alias("orders"), F.sum("units").alias("units"))
    return per_phone.join(customers.select("customer_id", "mobile_number", "region"), "mobile_number").groupBy(
        "sku_id", "region").agg(F.sum("orders").alias("orders"), F.count_distinct("customer_id").alias("buyers"),
                                F.sum("units").alias("units"))


def revenue_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month, the orders and revenue before and after a load, and how many
    orders were added, moved between months or repriced."""
    shaped = lambda df, side: df.select("order_id", F.struct(
        month_of("order_date_time").alias("month"), F.col("total_amount").alias("amount")).alias(side))
    both = shaped(before, "old").join(shaped(after, "new"), "order_id", "full_outer")
    sides = both.select("old", "new", F.explode(F.array(F.lit(False), F.lit(True))).alias("is_new"))
    sides = sides.withColumn("own", F.when(F.col("is_new"), F.col("new")).otherwise(F.col("old"))).where("own is not null")
    new, moved = F.col("is_new"), F.col("old.month") != F.col("new.month")
    revenue = lambda side: F.coalesce(F.sum(F.when(side, F.col("own.amount"))).cast("double"), F.lit(0.0))
    return sides.groupBy(F.col("own.month").alias("month")).agg(
        F.count_if(~new).alias("orders_before"), F.count_if(new).alias("orders_after"),
        revenue(~new).alias("revenue_before"), revenue(new).alias("revenue_after"),
        F.count_if(new & F.col("old").isNull()).alias("added_orders"),
        F.count_if(new & moved).alias("moved_in"), F.count_if(~new & moved).alias("moved_out"),
        F.count_if(new & (F.col("old.amount") != F.col("new.amount"))).alias("repriced_orders"))
