"""What buyers put into their orders: purchases entered twice, and products
that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.session import cut_lineage


def double_entered_orders(orders: DataFrame, items: DataFrame, hours: int = 24) -> DataFrame:
    """Orders that repeat a purchase under a new id within ``hours``: same phone,
    amount and item rows, in any order. ``repeats`` is the last such order
    before it. Orders without a phone, amount or time repeat nothing.

    Items are only compared for orders that follow, or are followed by, one of
    the same phone and amount soon enough, which few are."""
    span = F.make_dt_interval(hours=F.lit(hours))
    # Both the time of an order and its id decide which of two came first.
    in_order = ("order_date_time", "order_id")
    alike = Window.partitionBy("mobile_number", "total_amount").orderBy(*in_order)
    before, after = F.lag("order_date_time").over(alike), F.lead("order_date_time").over(alike)
    suspects = cut_lineage(
        orders.dropna(subset=["mobile_number", "total_amount", "order_date_time"])
        .withColumn("suspect", (before + span >= F.col("order_date_time")) | (F.col("order_date_time") + span >= after))
        .where("suspect").drop("suspect"))
    contents = items.join(suspects.select("order_id"), "order_id", "left_semi").groupBy("order_id", "sku_id", "sku_count").agg(
        F.count("*").alias("n")).groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct("sku_id", "sku_count", "n"))).alias("contents"))
    same = Window.partitionBy("mobile_number", "total_amount", "contents").orderBy(*in_order)
    return suspects.join(contents, "order_id", "left").withColumn("last", F.lag(F.struct("order_id", "order_date_time")).over(same)).where(
        F.col("last.order_date_time") + span >= F.col("order_date_time")).select(
        "order_id", F.col("last.order_id").alias("repeats"), "mobile_number", "order_date_time", "total_amount")


def products_bought_together(items: DataFrame) -> DataFrame:
    """Each pair of products that share an order: in how many orders they are
    together and alone or not, and the lift, which is above 1 where they meet
    more often than chance would have it.

    Every order becomes one row with its distinct products, so that pairs form
    without a join of items with items."""
    baskets = cut_lineage(items.where("order_id is not null").groupBy("order_id").agg(
        F.sort_array(F.collect_set("sku_id")).alias("skus")))
    holding = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count("*").alias("orders"))
    placed = baskets.where(F.size("skus") > 1).select("skus", F.posexplode("skus").alias("place", "sku_a"))
    pairs = placed.select("sku_a", F.explode(F.slice("skus", F.col("place") + 2, F.size("skus"))).alias("sku_b")).groupBy(
        "sku_a", "sku_b").agg(F.count("*").alias("orders_together"))
    side = lambda name: holding.select(F.col("sku").alias(f"sku_{name}"), F.col("orders").alias(f"orders_{name}"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(side("a"), "sku_a").join(side("b"), "sku_b").select(
        "sku_a", "sku_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * baskets.agg(F.count("*")).scalar() / chance).alias("lift"))
