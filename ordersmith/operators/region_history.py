"""The regions that customers have had, and revenue by region as it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.functions import month_of
from ordersmith.operators.merge import customer_targets


def region_history(stored: DataFrame, cleaned_feed: DataFrame, seq_cols: tuple[str, ...]) -> DataFrame:
    """One row per customer and region they had: customer_id, mobile_number,
    region, and the dates from which and before which it was valid.

    ``cleaned_feed`` is merged into ``stored`` date by date; ``seq_cols`` order
    its rows and start with load_date. valid_from is null for the region of the
    stored table, valid_to for the present one."""
    rows, _ = customer_targets(stored, cleaned_feed, seq_cols)
    daily = rows.groupBy(F.col("target").alias("customer_id"), F.col("seq.load_date").alias("valid_from")).agg(
        F.max_by("region", "seq").alias("region"), F.min(F.when(F.col("inserts"), F.col("mobile_number"))).alias("mobile_number"))
    known = stored.select("customer_id", F.lit(None).cast("date").alias("valid_from"), "region", "mobile_number").unionByName(daily)
    by_date = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    changed = known.select(
        "customer_id", "valid_from", "region", F.first("mobile_number", ignorenulls=True).over(by_date).alias("mobile_number"),
        F.lag("region").over(by_date).alias("earlier"), F.row_number().over(by_date).alias("place")).where(
        (F.col("place") == 1) | ~F.col("region").eqNullSafe(F.col("earlier")))
    return changed.select("customer_id", "mobile_number", "region", "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"))


def revenue_by_region_history(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue per month and region: by the region that the customer
    had on the day of the order (``then``; the first one, if they came later) and
    by the present one (``now``). Orders without a customer are left out.

    Orders are added up by phone and day first, so a busy phone brings at most
    a row a day to the join."""
    daily = orders.groupBy("mobile_number", F.col("order_date_time").cast("date").alias("day"),
                           month_of("order_date_time").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    first = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))) == 1
    spans = history.withColumn("first", first)
    then = (F.col("first") | (F.col("valid_from") <= F.col("day"))) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    now = F.col("valid_to").isNull()
    placed = daily.join(spans, "mobile_number").select("month", "region", "orders", "revenue", then.alias("then"), now.alias("now")).where(
        "then or now")
    total = lambda value, side: F.coalesce(F.sum(F.when(F.col(side), F.col(value))), F.lit(0))
    return placed.groupBy("month", "region").agg(*[
        column for side in ("then", "now") for column in (
            total("orders", side).alias(f"orders_{side}"), total("revenue", side).cast("double").alias(f"revenue_{side}"))])
