"""The business KPIs over customer, order and item tables.

Each KPI takes its input tables as DataFrames, so the same code serves the
stored tables and tables derived straight from the feeds.

Orders are aggregated per phone *before* the join to customers. A group of
the customer-side KPIs always has exactly one phone (it is a grouping
column), so per-phone totals are exact: a customer row that occurs ``k``
times joins each order ``k`` times, which multiplies sums by ``k`` and
leaves distinct counts alone. This turns a join of every order with the
customers into a join of one row per phone, and the map-side partial
aggregation absorbs hot phones (a reseller account with a large share of
all orders) before any shuffle.

Orders must be unique by order_id, as the stored and the normalized ones are:
each row counts as one order, so no count needs the single ids.

Money is summed exactly as decimal and converted to double at the end.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.config import BUSINESS_ZONE, CUSTOMER_FIELDS, LOOKBACK_DAYS, TOP_N
from ordersmith.functions import month_of

DOUBLE = "double"


def _phone_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("mobile_number").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("total_amount").alias("amount"),
        F.max("total_amount").alias("max_amount"),
        F.min("order_date_time").alias("first_time"),
        F.max("order_date_time").alias("last_time"),
    )


def _customer_groups(customers: DataFrame) -> DataFrame:
    """Distinct customer rows with their multiplicity ``k``."""
    return customers.groupBy(*CUSTOMER_FIELDS).agg(F.count(F.lit(1)).alias("k"))


def _customer_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer group: distinct orders, spend over joined rows and the
    first and last order time, for groups with at least one order."""
    j = _customer_groups(customers).join(_phone_totals(orders), "mobile_number")
    return j.select(
        *CUSTOMER_FIELDS,
        F.col("n_orders").alias("order_count"),
        (F.col("amount") * F.col("k")).alias("spent"),
        F.col("first_time").alias("first_order_date"),
        F.col("last_time").alias("last_order_date"),
    )


def repeat_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with more than one order: order count and total spend,
    by order count, then spend, descending, then the customer columns."""
    t = _customer_totals(customers, orders).where(F.col("order_count") > 1)
    return t.select(
        *CUSTOMER_FIELDS,
        F.col("order_count").cast("bigint").alias("order_count"),
        F.col("spent").cast(DOUBLE).alias("total_spent"),
    ).orderBy(F.desc("order_count"), F.desc("total_spent"), *[F.asc(c) for c in CUSTOMER_FIELDS])


def _order_item_counts(orders: DataFrame, items: DataFrame) -> DataFrame:
    n = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return orders.join(n, "order_id", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))


def monthly_trends(orders: DataFrame, items: DataFrame, revenue_grain: str = "line") -> DataFrame:
    """Orders, lines, buyers and revenue per month ('yyyy-MM'), latest first.

    With ``revenue_grain="line"`` (the historical definition) an order with
    ``n`` item rows counts ``max(n, 1)`` times in revenue and in the
    average's denominator, as if orders were joined to their items before
    summing. ``revenue_grain="order"`` counts each order once and gives true
    revenue. Item counts are aggregated per order before the join.
    """
    if revenue_grain not in ("line", "order"):
        raise ValueError("revenue_grain must be 'line' or 'order'")
    o = _order_item_counts(orders, items)
    w = F.greatest(F.col("n"), F.lit(1)) if revenue_grain == "line" else F.lit(1)
    agg = o.groupBy(month_of("order_date_time").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("n").alias("total_items"),
        F.sum(F.col("total_amount") * w).alias("revenue"),
        F.sum(w).alias("weight"),
        F.count_distinct("mobile_number").alias("unique_customers"),
    )
    denominator = F.col("weight") if revenue_grain == "line" else F.col("order_count")
    return agg.select(
        "month",
        F.col("order_count").cast("bigint"),
        F.col("total_items").cast("bigint"),
        F.col("revenue").cast(DOUBLE).alias("total_revenue"),
        (F.col("revenue").cast(DOUBLE) / denominator).alias("avg_order_value"),
        F.col("unique_customers").cast("bigint"),
    ).orderBy(F.desc("month"))


def regional_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per region of the buyers: distinct customers who ordered, distinct
    orders, revenue over joined rows, its mean and the largest order, by
    revenue descending then region. Regions compare exactly."""
    j = customers.select("customer_id", "region", "mobile_number").join(
        _phone_totals(orders), "mobile_number")
    # Each order has one phone, so distinct orders of a region are the sum over
    # its distinct phones. Every joined row counts once for its customer and
    # once for its phone, which needs one join for both distinct counts.
    by_key = j.select("region", "n_orders", "amount", "max_amount", F.explode(F.array(
        F.struct(F.lit("customer").alias("kind"), F.col("customer_id").alias("key")),
        F.struct(F.lit("phone").alias("kind"), F.col("mobile_number").alias("key")))).alias("of")).groupBy("region", "of").agg(
        F.max("n_orders").alias("n_orders"), F.sum("n_orders").alias("joined_rows"),
        F.sum("amount").alias("amount"), F.max("max_amount").alias("max_amount"))
    customer, phone = F.col("of.kind") == "customer", F.col("of.kind") == "phone"
    revenue = F.sum(F.when(customer, F.col("amount"))).cast(DOUBLE)
    return by_key.groupBy("region").agg(
        F.count_if(customer & F.col("of.key").isNotNull()).alias("customer_count"),
        F.sum(F.when(phone, F.col("n_orders"))).alias("order_count"),
        revenue.alias("total_revenue"),
        (revenue / F.sum(F.when(customer, F.col("joined_rows")))).alias("avg_order_value"),
        F.max("max_amount").cast(DOUBLE).alias("max_order_value"),
    ).orderBy(F.desc("total_revenue"), F.asc("region"))


def cutoff_of(as_of: str | None = None, days: int = LOOKBACK_DAYS):
    """``as_of`` (by default the present time in the business zone) minus
    ``days``, not truncated, as a timestamp_ntz literal."""
    instant = as_of or datetime.now(ZoneInfo(BUSINESS_ZONE)).replace(tzinfo=None).isoformat(" ", "seconds")
    return F.timestamp_add("DAY", F.lit(-int(days)), F.lit(instant).cast("timestamp_ntz"))


def top_customers(customers: DataFrame, orders: DataFrame, as_of: str | None = None,
                  days: int = LOOKBACK_DAYS, top_n: int = TOP_N) -> DataFrame:
    """The ``top_n`` customers by spend on orders at or after ``as_of``
    minus ``days`` (no upper bound), ties by the customer columns ascending.

    The cutoff filter is a literal comparison that reaches the Parquet scan;
    the sort and limit plan as a top-k, not a global sort.
    """
    recent = orders.where(F.col("order_date_time") >= cutoff_of(as_of, days))
    t = _customer_totals(customers, recent)
    return t.select(
        *CUSTOMER_FIELDS,
        F.col("order_count").cast("bigint"),
        F.col("spent").cast(DOUBLE).alias("total_spent"),
        "last_order_date",
        "first_order_date",
    ).orderBy(F.desc("total_spent"), *[F.asc(c) for c in CUSTOMER_FIELDS]).limit(int(top_n))


def customer_spend_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """All-time order count, spend, mean order value and first and last
    order time of every customer with at least one order."""
    t = _customer_totals(customers, orders)
    spent = F.col("spent").cast(DOUBLE)
    return t.select(
        "customer_id",
        "region",
        F.col("order_count").cast("bigint"),
        spent.alias("total_spent"),
        (spent / F.col("order_count")).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
    )


def month_over_month_trends(orders: DataFrame) -> DataFrame:
    """True monthly revenue with the previous calendar month's revenue and
    the relative change; null where the previous month had no orders."""
    monthly = orders.groupBy(month_of("order_date_time").alias("month")).agg(
        F.sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("order_count"),
    )
    following = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    prev = monthly.select(following.alias("month"), F.col("revenue").alias("prev"))
    j = monthly.join(prev, "month", "left")
    revenue = F.col("revenue").cast(DOUBLE)
    prev_revenue = F.col("prev").cast(DOUBLE)
    return j.select(
        "month",
        F.col("order_count").cast("bigint"),
        revenue.alias("revenue"),
        prev_revenue.alias("prev_revenue"),
        F.try_divide(revenue - prev_revenue, prev_revenue).alias("change_ratio"),
    ).orderBy("month")
