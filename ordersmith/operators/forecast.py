"""How likely each buyer is to order again soon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Past periods whose outcome is learned from.
LEARNED = 6
# Periods that count as recent when a buyer's orders are counted.
RECENT = 8
# Buyers of the average kind that are added to each group, so that small groups
# don't promise too much.
PRIOR = 20


def reorder_forecast(orders: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """For every buyer with an order before ``as_of``: past_orders, whether they
    ordered_again in the ``days`` from then on, and the reorder_probability,
    estimated from earlier orders alone.

    Time is cut into periods of ``days`` before ``as_of``. At the start of each
    of the last LEARNED periods, buyers are grouped by how long ago they ordered
    and how often lately; the share of a group that ordered in the period is
    the estimate for buyers who are in that group now. A buyer brings one row per
    period to these counts, however many orders they placed."""
    at = F.lit(as_of).cast("timestamp_ntz")
    length = days * 86_400_000_000
    # 0 is the last period before as_of, -1 the one that is forecast.
    period = F.floor((F.timestamp_diff("MICROSECOND", F.col("order_date_time"), at) - 1) / F.lit(length)).cast("int")
    active = orders.where("mobile_number is not null").groupBy("mobile_number", period.alias("period")).agg(
        F.count("*").alias("orders")).where("period >= -1")
    # An order is an outcome for the cut just before its period and the past for later cuts.
    cuts = F.sequence(F.lit(0), F.least(F.col("period") + 1, F.lit(LEARNED)))
    seen = active.select("mobile_number", "period", "orders", F.explode(cuts).alias("cut")).withColumn(
        "age", F.col("period") - F.col("cut"))
    past = F.col("age") >= 0
    buyers = seen.groupBy("mobile_number", "cut").agg(
        F.sum(F.when(past, F.col("orders"))).alias("past_orders"), F.min(F.when(past, F.col("age"))).alias("last"),
        F.sum(F.when(past & (F.col("age") < RECENT), F.col("orders")).otherwise(0)).alias("recent"),
        F.max(~past).alias("ordered_again")).where("past_orders is not null")
    buyers = buyers.withColumn("kind", F.struct(F.least("last", F.lit(RECENT)).alias("last"),
                                                F.floor(F.log2(F.col("recent") + 1)).alias("recent")))
    learned = buyers.where("cut > 0").groupBy("kind").agg(
        F.count("*").alias("n"), F.count_if("ordered_again").alias("again"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    overall = learned.agg((total("again") + 1) / (total("n") + 2)).scalar()
    rates = learned.select("kind", ((F.col("again") + PRIOR * overall) / (F.col("n") + PRIOR)).alias("rate"))
    return buyers.where("cut = 0").join(rates, "kind", "left").select(
        "mobile_number", "past_orders", "ordered_again", F.coalesce("rate", overall).alias("reorder_probability"))
