"""One person behind several customer ids and phones.

Customers come back with a known id and a new phone, or the other way round.
The upsert matches each record on its own and leaves such people split; here
every chain of shared ids and phones is followed to its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import strip_unicode
from ordersmith.operators.components import connected_components


def people_by_phone(records: DataFrame) -> DataFrame:
    """The person that holds each phone of ``records`` (customer_id,
    mobile_number), named by their smallest phone, as (phone, main_phone).

    Records with equal ids or phones belong to one person, directly or through
    others. Null and blank ids and phones link nothing."""
    known = _stripped(records).where("phone <> ''")
    # Phones of one id are linked to its smallest one, not to each other.
    first = known.where("customer_id <> ''").groupBy("customer_id").agg(F.min("phone").alias("first"))
    links = known.join(first, "customer_id").where("phone <> first").select(F.col("phone").alias("a"), F.col("first").alias("b")).distinct()
    people = connected_components(links).withColumnsRenamed({"node": "phone", "component": "main_phone"})
    return known.select("phone").distinct().join(people, "phone", "left").select("phone", F.coalesce("main_phone", "phone").alias("main_phone"))


def _stripped(records: DataFrame) -> DataFrame:
    return records.select(strip_unicode("customer_id").alias("customer_id"), strip_unicode("mobile_number").alias("phone")).distinct()


def unified_customers(records: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person with a phone: main_phone, the numbers of their
    customer_ids and phones, order_count and total_spent over the orders that
    carry any of these phones. Orders of unknown phones are left out."""
    people = people_by_phone(records)
    ids = _stripped(records).where("customer_id <> ''").join(people, "phone").groupBy("main_phone").agg(
        F.count_distinct("customer_id").alias("customer_ids"))
    # Orders are added up by phone first, so that a busy phone is one row in the join.
    spent = orders.groupBy(strip_unicode("mobile_number").alias("phone")).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("amount"))
    none = F.lit(0)
    return people.join(spent, "phone", "left").groupBy("main_phone").agg(
        F.count("*").alias("phones"), F.coalesce(F.sum("orders"), none).alias("order_count"),
        F.coalesce(F.sum("amount"), none).cast("double").alias("total_spent")).join(ids, "main_phone", "left").select(
        "main_phone", F.coalesce("customer_ids", none).alias("customer_ids"), "phones", "order_count", "total_spent")
