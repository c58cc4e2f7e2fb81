"""Daily loads of the feeds into the stored tables.

A daily load merges the day's cleaned customers (always committed), types
and quarantines the day's order lines, and merges orders and items only if
every order header of the day has a phone held by a customer after the
day's customer merge.

Applying many days in date order needs no loop over days. The merged
customer table only ever gains phones, so whether a day's orders are
refused depends only on when each phone was first held, which one
file-ordered customer merge over all days yields. The order and item merges
compose across days, so the accepted days merge in one pass. A day-by-day
loop would give the same tables with one job chain per day.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.config import BUSINESS_ZONE
from ordersmith.operators.cleaning import clean_customers, read_missing_tokens
from ordersmith.operators.merge import (
    apply_customer_changes,
    customer_changes,
    replace_order_items,
    upsert_orders,
)
from ordersmith.operators.order_lines import require_valid_lines, store_typed, typed_with_quarantine
from ordersmith.plans.feed_reports import FeedDataset, feed_validation_findings
from ordersmith.session import cut_lineage, new_run_dir
from ordersmith.sources.tables import StoredTables, read_table

# Order lines that one task reduces to orders.
LINES_PER_PART = 200_000
DAY_ORDER = ("load_date", "file_name", "line_no")
DAY_FILE_ORDER = ("load_date", "file_name")
LOG_COLUMNS = ("load_date", "status", "customers", "orders", "order_items", "total_records",
               "rejected_lines")
FINAL_COLUMNS = ("mobile_number", "order_date_time", "total_amount", "item_rows", "units")


@dataclass(frozen=True)
class LoadResult:
    """Final tables after the loads and one log row per load date."""

    tables: StoredTables
    log: DataFrame


@dataclass(frozen=True)
class LoadedDays:
    """What the loads of some dates change in the stored tables.

    ``customers``: the changed customers (see ``merge.customer_changes``).
    ``lines``: all typed order lines; ``rejected`` tells those that don't
    parse. ``log``: a row per load date."""

    customers: DataFrame
    lines: DataFrame
    log: DataFrame

    @property
    def accepted_lines(self) -> DataFrame:
        """The valid lines of the days whose orders were not refused."""
        refused = self.log.where("status = 'orders_refused'").select("load_date")
        return self.lines.where("not rejected").join(refused, "load_date", "left_anti")

    def merged_into(self, state: StoredTables) -> StoredTables:
        """The tables ``state`` after these loads."""
        accepted = self.accepted_lines
        return StoredTables(apply_customer_changes(state.customers, self.customers),
                            upsert_orders(state.orders, accepted, DAY_FILE_ORDER),
                            replace_order_items(state.items, accepted, DAY_FILE_ORDER))


def load_days(customer_keys: DataFrame, customer_feed: DataFrame, lines: DataFrame) -> LoadedDays:
    """Work out what the loads of all dates in the two feeds change, given the
    ids and phones of the customers so far. ``lines`` are stored typed lines."""
    changes, _ = customer_changes(customer_keys, clean_customers(customer_feed), DAY_ORDER)
    changes = cut_lineage(changes)
    return LoadedDays(changes, lines, cut_lineage(_load_log(customer_feed, lines, customer_keys, changes)))


def _load_log(customer_feed: DataFrame, lines: DataFrame, customer_keys: DataFrame, changes: DataFrame) -> DataFrame:
    """A row for each load date. Its orders are refused if one has a phone that
    no customer holds after the date's customer merge."""
    kept = F.col("customer_id").isNotNull() & F.col("mobile_number").isNotNull()
    # As many parts as the lines need, so that no task sorts more of them when there are more.
    order = ("load_date", "file_name", "order_id")
    parts = lines.count() // LINES_PER_PART + 1
    orders = lines.where("not rejected").select(*order, "mobile_number", "line_no").repartition(parts, *order).groupBy(*order).agg(
        F.min_by("mobile_number", "line_no").alias("mobile_number"), F.count("*").alias("order_items"))
    held = customer_keys.select(F.col("mobile_number").alias("phone"), F.lit(None).cast("date").alias("since")).unionByName(
        changes.where("mobile_number is not null").select(F.col("mobile_number").alias("phone"), F.col("claim.load_date").alias("since")))
    unknown = orders.join(held, (F.col("mobile_number") == F.col("phone")) & (F.col("since").isNull() | (F.col("since") <= F.col("load_date"))),
                          "left_anti")
    counted = [read_missing_tokens(customer_feed).select("load_date", kept.cast("long").alias("customers")),
             orders.select("load_date", "order_id", "order_items"),
             lines.where("rejected").select("load_date", F.lit(1).alias("rejected_lines")),
             unknown.select("load_date", F.lit(True).alias("refused"))]
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counted).groupBy("load_date").agg(
        F.when(F.max("refused"), "orders_refused").otherwise("loaded").alias("status"), total("customers"),
        F.count_distinct("order_id").alias("orders"), total("order_items"), total("rejected_lines")).select(
        "load_date", "status", "customers", "orders", "order_items",
        (F.col("customers") + F.col("orders") + F.col("order_items")).alias("total_records"), "rejected_lines")


def apply_loads(state: StoredTables, customer_feed: DataFrame, order_lines: DataFrame,
                zone: str = BUSINESS_ZONE) -> LoadResult:
    """Apply every load date present in the two feeds, ascending, to
    ``state``, exactly as a sequence of daily loads would."""
    path = new_run_dir(order_lines.sparkSession, "typed_lines")
    return apply_typed(state, customer_feed, store_typed(typed_with_quarantine(order_lines, zone), path))


def apply_typed(state: StoredTables, customer_feed: DataFrame, lines: DataFrame) -> LoadResult:
    """As ``apply_loads``, from stored typed lines."""
    days = load_days(state.customers, customer_feed, lines)
    return LoadResult(days.merged_into(state), days.log)


def write_load(result: LoadResult, out_dir: str) -> LoadResult:
    """Write the final tables and the load log under ``out_dir`` and return
    them read back."""
    spark = result.log.sparkSession
    result.tables.write(f"{out_dir}/tables")
    result.log.write.mode("overwrite").parquet(f"{out_dir}/load_log")
    return LoadResult(StoredTables.read_published(spark, f"{out_dir}/tables"),
                      spark.read.parquet(f"{out_dir}/load_log"))


def final_orders_with_items(tables: StoredTables) -> DataFrame:
    """Each final order with its number of item rows and summed units."""
    per_order = tables.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("sku_count").alias("units"))
    zero = F.lit(0).cast("bigint")
    return tables.orders.join(per_order, "order_id", "left").select(
        "order_id", "mobile_number", "order_date_time", "total_amount",
        F.coalesce(F.col("item_rows"), zero).cast("bigint").alias("item_rows"),
        F.coalesce(F.col("units"), zero).cast("bigint").alias("units"),
    )


def replay_from_folder(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       from_empty: bool = False) -> LoadResult:
    """Apply every feed day of ``base_dir`` to its stored snapshot (or to
    empty tables) and write the result under ``out_dir``."""
    state = StoredTables.empty(spark) if from_empty else StoredTables.read(spark, base_dir)
    result = apply_loads(state, read_table(spark, base_dir, "customer_feed"),
                         read_table(spark, base_dir, "order_lines"))
    return write_load(result, out_dir or new_run_dir(spark, "loads"))


def first_load_date(spark: SparkSession, base_dir: str):
    """The earliest load date present in either feed."""
    dates = (read_table(spark, base_dir, "customer_feed").select("load_date")
             .unionByName(read_table(spark, base_dir, "order_lines").select("load_date")))
    return dates.agg(F.min("load_date")).first()[0]


def daily_load(spark: SparkSession, base_dir: str, load_date=None, out_dir: str | None = None,
               strict: bool = False) -> DataFrame:
    """Load one day's feed rows into the stored snapshot and return the day's
    log row. Defaults to the earliest day.

    Writes the rejected order lines (``quarantine``), what validation found
    in the day's customers and orders (``findings``), the merged ``tables``
    and the ``load_log`` under ``out_dir``, which must hold no earlier load.
    In strict mode a rejected line raises before anything is written."""
    day = load_date if load_date is not None else first_load_date(spark, base_dir)
    day_col = F.lit(day).cast("date")
    feed = read_table(spark, base_dir, "customer_feed").where(F.col("load_date") == day_col)
    lines = read_table(spark, base_dir, "order_lines").where(F.col("load_date") == day_col)
    if strict:
        require_valid_lines(lines)
    run_dir = out_dir or new_run_dir(spark, "daily_load")
    typed = store_typed(typed_with_quarantine(lines), run_dir)
    feed_validation_findings(FeedDataset(feed, lines, annotated=typed)).write.parquet(f"{run_dir}/findings")
    return write_load(apply_typed(StoredTables.read(spark, base_dir), feed, typed), run_dir).log.select(*LOG_COLUMNS)


def recover_refused_orders(state: StoredTables, customer_feed: DataFrame, order_lines: DataFrame, out_dir: str,
                           earlier: DataFrame | None = None) -> DataFrame:
    """Load all dates of the feeds, but refuse single orders instead of whole days.

    What a file says about an order is held back while no customer has its
    phone. Phones are never given up, so what can be loaded by the last date is
    what has a customer then. Writes under ``out_dir``, which must hold no
    earlier load: the merged ``tables``, the rejected lines (``quarantine``), and
    ``waiting``, all lines of the orders of which something is held back. Pass
    these as ``earlier`` to a later load, which then decides again.

    Returns every order of the tables and the feed with its item totals and its
    status, loaded or waiting."""
    spark = order_lines.sparkSession
    typed = store_typed(typed_with_quarantine(order_lines), out_dir)
    valid = typed.where("not rejected")
    if earlier is not None:
        valid = valid.unionByName(earlier.select(*valid.columns))
    changes, _ = customer_changes(state.customers, clean_customers(customer_feed), DAY_ORDER)
    customers = cut_lineage(apply_customer_changes(state.customers, changes))

    headers = valid.groupBy("file_name", "order_id").agg(F.min_by("mobile_number", "line_no").alias("mobile_number"))
    held_back = cut_lineage(headers.join(customers, "mobile_number", "left_anti").select("file_name", "order_id"))
    accepted = valid.join(held_back, ["file_name", "order_id"], "left_anti")
    StoredTables(customers, upsert_orders(state.orders, accepted, DAY_FILE_ORDER),
                 replace_order_items(state.items, accepted, DAY_FILE_ORDER)).write(f"{out_dir}/tables")
    valid.join(held_back.select("order_id").distinct(), "order_id", "left_semi").write.parquet(f"{out_dir}/waiting")

    tables = StoredTables.read_published(spark, f"{out_dir}/tables")
    unknown = spark.read.parquet(f"{out_dir}/waiting").join(tables.orders, "order_id", "left_anti")
    nothing = StoredTables.empty(spark)
    waiting = StoredTables(customers, upsert_orders(nothing.orders, unknown, DAY_FILE_ORDER),
                           replace_order_items(nothing.items, unknown, DAY_FILE_ORDER))
    with_status = lambda found, status: final_orders_with_items(found).select("order_id", F.lit(status).alias("status"), *FINAL_COLUMNS)
    return with_status(tables, "loaded").unionByName(with_status(waiting, "waiting"))


def recover_from_folder(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """As ``recover_refused_orders``, for the stored tables and feeds of a folder."""
    return recover_refused_orders(StoredTables.read(spark, base_dir), read_table(spark, base_dir, "customer_feed"),
                                  read_table(spark, base_dir, "order_lines"), out_dir or new_run_dir(spark, "recovered"))
