"""End-to-end report jobs: load, compute the KPIs on both paths, reconcile
and publish.

Results are published as one Parquet dataset per name under an output
folder, replacing earlier ones; column names and order are those of the
queries, money is double and times are zone-free wall times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersmith.config import FEED_AS_OF, LOOKBACK_DAYS, STORED_AS_OF, TOP_N
from ordersmith.plans import loads
from ordersmith.operators import forecast, merge, people, profiles, purchases, region_history, sales
from ordersmith.plans.feed_reports import (
    FeedDataset,
    feed_kpis,
    feed_validation_findings,
    kpi_results,
    row_counts,
)
from ordersmith.plans.kpi_sql import sql_kpis
from ordersmith.plans.stored_reports import table_row_counts
from ordersmith.session import new_run_dir
from ordersmith.sources import feed_files
from ordersmith.sources.tables import StoredTables, read_table

RELATIVE_TOLERANCE = 1e-9


def publish(results: dict[str, DataFrame], out_dir: str, name_column: str = "dataset") -> DataFrame:
    """Write each result as its own dataset ``out_dir/<name>``, overwriting,
    and report the rows written, read back from the datasets."""
    spark = next(iter(results.values())).sparkSession
    for name, df in results.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    written = {name: spark.read.parquet(f"{out_dir}/{name}") for name in results}
    return row_counts(written, name_column)


def reconcile(table_side: dict[str, DataFrame], memory_side: dict[str, DataFrame]) -> DataFrame:
    """Row counts of both sides per KPI; 'MATCH' when equal. Equal counts
    say nothing about equal values."""
    t = row_counts(table_side).withColumnRenamed("rows", "table_rows")
    m = row_counts(memory_side).withColumnRenamed("rows", "memory_rows")
    return t.join(m, "kpi", "full_outer").select(
        "kpi", "table_rows", "memory_rows",
        F.when(F.col("table_rows") == F.col("memory_rows"), F.lit("MATCH"))
        .otherwise(F.lit("MISMATCH")).alias("status"),
    )


def _close(a: F.Column, b: F.Column) -> F.Column:
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.lit(RELATIVE_TOLERANCE) * F.greatest(F.abs(a), F.abs(b))
    return both_null | F.coalesce(near, F.lit(False))


def value_diff(table_df: DataFrame, memory_df: DataFrame) -> DataFrame:
    """Rows of each side without a partner on the other, comparing whole
    rows as multisets; doubles are equal within a relative 1e-9. One row:
    only_in_table, only_in_memory."""
    doubles = [f.name for f in table_df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    exact = [c for c in table_df.columns if c not in doubles]
    a = table_df.groupBy(*table_df.columns).agg(F.count(F.lit(1)).alias("n"))
    b = memory_df.groupBy(*memory_df.columns).agg(F.count(F.lit(1)).alias("n"))
    a = a.select(*[F.col(c).alias(f"a_{c}") for c in a.columns])
    b = b.select(*[F.col(c).alias(f"b_{c}") for c in b.columns])
    cond = [F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")) for c in exact]
    cond += [_close(F.col(f"a_{c}"), F.col(f"b_{c}")) for c in doubles]
    j = a.join(b, reduce(lambda x, y: x & y, cond), "full_outer")
    matched = F.least(F.coalesce(F.col("a_n"), F.lit(0)), F.coalesce(F.col("b_n"), F.lit(0)))
    return j.agg(
        F.coalesce(F.sum(F.coalesce(F.col("a_n"), F.lit(0)) - matched), F.lit(0)).cast("bigint").alias("only_in_table"),
        F.coalesce(F.sum(F.coalesce(F.col("b_n"), F.lit(0)) - matched), F.lit(0)).cast("bigint").alias("only_in_memory"),
    )


def value_diffs(table_side: dict[str, DataFrame], memory_side: dict[str, DataFrame]) -> DataFrame:
    parts = [value_diff(table_side[k], memory_side[k]).select(F.lit(k).alias("kpi"), "*")
             for k in table_side]
    return reduce(DataFrame.unionByName, parts)


def _table_and_memory_sides(spark: SparkSession, base_dir: str, run_dir: str, as_of: str):
    """The four KPIs of tables rebuilt from the feeds, and those computed
    straight from the feeds. Both start from one parse of each feed."""
    feeds = FeedDataset.read(spark, base_dir).stored()
    t = loads.write_load(loads.apply_typed(StoredTables.empty(spark), feeds.customer_feed, feeds.annotated_lines), f"{run_dir}/rebuilt").tables
    return kpi_results(t.customers, t.orders, t.items, as_of), feed_kpis(feeds, as_of=as_of)


# Query functions of (session, data folder).

def stored_kpis_in_sql(spark: SparkSession, base_dir: str, as_of: str = STORED_AS_OF,
                       days: int = LOOKBACK_DAYS, top_n: int = TOP_N) -> DataFrame:
    """Sizes of the four KPIs computed as parameterized SQL over the stored
    tables."""
    t = StoredTables.read(spark, base_dir)
    return row_counts(sql_kpis(spark, t.customers, t.orders, t.items, as_of, days, top_n))


def publish_stored_kpis(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the four stored-table KPIs with default parameters."""
    t = StoredTables.read(spark, base_dir)
    results = kpi_results(t.customers, t.orders, t.items, STORED_AS_OF)
    return publish(results, out_dir or new_run_dir(spark, "published_kpis"))


def table_based_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       as_of: str = FEED_AS_OF) -> DataFrame:
    """Replay every feed day into the stored snapshot, compute the four KPIs
    as parameterized SQL over the final tables and publish them."""
    run_dir = out_dir or new_run_dir(spark, "table_based_report")
    t = loads.replay_from_folder(spark, base_dir, f"{run_dir}/loads").tables
    results = sql_kpis(spark, t.customers, t.orders, t.items, as_of=as_of)
    return publish(results, f"{run_dir}/kpis", name_column="kpi")


def in_memory_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     as_of: str = FEED_AS_OF) -> DataFrame:
    """The four KPIs straight from the feeds, published."""
    run_dir = out_dir or new_run_dir(spark, "in_memory_report")
    feeds = FeedDataset.read(spark, base_dir).stored()
    return publish(feed_kpis(feeds, as_of=as_of), f"{run_dir}/kpis", name_column="kpi")


def report_from_files(files: DataFrame, out_dir: str, as_of: str | None = None) -> DataFrame:
    """From landed files (file_name, feed, load_date, body) to the four KPIs.

    Publishes the KPIs, and beside them the rejected order lines, the
    malformed files and the validators' findings. Returns kpi, rows and amount
    (spend or revenue over the result's rows). The parsed files are written
    once and read back, so no file is parsed again for each result.
    """
    spark = files.sparkSession
    parsed = feed_files.parse_order_xml(files.where(F.col("feed") == "orders"))
    records = feed_files.parse_customer_csv(files.where(F.col("feed") == "customers"))
    tables = {"customer_records": records, "order_records": parsed.lines}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    feeds = FeedDataset(*[spark.read.parquet(f"{out_dir}/{name}") for name in tables])
    results = kpi_results(feeds.customers, feeds.orders, feeds.items, as_of)
    publish({**results, "rejected_lines": feeds.rejected_lines, "malformed_files": parsed.malformed,
             "findings": feed_validation_findings(feeds)}, out_dir)
    amounts = []
    for name, df in results.items():
        amount = "total_spent" if "total_spent" in df.columns else "total_revenue"
        amounts.append(spark.read.parquet(f"{out_dir}/{name}").agg(
            F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount"))
            .select(F.lit(name).alias("kpi"), "rows", "amount"))
    return reduce(DataFrame.unionByName, amounts)


def file_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: str = FEED_AS_OF) -> DataFrame:
    """The four KPIs straight from the landed files of a folder."""
    return report_from_files(read_table(spark, base_dir, "landed_files"), out_dir or new_run_dir(spark, "file_report"), as_of)


def reconcile_paths(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    as_of: str = FEED_AS_OF) -> DataFrame:
    """Row counts of the rebuilt-table path and the feed path per KPI."""
    run_dir = out_dir or new_run_dir(spark, "reconcile")
    table_side, memory_side = _table_and_memory_sides(spark, base_dir, run_dir, as_of)
    return reconcile(table_side, memory_side)


def diff_paths(spark: SparkSession, base_dir: str, out_dir: str | None = None,
               as_of: str = FEED_AS_OF) -> DataFrame:
    """Per KPI, rows found on only one of the two paths."""
    run_dir = out_dir or new_run_dir(spark, "value_diff")
    table_side, memory_side = _table_and_memory_sides(spark, base_dir, run_dir, as_of)
    return value_diffs(table_side, memory_side)


def dual_path_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     as_of: str = FEED_AS_OF) -> DataFrame:
    """Both paths published, then their reconciliation published and
    returned. A mismatch is reported, not raised."""
    run_dir = out_dir or new_run_dir(spark, "dual_path_report")
    table_side, memory_side = _table_and_memory_sides(spark, base_dir, run_dir, as_of)
    sides = []
    for name, results in (("table_kpis", table_side), ("memory_kpis", memory_side)):
        publish(results, f"{run_dir}/{name}")
        sides.append({kpi: spark.read.parquet(f"{run_dir}/{name}/{kpi}") for kpi in results})
    reconcile(*sides).write.mode("overwrite").parquet(f"{run_dir}/comparison")
    return spark.read.parquet(f"{run_dir}/comparison")


def full_refresh(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Rebuild the three tables from empty by loading every feed day in
    order. The new tables go to a fresh version folder, which is added to
    ``versions`` when they are complete. Nothing is replaced, so readers find
    whole tables at any time."""
    root = table_root or new_run_dir(spark, "stored_tables")
    version = new_run_dir(spark, "refresh").rsplit("/", 1)[-1]
    rebuilt = loads.replay_from_folder(spark, base_dir, f"{root}/{version}", from_empty=True)
    spark.createDataFrame([(version,)], "version string").withColumn("completed", F.current_timestamp()).write.mode(
        "append").parquet(f"{root}/versions")
    return table_row_counts(rebuilt.tables)


def read_current_tables(spark: SparkSession, table_root: str) -> StoredTables:
    """The tables of the refresh that was completed last."""
    version = spark.read.parquet(f"{table_root}/versions").agg(F.max_by("version", "completed")).first()[0]
    return StoredTables.read_published(spark, f"{table_root}/{version}/tables")


def replay_all(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final orders with item totals after every daily load."""
    return loads.final_orders_with_items(loads.replay_from_folder(spark, base_dir, out_dir).tables)


def load_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One log row per load date after applying every daily load."""
    return loads.replay_from_folder(spark, base_dir, out_dir).log.select(*loads.LOG_COLUMNS)



def feed_validation_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run both validators over the whole feeds, write the findings and the
    customer and order profiles, and return the findings. Changes no data."""
    run_dir = out_dir or new_run_dir(spark, "feed_validation")
    feeds = FeedDataset.read(spark, base_dir).stored()
    feed_validation_findings(feeds).write.mode("overwrite").parquet(f"{run_dir}/findings")
    profiles.customer_profile(feeds.customers).write.mode("overwrite").parquet(f"{run_dir}/customer_profile")
    profiles.order_profile(feeds.orders, feeds.items).write.mode("overwrite").parquet(
        f"{run_dir}/order_profile")
    return spark.read.parquet(f"{run_dir}/findings")


def merged_customers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored customers after merging the whole cleaned customer feed in
    file order, written to a new location."""
    out = out_dir or new_run_dir(spark, "merged_customers")
    result = merge.upsert_customers(read_table(spark, base_dir, "stored_customers"),
                                    FeedDataset.read(spark, base_dir).customers)
    result.customers.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def merged_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  feeds: FeedDataset | None = None) -> DataFrame:
    """The stored orders after merging the valid lines of the whole order
    feed, written to a new location. ``feeds`` gives the feeds as parsed before."""
    feeds = feeds or FeedDataset.read(spark, base_dir).stored()
    out = out_dir or new_run_dir(spark, "merged_orders")
    merged = merge.upsert_orders(read_table(spark, base_dir, "stored_orders"), feeds.typed_lines)
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def merged_items(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 feeds: FeedDataset | None = None) -> DataFrame:
    """The stored items after replacing every fed order's items with its
    lines from its latest file, written to a new location. ``feeds`` gives the
    feeds as parsed before."""
    feeds = feeds or FeedDataset.read(spark, base_dir).stored()
    out = out_dir or new_run_dir(spark, "merged_items")
    merged = merge.replace_order_items(read_table(spark, base_dir, "stored_order_items"), feeds.typed_lines)
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def buyer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention of buyers over the merged orders."""
    return sales.buyer_retention(merged_orders(spark, base_dir))


def sku_sales_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which products sell in which region, over all merged tables."""
    feeds = FeedDataset.read(spark, base_dir).stored()
    return sales.sku_sales_by_region(merged_customers(spark, base_dir), merged_orders(spark, base_dir, feeds=feeds),
                                     merged_items(spark, base_dir, feeds=feeds))


def revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How all daily loads change the monthly revenue of the stored orders."""
    return sales.revenue_restatement(read_table(spark, base_dir, "stored_orders"),
                                     loads.replay_from_folder(spark, base_dir).tables.orders)


def unified_customer_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person behind the stored and the feed's customer records, with
    their orders after the whole feed is merged."""
    columns = ("customer_id", "mobile_number")
    feeds = FeedDataset.read(spark, base_dir)
    records = read_table(spark, base_dir, "stored_customers").select(*columns).unionByName(feeds.customers.select(*columns))
    return people.unified_customers(records, merge.upsert_orders(read_table(spark, base_dir, "stored_orders"), feeds.typed_lines))


def double_entered_orders(spark: SparkSession, base_dir: str, hours: int = 24) -> DataFrame:
    """Merged orders that enter a purchase again within ``hours``."""
    feeds = FeedDataset.read(spark, base_dir).stored()
    return purchases.double_entered_orders(merged_orders(spark, base_dir, feeds=feeds),
                                           merged_items(spark, base_dir, feeds=feeds), hours)


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which products share orders, over all merged items."""
    return purchases.products_bought_together(merged_items(spark, base_dir))


def reorder_forecast(spark: SparkSession, base_dir: str, as_of: str = "2025-06-01 00:00:00", days: int = 7) -> DataFrame:
    """Who is likely to order in the ``days`` after ``as_of``, and who did."""
    return forecast.reorder_forecast(merged_orders(spark, base_dir), as_of, days)


def regional_revenue_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly revenue by the customers' regions then and now. Writes the
    history of regions to ``out_dir``."""
    out = out_dir or new_run_dir(spark, "region_history")
    region_history.region_history(read_table(spark, base_dir, "stored_customers"), FeedDataset.read(spark, base_dir).customers,
                                  loads.DAY_ORDER).write.parquet(out)
    return region_history.revenue_by_region_history(spark.read.parquet(out), merged_orders(spark, base_dir))
