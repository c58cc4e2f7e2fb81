"""Reports computed straight from the landed feed tables.

:class:`FeedDataset` derives the cleaned customers, the typed and rejected
order lines, and the normalized orders and items from the two feed tables,
lazily and once per instance; the query functions below wrap one report
each and take a session and the folder holding the tables.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.config import BUSINESS_ZONE, FEED_AS_OF, LOOKBACK_DAYS, TOP_N
from ordersmith.operators import cleaning, feed_checks, kpis, profiles, quality
from ordersmith.operators.normalize import normalize_order_items, normalize_orders
from ordersmith.operators.order_lines import (
    annotate_order_lines,
    localize_order_times,
    quarantine_order_lines,
    rejected_order_lines,
    store_typed,
    typed_order_lines,
    typed_with_quarantine,
)
from ordersmith.session import cut_lineage, new_run_dir
from ordersmith.sources import feed_files
from ordersmith.sources.tables import StoredTables, read_table

KPI_NAMES = ("repeat_customers", "monthly_trends", "regional_revenue", "top_customers")


class FeedDataset:
    """The feed tables and everything derived from them."""

    def __init__(self, customer_feed: DataFrame, order_lines: DataFrame, zone: str = BUSINESS_ZONE,
                 annotated: DataFrame | None = None):
        """``annotated`` gives the order lines as typed before, so that they
        aren't parsed again."""
        self.customer_feed = customer_feed
        self.order_lines = order_lines
        self.zone = zone
        if annotated is not None:
            self.annotated_lines = annotated

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str, zone: str = BUSINESS_ZONE) -> FeedDataset:
        return cls(read_table(spark, base_dir, "customer_feed"),
                   read_table(spark, base_dir, "order_lines"), zone)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.customer_feed)

    @cached_property
    def annotated_lines(self) -> DataFrame:
        return annotate_order_lines(self.order_lines, self.zone)

    @cached_property
    def typed_lines(self) -> DataFrame:
        return typed_order_lines(self.annotated_lines, annotated=True)

    @cached_property
    def rejected_lines(self) -> DataFrame:
        return rejected_order_lines(self.annotated_lines, annotated=True)

    @cached_property
    def orders(self) -> DataFrame:
        return normalize_orders(self.typed_lines)

    @cached_property
    def items(self) -> DataFrame:
        return normalize_order_items(self.typed_lines)

    def stored(self) -> FeedDataset:
        """The same feeds, cleaned and typed once and written under the shared
        folder, for results that need them several times."""
        path = new_run_dir(self.order_lines.sparkSession, "parsed_feeds")
        parsed = FeedDataset(self.customer_feed, self.order_lines, self.zone,
                             store_typed(typed_with_quarantine(self.order_lines, self.zone), path))
        parsed.customers = cut_lineage(self.customers)
        return parsed


def kpi_results(customers: DataFrame, orders: DataFrame, items: DataFrame, as_of: str,
                days: int = LOOKBACK_DAYS, top_n: int = TOP_N) -> dict[str, DataFrame]:
    """The four KPIs over one set of customer, order and item tables."""
    return {
        "repeat_customers": kpis.repeat_customers(customers, orders),
        "monthly_trends": kpis.monthly_trends(orders, items, revenue_grain="line"),
        "regional_revenue": kpis.regional_revenue(customers, orders),
        "top_customers": kpis.top_customers(customers, orders, as_of=as_of, days=days, top_n=top_n),
    }


def row_counts(results: dict[str, DataFrame], name_column: str = "kpi") -> DataFrame:
    """One row per named result with its row count, as one plan; identical
    sub-plans of the results share their shuffles."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(name).alias(name_column), "rows") for name, df in results.items()]
    return reduce(DataFrame.unionByName, parts)


def feed_kpis(feeds: FeedDataset, as_of: str = FEED_AS_OF, days: int = LOOKBACK_DAYS,
              top_n: int = TOP_N) -> dict[str, DataFrame]:
    """The four KPIs from the feeds: customers from the cleaned feed
    (repeated rows join repeatedly), orders and items normalized."""
    return kpi_results(feeds.customers, feeds.orders, feeds.items, as_of, days, top_n)


# Query functions of (session, data folder).

def clean_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedDataset.read(spark, base_dir).customers


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.null_counts(read_table(spark, base_dir, "customer_feed"))


def typed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedDataset.read(spark, base_dir).typed_lines


def rejected_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Write the order lines that don't parse to the quarantine table and
    return it. In strict mode, fail if there are any."""
    return quarantine_order_lines(read_table(spark, base_dir, "order_lines"), out_dir or new_run_dir(spark, "quarantine"), strict)


def orders_from_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedDataset.read(spark, base_dir).orders


def items_from_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedDataset.read(spark, base_dir).items


def local_order_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return localize_order_times(read_table(spark, base_dir, "order_lines"))


def conflicting_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_checks.conflicting_order_headers(FeedDataset.read(spark, base_dir).typed_lines)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_checks.duplicate_order_lines(FeedDataset.read(spark, base_dir).typed_lines)


def resent_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_checks.reloaded_orders(FeedDataset.read(spark, base_dir).typed_lines)


def arrival_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_checks.late_arrivals(FeedDataset.read(spark, base_dir).typed_lines)


def file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_checks.load_file_summary(FeedDataset.read(spark, base_dir).annotated_lines)


def key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    stored = read_table(spark, base_dir, "stored_customers")
    return feed_checks.customer_key_conflicts(FeedDataset.read(spark, base_dir).customers, stored)


def distinct_buyers_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_checks.approx_distinct_buyers_by_month(FeedDataset.read(spark, base_dir).typed_lines)


def feed_monthly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    f = FeedDataset.read(spark, base_dir).stored()
    return kpis.monthly_trends(f.orders, f.items, revenue_grain="line")


def feed_regional_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    f = FeedDataset.read(spark, base_dir)
    return kpis.regional_revenue(f.customers, f.orders)


def feed_repeat_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    f = FeedDataset.read(spark, base_dir)
    return kpis.repeat_customers(f.customers, f.orders)


def feed_top_customers(spark: SparkSession, base_dir: str, as_of: str = FEED_AS_OF,
                       days: int = LOOKBACK_DAYS, top_n: int = TOP_N) -> DataFrame:
    f = FeedDataset.read(spark, base_dir)
    return kpis.top_customers(f.customers, f.orders, as_of=as_of, days=days, top_n=top_n)


def feed_kpi_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of the four feed KPIs, computed as one plan over one parse."""
    return row_counts(feed_kpis(FeedDataset.read(spark, base_dir).stored()))


def feed_customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.customer_profile(FeedDataset.read(spark, base_dir).customers)


def feed_order_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    f = FeedDataset.read(spark, base_dir).stored()
    return profiles.order_profile(f.orders, f.items)


def feed_dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    f = FeedDataset.read(spark, base_dir).stored()
    return profiles.dataset_summary(f.customers, f.orders, f.items)


def customer_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validate_customers(FeedDataset.read(spark, base_dir).customers)


def order_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    f = FeedDataset.read(spark, base_dir).stored()
    return quality.validate_orders(f.orders, f.items)


def repeated_customer_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_customers(FeedDataset.read(spark, base_dir).customers)


def bad_mobiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.invalid_mobiles(FeedDataset.read(spark, base_dir).customers)


def below_zero_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.negative_amounts(FeedDataset.read(spark, base_dir).orders)


def bad_unit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.invalid_sku_counts(FeedDataset.read(spark, base_dir).typed_lines)


def feed_constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    f = FeedDataset.read(spark, base_dir).stored()
    return quality.constraint_audit(f.customers, f.orders, f.items)


def stored_constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = StoredTables.read(spark, base_dir)
    return quality.constraint_audit(t.customers, t.orders, t.items, item_key="id")


def stored_orphan_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = StoredTables.read(spark, base_dir)
    return quality.orphan_item_orders(t.orders, t.items)


def unknown_buyer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    f = FeedDataset.read(spark, base_dir)
    stored = read_table(spark, base_dir, "stored_customers")
    return quality.orders_with_unknown_customer(f.orders, stored, f.customers)


def region_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.region_case_variants(FeedDataset.read(spark, base_dir).customers)


def feed_validation_findings(feeds: FeedDataset) -> DataFrame:
    """Customer and order findings plus one warning counting rejected lines."""
    rejected = feeds.rejected_lines.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit("order_lines").alias("table_name"), F.lit("rejected_line").alias("rule"),
        F.lit("*").alias("column_name"), F.lit("warning").alias("severity"), "violations",
    ).where(F.col("violations") > 0)
    return (quality.validate_customers(feeds.customers)
            .unionByName(quality.validate_orders(feeds.orders, feeds.items))
            .unionByName(rejected))


def customer_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw customer records of every landed customer CSV file."""
    files = read_table(spark, base_dir, "feed_files").where(F.col("feed") == "customers")
    return feed_files.parse_customer_csv(files.select("file_name", "body"))


def order_xml_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order-line records of every well-formed landed order XML file."""
    files = read_table(spark, base_dir, "feed_files").where(F.col("feed") == "orders")
    return feed_files.parse_order_xml(files.select("file_name", "body")).lines


def malformed_order_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed order file that is not well-formed XML, and its day."""
    columns = ("file_name", "load_date", "body")
    files = [read_table(spark, base_dir, name).where(F.col("feed") == "orders").select(*columns)
             for name in ("feed_files", "landed_files")]
    return feed_files.parse_order_xml(files[0].unionByName(files[1])).malformed
