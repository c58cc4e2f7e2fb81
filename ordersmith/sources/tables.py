"""Reading the stored tables and the landed feed tables from a folder.

Each table is a Parquet dataset named ``<name>.parquet`` under one base
folder. Reads are lazy, so later projections and filters reach the scan
(column pruning and pushed filters).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

STORED_TABLES = ("stored_customers", "stored_orders", "stored_order_items")
FEED_TABLES = ("customer_feed", "order_lines", "feed_files")

# Feed rows that one task divides by day, and those in one file of a day.
ROWS_PER_TASK = 300_000
ROWS_PER_FILE = 50_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def store_by_day(feed: DataFrame, path: str) -> None:
    """Add the rows of ``feed`` to the dataset at ``path``, which has a folder
    for each load date. Reads of some days then skip all other folders, and
    streams find new days as new files.

    A task sorts its rows to divide them by day. Rows that are lines of files are
    therefore dealt in load order to as many tasks as they need, and a busy day
    gets several files, which are read in parallel. Rows that hold whole files
    are few and stay where they are."""
    if "line_no" in feed.columns:
        feed = feed.repartitionByRange(feed.count() // ROWS_PER_TASK + 1, "load_date", "file_name", "line_no")
    feed.write.mode("append").option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("load_date").parquet(path)


@dataclass(frozen=True)
class StoredTables:
    """The three stored tables: customers, orders and order items."""

    customers: DataFrame
    orders: DataFrame
    items: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> StoredTables:
        """Three empty tables with the stored schema."""
        return cls(
            spark.createDataFrame([], "customer_id string, customer_name string, mobile_number string, region string"),
            spark.createDataFrame([], "order_id string, mobile_number string, order_date_time timestamp_ntz, "
                                      "total_amount decimal(18,2)"),
            spark.createDataFrame([], "order_id string, sku_id string, sku_count int"),
        )

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> StoredTables:
        return cls(
            read_table(spark, base_dir, "stored_customers"),
            read_table(spark, base_dir, "stored_orders"),
            read_table(spark, base_dir, "stored_order_items"),
        )

    @classmethod
    def read_published(cls, spark: SparkSession, table_dir: str) -> StoredTables:
        """Read tables written by :func:`write_tables` (``customers``,
        ``orders``, ``order_items`` under ``table_dir``)."""
        base = table_dir.rstrip("/")
        return cls(
            spark.read.parquet(f"{base}/customers"),
            spark.read.parquet(f"{base}/orders"),
            spark.read.parquet(f"{base}/order_items"),
        )

    def write(self, table_dir: str) -> None:
        """Write the three tables under ``table_dir``, replacing earlier ones."""
        base = table_dir.rstrip("/")
        self.customers.write.mode("overwrite").parquet(f"{base}/customers")
        self.orders.write.mode("overwrite").parquet(f"{base}/orders")
        self.items.write.mode("overwrite").parquet(f"{base}/order_items")
