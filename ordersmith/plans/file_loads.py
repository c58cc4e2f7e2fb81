"""Loading landed customer CSV and order XML files into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators.cleaning import clean_customers
from ordersmith.operators.order_lines import store_typed, typed_with_quarantine
from ordersmith.plans import loads
from ordersmith.plans.feed_reports import FeedDataset, feed_validation_findings
from ordersmith.session import new_run_dir
from ordersmith.sources import feed_files
from ordersmith.sources.tables import StoredTables, read_table


def load_files(state: StoredTables, files: DataFrame, out_dir: str) -> DataFrame:
    """Load whole files (file_name, feed, load_date, body) into the tables
    ``state``, date by date, and report what became of each file.

    Under ``out_dir``, a new folder, are then the merged ``tables`` and the
    ``load_log``; the parsed ``records`` with the names of the ``malformed``
    order files; the typed ``lines`` and the rejected ones (``quarantine``); and
    the ``findings`` of both validators.

    Returns a row per file: status is 'malformed' for an order file that is not
    well-formed XML, which gives no records; 'refused' for the other order files
    of a date with an unknown buyer; else 'loaded'. records are those in the
    file, accepted those that are kept by cleaning or typing, rejected the rest.
    """
    records = feed_files.store_records(files, f"{out_dir}/records")
    typed = store_typed(typed_with_quarantine(records.lines), out_dir)
    feeds = FeedDataset(records.customers, records.lines, annotated=typed)
    feed_validation_findings(feeds).write.parquet(f"{out_dir}/findings")
    log = loads.write_load(loads.apply_typed(state, records.customers, typed), out_dir).log

    count = lambda rows, accepted: rows.select("file_name", accepted.alias("accepted"))
    counts = (count(records.customers, F.lit(0)).unionByName(count(clean_customers(records.customers), F.lit(1)).withColumn("again", F.lit(1)),
                                                             allowMissingColumns=True)
              .unionByName(count(typed, (~F.col("rejected")).cast("int")), allowMissingColumns=True)
              .groupBy("file_name").agg(F.count_if(F.col("again").isNull()).alias("records"), F.sum("accepted").alias("accepted")))
    refused = log.where("status = 'orders_refused'").select("load_date", F.lit("orders").alias("feed"), F.lit(True).alias("refused"))
    report = (files.select("file_name", "feed", "load_date")
              .join(records.malformed.select("file_name", F.lit(True).alias("malformed")), "file_name", "left")
              .join(refused, ["load_date", "feed"], "left").join(counts, "file_name", "left"))
    found, accepted = [F.coalesce(name, F.lit(0)) for name in ("records", "accepted")]
    return report.select(
        "file_name", "feed", "load_date",
        F.when(F.col("malformed"), "malformed").when(F.col("refused"), "refused").otherwise("loaded").alias("status"),
        found.alias("records"), accepted.alias("accepted"), (found - accepted).alias("rejected"))


def load_landed_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all landed files of a folder into its stored tables."""
    return load_files(StoredTables.read(spark, base_dir), read_table(spark, base_dir, "landed_files"),
                      out_dir or new_run_dir(spark, "file_load"))
