"""Stored tables that grow with every micro-batch of a stream.

The tables are a merged copy and the feed rows of the days loaded since then,
typed and stored micro-batch by micro-batch. Adding a day writes the day's rows
only, however large the tables are. Readers merge the newer days into the copy
in one pass, which gives what loading them one by one gives (see
``plans.loads``). Every ``merge_every`` micro-batches a new merged copy is
written, so there are never more days than that to merge.

All folders follow from the number of a micro-batch: one that runs again reads
what it read before and replaces what it wrote.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.operators.order_lines import typed_with_quarantine
from ordersmith.plans import loads
from ordersmith.sources.feed_files import CUSTOMER_SCHEMA, ORDER_LINE_SCHEMA
from ordersmith.sources.tables import StoredTables

FEEDS = ("customers", "lines")


class StreamedTables:
    """The stored tables under ``root``, starting from ``initial``. Under
    ``root``, ``lines`` keeps the rejected order lines of every micro-batch in
    folders named ``rejected=true``, and each merged copy has its load log."""

    def __init__(self, initial: StoredTables, root: str, merge_every: int = 30):
        self.initial = initial
        self.root = root.rstrip("/")
        self.merge_every = merge_every
        self.spark = initial.customers.sparkSession
        # Empty parts give the feeds their folders before the first micro-batch.
        self.add(self.spark.createDataFrame([], CUSTOMER_SCHEMA),
                 typed_with_quarantine(self.spark.createDataFrame([], ORDER_LINE_SCHEMA)), -1)

    def add(self, customer_feed: DataFrame, typed_lines: DataFrame, batch_id: int) -> None:
        """Load the days of a micro-batch: their customer rows, and their order
        lines as ``typed_with_quarantine`` gives them."""
        self.schemas = {name: feed.schema.add("batch", "long") for name, feed in zip(FEEDS, (customer_feed, typed_lines), strict=True)}
        customer_feed.write.mode("overwrite").parquet(f"{self.root}/customers/batch={batch_id}")
        typed_lines.write.mode("overwrite").partitionBy("rejected").parquet(f"{self.root}/lines/batch={batch_id}")
        if batch_id >= 0 and (batch_id + 1) % self.merge_every == 0:
            loads.write_load(self._loaded(batch_id + 1 - self.merge_every, batch_id + 1), f"{self.root}/merged/{batch_id + 1}")

    def current(self) -> StoredTables:
        """The tables after the last micro-batch."""
        end = self._last_batch() + 1
        start = end - end % self.merge_every
        return self._merged(start) if start == end else self._loaded(start, end).tables

    def last_day(self) -> date | None:
        """The latest date loaded."""
        last = self._last_batch()
        return max((day for name in FEEDS if (day := self._feed(name).where(F.col("batch") == last).agg(F.max("load_date")).first()[0])),
                   default=None)

    def _last_batch(self) -> int:
        found = [self._feed(name).agg(F.max("batch")).first()[0] for name in FEEDS]
        return max((batch for batch in found if batch is not None), default=-1)

    def _feed(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.root}/{name}")

    def _merged(self, start: int) -> StoredTables:
        return StoredTables.read_published(self.spark, f"{self.root}/merged/{start}/tables") if start else self.initial

    def _loaded(self, start: int, end: int) -> loads.LoadResult:
        """The merged copy at ``start`` with the days of the micro-batches from
        there until before ``end``."""
        new = (F.col("batch") >= start) & (F.col("batch") < end)
        return loads.apply_typed(self._merged(start), *[self._feed(name).where(new).drop("batch") for name in FEEDS])
