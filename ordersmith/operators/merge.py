"""Keyed merges of feed batches into the stored tables.

Customers (two unique keys, order-dependent)
--------------------------------------------
Batch rows apply one at a time in sequence order. A row whose id is held
updates that customer's name and region; otherwise a row whose phone is held
updates the phone's holder; otherwise the row is inserted. Ids and phones
never change once held, so a row is inserted exactly when neither its id nor
its phone was claimed, by the stored table or by an earlier inserted row.

That is a greedy matching in sequence order, which is computed in rounds
instead of row by row: among the remaining candidates (rows with both keys
unclaimed), every row that is the earliest candidate for its id *and* for
its phone is inserted; candidates sharing a key with an inserted row are
dropped, since they come later and find the key claimed. Each round is two
partial aggregations and two joins and inserts at least the earliest
candidate, so it always ends. Where every new id has one phone of its own, no
round is needed. With the inserts
known, every row's target is the holder of its id if the id was claimed at
or before the row, else the holder of its phone, and each target takes the
name and region of its latest row.

Orders and items (associative)
------------------------------
Within a file an order's header is its first line. Across files the phone
is kept from the stored order or the earliest file, and time, amount and the
item list come from the latest file. These rules compose, so a batch of many
files or days merges in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.config import CUSTOMER_FIELDS, ITEM_COLUMNS, ORDER_COLUMNS
from ordersmith.session import cut_lineage

FILE_ORDER = ("file_name", "line_no")


@dataclass(frozen=True)
class CustomerMerge:
    """Result of a customer upsert.

    ``customers``: the final customer table. ``inserted``: id, phone and
    sequence columns of the batch rows that inserted a customer. ``rounds``:
    how many matching rounds the inserts took."""

    customers: DataFrame
    inserted: DataFrame
    rounds: int


def _seq(cols) -> F.Column:
    return F.struct(*[F.col(c) for c in cols])


def _greedy_inserts(candidates: DataFrame) -> tuple[DataFrame, int]:
    """The (customer_id, mobile_number, seq) that insert a customer, and the
    matching rounds taken."""
    parts = []
    candidates = cut_lineage(candidates)
    while not candidates.isEmpty():
        first_by_id = candidates.groupBy("customer_id").agg(F.min("seq").alias("seq"))
        first_by_phone = candidates.groupBy("mobile_number").agg(F.min("seq").alias("seq"))
        parts.append(cut_lineage(candidates.join(first_by_id, ["customer_id", "seq"], "left_semi")
                                 .join(first_by_phone, ["mobile_number", "seq"], "left_semi")
                                 .select("customer_id", "mobile_number", "seq")))
        candidates = cut_lineage(candidates.join(parts[-1].select("customer_id"), "customer_id", "left_anti")
                                 .join(parts[-1].select("mobile_number"), "mobile_number", "left_anti"))
    return reduce(DataFrame.unionByName, parts, candidates.limit(0)), len(parts)


def customer_targets(keys: DataFrame, batch: DataFrame, seq_cols=FILE_ORDER) -> tuple[DataFrame, int]:
    """The cleaned rows of ``batch``, each with the customer it changes, for a
    customer table whose ids and phones are ``keys``; and the matching rounds taken.

    Adds to the customer fields ``seq`` (the sequence columns), ``target`` (the
    customer's id) and ``inserts`` (whether the row, or a copy of it, adds that
    customer)."""
    ids = keys.select("customer_id", F.lit(True).alias("held"))
    # A phone held twice in the stored table goes to its smallest id.
    owners = keys.groupBy("mobile_number").agg(F.min("customer_id").alias("owner"))
    rows = cut_lineage(batch.select(*CUSTOMER_FIELDS, _seq(seq_cols).alias("seq"))
                       .join(ids, "customer_id", "left").join(owners, "mobile_number", "left"))
    new = rows.where("held is null")
    pairs, new_ids, phones = new.agg(F.count_distinct("customer_id", "mobile_number"), F.count_distinct("customer_id"),
                                     F.count_distinct("mobile_number")).first()
    if pairs == new_ids == phones:
        # Every new id has one phone of its own: nothing competes.
        rounds = int(pairs > 0)
        inserts = F.col("held").isNull() & F.col("owner").isNull()
        target = F.when(F.col("held"), F.col("customer_id")).otherwise(F.coalesce("owner", "customer_id"))
    else:
        accepted, rounds = _greedy_inserts(
            new.where("owner is null").groupBy("customer_id", "mobile_number").agg(F.min("seq").alias("seq")))
        rows = (rows.join(accepted.select("customer_id", F.col("seq").alias("id_seq")), "customer_id", "left")
                .join(accepted.select("mobile_number", F.col("customer_id").alias("new_owner")), "mobile_number", "left"))
        inserts = F.col("id_seq") == F.col("seq")
        id_held = F.col("held").isNotNull() | F.coalesce(F.col("id_seq") <= F.col("seq"), F.lit(False))
        target = F.when(id_held, F.col("customer_id")).otherwise(F.coalesce("owner", "new_owner"))
    return rows.select(*CUSTOMER_FIELDS, "seq", target.alias("target"), inserts.alias("inserts")), rounds


def customer_changes(keys: DataFrame, batch: DataFrame, seq_cols=FILE_ORDER) -> tuple[DataFrame, int]:
    """What the cleaned rows of ``batch`` change in a customer table whose ids
    and phones are ``keys``, and the matching rounds taken.

    One row per changed customer: customer_id, the name and region it ends
    with, and for an inserted one its mobile_number and the sequence columns of
    the inserting row (``claim``); both are null for the others. Copies of a
    row change nothing more than the row does."""
    rows, rounds = customer_targets(keys, batch, seq_cols)
    changes = rows.groupBy(F.col("target").alias("customer_id")).agg(
        F.max_by(F.struct("customer_name", "region"), "seq").alias("last"),
        F.min(F.when(F.col("inserts"), F.struct("seq", "mobile_number"))).alias("claim"))
    return changes.select("customer_id", "last.customer_name", F.col("claim.mobile_number").alias("mobile_number"), "last.region",
                          F.col("claim.seq").alias("claim")), rounds


def apply_customer_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The customer table after ``changes``."""
    new = changes.where("mobile_number is not null").select(*CUSTOMER_FIELDS)
    last = changes.where("mobile_number is null").select(
        "customer_id", F.col("customer_name").alias("new_name"), F.col("region").alias("new_region"))
    updated = stored.join(last, "customer_id", "left").select(
        "customer_id", F.coalesce("new_name", "customer_name").alias("customer_name"), "mobile_number",
        F.coalesce("new_region", "region").alias("region"))
    return updated.unionByName(new)


def upsert_customers(stored: DataFrame, batch: DataFrame, seq_cols=FILE_ORDER) -> CustomerMerge:
    """Merge cleaned customer rows into ``stored`` (see the module notes).

    ``seq_cols`` order the batch (file name, then line number by default).
    Rows equal in ``seq_cols`` are copies of one feed row.
    """
    changes, rounds = customer_changes(stored, batch, seq_cols)
    changes = cut_lineage(changes)
    return CustomerMerge(apply_customer_changes(stored, changes),
                         changes.where("mobile_number is not null").select("customer_id", "mobile_number", "claim.*"), rounds)


def order_file_headers(typed_lines: DataFrame, file_key=("file_name",)) -> DataFrame:
    """Per file and order, the header of the order's first line in the file
    and the file's sort key ``fk``."""
    return typed_lines.groupBy("file_name", "order_id").agg(
        F.min_by(F.struct("mobile_number", "order_date_time", "total_amount"), "line_no").alias("h"),
        F.max(_seq(file_key)).alias("fk"),
    )


def upsert_orders(stored_orders: DataFrame, typed_lines: DataFrame, file_key=("file_name",)) -> DataFrame:
    """Merge the valid lines of a batch into ``stored_orders``: phone from
    the stored order, else from the earliest file; time and amount from the
    latest file, even when that time is older. Idempotent."""
    h = order_file_headers(typed_lines, file_key)
    per_order = h.groupBy("order_id").agg(
        F.min_by(F.col("h.mobile_number"), "fk").alias("first_phone"),
        F.max_by(F.col("h"), "fk").alias("last"),
    )
    s = stored_orders.select(*ORDER_COLUMNS)
    j = s.join(per_order, "order_id", "full_outer")
    return j.select(
        "order_id",
        F.coalesce(F.col("mobile_number"), F.col("first_phone")).alias("mobile_number"),
        F.coalesce(F.col("last.order_date_time"), F.col("order_date_time")).alias("order_date_time"),
        F.coalesce(F.col("last.total_amount"), F.col("total_amount")).alias("total_amount"),
    )


def replace_order_items(stored_items: DataFrame, typed_lines: DataFrame, file_key=("file_name",)) -> DataFrame:
    """Items after a batch: each batch order's lines from its latest file
    (repeats kept) replace all its earlier items; other stored items,
    orphans included, are kept. Idempotent."""
    keyed = typed_lines.withColumn("fk", _seq(file_key))
    latest = keyed.groupBy("order_id").agg(F.max("fk").alias("fk"))
    new_items = keyed.join(latest, ["order_id", "fk"], "left_semi").select(*ITEM_COLUMNS)
    kept = stored_items.select(*ITEM_COLUMNS).join(latest.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(new_items)
