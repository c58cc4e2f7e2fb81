"""Data-quality checks. They report findings and never change the data.

Findings share one shape: table_name, rule, column_name, severity and
violations, one row per rule and column with violations above zero. Counts
come from a few aggregations per table rather than one job per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.config import CUSTOMER_FIELDS, ITEM_COLUMNS, MAX_LENGTHS, ORDER_COLUMNS
from ordersmith.functions import fold_case_accents, is_ten_digits
from ordersmith.operators.single_rows import combine_single_rows

FINDING_COLUMNS = ("table_name", "rule", "column_name", "severity", "violations")


def _finding_frame(counts: DataFrame, specs) -> DataFrame:
    """Turn a one-row frame of counts into finding rows.

    ``specs`` holds (count column, table, rule, column, severity)."""
    rows = [
        F.struct(F.lit(t).alias("table_name"), F.lit(r).alias("rule"), F.lit(c).alias("column_name"),
                 F.lit(s).alias("severity"), F.col(k).cast("bigint").alias("violations"))
        for k, t, r, c, s in specs
    ]
    out = counts.select(F.explode(F.array(*rows)).alias("f")).select("f.*")
    return out.where(F.col("violations") > 0)


def missing_column_findings(df: DataFrame, table: str, required) -> DataFrame | None:
    """One error row naming the absent required columns, or None."""
    missing = [c for c in required if c not in df.columns]
    if not missing:
        return None
    spark = df.sparkSession
    return spark.createDataFrame(
        [(table, "missing_column", ",".join(missing), "error", len(missing))],
        "table_name string, rule string, column_name string, severity string, violations bigint")


def validate_customers(customers: DataFrame) -> DataFrame:
    """Warnings on cleaned customers: duplicate ids (all rows of each
    duplicated id), phones that are not ten Unicode digits, and nulls per
    field. A missing required column gives one error and stops the checks."""
    missing = missing_column_findings(customers, "customers", CUSTOMER_FIELDS)
    if missing is not None:
        return missing
    per_id = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~is_ten_digits("mobile_number")).alias("bad_phone"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in CUSTOMER_FIELDS],
    )
    totals = per_id.agg(
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("dup"),
        F.sum("bad_phone").alias("bad_phone"),
        *[F.sum(f"null_{c}").alias(f"null_{c}") for c in CUSTOMER_FIELDS],
    )
    specs = [("dup", "customers", "duplicate_id", "customer_id", "warning"),
             ("bad_phone", "customers", "invalid_mobile", "mobile_number", "warning")]
    specs += [(f"null_{c}", "customers", "null_values", c, "warning") for c in CUSTOMER_FIELDS]
    return _finding_frame(totals, specs)


def validate_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Warnings on normalized orders and items: negative amounts (zero
    passes), unit counts of zero or less, and distinct item order ids with no
    order. Orders are checked for missing columns before items."""
    for df, table, cols in ((orders, "orders", ORDER_COLUMNS), (items, "order_items", ITEM_COLUMNS)):
        missing = missing_column_findings(df, table, cols)
        if missing is not None:
            return missing
    o = orders.agg(F.count_if(F.col("total_amount") < 0).alias("negative"))
    i = items.agg(F.count_if(F.col("sku_count") <= 0).alias("bad_count"))
    orphan = (items.select("order_id").distinct()
              .join(orders.select("order_id"), "order_id", "left_anti")
              .agg(F.count(F.lit(1)).alias("orphans")))
    counts = combine_single_rows(o, i, orphan)
    return _finding_frame(counts, [
        ("negative", "orders", "negative_amount", "total_amount", "warning"),
        ("bad_count", "order_items", "invalid_sku_count", "sku_count", "warning"),
        ("orphans", "order_items", "orphan_items", "order_id", "warning"),
    ])


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Every cleaned row whose id occurs on two or more rows, with the size
    of its group."""
    counts = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("occurrences"))
    dup_ids = counts.where(F.col("occurrences") > 1)
    return customers.join(dup_ids, "customer_id").select(
        *CUSTOMER_FIELDS, "file_name", "line_no", F.col("occurrences").cast("bigint"))


def invalid_mobiles(customers: DataFrame) -> DataFrame:
    """Cleaned rows whose phone is not exactly ten Unicode decimal digits."""
    return customers.where(~is_ten_digits("mobile_number")).select(
        "customer_id", "mobile_number", "file_name", "line_no")


def negative_amounts(orders: DataFrame) -> DataFrame:
    """Orders whose header amount is below zero."""
    return orders.where(F.col("total_amount") < 0).select(*ORDER_COLUMNS)


def invalid_sku_counts(typed_lines: DataFrame) -> DataFrame:
    """Valid lines with a unit count of zero or less."""
    return typed_lines.where(F.col("sku_count") <= 0).select(
        "file_name", "line_no", "order_id", "sku_id", "sku_count")


def orphan_item_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order ids that have items but no order header, with their item count.
    Items are counted per order first, so the anti-join sees one row per id."""
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).cast("bigint").alias("items"))
    return per_order.join(orders.select("order_id"), "order_id", "left_anti")


def orders_with_unknown_customer(orders: DataFrame, *customer_tables: DataFrame) -> DataFrame:
    """Orders whose phone is held by no customer in any of the tables."""
    out = orders
    for customers in customer_tables:
        out = out.join(customers.select("mobile_number"), "mobile_number", "left_anti")
    return out.select(*ORDER_COLUMNS)


def region_case_variants(customers: DataFrame) -> DataFrame:
    """Region texts whose folded form (compatibility decomposition, marks
    removed, lower case) is shared with another distinct region text. The
    Python fold runs on distinct region texts only."""
    per_region = customers.groupBy("region").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    folded = per_region.withColumn("folded", fold_case_accents(F.col("region")))
    variants = (folded.groupBy("folded").agg(F.count(F.lit(1)).alias("texts"))
                .where(F.col("texts") > 1).select("folded"))
    return folded.join(variants, "folded").select("region", "folded", "rows")


def _table_violations(df: DataFrame, table: str, columns, key: str | None = None) -> DataFrame:
    """Findings on the primary key, nulls and text lengths of a table, from one
    aggregation: rows are counted by key first where there is one."""
    checks = {("not_null", c): F.col(c).isNull() for c in columns}
    checks |= {("max_length", c): F.char_length(F.col(c)) > MAX_LENGTHS[table, c] for c in columns if (table, c) in MAX_LENGTHS}
    names = {rule: "_".join(rule) for rule in checks}
    counted = [F.count_if(failed).alias(names[rule]) for rule, failed in checks.items()]
    specs = [(name, table, *rule, "error") for rule, name in names.items()]
    if key is None:
        return _finding_frame(df.agg(*counted), specs)
    per_key = df.groupBy(key).agg(F.count("*").alias("n"), *counted)
    repeated = F.sum(F.when((F.col("n") > 1) & F.col(key).isNotNull(), F.col("n")))
    totals = per_key.agg(repeated.alias("primary_key"), *[F.sum(name).alias(name) for name in names.values()])
    return _finding_frame(totals, [("primary_key", table, "primary_key", key, "error"), *specs])


def _without_parent(children: DataFrame, parents: DataFrame, table: str, key: str) -> DataFrame:
    """Findings on child rows whose non-null key is in no parent row. Children
    are counted by key first, so that a busy key is one row in the join."""
    per_key = children.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    orphans = per_key.join(parents.select(key), key, "left_anti").agg(F.sum("n").alias("n"))
    return _finding_frame(orphans, [("n", table, "foreign_key", key, "error")])


def constraint_audit(customers: DataFrame, orders: DataFrame, items: DataFrame,
                     item_key: str | None = None) -> DataFrame:
    """Audit three tables against the stored schema: primary keys, unique
    phone, not-null, text length in characters and the two foreign keys
    (order phone to customer, item to order), as error findings. Children
    with a null key are not foreign-key violations."""
    phones = customers.where("mobile_number is not null").groupBy("mobile_number").agg(F.count("*").alias("n"))
    shared = phones.agg(F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("n"))
    return reduce(DataFrame.unionByName, [
        _table_violations(customers, "customers", CUSTOMER_FIELDS, "customer_id"),
        _finding_frame(shared, [("n", "customers", "unique", "mobile_number", "error")]),
        _table_violations(orders, "orders", ORDER_COLUMNS, "order_id"),
        _table_violations(items, "order_items", [*([item_key] if item_key else []), *ITEM_COLUMNS], item_key),
        _without_parent(orders, phones, "orders", "mobile_number"),
        _without_parent(items, orders, "order_items", "order_id"),
    ])
