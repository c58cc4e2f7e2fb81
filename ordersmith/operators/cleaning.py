"""Cleaning of raw customer rows.

The order of steps matters and follows the loader's: tokens to null, drop
rows without id or phone, fill missing name and region, then strip. So a
whitespace-only region survives as '' and a region 'NA' becomes 'Unknown'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.config import CUSTOMER_FIELDS, MISSING_TOKENS, UNKNOWN
from ordersmith.functions import null_if_token, strip_unicode


def read_missing_tokens(feed: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Step 1: a field whose whole untrimmed text is a missing-value token
    becomes null. Nothing else changes."""
    return feed.withColumns({c: null_if_token(c, tokens) for c in CUSTOMER_FIELDS})


def clean_customers(feed: DataFrame, tokens=MISSING_TOKENS, fill: str = UNKNOWN) -> DataFrame:
    """Cleaned customer rows, one per surviving input row, repeats kept.

    Other columns of ``feed`` (file name, line number, load date) pass
    through unchanged.
    """
    df = read_missing_tokens(feed, tokens)
    df = df.where(F.col("customer_id").isNotNull() & F.col("mobile_number").isNotNull())
    df = df.withColumns({
        "customer_name": F.coalesce(F.col("customer_name"), F.lit(fill)),
        "region": F.coalesce(F.col("region"), F.lit(fill)),
    })
    return df.withColumns({c: strip_unicode(c) for c in CUSTOMER_FIELDS})


def null_counts(feed: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Null count per customer field after token conversion, one row per
    field with at least one null. A single aggregation pass."""
    df = read_missing_tokens(feed, tokens)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in CUSTOMER_FIELDS])
    stacked = counts.unpivot([], list(CUSTOMER_FIELDS), "column_name", "null_count")
    return stacked.where(F.col("null_count") > 0).select(
        "column_name", F.col("null_count").cast("bigint").alias("null_count"))
