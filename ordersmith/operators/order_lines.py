"""Typing, validation and quarantine of raw order lines.

One projection strips and types all six tag texts and names the fields that
fail; the valid and the rejected lines are two filters of it, so together
they hold every input line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.config import BUSINESS_ZONE, ORDER_TAGS
from ordersmith.functions import (
    parse_amount,
    parse_count,
    parse_local_time,
    strip_unicode,
    time_offset_minutes,
)

TYPED_COLUMNS = ("order_id", "mobile_number", "order_date_time", "sku_id", "sku_count",
                 "total_amount", "file_name", "line_no", "load_date")
REJECT_COLUMNS = ("file_name", "line_no", "load_date", "failed_fields", "raw_order_date_time",
                  "raw_sku_count", "raw_total_amount")


# Lines in one stored file. It bounds what a task that reads the files must sort.
LINES_PER_FILE = 100_000


class RejectedLinesError(ValueError):
    """Raised in strict mode when any order line fails to parse."""


def _computed_once(df: DataFrame, columns: dict[str, F.Column], keep: list[str]) -> DataFrame:
    """``keep`` and new ``columns`` of ``df``. Later filters and projections use
    the new columns' values; they don't repeat their expressions, as happens
    when the optimizer merges projections. Filters on ``keep`` reach the scan."""
    made = F.explode(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
    return df.select(*keep, made.alias("made")).select(*keep, "made.*")


def annotate_order_lines(lines: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Every input line with its stripped and typed fields, the raw text of
    the three typed fields, and ``failed_fields``: the failing tag names in
    tag order, comma-separated, '' for a valid line. Columns other than the
    six tags pass through, so filters on them reach the scan. Each field is
    stripped and parsed once."""
    others = [c for c in lines.columns if c not in ORDER_TAGS]
    raw = {f"raw_{tag}": F.col(tag) for tag in ("order_date_time", "sku_count", "total_amount")}
    texts = _computed_once(lines, raw | {tag: strip_unicode(tag) for tag in ORDER_TAGS}, others)
    typed = _computed_once(texts, {
        "order_id": F.col("order_id"),
        "mobile_number": F.col("mobile_number"),
        "order_date_time": parse_local_time(F.col("order_date_time"), zone),
        "sku_id": F.col("sku_id"),
        "sku_count": parse_count(F.col("sku_count")),
        "total_amount": parse_amount(F.col("total_amount")),
    }, [*others, *raw])
    text_fields = ("order_id", "mobile_number", "sku_id")
    failing = [F.when(F.col(tag).isNull() | ((F.col(tag) == "") if tag in text_fields else F.lit(False)), F.lit(tag))
               for tag in ORDER_TAGS]
    return typed.withColumn("failed_fields", F.concat_ws(",", *failing))


def typed_with_quarantine(order_lines: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Every order line typed; ``rejected`` tells those that don't parse."""
    return annotate_order_lines(order_lines, zone).withColumn("rejected", F.col("failed_fields") != "")


def store_typed(typed_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the lines of ``typed_with_quarantine`` to ``lines`` in ``out_dir``
    and return them read back, so that no line is parsed again. The rejected
    ones are written to ``quarantine`` from there: dividing the lines while they
    are written would sort all that a task reads."""
    typed_lines.write.option("maxRecordsPerFile", LINES_PER_FILE).parquet(f"{out_dir}/lines")
    stored = typed_lines.sparkSession.read.schema(typed_lines.schema).parquet(f"{out_dir}/lines")
    rejected_order_lines(stored.where("rejected"), annotated=True).write.parquet(f"{out_dir}/quarantine")
    return stored


def typed_order_lines(lines: DataFrame, zone: str = BUSINESS_ZONE, annotated: bool = False) -> DataFrame:
    """Lines whose six fields all parse, typed; duplicates kept."""
    df = lines if annotated else annotate_order_lines(lines, zone)
    keep = [c for c in TYPED_COLUMNS if c in df.columns]
    return df.where(F.col("failed_fields") == "").select(*keep)


def rejected_order_lines(lines: DataFrame, zone: str = BUSINESS_ZONE, annotated: bool = False) -> DataFrame:
    """Quarantine rows: lines failing at least one rule, naming every
    failing field, with the untrimmed text of the three typed fields."""
    df = lines if annotated else annotate_order_lines(lines, zone)
    keep = [c for c in REJECT_COLUMNS if c in df.columns]
    return df.where(F.col("failed_fields") != "").select(*keep)


def require_valid_lines(lines: DataFrame, zone: str = BUSINESS_ZONE) -> None:
    """Raise if any line would be rejected, naming the first one found."""
    first = rejected_order_lines(lines, zone).select("file_name", "line_no", "failed_fields").limit(1).collect()
    if first:
        raise RejectedLinesError(f"order line {first[0].file_name}:{first[0].line_no} failed on {first[0].failed_fields}")


def quarantine_order_lines(lines: DataFrame, path: str, strict: bool = False, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Write the rejected lines to ``path``, a new folder, and return them read
    back. In strict mode, raise instead when any line is rejected, before
    anything is written."""
    if strict:
        require_valid_lines(lines, zone)
    rejects = rejected_order_lines(lines, zone)
    rejects.write.parquet(path)
    return lines.sparkSession.read.schema(rejects.schema).parquet(path)


def localize_order_times(lines: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Business-zone wall time of every line's time text with the offset it
    carried (minutes east of UTC, null when none was written). Text that is
    not a valid time gives null for both."""
    raw = F.col("order_date_time")
    text = strip_unicode(raw)
    local = parse_local_time(text, zone)
    return lines.where(raw.isNotNull()).select(
        "file_name",
        "line_no",
        raw.alias("raw_text"),
        local.alias("local_time"),
        F.when(local.isNotNull(), time_offset_minutes(text)).alias("offset_minutes"),
    )
