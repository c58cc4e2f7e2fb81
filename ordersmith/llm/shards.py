"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.storage import stored


def byte_shards(docs: DataFrame, shards: int = 24, row_bytes: int = 8) -> DataFrame:
    """Deal the rows of ``docs`` (doc_id: long, text: string), in the order of
    doc_id, into ``shards`` runs of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus ``row_bytes``),
    text_crc32, shard (from 0) and slot (place in the shard, from 0). A row
    goes to the shard in which the middle of its bytes falls, so no shard is
    off its target by more than its two border rows. Null texts have no bytes
    and the checksum of the empty text. Rows without a doc_id come first;
    repeated rows follow each other. No rows give no shards. Other columns
    are ignored.

    Only ids, sizes and checksums are sorted. Each range of ids is summed by
    itself; the totals of the ranges, one row each, say where each begins.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    ordered = ("doc_id", "text_crc32", "size")
    ranges = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + row_bytes).cast("long").alias("size"),
                    F.crc32(text).alias("text_crc32"))
        .repartitionByRange(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *ordered)
        .withColumn("part", F.spark_partition_id()),
        "shard_ranges")

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))

    within = Window.partitionBy("part").orderBy(*ordered)
    placed = ranges.withColumns({
        "end": F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)),
        "place": F.row_number().over(within)}).join(F.broadcast(starts), "part")
    middle = F.col("bytes_before") + F.col("end") - F.col("size") / 2
    placed = placed.select(
        "doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("place")).alias("place"),
        F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int").alias("shard"))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).cast("long").alias("slot"))
