"""Dialogues as training text, once from the side of every participant.

For each participant, the whole dialogue is written with that speaker as the
assistant and all others as named users. The training mask covers what the
speaker says, and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.storage import stored

# Turns that one row of the result holds at most.
TURNS = 256
START, END = "<|im_start|>", "<|im_end|>"


def _in_parts(spoken: DataFrame, turns: int) -> DataFrame:
    """``spoken`` with the part of each turn: a new one after every ``turns``
    of a conversation.

    Turns are counted within ranges of the sorted rows. Only the first
    conversation of a range can have begun before it, so few rows say how many
    turns came earlier, however long a conversation is.
    """
    order = ("turn", "role", "text")
    ranges = stored(
        spoken.repartitionByRange(int(spoken.sparkSession.conf.get("spark.sql.shuffle.partitions")), "conv_id", *order)
        .withColumn("range", F.spark_partition_id()), "chat_ranges")
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begun = ranges.groupBy("conv_id", "range").count().select(
        "conv_id", "range", F.sum("count").over(earlier).alias("before")).where("before > 0")
    place = F.row_number().over(Window.partitionBy("range", "conv_id").orderBy(*order)) - 1
    return ranges.withColumn("place", place).join(F.broadcast(begun), ["conv_id", "range"], "left").select(
        "conv_id", *order, F.floor((F.coalesce("before", F.lit(0)) + F.col("place")) / turns).cast("long").alias("part"))


def rotate_speakers(conversations: DataFrame, turns: int = TURNS) -> DataFrame:
    """Write the dialogues in ``conversations`` (conv_id, turn, role, text)
    from every side.

    Returns one row for each conversation, part and speaker: conv_id, part
    (from 0), speaker, text, masks (array of start and end of what the speaker
    says, in characters of ``text``, end exclusive) and n_turns. A new part
    begins after every ``turns`` turns, whatever their numbers, so a very long
    dialogue is never gathered in one row.

    Speakers are the distinct roles but ``system``, whose turns stay system
    turns on every side; a dialogue of system turns alone gives no rows.
    Repeated rows count once. Turns of one number are ordered by role and text.
    Null texts are empty turns; a null role is the speaker ``unknown``; a null
    turn is number 0. Rows without a conv_id are left out. Markers inside a text lose
    their bar, so no text can end its own turn. Other columns are ignored.
    """
    content = F.replace(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit("<|"), F.lit("<"))
    spoken = conversations.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"), content.alias("text")).distinct()
    speakers = spoken.where("role <> 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()
    parts = _in_parts(spoken, turns).groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("said"))

    def header(role):
        name = F.regexp_replace(role, r"[\s<|>]+", "_")
        return F.when(role == F.col("speaker"), "assistant").when(role == "system", "system").otherwise(
            F.concat(F.lit("user name="), name))

    pieces = F.transform("said", lambda s: F.struct(
        F.concat(F.lit(START), header(s["role"]), F.lit("\n")).alias("before"), s["text"].alias("text"),
        (s["role"] == F.col("speaker")).alias("own")))
    length = lambda p: F.length(p["before"]) + F.length(p["text"]) + len(END) + 1
    # The start of each piece: running sum of the lengths before it.
    starts = F.aggregate("pieces", F.array(F.lit(0)), lambda sums, p: F.concat(
        sums, F.array(F.element_at(sums, -1) + length(p))))
    masks = F.transform(
        F.filter(F.arrays_zip("pieces", F.slice("starts", 1, F.size("pieces")).alias("start")), lambda p: p["pieces"]["own"]),
        lambda p: F.struct((p["start"] + F.length(p["pieces"]["before"])).alias("start"),
                           (p["start"] + F.length(p["pieces"]["before"]) + F.length(p["pieces"]["text"])).alias("end")))
    return (
        parts.join(speakers, "conv_id").withColumn("pieces", pieces).withColumn("starts", starts).select(
            "conv_id", "part", "speaker",
            F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], F.lit(END + "\n"))), "").alias("text"),
            masks.alias("masks"), F.size("pieces").alias("n_turns")))
