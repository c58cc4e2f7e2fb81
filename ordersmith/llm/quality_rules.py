"""Rules on the quality of texts, kept in a ledger of failure bits.

Every text is measured once, and every rule is evaluated once on the measured
numbers. The ledger keeps the numbers and a bitmask of the rules that a text
fails. Policies are versioned sets of rules: applying one, comparing versions
or asking what a rule contributes are bit operations on the ledger, which
never read a text again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_other_chars")
SYMBOLS = b"#*$%&|<>"
WINDOW = 8

# Each rule's name and when a text fails it. A rule's place is its bit in the
# ledger: new rules go to the end, and no rule changes once ledgers are stored.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "few_letters": "10 * n_other_chars > 3 * word_chars",
}
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "word_length", "many_symbols"),
    "v2": ("few_words", "repeated_passages", "word_length", "many_symbols", "repeated_lines", "few_letters"),
}
CURRENT = "v2"

# ASCII characters other than letters.
_OTHERS = bytes(range(0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that occurs twice or more."""
    if len(words) <= window:
        return 0
    numbers = dict(zip(dict.fromkeys(words), range(len(words))))
    runs = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    # Runs get numbers of their own, so that two of them name a longer run.
    length = 1
    while length < window:
        step = min(length, window - length)
        _, runs = np.unique(runs[:-step] * len(words) + runs[step:], return_inverse=True)
        length += step
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(edges.cumsum()))


def measure(text: bytes | None) -> tuple[int, ...]:
    """The MEASURES of a UTF-8 text, all 0 for null. Words are runs of
    characters other than space, tab, line feed, vertical tab, form feed and
    carriage return. A line repeats if it has a word and equals an earlier one.
    Other characters are those in words that are ASCII but no letters."""
    words = (text or b"").split()
    if not words:
        return (0,) * len(MEASURES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    joined = b"".join(words)
    return (len(words), len(joined.decode("utf-8", "replace")), len(joined) - len(joined.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words),
            len(joined) - len(joined.translate(None, _OTHERS)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([measure(text.as_py()) for text in batch.column(1).cast(pa.binary())], np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], ["doc_id", *MEASURES])


def mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules``."""
    return sum(1 << place for place, name in enumerate(RULES) if name in rules)


def judge(docs: DataFrame) -> DataFrame:
    """The ledger of ``docs`` (doc_id: long, text): doc_id, the MEASURES and
    ``failed``, the bits of the failed rules. Null and blank texts have no
    words and fail few_words only. Repeated rows repeat; other columns are
    ignored. No documents give an empty ledger."""
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _measured, "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES))
    bits = [F.when(F.expr(fails), F.lit(1 << place)).otherwise(F.lit(0)).cast("long")
            for place, fails in enumerate(RULES.values())]
    return measured.withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(policy: str, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> F.Column:
    """Whether a row of the ledger fails no rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policies[policy])).cast("long")) == 0


def ablations(ledger: DataFrame, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """What each rule contributes to each policy: policy, rule, kept (rows that
    pass the policy), failed (rows that fail the rule) and kept_without (rows
    that would pass if the policy lacked the rule).

    Rows are first counted by their bits. There are no more combinations than
    bits allow, whatever the size of the ledger."""
    spark = ledger.sparkSession
    rules = spark.createDataFrame([(policy, rule, mask(names), mask((rule,))) for policy, names in policies.items()
                                   for rule in names], "policy string, rule string, all_bits long, bit long")
    patterns = ledger.groupBy("failed").agg(F.count("*").alias("n")).agg(
        F.collect_list(F.struct("failed", "n")).alias("patterns")).select("patterns").scalar()
    counted = lambda kept: F.aggregate(F.filter("patterns", kept), F.lit(0).cast("long"), lambda total, p: total + p["n"])
    return rules.withColumn("patterns", patterns).select(
        "policy", "rule",
        counted(lambda p: p["failed"].bitwiseAND(F.col("all_bits")) == 0).alias("kept"),
        counted(lambda p: p["failed"].bitwiseAND(F.col("bit")) != 0).alias("failed"),
        counted(lambda p: p["failed"].bitwiseAND(F.col("all_bits") - F.col("bit")) == 0).alias("kept_without"))
