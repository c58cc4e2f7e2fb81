"""Groups spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Near words are found in a reduced alphabet: letters are hashed to a
few symbols, every word one edit away from a reduced word is generated, and
those that are reduced words themselves name the candidates, which are then
compared letter by letter. With few symbols a word has few such neighbours,
and no near word is missed, as an edit of a word is one edit at most of its
reduced form.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.storage import stored

# More symbols give more neighbours to generate, fewer give more candidates.
SYMBOLS = 6
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
_REDUCED = str.maketrans({letter: str(ord(letter) % SYMBOLS + 1) for letter in LETTERS})
# Words that are shorter or rarer are no words of the vocabulary.
LEAST_LETTERS, LEAST_COUNT = 6, 5
# A near word must be so many times as frequent to be a word's usual form.
DOMINANCE = 5
# Neighbours generated at once in a task.
_AT_ONCE = 2**20

# A reduced word is a number with a digit for each letter. Beyond 64 bits it
# wraps around, and different words may share a number.
_BASE = np.uint64(SYMBOLS + 1)
_INVERSE = np.uint64(pow(SYMBOLS + 1, -1, 2**64))


def _digits(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Reduced words of equal length together: their places, their digits as a
    row each, and the value of each digit's place."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        step = max(1, _AT_ONCE // ((2 * SYMBOLS + 1) * (length + 1)))
        powers = np.concatenate([[np.uint64(1)], np.full(length, _BASE)]).cumprod(dtype=np.uint64)
        for start in range(0, len(places), step):
            part = places[start : start + step]
            text = "".join([words[i] for i in part]).encode("ascii")
            yield part, np.frombuffer(text, np.uint8).reshape(len(part), length).astype(np.uint64) - np.uint64(48), powers


def word_codes(words: list[str]) -> np.ndarray:
    """The number of each reduced word."""
    codes = np.zeros(len(words), np.uint64)
    for places, digits, powers in _digits(words):
        codes[places] = (digits * powers[:-1]).sum(axis=1, dtype=np.uint64)
    return codes.view(np.int64)


def near_codes(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each reduced word's place with the numbers of all words at most one
    edit away, each number once for a word."""
    symbols = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    for places, digits, powers in _digits(words):
        before = np.zeros((len(places), digits.shape[1] + 1), np.uint64)
        np.cumsum(digits * powers[:-1], axis=1, dtype=np.uint64, out=before[:, 1:])
        whole = before[:, -1:]
        deleted = before[:, :-1] + (whole - before[:, 1:]) * _INVERSE
        replaced = whole[:, :, None] + (symbols - digits[:, :, None]) * powers[:-1, None]
        inserted = (before + (whole - before) * _BASE)[:, :, None] + symbols * powers[:, None]
        near = np.concatenate([deleted, *(x.reshape(len(places), -1) for x in (replaced, inserted))], axis=1)
        near.sort(axis=1)
        first = np.ones(near.shape, bool)
        np.not_equal(near[:, 1:], near[:, :-1], out=first[:, 1:])
        yield np.repeat(places, first.sum(axis=1)), near[first].view(np.int64)


def _add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = word_codes([word.translate(_REDUCED) for word in batch.column(0).to_pylist()])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes)], ["word", "n", "code"])


def _linked_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column(0).to_pylist()
        own = word_codes(words)
        for places, codes in near_codes(words):
            yield pa.RecordBatch.from_arrays([pa.array(own[places]), pa.array(codes)], ["code", "near"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every ordered pair of near words of ``vocabulary`` (word: distinct, of
    LETTERS only; n), as (word, n, other, other_n)."""
    words = stored(vocabulary.select("word", "n").mapInArrow(_add_codes, "word string, n long, code long"), "coded_words")
    reduced = words.select(F.translate("word", LETTERS, LETTERS.translate(_REDUCED)).alias("reduced")).distinct()
    # Only neighbours that are reduced words themselves go on. Long words that
    # share a number name the same link twice.
    linked = reduced.mapInArrow(_linked_codes, "code long, near long").join(
        words.select(F.col("code").alias("near")).distinct(), "near", "left_semi").distinct()
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("code").alias("other_code"))
    return words.join(linked, "code").join(
        others, (F.col("near") == F.col("other_code")) & (F.levenshtein("word", "other", 1) == 1)).select(
        "word", "n", "other", "other_n")


def split_words(docs: DataFrame) -> DataFrame:
    """Every run of letters in the texts of ``docs`` (doc_id, text) as (doc_id,
    word), with A-Z in lower case. Null texts have none."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every value of ``word`` that has LEAST_LETTERS and
    occurs LEAST_COUNT times at least."""
    return words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= LEAST_COUNT)


def group_variants(vocabulary: DataFrame) -> DataFrame:
    """Name the usual spelling of every word of ``vocabulary`` (word, n).

    Words are distinct, not null and of LETTERS only; n is their count. Returns
    word, form, root, n, n_near and form_n. ``n_near`` counts the near words.
    ``form`` is the most frequent of them (ties: the first in code-point order)
    if it is DOMINANCE times as frequent as the word, and ``form_n`` its count;
    else both are null. ``root`` is where following the forms ends, the word
    itself if it has none. An empty vocabulary gives no rows.
    """
    vocabulary = stored(vocabulary.select("word", "n"), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    usual = -F.col("best.rank") >= DOMINANCE * F.col("n")
    found = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n")), "spelling_forms")
    # Counts grow with each form that is followed, so the largest count bounds
    # the steps to a root, and every round doubles the steps taken.
    most = found.agg(F.max("form_n")).first()[0]
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most / LEAST_COUNT, DOMINANCE)))) if most else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
