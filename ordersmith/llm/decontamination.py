"""Benchmark items that leaked into documents.

A short item has almost no similarity with a long document that holds it, so
whole documents can't be compared by MinHash. Items are therefore put into
classes by size, and every document is cut into overlapping windows of twice
the largest size of the class: an item that stands anywhere in a text lies
whole in one window, of which it is a known share at least. The minima of the
windows find the candidates; exact containment of shingles confirms them.
The shortest items are too small a share of any window and are looked up by
their shingles.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.shingles import Permutations, shingle_sequence, shingle_set

# Items of the smallest class have up to this many shingles; each further
# class has twice as many.
SMALLEST = 16
# Items of up to this many shingles are looked up by the shingles themselves.
LOOKED_UP = 8
# A window shares a minimum with an item of which it holds 80 % with
# probability 0.19 at least: 64 minima miss it once in a million.
MINIMA = 64
# Shingles that are worked on together.
AT_ONCE = 2**16
# Items that are sent to the executors at once, and characters of them.
ITEMS_AT_ONCE, CHARS_AT_ONCE = 20_000, 20_000_000


@dataclass
class ItemIndex:
    """The items of one block: their shingles, and by size class the items
    that have a given minimum."""

    orders: Permutations = field(default_factory=lambda: Permutations(MINIMA, seed=11))
    shingles: dict[int, np.ndarray] = field(default_factory=dict)
    minima: dict[int, dict[int, list[int]]] = field(default_factory=lambda: defaultdict(lambda: defaultdict(list)))
    sieves: dict[int, np.ndarray] = field(default_factory=dict)
    short: dict[int, list[int]] = field(default_factory=dict)

    @classmethod
    def build(cls, items: list[tuple[int, str]], width: int, least_share: float) -> ItemIndex:
        index = cls()
        for place, (_, text) in enumerate(items):
            if len(text.encode().split()) < width:
                continue
            sequence = shingle_sequence(text.encode(), width)
            index.shingles[place] = distinct = shingle_set(text.encode(), width)
            if len(sequence) <= LOOKED_UP:
                # A text that has enough of the shingles has one of these.
                enough = math.ceil(least_share * len(distinct) - 1e-9)
                for value in distinct[: len(distinct) - enough + 1].tolist():
                    index.short.setdefault(value, []).append(place)
                continue
            size = SMALLEST
            while size < len(sequence):
                size *= 2
            for value in set(index.orders.minima(sequence).tolist()):
                index.minima[size][value].append(place)
        for size, places in index.minima.items():
            sieve = np.zeros(2**20, np.bool_)
            sieve[np.fromiter(places, np.uint32, len(places)) >> np.uint32(12)] = True
            index.sieves[size] = sieve
        index.minima = {size: dict(places) for size, places in index.minima.items()}
        return index

    def candidates(self, sequences: list[np.ndarray]) -> list[set[int]]:
        """For each text, the items that share a minimum with a window of
        their class. Texts of like length are laid end to end and worked on
        together, so that long items cost short texts nothing; long texts are
        cut into pieces that overlap by a window of the largest class."""
        found: list[set[int]] = [set() for _ in sequences]
        largest = 2 * max(self.minima, default=SMALLEST)
        waiting: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        totals: dict[int, int] = defaultdict(int)
        for owner, sequence in enumerate(sequences if self.minima else []):
            span = SMALLEST
            while span < min(len(sequence), largest):
                span *= 2
            for start in range(0, len(sequence), AT_ONCE):
                values = (sequence[start : start + AT_ONCE + span] >> np.uint64(32)).astype(np.uint32)
                # Whole windows of every class, so that each text starts a new one.
                waiting[span].append((owner, np.append(values, np.full(-len(values) % span, values[-1], np.uint32))))
                totals[span] += len(waiting[span][-1][1])
                if totals[span] > AT_ONCE:
                    self._search(waiting.pop(span), span, found)
                    totals[span] = 0
        for span, pieces in waiting.items():
            self._search(pieces, span, found)
        if self.short:
            wanted = np.fromiter(self.short, np.uint64, len(self.short))
            for owner, sequence in enumerate(sequences):
                for value in np.intersect1d(sequence, wanted).tolist():
                    found[owner].update(self.short[value])
        return found

    def _search(self, pieces: list[tuple[int, np.ndarray]], span: int, found: list[set[int]]) -> None:
        """Look up the windows of ``pieces``, (owner, values) of multiples of
        ``span`` values. For classes whose windows are longer, a span is one window."""
        owners = np.concatenate([np.full(len(values) // SMALLEST, owner) for owner, values in pieces])
        columns = np.ascontiguousarray(np.concatenate([values for _, values in pieces]).reshape(-1, SMALLEST).T)
        least = np.empty((MINIMA, columns.shape[1]), np.uint32)
        for k in range(MINIMA):
            (columns * self.orders.factors[k] + self.orders.offsets[k]).min(axis=0, out=least[k])
        covered = SMALLEST
        for size in sorted(self.minima):
            while covered < min(size, span):
                least = np.minimum(least[:, ::2], least[:, 1::2])
                covered *= 2
            places = self.minima[size]
            windows = least if covered == span else np.minimum(least[:, :-1], least[:, 1:])
            rows, at = np.nonzero(self.sieves[size][windows >> np.uint32(12)])
            texts = owners[at * (covered // SMALLEST)]
            for value, text in zip(windows[rows, at].tolist(), texts.tolist(), strict=True):
                if value in places:
                    found[text].update(places[value])


def _leaks(batches: Iterator[pa.RecordBatch], index: ItemIndex, items: list[int], width: int,
           least_share: float) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            sequences = [shingle_sequence(text.as_py(), width) for text in batch.column(1).cast(pa.binary())]
            rows = []
            for doc_id, sequence, found in zip(
                    batch.column(0).to_pylist(), sequences, index.candidates(sequences), strict=True):
                ordered = np.sort(sequence) if found else sequence
                for place in sorted(found):
                    wanted = index.shingles[place]
                    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
                    share = float(np.mean(ordered[at] == wanted))
                    if share >= least_share:
                        rows.append((doc_id, items[place], share))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.float64())], ["doc_id", "item_id", "containment"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, least_share: float = 0.8) -> DataFrame:
    """Find the items of ``benchmark`` (item_id: long, text) in the texts of
    ``docs`` (doc_id: long, text).

    Returns doc_id, item_id and containment, the share of the item's distinct
    runs of ``width`` words that the document has, for each pair where it is
    ``least_share`` or more and the item stands in one stretch of the text.
    Null and blank texts, and items of fewer than ``width`` words, match
    nothing (``unsearched_items`` lists them); repeated rows and items repeat their matches; an empty table on
    either side gives no rows; other columns are ignored.

    Documents are read once for each block of items and never shuffled. A
    block has at most ITEMS_AT_ONCE items and about CHARS_AT_ONCE characters.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = []
    block: list[tuple[int, str]] = []
    chars = 0

    def search() -> None:
        index, ids = ItemIndex.build(block, width, least_share), [i for i, _ in block]
        found.append(texts.mapInArrow(lambda batches: _leaks(batches, index, ids, width, least_share),
                                      "doc_id long, item_id long, containment double"))

    for row in benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append((row[0], row[1]))
        chars += len(row[1])
        if len(block) == ITEMS_AT_ONCE or chars > CHARS_AT_ONCE:
            search()
            block, chars = [], 0
    if block or not found:
        search()
    return reduce(DataFrame.unionByName, found)


def unsearched_items(benchmark: DataFrame, width: int = 5) -> DataFrame:
    """The rows of ``benchmark`` that ``find_leaks`` can't look for, as their
    texts are null or have fewer than ``width`` words."""
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    return benchmark.where(F.coalesce(words < width, F.lit(True)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, least_share: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item. Rows without a doc_id stay."""
    leaked = find_leaks(docs.where("doc_id is not null"), benchmark, width, least_share).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
