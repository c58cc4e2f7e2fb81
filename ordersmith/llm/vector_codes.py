"""Short codes for vectors by product quantisation, in whole numbers.

A vector is cut into equal parts, and each part is replaced by the index of the
nearest entry in the codebook of its position. All arithmetic is on integers,
so codebooks and codes don't depend on how rows are spread over tasks.

The nearest entry is found by Orchard's search: every entry keeps a list of the
others by distance. From a first entry, its list is walked until an entry
nearer to the part turns up, whose list is taken next. Entries already compared
are marked. An entry more than twice as far from the current one as the part
is can't be nearer, which ends the search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.storage import stored

# Components are counted in steps of 1 / SCALE.
SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
# Components from this size on are not coded: their squares could exceed 64 bits.
LARGEST = 4096
# Vectors compared at once in a task.
_AT_ONCE = 4096


class Codebooks:
    """The entries of every part position (position, entry, component)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.apart = ((entries[:, :, None] - entries[:, None]) ** 2).sum(axis=3)
        self.lists = self.apart.argsort(axis=2, kind="stable")

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every part and its squared distance, ties to
        the lower index. All parts search side by side, a step at a time."""
        positions, size, width = self.entries.shape
        parts = vectors.reshape(-1, width)
        position = np.tile(np.arange(positions), len(vectors))
        current, step = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        least = ((parts - self.entries[position, 0]) ** 2).sum(axis=1)
        compared = np.zeros((len(parts), size), bool)
        compared[:, 0] = True
        searching = np.arange(len(parts))
        while len(searching):
            at, here = position[searching], current[searching]
            other = self.lists[at, here, step[searching]]
            # Squared distances: four times as far here is twice as far.
            within = self.apart[at, here, other] <= 4 * least[searching]
            searching, other = searching[within], other[within]
            step[searching] += 1
            new = ~compared[searching, other]
            asking, other = searching[new], other[new]
            compared[asking, other] = True
            distance = ((parts[asking] - self.entries[position[asking], other]) ** 2).sum(axis=1)
            nearer = (distance < least[asking]) | ((distance == least[asking]) & (other < current[asking]))
            moved = asking[nearer]
            current[moved], least[moved], step[moved] = other[nearer], distance[nearer], 0
            searching = searching[step[searching] < size]
        return current.reshape(-1, positions), least.reshape(-1, positions)


@dataclass(frozen=True)
class VectorCodes:
    """The codebooks (None without vectors) and the table of codes."""

    codebooks: Codebooks | None
    codes: DataFrame


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def _whole_numbers(vectors: DataFrame, parts: int) -> DataFrame:
    """The vectors that can be coded, with their components in whole steps."""
    number = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    valid = vectors.where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0)
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", number.alias("steps"))
    valid = stored(valid, "vector_steps")
    size = valid.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return valid.where(F.size("steps") == (size.size if size else 0))


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> VectorCodes:
    """Code each row of ``vectors`` (vec_id: long, embedding: array of numbers, label).

    The codes are a table of vec_id, label, code (the entry of every part as two
    hex digits, so 256 entries at most) and error (squared distances to the
    entries in steps, summed). Codebooks start as the parts of the vectors with
    the smallest ids; each round replaces every entry by the mean of the parts
    nearest to it, rounded down, and leaves entries without parts as they are.

    Left out are rows without an id, null and empty vectors, those with null or
    non-finite components or components of LARGEST or more, and those whose
    length isn't the most common one or can't be cut into ``parts``. Equal rows
    repeat; of rows with one id, the smallest vector starts a codebook. Other
    columns are ignored. No vectors give no codes.
    """
    steps = _whole_numbers(vectors, parts)
    first = [row.vec_id for row in steps.select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    if not first:
        return VectorCodes(None, steps.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")))
    start = steps.where(F.col("vec_id").isin(first)).groupBy("vec_id").agg(F.min("steps").alias("steps")).orderBy("vec_id")
    start = np.array([row.steps for row in start.collect()], np.int64)
    size = start.shape[1]
    books = Codebooks(start.reshape(len(start), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        books = _moved(steps, books, size)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _AT_ONCE):
                rows = batch.slice(at, _AT_ONCE)
                found, apart = books.nearest(_matrix(rows.column("steps"), size))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), rows.column("label"), pa.array([row.tobytes().hex() for row in found.astype(np.uint8)]),
                     pa.array(apart.sum(axis=1))], ["vec_id", "label", "code", "error"])

    label = steps.schema["label"].dataType.simpleString()
    return VectorCodes(books, steps.mapInArrow(code, f"vec_id long, label {label}, code string, error long"))


def _moved(steps: DataFrame, books: Codebooks, size: int) -> Codebooks:
    """The codebooks after one round. Each task adds up the parts of every
    entry, so what is shuffled and returned has the size of the codebooks."""
    positions, entries, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the parts.
        sums = np.zeros((positions * entries, width + 1), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _AT_ONCE):
                vectors = _matrix(batch.column(0).slice(at, _AT_ONCE), size)
                slots = (books.nearest(vectors)[0] + np.arange(positions) * entries).ravel()
                np.add.at(sums, slots, np.column_stack([vectors.reshape(-1, width), np.ones(len(slots), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    totals = np.zeros(positions * entries * (width + 1), np.int64)
    for place, total in steps.select("steps").mapInArrow(add_up, "place long, total long").groupBy("place").agg(
            F.sum("total")).collect():
        totals[place] = total
    totals = totals.reshape(positions, entries, width + 1)
    counts = totals[:, :, -1:]
    return Codebooks(np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books.entries))
