"""Near-duplicate documents by b-bit MinHash.

Texts are compared by their sets of word shingles. Equal sets are one node
from the start, so exact copies cost one aggregation. MinHash minima in bands
propose candidates; two low bits of every minimum, packed in 64-bit words,
estimate their similarity by bit counts, corrected for minima that agree by
chance. A parity sketch then bounds how much two sets differ, which rules out
pairs that are only almost similar enough; what remains is confirmed on the
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.components import connected_components
from ordersmith.llm.shingles import Permutations, shingle_set
from ordersmith.llm.storage import stored

# With 32 bands of 5 minima, texts of similarity 0.8 meet in a band with
# probability 1 - (1 - 0.8**5)**32 = 0.999997.
BANDS, ROWS = 32, 5
# Minima in a signature; the bands take the first of them.
MINIMA = 512
WORDS = MINIMA // 64
# Two kept bits of unequal minima agree with probability 1/4.
CHANCE = 0.25
# Bits of a parity sketch: bit i tells whether an odd number of shingles fall on i.
PARITIES = 1024
# How many standard deviations an estimate may fall below the wanted
# similarity: fewer than one pair in 30,000 falls further.
DEVIATIONS = 4


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _parities(shingles: np.ndarray) -> np.ndarray:
    return _packed(np.bincount((shingles >> np.uint64(20) & np.uint64(PARITIES - 1)).astype(np.int64), minlength=PARITIES) & 1)


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    orders = Permutations(MINIMA)
    one = np.uint32(1)
    for batch in batches:
        sizes, keys, bands, planes, parities = [], [], [], [], []
        for text in batch.column(1).cast(pa.binary()):
            shingles = shingle_set(text.as_py(), width)
            sizes.append(len(shingles))
            if not len(shingles):
                keys.append(None), bands.append(None), planes.append(None), parities.append(None)
                continue
            minima = orders.minima(shingles)
            keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            bands.append(np.array([xxhash.xxh3_64_intdigest(row.tobytes(), seed=band)
                                   for band, row in enumerate(minima[: BANDS * ROWS].reshape(BANDS, ROWS))], np.uint64).view(np.int64))
            planes.append(np.concatenate([_packed(minima >> np.uint32(8) & one), _packed(minima >> np.uint32(9) & one)]))
            parities.append(_parities(shingles))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(planes, pa.list_(pa.int64())),
             pa.array(parities, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "bands", "planes", "parities"])


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two packed signatures: the share of minima whose two kept
    bits agree, less what agrees by chance."""
    unequal = sum(F.bit_count((a[i].bitwiseXOR(b[i])).bitwiseOR(a[WORDS + i].bitwiseXOR(b[WORDS + i])))
                  for i in range(WORDS))
    return (1 - unequal / MINIMA - CHANCE) / (1 - CHANCE)


def least_estimate(similarity: float) -> float:
    """The estimate below which two texts can be taken to be less similar."""
    agreeing = CHANCE + (1 - CHANCE) * similarity
    return similarity - DEVIATIONS * sqrt(agreeing * (1 - agreeing) / MINIMA) / (1 - CHANCE)


def least_difference(a: Column, b: Column) -> Column:
    """A number of shingles that only one of two sets has, at least: a shingle
    of both changes no parity between them, any other at most one."""
    unequal = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(unequal, F.lit(0), lambda total, bits: total + bits)


def _confirmed(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough. Rows come sorted by the first
    text's id, whose set is kept while it repeats."""
    last, first = None, None
    for batch in batches:
        a, b, a_text, b_text = batch.columns
        keep = []
        for i, node in enumerate(a.to_pylist()):
            text = a_text[i].as_py()
            if node != last or text != last_text:
                last, last_text, first = node, text, shingle_set(text.encode(), width)
            second = shingle_set(b_text[i].as_py().encode(), width)
            shared = len(np.intersect1d(first, second, assume_unique=True))
            keep.append(100 * shared >= percent * (len(first) + len(second) - shared))
        yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id: long, text: string) whose shingle
    sets share at least ``percent`` hundredths of their union, directly or
    through others.

    Returns one row per row of ``docs``: doc_id, n_shingles (size of its set),
    component_id (smallest doc_id of its group) and kept (whether it is that
    document). Null and blank texts have no shingles and stand alone. Rows
    that share a doc_id count as one document with several texts. Rows
    without a doc_id are compared with nothing: their component_id is null
    and they are kept. Other columns are ignored; no rows give no rows.

    Within a band, only the best connected members are compared with all
    others. One such hub joins most groups at once; what is still apart in a
    band then meets the next hubs, 64 times as many in each round, until
    no two groups share a band in which they were not compared. So large
    groups cost about one comparison for each member, and no link is lost.
    """
    signed = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(lambda batches: _signatures(batches, width),
                    "doc_id long, n_shingles long, set_key binary, bands array<long>, planes array<long>, parities array<long>"),
        "signatures")
    sets = stored(
        signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"),
            F.first("bands").alias("bands"), F.first("planes").alias("planes"), F.first("parities").alias("parities")),
        "shingle_sets")

    groups = _groups(docs, sets, width, percent)
    nodes = sets.select("set_key", "node").join(groups, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.select("doc_id", "n_shingles", "set_key").join(nodes, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _groups(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The (node, component) of every node that is linked with another."""
    members = sets.select("node", F.posexplode("bands").alias("place", "band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(crowded, "band"), "bands")
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    open_members = members.select("band", "place", "node").join(weights, "node").withColumn("component", F.col("node"))
    texts = stored(
        docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string").alias("text"))
        .where("text is not null").join(weights.select("node"), "node", "left_semi"),
        "candidate_texts")
    planes = stored(sets.select("node", "size", "bands", "planes", "parities").join(weights.select("node"), "node", "left_semi"), "signatures")

    best_first = Window.partitionBy("band").orderBy(F.desc("weight"), "node")
    # Sets of too unequal sizes can't be similar enough.
    likely = (
        (100 * F.least("m.size", "h.size") >= percent * F.greatest("m.size", "h.size"))
        & (estimated_similarity(F.col("m.planes"), F.col("h.planes")) >= least_estimate(percent / 100))
        & ((100 + percent) * least_difference(F.col("m.parities"), F.col("h.parities"))
           <= (100 - percent) * (F.col("m.size") + F.col("h.size"))))
    # Of the bands that two texts share, only the first compares them: there
    # they stay open until they are compared or in one group.
    earlier = lambda side: F.slice(F.col(f"{side}.bands"), F.lit(1), F.col("m.place"))
    first_shared = ~F.arrays_overlap(earlier("m"), earlier("h"))
    links, hubs_at_once = None, 1
    while True:
        hubs = open_members.withColumn("rank", F.row_number().over(best_first)).where(
            F.col("rank") <= hubs_at_once).drop("rank")
        pairs = open_members.join(planes, "node").alias("m").join(
            hubs.join(planes, "node").alias("h"),
            (F.col("m.band") == F.col("h.band")) & (F.col("m.component") != F.col("h.component")) & likely & first_shared)
        pairs = pairs.select(F.least("m.node", "h.node").alias("a"), F.greatest("m.node", "h.node").alias("b")).distinct()
        found = stored(_similar(pairs, texts, width, percent), "links")
        if links is None:
            links = found
            groups = connected_components(links)
        elif not found.isEmpty():
            links = links.unionByName(found)
            groups = connected_components(links)
        rest = open_members.select("band", "place", "node", "weight").join(
            hubs.select("band", "node"), ["band", "node"], "left_anti")
        rest = rest.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        apart = rest.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
            "low <> high")
        open_members = stored(rest.join(apart, "band", "left_semi"), "bands")
        if open_members.isEmpty():
            return groups
        hubs_at_once *= 64


def _similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    return (
        pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b")
        .join(texts.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a")
        .select("a", "b", "a_text", "b_text")
        .mapInArrow(lambda batches: _confirmed(batches, width, percent), "a long, b long"))
