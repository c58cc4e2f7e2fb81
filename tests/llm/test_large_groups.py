"""Near-duplicates in one large group of edited copies, against all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from ordersmith.llm import near_duplicates
from ordersmith.llm.shingles import shingle_set


def edited_copies(count: int, words: int = 120) -> list[str]:
    """Copies of one text of made-up words, each with up to a twentieth of them replaced."""
    random.seed(5)
    base = [f"w{i}" for i in range(words)]
    texts = []
    for copy in range(count):
        changed = set(random.sample(range(words), random.randint(0, words // 20)))
        texts.append(" ".join(f"x{copy}n{i}" if i in changed else word for i, word in enumerate(base)))
    return texts


def components(texts: list[str], percent: int) -> list[int]:
    sets = [set(shingle_set(text.encode(), 5).tolist()) for text in texts]
    named = list(range(len(sets)))
    for a, first in enumerate(sets):
        for b in range(a):
            if 100 * len(first & sets[b]) >= percent * len(first | sets[b]):
                low, high = sorted((named[a], named[b]))
                named = [low if name == high else name for name in named]
    return named


def test_groups_of_edited_copies_equal_all_pairs(spark):
    texts = edited_copies(300)
    expected = components(texts, 80)
    assert 20 < len(set(expected)) < 280
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_sets_differ_by_at_least_what_their_parities_tell(spark):
    sets = [shingle_set(text.encode(), 5) for text in [*edited_copies(12), *edited_copies(3, words=5000)]]
    rows = [(i, near_duplicates._parities(shingles).tolist()) for i, shingles in enumerate(sets)]
    sketches = spark.createDataFrame(rows, "place int, parities array<long>")
    pairs = sketches.alias("a").join(sketches.alias("b"), F.col("a.place") < F.col("b.place")).select(
        F.col("a.place").alias("a"), F.col("b.place").alias("b"),
        near_duplicates.least_difference(F.col("a.parities"), F.col("b.parities")).alias("least")).collect()
    for a, b, least in pairs:
        assert least <= len(np.setxor1d(sets[a], sets[b]))
    assert any(least > 0 for *_, least in pairs)
