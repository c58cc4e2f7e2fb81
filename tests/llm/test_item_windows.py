"""The search for benchmark items of all sizes, against a look at every pair.
All texts are made-up words."""

import random
import time

from ordersmith.llm import decontamination
from ordersmith.llm.decontamination import ItemIndex
from ordersmith.llm.shingles import shingle_sequence


def made_up(seed, count):
    draw = random.Random(seed)
    return [f"w{draw.randrange(10**6)}" for _ in range(count)]


def test_items_of_every_size_are_candidates_where_they_are_contained():
    items = [made_up(i, size) for i, size in enumerate((12, 20, 31, 32, 33, 70, 150, 700, 3000))]
    draw = random.Random(1)
    texts = [[], made_up(50, 3), made_up(51, 90_000)]
    for item in items:
        for before in (0, 1, 40, 1000):
            text = made_up(draw.random(), before) + item + made_up(draw.random(), draw.randrange(300))
            texts.append(text)
        texts.append(item[len(item) // 10 :])
    texts.append(made_up(52, 70_000) + items[-1] + items[0])
    index = ItemIndex.build([(i, " ".join(item)) for i, item in enumerate(items)], 5, 0.8)
    sequences = [shingle_sequence(" ".join(text).encode(), 5) for text in texts]
    found = index.candidates(sequences)
    for sequence, candidates in zip(sequences, found, strict=True):
        held = set(sequence.tolist())
        contained = {i for i, shingles in index.shingles.items()
                     if sum(s in held for s in shingles.tolist()) >= 0.8 * len(shingles)}
        assert contained <= candidates


def test_a_long_item_costs_short_texts_nothing():
    sequences = [shingle_sequence(" ".join(made_up(i, 60)).encode(), 5) for i in range(400)]

    def seconds(size):
        index = ItemIndex.build([(0, " ".join(made_up(-1, 30))), (1, " ".join(made_up(-2, size)))], 5, 0.8)
        start = time.process_time()
        index.candidates(sequences)
        return time.process_time() - start

    seconds(30)
    assert seconds(60_000) < 10 * seconds(30) + 0.2


def test_items_that_are_too_short_are_listed(spark):
    items = spark.createDataFrame(
        [(1, "one two three four five"), (2, " one\ttwo\nthree  four "), (3, None), (4, ""), (None, "one")],
        "item_id long, text string")
    assert {row.item_id for row in decontamination.unsearched_items(items).collect()} == {2, 3, 4, None}
    assert decontamination.unsearched_items(items.where("false")).count() == 0
