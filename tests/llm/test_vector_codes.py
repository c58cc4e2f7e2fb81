"""Vector codes against a direct search over all entries."""

import hashlib
import random

from pyspark.sql import functions as F

from ordersmith.llm import queries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    steps = {i: [int(x * 4096 // 1) for x in v] for i, v in rows}
    width = len(next(iter(steps.values()))) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in steps.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(m) for c in zip(*m)) if m else old for m, old in zip(members, book)]
    found = {i: [nearest(part, book) for part, book in zip(v, books)] for i, v in cut.items()}
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, \
        hashlib.sha256(numbers.encode()).hexdigest()


def test_codes_equal_a_full_search(spark):
    draw = random.Random(5)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.3, draw.gauss(0, 1)]) for _ in range(16)]) for i in range(300)]
    rows = [(i, [float(x) for x in spark_floats]) for i, spark_floats in rows]
    table = spark.createDataFrame([(i, v, i % 3 or None, "x", "y") for i, v in rows], SCHEMA).repartition(5)
    # Floats as Spark stores them, in single precision.
    exact = [(r.vec_id, r.embedding) for r in table.select("vec_id", "embedding").collect()]
    for entries in (16, 5):
        result = vector_codes.encode_vectors(table, parts=4, entries=entries, rounds=3)
        codes, digest = plain_codes(exact, 4, entries, 3)
        assert {r.vec_id: (r.code, r.error) for r in result.codes.collect()} == codes
        assert result.codebooks.digest() == digest


def test_rows_that_have_no_code(spark):
    nan, inf = float("nan"), float("inf")
    good = [0.1 * i for i in range(8)]
    rows = [(3, good), (4, good), (4, good), (5, None), (6, []), (7, [None, *good[1:]]), (8, [nan, *good[1:]]), (9, [inf, *good[1:]]),
            (10, good * 2), (11, good[:7]), (None, good), (12, [5000.0, *good[1:]]), (13, [0.0] * 8)]
    table = spark.createDataFrame([(i, v, None, "x", "y") for i, v in rows], SCHEMA)
    result = vector_codes.encode_vectors(table)
    found = sorted((r.vec_id, r.code, r.error) for r in result.codes.collect())
    assert found == [(3, "00" * 8, 0), (4, "00" * 8, 0), (4, "00" * 8, 0), (13, "0002020202020202", 0)]
    nothing = vector_codes.encode_vectors(table.where("false"))
    assert nothing.codebooks is None and nothing.codes.count() == 0


def test_errors_are_summed_over_labels(spark, tmp_path):
    draw = random.Random(6)
    rows = [(i, [draw.gauss(0, 1) for _ in range(8)], i % 4 or None, "x", "y") for i in range(60)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.coded_vectors(spark, str(tmp_path))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    rows = found.collect()
    assert len(rows) == 60
    for label in range(4):
        group = [r for r in rows if r.vec_id % 4 == label]
        assert {r.label_error for r in group} == {sum(r.error for r in group)}
    assert found.where(F.length("codebooks_sha256") == 64).count() == 60
