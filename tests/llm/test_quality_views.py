"""Co-training over all unlabelled documents."""

import numpy as np
from pyspark.sql import functions as F

from ordersmith.llm import quality


def test_every_unlabelled_document_can_teach(spark):
    # Texts made up for the test: even ids read well, odd ones are junk.
    good = F.concat_ws(" ", F.lit("The"), F.element_at(F.array(*map(F.lit, ("river", "market", "teacher"))), (F.col("doc_id") % 3 + 1).cast("int")),
                       F.lit("opened early today, and people came to look."))
    docs = spark.range(1, 3001, numPartitions=5).withColumnRenamed("id", "doc_id").select(
        "doc_id", F.when(F.col("doc_id") % 2 == 0, good).otherwise(F.lit("WIN WIN WIN $$$ !!! $$$")).alias("text"),
        F.lit("en").alias("lang"), F.when(F.col("doc_id") % 2 == 0, "news").otherwise("spam").alias("source"), F.lit(50).alias("n_chars"))
    labels = docs.where("doc_id <= 1000").select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    model = quality.fit(docs, labels)
    assert model.taught == [2000, 2000]
    assert quality.score_quality(docs, model).where("kept <> (doc_id % 2 = 0)").count() == 0


def test_sums_of_all_tasks_equal_one_sum(spark):
    rng = np.random.default_rng(5)
    rows = np.column_stack([rng.normal(size=(200, quality.CONTENT_SIZE)), rng.integers(0, 9, (200, 2)), rng.random((200, 2))])
    x = quality._both_views(rows.astype(np.float32))
    y = (rows[:, 0] > 0).astype(float)
    views = [quality.Logistic.fit(view, y) for view in x]
    teachers = [quality.Teachers(views, [quality.Logistic.fit(v.margin(r)[:, None], y) for v, r in zip(views, x)])] * 2
    turns = np.arange(200) % 4
    pool = spark.createDataFrame([(int(t), r.tolist()) for t, r in zip(turns, rows)], "turn int, features array<float>").repartition(7)
    shapes, counts = quality._lesson_shapes(pool, teachers, views)
    open_rows = [view[turns < 2] for view in x]
    for i, (sure, said) in enumerate(teachers[0].lessons(open_rows)):
        assert counts[i] == sure.sum()
        assert np.allclose(shapes[i], views[i].loss_shape(open_rows[i][sure], said[sure]))
    assert counts[1] > 0
