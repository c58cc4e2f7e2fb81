"""Every stage of the corpus pipeline on odd rows. Texts, labels and the
credential are made up for the tests."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, ids string"


def sentence(seed, count=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, sentence(2)), (2, None), (3, "too short")], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    texts = {1: sentence(1), 2: sentence(1), 3: f"{sentence(3)} {sentence(2)} {sentence(4)}",
             4: f'{sentence(5)} password = "hunter2222"', 5: None, 6: "", 7: "é" * 20_000}
    rows = [(i, text, None, "web", None, 0.5, "x", "y") for i, text in texts.items()]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", None, None, None, None, None, None)], SCHEMA)


def test_stages_take_effect_and_keep_clean_documents(spark, docs, folder):
    left = {"quality classifier": [1, 2, 3, 4, 5, 6, 7, 7], "near duplicates": [1, 3, 4, 5, 6, 7, 7],
            "benchmark decontamination": [1, 2, 4, 5, 6, 7, 7]}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        rows = kept.collect()
        assert kept.columns == docs.columns
        ids = [row.doc_id for row in rows]
        assert ids.count(None) == 1, name
        assert sorted(i for i in ids if i is not None) == left.get(name, [1, 2, 3, 4, 5, 6, 7, 7]), name
        assert any("hunter2222" in (row.text or "") for row in rows) == (name != "secret scan"), name


def test_token_counts_and_empty_tables(spark, docs, folder):
    encoded = corpus_pipeline.tokenize(spark, docs, folder).collect()
    assert len(encoded) == docs.count()
    assert all(row.n_tokens == len(row.ids) for row in encoded)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0, name
