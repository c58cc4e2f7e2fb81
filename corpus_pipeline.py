"""From raw documents to token ids, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables. ``run`` writes what a stage returns to the
shared folder and reads it again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm import bpe, decontamination, near_duplicates, quality, secret_scan
from ordersmith.llm.storage import stored
from ordersmith.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, base_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, base_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secret_scan.redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of every document, by the tokenizer in TOKENIZER_DIR."""
    encoded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", hide_secrets),
    ("token encoding", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the documents of ``base_dir`` through all stages."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "corpus")
    return docs
