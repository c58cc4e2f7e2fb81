"""The operators of this package on the tables of a folder.

Each function takes the session and a folder that holds ``documents``,
``labels``, ``pages``, ``benchmark``, ``conversations`` and ``embeddings`` as
``<name>.parquet``, and works on the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm import (
    bpe,
    chat_views,
    decontamination,
    near_duplicates,
    quality,
    quality_rules,
    secret_scan,
    shards,
    toxicity,
    url_filter,
    vector_codes,
    vector_search,
)
from ordersmith.sources.tables import read_table


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule and the verdict for the url of every page."""
    return url_filter.judge_urls(read_table(spark, base_dir, "pages"))


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return decontamination.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and digests of the secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, base_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document. One in five ids is held out from learning."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "evidence")


def speaker_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation as training text from the side of each speaker."""
    return chat_views.rotate_speakers(read_table(spark, base_dir, "conversations"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document and whether it is kept."""
    docs = read_table(spark, base_dir, "documents")
    return quality.score_quality(docs, quality.fit(docs, read_table(spark, base_dir, "labels")))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return vector_search.search(vector_search.build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, 24 of equal bytes."""
    dealt = shards.byte_shards(read_table(spark, base_dir, "documents"), 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to.
    The tokenizer is word_bpe_49k.json in the folder TOKENIZER_DIR by default."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode(read_table(spark, base_dir, "documents"), path)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by runs of four words."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"), width=4)


def coded_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every vector, its error, and the summed error of its label."""
    coded = vector_codes.encode_vectors(read_table(spark, base_dir, "embeddings"))
    by_label = coded.codes.groupBy(F.col("label").alias("named")).agg(F.sum("error").alias("label_error"))
    return coded.codes.join(by_label, F.col("label").eqNullSafe(F.col("named"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(coded.codebooks.digest() if coded.codebooks else None).cast("string").alias("codebooks_sha256"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger of every document with the verdicts of the base and the current policy."""
    ledger = quality_rules.judge(read_table(spark, base_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base")).alias("base_failed"),
                         quality_rules.passes(quality_rules.CURRENT).alias("kept"), "failed")
