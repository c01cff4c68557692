"""Corpus jobs: ``(spark, folder) -> DataFrame`` over the tables in ``folder``.

Each job applies one operator to a whole table and returns compact figures and
digests of its results, one row per document, so that runs can be compared.
The operators themselves return the full texts, spans and token ids.

Tokenizer files are read from the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.io import read_table
from basketlens.llm import (
    ann_forest, backoff_lm, bpe, decontaminate, importance_resampling, jaccard_join, line_dedup, quality_rules, ranked_search,
    suffix_dedup, token_count, toxicity,
)

CONTEXT_TOKENS = 2048
TOXIC_FROM = 0.3


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents").select("doc_id", "text")


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document into byte-pair tokens and decode them again."""
    path = _tokenizer("byte_bpe_50k.json")
    tokens = bpe.encode(_documents(spark, base_dir), path).drop("text")
    return bpe.decode(tokens, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop long lines that five documents or more share, from all but one."""
    return line_dedup.drop_repeated_lines(_documents(spark, base_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the benchmark passages that documents repeat."""
    found = decontaminate.find_contamination(_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count the tokens of every document and flag those beyond one context."""
    docs = _documents(spark, base_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return token_count.count_tokens(docs, _tokenizer("word_bpe_49k.json")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document, with a model that never saw the held-out labels."""
    docs, labels = _documents(spark, base_dir), read_table(spark, base_dir, "labels")
    model = toxicity.fit(docs, labels.where(~toxicity.held_out("doc_id")))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the ten nearest vectors of every hundredth one among all."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return ann_forest.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the documents that share 85% of their four-word shingles."""
    return jaccard_join.similar_groups(_documents(spark, base_dir), words=4, percent=85)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove all passages of 400 bytes that occur more than once."""
    return suffix_dedup.drop_repeated_passages(_documents(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by how well the rest of the corpus foretells it."""
    return backoff_lm.score(_documents(spark, base_dir))


def importance_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a quarter of the documents, those like the benchmark texts more often."""
    ranks = importance_resampling.importance_ranks(_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the twenty documents that match each benchmark text best."""
    found = ranked_search.search(_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    return found.select("item_id", "rank", "doc_id", "score")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure every document and keep those that fail no quality rule."""
    ledger = quality_rules.rule_ledger(_documents(spark, base_dir))
    failed = ~quality_rules.BASE.keeps()
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality_rules.STRICT.keeps()).alias("kept"), "failed_rules",
    )
