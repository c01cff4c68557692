"""Preparing a text corpus for training, in five stages.

``STAGES`` names each stage and its function ``(spark, docs, folder) -> docs``.
A stage works on all documents that the one before kept; its result is written
as Parquet and read again, so a later failure repeats nothing before it.  All
stages but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.io import new_work_dir, read_table
from basketlens.llm import bpe, decontaminate, jaccard_join, line_dedup, toxicity

#: Probability from which a document counts as toxic here.
TOXIC_FROM = 0.3


def _packed(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns in one, so that none of them can be
    taken for a result of a stage."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("_row"))


def _unpacked(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select("doc_id", "text", "_row.*").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are probably not toxic."""
    labels = read_table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(~toxicity.held_out("doc_id")))
    return _unpacked(toxicity.score(_packed(docs), model).where(F.col("toxicity") < TOXIC_FROM), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without long lines that another one keeps."""
    kept = line_dedup.drop_repeated_lines(_packed(docs))
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("_row.n_chars"))
    length = length.cast(docs.schema["n_chars"].dataType)
    return _unpacked(kept.withColumn("_row", F.col("_row").withField("n_chars", length)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the largest id of each group of similar ones, since that
    is also where a shared line is kept."""
    groups = jaccard_join.similar_groups(docs.withColumn("doc_id", F.bitwise_not("doc_id")))  # groups go by their smallest id
    copies = groups.where("component_id != doc_id").select(F.bitwise_not("doc_id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = decontaminate.find_contamination(_packed(docs), read_table(spark, folder, "benchmark"))
    return _unpacked(found.where(F.size("hit_spans") == 0), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document with its ``token_ids`` and their number."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode(docs, path).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; results are kept under
    the shared checkpoint folder."""
    docs, out = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
