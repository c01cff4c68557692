"""Drawing the documents that resemble a target collection.

Every text is cut into word n-grams, and each n-gram falls into one of a fixed
number of buckets by its checksum.  A bucket gains weight when the target holds
more of it than the corpus does.  Documents are drawn without replacement, in
proportion to their mean gain, by adding Gumbel noise that depends only on
their id and taking the highest sums.

N-grams are found by one overlapped scan: separators collapse to single spaces,
and a match begins at every word and reaches over the words that follow it.
Texts are scanned once; their buckets are kept in the shared checkpoint folder
at two bytes each.  Bucket totals are all that passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.io import new_work_dir
from basketlens.llm.wordscan import by_bytes

BUCKETS = 10_000
NGRAM_WORDS = 2
MIN_WORDS = 20
PERCENT = 25
SEED = 7

#: Anything but digits, lower-case ASCII letters and non-ASCII characters.
_SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ngram_pattern(words: int) -> regex.Pattern:
    """Matches a word that stands after a space, with each of the next
    ``words - 1`` words, as far as there are any, in a group of its own."""
    following = b""
    for _ in range(words - 1):
        following = rb"(?:( [^ ]++)" + following + rb")?+"
    return regex.compile(rb"(?<= )([^ ]++)" + following)


def ngram_checksums(text: bytes, pattern: regex.Pattern) -> tuple[int, list[int]]:
    """The number of words, and the checksum of every n-gram of every length."""
    spaced = _SEPARATORS.sub(b" ", b" " + text.lower())
    words, found = 0, []
    for match in pattern.finditer(spaced, overlapped=True):
        words += 1
        checksum = 0
        for part in match.groups():  # a longer n-gram continues the checksum of the shorter one
            if part is None:
                break
            checksum = crc32(part, checksum)
            found.append(checksum)
    return words, found


def ngram_buckets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = NGRAM_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """``id``, ``n_words`` and the ``buckets`` of all n-grams, packed, per row."""
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets are packed into two bytes: use 65,536 or fewer")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = ngram_pattern(words)
        for batch in by_bytes(batches, "text"):
            counts, packed = [], []
            for text in batch.column("text").cast(pa.large_binary()):
                n, found = ngram_checksums(text.as_py() or b"", pattern)
                counts.append(n)
                packed.append((np.array(found, np.uint32) % np.uint32(buckets)).astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(packed, pa.binary())], names=["id", "n_words", "buckets"]
            )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, n_words long, buckets binary")


def bucket_totals(grams: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all rows fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch.column("buckets"))[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = grams.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():  # one row for each bucket at most
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between target and corpus, floored, with one
    n-gram added to every bucket of both."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in pairs], np.int64)


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Weigh every document and draw ``percent`` % of those with ``min_words``.

    Returns the id, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (from 1 for the highest score; null when not drawn) of every row,
    and none of its other columns.  Null and empty texts have no n-grams and a
    weight of 0.  Equal scores go to the smaller id; repeated rows are drawn
    each for itself.  With an empty target the draw favours rare n-grams.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "ngram-buckets")
    ngram_buckets(docs, id_col, text_col).write.parquet(folder)
    grams = spark.read.parquet(folder)
    wanted = ngram_buckets(target.select(F.lit(0).alias("id"), F.col(target_text).alias("text")), "id", "text")
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_totals(grams), bucket_totals(wanted)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, first = _unpacked(batch.column("buckets"))
            total, n = np.concatenate([[0], np.cumsum(gains.value[found])]), np.diff(first)
            weight = (total[first[1:]] - total[first[:-1]]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_words"), pa.array(n), pa.array(weight)], names=["id", "n_words", "n_features", "weight"]
            )

    id_type = grams.schema["id"].dataType.simpleString()
    weighed = grams.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise("id", seed))
    return _ranked(scored, percent, min_words).withColumnRenamed("id", id_col)


def draw(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that ``importance_ranks`` draws, with all of their columns."""
    drawn = importance_ranks(docs, target, id_col, **options).where(F.col("rank").isNotNull())
    return docs.join(drawn.select(id_col), id_col, "left_semi").select(docs.columns)


def gumbel_noise(id_col: str, seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends on seed and id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _ranked(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Rank without sorting the corpus in one task.

    Scores are whole numbers, and the noise spreads them: there are some ten
    thousand different ones however many documents there are.  Documents ahead
    are counted by score, and only those of equal score are sorted together.
    """
    fits = F.col("n_words") >= min_words
    scores = scored.where(fits).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    best_first = Window.orderBy(F.desc("score"))
    ahead = scores.select(
        F.lit(True).alias("fits"), "score",
        (F.sum("n").over(best_first) - F.col("n")).alias("ahead"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    equal = Window.partitionBy("fits", "score").orderBy("id")
    place = F.col("ahead") + F.row_number().over(equal)
    return scored.withColumn("fits", fits).join(ahead, ["fits", "score"], "left").select(
        "id", "n_words", "n_features", "weight", "score", F.when(place <= F.col("drawn"), place).cast("long").alias("rank")
    )


def _unpacked(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all rows, and where each row's begin and the last ones end."""
    values = packed.to_pylist()
    sizes = np.array([len(v) // 2 for v in values], np.int64)
    return np.frombuffer(b"".join(values), np.uint16), np.concatenate([[0], np.cumsum(sizes)])
