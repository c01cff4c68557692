"""Scoring texts for toxicity by the toxic passages they hold.

Every word has a score: its log-odds of standing in toxic rather than clean
texts, with a Dirichlet prior from both, shrunk by its own uncertainty and
lowered so that ordinary text adds up to less than nothing.  One linear scan
then finds all maximal-scoring passages of a text.  How surprising a passage is
follows from extreme-value theory: with the decay rate of scores in clean text,
passages of a text of n words exceed a score s by chance about as often as
n * exp(-rate * s).  A small logistic model turns the strongest and the summed
surprise into a probability.

The model has a fixed size: words are hashed into ``2 ** CELL_BITS`` cells.
It is fitted on at most ``MAX_LABELLED`` labelled texts; scoring covers all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.wordscan import ALPHANUMERIC, by_bytes, scan

CELL_BITS = 18
MAX_LABELLED = 100_000
#: Prior belief that a word is as common in toxic as in clean text, as a share
#: of the words counted.
PRIOR_SHARE = 0.1
#: Standard errors taken off a word's log-odds, and the score of a neutral word.
CAUTION, NEUTRAL = 0.5, -1.0
#: Surprise from which a passage counts as significant.
SIGNIFICANT = 0.0

#: Word counts by half of the labelled texts and by label.
GROUPS = ("clean_0", "toxic_0", "clean_1", "toxic_1")

PASSAGES = T.ArrayType(T.StructType([
    T.StructField("first", T.LongType()), T.StructField("end", T.LongType()), T.StructField("surprise", T.DoubleType()),
]))


def cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def word_scores(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Scores by cell from the cells' counts in toxic and in clean texts."""
    both = toxic + clean
    prior = PRIOR_SHARE * both + 0.01

    def log_odds(own: np.ndarray) -> np.ndarray:
        return np.log(own + prior) - np.log(own.sum() + prior.sum() - own - prior)

    odds = log_odds(toxic) - log_odds(clean)
    error = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    sure = np.sign(odds) * np.maximum(np.abs(odds) - CAUTION * error, 0)
    return np.clip(sure, -3, 8) + NEUTRAL


def decay_rate(scores: np.ndarray, weights: np.ndarray) -> float:
    """The rate at which chance passages thin out as their score grows: the
    positive r for which exp(r * score) averages 1 over clean words."""
    low, high = 1e-3, 5.0
    share = weights / max(weights.sum(), 1)
    for _ in range(60):
        rate = (low + high) / 2
        low, high = (rate, high) if (share * np.exp(rate * scores)).sum() < 1 else (low, rate)
    return low


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, end, score)`` in linear time.

    Each positive word opens a candidate.  It joins an earlier one when the sum
    from that one's start is the higher for it.  Every candidate knows the
    nearest earlier one that starts from a lower sum, so that no candidate is
    passed over twice.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)]).tolist()
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, nearest lower start
    for i in np.flatnonzero(scores > 0).tolist():
        first, before, after = i, total[i], total[i + 1]
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                break
            first, _, before, _, lower = found[j]
            del found[j:]
            j = lower
        found.append((first, i + 1, before, after, j))
    return [(a, b, after - before) for a, b, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Word scores by cell, the decay rate, and the final logistic model."""

    scores: np.ndarray
    rate: float
    weights: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def passages(self, word_cells: np.ndarray) -> list[tuple[int, int, float]]:
        """The significant passages of one text, with their surprise."""
        chance = np.log(len(word_cells) + 1)
        found = ((a, b, self.rate * s - chance) for a, b, s in maximal_segments(self.scores[word_cells]))
        return [p for p in found if p[2] > SIGNIFICANT]

    def features(self, n_words: int, passages: list[tuple[int, int, float]]) -> list[float]:
        surprise = [s for *_, s in passages]
        return [1.0, np.log1p(max(surprise, default=0.0)), np.log1p(sum(surprise)), np.log1p(n_words) / 10]

    def probability(self, n_words: int, passages: list[tuple[int, int, float]]) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.weights, self.features(n_words, passages)))))


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, by damped Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (y - p) - ridge * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), gradient)
    return w


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on the texts that ``labels`` marks 0 or 1.

    Beyond ``MAX_LABELLED`` labels, those with the smallest id hashes are used.
    The final logistic model must not see texts whose own words shaped the
    scores, so each half of the texts is measured with the other half's scores.
    Rows without an id, text or label are left out; a repeated label counts
    once.  With no usable rows every text gets the same score.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic"))
    known = known.dropna().dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(MAX_LABELLED)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).dropna().join(F.broadcast(known), "_id")
    rows = rows.select(F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(2)).cast("int").alias("_half"), "_toxic", "_text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((4, 1 << CELL_BITS), np.int64)
        for batch in by_bytes(batches, "_text"):
            words = scan(batch.column("_text"), ALPHANUMERIC)
            group = np.repeat(2 * np.asarray(batch.column("_half")) + np.asarray(batch.column("_toxic")), np.diff(words.first))
            for g in range(4):
                counts[g] += np.bincount(cells(words.hash[group == g]), minlength=1 << CELL_BITS)
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[:, used])], names=["cell", *GROUPS])

    counted = rows.mapInArrow(count, ", ".join(f"{c} long" for c in ("cell", *GROUPS)))
    table = counted.groupBy("cell").agg(*(F.sum(g).alias(g) for g in GROUPS)).toPandas()
    counts = np.zeros((4, 1 << CELL_BITS))
    for i, group in enumerate(GROUPS):
        counts[i, table["cell"]] = table[group]
    model = _scored(*(counts[:2] + counts[2:]))
    halves = docs.sparkSession.sparkContext.broadcast([_scored(*counts[2:]), _scored(*counts[:2])])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "_text"):
            half = np.asarray(batch.column("_half"))
            for own in (0, 1):
                part, other = batch.filter(pa.array(half == own)), halves.value[own]
                found = [other.features(n, p) for n, p in _passages(other, part.column("_text"))]
                yield pa.RecordBatch.from_arrays([part.column("_toxic"), pa.array(found, pa.list_(pa.float64()))], names=["toxic", "x"])

    final = rows.mapInArrow(measure, "toxic int, x array<double>").collect()
    if final:
        model.weights = logistic_fit(np.array([r.x for r in final]), np.array([r.toxic for r in final]))
    return model


def _scored(clean: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    scores = word_scores(toxic, clean)
    return ToxicityModel(scores, decay_rate(scores, clean))


def _passages(model: ToxicityModel, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    words = scan(texts, ALPHANUMERIC)
    found = cells(words.hash)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        yield b - a, model.passages(found[a:b])


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages`` to every document.

    Passages are runs of words with the end excluded.  Null and empty texts
    have none and get the score of a text without a word.  All rows are kept;
    columns already named so are replaced.
    """
    kept = docs.drop("toxicity", "toxic_passages")
    schema = T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType()), T.StructField("toxic_passages", PASSAGES)])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in by_bytes(batches, text_col):
            found = [*_passages(own, batch.column(text_col))]
            scores = pa.array([own.probability(n, p) for n, p in found], pa.float64())
            spans = [[dict(first=a, end=b, surprise=s) for a, b, s in p] for _, p in found]
            spans = pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("surprise", pa.float64())])))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores, spans], names=[*batch.schema.names, "toxicity", "toxic_passages"])

    return kept.mapInArrow(run, schema)


def held_out(id_col: str | Column) -> Column:
    """Whether a row is kept from learning, so that scores can be tested on it:
    a quarter of all ids, by checksum."""
    return F.pmod(F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col), F.lit(4)) == 2
