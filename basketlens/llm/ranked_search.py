"""Ranking all documents for each of a set of queries by the words they share.

A word weighs more the fewer documents hold it; a document gains from each
occurrence, less so with every repetition and the longer it is.  All figures
are whole numbers, so that results are equal on every machine.

The queries go to the documents: every task takes its documents slice by slice
and works through each query one term at a time, rarest first, adding to one
accumulator per document.  Once all remaining terms together cannot lift a new
document to the score of the current ``k``-th best, no further accumulators are
created, and only documents that have one are looked up in the remaining, more
common terms.  The best of earlier slices raise that bar from the start.  Tasks
return ``k`` rows per query, so no term's documents are ever brought together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.wordscan import ALPHANUMERIC, by_bytes, scan

RESULTS = 20
#: Share of a document's length, in percent, in how much a word counts there.
LENGTH_PERCENT = 25
#: Words of the queries that one pass over the documents carries.
BLOCK_WORDS = 500_000
#: Bytes of text whose documents are ranked together.
SLICE_BYTES = 8 << 20
_DOCUMENTS, _WORDS = -1, -2


@dataclass
class Queries:
    """Queries as positions in ``vocabulary``, the sorted hashes of their words.
    ``terms[i]`` are the different words of query ``i``, ``repeats[i]`` how often
    each stands in it."""

    ids: list[str | None]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, rows: list) -> Queries:
        words = [np.frombuffer(r.words, np.uint64) for r in rows]
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
        pairs = [np.unique(np.searchsorted(vocabulary, w), return_counts=True) for w in words]
        return cls([r.id for r in rows], vocabulary, [t for t, _ in pairs], [n for _, n in pairs])


@dataclass
class Postings:
    """Occurrences of the query words in some documents, by term and document.
    Those of term ``t`` have the indexes ``first[t]`` to ``first[t + 1]``."""

    lengths: np.ndarray
    first: np.ndarray
    docs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> Postings:
        words = scan(texts, ALPHANUMERIC)
        n = max(1, len(texts))
        term = np.minimum(np.searchsorted(vocabulary, words.hash), max(0, len(vocabulary) - 1))
        known = np.flatnonzero(vocabulary[term] == words.hash) if len(vocabulary) else np.zeros(0, np.int64)
        doc = np.searchsorted(words.first, known, side="right") - 1
        key, counts = np.unique(term[known] * n + doc, return_counts=True)
        return cls(np.diff(words.first), np.searchsorted(key, np.arange(len(vocabulary) + 1) * n), key % n, counts)


def best_documents(first: np.ndarray, docs: np.ndarray, gains: np.ndarray, terms: np.ndarray, repeats: np.ndarray,
                   n_docs: int, bar: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and their scores for one query: all of the ``k`` best that score
    ``bar`` or more are among them.  ``terms`` come rarest first."""
    postings = [(docs[first[t] : first[t + 1]], gains[first[t] : first[t + 1]] * r) for t, r in zip(terms, repeats)]
    postings = [(d, g) for d, g in postings if len(d)]
    reach = np.cumsum([g.max() for _, g in postings][::-1])[::-1]  # what a document without accumulator can still get
    totals = np.zeros(n_docs, np.int64)
    at = 0
    while at < len(postings) and reach[at] >= bar:
        own, gain = postings[at]
        totals[own] += gain
        at += 1
        if at < len(postings) and np.count_nonzero(totals) >= k:
            bar = max(bar, int(np.partition(totals, -k)[-k]))
    live = np.flatnonzero(totals)
    scores = totals[live]
    for own, gain in postings[at:] if len(live) else []:
        place = np.minimum(np.searchsorted(own, live), len(own) - 1)
        scores += np.where(own[place] == live, gain[place], 0)
    return live, scores


def _hashed_queries(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            words = scan(batch.column("text"), ALPHANUMERIC)
            own = [words.hash[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(own, pa.binary())], names=["id", "words"])

    rows = queries.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text")).distinct()
    return rows.mapInArrow(run, "id string, words binary").where(F.length("words") > 0)


def _word_counts(texts: DataFrame, sent) -> DataFrame:
    """How many documents hold each query word; under negative terms, the number
    of documents with a word and of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sent.value.vocabulary
        holders, documents, words = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in by_bytes(batches, "text"):
            found = Postings.of(batch.column("text"), vocabulary)
            holders += np.diff(found.first)
            documents += np.count_nonzero(found.lengths)
            words += found.lengths.sum()
        used = np.flatnonzero(holders)
        terms, counts = np.append(used, [_DOCUMENTS, _WORDS]), np.append(holders[used], [documents, words])
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(counts)], names=["term", "n"])

    return texts.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def search(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    query_id: str = "item_id", query_text: str = "text", k: int = RESULTS,
) -> DataFrame:
    """The ``k`` documents that match each query best: query id, ``rank`` from 1,
    document id and ``score`` above 0.

    Equal scores go to the smaller document id, which must be a whole number.
    A null text has no words.  A document without an id counts in the figures of
    the corpus but is not returned; repeated documents are ranked each for
    itself.  Queries equal in id and text count once, other queries with the
    same id are answered each for itself; those without words get no rows.

    Queries with more than ``BLOCK_WORDS`` words in all are answered in blocks,
    with two scans of the documents for each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    hashed = _hashed_queries(queries, query_id, query_text)
    size = hashed.agg(F.sum(F.length("words"))).first()[0] or 0
    blocks = max(1, -(-size // (8 * BLOCK_WORDS)))
    results = None
    for block in range(blocks):
        own = Queries.of(hashed.where(F.pmod(F.xxhash64("id", "words"), F.lit(blocks)) == block).collect())
        sent = spark.sparkContext.broadcast(own)
        counts = {r.term: r.n for r in _word_counts(texts, sent).collect()}  # one row for each query word at most
        found = _best_of_each_task(texts, sent, counts, k)
        results = found if results is None else results.unionByName(found)
    names = {query_id: queries.schema[query_id].dataType, id_col: docs.schema[id_col].dataType}
    return results.select(
        F.col("query").cast(names[query_id]).alias(query_id), "rank", F.col("id").cast(names[id_col]).alias(id_col), "score"
    )


def _best_of_each_task(texts: DataFrame, sent, counts: dict[int, int], k: int) -> DataFrame:
    n_docs, n_words = counts.get(_DOCUMENTS, 0), max(1, counts.get(_WORDS, 0))
    holders = np.array([counts.get(t, 0) for t in range(len(sent.value.vocabulary))], np.int64)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
    shared = texts.sparkSession.sparkContext.broadcast((holders, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, (holders, weights) = sent.value, shared.value
        rarest = [np.argsort(holders[t], kind="stable") for t in queries.terms]
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries.ids)
        for batch in by_bytes(batches, "text", SLICE_BYTES):
            batch = batch.filter(batch.column("id").is_valid())
            ids = np.asarray(batch.column("id"), np.int64)
            found = Postings.of(batch.column("text"), queries.vocabulary)
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * found.lengths * n_docs // n_words
            term = np.repeat(np.arange(len(weights)), np.diff(found.first))
            gains = weights[term] * (1_000_000_000 * found.counts // (1000 * found.counts + 12 * length[found.docs]))
            for i, order in enumerate(rarest):
                bar = int(best[i][0][-1]) if len(best[i][0]) == k else 1
                own, scores = best_documents(
                    found.first, found.docs, gains, queries.terms[i][order], queries.repeats[i][order], len(ids), bar, k
                )
                high = scores >= bar
                scores, own = np.append(best[i][0], scores[high]), np.append(best[i][1], ids[own[high]])
                top = np.lexsort((own, -scores))[:k]
                best[i] = scores[top], own[top]
        scores, own = (np.concatenate([none, *(b[j] for b in best)]) for j in (0, 1))
        query = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array([queries.ids[q] for q in query], pa.string()), pa.array(own), pa.array(scores)],
            names=["row", "query", "id", "score"],
        )

    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    found = texts.mapInArrow(run, "row long, query string, id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
