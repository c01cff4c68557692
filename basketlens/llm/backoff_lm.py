"""Scoring texts with an n-gram language model of the corpus they come from.

The score of a word is how often it follows the words before it, by counts over
the whole corpus; where that run of words is not found, a shorter one is asked
at a discount ("stupid backoff").  A document's own words do not count for it,
so a text is not likely merely because it is in the corpus.

The count table is partitioned by n-gram hash.  The corpus is dealt into chunks
of bounded size.  A chunk sends each distinct n-gram once, with its count, to the
part of the table that holds it, and learns how often other chunks have it; that
is joined to the n-grams of the chunk's documents.  Words and pairs go first.  A
longer run can only be elsewhere if both runs that are one word shorter are, so
the others need not be sent.  N-grams travel as packed arrays, a few bytes each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.wordscan import scan, window_hashes

ORDER = 3
DISCOUNT = 0.4
#: Bytes of text in a chunk, about.
CHUNK_BYTES = 12_000_000
_MESSAGE = "chunk int, size int, bucket int, hashes binary, counts binary"


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers without the leading bytes that none of them uses, after how
    many are left.  All last bytes come first, then all before them and so on, since
    those that are mostly zero take next to no room in a shuffle."""
    used = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([used]) + numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :used].T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    columns = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    found = np.zeros((columns.shape[1], 8), np.uint8)
    found[:, : packed[0]] = columns.T
    return found.view(np.uint64).ravel()


def _new(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them; the first one does."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _tally(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each hash among the distinct ones, and how many equal ones are
    in other texts.  ``doc`` rises."""
    order = np.argsort(hashes, kind="stable")
    new = _new(hashes[order])
    rank, near = np.empty((2, len(order)), np.int32)
    part = np.cumsum(new | _new(doc[order]), dtype=np.int32) - 1
    near[order] = -np.bincount(part).astype(np.int32)[part]
    value = np.cumsum(new, dtype=np.int32) - 1
    near[order] += np.bincount(value).astype(np.int32)[value]
    rank[order] = value
    return rank, near


class _Chunk:
    """The n-grams of some texts, counted from the shortest to the longest."""

    def __init__(self, texts: pa.ChunkedArray):
        words = scan(texts)
        self.words, self.lengths = words.hash, np.diff(words.first)
        self.doc = np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)
        self.place = np.arange(len(self.words), dtype=np.int32) - np.repeat(words.first[:-1].astype(np.int32), self.lengths)
        self.far = np.zeros(0)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where runs of ``n`` words end, their hashes, and whether other chunks
        may have them, by ``far`` of the runs one word shorter."""
        last = np.flatnonzero(self.place >= n - 1)
        shared = (self.far[last] > 0) & (self.far[last - 1] > 0) if n > 2 else np.ones(len(last), bool)
        return last, window_hashes(self.words, n)[last - (n - 1)], shared

    def count(self, n: int, answer: np.ndarray) -> np.ndarray:
        """How often the run of ``n`` words that ends at each word is in other
        texts; ``far`` then holds how often it is in other chunks."""
        last, hashes, shared = self.grams(n)
        rank, near = _tally(hashes, self.doc[last])
        asked = np.zeros(rank.max(initial=-1) + 1, bool)
        asked[rank[shared]] = True
        known = np.zeros(len(asked), np.int64)
        known[asked] = answer
        self.far, found = np.zeros((2, len(self.words)), np.int64)
        self.far[last] = known[rank]
        found[last] = self.far[last] + near
        return found


def _answers(table: pa.Table) -> dict[int, np.ndarray]:
    """Counts in other chunks by size, in the order of the n-grams asked for."""
    parts: dict[int, list[np.ndarray]] = {}
    for row in table.sort_by([("size", "ascending"), ("bucket", "ascending")]).select(["size", "others"]).to_pylist():
        parts.setdefault(row["size"], []).append(_unpack(row["others"]).astype(np.int64))
    return {size: np.concatenate(found) for size, found in parts.items()}


def _add_up(table: pa.Table) -> pa.Table:
    """For each n-gram of a message, how often all other messages have it."""
    hashes = [np.cumsum(_unpack(x), dtype=np.uint64) for x in table.column("hashes").to_pylist()]
    counts = np.concatenate([_unpack(x) for x in table.column("counts").to_pylist()]).astype(np.int64)
    _, which = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(which, counts).astype(np.int64)
    others = np.split(totals[which] - counts, np.cumsum([len(h) for h in hashes])[:-1])
    return table.select(["chunk", "size", "bucket"]).append_column("others", pa.array([_pack(x) for x in others], pa.binary()))


def score(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """``id_col``, ``n_words``, ``log_score`` and ``mean_log_score``.

    ``log_score`` adds up the natural logarithms of the words' scores, the mean
    is per word.  Texts without words have 0 and null.  A word found in no other
    document counts as found once.  Every row is a document of its own, so
    repeated rows count for each other; ids may repeat or be null.

    A task holds ``chunk_bytes`` of text and some fifteen times as much for its
    n-grams.  Every two chunks exchange a message, so let chunks grow with the
    memory of the executors when the corpus is very large.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, -(-total // chunk_bytes))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc", F.substring("text", 1, 100)), F.lit(chunks)).cast("int"))

    def messages(chunk: int, size: int, hashes: np.ndarray, counts: np.ndarray) -> list[tuple]:
        """Sorted n-grams by the part of the table that holds them; each is sent as
        its distance from the one before, the first from where the part begins."""
        buckets = (hashes >> np.uint64(32)) * np.uint64(chunks) >> np.uint64(32)
        edges = np.searchsorted(buckets, np.arange(chunks + 1, dtype=np.uint64))
        begins = [np.uint64(-(-(b << 32) // chunks) << 32) for b in range(chunks)]
        return [(chunk, size, b, _pack(np.diff(hashes[x:y], prepend=begins[b])), _pack(counts[x:y]))
                for b, (x, y) in enumerate(zip(edges, edges[1:])) if y > x]

    def packed(rows: list[tuple]) -> pa.Table:
        types = {"chunk": pa.int32(), "size": pa.int32(), "bucket": pa.int32(), "hashes": pa.binary(), "counts": pa.binary()}
        return pa.table({name: pa.array([r[i] for r in rows], t) for i, (name, t) in enumerate(types.items())})

    def ask(table: pa.Table) -> pa.Table:
        chunk, number = _Chunk(table.column("text")), table.column("chunk")[0].as_py()
        sent = messages(number, 0, np.zeros(1, np.uint64), np.array([len(chunk.words)]))
        for n in range(1, min(order, 2) + 1):
            sent += messages(number, n, *np.unique(chunk.grams(n)[1], return_counts=True))
        return packed(sent)

    def ask_longer(size: int):
        def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
            chunk, known = _Chunk(table.column("text")), _answers(answers)
            for n in range(2, size):
                chunk.count(n, known.get(n, np.zeros(0)))
            _, hashes, shared = chunk.grams(size)
            return packed(messages(table.column("chunk")[0].as_py(), size, *np.unique(hashes[shared], return_counts=True)))

        return ask

    def judge(table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, known = _Chunk(table.column("text")), _answers(answers)
        lengths, doc = chunk.lengths, chunk.doc
        context = known[0][0] + len(doc) - lengths[doc]
        found = np.zeros(len(doc))
        for n in range(1, order + 1):
            elsewhere = chunk.count(n, known.get(n, np.zeros(0)))
            before = context if n == 1 else np.append(0, context)[:-1]  # of the n-gram without its last word
            ratio = np.log(np.maximum(elsewhere, 1) / np.maximum(before, 1))
            shorter = np.where(chunk.place >= n - 1, found + np.log(DISCOUNT), found)
            found = ratio if n == 1 else np.where(elsewhere > 0, ratio, shorter)
            context = elsewhere
        sums = np.bincount(doc, found, minlength=table.num_rows)
        return pa.table({
            id_col: table.column("doc"), "n_words": pa.array(lengths, pa.int64()), "log_score": pa.array(sums, pa.float64()),
            "mean_log_score": pa.array(sums / np.maximum(lengths, 1), pa.float64(), mask=lengths == 0),
        })

    def answered(asked: DataFrame) -> DataFrame:
        return asked.groupBy("size", "bucket").applyInArrow(_add_up, "chunk int, size int, bucket int, others binary")

    texts = rows.groupBy("chunk")
    answers = answered(texts.applyInArrow(ask, _MESSAGE))
    for size in range(3, order + 1):
        answers = answers.union(answered(texts.cogroup(answers.groupBy("chunk")).applyInArrow(ask_longer(size), _MESSAGE)))
    schema = f"`{id_col}` {dict(rows.dtypes)['doc']}, n_words long, log_score double, mean_log_score double"
    return texts.cogroup(answers.groupBy("chunk")).applyInArrow(judge, schema)
