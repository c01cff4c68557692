"""Finding benchmark passages in training texts.

Benchmark items are normalised to lower-case words and cut into windows of
``WINDOW`` words (an item with fewer words is one window of its own length).
The set of window hashes goes to every executor, which scans the word windows
of the training texts against it and verifies each hit word by word.

What is sent to the executors is bounded: a benchmark with more than
``BLOCK_WINDOWS`` windows is handled in blocks of that size, one scan of the
texts for each, and the hits of all blocks are united.  No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.wordscan import ALPHANUMERIC, by_bytes, scan, window_hashes

WINDOW = 10
#: Windows that one pass over the texts carries, about 100 bytes each.
BLOCK_WINDOWS = 250_000
#: Windows of one item that stay together; longer items are cut into pieces.
PIECE_WINDOWS = 4_096
_FILTER_BITS = np.uint64(20)

SPANS = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))
_ARROW_SPAN = pa.struct([("first", pa.int64()), ("end", pa.int64())])
FOUND = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", SPANS),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
]


@dataclass
class WindowSet:
    """Windows of one length: their sorted hashes, words and items."""

    size: int
    hashes: np.ndarray
    words: np.ndarray
    items: list[list[str]]
    maybe: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << int(_FILTER_BITS), bool)
        self.maybe[(self.hashes >> (np.uint64(64) - _FILTER_BITS)).astype(np.int64)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions at which a window begins, and which window it is."""
        hashes = window_hashes(words, self.size)
        at = np.flatnonzero(self.maybe[(hashes >> (np.uint64(64) - _FILTER_BITS)).astype(np.int64)])
        which = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[which] == hashes[at]
        at, which = at[same], which[same]
        same = (words[at[:, None] + np.arange(self.size)] == self.words[which]).all(axis=1)
        return at[same], which[same]


def _pieces(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """The items' words as hashes, in pieces that overlap by a window less one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, rows = scan(batch.column(1), ALPHANUMERIC), []
            for i, item in enumerate(batch.column(0).to_pylist()):
                own = words.hash[words.first[i] : words.first[i + 1]]
                for at in range(0, max(1, len(own) - window + 1), PIECE_WINDOWS):
                    if len(piece := own[at : at + PIECE_WINDOWS + window - 1]):
                        rows.append((item, at, max(1, len(piece) - window + 1), piece.tobytes()))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("item", "at", "windows", "words"), r)) for r in rows],
                pa.schema([("item", pa.string()), ("at", pa.int64()), ("windows", pa.int64()), ("words", pa.binary())]),
            )

    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return items.mapInArrow(run, "item string, at long, windows long, words binary")


def _window_sets(pieces: list, window: int) -> list[WindowSet]:
    found: dict[int, dict[bytes, set[str]]] = {}
    for piece in pieces:
        words = np.frombuffer(piece.words, np.uint64)
        size = min(window, len(words))
        for i in range(len(words) - size + 1):
            items = found.setdefault(size, {}).setdefault(words[i : i + size].tobytes(), set())
            if piece.item is not None:
                items.add(piece.item)
    sets = []
    for size, windows in found.items():
        words = np.frombuffer(b"".join(windows), np.uint64).reshape(-1, size)
        hashes = np.array([window_hashes(w, size)[0] for w in words], np.uint64)
        order = np.argsort(hashes)
        items = [sorted(x) for x in windows.values()]
        sets.append(WindowSet(size, hashes[order], words[order], [items[i] for i in order]))
    return sets


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``item_ids`` to every document.

    ``hit_spans`` holds the runs of words covered by benchmark windows, as word
    positions with the end excluded; ``item_ids`` the items they come from, as
    sorted distinct text.  Null and empty texts have no words and no hits.
    Null and wordless items match nothing; an item without an id still marks
    words, but has no id to list.  Every row is kept and judged by itself.
    Columns that already have one of the three names are replaced.
    """
    pieces = _pieces(benchmark, item_id, item_text, window)
    total = pieces.agg(F.sum("windows")).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_WINDOWS))
    found = docs.drop(*(f.name for f in FOUND)).select(
        "*",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(SPANS).alias("hit_spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    for block in range(blocks):
        own = pieces.where(F.pmod(F.xxhash64("item", "at"), F.lit(blocks)) == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast(_window_sets(own, window))
        found = _scan_block(found, text_col, sent)
    return found


def _scan_block(found: DataFrame, text_col: str, sent) -> DataFrame:
    """Unite the hits in ``found`` with those of the windows in ``sent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text_col):
            words = scan(batch.column(text_col), ALPHANUMERIC)
            change = np.zeros(len(words.hash) + 1, np.int64)
            items = batch.column("item_ids").to_pylist()
            for i, spans in enumerate(batch.column("hit_spans").to_pylist()):
                for span in spans:
                    change[words.first[i] + span["first"]] += 1
                    change[words.first[i] + span["end"]] -= 1
            for windows in sent.value:
                at, which = windows.find(words.hash)
                doc = np.searchsorted(words.first, at, side="right") - 1
                whole = at + windows.size <= words.first[doc + 1]
                at, which, doc = at[whole], which[whole], doc[whole]
                np.add.at(change, at, 1)
                np.add.at(change, at + windows.size, -1)
                for i, w in set(zip(doc.tolist(), which.tolist())):
                    items[i] = sorted({*items[i], *windows.items[w]})
            own = {"n_words": pa.array(np.diff(words.first)), "hit_spans": _spans(change, words.first),
                   "item_ids": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays(
                [own.get(n, batch.column(n)) for n in batch.schema.names], names=batch.schema.names
            )

    return found.mapInArrow(run, found.schema)


def _spans(change: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """Runs of covered words in each text, from where coverage rises and falls."""
    covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    edge = covered[1:] != covered[:-1]
    edge[first] |= covered[1:][first] | covered[:-1][first]
    begin = np.flatnonzero(edge & covered[1:])
    end = np.flatnonzero(edge & covered[:-1])
    doc = np.searchsorted(first, begin, side="right") - 1
    offsets = np.searchsorted(begin, first).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(begin - first[doc]), pa.array(end - first[doc])], fields=list(_ARROW_SPAN))
    return pa.ListArray.from_arrays(pa.array(offsets), spans)


def remove_hits(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut the words in ``hit_spans`` out of the text, each run with all that
    stands between its words.  Texts without hits stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            for i, spans in enumerate(batch.column("hit_spans").to_pylist()):
                if spans:
                    raw = texts[i].encode()
                    words = scan(pa.array([texts[i]]), ALPHANUMERIC)
                    cuts = [(int(words.start[s["first"]]), int(words.end[s["end"] - 1])) for s in spans]
                    keep = zip([0, *(b for _, b in cuts)], [*(a for a, _ in cuts), len(raw)])
                    texts[i] = b"".join(raw[a:b] for a, b in keep).decode()
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if n == text_col else batch.column(n) for n in batch.schema.names],
                names=batch.schema.names,
            )

    return found.mapInArrow(run, found.schema)
