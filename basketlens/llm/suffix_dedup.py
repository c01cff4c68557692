"""Removing long passages that occur more than once, byte for byte.

Comparing all suffixes of a corpus needs them in one order.  Here they are
dealt into small shards such that equal passages always meet: every passage of
``PASSAGE`` bytes picks the place within it whose ``ANCHOR`` bytes have the
smallest hash.  Equal passages pick the same bytes, so passages are grouped by
them, and groups of one drop out before any text is moved.

For the rest, each shard sorts its suffixes by prefix doubling: places already
told apart are left alone, the others are ordered by the ranks of what follows
them, until all ``PASSAGE`` bytes are compared.  Equal ranks are equal passages.

A group too large for one shard, such as that of a notice found in very many
texts, is spread over all tasks instead: equal pieces of text are counted first,
then the passages of the different ones by their SHA-256 digests.  The work grows
with the size of the group, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.wordscan import mix, text_bytes

PASSAGE = 400
ANCHOR = 200
#: Bytes of text whose suffixes are sorted together.
SHARD = 1_000_000
#: Starts that are scanned for anchors at a time; below 2 ** POSITION_BITS.
SLICE, POSITION_BITS = 1 << 20, 21

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.concatenate([[np.uint64(1)], np.full(SLICE + PASSAGE, _BASE, np.uint64)]).cumprod()
_INVERSE = np.concatenate([[np.uint64(1)], np.full(SLICE + PASSAGE, pow(_BASE, -1, 1 << 64), np.uint64)]).cumprod()


def anchors(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The anchors of all passages of one text: their keys, the first and last
    start of the passages that pick them, and in how many places they lie.
    Equal anchors in a row, as in a line of dashes, are one."""
    for at in range(0, len(data) - PASSAGE + 1, SLICE):
        part = data[at : at + SLICE + PASSAGE - 1]
        sums = np.concatenate([[np.uint64(0)], np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _POWERS[: len(part)])])
        keys = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * _INVERSE[: len(part) - ANCHOR + 1])
        low = np.uint64((1 << POSITION_BITS) - 1)
        least, span, wide = keys & ~low | np.arange(len(keys), dtype=np.uint64), 1, PASSAGE - ANCHOR + 1
        while 2 * span <= wide:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        count = len(part) - PASSAGE + 1
        picked = (np.minimum(least[:count], least[wide - span :][:count]) & low).astype(np.int64)
        key = keys[picked]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        places = np.add.reduceat(np.concatenate([[True], picked[1:] != picked[:-1]]).astype(np.int64), first)
        yield key[first].view(np.int64), at + first, at + np.append(first[1:], count) - 1, places


def _anchor_rows(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            found = [(doc, *x) for doc, a, b in zip(batch.column("doc").to_pylist(), bounds, bounds[1:]) for x in anchors(data[a:b])]
            if found:
                ids = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                columns = [np.concatenate([f[i] for f in found]) for i in (1, 2, 3, 4)]
                yield pa.RecordBatch.from_arrays([pa.array(ids), *map(pa.array, columns)], names=["doc", "key", "first", "last", "places"])

    return docs.mapInArrow(run, "doc long, key long, first long, last long, places long")


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of all suffixes of ``data`` by their first ``depth`` bytes; equal
    ranks mean equal bytes.  Ranks of the last ``depth`` places are not exact."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded, (n, 8), (1, 1))
    value = np.ascontiguousarray(eights).view(">u8").ravel().astype(np.uint64)
    order = np.argsort(value)
    value = value[order]
    new = np.concatenate([[True], value[1:] != value[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    known = 8
    while known < depth:
        step = min(known, depth - known)
        unsettled = np.flatnonzero(~(new & np.append(new[1:], True)))
        place = order[unsettled]
        value = rank[place] * n + rank[np.minimum(place + step, n - 1)]
        by = np.argsort(value)
        place, value = place[by], value[by]
        order[unsettled] = place
        split = np.concatenate([[True], value[1:] != value[:-1]])[: len(value)]
        new[unsettled] = split
        rank[place] = unsettled[np.maximum.accumulate(np.where(split, np.arange(len(split)), 0))]
        known += step
    return rank


def _repeated_starts(segments: list[bytes]) -> list[np.ndarray]:
    """For each segment, which of its passages also start elsewhere in them."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.array([len(s) for s in segments])
    begin = np.cumsum(sizes) - sizes
    starts = np.concatenate([np.arange(b, b + n - PASSAGE + 1) for b, n in zip(begin, sizes)])
    rank = suffix_ranks(data, PASSAGE)[starts]
    repeated = np.bincount(rank)[rank] > 1
    return np.split(repeated, np.cumsum(sizes - PASSAGE + 1)[:-1])


def _shards(groups: Iterator[tuple[int, list]]) -> Iterator[list[tuple[bytes, list]]]:
    """Whole groups gathered up to the shard size."""
    shard, size = [], 0
    for _, group in groups:
        distinct: dict[bytes, list] = {}
        for _, doc, first, segment in group:
            distinct.setdefault(segment, []).append((doc, first))
        own = sum(map(len, distinct))
        if shard and size + own > SHARD:
            yield shard
            shard, size = [], 0
        shard, size = [*shard, *distinct.items()], size + own
    if shard:
        yield shard


def _digest(data: Column) -> Column:
    return F.substring(F.unhex(F.sha2(data, 256)), 1, 16)


def _common_spans(segments: DataFrame) -> DataFrame:
    """The repeated spans of segments whose anchors are common."""
    kinds = segments.groupBy("segment").agg(F.count("*").alias("n"), F.min("doc").alias("doc"), F.min("first").alias("first"))
    copied = kinds.where("n > 1").select(_digest(F.col("segment")).alias("digest"))
    whole = segments.select("doc", "first", F.length("segment").alias("size"), _digest(F.col("segment")).alias("digest"))
    whole = whole.join(copied, "digest", "left_semi").select("doc", F.col("first").alias("begin"), (F.col("first") + F.col("size")).alias("end"))

    starts = kinds.select("*", F.explode(F.sequence(F.lit(0), F.length("segment") - PASSAGE)).alias("at"))
    starts = starts.select("n", "doc", (F.col("first") + F.col("at")).alias("begin"), _digest(F.substring("segment", F.col("at") + 1, F.lit(PASSAGE))).alias("digest"))
    repeated = starts.groupBy("digest").agg(F.count("*").alias("times")).where("times > 1").select("digest")
    partly = starts.where("n = 1").join(repeated, "digest", "left_semi").select("doc", "begin", (F.col("begin") + PASSAGE).alias("end"))
    return whole.union(partly)


def segments_by_anchor(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``key``, ``doc``, ``first``, ``segment``: the text around anchors found
    more than once.  The first frame has the groups that surely fit a shard, the
    second those of common anchors."""
    rows = _anchor_rows(docs)
    groups = rows.groupBy("key").agg(F.sum("places").alias("n"), F.sum(F.col("last") - F.col("first") + PASSAGE).alias("size"))
    shared = groups.where("n > 1").select("key", (F.col("size") > SHARD).alias("common"))
    wanted = rows.join(shared, "key").groupBy("doc").agg(F.collect_list(F.struct("key", "first", "last", "common")).alias("anchors"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for doc, text, found in zip(batch.column("doc").to_pylist(), texts, batch.column("anchors")):
                text = text.as_py()
                keys, first, last = (np.asarray(found.values.field(i)) for i in range(3))
                segments = [text[a : b + PASSAGE] for a, b in zip(first.tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.full(len(keys), doc)), pa.array(first), pa.array(segments, pa.binary())],
                    names=["key", "doc", "first", "segment"],
                )

    def dealt(common: bool) -> DataFrame:
        some = wanted.select("doc", F.filter("anchors", lambda a: a["common"] == common).alias("anchors")).where(F.size("anchors") > 0)
        return docs.join(some, "doc").select("doc", "text", "anchors").mapInArrow(cut, "key long, doc long, first long, segment binary")

    return dealt(False), dealt(True)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc``, ``begin``, ``end``: bytes of ``docs`` (``doc``, ``text``) that
    lie in repeated passages.  Spans of a document may overlap."""
    rare, common = segments_by_anchor(docs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for shard in _shards(groupby(stream, key=lambda r: r[0])):
            out = []
            for (segment, places), repeated in zip(shard, _repeated_starts([s for s, _ in shard])):
                if len(places) > 1:
                    runs = [(0, len(segment))]
                else:
                    edge = np.flatnonzero(np.diff(np.concatenate([[0], repeated.view(np.int8), [0]])))
                    runs = [(int(a), int(b) + PASSAGE - 1) for a, b in edge.reshape(-1, 2)]
                out += [(doc, first + a, first + b) for doc, first in places for a, b in runs]
            columns = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc", "begin", "end"])

    compared = rare.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "doc long, begin long, end long")
    return compared.union(_common_spans(common))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` for every
    document: its UTF-8 bytes without those covered by a passage of ``PASSAGE``
    bytes that also starts anywhere else, in another or the same text.

    All copies go.  ``n_spans`` counts the gaps.  ``kept`` is binary, since a
    gap may begin within a character.  Null texts are empty.  Ids are whole
    numbers; a text without an id stays whole and is not compared.  Rows that
    repeat an id and its text are copies of each other.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    without_id, docs = docs.where("doc is null"), docs.where("doc is not null")  # both joins below then share one shuffle of the texts
    spans = repeated_spans(docs).distinct().groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    schema = T.StructType([T.StructField(id_col, T.LongType()), *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                text, kept, at, gaps = text or b"", [], 0, 0
                for span in spans or ():
                    if span["begin"] > at or not gaps:
                        kept.append(text[at : span["begin"]])
                        gaps += 1
                    at = max(at, span["end"])
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(kept), gaps, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else ((),) * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], names=schema.names)

    joined = docs.join(spans, "doc", "left").select("doc", "text", "spans")
    return joined.mapInArrow(run, schema).union(without_id.withColumn("spans", F.lit(None)).mapInArrow(run, schema))
