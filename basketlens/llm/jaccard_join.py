"""Exact similarity join of documents by the Jaccard distance of word shingles.

Two documents within the distance share at least one of the first few shingles
of each, in any common order of all shingles; how many follows from the
triangle inequality between a document, its partner and the shingles they lack.
So the smallest document that holds a shingle there becomes the pivot of a
region, and every document is copied to the regions of its own first shingles.
The order puts shingles last that many documents hold, which keeps regions
small.

Documents of a region first compare coarse sketches of their sets, whose
distance is never more than the true one, and only those with a possible partner
of about their size bring their texts.  There the join recurs: further pivots split it into Voronoi cells,
documents near a border are copied into both cells, and small cells are compared
outright.  In large cells that cannot be split, documents that are already
connected are not compared with each other.  No documents with different texts
stay apart that links connect.  Documents with equal shingle sets are joined first and stand for one,
and a region reports only as many links as connect its documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.io import cut_lineage
from basketlens.llm.components import components
from basketlens.llm.wordscan import by_bytes, mix, scan, window_hashes

WORDS = 5
PERCENT = 80
#: A shingle that this share of some batch of documents holds is common; the
#: most common ones, at most ``MAX_COMMON``, go last in the order.
COMMON_SHARE, COMMON_LEAST, MAX_COMMON = 0.001, 3, 1 << 17
#: Documents of a region that meet in one task; larger regions are cut into
#: blocks of this size, and every two blocks meet.
BLOCK = 4_000
#: Shingles for each counter of a sketch, about.
SKETCH_SHINGLES = 8
#: Regions of this size are compared outright; larger ones try ``PIVOTS`` cells.
SMALL, PIVOTS = 200, 8
#: Sets of a cell without borders that are compared with all others at once: so
#: many at first, then twice as many each time, up to the second number.
CROWD_PIVOTS = 32, 1024


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  A text with fewer words
    has one shingle, all of them; a text without words has none."""
    found = scan(texts)
    windows = window_hashes(found.hash, words)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if b - a >= words:
            own = np.sort(windows[a : b - words + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:
            yield window_hashes(found.hash[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def _common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles that many documents hold, rarest first.

    A shingle held by some share of all documents is held by that share of at
    least one batch, so counting within batches finds every common one without
    shuffling the rest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [*shingle_sets(batch.column(0), words)]
            held = np.sort(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
            start = np.flatnonzero(np.concatenate([[True], held[1:] != held[:-1]])[: len(held)])
            count = np.diff(np.append(start, len(held)))
            often = count >= max(COMMON_LEAST, COMMON_SHARE * len(sets))
            yield pa.RecordBatch.from_arrays([pa.array(held[start[often]].view(np.int64)), pa.array(count[often])], names=["shingle", "docs"])

    counted = docs.select("text").mapInArrow(run, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
    top = counted.orderBy(F.desc("docs"), "shingle").limit(MAX_COMMON).toPandas()
    return top["shingle"].to_numpy(np.int64).view(np.uint64)[::-1]


def _sketch(own: np.ndarray) -> bytes:
    """How many shingles fall into each of a power of two of cells."""
    cells = 1 << max(0, int(len(own) // SKETCH_SHINGLES).bit_length())
    counts = np.bincount((own & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _first_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc``, set size, a digest and a sketch of the whole set, and the first
    shingles, of which two documents within the distance share at least one."""
    common = _common_shingles(docs, words)
    order = np.argsort(common)
    sent = docs.sparkSession.sparkContext.broadcast((common[order], order))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place = sent.value
        for batch in by_bytes(batches, "text"):
            sizes, digests, sketches, firsts = [], [], [], []
            for own in shingle_sets(batch.column("text"), words):
                n = len(own)
                sizes.append(n)
                digests.append(blake2b(own.tobytes(), digest_size=16).digest())
                sketches.append(_sketch(own))
                if len(known) and n:
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    usual = known[at] == own
                    own = np.concatenate([own[~usual], own[usual][np.argsort(place[at[usual]])]])
                firsts.append(own[: n - -(-percent * n // 100) + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))],
                names=["doc", "size", "digest", "sketch", "first"],
            )

    return docs.mapInArrow(run, "doc long, size long, digest binary, sketch binary, first array<long>")


def _overlaps(sets: list[np.ndarray], pivots: Sequence[int] | None = None) -> np.ndarray:
    """How many shingles every set shares with every pivot (default: every set)."""
    held, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(held, kind="stable")
    held, owner = held[order], owner[order]
    new = np.concatenate([[True], held[1:] != held[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    if pivots is not None:  # other shingles cannot be shared with a pivot
        asked = np.zeros(len(sets), bool)
        asked[pivots] = True
        shared &= np.bincount(column, weights=asked[owner]) > 0
    keep = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[keep]], owner[keep]
    chosen = np.arange(len(sets)) if pivots is None else np.asarray(pivots)
    total = np.zeros((len(sets), len(chosen)), np.float32)
    step = min(max(1, 16_000_000 // len(sets)), int(shared.sum()))
    for a in range(0, int(shared.sum()), max(1, step)):
        b0, b1 = np.searchsorted(column, [a, a + step])
        holds = np.zeros((len(sets), step), np.float32)
        holds[owner[b0:b1], column[b0:b1] - a] = 1
        total += holds @ holds[chosen].T
    sizes = np.array([len(s) for s in sets])
    total[chosen, np.arange(len(chosen))] = sizes[chosen]
    return total.astype(np.int64)


def _possible(sizes: np.ndarray, bands: np.ndarray, sketches: list[bytes], band: int, percent: int) -> np.ndarray:
    """Which sets may have a partner in their region, by size and sketch.  Pairs
    whose larger set is of another band are left to that band's region."""
    if any(255 in s for s in sketches):  # a full counter may have missed some
        return np.ones(len(sizes), bool)
    cells = min(map(len, sketches))
    counts = np.stack([np.frombuffer(s, np.uint8).reshape(-1, cells).sum(axis=0, dtype=np.int32) for s in sketches])
    found = np.zeros(len(sizes), bool)
    passed: list[int] = []  # sets that had a partner before their turn; only those without one look at them

    def near(i: int, others: slice | list[int]) -> np.ndarray:
        most = np.minimum(counts[i], counts[others]).sum(axis=1)
        alike = 100 * most >= percent * (sizes[i] + sizes[others] - most)
        return alike & (np.maximum(bands[i], bands[others]) == band)

    for i in range(len(sizes)):
        if found[i]:
            passed.append(i)
            continue
        later = near(i, slice(i + 1, None))
        found[i + 1 :] |= later
        found[i] = later.any() or near(i, passed).any()
    return found


def region_links(sets: list[np.ndarray], percent: int, connect: bool = False) -> Iterator[tuple[int, int]]:
    """All pairs of sets within the distance, or with ``connect`` at least so many
    as connect the same sets, by recursion into Voronoi cells.

    If ``p`` is nearest to ``x`` and ``y`` lies within r of ``x``, then ``y`` is
    at most 2r farther from ``p`` than from its own nearest pivot.  Copying such
    ``y`` into the cell of ``p`` therefore loses no pair.
    """
    waiting = [np.arange(len(sets))]
    sizes = np.array([len(s) for s in sets])
    reach = 2 * (1 - percent / 100) + 1e-9
    while waiting:
        rows = waiting.pop()
        own = [sets[i] for i in rows]
        if len(rows) > SMALL:
            pivots = [int(i) for i in np.linspace(0, len(rows) - 1, PIVOTS)]
            both = _overlaps(own, pivots)
            away = 1 - both / (sizes[rows][:, None] + sizes[rows][pivots] - both)
            near = away <= away.min(axis=1, keepdims=True) + reach
            home = np.bincount(away.argmin(axis=1), minlength=PIVOTS)
            cells = [rows[near[:, p]] for p in np.flatnonzero(home)]
            if sum(len(c) ** 2 for c in cells) < len(rows) ** 2 / 2:
                waiting += cells
                continue
            if connect:
                yield from ((int(rows[a]), int(rows[b])) for a, b in _crowd_links(own, percent))
                continue
        both = _overlaps(own)
        close = 100 * both >= percent * (sizes[rows][:, None] + sizes[rows] - both)
        a, b = np.nonzero(np.triu(close, 1))
        yield from zip(rows[a].tolist(), rows[b].tolist())


def _crowd_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs within the distance that connect all such pairs, for sets that are
    mostly alike.

    Some sets at a time are compared with all others.  Links inside the largest
    group found so far would connect nothing new, so the work is done when every
    set outside it has had its turn.  For near copies that is soon.
    """
    sizes = np.array([len(s) for s in sets])
    group, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    at_once, most = CROWD_PIVOTS
    while True:
        largest = np.bincount(group).argmax()
        left = np.flatnonzero(waiting & (group != largest))
        if not len(left):
            return
        turn = left[np.unique(np.linspace(0, len(left) - 1, at_once).astype(int))]
        at_once = min(2 * at_once, most)
        both = _overlaps(sets, turn)
        close = 100 * both >= percent * (sizes[:, None] + sizes[turn] - both)
        for column, i in enumerate(turn.tolist()):
            near = np.flatnonzero(close[:, column])
            new = near[group[near] != group[i]]
            _, first = np.unique(group[new], return_index=True)
            yield from ((i, j) for j in new[first].tolist())
            group[np.isin(group, group[new])] = group[i]
        waiting[turn] = False


def _forest(n: int, links: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """A few links that connect what ``links`` connect."""
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [(i, r) for i in range(n) if (r := find(i)) != i]


def links(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> tuple[DataFrame, DataFrame]:
    """Classes of equal sets, and links between classes.

    ``docs`` has ``doc`` (a whole number) and ``text``.  The first result has
    ``doc``, ``size`` and ``same``, the smallest document with an equal set; the
    second has pairs ``a``, ``b`` of such smallest documents which connect all
    that lie within the distance.
    """
    firsts = cut_lineage(_first_shingles(docs, words, percent))
    same = firsts.where("size > 0").groupBy("digest").agg(F.min("doc").alias("same"))
    classes = firsts.select("doc", "size", "digest").join(same, "digest", "left").select("doc", "size", "same")
    held = firsts.where("size > 0").join(same.select(F.col("same").alias("doc")), "doc", "left_semi")
    held = held.select("doc", F.explode("first").alias("shingle"))
    pivots = held.groupBy("shingle").agg(F.min("doc").alias("pivot"), F.max("doc").alias("last")).where("pivot != last")
    members = held.join(pivots.select("shingle", "pivot"), "shingle").select("pivot", "doc").distinct()

    # Partners differ in size by the distance at most: one band of sizes, or two neighbouring ones.
    band = F.floor(F.log("size") / np.log(100 / percent) + 1e-9).cast("int")
    sized = firsts.select("doc", "size", "sketch", band.alias("own_band")).dropDuplicates(["doc"])
    members = members.join(sized, "doc").withColumn("band", F.explode(F.array(F.col("own_band"), F.col("own_band") + 1)))
    members = cut_lineage(members)
    blocks = members.groupBy("pivot", "band").agg(F.count("*").alias("n")).where("n > 1")
    blocks = blocks.select("pivot", "band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    members = members.join(blocks, ["pivot", "band"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
    region = ["pivot", "band", "i", "j"]
    members = members.select(*region, "doc", "size", "own_band", "sketch").repartition(*region).sortWithinPartitions(*region)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for key, group in groupby(rows, key=lambda r: r[:4]):
            _, _, _, _, ids, sizes, bands, sketches = zip(*group)
            if len(ids) > 1:
                kept = _possible(np.array(sizes), np.array(bands), sketches, key[1], percent)
                if kept.any():
                    ids = np.array(ids)[kept]
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(np.full(len(ids), k), t) for k, t in zip(key, (pa.int64(), pa.int32(), pa.int32(), pa.int32()))), pa.array(ids)],
                        names=[*region, "doc"],
                    )

    sifted = members.mapInArrow(sift, "pivot long, band int, i int, j int, doc long")
    regions = sifted.join(docs, "doc").select(*region, "doc", "text").repartition(*region).sortWithinPartitions(*region)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, region in groupby(_region_rows(batches, words), key=lambda r: r[0]):
            _, ids, sets = zip(*region)
            if len(ids) > 1:
                found = _forest(len(ids), region_links(list(sets), percent, connect=True))
                pairs = [pa.array([ids[p[side]] for p in found], pa.int64()) for side in (0, 1)]
                yield pa.RecordBatch.from_arrays(pairs, names=["a", "b"])

    return classes, regions.mapInArrow(run, "a long, b long")


def _region_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple]:
    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in ("pivot", "band", "i", "j")))
        yield from zip(keys, batch.column("doc").to_pylist(), shingle_sets(batch.column("text"), words))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for every document.

    Documents are linked when their sets of ``words``-word shingles overlap by
    at least ``percent`` of their union; ``component_id`` is the smallest id
    reachable by links.  Null, empty and wordless texts have no shingles and
    stand alone.  Ids are whole numbers.  Rows that repeat an id are one
    document for linking; a row without an id gets the group of its copies.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    classes, found = links(docs, words, percent)
    groups = components(found).select(F.col("node").alias("same"), "component")
    return classes.join(groups, "same", "left").select(
        F.col("doc").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "same", "doc").alias("component_id")
    )
