"""Removing lines that many documents share.

Each long line becomes a small row: the hash of its normalised text, its
document and its position.  The rows are range-partitioned by all three and
sorted, largest document first, so that a line found everywhere is spread over
several tasks.  A stream over each sorted partition then keeps a line's first
document and reports the later ones.  Runs that cross a partition border are
settled by a summary of the first and last run of every partition.

The result is a compressed bitmap of kept lines for each document that loses
any, not its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.io import cut_lineage

MIN_CHARS = 40
MIN_DOCS = 5
SPACES = " \t\n\x0b\x0c\r"


def line_key(line: str) -> bytes:
    """What must be equal for two lines to count as the same: the line without
    outer white space, A-Z in lower case."""
    return line.strip(SPACES).encode().lower()


def _line_rows(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, places, sizes = [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines = (text or "").split("\n")
                for place, line in enumerate(lines):
                    if len(line) >= min_chars and len(line.strip(SPACES)) >= min_chars:
                        keys.append(blake2b(line_key(line), digest_size=16).digest())
                        ids.append(doc)
                        places.append(place)
                        sizes.append(len(lines))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(sizes, pa.int32())],
                names=["key", "doc", "place", "n_lines"],
            )

    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col))
    return docs.mapInArrow(run, "key binary, doc long, place int, n_lines int")


def _border_runs(rows: DataFrame) -> dict[bytes, tuple[int, int]]:
    """For each line at a partition's first or last row: in how many documents
    it is found overall, and the largest of them.  Two runs per partition at
    most reach the driver, however many lines there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[list] = []  # the first run and the latest: key, documents, first and last of them
        for batch in batches:
            for key, doc in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not runs or runs[-1][0] != key:
                    runs[1:] = [[key, 1, doc, doc]]
                elif runs[-1][3] != doc:
                    runs[-1][1] += 1
                    runs[-1][3] = doc
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist(
            [dict(part=part, nr=i, key=k, docs=n, first=a, last=b) for i, (k, n, a, b) in enumerate(runs)],
            pa.schema([("part", pa.int32()), ("nr", pa.int32()), ("key", pa.binary()), ("docs", pa.int64()), ("first", pa.int64()), ("last", pa.int64())]),
        )

    found: dict[bytes, tuple[int, int]] = {}
    last_doc = None
    schema = "part int, nr int, key binary, docs long, first long, last long"
    for r in sorted(rows.select("key", "doc").mapInArrow(run, schema).collect(), key=lambda r: (r.part, r.nr)):
        key = bytes(r.key)
        total, largest = found.get(key, (0, r.first))
        found[key] = (total + r.docs - (total > 0 and last_doc == r.first), largest)
        last_doc = r.last
    return found


def _repeats(rows: DataFrame, min_docs: int) -> DataFrame:
    """The lines to drop, from rows sorted by line and then largest document."""
    borders = _border_runs(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = largest = last = None
        docs, held = 0, []  # held: lines of the few documents seen before the line proves frequent
        for batch in batches:
            out: list[tuple] = []
            for k, doc, place, n_lines in zip(*(c.to_pylist() for c in batch.columns)):
                if k != key:
                    key, last, held = k, doc, []
                    docs, largest = borders.get(k, (1, doc))
                elif doc != last:
                    last = doc
                    docs += k not in borders
                if doc != largest:
                    held.append((doc, place, n_lines))
                    if docs >= min_docs:
                        out += held
                        held = []
            columns = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                names=["doc", "place", "n_lines"],
            )

    return rows.mapInArrow(run, "doc long, place int, n_lines int")


@F.pandas_udf(T.BinaryType())
def _bitmap(dropped: pd.Series, n_lines: pd.Series) -> pd.Series:
    found = []
    for places, n in zip(dropped, n_lines):
        keep = np.ones(n, bool)
        keep[np.asarray(places)] = False
        found.append(zlib.compress(np.packbits(keep).tobytes()))
    return pd.Series(found)


def kept_lines(bitmap: bytes, n_lines: int) -> np.ndarray:
    """The truth value of every line, True for the ones that stay."""
    return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=n_lines).astype(bool)


def line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Which lines to keep: ``doc_id``, ``n_lines``, ``n_dropped``, ``keep``.

    Lines of at least ``min_chars`` characters found in at least ``min_docs``
    documents stay only in the document with the largest id.  Only documents
    that lose a line have a row.  Ids are whole numbers; rows without an id
    take no part, and rows that repeat an id and its text count as one
    document.  Null and empty texts have one empty line, which always stays.
    """
    rows = _line_rows(docs, id_col, text_col, min_chars)
    rows = cut_lineage(rows.repartitionByRange("key", F.desc("doc"), "place").sortWithinPartitions("key", F.desc("doc"), "place"))
    dropped = _repeats(rows, min_docs).groupBy("doc").agg(F.collect_set("place").alias("places"), F.max("n_lines").alias("n_lines"))
    return dropped.select(
        F.col("doc").alias(id_col), F.col("n_lines").cast("long").alias("n_lines"),
        F.size("places").cast("long").alias("n_dropped"), _bitmap("places", "n_lines").alias("keep"),
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """The documents without the lines that ``line_bitmaps`` drops, with
    ``n_lines`` (before) and ``n_dropped`` added.

    All rows stay, also a document that loses every line (its text is then
    empty).  A null text stays null.  Columns already named ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    kept = docs.drop("n_lines", "n_dropped")
    bitmaps = line_bitmaps(docs, id_col, text_col, min_chars, min_docs)
    bitmaps = bitmaps.select(F.col(id_col).alias("_doc"), "n_dropped", F.col("keep").alias("_keep"))
    joined = kept.join(bitmaps, F.col(id_col).cast("long") == F.col("_doc"), "left").drop("_doc")
    schema = T.StructType([*kept.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes = batch.column(text_col).to_pylist(), []
            for i, bitmap in enumerate(batch.column("_keep").to_pylist()):
                sizes.append((texts[i] or "").count("\n") + 1)
                if bitmap is not None:
                    keep = kept_lines(bitmap, sizes[i])
                    texts[i] = "\n".join(x for x, k in zip(texts[i].split("\n"), keep) if k)
            own = {text_col: pa.array(texts, pa.string()), "n_lines": pa.array(sizes, pa.int64()),
                   "n_dropped": batch.column("n_dropped").fill_null(0)}
            yield pa.RecordBatch.from_arrays([own.get(n, batch.column(n) if n not in own else None) for n in schema.names], names=schema.names)

    return joined.mapInArrow(run, schema)
