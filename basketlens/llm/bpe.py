"""Byte-level byte-pair encoding and decoding against a public vocabulary.

Each short word keeps the ids of its parts and, in one contiguous array, the
merge rank at every boundary between two parts.  The lowest rank is found by
a scan, its boundary deleted, and only the ranks beside it refreshed.  Words
longer than ``SHORT_WORD`` bytes take the same merges from a heap, so that a
text without any break costs n log n rather than n squared.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from basketlens.llm.wordscan import by_bytes

SHORT_WORD = 200
#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
NO_MERGE = 1 << 60

#: How these vocabularies split texts: words, contractions, numbers and signs,
#: each with a space before it if there is one, and other white space.
WORD = regex.compile(r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_names() -> dict[int, str]:
    """The printable character that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Codec:
    """Encodes with one vocabulary file (``tokenizers`` JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, names = spec["model"]["vocab"], byte_names()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.split_special = (
            regex.compile("(" + "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")")
            if self.special else None
        )
        self.byte_id = [vocab[names[b]] for b in range(256)]
        self.merges: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for pair in spec["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = len(self.merged)
            self.merged.append(vocab[left + right])
        self.words = _Remembered(self.merge_word)

    def merge_word(self, word: str) -> tuple[int, ...]:
        """The ids of one word after all its merges."""
        parts = [self.byte_id[b] for b in word.encode()]
        if len(parts) > SHORT_WORD:
            return tuple(self._merge_long(parts))
        rank, merged = self.merges.get, self.merged
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != NO_MERGE:
            i = ranks.index(lowest)
            parts[i] = merged[lowest]
            del ranks[i], parts[i + 1]
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NO_MERGE)
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_MERGE)
        return tuple(parts)

    def _merge_long(self, parts: list[int]) -> list[int]:
        n = len(parts)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1)
                if (r := self.merges.get((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := self.merges.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> Iterable[int]:
        """Token ids of one text; special strings in it become special ids."""
        if self.split_special is None or not self.split_special.search(text):
            return chain.from_iterable(map(self.words.__getitem__, WORD.findall(text)))
        return chain.from_iterable(
            (self.special[piece],) if piece in self.special
            else chain.from_iterable(map(self.words.__getitem__, WORD.findall(piece)))
            for piece in self.split_special.split(text)
        )


class _Remembered(dict):
    """Ids by word, computed when a word is first asked for."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = self.compute(word)
        return found


@lru_cache(maxsize=4)
def load_codec(path: str) -> Codec:
    return Codec(path)


@lru_cache(maxsize=4)
def token_bytes(path: str) -> pa.Array:
    """The bytes that each token id of a vocabulary file stands for."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab, value = spec["model"]["vocab"], {name: b for b, name in byte_names().items()}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    found = [b""] * (max([*vocab.values(), *special.values()]) + 1)
    for token, i in vocab.items():
        found[i] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
    for token, i in special.items():
        found[i] = token.encode()
    return pa.array(found, pa.large_binary())


def decode_lists(lists: pa.ListArray, table: pa.Array) -> list[str]:
    """The text of each list of token ids.

    All ids of the batch are looked up at once; their bytes then lie one after
    the other and are cut where the lists end.  Bytes that are not UTF-8 become
    U+FFFD.
    """
    taken = table.take(lists.flatten())
    ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset :][: len(taken) + 1] if len(taken) else np.zeros(1, np.int64)
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    cuts = ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])].tolist()
    data = memoryview(taken.buffers()[2] or b"")
    return [str(data[a:b], "utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add ``ids_col`` with the token ids of every whole text.

    ``vocabulary`` is a file every executor can open.  A null or empty text has
    no tokens (an empty array).  All columns and rows are kept, repeated ones
    included; a column already named ``ids_col`` is replaced.
    """
    kept = docs.drop(ids_col)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids_col, T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(vocabulary)
        for batch in by_bytes(batches, text_col):
            counts, found = [0], []
            for text in batch.column(text_col).to_pylist():
                ids = np.fromiter(codec.encode(text or ""), np.int32)
                found.append(ids)
                counts.append(len(ids))
            ids = np.concatenate(found) if found else np.zeros(0, np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, ids_col])

    return kept.mapInArrow(run, schema)


def decode(tokens: DataFrame, vocabulary: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col`` with the text that ``ids_col`` stands for.

    Null ids give an empty text.  A column already named ``text_col`` is
    replaced; all other columns and all rows are kept.
    """
    kept = tokens.drop(text_col)
    schema = T.StructType([*kept.schema.fields, T.StructField(text_col, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(vocabulary)
        for batch in batches:
            texts = pa.array(decode_lists(batch.column(ids_col), table), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, text_col])

    return kept.mapInArrow(run, schema)
