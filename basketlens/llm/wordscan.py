"""Finding and hashing the words of many texts at once.

A whole Arrow column of texts is scanned as one byte array, so the cost per
word is a few vector operations rather than a Python call.  Texts are UTF-8,
and a word never crosses from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_FIRST_BYTES = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def byte_class(members: bytes) -> np.ndarray:
    """A 256-entry truth table holding True for ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Any byte but a space, tab, line feed, vertical tab, form feed or return.
NOT_SPACE = ~byte_class(b" \t\n\x0b\x0c\r")
#: Digits, lower-case ASCII letters and every non-ASCII character.
ALPHANUMERIC = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offsets at which each one begins
    and the last one ends.  A null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


#: Bytes of text that are worked on at a time.
SLICE_BYTES = 4 << 20


def by_bytes(batches: Iterator[pa.RecordBatch], text_col: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text, or a
    single longer text, so that memory does not grow with the number of rows."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(text_col))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


@dataclass
class Words:
    """The words of several texts, in order.  Those of text ``i`` have the
    indexes ``first[i]`` to ``first[i + 1]``; ``start`` and ``end`` are byte
    positions within all texts joined."""

    hash: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def scan(texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Lower-case A-Z, then take each run of ``word_bytes`` as a word."""
    raw, bounds = text_bytes(texts)
    if not len(raw):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), none, none)
    data = np.concatenate([LOWER_ASCII[raw], np.zeros(8, np.uint8)])
    inside = word_bytes[data[: len(raw)]]
    edge = np.zeros(len(raw) + 1, bool)
    edge[0] = edge[-1] = True
    edge[1:-1] = ~inside[1:] | ~inside[:-1]
    edge[bounds] = True
    start = np.flatnonzero(inside & edge[:-1])
    end = np.flatnonzero(inside & edge[1:]) + 1
    return Words(_hashes(data, start, end - start), np.searchsorted(start, bounds), start, end)


def _hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash the words eight bytes at a time; ``data`` has eight spare bytes."""
    eights = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))

    def load(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(eights[at]).view(np.uint64).ravel() & _whole(left)

    found = mix(load(start, length) ^ mix(length.astype(np.uint64) * _ODD))
    done, rest = 8, np.flatnonzero(length > 8)
    while len(rest):
        found[rest] = mix(found[rest] * _ODD ^ load(start[rest] + done, length[rest] - done))
        done += 8
        rest = rest[length[rest] > done]
    return found


def _whole(left: np.ndarray) -> np.ndarray:
    return np.where(left >= 8, np.uint64(2**64 - 1), _FIRST_BYTES[np.minimum(left, 8)])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` neighbouring word hashes.  Windows that
    cross from one text into the next are included; the caller masks them."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, size, np.uint64)
    factor = _ODD
    for i in range(size):
        total += hashes[i : i + count] * factor
        with np.errstate(over="ignore"):
            factor = factor * _MIX_1 + np.uint64(2)
    return mix(total)
