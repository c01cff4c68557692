"""Counting the tokens of texts of any length in bounded memory.

White space ends every token, so texts up to ``CHUNK`` characters are counted
from the pieces between spaces and line ends, and the counts of pieces seen
before are remembered.  A longer text, which may hold no space at all, is encoded
in overlapping chunks, and neighbouring chunks are spliced at a character where
both begin a token and which is provably stable: white space stands before it
and an ASCII letter or digit at it.  Unicode normalisation, special strings and
the tokenizer's word pattern never reach across such a place, and the tokens
after it depend on the text after it alone.  Where an overlap holds no such
place it is doubled, in the end up to the rest of the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CHUNK = 32_768
OVERLAP = 256
#: Pieces whose token counts a Python worker remembers before it starts afresh.
REMEMBERED_PIECES = 600_000
#: Texts that are looked up together.
BATCH = 512
_STABLE = regex.compile(r"(?<=[ \n])[A-Za-z0-9]")


@lru_cache(maxsize=4)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_short(tokenizer, texts: list[str], known: dict[str, int]) -> list[int]:
    """The number of tokens of each text, adding new pieces to ``known``."""
    split = [text.replace("\n", " ").split(" ") for text in texts]
    if new := [*set().union(*split).difference(known)]:
        if len(known) + len(new) > REMEMBERED_PIECES:
            known.clear()
            new = [*set().union(*split)]
        known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
    return [sum(map(known.__getitem__, pieces)) for pieces in split]


def _splice(left, left_from: int, right, right_from: int, overlap: str, overlap_from: int) -> int | None:
    """A character position within the overlap at which both chunks begin a
    token and nothing before it can matter, nearest its middle; else None."""
    middle = len(overlap) // 2
    for match in sorted(_STABLE.finditer(overlap), key=lambda m: abs(m.start() - middle)):
        at = overlap_from + match.start()
        tokens = [(c, c.char_to_token(at - base)) for c, base in ((left, left_from), (right, right_from))]
        if all(t is not None and c.token_to_chars(t)[0] == at - base for (c, t), base in zip(tokens, (left_from, right_from))):
            return at
    return None


def count_long(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, from overlapping chunks of it."""

    def encode(a: int, b: int):
        return tokenizer.encode(text[a:b], add_special_tokens=False)

    total, start, base = 0, 0, 0  # tokens before ``start`` are counted; ``left`` begins at ``base``
    left, end = encode(0, chunk), chunk
    while end < len(text):
        width = overlap
        while True:
            right_from = max(start, end - width)
            right_end = end + chunk
            right = encode(right_from, right_end)
            at = _splice(left, base, right, right_from, text[right_from:end], right_from)
            if at is not None or right_from == start:
                break
            width *= 2
        if at is None:  # no stable place since the last one: encode on from there as one piece
            left, base, end = encode(start, right_end), start, right_end
            chunk *= 2
            continue
        total += left.char_to_token(at - base) - (left.char_to_token(start - base) if start > base else 0)
        left, base, start, end = right, right_from, at, right_end
    return total + len(left.ids) - (left.char_to_token(start - base) if start > base else 0)


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add ``count_col`` with the number of tokens of every whole text.

    ``tokenizer`` is a ``tokenizers`` JSON file that every executor can open;
    no tokens are added at the beginning or end.  Null and empty texts have 0.
    All rows are kept; a column already named ``count_col`` is replaced.
    """
    kept = docs.drop(count_col)
    schema = T.StructType([*kept.schema.fields, T.StructField(count_col, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = _tokenizer(tokenizer), {}
        for batch in batches:
            counts = []
            for at in range(0, batch.num_rows, BATCH):
                texts = [t or "" for t in batch.column(text_col).slice(at, BATCH).to_pylist()]
                short = iter(count_short(own, [t for t in texts if len(t) <= CHUNK], known))
                counts += [next(short) if len(t) <= CHUNK else count_long(own, t) for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, count_col])

    return kept.mapInArrow(run, schema)
