"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's built-in functions, so
the work stays inside whole-stage code generation and is never shipped to a
Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven fields every purchase line must carry, in canonical order.
REQUIRED_FIELDS = (
    "transaction_id",
    "datetime",
    "customer_id",
    "product_id",
    "category",
    "quantity",
    "store",
)

# Text fields that stay as their exact text after cleaning.
KEY_FIELDS = ("transaction_id", "customer_id", "product_id", "category", "store")

# Texts that mean "no value" in a till export (the missing-value tokens of the
# common CSV readers), compared exactly, without trimming.  The empty string is
# missing too.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# yyyy-MM-dd, optionally followed by a space or T and HH:mm or HH:mm:ss.
DATETIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2}))?)?$"

# A finite decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
QUANTITY_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"


def to_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the raw text is null or one of the missing-value tokens."""
    c = to_col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def parse_datetime(c: str | Column) -> Column:
    """Parse raw purchase-time text into a zone-less timestamp, else null.

    The text is trimmed of outer spaces and must match ``DATETIME_PATTERN`` and
    name a real calendar date and clock time.  The cast alone would take more
    layouts; the target has no zone, so the session's does not matter.
    """
    c = to_col(c)
    t = F.trim(c)
    return F.when(~is_missing(c) & t.rlike(DATETIME_PATTERN), t.try_cast("timestamp_ntz"))


def parse_quantity(c: str | Column) -> Column:
    """Parse raw quantity text into a finite double, else null."""
    c = to_col(c)
    t = F.trim(c)
    value = t.try_cast("double")
    ok = ~is_missing(c) & t.rlike(QUANTITY_PATTERN)
    return F.when(ok & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def week_key(day: str | Column) -> Column:
    """Sunday-start week of the calendar year, numbered from 00.

    Days before the year's first Sunday are week 00 (the ``%U`` convention).
    """
    d = to_col(day)
    n = F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7)
    return F.format_string("%d-S%02d", F.year(d), n.cast("int"))


def week_us_key(day: str | Column) -> Column:
    """Sunday-start week where week 01 is the one holding 1 January.

    The year is the day's own calendar year, so the last days of December that
    fall into the week of the next 1 January are keyed as week 01 of their own
    year.
    """
    d = to_col(day)
    saturday = F.date_add(d, (7 - F.dayofweek(d)).cast("int"))
    n = F.floor((F.dayofyear(saturday) + 6) / 7)
    return F.format_string("%d-S%02d", F.year(d), n.cast("int"))


def fold_header(c: str | Column) -> Column:
    """Fold a header for matching: lower case, '_' and '-' to spaces, the
    Spanish accented vowels and n-tilde to plain letters, outer spaces trimmed.
    Inner runs of spaces are kept."""
    c = to_col(c)
    folded = F.translate(F.lower(c), "_-áéíóúñ", "  aeioun")
    return F.regexp_replace(folded, r"^\s+|\s+$", "")


def fold_text(value: str) -> str:
    """The same folding as ``fold_header`` for a Python constant."""
    folded = value.lower()
    for src, dst in zip("_-áéíóúñ", "  aeioun"):
        folded = folded.replace(src, dst)
    return folded.strip()


def day_text(c: str | Column) -> Column:
    return F.date_format(to_col(c), "yyyy-MM-dd")


def beside(df, row):
    """Put the columns of a one-row frame beside every row of ``df``.  The row is
    broadcast on a constant key, so ``df`` is not shuffled."""
    key = "_all"
    return df.withColumn(key, F.lit(0)).join(F.broadcast(row.withColumn(key, F.lit(0))), key).drop(key)


def one_row(*parts):
    """Put the columns of several one-row frames side by side in one row.

    Each part keeps its own columns and leaves the others null; the parts are
    stacked with a union and folded with ``first(ignorenulls)``, so no join is
    needed.  Every part must hold at most one row.
    """
    from functools import reduce

    fields = [(f.name, f.dataType) for p in parts for f in p.schema.fields]
    names = [n for n, _ in fields]
    if len(set(names)) != len(names):
        raise ValueError(f"one_row parts share column names: {names}")

    def widen(p):
        own = set(p.columns)
        return p.select(*[F.col(n) if n in own else F.lit(None).cast(t).alias(n) for n, t in fields])

    stacked = reduce(lambda a, b: a.unionByName(b), [widen(p) for p in parts])
    return stacked.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
