"""Cleaning raw purchase lines into typed, valid lines.

All steps are narrow projections and filters: no shuffle, and the filter runs
right after the scan.  Raw fields arrive as text exactly as read from a till
export; ids, category and store keep that exact text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import (
    DATETIME_PATTERN,
    KEY_FIELDS,
    MISSING_TOKENS,
    QUANTITY_PATTERN,
    REQUIRED_FIELDS,
    day_text,
    is_missing,
    parse_datetime,
    parse_quantity,
    week_key,
    week_us_key,
)

# Columns carried along for lineage back to the export file, when present.
TRACE_FIELDS = ("source_name", "line_no")


def _trace(df: DataFrame, keep: Sequence[str] = TRACE_FIELDS) -> list[str]:
    return [c for c in keep if c in df.columns]


def drop_invalid_rows(raw: DataFrame) -> DataFrame:
    """Keep rows whose seven required fields are all present (not null and
    not a missing-value token).  Values are not parsed here."""
    cond = F.lit(True)
    for name in REQUIRED_FIELDS:
        cond = cond & ~is_missing(name)
    return raw.where(cond)


def coerce_datetime(raw: DataFrame) -> DataFrame:
    """One row per distinct non-null raw time text and its parsed timestamp."""
    return (
        raw.select(F.col("datetime").alias("raw"))
        .where(F.col("raw").isNotNull())
        .distinct()
        .select("raw", parse_datetime("raw").alias("parsed"))
    )


def coerce_quantity(raw: DataFrame) -> DataFrame:
    """One row per distinct non-null raw quantity text and its parsed value."""
    return (
        raw.select(F.col("quantity").alias("raw"))
        .where(F.col("raw").isNotNull())
        .distinct()
        .select("raw", parse_quantity("raw").alias("parsed"))
    )


def stringify_keys(raw: DataFrame) -> DataFrame:
    """Present the five id and dimension fields as text, so they compare and
    sort as text ('10' before '2'); nulls stay null."""
    return raw.select(*[F.col(c).cast("string").alias(c) for c in KEY_FIELDS], *_trace(raw))


def _valid_flags(raw: DataFrame) -> DataFrame:
    parsed = raw.select(
        "*",
        parse_datetime("datetime").alias("_dt"),
        parse_quantity("quantity").alias("_qty"),
    )
    flags = {name: ~is_missing(name) for name in KEY_FIELDS}
    flags["datetime"] = F.col("_dt").isNotNull()
    flags["quantity"] = F.col("_qty").isNotNull()
    return parsed.select("*", *[flags[n].alias(f"_ok_{n}") for n in REQUIRED_FIELDS])


def clean_transactions(raw: DataFrame, keep: Sequence[str] = TRACE_FIELDS) -> DataFrame:
    """Typed, valid purchase lines.

    A line survives when all seven required fields are present and valid.
    ``datetime`` becomes a zone-less timestamp and ``quantity`` a double;
    repeated lines and zero, negative or fractional quantities stay.  The
    columns named in ``keep`` (when present) are carried along.
    """
    present = F.lit(True)
    for name in KEY_FIELDS:
        present = present & ~is_missing(name)
    typed = raw.where(present).select(
        "transaction_id",
        parse_datetime("datetime").alias("datetime"),
        "customer_id",
        "product_id",
        "category",
        parse_quantity("quantity").alias("quantity"),
        "store",
        *_trace(raw, keep),
    )
    return typed.where(F.col("datetime").isNotNull() & F.col("quantity").isNotNull())


def invalid_rows(raw: DataFrame) -> DataFrame:
    """The lines cleaning drops, with the names of the fields that made each
    one invalid, in canonical field order."""
    flagged = _valid_flags(raw)
    reasons = F.filter(
        F.array(*[F.when(~F.col(f"_ok_{n}"), F.lit(n)) for n in REQUIRED_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return (
        flagged.select(*REQUIRED_FIELDS, *_trace(raw), reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def calendar_keys(tx: DataFrame) -> DataFrame:
    """Add the purchase day and both weekly keys to every clean line."""
    day = F.to_date("datetime")
    return tx.select("*", day.alias("day")).select(
        "*", week_key("day").alias("week"), week_us_key("day").alias("week_us")
    )


def with_day(tx: DataFrame) -> DataFrame:
    return tx.withColumn("day", F.to_date("datetime"))


__all__ = [
    "calendar_keys",
    "clean_transactions",
    "coerce_datetime",
    "coerce_quantity",
    "day_text",
    "drop_invalid_rows",
    "invalid_rows",
    "stringify_keys",
    "with_day",
]


# --- reference SQL ------------------------------------------------------------
# The same cleaning written as plain SQL over a ``purchase_lines`` table (DuckDB
# dialect), used by the tests to check the DataFrame operators row for row.

MISSING_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

PARSED_LINES_SQL = f"""
SELECT *,
  CASE WHEN datetime IS NOT NULL AND datetime NOT IN ({MISSING_TOKENS_SQL})
        AND regexp_matches(trim(datetime), '{DATETIME_PATTERN}')
       THEN try_strptime(replace(trim(datetime), 'T', ' '),
                         ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END AS _dt,
  CASE WHEN quantity IS NOT NULL AND quantity NOT IN ({MISSING_TOKENS_SQL})
        AND regexp_matches(trim(quantity), '{QUANTITY_PATTERN}')
        AND isfinite(TRY_CAST(trim(quantity) AS DOUBLE))
       THEN TRY_CAST(trim(quantity) AS DOUBLE) END AS _qty,
  transaction_id IS NOT NULL AND transaction_id NOT IN ({MISSING_TOKENS_SQL}) AS _ok_transaction_id,
  customer_id IS NOT NULL AND customer_id NOT IN ({MISSING_TOKENS_SQL}) AS _ok_customer_id,
  product_id IS NOT NULL AND product_id NOT IN ({MISSING_TOKENS_SQL}) AS _ok_product_id,
  category IS NOT NULL AND category NOT IN ({MISSING_TOKENS_SQL}) AS _ok_category,
  store IS NOT NULL AND store NOT IN ({MISSING_TOKENS_SQL}) AS _ok_store
FROM purchase_lines
"""

CLEAN_TRANSACTIONS_SQL = f"""
SELECT transaction_id, _dt AS datetime, customer_id, product_id, category,
       _qty AS quantity, store, source_name, line_no
FROM ({PARSED_LINES_SQL})
WHERE _ok_transaction_id AND _ok_customer_id AND _ok_product_id AND _ok_category AND _ok_store
  AND _dt IS NOT NULL AND _qty IS NOT NULL
"""

INVALID_ROWS_SQL = f"""
SELECT transaction_id, datetime, customer_id, product_id, category, quantity, store,
       source_name, line_no, reasons
FROM (
  SELECT *, list_filter([
      CASE WHEN NOT _ok_transaction_id THEN 'transaction_id' END,
      CASE WHEN _dt IS NULL THEN 'datetime' END,
      CASE WHEN NOT _ok_customer_id THEN 'customer_id' END,
      CASE WHEN NOT _ok_product_id THEN 'product_id' END,
      CASE WHEN NOT _ok_category THEN 'category' END,
      CASE WHEN _qty IS NULL THEN 'quantity' END,
      CASE WHEN NOT _ok_store THEN 'store' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({PARSED_LINES_SQL})
)
WHERE len(reasons) > 0
"""

COERCE_DATETIME_SQL = f"""
SELECT DISTINCT datetime AS raw, _dt AS parsed
FROM ({PARSED_LINES_SQL}) WHERE datetime IS NOT NULL
"""

COERCE_QUANTITY_SQL = f"""
SELECT DISTINCT quantity AS raw, _qty AS parsed
FROM ({PARSED_LINES_SQL}) WHERE quantity IS NOT NULL
"""

DROP_INVALID_ROWS_SQL = f"""
SELECT * FROM purchase_lines
WHERE {" AND ".join(f"{c} IS NOT NULL AND {c} NOT IN ({MISSING_TOKENS_SQL})" for c in REQUIRED_FIELDS)}
"""

STRINGIFY_KEYS_SQL = """
SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, CAST(customer_id AS VARCHAR) AS customer_id,
       CAST(product_id AS VARCHAR) AS product_id, CAST(category AS VARCHAR) AS category,
       CAST(store AS VARCHAR) AS store, source_name, line_no
FROM purchase_lines
"""

# Sunday-start week keys: dow is 1 for Sunday to 7 for Saturday.
WEEK_KEY_SQL = "printf('%d-S%02d', year(day), (dayofyear(day) + 7 - (dayofweek(day) + 1)) // 7)"
WEEK_US_KEY_SQL = (
    "printf('%d-S%02d', year(day), "
    "(dayofyear(CAST(day + (7 - (dayofweek(day) + 1)) * INTERVAL 1 DAY AS DATE)) + 6) // 7)"
)

CALENDAR_KEYS_SQL = f"""
SELECT *, {WEEK_KEY_SQL} AS week, {WEEK_US_KEY_SQL} AS week_us
FROM (SELECT *, CAST(datetime AS DATE) AS day FROM ({CLEAN_TRANSACTIONS_SQL}))
"""
