"""Per-file analysis of uploaded CSV files.

Every accepted upload is analysed on its own.  Instead of looping over files
on the driver, all files of a batch are analysed in one pass with the file id
as a grouping key, so a batch of many small files costs one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import day_text
from basketlens.operators.cleaning import clean_transactions
from basketlens.sources.landing import canonical_lines, parsed_files

REPORT_COLUMNS = (
    "file_id",
    "source_name",
    "status",
    "row_count",
    "date_min",
    "date_max",
    "total_units",
    "total_transactions",
    "total_customers",
    "total_products",
)


class UploadRejected(ValueError):
    """An upload that cannot be analysed: wrong name, missing columns or no
    valid line."""


def file_reports(files: DataFrame) -> DataFrame:
    """One row per accepted upload (name ending in .csv, any case): status
    'missing_columns', 'no_valid_rows' or 'ok', and for 'ok' files the clean
    line count, first and last day and the four headline figures."""
    parsed = parsed_files(files).where(F.col("name_ok"))
    info = parsed.select("file_id", F.col("file_name").alias("source_name"), "missing")
    tx = clean_transactions(canonical_lines(parsed), keep=("file_id",))
    figures = tx.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        day_text(F.min("datetime")).alias("date_min"),
        day_text(F.max("datetime")).alias("date_max"),
        F.sum("quantity").cast("double").alias("total_units"),
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("product_id").alias("total_products"),
    )
    status = (
        F.when(F.size("missing") > 0, F.lit("missing_columns"))
        .when(F.col("row_count").isNull(), F.lit("no_valid_rows"))
        .otherwise(F.lit("ok"))
    )
    return info.join(figures, "file_id", "left").select(
        "file_id", "source_name", status.alias("status"), *REPORT_COLUMNS[3:]
    )


def upload_analysis(files: DataFrame, file_id: int) -> DataFrame:
    """Analyse one uploaded file; raise ``UploadRejected`` when its name does
    not end in .csv, when columns are missing (naming all of them) or when no
    line survives cleaning."""
    one = files.where(F.col("file_id") == F.lit(file_id))
    checks = parsed_files(one).select("file_name", "name_ok", "missing").collect()
    if not checks:
        raise UploadRejected(f"No uploaded file has id {file_id}.")
    name, name_ok, missing = checks[0]
    if not name_ok:
        raise UploadRejected(f"{name!r} is not a CSV file: only .csv uploads are analysed.")
    if missing:
        raise UploadRejected(f"{name!r} lacks required columns: {', '.join(missing)}.")
    report = file_reports(one)
    if report.where(F.col("status") == "ok").isEmpty():
        raise UploadRejected(f"{name!r} has no valid purchase lines to analyse.")
    return report
