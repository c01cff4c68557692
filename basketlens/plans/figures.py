"""The full report of many uploaded files at once, as one long table.

Every file is analysed on its own, with the file id as a grouping key, so a
batch of files costs the same few jobs as one file.  Each figure becomes a row
(file, section, entry, field, value), which lets reports of different sections
share one published table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from basketlens.functions.columns import day_text, week_key
from basketlens.io import cut_lineage
from basketlens.operators import metrics, segments
from basketlens.operators.baskets import counted_pairs
from basketlens.operators.cleaning import clean_transactions
from basketlens.operators.recommend import customer_recommendations, product_recommendations
from basketlens.sources.landing import canonical_lines, parsed_files

FILE = ("file_id",)


def newest_files(reports: DataFrame) -> DataFrame:
    """The analysed file with the highest id of each name."""
    return reports.where("status = 'ok'").groupBy("source_name").agg(F.max("file_id").alias("file_id"))


def report_figures(files: DataFrame, chosen: DataFrame) -> DataFrame:
    """Every figure of the reports of those ``files`` whose ids are in ``chosen``."""
    files = files.join(chosen.select("file_id"), "file_id", "left_semi")
    tx = cut_lineage(clean_transactions(canonical_lines(parsed_files(files)), keep=("source_name", "file_id")))
    features = segments.customer_features(tx, FILE)
    customers = cut_lineage(segments.grouped_segments(features, FILE))
    dated = tx.withColumn("day", F.to_date("datetime"))
    products, categories = _units(tx, "product_id"), _units(tx, "category")
    days = dated.groupBy(*FILE, "day").agg(F.count_distinct("transaction_id").alias("transactions"))
    visits = tx.groupBy(*FILE, "customer_id").agg(F.count_distinct("transaction_id").alias("transactions"))
    sections = [
        _section("source_profile", metrics.source_profile(tx, FILE), ["source_name"]),
        _section("kpis", metrics.kpis(tx, FILE), []),
        _section("top_products", _top(products, "units", "product_id", 10), ["product_id"]),
        _section("top_customers", _top(visits, "transactions", "customer_id", 10), ["customer_id"]),
        _section("daily_transactions", days, ["day"]),
        _section("category_volume", categories, ["category"]),
        _section("daily_units", _units(dated, "day"), ["day"]),
        _section("weekly_units", _units(dated.withColumn("week", week_key("day")), "week"), ["week"]),
        _section("category_boxplot", metrics.category_boxplot(tx, FILE), ["category"]),
        _section("feature_correlation", segments.feature_correlation(features, FILE), ["row_feature", "column_feature"]),
        _section("customer_segments", customers, ["customer_id"]),
        _section("segment_descriptions", segments.segment_descriptions(customers, FILE), ["cluster"]),
        _section("customer_recommendations", _customer_recommendations(tx), ["customer_id", "rank"]),
        _section("product_recommendations", product_recommendations(counted_pairs(tx, FILE), 5, FILE), ["product_id", "rank"]),
        _section("insights", _findings(products, categories, days, customers), ["position"]),
    ]
    names = tx.select("file_id", "source_name").distinct()
    return reduce(DataFrame.unionByName, sections).join(names, "file_id").select(
        "source_name", "file_id", "section", "entry", "field", "number", "text"
    )


def _units(tx: DataFrame, key: str) -> DataFrame:
    return tx.groupBy(*FILE, key).agg(F.sum("quantity").alias("units"))


def _top(rows: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    """The n largest rows of each file; ties by key."""
    order = Window.partitionBy(*FILE).orderBy(F.desc(measure), key)
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).drop("place")


def _customer_recommendations(tx: DataFrame) -> DataFrame:
    """Recommendations within each file: ids carry their file's id while they are
    scored, so that customers and products of different files never meet."""
    ids = ("transaction_id", "customer_id", "product_id")
    scoped = customer_recommendations(tx.select(*[F.concat_ws(":", "file_id", c).alias(c) for c in ids]))

    def plain(c: str) -> F.Column:
        return F.regexp_replace(c, r"^\d+:", "").alias(c)

    file_id = F.substring_index("customer_id", ":", 1).cast("long").alias("file_id")
    return scoped.select(file_id, plain("customer_id"), "rank", plain("recommended_id"), "score")


def _findings(products: DataFrame, categories: DataFrame, days: DataFrame, customers: DataFrame) -> DataFrame:
    """The five findings of each file, without their sentences."""
    used = customers.groupBy(*FILE).agg(F.count_distinct("cluster").alias("segments"))
    subjects = [
        ("top_product", _top(products, "units", "product_id", 1), F.col("product_id")),
        ("top_category", _top(categories, "units", "category", 1), F.col("category")),
        ("peak_day", _top(days, "transactions", "day", 1), day_text("day")),
        ("segment_count", used, F.col("segments").cast("string")),
        ("method", used, F.lit(None).cast("string")),
    ]
    rows = [
        df.select(*FILE, F.lit(position).alias("position"), F.lit(kind).alias("kind"), subject.alias("subject"))
        for position, (kind, df, subject) in enumerate(subjects, 1)
    ]
    return reduce(DataFrame.unionByName, rows)


def _section(name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per result row and column that is not a key."""
    values = []
    for column in rows.schema.fields:
        if column.name in (*FILE, *keys):
            continue
        number = isinstance(column.dataType, NumericType)
        value = F.col(column.name)
        values.append(F.struct(
            F.lit(column.name).alias("field"),
            (value if number else F.lit(None)).cast("double").alias("number"),
            (F.lit(None) if number else value).cast("string").alias("text"),
        ))
    entry = F.array(*[F.col(k).cast("string") for k in keys]).cast("array<string>")
    return rows.select("file_id", F.lit(name).alias("section"), entry.alias("entry"), F.inline(F.array(*values)))
