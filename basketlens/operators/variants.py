"""Unifying the spellings of names that people typed."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketlens.io import cut_lineage

#: Shorter names differ by one character too easily.
MIN_LENGTH = 5


@F.pandas_udf(StringType())
def folded(texts: pd.Series) -> pd.Series:
    """Lower case, without accents, with single spaces inside and none outside."""

    def fold(text: str) -> str:
        plain = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.category(c).startswith("M"))
        return " ".join(unicodedata.normalize("NFC", plain).split())

    return texts.map(fold)


def name_variants(tx: DataFrame, fields: tuple[str, ...] = ("category", "store")) -> DataFrame:
    """Every spelling in each of ``fields``, the lines that use it, and the
    ``standard`` spelling of its group: the one on most lines.

    Spellings are variants when they fold to the same text, or to texts of
    ``MIN_LENGTH`` or more characters that one inserted, deleted or replaced
    character makes equal, unless it is a digit.  Variants of variants belong
    together.  Only distinct spellings are compared.
    """
    counts = [tx.groupBy(F.col(f).alias("text")).agg(F.count(F.lit(1)).alias("lines")).withColumn("field", F.lit(f)) for f in fields]
    texts = cut_lineage(reduce(DataFrame.unionByName, counts).withColumn("name", folded("text")))
    names = texts.select("field", "name").distinct()
    labelled = texts.join(_groups(names, _one_edit_apart(names)), ["field", "name"])
    group = Window.partitionBy("field", "label")
    standard = F.first("text").over(group.orderBy(F.desc("lines"), "text"))
    return labelled.select("field", "text", "lines", standard.alias("standard"))


def _one_edit_apart(names: DataFrame) -> DataFrame:
    """Pairs of names that differ by one character, in both directions.

    A replaced character leaves the same rest at the same place in both names;
    an inserted one leaves the shorter name.  So names meet on what is left when
    one character is taken out, and no two others are ever compared.
    """
    long = names.where(F.length("name") >= MIN_LENGTH)
    cut = long.select("field", "name", F.posexplode(F.split("name", "")).alias("at", "character")).where(~F.col("character").rlike(r"^\p{Nd}$"))
    rest = F.concat(F.expr("substring(name, 1, at)"), F.expr("substring(name, at + 2)"))
    cut = cut.withColumn("rest", rest)
    other = cut.select("field", "at", "rest", F.col("name").alias("other"))
    replaced = cut.join(other, ["field", "at", "rest"]).where("name != other").select("field", "name", "other")
    inserted = cut.join(long.select("field", F.col("name").alias("other")), (cut["rest"] == F.col("other")) & (cut["field"] == long["field"]))
    inserted = inserted.select(cut["field"], "name", "other").distinct()
    return replaced.unionByName(inserted).unionByName(inserted.select("field", F.col("other").alias("name"), F.col("name").alias("other")))


def _groups(names: DataFrame, pairs: DataFrame) -> DataFrame:
    """Label each name with the smallest one it is linked to, over any number of
    links: labels spread along the links until none changes."""
    pairs = cut_lineage(pairs.distinct())
    labels = cut_lineage(names.withColumn("label", F.col("name")))
    while True:
        heard = pairs.join(labels.select("field", F.col("name").alias("other"), F.col("label").alias("theirs")), ["field", "other"])
        nearest = heard.groupBy("field", "name").agg(F.min("theirs").alias("theirs"))
        spread = cut_lineage(
            labels.join(nearest, ["field", "name"], "left").select(
                "field", "name", F.least("label", F.coalesce("theirs", "label")).alias("label"), (F.col("theirs") < F.col("label")).alias("changed")
            )
        )
        labels = spread.drop("changed")
        if not spread.where("changed").limit(1).count():
            return labels
