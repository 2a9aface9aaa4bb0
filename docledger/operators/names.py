"""One spelling for names that differ only in case and white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tidied(text: Column) -> Column:
    """Text without white space at its ends and with single spaces inside; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")), F.lit(""))


def with_usual_spelling(rows: DataFrame, name: str, unified: str) -> DataFrame:
    """Add ``unified``: the spelling of ``name`` that most rows use.

    Names are the same if their tidied texts are equal in lower case; accents and
    punctuation keep them apart. Of equally frequent spellings the first by code
    points wins. Spellings are counted before they are compared, so a frequent
    name costs one row.
    """
    text = tidied(F.col(name))
    counts = rows.where(text.isNotNull()).groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy(F.lower("text").alias("_same")).agg(F.min_by("text", F.struct(-F.col("n"), "text")).alias(unified))
    return rows.withColumn("_same", F.lower(text)).join(usual, "_same", "left").drop("_same")
