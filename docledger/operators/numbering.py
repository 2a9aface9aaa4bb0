"""Consecutive numbers over sorted rows, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docledger.sources.tables import shared_dir


def numbered(rows: DataFrame, keys: list[Column], name: str) -> DataFrame:
    """Add ``name``, the place of each row by ``keys``, from 1.

    Rows are sorted over many partitions; each adds the rows of those before it.
    """
    shared_dir(rows.sparkSession)
    # Partition << 33, plus the place in it. A checkpoint keeps both as they are.
    placed = rows.orderBy(*keys).withColumn("_at", F.monotonically_increasing_id()).checkpoint().withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(parts), "_part").select(*rows.columns, number.alias(name))
