"""Filters and aggregations over parsed sales and their items.

Sales enter as the output of :func:`docledger.sources.documents.parse_sales`
(one row per document, items nested), items as the unnested rows. Sums are
exact ``bigint`` arithmetic; a null amount adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docledger.functions.columns import json_long, signed_amount


def sale_total(items: Column) -> Column:
    """Sum of a sale's item amounts, computed inside the row (no unnest, no shuffle).

    Null when no item has an amount, so "no amount" stays distinguishable from 0.
    """
    zero = F.lit(0).cast("bigint")

    def add(acc: Column, item: Column) -> Column:
        amount = json_long(item["totalpesos"])
        return F.when(amount.isNull(), acc).otherwise(F.coalesce(acc, zero) + amount)

    return F.aggregate(items, F.lit(None).cast("bigint"), add)


def with_sale_totals(sales: DataFrame) -> DataFrame:
    """Parsed sales with ``totalpesos``: their item sum (null if no amounts)."""
    return sales.withColumn("totalpesos", sale_total(F.col("items")))


def dated(sales: DataFrame) -> DataFrame:
    """Parsed sales that carry a valid date, with ``year`` and ``month``."""
    return (
        sales.where(F.col("parsed") & F.col("sale_date").isNotNull())
        .withColumn("year", F.year("sale_date"))
        .withColumn("month", F.month("sale_date"))
    )


def filter_month(items: DataFrame, month: int, year: int) -> DataFrame:
    """Items of sales dated in one calendar month; month 13 matches nothing."""
    return items.where(
        (F.month("sale_date") == F.lit(month)) & (F.year("sale_date") == F.lit(year))
    )


def filter_year(items: DataFrame, year: int) -> DataFrame:
    """Items of sales dated in one year."""
    return items.where(F.year("sale_date") == F.lit(year))


def filter_type_or_unregistered(items: DataFrame, product_type: str) -> DataFrame:
    """Items of the requested type (exact match), or of any unregistered product."""
    return items.where(
        (F.col("registered") & (F.col("tipo") == F.lit(product_type))) | ~F.col("registered")
    )


def revenue_by_client(dated_sales: DataFrame) -> DataFrame:
    """``year, month, codcliente, totalpesos`` over dated sales with totals.

    The hot client (a tenth of all sales) is combined inside each task before
    the shuffle, so it costs one row per task downstream.
    """
    return dated_sales.groupBy("year", "month", "codcliente").agg(
        F.sum("totalpesos").alias("totalpesos")
    )


def sales_years(dated_sales: DataFrame) -> DataFrame:
    """``year, n_sales``: every year with a dated sale, of any type."""
    return dated_sales.groupBy("year").agg(F.count(F.lit(1)).alias("n_sales"))


def revenue_by_year_product(product_years: DataFrame) -> DataFrame:
    """Per year and registered product: ``marca, tipo`` and the sum of its items."""
    return product_years.where("registered").select("year", "codproducto", "marca", "tipo", "totalpesos")


def revenue_by_year_brand(product_years: DataFrame) -> DataFrame:
    """Per year, type and brand of registered products, the sum of their items."""
    return (
        product_years.where("registered")
        .groupBy("year", "tipo", "marca")
        .agg(F.sum("totalpesos").alias("totalpesos"))
    )


def yearly_sums(product_years: DataFrame, include: Column) -> DataFrame:
    """``year, totalpesos`` summing the products ``include`` selects, 0 if none.

    ``product_years`` has a row for every year with a dated sale, so every such
    year appears.
    """
    amount = F.when(F.coalesce(include, F.lit(False)) & F.col("sold"), signed_amount(F.col("totalpesos")))
    return product_years.groupBy("year").agg(
        F.coalesce(F.sum(amount), F.lit(0).cast("bigint")).alias("totalpesos")
    )


def merge_totals(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Additive upsert: a matching key adds its total, a new key is inserted.

    Keys match null-safely (a missing product code is one key). Attributes of the
    stored row win over the incoming ones.
    """
    attrs = [c for c in existing.columns if c not in keys and c != "totalpesos"]
    left = existing.withColumn("_present", F.lit(True)).alias("e")
    right = incoming.alias("i")
    cond = None
    for k in keys:
        term = F.col(f"e.{k}").eqNullSafe(F.col(f"i.{k}"))
        cond = term if cond is None else cond & term
    total = (
        F.when(
            F.col("e.totalpesos").isNull() & F.col("i.totalpesos").isNull(),
            F.lit(None).cast("bigint"),
        ).otherwise(signed_amount(F.col("e.totalpesos")) + signed_amount(F.col("i.totalpesos")))
    )
    matched_left = F.col("e._present").isNotNull()
    return (
        left.join(right, cond, "full")
        .select(
            *[
                F.when(matched_left, F.col(f"e.{k}")).otherwise(F.col(f"i.{k}")).alias(k)
                for k in keys
            ],
            *[F.when(matched_left, F.col(f"e.{a}")).otherwise(F.col(f"i.{a}")).alias(a) for a in attrs],
            total.alias("totalpesos"),
        )
    )


def approx_buyers(dated_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying clients per ``year, month, estrato, genero``.

    HyperLogLog++ sketches merge across tasks, so memory stays fixed per group
    whatever the number of sales; ``rsd`` 0.01 keeps estimates well inside 5%.
    """
    return dated_sales.groupBy("year", "month", "estrato", "genero").agg(
        F.approx_count_distinct("codcliente", rsd).cast("double").alias("buyers")
    )


QUANTILES = (0.5, 0.9, 0.99)


def sale_value_quantiles(dated_sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale value per year.

    A sale's value is its item sum with no items or amounts counting as 0.
    ``percentile_approx`` keeps a mergeable sketch per year; with ``accuracy``
    10000 the rank error is at most 1/10000 of the year's sales.
    """
    value = F.coalesce(F.col("totalpesos"), F.lit(0).cast("bigint"))
    qs = list(QUANTILES)
    return (
        dated_sales.groupBy("year")
        .agg(F.percentile_approx(value, qs, accuracy).alias("values"))
        .select(
            "year",
            F.inline(
                F.arrays_zip(
                    F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value")
                )
            ),
        )
        .select("year", F.col("q").cast("double"), F.col("value").cast("bigint"))
    )


def top_brands(brand_totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling brands per year and type, ties at place ``k`` kept.

    The window is partitioned by (year, type), so each partition holds one
    type-year's brands, never the whole table.
    """
    w = Window.partitionBy("year", "tipo").orderBy(F.col("totalpesos").desc_nulls_last())
    return (
        brand_totals.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= F.lit(k))
        .select("year", "tipo", "marca", "totalpesos", "rank")
    )


def segment_totals(client_totals: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate per-client totals by ``keys`` plus stratum and gender."""
    return client_totals.groupBy(*keys, "estrato", "genero").agg(
        F.sum("totalpesos").alias("totalpesos")
    )


__all__ = [
    "approx_buyers",
    "dated",
    "filter_month",
    "filter_type_or_unregistered",
    "filter_year",
    "merge_totals",
    "revenue_by_client",
    "revenue_by_year_brand",
    "revenue_by_year_product",
    "sale_total",
    "sale_value_quantiles",
    "sales_years",
    "segment_totals",
    "top_brands",
    "with_sale_totals",
    "yearly_sums",
]
