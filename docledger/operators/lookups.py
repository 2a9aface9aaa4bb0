"""Dimensions and keyed lookups between sales and the client and product tables.

Client and product codes may repeat across document rows; the row with the
lowest ``id`` wins, so every lookup is many-to-one and can never multiply a sale
or an item. Lookups are left joins: a sale to an unknown client, or an item of an
unknown product, keeps its revenue under a label instead of vanishing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labels the reports print for lookup misses.
ABSENT = "Ausente"
UNREGISTERED_BRAND = "Sin registrar"
UNREGISTERED_TYPE = "Sin tipo"


def first_row_per_code(rows: DataFrame, code: str, attrs: Iterable[str]) -> DataFrame:
    """One row per non-null ``code``: ``id`` and ``attrs`` of its lowest-id row, and ``copies``.

    ``min_by`` is a declarative aggregate, so each task pre-aggregates before the
    shuffle and a repeated code costs one row per task, not one per copy.
    """
    attrs = list(attrs)
    return (
        rows.where(F.col(code).isNotNull())
        .groupBy(code)
        .agg(
            F.min_by(F.struct("id", *attrs), F.col("id")).alias("winner"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select(code, "winner.*", "copies")
    )


def client_dimension(clients: DataFrame) -> DataFrame:
    """``codcliente, id, estrato, genero, copies`` from the parsed client rows."""
    return first_row_per_code(clients, "codcliente", ["estrato", "genero"])


def product_dimension(products: DataFrame) -> DataFrame:
    """``codproducto, id, marca, tipo, copies`` from the parsed product rows."""
    return first_row_per_code(products, "codproducto", ["marca", "tipo"])


def _labelled(registered: Column, value: Column, label: str) -> Column:
    # Not coalesce: a registered row whose element is missing keeps its null.
    return F.when(registered, value).otherwise(F.lit(label))


def lookup_clients(sales: DataFrame, clients_dim: DataFrame) -> DataFrame:
    """Attach ``registered, estrato, genero`` to each sale by ``codcliente``.

    Unregistered or missing clients get ``Ausente`` in both columns.
    """
    dim = clients_dim.select(
        "codcliente",
        F.lit(True).alias("_hit"),
        F.col("estrato").alias("_estrato"),
        F.col("genero").alias("_genero"),
    )
    registered = F.coalesce(F.col("_hit"), F.lit(False))
    return (
        sales.join(dim, "codcliente", "left")
        .withColumn("registered", registered)
        .withColumn("estrato", _labelled(registered, F.col("_estrato"), ABSENT))
        .withColumn("genero", _labelled(registered, F.col("_genero"), ABSENT))
        .drop("_hit", "_estrato", "_genero")
    )


def lookup_products(items: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Attach ``registered, marca, tipo`` to each item by ``codproducto``.

    Unregistered or missing products get ``Sin registrar`` / ``Sin tipo``.
    """
    dim = products_dim.select(
        "codproducto",
        F.lit(True).alias("_hit"),
        F.col("marca").alias("_marca"),
        F.col("tipo").alias("_tipo"),
    )
    registered = F.coalesce(F.col("_hit"), F.lit(False))
    return (
        items.join(dim, "codproducto", "left")
        .withColumn("registered", registered)
        .withColumn("marca", _labelled(registered, F.col("_marca"), UNREGISTERED_BRAND))
        .withColumn("tipo", _labelled(registered, F.col("_tipo"), UNREGISTERED_TYPE))
        .drop("_hit", "_marca", "_tipo")
    )


def unregistered_client_sales(sales: DataFrame, clients_dim: DataFrame) -> DataFrame:
    """Sales whose client is not registered; a missing code never matches."""
    return sales.join(clients_dim.select("codcliente"), "codcliente", "left_anti")


def unregistered_product_items(items: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Items whose product is not registered; a missing code never matches."""
    return items.join(products_dim.select("codproducto"), "codproducto", "left_anti")


def existing_types(requested: Iterable[str], products: DataFrame) -> DataFrame:
    """``tipo, n_products`` for each requested type that some parsed product has.

    Matching is exact (case and spaces). Products count whether sold or not.
    """
    names = sorted({name for name in requested if name is not None})
    return (
        products.where(F.col("tipo").isin(names))
        .groupBy("tipo")
        .agg(F.count(F.lit(1)).alias("n_products"))
    )
