"""What buyers do: which products they take together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docledger.functions.columns import json_long
from docledger.operators import lookups, sales
from docledger.sources.tables import shared_dir


def products_sold_together(parsed_sales: DataFrame) -> DataFrame:
    """For all products that share a sale, how often they do and how that compares with chance.

    Returns ``codproducto_a, codproducto_b`` (the smaller code first), ``sales_both,
    sales_a, sales_b`` and ``lift``: 1 is chance, more is oftener. A sale that was
    loaded again, byte for byte, counts once if it has a sale code. Sales of the
    same products are counted first, and only then taken apart into pairs.
    """
    shared_dir(parsed_sales.sparkSession)
    codes = F.transform("items", lambda item: json_long(item["codproducto"]))
    held = parsed_sales.where("parsed").select(
        F.when(F.col("codventa").isNotNull(), F.unhex(F.sha2("jventa", 256))).alias("text"),
        F.array_sort(F.array_distinct(F.array_compact(codes))).alias("products"),
    )
    # Equal texts hold equal products, so each text makes one group; sales without a code all count.
    loaded = held.where(F.size("products") > 0).groupBy("text", "products").agg(F.count(F.lit(1)).alias("n"))
    once = F.when(F.col("text").isNull(), F.col("n")).otherwise(1)
    baskets = loaded.groupBy("products").agg(F.sum(once).alias("n")).checkpoint()
    total = baskets.agg(F.sum("n")).first()[0] or 0
    each = baskets.select("n", "products", F.posexplode("products").alias("place", "codproducto_a"))
    rest = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = each.select("n", "codproducto_a", F.explode(rest).alias("codproducto_b"))
    both = pairs.groupBy("codproducto_a", "codproducto_b").agg(F.sum("n").alias("sales_both"))
    alone = each.groupBy(F.col("codproducto_a").alias("code")).agg(F.sum("n").alias("sales")).checkpoint()
    of = lambda side: alone.select(F.col("code").alias(f"codproducto_{side}"), F.col("sales").alias(f"sales_{side}"))
    chance = F.col("sales_a").cast("double") * F.col("sales_b")
    return both.join(of("a"), "codproducto_a").join(of("b"), "codproducto_b").select(
        "codproducto_a", "codproducto_b", "sales_both", "sales_a", "sales_b",
        (F.col("sales_both").cast("double") * total / chance).alias("lift"),
    )


def client_retention(parsed_sales: DataFrame, clients_dim: DataFrame) -> DataFrame:
    """How many of the clients won in each year buy in that year and in the years after, by segment.

    Returns ``first_year, year, estrato, genero, won, active``, with a row for every
    later year in which any client bought. Sales without a client code or a date
    are left out; unregistered clients form a segment of their own.
    """
    shared_dir(parsed_sales.sparkSession)
    buys = sales.dated(parsed_sales).where(F.col("codcliente").isNotNull()).select("codcliente", "year")
    clients = buys.groupBy("codcliente").agg(F.sort_array(F.collect_set("year")).alias("years"))
    # Clients of one segment with the same years are counted together; calendar years are few.
    counted = lookups.lookup_clients(clients, clients_dim).groupBy("estrato", "genero", "years").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.checkpoint()
    all_years = sorted(r[0] for r in counted.select(F.explode("years")).distinct().collect())
    first = F.get("years", F.lit(0))
    later = F.filter(F.lit(all_years) if all_years else F.array().cast("array<int>"), lambda year: year >= first)
    rows = counted.select("*", first.alias("first_year"), F.explode(later).alias("year"))
    active = F.when(F.array_contains("years", F.col("year")), F.col("n")).otherwise(0)
    return rows.groupBy("first_year", "year", "estrato", "genero").agg(F.sum("n").alias("won"), F.sum(active).alias("active"))
