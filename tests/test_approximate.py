"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from docledger import jobs
from docledger.operators import lookups, sales
from docledger.sources import documents, tables


def test_buyers_within_five_percent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    approx = jobs.approx_buyers_by_month(spark, root)
    parsed = documents.parse_sales(tables.read(spark, root, "venta"))
    dim = lookups.client_dimension(documents.parsed_clients(tables.read(spark, root, "cliente")))
    exact = lookups.lookup_clients(sales.dated(parsed).select("year", "month", "codcliente"), dim).groupBy(
        "year", "month", "estrato", "genero"
    ).agg(F.countDistinct("codcliente").alias("exact"))
    keys = ["year", "month", "estrato", "genero"]
    cond = None
    for k in keys:
        term = approx[k].eqNullSafe(exact[k])
        cond = term if cond is None else cond & term
    joined = approx.join(exact, cond, "full")
    assert joined.where(F.col("buyers").isNull() | F.col("exact").isNull()).isEmpty()
    assert joined.where(F.abs(F.col("buyers") - F.col("exact")) > 0.05 * F.col("exact")).isEmpty()


def test_quantiles_rank_within_one_percent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    got = jobs.sale_value_quantiles(spark, root).collect()
    values = sales.with_sale_totals(sales.dated(documents.parse_sales(tables.read(spark, root, "venta")))).select(
        "year", F.coalesce("totalpesos", F.lit(0)).alias("v")
    )
    per_year: dict[int, list[int]] = {}
    for r in values.collect():
        per_year.setdefault(r.year, []).append(r.v)
    assert {(r.year, r.q) for r in got} == {(y, q) for y in per_year for q in (0.5, 0.9, 0.99)}
    for r in got:
        vs = sorted(per_year[r.year])
        n = len(vs)
        below = sum(1 for v in vs if v < r.value)
        upto = sum(1 for v in vs if v <= r.value)
        # Some rank of the value (ties give a range) lies within (q ± 0.01) n.
        assert below <= (r.q + 0.01) * n and upto >= (r.q - 0.01) * n


def test_top_brands_keeps_ties(spark):
    totals = spark.createDataFrame(
        [(2020, "T", "a", 10), (2020, "T", "b", 10), (2020, "T", "c", 5), (2020, "U", "d", 1)],
        "year int, tipo string, marca string, totalpesos bigint",
    )
    got = {(r.marca, r.rank) for r in sales.top_brands(totals, 1).collect()}
    assert got == {("a", 1), ("b", 1), ("d", 1)}
