"""Report invariants over the whole tables: totals add up, roll-ups agree."""

from __future__ import annotations

from pyspark.sql import functions as F

from docledger.operators import lookups, sales
from docledger.plans import reports
from docledger.sources import documents, tables


def _inputs(spark, root):
    parsed = documents.parse_sales(tables.read(spark, root, "venta"))
    clients = documents.parsed_clients(tables.read(spark, root, "cliente"))
    products = documents.parsed_products(tables.read(spark, root, "producto"))
    return parsed, lookups.client_dimension(clients), products


def test_every_month_adds_up_with_one_absent_row(spark, data_dir):
    parsed, dim, _ = _inputs(spark, str(data_dir / "odd"))
    report = reports.monthly_segment_report_all(parsed, dim)
    per_month = report.groupBy("year", "month").agg(
        F.sum("totalpesos").alias("total"),
        F.sum(F.when((F.col("estrato") == "Ausente") & (F.col("genero") == "Ausente"), 1).otherwise(0)).alias("absent"),
    )
    revenue = sales.with_sale_totals(sales.dated(parsed)).groupBy("year", "month").agg(
        F.coalesce(F.sum("totalpesos"), F.lit(0)).alias("revenue")
    )
    joined = per_month.join(revenue, ["year", "month"], "full")
    assert joined.where(F.col("absent") != 1).isEmpty()
    assert joined.where(~F.col("total").eqNullSafe(F.col("revenue"))).isEmpty()


def test_single_month_equals_its_slice_of_all_months(spark, data_dir):
    parsed, dim, _ = _inputs(spark, str(data_dir / "sf0.01"))
    every = reports.monthly_segment_report_all(parsed, dim).where("year = 2019 AND month = 7")
    one = reports.monthly_segment_report(parsed, dim, 7, 2019)
    assert sorted(one.collect()) == sorted(every.select("totalpesos", "estrato", "genero").collect())


def test_products_roll_up_to_brands(spark, data_dir):
    parsed, _, products = _inputs(spark, str(data_dir / "odd"))
    ptype = products.groupBy("tipo").count().orderBy(F.desc("count")).first().tipo
    per_brand = reports.yearly_brand_report(parsed, products, ptype, "spec")
    per_product = reports.yearly_brand_report(parsed, products, ptype, "as_coded")
    rolled = per_product.groupBy("year", "marca", "registered").agg(F.sum("totalpesos").alias("totalpesos"))
    assert sorted(rolled.collect()) == sorted(per_brand.select("year", "marca", "registered", "totalpesos").collect())
