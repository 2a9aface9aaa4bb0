"""Reports over stored tables, restated totals, product names, joint sales and retention."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq

from docledger import jobs
from docledger.operators import lookups, names
from docledger.plans import buyers, reports
from docledger.sources import documents, tables
from docledger.streaming.sales import stored_items


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stored_tables_grow_and_years_are_pruned(spark, data_dir, tmp_path):
    full, state = data_dir / "sf0.001", str(tmp_path / "state")
    for part in (0.4, 1):
        for name in ("venta", "producto"):
            table = pq.read_table(full / f"{name}.parquet")
            pq.write_table(table.slice(0, int(len(table) * part)), tmp_path / f"{name}.parquet")
        whole = _rows(jobs.ingested_brand_report(spark, str(tmp_path), state=state))
    assert whole == _rows(jobs.ingested_brand_report(spark, str(full)))
    one_by_one = sum((_rows(jobs.ingested_brand_report_by_year(spark, str(tmp_path), years=[y], state=state)) for y in range(2010, 2030)), Counter())
    assert one_by_one == whole
    items = stored_items(spark, state)
    dimension = lookups.product_dimension(documents.parsed_products(tables.read(spark, str(full), "producto")))
    report = reports.brand_report_from_items(items, dimension, "Bebida", [2022, 2022])
    assert re.search(r"PartitionFilters: \[[^\]]*year\S* = 2022", report._jdf.queryExecution().toString())


def test_corrected_totals_are_published_as_a_second_version(spark, data_dir):
    root = str(data_dir / "sf0.001")
    changed = jobs.segment_restatements(spark, root)
    months = changed.groupBy("year", "month").agg({"published": "sum", "corrected": "sum"}).collect()
    assert months
    assert all(r["sum(published)"] == r["sum(corrected)"] for r in months)
    assert jobs.segment_restatements(spark, root, known_until=10**9).isEmpty()


def test_names_keep_one_spelling(spark):
    # Made up: spellings that differ in case and in kinds of white space.
    given = ["Casa Azul", " casa  AZUL", "Casa Azul　", "Cása Azul", "b", "B", "  ", None, ""]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(given)], "codproducto long, marca string")
    once = names.with_usual_spelling(rows, "marca", "unified")
    got = [r.unified for r in once.orderBy("codproducto").collect()]
    assert got == ["Casa Azul"] * 3 + ["Cása Azul", "B", "B", None, None, None]
    again = names.with_usual_spelling(once.select("codproducto", "unified"), "unified", "again")
    assert again.where("not (unified <=> again)").isEmpty()


def _sales(spark, texts):
    venta = spark.createDataFrame(list(enumerate(texts)), "id long, jventa string")
    return documents.parse_sales(venta)


def test_sales_loaded_again_count_once_if_they_have_a_code(spark):
    # Made up for the test.
    coded = '{"codventa":1,"items":[{"codproducto":2},{"codproducto":"1"},{"codproducto":2}]}'
    plain = '{"items":[{"codproducto":1},{"codproducto":2},{"codproducto":"x"}]}'
    texts = [coded, coded, plain, plain, '{"codventa":5,"items":[{"codproducto":3}]}', '{"codventa":6}', "no JSON", None]
    got = buyers.products_sold_together(_sales(spark, texts))
    assert [tuple(r) for r in got.collect()] == [(1, 2, 3, 3, 3, 4 / 3)]
    assert buyers.products_sold_together(_sales(spark, texts[5:])).isEmpty()


def test_retention_sums_to_buyers(spark, data_dir):
    root = str(data_dir / "odd")
    rows = jobs.client_retention(spark, root).collect()
    assert all(r.active == r.won for r in rows if r.year == r.first_year)
    buys = jobs.sale_headers(spark, root).where("codcliente is not null and sale_date is not null")
    want = {r[0]: r[1] for r in buys.selectExpr("year(sale_date) y", "codcliente").distinct().groupBy("y").count().collect()}
    got = Counter()
    for r in rows:
        got[r.year] += r.active
    assert dict(got) == want
    empty = documents.parse_sales(tables.read(spark, root, "venta").limit(0))
    assert buyers.client_retention(empty, jobs.client_dimension(spark, root)).isEmpty()
