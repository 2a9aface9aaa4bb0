"""The worked examples: two-client, four-product sales and their printed reports."""

from __future__ import annotations

import pytest

from docledger.operators import lookups
from docledger.plans import render, reports
from docledger.schemas import CLIENTE, PRODUCTO, VENTA
from docledger.sources import documents

CLIENTS = [(1, 445, "5", "m"), (2, 800, "88", "x"), (3, 801, "5", "m")]
PRODUCTS = [
    (1, 100, "Micerdito Azul", "Carnico"),
    (4, 111, "Acme", "Mueble de Oficina"),
    (5, 112, "Acme", "Mueble de Oficina"),
    (6, 113, "Zeta", "Juguete"),
]
SALES = [
    (1, 66, "29-11-2023", 445, [(100, 3, 75), (111, 1, 1000), (100, 1, 26)]),
    (2, 67, "02-11-2023", 801, [(112, 2, 500), (999, 1, 40)]),
    (3, 68, "15-11-2023", 777, [(100, 1, 30), (998, 1, 5)]),
    (4, 69, "05-12-2022", 800, [(100, 2, 50)]),
    (5, 70, "11-01-2021", 777, [(999, 1, 7)]),
]
BASE = {"clients": {1, 2}, "products": {1, 4}, "sales": {1}}


def _docs(spark, base: bool):
    keep = (lambda kind, i: i in BASE[kind]) if base else (lambda kind, i: True)
    cliente = spark.createDataFrame(
        [(i, f'<Cliente clNro="{n}"><Estrato>{e}</Estrato><Genero>{g}</Genero></Cliente>')
         for i, n, e, g in CLIENTS if keep("clients", i)], CLIENTE)
    producto = spark.createDataFrame(
        [(i, f'<Producto plNro="{n}"><Marca>{m}</Marca><Tipoprod>{t}</Tipoprod></Producto>')
         for i, n, m, t in PRODUCTS if keep("products", i)], PRODUCTO)
    venta = spark.createDataFrame(
        [(i, '{"codventa":%d,"fecha":"%s","codcliente":%d,"items":[%s]}' % (
            cv, f, cc, ",".join('{"codproducto":%d,"nrounidades":%d,"totalpesos":%d}' % it for it in items)))
         for i, cv, f, cc, items in SALES if keep("sales", i)], VENTA)
    return cliente, producto, venta


MONTHLY = [
    (True, 11, 2023, [(1101, "5", "m"), (0, "Ausente", "Ausente")]),
    (True, 2, 2022, [(0, "Ausente", "Ausente")]),
    (False, 11, 2023, [(1641, "5", "m"), (35, "Ausente", "Ausente")]),
    (False, 12, 2022, [(50, "88", "x"), (0, "Ausente", "Ausente")]),
    (False, 5, 2022, [(0, "Ausente", "Ausente")]),
    (False, 1, 2021, [(7, "Ausente", "Ausente")]),
    (False, 13, 2023, [(0, "Ausente", "Ausente")]),
]


@pytest.mark.parametrize("base,month,year,want", MONTHLY)
def test_monthly_report(spark, base, month, year, want):
    cliente, _, venta = _docs(spark, base)
    dim = lookups.client_dimension(documents.parsed_clients(cliente))
    got = reports.monthly_segment_report(documents.parse_sales(venta), dim, month, year)
    assert [tuple(r) for r in got.collect()] == want


U = "Sin registrar"
YEARLY = [
    (True, "Mueble de Oficina", "spec", [(2023, "Acme", 1000), (2023, U, 0)]),
    (True, "Mueble de Oficina", "as_coded", [(2023, "Acme", 1000), (2023, U, 0)]),
    (True, "Carnico", "spec", [(2023, "Micerdito Azul", 101), (2023, U, 0)]),
    (False, "Mueble de Oficina", "spec", [(2021, U, 7), (2022, U, 0), (2023, "Acme", 1500), (2023, U, 45)]),
    (False, "Mueble de Oficina", "as_coded",
     [(2021, U, 7), (2022, U, 0), (2023, "Acme", 1000), (2023, "Acme", 500), (2023, U, 45)]),
    (False, "Carnico", "spec",
     [(2021, U, 7), (2022, "Micerdito Azul", 50), (2022, U, 0), (2023, "Micerdito Azul", 131), (2023, U, 45)]),
    (False, "Juguete", "as_coded", [(2021, U, 7), (2022, U, 0), (2023, U, 45)]),
    (False, "carnico", "spec", []),
]


@pytest.mark.parametrize("base,ptype,semantics,want", YEARLY)
def test_yearly_report(spark, base, ptype, semantics, want):
    _, producto, venta = _docs(spark, base)
    got = reports.yearly_brand_report(
        documents.parse_sales(venta), documents.parsed_products(producto), ptype, semantics
    )
    assert [(r.year, r.marca, r.totalpesos) for r in got.collect()] == want


def test_monthly_text(spark):
    cliente, _, venta = _docs(spark, True)
    dim = lookups.client_dimension(documents.parsed_clients(cliente))
    report = reports.monthly_segment_report(documents.parse_sales(venta), dim, 11, 2023)
    lines = render.monthly_segment_lines(report, 11, 2023).orderBy("line_no").collect()
    assert [r.line for r in lines] == [
        "Informe para 11-2023:",
        "Totalpesos  Estrato   Genero",
        "1101        5         m",
        "0           Ausente   Ausente",
    ]
    assert [r.line_no for r in lines] == [1, 2, 3, 4]


YEARLY_TEXT = [
    "Informe para Mueble de Oficina por año y marca:",
    "2023",
    "MARCA                         TOTALPESOS",
    "Acme                  1000",
    "Total de los productos no registrados en la tabla producto:  0",
]


@pytest.mark.parametrize(
    "ptype,semantics,no_products,want",
    [
        ("Mueble de Oficina", "spec", False, YEARLY_TEXT),
        ("Mueble de Oficina", "as_coded", False, YEARLY_TEXT + ["El tipo de producto existe"]),
        ("carnico", "spec", False, ["No existe"]),
        ("carnico", "as_coded", False, ["No existe"]),
        ("Carnico", "spec", True, ["No existe"]),
        ("Carnico", "as_coded", True, [""]),
    ],
)
def test_yearly_text(spark, ptype, semantics, no_products, want):
    _, producto, venta = _docs(spark, True)
    products = documents.parsed_products(producto)
    if no_products:
        products = products.limit(0)
    report = reports.yearly_brand_report(documents.parse_sales(venta), products, ptype, semantics)
    existing = lookups.existing_types([ptype], products)
    lines = render.yearly_brand_lines(report, ptype, existing, products, semantics).orderBy("line_no")
    assert [r.line for r in lines.collect()] == want


def test_odd_documents_are_read_exactly(spark):
    # Made-up documents with the shapes the parser must tolerate or refuse.
    cliente = spark.createDataFrame(
        [
            (1, '<?xml version="1.0"?>\n<Cliente clNro="7">\n  <Estrato> 4 </Estrato>\n  <Genero>F</Genero>\n</Cliente>'),
            (2, "<Cliente clNro='8'><Genero></Genero><Estrato>2</Estrato><Observacion>a &amp; b</Observacion></Cliente>"),
            (3, '<Cliente clNro="9"><Estrato>5</Estrato><Genero>m</Gen'),
            (4, '<Cliente clNro="10"><Estrato>5</Estrato> & <Genero>m</Genero></Cliente>'),
            (5, '<Otro clNro="11"><Estrato>5</Estrato></Otro>'),
            (6, '<Cliente clNro="x"><Estrato>5</Estrato></Cliente>'),
        ],
        CLIENTE,
    )
    got = {r.id: (r.parsed, r.codcliente, r.estrato, r.genero) for r in documents.shred_clients(cliente).collect()}
    assert got[1] == (True, 7, " 4 ", "F")
    assert got[2] == (True, 8, "2", None)
    assert [got[i][0] for i in (3, 4, 5, 6)] == [False] * 4

    venta = spark.createDataFrame(
        [
            (1, '{"codventa":"5","fecha":"5-1-2022","codcliente":"801","items":[{"codproducto":"100","totalpesos":-3}]}'),
            (2, '{"codventa":6,"fecha":"31-04-2020","items":[]}'),
            (3, '{"codventa":7,"fecha":"2018-04-18","items":{"x":1}}'),
            (4, '{"codventa":8,"fecha":"01-02-2019","items":[{"codproducto":1}, 5]'),
            (5, '[{"codventa":9}]'),
        ],
        VENTA,
    )
    sales = {r.venta_id: r for r in documents.parse_sales(venta).collect()}
    assert (sales[1].codventa, sales[1].codcliente, str(sales[1].sale_date)) == (5, 801, "2022-01-05")
    assert sales[2].parsed and sales[2].sale_date is None
    assert sales[3].parsed and sales[3].items is None
    assert not sales[4].parsed and not sales[5].parsed
    items = documents.sale_items(venta).collect()
    assert [(r.venta_id, r.pos, r.codproducto, r.totalpesos) for r in items] == [(1, 0, 100, -3)]


def test_all_types_report_keeps_every_year(spark):
    _, producto, venta = _docs(spark, False)
    got = reports.yearly_brand_report_all_types(documents.parse_sales(venta), documents.parsed_products(producto))
    rows = {(r.tipo, r.year, r.marca, r.totalpesos) for r in got.collect()}
    for ptype, brands in (
        ("Juguete", set()),
        ("Carnico", {(2022, "Micerdito Azul", 50), (2023, "Micerdito Azul", 131)}),
        ("Mueble de Oficina", {(2023, "Acme", 1500)}),
    ):
        want = {(ptype, y, U, t) for y, t in ((2021, 7), (2022, 0), (2023, 45))} | {(ptype, *b) for b in brands}
        assert {r for r in rows if r[0] == ptype} == want


def test_text_sink_holds_the_lines_in_order(spark, data_dir, tmp_path):
    before = spark.conf.get("docledger.output.dir")
    spark.conf.set("docledger.output.dir", str(tmp_path))
    try:
        from docledger import jobs

        lines = jobs.yearly_brand_lines(spark, str(data_dir / "sf0.001"))
        want = [r.line for r in lines.orderBy("line_no").collect()]
    finally:
        spark.conf.set("docledger.output.dir", before)
    (text_file,) = [p for p in tmp_path.rglob("text/part-*") if p.is_file()]
    assert text_file.read_text(encoding="utf-8").splitlines() == want
    assert want[0].startswith("Informe para ")


def test_a_total_of_sixteen_digits_prints_in_full(spark):
    from docledger.plans.render import monthly_segment_lines

    report = spark.createDataFrame([(1234567890123456, "3", "f")], "totalpesos long, estrato string, genero string")
    assert monthly_segment_lines(report, 11, 2023).orderBy("line_no").collect()[-1].line == "1234567890123456" + "3".ljust(10) + "f"


def test_lines_are_numbered_in_many_partitions(spark):
    from pyspark.sql import functions as F

    lines = spark.range(5000).select((F.col("id") * 7 % 5000).alias("k")).withColumn("line", F.col("k").cast("string"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = render._numbered(lines, [F.col("k")]).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.line_no, r.line) for r in got) == [(k + 1, str(k)) for k in range(5000)]
    assert len({r.part for r in got}) > 1
