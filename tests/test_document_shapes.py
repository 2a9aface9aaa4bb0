"""Which texts count as documents, and what their fields hold. All texts are made up for these tests."""

from __future__ import annotations

import pytest

from docledger.plans import ingest
from docledger.sources import documents

NOT_SALES = [
    '{"codventa":15} trailing',
    '{"codventa":15}{"codventa":16}',
    '{"codventa":15},{"codventa":16}',
    '{"codventa":15}]',
    "{'codventa':15}",
    '{"codventa":15',
    '[{"codventa":15}]',
    "null",
    "5",
    "",
    None,
]
CLIENT = '<Cliente clNro="7"><Estrato>2</Estrato><Genero> f</Genero></Cliente>'
NOT_CLIENTS = [
    CLIENT + CLIENT,
    CLIENT + "<Otro/>",
    "<Otro/>" + CLIENT,
    f"<Otro>{CLIENT}</Otro>",
    '<Cliente clNro="7"/><Otro/>',
    '<Cliente clNro="7"></Cliente>junk</Cliente>',
    CLIENT + "junk",
    "junk" + CLIENT,
    '<Cliente clNro="7">',
    '<Clientes clNro="7"/>',
    '<Cliente clNro="x"/>',
    "",
    None,
]


def _sales(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, jventa string")


def test_only_one_json_object_is_a_sale(spark):
    venta = _sales(spark, [*NOT_SALES, "{}", ' {"codventa":1,"codventa":2}\n'])
    assert {r.venta_id for r in documents.sale_headers(venta).collect()} == {len(NOT_SALES), len(NOT_SALES) + 1}
    failed = {r.id for r in ingest.check_sale_documents(venta).where("field = 'document'").collect()}
    assert failed == set(range(len(NOT_SALES)))


@pytest.mark.parametrize(
    ("written", "fecha"), [('"5-1-2022"', "5-1-2022"), ("20220105", None), ("true", None), ('{"a":1}', None), ("null", None)]
)
def test_a_date_is_kept_only_as_a_string(spark, written, fecha):
    (row,) = documents.sale_headers(_sales(spark, [f'{{"fecha":{written},"codventa":3}}'])).collect()
    assert (row.fecha, row.codventa) == (fecha, 3)


def test_numbers_may_be_quoted_digits(spark):
    written = {"7": 7, '"007"': 7, "-5": -5, '"-5"': None, "1.5": None, '" 7"': None, "true": None, '"15\\n"': None, "99999999999999999999": None}
    items = ",".join(f'{{"totalpesos":{x}}}' for x in written)
    rows = documents.sale_items(_sales(spark, [f'{{"items":[{items}]}}'])).orderBy("pos").collect()
    assert [r.totalpesos for r in rows] == list(written.values())


def test_a_line_feed_is_no_part_of_a_field(spark):
    cliente = spark.createDataFrame([(1, '<Cliente clNro="7"><Estrato>2\n</Estrato><Genero>f\n</Genero></Cliente>')], "id long, c string")
    assert {r.field for r in ingest.check_client_documents(cliente).collect()} == {"Estrato", "Genero"}
    (sale,) = documents.sale_headers(_sales(spark, ['{"codventa":"15\\n","fecha":"5-1-2022\\n"}'])).collect()
    assert (sale.codventa, sale.sale_date) == (None, None)


def test_items_of_other_shapes(spark):
    venta = _sales(spark, ['{"items":{"a":1},"codcliente":4}', '{"items":[5,{"codproducto":2},null],"codcliente":4}', '{"items":null}'])
    rows = documents.sale_items(venta).orderBy("venta_id", "pos").collect()
    assert [(r.venta_id, r.codcliente, r.pos, r.codproducto) for r in rows] == [(1, 4, 0, None), (1, 4, 1, 2), (1, 4, 2, None)]
    assert [r.n_items for r in documents.sale_headers(venta).orderBy("venta_id").collect()] == [0, 3, 0]


def test_only_one_root_element_is_a_client(spark):
    good = [CLIENT, f'<?xml version="1.0"?>\n{CLIENT}', f"<!-- a -->{CLIENT}\n<!-- b -->", '<Cliente clNro="7"/>']
    cliente = spark.createDataFrame(list(enumerate([*good, *NOT_CLIENTS])), "id long, c string")
    rows = documents.parsed_clients(cliente).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [*((k, 7, "2", " f") for k in range(3)), (3, 7, None, None)]
    checked = ingest.check_client_documents(cliente)
    assert {r.id for r in checked.where("field = 'document'").collect()} == set(range(4, 4 + len(NOT_CLIENTS)))
    assert {r.id for r in checked.where("field = 'clNro'").collect()} == {1, 2, 3}
