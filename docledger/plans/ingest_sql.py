"""Reference SQL (DuckDB) for the ingest jobs and document audits.

Queries over the raw tables registered as views; the tests compare the Spark
jobs with them.
"""

from __future__ import annotations

from docledger.sources.documents_sql import day_first_date, with_documents

INGEST_CLIENTS_SQL = (
    with_documents("client_rows")
    + "\nSELECT id, codcliente, estrato, genero FROM client_rows WHERE parsed"
)

INGEST_PRODUCTS_SQL = (
    with_documents("product_rows")
    + "\nSELECT id, codproducto, marca, tipo FROM product_rows WHERE parsed"
)

INGEST_SALES_SQL = (
    with_documents("item_rows")
    + """
SELECT venta_id, codventa, codcliente, sale_date, pos, codproducto, nrounidades, totalpesos
FROM item_rows"""
)

CHECK_CLIENT_DOCUMENTS_SQL = (
    with_documents("client_rows")
    + """
SELECT id, 'document' AS field FROM client_rows WHERE NOT parsed
UNION ALL
SELECT id, 'clNro' FROM client_rows c WHERE parsed
  AND EXISTS (SELECT 1 FROM client_rows o WHERE o.parsed AND o.codcliente = c.codcliente AND o.id < c.id)
UNION ALL
SELECT id, 'Estrato' FROM client_rows WHERE parsed AND NOT coalesce(regexp_full_match(estrato, '0*[1-9][0-9]*'), false)
UNION ALL
SELECT id, 'Genero' FROM client_rows WHERE parsed AND NOT coalesce(regexp_full_match(genero, '[a-z]'), false)"""
)

CHECK_PRODUCT_DOCUMENTS_SQL = (
    with_documents("product_rows")
    + """
SELECT id, 'document' AS field FROM product_rows WHERE NOT parsed
UNION ALL
SELECT id, 'plNro' FROM product_rows c WHERE parsed
  AND EXISTS (SELECT 1 FROM product_rows o WHERE o.parsed AND o.codproducto = c.codproducto AND o.id < c.id)
UNION ALL SELECT id, 'Marca' FROM product_rows WHERE parsed AND marca IS NULL
UNION ALL SELECT id, 'Tipoprod' FROM product_rows WHERE parsed AND tipo IS NULL"""
)


def _positive(doc: str, path: str) -> str:
    return (
        f"coalesce(json_type({doc}, {path}) IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract_string({doc}, {path}) AS BIGINT) > 0, false)"
    )


def _item_field(field: str) -> str:
    path = f"'$.items[' || r.i || '].{field}'"
    return f"""
SELECT id, '{field}' FROM o WHERE n > 0 AND EXISTS (
  SELECT 1 FROM unnest(range(n)) r(i) WHERE NOT {_positive('j', path)})"""


_FECHA = "json_extract_string(j, '$.fecha')"
CHECK_SALE_DOCUMENTS_SQL = f"""WITH v AS (
  SELECT id, jventa, CASE WHEN json_valid(jventa) THEN json_type(jventa) = 'OBJECT' ELSE false END AS obj
  FROM venta
),
o AS (
  SELECT id, j, CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_array_length(j, '$.items') ELSE 0 END::BIGINT AS n
  FROM (SELECT id, CASE WHEN obj THEN jventa::JSON END AS j FROM v WHERE obj)
)
SELECT id, 'document' AS field FROM v WHERE NOT obj
UNION ALL
SELECT id, 'fecha' FROM o WHERE NOT coalesce(json_type(j, '$.fecha') = 'VARCHAR'
  AND regexp_full_match({_FECHA}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
  AND {day_first_date(_FECHA)} IS NOT NULL, false)
UNION ALL
SELECT id, 'codcliente' FROM o WHERE NOT {_positive('j', "'$.codcliente'")}
UNION ALL
SELECT id, 'items' FROM o WHERE n = 0
UNION ALL{_item_field('codproducto')}
UNION ALL{_item_field('nrounidades')}
UNION ALL{_item_field('totalpesos')}"""

REPEATED_SALE_DOCUMENTS_SQL = (
    with_documents("sale_rows")
    + """
SELECT codventa, count(*)::BIGINT AS copies, list(venta_id ORDER BY venta_id) AS ids,
  count(DISTINCT jventa) = 1 AS identical
FROM sale_rows WHERE parsed AND codventa IS NOT NULL GROUP BY codventa HAVING count(*) > 1"""
)

SALES_WITHOUT_REDELIVERIES_SQL = (
    with_documents("sale_rows")
    + """
, kept AS (
  SELECT min(venta_id) AS venta_id, codventa, count(*)::BIGINT AS copies
  FROM sale_rows WHERE parsed GROUP BY codventa, jventa, CASE WHEN codventa IS NULL THEN venta_id END
)
SELECT venta_id, codventa, copies,
  codventa IS NOT NULL AND count(*) OVER (PARTITION BY codventa) > 1 AS conflict
FROM kept"""
)
