"""Reference SQL (DuckDB) for the sales jobs, used by the tests as expected output.

Each constant is one query over the raw tables registered as views
(``cliente``, ``producto``, ``venta``), built on the document fragments of
:mod:`docledger.sources.documents_sql` and using the jobs' default parameters.
"""

from __future__ import annotations

from docledger.jobs import (
    REPORT_MONTH, REPORT_TYPE, REPORT_YEAR, REQUESTED_TYPES, STORED_REPORT_TYPE, STORED_REPORT_YEARS, TOP_K,
)
from docledger.sources.documents_sql import with_documents


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# Per-sale totals: item sum, null when no item has an amount.
_SALE_TOTALS = """,
sale_totals AS (
  SELECT s.venta_id, s.codcliente, s.sale_date,
    year(s.sale_date)::INTEGER AS year, month(s.sale_date)::INTEGER AS month, t.totalpesos
  FROM sale_rows s LEFT JOIN (
    SELECT venta_id, sum(totalpesos)::BIGINT AS totalpesos FROM item_rows GROUP BY venta_id
  ) t USING (venta_id)
  WHERE s.parsed
),
sale_clients AS (
  SELECT st.*, d.codcliente IS NOT NULL AS registered,
    CASE WHEN d.codcliente IS NOT NULL THEN d.estrato ELSE 'Ausente' END AS estrato,
    CASE WHEN d.codcliente IS NOT NULL THEN d.genero ELSE 'Ausente' END AS genero
  FROM sale_totals st LEFT JOIN client_dim d ON st.codcliente = d.codcliente
)"""

_DOCS_FOR_SEGMENTS = with_documents("item_rows", "client_dim") + _SALE_TOTALS

MONTHLY_SEGMENT_REPORT_SQL = (
    _DOCS_FOR_SEGMENTS
    + f"""
SELECT sum(totalpesos)::BIGINT AS totalpesos, estrato, genero FROM (
  SELECT totalpesos, estrato, genero FROM sale_clients
  WHERE month = {REPORT_MONTH} AND year = {REPORT_YEAR}
  UNION ALL SELECT 0, 'Ausente', 'Ausente'
) GROUP BY estrato, genero"""
)

MONTHLY_SEGMENT_REPORT_ALL_SQL = (
    _DOCS_FOR_SEGMENTS
    + """
SELECT year, month, sum(totalpesos)::BIGINT AS totalpesos, estrato, genero FROM (
  SELECT year, month, totalpesos, estrato, genero FROM sale_clients WHERE sale_date IS NOT NULL
  UNION ALL SELECT DISTINCT year, month, 0, 'Ausente', 'Ausente' FROM sale_clients
  WHERE sale_date IS NOT NULL
) GROUP BY year, month, estrato, genero"""
)

MONTHLY_SEGMENT_REVENUE_SQL = (
    _DOCS_FOR_SEGMENTS
    + """
SELECT year, month, sum(totalpesos)::BIGINT AS totalpesos, estrato, genero
FROM sale_clients WHERE sale_date IS NOT NULL GROUP BY year, month, estrato, genero"""
)

MONTHLY_SEGMENT_TOTALS_SQL = (
    _DOCS_FOR_SEGMENTS
    + """
SELECT year, month, estrato, genero, sum(totalpesos)::BIGINT AS totalpesos
FROM sale_clients WHERE sale_date IS NOT NULL GROUP BY year, month, estrato, genero"""
)

REVENUE_BY_SEGMENT_SQL = (
    _DOCS_FOR_SEGMENTS
    + """
SELECT sum(totalpesos)::BIGINT AS totalpesos, estrato, genero FROM (
  SELECT totalpesos, estrato, genero FROM sale_clients
  UNION ALL SELECT 0, 'Ausente', 'Ausente'
) GROUP BY estrato, genero"""
)

REVENUE_BY_CLIENT_SQL = (
    _DOCS_FOR_SEGMENTS
    + """
SELECT year, month, codcliente, sum(totalpesos)::BIGINT AS totalpesos
FROM sale_totals WHERE sale_date IS NOT NULL GROUP BY year, month, codcliente"""
)

SALES_YEARS_SQL = (
    with_documents("sale_rows")
    + """
SELECT year(sale_date)::INTEGER AS year, count(*)::BIGINT AS n_sales
FROM sale_rows WHERE parsed AND sale_date IS NOT NULL GROUP BY 1"""
)

# Looked-up items of dated sales.
_YEAR_ITEMS = """,
year_items AS (
  SELECT i.venta_id, i.pos, year(i.sale_date)::INTEGER AS year, i.codproducto, i.totalpesos,
    d.codproducto IS NOT NULL AS registered, d.marca, d.tipo
  FROM item_rows i LEFT JOIN product_dim d ON i.codproducto = d.codproducto
  WHERE i.sale_date IS NOT NULL
),
years AS (
  SELECT DISTINCT year(sale_date)::INTEGER AS year FROM sale_rows WHERE parsed AND sale_date IS NOT NULL
),
unreg AS (
  SELECT y.year, coalesce(u.t, 0)::BIGINT AS totalpesos FROM years y LEFT JOIN (
    SELECT year, sum(totalpesos) AS t FROM year_items WHERE NOT registered GROUP BY year
  ) u USING (year)
)"""

_DOCS_FOR_YEARS = with_documents("item_rows", "product_dim", "product_rows") + _YEAR_ITEMS

REVENUE_BY_YEAR_PRODUCT_SQL = (
    _DOCS_FOR_YEARS
    + """
SELECT year, codproducto, marca, tipo, sum(totalpesos)::BIGINT AS totalpesos
FROM year_items WHERE registered GROUP BY year, codproducto, marca, tipo"""
)

REVENUE_BY_YEAR_BRAND_SQL = (
    _DOCS_FOR_YEARS
    + """
SELECT year, tipo, marca, sum(totalpesos)::BIGINT AS totalpesos
FROM year_items WHERE registered GROUP BY year, tipo, marca"""
)

TOP_BRANDS_BY_YEAR_SQL = (
    _DOCS_FOR_YEARS
    + f"""
SELECT year, tipo, marca, totalpesos, rank::INTEGER AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY year, tipo ORDER BY totalpesos DESC NULLS LAST) AS rank
  FROM (SELECT year, tipo, marca, sum(totalpesos)::BIGINT AS totalpesos
        FROM year_items WHERE registered GROUP BY year, tipo, marca)
) WHERE rank <= {TOP_K}"""
)

UNREGISTERED_REVENUE_BY_YEAR_SQL = _DOCS_FOR_YEARS + "\nSELECT year, totalpesos FROM unreg"

FILL_YEARS_SQL = (
    _DOCS_FOR_YEARS
    + f"""
SELECT y.year, coalesce(t.t, 0)::BIGINT AS totalpesos FROM years y LEFT JOIN (
  SELECT year, sum(totalpesos) AS t FROM year_items
  WHERE registered AND tipo = {_q(REPORT_TYPE)} GROUP BY year
) t USING (year)"""
)


def _yearly_brand(product_type: str, per_product: bool) -> str:
    key = "codproducto, marca" if per_product else "marca"
    code = "codproducto" if per_product else "NULL::BIGINT"
    return (
        _DOCS_FOR_YEARS
        + f""",
gate AS (SELECT 1 FROM product_rows WHERE parsed AND tipo = {_q(product_type)} LIMIT 1)
SELECT year, marca, codproducto, totalpesos, registered FROM (
  SELECT year, marca, {code} AS codproducto, sum(totalpesos)::BIGINT AS totalpesos, true AS registered
  FROM year_items WHERE registered AND tipo = {_q(product_type)} GROUP BY year, {key}
  UNION ALL
  SELECT year, 'Sin registrar', NULL::BIGINT, totalpesos, false FROM unreg
) WHERE EXISTS (SELECT * FROM gate)"""
    )


YEARLY_BRAND_REPORT_SQL = _yearly_brand(REPORT_TYPE, per_product=False)
YEARLY_BRAND_REPORT_AS_CODED_SQL = _yearly_brand(REPORT_TYPE, per_product=True)

YEARLY_BRAND_REPORT_ALL_TYPES_SQL = (
    _DOCS_FOR_YEARS
    + """,
types AS (SELECT DISTINCT tipo FROM product_rows WHERE parsed AND tipo IS NOT NULL)
SELECT tipo, year, marca, NULL::BIGINT AS codproducto, sum(totalpesos)::BIGINT AS totalpesos,
  true AS registered
FROM year_items WHERE registered AND tipo IN (SELECT tipo FROM types) GROUP BY tipo, year, marca
UNION ALL
SELECT t.tipo, u.year, 'Sin registrar', NULL::BIGINT, u.totalpesos, false FROM types t, unreg u"""
)

MERGE_TOTALS_SQL = (
    _DOCS_FOR_YEARS
    + """
SELECT year, codproducto, max(marca) AS marca, max(tipo) AS tipo, sum(totalpesos)::BIGINT AS totalpesos
FROM (SELECT year, codproducto, CASE WHEN registered THEN marca END AS marca,
        CASE WHEN registered THEN tipo END AS tipo, totalpesos FROM year_items)
GROUP BY year, codproducto"""
)

SALE_ITEMS_SQL = (
    with_documents("item_rows")
    + """
SELECT venta_id, codventa, codcliente, sale_date, pos, codproducto, nrounidades, totalpesos
FROM item_rows"""
)

SALE_HEADERS_SQL = (
    with_documents("sale_rows")
    + """
SELECT venta_id, codventa, codcliente, fecha, sale_date, n_items FROM sale_rows WHERE parsed"""
)

SALE_PERIODS_SQL = (
    with_documents("sale_rows")
    + """
SELECT venta_id, sale_date, year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month
FROM sale_rows WHERE parsed"""
)

CLIENT_DIMENSION_SQL = (
    with_documents("client_dim")
    + "\nSELECT codcliente, id, estrato, genero, copies::BIGINT AS copies FROM client_dim"
)

PRODUCT_DIMENSION_SQL = (
    with_documents("product_dim")
    + "\nSELECT codproducto, id, marca, tipo, copies::BIGINT AS copies FROM product_dim"
)

LOOKUP_CLIENTS_SQL = (
    _DOCS_FOR_SEGMENTS
    + "\nSELECT venta_id, codcliente, registered, estrato, genero FROM sale_clients"
)

LOOKUP_PRODUCTS_SQL = (
    with_documents("item_rows", "product_dim")
    + """
SELECT i.venta_id, i.pos, i.codproducto, d.codproducto IS NOT NULL AS registered,
  CASE WHEN d.codproducto IS NOT NULL THEN d.marca ELSE 'Sin registrar' END AS marca,
  CASE WHEN d.codproducto IS NOT NULL THEN d.tipo ELSE 'Sin tipo' END AS tipo
FROM item_rows i LEFT JOIN product_dim d ON i.codproducto = d.codproducto"""
)

UNREGISTERED_CLIENT_SALES_SQL = (
    _DOCS_FOR_SEGMENTS
    + "\nSELECT venta_id, codcliente, totalpesos FROM sale_clients WHERE NOT registered"
)

UNREGISTERED_PRODUCT_ITEMS_SQL = (
    with_documents("item_rows", "product_dim")
    + """
SELECT venta_id, pos, codproducto, totalpesos FROM item_rows i
WHERE NOT EXISTS (SELECT 1 FROM product_dim d WHERE d.codproducto = i.codproducto)"""
)

EXISTING_TYPES_SQL = (
    with_documents("product_rows")
    + f"""
SELECT tipo, count(*)::BIGINT AS n_products FROM product_rows
WHERE parsed AND tipo IN ({", ".join(_q(t) for t in REQUESTED_TYPES)}) GROUP BY tipo"""
)

FILTER_MONTH_SQL = (
    with_documents("item_rows")
    + f"""
SELECT venta_id, pos, codproducto, totalpesos FROM item_rows
WHERE month(sale_date) = {REPORT_MONTH} AND year(sale_date) = {REPORT_YEAR}"""
)

FILTER_YEAR_SQL = (
    with_documents("item_rows")
    + f"""
SELECT venta_id, pos, codproducto, totalpesos FROM item_rows WHERE year(sale_date) = {REPORT_YEAR}"""
)

FILTER_TYPE_OR_UNREGISTERED_SQL = (
    with_documents("item_rows", "product_dim")
    + f"""
SELECT i.venta_id, i.pos, i.codproducto, d.codproducto IS NOT NULL AS registered, i.totalpesos
FROM item_rows i LEFT JOIN product_dim d ON i.codproducto = d.codproducto
WHERE d.codproducto IS NULL OR d.tipo = {_q(REPORT_TYPE)}"""
)

INGESTED_SEGMENT_REPORT_SQL = (
    _DOCS_FOR_SEGMENTS
    + f"""
SELECT sum(totalpesos)::BIGINT AS totalpesos, estrato, genero FROM (
  SELECT i.totalpesos,
    CASE WHEN d.codcliente IS NOT NULL THEN d.estrato ELSE 'Ausente' END AS estrato,
    CASE WHEN d.codcliente IS NOT NULL THEN d.genero ELSE 'Ausente' END AS genero
  FROM item_rows i LEFT JOIN client_dim d ON i.codcliente = d.codcliente
  WHERE month(i.sale_date) = {REPORT_MONTH} AND year(i.sale_date) = {REPORT_YEAR}
  UNION ALL SELECT 0, 'Ausente', 'Ausente'
) GROUP BY estrato, genero"""
)

SALES_MART_SQL = (
    with_documents("item_rows", "client_dim", "product_dim")
    + """
SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
  c.codcliente IS NOT NULL AS client_registered,
  CASE WHEN c.codcliente IS NULL THEN 'Ausente' ELSE c.estrato END AS estrato,
  CASE WHEN c.codcliente IS NULL THEN 'Ausente' ELSE c.genero END AS genero,
  p.codproducto IS NOT NULL AS product_registered,
  CASE WHEN p.codproducto IS NULL THEN 'Sin tipo' ELSE p.tipo END AS tipo,
  CASE WHEN p.codproducto IS NULL THEN 'Sin registrar' ELSE p.marca END AS marca,
  count(*)::BIGINT AS n_items, sum(nrounidades)::BIGINT AS nrounidades, sum(totalpesos)::BIGINT AS totalpesos
FROM item_rows i LEFT JOIN client_dim c ON c.codcliente = i.codcliente
LEFT JOIN product_dim p ON p.codproducto = i.codproducto
WHERE sale_date IS NOT NULL GROUP BY ALL"""
)

INGESTED_BRAND_REPORT_SQL = (
    with_documents("item_rows", "product_dim")
    + f""",
sold AS (
  SELECT year(sale_date)::INTEGER AS year, d.codproducto IS NOT NULL AS registered, d.marca, d.tipo, totalpesos
  FROM item_rows i LEFT JOIN product_dim d ON d.codproducto = i.codproducto WHERE sale_date IS NOT NULL
)
SELECT year, marca, NULL::BIGINT AS codproducto, totalpesos, registered FROM (
  SELECT year, marca, sum(totalpesos)::BIGINT AS totalpesos, true AS registered
  FROM sold WHERE registered AND tipo = {_q(STORED_REPORT_TYPE)} GROUP BY year, marca
  UNION ALL
  SELECT year, 'Sin registrar', coalesce(sum(totalpesos) FILTER (NOT registered), 0)::BIGINT, false FROM sold GROUP BY year
) WHERE EXISTS (SELECT 1 FROM product_dim WHERE tipo = {_q(STORED_REPORT_TYPE)})"""
)

INGESTED_BRAND_REPORT_BY_YEAR_SQL = INGESTED_BRAND_REPORT_SQL + f" AND year IN ({', '.join(map(str, STORED_REPORT_YEARS))})"

SEGMENT_RESTATEMENTS_SQL = (
    with_documents("item_rows", "client_dim")
    + """,
known AS (
  SELECT codcliente, estrato, genero FROM client_rows
  WHERE parsed AND id <= (SELECT max(id) // 2 FROM cliente)
  QUALIFY row_number() OVER (PARTITION BY codcliente ORDER BY id) = 1
),
totals AS (
  SELECT 'published' AS kind, year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month, totalpesos,
    CASE WHEN k.codcliente IS NULL THEN 'Ausente' ELSE k.estrato END AS estrato,
    CASE WHEN k.codcliente IS NULL THEN 'Ausente' ELSE k.genero END AS genero
  FROM item_rows i LEFT JOIN known k ON k.codcliente = i.codcliente WHERE sale_date IS NOT NULL
  UNION ALL
  SELECT 'corrected', year(sale_date), month(sale_date), totalpesos,
    CASE WHEN d.codcliente IS NULL THEN 'Ausente' ELSE d.estrato END,
    CASE WHEN d.codcliente IS NULL THEN 'Ausente' ELSE d.genero END
  FROM item_rows i LEFT JOIN client_dim d ON d.codcliente = i.codcliente WHERE sale_date IS NOT NULL
)
SELECT year, month, estrato, genero,
  coalesce(sum(totalpesos) FILTER (kind = 'published'), 0)::BIGINT AS published,
  coalesce(sum(totalpesos) FILTER (kind = 'corrected'), 0)::BIGINT AS corrected
FROM totals GROUP BY year, month, estrato, genero HAVING published <> corrected"""
)
