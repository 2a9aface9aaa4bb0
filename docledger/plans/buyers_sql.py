"""Reference SQL (DuckDB) for product names, joint sales and client retention, used by the tests."""

from __future__ import annotations

from docledger.sources.documents_sql import with_documents

_WHITE_SPACE = r"'[\t\n\x0B\f\r\x{85}\pZ]+'"

UNIFIED_PRODUCT_NAMES_SQL = (
    with_documents("product_dim")
    + f""",
tidied AS (
  SELECT codproducto, marca, tipo,
    nullif(trim(regexp_replace(marca, {_WHITE_SPACE}, ' ', 'g')), '') AS m,
    nullif(trim(regexp_replace(tipo, {_WHITE_SPACE}, ' ', 'g')), '') AS t
  FROM product_dim
),
brands AS (
  SELECT m, count(*) AS n FROM tidied WHERE m IS NOT NULL GROUP BY m
  QUALIFY row_number() OVER (PARTITION BY lower(m) ORDER BY n DESC, m) = 1
),
types AS (
  SELECT t, count(*) AS n FROM tidied WHERE t IS NOT NULL GROUP BY t
  QUALIFY row_number() OVER (PARTITION BY lower(t) ORDER BY n DESC, t) = 1
)
SELECT codproducto, marca, tipo, b.m AS marca_unified, y.t AS tipo_unified
FROM tidied d LEFT JOIN brands b ON lower(b.m) = lower(d.m) LEFT JOIN types y ON lower(y.t) = lower(d.t)"""
)

PRODUCTS_SOLD_TOGETHER_SQL = (
    with_documents("item_rows")
    + """,
held AS (
  SELECT DISTINCT CASE WHEN s.codventa IS NULL THEN 'row ' || s.venta_id ELSE s.jventa END AS sale, codproducto
  FROM item_rows i JOIN sale_rows s USING (venta_id) WHERE codproducto IS NOT NULL
),
alone AS (SELECT codproducto, count(*) AS n FROM held GROUP BY codproducto),
pairs AS (
  SELECT a.codproducto AS codproducto_a, b.codproducto AS codproducto_b, count(*) AS sales_both
  FROM held a JOIN held b ON a.sale = b.sale AND a.codproducto < b.codproducto GROUP BY ALL
)
SELECT codproducto_a, codproducto_b, sales_both, a.n AS sales_a, b.n AS sales_b,
  sales_both::DOUBLE * (SELECT count(DISTINCT sale) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN alone a ON a.codproducto = codproducto_a JOIN alone b ON b.codproducto = codproducto_b"""
)

CLIENT_RETENTION_SQL = (
    with_documents("sale_rows", "client_dim")
    + """,
buys AS (
  SELECT DISTINCT codcliente, year(sale_date)::INTEGER AS year FROM sale_rows
  WHERE parsed AND codcliente IS NOT NULL AND sale_date IS NOT NULL
),
clients AS (
  SELECT b.codcliente, min(year) AS first_year,
    any_value(d.codcliente) IS NOT NULL AS registered, min(d.estrato) AS estrato, min(d.genero) AS genero
  FROM buys b LEFT JOIN client_dim d ON d.codcliente = b.codcliente GROUP BY b.codcliente
)
SELECT first_year, y.year,
  CASE WHEN registered THEN estrato ELSE 'Ausente' END AS estrato,
  CASE WHEN registered THEN genero ELSE 'Ausente' END AS genero,
  count(*) AS won, count(b.codcliente) AS active
FROM clients c JOIN (SELECT DISTINCT year FROM buys) y ON y.year >= first_year
LEFT JOIN buys b ON b.codcliente = c.codcliente AND b.year = y.year
GROUP BY ALL"""
)
