"""Reference SQL (DuckDB) for the text renderings of the two reports."""

from __future__ import annotations

from docledger.jobs import REPORT_MONTH, REPORT_TYPE, REPORT_YEAR
from docledger.plans.reports_sql import (
    MONTHLY_SEGMENT_REPORT_SQL,
    YEARLY_BRAND_REPORT_AS_CODED_SQL,
    YEARLY_BRAND_REPORT_SQL,
)
from docledger.sources.documents_sql import with_documents


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


MONTHLY_SEGMENT_LINES_SQL = f"""SELECT row_number() OVER (
  ORDER BY section, tot DESC NULLS FIRST, est ASC NULLS FIRST, gen ASC NULLS FIRST)::INTEGER AS line_no, line
FROM (
  SELECT 0 AS section, NULL::BIGINT AS tot, NULL::VARCHAR AS est, NULL::VARCHAR AS gen,
    'Informe para {REPORT_MONTH}-{REPORT_YEAR}:' AS line
  UNION ALL SELECT 1, NULL, NULL, NULL, 'Totalpesos  Estrato   Genero'
  UNION ALL SELECT 2, totalpesos, estrato, genero,
    rpad(coalesce(totalpesos::VARCHAR, ''), greatest(12, length(coalesce(totalpesos::VARCHAR, '')))::INTEGER, ' ') || rpad(coalesce(estrato, ''), 10, ' ') || coalesce(genero, '')
  FROM ({MONTHLY_SEGMENT_REPORT_SQL}) r
)"""


def _yearly_lines(report_sql: str, product_type: str, coded: bool) -> str:
    exists = f"({with_documents('product_rows')} SELECT count(*) FROM product_rows WHERE parsed AND tipo = {_q(product_type)})"
    anyp = f"({with_documents('product_rows')} SELECT count(*) FROM product_rows WHERE parsed)"
    key = "kn" if coded else "kt"
    status = f"UNION ALL SELECT 1000000, 5, NULL, NULL, {_q('El tipo de producto existe')}" if coded else ""
    missing = (
        f"SELECT 0, 0, NULL, NULL, 'No existe' WHERE {exists} = 0 AND {anyp} > 0 "
        f"UNION ALL SELECT 0, 0, NULL, NULL, '' WHERE {anyp} = 0"
        if coded
        else f"SELECT 0, 0, NULL, NULL, 'No existe' WHERE {exists} = 0"
    )
    return f"""WITH rpt AS (SELECT * FROM ({report_sql}) r0),
body AS (
  SELECT -1 AS year, 0 AS section, NULL::VARCHAR AS kt, NULL::BIGINT AS kn,
    {_q(f'Informe para {product_type} por año y marca:')} AS line
  {status}
  UNION ALL SELECT DISTINCT year, 1, NULL, NULL, year::VARCHAR FROM rpt
  UNION ALL SELECT DISTINCT year, 2, NULL, NULL, rpad('MARCA', 30, ' ') || rpad('TOTALPESOS', 10, ' ') FROM rpt
  UNION ALL SELECT year, 3, marca, codproducto,
    coalesce(marca, '') || '{' ' * 18}' || coalesce(totalpesos::VARCHAR, '') FROM rpt WHERE registered
  UNION ALL SELECT year, 4, NULL, NULL,
    'Total de los productos no registrados en la tabla producto:  ' || coalesce(totalpesos::VARCHAR, '')
  FROM rpt WHERE NOT registered
),
lines AS (
  SELECT * FROM body WHERE {exists} > 0
  UNION ALL {missing}
)
SELECT row_number() OVER (ORDER BY year, section, {key} ASC NULLS FIRST)::INTEGER AS line_no, line FROM lines"""


YEARLY_BRAND_LINES_SQL = _yearly_lines(YEARLY_BRAND_REPORT_SQL, REPORT_TYPE, coded=False)
YEARLY_BRAND_LINES_AS_CODED_SQL = _yearly_lines(YEARLY_BRAND_REPORT_AS_CODED_SQL, REPORT_TYPE, coded=True)
