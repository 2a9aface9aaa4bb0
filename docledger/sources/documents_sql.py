"""Reference SQL (DuckDB) for the parsed documents, as CTE fragments.

The tests compute each job's expected output with DuckDB from the raw tables,
registered as views under their own names, and compare it with the Spark job.
DuckDB has no XML functions, so client and product documents are read with
regular expressions: a document parses when it is rooted at the expected
element, ends by closing it, has no bare ``&`` and an integer code attribute.
Sale documents use DuckDB's JSON functions; a quoted number counts only when it
is a string of decimal digits.
"""

from __future__ import annotations


def _xml_element(col: str, element: str) -> str:
    raw = f"regexp_extract({col}, '<{element}>([^<]*)</{element}>', 1)"
    decoded = raw
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"), ("&amp;", "&")):
        decoded = f"replace({decoded}, '{entity}', '{char}')"
    return f"nullif({decoded}, '')"


def _xml_rows(table: str, col: str, root: str, attr: str, code: str, fields: dict[str, str]) -> str:
    root_tag = f"regexp_extract({col}, '<{root}\\s[^>]*>', 0)"
    attr_text = (
        f"coalesce(nullif(regexp_extract({root_tag}, '{attr}\\s*=\\s*\"([^\"]*)\"', 1), ''), "
        f"regexp_extract({root_tag}, '{attr}\\s*=\\s*''([^'']*)''', 1))"
    )
    well_formed = (
        f"regexp_matches({col}, '^\\s*(<\\?xml[^>]*\\?>\\s*)?<{root}[\\s>/]') "
        f"AND regexp_matches({col}, '(</{root}\\s*>|/>)\\s*$') "
        f"AND NOT regexp_matches(regexp_replace({col}, "
        f"'&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);', '', 'g'), '&')"
    )
    cols = ",\n      ".join(f"{_xml_element(col, src)} AS {dst}" for src, dst in fields.items())
    return f"""
  SELECT id, {code}, {", ".join(fields.values())}, parsed FROM (
    SELECT id,
      CASE WHEN regexp_full_match({attr_text}, '-?[0-9]+') THEN TRY_CAST({attr_text} AS BIGINT) END AS {code},
      {cols},
      {well_formed} AS wf
    FROM {table}
  ) t0, LATERAL (SELECT coalesce(wf AND {code} IS NOT NULL, false) AS parsed) t1"""


#: ``client_rows(id, codcliente, estrato, genero, parsed)`` for every cliente row.
CLIENT_ROWS = _xml_rows(
    "cliente", "c", "Cliente", "clNro", "codcliente", {"Estrato": "estrato", "Genero": "genero"}
)
#: ``product_rows(id, codproducto, marca, tipo, parsed)`` for every producto row.
PRODUCT_ROWS = _xml_rows(
    "producto", "p", "Producto", "plNro", "codproducto", {"Marca": "marca", "Tipoprod": "tipo"}
)


def json_integer(doc: str, path: str) -> str:
    """A JSON integer, or a string of decimal digits, as BIGINT; else NULL."""
    t = f"json_type({doc}, '{path}')"
    s = f"json_extract_string({doc}, '{path}')"
    return (
        f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS BIGINT) "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"
    )


def day_first_date(text: str) -> str:
    """A ``d-m-yyyy`` date (one or two digit day and month) as DATE; else NULL."""
    d = f"TRY_CAST(split_part({text}, '-', 1) AS INTEGER)"
    m = f"TRY_CAST(split_part({text}, '-', 2) AS INTEGER)"
    y = f"TRY_CAST(split_part({text}, '-', 3) AS INTEGER)"
    valid = (
        f"regexp_full_match({text}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND {m} BETWEEN 1 AND 12 "
        f"AND {y} >= 1 AND {d} BETWEEN 1 AND day(last_day(make_date({y}, {m}, 1)))"
    )
    return f"(CASE WHEN {valid} THEN make_date({y}, {m}, {d}) END)"


#: ``sale_rows(venta_id, jventa, j, parsed, codventa, codcliente, fecha, sale_date, n_items)``.
SALE_ROWS = f"""
  SELECT venta_id, jventa, j, parsed,
    {json_integer('j', '$.codventa')} AS codventa,
    {json_integer('j', '$.codcliente')} AS codcliente,
    fecha,
    CASE WHEN fecha IS NOT NULL THEN {day_first_date('fecha')} END AS sale_date,
    CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_array_length(j, '$.items') ELSE 0 END::INTEGER AS n_items
  FROM (
    SELECT venta_id, jventa, j, parsed,
      CASE WHEN json_type(j, '$.fecha') = 'VARCHAR' THEN json_extract_string(j, '$.fecha') END AS fecha
    FROM (
      SELECT id AS venta_id, jventa,
        CASE WHEN json_valid(jventa) THEN
          CASE WHEN json_type(jventa) = 'OBJECT' THEN jventa::JSON END END AS j,
        CASE WHEN json_valid(jventa) THEN json_type(jventa) = 'OBJECT' ELSE false END AS parsed
      FROM venta
    ) v0
  ) v1"""

#: ``item_rows(venta_id, codventa, codcliente, sale_date, pos, codproducto, nrounidades, totalpesos)``
#: over the parsing ``sale_rows``; needs ``sale_rows`` defined before it.
ITEM_ROWS = f"""
  SELECT venta_id, codventa, codcliente, sale_date, pos::INTEGER AS pos,
    {json_integer('e', '$.codproducto')} AS codproducto,
    {json_integer('e', '$.nrounidades')} AS nrounidades,
    {json_integer('e', '$.totalpesos')} AS totalpesos
  FROM (
    SELECT s.*, i.pos, json_extract(s.j, '$.items[' || i.pos || ']') AS e
    FROM sale_rows s, LATERAL (SELECT unnest(range(s.n_items::BIGINT)) AS pos) i
    WHERE s.parsed
  ) x"""

#: ``client_dim(codcliente, id, estrato, genero, copies)``: lowest id per code.
CLIENT_DIM = """
  SELECT codcliente, min(id) AS id, arg_min(estrato, id) AS estrato,
    arg_min(genero, id) AS genero, count(*) AS copies
  FROM client_rows WHERE parsed GROUP BY codcliente"""

#: ``product_dim(codproducto, id, marca, tipo, copies)``: lowest id per code.
PRODUCT_DIM = """
  SELECT codproducto, min(id) AS id, arg_min(marca, id) AS marca,
    arg_min(tipo, id) AS tipo, count(*) AS copies
  FROM product_rows WHERE parsed GROUP BY codproducto"""


def with_documents(*names: str) -> str:
    """A ``WITH`` clause defining the named fragments (dependencies first)."""
    order = ["client_rows", "product_rows", "sale_rows", "item_rows", "client_dim", "product_dim"]
    needs = {"item_rows": {"sale_rows"}, "client_dim": {"client_rows"}, "product_dim": {"product_rows"}}
    wanted = set(names)
    for name in list(wanted):
        wanted |= needs.get(name, set())
    bodies = {
        "client_rows": CLIENT_ROWS,
        "product_rows": PRODUCT_ROWS,
        "sale_rows": SALE_ROWS,
        "item_rows": ITEM_ROWS,
        "client_dim": CLIENT_DIM,
        "product_dim": PRODUCT_DIM,
    }
    parts = [f"{n} AS ({bodies[n]}\n)" for n in order if n in wanted]
    return "WITH " + ",\n".join(parts)
