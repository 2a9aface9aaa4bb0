"""Shredding the XML client and product documents and the JSON sale documents.

Each document is parsed once, with a declared schema whose leaves are untyped.
Typing then happens in column expressions (``json_long``, ``day_first_date``), so
``"801"`` and ``801`` are the same client code and a bad field leaves the rest of
its document readable. Rows that are not documents at all are kept with
``parsed = false`` so that ingest jobs can set them aside instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docledger import schemas
from docledger.functions.columns import as_long, blank_to_null, day_first_date, json_long, json_text

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # Element texts are kept exactly as written, surrounding spaces included.
    "ignoreSurroundingSpaces": "false",
    "rowTag": "_documents",
}
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# What may stand beside the root element: white space, comments and processing instructions.
_XML_ASIDE = r"\s*(?:(?:<!--.*?-->|<\?.*?\?>)\s*)*"


def _xml_root_is(text: Column, root: str) -> Column:
    """Whether well-formed elements begin and end with a ``root`` element and nothing else."""
    begins = text.rlike(f"(?s)^{_XML_ASIDE}<{root}[\\s>/]")
    ends = text.rlike(f"(?s)</{root}\\s*>{_XML_ASIDE}$")
    return (begins & ends) | text.rlike(f"(?s)^{_XML_ASIDE}<{root}(?:\\s[^<]*)?/>{_XML_ASIDE}$")


def _shred_xml(
    docs: DataFrame,
    text_col: str,
    root: str,
    schema: T.StructType,
    code_attr: str,
    code_name: str,
    fields: dict[str, str],
) -> DataFrame:
    text = F.col(text_col)
    # The reader ignores what follows an element. So the document is read inside
    # another element, where it must be well-formed to its end and the only child.
    inside = F.concat(F.lit("<_documents>"), F.regexp_replace(text, r"^<\?xml\s[^>]*\?>", ""), F.lit("</_documents>"))
    # A generator stands between the parse and its uses, so the optimizer cannot
    # copy the parse into the filters it pushes down: each document parses once.
    parsed = docs.select(
        "id",
        text_col,
        F.inline(
            F.array(
                F.struct(
                    F.from_xml(inside, schema, XML_OPTIONS).alias("x"),
                    _xml_root_is(text, root).alias("rooted"),
                )
            )
        ),
    )
    x = F.get(F.col("x")[root], F.lit(0))
    code = as_long(x[code_attr])
    ok = F.col("rooted") & F.col("x._corrupt_record").isNull() & (F.size(F.col("x")[root]) == 1) & code.isNotNull()
    return parsed.select(
        "id",
        text_col,
        F.coalesce(ok, F.lit(False)).alias("parsed"),
        F.when(ok, code).alias(code_name),
        *[F.when(ok, blank_to_null(x[src])).alias(dst) for src, dst in fields.items()],
    )


def shred_clients(cliente: DataFrame) -> DataFrame:
    """Client documents to ``id, c, parsed, codcliente, estrato, genero``.

    A row parses when ``c`` is well-formed XML rooted at ``Cliente`` with an
    integer ``clNro``; other elements are ignored and an empty element is null.
    """
    return _shred_xml(
        cliente,
        "c",
        "Cliente",
        schemas.CLIENT_XML,
        "_clNro",
        "codcliente",
        {"Estrato": "estrato", "Genero": "genero"},
    )


def shred_products(producto: DataFrame) -> DataFrame:
    """Product documents to ``id, p, parsed, codproducto, marca, tipo``."""
    return _shred_xml(
        producto,
        "p",
        "Producto",
        schemas.PRODUCT_XML,
        "_plNro",
        "codproducto",
        {"Marca": "marca", "Tipoprod": "tipo"},
    )


def parsed_clients(cliente: DataFrame) -> DataFrame:
    """The typed client rows of the documents that parse (codes may repeat)."""
    return shred_clients(cliente).where("parsed").select(
        "id", "codcliente", "estrato", "genero"
    )


def parsed_products(producto: DataFrame) -> DataFrame:
    """The typed product rows of the documents that parse (codes may repeat)."""
    return shred_products(producto).where("parsed").select(
        "id", "codproducto", "marca", "tipo"
    )


def _sale_object(text: Column, schema: T.ArrayType) -> Column:
    # The reader ignores what follows a value. So the document is read in an
    # array before a closing mark, and must be the only value there.
    return F.from_json(F.concat(F.lit("["), text, F.lit(',{"_last":true}]')), schema, JSON_OPTIONS)


def _loose_items(items: Column) -> Column:
    """Items that are not a plain array of objects: null unless an array, its other elements without fields."""
    fields = schemas.SALE_ITEM_JSON.names
    return F.transform(
        F.try_variant_get(items, "$", "array<variant>"),
        lambda e: F.struct(*(F.try_variant_get(e, f"$.{name}", "variant").alias(name) for name in fields)),
    )


def read_sales(venta: DataFrame) -> DataFrame:
    """Sale documents with their fields as JSON values, before typing.

    Columns: ``venta_id, jventa, parsed, head`` (``codventa, fecha, codcliente``)
    and ``items`` (an array, or null). A row parses when ``jventa`` is one JSON
    object and nothing else.
    """
    # Generators keep the optimizer from copying a parse into each of its uses.
    staged = venta.select(
        F.col("id").alias("venta_id"),
        "jventa",
        F.inline(F.array(F.struct(_sale_object(F.col("jventa"), schemas.SALE_JSON).alias("s")))),
    )
    s = F.get("s", F.lit(0))
    one = (F.size("s") == 2) & F.get("s", F.lit(1))["_last"] & s.isNotNull()
    parsed = F.coalesce(one, F.lit(False))
    # Only objects without a plain array of items are read again.
    loose = F.when(parsed & s["items"].isNull(), _sale_object(F.col("jventa"), schemas.SALE_JSON_LOOSE))
    staged = staged.select("venta_id", "jventa", "s", F.inline(F.array(F.struct(parsed.alias("parsed"), loose.alias("l")))))
    other = F.get("l", F.lit(0))
    head = lambda x: F.struct(*(x[name].alias(name) for name in ("codventa", "fecha", "codcliente")))
    return staged.select(
        "venta_id",
        "jventa",
        "parsed",
        F.when(other.isNotNull(), head(other)).otherwise(head(s)).alias("head"),
        F.when(F.col("parsed"), F.coalesce(s["items"], _loose_items(other["items"]))).alias("items"),
    )


def parse_sales(venta: DataFrame) -> DataFrame:
    """Sale documents to one typed row per ``venta`` row.

    Columns: ``venta_id, jventa, parsed, codventa, codcliente, fecha, sale_date,
    items`` where ``items`` is ``array<struct<codproducto, nrounidades,
    totalpesos>>`` of JSON values (null when absent or not an array; items
    are typed once unnested, by :func:`items_of`) and ``fecha`` is the date text
    as written, null if it is not a string.
    """
    ok, head = F.col("parsed"), F.col("head")
    return read_sales(venta).select(
        "venta_id",
        "jventa",
        "parsed",
        F.when(ok, json_long(head["codventa"])).alias("codventa"),
        F.when(ok, json_long(head["codcliente"])).alias("codcliente"),
        F.when(ok, json_text(head["fecha"])).alias("fecha"),
        F.when(ok, day_first_date(json_text(head["fecha"]))).alias("sale_date"),
        "items",
    )


def parse_sales_dated_in(venta: DataFrame, year: int, month: int | None = None) -> DataFrame:
    """:func:`parse_sales` of only the documents dated in ``year`` (and ``month``).

    Every document is first read for its date alone, which skips building the
    items; only the matching documents, a small share for one month, are then
    read in full. The rows are exactly those of ``parse_sales`` filtered by date.
    """
    head = F.from_json("jventa", schemas.SALE_DATE_JSON)
    dated = venta.select("id", "jventa", F.inline(F.array(F.struct(head.alias("d")))))
    sale_date = day_first_date(F.col("d.fecha"))
    keep = F.year(sale_date) == F.lit(year)
    if month is not None:
        keep = keep & (F.month(sale_date) == F.lit(month))
    return parse_sales(dated.where(keep).select("id", "jventa")).where(F.col("sale_date").isNotNull())


def sale_headers(venta: DataFrame) -> DataFrame:
    """One row per parsing sale: ``venta_id, codventa, codcliente, fecha, sale_date, n_items``."""
    return (
        parse_sales(venta)
        .where("parsed")
        .select(
            "venta_id",
            "codventa",
            "codcliente",
            "fecha",
            "sale_date",
            F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("int").alias("n_items"),
        )
    )


def items_of(sales: DataFrame, *header: str, keep_unparsed: bool = False) -> DataFrame:
    """Unnest parsed sales into one row per item with ``pos`` (0-based).

    A sale without items yields no row; repeated products stay separate rows.
    With ``keep_unparsed`` each row that does not parse stays as well, as one row
    without ``pos``, so that both kinds can be written from one parse.
    """
    if keep_unparsed:
        exploded = sales.select(
            "venta_id", *header, "parsed", F.posexplode_outer("items").alias("pos", "item")
        ).where(~F.col("parsed") | F.col("pos").isNotNull())
    else:
        exploded = sales.where("parsed").select(
            "venta_id", *header, F.posexplode("items").alias("pos", "item")
        )
    return exploded.select(
        "venta_id",
        *header,
        F.col("pos").cast("int").alias("pos"),
        json_long(F.col("item.codproducto")).alias("codproducto"),
        json_long(F.col("item.nrounidades")).alias("nrounidades"),
        json_long(F.col("item.totalpesos")).alias("totalpesos"),
    )


def sale_items(venta: DataFrame) -> DataFrame:
    """One typed row per item of every parsing sale, header fields repeated."""
    return items_of(parse_sales(venta), "codventa", "codcliente", "sale_date").select(
        "venta_id",
        "codventa",
        "codcliente",
        "sale_date",
        "pos",
        "codproducto",
        "nrounidades",
        "totalpesos",
    )


def sale_periods(venta: DataFrame) -> DataFrame:
    """Every parsing sale with its ``sale_date`` and that date's ``year`` and ``month``."""
    return (
        parse_sales(venta)
        .where("parsed")
        .select(
            "venta_id",
            "sale_date",
            F.year("sale_date").alias("year"),
            F.month("sale_date").alias("month"),
        )
    )
