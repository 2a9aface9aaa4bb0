"""Declared schemas of the stored tables and of the documents inside them.

Nothing is inferred: every read names its schema, so a stray document can never
change a column's type. Document leaves are read as text and typed by column
expressions afterwards, which lets a quoted number count as that number and keeps
one bad field from spoiling the rest of its document.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLIENTE = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("c", T.StringType())]
)
PRODUCTO = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("p", T.StringType())]
)
VENTA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("jventa", T.StringType())]
)
CASAMATRIZ = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("capitalp", T.LongType())]
)
CASAHIJA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("capitalh", T.LongType()),
        T.StructField("casapadre", T.LongType()),
    ]
)
CAMBIOS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("new_capital", T.LongType()),
        T.StructField("new_parent_id", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

TABLES = {
    "cliente": CLIENTE,
    "producto": PRODUCTO,
    "venta": VENTA,
    "casamatriz": CASAMATRIZ,
    "casahija": CASAHIJA,
    "cambios": CAMBIOS,
    "cambios_concentrados": CAMBIOS,
}



def _documents_xml(root: str, code: str, *fields: str) -> T.StructType:
    leaves = [T.StructField(name, T.StringType()) for name in (code, *fields)]
    return T.StructType(
        [T.StructField(root, T.ArrayType(T.StructType(leaves))), T.StructField("_corrupt_record", T.StringType())]
    )


# Client document: <Cliente clNro="N"><Estrato>s</Estrato><Genero>g</Genero></Cliente>.
CLIENT_XML = _documents_xml("Cliente", "_clNro", "Estrato", "Genero")
# Product document: <Producto plNro="N"><Marca>b</Marca><Tipoprod>t</Tipoprod></Producto>.
PRODUCT_XML = _documents_xml("Producto", "_plNro", "Marca", "Tipoprod")

# Scalars are read as variants, which keep a quoted number apart from a number.
SALE_ITEM_JSON = T.StructType(
    [
        T.StructField("codproducto", T.VariantType()),
        T.StructField("nrounidades", T.VariantType()),
        T.StructField("totalpesos", T.VariantType()),
    ]
)


def sale_json(items: T.DataType) -> T.ArrayType:
    """A sale document followed by the closing mark ``{"_last": true}``, as an array."""
    return T.ArrayType(
        T.StructType(
            [
                T.StructField("codventa", T.VariantType()),
                T.StructField("fecha", T.VariantType()),
                T.StructField("codcliente", T.VariantType()),
                T.StructField("items", items),
                T.StructField("_last", T.BooleanType()),
            ]
        )
    )


# Nested items, the common, well-shaped case; and items of any other shape.
SALE_JSON = sale_json(T.ArrayType(SALE_ITEM_JSON))
SALE_JSON_LOOSE = sale_json(T.VariantType())

# Only the date of a sale document, for narrowing documents before a full read.
SALE_DATE_JSON = T.StructType([T.StructField("fecha", T.StringType())])

# The ingested item table: typed items, the raw text of quarantined rows, and
# the year/month partition columns.
INGESTED_ITEMS = T.StructType(
    [
        T.StructField("venta_id", T.LongType()),
        T.StructField("codventa", T.LongType()),
        T.StructField("codcliente", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("codproducto", T.LongType()),
        T.StructField("nrounidades", T.LongType()),
        T.StructField("totalpesos", T.LongType()),
        T.StructField("jventa", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)
