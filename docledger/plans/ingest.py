"""Ingest jobs and document audits.

Ingest shreds documents into typed tables and sets aside rows that do not
parse; the typed sale items are partitioned by sale year and month, so the
reports' date filters prune whole folders instead of re-parsing JSON. Audits
list the documents that break the promised shape, one row per failing field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docledger import schemas
from docledger.functions.columns import json_is, json_long, json_text
from docledger.sources import documents, tables


TYPED, QUARANTINE = "typed", "quarantine"


def _status(parsed: Column) -> Column:
    return F.when(parsed, F.lit(TYPED)).otherwise(F.lit(QUARANTINE))


def ingest_documents(shredded: DataFrame, text_col: str, typed_cols: list[str], out: str) -> DataFrame:
    """Write typed rows and unparseable rows in one pass; return the typed table.

    Both land in ``out/documents``, partitioned by ``status``: ``status=typed``
    holds the typed columns, ``status=quarantine`` the row id and its raw text.
    Each document is parsed once, and either folder reads as a table by itself.
    """
    rows = shredded.select(
        *typed_cols,
        F.when(~F.col("parsed"), F.col(text_col)).alias(text_col),
        _status(F.col("parsed")).alias("status"),
    )
    tables.write_table(rows, f"{out}/documents", partition_by=["status"])
    typed = rows.select(*typed_cols).schema
    return tables.read_parquet(rows.sparkSession, f"{out}/documents/status={TYPED}", typed).select(*typed_cols)


ITEM_COLUMNS = [
    "venta_id", "codventa", "codcliente", "sale_date", "pos", "codproducto", "nrounidades", "totalpesos",
]


def ingest_sales(venta: DataFrame, out: str) -> DataFrame:
    """Typed items partitioned by year and month of the sale date, in one pass.

    ``out/sales/status=typed/year=Y/month=M`` holds the items (undated items in
    the null partition); ``out/sales/status=quarantine`` holds unparseable rows
    with their text. The rebalance hint lets adaptive execution split a busy
    month over several tasks and merge quiet ones before the write, so files
    come out large without a sampling pass over the documents.
    """
    parsed = documents.parse_sales(venta)
    exploded = parsed.select(
        "venta_id", "jventa", "parsed", "codventa", "codcliente", "sale_date",
        F.posexplode_outer(F.when(F.col("parsed"), F.col("items"))).alias("pos", "item"),
    ).where(~F.col("parsed") | F.col("pos").isNotNull())
    ok = F.col("parsed")
    rows = exploded.select(
        "venta_id",
        "codventa",
        "codcliente",
        "sale_date",
        F.col("pos").cast("int").alias("pos"),
        json_long(F.col("item.codproducto")).alias("codproducto"),
        json_long(F.col("item.nrounidades")).alias("nrounidades"),
        json_long(F.col("item.totalpesos")).alias("totalpesos"),
        F.when(~ok, F.col("jventa")).alias("jventa"),
        _status(ok).alias("status"),
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
    ).hint("rebalance", "status", "year", "month")
    tables.write_table(rows, f"{out}/sales", partition_by=["status", "year", "month"])
    return ingested_items(venta.sparkSession, out).select(*ITEM_COLUMNS)


def ingested_items(spark, out: str) -> DataFrame:
    """The typed item table an ingest run wrote, with its ``year, month`` partitions."""
    return tables.read_parquet(spark, f"{out}/sales/status={TYPED}", schemas.INGESTED_ITEMS)


def _failures(rows: DataFrame, parsed: Column, checks: dict[str, Column]) -> DataFrame:
    """``id, field`` for every failing check; an unparseable row fails ``document`` only.

    All checks are one array built per row and exploded once, so each document
    is read a single time whatever the number of checks (a null check fails).
    """
    document = F.array(F.struct(F.lit("document").alias("field"), F.lit(False).alias("ok")))
    fields = F.array(
        *[F.struct(F.lit(name).alias("field"), F.coalesce(ok, F.lit(False)).alias("ok")) for name, ok in checks.items()]
    )
    cells = rows.select("id", F.explode(F.when(parsed, fields).otherwise(document)).alias("cell"))
    return cells.where(~F.col("cell.ok")).select("id", F.col("cell.field").alias("field"))


def _with_first(shredded: DataFrame, code: str) -> DataFrame:
    """Add ``_first``: whether no lower-id parsed row carries the same code.

    The least id of each code is found before rows are shuffled, so neither a
    frequent code nor the rows without one gather in one task.
    """
    first = shredded.where("parsed").groupBy(F.col(code).alias("_code")).agg(F.min("id").alias("_least"))
    joined = shredded.join(first, F.col(code) == F.col("_code"), "left")
    return joined.withColumn("_first", F.col("id") <= F.col("_least"))


def check_client_documents(cliente: DataFrame) -> DataFrame:
    """Unparseable documents, repeated codes, non-numeric strata, genders not one a-z letter."""
    shredded = _with_first(documents.shred_clients(cliente), "codcliente")
    return _failures(
        shredded,
        F.col("parsed"),
        {
            "clNro": F.col("_first"),
            "Estrato": F.col("estrato").rlike(r"^0*[1-9][0-9]*\z"),
            "Genero": F.col("genero").rlike(r"^[a-z]\z"),
        },
    )


def check_product_documents(producto: DataFrame) -> DataFrame:
    """Unparseable documents, repeated codes, and missing or empty brand or type."""
    shredded = _with_first(documents.shred_products(producto), "codproducto")
    return _failures(
        shredded,
        F.col("parsed"),
        {
            "plNro": F.col("_first"),
            "Marca": F.col("marca").isNotNull(),
            "Tipoprod": F.col("tipo").isNotNull(),
        },
    )


def _positive_integer(value: Column) -> Column:
    """A JSON integer (not a quoted one) above zero."""
    return json_is(value, "BIGINT") & (json_long(value) > 0)


def check_sale_documents(venta: DataFrame) -> DataFrame:
    """Sale documents that do not parse or break the promised shape.

    A quoted number is a string and fails. Dates must be ``dd-mm-yyyy`` naming a
    real day.
    """
    head, items = F.col("head"), F.col("items")
    fecha = json_text(head["fecha"])
    has_items = F.coalesce(F.size(items) > 0, F.lit(False))

    def every_item(field: str) -> Column:
        each = F.forall(items, lambda it: F.coalesce(_positive_integer(it[field]), F.lit(False)))
        return F.when(has_items, each).otherwise(True)

    return _failures(
        documents.read_sales(venta).withColumnRenamed("venta_id", "id"),
        F.col("parsed"),
        {
            "fecha": fecha.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z") & F.try_to_date(fecha, "dd-MM-yyyy").isNotNull(),
            "codcliente": _positive_integer(head["codcliente"]),
            "items": has_items,
            "codproducto": every_item("codproducto"),
            "nrounidades": every_item("nrounidades"),
            "totalpesos": every_item("totalpesos"),
        },
    )


def repeated_sale_documents(venta: DataFrame) -> DataFrame:
    """Sale codes carried by two or more parsing documents.

    ``ids`` lists their venta ids ascending; ``identical`` says whether all their
    texts are byte-equal (a re-delivery) rather than conflicting: the smallest
    and largest SHA-256 of a code's texts are equal exactly when all of them are.
    So no text is shuffled.
    """
    parsed = documents.parse_sales(venta).where(F.col("parsed") & F.col("codventa").isNotNull())
    digest = F.unhex(F.sha2("jventa", 256))
    return (
        parsed.groupBy("codventa")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("venta_id")).alias("ids"),
            F.min(digest).alias("_tmin"),
            F.max(digest).alias("_tmax"),
        )
        .where(F.col("copies") > 1)
        .select(
            "codventa", "copies", "ids",
            (F.col("_tmin") == F.col("_tmax")).alias("identical"),
        )
    )


def sales_without_redeliveries(venta: DataFrame, out: str) -> DataFrame:
    """Set aside sale documents that were loaded before, so that their revenue counts once.

    A document is a re-delivery if it has a sale code and equals, byte for byte, a
    parsing document with a lower id. Returns one row per document that stays:
    ``venta_id, codventa, copies`` (how often its text came) and ``conflict``
    (another one that stays has the same code).

    Writes ``out/documents`` (what stays, with the columns of ``venta``),
    ``out/removed`` (``id`` and the ``kept_id`` it repeats) and ``out/quarantine``
    (rows that don't parse).
    """
    # Texts are compared by their SHA-256. Documents without a code are never copies, so each stands for itself.
    text = F.when(F.col("codventa").isNotNull(), F.unhex(F.sha2("jventa", 256))).otherwise(F.encode(F.col("venta_id").cast("string"), "UTF-8"))
    read = documents.parse_sales(venta).select("venta_id", "parsed", "codventa", F.when(F.col("parsed"), text).alias("text"))
    read = tables.write_table(read, f"{out}/read")
    parsed = read.where("parsed")
    groups = parsed.groupBy("text").agg(
        F.min("venta_id").alias("kept_id"), F.min("codventa").alias("codventa"), F.count(F.lit(1)).alias("copies")
    )
    repeated = groups.where("copies > 1").select("text", "kept_id")
    removed = parsed.join(repeated, "text").where("venta_id > kept_id").select(F.col("venta_id").alias("id"), "kept_id")
    removed = tables.write_table(removed, f"{out}/removed")
    bad = read.where("not parsed").select(F.col("venta_id").alias("id"))
    tables.write_table(venta.join(bad, "id", "left_semi"), f"{out}/quarantine")
    tables.write_table(venta.join(removed.select("id").unionByName(bad), "id", "left_anti"), f"{out}/documents")
    disputed = groups.where("codventa is not null").groupBy("codventa").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    return groups.join(disputed, "codventa", "left").select(
        F.col("kept_id").alias("venta_id"), "codventa", "copies", F.col("texts").isNotNull().alias("conflict")
    )
