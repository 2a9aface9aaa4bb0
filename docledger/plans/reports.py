"""The two sales reports: monthly revenue by client segment, yearly revenue by brand.

Both are single lazy plans. Sales are summed per client (or per product) before
the lookup join, so the join sees one row per buyer instead of one per item, and
the hot client is folded map-side before any shuffle. Unregistered clients and
products keep their revenue under ``Ausente`` / ``Sin registrar``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docledger.functions.columns import json_long
from docledger.operators import lookups, sales
from docledger.operators.lookups import ABSENT, UNREGISTERED_BRAND
from docledger.sources import documents, tables


def _absent_zero() -> Column:
    """The row ``0 Ausente Ausente``."""
    return F.struct(F.lit(0).cast("bigint").alias("totalpesos"), F.lit(ABSENT).alias("estrato"), F.lit(ABSENT).alias("genero"))


def segment_revenue(
    sales_with_totals: DataFrame, clients_dim: DataFrame, keys: list[str]
) -> DataFrame:
    """Revenue per ``keys`` and client segment, one ``Ausente`` row per key.

    ``sales_with_totals`` are parsed sales carrying ``totalpesos`` and ``keys``.
    The Ausente bucket is seeded with 0 for every key that has a sale, so it is
    present even when every client is registered; no count on the driver.
    """
    per_client = sales_with_totals.groupBy(*keys, "codcliente").agg(
        F.sum("totalpesos").alias("totalpesos")
    )
    labelled = lookups.lookup_clients(per_client, clients_dim).select(
        *keys, "totalpesos", "estrato", "genero"
    )
    if keys:
        # Every client's row also brings its key a zero, so the sales are read once.
        rows = labelled.select(*keys, F.inline(F.array(F.struct("totalpesos", "estrato", "genero"), _absent_zero())))
    else:
        rows = labelled.unionByName(labelled.sparkSession.range(1).select(F.inline(F.array(_absent_zero()))))
    return rows.groupBy(*keys, "estrato", "genero").agg(F.sum("totalpesos").alias("totalpesos"))


def monthly_segment_report(
    parsed_sales: DataFrame, clients_dim: DataFrame, month: int, year: int
) -> DataFrame:
    """``totalpesos, estrato, genero`` of one month, largest first.

    Segments without sales are left out; ``0 Ausente Ausente`` is always there,
    even for an impossible month.
    """
    month_sales = sales.with_sale_totals(
        parsed_sales.where(
            F.col("parsed")
            & (F.month("sale_date") == F.lit(month))
            & (F.year("sale_date") == F.lit(year))
        )
    )
    return (
        segment_revenue(month_sales, clients_dim, [])
        .select("totalpesos", "estrato", "genero")
        .orderBy(F.desc("totalpesos"), "estrato", "genero")
    )


def monthly_segment_report_all(parsed_sales: DataFrame, clients_dim: DataFrame) -> DataFrame:
    """The monthly report for every (year, month) with a dated sale, in one job."""
    month_sales = sales.with_sale_totals(sales.dated(parsed_sales))
    return segment_revenue(month_sales, clients_dim, ["year", "month"]).select(
        "year", "month", "totalpesos", "estrato", "genero"
    )


def revenue_by_segment(parsed_sales: DataFrame, clients_dim: DataFrame) -> DataFrame:
    """Revenue over all parsing sales, of any date, by stratum and gender."""
    all_sales = sales.with_sale_totals(parsed_sales.where("parsed"))
    return segment_revenue(all_sales, clients_dim, []).select(
        "totalpesos", "estrato", "genero"
    )


def monthly_segment_revenue(parsed_sales: DataFrame, clients_dim: DataFrame) -> DataFrame:
    """``year, month, estrato, genero, totalpesos`` with no zero rows added."""
    month_sales = sales.with_sale_totals(sales.dated(parsed_sales))
    per_client = month_sales.groupBy("year", "month", "codcliente").agg(
        F.sum("totalpesos").alias("totalpesos")
    )
    return sales.segment_totals(
        lookups.lookup_clients(per_client, clients_dim), ["year", "month"]
    ).select("year", "month", "estrato", "genero", "totalpesos")


def product_years(parsed_sales: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Revenue per year and product code, with the product's ``registered, marca, tipo``.

    Items are summed before the lookup, so the join takes one row per year and
    code, however often a product sells. ``sold`` is false on the row that a year
    has for its sales without items; thus every year with a dated sale is there,
    from a single pass over the documents.
    """
    exploded = sales.dated(parsed_sales).select("year", F.posexplode_outer("items").alias("pos", "item"))
    rows = exploded.select(
        "year",
        F.col("pos").isNotNull().alias("sold"),
        json_long(F.col("item.codproducto")).alias("codproducto"),
        json_long(F.col("item.totalpesos")).alias("totalpesos"),
    )
    sums = rows.groupBy("year", "sold", "codproducto").agg(F.sum("totalpesos").alias("totalpesos"))
    return lookups.lookup_products(sums, products_dim)


def yearly_brand_report(
    parsed_sales: DataFrame,
    products: DataFrame,
    product_type: str,
    semantics: str = "spec",
) -> DataFrame:
    """``year, marca, codproducto, totalpesos, registered`` for one product type.

    ``spec`` gives one total per brand; ``as_coded`` one per product. Every year
    with a dated sale gets an unregistered row (0 if none). A type that no parsed
    product has gives no rows at all: the whole output is gated by a semi join on
    the existing types, never by a check that collects rows.
    """
    rows = product_years(parsed_sales, lookups.product_dimension(products))
    return _brand_report(rows, products, product_type, per_product=semantics == "as_coded")


def brand_report_from_items(items: DataFrame, products_dim: DataFrame, product_type: str, years: list[int] | None = None) -> DataFrame:
    """The yearly brand report over the stored item table, for all years or those listed.

    ``items`` is partitioned by ``year``, so only the folders of the listed years are
    read. A year whose sales have no items has no rows here.
    """
    dated = items.where(F.col("year").isNotNull() if years is None else F.col("year").isin(sorted(set(years))))
    sums = dated.groupBy("year", "codproducto").agg(F.sum("totalpesos").alias("totalpesos"))
    rows = lookups.lookup_products(sums.withColumn("sold", F.lit(True)), products_dim)
    return _brand_report(rows, products_dim, product_type)


def _brand_report(rows: DataFrame, products: DataFrame, product_type: str, per_product: bool = False) -> DataFrame:
    """The report from revenue per year and product; empty if no row of ``products`` has the type."""
    # One aggregation gives both kinds of row: items of the type group by brand
    # (or product); everything else of the year lands in the unregistered row,
    # adding its amount when it is an unregistered item and 0 otherwise, so
    # every sales year has that row even when nothing was unregistered.
    wanted = F.coalesce(F.col("registered") & (F.col("tipo") == F.lit(product_type)), F.lit(False))
    unregistered_item = ~F.col("registered") & F.col("sold")
    zero = F.lit(0).cast("bigint")
    brand_part = F.struct(
        F.lit(True).alias("registered"),
        F.col("marca").alias("marca"),
        (F.col("codproducto") if per_product else F.lit(None).cast("bigint")).alias("codproducto"),
        F.col("totalpesos").alias("amount"),
    )
    # Every row also reaches its year's unregistered group (with 0 unless it is
    # an unregistered item), so that row exists even when the type sold alone.
    unregistered_part = F.struct(
        F.lit(False).alias("registered"),
        F.lit(UNREGISTERED_BRAND).alias("marca"),
        F.lit(None).cast("bigint").alias("codproducto"),
        F.when(unregistered_item, F.coalesce(F.col("totalpesos"), zero)).otherwise(zero).alias("amount"),
    )
    keyed = rows.select(
        "year",
        F.explode(
            F.when(wanted, F.array(brand_part, unregistered_part)).otherwise(F.array(unregistered_part))
        ).alias("part"),
    ).select("year", "part.*")
    report = keyed.groupBy("year", "registered", "marca", "codproducto").agg(
        F.sum("amount").alias("totalpesos")
    )
    existing = lookups.existing_types([product_type], products)
    gate = existing.select(F.lit(product_type).alias("_t")).distinct()
    return (
        report.withColumn("_t", F.lit(product_type))
        .join(gate, "_t", "left_semi")
        .select("year", "marca", "codproducto", "totalpesos", "registered")
        .orderBy("year", F.desc("registered"), "marca", "codproducto")
    )


def yearly_brand_report_all_types(parsed_sales: DataFrame, products: DataFrame) -> DataFrame:
    """The brand report for every non-null type of the parsed products, tagged ``tipo``.

    One aggregation over the sales yields the brand rows of every type and, in
    its ``(year, null, null)`` groups, each year's unregistered total; both
    branches derive from that aggregation.
    """
    rows = product_years(parsed_sales, lookups.product_dimension(products))
    brand = F.coalesce(F.col("registered") & F.col("tipo").isNotNull(), F.lit(False))
    unregistered_item = ~F.col("registered") & F.col("sold")
    zero = F.lit(0).cast("bigint")
    brand_part = F.struct(
        F.lit(True).alias("registered"),
        F.col("tipo").alias("tipo"),
        F.col("marca").alias("marca"),
        F.col("totalpesos").alias("amount"),
    )
    # Every row also reaches its year's unregistered group, so each sales year
    # has that group even when every item of the year is registered.
    unregistered_part = F.struct(
        F.lit(False).alias("registered"),
        F.lit(None).cast("string").alias("tipo"),
        F.lit(None).cast("string").alias("marca"),
        F.when(unregistered_item, F.coalesce(F.col("totalpesos"), zero)).otherwise(zero).alias("amount"),
    )
    totals = (
        rows.select(
            "year",
            F.explode(
                F.when(brand, F.array(brand_part, unregistered_part)).otherwise(F.array(unregistered_part))
            ).alias("part"),
        )
        .select("year", "part.*")
        .groupBy("year", "registered", "tipo", "marca")
        .agg(F.sum("amount").alias("totalpesos"))
    )
    # The sums are small and used twice; stored, they spare a second read of the sales.
    tables.shared_dir(totals.sparkSession)
    totals = totals.checkpoint()
    brand_rows = totals.where("registered").select(
        "tipo", "year", "marca", F.lit(None).cast("bigint").alias("codproducto"), "totalpesos", "registered"
    )
    types = products.where(F.col("tipo").isNotNull()).select("tipo").distinct()
    # Every existing type reports every sales year. The year side is bounded by
    # the calendar span of the data (tens of rows) and is broadcast.
    per_year = totals.where(~F.col("registered")).select("year", "totalpesos").withColumn("_k", F.lit(1))
    unreg_rows = (
        types.withColumn("_k", F.lit(1))
        .join(F.broadcast(per_year), "_k")
        .select(
            "tipo",
            "year",
            F.lit(UNREGISTERED_BRAND).alias("marca"),
            F.lit(None).cast("bigint").alias("codproducto"),
            "totalpesos",
            F.lit(False).alias("registered"),
        )
    )
    return brand_rows.unionByName(unreg_rows)


def monthly_segment_report_from_items(
    items: DataFrame, clients_dim: DataFrame, month: int, year: int
) -> DataFrame:
    """The monthly report over the typed item table written by ingest.

    ``items`` is partitioned by ``year`` and ``month``, so the filter prunes to
    one folder and no document is parsed. Summing items per client equals
    summing sale totals, except that a sale without items contributes no row.
    """
    month_items = items.where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))
    return (
        segment_revenue(month_items.select("codcliente", "totalpesos"), clients_dim, [])
        .select("totalpesos", "estrato", "genero")
        .orderBy(F.desc("totalpesos"), "estrato", "genero")
    )


MART_KEYS = ["year", "month", "client_registered", "estrato", "genero", "product_registered", "tipo", "marca"]


def sales_mart(parsed_sales: DataFrame, clients_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Items sold by month, client segment, product type and brand: their number, units and revenue.

    Undated sales are left out. Items are summed before each lookup: by client and
    product first, then by client and brand, so neither join sees single items.
    """

    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("n_items", "nrounidades", "totalpesos")))

    items = documents.items_of(sales.dated(parsed_sales), "year", "month", "codcliente").withColumn("n_items", F.lit(1).cast("bigint"))
    bought = lookups.lookup_products(summed(items, "year", "month", "codcliente", "codproducto"), products_dim)
    product = ["product_registered", "tipo", "marca"]
    bought = summed(bought.withColumnRenamed("registered", "product_registered"), "year", "month", "codcliente", *product)
    buyers = lookups.lookup_clients(bought, clients_dim).withColumnRenamed("registered", "client_registered")
    return summed(buyers, *MART_KEYS)


def segment_restatements(parsed_sales: DataFrame, clients_dim: DataFrame, known_until: int) -> DataFrame:
    """Monthly segment totals with the clients known then and now: ``published`` and ``corrected``.

    Clients whose row in the dimension has an ``id`` up to ``known_until`` were known
    when the totals were published; the others counted as unregistered then. A
    code's lowest row wins, so later rows change no client that was known.
    """
    month_sales = sales.with_sale_totals(sales.dated(parsed_sales))
    per_client = month_sales.groupBy("year", "month", "codcliente").agg(F.sum("totalpesos").alias("totalpesos"))
    now = lookups.lookup_clients(per_client, clients_dim)
    known = clients_dim.where(F.col("id") <= known_until).select("codcliente", F.lit(True).alias("known"))
    amount, none = F.coalesce("totalpesos", F.lit(0).cast("bigint")), F.lit(0).cast("bigint")

    def label(name: str) -> Column:
        return F.when(F.col("known"), F.col(name)).otherwise(F.lit(ABSENT)).alias(name)

    before = F.struct(label("estrato"), label("genero"), amount.alias("published"), none.alias("corrected"))
    after = F.struct("estrato", "genero", none.alias("published"), amount.alias("corrected"))
    return (
        now.join(known, "codcliente", "left")
        .select("year", "month", F.inline(F.array(before, after)))
        .groupBy("year", "month", "estrato", "genero")
        .agg(F.sum("published").alias("published"), F.sum("corrected").alias("corrected"))
    )
