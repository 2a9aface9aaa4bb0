"""Reports rendered as numbered text lines for a text sink.

Lines are built from the aggregated report rows (segments, or brands × years),
never from the sales themselves, and are numbered in many partitions at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docledger.functions.columns import padded, padded_whole, plain_text
from docledger.operators.numbering import numbered

# Fixed texts of the printed reports: titles, headers, footers and status lines.
MONTHLY_TITLE = "Informe para {month}-{year}:"
MONTHLY_HEADER = ("Totalpesos", 12, "Estrato", 10, "Genero")
YEARLY_TITLE = "Informe para {type} por año y marca:"
YEARLY_HEADER = ("MARCA", 30, "TOTALPESOS", 10)
YEARLY_GAP = " " * 18
YEARLY_FOOTER = "Total de los productos no registrados en la tabla producto:  "
NO_SUCH_TYPE = "No existe"
TYPE_EXISTS = "El tipo de producto existe"


def _numbered(lines: DataFrame, keys: list[Column]) -> DataFrame:
    placed = numbered(lines, keys, "line_no")
    return placed.select(F.col("line_no").cast("int"), "line")


def monthly_segment_lines(report: DataFrame, month: int, year: int) -> DataFrame:
    """``line_no, line``: title, header, then one line per report row, largest first."""
    spark = report.sparkSession
    title, w1, est, w2, gen = MONTHLY_HEADER
    fixed = spark.createDataFrame(
        [
            (0, MONTHLY_TITLE.format(month=month, year=year)),
            (1, title.ljust(w1) + est.ljust(w2) + gen),
        ],
        "section int, line string",
    ).select(
        "section",
        F.lit(None).cast("bigint").alias("totalpesos"),
        F.lit(None).cast("string").alias("estrato"),
        F.lit(None).cast("string").alias("genero"),
        "line",
    )
    rows = report.select(
        F.lit(2).alias("section"),
        "totalpesos",
        "estrato",
        "genero",
        F.concat(padded_whole(F.col("totalpesos"), w1), padded(F.col("estrato"), w2), plain_text(F.col("genero"))).alias("line"),
    )
    return _numbered(
        fixed.unionByName(rows),
        [
            F.col("section"),
            F.col("totalpesos").desc_nulls_first(),
            F.col("estrato").asc_nulls_first(),
            F.col("genero").asc_nulls_first(),
        ],
    )


def _gated(df: DataFrame, gate: DataFrame, present: bool) -> DataFrame:
    """Keep ``df`` only when ``gate`` has (or, with ``present=False``, lacks) a row."""
    g = gate.select(F.lit(1).alias("_g")).limit(1)
    return df.withColumn("_g", F.lit(1)).join(g, "_g", "left_semi" if present else "left_anti").drop("_g")


def yearly_brand_lines(
    report: DataFrame,
    product_type: str,
    existing: DataFrame,
    products: DataFrame,
    semantics: str = "spec",
) -> DataFrame:
    """``line_no, line`` of the yearly type report, or the single line ``No existe``.

    ``existing`` holds a row when the type exists; ``products`` are the parsed
    products. ``as_coded`` orders rows per product, appends the status line, and
    prints one empty line when there are no products at all.
    """
    spark = report.sparkSession
    coded = semantics == "as_coded"
    marca_h, w1, total_h, w2 = YEARLY_HEADER
    cols = ["year", "section", "k_text", "k_num", "line"]

    def shaped(df: DataFrame) -> DataFrame:
        return df.select(*cols)

    years = report.select("year").distinct()
    year_lines = years.select(
        "year", F.lit(1).alias("section"), F.lit(None).cast("string").alias("k_text"),
        F.lit(None).cast("bigint").alias("k_num"), F.col("year").cast("string").alias("line"),
    )
    headers = years.select(
        "year", F.lit(2).alias("section"), F.lit(None).cast("string").alias("k_text"),
        F.lit(None).cast("bigint").alias("k_num"), F.lit(marca_h.ljust(w1) + total_h.ljust(w2)).alias("line"),
    )
    brand = report.where("registered").select(
        "year",
        F.lit(3).alias("section"),
        F.col("marca").alias("k_text"),
        F.col("codproducto").alias("k_num"),
        F.concat(plain_text(F.col("marca")), F.lit(YEARLY_GAP), plain_text(F.col("totalpesos"))).alias("line"),
    )
    footers = report.where(~F.col("registered")).select(
        "year", F.lit(4).alias("section"), F.lit(None).cast("string").alias("k_text"),
        F.lit(None).cast("bigint").alias("k_num"),
        F.concat(F.lit(YEARLY_FOOTER), plain_text(F.col("totalpesos"))).alias("line"),
    )
    fixed = spark.createDataFrame(
        [(-1, 0, YEARLY_TITLE.format(type=product_type)), (10**6, 5, TYPE_EXISTS)],
        "year int, section int, line string",
    ).select(
        "year", "section", F.lit(None).cast("string").alias("k_text"),
        F.lit(None).cast("bigint").alias("k_num"), "line",
    )
    if not coded:
        fixed = fixed.where(F.col("section") == 0)
    body = shaped(fixed).unionByName(shaped(year_lines)).unionByName(shaped(headers))
    body = body.unionByName(shaped(brand)).unionByName(shaped(footers))
    body = _gated(body, existing, present=True)
    missing = spark.createDataFrame([(0, 0, NO_SUCH_TYPE)], "year int, section int, line string").select(
        "year", "section", F.lit(None).cast("string").alias("k_text"),
        F.lit(None).cast("bigint").alias("k_num"), "line",
    )
    missing = _gated(missing, existing, present=False)
    if coded:
        missing = _gated(missing, products, present=True)
        empty = spark.createDataFrame([(0, 0, "")], "year int, section int, line string").select(
            "year", "section", F.lit(None).cast("string").alias("k_text"),
            F.lit(None).cast("bigint").alias("k_num"), "line",
        )
        missing = missing.unionByName(_gated(empty, products, present=False))
    order = [F.col("year"), F.col("section")]
    order += [F.col("k_num").asc_nulls_first()] if coded else [F.col("k_text").asc_nulls_first()]
    return _numbered(body.unionByName(missing), order)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the lines as text files under ``path``, in order from the first file to the last."""
    lines.orderBy("line_no").select("line").write.mode("errorifexists").text(path)
