"""Sale documents as a stream: continuous shredding and running segment revenue.

Both queries read ``venta`` with a declared schema from a folder (or file) that
grows by appends, and keep their progress in a checkpoint folder, so a stopped
query resumes where it left off. File sinks commit each micro-batch through the
sink's own log, so a replayed batch never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docledger import schemas
from docledger.operators import lookups, sales
from docledger.plans import ingest
from docledger.sources import documents, tables

ITEM_COLUMNS = [
    "venta_id", "codventa", "codcliente", "sale_date", "pos", "codproducto", "nrounidades", "totalpesos",
]


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``venta`` table as a stream of appended Parquet files."""
    return tables.read_stream(spark, source, schemas.VENTA, max_files_per_trigger)


def stream_ingest_sales(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Shred arriving sale documents into ``out/sales``, parsing each of them once.

    ``status=typed`` holds the items, partitioned by year and month, and
    ``status=quarantine`` the unparseable rows with their text. Runs until the input
    present at start is processed (``availableNow``) and returns the item table.
    """
    parsed = documents.parse_sales(read_stream(spark, source, max_files_per_trigger))
    marked = parsed.withColumns({
        "jventa": F.when(~F.col("parsed"), F.col("jventa")),
        "status": F.when(F.col("parsed"), F.lit(ingest.TYPED)).otherwise(F.lit(ingest.QUARANTINE)),
    })
    rows = documents.items_of(marked, "codventa", "codcliente", "sale_date", "jventa", "status", keep_unparsed=True)
    query = (
        rows.select(*ITEM_COLUMNS, "jventa", "status", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .writeStream.format("parquet")
        .partitionBy("status", "year", "month")
        .option("path", f"{out}/sales")
        .option("checkpointLocation", f"{out}/checkpoints/sales")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_items(spark, out).select(*ITEM_COLUMNS)


def _stored_sales(spark: SparkSession, out: str, status: str) -> DataFrame:
    schema = T.StructType([*schemas.INGESTED_ITEMS, T.StructField("status", T.StringType())])
    return tables.read_parquet(spark, f"{out}/sales", schema).where(F.col("status") == status)


def stored_items(spark: SparkSession, out: str) -> DataFrame:
    """The item table that :func:`stream_ingest_sales` keeps in ``out``, with its ``year, month`` partitions."""
    return _stored_sales(spark, out, ingest.TYPED).drop("jventa", "status")


def quarantined_sales(spark: SparkSession, out: str) -> DataFrame:
    """The rows that :func:`stream_ingest_sales` could not parse, as ``id, jventa``."""
    return _stored_sales(spark, out, ingest.QUARANTINE).select(F.col("venta_id").alias("id"), "jventa")


def stream_monthly_segment_revenue(
    spark: SparkSession,
    source: str,
    clients_dim: DataFrame,
    out: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running revenue per month, stratum and gender over arriving sales.

    Each sale is looked up in the static client dimension (a stream-static left
    join) and summed into keyed streaming state; after every micro-batch the
    complete totals replace ``out/totals``, which is idempotent on replay.
    """
    stream = sales.with_sale_totals(sales.dated(documents.parse_sales(read_stream(spark, source, max_files_per_trigger))))
    labelled = lookups.lookup_clients(stream.select("year", "month", "codcliente", "totalpesos"), clients_dim)
    totals = labelled.groupBy("year", "month", "estrato", "genero").agg(
        F.sum("totalpesos").alias("totalpesos")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/totals")

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out}/checkpoints/totals")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables.read_parquet(spark, f"{out}/totals", totals.schema).select("year", "month", "totalpesos", "estrato", "genero")
