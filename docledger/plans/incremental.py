"""Incremental jobs: each run takes only the rows that earlier runs did not.

All use Structured Streaming with an ``availableNow`` trigger as an incremental
batch: the checkpoint records which input files are done, and a run processes
what arrived since, then stops. A run stopped midway is simply started again.

* Shredding appends through the Parquet file sink, which commits each batch in
  its own log, so a replayed batch never duplicates items.
* The stored monthly totals are merged per batch into a new version
  (``totals/v=<batch>``) from the previous committed one, and the batch is
  committed last; a replayed batch recomputes the same version from the same
  start, so no sale is merged twice.
* The stored product dimension is published in versions. Merging a batch of
  products a second time changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docledger import schemas
from docledger.operators import lookups, sales
from docledger.sources import documents, tables
from docledger.sources.versions import Versions
from docledger.streaming import sales as stream_sales

KEYS = ["year", "month", "estrato", "genero"]


def incremental_ingest_sales(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Shred the new ``venta`` rows into ``state/sales``; return the whole item table."""
    return stream_sales.stream_ingest_sales(spark, source, state)


def _segment_totals(parsed_sales: DataFrame, clients_dim: DataFrame) -> DataFrame:
    month_sales = sales.with_sale_totals(sales.dated(parsed_sales))
    per_client = month_sales.groupBy("year", "month", "codcliente").agg(
        F.sum("totalpesos").alias("totalpesos")
    )
    labelled = lookups.lookup_clients(per_client, clients_dim)
    return labelled.groupBy(*KEYS).agg(F.sum("totalpesos").alias("totalpesos"))


class MonthlyTotals:
    """Stored revenue per month, stratum and gender, merged batch by batch."""

    def __init__(self, spark: SparkSession, state: str, clients_dim: DataFrame):
        self.spark = spark
        self.state = state.rstrip("/")
        self.clients_dim = clients_dim

    def _version(self, v: int) -> str:
        return f"{self.state}/totals/v={v}"

    def _latest(self, below: int | None = None) -> int | None:
        if not tables.exists(self.spark, f"{self.state}/commits"):
            return None
        done = self.spark.read.parquet(f"{self.state}/commits")
        if below is not None:
            done = done.where(F.col("version") < below)
        return done.agg(F.max("version")).first()[0]

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = _segment_totals(documents.parse_sales(batch), self.clients_dim)
        prev = self._latest(below=batch_id)
        if prev is None:
            merged = incoming
        else:
            stored = self.spark.read.parquet(self._version(prev))
            merged = sales.merge_totals(stored, incoming, KEYS)
        merged.write.mode("overwrite").parquet(self._version(batch_id))
        self.spark.range(1).select(F.lit(batch_id).alias("version")).write.mode("overwrite").parquet(
            f"{self.state}/commits/version={batch_id}"
        )

    def run(self, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
        query = (
            stream_sales.read_stream(self.spark, source, max_files_per_trigger)
            .writeStream.foreachBatch(self.merge_batch)
            .option("checkpointLocation", f"{self.state}/checkpoints/merge")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.current()

    def current(self) -> DataFrame:
        last = self._latest()
        if last is None:
            return self.spark.createDataFrame(
                [], "year int, month int, estrato string, genero string, totalpesos bigint"
            )
        return self.spark.read.parquet(self._version(last)).select(*KEYS, "totalpesos")


def monthly_segment_totals_incremental(
    spark: SparkSession,
    source: str,
    clients_dim: DataFrame,
    state: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge the sales that arrived since the last run into the stored totals."""
    return MonthlyTotals(spark, state, clients_dim).run(source, max_files_per_trigger)


PRODUCTS = "codproducto bigint, id bigint, marca string, tipo string"


def stored_product_dimension(spark: SparkSession, source: str, state: str) -> DataFrame:
    """One product per code (lowest id wins), kept in ``state``; only new product documents are parsed."""
    done = Versions(spark, f"{state}/products")

    def merge(batch: DataFrame, _: int) -> None:
        rows, last = documents.parsed_products(batch), done.last()
        if last is not None:
            rows = rows.unionByName(done.read(last, "dimension", PRODUCTS))
        done.publish({"dimension": lookups.product_dimension(rows).drop("copies")})

    query = (
        tables.read_stream(spark, source, schemas.PRODUCTO)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{state}/checkpoints/products")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = done.last()
    return spark.createDataFrame([], PRODUCTS) if last is None else done.read(last, "dimension", PRODUCTS)
