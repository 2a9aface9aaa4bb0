"""The change log as a stream: row screening and ordered admission on arrival.

``cambios`` is read as a stream of appended Parquet files, deduplicated by
``seq`` in checkpointed state (a repeated delivery counts once, whenever it
arrives). Balances never expire, so no watermark drops anything.

Admission runs each micro-batch through the same ordered fold as the batch job
(:func:`docledger.operators.admission.admit`), starting from the snapshot the
previous micro-batch left. That snapshot is a stored base plus the verdicts since:
a batch writes its own changes, not the tables they change, and every so many
batches a new base is written. A batch is committed last. So one that is replayed
after a stop starts from the same state and overwrites its own outputs: nothing is
applied twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from docledger import schemas
from docledger.operators import admission
from docledger.operators import changes as ch
from docledger.plans import changes as plans
from docledger.sources import tables

LATE = "LATE"
# Batches between two stored bases.
MERGE_EVERY = 20
_VERDICTS = "seq bigint, accepted boolean, reason string"


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``cambios`` as a stream, one row per distinct ``seq``."""
    return tables.read_stream(spark, source, schemas.CAMBIOS, max_files_per_trigger).dropDuplicates(
        ["seq"]
    )


def stream_check_changes(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Screen arriving changes row by row: passing rows to ``out/clean``, failing ones
    with their reason to ``out/quarantine``. Returns the quarantine table."""
    screened = read_stream(spark, source, max_files_per_trigger).withColumn("reason", ch.row_rule_reason())

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            f"{out}/clean/batch_id={batch_id}"
        )
        batch.where(F.col("reason").isNotNull()).select("seq", "reason").write.mode("overwrite").parquet(
            f"{out}/quarantine/batch_id={batch_id}"
        )
        batch.unpersist()

    query = (
        screened.writeStream.foreachBatch(route)
        .option("checkpointLocation", f"{out}/checkpoints/screen")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables.read_parquet(spark, f"{out}/quarantine", "seq bigint, reason string").select("seq", "reason")


class AdmissionStream:
    """Ordered admission of an arriving change log, with its state under ``out``.

    ``out/verdicts/batch_id=<batch>`` holds each batch's verdicts, which are also
    what it changed. ``out/bases/v=<batch>`` holds the parents and children after
    some of the batches; ``v=-1`` is the starting snapshot. ``out/clock`` holds the
    last arrivals after each batch.
    """

    def __init__(self, spark: SparkSession, out: str, merge_every: int = MERGE_EVERY):
        self.spark = spark
        self.out = out.rstrip("/")
        self.merge_every = merge_every

    def _commit(self, version: int, base: int) -> None:
        self.spark.range(1).select(F.lit(version).alias("version"), F.lit(base).alias("base")).write.mode("overwrite").parquet(
            f"{self.out}/commits/version={version}"
        )

    def _last(self, before: int | None = None) -> Row:
        """The last committed batch (of those before one), and the base that it builds on."""
        done = self.spark.read.parquet(f"{self.out}/commits")
        if before is not None:
            done = done.where(F.col("version") < before)
        return done.orderBy(F.desc("version")).select("version", "base").first()

    def _base(self, version: int) -> tuple[DataFrame, DataFrame]:
        return tuple(
            tables.load_table(self.spark, f"{self.out}/bases/v={version}/{name}", schemas.TABLES[name]) for name in ("casamatriz", "casahija")
        )

    def _write_base(self, version: int, parents: DataFrame, children: DataFrame) -> None:
        for name, df in (("casamatriz", parents), ("casahija", children)):
            df.write.mode("overwrite").parquet(f"{self.out}/bases/v={version}/{name}")

    def _since(self, base: int, upto: int) -> DataFrame:
        """Verdicts of the batches after ``base``, up to and with ``upto``, without late changes."""
        if upto == base:
            return self.spark.createDataFrame([], f"{admission.VERDICT_SCHEMA}, batch_id int")
        stored = self.spark.read.schema(f"{admission.VERDICT_SCHEMA}, batch_id int").parquet(f"{self.out}/verdicts")
        return stored.where((F.col("batch_id") > base) & (F.col("batch_id") <= upto) & (F.col("reason").isNull() | (F.col("reason") != LATE)))

    def snapshot(self, last: Row | None = None) -> tuple[DataFrame, DataFrame]:
        """Parents and children as they are after the last committed batch."""
        last = last or self._last()
        parents, children = self._base(last.base)
        if last.version == last.base:
            return parents, children
        return plans.new_snapshot(self._since(last.base, last.version), parents, children, F.struct("batch_id", "seq"))

    def seed(self, parents: DataFrame, children: DataFrame) -> None:
        """Store the starting snapshot once; a resumed stream keeps its own state."""
        if tables.exists(self.spark, f"{self.out}/commits"):
            return
        self._write_base(-1, parents, children)
        self.spark.createDataFrame([], "t_last timestamp_ntz, m_strict bigint, m_last bigint").write.mode(
            "overwrite"
        ).parquet(f"{self.out}/clock/v=-1")
        self._commit(-1, -1)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        last = self._last(before=batch_id)
        parents, children = self.snapshot(last)
        clock = spark.read.parquet(f"{self.out}/clock/v={last.version}")
        rows = batch.select(*schemas.CAMBIOS.fieldNames()).persist()

        # Earlier batches are summed up by their clock: the greatest seq logged
        # before the last arrival time, and the greatest seq at that time.
        earlier = clock.select(
            (F.col("t_last") - F.expr("INTERVAL 1 MICROSECOND")).alias("logged_at"),
            F.col("m_strict").alias("seq"),
        ).unionByName(clock.select(F.col("t_last").alias("logged_at"), F.col("m_last").alias("seq")))
        earlier = earlier.where(F.col("seq").isNotNull())
        arrivals = rows.select("seq", "logged_at").unionByName(earlier)
        flagged = plans.overtaken_by(arrivals).persist()
        late_seqs = (
            flagged.where(F.col("overtaken_by") > F.col("seq"))
            .select("seq")
            .join(rows.select("seq"), "seq", "left_semi")
            .distinct()
            .withColumn("late", F.lit(True))
        )
        # The batch's arrivals, flagged, become a table of their own: admission
        # then reads a plain scan, and each batch's input stays on record.
        arrived = f"{self.out}/arrivals/batch_id={batch_id}"
        rows.join(late_seqs, "seq", "left").withColumn(
            "late", F.coalesce("late", F.lit(False))
        ).write.mode("overwrite").parquet(arrived)
        arrivals_table = spark.read.parquet(arrived)
        fresh = arrivals_table.where(~F.col("late")).drop("late")
        late_seqs = arrivals_table.where("late").select("seq")
        verdicts = admission.admit(fresh, parents, children, only_touched=True)
        late_rows = late_seqs.select("seq", F.lit(False).alias("accepted"), F.lit(LATE).alias("reason"))
        verdicts.unionByName(late_rows, allowMissingColumns=True).write.mode("overwrite").parquet(
            f"{self.out}/verdicts/batch_id={batch_id}"
        )
        # The new clock: last arrival time, the greatest seq logged strictly
        # before it (that time's overtaken_by) and the greatest seq at it.
        new_clock = (
            flagged.groupBy("logged_at")
            .agg(F.max("seq").alias("m"), F.max("overtaken_by").alias("ob"))
            .agg(F.max_by(F.struct("logged_at", "ob", "m"), F.col("logged_at")).alias("c"))
            .select(
                F.col("c.logged_at").alias("t_last"),
                F.col("c.ob").alias("m_strict"),
                F.col("c.m").alias("m_last"),
            )
        )
        new_clock.write.mode("overwrite").parquet(f"{self.out}/clock/v={batch_id}")
        rows.unpersist()
        flagged.unpersist()
        base = last.base
        if batch_id - base >= self.merge_every:
            self._write_base(batch_id, *self.snapshot(Row(version=batch_id, base=base)))
            base = batch_id
        self._commit(batch_id, base)

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        query = (
            read_stream(self.spark, source, max_files_per_trigger)
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.out}/checkpoints/admission")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def verdicts(self) -> DataFrame:
        if not tables.exists(self.spark, f"{self.out}/verdicts"):
            return self.spark.createDataFrame([], _VERDICTS)
        return self.spark.read.parquet(f"{self.out}/verdicts").select("seq", "accepted", "reason")

    def control_totals(self) -> DataFrame:
        """Each parent's child capital and count: the base's totals and what was admitted since."""
        last = self._last()
        return plans.update_control_totals(self._since(last.base, last.version), *self._base(last.base), F.struct("batch_id", "seq"))


def stream_admit_changes(
    spark: SparkSession,
    source: str,
    parents: DataFrame,
    children: DataFrame,
    out: str,
    max_files_per_trigger: int | None = None,
    merge_every: int = MERGE_EVERY,
) -> AdmissionStream:
    """Run (or resume) ordered admission over the arriving log; returns its state handle."""
    stream = AdmissionStream(spark, out, merge_every)
    stream.seed(parents, children)
    stream.run(source, max_files_per_trigger)
    return stream
