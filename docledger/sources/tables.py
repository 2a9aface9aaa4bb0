"""Scanning and writing the stored tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docledger import schemas


def load_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Scan a Parquet table with a declared schema (no inference, no surprises)."""
    return spark.read.schema(schema).parquet(path)


def table_path(root: str, name: str) -> str:
    """Location of a stored table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one of the project's tables (``cliente`` … ``cambios``) under ``root``."""
    return load_table(spark, table_path(root, name), schemas.TABLES[name])


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet and return the table re-read from ``path``.

    Re-reading makes the written files, not the lineage, the source of whatever
    comes next, so a later stage never recomputes the job that produced them.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # A partitioned table without rows has no file that a schema could be read from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A written table, or an empty one with ``schema`` when a run wrote no file there.

    A partition folder exists only when some row landed in it, so an ingest run
    without a single bad document has no quarantine folder.
    """
    if exists(spark, path):
        return load_table(spark, path, schema)
    return spark.createDataFrame([], schema)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts, from ``spark.checkpoint.dir``.

    Raises if the session names none: a job that survives executor loss needs a
    folder every executor can reach, so it never falls back to a local one.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    folder = conf_dir or context_dir
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    if not context_dir:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def _output_base(spark: SparkSession) -> str:
    return (spark.conf.get("docledger.output.dir", None) or f"{shared_dir(spark)}/docledger").rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job's outputs.

    Uses ``docledger.output.dir`` when the session sets it, else a folder under
    the shared checkpoint folder. Each run gets its own sub-folder, so no run
    overwrites or removes another's files.
    """
    return f"{_output_base(spark)}/{job}/{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder where a job keeps its progress over one source, the same on every run."""
    return f"{_output_base(spark)}/{job}/of-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    return _status(spark, path) is not None


def growing_folder(spark: SparkSession, path: str, schema: T.StructType, key: str, state: str) -> str:
    """A folder to stream the table at ``path`` from, however the table grows.

    A table stored as a folder grows by files and is streamed as it is. A table
    stored as one file grows by being written anew, which a stream of files does
    not see. So each call copies the rows whose ``key`` has not come before to
    ``state/source_rows``, and that folder is streamed. A call that was stopped
    midway is made good by the next.
    """
    status = _status(spark, path)
    if status is None or not status.isFile():
        return path
    rows, arrived = load_table(spark, path, schema), f"{state}/source_rows"
    if exists(spark, arrived):
        known = load_table(spark, arrived, schema).select(F.col(key).alias("_known")).distinct()
        rows = rows.join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti")
        if rows.isEmpty():
            return arrived
    rows.write.mode("append").parquet(arrived)
    return arrived


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet files as a stream of appended files, with a declared schema.

    A single file is refused, as rows added to it would be missed; see
    :func:`growing_folder`.
    """
    status = _status(spark, path)
    if status is not None and status.isFile():
        raise ValueError(f"{path} is a single file; stream it through growing_folder()")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
