"""Whiten embeddings: project them on the main components of their covariance, with unit variance.

Vectors are first rounded to steps of 1/256. Equal ones then form a group, which
counts once (or as often as it occurs) in the covariance and is whitened once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docledger.sources.tables import output_dir, write_table

STEPS = 256
# A vector that makes up more than this share of all rows is broadcast; there can be 999 of them at most.
HOT_SHARE = 1000
_WHITENED = "x array<long>, copies long, weight long, n long, deviation long, whitened array<double>, explained array<double>"


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, columns: list[str], partial: Callable[..., np.ndarray], entry: str = "double") -> np.ndarray:
    """Add up one matrix per task, row by row, so that no task holds more than a row of each."""

    def one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(partial(*(b.column(c) for c in columns)) for b in batches if len(b))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["at", "line"])

    def add(lines: pa.Table) -> pa.Table:
        total = _matrix(lines.column("line").combine_chunks()).sum(axis=0)
        return pa.table({"at": lines.column("at")[:1], "line": pa.array([total])})

    kind = f"at long, line array<{entry}>"
    found = rows.select(*columns).mapInArrow(one_task, kind).groupBy("at").applyInArrow(add, kind).collect()
    return np.array([line for _, line in sorted(found)])


def _sums(vectors: pa.Array, weights: pa.Array) -> np.ndarray:
    x, w = _matrix(vectors), weights.to_numpy()
    return np.append(w @ x, w.sum())[None, :]


def covariance(rows: DataFrame, vector: str, weight: str, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance of all vectors, centred before they are multiplied."""

    def partial(vectors: pa.Array, weights: pa.Array) -> np.ndarray:
        centred = _matrix(vectors) - mean
        return (centred * weights.to_numpy()[:, None]).T @ centred

    return _summed(rows, [vector, weight], partial) / n


def _deviations(x: np.ndarray, sums: np.ndarray, n: int) -> list[int | None]:
    """The exact squared distance of ``n * x`` from ``sums``; null beyond 64 bits."""
    if len(x) and float(np.abs(n * x.astype(float) - sums).max()) ** 2 * x.shape[1] < 2**62:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]
    return [d if d < 2**63 else None for d in exact]


def whiten(embeddings: DataFrame, vector: str = "embedding", components: int = 4, count_copies: bool = False) -> DataFrame:
    """Whiten every vector on the ``components`` directions of greatest variance.

    Returns ``row`` (all columns of ``embeddings``), ``n`` (vectors that the
    covariance was taken over), ``deviation`` (sum over dimensions of
    ``(n * x - S) ** 2``, with ``x`` the rounded vector and ``S`` the sum of all),
    ``whitened`` and ``explained`` (each component's value and share of the
    variance) and ``identity_error`` (how far the whitened vectors' covariance is
    from the identity). With ``count_copies`` equal vectors weigh as often as they
    occur, else once.

    Rows whose vector is null or empty, or holds a null or non-finite entry, are left
    out. So are vectors of another length than most. Directions without variance are
    no components, so equal vectors alone give empty lists. An empty table gives no rows.
    """
    spark = embeddings.sparkSession
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    finite = embeddings.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(~bad)
    rows = finite.select(F.struct(*embeddings.columns).alias("row"), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))
    out = output_dir(spark, "whiten")
    groups = write_table(rows.groupBy("x").agg(F.count("*").alias("copies")), f"{out}/groups")
    groups = groups.withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long"))
    usual = groups.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("n")).orderBy(F.desc("n"), "size").first()
    if usual is None:
        empty = spark.createDataFrame([], _WHITENED).withColumn("identity_error", F.lit(0.0))
        return rows.join(empty, "x").drop("x", "copies", "weight")
    groups = groups.where(F.size("x") == usual["size"])
    *sums, n = _summed(groups, ["x", "weight"], _sums, "long")[0].tolist()
    sums = np.array(sums, np.int64)
    mean = sums / n
    spread = covariance(groups, "x", "weight", mean, n)
    values, directions = np.linalg.eigh((spread + spread.T) / 2)
    used = [k for k in np.argsort(-values)[:components] if values[k] > 1e-12 * max(values[-1], 1e-300)]
    scale, explained = directions[:, used] / np.sqrt(values[used]), values[used] / np.trace(spread)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x"))
                new = [_deviations(x, sums, n), list((x - mean) @ scale), [explained] * len(x)]
                arrays = [pa.array(v, t) for v, t in zip(new, (pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64())), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("x"), batch.column("copies"), batch.column("weight"), pa.array([n] * len(x)), *arrays],
                    ["x", "copies", "weight", "n", "deviation", "whitened", "explained"],
                )

    done = write_table(groups.mapInArrow(project, _WHITENED), f"{out}/whitened")
    error = 0.0
    if used:
        centre = _summed(done, ["whitened", "weight"], lambda v, w: (w.to_numpy() @ _matrix(v))[None, :])[0] / n
        error = float(np.abs(covariance(done, "whitened", "weight", centre, n) - np.eye(len(used))).max())
    done = done.drop("weight").withColumn("identity_error", F.lit(error))
    # Rows of a very frequent vector stay where they are; only all others are dealt out by their vector.
    is_hot = F.col("copies") * HOT_SHARE > usual["n"]
    hot = F.broadcast(done.where(is_hot))
    rest = rows.join(hot.select("x"), "x", "left_anti").join(done.where(~is_hot), "x")
    return rows.join(hot, "x").unionByName(rest).drop("x", "copies")
