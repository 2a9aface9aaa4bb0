"""Draw documents at random, those that read like a target set more often.

Hashed runs of words are counted in the corpus and in the target. A document's
weight is the mean log-ratio of its runs, and its score adds Gumbel noise made
from its id. So the highest scores are a weighted draw without replacement that
comes out the same on every run.

The lowest score drawn is found by bisection: each job counts exactly how many
stored scores reach some thresholds. No sort of all documents is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docledger.llm.text_arrays import ALPHANUMERIC, distinct, pieces, window_hashes, word_hashes, words
from docledger.sources.tables import output_dir, shared_dir, write_table

BUCKETS = 10_000
# Thresholds counted by one job, which then does the work of three halvings.
THRESHOLDS = 7


def feature_buckets(column: pa.Array, longest: int, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, the text it stands in, and each text's words."""
    found = words(column, ALPHANUMERIC)
    hashes, n_words = word_hashes(found), np.diff(found.first)
    text_of = np.repeat(np.arange(len(column)), n_words)
    which_bucket, which_text = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in range(1, longest + 1):
        whole = np.flatnonzero(text_of[: max(0, len(text_of) - size + 1)] == text_of[size - 1 :])
        _, first, which = distinct(window_hashes(hashes, size)[whole])
        runs = (b" ".join(found.text(k) for k in range(i, i + size)) for i in whole[first].tolist())
        which_bucket.append(np.array([crc32(run) % buckets for run in runs], np.int64)[which])
        which_text.append(text_of[whole])
    return np.concatenate(which_bucket), np.concatenate(which_text), n_words


def bucket_counts(docs: DataFrame, text: str, longest: int) -> np.ndarray:
    """How many runs of words of all ``docs`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for piece in pieces(batch, text):
                total += np.bincount(feature_buckets(piece.column(text), longest)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-ratio of each bucket's share in the target and in the corpus, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def lowest_drawn(rows: DataFrame, value: Column, wanted: int) -> int:
    """The greatest number that ``value`` reaches in at least ``wanted`` rows, one or more."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        cuts = sorted({low + -(-(high - low) * k // (THRESHOLDS + 1)) for k in range(1, THRESHOLDS + 2)})
        reached = rows.agg(*(F.count_if(value >= F.lit(c)) for c in cuts)).first()
        enough = sum(n >= wanted for n in reached)
        low, high = ([low, *cuts][enough], high if enough == len(cuts) else cuts[enough] - 1)
    return low


def _ranked(drawn: DataFrame) -> DataFrame:
    """Number the rows by falling score, then by ``tie``, over many sorted ranges."""
    order = [F.desc("score"), F.col("tie")]
    # The row number within its range, with the number of the range in the upper bits.
    placed = drawn.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(sizes), part == F.col("part")).withColumn("rank", F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1)


def draw_documents(
    docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, longest: int = 1, least_words: int = 20,
    id: str = "doc_id", text: str = "text", target_text: str = "text",
) -> DataFrame:
    """Weigh every document against ``target`` and draw ``percent`` of those with ``least_words`` words.

    Returns ``id``, ``n_features`` (runs of 1 to ``longest`` words), ``weight``,
    ``score`` and ``rank`` (1 for the highest score drawn, null if not drawn), one
    row for each row of ``docs``. Equal scores are drawn by smaller id. Ids are whole
    numbers. Rows without an id share one score and come last among ties. Of rows
    that repeat an id and a score, any may be drawn first.

    Null and wordless texts have no features and a weight of 0, but a score like all
    others. With an empty target, documents of words that are rare in the corpus
    weigh more. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    gain = gains(bucket_counts(docs, text, longest), bucket_counts(target, target_text, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                bucket, text_of, n_words = feature_buckets(piece.column("text"), longest)
                n, total = np.bincount(text_of, minlength=len(piece)), np.zeros(len(piece), np.int64)
                np.add.at(total, text_of, gain[bucket])
                columns = [piece.column("id"), pa.array(n_words.astype(np.int64)), pa.array(n), pa.array(total // np.maximum(n, 1))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    drawn_by = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(drawn_by, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = rows.mapInArrow(weigh, "id long, n_words long, n_features long, weight long").withColumns(
        {"score": F.col("weight") + F.floor(-1000 * F.log(-F.log(even))), "tie": F.coalesce("id", F.lit(2**63 - 1))}
    )
    scored = write_table(scored, f"{output_dir(docs.sparkSession, 'draw_documents')}/scores")
    able = scored.where(F.col("n_words") >= least_words)
    wanted = percent * able.count() // 100
    taken = F.lit(False)
    if wanted:
        lowest = lowest_drawn(able, F.col("score"), wanted)
        tied = able.where(F.col("score") == lowest)
        left = wanted - able.where(F.col("score") > lowest).count()
        last = -lowest_drawn(tied, -F.col("tie"), left)
        taken = (F.col("n_words") >= least_words) & ((F.col("score") > lowest) | ((F.col("score") == lowest) & (F.col("tie") <= last)))
    columns = [F.col("id").cast(docs.schema[id].dataType).alias(id), "n_features", "weight", "score"]
    # Repeats of the last id drawn may reach beyond the number wanted.
    ranked = _ranked(scored.where(taken)).select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return ranked.unionByName(scored.where(~taken).select(*columns, F.lit(None).cast("long").alias("rank")))
