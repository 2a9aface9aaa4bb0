"""Find and remove benchmark text in training documents.

Windows of normalised benchmark words are broadcast as a hash set. Every window
of every document is looked up there, and each hit is verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docledger.llm.text_arrays import ALPHANUMERIC, Words, pieces, window_hashes, word_hashes, words
from docledger.llm.token_counts import replaced, with_columns
from docledger.sources.tables import output_dir, write_table

BLOCK_BYTES = 16_000_000
SPAN = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("first", "last", "start", "end")]))


class Windows:
    """The windows of a block of benchmark items, as sorted hashes and places in the items' own words."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.ids = [item or "" for item, _ in items]
        texts = pa.RecordBatch.from_arrays([pa.array([t for _, t in items], pa.string())], ["text"])
        self.found = words(texts.column("text"), ALPHANUMERIC)
        # Hashing takes many times a text's size, so it goes by small pieces.
        parts = (words(p.column("text"), ALPHANUMERIC) for p in pieces(texts, "text", 1_000_000))
        hashes, first = np.concatenate([np.zeros(0, np.uint64), *map(word_hashes, parts)]), self.found.first
        widths = np.minimum(size, np.diff(first))
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for width in np.unique(widths[widths > 0]).tolist():
            # All places of the items with this window size where a whole window fits.
            item_of = np.repeat(np.arange(len(items)), np.diff(first))
            at = np.flatnonzero(widths[item_of] == width)
            at = at[at + width <= first[item_of[at] + 1]]
            known = window_hashes(hashes, width)[at]
            order = np.argsort(known)
            self.by_size[width] = known[order], at[order]

    def hits(self, found: Words) -> Iterator[tuple[int, int, set[str]]]:
        """Each verified window: its first word, its size and the items that hold it."""
        hashes = word_hashes(found)
        text_end = np.repeat(found.first[1:], np.diff(found.first))
        for size, (known, places) in self.by_size.items():
            seen = np.zeros(1 << 20, bool)
            seen[known & np.uint64(0xFFFFF)] = True
            windows = window_hashes(hashes, size)
            at = np.flatnonzero(seen[windows & np.uint64(0xFFFFF)])
            at = at[at + size <= text_end[at]]
            low, high = np.searchsorted(known, windows[at]), np.searchsorted(known, windows[at], "right")
            for k, a, b in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist(), strict=True):
                text = _joined(found, k, size)
                same = [p for p in places[a:b].tolist() if _joined(self.found, p, size) == text]
                if same:
                    yield k, size, {self.ids[i] for i in (np.searchsorted(self.found.first, same, "right") - 1).tolist()}


def _joined(found: Words, k: int, size: int) -> bytes:
    return b" ".join(found.text(i) for i in range(k, k + size))


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, size: int = 13, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add what benchmark text each document holds.

    Words are runs of letters and digits, with A-Z lower-cased and every other
    character above ASCII counted as a letter. A window is ``size`` consecutive
    words of an item, or the whole item if that is shorter. Adds ``n_words``,
    ``benchmark_spans`` (runs of words inside any occurring window, as word
    places first-last and byte places start-end, ends exclusive) and
    ``benchmark_items`` (ids of the items whose windows occur, as sorted text).

    Null, empty and wordless texts have no words and no hits; so do wordless
    items. An item without an id counts under the empty id. A column that has
    one of the added names is replaced. An empty benchmark finds nothing.

    Items are broadcast in blocks of about 16 MB of text. With more than one block,
    the documents are written after each, so that only one block is in memory.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size_bytes = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size_bytes // BLOCK_BYTES
    schema = with_columns(
        docs,
        T.StructField("n_words", T.LongType()),
        T.StructField("benchmark_spans", SPAN),
        T.StructField("benchmark_items", T.ArrayType(T.StringType())),
    )
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in block.collect()])

        def scan(batches: Iterator[pa.RecordBatch], sent=sent, again=k > 0) -> Iterator[pa.RecordBatch]:
            windows = Windows(sent.value, size)
            for batch in batches:
                for piece in pieces(batch, text):
                    yield _marked(piece, windows, text, again)

        docs = docs.mapInArrow(scan, schema)
        if blocks > 1:
            docs = write_table(docs, f"{output_dir(docs.sparkSession, 'benchmark_text')}/block_{k}")
            sent.unpersist()
    return docs


def _marked(piece: pa.RecordBatch, windows: Windows, text: str, again: bool) -> pa.RecordBatch:
    found = words(piece.column(text), ALPHANUMERIC)
    counts = np.diff(found.first)
    hit = np.zeros(len(found.starts) + 1, bool)
    items = [set(x) for x in piece.column("benchmark_items").to_pylist()] if again else [set() for _ in counts]
    if again:
        for first, spans in zip(found.first.tolist(), piece.column("benchmark_spans").to_pylist(), strict=False):
            for s in spans:
                hit[first + s["first"] : first + s["last"]] = True
    for k, size, owners in windows.hits(found):
        hit[k : k + size] = True
        items[int(np.searchsorted(found.first, k, "right")) - 1] |= owners
    byte_first = np.append(0, np.cumsum(_byte_lengths(piece.column(text))))
    spans: list[list[dict[str, int]]] = [[] for _ in counts]
    doc_starts = set(found.first.tolist())
    opens = [k for k in np.flatnonzero(hit).tolist() if k in doc_starts or not hit[k - 1]]
    for k in opens:
        doc, last = int(np.searchsorted(found.first, k, "right")) - 1, k + 1
        while hit[last] and last not in doc_starts:
            last += 1
        base, at = int(found.first[doc]), int(byte_first[doc])
        spans[doc].append(
            {"first": k - base, "last": last - base, "start": int(found.starts[k]) - at, "end": int(found.ends[last - 1]) - at}
        )
    return replaced(
        piece,
        n_words=pa.array(counts.astype(np.int64)),
        benchmark_spans=pa.array(spans, pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "last", "start", "end")]))),
        benchmark_items=pa.array([sorted(x) for x in items], pa.list_(pa.string())),
    )


def _byte_lengths(column: pa.Array) -> np.ndarray:
    return pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def judge_contamination(found: DataFrame, share: float = 0.05) -> DataFrame:
    """Add ``n_hit`` (words inside benchmark windows) and ``contaminated`` (at least ``share`` of the words)."""
    n_hit = F.aggregate("benchmark_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * (1 / share) >= F.col("n_words")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, share: float = 0.05, cut: str = "documents", text: str = "text") -> DataFrame:
    """Remove benchmark text, keeping the columns of ``docs``.

    ``cut="documents"`` drops each document with at least ``share`` of its words
    in benchmark windows and leaves the others as they are. ``cut="spans"`` keeps
    every document and cuts the hit words out of its text.
    """
    wrapped = docs.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    found = find_benchmark_text(wrapped, benchmark)
    if cut == "documents":
        return judge_contamination(found, share).where(~F.col("contaminated")).select("document.*")

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for k, spans in enumerate(batch.column("benchmark_spans").to_pylist()):
                if spans:
                    raw = texts[k].encode()
                    edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(raw)]
                    texts[k] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
            yield replaced(batch.select(["document"]), text=pa.array(texts, pa.string()))

    clean = found.select("document", "text", "benchmark_spans").mapInArrow(without, wrapped.schema)
    return clean.select(*(F.col("text").alias(c) if c == text else F.col("document")[c].alias(c) for c in docs.columns))
