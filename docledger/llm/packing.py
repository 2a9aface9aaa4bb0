"""Best-two-fit packing of tokenized documents into fixed-length sequences."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docledger.llm.merges import byte_pairs
from docledger.llm.text_arrays import pieces


class _Lengths:
    """How many unpacked pieces there are of each length, and the longest that fits any gap."""

    def __init__(self, lengths: np.ndarray, room: int):
        self.count = np.bincount(lengths, minlength=room + 1)
        there = np.where(self.count > 0, np.arange(room + 1), 0)
        self.fit = np.maximum.accumulate(there)

    def take(self, length: int) -> None:
        self.count[length] -= 1
        if not self.count[length]:
            self.fit[length:][self.fit[length:] == length] = self.fit[length - 1]

    def put_back(self, length: int) -> None:
        self.count[length] += 1
        self.fit[length:] = np.maximum(self.fit[length:], length)

    def best_two(self, gap: int) -> tuple[int, int]:
        """The two unpacked pieces that fill ``gap`` best together; (0, 0) if no two fit."""
        small = np.arange(1, gap // 2 + 1)
        small = small[self.count[small] > 0]
        large = self.fit[gap - small]
        alone = (large == small) & (self.count[small] < 2)
        total = np.where((large == 0) | alone, 0, small + large)
        if not len(small) or not total.max():
            return 0, 0
        at = int(total.argmax())
        return int(small[at]), int(large[at])


def best_two_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    A sequence is filled greedily with the longest piece that fits. If a gap
    stays, its smallest piece is replaced by two unpacked ones whenever they
    fill the widened gap more tightly.
    """
    order = np.argsort(lengths, kind="stable")
    next_of = np.searchsorted(lengths[order], np.arange(room + 2))  # the next unpacked piece of each length
    left = _Lengths(lengths, room)
    sequence, offset = np.empty((2, len(lengths)), np.int64)
    packed = number = 0
    while packed < len(lengths):
        inside: list[int] = []
        gap, replaced = room, False
        while True:
            while fits := int(left.fit[gap]):
                left.take(fits)
                inside.append(fits)
                gap -= fits
            if not gap or replaced:
                break
            smallest = inside[-1]
            one, two = left.best_two(gap + smallest)
            if one + two <= smallest:
                break
            left.take(one)
            left.take(two)
            left.put_back(smallest)
            inside[-1:] = [two, one]
            gap += smallest - one - two
            replaced = True
        at = 0
        for length in inside:
            piece = order[next_of[length]]
            next_of[length] += 1
            sequence[piece], offset[piece] = number, at
            at += length
        packed += len(inside)
        number += 1
    return sequence, offset


def pack_documents(
    docs: DataFrame, definition: str, room: int = 2048, separator: int = 0, id: str = "doc_id", text: str = "text", keep_ids: bool = False
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``room`` tokens.

    ``definition`` is the JSON text of a byte-pair tokenizer; ``separator``
    closes every document. Only documents longer than ``room`` are cut. Returns
    a row for each piece: ``id``, piece, start (tokens of its document before
    it), length, ids_crc32 (of its ids as little-endian 32-bit), sequence_id
    and offset in that sequence; with ``keep_ids`` also the ids. A null or
    empty text is a document of one separator. Repeated rows are packed as
    often as they occur, rows without an id too. Other columns are dropped.

    Pieces are dealt evenly over tasks and each task fills its own sequences,
    so only a task's last sequence may stay part-full for want of pieces.
    """
    key = docs.schema[id]
    fields = [
        T.StructField(id, key.dataType),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if keep_ids else []),
    ]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, row = byte_pairs(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in pieces(batch, text):
                ids, counts = encoder.encode([t or "" for t in part.column(text).to_pylist()])
                ids = np.insert(ids, np.cumsum(counts), separator).astype("<u4")
                counts = counts + 1
                per_doc = -(-counts // room)
                doc = np.repeat(np.arange(len(counts)), per_doc)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
                length = np.minimum(counts[doc] - piece * room, room)
                ends = np.cumsum(length)
                raw = memoryview(ids).cast("B")
                sums = [crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - length).tolist(), ends.tolist(), strict=True)]
                columns = [
                    part.column(id).take(pa.array(doc)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(piece * room),
                    pa.array(length),
                    pa.array(sums, pa.int64()),
                ]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int32))))
                dealt = pa.array((task << 33) + row + np.arange(len(doc)))
                row += len(doc)
                yield pa.RecordBatch.from_arrays([*columns, dealt], [*(f.name for f in fields), "dealt"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by("dealt").drop_columns(["dealt"])
        sequence, offset = best_two_fit(table.column("length").to_numpy(), room)
        table = table.append_column("sequence_id", pa.array((TaskContext.get().partitionId() << 33) + sequence))
        yield from table.append_column("offset", pa.array(offset)).to_batches(max_chunksize=100_000)

    cuts = docs.select(id, text).mapInArrow(cut, T.StructType([*fields, T.StructField("dealt", T.LongType())]))
    places = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return cuts.repartition(F.col("dealt")).mapInArrow(pack, T.StructType([*fields, *places]))
