"""Token counts of whole texts by rank-synchronous byte-pair merging."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from docledger.llm.merges import byte_pairs
from docledger.llm.text_arrays import pieces


def with_columns(docs: DataFrame, *added: T.StructField) -> T.StructType:
    """The schema of ``docs`` with columns added; an existing column of the same name gives way."""
    names = {f.name.lower() for f in added}
    return T.StructType([*(f for f in docs.schema if f.name.lower() not in names), *added])


def replaced(batch: pa.RecordBatch, **added: pa.Array) -> pa.RecordBatch:
    """The batch with columns added last; an existing column of the same name gives way."""
    kept = [n for n in batch.schema.names if n.lower() not in added]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *added.values()], [*kept, *added])


def count_tokens(docs: DataFrame, definition: str, text: str = "text", limit: int = 1024) -> DataFrame:
    """Replace the text by ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``definition`` is the JSON text of a byte-level byte-pair tokenizer. Counts
    equal those of its library without added special tokens; a special token's
    string inside a text counts as that one token. A null or empty text has 0
    tokens. Rows, repeated ones included, and all other columns stay.
    """
    schema = with_columns(
        docs.drop(text),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType()),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(definition)
        for batch in batches:
            for piece in pieces(batch, text):
                texts = pc.fill_null(piece.column(text), "")
                _, n = encoder.encode(texts.to_pylist(), ids=False)
                yield replaced(
                    piece.drop_columns([text]),
                    n_bytes=pc.binary_length(texts).cast(pa.int64()),
                    n_tokens=pa.array(n),
                    over_limit=pa.array(n > limit),
                )

    return docs.mapInArrow(count, schema)
