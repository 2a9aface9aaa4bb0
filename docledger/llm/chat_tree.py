"""Chat formatting as a prefix tree of token sequences.

Conversations that begin with the same turns share those turns' tokens. The
tree is written depth-first as one stream of nodes, a node for each turn. A
node's position ids go on from its parent's, and its tokens attend to the
stream intervals of its ancestors and, causally, to themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from docledger.llm.merges import byte_pairs
from docledger.sources.tables import shared_dir

START, STOP = "<|im_start|>", "<|im_end|>"
_NODES = (
    "node long, parent long, role string, start long, position long, ids array<int>, "
    "loss_start int, loss_end int, ancestors array<struct<start:long,end:long>>"
)


def escape(text: str) -> str:
    """Put one backslash more between ``<`` and ``|``, so that no control string stays."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """A turn's opening with its role, its escaped text, and its close."""
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{START}{name}\n", escape(text), f"{STOP}\n"


def read_role(opening: str) -> str:
    """The role in a turn's opening."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(opening[len(START) : -1]))


def tokenized_paths(conversations: DataFrame, definition: str) -> DataFrame:
    """``conv_id``, ``path`` (a hash for each turn and all before it), ``roles``, ``ids`` and ``parts`` of each conversation.

    A conversation is one row, as it is one training example. Its turns go by
    ``turn``, then role and text. Null roles and texts count as empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                some = batch.slice(at, 2000)
                talks = some.column("turns").to_pylist()
                parts = [p for talk in talks for t in talk for p in turn_parts(t["role"], t["text"])]
                ids, counts = encoder.encode(parts)
                first = np.cumsum([0, *(len(t) for t in talks)])
                tokens = np.append(0, np.cumsum(counts))[3 * first]
                paths = []
                for talk in talks:
                    path = [0]
                    for t in talk:
                        raw = f"{path[-1]}\n{len(t['role'])}\n{t['role']}{t['text']}".encode("utf-8", "surrogatepass")
                        path.append(int(np.uint64(xxh64_intdigest(raw)).astype(np.int64)))
                    paths.append(path[1:])
                listed = lambda offsets, values, kind: pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, kind))
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("conv_id"),
                        pa.array(paths, pa.list_(pa.int64())),
                        pa.array([[t["role"] for t in talk] for talk in talks], pa.list_(pa.string())),
                        listed(tokens, ids, pa.int32()),
                        listed(3 * first, counts, pa.int32()),
                    ],
                    ["conv_id", "path", "roles", "ids", "parts"],
                )

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"conv_id {kind}, path array<long>, roles array<string>, ids array<int>, parts array<int>")


def _common(a: list[int], b: list[int]) -> int:
    n = 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    return n


class _Walk:
    """Follows sorted paths and gives each new node its place in the stream."""

    def __init__(self, cursor: int = 0, path: list[int] | None = None, spans: list[tuple[int, int]] | None = None):
        self.cursor, self.path, self.spans = cursor, path or [], spans or []

    def step(self, path: list[int], sizes: list[int]) -> int:
        """Take the next path; returns how many of its turns were there already."""
        shared = _common(self.path, path)
        self.path, self.spans = path, self.spans[:shared]
        for size in sizes[shared:]:
            self.spans.append((self.cursor, self.cursor + size))
            self.cursor += size
        return shared


def _sizes(parts: list[int]) -> list[int]:
    return [sum(parts[k : k + 3]) for k in range(0, len(parts), 3)]


def prefix_tree(paths: DataFrame) -> DataFrame:
    """The nodes of the tree of all conversations in ``paths``, each turn once.

    ``start`` is the node's place in the depth-first stream and ``position``
    its first position id; ``loss_start``-``loss_end`` are the tokens of an
    assistant's text within the node, else empty. ``ancestors`` are the stream
    intervals of all earlier turns, joined where they touch.

    Equal conversations are merged first, the others dealt out in tree order.
    Each task reports its first and last path, from which the driver works out
    where every task's part of the stream begins: a row for each task.
    """
    shared_dir(paths.sparkSession)
    different = paths.drop("conv_id").dropDuplicates(["path"])
    ordered = different.repartitionByRange("path").sortWithinPartitions("path").checkpoint()

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk, first, sizes = _Walk(), None, []
        for batch in batches:
            for path, parts in zip(batch.column("path").to_pylist(), batch.column("parts").to_pylist(), strict=True):
                if first is None:
                    first, sizes = path, _sizes(parts)
                walk.step(path, _sizes(parts))
        if first is not None:
            row = {"task": TaskContext.get().partitionId(), "first": first, "sizes": sizes, "last": walk.path, "spans": [x for s in walk.spans for x in s], "length": walk.cursor}
            yield pa.RecordBatch.from_pylist([row])

    ends = "task long, first array<long>, sizes array<long>, last array<long>, spans array<long>, length long"
    begins: dict[int, tuple[int, list[int], list[tuple[int, int]]]] = {}
    cursor, last, spans = 0, [], []
    for row in sorted(ordered.select("path", "parts").mapInArrow(survey, ends).collect(), key=lambda r: r["task"]):
        begins[row["task"]] = (cursor, last, spans)
        shared = _common(last, row["first"])
        shift = cursor - sum(row["sizes"][:shared])  # turns that the task before has written
        held = _common(last[:shared], row["last"])
        own = list(zip(row["spans"][::2], row["spans"][1::2], strict=True))[held:]
        spans = spans[:held] + [(a + shift, b + shift) for a, b in own]
        cursor, last = row["length"] + shift, row["last"]
    sent = paths.sparkSession.sparkContext.broadcast(begins)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = None
        for batch in batches:
            nodes = []
            for row in batch.to_pylist():
                walk = walk or _Walk(*sent.value[TaskContext.get().partitionId()])
                sizes, position = _sizes(row["parts"]), 0
                shared = walk.step(row["path"], sizes)
                before: list[dict[str, int]] = []
                for k, (node, role, size, (a, b)) in enumerate(zip(row["path"], row["roles"], sizes, walk.spans, strict=True)):
                    if k >= shared:
                        opening, body = row["parts"][3 * k : 3 * k + 2]
                        loss = (opening, opening + body) if role == "assistant" else (0, 0)
                        nodes.append((node, row["path"][k - 1] if k else None, role, a, position, row["ids"][position : position + size], *loss, list(before)))
                    if before and before[-1]["end"] == a:
                        before[-1] = {"start": before[-1]["start"], "end": b}
                    else:
                        before.append({"start": a, "end": b})
                    position += size
            names = ("node", "parent", "role", "start", "position", "ids", "loss_start", "loss_end", "ancestors")
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.int32()]
            kinds.append(pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            columns = list(zip(*nodes, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)], list(names))

    return ordered.mapInArrow(write, _NODES)


def read_back(paths: DataFrame, nodes: DataFrame, definition: str) -> DataFrame:
    """Decode every conversation from the tree's nodes and describe it.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed,
    text, line feed for every turn), ``loss_chars`` and ``loss_sha256`` (of all
    text under the loss mask) and ``formatted_chars``. Equal conversations are
    decoded once.
    """
    leaf = F.xxhash64("path").alias("leaf")
    steps = paths.dropDuplicates(["path"]).select(leaf, F.posexplode("path").alias("depth", "node"))
    found = steps.join(nodes.select("node", "ids", "loss_start", "loss_end"), "node")
    found = found.groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("depth", "ids", "loss_start", "loss_end"))).alias("nodes"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = byte_pairs(definition).decode
        for batch in batches:
            rows = []
            for leaf, turns in zip(batch.column("leaf").to_pylist(), batch.column("nodes").to_pylist(), strict=True):
                spoken, loss, chars = sha256(), [], 0
                for t in turns:
                    formatted = decode(t["ids"])
                    chars += len(formatted)
                    opening = formatted[: formatted.index("\n") + 1]
                    text = unescape(formatted[len(opening) : -len(STOP) - 1])
                    spoken.update(f"{read_role(opening)}\n{text}\n".encode("utf-8", "surrogatepass"))
                    loss.append(unescape(decode(t["ids"][t["loss_start"] : t["loss_end"]])))
                learned = "".join(loss)
                digest = sha256(learned.encode("utf-8", "surrogatepass")).hexdigest()
                rows.append((leaf, len(turns), spoken.hexdigest(), len(learned), digest, chars))
            names = ["leaf", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*rows, strict=True)], names)

    schema = "leaf long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return paths.select("conv_id", leaf).join(found.mapInArrow(describe, schema), "leaf").drop("leaf")


def format_conversations(conversations: DataFrame, definition: str) -> tuple[DataFrame, DataFrame]:
    """The tree's nodes, and what reading every conversation back from them gives.

    ``definition`` is the JSON text of a byte-level byte-pair tokenizer.
    """
    shared_dir(conversations.sparkSession)
    paths = tokenized_paths(conversations, definition).checkpoint()
    nodes = prefix_tree(paths).checkpoint()
    return nodes, read_back(paths, nodes, definition)
