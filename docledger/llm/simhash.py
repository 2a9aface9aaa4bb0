"""SimHash near-duplicate groups, searched with BK-trees.

A text's fingerprint has a bit for each majority among its shingles' hashes.
Two fingerprints link when few bits differ. If the 64 bits are cut into two
more blocks than bits may differ, two of the blocks are equal in every such
pair. So fingerprints are dealt into shards by every choice of two blocks, each
shard grows a BK-tree, and searches follow only edges within the radius. Crowded
shards are dealt again by more and smaller blocks, so trees stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from docledger.llm.text_arrays import pieces
from docledger.llm.token_counts import replaced, with_columns
from docledger.sources.tables import shared_dir

# Fingerprints in a shard beyond which its members are dealt into smaller ones.
LARGE_SHARD = 4096
ANY_SIZE = 1 << 62

def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are runs between ASCII white space, with A-Z lower-cased. A text of
    fewer than ``shingle`` words is one shingle. Repeated shingles count again.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        some = hashes[at : at + 100_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4, name: str = "fingerprint", keep_text: bool = False) -> DataFrame:
    """The rows with their fingerprint as a signed 64-bit number, and without their text unless asked for."""
    kept = docs if keep_text else docs.drop(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                prints = np.array([fingerprint(t, shingle) for t in piece.column(text).to_pylist()], np.uint64)
                rest = piece if keep_text else piece.drop_columns([text])
                yield replaced(rest, **{name: pa.array(prints.view(np.int64))})

    return docs.mapInArrow(scan, with_columns(kept, T.StructField(name, T.LongType())))


def tree_links(points: np.ndarray, radius: int) -> np.ndarray:
    """For each of some different fingerprints the place of its group's first, linking within ``radius``.

    A BK-tree's node holds one fingerprint, and its children are keyed by their
    distance to it. All searches pass a node together, and each goes on only to
    the children whose key lies within the radius of its own distance.
    """
    group = np.arange(len(points))
    members = {k: np.array([k]) for k in range(len(points))} if len(points) > 1 else {}
    visits = [(group.copy(), group.copy())]
    while visits:
        subtree, searches = visits.pop()
        node, below = subtree[0], subtree[1:]
        apart = np.bitwise_count(points[searches] ^ points[node]).astype(np.int64)
        linked = {int(group[node]), *group[searches[apart <= radius]].tolist()}
        if len(linked) > 1:  # the smaller groups join the largest
            largest = max(linked, key=lambda g: len(members[g]))
            joining = np.concatenate([members.pop(g) for g in linked if g != largest])
            group[joining] = largest
            members[largest] = np.concatenate([members[largest], joining])
        if len(below):
            keys = np.bitwise_count(points[below] ^ points[node]).astype(np.int64)
            for key in np.unique(keys).tolist():
                near = searches[np.abs(apart - key) <= radius]
                if len(near):
                    visits.append((below[keys == key], near))
    first = np.full(len(points), len(points))
    np.minimum.at(first, group, np.arange(len(points)))
    return first[group]


def _shard_links(prints: DataFrame, radius: int, equal: int, most: int) -> DataFrame:
    """Links ``a``-``b`` within shards that share ``equal`` blocks of bits.

    Fingerprints of shards that hold over ``most`` are not searched but returned as
    ``a`` with a null ``b``, some of them repeatedly.
    """
    edges = np.linspace(0, 64, radius + equal + 1).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    masks = [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(blocks, equal)]
    shards = F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(masks)))
    dealt = prints.select("fingerprint", F.explode(shards).alias("shard")).repartition("shard").sortWithinPartitions("shard", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in chain(_numbers(batches), [None]):
            shard, points = left if batch is None else (np.concatenate(x) for x in zip(left, batch, strict=True))
            if not len(shard):
                return
            starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
            ends = np.append(starts[1:], len(shard))
            large = ends - starts > most
            passed = points[np.repeat(large, ends - starts)].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(passed), pa.nulls(len(passed), pa.int64())], ["a", "b"])
            if batch is not None:
                # The last shard may go on. Of a large one enough stays to know it by.
                kept = slice(starts[-1], starts[-1] + most + 1)
                left = shard[kept], points[kept]
                starts, ends, large = starts[:-1], ends[:-1], large[:-1]
            searched = (ends - starts > 1) & ~large
            for a, b in zip(starts[searched].tolist(), ends[searched].tolist(), strict=True):
                first = tree_links(points[a:b], radius)
                linked = np.flatnonzero(first != np.arange(b - a))
                if len(linked):
                    pair = points[a + linked].view(np.int64), points[a + first[linked]].view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in pair], ["a", "b"])

    return dealt.mapInArrow(search, "a long, b long")


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``a``-``b`` that join all fingerprints within ``radius`` bits, directly or through others.

    ``prints`` has one column, ``fingerprint``, without repeats. A group of n
    near fingerprints gives n - 1 links in a shard, not all its pairs. Shards of two
    equal blocks share 21 bits, so they grow with the corpus. Those beyond
    ``LARGE_SHARD`` are dealt again by four equal blocks, which share 32 bits.
    """
    shared_dir(prints.sparkSession)
    found = _shard_links(prints, radius, 2, LARGE_SHARD).checkpoint()
    links, crowded = found.where("b is not null"), found.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    if not crowded.isEmpty():
        links = links.unionByName(_shard_links(crowded, radius, 4, ANY_SIZE))
    return links.distinct()


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column("shard").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every linked node; nodes that reach each other share a label.

    Each round a node takes the smallest label among its neighbours and then
    that label's own label, so long chains halve. Rounds are checkpointed.
    """
    shared_dir(links.sparkSession)
    edges = links.select("a", "b").union(links.select("b", "a")).checkpoint()
    labels = edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label"))
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        stepped = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        via = stepped.select(F.col("node").alias("via"), F.col("label").alias("far"))
        jumped = stepped.join(via, F.col("label") == F.col("via")).select("node", "was", F.least("label", "far").alias("label"))
        stepped = jumped.checkpoint()
        labels = stepped.select("node", "label")
        if stepped.where("label < was").isEmpty():
            return labels


def _grouped(docs: DataFrame, id: str, text: str, shingle: int, radius: int) -> DataFrame:
    """``id``, ``fingerprint``, ``label`` (one for each component) and ``component_id`` of every row."""
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "text", shingle).checkpoint()
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("smallest")).checkpoint()
    labels = components(near_links(smallest.select("fingerprint"), radius))
    by_print = smallest.join(labels, F.col("fingerprint") == F.col("node"), "left")
    by_print = by_print.select(F.col("fingerprint").alias("print"), "smallest", F.coalesce("label", "fingerprint").alias("label"))
    least = by_print.groupBy("label").agg(F.min("smallest").alias("component_id"))
    return prints.join(by_print.join(least, "label"), F.col("fingerprint") == F.col("print")).select("id", "fingerprint", "label", "component_id")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """``id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows are in one component when links of at most ``radius`` differing bits
    lead from one to the other; ``component_id`` is its smallest id. Null and
    empty texts have fingerprint zero and link like any other. A row without an
    id gets a component too; a component of only such rows has a null id.
    """
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return _grouped(docs, id, text, shingle, radius).select(F.col("id").alias(id), digits, "component_id")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """Keep one row of each near-duplicate component, the one with its smallest id.

    If several rows of a component share that id, one of them stays.
    """
    found = _grouped(docs, id, text, shingle, radius).checkpoint()
    leads = F.col("id").eqNullSafe(F.col("component_id"))
    ids = found.groupBy("id").agg(F.count("*").alias("n"), F.max(leads).alias("leads")).where("leads")
    ids = ids.select(F.col("id").alias("kept_id"), "n")
    kept = docs.select(F.struct("*").alias("row")).join(ids, F.col("row")[id].eqNullSafe(F.col("kept_id")))
    once = kept.where("n = 1").select("row.*")
    if ids.where("n > 1").isEmpty():
        return once
    # An id on several rows says too little: their fingerprints tell which component each row is in.
    again = kept.where("n > 1").select("row", F.col("row")[text].alias("text"))
    groups = found.where(leads).select(F.col("id").alias("kept_id"), F.col("fingerprint").alias("print"), "label").distinct()
    same = F.col("row")[id].eqNullSafe(F.col("kept_id")) & (F.col("fingerprint") == F.col("print"))
    return once.unionByName(fingerprints(again, "text", shingle).join(groups, same).dropDuplicates(["label"]).select("row.*"))
