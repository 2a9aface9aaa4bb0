"""Parents that must be validated together.

Child ids are unique across all parents, and a child moves by a delete under
one parent and an insert under another. Whether that insert is a duplicate
depends on the other parent's history, so every parent a child id is seen
under (its snapshot parent, and the ``parent_id`` / ``new_parent_id`` of its
changes) belongs to one group: a connected component of the parents linked by
shared child ids.

Components are found by min-label propagation over the bipartite child/parent
graph; after a few plain rounds, pointer jumping takes over, so a long chain
of moves costs rounds in the logarithm of its length. Only child ids seen under two or more parents form edges, which is a
small fraction of the log; each round is two equi-join aggregations, and the
labels are checkpointed each round so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docledger.sources.tables import shared_dir

# Rounds of plain propagation before pointer jumping starts: most groups are a
# few parents wide and settle in that many rounds without the extra join.
PLAIN_ROUNDS = 6


def child_parent_links(changes: DataFrame, children: DataFrame) -> DataFrame:
    """``(child, parent)`` pairs from the snapshot and the child changes, each once."""
    child_rows = changes.where(F.col("entity") == "child")
    links = (
        children.select(F.col("id").alias("child"), F.col("casapadre").alias("parent"))
        .unionByName(child_rows.select(F.col("id").alias("child"), F.col("parent_id").alias("parent")))
        .unionByName(
            child_rows.select(F.col("id").alias("child"), F.col("new_parent_id").alias("parent"))
        )
        .where(F.col("parent").isNotNull() & F.col("child").isNotNull())
        .distinct()
    )
    return links


def parent_groups(changes: DataFrame, children: DataFrame) -> DataFrame:
    """``parent_id, group_id, size`` for every parent in a group of two or more.

    ``group_id`` is the smallest parent id of the group. The result is
    checkpointed, so counting or joining it again costs a scan, not a rerun.
    """
    spark = changes.sparkSession
    links = child_parent_links(changes, children)
    # A child id is shared when its smallest and largest parent differ; its
    # smallest parent is also every one of its parents' first label.
    spans = links.groupBy("child").agg(F.min("parent").alias("hub"), F.max("parent").alias("_top"))
    shared = spans.where(F.col("hub") < F.col("_top")).select("child", "hub")
    shared_dir(spark)
    edges = links.join(shared, "child").checkpoint()
    labels = edges.groupBy("parent").agg(F.min("hub").alias("label"))
    edges = edges.select("child", "parent")
    rounds = 0
    while True:
        rounds += 1
        child_min = (
            edges.join(labels, "parent").groupBy("child").agg(F.min("label").alias("label"))
        )
        proposed = edges.join(child_min, "child").groupBy("parent").agg(
            F.min("label").alias("proposed")
        )
        stepped = labels.join(proposed, "parent", "left").select(
            "parent",
            F.col("label").alias("before"),
            F.least("label", F.coalesce("proposed", "label")).alias("label"),
        )
        if rounds > PLAIN_ROUNDS:
            # Pointer jumping: a label is itself a parent of the same group, so
            # taking that parent's label halves the distance left on long chains.
            jumped = stepped.alias("s").join(
                stepped.select(F.col("parent").alias("_via"), F.col("label").alias("_far")),
                F.col("s.label") == F.col("_via"),
                "left",
            )
        else:
            jumped = stepped.withColumn("_far", F.col("label"))
        # One job per round: the new labels, flagged where they moved, are
        # checkpointed, and the convergence test scans that small result.
        labels = jumped.select(
            "parent",
            F.least("label", F.coalesce("_far", "label")).alias("label"),
            (F.least("label", F.coalesce("_far", "label")) < F.col("before")).alias("moved"),
        ).checkpoint()
        # Labels only ever decrease and are parent ids, so this ends.
        if labels.where("moved").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (
        labels.join(sizes, "label")
        .select(F.col("parent").alias("parent_id"), F.col("label").alias("group_id"), "size")
        .checkpoint()
    )
