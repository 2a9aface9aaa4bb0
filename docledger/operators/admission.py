"""Ordered admission of a change log.

Each change is judged against the snapshot plus every earlier *accepted* change,
and a rejected change uses no budget, so a later, smaller one can still fit. That
is a fold, not a window sum: no running total can skip the rejected rows.

Plan
----
1. Parents linked by a shared child id form one group
   (:func:`docledger.operators.groups.parent_groups`); every other parent is a
   group of its own. All state a change can touch lives inside its group.
2. The snapshot rows (as leading seed rows) and the change rows are shuffled
   once by group and sorted by ``(group, phase, seq)`` within each partition.
3. ``mapInArrow`` walks each partition in that order, keeping only the current
   group's parents and children. Memory is one group's live rows and one Arrow
   batch, whatever the number of changes: a group's changes are streamed, never
   collected into one array or pandas frame. Repeated deliveries of a ``seq``
   arrive adjacent and are emitted once.

A group's changes are inherently sequential, so a hot parent (a tenth of the
log) is one task's serial work; every other group runs in parallel beside it.
A child's delete and its next change, an insert, can also be judged as one step: the
delete then comes with the op ``move`` and the insert's values (:func:`paired_moves`).

The sort is deterministic, so a lost executor's partition recomputes to the
same verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docledger.operators.changes import AS_CODED, MAX_CHILDREN, MAX_EIGHT_DIGITS, SPEC, distinct_changes
from docledger.operators.groups import parent_groups

VERDICT_SCHEMA = (
    "seq bigint, entity string, op string, id bigint, new_capital bigint, "
    "accepted boolean, reason string, parent bigint, capitalp bigint, "
    "suma_capitalh bigint, num_hijas bigint, old_capital bigint"
)
_OUT = pa.schema(
    [
        ("seq", pa.int64()),
        ("entity", pa.string()),
        ("op", pa.string()),
        ("id", pa.int64()),
        ("new_capital", pa.int64()),
        ("accepted", pa.bool_()),
        ("reason", pa.string()),
        ("parent", pa.int64()),
        ("capitalp", pa.int64()),
        ("suma_capitalh", pa.int64()),
        ("num_hijas", pa.int64()),
        ("old_capital", pa.int64()),
    ]
)
_IN_COLS = ["grp", "phase", "seq", "entity", "op", "id", "new_capital", "new_parent_id"]

SEED_PARENT, SEED_CHILD, CHANGE = 0, 1, 2


def _fold(semantics: str, max_children: int):
    coded = semantics == AS_CODED

    def add(out: list[list], row: tuple) -> None:
        for values, value in zip(out, row):
            values.append(value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = None
        parents: dict[int, int] = {}
        kids: dict[int, list] = {}
        sums: dict[int, int] = {}
        counts: dict[int, int] = {}
        # Moved children whose insert has been judged already, with its reason and balance.
        moved: dict[int, tuple] = {}
        last_seq = None
        for batch in batches:
            cols = [batch.column(c).to_pylist() for c in _IN_COLS]
            out = [[] for _ in _OUT.names]
            for grp, phase, seq, ent, op, rid, cap, npid in zip(*cols):
                if grp != group:
                    group, last_seq = grp, None
                    parents, kids, sums, counts, moved = {}, {}, {}, {}, {}
                if phase == SEED_PARENT:
                    parents[rid] = cap
                    continue
                if phase == SEED_CHILD:
                    kids[rid] = [cap, npid]
                    sums[npid] = sums.get(npid, 0) + cap
                    counts[npid] = counts.get(npid, 0) + 1
                    continue
                if seq == last_seq:
                    continue
                last_seq = seq
                reason = None
                is_child = ent == "child"
                if is_child and rid in moved:
                    reason, state = moved.pop(rid)
                    add(out, (seq, ent, op, rid, cap, reason is None, reason, npid, *state, None))
                    continue
                home = None
                if op == "move":
                    # The child leaves its parent before the insert is judged.
                    home = kids.pop(rid, None)
                    op = "delete" if home is None else "insert"
                    if home is not None:
                        sums[home[1]] -= home[0]
                        counts[home[1]] -= 1
                table = kids if is_child else parents
                writes = op == "insert" or op == "update"
                affected = rid if not is_child else (npid if op == "insert" else None)
                old = None
                if op != "insert":
                    if rid not in table:
                        reason = "NO_SUCH_ROW"
                    elif is_child:
                        old, affected = kids[rid]
                    else:
                        old = parents[rid]
                if reason is None and writes:
                    if cap is None or (is_child and npid is None):
                        reason = "NOT_NULL"
                    elif cap > MAX_EIGHT_DIGITS:
                        reason = "OUT_OF_RANGE"
                    elif cap <= 0:
                        reason = "NOT_POSITIVE"
                if reason is None and is_child:
                    if op == "update" and npid != affected:
                        reason = "PARENT_IMMUTABLE"
                    elif op == "insert" and npid not in parents:
                        reason = "PARENT_NOT_FOUND"
                if reason is None and op == "insert" and rid in table:
                    reason = "DUPLICATE_KEY"
                if reason is None:
                    if is_child and op == "insert":
                        s, n = sums.get(npid, 0), counts.get(npid, 0)
                        over = s + cap > parents[npid]
                        if over and (n > 0 or not coded):
                            reason = "INSERT_OVER_BUDGET"
                        elif n + 1 > max_children:
                            reason = "TOO_MANY_CHILDREN"
                    elif is_child and op == "update":
                        after = sums.get(affected, 0) - old + cap
                        limit = parents.get(affected)
                        if limit is None:
                            # A stored child whose parent is not stored.
                            reason = "PARENT_NOT_FOUND"
                        elif cap > old and (after >= limit if coded else after > limit):
                            reason = "UPDATE_OVER_BUDGET"
                    elif op == "update":
                        n, s = counts.get(rid, 0), sums.get(rid, 0)
                        if cap < old and n > 0 and cap < s:
                            reason = "BELOW_ALLOCATED"
                    elif op == "delete" and not is_child:
                        if coded or counts.get(rid, 0) > 0:
                            reason = "HAS_DEPENDENTS"
                if reason is None:
                    if not is_child:
                        if op == "delete":
                            del parents[rid]
                            sums.pop(rid, None)
                            counts.pop(rid, None)
                        else:
                            parents[rid] = cap
                    elif op == "insert":
                        kids[rid] = [cap, npid]
                        sums[npid] = sums.get(npid, 0) + cap
                        counts[npid] = counts.get(npid, 0) + 1
                    elif op == "update":
                        kids[rid][0] = cap
                        sums[affected] = sums.get(affected, 0) - old + cap
                    else:
                        del kids[rid]
                        sums[affected] = sums.get(affected, 0) - old
                        counts[affected] = counts.get(affected, 0) - 1
                    state = (parents.get(affected), sums.get(affected, 0), counts.get(affected, 0))
                else:
                    state = (None, None, None)
                if home is not None:
                    moved[rid] = (reason, state)
                    op, cap, (old, affected) = "delete", None, home
                    if reason is None:
                        # As it stood between the two: without the child, wherever it goes.
                        back = (kids[rid][0], 1) if kids[rid][1] == affected else (0, 0)
                        state = (parents.get(affected), sums[affected] - back[0], counts[affected] - back[1])
                    else:
                        kids[rid] = home
                        sums[affected] += old
                        counts[affected] += 1
                add(out, (seq, ent, op, rid, cap, reason is None, reason, affected, *state, old))
            if out[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, type=f.type) for v, f in zip(out, _OUT)], schema=_OUT
                )

    return run


# Bytes a (parent, group) row takes in a broadcast hash relation, generously.
_GROUP_ROW_BYTES = 64


def _sized_for_broadcast(groups: DataFrame) -> bool:
    """Whether the materialized group table fits the session's broadcast limit.

    The table holds only parents that share a child id, so it is usually small,
    but it grows with the number of moves; it is counted, not assumed.
    """
    # Spark's own accessor reads every way of writing a size, such as 10MB.
    limit_bytes = groups.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if limit_bytes <= 0:
        return False
    return groups.count() * _GROUP_ROW_BYTES <= limit_bytes


def route_to_groups(
    changes: DataFrame, parents: DataFrame, children: DataFrame, groups: DataFrame
) -> DataFrame:
    """Seed and change rows tagged with their group, ready for the ordered fold.

    When the group table is small enough it is broadcast, so the rows are
    shuffled once, by group; otherwise a shuffle join tags them first.
    """
    g = groups.select(F.col("parent_id").alias("_key"), F.col("group_id"))
    if _sized_for_broadcast(groups):
        g = F.broadcast(g)
    grp = F.coalesce("group_id", "_key").alias("grp")
    change_rows = changes.select(
        F.when(F.col("entity") == "parent", F.col("id")).otherwise(F.col("parent_id")).alias("_key"),
        F.lit(CHANGE).alias("phase"),
        "seq",
        "entity",
        "op",
        "id",
        "new_capital",
        "new_parent_id",
    )
    parent_rows = parents.select(
        F.col("id").alias("_key"),
        F.lit(SEED_PARENT).alias("phase"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit("parent").alias("entity"),
        F.lit("seed").alias("op"),
        "id",
        F.col("capitalp").alias("new_capital"),
        F.lit(None).cast("bigint").alias("new_parent_id"),
    )
    child_rows = children.select(
        F.col("casapadre").alias("_key"),
        F.lit(SEED_CHILD).alias("phase"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit("child").alias("entity"),
        F.lit("seed").alias("op"),
        "id",
        F.col("capitalh").alias("new_capital"),
        F.col("casapadre").alias("new_parent_id"),
    )
    rows = change_rows.unionByName(parent_rows).unionByName(child_rows)
    return rows.join(g, "_key", "left").select(grp, *_IN_COLS[1:])


def _seed_touched_groups(rows: DataFrame) -> DataFrame:
    """Keep the change rows and only the seed rows of groups that some change touches."""
    changes = rows.where(F.col("phase") == CHANGE)
    touched = changes.select("grp").distinct()
    if _sized_for_broadcast(touched.withColumnRenamed("grp", "parent_id")):
        touched = F.broadcast(touched)
    seeds = rows.where(F.col("phase") < CHANGE).join(touched, "grp", "left_semi")
    return changes.unionByName(seeds)


def paired_moves(changes: DataFrame) -> DataFrame:
    """The log with each child's delete turned into a ``move`` if the child's next change is an insert.

    A move has the insert's ``new_capital`` and ``new_parent_id``, and its ``seq`` as
    ``insert_seq``. The insert stays in the log, where it takes over the move's verdict.
    """
    distinct = distinct_changes(changes)
    of_child = Window.partitionBy("entity", "id").orderBy("seq")
    following = F.lead(F.struct("op", "seq", "new_capital", "new_parent_id")).over(of_child)
    moves = (F.col("entity") == "child") & (F.col("op") == "delete") & (F.col("following.op") == "insert")
    rows = distinct.withColumn("following", following).withColumn("moves", F.coalesce(moves, F.lit(False)))
    either = lambda name: F.when(F.col("moves"), F.col(f"following.{name}")).otherwise(F.col(name))
    return rows.select(
        "seq", "entity", F.when(F.col("moves"), "move").otherwise(F.col("op")).alias("op"), "id", "parent_id",
        either("new_capital").alias("new_capital"), either("new_parent_id").alias("new_parent_id"),
        F.when(F.col("moves"), F.col("following.seq")).alias("insert_seq"),
    )


def admit(
    changes: DataFrame,
    parents: DataFrame,
    children: DataFrame,
    semantics: str = SPEC,
    max_children: int = MAX_CHILDREN,
    groups: DataFrame | None = None,
    only_touched: bool = False,
) -> DataFrame:
    """Verdicts for every distinct change, in ``seq`` order within each group.

    With ``only_touched`` the snapshot rows of groups the changes never touch
    are left out before the shuffle, which makes a small batch against a large
    snapshot cost in proportion to the batch.

    Returns ``seq, entity, op, id, new_capital, accepted, reason, parent,
    capitalp, suma_capitalh, num_hijas, old_capital``: the reason is the first rule broken (null when accepted);
    ``parent`` is the parent the change affects and the last three columns are
    that parent's state just after an accepted change; ``old_capital`` is the
    before-image of an update or delete.
    """
    if semantics not in (SPEC, AS_CODED):
        raise ValueError(f"unknown semantics {semantics!r}")
    if groups is None:
        groups = parent_groups(changes, children)
    rows = route_to_groups(changes, parents, children, groups)
    if only_touched:
        rows = _seed_touched_groups(rows)
    ordered = rows.repartition("grp").sortWithinPartitions("grp", "phase", "seq")
    return ordered.mapInArrow(_fold(semantics, max_children), VERDICT_SCHEMA)
