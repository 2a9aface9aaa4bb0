"""Checks and guards over a log of proposed changes to the parent/child tables.

A change row carries ``seq, entity ('parent'|'child'), op ('insert'|'update'|
'delete'), id, parent_id, new_capital, new_parent_id``. Every job here judges
each change on its own against one snapshot of ``casamatriz`` (parents) and
``casahija`` (children); ordered admission, where changes see each other, is
:mod:`docledger.operators.admission`.

All of these are joins and aggregations keyed by parent or row id; none needs
the log in order, so they run fully in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The widest capital or key the tables declare: eight decimal digits.
MAX_EIGHT_DIGITS = 99_999_999
MAX_CHILDREN = 5

SPEC = "spec"
AS_CODED = "as_coded"


def distinct_changes(cambios: DataFrame) -> DataFrame:
    """One row per ``seq``: a repeated delivery is an identical copy and counts once."""
    return cambios.dropDuplicates(["seq"])


def _is(entity: str | None = None, op: str | None = None) -> Column:
    cond = F.lit(True)
    if entity:
        cond = cond & (F.col("entity") == entity)
    if op:
        cond = cond & (F.col("op") == op)
    return cond


def control_totals(parents: DataFrame, children: DataFrame) -> DataFrame:
    """``id_casamatriz, suma_capitalh, num_hijas`` for every parent (0 when childless).

    Children are summed per parent first (map-side combined), then left-joined
    from the parents, so a child whose parent is missing is not counted.
    """
    sums = children.groupBy(F.col("casapadre").alias("id")).agg(
        F.sum("capitalh").alias("suma_capitalh"), F.count(F.lit(1)).alias("num_hijas")
    )
    zero = F.lit(0).cast("bigint")
    return parents.select("id").join(sums, "id", "left").select(
        F.col("id").alias("id_casamatriz"),
        F.coalesce("suma_capitalh", zero).alias("suma_capitalh"),
        F.coalesce("num_hijas", zero).alias("num_hijas"),
    )


def hierarchy_audit(parents: DataFrame, children: DataFrame, max_children: int = MAX_CHILDREN) -> DataFrame:
    """Parents whose current children exceed the budget or the child cap."""
    totals = control_totals(parents, children).withColumnRenamed("id_casamatriz", "id")
    return (
        parents.join(totals, "id")
        .withColumn("over_budget", F.col("suma_capitalh") > F.col("capitalp"))
        .withColumn("too_many", F.col("num_hijas") > F.lit(max_children))
        .where(F.col("over_budget") | F.col("too_many"))
        .select("id", "capitalp", "suma_capitalh", "num_hijas", "over_budget", "too_many")
    )


def _snapshot_ids(parents: DataFrame, children: DataFrame) -> DataFrame:
    return parents.select(F.lit("parent").alias("entity"), "id").unionByName(
        children.select(F.lit("child").alias("entity"), "id")
    )


def check_primary_key(changes: DataFrame, parents: DataFrame, children: DataFrame) -> DataFrame:
    """Inserts whose id exists in its entity's snapshot or is inserted twice in the log."""
    inserts = changes.where(_is(op="insert")).select("seq", "entity", "id")
    # Counted map-side, then matched back by a semi join: an id proposed very
    # often costs one row per task in the count, and its rows can be split.
    proposed_twice = (
        inserts.groupBy("entity", "id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    )
    repeated = inserts.join(proposed_twice.select("entity", "id"), ["entity", "id"], "left_semi")
    existing = inserts.join(_snapshot_ids(parents, children), ["entity", "id"], "left_semi")
    return (
        repeated.select("seq")
        .unionByName(existing.select("seq"))
        .distinct()
        .select("seq", F.lit("DUPLICATE_KEY").alias("reason"))
    )


def row_rule_reason() -> Column:
    """The first rule a change breaks on its own, without looking at any table.

    ``NOT_NULL`` (insert or update without a capital, or child insert or update
    without a parent), then ``OUT_OF_RANGE`` (over eight digits), then
    ``NOT_POSITIVE``; null when the row passes.
    """
    writes = F.col("op").isin("insert", "update")
    cap = F.col("new_capital")
    missing = cap.isNull() | ((F.col("entity") == "child") & F.col("new_parent_id").isNull())
    return (
        F.when(writes & missing, F.lit("NOT_NULL"))
        .when(writes & (cap > F.lit(MAX_EIGHT_DIGITS)), F.lit("OUT_OF_RANGE"))
        .when(writes & (cap <= 0), F.lit("NOT_POSITIVE"))
    )


def not_null_failures(changes: DataFrame) -> DataFrame:
    """``seq, field`` for inserts and updates missing a required value."""
    writes = changes.where(F.col("op").isin("insert", "update"))
    capital = writes.where(F.col("new_capital").isNull()).select(
        "seq", F.lit("new_capital").alias("field")
    )
    parent = writes.where(_is(entity="child") & F.col("new_parent_id").isNull()).select(
        "seq", F.lit("new_parent_id").alias("field")
    )
    return capital.unionByName(parent)


def check_predicate(changes: DataFrame) -> DataFrame:
    """``seq, new_capital`` of inserts and updates whose capital is not positive."""
    return changes.where(
        F.col("op").isin("insert", "update") & (F.col("new_capital") <= 0)
    ).select("seq", "new_capital")


def check_bounds(changes: DataFrame, limit: int = MAX_EIGHT_DIGITS) -> DataFrame:
    """``seq, field`` for every key or capital wider than the declared eight digits."""
    fields = ["id", "parent_id", "new_capital", "new_parent_id"]
    cells = changes.select(
        "seq",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
        ).alias("cell"),
    )
    return cells.where(F.col("cell.value") > F.lit(limit)).select("seq", "cell.field")


def check_foreign_key(changes: DataFrame, parents: DataFrame) -> DataFrame:
    """Child inserts into a parent the snapshot does not have."""
    inserts = changes.where(_is("child", "insert") & F.col("new_parent_id").isNotNull())
    return inserts.join(
        parents.select(F.col("id").alias("new_parent_id")), "new_parent_id", "left_anti"
    ).select("seq", "new_parent_id")


def check_delete_restrict(
    changes: DataFrame, parents: DataFrame, children: DataFrame, semantics: str = SPEC
) -> DataFrame:
    """Parent deletes that a restricting key refuses, with the parent's child count.

    ``spec``: the parent still has children. ``as_coded``: any existing parent,
    since its control row always refers to it.
    """
    deletes = changes.where(_is("parent", "delete")).select("seq", "id")
    counts = children.groupBy(F.col("casapadre").alias("id")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    if semantics == AS_CODED:
        return (
            deletes.join(parents.select("id"), "id", "left_semi")
            .join(counts, "id", "left")
            .select("seq", F.coalesce("n_children", F.lit(0).cast("bigint")).alias("n_children"))
        )
    return deletes.join(counts, "id").select("seq", "n_children")


def classify_changes(changes: DataFrame, parents: DataFrame, children: DataFrame) -> DataFrame:
    """Attach the before-image and flag increases, decreases and parent moves."""
    before = parents.select(
        F.lit("parent").alias("entity"),
        "id",
        F.col("capitalp").alias("old_capital"),
        F.lit(None).cast("bigint").alias("old_parent_id"),
    ).unionByName(
        children.select(
            F.lit("child").alias("entity"),
            "id",
            F.col("capitalh").alias("old_capital"),
            F.col("casapadre").alias("old_parent_id"),
        )
    ).withColumn("found", F.lit(True))
    j = changes.join(before, ["entity", "id"], "left")
    return j.select(
        "seq",
        F.coalesce("found", F.lit(False)).alias("found"),
        "old_capital",
        "old_parent_id",
        F.coalesce(F.col("new_capital") > F.col("old_capital"), F.lit(False)).alias("increased"),
        F.coalesce(F.col("new_capital") < F.col("old_capital"), F.lit(False)).alias("decreased"),
        F.coalesce(
            _is("child", "update") & (F.col("new_parent_id") != F.col("old_parent_id")),
            F.lit(False),
        ).alias("reparented"),
    )


def lookup_budget(changes: DataFrame, parents: DataFrame, children: DataFrame) -> DataFrame:
    """For each change: its ``parent_id``'s capital, allocated child capital and count."""
    totals = control_totals(parents, children).withColumnRenamed("id_casamatriz", "parent_id")
    zero = F.lit(0).cast("bigint")
    return (
        changes.select("seq", "parent_id")
        .join(parents.select(F.col("id").alias("parent_id"), "capitalp"), "parent_id", "left")
        .join(totals, "parent_id", "left")
        .select(
            "seq",
            "parent_id",
            "capitalp",
            F.coalesce("suma_capitalh", zero).alias("suma_capitalh"),
            F.coalesce("num_hijas", zero).alias("num_hijas"),
        )
    )


def _verdict(df: DataFrame, rejected: Column, reason: str) -> DataFrame:
    r = F.when(F.coalesce(rejected, F.lit(False)), F.lit(reason))
    return df.select("seq", r.isNull().alias("accepted"), r.alias("reason"))


def _parent_budget(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    totals = control_totals(parents, children)
    return parents.select(F.col("id").alias(key), F.col("capitalp").alias("P")).join(
        totals.select(
            F.col("id_casamatriz").alias(key),
            F.col("suma_capitalh").alias("S"),
            F.col("num_hijas").alias("N"),
        ),
        key,
    )


def guard_child_insert(
    changes: DataFrame, parents: DataFrame, children: DataFrame, semantics: str = SPEC
) -> DataFrame:
    """Child inserts into an existing parent, judged against that parent's budget.

    ``spec``: rejected when ``S + new > P`` (landing on the budget passes).
    ``as_coded``: the same, except that a parent's first child always passes.
    """
    inserts = changes.where(_is("child", "insert") & F.col("new_capital").isNotNull())
    j = inserts.join(_parent_budget(parents, children, "new_parent_id"), "new_parent_id")
    over = (F.col("S") + F.col("new_capital")) > F.col("P")
    if semantics == AS_CODED:
        over = over & (F.col("N") > 0)
    return _verdict(j, over, "INSERT_OVER_BUDGET")


def guard_parent_decrease(changes: DataFrame, parents: DataFrame, children: DataFrame) -> DataFrame:
    """Parent capital cuts below what its children already hold."""
    updates = changes.where(_is("parent", "update") & F.col("new_capital").isNotNull())
    j = updates.join(_parent_budget(parents, children, "id"), "id")
    below = (
        (F.col("new_capital") < F.col("P"))
        & (F.col("N") > 0)
        & (F.col("new_capital") < F.col("S"))
    )
    return _verdict(j, below, "BELOW_ALLOCATED")


def guard_child_increase(
    changes: DataFrame, parents: DataFrame, children: DataFrame, semantics: str = SPEC
) -> DataFrame:
    """Child capital raises judged against the parent's budget.

    ``spec``: rejected when ``new > old`` and ``S - old + new > P``.
    ``as_coded``: landing exactly on the budget (``>= P``) is rejected too.
    A child whose parent is not stored has no budget to exceed, so it passes.
    """
    updates = changes.where(_is("child", "update") & F.col("new_capital").isNotNull())
    kids = children.select("id", F.col("capitalh").alias("old"), F.col("casapadre").alias("_parent"))
    j = updates.join(kids, "id").join(_parent_budget(parents, children, "_parent"), "_parent", "left")
    after = F.col("S") - F.col("old") + F.col("new_capital")
    over = after >= F.col("P") if semantics == AS_CODED else after > F.col("P")
    return _verdict(j, (F.col("new_capital") > F.col("old")) & over, "UPDATE_OVER_BUDGET")


def guard_max_children(
    changes: DataFrame, parents: DataFrame, children: DataFrame, max_children: int = MAX_CHILDREN
) -> DataFrame:
    """Child inserts that would give an existing parent more than ``max_children``."""
    inserts = changes.where(_is("child", "insert"))
    j = inserts.join(_parent_budget(parents, children, "new_parent_id"), "new_parent_id")
    return _verdict(j, (F.col("N") + 1) > F.lit(max_children), "TOO_MANY_CHILDREN")


def guard_parent_immutable(changes: DataFrame, children: DataFrame) -> DataFrame:
    """Child updates that name a parent other than the child's own."""
    updates = changes.where(_is("child", "update"))
    j = updates.join(children.select("id", "casapadre"), "id")
    moved = F.col("new_parent_id").isNotNull() & (F.col("new_parent_id") != F.col("casapadre"))
    return _verdict(j, moved, "PARENT_IMMUTABLE")


def init_control_totals(changes: DataFrame, parents: DataFrame, children: DataFrame) -> DataFrame:
    """Snapshot control totals plus a zero row for each parent id the log inserts anew."""
    base = control_totals(parents, children)
    new_ids = (
        changes.where(_is("parent", "insert"))
        .select(F.col("id").alias("id_casamatriz"))
        .distinct()
        .join(base.select("id_casamatriz"), "id_casamatriz", "left_anti")
    )
    zero = F.lit(0).cast("bigint")
    return base.unionByName(
        new_ids.select("id_casamatriz", zero.alias("suma_capitalh"), zero.alias("num_hijas"))
    )


def last_change_per_key(changes: DataFrame, entity: str) -> DataFrame:
    """The greatest-``seq`` change per id of one entity: ``id, deleted, new_capital, new_parent_id``.

    Takes distinct changes. Each value is of fixed width and kept on its own, so the
    changes are hashed by id and need no sort.
    """
    last = {"deleted": F.col("op") == "delete", "new_capital": F.col("new_capital"), "new_parent_id": F.col("new_parent_id")}
    return (
        changes.where(_is(entity=entity))
        .groupBy("id")
        .agg(*[F.max_by(value, F.col("seq")).alias(name) for name, value in last.items()])
    )


def apply_changes(table: DataFrame, changes: DataFrame, entity: str) -> DataFrame:
    """Merge changes into a snapshot table, last change per key winning, unchecked.

    Rows without changes are kept; the winning change replaces its row with the
    after-image, or removes it when it is a delete. Stored rows and winning changes
    meet in one shuffle by id, so the log is read once.
    """
    after = {"new_capital": "capitalp"} if entity == "parent" else {"new_capital": "capitalh", "new_parent_id": "casapadre"}
    last = last_change_per_key(changes, entity).select(
        "id", *[F.col(new).alias(name) for new, name in after.items()], "deleted", F.lit(False).alias("stored")
    )
    rows = table.select("*", F.lit(False).alias("deleted"), F.lit(True).alias("stored")).unionByName(last)
    # A null id names no row, so no change replaces it.
    replaced = F.col("id").isNotNull() & F.bool_or(~F.col("stored")).over(Window.partitionBy("id"))
    return (
        rows.withColumn("replaced", F.col("stored") & replaced)
        .where(~F.col("deleted") & ~F.col("replaced"))
        .drop("deleted", "stored", "replaced")
    )


def snapshot_constraints(parents: DataFrame, children: DataFrame, limit: int = MAX_EIGHT_DIGITS) -> DataFrame:
    """Stored rows that break the tables' declared constraints.

    One row per ``(entity, id, reason)``: ``DUPLICATE_KEY`` for an id held by
    more than one row, ``NOT_NULL`` for a missing capital (or a child's missing
    parent), ``NOT_POSITIVE``, ``OUT_OF_RANGE`` for an id or capital over eight
    digits, and ``PARENT_NOT_FOUND`` for a child whose parent is not stored.
    Null ids are reported under ``NOT_NULL`` with a null ``id``.
    """
    def rules(df: DataFrame, entity: str, capital: str, *required: str) -> DataFrame:
        # One pass by id finds repeated ids and every broken rule, each once an id.
        cap = F.col(capital)
        missing = F.col("id").isNull() | cap.isNull()
        for column in required:
            missing = missing | F.col(column).isNull()
        found = df.groupBy("id").agg(
            F.bool_or(missing).alias("NOT_NULL"),
            F.bool_or(cap <= 0).alias("NOT_POSITIVE"),
            F.bool_or((cap > F.lit(limit)) | (F.col("id") > F.lit(limit))).alias("OUT_OF_RANGE"),
            (F.col("id").isNotNull() & (F.count(F.lit(1)) > 1)).alias("DUPLICATE_KEY"),
        )
        reasons = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in found.columns if r != "id"]))
        return found.select(F.lit(entity).alias("entity"), "id", F.explode(reasons).alias("reason"))

    orphans = (
        children.where(F.col("casapadre").isNotNull())
        .join(parents.select(F.col("id").alias("casapadre")), "casapadre", "left_anti")
        .select(F.lit("child").alias("entity"), "id", F.lit("PARENT_NOT_FOUND").alias("reason"))
        .distinct()
    )
    return (
        rules(parents, "parent", "capitalp")
        .unionByName(rules(children, "child", "capitalh", "casapadre"))
        .unionByName(orphans)
    )
