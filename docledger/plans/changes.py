"""What follows from the admission verdicts: new snapshots, totals, audits.

Verdicts come from :func:`docledger.operators.admission.admit` and already
carry each change's ``entity, op, id, new_capital`` and the parent it affects,
so nothing here joins back to the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docledger.operators import changes as ch


def accepted(verdicts: DataFrame) -> DataFrame:
    return verdicts.where("accepted")


def new_snapshot(
    verdicts: DataFrame, parents: DataFrame, children: DataFrame, order: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parents and children with every accepted change applied in ``order``, by default that of ``seq``.

    Only the last accepted change per key matters (the fold already judged the
    order), so this is one aggregation per table plus an anti join.
    """
    ok = accepted(verdicts)
    order = F.col("seq") if order is None else order

    def last_of(entity: str) -> DataFrame:
        return (
            ok.where(F.col("entity") == entity)
            .groupBy("id")
            .agg(F.max_by(F.struct("op", "new_capital", "parent"), order).alias("last"))
            .select("id", "last.*")
        )

    lp, lc = last_of("parent"), last_of("child")
    new_parents = parents.join(lp.select("id"), "id", "left_anti").unionByName(
        lp.where(F.col("op") != "delete").select("id", F.col("new_capital").alias("capitalp"))
    )
    new_children = children.join(lc.select("id"), "id", "left_anti").unionByName(
        lc.where(F.col("op") != "delete").select(
            "id", F.col("new_capital").alias("capitalh"), F.col("parent").alias("casapadre")
        )
    )
    return new_parents, new_children


def snapshot_rows(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Both tables as one ``entity, id, capital, casapadre`` listing."""
    return parents.select(
        F.lit("parent").alias("entity"),
        "id",
        F.col("capitalp").alias("capital"),
        F.lit(None).cast("bigint").alias("casapadre"),
    ).unionByName(
        children.select(F.lit("child").alias("entity"), "id", F.col("capitalh").alias("capital"), "casapadre")
    )


def update_control_totals(verdicts: DataFrame, parents: DataFrame, children: DataFrame, order: Column | None = None) -> DataFrame:
    """Control totals kept incrementally: snapshot totals plus signed deltas.

    Child insert ``(+new, +1)``, delete ``(-old, -1)``, update ``(new - old, 0)``,
    summed per parent (map-side combined) and added to the snapshot totals. An
    accepted parent insert starts from the stored children that already name the
    parent, if any, and a parent delete drops the row.
    """
    ok = accepted(verdicts)
    kid = ok.where(F.col("entity") == "child")
    d_sum = (
        F.when(F.col("op") == "insert", F.col("new_capital"))
        .when(F.col("op") == "delete", -F.col("old_capital"))
        .otherwise(F.col("new_capital") - F.col("old_capital"))
    )
    d_num = F.when(F.col("op") == "insert", 1).when(F.col("op") == "delete", -1).otherwise(0)
    deltas = kid.groupBy(F.col("parent").alias("id_casamatriz")).agg(
        F.sum(d_sum).alias("d_sum"), F.sum(d_num).cast("bigint").alias("d_num")
    )
    last_parent = (
        ok.where(F.col("entity") == "parent")
        .groupBy(F.col("id").alias("id_casamatriz"))
        .agg(F.max_by("op", F.col("seq") if order is None else order).alias("last_op"))
    )
    zero = F.lit(0).cast("bigint")
    keys = parents.select(F.col("id").alias("id_casamatriz")).unionByName(
        last_parent.where(F.col("last_op") != "delete").select("id_casamatriz")
    ).distinct()
    base = ch.control_totals(keys.select(F.col("id_casamatriz").alias("id")), children)
    return (
        keys.join(last_parent, "id_casamatriz", "left")
        .where(F.col("last_op").isNull() | (F.col("last_op") != "delete"))
        .join(base, "id_casamatriz", "left")
        .join(deltas, "id_casamatriz", "left")
        .select(
            "id_casamatriz",
            (F.coalesce("suma_capitalh", zero) + F.coalesce("d_sum", zero)).alias("suma_capitalh"),
            (F.coalesce("num_hijas", zero) + F.coalesce("d_num", zero)).alias("num_hijas"),
        )
    )


# Refusals that later deletes and capital changes may have made void.
MAY_FIT_LATER = ("PARENT_NOT_FOUND", "INSERT_OVER_BUDGET", "TOO_MANY_CHILDREN")


def rejected_inserts(verdicts: DataFrame) -> DataFrame:
    """Child inserts refused for want of a parent, of budget or of a free place, as changes to judge again.

    ``first_reason`` keeps why they were refused.
    """
    refused = verdicts.where((F.col("entity") == "child") & (F.col("op") == "insert") & F.col("reason").isin(*MAY_FIT_LATER))
    return refused.select(
        "seq", "entity", "op", "id", F.col("parent").alias("parent_id"), "new_capital",
        F.col("parent").alias("new_parent_id"), F.col("reason").alias("first_reason"),
    )


def child_moves(verdicts: DataFrame, paired: DataFrame) -> DataFrame:
    """What became of every move of a child: where it was, where it should go, and why it could not.

    ``paired`` is the log from :func:`docledger.operators.admission.paired_moves` and
    ``verdicts`` what came of it. A delete of a child that did not exist is no move.
    """
    moves = paired.where(F.col("op") == "move").select("seq", "insert_seq", F.col("new_parent_id").alias("to_parent"))
    judged = verdicts.where("accepted or reason <> 'NO_SUCH_ROW'").select("seq", "id", F.col("parent").alias("from_parent"), "accepted", "reason")
    return moves.join(judged, "seq").select(
        F.col("seq").alias("delete_seq"), "insert_seq", "id", "from_parent", "to_parent", F.col("accepted").alias("moved"), "reason"
    )


def company_history(verdicts: DataFrame, parents: DataFrame, children: DataFrame) -> DataFrame:
    """One row for every capital that a parent or child has held: ``entity, id, valid_from, valid_to, capital, casapadre``.

    ``valid_from`` and ``valid_to`` are the changes that began and ended it, null
    for rows of the snapshot and for current ones. Each accepted change of an id
    ends what came before it, and all but deletes begin something new.
    """
    changed = accepted(verdicts).select(
        "entity", "id", F.col("seq").alias("valid_from"), "op", F.col("new_capital").alias("capital"),
        F.when(F.col("entity") == "child", F.col("parent")).alias("casapadre"),
    )
    stored = snapshot_rows(parents, children).withColumns({"valid_from": F.lit(None).cast("bigint"), "op": F.lit("insert")})
    of_id = Window.partitionBy("entity", "id").orderBy(F.col("valid_from").asc_nulls_first())
    return (
        changed.unionByName(stored)
        .withColumn("valid_to", F.lead("valid_from").over(of_id))
        .where(F.col("op") != "delete")
        .select("entity", "id", "valid_from", "valid_to", "capital", "casapadre")
    )


def company_deltas(history: DataFrame, ends: list[int]) -> DataFrame:
    """What differs between consecutive versions: ``version, entity, id, op, capital, casapadre``.

    ``ends`` lists the last ``seq`` of each version, from the first on. A row that
    ends a version as it began gives none.
    """
    version = lambda seq: F.when(F.col(seq).isNotNull(), F.size(F.filter(F.lit(ends), lambda e: e < F.col(seq))) + 1)
    periods = history.withColumns({"began": version("valid_from"), "ended": version("valid_to")})
    row, keys = F.struct("capital", "casapadre"), ["version", "entity", "id"]
    # What a version changed stood before it and ended in it, or began in it and still stands after it.
    was = periods.where(F.col("ended").isNotNull() & (F.coalesce("began", F.lit(0)) < F.col("ended")))
    now = periods.where(F.col("began").isNotNull() & (F.col("ended").isNull() | (F.col("ended") > F.col("began"))))
    both = was.select(F.col("ended").alias("version"), "entity", "id", row.alias("was")).join(
        now.select(F.col("began").alias("version"), "entity", "id", row.alias("now")), keys, "full"
    )
    op = F.when(F.col("was").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
    return both.where(~F.col("was").eqNullSafe(F.col("now"))).select(*keys, op.alias("op"), "now.capital", "now.casapadre")


def rejection_summary(verdicts: DataFrame) -> DataFrame:
    """Distinct changes and their capital per ``entity, op, reason`` (null = accepted)."""
    return verdicts.groupBy("entity", "op", "reason").agg(
        F.count(F.lit(1)).alias("changes"), F.sum("new_capital").alias("capital")
    )


def admission_balances(verdicts: DataFrame) -> DataFrame:
    """Each accepted change with the affected parent's state just after it."""
    return accepted(verdicts).select("seq", "parent", "capitalp", "suma_capitalh", "num_hijas")


def overtaken_by(rows: DataFrame, bucket: str = "hour") -> DataFrame:
    """For each ``seq, logged_at`` row, the greatest ``seq`` logged strictly earlier.

    That is a prefix maximum over arrival time, computed in two levels so no
    window spans the whole log: within each time bucket (a window partitioned by
    bucket), and across buckets (one row per bucket: a table bounded by the time
    span of the log, broadcast back).
    """
    per_time = rows.groupBy("logged_at").agg(F.max("seq").alias("m")).withColumn(
        "b", F.date_trunc(bucket, "logged_at")
    )
    in_bucket = Window.partitionBy("b").orderBy("logged_at").rowsBetween(Window.unboundedPreceding, -1)
    per_time = per_time.withColumn("before_in_bucket", F.max("m").over(in_bucket))
    buckets = per_time.groupBy("b").agg(F.max("m").alias("bm"))
    across = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("before_bucket", F.max("bm").over(across)).select("b", "before_bucket")
    prefix = per_time.join(F.broadcast(buckets), "b").select(
        "logged_at", F.greatest("before_in_bucket", "before_bucket").alias("overtaken_by")
    )
    return rows.join(prefix, "logged_at")


def late_changes(cambios: DataFrame) -> DataFrame:
    """Changes that arrived after a change with a higher ``seq``, and the highest such ``seq``."""
    rows = cambios.select("seq", "logged_at").dropDuplicates(["seq"])
    return (
        overtaken_by(rows)
        .where(F.col("overtaken_by") > F.col("seq"))
        .select("seq", "logged_at", "overtaken_by")
    )
