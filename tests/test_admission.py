"""Ordered admission: the worked cases, and agreement with a sequential reference."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docledger.operators import admission, changes as ch
from docledger.plans import changes as plans
from docledger.schemas import CAMBIOS, CASAHIJA, CASAMATRIZ
from docledger.sources import tables

from reference_admission import admit_sequentially

SEED_PARENTS = [(1, 1000), (2, 2000), (3, 1000)]
SEED_CHILDREN = [(1, 300, 1), (2, 300, 1), (3, 350, 1), (4, 400, 2), (5, 1500, 2)]
# (case, entity, op, id, parent_id, new_capital, new_parent_id, spec, as_coded)
CASES = [
    ("insert_over", "child", "insert", 9, 2, 125, 2, "INSERT_OVER_BUDGET", "INSERT_OVER_BUDGET"),
    ("insert_fits", "child", "insert", 11, 2, 80, 2, None, None),
    ("lower_fits", "parent", "update", 1, 1, 990, None, None, None),
    ("lower_under", "parent", "update", 1, 1, 949, None, "BELOW_ALLOCATED", "BELOW_ALLOCATED"),
    ("raise_over", "child", "update", 1, 1, 400, 1, "UPDATE_OVER_BUDGET", "UPDATE_OVER_BUDGET"),
    ("raise_fits", "child", "update", 1, 1, 349, 1, None, None),
    ("insert_equal", "child", "insert", 12, 2, 100, 2, None, None),
    ("lower_equal", "parent", "update", 1, 1, 950, None, None, None),
    ("raise_equal", "child", "update", 1, 1, 350, 1, None, "UPDATE_OVER_BUDGET"),
    ("first_child", "child", "insert", 13, 3, 5000, 3, "INSERT_OVER_BUDGET", None),
    ("reparent", "child", "update", 1, 1, 300, 2, "PARENT_IMMUTABLE", "PARENT_IMMUTABLE"),
    ("same_parent", "child", "update", 1, 1, 300, 1, None, None),
    ("orphan", "child", "insert", 14, 99, 10, 99, "PARENT_NOT_FOUND", "PARENT_NOT_FOUND"),
    ("duplicate", "child", "insert", 1, 1, 10, 1, "DUPLICATE_KEY", "DUPLICATE_KEY"),
    ("duplicate_elsewhere", "child", "insert", 1, 3, 10, 3, "DUPLICATE_KEY", "DUPLICATE_KEY"),
    ("zero", "child", "insert", 15, 3, 0, 3, "NOT_POSITIVE", "NOT_POSITIVE"),
    ("null", "child", "insert", 16, 3, None, 3, "NOT_NULL", "NOT_NULL"),
    ("too_wide", "parent", "insert", 4, 4, 100000000, None, "OUT_OF_RANGE", "OUT_OF_RANGE"),
    ("missing", "child", "delete", 99, 1, None, None, "NO_SUCH_ROW", "NO_SUCH_ROW"),
    ("delete_parent", "parent", "delete", 1, 1, None, None, "HAS_DEPENDENTS", "HAS_DEPENDENTS"),
    ("delete_childless", "parent", "delete", 3, 3, None, None, None, "HAS_DEPENDENTS"),
    ("reject_is_free", "child", "insert", 9, 2, 125, 2, "INSERT_OVER_BUDGET", "INSERT_OVER_BUDGET"),
    ("reject_is_free", "child", "insert", 11, 2, 80, 2, None, None),
    ("reject_is_free", "child", "insert", 12, 2, 80, 2, "INSERT_OVER_BUDGET", "INSERT_OVER_BUDGET"),
    ("cap", "child", "insert", 20, 1, 10, 1, None, None),
    ("cap", "child", "insert", 21, 1, 10, 1, None, None),
    ("cap", "child", "insert", 22, 1, 10, 1, "TOO_MANY_CHILDREN", "TOO_MANY_CHILDREN"),
    ("cap", "child", "delete", 3, 1, None, None, None, None),
    ("cap", "child", "insert", 22, 1, 380, 1, None, None),
    ("move", "child", "delete", 4, 2, None, None, None, None),
    ("move", "child", "insert", 4, 3, 400, 3, None, None),
]
STRIDE = 1000  # each case gets its own id range, so all cases run in one job


def _case_tables(spark):
    names = list(dict.fromkeys(c[0] for c in CASES))
    parents, children, log, expected = [], [], [], {}
    for k, name in enumerate(names):
        off = (k + 1) * STRIDE
        parents += [(pid + off, cap) for pid, cap in SEED_PARENTS]
        children += [(cid + off, cap, par + off) for cid, cap, par in SEED_CHILDREN]
        for step, c in enumerate(x for x in CASES if x[0] == name):
            _, ent, op, rid, par, cap, npid, spec, coded = c
            seq = off + step
            new_parent = None if npid is None else npid + off
            log.append((seq, ent, op, rid + off, par + off, cap, new_parent, None))
            expected[seq] = (name, spec, coded)
    return (
        spark.createDataFrame(log, CAMBIOS),
        spark.createDataFrame(parents, CASAMATRIZ),
        spark.createDataFrame(children, CASAHIJA),
        expected,
    )


@pytest.mark.parametrize("semantics", ["spec", "as_coded"])
def test_worked_cases(spark, semantics):
    log, parents, children, expected = _case_tables(spark)
    got = {r.seq: r.reason for r in admission.admit(log, parents, children, semantics).collect()}
    col = 1 if semantics == "spec" else 2
    wrong = {seq: (exp[0], exp[col], got.get(seq)) for seq, exp in expected.items() if got.get(seq, "?") != exp[col]}
    assert not wrong


def test_repeated_delivery_counts_once(spark):
    log, parents, children, _ = _case_tables(spark)
    doubled = log.unionByName(log)
    verdicts = admission.admit(doubled, parents, children)
    assert verdicts.count() == log.count()


def _as_dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("semantics", ["spec", "as_coded"])
def test_matches_sequential_reference(spark, data_dir, folder, semantics):
    root = str(data_dir / folder)
    cambios = tables.read(spark, root, "cambios")
    parents = tables.read(spark, root, "casamatriz")
    children = tables.read(spark, root, "casahija")
    want, final_parents, final_kids = admit_sequentially(
        _as_dicts(cambios),
        [(r.id, r.capitalp) for r in parents.collect()],
        [(r.id, r.capitalh, r.casapadre) for r in children.collect()],
        semantics,
    )
    verdicts = admission.admit(cambios, parents, children, semantics).cache()
    got = {r.seq: r.reason for r in verdicts.select("seq", "reason").collect()}
    assert got == want
    new_parents, new_children = plans.new_snapshot(verdicts, parents, children)
    assert {(r.id, r.capitalp) for r in new_parents.collect()} == set(final_parents.items())
    assert {(r.id, r.capitalh, r.casapadre) for r in new_children.collect()} == {
        (k, v[0], v[1]) for k, v in final_kids.items()
    }
    if semantics == "spec":
        totals = plans.update_control_totals(verdicts, parents, children)
        recomputed = ch.control_totals(new_parents, new_children)
        assert sorted(totals.collect()) == sorted(recomputed.collect())
        balances = plans.admission_balances(verdicts).where(F.col("capitalp").isNotNull())
        assert balances.where(F.col("suma_capitalh") < 0).isEmpty()


@pytest.mark.parametrize("semantics", ["spec", "as_coded"])
def test_group_state_survives_arrow_batch_boundaries(spark, data_dir, semantics):
    """Tiny Arrow batches split every group across batches; verdicts must not change."""
    root = str(data_dir / "odd")
    cambios = tables.read(spark, root, "cambios")
    parents = tables.read(spark, root, "casamatriz")
    children = tables.read(spark, root, "casahija")
    want = {r.seq: r.reason for r in admission.admit(cambios, parents, children, semantics).collect()}
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        got = {r.seq: r.reason for r in admission.admit(cambios, parents, children, semantics).collect()}
    finally:
        spark.conf.set(key, before)
    assert got == want


def test_seeding_only_touched_groups_changes_nothing(spark, data_dir):
    root = str(data_dir / "odd")
    log = tables.read(spark, root, "cambios")
    first_third = log.agg(F.percentile_approx("seq", 0.3)).first()[0]
    cambios = log.where(F.col("seq") <= first_third)  # an early batch of the log
    parents = tables.read(spark, root, "casamatriz")
    children = tables.read(spark, root, "casahija")
    every = {r.seq: r.reason for r in admission.admit(cambios, parents, children).collect()}
    touched = {r.seq: r.reason for r in admission.admit(cambios, parents, children, only_touched=True).collect()}
    assert touched == every


@pytest.mark.parametrize("threshold", ["10MB", "-1", "10485760"])
def test_any_spelling_of_the_broadcast_threshold(spark, threshold):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, threshold)
    try:
        groups = spark.createDataFrame([(1, 1)], "parent_id long, group_id long")
        assert admission._sized_for_broadcast(groups) == (threshold != "-1")
    finally:
        spark.conf.set(key, before)
