"""Admission in ranges, publishing in versions, history and second chances."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from docledger import jobs, schemas
from docledger.operators import admission
from docledger.operators import changes as ch
from docledger.plans import changes as plans
from docledger.plans import ranges
from docledger.sources import tables


def _tables(spark, root, log="cambios"):
    return [tables.read(spark, root, n) for n in (log, "casamatriz", "casahija")]


def _verdicts(df):
    return Counter(tuple(r) for r in df.select("seq", "accepted", "reason").collect())


@pytest.mark.parametrize(("folder", "n"), [("odd", 1), ("sf0.001", 2), ("sf0.001", 4), ("odd", 7)])
def test_ranges_give_the_verdicts_of_one_pass(spark, data_dir, folder, n):
    root = str(data_dir / folder)
    log, parents, children = _tables(spark, root, "cambios_concentrados")
    assert _verdicts(jobs.admit_changes_partitioned(spark, root, n)) == _verdicts(admission.admit(log, parents, children))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_holds_every_snapshot(spark, data_dir, folder):
    root = str(data_dir / folder)
    log, parents, children = _tables(spark, root)
    verdicts = admission.admit(log, parents, children).persist()
    history = plans.company_history(verdicts, parents, children).persist()
    assert history.count() == history.select("entity", "id", "valid_from").distinct().count()
    ends = log.agg(F.percentile_approx("seq", [0.1, 0.5, 0.9]), F.max("seq")).first()
    ends = [*ends[0], ends[1]]
    before, deltas = plans.snapshot_rows(parents, children), plans.company_deltas(history, ends).persist()
    for number, k in enumerate(ends, 1):
        live = history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= k)) & (F.col("valid_to").isNull() | (F.col("valid_to") > k)))
        want = plans.snapshot_rows(*plans.new_snapshot(verdicts.where(F.col("seq") <= k), parents, children))
        assert Counter(live.select(want.columns).collect()) == Counter(want.collect())
        # The deltas are what differs from the version before.
        old, new = ({(r.entity, r.id): (r.capital, r.casapadre) for r in df.collect()} for df in (before, want))
        changed = {key: ("update" if key in old and key in new else "insert" if key in new else "delete", *new.get(key, (None, None)))
                   for key in old.keys() | new.keys() if old.get(key) != new.get(key)}
        got = {(r.entity, r.id): (r.op, r.capital, r.casapadre) for r in deltas.where(F.col("version") == number).collect()}
        assert got == changed
        before = want


def test_deltas_lead_to_the_last_snapshot(spark, data_dir):
    root = str(data_dir / "sf0.001")
    log, parents, children = _tables(spark, root)
    deltas = jobs.company_deltas(spark, root, 3)
    live = {(r.entity, r.id): (r.capital, r.casapadre) for r in plans.snapshot_rows(parents, children).collect()}
    for r in deltas.orderBy("version").collect():
        assert ((r.entity, r.id) in live) == (r.op != "insert")
        live.pop((r.entity, r.id), None)
        if r.op != "delete":
            live[r.entity, r.id] = (r.capital, r.casapadre)
    want = plans.snapshot_rows(*plans.new_snapshot(admission.admit(log, parents, children), parents, children))
    assert live == {(r.entity, r.id): (r.capital, r.casapadre) for r in want.collect()}
    assert {r.version for r in deltas.collect()} == {1, 2, 3}
    assert Counter(jobs.company_deltas(spark, root, 3).collect()) == Counter(deltas.collect())


def test_an_id_that_comes_back_has_two_lives(spark):
    # Made up: child 7 is deleted under parent 1 and inserted again under parent 2.
    row = lambda seq, entity, op, id, parent, capital=None, to=None: (seq, entity, op, id, parent, capital, to, None)
    log = spark.createDataFrame([row(1, "child", "delete", 7, 1), row(2, "child", "insert", 7, 2, 30, 2)], schemas.CAMBIOS)
    parents = spark.createDataFrame([(1, 100), (2, 50)], schemas.CASAMATRIZ)
    children = spark.createDataFrame([(7, 20, 1)], schemas.CASAHIJA)
    history = plans.company_history(admission.admit(log, parents, children), parents, children).where("entity = 'child'")
    assert {tuple(r) for r in history.collect()} == {("child", 7, None, 1, 20, 1), ("child", 7, 2, None, 30, 2)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_third_judgement_would_accept_none(spark, data_dir, folder):
    root = str(data_dir / folder)
    log, parents, children = _tables(spark, root)
    verdicts = admission.admit(log, parents, children)
    got = jobs.readmit_rejected_inserts(spark, root)
    first = {r.seq: r.reason for r in verdicts.where("entity = 'child' and op = 'insert'").collect() if r.reason in plans.MAY_FIT_LATER}
    assert {r.seq: r.first_reason for r in got.collect()} == first
    after = plans.new_snapshot(verdicts, parents, children)
    again = admission.admit(plans.rejected_inserts(verdicts), *after)
    third = admission.admit(plans.rejected_inserts(again), *plans.new_snapshot(again, *after))
    assert third.where("accepted").isEmpty()


def test_children_of_parents_that_are_not_stored(spark):
    # Made up: child 7 names parent 3, which only the log inserts.
    row = lambda seq, entity, op, id, parent, capital=None, to=None: (seq, entity, op, id, parent, capital, to, None)
    log = spark.createDataFrame([row(1, "parent", "insert", 3, 3, 100), row(2, "child", "insert", 8, 3, 5, 3)], schemas.CAMBIOS)
    parents = spark.createDataFrame([(1, 100)], schemas.CASAMATRIZ)
    children = spark.createDataFrame([(7, 20, 3)], schemas.CASAHIJA)
    totals = plans.update_control_totals(admission.admit(log, parents, children), parents, children)
    assert {tuple(r) for r in totals.collect()} == {(1, 0, 0), (3, 25, 2)}
    raised = spark.createDataFrame([row(1, "child", "update", 7, 3, 90, 3)], schemas.CAMBIOS)
    assert [tuple(r) for r in ch.guard_child_increase(raised, parents, children).collect()] == [(1, True, None)]
