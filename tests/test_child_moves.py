"""Moves of child companies, carried out as one step, against a plain sequential statement."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from docledger import jobs, schemas
from docledger.operators import admission, groups
from docledger.plans import changes as plans
from docledger.sources import tables

from reference_admission import admit_sequentially


def move_sequentially(log, parents, children):
    """Verdicts of the moves, and the parents and children after the whole log."""
    changes = sorted({c["seq"]: c for c in log}.values(), key=lambda c: c["seq"])
    following, seen = {}, {}
    for c in reversed(changes):
        if c["entity"] == "child":
            following[c["seq"]] = seen.get(c["id"])
            seen[c["id"]] = c
    capitals, kids, moves, done = dict(parents), {i: [c, p] for i, c, p in children}, {}, set()
    apply = lambda c, caps, kids: admit_sequentially([c], caps, [(i, *k) for i, k in kids.items()])
    for c in changes:
        after = following.get(c["seq"])
        if c["seq"] in done:
            continue
        if c["op"] == "delete" and after and after["op"] == "insert" and c["id"] in kids:
            _, without, others = apply(c, capitals, kids)
            verdict, new_capitals, new_kids = apply(after, without, others)
            reason = verdict[after["seq"]]
            moves[c["seq"]] = (after["seq"], c["id"], kids[c["id"]][1], after["new_parent_id"], reason is None, reason)
            done.add(after["seq"])
            if reason is None:
                capitals, kids = new_capitals, new_kids
        else:
            _, capitals, kids = apply(c, capitals, kids)
    return moves, capitals, kids


def _moved(spark, log, parents, children):
    paired = admission.paired_moves(log)
    verdicts = admission.admit(paired, parents, children, groups=groups.parent_groups(log, children)).persist()
    return plans.child_moves(verdicts, paired), *plans.new_snapshot(verdicts, parents, children), verdicts


def _same(got, want):
    moves, new_parents, new_children, _ = got
    want_moves, capitals, kids = want
    assert {r[0]: tuple(r)[1:] for r in moves.collect()} == want_moves
    assert {r.id: r.capitalp for r in new_parents.collect()} == capitals
    assert {r.id: [r.capitalh, r.casapadre] for r in new_children.collect()} == kids


def _dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_moves_equal_the_sequential_statement(spark, seed):
    # Made up: few parents with tight budgets and few children that change often.
    draw = random.Random(seed)
    parents = [(p, draw.randint(50, 400)) for p in range(1, 7)]
    children = [(i, draw.randint(1, 120), draw.randint(1, 6)) for i in range(10, 26)]
    log = []
    for seq in range(1, 400):
        op, i, p = draw.choice(["delete", "delete", "insert", "insert", "update"]), draw.randint(10, 30), draw.randint(1, 7)
        if draw.random() < 0.1:
            log.append((seq, "parent", draw.choice(["insert", "update", "delete"]), p, p, draw.randint(50, 400), None, None))
        else:
            to = None if op == "delete" or draw.random() < 0.05 else p
            log.append((seq, "child", op, i, p, None if op == "delete" else draw.randint(-5, 150), to, None))
        log += log[-1:] if draw.random() < 0.1 else []
    frames = [spark.createDataFrame(r, s) for r, s in ((log, schemas.CAMBIOS), (parents, schemas.CASAMATRIZ), (children, schemas.CASAHIJA))]
    want = move_sequentially(_dicts(frames[0]), parents, children)
    assert {m[4] for m in want[0].values()} == {True, False}
    got = _moved(spark, *frames)
    _same(got, want)
    # Totals kept from the verdicts are those of the new snapshot.
    kept = {r[0]: tuple(r)[1:] for r in plans.update_control_totals(got[3], *frames[1:]).collect()}
    sums, counts = Counter(), Counter()
    for capital, parent in want[2].values():
        sums[parent] += capital
        counts[parent] += 1
    assert kept == {p: (sums[p], counts[p]) for p in want[1]}


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_job_moves_children_of_the_given_log(spark, data_dir, folder):
    root = str(data_dir / folder)
    log, parents, children = (tables.read(spark, root, n) for n in ("cambios", "casamatriz", "casahija"))
    moves, _, _ = move_sequentially(_dicts(log), [tuple(r) for r in parents.collect()], [tuple(r) for r in children.collect()])
    assert {r[0]: tuple(r)[1:] for r in jobs.child_moves(spark, root).collect()} == moves


def test_refused_move_leaves_the_child_where_it_was(spark):
    # Made up: child 7 does not fit under parent 2, and later grows under parent 1.
    row = lambda seq, op, capital=None, to=None: (seq, "child", op, 7, 1, capital, to, None)
    log = spark.createDataFrame([row(1, "delete"), row(2, "insert", 60, 2), row(3, "update", 30, 1)], schemas.CAMBIOS)
    parents = spark.createDataFrame([(1, 100), (2, 50)], schemas.CASAMATRIZ)
    children = spark.createDataFrame([(7, 20, 1)], schemas.CASAHIJA)
    moves, _, new_children, _ = _moved(spark, log, parents, children)
    assert [tuple(r) for r in moves.collect()] == [(1, 2, 7, 1, 2, False, "INSERT_OVER_BUDGET")]
    assert [tuple(r) for r in new_children.collect()] == [(7, 30, 1)]
