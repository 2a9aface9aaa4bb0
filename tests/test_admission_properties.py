"""Random change logs: the Spark fold agrees with the sequential reference.

Each example is a batch of small random hierarchies and logs, given disjoint id
ranges and run through one admission job, so the groups of one example never
touch another's.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docledger.operators import admission
from docledger.schemas import CAMBIOS, CASAHIJA, CASAMATRIZ

from reference_admission import admit_sequentially

STRIDE = 100
capital = st.one_of(st.none(), st.integers(-5, 0), st.integers(1, 3000), st.just(100_000_000))


@st.composite
def world(draw):
    n_parents = draw(st.integers(1, 4))
    parents = [(p, draw(st.integers(1, 3000))) for p in range(1, n_parents + 1)]
    children = []
    for cid in range(10, 10 + draw(st.integers(0, 8))):
        children.append((cid, draw(st.integers(1, 800)), draw(st.integers(1, n_parents))))
    log = []
    for seq in range(1, draw(st.integers(1, 25)) + 1):
        entity = draw(st.sampled_from(["parent", "child"]))
        op = draw(st.sampled_from(["insert", "update", "delete"]))
        if entity == "parent":
            rid = draw(st.integers(1, n_parents + 1))
            row = (seq, entity, op, rid, rid, None if op == "delete" else draw(capital), None)
        else:
            rid = draw(st.integers(10, 22))
            par = draw(st.integers(1, n_parents + 1))
            new_par = None if op == "delete" else draw(st.one_of(st.none(), st.just(par), st.integers(1, n_parents + 1)))
            row = (seq, entity, op, rid, par, None if op == "delete" else draw(capital), new_par)
        log.append(row)
        if draw(st.integers(0, 9)) == 0:
            log.append(row)  # a repeated delivery
    return parents, children, log


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(worlds=st.lists(world(), min_size=5, max_size=12), semantics=st.sampled_from(["spec", "as_coded"]))
def test_fold_matches_reference(spark, worlds, semantics):
    all_p, all_c, all_log, want = [], [], [], {}
    for k, (parents, children, log) in enumerate(worlds):
        off = (k + 1) * STRIDE
        ps = [(p + off, c) for p, c in parents]
        cs = [(i + off, c, p + off) for i, c, p in children]
        ls = [
            (s + off * 1000, e, o, i + off, par + off, cap, None if np is None else np + off, None)
            for s, e, o, i, par, cap, np in log
        ]
        reasons, _, _ = admit_sequentially(
            [dict(zip(CAMBIOS.fieldNames(), r)) for r in ls], ps, cs, semantics
        )
        want.update(reasons)
        all_p += ps
        all_c += cs
        all_log += ls
    verdicts = admission.admit(
        spark.createDataFrame(all_log, CAMBIOS),
        spark.createDataFrame(all_p, CASAMATRIZ),
        spark.createDataFrame(all_c, CASAHIJA),
        semantics,
    )
    assert {r.seq: r.reason for r in verdicts.collect()} == want
