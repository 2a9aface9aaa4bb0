"""Publishing, restart points and summaries built on the admission verdicts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from docledger import jobs
from docledger.operators import admission
from docledger.plans import changes as plans
from docledger.sources import tables

from reference_admission import admit_sequentially


def _tables(spark, root):
    return (tables.read(spark, root, n) for n in ("cambios", "casamatriz", "casahija"))


def test_publish_fail_refuses_and_writes_nothing(spark, data_dir, tmp_path):
    before = spark.conf.get("docledger.output.dir")
    spark.conf.set("docledger.output.dir", str(tmp_path))
    try:
        with pytest.raises(jobs.RejectedChanges, match="rejected"):
            jobs.publish_changes_fail(spark, str(data_dir / "sf0.001"))
    finally:
        spark.conf.set("docledger.output.dir", before)
    assert list(tmp_path.iterdir()) == []


def test_publish_fail_publishes_a_clean_log(spark, data_dir, tmp_path):
    root = data_dir / "sf0.001"
    cambios, parents, children = _tables(spark, str(root))
    verdicts = admission.admit(cambios, parents, children)
    clean = cambios.join(verdicts.where("accepted").select("seq"), "seq", "left_semi")
    for name, df in (("cambios", clean), ("casamatriz", parents), ("casahija", children)):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    published = jobs.publish_changes_fail(spark, str(tmp_path))
    want = plans.snapshot_rows(*plans.new_snapshot(verdicts, parents, children))
    assert Counter(published.collect()) == Counter(want.collect())


def test_snapshot_as_of_is_a_restart_point(spark, data_dir):
    root = str(data_dir / "odd")
    cambios, parents, children = _tables(spark, root)
    k = cambios.agg(F.percentile_approx("seq", 0.5)).first()[0]
    first = admission.admit(cambios.where(F.col("seq") <= k), parents, children)
    mid_parents, mid_children = plans.new_snapshot(first, parents, children)
    rest = admission.admit(cambios.where(F.col("seq") > k), mid_parents, mid_children)
    resumed = plans.snapshot_rows(*plans.new_snapshot(rest, mid_parents, mid_children))
    whole = plans.snapshot_rows(*plans.new_snapshot(admission.admit(cambios, parents, children), parents, children))
    assert Counter(resumed.collect()) == Counter(whole.collect())


def test_summary_and_balances_agree_with_sequential_reference(spark, data_dir):
    root = str(data_dir / "sf0.001")
    cambios, parents, children = _tables(spark, root)
    rows = [r.asDict() for r in cambios.collect()]
    want, _, _ = admit_sequentially(
        rows, [tuple(r) for r in parents.collect()], [tuple(r) for r in children.collect()]
    )
    by_seq = {r["seq"]: r for r in rows}
    expected = Counter()
    capital = {}
    for seq, reason in want.items():
        r = by_seq[seq]
        key = (r["entity"], r["op"], reason)
        expected[key] += 1
        if r["new_capital"] is not None:
            capital[key] = capital.get(key, 0) + r["new_capital"]
    verdicts = admission.admit(cambios, parents, children)
    got = {(r.entity, r.op, r.reason): (r.changes, r.capital) for r in plans.rejection_summary(verdicts).collect()}
    assert got == {k: (n, capital.get(k)) for k, n in expected.items()}
    balances = plans.admission_balances(verdicts)
    assert balances.count() == sum(1 for reason in want.values() if reason is None)
    assert balances.where((F.col("num_hijas") < 0) | (F.col("suma_capitalh") < 0)).isEmpty()
