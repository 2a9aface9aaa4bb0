"""Constraint checks find their planted faults and nothing in clean rows."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from docledger import jobs
from docledger.operators import changes as ch
from docledger.schemas import CASAHIJA, CASAMATRIZ
from docledger.sources import tables


def test_snapshot_constraints_find_planted_faults(spark):
    parents = spark.createDataFrame(
        [(1, 1000), (2, 0), (3, None), (4, 100_000_000), (5, 10), (5, 20), (None, 5)], CASAMATRIZ
    )
    children = spark.createDataFrame(
        [(10, 100, 1), (11, -1, 1), (12, 5, 99), (13, None, 1), (14, 5, None), (10, 7, 1)], CASAHIJA
    )
    got = {tuple(r) for r in ch.snapshot_constraints(parents, children).collect()}
    assert got == {
        ("parent", 2, "NOT_POSITIVE"),
        ("parent", 3, "NOT_NULL"),
        ("parent", 4, "OUT_OF_RANGE"),
        ("parent", 5, "DUPLICATE_KEY"),
        ("parent", None, "NOT_NULL"),
        ("child", 11, "NOT_POSITIVE"),
        ("child", 12, "PARENT_NOT_FOUND"),
        ("child", 13, "NOT_NULL"),
        ("child", 14, "NOT_NULL"),
        ("child", 10, "DUPLICATE_KEY"),
    }


def test_snapshot_constraints_clean(spark):
    parents = spark.createDataFrame([(1, 1000), (2, 2000)], CASAMATRIZ)
    children = spark.createDataFrame([(1, 300, 1), (2, 300, 2)], CASAHIJA)
    assert ch.snapshot_constraints(parents, children).isEmpty()


def test_change_groups_follow_a_long_chain_of_moves(spark):
    from docledger.operators import groups
    from docledger.schemas import CAMBIOS

    # A made-up log: child k moves from parent k to parent k + 1, chaining 300 parents.
    n = 300
    children = spark.createDataFrame([(k, 10, k) for k in range(1, n)], CASAHIJA)
    log = spark.createDataFrame(
        [(k, "child", "update", k, k, 10, k + 1, None) for k in range(1, n)], CAMBIOS
    )
    got = groups.parent_groups(log, children).collect()
    assert len(got) == n
    assert {(r.group_id, r.size) for r in got} == {(1, n)}


def _stored(spark, folder, **named):
    for name, (rows, columns) in named.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _small_hierarchy(spark, folder):
    log = "seq bigint, entity string, op string, id bigint, parent_id bigint, new_capital bigint, new_parent_id bigint, logged_at timestamp"
    at = datetime(2024, 1, 1)
    changes = [
        (1, "child", "update", 10, 1, 7, 1, at),
        (2, "child", "update", 10, 1, -8, 1, at),
        (2, "child", "update", 10, 1, -8, 1, at),
        (3, "child", "delete", 11, 1, None, None, at),
        (4, "child", "insert", 12, 9, 5, 9, at),
        (5, "parent", "delete", 2, None, None, None, at),
        (6, "child", "update", 14, 1, None, None, at),
    ]
    return _stored(
        spark,
        folder,
        cambios=(changes, log),
        casamatriz=([(1, 100), (2, 50)], "id bigint, capitalp bigint"),
        casahija=(
            [(10, 5, 1), (10, 6, 1), (11, 5, 1), (13, 5, 2), (13, 5, 2), (None, 4, 1)],
            "id bigint, capitalh bigint, casapadre bigint",
        ),
    )


def test_merge_replaces_changed_rows_and_reads_the_log_once(spark, tmp_path):
    root = _small_hierarchy(spark, tmp_path)
    changes = ch.distinct_changes(tables.read(spark, root, "cambios"))
    merged = ch.apply_changes(tables.read(spark, root, "casahija"), changes, "child")
    assert Counter(tuple(r) for r in merged.collect()) == Counter(
        [(10, -8, 1), (12, 5, 9), (13, 5, 2), (13, 5, 2), (14, None, None), (None, 4, 1)]
    )
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2


def test_unchecked_merge_is_checked_from_the_merged_tables(spark, tmp_path):
    found = jobs.unchecked_merge_constraints(spark, _small_hierarchy(spark, tmp_path))
    assert Counter(tuple(r) for r in found.collect()) == Counter(
        [
            ("child", 10, "NOT_POSITIVE"),
            ("child", 12, "PARENT_NOT_FOUND"),
            ("child", 13, "DUPLICATE_KEY"),
            ("child", 13, "PARENT_NOT_FOUND"),
            ("child", 14, "NOT_NULL"),
            ("child", None, "NOT_NULL"),
        ]
    )
    assert not [f for f in found.inputFiles() if "cambios" in f]
