"""Reference SQL (DuckDB) for the checks, guards and table jobs on the change log.

Each constant is one query over the raw tables registered as views
(``cambios``, ``casamatriz``, ``casahija``); the tests compare the Spark jobs
with them. Changes are the distinct ``cambios`` rows.
"""

from __future__ import annotations

_D = "WITH d AS (SELECT DISTINCT ON (seq) * FROM cambios ORDER BY seq)"
_TOTALS = """, totals AS (
  SELECT m.id, coalesce(sum(h.capitalh), 0)::BIGINT AS s, count(h.id)::BIGINT AS n, m.capitalp AS p
  FROM casamatriz m LEFT JOIN casahija h ON h.casapadre = m.id GROUP BY m.id, m.capitalp
)"""

CONTROL_TOTALS_SQL = (
    "WITH x AS (SELECT 1)" + _TOTALS
    + "\nSELECT id AS id_casamatriz, s AS suma_capitalh, n AS num_hijas FROM totals"
)

HIERARCHY_AUDIT_SQL = (
    "WITH x AS (SELECT 1)" + _TOTALS
    + """
SELECT id, p AS capitalp, s AS suma_capitalh, n AS num_hijas, s > p AS over_budget, n > 5 AS too_many
FROM totals WHERE s > p OR n > 5"""
)

CHECK_PRIMARY_KEY_SQL = (
    _D
    + """, ins AS (SELECT * FROM d WHERE op = 'insert')
SELECT seq, 'DUPLICATE_KEY' AS reason FROM ins i
WHERE (entity = 'parent' AND id IN (SELECT id FROM casamatriz))
   OR (entity = 'child' AND id IN (SELECT id FROM casahija))
   OR (SELECT count(*) FROM ins j WHERE j.entity = i.entity AND j.id = i.id) > 1"""
)

CHECK_NOT_NULL_SQL = (
    _D
    + """
SELECT seq, 'new_capital' AS field FROM d WHERE op IN ('insert', 'update') AND new_capital IS NULL
UNION ALL
SELECT seq, 'new_parent_id' FROM d
WHERE op IN ('insert', 'update') AND entity = 'child' AND new_parent_id IS NULL"""
)

CHECK_PREDICATE_SQL = (
    _D + "\nSELECT seq, new_capital FROM d WHERE op IN ('insert', 'update') AND new_capital <= 0"
)

CHECK_BOUNDS_SQL = (
    _D
    + """
SELECT seq, field FROM (
  SELECT seq, 'id' AS field, id AS v FROM d UNION ALL
  SELECT seq, 'parent_id', parent_id FROM d UNION ALL
  SELECT seq, 'new_capital', new_capital FROM d UNION ALL
  SELECT seq, 'new_parent_id', new_parent_id FROM d
) WHERE v > 99999999"""
)

CHECK_FOREIGN_KEY_SQL = (
    _D
    + """
SELECT seq, new_parent_id FROM d
WHERE entity = 'child' AND op = 'insert' AND new_parent_id IS NOT NULL
  AND new_parent_id NOT IN (SELECT id FROM casamatriz)"""
)

CHECK_DELETE_RESTRICT_SQL = (
    _D
    + """
SELECT d.seq, count(*)::BIGINT AS n_children FROM d JOIN casahija h ON h.casapadre = d.id
WHERE d.entity = 'parent' AND d.op = 'delete' GROUP BY d.seq"""
)

CHECK_DELETE_RESTRICT_AS_CODED_SQL = (
    _D
    + """
SELECT d.seq, (SELECT count(*) FROM casahija h WHERE h.casapadre = d.id)::BIGINT AS n_children
FROM d WHERE d.entity = 'parent' AND d.op = 'delete' AND d.id IN (SELECT id FROM casamatriz)"""
)

CLASSIFY_CHANGES_SQL = (
    _D
    + """, before AS (
  SELECT 'parent' AS entity, id, capitalp AS old_capital, NULL::BIGINT AS old_parent_id FROM casamatriz
  UNION ALL SELECT 'child', id, capitalh, casapadre FROM casahija
)
SELECT d.seq, b.id IS NOT NULL AS found, b.old_capital, b.old_parent_id,
  coalesce(d.new_capital > b.old_capital, false) AS increased,
  coalesce(d.new_capital < b.old_capital, false) AS decreased,
  coalesce(d.entity = 'child' AND d.op = 'update' AND d.new_parent_id <> b.old_parent_id, false) AS reparented
FROM d LEFT JOIN before b ON b.entity = d.entity AND b.id = d.id"""
)

LOOKUP_BUDGET_SQL = (
    _D
    + _TOTALS
    + """
SELECT d.seq, d.parent_id, m.capitalp, coalesce(t.s, 0)::BIGINT AS suma_capitalh,
  coalesce(t.n, 0)::BIGINT AS num_hijas
FROM d LEFT JOIN casamatriz m ON m.id = d.parent_id LEFT JOIN totals t ON t.id = d.parent_id"""
)


def _guard(where: str, join: str, reject: str, reason: str) -> str:
    return (
        _D
        + _TOTALS
        + f"""
SELECT seq, NOT coalesce({reject}, false) AS accepted,
  CASE WHEN coalesce({reject}, false) THEN '{reason}' END AS reason
FROM d {join} WHERE {where}"""
    )


_INSERTS = "d.entity = 'child' AND d.op = 'insert'"
_ON_NEW_PARENT = "JOIN totals t ON t.id = d.new_parent_id"
_ON_OWN_CHILD = "JOIN casahija h ON h.id = d.id JOIN totals t ON t.id = h.casapadre"

GUARD_CHILD_INSERT_SQL = _guard(
    f"{_INSERTS} AND d.new_capital IS NOT NULL", _ON_NEW_PARENT,
    "t.s + d.new_capital > t.p", "INSERT_OVER_BUDGET",
)
GUARD_CHILD_INSERT_AS_CODED_SQL = _guard(
    f"{_INSERTS} AND d.new_capital IS NOT NULL", _ON_NEW_PARENT,
    "t.n > 0 AND t.s + d.new_capital > t.p", "INSERT_OVER_BUDGET",
)
GUARD_MAX_CHILDREN_SQL = _guard(_INSERTS, _ON_NEW_PARENT, "t.n + 1 > 5", "TOO_MANY_CHILDREN")
GUARD_PARENT_DECREASE_SQL = _guard(
    "d.entity = 'parent' AND d.op = 'update' AND d.new_capital IS NOT NULL",
    "JOIN totals t ON t.id = d.id",
    "d.new_capital < t.p AND t.n > 0 AND d.new_capital < t.s", "BELOW_ALLOCATED",
)
GUARD_CHILD_INCREASE_SQL = _guard(
    "d.entity = 'child' AND d.op = 'update' AND d.new_capital IS NOT NULL", _ON_OWN_CHILD,
    "d.new_capital > h.capitalh AND t.s - h.capitalh + d.new_capital > t.p", "UPDATE_OVER_BUDGET",
)
GUARD_CHILD_INCREASE_AS_CODED_SQL = _guard(
    "d.entity = 'child' AND d.op = 'update' AND d.new_capital IS NOT NULL", _ON_OWN_CHILD,
    "d.new_capital > h.capitalh AND t.s - h.capitalh + d.new_capital >= t.p", "UPDATE_OVER_BUDGET",
)
GUARD_PARENT_IMMUTABLE_SQL = _guard(
    "d.entity = 'child' AND d.op = 'update'", "JOIN casahija h ON h.id = d.id",
    "d.new_parent_id IS NOT NULL AND d.new_parent_id <> h.casapadre", "PARENT_IMMUTABLE",
)

INIT_CONTROL_TOTALS_SQL = (
    _D
    + _TOTALS
    + """
SELECT id AS id_casamatriz, s AS suma_capitalh, n AS num_hijas FROM totals
UNION ALL
SELECT DISTINCT id, 0::BIGINT, 0::BIGINT FROM d
WHERE entity = 'parent' AND op = 'insert' AND id NOT IN (SELECT id FROM casamatriz)"""
)


def _apply(entity: str, table: str, cols: str, after: str) -> str:
    return (
        _D
        + f""", last AS (
  SELECT DISTINCT ON (id) * FROM d WHERE entity = '{entity}' ORDER BY id, seq DESC
)
SELECT {cols} FROM {table} WHERE id NOT IN (SELECT id FROM last)
UNION ALL
SELECT {after} FROM last WHERE op <> 'delete'"""
    )


APPLY_CHILD_CHANGES_SQL = _apply(
    "child", "casahija", "id, capitalh, casapadre", "id, new_capital, new_parent_id"
)
APPLY_PARENT_CHANGES_SQL = _apply("parent", "casamatriz", "id, capitalp", "id, new_capital")

LATE_CHANGES_SQL = """WITH d AS (SELECT DISTINCT ON (seq) seq, logged_at FROM cambios ORDER BY seq),
m AS (SELECT logged_at, max(seq) AS m FROM d GROUP BY logged_at),
p AS (SELECT logged_at, max(m) OVER (ORDER BY logged_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ov
      FROM m)
SELECT d.seq, d.logged_at, p.ov AS overtaken_by FROM d JOIN p USING (logged_at) WHERE p.ov > d.seq"""

CHANGE_GROUPS_SQL = """WITH RECURSIVE links AS (
  SELECT id AS child, casapadre AS parent FROM casahija
  UNION SELECT id, parent_id FROM cambios WHERE entity = 'child' AND parent_id IS NOT NULL
  UNION SELECT id, new_parent_id FROM cambios WHERE entity = 'child' AND new_parent_id IS NOT NULL
),
shared AS (SELECT child FROM links GROUP BY child HAVING count(*) > 1),
edges AS (
  SELECT DISTINCT a.parent AS p, b.parent AS q FROM links a JOIN links b USING (child)
  WHERE child IN (SELECT child FROM shared)
),
reach(p, q) AS (SELECT p, q FROM edges UNION SELECT r.p, e.q FROM reach r JOIN edges e ON r.q = e.p)
SELECT p AS parent_id, min(q) AS group_id, count(DISTINCT q)::BIGINT AS size FROM reach GROUP BY p"""

STREAM_CHECK_CHANGES_SQL = (
    _D
    + """
SELECT seq, reason FROM (
  SELECT seq, CASE
    WHEN op IN ('insert', 'update') AND (new_capital IS NULL OR (entity = 'child' AND new_parent_id IS NULL))
      THEN 'NOT_NULL'
    WHEN op IN ('insert', 'update') AND new_capital > 99999999 THEN 'OUT_OF_RANGE'
    WHEN op IN ('insert', 'update') AND new_capital <= 0 THEN 'NOT_POSITIVE'
  END AS reason FROM d
) WHERE reason IS NOT NULL"""
)

def _constraints(parents: str, children: str) -> str:
    return f"""SELECT DISTINCT entity, id, reason FROM (
  SELECT 'parent' AS entity, id, 'NOT_NULL' AS reason FROM {parents} WHERE id IS NULL OR capitalp IS NULL
  UNION ALL SELECT 'parent', id, 'NOT_POSITIVE' FROM {parents} WHERE capitalp <= 0
  UNION ALL SELECT 'parent', id, 'OUT_OF_RANGE' FROM {parents} WHERE capitalp > 99999999 OR id > 99999999
  UNION ALL SELECT 'parent', id, 'DUPLICATE_KEY' FROM {parents} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'child', id, 'NOT_NULL' FROM {children} WHERE id IS NULL OR capitalh IS NULL OR casapadre IS NULL
  UNION ALL SELECT 'child', id, 'NOT_POSITIVE' FROM {children} WHERE capitalh <= 0
  UNION ALL SELECT 'child', id, 'OUT_OF_RANGE' FROM {children} WHERE capitalh > 99999999 OR id > 99999999
  UNION ALL SELECT 'child', id, 'DUPLICATE_KEY' FROM {children} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'child', id, 'PARENT_NOT_FOUND' FROM {children}
    WHERE casapadre IS NOT NULL AND casapadre NOT IN (SELECT id FROM {parents} WHERE id IS NOT NULL)
)"""


SNAPSHOT_CONSTRAINTS_SQL = _constraints("casamatriz", "casahija")

UNCHECKED_MERGE_CONSTRAINTS_SQL = (
    f"WITH merged_parents AS ({APPLY_PARENT_CHANGES_SQL}),\n"
    f"merged_children AS (SELECT id, capitalh, casapadre FROM ({APPLY_CHILD_CHANGES_SQL}))\n"
    + _constraints("merged_parents", "merged_children")
)
