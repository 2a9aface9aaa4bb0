"""A plain, sequential statement of ordered admission, for checking the Spark job.

It walks every distinct change in ``seq`` order over one global state, with no
grouping and no parallelism, so it is easy to read and obviously ordered.
"""

from __future__ import annotations

LIMIT = 99_999_999


def admit_sequentially(changes, parents, children, semantics="spec", max_children=5):
    """``{seq: reason}`` (None when accepted) for rows given as dicts."""
    coded = semantics == "as_coded"
    cap_of = dict(parents)
    kids = {cid: [cap, par] for cid, cap, par in children}
    verdicts = {}
    for c in sorted({c["seq"]: c for c in changes}.values(), key=lambda c: c["seq"]):
        ent, op, rid = c["entity"], c["op"], c["id"]
        new, npid = c["new_capital"], c["new_parent_id"]
        child = ent == "child"

        def live(p):
            return [k for k in kids.values() if k[1] == p]

        exists = rid in (kids if child else cap_of)
        reason = None
        if op in ("update", "delete") and not exists:
            reason = "NO_SUCH_ROW"
        elif op in ("insert", "update") and (new is None or (child and npid is None)):
            reason = "NOT_NULL"
        elif op in ("insert", "update") and new > LIMIT:
            reason = "OUT_OF_RANGE"
        elif op in ("insert", "update") and new <= 0:
            reason = "NOT_POSITIVE"
        elif child and op == "update" and npid != kids[rid][1]:
            reason = "PARENT_IMMUTABLE"
        elif child and op == "insert" and npid not in cap_of:
            reason = "PARENT_NOT_FOUND"
        elif op == "insert" and exists:
            reason = "DUPLICATE_KEY"
        elif child and op == "insert":
            sib = live(npid)
            s = sum(k[0] for k in sib)
            if s + new > cap_of[npid] and (sib or not coded):
                reason = "INSERT_OVER_BUDGET"
            elif len(sib) + 1 > max_children:
                reason = "TOO_MANY_CHILDREN"
        elif child and op == "update":
            old, par = kids[rid]
            after = sum(k[0] for k in live(par)) - old + new
            if par not in cap_of:
                reason = "PARENT_NOT_FOUND"
            elif new > old and (after >= cap_of[par] if coded else after > cap_of[par]):
                reason = "UPDATE_OVER_BUDGET"
        elif ent == "parent" and op == "update":
            sib = live(rid)
            if new < cap_of[rid] and sib and new < sum(k[0] for k in sib):
                reason = "BELOW_ALLOCATED"
        elif ent == "parent" and op == "delete":
            if coded or live(rid):
                reason = "HAS_DEPENDENTS"
        verdicts[c["seq"]] = reason
        if reason is None:
            if not child:
                if op == "delete":
                    del cap_of[rid]
                else:
                    cap_of[rid] = new
            elif op == "insert":
                kids[rid] = [new, npid]
            elif op == "update":
                kids[rid][0] = new
            else:
                del kids[rid]
    return verdicts, cap_of, kids
