"""Ordered admission of a long log, one range of ``seq`` after the other.

Every range starts from the parents and children that the range before it left,
so its verdicts are those of one pass over the whole log. That also cuts the
changes of a single busy parent into several tasks' work, and a lost executor
costs one range at most. Verdicts and both snapshots of a range are published
together: a stop loses no finished range and applies no change twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docledger import schemas
from docledger.operators import admission
from docledger.plans import changes as plans
from docledger.sources.versions import Versions

# Changes in a range, unless the number of ranges is given.
RANGE_ROWS = 50_000_000


def range_ends(changes: DataFrame, ranges: int) -> list[int]:
    """The last ``seq`` of up to ``ranges`` consecutive ranges of about equal size."""
    shares = [k / ranges for k in range(1, ranges)]
    near, last = changes.agg(F.percentile_approx("seq", shares or [0.5], 10_000), F.max("seq")).first()
    return sorted({*(near if shares and near else []), last} - {None})


def admit_in_ranges(changes: DataFrame, parents: DataFrame, children: DataFrame, done: Versions, ranges: int | None = None) -> DataFrame:
    """Judge all changes beyond the last finished range; return the verdicts of the whole log.

    ``done`` holds ``verdicts``, ``casamatriz`` and ``casahija`` after each range.
    ``parents`` and ``children`` are where the first range starts. The log may only
    have grown by greater ``seq`` values since the last call.
    """
    last = done.last()
    new = changes if last is None else changes.where(F.col("seq") > last.upto)
    if ranges is None:
        ranges = max(2 if last is None else 1, -(-new.count() // RANGE_ROWS))
    for end in range_ends(new, ranges):
        if last is not None:
            parents, children = done.read(last, "casamatriz", schemas.CASAMATRIZ), done.read(last, "casahija", schemas.CASAHIJA)
        part = changes.where((F.col("seq") <= end) & (F.lit(True) if last is None else F.col("seq") > last.upto))
        # The snapshots follow from the verdicts, which are judged once.
        verdicts = admission.admit(part, parents, children, only_touched=True).checkpoint()
        parents, children = plans.new_snapshot(verdicts, parents, children)
        last = done.publish({"verdicts": verdicts, "casamatriz": parents, "casahija": children}, end)
    return done.read_all("verdicts", admission.VERDICT_SCHEMA)

