"""Stream and incremental jobs called twice, with rows added in between to tables stored as single files."""

from __future__ import annotations

import tempfile
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docledger import jobs
from docledger.operators import changes
from docledger.sources import tables


@pytest.fixture
def grown(data_dir):
    """Calls a job over half the sales and changes, then over all of them."""
    full, folder = data_dir / "sf0.001", Path(tempfile.mkdtemp(prefix="run-"))

    def deliver(part: float) -> None:
        for name in ("cliente", "casamatriz", "casahija", "venta", "cambios"):
            table = pq.read_table(full / f"{name}.parquet")
            rows = int(len(table) * part) if name in ("venta", "cambios") else len(table)
            pq.write_table(table.slice(0, rows), folder / f"{name}.parquet")

    def call(spark, job) -> tuple[int, Counter]:
        deliver(0.5)
        first = job(spark, str(folder)).count()
        deliver(1)
        return first, Counter(tuple(r) for r in job(spark, str(folder)).collect())

    call.full = str(full)
    return call


@pytest.mark.parametrize("job", [jobs.incremental_ingest_sales, jobs.stream_ingest_sales])
def test_every_item_comes_once(spark, grown, job):
    first, got = grown(spark, job)
    assert 0 < first < got.total()
    assert got == Counter(tuple(r) for r in jobs.sale_items(spark, grown.full).collect())


@pytest.mark.parametrize("job", [jobs.monthly_segment_totals_incremental, jobs.stream_monthly_segment_revenue])
def test_every_sale_is_summed_once(spark, grown, job):
    columns = job(spark, grown.full).columns
    _, got = grown(spark, job)
    assert got == Counter(tuple(r) for r in job(spark, grown.full).select(columns).collect())


def test_every_change_is_screened_once(spark, grown):
    _, got = grown(spark, jobs.stream_check_changes)
    log = changes.distinct_changes(tables.read(spark, grown.full, "cambios"))
    assert got == Counter(tuple(r) for r in log.select("seq", changes.row_rule_reason().alias("reason")).where("reason is not null").collect())


def test_every_change_is_judged_once(spark, grown):
    first, got = grown(spark, jobs.stream_admit_changes)
    judged = tables.read(spark, grown.full, "cambios").select("seq").distinct().count()
    assert 0 < first < got.total() == judged


def test_a_single_file_is_not_watched(spark, data_dir):
    path = tables.table_path(str(data_dir / "sf0.001"), "venta")
    with pytest.raises(ValueError, match="single file"):
        tables.read_stream(spark, path, tables.read(spark, str(data_dir / "sf0.001"), "venta").schema)
