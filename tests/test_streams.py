"""Streams equal their batch jobs for any in-order split into micro-batches, across a restart."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from docledger.operators import admission, lookups
from docledger.operators import changes as ch
from docledger.plans import changes as plans
from docledger.plans import incremental
from docledger.plans import reports
from docledger.sources import documents, tables
from docledger.streaming import changes as stream_changes
from docledger.streaming import sales as stream_sales


def _split(df, column, parts, folder):
    """Write ``df`` as ``parts`` single files in ``column`` order, one per micro-batch."""
    tie = "seq" if "seq" in df.columns else "id"
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column, tie)))
    staging = tempfile.mkdtemp(prefix="run-")
    os.makedirs(folder, exist_ok=True)
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{staging}/{p}")
        (written,) = glob.glob(f"{staging}/{p}/part-*.parquet")
        shutil.copy(written, f"{folder}/{p:03d}.parquet")


def _deliver(staging, parts, source):
    os.makedirs(source, exist_ok=True)
    for p in parts:
        shutil.copy(f"{staging}/{p:03d}.parquet", f"{source}/{p:03d}.parquet")


def _counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_admission_stream_equals_batch_across_restart(spark, data_dir):
    root = str(data_dir / "sf0.001")
    cambios, parents, children = (tables.read(spark, root, n) for n in ("cambios", "casamatriz", "casahija"))
    staging = tempfile.mkdtemp(prefix="run-")
    _split(cambios, "logged_at", 4, f"{staging}/all")
    source = f"{staging}/source"
    out = f"{staging}/admission"
    # Two files now, then a stop; the other two arrive before the restart.
    _deliver(f"{staging}/all", (1, 2), source)
    stream_changes.stream_admit_changes(spark, source, parents, children, out, max_files_per_trigger=1, merge_every=3)
    _deliver(f"{staging}/all", (3, 4), source)
    state = stream_changes.stream_admit_changes(spark, source, parents, children, out, max_files_per_trigger=1, merge_every=3)
    # Only the start and every third batch store whole tables.
    assert sorted(os.listdir(f"{out}/bases")) == ["v=-1", "v=2"]
    got = {r.seq: r.reason for r in state.verdicts().collect()}

    late = {r.seq for r in plans.late_changes(cambios).collect()}
    fresh = cambios.where(~F.col("seq").isin(list(late))) if late else cambios
    batch = admission.admit(fresh, parents, children)
    want = {r.seq: r.reason for r in batch.select("seq", "reason").collect()}
    want.update({s: stream_changes.LATE for s in late})
    assert got == want

    new_parents, new_children = plans.new_snapshot(batch, parents, children)
    assert _counter(state.control_totals()) == _counter(ch.control_totals(new_parents, new_children))
    assert _counter(plans.snapshot_rows(*state.snapshot())) == _counter(plans.snapshot_rows(new_parents, new_children))


def test_sale_streams_equal_batch(spark, data_dir):
    root = str(data_dir / "sf0.001")
    venta = tables.read(spark, root, "venta")
    staging = tempfile.mkdtemp(prefix="run-")
    _split(venta, "id", 3, f"{staging}/source")
    source = f"{staging}/source"
    items = stream_sales.stream_ingest_sales(spark, source, f"{staging}/ingest", max_files_per_trigger=1)
    assert _counter(items) == _counter(documents.sale_items(venta))

    dim = lookups.client_dimension(documents.parsed_clients(tables.read(spark, root, "cliente")))
    running = stream_sales.stream_monthly_segment_revenue(spark, source, dim, f"{staging}/revenue", 1)
    assert _counter(running) == _counter(reports.monthly_segment_revenue(documents.parse_sales(venta), dim).select(
        "year", "month", "totalpesos", "estrato", "genero"))


def test_incremental_totals_merge_each_row_once(spark, data_dir):
    root = str(data_dir / "sf0.001")
    venta = tables.read(spark, root, "venta")
    dim = lookups.client_dimension(documents.parsed_clients(tables.read(spark, root, "cliente")))
    staging = tempfile.mkdtemp(prefix="run-")
    _split(venta, "id", 3, f"{staging}/all")
    source, state = f"{staging}/source", f"{staging}/state"
    _deliver(f"{staging}/all", (1,), source)
    incremental.monthly_segment_totals_incremental(spark, source, dim, state)
    incremental.monthly_segment_totals_incremental(spark, source, dim, state)  # a rerun adds nothing
    _deliver(f"{staging}/all", (2, 3), source)
    got = incremental.monthly_segment_totals_incremental(spark, source, dim, state, max_files_per_trigger=1)
    want = reports.monthly_segment_revenue(documents.parse_sales(venta), dim).select(
        "year", "month", "estrato", "genero", "totalpesos")
    assert _counter(got) == _counter(want)


def test_screening_stream_counts_repeats_once(spark, data_dir):
    root = str(data_dir / "odd")
    cambios = tables.read(spark, root, "cambios")
    staging = tempfile.mkdtemp(prefix="run-")
    _split(cambios.unionByName(cambios), "logged_at", 3, f"{staging}/source")
    got = stream_changes.stream_check_changes(spark, f"{staging}/source", f"{staging}/out", 1)
    want = ch.distinct_changes(cambios).select("seq", ch.row_rule_reason().alias("reason")).where("reason is not null")
    assert _counter(got) == _counter(want)


def test_incremental_ingest_takes_each_row_once(spark, data_dir):
    root = str(data_dir / "sf0.001")
    venta = tables.read(spark, root, "venta")
    staging = tempfile.mkdtemp(prefix="run-")
    _split(venta, "id", 3, f"{staging}/all")
    source, state = f"{staging}/source", f"{staging}/state"
    _deliver(f"{staging}/all", (1,), source)
    first = incremental.incremental_ingest_sales(spark, source, state).count()
    again = incremental.incremental_ingest_sales(spark, source, state).count()  # nothing new
    assert first == again > 0
    _deliver(f"{staging}/all", (2, 3), source)
    items = incremental.incremental_ingest_sales(spark, source, state)
    assert _counter(items) == _counter(documents.sale_items(venta))


def test_ingest_stream_parses_each_document_once(spark):
    # Made up for the test: broken, empty, undated and repeated documents.
    good = '{"codventa":"7","fecha":"3-2-2022","codcliente":5,"items":[{"codproducto":1,"totalpesos":9},{"codproducto":null},null]}'
    texts = [good, good, '{"codventa":1,"items":[]}', '{"codventa":2}', '{"items":[{"codproducto":4}]}', "{}", "no JSON", good + "x", "", None]
    staging = tempfile.mkdtemp(prefix="run-")
    venta = spark.createDataFrame(list(enumerate(texts)), "id long, jventa string")
    venta.write.parquet(f"{staging}/source")
    items = stream_sales.stream_ingest_sales(spark, f"{staging}/source", f"{staging}/out")
    assert _counter(items) == _counter(documents.sale_items(venta))
    assert _counter(stream_sales.quarantined_sales(spark, f"{staging}/out")) == Counter(enumerate(texts[6:], 6))
    # One stream, and so one pass over the documents, feeds both tables.
    assert os.listdir(f"{staging}/out/checkpoints") == ["sales"]
