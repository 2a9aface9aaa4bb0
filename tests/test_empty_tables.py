"""Jobs that write tables, over empty tables and over sales of which none parses."""

from __future__ import annotations

import pytest

from docledger import jobs, schemas

WRITERS = [
    jobs.ingest_clients, jobs.ingest_products, jobs.ingest_sales, jobs.stream_ingest_sales, jobs.incremental_ingest_sales,
    jobs.stream_monthly_segment_revenue, jobs.monthly_segment_totals_incremental, jobs.stream_check_changes,
    jobs.stream_admit_changes, jobs.admission_by_seq_range, jobs.admit_changes_partitioned, jobs.company_history,
    jobs.company_deltas, jobs.readmit_rejected_inserts, jobs.publish_changes_quarantine, jobs.sales_without_redeliveries, jobs.sales_mart,
    jobs.child_moves, jobs.segment_restatements, jobs.unified_product_names, jobs.products_sold_together, jobs.client_retention,
    jobs.ingested_brand_report, jobs.ingested_brand_report_by_year,
]


@pytest.mark.parametrize("sales", [[], [(1, "made up for the test, not JSON")]])
def test_no_rows_give_no_rows(spark, tmp_path, sales):
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame(sales if name == "venta" else [], schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in WRITERS:
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
