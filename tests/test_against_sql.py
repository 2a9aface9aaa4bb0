"""Every job with reference SQL returns exactly what DuckDB computes from the raw tables."""

from __future__ import annotations

import pytest

from docledger import jobs
from docledger.operators import changes_sql as csql
from docledger.plans import buyers_sql as bsql
from docledger.plans import ingest_sql as isql
from docledger.plans import render_sql as lsql
from docledger.plans import reports_sql as rsql

from duckdb_views import duck, rows_of, sql_rows

CASES = {
    "sale_items": (jobs.sale_items, rsql.SALE_ITEMS_SQL),
    "sale_headers": (jobs.sale_headers, rsql.SALE_HEADERS_SQL),
    "sale_periods": (jobs.sale_periods, rsql.SALE_PERIODS_SQL),
    "client_dimension": (jobs.client_dimension, rsql.CLIENT_DIMENSION_SQL),
    "product_dimension": (jobs.product_dimension, rsql.PRODUCT_DIMENSION_SQL),
    "lookup_clients": (jobs.lookup_clients, rsql.LOOKUP_CLIENTS_SQL),
    "lookup_products": (jobs.lookup_products, rsql.LOOKUP_PRODUCTS_SQL),
    "unregistered_client_sales": (jobs.unregistered_client_sales, rsql.UNREGISTERED_CLIENT_SALES_SQL),
    "unregistered_product_items": (jobs.unregistered_product_items, rsql.UNREGISTERED_PRODUCT_ITEMS_SQL),
    "existing_types": (jobs.existing_types, rsql.EXISTING_TYPES_SQL),
    "filter_month": (jobs.filter_month, rsql.FILTER_MONTH_SQL),
    "filter_year": (jobs.filter_year, rsql.FILTER_YEAR_SQL),
    "filter_type_or_unregistered": (jobs.filter_type_or_unregistered, rsql.FILTER_TYPE_OR_UNREGISTERED_SQL),
    "revenue_by_client": (jobs.revenue_by_client, rsql.REVENUE_BY_CLIENT_SQL),
    "revenue_by_segment": (jobs.revenue_by_segment, rsql.REVENUE_BY_SEGMENT_SQL),
    "sales_years": (jobs.sales_years, rsql.SALES_YEARS_SQL),
    "revenue_by_year_product": (jobs.revenue_by_year_product, rsql.REVENUE_BY_YEAR_PRODUCT_SQL),
    "revenue_by_year_brand": (jobs.revenue_by_year_brand, rsql.REVENUE_BY_YEAR_BRAND_SQL),
    "unregistered_revenue_by_year": (jobs.unregistered_revenue_by_year, rsql.UNREGISTERED_REVENUE_BY_YEAR_SQL),
    "fill_years": (jobs.fill_years, rsql.FILL_YEARS_SQL),
    "merge_totals": (jobs.merge_totals, rsql.MERGE_TOTALS_SQL),
    "top_brands_by_year": (jobs.top_brands_by_year, rsql.TOP_BRANDS_BY_YEAR_SQL),
    "monthly_segment_report": (jobs.monthly_segment_report, rsql.MONTHLY_SEGMENT_REPORT_SQL),
    "ingested_segment_report": (jobs.ingested_segment_report, rsql.INGESTED_SEGMENT_REPORT_SQL),
    "monthly_segment_report_all": (jobs.monthly_segment_report_all, rsql.MONTHLY_SEGMENT_REPORT_ALL_SQL),
    "yearly_brand_report": (jobs.yearly_brand_report, rsql.YEARLY_BRAND_REPORT_SQL),
    "yearly_brand_report_as_coded": (jobs.yearly_brand_report_as_coded, rsql.YEARLY_BRAND_REPORT_AS_CODED_SQL),
    "yearly_brand_report_all_types": (jobs.yearly_brand_report_all_types, rsql.YEARLY_BRAND_REPORT_ALL_TYPES_SQL),
    "control_totals": (jobs.control_totals, csql.CONTROL_TOTALS_SQL),
    "hierarchy_audit": (jobs.hierarchy_audit, csql.HIERARCHY_AUDIT_SQL),
    "check_primary_key": (jobs.check_primary_key, csql.CHECK_PRIMARY_KEY_SQL),
    "check_not_null": (jobs.check_not_null, csql.CHECK_NOT_NULL_SQL),
    "check_predicate": (jobs.check_predicate, csql.CHECK_PREDICATE_SQL),
    "check_bounds": (jobs.check_bounds, csql.CHECK_BOUNDS_SQL),
    "check_foreign_key": (jobs.check_foreign_key, csql.CHECK_FOREIGN_KEY_SQL),
    "check_delete_restrict": (jobs.check_delete_restrict, csql.CHECK_DELETE_RESTRICT_SQL),
    "check_delete_restrict_as_coded": (jobs.check_delete_restrict_as_coded, csql.CHECK_DELETE_RESTRICT_AS_CODED_SQL),
    "classify_changes": (jobs.classify_changes, csql.CLASSIFY_CHANGES_SQL),
    "lookup_budget": (jobs.lookup_budget, csql.LOOKUP_BUDGET_SQL),
    "guard_child_insert": (jobs.guard_child_insert, csql.GUARD_CHILD_INSERT_SQL),
    "guard_child_insert_as_coded": (jobs.guard_child_insert_as_coded, csql.GUARD_CHILD_INSERT_AS_CODED_SQL),
    "guard_parent_decrease": (jobs.guard_parent_decrease, csql.GUARD_PARENT_DECREASE_SQL),
    "guard_child_increase": (jobs.guard_child_increase, csql.GUARD_CHILD_INCREASE_SQL),
    "guard_child_increase_as_coded": (jobs.guard_child_increase_as_coded, csql.GUARD_CHILD_INCREASE_AS_CODED_SQL),
    "guard_max_children": (jobs.guard_max_children, csql.GUARD_MAX_CHILDREN_SQL),
    "guard_parent_immutable": (jobs.guard_parent_immutable, csql.GUARD_PARENT_IMMUTABLE_SQL),
    "init_control_totals": (jobs.init_control_totals, csql.INIT_CONTROL_TOTALS_SQL),
    "apply_child_changes": (jobs.apply_child_changes, csql.APPLY_CHILD_CHANGES_SQL),
    "apply_parent_changes": (jobs.apply_parent_changes, csql.APPLY_PARENT_CHANGES_SQL),
    "late_changes": (jobs.late_changes, csql.LATE_CHANGES_SQL),
    "change_groups": (jobs.change_groups, csql.CHANGE_GROUPS_SQL),
    "snapshot_constraints": (jobs.snapshot_constraints, csql.SNAPSHOT_CONSTRAINTS_SQL),
    "unchecked_merge_constraints": (jobs.unchecked_merge_constraints, csql.UNCHECKED_MERGE_CONSTRAINTS_SQL),
    "ingest_clients": (jobs.ingest_clients, isql.INGEST_CLIENTS_SQL),
    "ingest_products": (jobs.ingest_products, isql.INGEST_PRODUCTS_SQL),
    "ingest_sales": (jobs.ingest_sales, isql.INGEST_SALES_SQL),
    "check_client_documents": (jobs.check_client_documents, isql.CHECK_CLIENT_DOCUMENTS_SQL),
    "check_product_documents": (jobs.check_product_documents, isql.CHECK_PRODUCT_DOCUMENTS_SQL),
    "check_sale_documents": (jobs.check_sale_documents, isql.CHECK_SALE_DOCUMENTS_SQL),
    "repeated_sale_documents": (jobs.repeated_sale_documents, isql.REPEATED_SALE_DOCUMENTS_SQL),
    "sales_without_redeliveries": (jobs.sales_without_redeliveries, isql.SALES_WITHOUT_REDELIVERIES_SQL),
    "sales_mart": (jobs.sales_mart, rsql.SALES_MART_SQL),
    "segment_restatements": (jobs.segment_restatements, rsql.SEGMENT_RESTATEMENTS_SQL),
    "unified_product_names": (jobs.unified_product_names, bsql.UNIFIED_PRODUCT_NAMES_SQL),
    "products_sold_together": (jobs.products_sold_together, bsql.PRODUCTS_SOLD_TOGETHER_SQL),
    "client_retention": (jobs.client_retention, bsql.CLIENT_RETENTION_SQL),
    "ingested_brand_report": (jobs.ingested_brand_report, rsql.INGESTED_BRAND_REPORT_SQL),
    "ingested_brand_report_by_year": (jobs.ingested_brand_report_by_year, rsql.INGESTED_BRAND_REPORT_BY_YEAR_SQL),
    "monthly_segment_lines": (jobs.monthly_segment_lines, lsql.MONTHLY_SEGMENT_LINES_SQL),
    "yearly_brand_lines": (jobs.yearly_brand_lines, lsql.YEARLY_BRAND_LINES_SQL),
    "yearly_brand_lines_as_coded": (jobs.yearly_brand_lines_as_coded, lsql.YEARLY_BRAND_LINES_AS_CODED_SQL),
    "stream_ingest_sales": (jobs.stream_ingest_sales, isql.INGEST_SALES_SQL),
    "stream_monthly_segment_revenue": (jobs.stream_monthly_segment_revenue, rsql.MONTHLY_SEGMENT_REVENUE_SQL),
    "stream_check_changes": (jobs.stream_check_changes, csql.STREAM_CHECK_CHANGES_SQL),
    "incremental_ingest_sales": (jobs.incremental_ingest_sales, isql.INGEST_SALES_SQL),
    "monthly_segment_totals_incremental": (jobs.monthly_segment_totals_incremental, rsql.MONTHLY_SEGMENT_TOTALS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    root = data_dir / folder
    df = job(spark, str(root))
    cols, want = sql_rows(duck(root), sql)
    assert df.columns == cols
    assert rows_of(df) == want
