"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the stored tables under ``root`` (``cliente``, ``producto``,
``venta``, ``casamatriz``, ``casahija``, ``cambios``) and returns a DataFrame.
Jobs whose purpose includes writing (typed tables, snapshots, quarantines,
text sinks) write to a fresh folder from :func:`docledger.sources.tables.output_dir`
and return what they wrote, re-read from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docledger import schemas
from docledger.operators import admission, groups, lookups, names, sales
from docledger.operators import changes as ch
from docledger.operators.numbering import numbered
from docledger.plans import changes as plans
from docledger.plans import buyers, incremental, ingest, ranges, render, reports
from docledger.sources import documents, tables
from docledger.sources.versions import Versions
from docledger.streaming import changes as stream_changes
from docledger.streaming import sales as stream_sales

# Default report parameters: a month and a product type present in the data.
REPORT_MONTH = 11
REPORT_YEAR = 2023
REPORT_TYPE = "Electrodoméstico"
# Requested type names for the existence check: exact, case and accent variants.
REQUESTED_TYPES = ("Electrodoméstico", "electrodoméstico", "Bebida", "Mueble de Oficina", "Sin tipo")
# First venta id of the incoming batch for the additive-merge job.
MERGE_SPLIT_ID = 2000
TOP_K = 10
# Type and years of the brand reports over stored tables.
STORED_REPORT_TYPE = "Bebida"
STORED_REPORT_YEARS = (2019, 2022)


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return documents.parse_sales(tables.read(spark, root, "venta"))


def _sales_in(spark: SparkSession, root: str, year: int, month: int | None = None) -> DataFrame:
    return documents.parse_sales_dated_in(tables.read(spark, root, "venta"), year, month)


def _clients(spark: SparkSession, root: str) -> DataFrame:
    return documents.parsed_clients(tables.read(spark, root, "cliente"))


def _products(spark: SparkSession, root: str) -> DataFrame:
    return documents.parsed_products(tables.read(spark, root, "producto"))


def _client_dim(spark: SparkSession, root: str) -> DataFrame:
    return lookups.client_dimension(_clients(spark, root))


def _product_dim(spark: SparkSession, root: str) -> DataFrame:
    return lookups.product_dimension(_products(spark, root))


# ---------------------------------------------------------------- documents


def sale_items(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per item of every parsing sale."""
    return documents.sale_items(tables.read(spark, root, "venta"))


def sale_headers(spark: SparkSession, root: str) -> DataFrame:
    """One row per parsing sale with its scalar header fields."""
    return documents.sale_headers(tables.read(spark, root, "venta"))


def sale_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every parsing sale with its date, year and month."""
    return documents.sale_periods(tables.read(spark, root, "venta"))


def client_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One client per code (lowest id wins), written as a dimension table."""
    out = tables.output_dir(spark, "client_dimension")
    return tables.write_table(_client_dim(spark, root), f"{out}/clients")


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One product per code (lowest id wins), written as a dimension table."""
    out = tables.output_dir(spark, "product_dimension")
    return tables.write_table(_product_dim(spark, root), f"{out}/products")


# ---------------------------------------------------------------- lookups


def lookup_clients(spark: SparkSession, root: str) -> DataFrame:
    """Each parsing sale with its client's stratum and gender (Ausente if unknown)."""
    parsed = _sales(spark, root).where("parsed").select("venta_id", "codcliente")
    return lookups.lookup_clients(parsed, _client_dim(spark, root)).select(
        "venta_id", "codcliente", "registered", "estrato", "genero"
    )


def lookup_products(spark: SparkSession, root: str) -> DataFrame:
    """Each sold item with its product's brand and type (labelled if unknown)."""
    items = documents.items_of(_sales(spark, root)).select("venta_id", "pos", "codproducto")
    return lookups.lookup_products(items, _product_dim(spark, root)).select(
        "venta_id", "pos", "codproducto", "registered", "marca", "tipo"
    )


def unregistered_client_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales made to clients missing from the client table."""
    parsed = sales.with_sale_totals(_sales(spark, root).where("parsed"))
    return lookups.unregistered_client_sales(
        parsed.select("venta_id", "codcliente", "totalpesos"), _client_dim(spark, root)
    ).select("venta_id", "codcliente", "totalpesos")


def unregistered_product_items(spark: SparkSession, root: str) -> DataFrame:
    """Sold items whose product is missing from the product table."""
    items = documents.items_of(_sales(spark, root)).select(
        "venta_id", "pos", "codproducto", "totalpesos"
    )
    return lookups.unregistered_product_items(items, _product_dim(spark, root)).select(
        "venta_id", "pos", "codproducto", "totalpesos"
    )


def existing_types(spark: SparkSession, root: str, requested=REQUESTED_TYPES) -> DataFrame:
    """Which requested product types some product has, with their product count."""
    return lookups.existing_types(requested, _products(spark, root))


# ---------------------------------------------------------------- filters


def filter_month(spark: SparkSession, root: str, month=REPORT_MONTH, year=REPORT_YEAR) -> DataFrame:
    """Items of sales dated in one calendar month."""
    items = documents.items_of(_sales_in(spark, root, year, month), "sale_date")
    return sales.filter_month(items, month, year).select(
        "venta_id", "pos", "codproducto", "totalpesos"
    )


def filter_year(spark: SparkSession, root: str, year=REPORT_YEAR) -> DataFrame:
    """Items of sales dated in one year."""
    items = documents.items_of(_sales_in(spark, root, year), "sale_date")
    return sales.filter_year(items, year).select(
        "venta_id", "pos", "codproducto", "totalpesos"
    )


def filter_type_or_unregistered(spark: SparkSession, root: str, product_type=REPORT_TYPE) -> DataFrame:
    """Items of one product type, or of unregistered products."""
    items = documents.items_of(_sales(spark, root)).select(
        "venta_id", "pos", "codproducto", "totalpesos"
    )
    looked = lookups.lookup_products(items, _product_dim(spark, root))
    return sales.filter_type_or_unregistered(looked, product_type).select(
        "venta_id", "pos", "codproducto", "registered", "totalpesos"
    )


# ---------------------------------------------------------------- aggregates


def revenue_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per client code in each month."""
    return sales.revenue_by_client(sales.with_sale_totals(sales.dated(_sales(spark, root))))


def revenue_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of all sales by client stratum and gender."""
    return reports.revenue_by_segment(_sales(spark, root), _client_dim(spark, root))


def sales_years(spark: SparkSession, root: str) -> DataFrame:
    """Years with dated sales and their number of sales."""
    return sales.sales_years(sales.dated(_sales(spark, root)))


def _product_years(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_years(_sales(spark, root), _product_dim(spark, root))


def revenue_by_year_product(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue per registered product with its brand and type."""
    return sales.revenue_by_year_product(_product_years(spark, root))


def revenue_by_year_brand(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue per type and brand."""
    return sales.revenue_by_year_brand(_product_years(spark, root)).select(
        "year", "tipo", "marca", "totalpesos"
    )


def unregistered_revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue of items whose product is unregistered, 0 where none."""
    rows = _product_years(spark, root)
    return sales.yearly_sums(rows, ~F.col("registered"))


def fill_years(spark: SparkSession, root: str, product_type=REPORT_TYPE) -> DataFrame:
    """Yearly revenue of one type, every sales year present."""
    rows = _product_years(spark, root)
    return sales.yearly_sums(rows, F.col("registered") & (F.col("tipo") == F.lit(product_type)))


def merge_totals(spark: SparkSession, root: str, split_id=MERGE_SPLIT_ID) -> DataFrame:
    """Merge a new batch of yearly product totals into stored totals, then read them."""
    parsed = _sales(spark, root)
    dim = _product_dim(spark, root)

    def totals(batch: DataFrame) -> DataFrame:
        sums = reports.product_years(batch, dim).where("sold")
        known = lambda name: F.when(F.col("registered"), F.col(name)).alias(name)
        return sums.select("year", "codproducto", known("marca"), known("tipo"), "totalpesos")

    out = tables.output_dir(spark, "merge_totals")
    stored = tables.write_table(totals(parsed.where(F.col("venta_id") < split_id)), f"{out}/stored")
    incoming = totals(parsed.where(F.col("venta_id") >= split_id))
    merged = sales.merge_totals(stored, incoming, ["year", "codproducto"])
    return tables.write_table(merged, f"{out}/merged").select(
        "year", "codproducto", "marca", "tipo", "totalpesos"
    )


def approx_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per month, stratum and gender."""
    dated_sales = sales.dated(_sales(spark, root)).select("year", "month", "codcliente")
    labelled = lookups.lookup_clients(dated_sales, _client_dim(spark, root))
    return sales.approx_buyers(labelled)


def sale_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale value per year."""
    return sales.sale_value_quantiles(sales.with_sale_totals(sales.dated(_sales(spark, root))))


def top_brands_by_year(spark: SparkSession, root: str, k=TOP_K) -> DataFrame:
    """The k best-selling brands per year and product type."""
    return sales.top_brands(sales.revenue_by_year_brand(_product_years(spark, root)), k)


# ---------------------------------------------------------------- reports


def monthly_segment_report(
    spark: SparkSession, root: str, month=REPORT_MONTH, year=REPORT_YEAR
) -> DataFrame:
    """One month's revenue by client stratum and gender."""
    return reports.monthly_segment_report(
        _sales_in(spark, root, year, month), _client_dim(spark, root), month, year
    )


def monthly_segment_report_all(spark: SparkSession, root: str) -> DataFrame:
    """The monthly segment report for every month with a dated sale."""
    return reports.monthly_segment_report_all(_sales(spark, root), _client_dim(spark, root))


def yearly_brand_report(spark: SparkSession, root: str, product_type=REPORT_TYPE) -> DataFrame:
    """Yearly revenue per brand of one type, plus unregistered revenue per year."""
    return reports.yearly_brand_report(_sales(spark, root), _products(spark, root), product_type)


def yearly_brand_report_as_coded(
    spark: SparkSession, root: str, product_type=REPORT_TYPE
) -> DataFrame:
    """The yearly type report with one total per product."""
    return reports.yearly_brand_report(
        _sales(spark, root), _products(spark, root), product_type, semantics="as_coded"
    )


def yearly_brand_report_all_types(spark: SparkSession, root: str) -> DataFrame:
    """The yearly brand report for every existing product type."""
    return reports.yearly_brand_report_all_types(_sales(spark, root), _products(spark, root))


# ---------------------------------------------------------------- change log

# Default cut-off for rebuilding the tables as of a sequence number.
SNAPSHOT_SEQ = 450_000


def _hierarchy(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.read(spark, root, "cambios"),
        tables.read(spark, root, "casamatriz"),
        tables.read(spark, root, "casahija"),
    )


def _log(spark: SparkSession, root: str) -> DataFrame:
    """The log as delivered. A repeated delivery is an identical row, so checks of
    single rows filter first and drop repeats among the few rows they find."""
    return tables.read(spark, root, "cambios")


def _distinct(spark: SparkSession, root: str) -> DataFrame:
    return ch.distinct_changes(tables.read(spark, root, "cambios"))


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per parent, the sum of its children's capital and their number; written."""
    _, parents, children = _hierarchy(spark, root)
    out = tables.output_dir(spark, "control_totals")
    return tables.write_table(ch.control_totals(parents, children), f"{out}/control")


def hierarchy_audit(spark: SparkSession, root: str) -> DataFrame:
    """Parents whose current children break the budget or the child cap."""
    _, parents, children = _hierarchy(spark, root)
    return ch.hierarchy_audit(parents, children)


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Proposed inserts of a key that exists or is proposed twice."""
    _, parents, children = _hierarchy(spark, root)
    return ch.check_primary_key(_distinct(spark, root), parents, children)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Proposed inserts and updates that lack a required value."""
    return ch.not_null_failures(_log(spark, root)).distinct()


def check_predicate(spark: SparkSession, root: str) -> DataFrame:
    """Proposed capitals that are not positive."""
    return ch.check_predicate(_log(spark, root)).distinct()


def check_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Proposed keys or capitals wider than eight digits."""
    return ch.check_bounds(_log(spark, root)).distinct()


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Proposed child inserts into parents that do not exist."""
    _, parents, _ = _hierarchy(spark, root)
    return ch.check_foreign_key(_distinct(spark, root), parents)


def check_delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    """Proposed deletes of parents that still have children."""
    _, parents, children = _hierarchy(spark, root)
    return ch.check_delete_restrict(_log(spark, root), parents, children).distinct()


def check_delete_restrict_as_coded(spark: SparkSession, root: str) -> DataFrame:
    """Proposed deletes of any existing parent (its control row refers to it)."""
    _, parents, children = _hierarchy(spark, root)
    return ch.check_delete_restrict(_log(spark, root), parents, children, ch.AS_CODED).distinct()


def classify_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change with its before-image and increase/decrease/move flags."""
    _, parents, children = _hierarchy(spark, root)
    return ch.classify_changes(_distinct(spark, root), parents, children)


def lookup_budget(spark: SparkSession, root: str) -> DataFrame:
    """Each change with its parent's capital, allocated capital and child count."""
    _, parents, children = _hierarchy(spark, root)
    return ch.lookup_budget(_distinct(spark, root), parents, children)


def guard_child_insert(spark: SparkSession, root: str) -> DataFrame:
    """Child inserts judged against the parent's budget."""
    _, parents, children = _hierarchy(spark, root)
    return ch.guard_child_insert(_distinct(spark, root), parents, children)


def guard_child_insert_as_coded(spark: SparkSession, root: str) -> DataFrame:
    """Child inserts under the compatibility rules: a first child always passes."""
    _, parents, children = _hierarchy(spark, root)
    return ch.guard_child_insert(_distinct(spark, root), parents, children, ch.AS_CODED)


def guard_parent_decrease(spark: SparkSession, root: str) -> DataFrame:
    """Parent capital cuts judged against the children's allocated capital."""
    _, parents, children = _hierarchy(spark, root)
    return ch.guard_parent_decrease(_distinct(spark, root), parents, children)


def guard_child_increase(spark: SparkSession, root: str) -> DataFrame:
    """Child capital raises judged against the parent's budget."""
    _, parents, children = _hierarchy(spark, root)
    return ch.guard_child_increase(_distinct(spark, root), parents, children)


def guard_child_increase_as_coded(spark: SparkSession, root: str) -> DataFrame:
    """Child capital raises under the compatibility rules: landing on the budget is refused."""
    _, parents, children = _hierarchy(spark, root)
    return ch.guard_child_increase(_distinct(spark, root), parents, children, ch.AS_CODED)


def guard_max_children(spark: SparkSession, root: str) -> DataFrame:
    """Child inserts judged against the five-child cap."""
    _, parents, children = _hierarchy(spark, root)
    return ch.guard_max_children(_distinct(spark, root), parents, children)


def guard_parent_immutable(spark: SparkSession, root: str) -> DataFrame:
    """Child updates that try to move the child to another parent."""
    _, _, children = _hierarchy(spark, root)
    return ch.guard_parent_immutable(_distinct(spark, root), children)


def init_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot control totals plus zero rows for parents the log inserts."""
    _, parents, children = _hierarchy(spark, root)
    return ch.init_control_totals(_distinct(spark, root), parents, children)


def apply_child_changes(spark: SparkSession, root: str) -> DataFrame:
    """The child table merged with the change feed, unchecked; written."""
    _, _, children = _hierarchy(spark, root)
    out = tables.output_dir(spark, "apply_child_changes")
    merged = ch.apply_changes(children, _distinct(spark, root), "child")
    return tables.write_table(merged, f"{out}/casahija")


def apply_parent_changes(spark: SparkSession, root: str) -> DataFrame:
    """The parent table merged with the change feed, unchecked; written."""
    _, parents, _ = _hierarchy(spark, root)
    out = tables.output_dir(spark, "apply_parent_changes")
    merged = ch.apply_changes(parents, _distinct(spark, root), "parent")
    return tables.write_table(merged, f"{out}/casamatriz")


def change_groups(spark: SparkSession, root: str) -> DataFrame:
    """Parents linked by a child id seen under more than one of them."""
    cambios, _, children = _hierarchy(spark, root)
    return groups.parent_groups(cambios, children)


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes that arrived after a change with a higher sequence number."""
    return plans.late_changes(tables.read(spark, root, "cambios"))


def _verdicts(
    spark: SparkSession, root: str, semantics: str = ch.SPEC, upto: int | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Verdicts stored under the shared folder, with the input snapshot tables."""
    cambios, parents, children = _hierarchy(spark, root)
    if upto is not None:
        cambios = cambios.where(F.col("seq") <= F.lit(upto))
    out = tables.output_dir(spark, f"verdicts_{semantics}")
    verdicts = tables.write_table(admission.admit(cambios, parents, children, semantics), f"{out}/verdicts")
    return verdicts, parents, children


def admit_changes(spark: SparkSession, root: str) -> DataFrame:
    """Validate the ordered change log; write new snapshots, totals and rejects."""
    verdicts, parents, children = _verdicts(spark, root)
    out = tables.output_dir(spark, "admit_changes")
    new_parents, new_children = plans.new_snapshot(verdicts, parents, children)
    tables.write_table(new_parents, f"{out}/casamatriz")
    tables.write_table(new_children, f"{out}/casahija")
    tables.write_table(
        plans.update_control_totals(verdicts, parents, children), f"{out}/control_casamatriz"
    )
    tables.write_table(verdicts.where(~F.col("accepted")).select("seq", "reason"), f"{out}/rejected")
    return verdicts.select("seq", "accepted", "reason")


def admit_changes_as_coded(spark: SparkSession, root: str) -> DataFrame:
    """Ordered change validation under the compatibility rules (see ``semantics``)."""
    verdicts, _, _ = _verdicts(spark, root, ch.AS_CODED)
    return verdicts.select("seq", "accepted", "reason")


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Admitted and rejected changes by entity, operation and reason."""
    verdicts, _, _ = _verdicts(spark, root)
    return plans.rejection_summary(verdicts)


def admission_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each parent's balance after every admitted change."""
    verdicts, _, _ = _verdicts(spark, root)
    return plans.admission_balances(verdicts)


def update_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Control totals maintained incrementally from the admitted changes; written."""
    verdicts, parents, children = _verdicts(spark, root)
    out = tables.output_dir(spark, "update_control_totals")
    return tables.write_table(
        plans.update_control_totals(verdicts, parents, children), f"{out}/control_casamatriz"
    )


def _publish(
    spark: SparkSession, published: str, verdicts: DataFrame, parents: DataFrame, children: DataFrame, **more: DataFrame
) -> DataFrame:
    """Publish both new snapshots together as the next version under ``published``; return their rows."""
    done = Versions(spark, published)
    new_parents, new_children = plans.new_snapshot(verdicts, parents, children)
    version = done.publish({"casamatriz": new_parents, "casahija": new_children, **more})
    return plans.snapshot_rows(*(done.read(version, name, schemas.TABLES[name]) for name in ("casamatriz", "casahija")))


def publish_changes_quarantine(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """Publish new snapshots with accepted changes; rejected ones go to quarantine.

    ``published`` is the folder whose last version readers use. All three tables
    appear there at once, so a stop midway leaves the version before as the last.
    """
    verdicts, parents, children = _verdicts(spark, root)
    rejected = verdicts.where(~F.col("accepted")).select("seq", "reason")
    published = published or tables.output_dir(spark, "publish_changes_quarantine")
    return _publish(spark, published, verdicts, parents, children, quarantine=rejected)


class RejectedChanges(RuntimeError):
    """Raised by the all-or-nothing publish when any change is rejected."""


def publish_changes_fail(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """All-or-nothing publish: fail and write nothing if any change is rejected.

    An update or delete of a missing row (``NO_SUCH_ROW``) matches nothing and is
    not an error. The verdicts are held as a lineage checkpoint, not written to
    the output, and the rejects are counted before any output folder exists.
    """
    cambios, parents, children = _hierarchy(spark, root)
    tables.shared_dir(spark)
    verdicts = admission.admit(cambios, parents, children).checkpoint()
    bad = verdicts.where(~F.col("accepted") & (F.col("reason") != "NO_SUCH_ROW")).count()
    if bad:
        raise RejectedChanges(f"{bad} changes were rejected; nothing was published")
    return _publish(spark, published or tables.output_dir(spark, "publish_changes_fail"), verdicts, parents, children)


def snapshot_as_of(spark: SparkSession, root: str, upto=SNAPSHOT_SEQ) -> DataFrame:
    """The tables after the admitted changes up to a sequence number; written as a restart point."""
    verdicts, parents, children = _verdicts(spark, root, upto=upto)
    out = tables.output_dir(spark, "snapshot_as_of")
    new_parents, new_children = plans.new_snapshot(verdicts, parents, children)
    p = tables.write_table(new_parents, f"{out}/casamatriz")
    c = tables.write_table(new_children, f"{out}/casahija")
    return plans.snapshot_rows(p, c)


def admission_by_seq_range(spark: SparkSession, root: str, state: str | None = None, n: int | None = None) -> DataFrame:
    """Admit the log range by range; each call goes on from the last finished range.

    Verdicts and snapshots of every range are kept in ``state``, by default a folder
    that belongs to the job and its log.
    """
    cambios, parents, children = _hierarchy(spark, root)
    state = state or tables.state_dir(spark, "admission_by_seq_range", tables.table_path(root, "cambios"))
    verdicts = ranges.admit_in_ranges(cambios, parents, children, Versions(spark, state), n)
    return verdicts.select("seq", "accepted", "reason")


def admit_changes_partitioned(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Admit a log that is mostly about one parent in ``n`` consecutive ranges of ``seq``."""
    _, parents, children = _hierarchy(spark, root)
    done = Versions(spark, tables.output_dir(spark, "admit_changes_partitioned"))
    verdicts = ranges.admit_in_ranges(tables.read(spark, root, "cambios_concentrados"), parents, children, done, n)
    return verdicts.select("seq", "accepted", "reason")


def readmit_rejected_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Judge child inserts that found no room once more, after the whole log; write what comes of it."""
    verdicts, parents, children = _verdicts(spark, root)
    out = tables.output_dir(spark, "readmit_rejected_inserts")
    parents, children = plans.new_snapshot(verdicts, parents, children)
    parents, children = tables.write_table(parents, f"{out}/before/casamatriz"), tables.write_table(children, f"{out}/before/casahija")
    retried = plans.rejected_inserts(verdicts)
    again = tables.write_table(admission.admit(retried.drop("first_reason"), parents, children, only_touched=True), f"{out}/verdicts")
    new_parents, new_children = plans.new_snapshot(again, parents, children)
    tables.write_table(new_parents, f"{out}/casamatriz")
    tables.write_table(new_children, f"{out}/casahija")
    judged = retried.select("seq", "first_reason").join(again.select("seq", "accepted", "reason"), "seq")
    tables.write_table(judged.where("not accepted").select("seq", "reason"), f"{out}/rejected")
    return judged


def child_moves(spark: SparkSession, root: str) -> DataFrame:
    """Carry out each move of a child to another parent as one step; a refused one leaves the child where it was.

    Writes both snapshots with all accepted changes and moves, and the refused moves.
    """
    log, parents, children = _hierarchy(spark, root)
    out = tables.output_dir(spark, "child_moves")
    paired = tables.write_table(admission.paired_moves(log), f"{out}/log")
    verdicts = tables.write_table(
        admission.admit(paired, parents, children, groups=groups.parent_groups(log, children)), f"{out}/verdicts"
    )
    new_parents, new_children = plans.new_snapshot(verdicts, parents, children)
    tables.write_table(new_parents, f"{out}/casamatriz")
    tables.write_table(new_children, f"{out}/casahija")
    moves = tables.write_table(plans.child_moves(verdicts, paired), f"{out}/moves")
    tables.write_table(moves.where("not moved"), f"{out}/refused")
    return moves


def company_history(spark: SparkSession, root: str) -> DataFrame:
    """Every capital that each parent and child has held, and the changes that began and ended it; written."""
    verdicts, parents, children = _verdicts(spark, root)
    out = tables.output_dir(spark, "company_history")
    return tables.write_table(plans.company_history(verdicts, parents, children), f"{out}/history")


def company_deltas(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """What each of ``n`` equal stretches of the log did to parents and children, published stretch by stretch.

    A call that was stopped leaves its last whole version readable; the next call
    over the same log goes on from there.
    """
    log, parents, children = _hierarchy(spark, root)
    seqs = log.select("seq").distinct()
    total, last = seqs.agg(F.count("*"), F.max("seq")).first()
    place = tables.state_dir(spark, "company_deltas", f"{tables.table_path(root, 'cambios')} to {last}, {total} changes in {n}")
    done, schema = Versions(spark, place), "version int, entity string, id bigint, op string, capital bigint, casapadre bigint"
    finished = len(done.listed())
    if finished < n:
        places = [v * total // n for v in range(1, n + 1)]
        at = {r.place: r.seq for r in numbered(seqs, [F.col("seq")], "place").where(F.col("place").isin(places)).collect()}
        # A stretch without changes ends before the first of them.
        ends = [at.get(i, -(2**63)) for i in places]
        verdicts, _, _ = _verdicts(spark, root)
        deltas = plans.company_deltas(plans.company_history(verdicts, parents, children), ends)
        deltas = tables.write_table(deltas, f"{tables.output_dir(spark, 'company_deltas')}/deltas")
        for version in range(finished + 1, n + 1):
            done.publish({"deltas": deltas.where(F.col("version") == version)}, ends[version - 1])
    return done.read_all("deltas", schema)


# ---------------------------------------------------------------- ingest, audits, text


def ingest_clients(spark: SparkSession, root: str) -> DataFrame:
    """Shred client XML into a typed table; unparseable documents to quarantine."""
    out = tables.output_dir(spark, "ingest_clients")
    shredded = documents.shred_clients(tables.read(spark, root, "cliente"))
    return ingest.ingest_documents(shredded, "c", ["id", "codcliente", "estrato", "genero"], out)


def ingest_products(spark: SparkSession, root: str) -> DataFrame:
    """Shred product XML into a typed table; unparseable documents to quarantine."""
    out = tables.output_dir(spark, "ingest_products")
    shredded = documents.shred_products(tables.read(spark, root, "producto"))
    return ingest.ingest_documents(shredded, "p", ["id", "codproducto", "marca", "tipo"], out)


def ingest_sales(spark: SparkSession, root: str) -> DataFrame:
    """Shred sale JSON into typed items partitioned by year and month."""
    out = tables.output_dir(spark, "ingest_sales")
    return ingest.ingest_sales(tables.read(spark, root, "venta"), out)


def check_client_documents(spark: SparkSession, root: str) -> DataFrame:
    """Client documents that do not parse or break the promised shape."""
    return ingest.check_client_documents(tables.read(spark, root, "cliente"))


def check_product_documents(spark: SparkSession, root: str) -> DataFrame:
    """Product documents that do not parse, repeat a code, or lack a brand or type."""
    return ingest.check_product_documents(tables.read(spark, root, "producto"))


def check_sale_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sale documents that do not parse or break the promised shape."""
    return ingest.check_sale_documents(tables.read(spark, root, "venta"))


def repeated_sale_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sale codes loaded more than once: exact re-deliveries or conflicts."""
    return ingest.repeated_sale_documents(tables.read(spark, root, "venta"))


def sales_without_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """The sale documents that stay once exact re-deliveries are set aside; all three tables are written."""
    out = tables.output_dir(spark, "sales_without_redeliveries")
    return ingest.sales_without_redeliveries(tables.read(spark, root, "venta"), out)


def sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Items, units and revenue by month, client segment, product type and brand; written."""
    mart = reports.sales_mart(_sales(spark, root), _client_dim(spark, root), _product_dim(spark, root))
    return tables.write_table(mart, f"{tables.output_dir(spark, 'sales_mart')}/mart")


def segment_restatements(spark: SparkSession, root: str, known_until: int | None = None) -> DataFrame:
    """Monthly segment totals that change once clients are known who were registered after publication.

    Clients with an id up to ``known_until``, by default half the greatest one, were
    known then. The totals are published as they were and then corrected: a second
    version replaces the rows that differ and keeps all others.
    """
    if known_until is None:
        known_until = (tables.read(spark, root, "cliente").agg(F.max("id")).first()[0] or 0) // 2
    out = tables.output_dir(spark, "segment_restatements")
    both = reports.segment_restatements(_sales(spark, root), _client_dim(spark, root), known_until)
    both = tables.write_table(both, f"{out}/both")
    keys, differs = ["year", "month", "estrato", "genero"], F.col("published") != F.col("corrected")
    done = Versions(spark, f"{out}/totals")
    first = done.publish({"totals": both.select(*keys, F.col("published").alias("totalpesos"))})
    stored = done.read(first, "totals", "year int, month int, estrato string, genero string, totalpesos bigint")
    restated = both.where(differs)
    same = [stored[k].eqNullSafe(restated[k]) for k in keys]
    kept = stored.join(restated, same, "left_anti")
    done.publish({"totals": kept.unionByName(restated.select(*keys, F.col("corrected").alias("totalpesos")))})
    return restated


def unified_product_names(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension with one spelling for every brand and every type; written."""
    out = tables.output_dir(spark, "unified_product_names")
    products = tables.write_table(_product_dim(spark, root).select("codproducto", "marca", "tipo"), f"{out}/products")
    unified = names.with_usual_spelling(names.with_usual_spelling(products, "marca", "marca_unified"), "tipo", "tipo_unified")
    return tables.write_table(unified, f"{out}/unified")


def products_sold_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that share a sale, how often, and how that compares with chance."""
    return buyers.products_sold_together(_sales(spark, root))


def client_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many clients won in each year buy again in later years, by segment."""
    return buyers.client_retention(_sales(spark, root), _client_dim(spark, root))


def monthly_segment_lines(
    spark: SparkSession, root: str, month=REPORT_MONTH, year=REPORT_YEAR
) -> DataFrame:
    """The monthly segment report as numbered text lines, written to a text folder."""
    report = reports.monthly_segment_report(
        _sales_in(spark, root, year, month), _client_dim(spark, root), month, year
    )
    out = tables.output_dir(spark, "monthly_segment_lines")
    lines = tables.write_table(render.monthly_segment_lines(report, month, year), f"{out}/lines")
    render.write_lines(lines, f"{out}/text")
    return lines


def _brand_lines(spark: SparkSession, root: str, product_type: str, semantics: str) -> DataFrame:
    products = _products(spark, root)
    out = tables.output_dir(spark, f"yearly_brand_lines_{semantics}")
    # The report and the two existence facts are small; storing them once lets
    # every rendered section read them instead of re-parsing the documents.
    report = tables.write_table(
        reports.yearly_brand_report(_sales(spark, root), products, product_type, semantics),
        f"{out}/report",
    )
    existing = tables.write_table(lookups.existing_types([product_type], products), f"{out}/existing")
    any_product = tables.write_table(products.select("id").limit(1), f"{out}/any_product")
    lines = tables.write_table(
        render.yearly_brand_lines(report, product_type, existing, any_product, semantics), f"{out}/lines"
    )
    render.write_lines(lines, f"{out}/text")
    return lines


def yearly_brand_lines(spark: SparkSession, root: str, product_type=REPORT_TYPE) -> DataFrame:
    """The yearly brand report as numbered text lines, or the line ``No existe``."""
    return _brand_lines(spark, root, product_type, ch.SPEC)


def yearly_brand_lines_as_coded(spark: SparkSession, root: str, product_type=REPORT_TYPE) -> DataFrame:
    """The yearly report as text under the compatibility rules: per product, with status line."""
    return _brand_lines(spark, root, product_type, ch.AS_CODED)


# ---------------------------------------------------------------- streams


# Every job here keeps its progress in ``state``, by default a folder that belongs
# to the job and its source. So a later call takes up what has arrived since.


def _source(spark: SparkSession, root: str, name: str, key: str, job: str, state: str | None) -> tuple[str, str]:
    """The folder to stream a table from, and the job's state folder."""
    path = tables.table_path(root, name)
    state = state or tables.state_dir(spark, job, path)
    return tables.growing_folder(spark, path, schemas.TABLES[name], key, state), state


def _stored_clients(spark: SparkSession, root: str, job: str) -> DataFrame:
    """The client dimension, stored once a call, so micro-batches need not parse the documents again."""
    return tables.write_table(_client_dim(spark, root), f"{tables.output_dir(spark, job)}/client_dimension")


def stream_ingest_sales(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Shred sale documents continuously as they arrive; runs until caught up."""
    source, state = _source(spark, root, "venta", "id", "stream_ingest_sales", state)
    return stream_sales.stream_ingest_sales(spark, source, state)


def stream_monthly_segment_revenue(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Running revenue by month, stratum and gender while sales arrive."""
    job = "stream_monthly_segment_revenue"
    source, state = _source(spark, root, "venta", "id", job, state)
    return stream_sales.stream_monthly_segment_revenue(spark, source, _stored_clients(spark, root, job), state)


def stream_check_changes(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Screen the change stream row by row; failing changes go to quarantine."""
    source, state = _source(spark, root, "cambios", "seq", "stream_check_changes", state)
    return stream_changes.stream_check_changes(spark, source, state)


def _admission_stream(spark: SparkSession, root: str, job: str, state: str | None):
    _, parents, children = _hierarchy(spark, root)
    source, state = _source(spark, root, "cambios", "seq", job, state)
    return stream_changes.stream_admit_changes(spark, source, parents, children, state)


def stream_admit_changes(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Accept or reject changes as they arrive, flagging late arrivals."""
    return _admission_stream(spark, root, "stream_admit_changes", state).verdicts()


def stream_control_totals(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Per-parent child capital and count, kept current from the admitted stream."""
    return _admission_stream(spark, root, "stream_control_totals", state).control_totals()


def incremental_ingest_sales(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Shred only the venta rows earlier runs did not; safe to rerun after a stop."""
    source, state = _source(spark, root, "venta", "id", "incremental_ingest_sales", state)
    return incremental.incremental_ingest_sales(spark, source, state)


def ingested_brand_report(
    spark: SparkSession, root: str, product_type=STORED_REPORT_TYPE, years: list[int] | None = None, state: str | None = None
) -> DataFrame:
    """Yearly revenue per brand of one type, from the stored item and product tables.

    Documents that arrived since the last call are added to both tables first; no
    other document is parsed.
    """
    job = "ingested_brand_report"
    source, state = _source(spark, root, "venta", "id", job, state)
    stream_sales.stream_ingest_sales(spark, source, state)
    products, of_products = _source(spark, root, "producto", "id", job, f"{state}/of_products")
    dimension = incremental.stored_product_dimension(spark, products, of_products)
    return reports.brand_report_from_items(stream_sales.stored_items(spark, state), dimension, product_type, years)


def ingested_brand_report_by_year(
    spark: SparkSession, root: str, product_type=STORED_REPORT_TYPE, years=STORED_REPORT_YEARS, state: str | None = None
) -> DataFrame:
    """The brand report for chosen years, which reads only those years of the stored item table."""
    return ingested_brand_report(spark, root, product_type, list(years), state)


def monthly_segment_totals_incremental(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Merge each new batch of sales into stored monthly segment totals."""
    job = "monthly_segment_totals_incremental"
    source, state = _source(spark, root, "venta", "id", job, state)
    return incremental.monthly_segment_totals_incremental(spark, source, _stored_clients(spark, root, job), state)


def snapshot_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Stored parent and child rows that break the tables' declared constraints."""
    _, parents, children = _hierarchy(spark, root)
    return ch.snapshot_constraints(parents, children)


def unchecked_merge_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations the unvalidated last-change-wins merge would publish.

    Both merged tables are written once and checked from there, as every check
    would else merge the log again.
    """
    cambios, parents, children = _hierarchy(spark, root)
    changes = ch.distinct_changes(cambios)
    out = tables.output_dir(spark, "unchecked_merge_constraints")
    return ch.snapshot_constraints(
        tables.write_table(ch.apply_changes(parents, changes, "parent"), f"{out}/casamatriz"),
        tables.write_table(ch.apply_changes(children, changes, "child"), f"{out}/casahija"),
    )


def ingested_segment_report(
    spark: SparkSession, root: str, month=REPORT_MONTH, year=REPORT_YEAR, ingested: str | None = None
) -> DataFrame:
    """Report one month from the partitioned item table.

    ``ingested`` is a folder that an earlier :func:`docledger.plans.ingest.ingest_sales`
    wrote; without one, the sales are ingested first.
    """
    if ingested is None:
        ingested = tables.output_dir(spark, "ingested_segment_report")
        ingest.ingest_sales(tables.read(spark, root, "venta"), ingested)
    items = ingest.ingested_items(spark, ingested)
    return reports.monthly_segment_report_from_items(items, _client_dim(spark, root), month, year)
