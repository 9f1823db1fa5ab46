"""Runnable queries: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds one Parquet export per raw ERP table
(``<source_dir>/<table>.parquet``). Build parameters come from the session
(:meth:`erpmart.settings.BuildSettings.from_session`). Queries that store
tables write them to a fresh folder inside the session's shared checkpoint
folder and return their row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpmart.functions.text import clean_strings
from erpmart.operators import bi, dashboard, inventory, quality, reports, sales_detail
from erpmart.plans import pipeline, summaries
from erpmart.plans.warehouse import Warehouse
from erpmart.session import run_folder, table_folder
from erpmart.settings import BuildSettings

STOCK_LOOKUP_ITEM = "ITM-00-000001"


def _w(spark: SparkSession, source_dir: str, numbered: bool = True) -> Warehouse:
    return Warehouse(spark, source_dir, BuildSettings.from_session(spark), numbered=numbered)


def _named(spark: SparkSession, source_dir: str) -> Warehouse:
    """A warehouse for reports that show no surrogate keys, so none need to be numbered."""
    return _w(spark, source_dir, numbered=False)


# Landing and staging -----------------------------------------------------------
def clean_customer_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing text cleaning applied to the customer master's name, group and territory."""
    raw = _w(spark, source_dir).raw("customer_master")
    return clean_strings(raw.select("name", "customer_name", "customer_group", "territory"), ["customer_name", "customer_group", "territory"])


def stg_customer(spark, source_dir):
    return _w(spark, source_dir).stg_customer


def stg_item(spark, source_dir):
    return _w(spark, source_dir).stg_item


def stg_warehouse(spark, source_dir):
    return _w(spark, source_dir).stg_warehouse


def stg_sales_order(spark, source_dir):
    return _w(spark, source_dir).stg_sales_order


def stg_sales_order_item(spark, source_dir):
    return _w(spark, source_dir).stg_sales_order_item


def stg_sales_invoice(spark, source_dir):
    return _w(spark, source_dir).stg_sales_invoice


def stg_sales_invoice_item(spark, source_dir):
    return _w(spark, source_dir).stg_sales_invoice_item


def stg_stock_ledger(spark, source_dir):
    return _w(spark, source_dir).stg_stock_ledger


def stg_item_variant_attribute(spark, source_dir):
    return _w(spark, source_dir).stg_item_variant_attribute


def stg_bom(spark, source_dir):
    return _w(spark, source_dir).stg_bom


def stg_work_order(spark, source_dir):
    return _w(spark, source_dir).stg_work_order


def stg_work_order_item(spark, source_dir):
    return _w(spark, source_dir).stg_work_order_item


def stg_job_card(spark, source_dir):
    return _w(spark, source_dir).stg_job_card


def stg_purchase_order(spark, source_dir):
    return _w(spark, source_dir).stg_purchase_order


def stg_purchase_order_item(spark, source_dir):
    return _w(spark, source_dir).stg_purchase_order_item


# Star schema ---------------------------------------------------------------------
def dim_customer(spark, source_dir):
    return _w(spark, source_dir).dim_customer


def dim_item(spark, source_dir):
    return _w(spark, source_dir).dim_item


def dim_item_attribute(spark, source_dir):
    return _w(spark, source_dir).dim_item_attribute


def dim_warehouse(spark, source_dir):
    return _w(spark, source_dir).dim_warehouse


def fact_sales_order_line(spark, source_dir):
    return _w(spark, source_dir).fact_sales_order_line


def fact_sales_invoice_line(spark, source_dir):
    return _w(spark, source_dir).fact_sales_invoice_line


def fact_stock_movement(spark, source_dir):
    return _w(spark, source_dir).fact_stock_movement


# Readiness -----------------------------------------------------------------------
def fact_material_shortage(spark, source_dir):
    return _w(spark, source_dir).fact_material_shortage


def fact_sales_order_readiness(spark, source_dir):
    return _w(spark, source_dir).fact_sales_order_readiness


def fact_item_master_readiness(spark, source_dir):
    return _w(spark, source_dir).fact_item_master_readiness


def fact_work_order_readiness(spark, source_dir):
    return _w(spark, source_dir).fact_work_order_readiness


def fact_purchase_readiness(spark, source_dir):
    return _w(spark, source_dir).fact_purchase_readiness


# Quality checks ------------------------------------------------------------------
def layer_row_counts(spark, source_dir):
    """Six row counts each for the raw, staging and mart layers."""
    w = _named(spark, source_dir)
    entries = [
        ("Raw Layer", "Sales Invoices", w.raw("sales_invoice")),
        ("Raw Layer", "Sales Orders", w.raw("sales_order")),
        ("Raw Layer", "Customers", w.raw("customer_master")),
        ("Raw Layer", "Items", w.raw("item")),
        ("Raw Layer", "Warehouses", w.raw("warehouse")),
        ("Raw Layer", "Stock Ledger", w.raw("stock_ledger_entry")),
        ("Staging", "Sales Invoices", w.stg_sales_invoice),
        ("Staging", "Sales Orders", w.stg_sales_order),
        ("Staging", "Customers", w.stg_customer),
        ("Staging", "Items", w.stg_item),
        ("Staging", "Warehouses", w.stg_warehouse),
        ("Staging", "Stock Ledger", w.stg_stock_ledger),
        ("Mart", "Customers", w.dim_customer),
        ("Mart", "Items", w.dim_item),
        ("Mart", "Warehouses", w.dim_warehouse),
        ("Mart", "Sales Order Lines", w.order_lines()),
        ("Mart", "Sales Invoice Lines", w.invoice_lines()),
        ("Mart", "Stock Movements", w.movements("entry_id")),
    ]
    return quality.layer_row_counts(entries)


def staging_nonempty(spark, source_dir):
    w = _w(spark, source_dir)
    return quality.staging_nonempty(w.stg_sales_invoice, w.stg_sales_order)


def fk_cardinality(spark, source_dir):
    w = _named(spark, source_dir)
    return quality.fk_cardinality(w.invoice_lines("customer", "item", "warehouse"), w.dim_customer, w.dim_item, w.dim_warehouse)


def orphan_keys(spark, source_dir):
    w = _named(spark, source_dir)
    so, si, sm = w.sales_order_lines, w.sales_invoice_lines, w.movements("item_key", "warehouse_key", "date_id")
    checks = [
        ("fact_sales_order_line", "customer_key", so, w.dim_customer, "customer_key"),
        ("fact_sales_order_line", "item_key", so, w.dim_item, "item_key"),
        ("fact_sales_order_line", "warehouse_key", so, w.dim_warehouse, "warehouse_key"),
        ("fact_sales_order_line", "order_date_id", so, w.dim_date, "date_id"),
        ("fact_sales_invoice_line", "customer_key", si, w.dim_customer, "customer_key"),
        ("fact_sales_invoice_line", "item_key", si, w.dim_item, "item_key"),
        ("fact_sales_invoice_line", "warehouse_key", si, w.dim_warehouse, "warehouse_key"),
        ("fact_sales_invoice_line", "invoice_date_id", si, w.dim_date, "date_id"),
        ("fact_stock_movement", "item_key", sm, w.dim_item, "item_key"),
        ("fact_stock_movement", "warehouse_key", sm, w.dim_warehouse, "warehouse_key"),
        ("fact_stock_movement", "date_id", sm, w.dim_date, "date_id"),
    ]
    return quality.orphan_keys(checks)


def key_uniqueness(spark, source_dir):
    w = _w(spark, source_dir)
    checks = [
        ("stg_sales_invoice", ["invoice_id"], w.stg_sales_invoice),
        ("stg_sales_invoice_item", ["item_id"], w.stg_sales_invoice_item),
        ("stg_sales_order", ["order_id"], w.stg_sales_order),
        ("stg_sales_order_item", ["item_id"], w.stg_sales_order_item),
        ("stg_customer", ["customer_id"], w.stg_customer),
        ("stg_item", ["item_id"], w.stg_item),
        ("stg_warehouse", ["warehouse_id"], w.stg_warehouse),
        ("stg_stock_ledger", ["entry_id"], w.stg_stock_ledger),
        ("dim_customer", ["customer_key"], w.dim_customer),
        ("dim_customer", ["customer_id"], w.dim_customer),
        ("dim_item", ["item_key"], w.dim_item),
        ("dim_item", ["item_code"], w.dim_item),
        ("dim_warehouse", ["warehouse_key"], w.dim_warehouse),
        ("dim_warehouse", ["warehouse_id"], w.dim_warehouse),
        ("fact_sales_order_line", ["fact_key"], w.fact_sales_order_line),
        ("fact_sales_invoice_line", ["fact_key"], w.fact_sales_invoice_line),
        ("fact_stock_movement", ["fact_key"], w.fact_stock_movement),
        ("fact_material_shortage", ["item_code", "warehouse"], w.fact_material_shortage),
    ]
    return quality.key_uniqueness(checks)


def load_freshness(spark, source_dir):
    w = _named(spark, source_dir)
    tables = {
        "dim_customer": w.dim_customer,
        "dim_item": w.dim_item,
        "dim_item_attribute": w.dim_item_attribute,
        "dim_warehouse": w.dim_warehouse,
        "fact_sales_order_line": w.order_lines(),
        "fact_sales_invoice_line": w.invoice_lines(),
        "fact_stock_movement": w.stock_movements,
    }
    return quality.load_freshness(tables)


def sample_invoice_facts(spark, source_dir):
    w = _named(spark, source_dir)
    return quality.sample_invoice_facts(w.invoice_lines("customer", "item", "warehouse"), w.dim_customer, w.dim_item, w.dim_warehouse, w.dim_date)


def sample_stock_facts(spark, source_dir):
    w = _named(spark, source_dir)
    values = ("movement_type", "actual_qty", "valuation_rate", "stock_value_difference")
    movements = w.movements("entry_id", "item_key", "warehouse_key", "date_id", *values)
    return quality.sample_stock_facts(movements, w.dim_item, w.dim_warehouse, w.dim_date)


def _readiness(w: Warehouse) -> dict[str, DataFrame]:
    return {t: getattr(w, t) for t in pipeline.READINESS_TABLES}


def readiness_row_counts(spark, source_dir):
    return quality.readiness_row_counts(_readiness(_w(spark, source_dir)))


def run_quality_checks(spark, source_dir):
    """The sixteen readiness checks over facts built from ``source_dir``."""
    return quality.readiness_checks(_readiness(_w(spark, source_dir)))


# Summaries -------------------------------------------------------------------------
def summary_critical_stock(spark, source_dir):
    return reports.summary_critical_stock(_w(spark, source_dir).fact_material_shortage)


def summary_orders_past_due(spark, source_dir):
    return reports.summary_orders_past_due(_w(spark, source_dir).fact_sales_order_readiness)


def summary_item_completeness(spark, source_dir):
    return reports.summary_item_completeness(_w(spark, source_dir).fact_item_master_readiness)


def summary_items_without_bom(spark, source_dir):
    return reports.summary_items_without_bom(_w(spark, source_dir).fact_item_master_readiness)


def summary_missing_job_cards(spark, source_dir):
    return reports.summary_missing_job_cards(_w(spark, source_dir).fact_work_order_readiness)


def summary_overdue_purchases(spark, source_dir):
    return reports.summary_overdue_purchases(_w(spark, source_dir).fact_purchase_readiness)


def summary_po_fulfillment(spark, source_dir):
    return reports.summary_po_fulfillment(_w(spark, source_dir).fact_purchase_readiness)


# Sales and inventory analytics -----------------------------------------------------------
def monthly_sales_by_customer(spark, source_dir):
    w = _named(spark, source_dir)
    return reports.monthly_sales_by_customer(w.order_lines("customer"), w.dim_customer, w.dim_date)


def revenue_by_item_group(spark, source_dir):
    w = _named(spark, source_dir)
    return reports.revenue_by_item_group(w.invoice_lines("item"), w.dim_item)


def top_customers(spark, source_dir):
    w = _named(spark, source_dir)
    return reports.top_customers(w.invoice_lines("customer"), w.dim_customer, 10)


def top_items(spark, source_dir):
    w = _named(spark, source_dir)
    return reports.top_items(w.invoice_lines("item"), w.dim_item, 10)


def sales_by_attribute(spark, source_dir):
    w = _named(spark, source_dir)
    return reports.sales_by_attribute(w.invoice_lines("item"), w.dim_item, w.dim_item_attribute, "COLOUR", True)


def return_rate(spark, source_dir):
    return reports.return_rate(_named(spark, source_dir).invoice_lines())


def monthly_net_revenue(spark, source_dir):
    w = _named(spark, source_dir)
    return reports.monthly_net_revenue(w.invoice_lines(), w.dim_date)


def customer_segment_revenue(spark, source_dir):
    w = _named(spark, source_dir)
    return reports.customer_segment_revenue(w.invoice_lines("customer"), w.dim_customer)


def monthly_revenue_trend(spark, source_dir):
    w = _named(spark, source_dir)
    return reports.monthly_revenue_trend(w.invoice_lines(), w.dim_date)


def sales_kpis(spark, source_dir):
    return reports.sales_kpis(_named(spark, source_dir).invoice_lines("customer"))


def order_kpis(spark, source_dir):
    return reports.order_kpis(_named(spark, source_dir).order_lines())


def current_stock(spark, source_dir):
    w = _w(spark, source_dir)
    return reports.current_stock(w.movements("item_key", "warehouse_key", "date_id", "entry_id", "qty_after_transaction"), w.dim_item, w.dim_warehouse)


def stock_lookup(spark, source_dir):
    w = _named(spark, source_dir)
    return reports.stock_lookup(w.movements("item_key", "warehouse_key", "date_id", "entry_id", "qty_after_transaction"), w.dim_item, w.dim_warehouse, STOCK_LOOKUP_ITEM)


def stock_value_by_warehouse(spark, source_dir):
    return reports.stock_value_by_warehouse(_w(spark, source_dir).movements("warehouse_key", "date_id", "stock_value"))


def stock_in_out_by_date(spark, source_dir):
    return reports.stock_in_out_by_date(_named(spark, source_dir).movements("date_id", "movement_type", "actual_qty"))


def inventory_last_active_day(spark, source_dir):
    w = _w(spark, source_dir)
    return reports.inventory_last_active_day(w.movements("item_key", "warehouse_key", "date_id", "entry_id", "qty_after_transaction"), w.dim_item, w.dim_warehouse)


def inventory_latest_day_rows(spark, source_dir):
    return reports.inventory_latest_day_rows(_w(spark, source_dir).movements("entry_id", "item_key", "warehouse_key", "date_id", "qty_after_transaction"))


def stock_kpis_by_item_warehouse(spark, source_dir):
    w = _w(spark, source_dir)
    values = ("qty_after_transaction", "stock_value", "movement_type", "actual_qty", "stock_value_difference")
    return reports.stock_kpis_by_item_warehouse(w.movements("item_key", "warehouse_key", "date_id", *values))


# Worklists -----------------------------------------------------------------------
def negative_stock(spark, source_dir):
    return reports.negative_stock(_w(spark, source_dir).fact_material_shortage)


def shortage_by_warehouse(spark, source_dir):
    return reports.shortage_by_warehouse(_w(spark, source_dir).fact_material_shortage)


def sales_items_short(spark, source_dir):
    return reports.sales_items_short(_w(spark, source_dir).fact_material_shortage)


def overdue_orders(spark, source_dir):
    return reports.overdue_orders(_w(spark, source_dir).fact_sales_order_readiness)


def orders_due_this_week(spark, source_dir):
    return reports.orders_due_this_week(_w(spark, source_dir).fact_sales_order_readiness)


def fulfillment_by_territory(spark, source_dir):
    return reports.fulfillment_by_territory(_w(spark, source_dir).fact_sales_order_readiness)


def incomplete_items(spark, source_dir):
    return reports.incomplete_items(_w(spark, source_dir).fact_item_master_readiness)


def sold_items_missing_brand(spark, source_dir):
    return reports.sold_items_missing_brand(_w(spark, source_dir).fact_item_master_readiness)


def completeness_sales_or_stock(spark, source_dir):
    return reports.completeness_sales_or_stock(_w(spark, source_dir).fact_item_master_readiness)


def work_orders_missing_job_cards(spark, source_dir):
    return reports.work_orders_missing_job_cards(_w(spark, source_dir).fact_work_order_readiness)


def overdue_work_orders(spark, source_dir):
    return reports.overdue_work_orders(_w(spark, source_dir).fact_work_order_readiness)


def work_order_status_mix(spark, source_dir):
    return reports.work_order_status_mix(_w(spark, source_dir).fact_work_order_readiness)


def overdue_receipts(spark, source_dir):
    return reports.overdue_receipts(_w(spark, source_dir).fact_purchase_readiness)


def supplier_fulfillment(spark, source_dir):
    return reports.supplier_fulfillment(_w(spark, source_dir).fact_purchase_readiness)


def long_pending_receipts(spark, source_dir):
    return reports.long_pending_receipts(_w(spark, source_dir).fact_purchase_readiness, 7)


# Dashboards ------------------------------------------------------------------------
def slice_measures(spark, source_dir):
    w = _named(spark, source_dir)
    return bi.slice_measures(w.invoice_lines("customer", "item"), w.dim_customer, w.dim_item, w.dim_date)


def dashboard_measures(spark, source_dir):
    w = _named(spark, source_dir)
    values = ("movement_type", "actual_qty", "stock_value_difference")
    return dashboard.dashboard_measures(
        w.invoice_lines("customer", "item", "warehouse"),
        w.order_lines("customer", "item", "warehouse"),
        w.movements("item_key", "warehouse_key", "date_id", *values),
        w.dim_customer,
        w.dim_item,
        w.stg_item_variant_attribute,
        w.dim_warehouse,
    )


def date_drilldown(spark, source_dir):
    w = _named(spark, source_dir)
    return bi.date_drilldown(w.invoice_lines(), w.dim_date)


def product_drilldown(spark, source_dir):
    w = _named(spark, source_dir)
    return bi.product_drilldown(w.invoice_lines("item"), w.dim_item)


def customer_drilldown(spark, source_dir):
    w = _named(spark, source_dir)
    return bi.customer_drilldown(w.invoice_lines("customer"), w.dim_customer)


def period_over_period(spark, source_dir):
    w = _named(spark, source_dir)
    return bi.period_over_period(w.invoice_lines(), w.dim_date)


def customer_month_matrix(spark, source_dir):
    w = _w(spark, source_dir)
    return bi.customer_month_matrix(w.invoice_lines("customer"), w.dim_customer, w.dim_date)


def transaction_detail(spark, source_dir):
    w = _named(spark, source_dir)
    return bi.transaction_detail(w.fact_sales_invoice_line, w.dim_customer, w.dim_item, w.dim_warehouse)


def territory_scoped_view(spark, source_dir):
    w = _w(spark, source_dir)
    return bi.territory_scoped_view(w.fact_sales_invoice_line, w.dim_customer)


def approx_monthly_active_customers(spark, source_dir):
    w = _named(spark, source_dir)
    return bi.approx_monthly_active_customers(w.invoice_lines("customer"), w.dim_date)


def aggregate_tables(spark, source_dir):
    """Replace both stored dashboard summaries and return the month-by-territory one."""
    stored = summaries.store_summaries(_named(spark, source_dir), table_folder(spark, "dashboard_summaries"))
    return stored[summaries.INVOICES]


# Listings, growth and coverage -----------------------------------------------------
def order_detail(spark, source_dir):
    w = _named(spark, source_dir)
    return sales_detail.order_detail(w.fact_sales_order_line, w.dim_customer, w.dim_item, w.dim_warehouse)


def stock_movement_detail(spark, source_dir):
    w = _named(spark, source_dir)
    return sales_detail.stock_movement_detail(w.movements(
        "entry_id", "transaction_date", "item_key", "warehouse_key", "voucher_type", "voucher_no", "movement_type", "actual_qty"
    ), w.dim_item, w.dim_warehouse)


def week_day_drilldown(spark, source_dir):
    w = _named(spark, source_dir)
    return sales_detail.week_day_drilldown(w.invoice_lines(), w.dim_date)


def customer_growth_by_month(spark, source_dir):
    return sales_detail.customer_growth_by_month(_named(spark, source_dir).invoice_lines("customer"))


def order_invoice_coverage(spark, source_dir):
    w = _w(spark, source_dir)
    return sales_detail.order_invoice_coverage(
        w.stg_sales_order, w.stg_sales_order_item, w.stg_sales_invoice, w.stg_sales_invoice_item
    )


# Stock beyond single balances ------------------------------------------------------
def stock_ageing_by_warehouse(spark, source_dir):
    return inventory.stock_ageing_by_warehouse(_w(spark, source_dir).stg_stock_ledger)


def stock_value_by_month_end(spark, source_dir):
    return inventory.stock_value_by_month_end(_w(spark, source_dir).stg_stock_ledger)


def stock_ledger_continuity(spark, source_dir):
    return inventory.stock_ledger_continuity(_w(spark, source_dir).stg_stock_ledger)


def stock_value_up_warehouse_tree(spark, source_dir):
    w = _w(spark, source_dir)
    return inventory.stock_value_up_warehouse_tree(w.stg_stock_ledger, w.raw("warehouse"))


def material_request_shortfall(spark, source_dir):
    w = _w(spark, source_dir)
    return inventory.material_request_shortfall(w.raw("material_request"), w.raw("material_request_item"), w.stg_stock_ledger)


def projected_stock(spark, source_dir):
    w = _w(spark, source_dir)
    return inventory.projected_stock(
        w.stg_item,
        w.fact_material_shortage,
        w.fact_purchase_readiness,
        w.raw("material_request"),
        w.raw("material_request_item"),
        w.stg_work_order,
        w.stg_work_order_item,
        w.stg_sales_order,
        w.stg_sales_order_item,
    )


# Stored builds -------------------------------------------------------------------
COUNT_COLUMNS = ["table_name", "row_count"]


def land_raw_extract(spark, source_dir):
    folder = run_folder(spark, "land_raw_extract")
    return pipeline.counts_frame(spark, pipeline.land_raw_extract(spark, source_dir, folder), COUNT_COLUMNS)


def load_material_requests(spark, source_dir):
    folder = run_folder(spark, "load_material_requests")
    rows = pipeline.load_material_requests(spark, source_dir, folder)
    return pipeline.counts_frame(spark, rows, ["layer", "entity", "row_count"])


def reconcile_staging_rows(spark, source_dir):
    """Count every raw row as staged or set aside, and store the latter with the reason."""
    return pipeline.set_aside_rows(_w(spark, source_dir).raw, table_folder(spark, "rows_set_aside"))


def build_staging_layer(spark, source_dir):
    folder = run_folder(spark, "build_staging_layer")
    settings = BuildSettings.from_session(spark)
    pipeline.land_raw_extract(spark, source_dir, folder)
    return pipeline.counts_frame(spark, pipeline.build_staging_layer(spark, folder, settings), COUNT_COLUMNS)


def build_star_schema(spark, source_dir):
    folder = run_folder(spark, "build_star_schema")
    settings = BuildSettings.from_session(spark)
    pipeline.land_raw_extract(spark, source_dir, folder)
    pipeline.build_staging_layer(spark, folder, settings)
    return pipeline.counts_frame(spark, pipeline.build_star_schema(spark, folder, settings), COUNT_COLUMNS)


def build_readiness_marts(spark, source_dir):
    folder = run_folder(spark, "build_readiness_marts")
    settings = BuildSettings.from_session(spark)
    pipeline.land_raw_extract(spark, source_dir, folder)
    pipeline.build_staging_layer(spark, folder, settings)
    pipeline.build_star_schema(spark, folder, settings)
    return pipeline.counts_frame(spark, pipeline.build_readiness_marts(spark, folder, settings), COUNT_COLUMNS)


def nightly_warehouse_refresh(spark, source_dir):
    folder = run_folder(spark, "nightly_warehouse_refresh")
    rows = pipeline.nightly_warehouse_refresh(spark, source_dir, folder, BuildSettings.from_session(spark))
    return pipeline.counts_frame(spark, rows, ["layer", "entity", "row_count"])


# Streams ---------------------------------------------------------------------------
def stock_balance_stream(spark, source_dir):
    """Current balance per item and warehouse from the ledger read as a stream."""
    from erpmart.streaming import jobs as streams

    folder = run_folder(spark, "stock_balance_stream")
    ledger = streams.table_stream(spark, streams.export_glob(source_dir, "stock_ledger_entry"), "stock_ledger_entry")
    return streams.stock_balance_stream(ledger, f"{folder}/out", f"{folder}/checkpoint")


def stock_daily_flow_stream(spark, source_dir):
    """Daily inbound and outbound stock quantities from the ledger read as a stream."""
    from erpmart.streaming import jobs as streams

    folder = run_folder(spark, "stock_daily_flow_stream")
    ledger = streams.table_stream(spark, streams.export_glob(source_dir, "stock_ledger_entry"), "stock_ledger_entry")
    return streams.stock_daily_flow_stream(ledger, f"{folder}/out", f"{folder}/checkpoint")


def sales_order_change_stream(spark, source_dir):
    """Staged sales orders kept current from the order table read as a stream."""
    from erpmart.streaming import jobs as streams

    folder = run_folder(spark, "sales_order_change_stream")
    orders = streams.table_stream(spark, streams.export_glob(source_dir, "sales_order"), "sales_order")
    staged = streams.sales_order_change_stream(
        orders, _w(spark, source_dir).raw("customer_master"), f"{folder}/out", f"{folder}/checkpoint"
    )
    return staged.select(*streams.ORDER_SNAPSHOT_COLUMNS)
