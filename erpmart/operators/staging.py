"""Staging layer: one filter and projection per ERP document type.

Each function takes conformed raw frames (see ``erpmart.sources``) and
returns the staged table. Headers are filtered on their lifecycle status and
lines follow their header through a semi join, so a line never multiplies
rows and never drags header columns along. Lists embedded in a document
(item attributes, work-order materials, purchase lines) are unnested here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmart.functions.flags import is_not_cancelled, is_one, is_one_or_false, text_flag

SUBMITTED = 1


def stg_customer(customer_master: DataFrame) -> DataFrame:
    """Active external customers: ``disabled = 0`` and internal flag 0 or NULL."""
    c = F.col
    return customer_master.where(
        (c("disabled") == 0) & (c("is_internal_customer").isNull() | (c("is_internal_customer") == 0))
    ).select(
        c("name").alias("customer_id"),
        "customer_name",
        "customer_type",
        "customer_group",
        "territory",
        "email_id",
        "mobile_no",
        "credit_limit",
        "market_segment",
        "industry",
        "creation",
        "modified",
    )


def stg_item(item: DataFrame) -> DataFrame:
    """All items; role flags as nullable booleans, ``variant_of`` '' when absent."""
    c = F.col
    return item.select(
        c("name").alias("item_id"),
        "item_code",
        "item_name",
        "item_group",
        "brand",
        is_one(c("is_stock_item")).alias("is_stock"),
        is_one(c("is_sales_item")).alias("is_sales"),
        is_one(c("is_purchase_item")).alias("is_purchase"),
        "valuation_method",
        "weight_per_unit",
        "weight_uom",
        "stock_uom",
        "purchase_uom",
        F.coalesce(c("variant_of"), F.lit("")).alias("variant_of"),
        "creation",
        "modified",
    )


def stg_warehouse(warehouse: DataFrame) -> DataFrame:
    """Leaf warehouses (``is_group = 0``); disabled leaves stay, the tree is carried as text."""
    return warehouse.where(F.col("is_group") == 0).select(
        F.col("name").alias("warehouse_id"),
        "warehouse_name",
        "parent_warehouse",
        "company",
        "city",
        "state",
        "creation",
        "modified",
    )


def stg_sales_order(sales_order: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Submitted orders of staged customers; the order date falls back to ``order_date``."""
    c = F.col
    order_day = F.coalesce(c("transaction_date"), c("order_date"))
    kept = sales_order.where(c("docstatus") == SUBMITTED).join(
        staged_customers.select(c("customer_id").alias("customer")), "customer", "left_semi"
    )
    return kept.select(
        c("name").alias("order_id"),
        "customer",
        "customer_name",
        order_day.alias("transaction_date"),
        order_day.alias("posting_date"),
        "delivery_date",
        c("base_net_total").alias("net_total"),
        c("base_grand_total").alias("grand_total"),
        c("base_total_taxes_and_charges").alias("total_taxes"),
        c("total_qty").alias("qty"),
        "currency",
        "status",
        "company",
        "territory",
        "project",
        "creation",
        "modified",
    )


def stg_sales_order_item(sales_order_item: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Lines of staged orders; ``item_id`` is the line's own id."""
    c = F.col
    kept = sales_order_item.join(staged_orders.select(c("order_id").alias("parent")), "parent", "left_semi")
    return kept.select(
        c("name").alias("item_id"),
        c("parent").alias("order_id"),
        "item_code",
        "item_name",
        "item_group",
        "qty",
        "rate",
        "base_rate",
        c("base_net_amount").alias("net_amount"),
        c("base_amount").alias("amount"),
        "warehouse",
        "uom",
        "discount_percentage",
        "brand",
        "delivery_date",
    )


def stg_sales_invoice(sales_invoice: DataFrame) -> DataFrame:
    """Submitted invoices, any customer; ``is_return`` true only for flag 1, signs as stored."""
    c = F.col
    return sales_invoice.where(c("docstatus") == SUBMITTED).select(
        c("name").alias("invoice_id"),
        "customer",
        "customer_name",
        "customer_group",
        "posting_date",
        "due_date",
        "po_date",
        "po_no",
        c("base_net_total").alias("net_total"),
        c("base_grand_total").alias("grand_total"),
        c("base_total_taxes_and_charges").alias("total_taxes"),
        c("total_qty").alias("qty"),
        "currency",
        is_one_or_false(c("is_return")).alias("is_return"),
        "return_against",
        "company",
        "territory",
        "cost_center",
        "project",
        "creation",
        "modified",
    )


def stg_sales_invoice_item(sales_invoice_item: DataFrame, staged_invoices: DataFrame) -> DataFrame:
    """Lines of staged invoices."""
    c = F.col
    kept = sales_invoice_item.join(
        staged_invoices.select(c("invoice_id").alias("parent")), "parent", "left_semi"
    )
    return kept.select(
        c("name").alias("item_id"),
        c("parent").alias("invoice_id"),
        "item_code",
        "item_name",
        "item_group",
        "qty",
        "rate",
        "base_rate",
        c("base_net_amount").alias("net_amount"),
        c("base_amount").alias("amount"),
        "warehouse",
        "uom",
        "discount_percentage",
        "brand",
        "cost_center",
        "so_detail",
        "delivery_note",
    )


LEDGER_COLUMNS = (
    "posting_date",
    "posting_time",
    "voucher_type",
    "voucher_no",
    "item_code",
    "warehouse",
    "actual_qty",
    "qty_after_transaction",
    "incoming_rate",
    "outgoing_rate",
    "valuation_rate",
    "stock_value",
    "stock_value_difference",
    "batch_no",
    "project",
    "company",
    "fiscal_year",
    "creation",
    "modified",
)


def stg_stock_ledger(stock_ledger_entry: DataFrame, columns: Sequence[str] = LEDGER_COLUMNS) -> DataFrame:
    """Kept ledger entries, one row per entry id, with ``entry_id`` and ``columns``.

    Cancelled rows and rows with an unknown cancel flag are dropped. Entries
    repeated by overlapping extracts are identical rows, so a ``distinct`` over
    any columns with the entry id leaves one of each; it plans as a hash
    aggregate that removes repeats inside each task before the shuffle. Spark
    can't drop columns below it, so name only those that are used.
    """
    kept = stock_ledger_entry.where(is_not_cancelled(F.col("is_cancelled"))).select(
        F.col("name").alias("entry_id"), *columns
    )
    return kept.distinct()


def stg_item_variant_attribute(item: DataFrame) -> DataFrame:
    """One row per entry of every item's attribute list; repeats kept, empty lists give none."""
    e = F.col("e")
    return item.select("item_code", F.explode("attributes").alias("e")).select(
        "item_code",
        e["attribute"].alias("attribute"),
        e["attribute_value"].alias("attribute_value"),
        is_one(e["numeric_values"]).alias("is_numeric"),
        e["from_range"].alias("from_range"),
        e["to_range"].alias("to_range"),
        e["increment"].alias("increment"),
    )


def stg_bom(bom: DataFrame) -> DataFrame:
    """Submitted BOMs whose text ``is_active`` reads as true."""
    c = F.col
    active = text_flag(c("is_active"))
    return bom.where((c("docstatus") == SUBMITTED) & F.coalesce(active, F.lit(False))).select(
        c("name").alias("bom_id"),
        c("item").alias("item_code"),
        active.alias("is_active"),
        text_flag(c("is_default")).alias("is_default"),
        c("quantity").alias("bom_quantity"),
        "company",
        "creation",
        "modified",
    )


def stg_work_order(work_order: DataFrame) -> DataFrame:
    """Submitted work orders; planned and actual timestamps cut to calendar dates."""
    c = F.col
    return work_order.where(c("docstatus") == SUBMITTED).select(
        c("name").alias("work_order_id"),
        c("production_item").alias("item_code"),
        "bom_no",
        "qty",
        "produced_qty",
        "status",
        F.to_date("planned_start_date").alias("planned_start_date"),
        F.to_date("planned_end_date").alias("planned_end_date"),
        F.to_date("actual_start_date").alias("actual_start_date"),
        F.to_date("actual_end_date").alias("actual_end_date"),
        "company",
        "creation",
        "modified",
    )


def stg_work_order_item(work_order: DataFrame) -> DataFrame:
    """Material lines unnested from submitted work orders."""
    e = F.col("e")
    return (
        work_order.where(F.col("docstatus") == SUBMITTED)
        .select(F.col("name").alias("work_order_id"), F.explode("required_items").alias("e"))
        .select(
            e["name"].alias("work_order_item_id"),
            "work_order_id",
            e["item_code"].alias("item_code"),
            e["item_name"].alias("item_name"),
            e["required_qty"].alias("required_qty"),
            e["consumed_qty"].alias("consumed_qty"),
        )
    )


def stg_job_card(job_card: DataFrame) -> DataFrame:
    """Draft and submitted job cards; cancelled ones drop."""
    return job_card.where(F.col("docstatus").isin(0, 1)).select(
        F.col("name").alias("job_card_id"),
        "work_order",
        "operation",
        "workstation",
        "status",
        "creation",
        "modified",
    )


def stg_purchase_order(purchase_order: DataFrame) -> DataFrame:
    """Submitted purchase order headers."""
    c = F.col
    return purchase_order.where(c("docstatus") == SUBMITTED).select(
        c("name").alias("po_id"),
        "supplier",
        "transaction_date",
        c("schedule_date").alias("expected_delivery_date"),
        c("base_grand_total").alias("grand_total"),
        "status",
        "company",
        "creation",
        "modified",
    )


def stg_purchase_order_item(purchase_order: DataFrame) -> DataFrame:
    """Lines unnested from submitted purchase orders, with the line's own due date."""
    e = F.col("e")
    return (
        purchase_order.where(F.col("docstatus") == SUBMITTED)
        .select(F.col("name").alias("po_id"), F.explode("items").alias("e"))
        .select(
            e["name"].alias("po_item_id"),
            "po_id",
            e["item_code"].alias("item_code"),
            e["item_name"].alias("item_name"),
            e["qty"].alias("qty"),
            e["received_qty"].alias("received_qty"),
            e["billed_qty"].alias("billed_qty"),
            e["rate"].alias("rate"),
            e["base_rate"].alias("base_rate"),
            e["base_amount"].alias("amount"),
            e["warehouse"].alias("warehouse"),
            e["schedule_date"].alias("expected_delivery_date"),
        )
    )


def stg_material_request(material_request: DataFrame) -> DataFrame:
    """Submitted material requests (no mart reads them yet)."""
    c = F.col
    return material_request.where(c("docstatus") == SUBMITTED).select(
        c("name").alias("material_request_id"),
        "material_request_type",
        "transaction_date",
        c("schedule_date").alias("expected_date"),
        "status",
        "company",
        "creation",
        "modified",
    )


def stg_material_request_item(material_request_item: DataFrame, staged_requests: DataFrame) -> DataFrame:
    """Lines of staged material requests."""
    c = F.col
    kept = material_request_item.join(
        staged_requests.select(c("material_request_id").alias("parent")), "parent", "left_semi"
    )
    return kept.select(
        c("name").alias("mr_item_id"),
        c("parent").alias("material_request_id"),
        "item_code",
        "item_name",
        "qty",
        "ordered_qty",
        "warehouse",
    )
