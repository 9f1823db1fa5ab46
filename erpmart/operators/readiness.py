"""Readiness snapshot facts: state of stock, orders, items, work orders and purchases as of a date.

``settings.as_of`` stands for today, so a snapshot is reproducible. Unknown
dimension keys are -1 here (the transaction facts use NULL). In every rule
the first matching branch wins and a NULL condition does not match. Children
are aggregated per parent before they are joined, so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmart.functions.dates import date_lit, days_between, timestamp_lit
from erpmart.functions.flags import is_present
from erpmart.operators.dimensions import calendar_date_id
from erpmart.operators.facts import lookup
from erpmart.operators.keys import latest_per_key, with_dense_key
from erpmart.settings import BuildSettings

MISSING_KEY = -1


def latest_balances(stg_stock_ledger: DataFrame) -> DataFrame:
    """Latest ledger row per (item_code, warehouse), both non-NULL.

    Latest means the greatest ``posting_date`` (a NULL date ranks above every
    date) and then the greatest ``entry_id`` in binary order.
    """
    dated = stg_stock_ledger.where(F.col("item_code").isNotNull() & F.col("warehouse").isNotNull())
    return latest_per_key(
        dated.select("item_code", "warehouse", "entry_id", "posting_date", "qty_after_transaction"),
        ["item_code", "warehouse"],
        [F.col("posting_date").desc_nulls_first(), F.col("entry_id").desc()],
    )


def fact_material_shortage(
    stg_stock_ledger: DataFrame, dim_item: DataFrame, dim_warehouse: DataFrame, settings: BuildSettings
) -> DataFrame:
    """Latest balance per stock item and warehouse, classified Negative / Zero Stock / Available."""
    c = F.col
    latest = latest_balances(stg_stock_ledger)
    stock_items = dim_item.where(c("is_stock")).select(
        "item_code", "item_key", "item_name", "item_group", "brand", "is_stock", "is_sales", "is_purchase"
    )
    df = latest.join(stock_items, "item_code")
    df = lookup(df, dim_warehouse, "warehouse", "warehouse_id", "warehouse_key")
    q = F.coalesce(c("qty_after_transaction"), F.lit(0))
    return df.select(
        "item_key",
        F.coalesce(c("warehouse_key"), F.lit(MISSING_KEY).cast("long")).alias("warehouse_key"),
        "item_code",
        "item_name",
        "item_group",
        "warehouse",
        c("qty_after_transaction").alias("current_qty"),
        (q <= 0).alias("is_shortfall"),
        F.when(q < 0, "Negative").when(q == 0, "Zero Stock").otherwise("Available").alias("stock_status"),
        c("posting_date").alias("last_stock_movement_date"),
        "is_stock",
        "is_sales",
        "is_purchase",
        "brand",
        timestamp_lit(settings.load_ts).alias("dw_load_date"),
    )


def fact_sales_order_readiness(
    stg_sales_order: DataFrame, stg_sales_order_item: DataFrame, dim_customer: DataFrame, settings: BuildSettings
) -> DataFrame:
    """Per order: ordered totals and delivery ageing against ``as_of``."""
    c = F.col
    as_of = date_lit(settings.as_of)
    totals = stg_sales_order_item.groupBy("order_id").agg(
        F.sum("qty").alias("qty_ordered"), F.count_distinct("item_id").alias("line_count")
    )
    orders = stg_sales_order.where(c("status").isNotNull() & (c("status") != "Draft"))
    df = orders.join(totals, "order_id")
    df = lookup(df, dim_customer, "customer", "customer_id", "customer_key")
    delivery = c("delivery_date")
    due = F.coalesce(delivery, as_of)
    out = df.select(
        "order_id",
        F.coalesce(c("customer_key"), F.lit(MISSING_KEY).cast("long")).alias("customer_key"),
        "customer",
        "customer_name",
        c("transaction_date").alias("order_date"),
        c("posting_date").alias("order_posted_date"),
        delivery.alias("expected_delivery_date"),
        F.coalesce(calendar_date_id(delivery, settings), F.lit(MISSING_KEY)).alias("delivery_date_id"),
        c("status").alias("order_status"),
        F.when(c("status") == "Closed", "Closed")
        .when(due < as_of, "Overdue")
        .when(due == as_of, "Due Today")
        .when(due <= F.date_add(as_of, 7), "Due This Week")
        .otherwise("Pending")
        .alias("fulfillment_status"),
        F.coalesce(delivery < as_of, F.lit(False)).alias("is_overdue"),
        F.coalesce(F.greatest(days_between(as_of, delivery), F.lit(0)), F.lit(0)).alias("days_past_due"),
        F.coalesce(F.greatest(days_between(delivery, as_of), F.lit(0)), F.lit(0)).alias("days_until_due"),
        "qty_ordered",
        "line_count",
        "net_total",
        "grand_total",
        "company",
        "territory",
        timestamp_lit(settings.load_ts).alias("dw_load_date"),
    )
    return with_dense_key(out, "fact_key", ["order_id"])


def _score(flags: list, out_of: int):
    """``100 * (count of true flags) / out_of`` rounded to one decimal, as ``decimal(5,1)``."""
    hits = sum((F.when(f, 1).otherwise(0) for f in flags), F.lit(0))
    return F.round(hits.cast("decimal(10,0)") * F.lit(100) / F.lit(out_of), 1).cast("decimal(5,1)")


def fact_item_master_readiness(
    stg_item: DataFrame,
    dim_item: DataFrame,
    stg_sales_order_item: DataFrame,
    stg_bom: DataFrame,
    settings: BuildSettings,
) -> DataFrame:
    """Per item: completeness flags, three readiness scores and a COMPLETE / INCOMPLETE verdict."""
    c = F.col
    sold = stg_sales_order_item.where(c("item_code").isNotNull()).select("item_code").distinct()
    with_bom = stg_bom.where(c("is_default")).where(c("item_code").isNotNull()).select("item_code").distinct()
    df = (
        stg_item.join(dim_item.select("item_id", "item_key"), "item_id", "left")
        .join(sold.withColumn("__sold", F.lit(True)), "item_code", "left")
        .join(with_bom.withColumn("__bom", F.lit(True)), "item_code", "left")
    )
    has_group = is_present(c("item_group"))
    has_brand = is_present(c("brand"))
    has_weight = F.coalesce(c("weight_per_unit") > 0, F.lit(False))
    has_stock_uom = is_present(c("stock_uom"))
    has_purchase_uom = is_present(c("purchase_uom"))
    sales_item = F.coalesce(c("is_sales"), F.lit(False))
    stock_item = F.coalesce(c("is_stock"), F.lit(False))
    purchase_item = F.coalesce(c("is_purchase"), F.lit(False))
    has_bom = F.coalesce(c("__bom"), F.lit(False))
    zero = F.lit(0).cast("decimal(5,1)")
    incomplete = (
        (sales_item & (c("item_group").isNull() | c("brand").isNull()))
        | (stock_item & (c("stock_uom").isNull() | ~has_bom))
        | (purchase_item & c("purchase_uom").isNull())
    )
    out = df.select(
        "item_key",
        "item_code",
        "item_name",
        "item_group",
        "brand",
        has_group.alias("has_item_group"),
        has_brand.alias("has_brand"),
        has_weight.alias("has_weight"),
        has_stock_uom.alias("has_stock_uom"),
        has_purchase_uom.alias("has_purchase_uom"),
        "is_sales",
        "is_stock",
        "is_purchase",
        sales_item.alias("is_sales_item"),
        stock_item.alias("is_stock_item"),
        purchase_item.alias("is_purchase_item"),
        F.coalesce(c("__sold"), F.lit(False)).alias("has_recent_sales_activity"),
        has_bom.alias("has_active_bom"),
        F.when(has_bom, "Has BOM").when(stock_item, "No BOM").otherwise("N/A").alias("bom_status"),
        F.when(sales_item, _score([has_group, has_brand, has_stock_uom, stock_item], 4))
        .otherwise(zero)
        .alias("sales_readiness_score"),
        F.when(stock_item, _score([has_stock_uom, has_weight, has_bom], 3))
        .otherwise(zero)
        .alias("stock_readiness_score"),
        F.when(purchase_item, _score([has_purchase_uom], 1)).otherwise(zero).alias("purchase_readiness_score"),
        F.when(incomplete, "INCOMPLETE").otherwise("COMPLETE").alias("readiness_status"),
        "valuation_method",
        "creation",
        "modified",
        timestamp_lit(settings.load_ts).alias("dw_load_date"),
    )
    return with_dense_key(out, "fact_key", ["item_code"])


def fact_work_order_readiness(
    stg_work_order: DataFrame,
    stg_work_order_item: DataFrame,
    stg_job_card: DataFrame,
    dim_item: DataFrame,
    settings: BuildSettings,
) -> DataFrame:
    """Per submitted work order: progress, job-card and material coverage, lateness and a flag."""
    c = F.col
    as_of = date_lit(settings.as_of)
    cards = (
        stg_job_card.where(c("work_order").isNotNull())
        .groupBy(c("work_order").alias("work_order_id"))
        .agg(F.count_distinct("job_card_id").alias("__cards"))
    )
    materials = stg_work_order_item.groupBy("work_order_id").agg(
        F.count_distinct("work_order_item_id").alias("__materials")
    )
    items = dim_item.select(c("item_code").alias("__ic"), "item_key", "item_name")
    df = (
        stg_work_order.join(cards, "work_order_id", "left")
        .join(materials, "work_order_id", "left")
        .join(items, c("item_code") == c("__ic"), "left")
    )
    cards_n = F.coalesce(c("__cards"), F.lit(0)).cast("long")
    status = c("status")
    overdue = F.coalesce((c("planned_end_date") < as_of) & (status != "Completed"), F.lit(False))
    out = df.select(
        "work_order_id",
        F.coalesce(c("item_key"), F.lit(MISSING_KEY).cast("long")).alias("item_key"),
        "item_code",
        "item_name",
        "bom_no",
        "status",
        c("qty").alias("planned_qty"),
        "produced_qty",
        "planned_start_date",
        "planned_end_date",
        "actual_start_date",
        F.round(F.try_divide(c("produced_qty") * F.lit(100), c("qty")), 1).cast("decimal(18,1)").alias("completion_pct"),
        F.when(status == "Completed", "Completed")
        .when(c("actual_start_date").isNull(), "Not Started")
        .when(status.isin("In Process", "Submitted"), "In Progress")
        .otherwise("Other")
        .alias("production_status"),
        overdue.alias("is_overdue"),
        F.when(overdue, days_between(as_of, c("planned_end_date"))).otherwise(0).alias("days_overdue"),
        (cards_n > 0).alias("has_job_cards"),
        cards_n.alias("job_card_count"),
        F.coalesce(c("__materials"), F.lit(0)).cast("long").alias("material_item_count"),
        F.when(status.isin("Not Started", "In Process") & (cards_n == 0), "MISSING_JOB_CARDS")
        .when(overdue, "OVERDUE")
        .when(status == "Completed", "COMPLETED")
        .when(status == "Stopped", "STOPPED")
        .otherwise("IN_PROGRESS")
        .alias("readiness_flag"),
        "company",
        timestamp_lit(settings.load_ts).alias("dw_load_date"),
    )
    return with_dense_key(out, "fact_key", ["work_order_id"])


def fact_purchase_readiness(
    stg_purchase_order_item: DataFrame,
    stg_purchase_order: DataFrame,
    dim_item: DataFrame,
    dim_warehouse: DataFrame,
    settings: BuildSettings,
) -> DataFrame:
    """Per open purchase line: ordered, received and pending quantities, receipt status and ageing."""
    c = F.col
    as_of = date_lit(settings.as_of)
    header = stg_purchase_order.where(
        c("status").isNotNull() & ~c("status").isin("Cancelled", "Closed")
    ).select(
        "po_id",
        "supplier",
        c("transaction_date").alias("po_date"),
        c("expected_delivery_date").alias("po_expected_delivery_date"),
        c("status").alias("po_status"),
        "company",
    )
    df = stg_purchase_order_item.join(header, "po_id")
    df = lookup(df, dim_item, "item_code", "item_code", "item_key")
    df = lookup(df, dim_warehouse, "warehouse", "warehouse_id", "warehouse_key")
    o = c("qty")
    r = F.coalesce(c("received_qty"), F.lit(0).cast("decimal(18,6)"))
    dated = F.coalesce(c("expected_delivery_date"), c("po_expected_delivery_date"))
    due = F.coalesce(dated, as_of)
    open_qty = r < o
    overdue = F.coalesce((due < as_of) & open_qty, F.lit(False))
    out = df.select(
        "po_id",
        "po_item_id",
        F.coalesce(c("item_key"), F.lit(MISSING_KEY).cast("long")).alias("item_key"),
        F.coalesce(c("warehouse_key"), F.lit(MISSING_KEY).cast("long")).alias("warehouse_key"),
        "supplier",
        "item_code",
        "item_name",
        o.alias("ordered_qty"),
        r.alias("received_qty"),
        (F.coalesce(o, F.lit(0)) - r).cast("decimal(19,6)").alias("pending_qty"),
        "rate",
        "base_rate",
        "amount",
        "po_date",
        c("expected_delivery_date").alias("schedule_date"),
        "po_expected_delivery_date",
        "po_status",
        F.when(r == 0, "Not Received")
        .when(r < o, "Partially Received")
        .when(r >= o, "Fully Received")
        .otherwise("Unknown")
        .alias("receipt_status"),
        overdue.alias("is_overdue"),
        F.when(overdue, days_between(as_of, due)).otherwise(0).alias("days_pending"),
        F.when((due >= as_of) & open_qty, days_between(dated, as_of)).otherwise(0).alias("days_until_due"),
        F.when(r >= o, "RECEIVED")
        .when(overdue, "OVERDUE")
        .when((r > 0) & open_qty, "PARTIALLY_RECEIVED")
        .when(r == 0, "PENDING_RECEIPT")
        .otherwise("UNKNOWN")
        .alias("fulfillment_status"),
        "company",
        "warehouse",
        timestamp_lit(settings.load_ts).alias("dw_load_date"),
    )
    return with_dense_key(out, "fact_key", ["po_id", "po_item_id"])
