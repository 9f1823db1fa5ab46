"""Sales, inventory and readiness reports over the mart tables.

Reports join facts to dimensions with inner joins, so fact rows with an
unknown key drop out, and group by display names. Top-k reports sort by
revenue and break ties on the grouping columns so the result is
deterministic; Spark plans them as a per-partition top-k plus a merge
(``TakeOrderedAndProject``), never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpmart.functions import measures as M
from erpmart.functions.numbers import rounded_mean, rounded_ratio
from erpmart.operators.keys import latest_per_key

c = F.col


def _dim(dim: DataFrame, key: str, *cols: str) -> DataFrame:
    return dim.select(key, *cols)


def _bounded(dim_date: DataFrame) -> DataFrame:
    """``dim_date`` has one row per calendar day of a fixed range, so broadcasting it is always safe."""
    return F.broadcast(dim_date)


def non_returns(invoice_lines: DataFrame) -> DataFrame:
    return invoice_lines.where(~c("is_return"))


def _top_n(grouped: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n as the first column."""
    top = grouped.orderBy(*order).limit(n)
    # At most n rows reach this window, so one partition is fine.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *grouped.columns)


# Sales analytics -------------------------------------------------------------
def monthly_sales_by_customer(order_lines: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Ordered quantity and value by customer name and month name (years merged)."""
    df = order_lines.join(_dim(dim_customer, "customer_key", "customer_name"), "customer_key").join(
        _bounded(dim_date.select(c("date_id").alias("order_date_id"), "month_name")), "order_date_id"
    )
    return df.groupBy("customer_name", "month_name").agg(
        F.sum("qty").alias("total_qty"), F.sum("net_amount").alias("total_value")
    )


def revenue_by_item_group(invoice_lines: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Non-return net revenue and quantity by item group."""
    df = non_returns(invoice_lines).join(_dim(dim_item, "item_key", "item_group"), "item_key")
    return df.groupBy("item_group").agg(F.sum("net_amount").alias("net_revenue"), F.sum("qty").alias("qty_sold"))


def top_customers(invoice_lines: DataFrame, dim_customer: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` (customer name, group) by non-return revenue."""
    df = non_returns(invoice_lines).join(
        _dim(dim_customer, "customer_key", "customer_name", "customer_group"), "customer_key"
    )
    grouped = df.groupBy("customer_name", "customer_group").agg(F.sum("signed_net_amount").alias("revenue"))
    order = [c("revenue").desc_nulls_last(), c("customer_name").asc_nulls_last(), c("customer_group").asc_nulls_last()]
    return _top_n(grouped, n, order)


def top_items(invoice_lines: DataFrame, dim_item: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` (item name, group) by non-return revenue."""
    df = non_returns(invoice_lines).join(_dim(dim_item, "item_key", "item_name", "item_group"), "item_key")
    grouped = df.groupBy("item_name", "item_group").agg(
        F.sum("qty").alias("qty_sold"), F.sum("signed_net_amount").alias("revenue")
    )
    order = [c("revenue").desc_nulls_last(), c("item_name").asc_nulls_last(), c("item_group").asc_nulls_last()]
    return _top_n(grouped, n, order)


def sales_by_attribute(
    invoice_lines: DataFrame,
    dim_item: DataFrame,
    dim_item_attribute: DataFrame,
    attribute: str = "COLOUR",
    include_returns: bool = True,
    value_column: str = "color",
) -> DataFrame:
    """Quantity and revenue per value of one item attribute (a repeated entry counts a line twice)."""
    lines = invoice_lines if include_returns else non_returns(invoice_lines)
    values = dim_item_attribute.where(c("attribute") == attribute).select("item_code", "attribute_value")
    df = lines.join(_dim(dim_item, "item_key", "item_code"), "item_key").join(values, "item_code")
    return df.groupBy(c("attribute_value").alias(value_column)).agg(
        F.sum("qty").alias("qty_sold"), F.sum("signed_net_amount").alias("revenue")
    )


def return_rate(invoice_lines: DataFrame) -> DataFrame:
    """Returned quantity as a percentage of all invoiced quantity (stored signs)."""
    returned = F.sum(F.when(c("is_return"), c("qty")).otherwise(F.lit(0).cast("decimal(18,6)")))
    # Doubles: a decimal quotient would be cut to a few digits.
    return invoice_lines.agg(
        F.try_divide(returned.cast("double") * 100, F.sum("qty").cast("double")).alias("return_rate_pct")
    )


def monthly_net_revenue(invoice_lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Signed revenue per calendar month, returns included."""
    df = invoice_lines.join(_bounded(dim_date.select(c("date_id").alias("invoice_date_id"), "year", "month")), "invoice_date_id")
    return df.groupBy("year", "month").agg(F.sum("signed_net_amount").alias("revenue"))


def customer_segment_revenue(invoice_lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Non-return revenue and distinct customers per customer group."""
    df = non_returns(invoice_lines).join(_dim(dim_customer, "customer_key", "customer_group"), "customer_key")
    return df.groupBy("customer_group").agg(
        F.sum("signed_net_amount").alias("revenue"), F.count_distinct("customer_key").alias("num_customers")
    )


def monthly_revenue_trend(invoice_lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Non-return revenue and distinct invoices per month."""
    df = non_returns(invoice_lines).join(
        _bounded(dim_date.select(c("date_id").alias("invoice_date_id"), "year", "month", "month_name")),
        "invoice_date_id",
    )
    return df.groupBy("year", "month", "month_name").agg(
        F.sum("signed_net_amount").alias("revenue"), F.count_distinct("invoice_id").alias("invoices")
    )


def sales_kpis(invoice_lines: DataFrame) -> DataFrame:
    """The invoice measure card: one row of every invoice measure."""
    return invoice_lines.agg(*M.measure_columns(list(M.INVOICE_MEASURES)))


def order_kpis(order_lines: DataFrame) -> DataFrame:
    """The sales-order measure card."""
    return order_lines.agg(*M.measure_columns(list(M.ORDER_MEASURES)))


# Inventory analytics ---------------------------------------------------------
def latest_first() -> list:
    """Movement order for "latest": greatest date_id (NULL highest), then greatest entry_id."""
    return [c("date_id").desc_nulls_first(), c("entry_id").desc()]


def _known_pairs(movements: DataFrame, dim_item: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    return movements.join(_dim(dim_item, "item_key", "item_name"), "item_key").join(
        _dim(dim_warehouse, "warehouse_key", "warehouse_name"), "warehouse_key"
    )


def current_stock(movements: DataFrame, dim_item: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Latest balance per known (item, warehouse), ties broken by entry id."""
    latest = latest_per_key(
        movements.select("item_key", "warehouse_key", "date_id", "entry_id", "qty_after_transaction"),
        ["item_key", "warehouse_key"],
        latest_first(),
    )
    return _known_pairs(latest, dim_item, dim_warehouse).select(
        "item_key", "warehouse_key", "item_name", "warehouse_name", c("qty_after_transaction").alias("current_qty")
    )


def stock_lookup(
    movements: DataFrame,
    dim_item: DataFrame,
    dim_warehouse: DataFrame,
    item_code: str,
    warehouse_id: str | None = None,
) -> DataFrame:
    """Latest balance of one item in one warehouse.

    Without ``warehouse_id`` the first leaf warehouse (binary order) holding
    movements of the item is used. Zero rows when there is none.
    """
    item = dim_item.where(c("item_code") == item_code).select("item_key", "item_code")
    rows = movements.join(item, "item_key").join(_dim(dim_warehouse, "warehouse_key", "warehouse_id"), "warehouse_key")
    if warehouse_id is None:
        first = rows.agg(F.min("warehouse_id").alias("warehouse_id"))
        rows = rows.join(F.broadcast(first), "warehouse_id")
    else:
        rows = rows.where(c("warehouse_id") == warehouse_id)
    return rows.orderBy(*latest_first()).limit(1).select("item_code", "warehouse_id", "entry_id", "qty_after_transaction")


def _on_last_date(movements: DataFrame) -> DataFrame:
    """Movements dated on the largest non-NULL ``date_id`` of the whole fact."""
    last = movements.agg(F.max("date_id").alias("date_id"))
    return movements.join(F.broadcast(last), "date_id")


def stock_value_by_warehouse(movements: DataFrame) -> DataFrame:
    """Summed stock value per warehouse over the movements of the ledger's last date."""
    return _on_last_date(movements).groupBy("warehouse_key").agg(F.sum("stock_value").alias("stock_value"))


def stock_in_out_by_date(movements: DataFrame) -> DataFrame:
    """Inbound and outbound quantity per day; 0 where absent, outbound negative."""
    zero = F.lit(0).cast("decimal(28,6)")
    return movements.groupBy("date_id").agg(
        F.coalesce(M.inbound_qty(), zero).alias("qty_in"), F.coalesce(M.outbound_qty(), zero).alias("qty_out")
    )


def inventory_last_active_day(movements: DataFrame, dim_item: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Current balance of the known pairs that moved on the ledger's last date."""
    active = _on_last_date(movements).select("item_key", "warehouse_key").distinct()
    pairs = movements.join(active, ["item_key", "warehouse_key"], "left_semi")
    return current_stock(pairs, dim_item, dim_warehouse)


def inventory_latest_day_rows(movements: DataFrame) -> DataFrame:
    """Every movement on its pair's own last date (ties kept).

    The last date per pair comes from an aggregation (partial before the
    shuffle, so a hot pair costs one row per task), then a semi join on the
    pair and date keeps the matching movements.
    """
    keyed = movements.where(
        c("item_key").isNotNull() & c("warehouse_key").isNotNull() & c("date_id").isNotNull()
    )
    last = keyed.groupBy("item_key", "warehouse_key").agg(F.max("date_id").alias("date_id"))
    return keyed.join(last, ["item_key", "warehouse_key", "date_id"], "left_semi").select(
        "entry_id", "item_key", "warehouse_key", "date_id", "qty_after_transaction"
    )


def stock_kpis_by_item_warehouse(movements: DataFrame) -> DataFrame:
    """Stock measures per (item_key, warehouse_key); NULL keys form their own groups."""
    return movements.groupBy("item_key", "warehouse_key").agg(*M.measure_columns(list(M.STOCK_MEASURES)))


# Readiness worklists ---------------------------------------------------------
def negative_stock(shortage: DataFrame) -> DataFrame:
    return (
        shortage.where(c("stock_status") == "Negative")
        .select("item_code", "item_name", "warehouse", "current_qty")
        .orderBy("current_qty", "item_code", "warehouse")
    )


def shortage_by_warehouse(shortage: DataFrame) -> DataFrame:
    return shortage.where(c("is_shortfall")).groupBy("warehouse").agg(
        F.count(F.lit(1)).alias("shortage_count"), F.sum("current_qty").alias("total_shortage_qty")
    )


def sales_items_short(shortage: DataFrame) -> DataFrame:
    return (
        shortage.where(c("is_stock") & c("is_sales") & c("is_shortfall"))
        .groupBy("item_code", "item_name")
        .agg(F.count_distinct("warehouse").alias("warehouses_short"))
    )


def overdue_orders(order_readiness: DataFrame) -> DataFrame:
    return (
        order_readiness.where(c("is_overdue"))
        .select("order_id", "customer_name", "expected_delivery_date", "days_past_due", "grand_total")
        .orderBy(c("days_past_due").desc(), "order_id")
    )


def orders_due_this_week(order_readiness: DataFrame) -> DataFrame:
    return (
        order_readiness.where(c("fulfillment_status") == "Due This Week")
        .select("order_id", "customer_name", "expected_delivery_date", "qty_ordered")
        .orderBy("expected_delivery_date", "order_id")
    )


def fulfillment_by_territory(order_readiness: DataFrame) -> DataFrame:
    grouped = (
        order_readiness.where(c("order_status") != "Closed")
        .groupBy("territory")
        .agg(F.count(F.lit(1)).alias("order_count"), F.count_if(c("is_overdue")).cast("long").alias("overdue_count"))
    )
    return grouped.withColumn("overdue_pct", rounded_ratio(c("overdue_count"), c("order_count"), factor=100))


def incomplete_items(item_readiness: DataFrame) -> DataFrame:
    return (
        item_readiness.where(c("readiness_status") == "INCOMPLETE")
        .select("item_code", "item_name", "readiness_status", "sales_readiness_score", "stock_readiness_score")
        .orderBy("sales_readiness_score", "stock_readiness_score", "item_code")
    )


def sold_items_missing_brand(item_readiness: DataFrame) -> DataFrame:
    return item_readiness.where(
        c("is_sales") & ~c("has_brand") & c("has_recent_sales_activity")
    ).select("item_code", "item_name", "sales_readiness_score")


def _count_or_null(cond) -> F.Column:
    """Rows matching ``cond``, NULL (not 0) when none do."""
    return F.sum(F.when(cond, F.lit(1).cast("long")))


def completeness_sales_or_stock(item_readiness: DataFrame) -> DataFrame:
    rows = item_readiness.where(F.coalesce(c("is_sales"), F.lit(False)) | F.coalesce(c("is_stock"), F.lit(False)))
    agg = rows.agg(
        _count_or_null(c("readiness_status") == "COMPLETE").alias("complete_count"),
        _count_or_null(c("readiness_status") == "INCOMPLETE").alias("incomplete_count"),
        F.count(F.lit(1)).alias("__n"),
    )
    return agg.select(
        "complete_count", "incomplete_count", rounded_ratio(c("complete_count"), c("__n"), factor=100).alias("pct_complete")
    )


def work_orders_missing_job_cards(wo_readiness: DataFrame) -> DataFrame:
    return (
        wo_readiness.where(~c("has_job_cards") & (c("production_status") != "Completed"))
        .select("work_order_id", "item_code", "planned_qty", "produced_qty", "job_card_count", "planned_end_date")
        .orderBy(c("planned_end_date").asc_nulls_last(), "work_order_id")
    )


def overdue_work_orders(wo_readiness: DataFrame) -> DataFrame:
    return (
        wo_readiness.where(c("is_overdue") & c("production_status").isin("Not Started", "In Progress"))
        .select("work_order_id", "item_code", "planned_end_date", "days_overdue", "completion_pct")
        .orderBy(c("days_overdue").desc(), "work_order_id")
    )


def work_order_status_mix(wo_readiness: DataFrame) -> DataFrame:
    return wo_readiness.groupBy("production_status").agg(
        F.count(F.lit(1)).alias("wo_count"),
        rounded_mean(c("completion_pct"), value_scale=1).alias("avg_completion"),
        F.count_if(~c("has_job_cards")).cast("long").alias("missing_job_cards"),
    )


def overdue_receipts(po_readiness: DataFrame) -> DataFrame:
    return (
        po_readiness.where(c("is_overdue") & c("receipt_status").isin("Not Received", "Partially Received"))
        .select("po_id", "po_item_id", "supplier", "item_code", "item_name", "pending_qty", "days_pending")
        .orderBy(c("days_pending").desc(), "po_item_id")
    )


def supplier_fulfillment(po_readiness: DataFrame) -> DataFrame:
    status = c("receipt_status")
    return po_readiness.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("po_lines"),
        _count_or_null(status == "Fully Received").alias("fully_received"),
        _count_or_null(status == "Partially Received").alias("partially_received"),
        _count_or_null(status == "Not Received").alias("not_received"),
    )


def long_pending_receipts(po_readiness: DataFrame, n: int = 7) -> DataFrame:
    return (
        po_readiness.where((c("pending_qty") > 0) & (c("days_pending") > n))
        .select("po_id", "po_item_id", "item_code", "item_name", "pending_qty", "po_expected_delivery_date", "days_pending")
        .orderBy(c("days_pending").desc(), "po_item_id")
    )


# One-row operational summaries -------------------------------------------------
def _report(label: str):
    return F.lit(label).alias("report")


def summary_critical_stock(shortage: DataFrame) -> DataFrame:
    return shortage.where(c("is_shortfall")).agg(
        _report("Items in Critical Stock"),
        F.count(F.lit(1)).alias("count"),
        F.count_if(c("stock_status") == "Negative").cast("long").alias("negative_stock"),
        F.count_if(c("stock_status") == "Zero Stock").cast("long").alias("zero_stock"),
    )


def summary_orders_past_due(order_readiness: DataFrame) -> DataFrame:
    return order_readiness.where(c("is_overdue")).agg(
        _report("Orders Past Due"),
        F.count(F.lit(1)).alias("total_overdue"),
        F.sum(c("days_past_due").cast("long")).alias("total_days_overdue"),
        rounded_mean(c("days_past_due")).alias("avg_days_overdue"),
        F.max("days_past_due").alias("max_days_overdue"),
    )


def summary_item_completeness(item_readiness: DataFrame) -> DataFrame:
    agg = item_readiness.agg(
        F.count_if(c("readiness_status") == "COMPLETE").cast("long").alias("complete_items"),
        F.count_if(c("readiness_status") == "INCOMPLETE").cast("long").alias("incomplete_items"),
        F.count(F.lit(1)).alias("__n"),
    )
    return agg.select(
        _report("Item Master Completeness"),
        "complete_items",
        "incomplete_items",
        rounded_ratio(c("complete_items"), c("__n"), factor=100).alias("pct_complete"),
    )


def summary_items_without_bom(item_readiness: DataFrame) -> DataFrame:
    return item_readiness.where(
        ~c("has_active_bom") & (c("is_stock_item") | c("has_recent_sales_activity"))
    ).agg(
        _report("Items Without Active BOM"),
        F.count(F.lit(1)).alias("items_without_bom"),
        F.count_if(c("is_stock_item")).cast("long").alias("stock_items_without_bom"),
        F.count_if(c("has_recent_sales_activity")).cast("long").alias("with_recent_sales"),
    )


def summary_missing_job_cards(wo_readiness: DataFrame) -> DataFrame:
    return wo_readiness.where(~c("has_job_cards")).agg(
        _report("Work Orders Missing Job Cards"),
        F.count(F.lit(1)).alias("wo_missing_jc"),
        F.count_if(c("is_overdue")).cast("long").alias("wo_missing_jc_overdue"),
        F.count_if(c("production_status").isin("Not Started", "In Progress")).cast("long").alias("wo_in_progress_no_jc"),
    )


def summary_overdue_purchases(po_readiness: DataFrame) -> DataFrame:
    return po_readiness.where(c("is_overdue")).agg(
        _report("Overdue Purchase Orders"),
        F.count(F.lit(1)).alias("po_lines_overdue"),
        F.count_distinct("po_id").alias("distinct_pos_overdue"),
        F.sum(c("pending_qty")).cast("decimal(29,6)").alias("total_pending_qty"),
        rounded_mean(c("days_pending")).alias("avg_days_pending"),
        F.max("days_pending").alias("max_days_pending"),
    )


def summary_po_fulfillment(po_readiness: DataFrame) -> DataFrame:
    rows = po_readiness.where(c("fulfillment_status").isin("RECEIVED", "PARTIALLY_RECEIVED", "PENDING_RECEIPT"))
    agg = rows.agg(
        F.count_if(c("receipt_status") == "Fully Received").cast("long").alias("fully_received"),
        F.count_if(c("receipt_status") == "Partially Received").cast("long").alias("partially_received"),
        F.count_if(c("receipt_status") == "Not Received").cast("long").alias("not_received"),
        F.count(F.lit(1)).alias("__n"),
    )
    pct = rounded_ratio(c("fully_received"), c("__n"), factor=100)
    return agg.select(
        _report("PO Fulfillment Status"),
        "fully_received",
        "partially_received",
        "not_received",
        F.when(c("fully_received") > 0, pct).alias("pct_fulfilled"),
    )
