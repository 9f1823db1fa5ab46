"""Transaction facts: order lines, invoice lines and stock movements.

Lines are joined to their header and to the dimensions they reference.
Dimension lookups are left joins that yield NULL for an unknown key. Only the
two columns a lookup needs (business key and surrogate key) travel into the
join; Spark broadcasts a dimension whose size it finds small, and otherwise
shuffles, where adaptive execution splits skewed keys (one item may carry a
large share of all ledger rows). Date keys are computed from the date
because ``dim_date`` holds exactly the calendar range.

``keyed=False`` skips the dense ``fact_key``, which needs a range shuffle of
all line ids and a join; reports that never read it use the unkeyed form. A
dimension given as ``None`` is not looked up, and its key column is left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmart.functions.dates import date_id, timestamp_lit
from erpmart.operators.dimensions import calendar_date_id
from erpmart.operators.keys import with_dense_key_by_id
from erpmart.settings import BuildSettings


def lookup(fact: DataFrame, dim: DataFrame | None, fact_col: str, dim_col: str, key: str, alias: str | None = None) -> DataFrame:
    """Left-join ``dim.key`` onto ``fact`` where ``fact[fact_col] = dim[dim_col]``; no ``dim``, no column."""
    if dim is None:
        return fact
    side = dim.select(F.col(dim_col).alias("__lk"), F.col(key).alias(alias or key))
    return fact.join(side, F.col(fact_col) == F.col("__lk"), "left").drop("__lk")


DIMENSION_KEYS = ("customer_key", "item_key", "warehouse_key")


def _finish(df: DataFrame, ids: DataFrame, columns: list, settings: BuildSettings, keyed: bool) -> DataFrame:
    """Select the fact's columns; ``ids`` has the fact's id, its first column, before any lookup."""
    columns = [col for col in columns if not isinstance(col, str) or col not in DIMENSION_KEYS or col in df.columns]
    out = df.select(*columns, timestamp_lit(settings.load_ts).alias("dw_load_date"))
    return with_dense_key_by_id(out, ids, "fact_key", columns[0]) if keyed else out


def fact_sales_order_line(
    stg_sales_order_item: DataFrame,
    stg_sales_order: DataFrame,
    dim_customer: DataFrame | None,
    dim_item: DataFrame | None,
    dim_warehouse: DataFrame | None,
    settings: BuildSettings,
    *,
    keyed: bool = True,
) -> DataFrame:
    """Order lines with header attributes and customer, item, warehouse and date keys."""
    c = F.col
    header = stg_sales_order.select(
        "order_id",
        c("customer").alias("h_customer"),
        c("transaction_date").alias("h_transaction_date"),
        c("posting_date").alias("h_posting_date"),
        c("delivery_date").alias("h_delivery_date"),
        c("status").alias("h_status"),
        c("company").alias("h_company"),
        c("territory").alias("h_territory"),
    )
    lines = stg_sales_order_item.select(
        "item_id", "order_id", "item_code", "warehouse", "qty", "net_amount", "amount", "discount_percentage", "rate"
    )
    df = ids = lines.join(header, "order_id")
    df = lookup(df, dim_customer, "h_customer", "customer_id", "customer_key")
    df = lookup(df, dim_item, "item_code", "item_code", "item_key")
    df = lookup(df, dim_warehouse, "warehouse", "warehouse_id", "warehouse_key")
    columns = [
        "item_id",
        "order_id",
        "customer_key",
        "item_key",
        "warehouse_key",
        calendar_date_id(c("h_posting_date"), settings).alias("order_date_id"),
        date_id(F.coalesce(c("h_delivery_date"), c("h_posting_date"))).alias("delivery_date_id"),
        c("h_transaction_date").alias("order_date"),
        c("h_posting_date").alias("order_posted_date"),
        c("h_delivery_date").alias("expected_delivery_date"),
        c("h_status").alias("status"),
        c("h_company").alias("company"),
        c("h_territory").alias("territory"),
        "qty",
        "net_amount",
        "amount",
        "discount_percentage",
        F.round(c("qty") * c("rate"), 2).cast("decimal(28,2)").alias("gross_amount"),
        c("rate").alias("unit_price"),
    ]
    return _finish(df, ids, columns, settings, keyed)


def fact_sales_invoice_line(
    stg_sales_invoice_item: DataFrame,
    stg_sales_invoice: DataFrame,
    dim_customer: DataFrame | None,
    dim_item: DataFrame | None,
    dim_warehouse: DataFrame | None,
    settings: BuildSettings,
    *,
    keyed: bool = True,
) -> DataFrame:
    """Invoice lines with keys; ``signed_net_amount`` negates returns whatever their stored sign."""
    c = F.col
    header = stg_sales_invoice.select(
        "invoice_id",
        c("customer").alias("h_customer"),
        c("posting_date").alias("h_posting_date"),
        c("due_date").alias("h_due_date"),
        c("is_return").alias("h_is_return"),
        c("company").alias("h_company"),
        c("territory").alias("h_territory"),
    )
    lines = stg_sales_invoice_item.select(
        "item_id", "invoice_id", "item_code", "warehouse", "qty", "net_amount", "amount", "discount_percentage", "rate"
    )
    df = ids = lines.join(header, "invoice_id")
    df = lookup(df, dim_customer, "h_customer", "customer_id", "customer_key")
    df = lookup(df, dim_item, "item_code", "item_code", "item_key")
    df = lookup(df, dim_warehouse, "warehouse", "warehouse_id", "warehouse_key")
    columns = [
        "item_id",
        "invoice_id",
        "customer_key",
        "item_key",
        "warehouse_key",
        calendar_date_id(c("h_posting_date"), settings).alias("invoice_date_id"),
        date_id(F.coalesce(c("h_due_date"), c("h_posting_date"))).alias("due_date_id"),
        c("h_posting_date").alias("invoice_date"),
        c("h_due_date").alias("payment_due_date"),
        c("h_is_return").alias("is_return"),
        c("h_company").alias("company"),
        c("h_territory").alias("territory"),
        "qty",
        "net_amount",
        "amount",
        "discount_percentage",
        F.round(c("qty") * c("rate"), 2).cast("decimal(28,2)").alias("gross_amount"),
        c("rate").alias("unit_price"),
        F.when(c("h_is_return"), -c("net_amount")).otherwise(c("net_amount")).alias("signed_net_amount"),
    ]
    return _finish(df, ids, columns, settings, keyed)


def movement_type(actual_qty):
    """``IN`` for a receipt, ``OUT`` for an issue, ``ZERO`` otherwise (NULL included)."""
    return F.when(actual_qty > 0, "IN").when(actual_qty < 0, "OUT").otherwise("ZERO")


# What each column of the movement fact is made of, where it is not the ledger column of that name.
MOVEMENT_SOURCES = {
    "item_key": "item_code",
    "warehouse_key": "warehouse",
    "date_id": "posting_date",
    "transaction_date": "posting_date",
    "movement_type": "actual_qty",
}


def movement_sources(columns: Sequence[str]) -> list[str]:
    """Ledger columns that the movement fact's ``columns`` need, besides the entry id."""
    return sorted({MOVEMENT_SOURCES.get(col, col) for col in columns} - {"entry_id"})


def fact_stock_movement(
    stg_stock_ledger: DataFrame,
    dim_item: DataFrame | None,
    dim_warehouse: DataFrame | None,
    settings: BuildSettings,
    *,
    keyed: bool = True,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """One row per kept ledger entry with item, warehouse and date keys and a direction.

    ``only`` names the columns wanted; the ledger then needs no others than
    :func:`movement_sources` gives.
    """
    c = F.col
    df = lookup(stg_stock_ledger, dim_item, "item_code", "item_code", "item_key")
    df = lookup(df, dim_warehouse, "warehouse", "warehouse_id", "warehouse_key")
    if only is not None:
        made = {"date_id": calendar_date_id(c("posting_date"), settings), "transaction_date": c("posting_date"), "movement_type": movement_type(c("actual_qty"))}
        return df.select(*[made.get(col, c(col)).alias(col) for col in only])
    columns = [
        "entry_id",
        "item_key",
        "warehouse_key",
        calendar_date_id(c("posting_date"), settings).alias("date_id"),
        c("posting_date").alias("transaction_date"),
        "voucher_type",
        "voucher_no",
        "company",
        "project",
        "batch_no",
        "fiscal_year",
        "actual_qty",
        "qty_after_transaction",
        "incoming_rate",
        "outgoing_rate",
        "valuation_rate",
        "stock_value",
        "stock_value_difference",
        movement_type(c("actual_qty")).alias("movement_type"),
    ]
    return _finish(df, stg_stock_ledger, columns, settings, keyed)
