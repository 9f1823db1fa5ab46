"""Listings and time series for the sales and stock pages of the dashboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpmart.operators.quality import label_lookup

c = F.col
QUANTITY = "decimal(28,6)"


def _listed(df: DataFrame, date_column: str, dates: tuple[dt.date, dt.date] | None, labels: dict[str, str | None]) -> DataFrame:
    """Rows within ``dates`` (inclusive) whose label columns equal the given values; None means any."""
    if dates:
        df = df.where(c(date_column).between(*map(F.lit, dates)))
    for column, value in labels.items():
        if value is not None:
            df = df.where(c(column) == value)
    return df


def order_detail(
    fact_sales_order_line: DataFrame,
    dim_customer: DataFrame,
    dim_item: DataFrame,
    dim_warehouse: DataFrame,
    dates: tuple[dt.date, dt.date] | None = None,
    customer_name: str | None = None,
    item_name: str | None = None,
    warehouse_name: str | None = None,
) -> DataFrame:
    """Sales order lines with the names of customer, item and warehouse, NULL where unknown."""
    df = label_lookup(fact_sales_order_line, dim_customer, "customer_key", "customer_key", "customer_name", "customer_name")
    df = label_lookup(df, dim_item, "item_key", "item_key", "item_name", "item_name")
    df = label_lookup(df, dim_warehouse, "warehouse_key", "warehouse_key", "warehouse_name", "warehouse_name")
    df = _listed(df, "order_date", dates, {"customer_name": customer_name, "item_name": item_name, "warehouse_name": warehouse_name})
    return df.select("fact_key", "order_id", "order_date", "customer_name", "item_name", "warehouse_name", "qty", "net_amount", "status")


def stock_movement_detail(
    movements: DataFrame,
    dim_item: DataFrame,
    dim_warehouse: DataFrame,
    dates: tuple[dt.date, dt.date] | None = None,
    item_name: str | None = None,
    warehouse_name: str | None = None,
) -> DataFrame:
    """Stock movements with the names of item and warehouse, NULL where unknown."""
    df = label_lookup(movements, dim_item, "item_key", "item_key", "item_name", "item_name")
    df = label_lookup(df, dim_warehouse, "warehouse_key", "warehouse_key", "warehouse_name", "warehouse_name")
    df = _listed(df, "transaction_date", dates, {"item_name": item_name, "warehouse_name": warehouse_name})
    return df.select(
        "entry_id", "transaction_date", "item_name", "warehouse_name", "voucher_type", "voucher_no", "movement_type", "actual_qty"
    )


def week_day_drilldown(invoice_lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Net revenue and quantity by year, month, ISO week within the month, and day."""
    levels = ["year", "month", "week_of_year", "full_date"]
    days = F.broadcast(dim_date.select(c("date_id").alias("invoice_date_id"), *levels))
    # Days first: the subtotals then add up a few thousand rows at most.
    by_day = invoice_lines.join(days, "invoice_date_id").groupBy(*levels).agg(
        F.sum("signed_net_amount").alias("revenue_net"), F.sum("qty").alias("qty")
    )
    depth = F.grouping_id(*levels)
    rolled = by_day.rollup(*levels).agg(
        F.sum("revenue_net").cast(QUANTITY).alias("revenue_net"), F.sum("qty").cast(QUANTITY).alias("qty"), depth.alias("depth")
    )
    level = F.when(c("depth") == 0, "day").when(c("depth") == 1, "week").when(c("depth") == 3, "month").otherwise("year")
    return rolled.where("depth < 15").select(level.alias("level"), *levels, "revenue_net", "qty")


def customer_growth_by_month(invoice_lines: DataFrame) -> DataFrame:
    """Active and new customers of each month from the first to the last with invoices, and all so far."""
    dated = invoice_lines.where(c("customer_key").isNotNull() & c("invoice_date_id").isNotNull())
    year, month = F.floor(c("invoice_date_id") / 10000), F.floor(c("invoice_date_id") / 100) % 100
    active = dated.select("customer_key", (year * 12 + month - 1).cast("int").alias("m")).distinct()
    firsts = active.groupBy("customer_key").agg(F.min("m").alias("m"))
    # Months are bounded by the calendar, so the running total over them is small.
    months = active.agg(F.min("m").alias("first"), F.max("m").alias("last")).where("first IS NOT NULL")
    months = months.select(F.explode(F.sequence("first", "last")).alias("m"))
    counted = months.join(active.groupBy("m").agg(F.count(F.lit(1)).alias("a")), "m", "left").join(
        firsts.groupBy("m").agg(F.count(F.lit(1)).alias("n")), "m", "left"
    )
    in_order = Window.orderBy("m")
    sums = counted.select(
        "m", F.coalesce("a", F.lit(0)).alias("active_customers"), F.coalesce("n", F.lit(0)).alias("new_customers")
    ).withColumn("customers_to_date", F.sum("new_customers").over(in_order))
    earlier = F.lag("customers_to_date").over(in_order)
    return sums.select(
        F.floor(c("m") / 12).cast("int").alias("year"),
        (c("m") % 12 + 1).cast("int").alias("month"),
        "active_customers",
        "new_customers",
        "customers_to_date",
        F.try_divide(c("new_customers") * F.lit(100.0), earlier).alias("growth_pct"),
    )


def order_invoice_coverage(
    stg_sales_order: DataFrame, stg_sales_order_item: DataFrame, stg_sales_invoice: DataFrame, stg_sales_invoice_item: DataFrame
) -> DataFrame:
    """Per order, the quantity invoiced through its lines and what is left to invoice.

    Too much invoiced on one line does not offset another.
    """
    sales = stg_sales_invoice.where(~c("is_return")).select("invoice_id")
    invoiced = (
        stg_sales_invoice_item.where(c("so_detail").isNotNull())
        .join(sales, "invoice_id", "left_semi")
        .groupBy(c("so_detail").alias("item_id"))
        .agg(F.sum("qty").alias("invoiced"))
    )
    zero = F.lit(0).cast(QUANTITY)
    qty, billed = F.coalesce("qty", zero), F.coalesce("invoiced", zero)
    lines = stg_sales_order_item.select("item_id", "order_id", "qty", "net_amount").join(invoiced, "item_id", "left")
    lines = lines.select("order_id", "net_amount", qty.alias("qty"), billed.alias("invoiced"), F.greatest(qty - billed, zero).alias("open"))
    share = F.try_divide(c("open").cast("double"), c("qty").cast("double"))
    value = F.coalesce(c("net_amount").cast("double") * share, F.lit(0.0))
    sums = lines.groupBy("order_id").agg(
        F.sum("qty").cast(QUANTITY).alias("ordered_qty"),
        F.sum("invoiced").cast(QUANTITY).alias("invoiced_qty"),
        F.sum("open").cast(QUANTITY).alias("open_qty"),
        F.sum(value).alias("open_value"),
    )
    return stg_sales_order.select("order_id", "customer_name", "status").join(sums, "order_id")
