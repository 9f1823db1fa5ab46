"""Dashboard data: measures by slice, drill-down hierarchies, period comparison and views.

These serve BI dashboards. Hierarchies are one ``rollup`` each, with a
``level`` column derived from ``grouping_id`` so that a subtotal row is never
confused with a real NULL group value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpmart.functions import measures as M
from erpmart.operators.quality import label_lookup

c = F.col


def _lookup(df: DataFrame, dim: DataFrame, key: str, *cols: str, dim_key: str | None = None) -> DataFrame:
    side = dim.select(c(dim_key or key).alias("__lk"), *cols)
    return df.join(side, c(key) == c("__lk"), "left").drop("__lk")


def _calendar(dim_date: DataFrame, *cols: str) -> DataFrame:
    """``dim_date`` columns keyed by ``invoice_date_id``; bounded by the calendar range, so broadcast."""
    return F.broadcast(dim_date.select(c("date_id").alias("invoice_date_id"), *cols))


SLICE_COLUMNS = ("territory", "item_group", "year", "month")


def slice_measures(
    invoice_lines: DataFrame,
    dim_customer: DataFrame,
    dim_item: DataFrame,
    dim_date: DataFrame,
    filters: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Invoice measures by customer territory, item group and invoice month under slicer filters.

    Unmatched keys give NULL slice values and the row still counts. A filter
    keeps rows whose slice column is in its value list.
    """
    # The slice territory is the customer's, not the invoice header's.
    df = _lookup(invoice_lines.drop("territory"), dim_customer, "customer_key", "territory")
    df = _lookup(df, dim_item, "item_key", "item_group")
    df = df.join(_calendar(dim_date, "year", "month"), "invoice_date_id", "left")
    for column, values in (filters or {}).items():
        if column not in SLICE_COLUMNS:
            raise ValueError(f"unknown slice column {column!r}")
        df = df.where(c(column).isin(list(values)))
    return df.groupBy(*SLICE_COLUMNS).agg(
        M.revenue_sales().alias("revenue_sales"),
        M.revenue_net().alias("revenue_net"),
        M.qty_sold().alias("qty_sold"),
        M.invoices().alias("invoices"),
    )


def _drilldown(df: DataFrame, levels: Sequence[str], names: Sequence[str], aggs: list) -> DataFrame:
    """``rollup(levels)`` labelled with ``level``: ``names[0]`` for the total, else the deepest column in use."""
    depth = len(levels)
    # A row without values, so that an empty fact has a total too. Groups that hold nothing else go.
    blank = df.sparkSession.range(1).select(F.lit(False).alias("__real"))
    padded = df.withColumn("__real", F.lit(True)).unionByName(blank, allowMissingColumns=True)
    rolled = padded.rollup(*levels).agg(*aggs, F.grouping_id(*levels).alias("__gid"), F.bool_or("__real").alias("__real"))
    rolled = rolled.where(c("__real") | (c("__gid") == 2**depth - 1)).drop("__real")
    level = F.lit(names[0])
    for i in range(1, depth + 1):
        # With the first i columns in use, the rolled-up ones set the low depth - i bits.
        level = F.when(c("__gid") == (2 ** (depth - i) - 1), names[i]).otherwise(level)
    measures = [col for col in rolled.columns if col not in levels and col != "__gid"]
    return rolled.select(level.alias("level"), *levels, *measures)


def date_drilldown(invoice_lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Net revenue subtotals: total, fiscal year, calendar quarter, month."""
    df = invoice_lines.join(_calendar(dim_date, "fiscal_year", "quarter", "month"), "invoice_date_id")
    return _drilldown(
        df,
        ["fiscal_year", "quarter", "month"],
        ["total", "fiscal_year", "quarter", "month"],
        [M.revenue_net().alias("revenue_net"), F.sum("qty").alias("qty")],
    )


def product_drilldown(invoice_lines: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Net revenue subtotals: total, item group, brand, item."""
    df = _lookup(invoice_lines.drop("item_code"), dim_item, "item_key", "item_group", "brand", "item_code")
    return _drilldown(
        df,
        ["item_group", "brand", "item_code"],
        ["total", "item_group", "brand", "item"],
        [M.revenue_net().alias("revenue_net"), F.sum("qty").alias("qty")],
    )


def customer_drilldown(invoice_lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Net revenue and invoices: total, territory, customer group, customer."""
    df = _lookup(invoice_lines.drop("territory"), dim_customer, "customer_key", "territory", "customer_group", "customer_id")
    return _drilldown(
        df,
        ["territory", "customer_group", "customer_id"],
        ["total", "territory", "customer_group", "customer"],
        [M.revenue_net().alias("revenue_net"), M.invoices().alias("invoices")],
    )


def period_over_period(invoice_lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly net revenue against the prior month, gap months filled with 0.

    Months come from ``dim_date`` (at most one row per calendar month), so
    the ordered window over them is small whatever the size of the fact.
    """
    monthly = (
        invoice_lines.join(_calendar(dim_date, "year", "month"), "invoice_date_id")
        .groupBy("year", "month")
        .agg(M.revenue_net().alias("value"))
    )
    bounds = monthly.agg(
        F.min(c("year") * 100 + c("month")).alias("__lo"), F.max(c("year") * 100 + c("month")).alias("__hi")
    )
    months = (
        dim_date.select("year", "month")
        .distinct()
        .crossJoin(F.broadcast(bounds))
        .where((c("year") * 100 + c("month")).between(c("__lo"), c("__hi")))
        .select("year", "month")
    )
    zero = F.lit(0).cast("decimal(28,6)")
    filled = months.join(monthly, ["year", "month"], "left").select(
        "year", "month", F.coalesce(c("value"), zero).alias("value")
    )
    w = Window.orderBy("year", "month")
    prior = F.lag("value").over(w)
    out = filled.select("year", "month", "value", prior.alias("prior"))
    change = (c("value") - c("prior")).cast("decimal(29,6)")
    return out.select(
        "year",
        "month",
        "value",
        "prior",
        change.alias("change"),
        F.try_divide(change.cast("double") * 100, F.when(c("prior") != 0, c("prior")).cast("double")).alias("change_pct"),
    )


def month_columns(first: dt.date, count: int) -> list[tuple[str, int, int]]:
    """``(m_YYYY_MM, year, month)`` for ``count`` months starting at ``first``."""
    out = []
    y, m = first.year, first.month
    for _ in range(count):
        out.append((f"m_{y:04d}_{m:02d}", y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def customer_month_matrix(
    invoice_lines: DataFrame,
    dim_customer: DataFrame,
    dim_date: DataFrame,
    first_month: dt.date = dt.date(2025, 4, 1),
    months: int = 12,
    n: int = 10,
) -> DataFrame:
    """Non-return revenue of the top ``n`` customers, one column per month of the range.

    Pivot values are given explicitly, so Spark does not scan for them.
    """
    sales = invoice_lines.where(~c("is_return") & c("customer_key").isNotNull()).join(
        dim_customer.select("customer_key", "customer_name"), "customer_key"
    )
    ranked = sales.groupBy("customer_key", "customer_name").agg(M.revenue_net().alias("__rev"))
    top = ranked.orderBy(c("__rev").desc_nulls_last(), c("customer_name").asc_nulls_last(), "customer_key").limit(n)
    cols = month_columns(first_month, months)
    names = [name for name, _, _ in cols]
    in_range = (
        sales.join(F.broadcast(top.select("customer_key")), "customer_key", "left_semi")
        .join(_calendar(dim_date, "year", "month"), "invoice_date_id")
        .withColumn("month_label", F.format_string("m_%04d_%02d", c("year"), c("month")))
        .where(c("month_label").isin(names))
    )
    pivoted = in_range.groupBy("customer_key").pivot("month_label", names).agg(F.sum("signed_net_amount"))
    return top.select("customer_key", "customer_name").join(pivoted, "customer_key", "left").select(
        "customer_key", "customer_name", *[c(name).cast("decimal(28,6)").alias(name) for name, _, _ in cols]
    )


def transaction_detail(
    fact_sales_invoice_line: DataFrame,
    dim_customer: DataFrame,
    dim_item: DataFrame,
    dim_warehouse: DataFrame,
    territory: str = "Germany",
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2025, 12, 31),
) -> DataFrame:
    """Labelled invoice lines of one header territory and invoice date range (inclusive)."""
    df = fact_sales_invoice_line.where((c("territory") == territory) & c("invoice_date").between(F.lit(start), F.lit(end)))
    df = label_lookup(df, dim_customer, "customer_key", "customer_key", "customer_name", "customer_name")
    df = label_lookup(df, dim_item, "item_key", "item_key", "item_name", "item_name")
    df = label_lookup(df, dim_warehouse, "warehouse_key", "warehouse_key", "warehouse_name", "warehouse_name")
    return df.select(
        "fact_key",
        "invoice_id",
        "invoice_date",
        "customer_name",
        "item_name",
        "warehouse_name",
        "qty",
        "net_amount",
        "signed_net_amount",
        "is_return",
    )


SENSITIVE_CUSTOMER_COLUMNS = ("credit_limit", "email_id", "mobile_no")


def territory_scoped_view(
    fact_sales_invoice_line: DataFrame,
    dim_customer: DataFrame,
    territories: Sequence[str] = ("Germany", "South India"),
    hidden: Sequence[str] = SENSITIVE_CUSTOMER_COLUMNS,
) -> DataFrame:
    """Invoice lines of customers in ``territories`` with ``hidden`` customer columns removed.

    A row filter for sharing, not access control.
    """
    allowed = dim_customer.where(c("territory").isin(list(territories))).drop(*hidden)
    df = fact_sales_invoice_line.join(
        allowed.select("customer_key", "customer_name", c("territory").alias("customer_territory")), "customer_key"
    )
    out = df.select(
        "fact_key",
        "invoice_id",
        "invoice_date",
        "customer_key",
        "customer_name",
        "customer_territory",
        "net_amount",
        "signed_net_amount",
    )
    return out.drop(*[h for h in hidden if h in out.columns])


def movements_by_group_warehouse(movements: DataFrame, dim_item: DataFrame, dim_warehouse: DataFrame, *by: str) -> DataFrame:
    """Inbound, outbound and value change per item group and warehouse name, and per the movements' own columns ``by``."""
    df = _lookup(movements, dim_item, "item_key", "item_group")
    df = _lookup(df, dim_warehouse, "warehouse_key", "warehouse_name")
    return df.groupBy(*by, "item_group", "warehouse_name").agg(
        M.inbound_qty().alias("inbound_qty"),
        M.outbound_qty().alias("outbound_qty"),
        M.inventory_value_change().alias("inventory_value_change"),
    )


# DataSketches HLL with 2**14 buckets: about 0.8% standard error, and the
# sketch counts small sets exactly before it switches to HLL mode.
HLL_LG_CONFIG_K = 14


def approx_monthly_active_customers(invoice_lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Approximate distinct invoiced customers (NULL counted once) per calendar month.

    Mergeable HLL sketches keep memory per month constant however large the
    ledger grows; the sketch per month could equally be stored per day and
    unioned later.
    """
    customer = F.coalesce(c("customer_key").cast("string"), F.lit("\0"))
    df = invoice_lines.join(_calendar(dim_date, "year", "month"), "invoice_date_id")
    return df.groupBy("year", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(customer, HLL_LG_CONFIG_K)).cast("double").alias("active_customers_est")
    )
