"""Stock questions that reports on single balances don't answer.

How old stock is, whether the ledger's running balance holds together, what a
whole branch of the warehouse tree is worth, and whether stock on its way
covers what is still needed. All read the staged ledger and staged documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpmart.operators.keys import ROW, in_global_order, latest_per_key, with_previous
from erpmart.session import materialize

c = F.col
PAIR = ["item_code", "warehouse"]
QUANTITY = "decimal(28,6)"

# States in which a material request asks for nothing more.
SETTLED_REQUESTS = ("Stopped", "Ordered", "Received", "Transferred", "Issued")


def _sum(column) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(QUANTITY)


def latest_ledger_rows(stg_stock_ledger: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the latest row of each (item_code, warehouse) pair; an undated row counts as the latest."""
    known = stg_stock_ledger.where(c("item_code").isNotNull() & c("warehouse").isNotNull())
    order = [c("posting_date").desc_nulls_first(), c("entry_id").desc()]
    return latest_per_key(known.select(*PAIR, "posting_date", "entry_id", *columns), PAIR, order).select(*PAIR, *columns)


def stock_ageing_by_warehouse(stg_stock_ledger: DataFrame, as_of: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Items and stock value per warehouse and age band, by days since the item's last receipt there."""
    receipts = (
        stg_stock_ledger.where((c("actual_qty") > 0) & c("posting_date").isNotNull())
        .groupBy(*PAIR)
        .agg(F.max("posting_date").alias("last_receipt"))
    )
    days = F.datediff(F.lit(as_of), c("last_receipt"))
    band = (
        F.when(days.isNull(), "no receipt").when(days <= 30, "0-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("91+")
    )
    pairs = latest_ledger_rows(stg_stock_ledger, "stock_value").join(receipts, PAIR, "left")
    return pairs.groupBy("warehouse", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("items"), _sum("stock_value").alias("stock_value")
    )


def stock_value_by_month_end(stg_stock_ledger: DataFrame) -> DataFrame:
    """Items and stock value of every warehouse at each month's end, balances carried over quiet months.

    Only months with movements are computed for a pair, each as the change
    against the pair's month before. A warehouse's value is the running sum of
    its changes, so no pair is repeated for every month of its life.
    """
    dated = stg_stock_ledger.where(c("item_code").isNotNull() & c("warehouse").isNotNull() & c("posting_date").isNotNull())
    rows = dated.select(*PAIR, F.last_day("posting_date").alias("month_end"), "posting_date", "entry_id", "stock_value")
    last = latest_per_key(rows, [*PAIR, "month_end"], [c("posting_date").desc(), c("entry_id").desc()])
    # A pair has one row for each month at most.
    in_turn = Window.partitionBy(*PAIR).orderBy("month_end")
    value = F.coalesce("stock_value", F.lit(0)).cast(QUANTITY)
    changes = last.select("warehouse", "month_end", (F.row_number().over(in_turn) == 1).alias("starts"), (value - F.lag(value, 1, 0).over(in_turn)).alias("change"))
    monthly = changes.groupBy("warehouse", "month_end").agg(F.count_if("starts").alias("started"), F.sum("change").alias("change"))
    newest = rows.agg(F.max("month_end").alias("newest"))
    span = F.sequence(F.trunc("first", "month"), F.trunc("newest", "month"), F.expr("INTERVAL 1 MONTH"))
    months = monthly.groupBy("warehouse").agg(F.min("month_end").alias("first")).crossJoin(F.broadcast(newest))
    months = months.select("warehouse", F.explode(span).alias("month")).select("warehouse", F.last_day("month").alias("month_end"))
    so_far = Window.partitionBy("warehouse").orderBy("month_end")
    return months.join(monthly, ["warehouse", "month_end"], "left").select(
        "warehouse",
        "month_end",
        F.coalesce(F.sum("started").over(so_far), F.lit(0)).alias("items"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast(QUANTITY).alias("stock_value"),
    )


def stock_ledger_continuity(stg_stock_ledger: DataFrame) -> DataFrame:
    """Per pair, where the balance is not the balance before plus the movement.

    The whole ledger is sorted over all tasks and every entry compared with the
    one before, so a pair with much of the ledger is shared out like any other.
    """
    dated = stg_stock_ledger.where(c("item_code").isNotNull() & c("warehouse").isNotNull() & c("posting_date").isNotNull())
    entries = dated.select(*PAIR, "posting_date", "posting_time", "creation", "entry_id", "actual_qty", "qty_after_transaction")
    ordered = in_global_order(entries, [*PAIR, "posting_date", c("posting_time").asc_nulls_first(), "creation", "entry_id"])
    compared = with_previous(ordered, "before", F.struct(*PAIR, c("qty_after_transaction").alias("balance")))
    same_pair = (c("before.item_code") == c("item_code")) & (c("before.warehouse") == c("warehouse"))
    gap = F.when(same_pair, c("qty_after_transaction") - c("actual_qty") - c("before.balance"))
    gaps = compared.select(*PAIR, "entry_id", c(ROW).alias("place"), gap.alias("gap"))
    broken = c("gap") != 0
    return gaps.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.coalesce(broken, F.lit(False))).alias("breaks"),
        F.min_by("entry_id", F.when(broken, c("place"))).alias("first_break"),
        F.max(F.abs("gap")).cast(QUANTITY).alias("largest_gap"),
    )


def stock_value_up_warehouse_tree(stg_stock_ledger: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Value of the stock in each warehouse itself and in it with all below it.

    Parents are followed a step at a time until no new ancestor turns up, so
    the tree may have any depth and a loop ends by itself.
    """
    values = latest_ledger_rows(stg_stock_ledger, "stock_value").groupBy("warehouse").agg(_sum("stock_value").alias("value"))
    nodes = warehouse.select(c("name").alias("warehouse_id"), "warehouse_name", "parent_warehouse")
    own = materialize(nodes.join(values, c("warehouse_id") == c("warehouse"), "left").select(*nodes.columns, F.coalesce("value", F.lit(0)).cast(QUANTITY).alias("own_value")))
    parents = own.select(c("warehouse_id").alias("child"), c("parent_warehouse").alias("parent")).where("parent IS NOT NULL")
    reached = own.select("warehouse_id", c("warehouse_id").alias("above"))
    newest = reached
    while True:
        step = newest.join(parents, c("above") == c("child")).select("warehouse_id", c("parent").alias("above")).distinct()
        newest = materialize(step.join(reached, ["warehouse_id", "above"], "left_anti"))
        if newest.isEmpty():
            break
        reached = materialize(reached.unionByName(newest))
    totals = reached.join(own.select("warehouse_id", "own_value"), "warehouse_id").groupBy("above").agg(_sum("own_value").alias("total_value"))
    return own.join(totals, c("warehouse_id") == c("above")).select(*own.columns, "total_value")


def open_request_lines(material_request: DataFrame, material_request_item: DataFrame) -> DataFrame:
    """Lines of submitted, unsettled material requests with the quantity not ordered yet, where there is any."""
    live = material_request.where((c("docstatus") == 1) & ~c("status").isin(*SETTLED_REQUESTS))
    live = live.select(c("name").alias("parent"), "material_request_type")
    still_open = F.coalesce("qty", F.lit(0)) - F.coalesce("ordered_qty", F.lit(0))
    lines = material_request_item.select("parent", *PAIR, still_open.alias("open_qty")).where("open_qty > 0")
    return lines.join(live, "parent")


def material_request_shortfall(material_request: DataFrame, material_request_item: DataFrame, stg_stock_ledger: DataFrame) -> DataFrame:
    """Requested quantity not yet ordered per item and warehouse, and what stock leaves uncovered of it."""
    wanted = open_request_lines(material_request, material_request_item).groupBy(*PAIR).agg(
        _sum("open_qty").alias("open_qty"), F.count_distinct("parent").alias("requests")
    )
    balances = latest_ledger_rows(stg_stock_ledger, "qty_after_transaction").withColumnRenamed("qty_after_transaction", "current_qty")
    missing = c("open_qty") - F.coalesce("current_qty", F.lit(0))
    return wanted.join(balances, PAIR, "left").select(
        *PAIR, "open_qty", "requests", "current_qty", F.greatest(missing, F.lit(0)).cast(QUANTITY).alias("shortfall_qty")
    )


def projected_stock(
    stg_item: DataFrame,
    fact_material_shortage: DataFrame,
    fact_purchase_readiness: DataFrame,
    material_request: DataFrame,
    material_request_item: DataFrame,
    stg_work_order: DataFrame,
    stg_work_order_item: DataFrame,
    stg_sales_order: DataFrame,
    stg_sales_order_item: DataFrame,
) -> DataFrame:
    """Per stock item: stock, what is on its way, what is still needed, and the difference."""
    requested = open_request_lines(material_request, material_request_item).where("material_request_type = 'Purchase'")
    running = stg_work_order.where(c("status").isin("Not Started", "In Process"))
    undelivered = stg_sales_order.where(c("status").isin("To Deliver", "To Deliver and Bill")).select("order_id")
    rest = F.coalesce("qty", F.lit(0)) - F.coalesce("produced_qty", F.lit(0))
    material = F.coalesce("required_qty", F.lit(0)) - F.coalesce("consumed_qty", F.lit(0))
    figures = {
        "on_hand": fact_material_shortage.select("item_code", c("current_qty").alias("q")),
        "on_order": fact_purchase_readiness.where("pending_qty > 0").select("item_code", c("pending_qty").alias("q")),
        "requested": requested.select("item_code", c("open_qty").alias("q")),
        "in_production": running.select("item_code", rest.alias("q")).where("q > 0"),
        "for_production": stg_work_order_item.join(running.select("work_order_id"), "work_order_id", "left_semi")
        .select("item_code", material.alias("q"))
        .where("q > 0"),
        "for_orders": stg_sales_order_item.join(undelivered, "order_id", "left_semi").select("item_code", c("qty").alias("q")),
    }
    # One column for each figure, so a single aggregation by item serves all of them.
    parts = None
    for name, rows in figures.items():
        part = rows.select("item_code", *[(c("q") if n == name else F.lit(None)).cast(QUANTITY).alias(n) for n in figures])
        parts = part if parts is None else parts.unionByName(part)
    sums = parts.groupBy("item_code").agg(*[_sum(n).alias(n) for n in figures])
    items = stg_item.where("is_stock").select("item_code").distinct()
    known = items.join(sums, "item_code", "left").select("item_code", *[F.coalesce(n, F.lit(0)).cast(QUANTITY).alias(n) for n in figures])
    projected = c("on_hand") + c("on_order") + c("requested") + c("in_production") - c("for_production") - c("for_orders")
    return known.withColumn("projected_qty", projected.cast(QUANTITY))
