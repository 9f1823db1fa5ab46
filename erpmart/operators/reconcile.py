"""Accounts for every raw row: staged, or set aside for a stated reason.

Each raw row gets one outcome, the first reason that applies or ``staged``. The
rules repeat those of the staging layer on purpose: the counts of staged rows
must agree with the staging tables, and a difference shows a lost row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpmart.functions.flags import is_not_cancelled, text_flag

STAGED = "staged"
OUTCOME = "outcome"

c = F.col


def _marked(df: DataFrame, *reasons: tuple[str, Column]) -> DataFrame:
    """Each row with the first reason that holds; a condition that is NULL does not."""
    outcome = F.lit(STAGED)
    for name, holds in reversed(reasons):
        outcome = F.when(holds, name).otherwise(outcome)
    return df.withColumn(OUTCOME, outcome)


def _not(condition: Column) -> Column:
    """Where ``condition`` is false or NULL."""
    return ~F.coalesce(condition, F.lit(False))


def documents(df: DataFrame, *kept: int) -> DataFrame:
    """Documents kept for the given ``docstatus`` values."""
    return _marked(df, ("docstatus", ~c("docstatus").isin(*kept)))


def customers(customer_master: DataFrame) -> DataFrame:
    internal = F.coalesce("is_internal_customer", F.lit(0)) != 0
    return _marked(customer_master, ("disabled", _not(c("disabled") == 0)), ("internal", internal))


def orders(sales_order: DataFrame, customer_master: DataFrame) -> DataFrame:
    known = customers(customer_master).select(c("name").alias("__customer"), c(OUTCOME).alias("__found"))
    joined = sales_order.join(known, c("customer") == c("__customer"), "left")
    marked = _marked(
        joined,
        ("docstatus", c("docstatus") != 1),
        ("unknown customer", c("__found").isNull()),
        ("customer not staged", c("__found") != STAGED),
    )
    return marked.drop("__customer", "__found")


def lines(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines by the outcome of their header."""
    header = headers.select(c("name").alias("__header"), c(OUTCOME).alias("__found"))
    joined = df.join(header, c("parent") == c("__header"), "left")
    return _marked(joined, ("no header", c("__found").isNull()), ("header not staged", c("__found") != STAGED)).drop("__header", "__found")


def ledger(stock_ledger_entry: DataFrame) -> DataFrame:
    """Ledger rows; of those that overlapping extracts repeat, one is staged.

    Only repeated entries are brought together, which are few; the others stay where they are.
    """
    kept = is_not_cancelled(c("is_cancelled"))
    live = stock_ledger_entry.where(kept)
    repeated = live.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name")
    place = F.row_number().over(Window.partitionBy("name").orderBy("modified"))
    copies = live.join(repeated, "name", "left_semi").withColumn("__place", place)
    copies = _marked(copies, ("repeated", c("__place") > 1)).drop("__place")
    alone = _marked(live.join(repeated, "name", "left_anti"))
    cancelled = stock_ledger_entry.where(_not(kept)).withColumn(OUTCOME, F.lit("cancelled"))
    return alone.unionByName(copies).unionByName(cancelled)


def outcomes(raw: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Every raw table, read by ``raw(name)``, with the ``outcome`` of each row."""
    headers = {
        "sales_order": orders(raw("sales_order"), raw("customer_master")),
        "sales_invoice": documents(raw("sales_invoice"), 1),
        "material_request": documents(raw("material_request"), 1),
    }
    inactive = _not(text_flag(c("is_active")))
    return {
        "warehouse": _marked(raw("warehouse"), ("group", _not(c("is_group") == 0))),
        "customer_master": customers(raw("customer_master")),
        "item": _marked(raw("item")),
        **headers,
        **{f"{name}_item": lines(raw(f"{name}_item"), marked) for name, marked in headers.items()},
        "stock_ledger_entry": ledger(raw("stock_ledger_entry")),
        "bom": _marked(raw("bom"), ("docstatus", c("docstatus") != 1), ("inactive", inactive)),
        "work_order": documents(raw("work_order"), 1),
        "job_card": documents(raw("job_card"), 0, 1),
        "purchase_order": documents(raw("purchase_order"), 1),
    }
