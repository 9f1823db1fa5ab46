"""Stored dashboard summaries, built from partial sums by day.

The partial sums of a day never depend on another day, so when a day is loaded
or corrected only its own are computed again; the summaries themselves then add
up stored rows and don't touch the facts. An invoice has one date, which makes
the counts of distinct invoices by day add up exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpmart.functions import measures as M
from erpmart.operators.bi import movements_by_group_warehouse
from erpmart.plans.warehouse import Warehouse
from erpmart.sources.partitioned import distinct_parts, manifest, read_parts, replace_parts
from erpmart.sources.versioned import version_path, write_next

c = F.col
INVOICES, MOVEMENTS = "invoices_by_month_territory", "movements_by_group_warehouse"


def _month() -> Column:
    """Partial sums of a month are stored together; a calendar has few months."""
    return F.coalesce(F.floor(c("date_id") / 100).cast("string"), F.lit("none"))


def invoice_sums(invoice_lines: DataFrame) -> DataFrame:
    """Revenue, quantity sold and invoices by date and header territory."""
    dated = invoice_lines.where(c("invoice_date_id").isNotNull())
    return dated.groupBy(c("invoice_date_id").alias("date_id"), "territory").agg(
        M.revenue_net().alias("revenue_net"), M.qty_sold().alias("qty_sold"), M.invoices().alias("invoices")
    )


def refresh_daily(sums: DataFrame, root: str, days: Collection[int] | None = None) -> DataFrame:
    """Replace the stored sums of ``days`` (date ids), or of all days, by ``sums`` and return all that are stored.

    Only ``sums`` of those days are computed.
    """
    spark = sums.sparkSession
    if days is None:
        months = set(manifest(spark, root)) | distinct_parts(sums.select("date_id").distinct(), _month())
    else:
        sums = sums.where(c("date_id").isin(*days))
        months = {str(day // 100) for day in days}
        stored = read_parts(spark, root, months)
        if stored is not None:
            sums = sums.unionByName(stored.where(~c("date_id").isin(*days) | c("date_id").isNull()))
    replace_parts(sums, _month(), root, months)
    stored = read_parts(spark, root)
    return sums.limit(0) if stored is None else stored


def _total(*names: str) -> list:
    return [F.sum(name).cast("decimal(28,6)").alias(name) for name in names]


def store_summaries(w: Warehouse, root: str, days: Collection[dt.date] | None = None) -> dict[str, DataFrame]:
    """Bring both summaries below ``root`` up to date and return them by name.

    ``days`` names the dates whose invoices or stock movements are new or
    corrected; without it everything is computed. Readers of the newest version
    (:func:`erpmart.sources.versioned.read_current`) see the old summary until the new one is whole.
    """
    ids = None if days is None else [int(f"{day:%Y%m%d}") for day in days]
    invoices = refresh_daily(invoice_sums(w.invoice_lines()), f"{root}/daily/{INVOICES}", ids)
    monthly = invoices.groupBy(
        F.floor(c("date_id") / 10000).cast("int").alias("year"), (F.floor(c("date_id") / 100) % 100).cast("int").alias("month"), "territory"
    ).agg(*_total("revenue_net", "qty_sold"), F.sum("invoices").alias("invoices"))
    values = ("movement_type", "actual_qty", "stock_value_difference")
    flows = movements_by_group_warehouse(w.movements("item_key", "warehouse_key", "date_id", *values), w.dim_item, w.dim_warehouse, "date_id")
    flows = refresh_daily(flows, f"{root}/daily/{MOVEMENTS}", ids)
    by_group = flows.groupBy("item_group", "warehouse_name").agg(*_total("inbound_qty", "outbound_qty", "inventory_value_change"))
    stored = {}
    for name, summary in ((INVOICES, monthly), (MOVEMENTS, by_group)):
        version = write_next(summary, f"{root}/{name}")
        stored[name] = w.spark.read.parquet(version_path(f"{root}/{name}", version))
    return stored
