"""Incremental upsert of staged sales invoices.

Instead of restaging every invoice, a run reads only raw rows modified after
the target's high-water mark (its largest ``modified``), restages them and
merges by ``invoice_id``: new ids are inserted, changed ids replaced, and ids
whose document is no longer submitted removed. The target is kept in parts by
the month in which an invoice was created (:mod:`erpmart.sources.partitioned`).
Changes mostly concern recent invoices, and a run rewrites only the months that
hold one; readers switch to the result at once. The filter on ``modified``
reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmart.operators.staging import stg_sales_invoice
from erpmart.sources.partitioned import distinct_parts, month_part, read_parts, replace_parts

INVOICE_SNAPSHOT_COLUMNS = ("invoice_id", "customer", "posting_date", "net_total", "grand_total", "is_return", "modified")


def high_water_mark(target: DataFrame | None):
    """Largest ``modified`` of the target (a single value), ``None`` for an empty or missing target."""
    if target is None:
        return None
    return target.agg(F.max("modified")).first()[0]


def upsert_invoices(target: DataFrame | None, changed: DataFrame) -> DataFrame:
    """``target`` with the staged form of the ``changed`` raw rows in place of earlier rows of their ids."""
    staged = stg_sales_invoice(changed)
    if target is None:
        return staged
    touched = changed.select(F.col("name").alias("invoice_id"))
    return target.join(touched, "invoice_id", "left_anti").unionByName(staged)


def incremental_invoice_load(raw_sales_invoice: DataFrame, target_root: str) -> DataFrame:
    """Bring the staged invoice table at ``target_root`` up to date and return it.

    A run with no new raw rows writes nothing.
    """
    spark = raw_sales_invoice.sparkSession
    month = month_part("creation")
    target = read_parts(spark, target_root)
    mark = high_water_mark(target)
    changed = raw_sales_invoice if mark is None else raw_sales_invoice.where(F.col("modified") > F.lit(mark))
    parts = distinct_parts(changed, month)
    if target is not None:
        # Should an invoice's creation time have been corrected, its old month changes too.
        ids = changed.select(F.col("name").alias("invoice_id"))
        parts |= distinct_parts(target.join(ids, "invoice_id", "left_semi"), month)
    replace_parts(upsert_invoices(read_parts(spark, target_root, parts), changed), month, target_root, parts)
    loaded = read_parts(spark, target_root)
    return stg_sales_invoice(raw_sales_invoice).limit(0) if loaded is None else loaded
