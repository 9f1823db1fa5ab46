"""Reports over small hand-made facts with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erpmart.operators import bi, dashboard, inventory, reports, sales_detail
from erpmart.plans import jobs

LEDGER = (
    "entry_id string, item_code string, warehouse string, posting_date date, posting_time string, creation string, "
    "actual_qty decimal(18,6), qty_after_transaction decimal(18,6), stock_value decimal(18,6)"
)


def ledger(spark, rows):
    return spark.createDataFrame([(e, i, w, d and dt.date.fromisoformat(d), None, e, *map(Decimal, n)) for e, i, w, d, *n in rows], LEDGER)


def test_return_rate_is_not_rounded(spark):
    lines = spark.createDataFrame([(True, Decimal(-1)), (False, Decimal(8)), (None, Decimal(0))], "is_return boolean, qty decimal(18,6)")
    assert reports.return_rate(lines).first()[0] == pytest.approx(-100 / 7, rel=1e-12)
    assert reports.return_rate(lines.limit(0)).first()[0] is None


def test_stock_ages_from_the_last_receipt(spark):
    rows = [
        ("1", "a", "w", "2026-01-01", 5, 5, 50),
        ("2", "a", "w", "2026-03-30", -2, 3, 30),
        ("3", "b", "w", "2026-03-01", 1, 1, 7),
        ("4", "c", "w", "2026-03-05", -1, -1, -4),
    ]
    found = {r.age_band: (r["items"], r.stock_value) for r in inventory.stock_ageing_by_warehouse(ledger(spark, rows)).collect()}
    assert found == {"61-90": (1, 30), "0-30": (1, 7), "no receipt": (1, -4)}


def test_breaks_of_the_running_balance(spark):
    rows = [("1", "a", "w", "2026-01-01", 5, 5, 0), ("2", "a", "w", "2026-01-02", 1, 9, 0), ("3", "a", "w", "2026-01-03", -1, 8, 0)]
    found = inventory.stock_ledger_continuity(ledger(spark, rows)).first()
    assert (found.entries, found.breaks, found.first_break, found.largest_gap) == (3, 1, "2", 3)


def test_busy_pair_is_compared_over_many_tasks(spark):
    # Every entry adds one; three balances are wrong, which breaks the entry itself and the next one.
    rows = [(f"{k:04d}", "a", "w", "2026-01-01", 1, k + (k in (99, 500, 731)), 0) for k in range(1000)]
    rows += [("x1", "a", "v", "2026-01-01", 1, 7, 0), ("x2", "b", "w", "2026-01-01", 1, 9, 0)]
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        found = {(r.item_code, r.warehouse): tuple(r)[2:] for r in inventory.stock_ledger_continuity(ledger(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert found == {("a", "w"): (1000, 6, "0099", 1), ("a", "v"): (1, 0, None, None), ("b", "w"): (1, 0, None, None)}


def test_warehouse_tree_with_a_loop(spark):
    rows = [(str(k), "a", w, "2026-01-01", 1, 1, v) for k, (w, v) in enumerate([("leaf", 3), ("x", 5), ("y", 7)])]
    tree = spark.createDataFrame([("root", "R", None), ("mid", "M", "root"), ("leaf", "L", "mid"), ("x", "X", "y"), ("y", "Y", "x")], "name string, warehouse_name string, parent_warehouse string")
    found = {r.warehouse_id: r.total_value for r in inventory.stock_value_up_warehouse_tree(ledger(spark, rows), tree).collect()}
    assert found == {"root": 3, "mid": 3, "leaf": 3, "x": 12, "y": 12}


def test_customer_growth_fills_gap_months(spark):
    rows = [(1, 20251130), (2, 20260201), (1, 20260202), (None, 20260301), (3, None)]
    found = sales_detail.customer_growth_by_month(spark.createDataFrame(rows, "customer_key long, invoice_date_id int")).orderBy("year", "month")
    assert [tuple(r) for r in found.collect()] == [(2025, 11, 1, 1, 1, None), (2025, 12, 0, 0, 1, 0.0), (2026, 1, 0, 0, 1, 0.0), (2026, 2, 2, 1, 2, 100.0)]


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_drilldown_of_an_empty_fact_has_a_total(spark, rows):
    lines = spark.createDataFrame(rows, "item_key long, invoice_id string").selectExpr(
        "*", "CAST(NULL AS decimal(18,6)) signed_net_amount", "CAST(NULL AS decimal(18,6)) qty"
    )
    items = spark.createDataFrame([], "item_key long, item_group string, brand string, item_code string")
    found = [tuple(r) for r in bi.product_drilldown(lines, items).collect()]
    assert found.count(("total", None, None, None, None, None)) == 1
    assert len(found) == (4 if rows else 1)


def test_measures_have_one_total_under_every_dimension(spark, data_root):
    rows = jobs.dashboard_measures(spark, str(data_root / "odd")).where("measure = 'revenue_net' AND dimension NOT LIKE 'attribute:%'")
    totals = [r.total for r in rows.groupBy("dimension").agg({"value": "sum"}).toDF("dimension", "total").collect()]
    assert len(totals) == 6 and len(set(totals)) == 1


def test_line_counts_once_for_each_attribute_value(spark):
    lines = spark.createDataFrame([("A", Decimal(2), "i"), ("B", Decimal(3), "i"), ("B", Decimal(5), None)], "doc string, v decimal(18,6), item_key string")
    items = spark.createDataFrame([("i", "i", "g", None)], "item_key string, item_code string, item_group string, brand string")
    values = [("i", "COLOUR", "red"), ("i", "COLOUR", "red"), ("i", "COLOUR", "Red"), ("i", None, "x"), ("i", "SIZE", None)]
    labels = dashboard.item_labels(items, spark.createDataFrame(values, "item_code string, attribute string, attribute_value string"))
    labelled = dashboard.with_labels(lines, labels, "item_key")
    found = dashboard.measures_by_dimension(labelled, "a", {"item_group": F.col("item_group")}, {"s": F.col("v")}, ("n", "doc"))
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("item_group", "g", "s", 5), ("item_group", "g", "n", 2), ("item_group", None, "s", 5), ("item_group", None, "n", 1),
        ("attribute:COLOUR", "red", "s", 5), ("attribute:COLOUR", "red", "n", 2), ("attribute:COLOUR", "Red", "s", 5),
        ("attribute:COLOUR", "Red", "n", 2), ("attribute:SIZE", None, "s", 5), ("attribute:SIZE", None, "n", 2),
    }


def test_month_end_values_carry_over_quiet_months(spark):
    rows = [("1", "a", "w", "2026-01-05", 1, 1, 10), ("2", "a", "w", "2026-01-05", 1, 1, 12), ("3", "b", "w", "2026-02-01", 1, 1, 5),
            ("4", "a", "w", "2026-04-30", 1, 1, 7), ("5", "a", "v", "2026-03-01", 1, 1, -3)]
    found = {(r.warehouse, r.month_end.month): (r["items"], r.stock_value) for r in inventory.stock_value_by_month_end(ledger(spark, rows)).collect()}
    assert found == {("w", 1): (1, 12), ("w", 2): (2, 17), ("w", 3): (2, 17), ("w", 4): (2, 12), ("v", 3): (1, -3), ("v", 4): (1, -3)}


def test_every_raw_row_has_one_outcome(spark, data_root):
    source = str(data_root / "odd")
    counts = jobs.reconcile_staging_rows(spark, source).groupBy("table_name").agg(F.sum("row_count").alias("n")).collect()
    assert {r.table_name: r.n for r in counts} == {r.table_name: spark.read.parquet(f"{source}/{r.table_name}.parquet").count() for r in counts}
    assert len(counts) == 14
