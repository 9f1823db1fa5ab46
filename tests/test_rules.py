"""Hand-made cases for each rule branch; expected values are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erpmart.functions import measures as M
from erpmart.functions.numbers import rounded_mean, rounded_ratio
from erpmart.operators import dimensions, facts, readiness, reports, staging
from erpmart.settings import BuildSettings

S = BuildSettings()
D = Decimal


def test_customer_and_order_filters(spark):
    cust = spark.createDataFrame(
        [("C1", 0, 0), ("C2", 1, 0), ("C3", 0, 1), ("C4", 0, None), ("C5", None, 0)],
        "name string, disabled int, is_internal_customer int",
    )
    for col in ("customer_name", "customer_type", "customer_group", "territory", "email_id", "mobile_no",
                "market_segment", "industry"):
        cust = cust.withColumn(col, F.lit(None).cast("string"))
    cust = cust.withColumn("credit_limit", F.lit(None).cast("decimal(18,6)"))
    cust = cust.withColumn("creation", F.lit(None).cast("timestamp_ntz")).withColumn("modified", F.lit(None).cast("timestamp_ntz"))
    staged = staging.stg_customer(cust)
    assert sorted(r.customer_id for r in staged.collect()) == ["C1", "C4"]


@pytest.mark.parametrize(
    "flag,kept", [("Yes", False), ("1", False), (None, False), (" yes ", False), ("No", True), ("0", True), ("other", True)]
)
def test_ledger_cancel_flag(spark, flag, kept):
    from erpmart.functions.flags import is_not_cancelled

    row = spark.createDataFrame([(flag,)], "f string").select(is_not_cancelled(F.col("f")).alias("k")).first()
    assert row.k is kept


def test_dim_date_attributes(spark):
    d = dimensions.dim_date(spark, S)
    assert d.count() == 4018
    r = d.where(F.col("full_date") == dt.date(2026, 3, 14)).first()
    assert (r.date_id, r.quarter, r.month_name, r.week_of_year, r.day_of_week, r.day_name, r.is_weekend, r.fiscal_year) == (
        20260314, 1, "March", 11, 6, "Saturday", True, 2025)
    r = d.where(F.col("full_date") == dt.date(2021, 1, 1)).first()
    assert (r.year, r.week_of_year) == (2021, 53)
    assert d.where(F.col("full_date") == dt.date(2026, 4, 1)).first().fiscal_year == 2026


def test_gross_amount_rounds_half_away_and_signed_returns(spark):
    lines = spark.createDataFrame(
        [("L1", "I1", "X", "W", D("3"), D("50"), D("50"), D("0"), D("1.335")),
         ("L2", "I2", "X", "W", D("-1"), D("-50"), D("-50"), D("0"), D("1"))],
        "item_id string, invoice_id string, item_code string, warehouse string, qty decimal(18,6), "
        "net_amount decimal(18,6), amount decimal(18,6), discount_percentage decimal(18,6), rate decimal(18,6)",
    )
    heads = spark.createDataFrame(
        [("I1", "C", dt.date(2019, 12, 31), None, True, "co", "t"), ("I2", "C", dt.date(2024, 1, 1), None, True, "co", "t")],
        "invoice_id string, customer string, posting_date date, due_date date, is_return boolean, company string, territory string",
    )
    empty_dim = lambda key, bk: spark.createDataFrame([], f"{key} long, {bk} string")
    out = facts.fact_sales_invoice_line(
        lines, heads, empty_dim("customer_key", "customer_id"), empty_dim("item_key", "item_code"),
        empty_dim("warehouse_key", "warehouse_id"), S,
    )
    rows = {r.item_id: r for r in out.collect()}
    assert rows["L1"].gross_amount == D("4.01") and rows["L1"].signed_net_amount == D("-50")
    assert rows["L1"].invoice_date_id is None and rows["L1"].due_date_id == 20191231
    assert rows["L2"].signed_net_amount == D("50")


def test_movement_type(spark):
    df = spark.createDataFrame([(D("5"),), (D("-5"),), (D("0"),), (None,)], "q decimal(18,6)")
    assert [r.m for r in df.select(facts.movement_type(F.col("q")).alias("m")).collect()] == ["IN", "OUT", "ZERO", "ZERO"]


def _orders(spark, rows):
    return spark.createDataFrame(
        rows,
        "order_id string, customer string, customer_name string, transaction_date date, posting_date date, "
        "delivery_date date, net_total decimal(18,6), grand_total decimal(18,6), status string, company string, territory string",
    )


def test_sales_order_due_buckets(spark):
    due = [dt.date(2026, 3, 13), dt.date(2026, 3, 14), dt.date(2026, 3, 21), dt.date(2026, 3, 22), None, dt.date(2026, 3, 9)]
    status = ["To Deliver"] * 5 + ["Closed"]
    orders = _orders(spark, [(f"O{i}", "C", None, None, None, d, None, None, s, None, None) for i, (d, s) in enumerate(zip(due, status))])
    lines = spark.createDataFrame([(f"L{i}", f"O{i}", D("1")) for i in range(6)], "item_id string, order_id string, qty decimal(18,6)")
    cust = spark.createDataFrame([], "customer_key long, customer_id string")
    out = {r.order_id: r for r in readiness.fact_sales_order_readiness(orders, lines, cust, S).collect()}
    assert [out[f"O{i}"].fulfillment_status for i in range(5)] == ["Overdue", "Due Today", "Due This Week", "Pending", "Due Today"]
    closed = out["O5"]
    assert (closed.fulfillment_status, closed.is_overdue, closed.days_past_due) == ("Closed", True, 5)
    assert out["O4"].days_past_due == 0 and out["O4"].customer_key == -1 and out["O0"].delivery_date_id == 20260313


def test_item_scores(spark):
    items = spark.createDataFrame(
        [("I1", "I1", "n", "g", "", True, True, False, D("0"), "Nos", "Nos", "FIFO")],
        "item_id string, item_code string, item_name string, item_group string, brand string, is_sales boolean, "
        "is_stock boolean, is_purchase boolean, weight_per_unit decimal(18,6), stock_uom string, purchase_uom string, "
        "valuation_method string",
    ).withColumn("creation", F.lit(None).cast("timestamp_ntz")).withColumn("modified", F.lit(None).cast("timestamp_ntz"))
    dim = spark.createDataFrame([("I1", 1)], "item_id string, item_key long")
    sold = spark.createDataFrame([], "item_code string")
    bom = spark.createDataFrame([("I1", True)], "item_code string, is_default boolean")
    r = readiness.fact_item_master_readiness(items, dim, sold, bom, S).first()
    assert (r.sales_readiness_score, r.stock_readiness_score, r.readiness_status, r.has_brand) == (
        D("75.0"), D("66.7"), "COMPLETE", False)


def _work_orders(spark, rows):
    return spark.createDataFrame(
        rows,
        "work_order_id string, item_code string, bom_no string, qty decimal(18,6), produced_qty decimal(18,6), "
        "status string, planned_start_date date, planned_end_date date, actual_start_date date, company string",
    )


def test_work_order_rules(spark):
    wos = _work_orders(spark, [
        ("W1", "X", None, D("500"), D("250"), "In Process", None, dt.date(2026, 3, 15), dt.date(2026, 3, 1), None),
        ("W2", "X", None, D("0"), D("0"), "Stopped", None, dt.date(2026, 3, 10), dt.date(2026, 3, 1), None),
    ])
    none = spark.createDataFrame([], "work_order_id string, work_order_item_id string")
    cards = spark.createDataFrame([], "job_card_id string, work_order string")
    dim = spark.createDataFrame([], "item_code string, item_key long, item_name string")
    out = {r.work_order_id: r for r in readiness.fact_work_order_readiness(wos, none, cards, dim, S).collect()}
    w1, w2 = out["W1"], out["W2"]
    assert (w1.completion_pct, w1.production_status, w1.is_overdue, w1.readiness_flag) == (
        D("50.0"), "In Progress", False, "MISSING_JOB_CARDS")
    assert (w2.readiness_flag, w2.days_overdue, w2.completion_pct, w2.item_key) == ("OVERDUE", 4, None, -1)


def test_purchase_rules(spark):
    lines = spark.createDataFrame(
        [("P", "L1", "X", D("1000"), D("600"), dt.date(2026, 3, 10)),
         ("P", "L2", "X", D("0"), D("0"), dt.date(2026, 3, 10)),
         ("Q", "L3", "X", D("10"), None, None)],
        "po_id string, po_item_id string, item_code string, qty decimal(18,6), received_qty decimal(18,6), "
        "expected_delivery_date date",
    )
    for col, kind in (("item_name", "string"), ("rate", "decimal(18,6)"), ("base_rate", "decimal(18,6)"),
                      ("amount", "decimal(18,6)"), ("warehouse", "string")):
        lines = lines.withColumn(col, F.lit(None).cast(kind))
    heads = spark.createDataFrame(
        [("P", "S", None, None, "To Receive", "co"), ("Q", "S", None, None, "To Receive", "co")],
        "po_id string, supplier string, transaction_date date, expected_delivery_date date, status string, company string",
    )
    dim_i = spark.createDataFrame([], "item_code string, item_key long")
    dim_w = spark.createDataFrame([], "warehouse_id string, warehouse_key long")
    out = {r.po_item_id: r for r in readiness.fact_purchase_readiness(lines, heads, dim_i, dim_w, S).collect()}
    l1, l2, l3 = out["L1"], out["L2"], out["L3"]
    assert (l1.pending_qty, l1.receipt_status, l1.days_pending, l1.fulfillment_status) == (
        D("400"), "Partially Received", 4, "OVERDUE")
    assert (l2.receipt_status, l2.fulfillment_status) == ("Not Received", "RECEIVED")
    assert (l3.is_overdue, l3.days_until_due, l3.fulfillment_status) == (False, None, "PENDING_RECEIPT")


def test_po_fulfillment_pct_null_without_received(spark):
    rows = spark.createDataFrame([("PENDING_RECEIPT", "Not Received")], "fulfillment_status string, receipt_status string")
    assert reports.summary_po_fulfillment(rows).first().pct_fulfilled is None


def test_customers_count_blank_as_value(spark):
    df = spark.createDataFrame([(1,), (None,), (1,)], "customer_key long")
    assert df.agg(M.customers().alias("n")).first().n == 2


def test_exact_half_up_rounding(spark):
    df = spark.createDataFrame([(1, 8), (1, 16), (2, 3), (0, 5)], "n long, d long")
    got = [r.p for r in df.select(rounded_ratio(F.col("n"), F.col("d"), factor=100).alias("p")).collect()]
    assert got == [D("12.5"), D("6.3"), D("66.7"), D("0.0")]
    days = spark.createDataFrame([(1,), (2,), (2,), (2,)], "d int")  # mean 1.75 -> 1.8
    assert days.agg(rounded_mean(F.col("d")).alias("m")).first().m == D("1.8")
