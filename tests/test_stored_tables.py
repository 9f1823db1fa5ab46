"""Stored tables of which a run replaces only what changed."""

import datetime as dt

from pyspark.sql import functions as F

from erpmart.operators.staging import stg_sales_invoice
from erpmart.plans.history import load_customer_history
from erpmart.plans.incremental import incremental_invoice_load
from erpmart.plans.summaries import INVOICES, MOVEMENTS, store_summaries
from erpmart.plans.warehouse import Warehouse
from erpmart.sources.changes import GONE, MERGE_EVERY, read_merged, write_changes
from erpmart.sources.partitioned import manifest, read_parts, replace_parts
from erpmart.sources.raw import read_raw
from erpmart.sources.versioned import versions


def rows(df):
    return sorted(map(str, df.collect()))


def test_replacing_parts_leaves_the_others(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "p string, v int")
    assert read_parts(spark, scratch) is None
    replace_parts(df, F.col("p"), scratch, ["a", "b", "c"])
    before = manifest(spark, scratch)
    replace_parts(df.where("v = 1"), F.col("p"), scratch, ["a", "b"])
    after = manifest(spark, scratch)
    assert set(after) == {"a", "c"} and after["c"] == before["c"] and after["a"] != before["a"]
    assert rows(read_parts(spark, scratch).select("v")) == ["Row(v=1)", "Row(v=4)"]
    assert read_parts(spark, scratch, ["b", "x"]) is None


def test_invoice_load_rewrites_only_months_with_changes(spark, data_root, scratch):
    raw = read_raw(spark, str(data_root / "odd"), "sales_invoice")
    assert rows(incremental_invoice_load(raw, scratch)) == rows(stg_sales_invoice(raw))
    before = manifest(spark, scratch)
    incremental_invoice_load(raw, scratch)
    assert manifest(spark, scratch) == before and len(versions(spark, f"{scratch}/manifest")) == 1
    # One invoice is cancelled and one corrected, both later than any other change.
    chosen = [r.name for r in raw.where("docstatus = 1").orderBy("name").limit(2).collect()]
    touched = F.col("name").isin(*chosen)
    changed = raw.withColumns(
        {
            "modified": F.when(touched, F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz")).otherwise(F.col("modified")),
            "docstatus": F.when(F.col("name") == chosen[0], 2).otherwise(F.col("docstatus")),
            "customer": F.when(F.col("name") == chosen[1], "corrected").otherwise(F.col("customer")),
        }
    )
    assert rows(incremental_invoice_load(changed, scratch)) == rows(stg_sales_invoice(changed))
    months = {r[0] for r in raw.where(touched).select(F.date_format("creation", "yyyy-MM")).collect()}
    after = manifest(spark, scratch)
    assert {part for part in before if after.get(part) != before[part]} == months


def customers(spark, *found):
    return spark.createDataFrame([(i, g, "t", m) for i, g, m in found], "customer_id string, customer_group string, territory string, modified string")


def test_customer_history_over_four_loads(spark, scratch):
    # Made-up customers: a stays, b changes, c leaves and comes back, d arrives late.
    days = [dt.date(2026, 1, n) for n in (1, 2, 3, 4)]
    load_customer_history(customers(spark, ("a", "x", "1"), ("b", "x", "1"), ("c", None, "1")), scratch, days[0])
    load_customer_history(customers(spark, ("a", "x", "2"), ("b", "X", "2")), scratch, days[1])
    third = customers(spark, ("a", "x", "3"), ("b", "X", "3"), ("c", None, "3"), ("d", "x", "3"))
    history = load_customer_history(third, scratch, days[2])
    expected = {
        ("a", 1, "x", days[0], None), ("b", 1, "x", days[0], days[1]), ("b", 2, "X", days[1], None),
        ("c", 1, None, days[0], days[1]), ("c", 2, None, days[2], None), ("d", 1, "x", days[2], None),
    }
    columns = ["customer_id", "version", "customer_group", "effective_date", "end_date"]
    assert {tuple(r) for r in history.select(*columns).collect()} == expected
    before = manifest(spark, scratch)
    load_customer_history(third, scratch, days[2])
    assert manifest(spark, scratch) == before
    assert load_customer_history(third.limit(0), scratch, days[3]).where("is_current").count() == 0
    assert manifest(spark, scratch)["2026-01-02"] == before["2026-01-02"]


def test_history_of_no_customers(spark, scratch):
    assert load_customer_history(customers(spark, ("a", "x", "1")).limit(0), scratch, dt.date(2026, 1, 1)).count() == 0


def test_changes_merge_by_key_and_may_be_repeated(spark, scratch):
    def change(number, *found):
        write_changes(spark.createDataFrame(found, f"k string, v int, {GONE} boolean"), scratch, number, ["k"])

    change(1, ("a", 1, False), ("b", 1, False))
    change(2, ("a", 2, False))
    change(2, ("a", 3, False))
    change(3, ("b", None, True))
    assert rows(read_merged(spark, scratch, ["k"])) == ["Row(k='a', v=3)"]
    change(MERGE_EVERY, ("c", 4, False))
    assert versions(spark, f"{scratch}/base") == [MERGE_EVERY]
    change(MERGE_EVERY + 1, ("b", 5, False))
    assert rows(read_merged(spark, scratch, ["k"])) == ["Row(k='a', v=3)", "Row(k='b', v=5)", "Row(k='c', v=4)"]


def test_summaries_of_one_new_day(spark, data_root, scratch):
    source = str(data_root / "odd")
    invoices, ledger = read_raw(spark, source, "sales_invoice"), read_raw(spark, source, "stock_ledger_entry")
    day = invoices.where("docstatus = 1").selectExpr("max(posting_date)").first()[0]
    known = F.coalesce(F.col("posting_date") != F.lit(day), F.lit(True))
    early = {"sales_invoice": invoices.where(known), "stock_ledger_entry": ledger.where(known)}
    store_summaries(Warehouse(spark, source, raw_frames=early, numbered=False), scratch)
    before = manifest(spark, f"{scratch}/daily/{INVOICES}")
    found = store_summaries(Warehouse(spark, source, numbered=False), scratch, [day])
    after = manifest(spark, f"{scratch}/daily/{INVOICES}")
    assert {part for part in after if after[part] != before.get(part)} == {f"{day:%Y%m}"}
    whole = store_summaries(Warehouse(spark, source, numbered=False), f"{scratch}/whole")
    for name in (INVOICES, MOVEMENTS):
        assert rows(found[name]) == rows(whole[name])
