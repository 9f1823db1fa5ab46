"""Physical plans: no Python on the row path, pushdown and pruning reach the scan."""

import pytest

from erpmart.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fact_sales_invoice_line", "fact_material_shortage", "top_customers", "slice_measures",
                                  "stock_kpis_by_item_warehouse", "inventory_latest_day_rows"])
def test_no_python_on_row_path(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_latest_balance_limits_before_shuffle(spark, data_root):
    plan = _plan(jobs.fact_material_shortage(spark, str(data_root / "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_staging_filters_reach_the_scan(spark, data_root):
    plan = _plan(jobs.stg_sales_invoice(spark, str(data_root / "sf0.001")))
    assert "PushedFilters: [IsNotNull(docstatus), EqualTo(docstatus,1)]" in plan


def test_reports_join_only_what_they_show(spark, data_root):
    # The one join left follows lines to their submitted invoices.
    plan = jobs.return_rate(spark, str(data_root / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "customer_master" not in plan and "dim" not in plan and plan.count("Join ") == 2


def test_ledger_reports_read_only_their_columns(spark, data_root):
    plan = _plan(jobs.stock_in_out_by_date(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<name:string,posting_date:date,actual_qty:decimal(18,6),is_cancelled:string>" in plan


def test_stock_measures_need_no_sort(spark, data_root):
    plan = _plan(jobs.stock_kpis_by_item_warehouse(spark, str(data_root / "sf0.001")))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
