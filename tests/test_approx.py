"""The approximate monthly customer count is exact for small months and within 5% otherwise."""

from pyspark.sql import functions as F

from erpmart.plans import jobs
from erpmart.plans.warehouse import Warehouse


def test_estimates_within_tolerance(spark, data_root):
    folder = str(data_root / "sf0.1")
    est = jobs.approx_monthly_active_customers(spark, folder)
    w = Warehouse(spark, folder)
    exact = (
        w.sales_invoice_lines.join(F.broadcast(w.dim_date.select(F.col("date_id").alias("invoice_date_id"), "year", "month")), "invoice_date_id")
        .groupBy("year", "month")
        .agg(F.count_distinct(F.coalesce("customer_key", F.lit(-1))).alias("n"))
    )
    rows = est.join(exact, ["year", "month"], "full").collect()
    assert rows and all(r.n is not None and r.active_customers_est is not None for r in rows)
    for r in rows:
        if r.n <= 100:
            assert r.active_customers_est == r.n
        else:
            assert abs(r.active_customers_est - r.n) <= 0.05 * r.n


def test_large_cardinality_within_tolerance(spark):
    from erpmart.operators.bi import HLL_LG_CONFIG_K

    df = spark.range(0, 200_000).select((F.col("id") % 2).alias("g"), F.col("id").alias("v"))
    rows = df.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("v", HLL_LG_CONFIG_K)).alias("e")).collect()
    assert all(abs(r.e - 100_000) <= 5_000 for r in rows)
