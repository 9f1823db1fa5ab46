"""Stored builds: schema checks, key enforcement, reruns and restarts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import normalized
from erpmart.plans import pipeline
from erpmart.settings import BuildSettings
from erpmart.sources import versioned
from erpmart.sources.raw import SchemaMismatch, conform_raw, quoted_table, read_raw


def _table_rows(spark, folder, layer, table):
    run = pipeline.completed_run(spark, folder)
    return normalized([tuple(r) for r in spark.read.parquet(f"{run}/{layer}/{table}").collect()])


def test_nightly_refresh_is_idempotent(spark, data_root, scratch):
    src = str(data_root / "odd")
    settings = BuildSettings()
    first = pipeline.nightly_warehouse_refresh(spark, src, scratch, settings)
    snapshot = {t: _table_rows(spark, scratch, "mart", t) for t in ("dim_item", "fact_stock_movement", "fact_purchase_readiness")}
    second = pipeline.nightly_warehouse_refresh(spark, src, scratch, settings)
    assert first == second
    for table, rows in snapshot.items():
        assert _table_rows(spark, scratch, "mart", table) == rows
    layers = {layer for layer, _, _ in first}
    assert layers == {"raw", "staging", "mart"} and len(first) == 12 + 15 + 13
    raw_counts = {t: n for layer, t, n in first if layer == "raw"}
    assert raw_counts["stock_ledger_entry"] == spark.read.parquet(f"{src}/stock_ledger_entry.parquet").count()
    assert len(_table_rows(spark, scratch, "quality", "readiness_checks")) == 16


@pytest.mark.parametrize("stage", ["build_staging_layer", "build_readiness_marts", "run_quality_checks"])
def test_failed_run_leaves_the_last_completed_one(spark, data_root, scratch, monkeypatch, stage):
    src = str(data_root / "sf0.001")
    settings = BuildSettings()
    # Made-up earlier run of one table and its stored checks.
    spark.range(3).write.parquet(f"{scratch}/run=1/mart/dim_item")
    spark.range(1).write.parquet(f"{scratch}/run=1/quality/readiness_checks")

    def fail(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(pipeline, stage, fail)
        with pytest.raises(RuntimeError):
            pipeline.nightly_warehouse_refresh(spark, src, scratch, settings)
    assert pipeline.completed_run(spark, scratch).endswith("run=1")
    assert len(_table_rows(spark, scratch, "mart", "dim_item")) == 3
    if stage == "run_quality_checks":
        pipeline.nightly_warehouse_refresh(spark, src, scratch, settings)
        assert pipeline.completed_run(spark, scratch).endswith("run=2")


def test_half_written_version_is_not_read(spark, scratch):
    root = f"{scratch}/t"
    assert versioned.read_current(spark, root) is None
    assert versioned.write_next(spark.range(2), root) == 1
    # Files of a write that never ended: no commit marker.
    spark.range(9).write.parquet(f"{root}/v=2")
    Path(f"{root}/v=2/_SUCCESS").unlink()
    assert versioned.read_current(spark, root).count() == 2
    assert versioned.write_next(spark.range(5), root) == 2
    assert versioned.read_current(spark, root).count() == 5


def test_jdbc_table_names_are_quoted_for_the_source():
    assert quoted_table("tabSales Order") == "`tabSales Order`"
    assert quoted_table("odd`name") == "`odd``name`"
    assert quoted_table("(SELECT 1) t") == "(SELECT 1) t"


@pytest.mark.parametrize("table, column", [("sales_order", "order_date"), ("customer_master", "is_internal_customer")])
def test_late_columns_are_required_too(spark, data_root, table, column):
    df = spark.read.parquet(str(data_root / "odd" / f"{table}.parquet")).drop(column)
    with pytest.raises(SchemaMismatch):
        conform_raw(df, table)


def test_landing_rejects_missing_column_before_writing(spark, data_root, scratch):
    src = str(data_root / "odd")

    def reader(table):
        df = spark.read.parquet(f"{src}/{table}.parquet")
        if table == "purchase_order":
            df = df.drop("supplier")
        return conform_raw(df, table)

    with pytest.raises(SchemaMismatch):
        pipeline.land_raw_extract(spark, src, scratch, reader=reader)
    # Nothing was written, not even the tables checked before the failing one.
    with pytest.raises(Exception):
        spark.read.parquet(f"{scratch}/raw/warehouse").count()


def test_landing_keeps_extra_columns_and_cleans_nested_text(spark, data_root, scratch):
    src = str(data_root / "odd")
    pipeline.land_raw_extract(spark, src, scratch)
    landed = spark.read.parquet(f"{scratch}/raw/item")
    assert "attributes" in landed.columns
    bad = landed.select(F.explode("attributes.attribute_value").alias("v")).where(F.col("v").rlike("[﻿ ₹€£]"))
    assert bad.count() == 0
    assert landed.count() == read_raw(spark, src, "item").count()


def test_staging_key_violation_fails(spark, scratch):
    df = spark.createDataFrame([("a",), ("a",)], "customer_id string")
    df.write.parquet(f"{scratch}/t")
    with pytest.raises(pipeline.StagingKeyViolation):
        pipeline.check_staging_key(spark, f"{scratch}/t", "customer_id")
