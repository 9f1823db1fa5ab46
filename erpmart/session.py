"""Session construction and lineage cutting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on: UTC wall clock for timestamps, ANSI
# arithmetic (overflow raises instead of wrapping), adaptive execution for
# runtime broadcast conversion, partition coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "erpmart", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, or ``None`` when unset.

    Read from the SparkContext, else from ``spark.checkpoint.dir``; the
    library never invents a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; raises when the session names none.

    A cluster must provide a shared location. The library never falls back to a
    machine-local one.
    """
    root = checkpoint_dir(spark)
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that driver and executors share")
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a value must not change between two uses of the same plan
    (sampled range bounds, nondeterministic row ids).
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables of one job run, inside the shared checkpoint folder."""
    return f"{shared_root(spark)}/erpmart-runs/{name}-{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder of a table that later runs replace, inside the shared checkpoint folder."""
    return f"{shared_root(spark)}/erpmart-tables/{name}"
