"""Versioned tables: each write adds a complete version, readers see the newest.

A table root holds folders ``v=1``, ``v=2``, ... Spark ends a write with the
file ``_SUCCESS``; only folders that hold it count as versions, so readers keep
using the previous one until a new one is whole, and half-written files of a
failed run are never read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` (a glob) whose write was completed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [str(status.getPath().getParent()) for status in found or ()]


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions under ``root``, ascending; empty when the table does not exist."""
    return sorted(int(re.search(r"v=(\d+)$", folder)[1]) for folder in committed(spark, f"{root.rstrip('/')}/v=[0-9]*"))


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest version of the table, or ``None`` when it has none."""
    found = versions(spark, root)
    if not found:
        return None
    return spark.read.parquet(version_path(root, found[-1]))


def write_next(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root``; returns the version number."""
    found = versions(df.sparkSession, root)
    version = (found[-1] + 1) if found else 1
    # A folder of that number can only be what a failed attempt left.
    write_version(df, root, version)
    return version


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as version ``version`` of the table at ``root``, replacing a partial earlier attempt.

    Streaming sinks call this with the micro-batch id, so a replayed batch
    rewrites the same version instead of adding one.
    """
    df.write.mode("overwrite").parquet(version_path(root, version))
