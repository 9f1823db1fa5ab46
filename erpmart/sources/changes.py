"""Tables written as changes and merged when they are read.

Each write adds the rows whose key is new or changed, under a growing number;
for every key the row of the highest number counts. Writing a number again
replaces that write, so a repeated one does no harm. From time to time the
changes so far are merged into a base, after which readers no longer need them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpmart.operators.keys import latest_per_key
from erpmart.sources.versioned import version_path, versions, write_version

GONE = "__gone"
NUMBER = "__number"

# Changes that readers merge at most before a new base is made.
MERGE_EVERY = 20


def _read_all(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame | None:
    bases = versions(spark, f"{root}/base")
    start = bases[-1] if bases else 0
    frames = [spark.read.parquet(version_path(f"{root}/base", start))] if bases else []
    frames += [spark.read.parquet(version_path(f"{root}/changes", v)) for v in versions(spark, f"{root}/changes") if v > start]
    if not frames:
        return None
    rows = frames[0]
    for df in frames[1:]:
        rows = rows.unionByName(df)
    return latest_per_key(rows, keys, [F.col(NUMBER).desc()])


def read_merged(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame | None:
    """The table at ``root``, one row for each of its ``keys``; None when nothing was written."""
    rows = _read_all(spark, root, keys)
    return None if rows is None else rows.where(~F.col(GONE)).drop(GONE, NUMBER)


def write_changes(df: DataFrame, root: str, number: int, keys: Sequence[str]) -> None:
    """Add the new and changed rows of write ``number`` (from 1), at most one for each of the ``keys``.

    Rows may carry :data:`GONE`; the keys of those where it holds leave the table.
    """
    if GONE not in df.columns:
        df = df.withColumn(GONE, F.lit(False))
    write_version(df.withColumn(NUMBER, F.lit(number).cast("long")), f"{root}/changes", number)
    if number % MERGE_EVERY == 0:
        write_version(_read_all(df.sparkSession, root, keys), f"{root}/base", number)
