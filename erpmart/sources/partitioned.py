"""Tables of which a write replaces only the parts that changed.

Each part of a table is a folder of its own. A manifest, itself a small
versioned table (:mod:`erpmart.sources.versioned`), says which folder holds
which part. A write adds folders for the parts it changes and then a manifest
that names them in place of the old ones, so readers see all of it or nothing
and unchanged parts are not even read. Folders that no manifest in use names
may be removed by a clean-up job once no reader needs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpmart.sources.versioned import read_current, write_next

PART = "__part"


def manifest(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder of each part of the table at ``root``; empty when there is no table."""
    current = read_current(spark, f"{root}/manifest")
    # One row for each part, whatever the number of rows in it.
    return {r.part: r.folder for r in current.collect()} if current is not None else {}


def read_parts(spark: SparkSession, root: str, parts: Iterable[str] | None = None) -> DataFrame | None:
    """The table at ``root``, or only the named ``parts`` of it; None when it has none of them."""
    folders = manifest(spark, root)
    wanted = folders if parts is None else [part for part in parts if part in folders]
    return spark.read.parquet(*[folders[part] for part in wanted]) if wanted else None


def replace_parts(df: DataFrame, part: Column, root: str, parts: Iterable[str]) -> None:
    """Make the rows of ``df`` the whole content of ``parts``, which their ``part`` values belong to.

    A part without rows leaves the table. Other parts stay as they are. With no
    parts to replace, nothing is written.
    """
    parts = list(parts)
    if not parts:
        return
    spark = df.sparkSession
    folder = f"{root}/data/{uuid.uuid4().hex}"
    # Rows of a part meet in few files; adaptive execution splits a large part.
    df.withColumn(PART, part).repartition(PART).write.partitionBy(PART).parquet(folder)
    # Only the folders are listed here, no rows are read.
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    written = [s.getPath().getName() for s in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path) if s.isDirectory()]
    kept = {p: f for p, f in manifest(spark, root).items() if p not in set(parts)}
    kept |= {name.removeprefix(f"{PART}="): f"{folder}/{name}" for name in written}
    rows = spark.createDataFrame(sorted(kept.items()), "part string, folder string")
    write_next(rows.coalesce(1), f"{root}/manifest")


def distinct_parts(df: DataFrame, part: Column) -> set[str]:
    """The parts that the rows of ``df`` belong to."""
    return {r[0] for r in df.select(part.alias(PART)).distinct().collect()}


def month_part(column: str) -> Column:
    """Part named after the month of a date or time, ``none`` where it is missing."""
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("none"))
