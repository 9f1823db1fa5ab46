"""Reading raw ERP tables against their declared schemas.

``read_raw`` reads the Parquet export of one table; ``read_jdbc`` reads the
same table straight from the ERP database with partitioned, batched fetches.
Both return a frame conformed by :func:`conform_raw`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erpmart.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A raw source lacks a declared column or holds it with an incompatible type."""


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(declared, (T.ArrayType, T.StructType, T.MapType)):
        return type(actual) is type(declared)
    return not isinstance(actual, (T.ArrayType, T.StructType, T.MapType, T.BinaryType))


def check_raw_schema(df: DataFrame, table: str) -> None:
    """Raise :class:`SchemaMismatch` when ``df`` cannot serve as raw ``table``."""
    declared = RAW_SCHEMAS[table]
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"raw table {table!r} lacks declared columns {missing}")
    wrong = [
        f.name
        for f in declared.fields
        if f.name in present and not _compatible(present[f.name], f.dataType)
    ]
    if wrong:
        raise SchemaMismatch(f"raw table {table!r} has incompatible types for {wrong}")


def conform_raw(df: DataFrame, table: str) -> DataFrame:
    """Apply the declared names and types of raw ``table``.

    Declared columns are cast to their declared type (a no-op when the source
    already matches) and extra columns pass through unchanged in their source
    position.
    """
    check_raw_schema(df, table)
    declared = {f.name: f.dataType for f in RAW_SCHEMAS[table].fields}
    cols = []
    for field in df.schema.fields:
        target = declared.get(field.name)
        if target is None or field.dataType == target:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(target).alias(field.name))
    return df.select(*cols)


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read the Parquet export ``<source_dir>/<table>.parquet`` and conform it."""
    return conform_raw(spark.read.parquet(raw_path(source_dir, table)), table)


def quoted_table(name: str) -> str:
    """``name`` as a quoted identifier of the ERP's MariaDB; a subquery in brackets stays as it is."""
    return name if name.startswith(("`", "(")) else "`" + name.replace("`", "``") + "`"


def read_jdbc(
    spark: SparkSession,
    url: str,
    source_table: str,
    table: str,
    *,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: Sequence[str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Full scan of one ERP table over JDBC, conformed as raw ``table``.

    ERP table names may contain spaces, so ``source_table`` is quoted. Large
    tables are read in parallel, split either on a numeric
    ``partition_column`` or by explicit ``predicates`` (for example one per
    posting month); executors fetch ``fetch_size`` rows per round trip.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    quoted = quoted_table(source_table)
    if predicates:
        df = spark.read.jdbc(url, quoted, predicates=list(predicates), properties=props)
    elif partition_column:
        df = spark.read.jdbc(
            url,
            quoted,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, quoted, properties=props)
    return conform_raw(df, table)
