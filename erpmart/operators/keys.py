"""Surrogate keys and latest-row selection.

Dense keys
    Mart tables number their rows 1..N in the order of a business key. A
    global ``row_number()`` would move every row into one task, so instead the
    rows are range-partitioned on the key, sorted inside each partition and
    given a per-partition position; a tiny table of partition sizes (one row
    per partition, so its size is bounded by the partition count and safe to
    broadcast) turns positions into global ranks. The ranged rows are
    checkpointed first so that sampled range bounds and row ids cannot change
    between the size count and the numbering. Facts have a line id: only a
    table of ids is numbered and stored, and the keys are joined back by id.

Latest row per key
    ``row_number() = 1`` over a window partitioned by the key. Spark plans it
    with a partial ``WindowGroupLimit`` before the shuffle, so a hot key ships
    one row per input partition instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpmart.session import materialize

PART = "__key_part"
ROW = "__key_rowid"
_OFFSET = "__key_offset"
_ID = "__key_id"


def _sort_orders(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order_by]


def in_global_order(df: DataFrame, order_by: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """``df`` sorted over all partitions and stored, with each row's :data:`PART` and :data:`ROW`.

    ``ROW`` grows from row to row over the whole table, in unequal steps from one partition to the next.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    orders = _sort_orders(order_by)
    ranged = df.repartitionByRange(n, *orders).sortWithinPartitions(*orders)
    return materialize(ranged.select("*", F.spark_partition_id().alias(PART), F.monotonically_increasing_id().alias(ROW)))


def with_previous(ordered: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` of the row before to rows from :func:`in_global_order`; NULL for the very first.

    Rows are compared within their partition, and each partition's last value is
    carried over to the next, so no key has to be in one task.
    """
    held = ordered.withColumn(name, value)
    last = held.groupBy(PART).agg(F.max_by(name, ROW).alias("__last"))
    # One row for each partition: small enough for one task and for every task.
    carried = last.select(PART, F.lag("__last").over(Window.orderBy(PART)).alias("__carried"))
    before = F.lag(name).over(Window.partitionBy(PART).orderBy(ROW))
    first = F.col(ROW) == F.shiftleft(F.col(PART).cast("long"), 33)
    return (
        held.withColumn("__before", before)
        .join(F.broadcast(carried), PART)
        .withColumn(name, F.when(first, F.col("__carried")).otherwise(F.col("__before")))
        .drop("__before", "__carried")
    )


def with_dense_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    *,
    partitions: int | None = None,
    first: bool = True,
) -> DataFrame:
    """Add ``key`` = 1-based position of each row in ``order_by`` order, dense and gap-free.

    Strings sort in binary order. Rows that tie on ``order_by`` receive
    consecutive keys in an unspecified order. ``key`` is the first column
    unless ``first`` is false.
    """
    ranged = in_global_order(df, order_by, partitions)
    sizes = ranged.groupBy(PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a single-partition running sum is cheap and exact.
    offsets = sizes.select(
        PART,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    local = F.col(ROW) - F.shiftleft(F.col(PART).cast("long"), 33)
    keyed = ranged.join(F.broadcast(offsets), PART).withColumn(
        key, (F.col(_OFFSET) + local + F.lit(1)).cast("long")
    )
    cols = [c for c in df.columns]
    return keyed.select(key, *cols) if first else keyed.select(*cols, key)


def with_dense_key_by_id(df: DataFrame, ids: DataFrame, key: str, id_col: str) -> DataFrame:
    """Add ``key``, the position of each row's ``id_col`` in binary order, as the first column.

    ``ids`` holds the same ids as ``df`` in a column of that name; it is a frame
    of its own so that numbering needs none of the work behind other columns.
    Every row keeps a key of its own: rows that share an id, and rows without
    one, which come first, are numbered one after the other.
    """
    named = F.coalesce(id_col, F.lit("")).alias(_ID)
    numbered = with_dense_key(ids.select(named), key, [_ID])
    rows = df.select("*", named)
    if numbered.groupBy(_ID).count().where("count > 1").isEmpty():
        return rows.join(numbered, _ID).select(key, *df.columns)
    # Repeats have consecutive positions, so the first one places them all.
    firsts = numbered.groupBy(_ID).agg(F.min(key).alias(_OFFSET))
    place = F.row_number().over(Window.partitionBy(_ID).orderBy(_ID))
    return rows.join(firsts, _ID).select((F.col(_OFFSET) + place - 1).alias(key), *df.columns)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order_by`` (which should make it unique)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
