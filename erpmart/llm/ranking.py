"""The best rows of each group, without a task that gets a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARES = 64


def best_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each ``keys`` group under ``order``, with their ``rank`` from 1.

    Each task first cuts its own rows down, then each of :data:`SHARES` shares
    of a group is cut down, and only their best rows meet in one task.
    """
    shared = df.withColumn("__share", F.spark_partition_id() % SHARES)
    for by in ([*keys, "__share"], [*keys]):
        shared = shared.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= most)
    return shared.drop("__share")
