"""Customer history: every version of each customer, merged load by load.

A version holds a customer as staged, from the load that brought it to the one
that changed or removed it. Current versions are one part of the stored table
(:mod:`erpmart.sources.partitioned`), and the versions that a load ends are
another. A load therefore reads and rewrites the current versions alone, however
long the history grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpmart.session import materialize
from erpmart.sources.partitioned import read_parts, replace_parts

CURRENT = "current"

# Columns whose change alone makes no new version.
UNTRACKED = ("creation", "modified")

c = F.col


def merge_load(current: DataFrame, versions: DataFrame, staged: DataFrame, load_date: dt.date) -> DataFrame:
    """All versions that are current before or after a load, and whether it ``changed`` them.

    The ones it ends have their ``end_date``.

    ``current`` holds the current versions, ``versions`` the ``customer_id`` and
    ``version`` of all there ever were, ``staged`` the customers of the load, one
    row each.
    """
    tracked = [name for name in staged.columns if name not in UNTRACKED]
    now = staged.select("customer_id", F.struct(*staged.columns).alias("new"))
    before = current.select("customer_id", F.struct(*current.columns).alias("old"))
    both = before.join(now, "customer_id", "full_outer")
    same = F.struct(*[c(f"new.{name}") for name in tracked]).eqNullSafe(F.struct(*[c(f"old.{name}") for name in tracked]))
    last = versions.groupBy("customer_id").agg(F.max("version").alias("last_version"))
    ended = c("new").isNull() | ~same
    kept = both.where(c("old").isNotNull()).select("old.*", F.when(ended, F.lit(load_date)).alias("ended"), ended.alias("changed"))
    started = both.where(c("new").isNotNull() & (c("old").isNull() | ~same)).select("customer_id", "new")
    # A customer who comes back goes on with the next number.
    started = started.join(last, "customer_id", "left").select(
        "new.*",
        (F.coalesce("last_version", F.lit(0)) + 1).cast("int").alias("version"),
        F.lit(load_date).alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("changed"),
    )
    return kept.withColumn("end_date", c("ended")).drop("ended").unionByName(started)


def load_customer_history(staged: DataFrame, root: str, load_date: dt.date) -> DataFrame:
    """Merge the staged customers of one load into the history at ``root`` and return the whole history.

    Adds ``version``, ``effective_date``, ``end_date`` and ``is_current`` to the
    staged columns. Repeating a load changes nothing; loads come in the order of
    their dates.
    """
    spark = staged.sparkSession
    empty = staged.limit(0).select(
        "*", F.lit(0).alias("version"), F.lit(load_date).alias("effective_date"), F.lit(load_date).alias("end_date")
    )
    history, current = read_parts(spark, root), read_parts(spark, root, [CURRENT])
    history, current = (empty if df is None else df for df in (history, current))
    latest = history.agg(F.max(F.greatest("effective_date", "end_date"))).first()[0]
    if latest is not None and load_date < latest:
        raise ValueError(f"the load of {load_date} comes after that of {latest}")
    merged = materialize(merge_load(current, history, staged, load_date))
    if not merged.where("changed").isEmpty():
        day = load_date.isoformat()
        earlier = read_parts(spark, root, [day])
        rows = merged.drop("changed") if earlier is None else merged.drop("changed").unionByName(earlier)
        replace_parts(rows, F.when(c("end_date").isNull(), CURRENT).otherwise(day), root, [CURRENT, day])
    stored = read_parts(spark, root)
    return (empty.limit(0) if stored is None else stored).withColumn("is_current", c("end_date").isNull())
