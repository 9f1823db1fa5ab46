"""Shards chosen by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws a number from the row's key and its own name;
a heavier child draws better numbers. The best one wins and the row descends
into it. A row's place depends on its key and the tree alone, so rows need not
be compared or moved to place them, and a change of weight moves rows only
into or out of the subtree it concerns. A shard that is added with a region of
its own takes rows into itself and moves no others.

All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpmart.operators.keys import with_dense_key


@dataclass(frozen=True)
class Shard:
    """A shard, where it stands and its share of the rows relative to other shards."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, per_rack: int = 4) -> list[Shard]:
    """``shards`` equal shards that fill regions of ``racks`` racks one after the other."""
    return [Shard(i, i // (racks * per_rack), i // per_rack % racks) for i in range(shards)]


def _draw(key: Column, path: tuple[int, ...], weight: float) -> Column:
    """Exponential waiting time at rate ``weight``: of several, child i has the least with chance weight_i / sum."""
    # The upper 53 bits of the hash as a number strictly between 0 and 1.
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit("/".join(map(str, path)))), 11)
    return -F.ln((bits.cast("double") + 0.5) / float(1 << 53)) / weight


def with_shard(df: DataFrame, key_col: str, tree: Sequence[Shard], name: str = "shard") -> DataFrame:
    """``df`` with the number of each row's shard; a column of that name is replaced.

    Rows with a null key share one shard.
    """
    if not tree or min(s.weight for s in tree) <= 0:
        raise ValueError("a tree needs at least one shard, and weights above 0")
    key = F.col(f"`{key_col}`")
    leaves = {(s.region, s.rack, s.number): s for s in tree}
    placed, parents = df.withColumn("__node", F.lit(0)), [()]
    for depth in (1, 2, 3):
        nodes = sorted({path[:depth] for path in leaves})
        weights = {n: sum(s.weight for path, s in leaves.items() if path[:depth] == n) for n in nodes}
        choice = F
        for i, parent in enumerate(parents):
            draws = [F.struct(_draw(key, n, weights[n]), F.lit(k).alias("node")) for k, n in enumerate(nodes) if n[:-1] == parent]
            choice = choice.when(F.col("__node") == i, F.array_min(F.array(*draws)).getField("node"))
        placed, parents = placed.withColumn("__node", choice), nodes
    numbers = F.array(*[F.lit(path[-1]) for path in parents])
    return placed.withColumn(name, F.get(numbers, F.col("__node"))).drop("__node")


def write_shards(df: DataFrame, key_col: str, tree: Sequence[Shard], folder: str) -> None:
    """Write ``df`` to one subfolder ``shard=<number>`` of ``folder`` for each shard.

    ``folder`` must not exist yet. A large shard is written by many tasks.
    """
    placed = with_shard(df, key_col, tree)
    placed.repartitionByRange("shard", F.xxhash64(F.col(f"`{key_col}`"))).write.partitionBy("shard").parquet(folder)


def with_slot(df: DataFrame, key_col: str) -> DataFrame:
    """Number the rows of each shard from 0 in the order of their keys, nulls first.

    No task gets a whole shard: rows are numbered over all shards at once, and
    each shard's first number is taken off. Rows with equal keys follow each
    other in any order.
    """
    numbered = with_dense_key(df, "slot", ["shard", key_col], first=False)
    # One row for each shard, so it is safe to send to every task.
    first = F.broadcast(numbered.groupBy("shard").agg(F.min("slot").alias("first_slot")))
    return numbered.join(first, "shard").select(*df.columns, (F.col("slot") - F.col("first_slot")).alias("slot"))


def document_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and place of every document, and its shard if there were one more.

    ``size`` is the length of the text in UTF-8 bytes plus one; a null text has
    no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = with_shard(with_shard(rows, "doc_id", even_tree(shards)), "doc_id", even_tree(shards + 1), "grown_shard")
    return with_slot(placed, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
