"""Exact deduplication of texts as a stream with state on disk.

Arriving rows are appended to a log that also holds their content. A streaming
aggregation reads the log's digests and keeps, for every digest ever seen, how
many rows have it and which one stays: its id and its place in the log. The
state lives in RocksDB, never expires and survives restarts through the
checkpoint, so a later run on the same folder takes up where the last ended.

A digest that was met before is only a hint. The row's bytes are compared with
those of the row that stays, found by its place in the log, and only equal
ones count as copies.

All steps are DataFrame operations.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpmart.llm.texts import stored
from erpmart.session import run_folder

ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Else each of many small stores reserves megabytes of disk for its logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Rows whose digest shares none of its numbers with a repeated one have no
# copies, and their texts need not move.
PARTS = 1 << 20


def without_white_space(text: F.Column) -> F.Column:
    """The text without ASCII white space; a null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def append_rows(df: DataFrame, id_col: str, text_col: str, folder: str) -> None:
    """Write the rows of ``df`` to the log in ``folder``, with digest, length and a place of their own."""
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
        F.col(id_col).alias("id"),
        F.length(F.coalesce(text_col, F.lit(""))).alias("n_chars"),
        F.unhex(F.sha2(F.encode(without_white_space(F.col(text_col)), "UTF-8"), 256)).alias("digest"),
        F.concat_ws(":", F.expr("uuid()"), F.monotonically_increasing_id()).alias("place"),
    )
    rows.write.mode("append").option("compression", "zstd").parquet(f"{folder}/log")


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    earlier = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in earlier.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def update_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Take the log's new rows into the state and return it: ``digest``, ``keep``, ``group_size``.

    Of equal texts the one with the most characters stays, then the one with
    the smallest id; a null id comes last.
    """
    log = spark.read.parquet(f"{folder}/log").select("digest", "n_chars", "id", "place")
    arriving = spark.readStream.schema(log.schema).parquet(f"{folder}/log")
    order = F.struct((-F.col("n_chars")).alias("shorter"), F.col("id").isNull().alias("unnamed"), "id", "place")
    groups = arriving.groupBy("digest").agg(F.min(order).alias("keep"), F.count("*").alias("group_size"))
    with _settings(spark, ROCKSDB):
        query = (
            groups.writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        state = spark.read.format("statestore").load(f"{folder}/state")
    value = state.schema["value"].dataType.names
    return state.select(
        F.col("key.digest").alias("digest"), F.col(f"value.`{value[0]}`").alias("keep"), F.col(f"value.`{value[1]}`").alias("group_size")
    )


def mark_copies(df: DataFrame, id_col: str, text_col: str, folder: str | None = None) -> DataFrame:
    """All rows of ``df`` with the row that stays for each group of equal texts.

    Adds ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space). With a ``folder`` the groups span everything that
    earlier runs wrote there, whose rows are returned too. An added column
    replaces one of the same name. Should two different texts share a digest,
    the one that is not the group's first stays, as a group of its own.
    """
    spark = df.sparkSession
    folder = folder or run_folder(spark, "exact-copies")
    append_rows(df, id_col, text_col, folder)
    shared = stored(update_groups(spark, folder).where("group_size > 1"), "copy-groups")
    log = spark.read.parquet(f"{folder}/log").withColumn("part", _part("digest"))
    # At most PARTS numbers, whatever the size of the log: safe to send to every task.
    parts = F.broadcast(shared.select(_part("digest").alias("part")).distinct())
    alone = log.join(parts, "part", "left_anti").select("*", F.lit(False).alias("copy"), F.lit(None).alias("keep"), F.lit(1).alias("group_size"))
    suspects = log.join(parts, "part", "left_semi")
    content = without_white_space(F.col(f"row.`{text_col}`"))
    places = F.broadcast(shared.select(_part("keep.place").alias("stays")).distinct())
    staying = suspects.join(places, _part("place") == F.col("stays"), "left_semi")
    firsts = staying.join(shared, "digest").where(F.col("place") == F.col("keep.place"))
    firsts = firsts.select("digest", "keep", "group_size", content.alias("first"))
    compared = suspects.join(firsts, "digest", "left").select(
        *log.columns, F.coalesce(content == F.col("first"), F.lit(False)).alias("copy"), "keep", "group_size"
    )
    copy = F.col("copy")
    added = {
        "keep_id": F.when(copy, F.col("keep.id")).otherwise(F.col("id")),
        "group_size": F.when(copy, F.col("group_size")).otherwise(F.lit(1)).cast("long"),
        "kept": ~copy | (F.col("place") == F.col("keep.place")),
        "text_sha256": F.lower(F.hex("digest")),
    }
    own = [F.col(f"row.`{c}`").alias(c) for c in df.columns if c not in added]
    return compared.unionByName(alone).select(*own, *[v.alias(k) for k, v in added.items()])


def _part(column: str) -> F.Column:
    """A number below PARTS that equal values share."""
    return F.pmod(F.xxhash64(column), F.lit(PARTS))


def document_copies(documents: DataFrame) -> DataFrame:
    """For every document the id of the one that stays among its exact copies."""
    marked = mark_copies(documents.select("doc_id", "text"), "doc_id", "text")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
