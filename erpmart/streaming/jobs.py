"""Streaming versions of the order staging and stock tables.

Each job reads a raw ERP table as a file stream, keeps its progress in the
checkpoint folder it is given and publishes only what a micro-batch changed, as
a write of its own (:mod:`erpmart.sources.changes`) under the batch's number.
Stopping and restarting a job resumes from the checkpoint: files already
processed are not read again, and a replayed batch replaces its own write.

The latest-row aggregates take the maximum of a struct whose fields are the
ordering keys, which is idempotent: a row delivered twice, or a late row that
loses to a newer one, leaves the result unchanged. Sums cannot absorb repeats.
The daily flow therefore stores its entries by posting day and sums up anew the
days that a batch touches; it needs no state for every entry ever seen.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpmart.functions.flags import is_not_cancelled
from erpmart.operators.staging import stg_customer, stg_sales_order
from erpmart.session import materialize
from erpmart.sources.changes import GONE, read_merged, write_changes
from erpmart.sources.partitioned import distinct_parts, read_parts, replace_parts
from erpmart.sources.raw import conform_raw
from erpmart.sources.schemas import RAW_SCHEMAS

c = F.col


def table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files at ``path`` (a folder or glob) as raw ``table``, with the declared schema."""
    reader = spark.readStream.schema(_stream_schema(spark, path, table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform_raw(reader.parquet(path), table)


def _stream_schema(spark: SparkSession, path: str, table: str):
    """Schema of the files at ``path``, or the declared one where none has arrived yet; a stream needs it up front."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return RAW_SCHEMAS[table]


def export_glob(source_dir: str, table: str) -> str:
    """Glob that matches exactly the export ``<source_dir>/<table>.parquet`` (file or folder)."""
    return f"{source_dir.rstrip('/')}/{{{table}.parquet}}"


def _run(stream_df: DataFrame, publish, checkpoint: str, output_mode: str = "update") -> None:
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _latest(value_cols: list[str], order: list) -> F.Column:
    return F.max(F.struct(*order, *[c(v).alias(v) for v in value_cols]))


# Stock balance ---------------------------------------------------------------------
def stock_balance_updates(ledger: DataFrame) -> DataFrame:
    """Latest row per (item_code, warehouse): greatest posting_date (NULL highest), then greatest name."""
    kept = ledger.where(is_not_cancelled(c("is_cancelled")) & c("item_code").isNotNull() & c("warehouse").isNotNull())
    latest = _latest(
        ["qty_after_transaction", "posting_date", "name"],
        [c("posting_date").isNull().alias("__undated"), c("posting_date").alias("__date"), c("name").alias("__name")],
    )
    return kept.groupBy("item_code", "warehouse").agg(latest.alias("__l")).select(
        "item_code",
        "warehouse",
        c("__l.qty_after_transaction").alias("current_qty"),
        c("__l.posting_date").alias("last_posting_date"),
        c("__l.name").alias("last_entry_id"),
    )


def stock_balance_stream(ledger_stream: DataFrame, output_root: str, checkpoint: str) -> DataFrame:
    """Maintain the current balance per item and warehouse; returns the published table."""
    pair = ["item_code", "warehouse"]
    _run(stock_balance_updates(ledger_stream), lambda df, bid: write_changes(df, output_root, bid + 1, pair), checkpoint)
    return read_merged(ledger_stream.sparkSession, output_root, pair)


# Daily flow ----------------------------------------------------------------------------
def daily_flow(entries: DataFrame) -> DataFrame:
    """Inbound and outbound quantity per posting day of distinct ledger entries."""
    zero = F.lit(0).cast("decimal(28,6)")
    return entries.groupBy("posting_date").agg(
        F.coalesce(F.sum(F.when(c("actual_qty") > 0, c("actual_qty"))), zero).alias("qty_in"),
        F.coalesce(F.sum(F.when(c("actual_qty") < 0, c("actual_qty"))), zero).alias("qty_out"),
    )


def stock_daily_flow_stream(ledger_stream: DataFrame, output_root: str, checkpoint: str) -> DataFrame:
    """Running daily inbound and outbound quantities; back-dated rows land in their posting day."""
    spark = ledger_stream.sparkSession
    kept = ledger_stream.where(is_not_cancelled(c("is_cancelled")) & c("posting_date").isNotNull())
    day, entries_root, flow_root = c("posting_date").cast("string"), f"{output_root}/entries", f"{output_root}/flow"

    def publish(batch: DataFrame, batch_id: int) -> None:
        arrived = materialize(batch)
        days = distinct_parts(arrived, day)
        earlier = read_parts(spark, entries_root, days)
        entries = materialize((arrived if earlier is None else arrived.unionByName(earlier)).distinct())
        replace_parts(entries, day, entries_root, days)
        write_changes(daily_flow(entries), flow_root, batch_id + 1, ["posting_date"])

    _run(kept.select("name", "posting_date", "actual_qty"), publish, checkpoint, "append")
    return read_merged(spark, flow_root, ["posting_date"])


# Sales order change stream ---------------------------------------------------------
ORDER_COLUMNS = [f.name for f in RAW_SCHEMAS["sales_order"].fields]
ORDER_SNAPSHOT_COLUMNS = ("order_id", "customer", "transaction_date", "delivery_date", "status", "net_total", "modified")


def latest_order_rows(orders: DataFrame) -> DataFrame:
    """Latest raw row per order name by ``modified`` (equal times hold identical rows)."""
    others = [col for col in ORDER_COLUMNS if col not in ("name", "modified")]
    latest = _latest(others + ["modified"], [c("modified").alias("__m")])
    return orders.groupBy("name").agg(latest.alias("__l")).select(
        "name", *[c(f"__l.{col}").alias(col) for col in others], c("__l.modified").alias("modified")
    )


def sales_order_change_stream(
    order_stream: DataFrame, customer_master: DataFrame, output_root: str, checkpoint: str
) -> DataFrame:
    """Staged sales orders kept current from a stream of order rows (upsert by name).

    Each batch restages the orders that changed in it against the customer
    master; an order whose latest row no longer qualifies drops out.
    """
    customers = stg_customer(customer_master)

    def publish(latest: DataFrame, batch_id: int) -> None:
        latest = latest.select(*ORDER_COLUMNS)
        staged = stg_sales_order(latest, customers)
        names = latest.select(c("name").alias("order_id"))
        changes = names.join(staged.withColumn(GONE, F.lit(False)), "order_id", "left")
        write_changes(changes.fillna({GONE: True}), output_root, batch_id + 1, ["order_id"])

    _run(latest_order_rows(order_stream), publish, checkpoint)
    return read_merged(order_stream.sparkSession, output_root, ["order_id"])
