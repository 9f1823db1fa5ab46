"""Streams resume after a stop and end equal to the batch definition."""

from compare import normalized
from erpmart.operators.reference_sql import reference_sql
from erpmart.streaming import jobs as streams
from compare import duckdb_for


def test_stock_streams_restart(spark, data_root, scratch):
    src = str(data_root / "odd")
    ledger = spark.read.parquet(f"{src}/stock_ledger_entry.parquet")
    # Two arrivals: entries posted up to mid-2024 first, the rest (back-dated ones included) later.
    early = ledger.where("posting_date <= DATE'2024-06-30' OR posting_date IS NULL")
    late = ledger.subtract(early)
    landing = f"{scratch}/landing"
    early.write.parquet(f"{landing}/part1")
    out = {}
    for name, run in (("balance", streams.stock_balance_stream), ("flow", streams.stock_daily_flow_stream)):
        stream = streams.table_stream(spark, f"{landing}/*", "stock_ledger_entry")
        run(stream, f"{scratch}/{name}/out", f"{scratch}/{name}/ck")
    late.write.parquet(f"{landing}/part2")
    # Duplicates of already-processed rows arrive again (overlapping extract).
    early.limit(50).write.parquet(f"{landing}/part3")
    con = duckdb_for(src)
    for name, run, sql in (("balance", streams.stock_balance_stream, "stock_balance_stream"),
                           ("flow", streams.stock_daily_flow_stream, "stock_daily_flow_stream")):
        stream = streams.table_stream(spark, f"{landing}/*", "stock_ledger_entry")
        out[name] = run(stream, f"{scratch}/{name}/out", f"{scratch}/{name}/ck")
        expected = con.execute(reference_sql(sql)).fetchall()
        assert normalized([tuple(r) for r in out[name].collect()]) == normalized(expected)
