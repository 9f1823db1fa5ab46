"""The nightly warehouse build as stored layers.

Layout under a warehouse folder::

    raw/<table>        landed ERP tables (cleaned text, declared schemas)
    staging/<table>    fifteen staging tables
    mart/<table>       five dimensions, three transaction facts, five readiness facts
    quality/<table>    stored check results

The nightly refresh builds all layers in a folder of its own, ``run=<n>``,
inside the warehouse folder. A run counts as completed once its check results
are stored, which is its last step; :func:`completed_run` names the newest such
folder, so the tables of the last completed run stay readable whatever happens
to a later one.

Each stage reads the stored output of the previous one, so lineage is cut at
every layer and a restarted run recomputes only what it rewrites. Every stage
returns ``(table, row_count)`` pairs observed while writing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpmart.operators import quality, reconcile
from erpmart.operators.staging import stg_material_request, stg_material_request_item
from erpmart.plans.warehouse import Warehouse
from erpmart.settings import BuildSettings
from erpmart.sources.landing import land_tables, write_table
from erpmart.sources.raw import conform_raw, read_raw
from erpmart.sources.schemas import RAW_TABLES, REQUEST_TABLES
from erpmart.sources.versioned import committed, version_path, write_next

STAGING_TABLES = (
    "stg_customer",
    "stg_item",
    "stg_warehouse",
    "stg_sales_order",
    "stg_sales_order_item",
    "stg_sales_invoice",
    "stg_sales_invoice_item",
    "stg_stock_ledger",
    "stg_item_variant_attribute",
    "stg_bom",
    "stg_work_order",
    "stg_work_order_item",
    "stg_job_card",
    "stg_purchase_order",
    "stg_purchase_order_item",
)

# Unique, non-NULL id of each staging table (the attribute table has none).
STAGING_KEYS = {
    "stg_customer": "customer_id",
    "stg_item": "item_id",
    "stg_warehouse": "warehouse_id",
    "stg_sales_order": "order_id",
    "stg_sales_order_item": "item_id",
    "stg_sales_invoice": "invoice_id",
    "stg_sales_invoice_item": "item_id",
    "stg_stock_ledger": "entry_id",
    "stg_bom": "bom_id",
    "stg_work_order": "work_order_id",
    "stg_work_order_item": "work_order_item_id",
    "stg_job_card": "job_card_id",
    "stg_purchase_order": "po_id",
    "stg_purchase_order_item": "po_item_id",
}

STAR_TABLES = (
    "dim_date",
    "dim_customer",
    "dim_item",
    "dim_item_attribute",
    "dim_warehouse",
    "fact_sales_order_line",
    "fact_sales_invoice_line",
    "fact_stock_movement",
)

READINESS_TABLES = (
    "fact_material_shortage",
    "fact_sales_order_readiness",
    "fact_item_master_readiness",
    "fact_work_order_readiness",
    "fact_purchase_readiness",
)


class StagingKeyViolation(RuntimeError):
    """A staging table has a NULL or repeated id."""


def layer_path(warehouse_dir: str, layer: str, table: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/{layer}/{table}"


def read_layer(spark: SparkSession, warehouse_dir: str, layer: str, table: str) -> DataFrame:
    return spark.read.parquet(layer_path(warehouse_dir, layer, table))


def land_raw_extract(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    reader: Callable[[str], DataFrame] | None = None,
) -> list[tuple[str, int]]:
    """Land the twelve raw tables from ``source_dir`` (Parquet exports) or ``reader`` (e.g. JDBC)."""
    read = reader or (lambda table: read_raw(spark, source_dir, table))
    return land_tables(read, f"{warehouse_dir.rstrip('/')}/raw")


def check_staging_keys(spark: SparkSession, tables: dict[str, tuple[str, str]]) -> None:
    """Raise :class:`StagingKeyViolation` when a stored table has a NULL or repeated id.

    ``tables`` maps a table name to ``(path, key)``. All tables are checked in
    one job (one aggregation per table, unioned).
    """
    checks = [(name, [key], spark.read.parquet(path).select(key)) for name, (path, key) in tables.items()]
    failed = quality.key_uniqueness(checks).where("status <> 'PASS'").collect()
    if failed:
        detail = ", ".join(f"{r.table_name}.{r.key_columns}: {r.null_keys} NULL, {r.duplicate_keys} repeated" for r in failed)
        raise StagingKeyViolation(f"staging key violations: {detail}")


def check_staging_key(spark: SparkSession, path: str, key: str) -> None:
    """Check one stored table; see :func:`check_staging_keys`."""
    check_staging_keys(spark, {path: (path, key)})


def build_staging_layer(spark: SparkSession, warehouse_dir: str, settings: BuildSettings) -> list[tuple[str, int]]:
    """Write the fifteen staging tables from the landed raw layer, then check every id.

    A NULL or repeated id fails the job before any mart is built.
    """
    w = Warehouse(
        spark,
        settings=settings,
        raw_reader=lambda t: conform_raw(read_layer(spark, warehouse_dir, "raw", t), t),
    )
    for table in RAW_TABLES:
        w.raw(table)  # fail on a missing raw column before anything is written
    counts = []
    for table in STAGING_TABLES:
        path = layer_path(warehouse_dir, "staging", table)
        counts.append((table, write_table(getattr(w, table), path)))
        # Later staging tables read the stored copy of their parent.
        w.__dict__[table] = spark.read.parquet(path)
    check_staging_keys(
        spark, {t: (layer_path(warehouse_dir, "staging", t), k) for t, k in STAGING_KEYS.items()}
    )
    return counts


def _staged_warehouse(spark: SparkSession, warehouse_dir: str, settings: BuildSettings) -> Warehouse:
    w = Warehouse(spark, settings=settings)
    for table in STAGING_TABLES:
        w.__dict__[table] = read_layer(spark, warehouse_dir, "staging", table)
    return w


def build_star_schema(spark: SparkSession, warehouse_dir: str, settings: BuildSettings) -> list[tuple[str, int]]:
    """Write the dimensions and transaction facts from the stored staging layer.

    Dimensions are written first; facts look keys up in the stored copies.
    """
    w = _staged_warehouse(spark, warehouse_dir, settings)
    counts = []
    for table in STAR_TABLES:
        path = layer_path(warehouse_dir, "mart", table)
        counts.append((table, write_table(getattr(w, table), path)))
        w.__dict__[table] = spark.read.parquet(path)
    return counts


def build_readiness_marts(spark: SparkSession, warehouse_dir: str, settings: BuildSettings) -> list[tuple[str, int]]:
    """Write the five readiness facts as of ``settings.as_of`` from stored staging and dimensions."""
    w = _staged_warehouse(spark, warehouse_dir, settings)
    for dim in ("dim_customer", "dim_item", "dim_warehouse"):
        w.__dict__[dim] = read_layer(spark, warehouse_dir, "mart", dim)
    return [
        (table, write_table(getattr(w, table), layer_path(warehouse_dir, "mart", table)))
        for table in READINESS_TABLES
    ]


def load_material_requests(spark: SparkSession, source_dir: str, warehouse_dir: str) -> list[tuple[str, str, int]]:
    """Land and stage material requests and their lines; ``(layer, table, rows)`` per written table."""
    raw_dir = f"{warehouse_dir.rstrip('/')}/raw"
    landed = land_tables(lambda table: read_raw(spark, source_dir, table), raw_dir, REQUEST_TABLES)
    header, lines = (conform_raw(read_layer(spark, warehouse_dir, "raw", t), t) for t in REQUEST_TABLES)
    staged = stg_material_request(header)
    tables = {"stg_material_request": staged, "stg_material_request_item": stg_material_request_item(lines, staged)}
    rows = [("raw", t, n) for t, n in landed]
    return rows + [("staging", t, write_table(df, layer_path(warehouse_dir, "staging", t))) for t, df in tables.items()]


def set_aside_rows(raw: Callable[[str], DataFrame], folder: str) -> DataFrame:
    """Store the raw rows that staging leaves out, with the reason, and count all rows by ``table_name`` and ``outcome``.

    Each table's rows become the newest version of ``<folder>/<table>``, which replaces the earlier copy for readers.
    """
    staged = F.col(reconcile.OUTCOME) == reconcile.STAGED
    counts = None
    for table, marked in reconcile.outcomes(raw).items():
        root = f"{folder.rstrip('/')}/{table}"
        version = write_next(marked.where(~staged), root)
        left_out = marked.sparkSession.read.parquet(version_path(root, version)).select(reconcile.OUTCOME)
        rows = left_out.unionByName(marked.where(staged).select(reconcile.OUTCOME))
        found = rows.groupBy(F.lit(table).alias("table_name"), reconcile.OUTCOME).agg(F.count(F.lit(1)).alias("row_count"))
        counts = found if counts is None else counts.unionByName(found)
    return counts


def run_quality_checks(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Run the readiness checks on the stored facts, store the verdicts and return them."""
    facts = {t: read_layer(spark, warehouse_dir, "mart", t) for t in READINESS_TABLES}
    path = layer_path(warehouse_dir, "quality", "readiness_checks")
    write_table(quality.readiness_checks(facts), path)
    return spark.read.parquet(path)


def completed_run(spark: SparkSession, warehouse_dir: str) -> str | None:
    """Folder of the newest completed nightly run, which holds all layers; None before the first."""
    checks = "/quality/readiness_checks"
    runs = [x.removesuffix(checks) for x in committed(spark, f"{warehouse_dir.rstrip('/')}/run=[0-9]*{checks}")]
    return max(runs, key=lambda run: int(run.rpartition("=")[2]), default=None)


def nightly_warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    settings: BuildSettings,
    reader: Callable[[str], DataFrame] | None = None,
) -> list[tuple[str, str, int]]:
    """Land, stage, build star and readiness marts, then check; ``(layer, table, rows)`` per written table.

    Stages run in dependency order and an exception stops the later ones; the
    last completed run is untouched. Tables depend only on the inputs and
    settings, so a rerun or a restart after a failure produces the same ones. A
    failed run's folder is used again.
    """
    earlier = completed_run(spark, warehouse_dir)
    number = int(earlier.rpartition("=")[2]) + 1 if earlier else 1
    warehouse_dir = f"{warehouse_dir.rstrip('/')}/run={number}"
    out = [("raw", t, n) for t, n in land_raw_extract(spark, source_dir, warehouse_dir, reader)]
    out += [("staging", t, n) for t, n in build_staging_layer(spark, warehouse_dir, settings)]
    out += [("mart", t, n) for t, n in build_star_schema(spark, warehouse_dir, settings)]
    out += [("mart", t, n) for t, n in build_readiness_marts(spark, warehouse_dir, settings)]
    run_quality_checks(spark, warehouse_dir)
    return out


def counts_frame(spark: SparkSession, rows: list[tuple], columns: list[str]) -> DataFrame:
    """Small driver-side result (row counts) as a DataFrame."""
    schema = ", ".join(f"{c} string" if i < len(columns) - 1 else f"{c} bigint" for i, c in enumerate(columns))
    return spark.createDataFrame(rows, schema)
