"""Data-quality checks over the staged and mart tables.

Checks return rows and never raise: a verdict is data that a job stores and
a person reads. Each check is one aggregation per table (one scan, partial
aggregation before any shuffle); the results are unioned into one frame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

c = F.col

PASS, FAIL, WARNING = "PASS", "FAIL", "WARNING"


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def row_count(df: DataFrame) -> DataFrame:
    """One-row frame with column ``row_count`` (bigint)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def layer_row_counts(entries: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """One row per ``(layer, entity, table)`` entry: ``layer, entity, row_count``."""
    frames = [
        row_count(df).select(F.lit(layer).alias("layer"), F.lit(entity).alias("entity"), "row_count")
        for layer, entity, df in entries
    ]
    return _union(frames)


def staging_nonempty(stg_sales_invoice: DataFrame, stg_sales_order: DataFrame) -> DataFrame:
    """PASS when staged invoices and staged orders each have at least one row."""
    frames = [
        row_count(df).select(
            F.lit(name).alias("check_name"),
            c("row_count").alias("count"),
            F.when(c("row_count") > 0, PASS).otherwise(FAIL).alias("status"),
        )
        for name, df in (
            ("Sales Invoices - Submitted Check", stg_sales_invoice),
            ("Sales Orders - Submitted Check", stg_sales_order),
        )
    ]
    return _union(frames)


def _listed(spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence[str]]) -> DataFrame:
    """A small table of texts, one row for each check, so that a check without findings has a row too."""
    structs = [F.struct(*[F.lit(v).alias(name) for name, v in zip(columns, row, strict=True)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def key_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values of several columns, as ``key_column`` and ``value``, from one pass over ``df``."""
    pairs = [F.struct(F.lit(name).alias("key_column"), c(name).cast("string").alias("value")) for name in columns]
    return df.select(F.inline(F.array(*pairs))).where("value IS NOT NULL").distinct()


def fk_cardinality(
    fact_sales_invoice_line: DataFrame, dim_customer: DataFrame, dim_item: DataFrame, dim_warehouse: DataFrame
) -> DataFrame:
    """Distinct keys used by invoice lines against dimension sizes (counts only; orphans can pass)."""
    dims = {"customer_key": ("Customer", dim_customer), "item_key": ("Item", dim_item), "warehouse_key": ("Warehouse", dim_warehouse)}
    used = key_values(fact_sales_invoice_line, list(dims)).groupBy("key_column").agg(F.count(F.lit(1)).alias("n"))
    sizes = _union(
        [
            row_count(dim).select(
                F.lit(key).alias("key_column"), F.lit(f"Fact_Sales_Invoice - {label} FK Integrity").alias("check_name"), "row_count"
            )
            for key, (label, dim) in dims.items()
        ]
    )
    keys = F.coalesce("n", F.lit(0))
    return sizes.join(used, "key_column", "left").select(
        "check_name",
        keys.alias("fk_count"),
        c("row_count").alias("dim_count"),
        F.when(keys <= c("row_count"), PASS).otherwise(FAIL).alias("status"),
    )


def orphan_keys(checks: Sequence[tuple[str, str, DataFrame, DataFrame, str]]) -> DataFrame:
    """Distinct non-NULL fact keys that no dimension row has, one row per ``(fact_table, key_column, fact, dim, dim_key)``.

    Each fact is read once for all its keys. Key columns of one name refer to
    the same dimension in every fact.
    """
    facts, known = {}, {}
    for table, key, fact, dim, dim_key in checks:
        facts.setdefault(table, (fact, []))[1].append(key)
        known[key] = dim.select(F.lit(key).alias("key_column"), c(dim_key).cast("string").alias("value"))
    used = _union([key_values(fact, keys).withColumn("fact_table", F.lit(table)) for table, (fact, keys) in facts.items()])
    orphans = used.join(_union(list(known.values())), ["key_column", "value"], "left_anti")
    counts = orphans.groupBy("fact_table", "key_column").agg(F.count(F.lit(1)).alias("n"))
    names = ["fact_table", "key_column"]
    listed = _listed(used.sparkSession, names, [check[:2] for check in checks])
    return listed.join(counts, names, "left").select(*names, F.coalesce("n", F.lit(0)).alias("orphan_count"))


def key_uniqueness(checks: Sequence[tuple[str, Sequence[str], DataFrame]]) -> DataFrame:
    """Duplicate and NULL counts of declared keys, one row per ``(table_name, keys, frame)``.

    Each table is read once for all its keys.
    """
    tables: dict[str, tuple[DataFrame, list]] = {}
    for table, keys, df in checks:
        tables.setdefault(table, (df, []))[1].append(keys)
    names = ["table_name", "key_columns"]

    def groups(table: str, df: DataFrame, declared: list) -> DataFrame:
        values = [
            F.struct(F.lit(",".join(keys)).alias("key_columns"), F.array(*[c(k).cast("string") for k in keys]).alias("key"))
            for keys in declared
        ]
        rows = df.select(F.lit(table).alias("table_name"), F.inline(F.array(*values)))
        return rows.groupBy(*names, "key").agg(F.count(F.lit(1)).alias("n"))

    incomplete = F.exists("key", lambda k: k.isNull())
    counts = _union([groups(table, *found) for table, found in tables.items()]).groupBy(*names).agg(
        F.sum(F.when(incomplete, c("n")).otherwise(0)).alias("nulls"), F.sum(F.when(incomplete, 0).otherwise(c("n") - 1)).alias("repeats")
    )
    spark = counts.sparkSession
    listed = _listed(spark, names, [(table, ",".join(keys)) for table, keys, _ in checks])
    out = listed.join(counts, names, "left").select(
        *names, F.coalesce("nulls", F.lit(0)).alias("null_keys"), F.coalesce("repeats", F.lit(0)).alias("duplicate_keys")
    )
    return out.withColumn("status", F.when((c("null_keys") == 0) & (c("duplicate_keys") == 0), PASS).otherwise(FAIL))


def load_freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Latest ``dw_load_date`` per mart table; NULL for an empty table."""
    frames = [
        df.agg(F.max("dw_load_date").alias("last_load")).select(F.lit(name).alias("table_name"), "last_load")
        for name, df in tables.items()
    ]
    return _union(frames)


def label_lookup(df: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, label: str, alias: str) -> DataFrame:
    """Left-join ``dim.label`` (as ``alias``) onto ``df`` by ``df.fact_key = dim.dim_key``; NULL when unmatched."""
    side = dim.select(c(dim_key).alias("__lk"), c(label).alias(alias))
    return df.join(side, c(fact_key) == c("__lk"), "left").drop("__lk")


def first_facts(lines: DataFrame, id_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ids and the ``fact_key`` they have in the mart.

    Fact keys follow the line ids, so the rest of the fact needs no numbers.
    """
    order = F.coalesce(id_col, F.lit(""))
    first = lines.orderBy(order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(order)).cast("long").alias("fact_key"), "*")


def sample_invoice_facts(
    invoice_lines: DataFrame,
    dim_customer: DataFrame,
    dim_item: DataFrame,
    dim_warehouse: DataFrame,
    dim_date: DataFrame,
    n: int = 10,
) -> DataFrame:
    """The ``n`` invoice lines with the smallest ``fact_key``, labelled from the dimensions."""
    df = first_facts(invoice_lines, "item_id", n)
    df = label_lookup(df, dim_customer, "customer_key", "customer_key", "customer_name", "customer_name")
    df = label_lookup(df, dim_item, "item_key", "item_key", "item_name", "item_name")
    df = label_lookup(df, dim_warehouse, "warehouse_key", "warehouse_key", "warehouse_name", "warehouse_name")
    df = label_lookup(df, dim_date, "invoice_date_id", "date_id", "full_date", "full_date")
    return df.select(
        "fact_key", "invoice_id", "customer_name", "item_name", "warehouse_name", "full_date", "qty", "net_amount", "is_return"
    ).orderBy("fact_key")


def sample_stock_facts(
    movements: DataFrame, dim_item: DataFrame, dim_warehouse: DataFrame, dim_date: DataFrame, n: int = 10
) -> DataFrame:
    """The ``n`` stock movements with the smallest ``fact_key``, labelled."""
    df = first_facts(movements, "entry_id", n)
    df = label_lookup(df, dim_item, "item_key", "item_key", "item_name", "item_name")
    df = label_lookup(df, dim_warehouse, "warehouse_key", "warehouse_key", "warehouse_name", "warehouse_name")
    df = label_lookup(df, dim_date, "date_id", "date_id", "full_date", "full_date")
    return df.select(
        "fact_key",
        "entry_id",
        "item_name",
        "warehouse_name",
        "full_date",
        "movement_type",
        "actual_qty",
        "valuation_rate",
        "stock_value_difference",
    ).orderBy("fact_key")


READINESS_MINIMUMS = (
    ("fact_material_shortage", 1),
    ("fact_sales_order_readiness", 1),
    ("fact_item_master_readiness", 1),
    ("fact_work_order_readiness", 0),
    ("fact_purchase_readiness", 0),
)


def readiness_row_counts(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of the five readiness facts against their minimums."""
    frames = [
        row_count(facts[name]).select(
            F.lit(f"{name} row count").alias("check_name"),
            F.lit(f"mart.{name}").alias("table_name"),
            F.lit(minimum).cast("int").alias("expected_min"),
            c("row_count").alias("actual_count"),
            F.when(c("row_count") >= minimum, PASS).otherwise(FAIL).alias("status"),
        )
        for name, minimum in READINESS_MINIMUMS
    ]
    return _union(frames)


def _checks(df: DataFrame, table: str, checks: Sequence[tuple[str, Column, bool]]) -> DataFrame:
    """Count offending rows of several checks in one aggregation, then one row per check.

    Each check is ``(name, offending-row condition, is_orphan_check)``; an
    orphan check reports WARNING instead of FAIL.
    """
    counts = df.agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias(f"c{i}") for i, (_, cond, _) in enumerate(checks)]
    )
    rows = [
        F.struct(
            F.lit(f"{table}.{name}").alias("check_name"),
            c(f"c{i}").alias("issue_count"),
            F.when(c(f"c{i}") == 0, PASS).otherwise(WARNING if orphan else FAIL).alias("status"),
        )
        for i, (name, _, orphan) in enumerate(checks)
    ]
    # One aggregation, unpivoted into one row per check.
    return counts.select(F.inline(F.array(*rows)))


def _mismatch(flag: Column, derived: Column) -> Column:
    """Flag disagrees with the condition it should mirror; a NULL comparison is no mismatch."""
    return flag != derived


def check_material_shortage(fact: DataFrame) -> DataFrame:
    return _checks(
        fact,
        "fact_material_shortage",
        [
            ("null_item_code", c("item_code").isNull(), False),
            ("orphan_item", (c("item_key") == -1) & c("item_code").isNotNull(), True),
            ("shortfall_mismatch", _mismatch(c("is_shortfall"), c("current_qty") <= 0), False),
        ],
    )


def check_sales_order_readiness(fact: DataFrame) -> DataFrame:
    return _checks(
        fact,
        "fact_sales_order_readiness",
        [
            ("null_order_id", c("order_id").isNull(), False),
            ("orphan_customer", (c("customer_key") == -1) & c("customer").isNotNull(), True),
            ("overdue_mismatch", _mismatch(c("is_overdue"), c("days_past_due") > 0), False),
        ],
    )


def check_item_master_readiness(fact: DataFrame) -> DataFrame:
    scores = ["sales_readiness_score", "stock_readiness_score", "purchase_readiness_score"]
    out_of_range = F.lit(False)
    for s in scores:
        out_of_range = out_of_range | F.coalesce((c(s) < 0) | (c(s) > 100), F.lit(False))
    return _checks(
        fact,
        "fact_item_master_readiness",
        [
            ("null_item_code", c("item_code").isNull(), False),
            (
                "invalid_status",
                F.coalesce(~c("readiness_status").isin("COMPLETE", "INCOMPLETE"), F.lit(True)),
                False,
            ),
            ("score_out_of_range", out_of_range, False),
        ],
    )


def check_work_order_readiness(fact: DataFrame) -> DataFrame:
    return _checks(
        fact,
        "fact_work_order_readiness",
        [
            ("null_work_order_id", c("work_order_id").isNull(), False),
            ("orphan_item", (c("item_key") == -1) & c("item_code").isNotNull(), True),
            ("overdue_mismatch", _mismatch(c("is_overdue"), c("days_overdue") > 0), False),
        ],
    )


FULFILLMENT_STATUSES = ("RECEIVED", "OVERDUE", "PARTIALLY_RECEIVED", "PENDING_RECEIPT", "UNKNOWN")


def check_purchase_readiness(fact: DataFrame) -> DataFrame:
    return _checks(
        fact,
        "fact_purchase_readiness",
        [
            ("null_po_id", c("po_id").isNull(), False),
            ("orphan_item", (c("item_key") == -1) & c("item_code").isNotNull(), True),
            (
                "invalid_fulfillment_status",
                F.coalesce(~c("fulfillment_status").isin(*FULFILLMENT_STATUSES), F.lit(True)),
                False,
            ),
            ("overdue_mismatch", _mismatch(c("is_overdue"), c("days_pending") > 0), False),
        ],
    )


def readiness_checks(facts: Mapping[str, DataFrame]) -> DataFrame:
    """The sixteen consistency checks of the five readiness facts, one verdict row each."""
    return _union(
        [
            check_material_shortage(facts["fact_material_shortage"]),
            check_sales_order_readiness(facts["fact_sales_order_readiness"]),
            check_item_master_readiness(facts["fact_item_master_readiness"]),
            check_work_order_readiness(facts["fact_work_order_readiness"]),
            check_purchase_readiness(facts["fact_purchase_readiness"]),
        ]
    )
