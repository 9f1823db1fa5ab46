"""Lazy access to every table of one warehouse build.

:class:`Warehouse` reads the raw ERP tables from a source (a folder of
Parquet exports, or frames supplied directly) and exposes each staged, mart
and readiness table as a property that is planned once and then reused, so a
report that needs a fact and two dimensions plans each of them one time.
Nothing is computed until an action runs, except surrogate keys, which are
materialised when they are first numbered.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from erpmart.operators import dimensions as dims
from erpmart.operators import facts
from erpmart.operators import readiness as ready
from erpmart.operators import staging as stg
from erpmart.settings import BuildSettings
from erpmart.sources.raw import conform_raw, read_raw


class Warehouse:
    """All layers over one set of raw tables.

    ``raw_reader(table)`` returns the raw frame of a table; by default the
    Parquet export ``<source_dir>/<table>.parquet`` is read and conformed.
    With ``numbered=False`` customers, items and warehouses keep their business
    ids as keys, for reports that show no surrogate keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None = None,
        settings: BuildSettings | None = None,
        *,
        raw_frames: Mapping[str, DataFrame] | None = None,
        raw_reader: Callable[[str], DataFrame] | None = None,
        numbered: bool = True,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.settings = settings or BuildSettings.from_session(spark)
        self._frames = dict(raw_frames or {})
        self._reader = raw_reader
        self.numbered = numbered
        self._raw_cache: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw_cache:
            if table in self._frames:
                self._raw_cache[table] = conform_raw(self._frames[table], table)
            elif self._reader is not None:
                self._raw_cache[table] = self._reader(table)
            elif self.source_dir is not None:
                self._raw_cache[table] = read_raw(self.spark, self.source_dir, table)
            else:
                raise KeyError(f"no source for raw table {table!r}")
        return self._raw_cache[table]

    # Staging -------------------------------------------------------------
    @cached_property
    def stg_customer(self) -> DataFrame:
        return stg.stg_customer(self.raw("customer_master"))

    @cached_property
    def stg_item(self) -> DataFrame:
        return stg.stg_item(self.raw("item"))

    @cached_property
    def stg_warehouse(self) -> DataFrame:
        return stg.stg_warehouse(self.raw("warehouse"))

    @cached_property
    def stg_sales_order(self) -> DataFrame:
        return stg.stg_sales_order(self.raw("sales_order"), self.stg_customer)

    @cached_property
    def stg_sales_order_item(self) -> DataFrame:
        return stg.stg_sales_order_item(self.raw("sales_order_item"), self.stg_sales_order)

    @cached_property
    def stg_sales_invoice(self) -> DataFrame:
        return stg.stg_sales_invoice(self.raw("sales_invoice"))

    @cached_property
    def stg_sales_invoice_item(self) -> DataFrame:
        return stg.stg_sales_invoice_item(self.raw("sales_invoice_item"), self.stg_sales_invoice)

    @cached_property
    def stg_stock_ledger(self) -> DataFrame:
        return stg.stg_stock_ledger(self.raw("stock_ledger_entry"))

    @cached_property
    def stg_item_variant_attribute(self) -> DataFrame:
        return stg.stg_item_variant_attribute(self.raw("item"))

    @cached_property
    def stg_bom(self) -> DataFrame:
        return stg.stg_bom(self.raw("bom"))

    @cached_property
    def stg_work_order(self) -> DataFrame:
        return stg.stg_work_order(self.raw("work_order"))

    @cached_property
    def stg_work_order_item(self) -> DataFrame:
        return stg.stg_work_order_item(self.raw("work_order"))

    @cached_property
    def stg_job_card(self) -> DataFrame:
        return stg.stg_job_card(self.raw("job_card"))

    @cached_property
    def stg_purchase_order(self) -> DataFrame:
        return stg.stg_purchase_order(self.raw("purchase_order"))

    @cached_property
    def stg_purchase_order_item(self) -> DataFrame:
        return stg.stg_purchase_order_item(self.raw("purchase_order"))

    # Dimensions ----------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark, self.settings)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dim_customer(self.stg_customer, self.settings, numbered=self.numbered)

    @cached_property
    def dim_item(self) -> DataFrame:
        return dims.dim_item(self.stg_item, self.settings, numbered=self.numbered)

    @cached_property
    def dim_item_attribute(self) -> DataFrame:
        return dims.dim_item_attribute(self.stg_item_variant_attribute, self.settings)

    @cached_property
    def dim_warehouse(self) -> DataFrame:
        return dims.dim_warehouse(self.stg_warehouse, self.settings, numbered=self.numbered)

    # Transaction facts ---------------------------------------------------
    def _dimensions(self, used: Sequence[str]) -> list[DataFrame | None]:
        return [getattr(self, f"dim_{name}") if name in used else None for name in ("customer", "item", "warehouse")]

    def order_lines(self, *used: str, keyed: bool = False) -> DataFrame:
        """``fact_sales_order_line`` with the keys of the dimensions ``used`` only, and no ``fact_key`` unless ``keyed``."""
        lines, orders = self.stg_sales_order_item, self.stg_sales_order
        return facts.fact_sales_order_line(lines, orders, *self._dimensions(used), self.settings, keyed=keyed)

    def invoice_lines(self, *used: str, keyed: bool = False) -> DataFrame:
        """``fact_sales_invoice_line`` with the keys of the dimensions ``used`` only, and no ``fact_key`` unless ``keyed``."""
        lines, invoices = self.stg_sales_invoice_item, self.stg_sales_invoice
        return facts.fact_sales_invoice_line(lines, invoices, *self._dimensions(used), self.settings, keyed=keyed)

    def movements(self, *columns: str) -> DataFrame:
        """These ``columns`` of ``fact_stock_movement``, read from no more of the ledger than they need."""
        ledger = self.__dict__.get("stg_stock_ledger")
        if ledger is None:
            ledger = stg.stg_stock_ledger(self.raw("stock_ledger_entry"), facts.movement_sources(columns))
        _, item, warehouse = self._dimensions([name.removesuffix("_key") for name in columns])
        return facts.fact_stock_movement(ledger, item, warehouse, self.settings, keyed=False, only=columns)

    @cached_property
    def fact_sales_order_line(self) -> DataFrame:
        return self.order_lines("customer", "item", "warehouse", keyed=True)

    @cached_property
    def sales_order_lines(self) -> DataFrame:
        """``fact_sales_order_line`` without ``fact_key`` (no range shuffle)."""
        return self.order_lines("customer", "item", "warehouse")

    @cached_property
    def fact_sales_invoice_line(self) -> DataFrame:
        return self.invoice_lines("customer", "item", "warehouse", keyed=True)

    @cached_property
    def sales_invoice_lines(self) -> DataFrame:
        """``fact_sales_invoice_line`` without ``fact_key``."""
        return self.invoice_lines("customer", "item", "warehouse")

    @cached_property
    def fact_stock_movement(self) -> DataFrame:
        return facts.fact_stock_movement(self.stg_stock_ledger, self.dim_item, self.dim_warehouse, self.settings)

    @cached_property
    def stock_movements(self) -> DataFrame:
        """``fact_stock_movement`` without ``fact_key``."""
        return facts.fact_stock_movement(self.stg_stock_ledger, self.dim_item, self.dim_warehouse, self.settings, keyed=False)

    # Readiness facts -----------------------------------------------------
    @cached_property
    def fact_material_shortage(self) -> DataFrame:
        return ready.fact_material_shortage(self.stg_stock_ledger, self.dim_item, self.dim_warehouse, self.settings)

    @cached_property
    def fact_sales_order_readiness(self) -> DataFrame:
        return ready.fact_sales_order_readiness(
            self.stg_sales_order, self.stg_sales_order_item, self.dim_customer, self.settings
        )

    @cached_property
    def fact_item_master_readiness(self) -> DataFrame:
        return ready.fact_item_master_readiness(
            self.stg_item, self.dim_item, self.stg_sales_order_item, self.stg_bom, self.settings
        )

    @cached_property
    def fact_work_order_readiness(self) -> DataFrame:
        return ready.fact_work_order_readiness(
            self.stg_work_order, self.stg_work_order_item, self.stg_job_card, self.dim_item, self.settings
        )

    @cached_property
    def fact_purchase_readiness(self) -> DataFrame:
        return ready.fact_purchase_readiness(
            self.stg_purchase_order_item, self.stg_purchase_order, self.dim_item, self.dim_warehouse, self.settings
        )
