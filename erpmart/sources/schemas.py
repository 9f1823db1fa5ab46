"""Declared schemas of the raw ERP tables.

Each table lists the columns the staging layer reads, with their types.
A source missing one of them is rejected before anything is written; extra
source columns pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)
STR = T.StringType()
INT = T.IntegerType()
DATE = T.DateType()
TS = T.TimestampNTZType()


def _fields(spec: str) -> list[T.StructField]:
    """Parse ``"name:type, ..."`` with the short type names used below."""
    kinds = {"s": STR, "i": INT, "d": DATE, "t": TS, "m": MONEY}
    out = []
    for part in spec.split(","):
        name, kind = part.strip().split(":")
        out.append(T.StructField(name, kinds[kind], True))
    return out


AUDIT = "creation:t, modified:t"

ATTRIBUTE_ENTRY = T.StructType(
    _fields("name:s, idx:i, attribute:s, attribute_value:s")
    + [T.StructField("numeric_values", INT, True)]
    + _fields("from_range:m, to_range:m, increment:m")
)
REQUIRED_ITEM_ENTRY = T.StructType(
    _fields("name:s, idx:i, item_code:s, item_name:s, required_qty:m, consumed_qty:m")
)
PURCHASE_LINE_ENTRY = T.StructType(
    _fields(
        "name:s, idx:i, item_code:s, item_name:s, qty:m, received_qty:m, billed_qty:m, "
        "rate:m, base_rate:m, base_amount:m, warehouse:s, schedule_date:d"
    )
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "warehouse": T.StructType(
        _fields(f"name:s, warehouse_name:s, parent_warehouse:s, company:s, is_group:i, city:s, state:s, {AUDIT}")
    ),
    "customer_master": T.StructType(
        _fields(
            "name:s, customer_name:s, customer_type:s, customer_group:s, territory:s, disabled:i, "
            f"is_internal_customer:i, email_id:s, mobile_no:s, credit_limit:m, market_segment:s, industry:s, {AUDIT}"
        )
    ),
    "item": T.StructType(
        _fields(
            "name:s, item_code:s, item_name:s, item_group:s, brand:s, is_stock_item:i, is_sales_item:i, "
            "is_purchase_item:i, valuation_method:s, weight_per_unit:m, weight_uom:s, stock_uom:s, "
            "purchase_uom:s, variant_of:s"
        )
        + [T.StructField("attributes", T.ArrayType(ATTRIBUTE_ENTRY, True), True)]
        + _fields(AUDIT)
    ),
    "sales_order": T.StructType(
        _fields(
            "name:s, docstatus:i, customer:s, customer_name:s, transaction_date:d, order_date:d, "
            "delivery_date:d, base_net_total:m, base_grand_total:m, base_total_taxes_and_charges:m, "
            f"total_qty:m, currency:s, status:s, company:s, territory:s, project:s, {AUDIT}"
        )
    ),
    "sales_order_item": T.StructType(
        _fields(
            "name:s, parent:s, item_code:s, item_name:s, item_group:s, qty:m, rate:m, base_rate:m, "
            "base_net_amount:m, base_amount:m, warehouse:s, uom:s, discount_percentage:m, brand:s, delivery_date:d"
        )
    ),
    "sales_invoice": T.StructType(
        _fields(
            "name:s, docstatus:i, customer:s, customer_name:s, customer_group:s, posting_date:d, due_date:d, "
            "po_date:d, po_no:s, base_net_total:m, base_grand_total:m, base_total_taxes_and_charges:m, "
            "total_qty:m, currency:s, is_return:i, return_against:s, company:s, territory:s, cost_center:s, "
            f"project:s, {AUDIT}"
        )
    ),
    "sales_invoice_item": T.StructType(
        _fields(
            "name:s, parent:s, item_code:s, item_name:s, item_group:s, qty:m, rate:m, base_rate:m, "
            "base_net_amount:m, base_amount:m, warehouse:s, uom:s, discount_percentage:m, brand:s, "
            "cost_center:s, so_detail:s, delivery_note:s"
        )
    ),
    "stock_ledger_entry": T.StructType(
        _fields(
            "name:s, posting_date:d, posting_time:s, voucher_type:s, voucher_no:s, item_code:s, warehouse:s, "
            "actual_qty:m, qty_after_transaction:m, incoming_rate:m, outgoing_rate:m, valuation_rate:m, "
            "stock_value:m, stock_value_difference:m, batch_no:s, project:s, company:s, is_cancelled:s, "
            f"fiscal_year:s, {AUDIT}"
        )
    ),
    "bom": T.StructType(
        _fields(f"name:s, docstatus:i, item:s, is_active:s, is_default:s, quantity:m, company:s, {AUDIT}")
    ),
    "work_order": T.StructType(
        _fields(
            "name:s, docstatus:i, production_item:s, bom_no:s, qty:m, produced_qty:m, status:s, "
            "planned_start_date:t, planned_end_date:t, actual_start_date:t, actual_end_date:t, company:s"
        )
        + [T.StructField("required_items", T.ArrayType(REQUIRED_ITEM_ENTRY, True), True)]
        + _fields(AUDIT)
    ),
    "job_card": T.StructType(
        _fields(f"name:s, docstatus:i, work_order:s, operation:s, workstation:s, status:s, {AUDIT}")
    ),
    "purchase_order": T.StructType(
        _fields(
            "name:s, docstatus:i, supplier:s, transaction_date:d, schedule_date:d, base_grand_total:m, "
            "status:s, company:s"
        )
        + [T.StructField("items", T.ArrayType(PURCHASE_LINE_ENTRY, True), True)]
        + _fields(AUDIT)
    ),
    "material_request": T.StructType(
        _fields(f"name:s, docstatus:i, material_request_type:s, transaction_date:d, schedule_date:d, status:s, company:s, {AUDIT}")
    ),
    "material_request_item": T.StructType(
        _fields("name:s, parent:s, idx:i, item_code:s, item_name:s, qty:m, ordered_qty:m, warehouse:s")
    ),
}

# Loaded by a job of their own, not by the nightly refresh.
REQUEST_TABLES = ("material_request", "material_request_item")

RAW_TABLES: tuple[str, ...] = tuple(t for t in RAW_SCHEMAS if t not in REQUEST_TABLES)
