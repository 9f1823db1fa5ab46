"""Business measures as aggregate expressions.

Each measure is a Spark aggregate ``Column`` that works under any
``groupBy`` and filter, so slicing a measure by a dimension is an ordinary
aggregation. Sums of ``decimal(18,6)`` stay decimal (``decimal(28,6)``);
ratios are doubles; a division by zero or NULL gives NULL.

Invoice measures read ``fact_sales_invoice_line`` columns, order measures
``fact_sales_order_line`` columns and stock measures ``fact_stock_movement``
columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

c = F.col


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


# Invoice measures ------------------------------------------------------------
def revenue_sales() -> Column:
    """Signed amount of non-return lines; NULL when there is none."""
    return F.sum(F.when(~c("is_return"), c("signed_net_amount")))


def revenue_returns() -> Column:
    """Signed (negated) amount of return lines."""
    return F.sum(F.when(c("is_return"), c("signed_net_amount")))


def revenue_net() -> Column:
    """All signed amounts: sales plus returns."""
    return F.sum("signed_net_amount")


def qty_sold() -> Column:
    """Quantity of non-return lines."""
    return F.sum(F.when(~c("is_return"), c("qty")))


def invoiced_qty() -> Column:
    """All invoiced quantity, returns included with their stored sign."""
    return F.sum("qty")


def invoices() -> Column:
    """Distinct invoices, returns included."""
    return F.count_distinct("invoice_id")


def customers() -> Column:
    """Distinct customer keys, an unknown (NULL) customer counting as one more value."""
    unknown = F.max(F.when(c("customer_key").isNull(), 1))
    return F.count_distinct("customer_key") + F.coalesce(unknown, F.lit(0))


def active_customers() -> Column:
    """Same number as :func:`customers`."""
    return customers()


def aov() -> Column:
    """Average order value: sales revenue per distinct invoice (returns in the divisor)."""
    return _ratio(revenue_sales(), invoices())


def revenue_per_invoice() -> Column:
    return _ratio(revenue_net(), invoices())


def revenue_per_customer() -> Column:
    return _ratio(revenue_net(), customers())


def avg_transaction_value() -> Column:
    """Mean signed amount per invoice line."""
    return F.avg(c("signed_net_amount").cast("double"))


# Order measures --------------------------------------------------------------
def order_value() -> Column:
    return F.sum("net_amount")


def order_qty() -> Column:
    return F.sum("qty")


def orders() -> Column:
    return F.count_distinct("order_id")


def items_per_order() -> Column:
    """Order lines per distinct order."""
    return _ratio(F.count(F.lit(1)), orders())


def avg_unit_price() -> Column:
    """Unweighted mean of ``net_amount / qty``; lines with zero or NULL quantity left out."""
    return F.avg(F.try_divide(c("net_amount").cast("double"), c("qty").cast("double")))


# Stock measures --------------------------------------------------------------
# Above any decimal(18,6), so that dates decide before values do.
_DATE_STEP = 10**13


def _on_last_date(value: str) -> Column:
    """Largest ``value`` among the rows on the group's last (largest non-NULL) ``date_id``.

    Date and value are ordered as one decimal number. A struct would do too,
    but Spark can't keep one in a hash aggregate and would sort the rows first.
    """
    lowest = F.lit(-_DATE_STEP // 10)
    order = c("date_id").cast("decimal(8,0)") * F.lit(_DATE_STEP).cast("decimal(14,0)") + F.coalesce(value, lowest)
    return F.max_by(value, order)


def current_stock_qty() -> Column:
    return _on_last_date("qty_after_transaction")


def stock_value() -> Column:
    return _on_last_date("stock_value")


def inbound_qty() -> Column:
    return F.sum(F.when(c("movement_type") == "IN", c("actual_qty")))


def outbound_qty() -> Column:
    """Quantity of issues; negative."""
    return F.sum(F.when(c("movement_type") == "OUT", c("actual_qty")))


def stock_turnover() -> Column:
    """Outbound quantity over the mean balance per row, sign kept."""
    mean_balance = F.avg(c("qty_after_transaction").cast("double"))
    return F.try_divide(outbound_qty().cast("double"), F.when(mean_balance != 0, mean_balance))


def inventory_value_change() -> Column:
    return F.sum("stock_value_difference")


INVOICE_MEASURES = {
    "revenue_sales": revenue_sales,
    "revenue_returns": revenue_returns,
    "revenue_net": revenue_net,
    "qty_sold": qty_sold,
    "invoiced_qty": invoiced_qty,
    "invoices": invoices,
    "customers": customers,
    "active_customers": active_customers,
    "aov": aov,
    "revenue_per_invoice": revenue_per_invoice,
    "revenue_per_customer": revenue_per_customer,
    "avg_transaction_value": avg_transaction_value,
}
ORDER_MEASURES = {
    "order_value": order_value,
    "order_qty": order_qty,
    "orders": orders,
    "items_per_order": items_per_order,
    "avg_unit_price": avg_unit_price,
}
STOCK_MEASURES = {
    "current_stock_qty": current_stock_qty,
    "stock_value": stock_value,
    "inbound_qty": inbound_qty,
    "outbound_qty": outbound_qty,
    "stock_turnover": stock_turnover,
    "inventory_value_change": inventory_value_change,
}


def measure_columns(names: list[str]) -> list[Column]:
    """Aggregate columns for measure ``names``, each aliased to its name."""
    registry = {**INVOICE_MEASURES, **ORDER_MEASURES, **STOCK_MEASURES}
    return [registry[n]().alias(n) for n in names]
