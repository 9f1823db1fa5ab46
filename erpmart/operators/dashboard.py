"""Every measure by every dimension, item attributes included, from one pass over each fact.

A fact line belongs to one member of each dimension and to each value of its
item's attributes. The lines are spread over these members and aggregated once,
so another dimension adds groups, not another scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col
VALUE = "decimal(28,6)"


def item_labels(dim_item: DataFrame, dim_item_attribute: DataFrame) -> DataFrame:
    """Item group, brand and the distinct attribute values of each item, as members of ``attribute:<name>``."""
    member = F.struct(F.concat(F.lit("attribute:"), c("attribute")).alias("dimension"), c("attribute_value").alias("member"))
    values = dim_item_attribute.where("attribute IS NOT NULL").groupBy("item_code").agg(F.collect_set(member).alias("attributes"))
    return dim_item.select("item_key", "item_code", "item_group", "brand").join(values, "item_code", "left").drop("item_code")


def month_of(date_id: str) -> Column:
    """``YYYY-MM`` of a calendar date id, NULL without one."""
    digits = c(date_id).cast("string")
    return F.concat(digits.substr(1, 4), F.lit("-"), digits.substr(5, 2))


def with_labels(lines: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Add the other columns of ``dim`` by ``key``, NULL where it has no such row; they replace the lines' own."""
    labels = [name for name in dim.columns if name != key]
    return lines.drop(*labels).join(dim, key, "left")


def measures_by_dimension(
    lines: DataFrame,
    area: str,
    dimensions: Mapping[str, Column],
    sums: Mapping[str, Column],
    counted: tuple[str, str] | None = None,
) -> DataFrame:
    """One row for each dimension, member and measure of a fact: ``area, dimension, member, measure, value``.

    ``lines`` may have ``attributes``, a list of further (dimension, member)
    pairs; a line without any belongs to none. ``counted`` is a measure and the
    column whose distinct non-NULL values it counts. They are made distinct
    together with the sums, which also spreads a member that most lines share.
    """
    members = F.array(*[F.struct(F.lit(name).alias("dimension"), label.alias("member")) for name, label in dimensions.items()])
    if "attributes" in lines.columns:
        members = F.concat(members, F.coalesce("attributes", F.array().cast("array<struct<dimension:string,member:string>>")))
    keys = ["dimension", "member"]
    id_col = [c(counted[1]).alias("__id")] if counted else []
    spread = lines.select(*id_col, *[value.alias(name) for name, value in sums.items()], F.inline(members))
    totals = [F.sum(name).cast(VALUE).alias(name) for name in sums]
    if counted:
        spread = spread.groupBy(*keys, "__id").agg(*totals)
        totals.append(F.count("__id").cast(VALUE).alias(counted[0]))
    grouped = spread.groupBy(*keys).agg(*totals)
    names = [*sums, *([counted[0]] if counted else [])]
    values = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), c(name).alias("value")) for name in names]))
    return grouped.select(F.lit(area).alias("area"), *keys, values)


def dashboard_measures(
    invoice_lines: DataFrame,
    order_lines: DataFrame,
    movements: DataFrame,
    dim_customer: DataFrame,
    dim_item: DataFrame,
    dim_item_attribute: DataFrame,
    dim_warehouse: DataFrame,
) -> DataFrame:
    """Sales, order and stock measures by customer, item, warehouse, month and item attribute.

    Lines without a matching dimension row, or whose row has no label, form one
    NULL member, so a measure has the same total under every dimension but the
    attributes.
    """
    items = item_labels(dim_item, dim_item_attribute)
    customers = dim_customer.select("customer_key", "customer_group", "territory")
    warehouses = dim_warehouse.select("warehouse_key", "warehouse_name")
    stock_labels = {name: c(name) for name in ("item_group", "brand", "warehouse_name")}
    labels = {"customer_group": c("customer_group"), "territory": c("territory"), **stock_labels}

    def labelled(lines: DataFrame, *dims: tuple[DataFrame, str]) -> DataFrame:
        for dim, key in ((items, "item_key"), (warehouses, "warehouse_key"), *dims):
            lines = with_labels(lines, dim, key)
        return lines

    sales = measures_by_dimension(
        labelled(invoice_lines, (customers, "customer_key")),
        "sales",
        {**labels, "month": month_of("invoice_date_id")},
        {"revenue_net": c("signed_net_amount"), "qty_sold": F.when(~c("is_return"), c("qty"))},
        ("invoices", "invoice_id"),
    )
    orders = measures_by_dimension(
        labelled(order_lines, (customers, "customer_key")),
        "orders",
        {**labels, "month": month_of("order_date_id")},
        {"order_value": c("net_amount"), "order_qty": c("qty")},
        ("orders", "order_id"),
    )
    stock = measures_by_dimension(
        labelled(movements),
        "stock",
        {**stock_labels, "month": month_of("date_id")},
        {
            "inbound_qty": F.when(c("movement_type") == "IN", c("actual_qty")),
            "outbound_qty": F.when(c("movement_type") == "OUT", c("actual_qty")),
            "inventory_value_change": c("stock_value_difference"),
        },
    )
    return sales.unionByName(orders).unionByName(stock)
