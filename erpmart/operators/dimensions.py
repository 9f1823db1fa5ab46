"""Star-schema dimensions.

Each dimension carries its business key and a dense 1-based surrogate key in
binary order of that business key. Keys hold within one build; a rebuild
renumbers them. ``dim_date`` is generated from the calendar range in the
settings, so its size is known without scanning any data.

Reports that show no surrogate keys can do without numbering: with
``numbered=False`` the business key serves as the key, which sorts the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpmart.functions.dates import date_id, date_lit, timestamp_lit
from erpmart.operators.keys import with_dense_key
from erpmart.settings import BuildSettings

AUDIT = ("creation", "modified")


def dim_date(spark: SparkSession, settings: BuildSettings) -> DataFrame:
    """One row per calendar day of the configured range.

    ISO week numbers with calendar years, Sunday as day 0, weekend on days 0
    and 6, and a fiscal year named after the calendar year in which it starts.
    """
    d = F.col("full_date")
    month = F.month(d)
    dow = F.dayofweek(d) - 1
    days = spark.range(1).select(
        F.explode(F.sequence(date_lit(settings.calendar_start), date_lit(settings.calendar_end))).alias("full_date")
    )
    return days.select(
        date_id(d).alias("date_id"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        month.alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        dow.cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.isin(0, 6).alias("is_weekend"),
        F.when(month >= settings.fiscal_start_month, F.year(d))
        .otherwise(F.year(d) - 1)
        .cast("int")
        .alias("fiscal_year"),
    )


def calendar_date_id(col, settings: BuildSettings):
    """``dim_date.date_id`` of a date, NULL when the date is NULL or outside the calendar.

    Equivalent to a left join with :func:`dim_date` on ``full_date`` because
    that dimension holds exactly the days of the calendar range; computing it
    avoids a join on every fact row.
    """
    inside = col.between(date_lit(settings.calendar_start), date_lit(settings.calendar_end))
    return F.when(inside, date_id(col))


def _keyed(staged: DataFrame, key: str, business_key: str, settings: BuildSettings, numbered: bool) -> DataFrame:
    base = staged.drop(*AUDIT)
    keyed = with_dense_key(base, key, [business_key]) if numbered else base.select(F.col(business_key).alias(key), "*")
    return keyed.withColumn("dw_load_date", timestamp_lit(settings.load_ts))


def dim_customer(stg_customer: DataFrame, settings: BuildSettings, *, numbered: bool = True) -> DataFrame:
    """Staged customers numbered by ``customer_id``."""
    return _keyed(stg_customer, "customer_key", "customer_id", settings, numbered)


def dim_item(stg_item: DataFrame, settings: BuildSettings, *, numbered: bool = True) -> DataFrame:
    """All staged items numbered by ``item_id``."""
    return _keyed(stg_item, "item_key", "item_id", settings, numbered)


def dim_item_attribute(stg_item_variant_attribute: DataFrame, settings: BuildSettings) -> DataFrame:
    """Long-form attributes numbered by item, attribute and value (NULLs last); repeats kept."""
    order = [F.col(c).asc_nulls_last() for c in ("item_code", "attribute", "attribute_value")]
    return with_dense_key(stg_item_variant_attribute, "attribute_key", order).withColumn(
        "dw_load_date", timestamp_lit(settings.load_ts)
    )


def dim_warehouse(stg_warehouse: DataFrame, settings: BuildSettings, *, numbered: bool = True) -> DataFrame:
    """Leaf warehouses numbered by ``warehouse_id``."""
    return _keyed(stg_warehouse, "warehouse_key", "warehouse_id", settings, numbered)
