"""Date helpers shared by the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_id(col: Column) -> Column:
    """``yyyyMMdd`` integer of a date (NULL stays NULL), computed arithmetically."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` as an integer."""
    return F.datediff(later, earlier).cast("int")


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def timestamp_lit(value: dt.datetime) -> Column:
    """Timestamp literal with time zone, for ``dw_load_date``."""
    return F.lit(value).cast("timestamp")
