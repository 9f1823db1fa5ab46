"""Build parameters shared by every layer.

A run of the warehouse is a pure function of its input tables and of these
settings. ``as_of`` stands for "today" in the readiness facts and ``load_ts``
is stamped into ``dw_load_date``; both are explicit so that a rerun gives
identical tables. Jobs read them from the Spark conf (``erpmart.asOf``,
``erpmart.loadTs``) so that a scheduler passes them with ``--conf``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

AS_OF_CONF = "erpmart.asOf"
LOAD_TS_CONF = "erpmart.loadTs"

# Snapshot date used when a run does not name one (the examples and docs use it).
DEFAULT_AS_OF = dt.date(2026, 3, 14)
DEFAULT_LOAD_TS = dt.datetime(2026, 3, 14, 0, 0, 0, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class BuildSettings:
    """Parameters of one warehouse build.

    ``calendar_start``/``calendar_end`` bound ``dim_date`` (inclusive) and
    ``fiscal_start_month`` is the month in which a fiscal year begins.
    """

    as_of: dt.date = DEFAULT_AS_OF
    load_ts: dt.datetime = DEFAULT_LOAD_TS
    calendar_start: dt.date = dt.date(2020, 1, 1)
    calendar_end: dt.date = dt.date(2030, 12, 31)
    fiscal_start_month: int = 4

    @property
    def calendar_days(self) -> int:
        return (self.calendar_end - self.calendar_start).days + 1

    @classmethod
    def from_session(cls, spark: SparkSession) -> "BuildSettings":
        """Settings from ``erpmart.asOf`` (``yyyy-MM-dd``) and ``erpmart.loadTs`` (ISO-8601)."""
        as_of = spark.conf.get(AS_OF_CONF, None)
        load_ts = spark.conf.get(LOAD_TS_CONF, None)
        kwargs = {}
        if as_of:
            kwargs["as_of"] = dt.date.fromisoformat(as_of)
        if load_ts:
            ts = dt.datetime.fromisoformat(load_ts)
            kwargs["load_ts"] = ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
        return cls(**kwargs)
