"""erpmart: an ERP sales, inventory, manufacturing and procurement warehouse on Spark.

The library lands raw ERP tables, stages them, builds a star schema of
dimensions and transaction facts, builds readiness snapshot facts, checks them
and serves reports and measures. Every step is a DataFrame-to-DataFrame
function so that Catalyst plans the whole chain; I/O happens only at the edges
(``erpmart.sources`` and ``erpmart.plans.pipeline``).
"""

from erpmart.settings import BuildSettings

__all__ = ["BuildSettings"]
