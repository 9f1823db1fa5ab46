"""Reading ERP flags.

ERP flags arrive as integers, as text (``Yes``/``No``, ``1``/``0``,
``true``/``false``) or NULL, depending on the table and its age.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as true / false by :func:`text_flag` (compared lower-cased, spaces trimmed).
TRUE_WORDS = ("1", "yes", "true")
FALSE_WORDS = ("0", "no", "false")


def is_one(col: Column) -> Column:
    """``col = 1`` with NULL kept as NULL (a nullable boolean flag)."""
    return col == F.lit(1)


def is_one_or_false(col: Column) -> Column:
    """``col = 1``, NULL read as false."""
    return F.coalesce(col == F.lit(1), F.lit(False))


def text_flag(col: Column) -> Column:
    """Text flag as boolean: ``1/yes/true`` true, ``0/no/false`` false, anything else NULL."""
    norm = F.lower(F.trim(col.cast("string")))
    return F.when(norm.isin(*TRUE_WORDS), F.lit(True)).when(norm.isin(*FALSE_WORDS), F.lit(False))


def is_not_cancelled(col: Column) -> Column:
    """True for a ledger row to keep: the cancel flag is set and does not read as ``yes``/``1``.

    A NULL flag is treated as unknown and dropped, so the result is never NULL.
    """
    norm = F.lower(F.trim(col))
    return F.coalesce(~norm.isin("yes", "1"), F.lit(False))


def is_present(col: Column) -> Column:
    """Text is present: not NULL and not the empty string (no trimming)."""
    return F.coalesce(col != F.lit(""), F.lit(False))
