"""User and cell identifiers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import BinaryType, DataType


def user_hex(col: Column | str, dtype: DataType) -> Column:
    """Binary ids become lower-case hex text, two digits per byte.

    Empty bytes give the empty string and NULL stays NULL. Ids that are
    already text pass through unchanged, case included, so that ids from
    different feeds compare as exact text.
    """
    col = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, BinaryType):
        return F.lower(F.hex(col))
    return col.cast("string")


def cell_text(col: Column | str) -> Column:
    """Cell ids as exact text; integer ids become their decimal digits."""
    col = F.col(col) if isinstance(col, str) else col
    return col.cast("string")
