"""Number formatting and exact arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal(x: Column) -> Column:
    """Shortest text of a double that reads back the same, without an exponent."""
    text = x.cast("string")
    wide = F.regexp_replace(x.cast("decimal(38,12)").cast("string"), "0+$", "")
    wide = F.when(wide.endswith("."), F.concat(wide, F.lit("0"))).otherwise(wide)
    return F.when(text.contains("E"), wide).otherwise(text)


def percent_half_up(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 2 decimals, in exact integer arithmetic."""
    x = part.cast("long") * 20000 + whole.cast("long")
    y = whole.cast("long") * 2
    hundredths = ((x - x % y) / y).cast("long")
    return F.when(whole > 0, hundredths / F.lit(100.0))


def block_bucket(position: Column, width: int) -> Column:
    """Block number of a non-negative integer position for blocks of ``width``."""
    return F.floor(position / F.lit(width)).cast("long")
