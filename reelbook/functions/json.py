"""JSON checks on text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and surrounding white space."""
    return F.ltrim(F.rtrim(line, F.lit(WHITE_SPACE)), F.lit(WHITE_SPACE + "\ufeff"))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (``{}`` included) and nothing else.

    The parser stops after the first value, so further text shows only when the
    whole text must be the single item of an array.
    """
    return (F.json_object_keys(text).isNotNull()
            & F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False)))


def has_json_key(text: Column, key: str) -> Column:
    """True when the JSON object text has ``key`` at its top level, even with a null value."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), key), F.lit(False))
