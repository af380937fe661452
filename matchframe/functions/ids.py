"""Integer id rules for loosely typed payload fields.

Two rules exist because the source is inconsistent about how ids are typed:

* ``strict_id`` (catalogs, fixtures, listings): a JSON integer or digit text with
  optional outer white space. Floats such as ``47.0`` and text such as ``3.7``
  are refused. The field must have been read as ``string``, which keeps the
  token as written.
* ``loose_id`` (match snapshots): numbers are truncated toward zero, numeric
  text is trimmed, other text is refused. The field must have been read as
  ``variant``, which keeps the JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_id(text: Column) -> Column:
    """Integer from a field read as string; null unless it is whole digits."""
    digits = F.regexp_extract(text, r"^\s*(\d+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def loose_id(value: Column) -> Column:
    """Integer from a field read as variant: numbers truncate, digit text trims."""
    kind = F.schema_of_variant(value)
    return F.when(kind != "BOOLEAN", F.try_variant_get(value, "$", "bigint"))


def variant_flag(value: Column) -> Column:
    """A JSON boolean (or boolean-like text) read as variant; false when missing."""
    return F.coalesce(F.try_variant_get(value, "$", "boolean"), F.lit(False))
