"""Text forms of loosely typed stat values, and reading numbers back from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATIO_TYPES = ("fractionWithPercentage", "distanceWithPercentage")


def json_text(value: Column, written: Column) -> Column:
    """A JSON value read as variant, printed as the source wrote it; strings come back unquoted.

    ``written`` is the source text of numbers that a variant would print otherwise, else null.
    """
    return F.when(value.isNotNull() & ~F.is_variant_null(value), F.coalesce(written, value.cast("string")))


def truthy(value: Column) -> Column:
    """Python-style truthiness of a variant: null, false, 0 and empty text are false."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | F.is_variant_null(value), F.lit(False))
        .when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
        .when(kind == "STRING", F.length(F.try_variant_get(value, "$", "string")) > 0)
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(True))
        .otherwise(F.coalesce(F.try_variant_get(value, "$", "double") != 0, F.lit(True)))
    )


def stat_text(stat: Column) -> Column:
    """One stat ``{type, value, total, value_text, total_text}`` folded to text.

    Ratios print ``v/t (p%)`` with p to one decimal (``v/N/A`` when the total is
    missing or not positive); booleans print ``true`` or ``false`` by
    truthiness; anything else prints its JSON value.
    """
    value = stat["value"]
    total = stat["total"]
    value_text = json_text(value, stat["value_text"])
    v = F.try_variant_get(value, "$", "double")
    t = F.try_variant_get(total, "$", "double")
    has_value = value.isNotNull() & ~F.is_variant_null(value)
    pct = F.call_function("format_number", v / t * 100, F.lit("0.0"))
    ratio = (
        F.when(~has_value, F.lit(None).cast("string"))
        .when(t.isNotNull() & (t > 0), F.concat(value_text, F.lit("/"), json_text(total, stat["total_text"]), F.lit(" ("), pct, F.lit("%)")))
        .otherwise(F.concat(value_text, F.lit("/N/A")))
    )
    return (
        F.when(stat["type"].isin(*RATIO_TYPES), ratio)
        .when(stat["type"] == "boolean", F.when(truthy(value), "true").otherwise("false"))
        .otherwise(value_text)
    )


def text_flag(text: Column) -> Column:
    """Truthiness of a folded stat text: empty, false and zero read as false."""
    num = text.try_cast("double")
    return (
        F.when(text.isNull() | (text == "") | (F.lower(text) == "false"), F.lit(False))
        .when(num.isNotNull(), num != 0)
        .otherwise(F.lit(True))
    )


def text_count(text: Column) -> Column:
    """A count from folded stat text: truncated toward zero, 0 when missing or bad."""
    num = text.try_cast("double")
    ok = num.isNotNull() & ~F.isnan(num) & (F.abs(num) < 9.0e18)
    return F.coalesce(F.when(ok, num.cast("bigint")), F.lit(0).cast("bigint"))


def text_rating(text: Column) -> Column:
    """A rating from folded stat text: a finite number, else null."""
    num = text.try_cast("double")
    return F.when(num.isNotNull() & ~F.isnan(num) & (F.abs(num) != float("inf")), num)
