"""Typed access to JSON text through Spark's variant type.

``from_json`` would coerce a number into a string field; reading through a
variant lets the jobs tell a string ``"5"`` from the number ``5``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Where a text could close the list it is wrapped in and go on behind it.
MAY_LEAVE_LIST = r"\}[ \t\r\n]*\]"


def with_parsed(rows: DataFrame, text: Column, name: str = "_json") -> DataFrame:
    """Add column ``name``, the text parsed once as a variant (NULL if not JSON).

    The parse sits in a one-element ``explode``, a generator that Spark does
    not push filters through.  A filter on a field read from the variant then
    reads this column instead of parsing the text again, which a plain
    projection would let the optimizer do for every reference.

    Spark's parser stops at the end of the first value and ignores what
    follows.  The text is therefore parsed as the only item of a list, and
    once more as a field of an object where it could leave that list.
    Repeated names in an object are accepted when the session allows them,
    see ``session.RECOMMENDED_CONF``.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    listed = rows.select("*", F.explode(F.array(wrapped)).alias("_listed"))
    alone = F.try_variant_get("_listed", "$[1]", "variant").isNull()
    inside = ~text.rlike(MAY_LEAVE_LIST) | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    value = F.when(alone & inside, F.try_variant_get("_listed", "$[0]", "variant"))
    return listed.select("*", F.explode(F.array(value)).alias(name)).drop("_listed")


def is_object(text: Column, parsed: Column) -> Column:
    """True when the text is valid JSON whose top-level value is an object."""
    return F.coalesce(parsed.isNotNull() & text.rlike("^[ \t\r\n]*\\{"), F.lit(False))


def field_type(parsed: Column, path: str) -> Column:
    """Variant type name of a field (``STRING``, ``BIGINT``, ...), NULL if absent."""
    return F.schema_of_variant(F.variant_get(parsed, path, "variant"))


def string_field(parsed: Column, path: str) -> Column:
    """The field when it is a JSON string, else NULL (missing, null or another type)."""
    return F.when(field_type(parsed, path) == "STRING", F.variant_get(parsed, path, "string"))


def integer_field(parsed: Column, path: str) -> Column:
    """The field when it is a JSON integer that fits a BIGINT, else NULL."""
    return F.when(field_type(parsed, path) == "BIGINT", F.variant_get(parsed, path, "bigint"))


def value_kind(type_name: Column) -> Column:
    """Map a variant type name to the kind reported by schema inference.

    Integers are ``bigint``; decimals with a fraction and floating point
    numbers are ``double``; JSON null has no kind.
    """
    return (
        F.when(type_name == "STRING", "string")
        .when(type_name == "BIGINT", "bigint")
        .when(type_name.rlike("^DECIMAL\\([0-9]+,0\\)$"), "bigint")
        .when(type_name.startswith("DECIMAL") | type_name.isin("DOUBLE", "FLOAT"), "double")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name.startswith("OBJECT"), "struct")
        .when(type_name.startswith("ARRAY"), "array")
    )
