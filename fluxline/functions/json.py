"""Strict JSON parsing with a fixed schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# Member of the object that stands behind a text while it is parsed.
CLOSING = "_closing"
STANDARD_QUOTES = {"allowSingleQuotes": "false"}


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with a fixed schema, together with what :func:`is_json_object` needs.

    The parser ignores what follows a complete value.  So the text is parsed as
    the first of two elements of an array: the second is found only if the text
    is one whole value.  Fields of the wrong JSON type become null while the rest
    survives; ``NaN`` stays a floating-point NaN.  Declare text fields as VARIANT
    and read them with :func:`text_or_null`: a string field would also take
    numbers and objects.
    """
    both = StructType([*schema.fields, StructField(CLOSING, IntegerType())])
    return F.from_json(F.concat(F.lit("["), text, F.lit(f', {{"{CLOSING}": 1}}]')), ArrayType(both), STANDARD_QUOTES)


def is_json_object(parsed: Column, text: Column) -> Column:
    """True when ``text``, parsed by :func:`parse_object`, is one whole JSON object in valid UTF-8."""
    whole = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & F.get(parsed, F.lit(1))[CLOSING].isNotNull()
    return F.coalesce(whole & F.is_valid_utf8(text), F.lit(False))


def field(parsed: Column, path: str) -> Column:
    """A field of the parsed object; ``path`` names groups and the field, parted by dots."""
    found = F.get(parsed, F.lit(0))
    for name in path.split("."):
        found = found[name]
    return found


def text_or_null(field: Column) -> Column:
    """The text of a VARIANT field; null when it holds anything but a JSON string."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def number_as_sent(parsed: Column, text: Column, path: str) -> Column:
    """A double field of the parsed object, or null where the text has it in quotes.

    The parser reads the strings "NaN" and "Infinity" as numbers.  Only for such
    values the field is parsed again as a string, which shows a bare NaN in quotes
    and the string "NaN" without.
    """
    schema = StringType()
    for name in reversed(path.split(".")):
        schema = StructType([StructField(name, schema)])
    again = F.from_json(text, schema, STANDARD_QUOTES)
    for name in path.split("."):
        again = again[name]
    value = field(parsed, path)
    special = F.isnan(value) | (F.abs(value) == float("inf"))
    return F.when(~special | F.coalesce(again.startswith('"'), F.lit(False)), value)
