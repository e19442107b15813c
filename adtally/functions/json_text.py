"""Strict parsing of JSON response bodies.

``from_json`` ignores text after the first value, returns partial results for wrongly typed
fields and reads any value into a string field. These expressions add the missing validation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType, VariantType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_STRING_TAG = "s"

TEXT_MAP = MapType(StringType(), StringType())


def null_unless(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return the value if it meets the condition, else null. Evaluates the value only once."""
    return F.get(F.filter(F.array(value), condition), 0)


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse the text, returning null unless it is exactly one JSON value of the declared type.

    Declare a field as a variant to inspect its JSON type; see :func:`is_string`.
    """
    return _parse_enveloped(text, data_type)["value"]


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON value, ignoring whitespace."""
    return _parse_enveloped(text, StringType()).isNotNull()


def _parse_enveloped(text: Column, data_type: DataType) -> Column:
    # Only a single value is valid both as an object's member and as an array's sole element.
    schema = StructType().add("value", data_type).add("unreadable", StringType())
    envelope = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")), schema, _STRICT_JSON_OPTIONS
    )
    element_count = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(
        element_count == 1,
        null_unless(envelope, lambda parsed: parsed["unreadable"].isNull()),
    )


def is_string(variant: Column) -> Column:
    return F.schema_of_variant(variant) == "STRING"


def is_integer(variant: Column) -> Column:
    """Check whether the variant is an integer; those beyond 64 bits are stored as decimals."""
    return F.schema_of_variant(variant).rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$")


def is_absent(variant: Column) -> Column:
    """Check whether the field is missing or a JSON null."""
    return variant.isNull() | F.is_variant_null(variant)


def rejection_reason(body: Column) -> Column:
    """Return the reason code for a response body that has already failed validation."""
    return (
        F.when(body.isNull() | (body == ""), "no_body")
        .when(~is_json(body), "not_json")
        .when(F.map_contains_key(parse_json(body, TEXT_MAP), "code"), "error_code")
        .otherwise("bad_shape")
    )


def error_message(body: Column) -> Column:
    """Extract the top-level ``message`` of a JSON object, or null if missing or not a string."""
    message = parse_json(body, StructType().add("message", VariantType()))["message"]
    return null_unless(message, is_string).cast("string")


def tag_strings(text: Column) -> Column:
    """Prefix every string and key in a JSON text with a type tag.

    JSON with an unknown schema can then be parsed level by level as plain strings, and a value's
    first character still identifies its type. Unlike a variant, this tolerates duplicate keys.
    """
    return F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"', f'"{_STRING_TAG}$1"')


def untag(tagged: Column) -> Column:
    return F.substr(tagged, F.lit(len(_STRING_TAG) + 1))


def tagged_type(tagged: Column) -> Column:
    """Return the JSON type of a value that was parsed as a string from tagged JSON."""
    return (
        F.when(tagged.isNull(), "null")
        .when(tagged.startswith(_STRING_TAG), "string")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .when(tagged.isin("true", "false"), "boolean")
        .otherwise("number")
    )
