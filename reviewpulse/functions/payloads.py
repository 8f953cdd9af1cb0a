"""Validating, decoding and encoding the JSON payloads of queue messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewpulse.schemas import COLUMN_BY_JSON_KEY, REVIEW_MESSAGE, TEXT

ACCEPTED = "accepted"
BAD_JSON = "bad_json"
BAD_UTF8 = "bad_utf8"

# By default, Spark's JSON reader accepts two extensions to RFC 8259 and enforces size limits.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
} | dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1))

# The RFC 8259 grammar for a string character and for a number.
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

_TEXT_FIELDS_PATTERN = "|".join(
    field.name for field in REVIEW_MESSAGE.fields if field.type == TEXT
)


def is_valid_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value, of any length.

    Duplicate object keys are rejected, and the maximum nesting depth is 999.
    """
    return _is_fully_parseable(text) | _is_fully_parseable(_truncate_long_values(text))


def parse_truncated_variant(text: Column) -> Column:
    """Parse valid JSON as a variant, keeping structure and types. Truncate oversized values."""
    return F.coalesce(
        F.try_parse_json(text), F.try_parse_json(_truncate_long_values(text))
    )


def _is_fully_parseable(text: Column) -> Column:
    """Check whether ``text`` parses as JSON with no trailing content.

    Spark's parsers stop after the first value and ignore the rest, so the text is parsed inside
    an object and again inside an array: no trailing content is valid in both.
    """
    parsed_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    array_length = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return parsed_object.isNotNull() & array_length.isNotNull()


def _truncate_long_values(text: Column) -> Column:
    """Truncate strings and digit runs to fit Spark's parser limits, preserving syntax errors."""
    truncated = F.regexp_replace(
        text, f'("{_JSON_CHAR_PATTERN}{{0,4000}}+){_JSON_CHAR_PATTERN}*+("?)', "$1$2"
    )
    return F.regexp_replace(truncated, r"(\d{300})\d++", "$1")


def verdict(body: Column) -> Column:
    """Classify a payload as ``accepted``, ``bad_json`` or ``bad_utf8``. No schema is enforced."""
    text = body.cast("string")
    return (
        F.when(~F.is_valid_utf8(text), BAD_UTF8)
        .when(is_valid_json(text), ACCEPTED)
        .otherwise(BAD_JSON)
    )


def is_json_object(text: Column) -> Column:
    """Check whether valid JSON text is an object."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def to_single_line(text: Column) -> Column:
    """Remove line breaks from valid JSON. They only occur between tokens, so this is lossless."""
    return F.replace(F.replace(text, F.lit("\n")), F.lit("\r"))


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, boolean, null or number."""
    sql_type = F.substring_index(F.schema_of_variant(variant), "<", 1)
    type_map = F.str_to_map(
        F.lit("OBJECT:object,ARRAY:array,STRING:string,BOOLEAN:boolean,VOID:null")
    )
    return F.coalesce(F.try_element_at(type_map, sql_type), F.lit("number"))


def members(variant: Column) -> Column:
    """Return the top-level fields of a variant object as a map; null for non-objects."""
    return F.try_variant_get(variant, "$", "map<string,variant>")


def quote_numeric_text_fields(text: Column) -> Column:
    """Quote numbers in text fields, which ``from_json`` would otherwise convert via a double."""
    key_pattern = rf'([{{,]\s*+"(?:{_TEXT_FIELDS_PATTERN})"\s*+:\s*+)'
    return F.regexp_replace(
        text, rf"{key_pattern}({_JSON_NUMBER_PATTERN})(?=\s*+[,}}])", '$1"$2"'
    )


def decode_review(text: Column) -> Column:
    """Parse a JSON object into a review struct. Fields of the wrong type become null."""
    return F.from_json(
        quote_numeric_text_fields(text), REVIEW_MESSAGE.schema, STRICT_JSON_OPTIONS
    )


def encode_review() -> Column:
    """Serialize a row's review columns as one line of JSON, including nulls."""
    record = F.struct(
        *(F.col(column).alias(key) for key, column in COLUMN_BY_JSON_KEY.items())
    )
    return F.to_json(record, {"ignoreNullFields": "false"})
