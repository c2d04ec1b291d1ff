"""Strictly typed parsing of JSON documents with varying schemas."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    is_variant_null,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)


def parse_json_strict(text: Column) -> Column:
    """Parse text that is exactly one JSON value into a variant; otherwise return null.

    Spark's parser ignores trailing content after the first value. To reject it, require the text to
    parse both as the only element of an array and as an object value.
    """
    as_array = try_parse_json(concat(lit("["), text, lit("]")))
    as_object = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    is_single_value = (
        as_array.isNotNull() & try_variant_get(as_array, "$[1]", "variant").isNull()
    )
    return when(is_single_value, try_variant_get(as_object, "$.value", "variant"))


def coalesce_json_paths(document: Column | str, *paths: str) -> Column:
    """Return the value at the first path that exists and is not JSON null."""
    values = [try_variant_get(document, path, "variant") for path in paths]
    return coalesce(*(when(~is_variant_null(value), value) for value in values))


def json_string(value: Column) -> Column:
    """Cast a JSON string to a Spark string; return null for other types."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column, data_type: str = "bigint") -> Column:
    """Cast a JSON integer to `data_type`; return null on overflow or for other types."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))
