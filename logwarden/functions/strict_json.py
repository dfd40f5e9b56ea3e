"""Strict, type-checked JSON parsing using Spark's variant type.

``from_json`` coerces between strings and numbers and rejects an entire array if one element is invalid.
Here a field with a type mismatch becomes null without affecting other fields or elements.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

# Variant types accepted for each target column type.
_ACCEPTED_TYPES = {
    StringType(): ("STRING",),
    LongType(): ("BIGINT",),
    DoubleType(): ("BIGINT", "DECIMAL", "DOUBLE"),
}


def parse_document(body: Column, target_type: str = "variant") -> Column:
    """Parse the entire body as a single strict JSON value of the target type, returning null if invalid.

    Spark's parser ignores anything after the first value. To detect trailing content, the body is
    wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = xxhash64(body)
    wrapped = try_parse_json(
        concat(lit("["), body, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_single_value = try_variant_get(wrapped, "$[1]", "bigint") == sentinel
    return when(is_single_value, try_variant_get(wrapped, "$[0]", target_type))


def parse_array(body: Column) -> Column:
    """Parse the body as a single strict JSON array, returning null if invalid."""
    return parse_document(body, "array<variant>")


def extract_field(value: Column, name: str, data_type: DataType) -> Column:
    """Extract a JSON field. Return null if it is missing, has the wrong type, or the input is not an object."""
    field_value = try_variant_get(value, f"$['{name}']", "variant")
    field_type = substring_index(schema_of_variant(field_value), "(", 1)
    return when(
        field_type.isin(*_ACCEPTED_TYPES[data_type]), field_value.try_cast(data_type)
    )


def extract_fields(value: Column, schema: StructType) -> dict[str, Column]:
    """Extract the fields declared in ``schema``, keyed by name."""
    return {
        field.name: extract_field(value, field.name, field.dataType) for field in schema
    }
