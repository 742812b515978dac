"""Strict parsing of untrusted JSON.

``from_json`` accepts trailing text after the closing brace and coerces the number 404 to the
string "404". This module parses the text once into a variant column and reads a field only if
its JSON type exactly matches the schema; otherwise the field is treated as missing. Paths are
dot-separated field names, such as ``metrics.views``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    forall,
    is_variant_null,
    isnotnull,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructType,
    TimestampNTZType,
)

from presslake.functions.columns import ColumnOrName, fill_null
from presslake.functions.times import parse_iso_timestamp

# The variant type required to read a value as each Spark type.
_VARIANT_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
}
_NUMERIC_TYPE_PATTERN = "^(BIGINT|DECIMAL|DOUBLE)"


def with_json_object(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, yielding null unless it is a single JSON object."""
    # The parser stops after the first value. To detect trailing content, wrap the text in an
    # array with its own hash as the second element, a sentinel that the input cannot forge.
    checksum = xxhash64(json_col)
    wrapped = try_parse_json(concat(lit("["), json_col, lit(","), checksum, lit("]")))

    def null_if_invalid(pair: Column) -> Column:
        return when(
            (try_variant_get(pair, "$[1]", "bigint") == checksum) & is_object(pair),
            pair,
        )

    # The generator blocks predicate pushdown, so downstream filters cannot re-parse the JSON.
    return df.withColumn(
        output_col, explode(transform(array(wrapped), null_if_invalid))
    )


def get_json_field(parsed: ColumnOrName, path: str, data_type: DataType) -> Column:
    """Return the field as ``data_type``, or null if it is missing, null, mistyped or out of range.

    Integers must have no quotes, fraction or exponent. Any JSON number is a valid double.
    """
    return _get_typed_value(parsed, _wrapped_json_path(path), data_type)


def is_present(parsed: ColumnOrName, path: str) -> Column:
    """Check whether the field exists and is not JSON null."""
    value = try_variant_get(parsed, _wrapped_json_path(path), "variant")
    return value.isNotNull() & ~is_variant_null(value)


def is_object(parsed: ColumnOrName, path: str = "") -> Column:
    """Check whether the field is a JSON object."""
    return _is_object(parsed, _wrapped_json_path(path))


def is_string_array(parsed: ColumnOrName, path: str) -> Column:
    """Check whether the field is an array containing only strings."""
    return fill_null(
        forall(get_json_field(parsed, path, ArrayType(StringType())), isnotnull), False
    )


def _wrapped_json_path(path: str) -> str:
    # Extracting the object from its wrapper array would cost as much as parsing it.
    return f"$[0].{path}".rstrip(".")


def _is_object(variant: ColumnOrName, json_path: str) -> Column:
    return try_variant_get(variant, json_path, "struct<>").isNotNull()


def _get_typed_value(
    variant: ColumnOrName, json_path: str, data_type: DataType
) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _get_typed_value(
                variant, f"{json_path}.{field.name}", field.dataType
            ).alias(field.name)
            for field in data_type
        ]
        return when(_is_object(variant, json_path), struct(*fields))
    if isinstance(data_type, ArrayType):
        elements = try_variant_get(variant, json_path, "array<variant>")
        return transform(
            elements, lambda x: _get_typed_value(x, "$", data_type.elementType)
        )
    if isinstance(data_type, TimestampNTZType):
        return parse_iso_timestamp(_get_typed_value(variant, json_path, StringType()))
    type_name = data_type.simpleString()
    actual_type = schema_of_variant(try_variant_get(variant, json_path, "variant"))
    type_matches = (
        actual_type.rlike(_NUMERIC_TYPE_PATTERN)
        if type_name == "double"
        else actual_type == _VARIANT_TYPES[type_name]
    )
    return when(type_matches, try_variant_get(variant, json_path, type_name))
