"""Strictly typed JSON parsing.

`from_json` coerces numbers and objects to strings where the schema declares a string, and one type
mismatch can cause the following fields to be lost. This module parses documents through Spark's
variant type instead, so a field of the wrong type is treated as missing without affecting the others.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    create_map,
    from_json,
    is_variant_null,
    json_array_length,
    length,
    lit,
    ltrim,
    map_concat,
    map_filter,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from forecourt.functions.base import ColumnOrName, to_column, let

_OBJECT_SCHEMA = "map<string,variant>"
# A variant is limited to 128 MiB and can be up to about three times the size of its JSON text.
_MAX_SAFE_VARIANT_SIZE = 32 << 20
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_json(text: ColumnOrName, schema: str, patch: Collection[str] = ()) -> Column:
    """Parse a JSON document into the struct, array or map declared by `schema`.

    Return null if the text is empty, is malformed or has a different top-level type.
    Top-level fields listed in `patch` are returned as struct<value>: the struct is null if the
    field is missing, and its value is null if the sender explicitly set the field to null.
    """
    return from_variant(_parse_variant(to_column(text)), schema, patch)


def parse_json_file(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON like `parse_json`, but accept documents of any size.

    Documents too large for one variant are parsed with a variant per entry of their outermost arrays and maps.
    If that also fails, the job fails, because a well-formed file must not be mistaken for a malformed one.
    """
    text = to_column(text)
    declared = DataType.fromDDL(schema)
    variant_schema = _with_variant_leaves(declared)
    oversized_fallback = when(
        octet_length(text) > _MAX_SAFE_VARIANT_SIZE,
        _parse_in_parts(text, declared).try_cast(variant_schema),
    )
    return let(
        coalesce(_parse_variant(text).try_cast(variant_schema), oversized_fallback),
        lambda document: _cast_to_schema(document, declared),
    )


def literal_to_json(text: ColumnOrName) -> Column:
    """Convert Python literal syntax (single-quoted strings, None, True, False) to JSON. JSON input is unchanged."""

    def transform_tokens(
        pattern: str, source: Column, transform_fn: Callable[[Column], Column]
    ) -> Column:
        return array_join(
            transform(
                regexp_extract_all(source, lit(f"(?s){pattern}|."), 0), transform_fn
            ),
            "",
        )

    def convert_quote_escapes(token: Column) -> Column:
        return when(token == r"\'", "'").when(token == '"', r"\"").otherwise(token)

    def convert_token(token: Column) -> Column:
        content = transform_tokens(
            r'[^\\"]++|\\.',
            substring(token, 2, length(token) - 2),
            convert_quote_escapes,
        )
        unquoted_token = token
        for python_literal, json_literal in {
            "None": "null",
            "True": "true",
            "False": "false",
        }.items():
            unquoted_token = replace(
                unquoted_token, lit(python_literal), lit(json_literal)
            )
        single_quoted_case = when(
            token.startswith("'") & (token != "'"), concat(lit('"'), content, lit('"'))
        )
        return single_quoted_case.when(token.startswith('"'), token).otherwise(
            unquoted_token
        )

    return transform_tokens(
        r"""[^'"]++|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\"""",
        to_column(text),
        convert_token,
    )


def from_variant(
    value: ColumnOrName, schema: str, patch: Collection[str] = ()
) -> Column:
    """Convert a variant using the rules of `parse_json`, for fields declared as variant because their schema varies."""
    declared = DataType.fromDDL(schema)
    loosely_typed = to_column(value).try_cast(_with_variant_leaves(declared))
    return let(
        loosely_typed, lambda document: _cast_to_schema(document, declared, patch)
    )


def get_variant_field(node: ColumnOrName, path: str, schema: str = "string") -> Column:
    """Extract the value at a dotted path in a variant, or null on a type mismatch. Numeric segments index arrays."""
    json_path = "".join(
        f"[{segment}]" if segment.isdigit() else f"['{segment}']"
        for segment in path.split(".")
    )
    return from_variant(try_variant_get(node, f"${json_path}", "variant"), schema)


def set_json_field(text: ColumnOrName, path: Sequence[str], value: str) -> Column:
    """Set the field at `path` in a serialized JSON object to a string, preserving all other fields."""
    return to_json(
        let(
            _parse_variant(to_column(text)),
            lambda document: set_variant_field(document, path, lit(value)),
        )
    )


def set_variant_field(node: Column, path: Sequence[str], value: Column) -> Column:
    """Set a field in a variant, like `set_json_field`. Non-object values along the path are replaced with objects."""
    if not path:
        return value.cast("variant")
    fields = coalesce(node.try_cast(_OBJECT_SCHEMA), create_map().cast(_OBJECT_SCHEMA))
    child = set_variant_field(try_element_at(fields, lit(path[0])), path[1:], value)
    other_fields = map_filter(fields, lambda name, _: name != path[0])
    return to_variant_object(map_concat(other_fields, create_map(lit(path[0]), child)))


def is_object(node: Column) -> Column:
    """Return whether a variant holds a JSON object."""
    return node.try_cast(_OBJECT_SCHEMA).isNotNull()


def _parse_variant(text: Column) -> Column:
    """Parse JSON into a variant. Spark stops after the first value, so a sentinel is used to detect trailing content."""
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return let(
        wrapped,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def _parse_in_parts(text: Column, declared: DataType) -> Column:
    wrapper_schema = (
        StructType()
        .add("document", _to_shallow_schema(declared))
        .add("malformed", "string")
    )
    parsed = from_json(
        concat(lit('{"document":'), text, lit("}")),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )
    parse_error = raise_error(
        "a JSON file is too large to be read whole, and its parts are too large or misshapen"
    )
    validated = let(
        parsed,
        lambda wrapper: when(
            wrapper["malformed"].isNull(), wrapper["document"]
        ).otherwise(parse_error),
    )
    has_expected_root = ltrim(text, lit(" \t\r\n")).startswith(
        "[" if isinstance(declared, ArrayType) else "{"
    )
    is_well_formed = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    return when(has_expected_root & is_well_formed, validated)


def _to_shallow_schema(declared: DataType) -> DataType:
    match declared:
        case StructType():
            return StructType(
                [
                    StructField(field.name, _to_shallow_schema(field.dataType))
                    for field in declared
                ]
            )
        case ArrayType():
            return ArrayType(VariantType())
        case MapType():
            return MapType(StringType(), VariantType())
    return VariantType()


def _with_variant_leaves(declared: DataType) -> DataType:
    match declared:
        case StructType():
            return StructType(
                [
                    StructField(f.name, _with_variant_leaves(f.dataType))
                    for f in declared
                ]
            )
        case ArrayType():
            return ArrayType(_with_variant_leaves(declared.elementType))
        case MapType():
            return MapType(StringType(), _with_variant_leaves(declared.valueType))
    return VariantType()


def _cast_to_schema(
    value: Column, declared: DataType, patch: Collection[str] = ()
) -> Column:
    match declared:
        case StructType():
            fields = [
                (_wrap_if_present if f.name in patch else _cast_to_schema)(
                    value[f.name], f.dataType
                ).alias(f.name)
                for f in declared
            ]
            return when(value.isNotNull(), struct(*fields))
        case ArrayType():
            return transform(
                value, lambda item: _cast_to_schema(item, declared.elementType)
            )
        case VariantType() | MapType(valueType=VariantType()):
            return value
        case MapType(valueType=AtomicType()):
            entries = map_filter(
                value,
                lambda _, item: _wrap_if_present(item, declared.valueType).isNotNull(),
            )
            return transform_values(
                entries, lambda _, item: _cast_to_schema(item, declared.valueType)
            )
        case MapType():
            return transform_values(
                value, lambda _, item: _cast_to_schema(item, declared.valueType)
            )
    return when(_has_type(value, declared), value.try_cast(declared.simpleString()))


def _wrap_if_present(value: Column, declared: DataType) -> Column:
    is_present = is_variant_null(value) | _has_type(value, declared)
    return when(
        is_present, struct(value.try_cast(declared.simpleString()).alias("value"))
    )


def _has_type(value: Column, declared: DataType) -> Column:
    actual_type = schema_of_variant(value)
    if not isinstance(declared, NumericType):
        return actual_type == declared.simpleString().upper()
    is_numeric = actual_type.rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
    if isinstance(declared, IntegralType):
        return is_numeric & (value.try_cast("double") % 1 == 0)
    return is_numeric
