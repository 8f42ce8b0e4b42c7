"""Strictly typed access to schemaless JSON using Spark's variant type.

``from_json`` coerces ``12`` to ``"12"``, and one mistyped value can null out its sibling fields. These helpers
return null for a value of the wrong JSON type, as for a missing or null one, without affecting other fields.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from reelscore.functions.columns import ColumnLike, as_column


def with_json_object(df: DataFrame, text: ColumnLike, output_col: str) -> DataFrame:
    """Parse ``text`` into the variant column ``output_col``, which is null unless it is exactly one JSON object."""
    # The parser ignores anything after the first value. To detect trailing content, insert a sentinel key before the
    # last brace: it is only parsed if nothing follows. The key is unique per plan, so it cannot collide with the data.
    sentinel_key = f"end_{uuid.uuid4().hex}"
    sentinel = f'"{sentinel_key}":true}}'
    replacement = when(as_column(text).rlike(r"\A\s*\{\s*\}"), sentinel).otherwise(
        f",{sentinel}"
    )
    parsed = try_parse_json(regexp_replace(text, lit(r"\}[ \t\r\n]*\z"), replacement))
    validated = when(
        try_variant_get(output_col, f"$.{sentinel_key}", "boolean"), col(output_col)
    )
    for expr in (parsed, validated):
        # Using a generator stops the optimizer from inlining the expression into every filter and field that uses it.
        df = df.withColumn(output_col, explode(array(expr)))
    return df


def get_variant(document: ColumnLike, path: str) -> Column:
    """Extract the value at a JSON path as a variant."""
    return (
        as_column(document)
        if path == "$"
        else try_variant_get(document, path, "variant")
    )


def is_object(document: ColumnLike, path: str = "$") -> Column:
    """Check whether the value at a path is a JSON object."""
    return try_variant_get(document, path, "struct<>").isNotNull()


def get_string(document: ColumnLike, path: str = "$") -> Column:
    """Extract the JSON string at a path."""
    return _get_scalar(document, path, "STRING", "string")


def get_integer(document: ColumnLike, path: str = "$", sql_type: str = "int") -> Column:
    """Extract the JSON integer at a path. Returns null for ``"12"``, ``12.0`` and values that overflow ``sql_type``."""
    return _get_scalar(document, path, "BIGINT", sql_type)


def get_array(document: ColumnLike, path: str = "$") -> Column:
    """Extract the JSON array at a path as an array of variants."""
    return try_variant_get(document, path, "array<variant>")


def get_typed_value(document: ColumnLike, path: str, schema: DataType | str) -> Column:
    """Extract the value at a path as ``schema``. Supports strings, integers, and structs, arrays and maps of them."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    if isinstance(schema, StructType):
        fields = [
            get_typed_value(document, f"{path}.{f.name}", f.dataType).alias(f.name)
            for f in schema
        ]
        return when(is_object(document, path), struct(*fields))
    if isinstance(schema, ArrayType | MapType):
        # Casting the whole container once is several times faster than a path lookup per element.
        return _cast_variant_leaves(
            try_variant_get(document, path, _to_variant_schema(schema)), schema
        )
    if isinstance(schema, IntegralType):
        return get_integer(document, path, schema.simpleString())
    if isinstance(schema, StringType):
        return get_string(document, path)
    raise TypeError(f"no JSON reading is defined for {schema.simpleString()}")


def get_artist_names(document: ColumnLike, path: str) -> Column:
    """Extract non-empty artist names from a string, an object with a name, or an array of either."""
    is_single = is_object(document, path) | get_string(document, path).isNotNull()
    artists = when(is_single, array(get_variant(document, path))).otherwise(
        get_array(document, path)
    )
    names = transform(
        artists,
        lambda artist: coalesce(get_string(artist, "$.name"), get_string(artist)),
    )
    return F.filter(names, lambda name: name != "")


def get_track_durations(document: ColumnLike, path: str) -> Column:
    """Extract ``duration_ms`` from each track in the array at a path."""
    return get_typed_value(document, path, "array<struct<duration_ms:bigint>>")[
        "duration_ms"
    ]


def _get_scalar(
    document: ColumnLike, path: str, variant_type: str, sql_type: str
) -> Column:
    has_type = schema_of_variant(get_variant(document, path)) == variant_type
    return when(has_type, try_variant_get(document, path, sql_type))


def _to_variant_schema(schema: DataType) -> str:
    if isinstance(schema, StructType):
        return f"struct<{','.join(f'{f.name}:{_to_variant_schema(f.dataType)}' for f in schema)}>"
    if isinstance(schema, ArrayType):
        return f"array<{_to_variant_schema(schema.elementType)}>"
    if isinstance(schema, MapType):
        return f"map<string,{_to_variant_schema(schema.valueType)}>"
    return "variant"


def _cast_variant_leaves(value: Column, schema: DataType) -> Column:
    if isinstance(schema, StructType):
        fields = [
            _cast_variant_leaves(value[f.name], f.dataType).alias(f.name)
            for f in schema
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(schema, ArrayType):
        return transform(
            value, lambda item: _cast_variant_leaves(item, schema.elementType)
        )
    if isinstance(schema, MapType):
        return transform_values(
            value, lambda _key, item: _cast_variant_leaves(item, schema.valueType)
        )
    return get_typed_value(value, "$", schema)
