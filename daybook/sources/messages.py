"""Decode events from JSON queue messages.

Each payload is parsed twice. Parsing it as a variant gives strict validation and the field types.
Casting variants is slow, so the values themselves are read from a map of strings.

The variant parser rejects some valid JSON: very long numbers, very deep nesting, and duplicate keys
in nested objects. These rare payloads fall back to Python so that their other fields are not lost.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    map_from_arrays,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from daybook.functions.columns import ColumnOrName
from daybook.functions.parsing import (
    strict_date,
    strict_integer,
    strict_number,
    strict_timestamp,
)
from daybook.schema import FEED_SCHEMA

_JSON_WHITESPACE = " \t\r\n"
# Maps Spark variant type names to JSON type names. All other variant types are numbers.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def with_parsed_body(messages_df: DataFrame) -> DataFrame:
    """Add the payload as a variant (`body`) and as a string map of its top-level fields (`texts`).

    Both are null unless the payload is a single JSON object with unique top-level keys.
    Spark's parser ignores anything after the first value. To detect trailing content, the payload
    is parsed as `[payload, hash]` and accepted only if the second element matches its hash.
    """
    payload_hash = xxhash64("payload")
    wrapped = try_parse_json(
        concat(lit("["), "payload", lit(","), payload_hash, lit("]"))
    )
    is_object = btrim("payload", lit(_JSON_WHITESPACE)).like("{%}")
    is_single_value = try_variant_get("_sealed", "$[1]", "bigint") == payload_hash
    body = when(is_object & is_single_value, variant_get("_sealed", "$[0]", "variant"))
    fallback_payload = when(is_object & isnull("_sealed"), col("payload"))
    fields_json = coalesce("_apart.texts", "payload")
    string_values = from_json(
        fields_json, "map<string, string>", {"maxStringLen": str(2**31 - 1)}
    )
    return (
        messages_df.withColumn("_sealed", wrapped)
        .withColumn("_apart", _split_payload(fallback_payload))
        .withColumn("body", coalesce(body, try_parse_json("_apart.outline")))
        .withColumn("texts", when(isnotnull("body"), string_values))
        .drop("_sealed", "_apart")
    )


def _split_payload(payload: Column) -> Column:
    """Split a valid payload into JSON objects of type placeholders (`outline`) and strings (`texts`)."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse_integer(digits: str) -> int | float:
        return int(digits) if len(digits) <= 20 else float(digits)

    def parse_payload(text: str) -> dict[str, str] | None:
        try:
            pairs = json.loads(
                text,
                object_pairs_hook=list,
                parse_int=str,
                parse_constant=reject_constant,
            )
            body = json.loads(text, parse_int=parse_integer)
            string_values = {
                k: v if isinstance(v, str | None) else json.dumps(v)
                for k, v in body.items()
            }
        except (ValueError, RecursionError):
            return None
        if len(body) < len(pairs):
            return None
        placeholders = {name: type(value)() for name, value in body.items()}
        return {"outline": json.dumps(placeholders), "texts": json.dumps(string_values)}

    def parse_batch(payloads: pa.Array) -> pa.Array:
        parsed = [text and parse_payload(text) for text in payloads.to_pylist()]
        return pa.array(
            parsed, pa.struct({"outline": pa.string(), "texts": pa.string()})
        )

    return arrow_udf(parse_batch, "outline string, texts string")(
        make_valid_utf8(payload)
    )


def explode_fields(parsed_df: DataFrame) -> DataFrame:
    """Explode `body` into one row per top-level field: `enqueued_at`, `field_name` and `value`."""
    entries_df = parsed_df.sparkSession.tvf.variant_explode(col("body").outer())
    return parsed_df.lateralJoin(entries_df).selectExpr(
        "enqueued_at", "key AS field_name", "value"
    )


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type name of a variant."""
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(type_map, variant_type), lit("number"))


def extract_field(name: str, data_type: DataType) -> Column:
    """Extract a field of a parsed message as `data_type`, or null if missing or of another type."""
    text = col("texts")[name]
    if data_type == StringType():
        value = variant_get("body", f"$.{name}", "variant")
        return when(schema_of_variant(value) == "STRING", text)
    return read_text(text, data_type)


def read_text(text: Column, data_type: DataType) -> Column:
    """Parse a field's text as `data_type`. Numbers and booleans may be quoted but not padded."""
    match data_type:
        case LongType():
            return when(~text.contains(" "), strict_integer(text))
        case DoubleType():
            return when(~text.contains(" "), strict_number(text, exponent=True))
        case BooleanType():
            return when(text.isin("true", "false"), text == "true")
        case DateType():
            return strict_date(text)
        case TimestampNTZType():
            return strict_timestamp(text)
        case StringType():
            return text
    raise TypeError(f"JSON values cannot be read as {data_type.simpleString()}")


def decode(messages_df: DataFrame) -> DataFrame:
    """Add `dead_letter` and the typed feed columns. An invalid field does not affect the others."""
    feed_columns = (
        extract_field(field.name, field.dataType).alias(field.name)
        for field in FEED_SCHEMA
    )
    is_dead_letter = isnull("body").alias("dead_letter")
    return with_parsed_body(messages_df).select(
        *messages_df.columns, is_dead_letter, *feed_columns
    )
