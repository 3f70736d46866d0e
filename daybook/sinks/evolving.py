"""A queue message table with schema evolution for fields that producers add or rename."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bool_or,
    btrim,
    coalesce,
    col,
    concat,
    count,
    greatest,
    is_variant_null,
    isnull,
    lit,
    lower,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    trunc,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    TimestampNTZType,
)

from daybook.schema import FEED_SCHEMA, FEED_COLUMNS, build_schema
from daybook.sinks.append_only import MessageArchive
from daybook.sources.messages import (
    json_type,
    explode_fields,
    extract_field,
    read_text,
    with_parsed_body,
)
from daybook.storage import checkpoint

_ENVELOPE_SCHEMA = build_schema(
    message_id=LongType(),
    enqueued_at=TimestampNTZType(),
    dead_letter=BooleanType(),
    rescued_payload=StringType(),
    extra=MapType(StringType(), StringType()),
)
_ROW_SCHEMA = build_schema(
    _ENVELOPE_SCHEMA, **{field.name: field.dataType for field in FEED_SCHEMA}
)
_USAGE_SCHEMA = build_schema(
    enqueued_at=TimestampNTZType(),
    field_name=StringType(),
    kind=StringType(),
    uses=LongType(),
)
_RESERVED_NAMES = [*_ENVELOPE_SCHEMA.names, "enqueued_week", "delivery", ""]
_ADDED_TYPES = (LongType(), DoubleType(), BooleanType(), StringType())
_TYPES_BY_NAME = {data_type.simpleString(): data_type for data_type in _ADDED_TYPES}

# Minimum share of all extra field occurrences for a field to be exposed as a column by default.
_COMMON_FIELD_THRESHOLD = 0.001


class EvolvingFeedTable:
    """A schema-on-read table with one row per message per delivery and every field queryable.

    Fields outside the feed schema are stored in the `extra` map, so the file schema stays fixed
    regardless of their number, names or types. They are expanded into columns on read.

    Field names are converted to snake case (`customerId` maps to `customer_id`, `ship-to` to
    `ship_to`) unless overridden in `renames`. Column types are inferred from all values seen so
    far, so an integer column widens to double once a fractional value arrives. No data is lost:
    dead letters and messages with a type mismatch in a declared field retain their raw payload in
    `rescued_payload`.
    """

    def __init__(
        self, spark: SparkSession, path: str, renames: Mapping[str, str] | None = None
    ) -> None:
        self._renames = dict(renames or {})
        self._rows = MessageArchive(spark, f"{path}/rows", _ROW_SCHEMA)
        self._usage = MessageArchive(spark, f"{path}/usage", _USAGE_SCHEMA)

    def load(self, messages_df: DataFrame, delivery: str) -> bool:
        """Append messages and return True, or return False if the delivery is already committed."""
        self._rows.create()
        self._usage.create()
        parsed_df = checkpoint(with_parsed_body(messages_df.distinct()))
        self._usage.append(_count_field_usage(parsed_df), delivery)
        return self._rows.append(self._to_rows(parsed_df), delivery)

    def fields(self) -> DataFrame:
        """Return `column_name`, `column_type`, `uses` and `is_common` for each extra field.

        A field is common if it accounts for at least 0.1% of extra field occurrences, either
        overall or in the latest week. This caps common fields at 2,000 and prevents accumulated
        junk fields from hiding a new one.
        """
        usage_df = self._usage.read().withColumn(
            "column_name", self._column_name(col("field_name"))
        )
        usage_df = usage_df.filter(~col("column_name").isin(*FEED_COLUMNS))
        is_recent = (
            col("enqueued_week") == usage_df.select(F.max("enqueued_week")).scalar()
        )

        def count_uses(condition: Column) -> Column:
            return F.sum(when(condition, col("uses")).otherwise(0))

        def is_majority_type(*json_types: str) -> Column:
            return 2 * count_uses(col("kind").isin(*json_types)) > F.sum("uses")

        numeric_type = when(bool_or(col("kind") == "fraction"), "double").otherwise(
            "bigint"
        )
        fallback_type = when(is_majority_type("boolean"), "boolean").otherwise("string")
        fields_df = checkpoint(
            usage_df.groupBy("column_name").agg(
                when(is_majority_type("number", "fraction"), numeric_type)
                .otherwise(fallback_type)
                .alias("column_type"),
                F.sum("uses").alias("uses"),
                count_uses(is_recent).alias("recent_uses"),
            )
        )
        usage_ratios = (
            try_divide(count_column, fields_df.select(F.sum(count_column)).scalar())
            for count_column in ("uses", "recent_uses")
        )
        is_common = greatest(*usage_ratios) >= _COMMON_FIELD_THRESHOLD
        return fields_df.withColumn("is_common", is_common).drop("recent_uses")

    def read(self, rare_columns: Sequence[str] = ()) -> DataFrame:
        """Read all rows, expanding common fields and those in `rare_columns` into columns."""
        selected_fields_df = self.fields().filter(
            col("is_common") | col("column_name").isin(*rare_columns)
        )
        extra_columns = (
            read_text(col("_added")[name], _TYPES_BY_NAME[column_type]).alias(name)
            for name, column_type, *_ in sorted(selected_fields_df.collect())
        )
        df = self._rows.read()
        return df.withColumn("_added", self._by_column("extra")).select(
            *df.columns, *extra_columns
        )

    def _to_rows(self, parsed_df: DataFrame) -> DataFrame:
        def coalesce_with_extra(name: str, data_type: DataType) -> Column:
            return coalesce(name, read_text(col("_added")[name], data_type))

        declared_columns = {
            field.name: extract_field(field.name, field.dataType)
            for field in FEED_SCHEMA
        }
        type_mismatches = (
            col("texts")[name].isNotNull() & isnull(name) for name in FEED_COLUMNS
        )
        has_parse_error = reduce(operator.or_, type_mismatches, isnull("body"))
        return (
            parsed_df.withColumns(declared_columns)
            .withColumn("dead_letter", isnull("body"))
            .withColumn("rescued_payload", when(has_parse_error, col("payload")))
            .withColumn(
                "extra", map_filter("texts", lambda name, _: ~name.isin(*FEED_COLUMNS))
            )
            .withColumn("_added", self._by_column("extra"))
            .withColumns(
                {
                    field.name: coalesce_with_extra(field.name, field.dataType)
                    for field in FEED_SCHEMA
                }
            )
        )

    def _by_column(self, map_column: str) -> Column:
        """Rekey a field map by column name, keeping the first non-null value on a collision."""
        non_null_fields = map_filter(map_column, lambda _, value: value.isNotNull())
        column_names = transform(
            map_keys(non_null_fields), lambda name: self._column_name(name)
        )

        def build_deduplicated_map(keys: Column, values: Column) -> Column:
            entries = transform(
                array_distinct(keys),
                lambda key: struct(key, values[array_position(keys, key) - 1]),
            )
            return map_from_entries(entries)

        # Zip single-element arrays to bind each expression to a lambda variable, so that it is
        # evaluated only once.
        return zip_with(
            array(column_names),
            array(map_values(non_null_fields)),
            build_deduplicated_map,
        )[0]

    def _column_name(self, field_name: Column) -> Column:
        word_boundary_pattern = r"(?<=[\p{Ll}\p{N}])(?=\p{Lu})|[^\p{L}\p{N}]+"
        snake_case = btrim(
            lower(regexp_replace(field_name, word_boundary_pattern, "_")), lit("_")
        )
        default_name = when(
            snake_case.isin(*_RESERVED_NAMES), concat(snake_case, lit("_"))
        ).otherwise(snake_case)
        overrides = (when(field_name == old, new) for old, new in self._renames.items())
        return coalesce(*overrides, default_name)


def _count_field_usage(parsed_df: DataFrame) -> DataFrame:
    """Count non-null occurrences of each undeclared field by week and value type."""
    is_fraction = schema_of_variant("value").rlike("^(DECIMAL|DOUBLE)")
    value_type = when(is_fraction, "fraction").otherwise(json_type("value"))
    week_start = trunc(col("enqueued_at").cast("date"), "week")
    return (
        explode_fields(parsed_df)
        .filter(~col("field_name").isin(*FEED_COLUMNS) & ~is_variant_null("value"))
        .groupBy(week_start, "field_name", value_type.alias("kind"))
        .agg(F.min("enqueued_at").alias("enqueued_at"), count("*").alias("uses"))
    )
