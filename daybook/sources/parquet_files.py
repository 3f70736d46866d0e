"""Validate every file in a Parquet directory against an expected schema.

Spark infers a directory's schema from one file and fills columns missing from other files with
nulls. Null IDs are deduplicated as one event, so such a file would silently lose all but one row.
Defaulting missing columns to a sentinel value lets executors distinguish them from real nulls.
"""

import operator
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    input_file_name,
    lit,
    raise_error,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, StructField, StructType

from daybook.schema import SchemaMismatchError
from daybook.storage import Folder

# Extreme values of each type, so that min/max statistics let Spark skip valid files.
_MISSING_SENTINELS = {
    "int": "-2147483629",
    "bigint": "-9223372036854775783L",
    "double": "-1.797693134862E308D",
    "string": "'\U0010ffff absent'",
    "date": "DATE '+200000-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+200000-01-01 00:00:00'",
}
_MISSING_COLUMNS_MESSAGE = "lacks the declared columns"
_SCHEMA_MISMATCH_PATTERN = re.compile(
    rf"\[(USER_RAISED_EXCEPTION\].*{_MISSING_COLUMNS_MESSAGE}|\S*PARQUET_COLUMN_DATA_TYPE_MISMATCH|CANNOT_MERGE).*"
)


def read_merged_schema(spark: SparkSession, path: str) -> StructType:
    """Return the merged schema of all files. Conflicting types raise `SchemaMismatchError`."""
    with refusing_mismatches(path):
        return spark.read.option("mergeSchema", True).parquet(path).schema


def validate_file_columns(
    spark: SparkSession, path: str, expected_schema: StructType
) -> None:
    """Raise `SchemaMismatchError` if a non-empty file in the directory lacks an expected column."""
    if Folder(spark, path).is_file():
        return
    df = spark.read.schema(_with_defaults(expected_schema)).parquet(path)
    # A NaN invalidates column statistics. Check doubles separately to avoid scanning other columns.
    double_fields = [
        field for field in expected_schema if field.dataType == DoubleType()
    ]
    error_dfs = (
        df.filter(_has_missing_columns(fields)).select(
            _format_missing_columns_error(fields).alias("complaint")
        )
        for fields in (
            double_fields,
            [field for field in expected_schema if field not in double_fields],
        )
    )
    all_errors_df = reduce(DataFrame.union, error_dfs)
    if error_message := all_errors_df.select(F.min("complaint")).first()[0]:
        raise SchemaMismatchError(error_message)


def read_validated_stream(
    reader: DataStreamReader, path: str, expected_schema: StructType
) -> DataFrame:
    """Read a Parquet stream that fails on the first file with a missing column or type mismatch."""
    df = reader.schema(_with_defaults(expected_schema)).parquet(path)
    schema_check = when(
        _has_missing_columns(expected_schema),
        raise_error(_format_missing_columns_error(expected_schema)),
    ).otherwise(True)
    without_defaults = (
        col(name).alias(name, metadata={}) for name in expected_schema.names
    )
    return df.filter(schema_check).select(*without_defaults)


@contextmanager
def refusing_mismatches(path: str) -> Iterator[None]:
    """Re-raise Spark errors caused by a mismatched file schema as `SchemaMismatchError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        causes = [match[0] for match in _SCHEMA_MISMATCH_PATTERN.finditer(str(error))]
        if not causes:
            raise
        raise SchemaMismatchError(
            f"{path} does not match its schema: {causes[-1]}"
        ) from error


def _with_defaults(expected_schema: StructType) -> StructType:
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": _get_sentinel(field)},
            )
            for field in expected_schema
        ]
    )


def _get_sentinel(field: StructField) -> str:
    return _MISSING_SENTINELS[field.dataType.simpleString()]


def _is_missing(field: StructField) -> Column:
    return col(field.name) == expr(_get_sentinel(field))


def _has_missing_columns(fields: Iterable[StructField]) -> Column:
    return reduce(operator.or_, map(_is_missing, fields), lit(False))


def _format_missing_columns_error(fields: Iterable[StructField]) -> Column:
    missing_names = (when(_is_missing(field), field.name) for field in fields)
    return concat_ws(
        " ", input_file_name(), lit(_MISSING_COLUMNS_MESSAGE), *missing_names
    )
