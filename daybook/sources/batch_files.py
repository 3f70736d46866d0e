"""Read and parse the comma-separated batch files in which senders deliver events.

The format has no quoting. Blank lines, '#' comments and header lines can occur anywhere.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    split,
    struct,
    trim,
    when,
)

from daybook.functions.parsing import (
    strict_date,
    strict_integer,
    strict_number,
    strict_timestamp,
)
from daybook.operators.joins import broadcast_if_small
from daybook.schema import FEED_SCHEMA

# Each line contains the feed columns in schema order, except for `source_file`.
_FIELDS = [field for field in FEED_SCHEMA if field.name != "source_file"]
_PARSERS = {
    "bigint": strict_integer,
    "double": strict_number,
    "date": strict_date,
    "timestamp_ntz": strict_timestamp,
    "string": lambda text: when(text != "", text),
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files as rows of `file_name`, `line_no` and `line_text`.

    Large files are read in splits. Line numbers within a split are offset by the line counts of
    the preceding splits, so no file has to be processed by a single task.
    """
    lines_df = spark.read.text(path).select(
        "_metadata.file_name",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_name",
            "split",
            (cumulative_lines - col("last_serial")).alias("offset"),
        )
    )
    joined_df = lines_df.join(broadcast_if_small(offsets_df), ["file_name", "split"])
    return joined_df.selectExpr("file_name", "serial + offset AS line_no", "line_text")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse well-formed lines into typed feed rows with `line_no`. Invalid fields become null."""
    return (
        _split_data_lines(lines_df.distinct())
        .filter("complete")
        .select(*_parse_fields(), col("file_name").alias("source_file"), "line_no")
    )


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that cannot be loaded because they have the wrong number of fields."""
    return (
        _split_data_lines(lines_df)
        .filter("NOT complete")
        .select(*lines_df.columns)
        .distinct()
    )


def find_line_errors(lines_df: DataFrame) -> DataFrame:
    """Return errors to report to senders: malformed lines, and unparseable fields in other lines.

    Deduplication runs last so that only the few error rows are shuffled.
    """

    def build_error(name: str, bad_text: Column) -> Column:
        return struct(lit(name).alias("problem"), bad_text.alias("bad_text"))

    field_errors = (
        build_error(field.name, when(isnull(field.name), trim(get("fields", index))))
        for index, field in enumerate(_FIELDS)
    )
    line_error = build_error("field_count", col("line_text"))
    errors = when(col("complete"), array(*field_errors)).otherwise(array(line_error))
    return (
        _split_data_lines(lines_df)
        .select("*", *_parse_fields())
        .select("file_name", "line_no", inline(errors))
        .filter("bad_text != ''")
        .distinct()
    )


def _split_data_lines(lines_df: DataFrame) -> DataFrame:
    """Split data lines into `fields`, flagging those with the expected count as `complete`."""
    text = col("line_text")
    should_skip = (
        (trim(text) == "") | text.startswith("#") | text.startswith("event_id,")
    )
    return (
        lines_df.filter(~should_skip)
        .withColumn("fields", split(text, ","))
        .withColumn("complete", size("fields") == len(_FIELDS))
    )


def _parse_fields() -> list[Column]:
    return [
        _PARSERS[field.dataType.simpleString()](get("fields", index)).alias(field.name)
        for index, field in enumerate(_FIELDS)
    ]
