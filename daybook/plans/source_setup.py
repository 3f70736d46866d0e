"""Initialize the source table from delivered batch files."""

from pyspark.sql import DataFrame

from daybook.sources.batch_files import find_malformed_lines, parse_lines
from daybook.sources.tables import read_with_schema
from daybook.storage import Folder


def load_batch_files(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Recreate the source table from batch file lines and return the stored table.

    Lines with the wrong number of fields are quarantined with their file name and line number.
    Both tables are overwritten, so the load is idempotent.
    """
    parsed_df = parse_lines(lines)
    _recreate_table(parsed_df, table_path)
    _recreate_table(find_malformed_lines(lines), quarantine_path)
    return lines.sparkSession.read.schema(parsed_df.schema).parquet(table_path)


def _recreate_table(df: DataFrame, path: str) -> None:
    """Overwrite a table, failing if the path holds anything other than a previous load of it."""
    if file_names := Folder(df.sparkSession, path).names():
        if not all(name.startswith("part-") for name in file_names):
            raise ValueError(f"{path} holds files that no earlier load wrote")
        read_with_schema(df.sparkSession, path, df.schema)
    df.write.mode("overwrite").parquet(path)
