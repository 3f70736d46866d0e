"""Entry points that run each job and report on a folder of tables: `query(spark, data_dir)`.

Each function applies the library to the standard dates in `dataset`. Queries that write output
use a new folder under the shared folder and return the data read back from it.

Where a result can be expressed in plain SQL, the `..._SQL` constant after the function provides an
unoptimized reference query in DuckDB's dialect. The tests check each function against it.
"""
