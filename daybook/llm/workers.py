"""Run this package's Python functions on executors that do not have it installed."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

import daybook
from daybook.storage import Folder, get_shared_dir

type Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20


def map_batches(
    df: DataFrame,
    function: Callable[[Batches], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `function` to the Arrow record batches of each partition."""

    def apply(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_values(
    column: Column, function: Callable[[pa.Array], pa.Array], result: str
) -> Column:
    """Apply `function` to a column as an Arrow UDF with return type `result`."""

    def apply(array: pa.Array) -> pa.Array:
        return function(array)

    prepare_workers(SparkSession.active())
    return arrow_udf(apply, result)(column)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package and cap the Arrow batch size, unless the session already sets a limit.

    A task holds several copies of its batch, all outside the JVM heap. With Spark's default of
    64 MiB, batches of long texts would take hundreds of megabytes per core.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_package(spark.sparkContext)


@cache
def _ship_package(sc: SparkContext) -> None:
    """Distribute the package source to all current and future executors, once per application.

    A package imported from an archive was submitted with the job, so executors already have it.
    """
    package_dir = Path(daybook.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    spark = SparkSession.active()
    shared_dir = get_shared_dir(spark)
    archive_name = f"daybook-{uuid.uuid4().hex}.zip"
    Folder(spark, shared_dir).write(archive_name, buffer.getvalue())
    sc.addPyFile(f"{shared_dir}/{archive_name}")
