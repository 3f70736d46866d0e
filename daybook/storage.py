"""Shared storage helpers and file system operations that the DataFrame API does not provide.

Intermediate results are written under `spark.checkpoint.dir`, so an executor failure never loses
data that cannot be recomputed.
"""

import tempfile
import uuid
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory on storage shared by all executors.

    If the setting is missing, only local mode falls back to a temporary directory, because it
    runs on a single machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder shared by all executors"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    # `toDF` assigns new attribute IDs, so joining the result back to `df` is unambiguous.
    return df.toDF(*df.columns).checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Truncate lineage like `checkpoint`, but via Parquet so Spark has accurate size statistics.

    A checkpoint keeps its plan's size estimate, which for a join is the product of the input sizes.
    In a loop the estimate gains digits exponentially, until planning takes longer than execution.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike `createDataFrame`, this starts no Python workers."""
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_columns)


class Folder:
    """A directory on any file system that Spark is configured for. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = self._java("hadoop.fs.Path")
        self._files = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._resolve(""))

    def location(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._resolve("")).toString()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._resolve(""))

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._resolve(name))

    def names(self, subdir: str = "") -> list[str]:
        """List the direct children of the directory or `subdir`. A missing path gives an empty list.

        Like Spark, this ignores names that start with '.' or '_'.
        """
        entries = (
            self._files.listStatus(self._resolve(subdir)) if self.has(subdir) else []
        )
        if not entries:
            return []
        paths = self._java("hadoop.fs.FileUtil").stat2Paths(entries)
        # Fetch the listing as one "{path,path}" string. A Py4J call per entry is much slower.
        listing = self._java("commons.lang3.ArrayUtils").toString(paths)
        names = (entry[:-1] for entry in listing.split(f"{paths[0].getParent()}/")[1:])
        return [name for name in names if not name.startswith((".", "_"))]

    def write(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically."""
        temp_path = self._resolve(f"_{name}.{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if not self._files.rename(temp_path, self._resolve(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def read(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._resolve(name))) as stream:
            return stream.readAllBytes().decode()

    def _java(self, name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.{name}")

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
