"""Spark sessions for running the jobs. The library itself works with any session it is given."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.app.name": "daybook",
    # Prevent long-running streams from filling the shared directory with old checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Runs and micro-batches repeat the same plans. These two settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # On a local disk, opening a file or listing a directory costs less than scheduling a task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def get_cluster_session() -> SparkSession:
    """Get or create the session for a job whose master and resources are set by `spark-submit`."""
    return SparkSession.builder.config(map=_SETTINGS).getOrCreate()


def get_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session for development and tests, with optional `settings` overrides."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.sql.shuffle.partitions", cores)
        .config(map={**_SETTINGS, **_LOCAL_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
