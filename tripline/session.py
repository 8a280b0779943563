"""SparkSession setup for the CLI. The library itself accepts any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site makes each column expression several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs run the same plans repeatedly. Sharing a class loader and omitting
    # the stage ID from class names lets their generated code be compiled once and cached.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
CLUSTER_SETTINGS = {
    # Streaming state grows with the number of hosts, so keep it off-heap and checkpoint it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # On a local disk, the default manager spawns several shell commands for every file it renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # The local file system already writes a checksum alongside every file.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    # With a large heap, the default page size makes every sort and aggregation start by zeroing 64 MB.
    "spark.buffer.pageSize": "2m",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` cluster, or in local mode if ``local_cores`` is set."""
    if local_cores is None:
        options = COMMON_SETTINGS | CLUSTER_SETTINGS
    else:
        parallelism = {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
        options = COMMON_SETTINGS | LOCAL_SETTINGS | parallelism
    return (
        SparkSession.builder.appName("tripline")
        .config(map={**options, **(settings or {})})
        .getOrCreate()
    )
