"""Run streams in a separate SparkSession to isolate their configuration from the caller's."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shopsignal.session import cached, fixed_partitions

STATE_SETTINGS = {
    # RocksDB stores state on disk, so it can exceed the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates 4 MB of disk per run, regardless of size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Merge a hot key's session windows before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On local disk, Hadoop already checksums files, and the default manager forks for each rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def build_streaming_session(spark: SparkSession, on_local_disk: bool) -> SparkSession:
    """Create a session with the caller's configuration, using the settings above as defaults."""
    defaults = STATE_SETTINGS | (LOCAL_DISK_SETTINGS if on_local_disk else {})
    session = spark.newSession()
    for name, value in (defaults | spark.conf.getAll).items():
        if name in defaults or spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", fixed_partitions(spark))
    # Spark would assume that constraints on a batch's input also hold for rows emitted from state.
    session.conf.set("spark.sql.constraintPropagation.enabled", False)
    return session


@contextmanager
def cached_in(spark: SparkSession, batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch in the caller's session, as its own disables AQE and skew joins."""
    view = f"batch_{uuid.uuid4().hex}"
    database = spark.conf.get("spark.sql.globalTempDatabase")
    # This no-op coalesce hides the batch's sort order, which Spark 4.1 cannot cache.
    batch.coalesce(2**31 - 1).createGlobalTempView(view)
    try:
        with cached(spark.table(f"{database}.{view}")) as cached_batch:
            yield cached_batch
    finally:
        spark.catalog.dropGlobalTempView(view)
