"""Write and memory-map named arrays as Arrow IPC files in a directory shared between tasks."""

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from shopsignal.sources.folders import Folder


def create_empty_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and return its URI. Raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.make()
    return folder.uri()


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write the arrays to an Arrow file atomically, so a retried task can safely overwrite it."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    table = pa.table(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    tmp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    filesystem.move(tmp_path, path)


def load_arrays(uri: str) -> dict[str, np.ndarray]:
    """Load named arrays, memory-mapping a local file (zero-copy) or fetching a remote one."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
