"""Basic file operations on any Hadoop-compatible file system available to Spark."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str = ".") -> bool:
        return self._files.exists(self._resolve(name))

    def is_on_local_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def is_file(self) -> bool:
        return self.has() and self._files.getFileStatus(self._resolve(".")).isFile()

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        matches = self._files.globStatus(self._resolve(pattern)) or []
        return [match.getPath().getName() for match in matches]

    def last(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None if nothing matches."""
        matches = self._files.globStatus(self._resolve(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def get(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._resolve(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def make(self, name: str = ".") -> None:
        self._files.mkdirs(self._resolve(name))

    def rename(self, old_name: str, new_name: str) -> None:
        if self.has(new_name) or not self._files.rename(
            self._resolve(old_name), self._resolve(new_name)
        ):
            raise OSError(
                f"could not rename {self.child(old_name)} to {self.child(new_name)}"
            )

    def remove(self) -> None:
        """Delete the folder recursively. Use only on temporary folders the caller just created."""
        self._files.delete(self._resolve("."), True)

    def uri(self) -> str:
        """Return the fully qualified URI, which is interpreted the same way on every node."""
        return (
            self._files.makeQualified(self._to_path(self.path)).toUri().toASCIIString()
        )

    def put(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._resolve(temp_name))
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _resolve(self, name: str):
        return self._to_path(self.child(name))
