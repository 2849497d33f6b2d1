"""File system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's storage, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path with its scheme, so it resolves the same way on every node."""
        return self._storage.makeQualified(self._path).toString()

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def holds(self, pattern: str) -> bool:
        """Return whether any file or subfolder matches a glob pattern."""
        return bool(self._storage.globStatus(self.child(pattern)._path))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        matches = self._storage.globStatus(self.child(pattern)._path) or []
        return sorted(status.getPath().getName() for status in matches)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self._storage.create(self.child(name)._path).close()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file to the folder. Fails if the file already exists."""
        stream = self._storage.create(self.child(name)._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create(self) -> None:
        self._storage.mkdirs(self._path)


class WorkingFolder(Folder):
    """A uniquely named folder created by this run. Only this folder type supports deletion."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        if self._storage.exists(self._path):
            raise FileExistsError(self.path)
        self.create()

    def remove(self) -> None:
        self._storage.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._storage.deleteOnExit(self._path)
