"""Read and write small metadata files using the same Hadoop file system and credentials as Spark."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark can access. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(str(location))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._files.makeQualified(root).toString().rstrip("/")

    def create(self) -> None:
        self._files.mkdirs(self._path(""))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise FileExistsError instead of overwriting."""
        temp_path = self._path(f"_drafts/{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._path(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.location}/{name}")

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")
