"""Small-file I/O on any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(location)
        self._file_system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = location

    def qualified(self) -> str:
        """Return the folder's fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._file_system.exists(self._path_class(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._file_system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._file_system.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def delete(self) -> None:
        """Delete the folder recursively. Use this only for scratch folders that the current job has just written."""
        self._file_system.delete(self._path, True)

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._path_class(self._path, name)
        temp_path = self._path_class(self._path, f"_unfinished-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, target_path):
            raise FileExistsError(
                f"{self.location}/{name} was created by another writer"
            )
