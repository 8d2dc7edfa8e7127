"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved using the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._locate()
        return fs.getFileStatus(path).isDirectory()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. The target must not exist."""
        fs, target_path = (self / name)._locate()
        _, temp_path = (self / f".{uuid.uuid4().hex}.unfinished")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def delete(self) -> None:
        fs, path = self._locate()
        fs.delete(path, True)

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
