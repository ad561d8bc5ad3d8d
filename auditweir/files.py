"""File operations for sinks, on whichever Hadoop file system Spark resolves a path to."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location, using the session's credentials."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


class AppendOnlyDirectory:
    """A directory on shared storage. Entries are added by atomic rename and are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._fs, self._root = resolve_path(spark, path)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(subdir))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subdirectory."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically."""
        staging_name = self.draft_name()
        stream = self._fs.create(self._resolve(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def draft_name(self) -> str:
        """Return a unique staging name that Spark's readers ignore, for output that is not yet published."""
        return f"_draft-{uuid.uuid4().hex}"

    def publish(self, staging_name: str, name: str) -> None:
        """Rename staged output to its final name, which must not already exist."""
        target = self._resolve(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._resolve(staging_name), target
        ):
            raise FileExistsError(
                f"cannot publish {self / name}: is another job writing here?"
            )

    def _resolve(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")
