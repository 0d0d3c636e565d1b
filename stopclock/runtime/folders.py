"""Small-file I/O and directory listing through the Hadoop FileSystem API."""

from __future__ import annotations

import re
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def to_scala_seq(spark: SparkSession, java_array: JavaObject) -> JavaObject:
    """Wrap a Java array as a Scala sequence without transferring its elements to Python."""
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        java_array
    )


class Folder:
    """A folder on a local disk, HDFS or an object store. It need not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of path segments below the file system's root."""
        return self._fs.makeQualified(self._path).depth()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, excluding hidden ones."""
        if not self._fs.isDirectory(self._path):
            return []
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = to_scala_seq(
            self._spark, file_util.stat2Paths(self._fs.listStatus(self._path))
        )
        # Fetch all paths as one string to avoid Py4J round trips for each entry.
        names = (path.rpartition("/")[2] for path in paths.mkString("\0").split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._hadoop_path(self._path, name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a file atomically by renaming a temporary file, failing if the target exists."""
        temp_name = f"_draft-{uuid4().hex}"
        self.write_bytes(temp_name, text.encode())
        self.move(temp_name, self, name)

    def move(
        self, name: str, target_folder: Folder, new_name: str | None = None
    ) -> None:
        """Move an entry into ``target_folder``, failing if the target path exists."""
        target_path = self._hadoop_path(target_folder._path, new_name or name)
        target_folder.create()
        if self._fs.exists(target_path):
            raise FileExistsError(f"another writer has made {target_path.toString()}")
        if not self._fs.rename(self._hadoop_path(self._path, name), target_path):
            raise OSError(f"{name} cannot be moved to {target_path.toString()}")


class TemporaryFolder(Folder):
    """A uniquely named temporary folder. This library never deletes any other kind of folder."""

    def __init__(
        self, spark: SparkSession, parent: str, remove_at_exit: bool = True
    ) -> None:
        self.path = f"{parent.rstrip('/')}/stopclock-{uuid4().hex}"
        super().__init__(spark, self.path)
        self.create()
        if remove_at_exit:
            self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
