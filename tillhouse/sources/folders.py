"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. Entry names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists. Defaults to the folder itself."""
        return self._files.exists(self._at(name))

    def names(self, name: str) -> list[str]:
        """List a subfolder's non-hidden entries in sorted order. Return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def parts(self, name: str) -> list[str]:
        """List the Spark part files in a subfolder, in partition order."""
        return sorted(
            self.names(name), key=lambda filename: int(filename.split("-")[1])
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of the files in a subfolder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Move an entry, raising FileExistsError if the target already exists."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._at(name), target):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")

    def set_time(self, name: str, mtime_ms: int) -> None:
        """Set a file's modification time. Object stores ignore this and use the time the file was moved."""
        self._files.setTimes(self._at(name), mtime_ms, -1)

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))
