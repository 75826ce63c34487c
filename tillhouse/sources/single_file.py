"""I/O for a single file that other programs read and append to, on any file system that Spark supports.

Spark writes directories of part files. When a single file is required, the parts are still written in parallel. Only
the final byte-level concatenation is sequential, since a file can have only one writer.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import new_scratch_path
from tillhouse.sources.folders import Folder

# Number of bytes hashed from each end of a byte range to compute its fingerprint.
FINGERPRINT_BYTES = 65_536
COPY_BUFFER_BYTES = 1 << 20


class SingleFile:
    """A handle to a file that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._hadoop = spark._jvm.org.apache.hadoop
        self._at = self._hadoop.fs.Path(path)
        self._files = self._at.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the file exists."""
        return self._files.exists(self._at)

    def size(self) -> int:
        """Return the current size in bytes, or 0 if the file does not exist."""
        if not self.exists():
            return 0
        if not (status := self._files.getFileStatus(self._at)).isFile():
            raise ValueError(f"{self.path} is not one file")
        return status.getLen()

    def read(self, start: int, end: int) -> bytes:
        """Read the byte range ``[start, end)`` into memory. Intended for small ranges."""
        with self.opened_at(start) as stream:
            return bytes(stream.readNBytes(end - start))

    def fingerprint(self, end: int) -> str:
        """Hash both ends of the first ``end`` bytes, to tell whether a file was appended to or replaced."""
        byte_ranges = (0, min(end, FINGERPRINT_BYTES)), (
            max(0, end - FINGERPRINT_BYTES),
            end,
        )
        return sha256(
            b"".join(self.read(*byte_range) for byte_range in byte_ranges)
        ).hexdigest()

    def tail(self, start: int) -> SingleFile:
        """Copy the bytes from offset ``start`` onward to a shared scratch file, since Spark reads only whole files."""
        tail_file = SingleFile(self.spark, f"{new_scratch_path(self.spark)}/tail")
        with tail_file.appending() as appender:
            appender.copy([self], skip=start)
        return tail_file

    @contextmanager
    def opened_at(self, start: int) -> Iterator:
        """Open a Java input stream positioned at offset ``start``."""
        with closing(self._files.open(self._at)) as stream:
            stream.seek(start)
            yield stream

    @contextmanager
    def appending(self) -> Iterator[FileAppender]:
        """Open the file for appending, creating it if it does not exist."""
        fs = self._files
        # Hadoop's local file system does not support append, because it keeps checksums in a sidecar file.
        if fs.getUri().getScheme() == "file":
            if fs.exists(fs.getChecksumFile(self._at)):
                raise OSError(
                    f"{self.path} has a checksum file, which appending would leave wrong"
                )
            fs = fs.getRawFileSystem()
        with closing(
            fs.append(self._at) if self.exists() else fs.create(self._at, False)
        ) as stream:
            yield FileAppender(self.spark, stream)


class FileAppender:
    """A writer that appends to an open file."""

    def __init__(self, spark: SparkSession, stream) -> None:
        self._spark, self._stream = spark, stream

    def write(self, text: str) -> None:
        """Append a short string."""
        self._stream.write(text.encode())

    def copy(self, parts: list[SingleFile], skip: int = 0) -> None:
        """Append the contents of ``parts``, omitting the first ``skip`` bytes of the first file."""
        copy_bytes = self._spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
        for index, part in enumerate(parts):
            with part.opened_at(0 if index else skip) as source:
                copy_bytes(source, self._stream, COPY_BUFFER_BYTES)


def write_text_parts(lines: DataFrame) -> list[SingleFile]:
    """Write a string column to the shared scratch folder and return the non-empty part files in row order."""
    folder = Folder(lines.sparkSession, new_scratch_path(lines.sparkSession))
    lines.write.text(folder.path("parts"), compression="none", lineSep="\n")
    parts = (
        SingleFile(lines.sparkSession, folder.path(f"parts/{name}"))
        for name in folder.parts("parts")
    )
    return [part for part in parts if part.size()]
