"""Small-file I/O, folder listings and file streams for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES = 256 * 2**30

# Standard CSV escapes quotes by doubling them and has no other escapes; Spark's default differs.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI so that a task can open it with ``pyarrow.fs``."""
    scheme, _, rest = uri.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def file_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Create a stream reader for new files of any age, overriding Spark's one-week default."""
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(raw_path)

    @property
    def path(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The percent-encoded absolute path, matching how Spark reports file paths."""
        return self._hadoop_path(self.path).toUri().toString()

    def create(self) -> None:
        """Create the folder and its parents if they are missing."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        return self._fs.exists(self._child(name))

    def size_in_bytes(self) -> int:
        """Return the total size of the folder's contents, including subfolders."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"another writer has created {target_path.toString()}"
            )

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)


class TemporaryFolder(Folder):
    """A folder with a unique, random name. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/courselake-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        self.create()
        self._fs.deleteOnExit(self._path)
