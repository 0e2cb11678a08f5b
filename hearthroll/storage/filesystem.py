"""File operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they support any path Spark can write to.
"""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(
    spark: SparkSession, path: str, offset: int = 0, size: int = 4096
) -> bytes:
    """Read up to ``size`` bytes from a file. A negative ``offset`` is relative to the end of the file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(
            offset
            if offset >= 0
            else max(0, fs.getFileStatus(hadoop_path).getLen() + offset)
        )
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def create_file(
    spark: SparkSession, path: str, text: str = "", overwrite: bool = False
) -> None:
    """Write a small UTF-8 file. Fails if the file exists, unless ``overwrite`` is set."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


class ScratchFolder:
    """A randomly named temporary folder, deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/scratch-{uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
