"""Executor-side file I/O for formats that Spark has no writer for.

Uses ``pyarrow.fs``, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import sys
from collections.abc import Iterable
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle


class TaskFolder:
    """Executor-side access to a folder, given a path returned by ``filesystem.qualify_path``."""

    def __init__(self, qualified_path: str) -> None:
        scheme, _, path = qualified_path.partition(":")
        if scheme == "file":
            # Hadoop does not percent-encode path strings, so this one must not be parsed as a URI.
            self._system = fs.LocalFileSystem()
            self._path = path
        else:
            self._system, self._path = fs.FileSystem.from_uri(
                f"{'s3' if scheme == 's3a' else scheme}:{path}"
            )

    def has(self, name: str) -> bool:
        return self._system.get_file_info(f"{self._path}/{name}").is_file

    def open(self, name: str) -> pa.NativeFile:
        return self._system.open_input_file(f"{self._path}/{name}")

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write to a hidden temporary file, then rename it once the write completes."""
        path = f"{self._path}/{name}"
        parent = path.rpartition("/")[0]
        temp_path = f"{parent}/.{uuid4().hex}.part"
        self._system.create_dir(parent)
        with self._system.open_output_stream(temp_path) as file:
            file.writelines(chunks)
        self._system.move(temp_path, path)


# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
