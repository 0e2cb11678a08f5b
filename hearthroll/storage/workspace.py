"""Stage intermediate results in the cluster's shared folder so that they survive executor loss."""

import logging
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import ParamSpec
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hearthroll.settings import by_default
from hearthroll.storage.filesystem import ScratchFolder, get_folder_size

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_owned_folders: ContextVar[list[ScratchFolder]] = ContextVar("owned_folders")
Arguments = ParamSpec("Arguments")


@cache
def _get_local_folder() -> str:
    return tempfile.mkdtemp(prefix="hearthroll-")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session in one process may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_folder()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared folder."""
    folder = output_dir or f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"
    log.info("Writing to %s", folder)
    return folder


def _write_scratch(
    rows: DataFrame, partition_by: Sequence[str] = (), **options: str
) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    scratch = ScratchFolder(spark, get_shared_folder(spark))
    _owned_folders.get([]).append(scratch)
    # Clean up shuffle files as soon as the write finishes instead of waiting for garbage collection.
    with by_default(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.mode("append").partitionBy(*partition_by).options(**options).parquet(
            scratch.path
        )
    return spark.read.schema(rows.schema).parquet(scratch.path), scratch.path


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly materialize ``rows`` in the shared folder and read them back.

    This truncates the lineage like a checkpoint. The Parquet copy also enables column pruning
    downstream and gives the optimizer accurate size statistics.
    """
    return _write_scratch(rows, partition_by)[0]


def stage_partitioned_by_flag(rows: DataFrame, flag_column: str) -> DataFrame:
    """Stage ``rows`` partitioned by a boolean column, so that filters on it benefit from partition pruning."""
    # Avoid a sort: Spark sorts a task's rows only once this many files are open, and a flag has at most three values.
    with by_default(rows.sparkSession, _OPEN_FILES_SETTING, "4"):
        return stage(rows, partition_by=[flag_column])


def stage_and_measure(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``rows`` and return the staged DataFrame with its size in bytes.

    Compression and dictionary encoding are disabled so that the size on disk does not understate the data size.
    """
    staged_df, path = _write_scratch(
        rows, compression="none", **{"parquet.enable.dictionary": "false"}
    )
    return staged_df, get_folder_size(rows.sparkSession, path)


@contextmanager
def temporary_stages() -> Iterator[list[ScratchFolder]]:
    """Delete the data staged inside the block on exit, instead of at application shutdown."""
    folders: list[ScratchFolder] = []
    token = _owned_folders.set(folders)
    try:
        yield folders
    finally:
        _owned_folders.reset(token)
        for folder in folders:
            folder.remove()


def keeps_only_result(
    build: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Make a function retain at most one staged table. If it stages several, stage its result and delete the rest."""

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_folders = _owned_folders.get([])
        with temporary_stages() as folders:
            result_df = build(*args, **kwargs)
            if len(folders) > 1:
                result_df = stage(result_df)
            if folders:
                caller_folders.append(folders.pop())
            return result_df

    return wrapper
