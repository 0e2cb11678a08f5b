"""Versioned outputs with a write-then-publish protocol, so a failed run cannot corrupt them.

An output is a folder of numbered versions::

    houses/00000000-full-3f2a9c1e/     full snapshot that replaces all earlier versions
    houses/00000001-patch-77b0d2aa/    incremental append to the earlier versions
    houses/00000009-since4-c01d55e0/   versions 4 to 9, compacted into fewer files
    houses/_published/                 a commit marker of the same name for each completed version

A version is visible to readers only once its marker exists. No rename is needed, so this is as safe on an
object store as on HDFS. Nothing is overwritten or deleted. Each output supports one writer at a time.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthroll.errors import SourceChangedError
from hearthroll.storage.filesystem import (
    list_child_names,
    create_file,
    qualify_path,
    read_bytes,
    get_folder_size,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024

_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>[0-9]+)-(?P<kind>full|patch|since(?P<first>[0-9]+))-[0-9a-f]+"
)


class Version(NamedTuple):
    """A published version covering versions ``first`` to ``number``. Only patches hold incremental rows."""

    number: int
    first: int
    is_patch: bool
    path: str

    @property
    def is_full(self) -> bool:
        return self.first == 0 and not self.is_patch


def compute_content_digest(
    rows: DataFrame, write: Callable[[DataFrame], None] | None = None
) -> str:
    """Compute an order-independent digest of a DataFrame's rows.

    If ``write`` is given, it is called with the rows and the digest is computed during the write, saving a scan.
    """
    # xxhash64 skips nulls, so the null flags are needed to detect a value moving between columns.
    row_hash = F.xxhash64(*map(F.isnull, rows.columns), *rows.columns).cast(
        "decimal(20)"
    )
    agg_exprs = F.count("*").alias("rows"), F.sum(row_hash).alias("hashes")
    if write is None:
        metrics = rows.agg(*agg_exprs).first()
    else:
        observation = Observation()
        write(rows.observe(observation, *agg_exprs))
        metrics = observation.get
    return f"{metrics['rows']}:{metrics['hashes']}"


class VersionedFolder:
    """A versioned output in any file format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = qualify_path(spark, path)

    def published(self) -> list[Version]:
        """List published versions, oldest first. For equal numbers, the one covering more versions is newer."""
        versions = []
        for match in filter(
            None,
            map(
                _VERSION_NAME_PATTERN.fullmatch,
                list_child_names(self.spark, f"{self.path}/_published"),
            ),
        ):
            number = int(match["number"])
            is_patch = match["kind"] == "patch"
            first = number if is_patch else int(match["first"] or 0)
            versions.append(Version(number, first, is_patch, f"{self.path}/{match[0]}"))
        return sorted(
            versions,
            key=lambda version: (version.number, -version.first, not version.is_patch),
        )

    def current(self) -> list[Version]:
        """List the versions that have not been superseded. Readers need only these."""
        current: list[Version] = []
        for version in reversed(self.published()):
            if not current or version.number < current[-1].first:
                current.append(version)
        return current[::-1]

    def superseded(self) -> list[Version]:
        """List superseded versions. The folder's owner may delete their data files, but should keep their markers."""
        current = self.current()
        return [version for version in self.published() if version not in current]

    def require_source(self, number: int, source: DataFrame) -> None:
        """Raise ``SourceChangedError`` if the version's marker holds a digest that does not match ``source``."""
        for version in self.published():
            if version.number == number:
                stored_digest = read_bytes(
                    self.spark,
                    f"{self.path}/_published/{version.path.rpartition('/')[2]}",
                )
                if stored_digest and stored_digest.decode() != compute_content_digest(
                    source
                ):
                    raise SourceChangedError(self.path)

    def next_number(self) -> int:
        return max((version.number + 1 for version in self.published()), default=0)

    def has(self, number: int | None) -> bool:
        """Return whether this version or a later one has been published."""
        return number is not None and number < self.next_number()

    def latest_path(self) -> str:
        """Return the path of the latest published version."""
        versions = self.published()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return versions[-1].path

    @contextmanager
    def draft(
        self,
        number: int | None = None,
        kind: str = "full",
        note: Callable[[], str] = str,
    ) -> Iterator[str]:
        """Yield a new version path to write to. On success, publish it with a marker containing ``note()``."""
        number = self.next_number() if number is None else number
        name = f"{number:08d}-{kind}-{uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        create_file(self.spark, f"{self.path}/_published/{name}", note())


class VersionedTable(VersionedFolder):
    """A versioned Parquet table.

    A write with an explicit ``number`` is idempotent: it is skipped if the table already has that
    version, so a replayed micro-batch is stored exactly once.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def replace(
        self,
        rows: DataFrame,
        number: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        if not self.has(number):
            with self.draft(number) as path:
                rows.select(*self.schema.names).write.partitionBy(
                    *partition_by
                ).parquet(path)

    def start_with(self, rows: DataFrame) -> None:
        """Write ``rows`` as version 0. If that version exists, verify that it was built from the same rows."""
        rows = rows.select(*self.schema.names)
        if self.has(0):
            self.require_source(0, rows)
            return
        with self.draft(0, note=lambda: digest) as path:
            digest = compute_content_digest(
                rows, write=lambda observed_df: observed_df.write.parquet(path)
            )

    def append(
        self,
        rows: DataFrame,
        number: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append rows as a patch. ``partition_by`` columns are outside the schema and affect only the file layout."""
        if not self.has(number):
            with self.draft(number, "patch") as path:
                rows.select(*self.schema.names, *partition_by).write.partitionBy(
                    *partition_by
                ).parquet(path)

    def compact(
        self, file_bytes: int = TARGET_FILE_BYTES, fewest_patches: int = 1
    ) -> None:
        """Compact patches into files of about ``file_bytes``, once there are at least ``fewest_patches``.

        Previously compacted versions that have reached that size are skipped, so a growing log is not
        rewritten repeatedly. The result reuses the version number of the last patch.
        """
        versions = self.current()
        start = next(
            (index for index, version in enumerate(versions) if version.is_patch),
            len(versions),
        )
        if len(versions) - start < fewest_patches:
            return
        while (
            start and get_folder_size(self.spark, versions[start - 1].path) < file_bytes
        ):
            start -= 1
        to_compact = versions[start:]
        num_files = math.ceil(
            sum(get_folder_size(self.spark, version.path) for version in to_compact)
            / file_bytes
        )
        with self.draft(to_compact[-1].number, f"since{to_compact[0].first}") as path:
            self._read(to_compact).repartition(max(1, num_files)).write.parquet(path)

    def read(self) -> DataFrame:
        return self._read(self.current())

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        nested = any(version.is_patch for version in versions)
        return read_folders(
            self.spark, self.schema, [version.path for version in versions], nested
        )


class MergeTable:
    """A keyed merge-on-read table whose upsert cost is proportional to the batch size.

    ``resolve`` reduces rows to one per key, and must return the same result however the rows are
    batched or duplicated. Each batch is stored as a patch and merged with the rest at read time.
    Once ``max_patches`` have accumulated, they are compacted into a new full version.
    """

    def __init__(
        self,
        table: VersionedTable,
        resolve: Callable[[DataFrame], DataFrame],
        max_patches: int = 16,
    ) -> None:
        self.table = table
        self.resolve = resolve
        self.max_patches = max_patches

    def merge(self, batch_df: DataFrame, number: int | None = None) -> None:
        batch_df = batch_df.select(*self.table.schema.names)
        if len(self.table.current()) > self.max_patches:
            self.table.replace(
                self.resolve(self.table.read().unionByName(batch_df)), number
            )
        else:
            self.table.append(self.resolve(batch_df), number)

    def compact(self) -> None:
        """Compact the patches into a full version now, so that reads avoid a shuffle.

        The result reuses the version number of the last patch, since the next is reserved for the next batch.
        """
        if len(versions := self.table.current()) > 1:
            with self.table.draft(versions[-1].number) as path:
                self.read().write.parquet(path)

    def read(self) -> DataFrame:
        df = self.table.read()
        return (
            self.resolve(df).select(*df.columns)
            if len(self.table.current()) > 1
            else df
        )

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the rows for the given keys, filtering before ``resolve`` is applied."""
        return self.resolve(self.table.read().join(keys, keys.columns, "left_semi"))


def read_folders(
    spark: SparkSession,
    schema: StructType,
    folders: Sequence[str],
    nested: bool = False,
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none.

    With ``nested``, use recursive file lookup instead of partition discovery.
    """
    if not folders:
        return spark.range(0).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    return (
        spark.read.schema(schema)
        .parquet(*folders, recursiveFileLookup=nested)
        .select(*schema.names)
    )


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``rows`` as a new full version of the table at ``path``, and read it back."""
    table = VersionedTable(rows.sparkSession, path, rows.schema)
    table.replace(rows, partition_by=partition_by)
    return table.read()
