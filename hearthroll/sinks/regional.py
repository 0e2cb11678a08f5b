"""A table partitioned by region, so that each region can be read or overwritten independently."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthroll.operators.joins import join_lookup
from hearthroll.storage.filesystem import list_child_names
from hearthroll.storage.versions import VersionedFolder, read_folders

# The partition value is a hash of the region, and the name itself stays in the data. This lets names
# round-trip even if they differ only in case or are not valid in a file system path.
_PARTITION_COLUMN = "region_key"
_PARTITION_VALUE_PREFIX = "md5_"
_NULL_REGION_PARTITION = "none"


def _partition_folder_name(region: str | None) -> str:
    key = (
        _NULL_REGION_PARTITION
        if region is None
        else _PARTITION_VALUE_PREFIX + hashlib.md5(region.encode("utf-8")).hexdigest()
    )
    return f"{_PARTITION_COLUMN}={key}"


def _write_by_region(df: DataFrame, path: str) -> None:
    key = F.coalesce(
        F.concat(F.lit(_PARTITION_VALUE_PREFIX), F.md5("region")),
        F.lit(_NULL_REGION_PARTITION),
    )
    # Rebalance so that a small region is written as one file and a large one is split across tasks.
    df.withColumn(_PARTITION_COLUMN, key).hint(
        "rebalance", _PARTITION_COLUMN
    ).write.partitionBy(_PARTITION_COLUMN).parquet(path)


class RegionalTable:
    """A versioned table in which a patch supersedes entire region partitions from earlier versions."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.schema = schema
        self.files = VersionedFolder(spark, path)

    def replace(self, df: DataFrame) -> None:
        with self.files.draft() as path:
            _write_by_region(df, f"{path}/rows")

    def replace_regions(self, regions: DataFrame, df: DataFrame) -> None:
        """Atomically overwrite each listed ``region`` with its rows in ``df``, emptying it if there are none."""
        with self.files.draft(kind="patch") as path:
            _write_by_region(regions, f"{path}/replaced")
            _write_by_region(
                join_lookup(df, regions, ["region"], "left_semi"), f"{path}/rows"
            )

    def read(self) -> DataFrame:
        return read_folders(
            self.spark, self.schema, list(self._region_folders().values())
        )

    def read_region(self, region: str | None) -> DataFrame:
        """Read one region, or the null-region rows for ``None``, without scanning other partitions."""
        folder = self._region_folders().get(_partition_folder_name(region))
        return read_folders(self.spark, self.schema, [folder] if folder else [])

    def _region_folders(self) -> dict[str, str]:
        folders: dict[str, str] = {}
        for version in self.files.current():
            for name in list_child_names(self.spark, f"{version.path}/replaced"):
                folders.pop(name, None)
            for name in list_child_names(self.spark, f"{version.path}/rows"):
                if name.startswith(_PARTITION_COLUMN):
                    folders[name] = f"{version.path}/rows/{name}"
        return folders
