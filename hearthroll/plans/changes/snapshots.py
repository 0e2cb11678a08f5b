"""Compare two exports: row-level diffs, regional drift, and incremental counts by region and decade."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.aggregates import total
from hearthroll.operators.cleaning import with_decade
from hearthroll.operators.joins import union_all
from hearthroll.schema import VALUE_COLUMNS
from hearthroll.sources.tables import (
    CURRENT_EXPORT,
    PRIOR_EXPORT,
    read_cleaned_table,
    read_houses,
)
from hearthroll.storage.versions import VersionedTable, compute_content_digest
from hearthroll.storage.workspace import resolve_output_folder, stage, temporary_stages

_SIDES = ("prior", "current")
_CELL_COLUMNS = ("region", "decade")
_COUNTS_SCHEMA = "region string, decade int, prior_count bigint, moved_in bigint, moved_out bigint, current_count bigint"


def find_differing_houses(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return houses that differ between two tables, with ``prior`` and ``current`` structs (null if absent)."""
    values = F.struct(*prior.drop("house_id").columns)
    before, after = (
        houses.select("house_id", values.alias(side))
        for side, houses in zip(_SIDES, (prior, current))
    )
    return before.join(after, "house_id", "full").filter(
        ~F.col("prior").eqNullSafe(F.col("current"))
    )


def diff_houses(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per ``added``, ``removed`` or ``changed`` house, listing the changed columns."""
    change_type = (
        F.when(F.isnull("prior"), "added")
        .when(F.isnull("current"), "removed")
        .otherwise("changed")
    )
    changed_columns = [
        F.when(~F.col(f"prior.{name}").eqNullSafe(F.col(f"current.{name}")), name)
        for name in VALUE_COLUMNS
    ]
    return find_differing_houses(prior, current).select(
        "house_id",
        change_type.alias("change"),
        F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        *(F.col(f"{side}.square").alias(f"{side}_square") for side in _SIDES),
    )


def compute_drift_by_region(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Compare each region's row count, share of missing years and decade distribution across two exports.

    ``decade_shift`` is the total variation distance between the two distributions over decades.
    """
    combined = union_all(
        with_decade(houses).select(*_CELL_COLUMNS, F.lit(side).alias("side"))
        for side, houses in zip(_SIDES, (prior, current))
    )
    cell_counts = combined.groupBy(*_CELL_COLUMNS).agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in _SIDES)
    )
    for side in _SIDES:
        known_year_count = F.when(F.isnotnull("decade"), F.col(side))
        cell_counts = cell_counts.withColumn(
            f"{side}_share",
            F.try_divide(
                known_year_count,
                F.sum(known_year_count).over(Window.partitionBy("region")),
            ),
        )
    missing_year_counts = {
        side: total(F.when(F.isnull("decade"), F.col(side))) for side in _SIDES
    }
    return cell_counts.groupBy("region").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in _SIDES),
        *(
            F.try_divide(missing_year_counts[side], F.sum(side)).alias(
                f"{side}_missing_share"
            )
            for side in _SIDES
        ),
        (F.sum(F.abs(F.col("prior_share") - F.col("current_share"))) / 2).alias(
            "decade_shift"
        ),
    )


def count_cell_moves(prior_cells: DataFrame, current_cells: DataFrame) -> DataFrame:
    """Count the houses that entered (``moved_in``) and left (``moved_out``) each (region, decade) cell."""
    unpivoted = find_differing_houses(prior_cells, current_cells).unpivot(
        [], list(_SIDES), "side", "cell"
    )
    return (
        unpivoted.filter(F.isnotnull("cell"))
        .groupBy(*(F.col(f"cell.{name}").alias(name) for name in _CELL_COLUMNS))
        .agg(
            F.count_if(F.col("side") == "current").alias("moved_in"),
            F.count_if(F.col("side") == "prior").alias("moved_out"),
        )
    )


class IncrementalCellCounts:
    """Stored house counts by region and decade, updated incrementally from the deltas between exports.

    Exports are numbered and each number is applied once, so every step is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, _COUNTS_SCHEMA)

    def advance(
        self, prior_cells: DataFrame, current_cells: DataFrame, export_number: int
    ) -> None:
        """Update the counts to this export, first initializing them from the prior export if the table is new.

        Raises ``SourceChangedError`` if either export number was already applied with different source data.
        """
        if not self.table.published():
            initial_deltas = prior_cells.groupBy(*_CELL_COLUMNS).agg(
                F.count("*").alias("moved_in"), F.lit(0).alias("moved_out")
            )
            self._apply(initial_deltas, prior_cells, export_number - 1)
        elif not self.table.has(export_number - 1) or self.table.has(export_number + 1):
            raise ValueError(
                f"Export {export_number} is out of turn: the next one is {self.table.next_number()}"
            )
        else:
            self.table.require_source(export_number - 1, prior_cells)
        if self.table.has(export_number):
            self.table.require_source(export_number, current_cells)
        else:
            self._apply(
                count_cell_moves(prior_cells, current_cells),
                current_cells,
                export_number,
            )

    def _apply(
        self, deltas: DataFrame, resulting_cells: DataFrame, export_number: int
    ) -> None:
        nonzero_counts = self.table.read().filter(F.col("current_count") > 0)
        counts = (
            union_all(
                [
                    nonzero_counts.select(
                        *_CELL_COLUMNS, F.col("current_count").alias("prior_count")
                    ),
                    deltas,
                ]
            )
            .groupBy(*_CELL_COLUMNS)
            .agg(
                *(
                    total(name).alias(name)
                    for name in ("prior_count", "moved_in", "moved_out")
                )
            )
            .withColumn(
                "current_count",
                F.col("prior_count") + F.col("moved_in") - F.col("moved_out"),
            )
        )
        with self.table.draft(
            export_number, note=lambda: compute_content_digest(resulting_cells)
        ) as path:
            counts.write.parquet(path)


@job
def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the houses that were added, removed or changed since the prior export."""
    return diff_houses(
        read_houses(spark, data_dir, table=PRIOR_EXPORT), read_houses(spark, data_dir)
    )


@job
def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regional row counts, completeness and age distribution before an export replaces the prior one."""
    return compute_drift_by_region(
        read_cleaned_table(spark, data_dir, PRIOR_EXPORT),
        read_cleaned_table(spark, data_dir),
    )


@job
def incremental_decade_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_number: int = 1,
) -> DataFrame:
    """Store the prior export's counts by region and decade, then apply the deltas from the current export.

    To apply a later export, pass the same ``output_dir`` and the next ``export_number``.
    Reusing an already applied export number with different data is rejected.
    """
    prior, current = (
        with_decade(
            read_houses(spark, data_dir, ["maintenance_year", "region"], export)
        ).select("house_id", *_CELL_COLUMNS)
        for export in (PRIOR_EXPORT, CURRENT_EXPORT)
    )
    counts = IncrementalCellCounts(
        spark, f"{resolve_output_folder(spark, output_dir, 'counts')}/decade_counts"
    )
    with temporary_stages():
        counts.advance(stage(prior), stage(current), export_number)
    return counts.table.read()
