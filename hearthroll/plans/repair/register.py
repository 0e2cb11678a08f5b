"""Apply the corrections from the other repair jobs and publish a register ready for statistics and maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.operators.joins import join_sparse
from hearthroll.operators.spelling import correct_spelling
from hearthroll.plans.places.neighbours import find_invalid_positions
from hearthroll.plans.repair.values import impute_years, find_implausible_areas
from hearthroll.schema import LOCALITY_KEY, REGISTER_COLUMNS
from hearthroll.sources.tables import read_houses
from hearthroll.storage.versions import publish
from hearthroll.storage.workspace import resolve_output_folder, stage, temporary_stages


def _find_repair_candidates(houses: DataFrame) -> DataFrame:
    """Return one row per house with an invalid position, an implausible area or a year to impute."""
    invalid_positions = find_invalid_positions(houses).select(
        "house_id", F.col("reason").alias("position_fault")
    )
    implausible_areas = find_implausible_areas(houses).select(
        "house_id", F.col("reason").alias("area_fault")
    )
    imputed_years = impute_years(houses).filter(
        ~F.col("year_source").isin("register", "none")
    )
    return invalid_positions.join(implausible_areas, "house_id", "full").join(
        imputed_years, "house_id", "full"
    )


def repair_houses(houses: DataFrame) -> DataFrame:
    """Return the repaired register columns and a ``repairs`` column listing the changes (null if none).

    Place names are corrected first, so that each house is validated against its actual neighbours.
    Swapped coordinates are swapped back and missing years are imputed. Other invalid positions and
    areas are set to null, because the correct values cannot be inferred.
    """
    houses = stage(houses).withColumn("delivered", F.struct(*LOCALITY_KEY))
    houses = correct_spelling(houses, LOCALITY_KEY)

    is_position_valid = F.isnull("position_fault")
    is_swapped = F.col("position_fault") == "swapped"
    repair_labels = {
        **{
            name: F.when(F.col(name) != F.col(f"delivered.{name}"), "respelled")
            for name in LOCALITY_KEY
        },
        "position": F.col("position_fault"),
        "square": F.col("area_fault"),
        "maintenance_year": F.concat(F.lit("from_"), "year_source"),
    }
    repairs = F.concat_ws(
        ",",
        *(
            F.concat(F.lit(f"{field}:"), label)
            for field, label in repair_labels.items()
        ),
    )
    repaired_columns = {
        "latitude": F.when(is_position_valid, F.col("latitude")).when(
            is_swapped, F.col("longitude")
        ),
        "longitude": F.when(is_position_valid, F.col("longitude")).when(
            is_swapped, F.col("latitude")
        ),
        "square": F.when(F.isnull("area_fault"), F.col("square")),
        "maintenance_year": F.coalesce("maintenance_year", "filled_year"),
        "repairs": F.nullif(repairs, F.lit("")),
    }
    flagged_df = join_sparse(
        houses, _find_repair_candidates(houses), ["house_id"], "left"
    )
    return flagged_df.withColumns(repaired_columns).select(*REGISTER_COLUMNS, "repairs")


@job
def repaired_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per house with its names, position, area and year repaired, and a list of the repairs."""
    folder = resolve_output_folder(spark, output_dir, "repaired")
    with temporary_stages():
        return publish(repair_houses(read_houses(spark, data_dir)), f"{folder}/houses")
