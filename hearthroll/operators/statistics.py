"""Summary statistics for houses, computed overall or grouped by the columns in ``by``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthroll.functions.aggregates import histogram_mean, histogram_median, total
from hearthroll.functions.rows import sort_key
from hearthroll.operators.cleaning import drop_nulls, with_decade

_EXTREME_DETAIL_COLUMNS = ("house_id", "locality_name", "address", "square")
_AREA_SIGN = {"max": -1, "min": 1}


def missing_value_conditions() -> dict[str, Column]:
    """Return the null checks used in reports, keyed by the name of their count column."""
    return {
        "missing_years": F.isnull("maintenance_year"),
        "missing_squares": F.isnull("square"),
        "missing_coordinates": F.isnull("latitude") | F.isnull("longitude"),
    }


def count_missing_values(houses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count`` and the counts of rows missing a year, an area or a coordinate."""
    missing_counts = [
        F.count_if(condition).alias(name)
        for name, condition in missing_value_conditions().items()
    ]
    return houses.groupBy(*by).agg(F.count("*").alias("row_count"), *missing_counts)


def year_averages(weight_column: str) -> list[Column]:
    """Return ``average_year`` and ``median_year`` aggregates for an input with one weighted row per year."""
    return [
        histogram_mean("maintenance_year", weight_column).alias("average_year"),
        histogram_median("maintenance_year", weight_column).alias("median_year"),
    ]


def compute_year_stats(houses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean and lower median year built. Counting per year first keeps both exact."""
    return (
        houses.groupBy(*by, "maintenance_year")
        .count()
        .groupBy(*by)
        .agg(*year_averages("count"))
    )


def count_by_region_and_year(houses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run ``count_missing_values`` per region and year and add ``decade``. Most report metrics derive from this."""
    return with_decade(
        count_missing_values(houses, [*by, "region", "maintenance_year"])
    )


def sum_missing_value_counts() -> list[Column]:
    """Return aggregates that sum the counts from ``count_missing_values``."""
    return [
        total(name).alias(name) for name in ("row_count", *missing_value_conditions())
    ]


def decade_counts(houses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the house ``count`` per construction ``decade``, excluding null decades."""
    return drop_nulls(with_decade(houses), "decade").groupBy(*by, "decade").count()


def find_area_extremes(
    houses: DataFrame, extremes: Sequence[str] = ("max", "min"), by: Sequence[str] = ()
) -> DataFrame:
    """Find each region's largest and smallest house in a single aggregation. Ties go to the lowest id."""
    region_extremes = (
        drop_nulls(houses, "region", "square")
        .groupBy(*by, "region")
        .agg(
            *(
                F.min(
                    sort_key(
                        F.col("square") * _AREA_SIGN[extreme], _EXTREME_DETAIL_COLUMNS
                    )
                ).alias(extreme)
                for extreme in extremes
            )
        )
    )
    extreme_structs = [
        F.struct(
            *(f"{extreme}.{name}" for name in _EXTREME_DETAIL_COLUMNS),
            F.lit(extreme).alias("extreme"),
        )
        for extreme in extremes
    ]
    return region_extremes.select(*by, "region", F.inline(F.array(*extreme_structs)))
