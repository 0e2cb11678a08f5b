"""Impute missing years and detect implausible areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.addresses import extract_year_built
from hearthroll.operators.cleaning import get_column_parsers, drop_nulls, with_decade
from hearthroll.operators.joins import join_lookup
from hearthroll.operators.medians import exact_medians
from hearthroll.operators.statistics import compute_year_stats
from hearthroll.schema import LOCALITY_KEY
from hearthroll.sources.tables import read_houses
from hearthroll.storage.workspace import stage


def find_implausible_areas(houses: DataFrame, factor: float = 50.0) -> DataFrame:
    """Return houses whose area is ``not_positive`` or ``too_large`` (over ``factor`` times the ``peer_median``).

    The median is computed over houses in the same region and decade that have a positive area.
    """
    group_columns = ["region", "decade"]
    area = F.col("square")
    houses = stage(
        with_decade(drop_nulls(houses, "square")).select(
            "house_id", *group_columns, "square"
        )
    )
    medians = exact_medians(
        houses.filter(area > 0), group_columns, "square", "peer_median"
    )
    reason = F.when(area <= 0, "not_positive").when(
        area > F.col("peer_median") * factor, "too_large"
    )
    return drop_nulls(
        join_lookup(houses, medians, group_columns, "left").withColumn(
            "reason", reason
        ),
        "reason",
    )


def impute_years(houses: DataFrame) -> DataFrame:
    """Return each house's ``filled_year`` from the first non-null source, which is named in ``year_source``.

    In priority order, the sources are the ``register`` itself, the ``description``, and the median registered
    year in the ``locality`` and then in the ``region``. If all are null, ``year_source`` is ``none``.
    """
    parse_year = get_column_parsers(houses.sparkSession)["maintenance_year"]
    houses = stage(
        houses.select(
            "house_id",
            "maintenance_year",
            *LOCALITY_KEY,
            extract_year_built(F.col("description")).alias("stated"),
        )
    )
    sources = {
        "register": F.col("maintenance_year"),
        "description": parse_year(F.col("stated")),
    }
    enriched_df = houses
    for name, group_columns in (("locality", LOCALITY_KEY), ("region", ("region",))):
        medians = compute_year_stats(
            drop_nulls(houses, *group_columns), group_columns
        ).select(*group_columns, F.col("median_year").alias(f"{name}_year"))
        enriched_df = join_lookup(enriched_df, medians, group_columns, "left")
        sources[name] = F.col(f"{name}_year")
    year_source = F.coalesce(
        *(F.when(year.isNotNull(), name) for name, year in sources.items()),
        F.lit("none"),
    )
    return enriched_df.select(
        "house_id",
        F.coalesce(*sources.values()).alias("filled_year"),
        year_source.alias("year_source"),
    )


@job
def area_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the implausible floor areas that distort the rankings, for correction at the source."""
    return find_implausible_areas(
        read_houses(spark, data_dir, ["maintenance_year", "square", "region"])
    )


@job
def fill_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the year built from the description or from local medians, and record its source."""
    return impute_years(
        read_houses(spark, data_dir, ["maintenance_year", *LOCALITY_KEY, "description"])
    )
