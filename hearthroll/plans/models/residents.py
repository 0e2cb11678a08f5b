"""Model the number of residents as a function of floor area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.aggregates import total
from hearthroll.operators.cleaning import drop_nulls
from hearthroll.operators.joins import join_lookup
from hearthroll.sources.tables import read_houses
from hearthroll.storage.workspace import stage


def fit_residents_by_area(houses: DataFrame, min_houses: int = 10) -> DataFrame:
    """Fit a least-squares regression of ln(population) on ln(square) per region, using mergeable moments.

    ``estimated_missing_residents`` is the sum of the predictions for the region's houses with a null
    population. Regions with too few houses, or with constant area or population, are excluded.
    """
    houses = stage(
        drop_nulls(houses, "region")
        .filter(F.col("square") > 0)
        .select("region", "square", "population")
    )
    x, y = F.log("square"), F.log("population")
    regressions = (
        houses.filter(F.col("population") > 0)
        .groupBy("region")
        .agg(
            F.count("*").alias("houses"),
            F.regr_intercept(y, x).alias("intercept"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_r2(y, x).alias("r_squared"),
            (
                (F.min("square") < F.max("square"))
                & (F.min("population") < F.max("population"))
            ).alias("varies"),
        )
        .filter((F.col("houses") >= min_houses) & F.col("varies"))
        .drop("varies")
    )
    estimate = F.when(
        F.isnull("population"), F.exp(F.col("intercept") + F.col("slope") * x)
    )
    return (
        join_lookup(houses, regressions, ["region"])
        .groupBy(*regressions.columns)
        .agg(total(estimate).alias("estimated_missing_residents"))
    )


@job
def residents_by_area_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress population on floor area per region and estimate the residents missing from the register."""
    return fit_residents_by_area(
        read_houses(spark, data_dir, ["square", "population", "region"])
    )
