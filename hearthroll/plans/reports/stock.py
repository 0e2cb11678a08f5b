"""Housing stock aggregates. Houses are deduplicated, and only positive areas and populations are summed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.aggregates import histogram_median, sum_positive, total
from hearthroll.functions.dates import decade_of
from hearthroll.operators.cleaning import drop_nulls, with_decade
from hearthroll.operators.joins import join_lookup, union_all
from hearthroll.schema import MIN_VALID_YEAR, LOCALITY_KEY
from hearthroll.settings import get_reporting_year
from hearthroll.sources.tables import read_houses
from hearthroll.storage.workspace import stage

_SERVICE_COLUMN = "communal_service_id"
_TOTAL_COLUMNS = ("houses", "total_square", "residents")


def _total_aggregates() -> list[Column]:
    return [
        F.count("*").alias("houses"),
        sum_positive("square").alias("total_square"),
        sum_positive("population").alias("residents"),
    ]


def roll_up_stock(houses: DataFrame) -> DataFrame:
    """Compute totals at each ``level``: locality, region and total. Pre-aggregates by locality before the rollup."""
    is_inhabited = (F.col("square") > 0) & (F.col("population") > 0)
    locality_totals = houses.groupBy(*LOCALITY_KEY).agg(
        *_total_aggregates(),
        F.sum(F.when(is_inhabited, F.col("square"))).alias("inhabited_square"),
        F.sum(F.when(is_inhabited, F.col("population"))).alias("inhabitants"),
    )
    # A zero-count placeholder row ensures the rollup emits a grand total even for empty input.
    placeholder_row = houses.sparkSession.range(1).select(F.lit(0).alias("houses"))
    level = (
        F.when(F.grouping("region") == 1, "total")
        .when(F.grouping("locality_name") == 1, "region")
        .otherwise("locality")
    )
    return (
        union_all([locality_totals, placeholder_row])
        .rollup(*LOCALITY_KEY)
        .agg(
            level.alias("level"),
            *(total(name).alias(name) for name in _TOTAL_COLUMNS),
            (F.sum("inhabited_square") / F.sum("inhabitants")).alias(
                "square_per_resident"
            ),
        )
        .select("level", *LOCALITY_KEY, *_TOTAL_COLUMNS, "square_per_resident")
        .filter((F.col("houses") > 0) | (F.col("level") == "total"))
    )


def compute_growth_by_decade(houses: DataFrame) -> DataFrame:
    """Compute houses and area built per region and decade up to the reporting year, with cumulative house counts."""
    region_totals = (
        with_decade(drop_nulls(houses, "region", "maintenance_year"))
        .groupBy("region", "decade")
        .agg(
            F.struct(
                F.count("*").alias("houses"), sum_positive("square").alias("square")
            ).alias("built")
        )
        .groupBy("region")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("decade", "built"))).alias(
                "by_decade"
            )
        )
    )
    first_decade, last_decade = (
        decade_of(F.lit(year))
        for year in (MIN_VALID_YEAR, get_reporting_year(houses.sparkSession))
    )
    decade_totals = F.try_element_at("by_decade", F.col("decade"))
    decades = region_totals.withColumn(
        "decade", F.explode(F.sequence(first_decade, last_decade, F.lit(10)))
    ).select(
        "region",
        "decade",
        F.zeroifnull(decade_totals["houses"]).alias("houses"),
        F.zeroifnull(decade_totals["square"]).alias("built_square"),
    )
    region_window = Window.partitionBy("region")
    running_total = F.sum("houses").over(region_window.orderBy("decade"))
    return decades.withColumns(
        {
            "cumulative_houses": running_total,
            "cumulative_share": running_total / F.sum("houses").over(region_window),
        }
    )


def summarize_services(houses: DataFrame) -> DataFrame:
    """Compute each management company's totals, median year, and share of the region where it has most houses."""
    subtotals = stage(
        houses.groupBy(_SERVICE_COLUMN, "region", "maintenance_year").agg(
            *_total_aggregates()
        )
    )
    service_subtotals = drop_nulls(subtotals, _SERVICE_COLUMN)
    sum_exprs = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    portfolios = (
        service_subtotals.groupBy(_SERVICE_COLUMN, "maintenance_year")
        .agg(*sum_exprs)
        .groupBy(_SERVICE_COLUMN)
        .agg(
            *sum_exprs,
            histogram_median("maintenance_year", "houses").alias("median_year"),
        )
    )
    region_coverage = (
        drop_nulls(service_subtotals, "region")
        .groupBy(_SERVICE_COLUMN, "region")
        .agg(F.sum("houses").alias("there"))
        .groupBy(_SERVICE_COLUMN)
        .agg(
            F.count("*").alias("regions"),
            F.min_by("region", F.struct(-F.col("there"), "region")).alias(
                "main_region"
            ),
            F.max("there").alias("main_houses"),
        )
    )
    region_sizes = subtotals.groupBy(F.col("region").alias("main_region")).agg(
        F.sum("houses").alias("region_houses")
    )
    return portfolios.join(
        join_lookup(region_coverage, region_sizes, ["main_region"]),
        _SERVICE_COLUMN,
        "left",
    ).select(
        _SERVICE_COLUMN,
        "houses",
        F.zeroifnull("regions").alias("regions"),
        "total_square",
        "residents",
        "median_year",
        "main_region",
        (F.col("main_houses") / F.col("region_houses")).alias("main_region_share"),
    )


@job
def stock_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total houses, area and residents by locality, by region and nationally, with the area per resident."""
    return roll_up_stock(
        read_houses(spark, data_dir, ["square", "population", *LOCALITY_KEY])
    )


@job
def region_decade_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's housing stock growth by decade, including decades with no construction."""
    return compute_growth_by_decade(
        read_houses(spark, data_dir, ["maintenance_year", "square", "region"])
    )


@job
def service_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each management company's portfolio and its share of the houses in its main region."""
    columns = ["maintenance_year", "square", "population", "region", _SERVICE_COLUMN]
    return summarize_services(read_houses(spark, data_dir, columns))
