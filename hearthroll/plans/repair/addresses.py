"""Parse addresses, detect misspelled place names and find duplicate building records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.addresses import address_key, parse_address
from hearthroll.functions.geo import is_located, position
from hearthroll.operators.cleaning import drop_nulls
from hearthroll.operators.components import cluster_members, build_edges_by_key
from hearthroll.operators.joins import union_all
from hearthroll.operators.spelling import suggest_spellings
from hearthroll.schema import LOCALITY_KEY
from hearthroll.sources.tables import read_cleaned_table, read_houses
from hearthroll.storage.workspace import stage

# A position with more houses than this is a geocoder's default point, not a building.
MAX_HOUSES_PER_POSITION = 5

_ADDRESS_KEY_COLUMNS = (*LOCALITY_KEY, "address_key")


def _with_address_key(houses: DataFrame) -> DataFrame:
    return houses.withColumn("address_key", address_key(F.col("address"))).drop(
        "address"
    )


def find_duplicate_addresses(houses: DataFrame) -> DataFrame:
    """Return the addresses shared by multiple houses in a locality, ignoring case and punctuation."""
    return (
        _with_address_key(drop_nulls(houses, *LOCALITY_KEY, "address"))
        .groupBy(*_ADDRESS_KEY_COLUMNS)
        .agg(
            # count() ignores null keys. Filtering them out first would compute every key twice.
            F.count("address_key").alias("houses"),
            F.min("house_id").alias("first_house_id"),
            F.max("house_id").alias("last_house_id"),
            F.count_distinct("square").alias("distinct_squares"),
        )
        .filter(F.col("houses") > 1)
    )


def group_buildings(houses: DataFrame) -> DataFrame:
    """Assign each house a ``building_id``: the lowest id transitively linked to it by address or position."""
    houses = stage(_with_address_key(houses))
    address_edges = build_edges_by_key(
        drop_nulls(houses, *_ADDRESS_KEY_COLUMNS), "house_id", _ADDRESS_KEY_COLUMNS
    )
    position_edges = build_edges_by_key(
        houses.filter(is_located(position())),
        "house_id",
        ["latitude", "longitude"],
        MAX_HOUSES_PER_POSITION,
    )
    members = houses.select(
        F.col("house_id").alias("member"), F.col("house_id").alias("node")
    )
    return cluster_members(members, union_all([address_edges, position_edges])).toDF(
        "house_id", "building_id", "group_size"
    )


@job
def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each house's address into street type, street name, house number and block."""
    return (
        read_houses(spark, data_dir, ["address"])
        .withColumns(parse_address(F.col("address")))
        .drop("address")
    )


@job
def duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses registered under multiple ids, which the duplicate id check cannot detect."""
    return find_duplicate_addresses(
        read_houses(spark, data_dir, ["square", *LOCALITY_KEY, "address"])
    )


@job
def locality_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for locality names that are one edit from a more frequent name in the same region."""
    counts = (
        drop_nulls(read_cleaned_table(spark, data_dir), *LOCALITY_KEY)
        .groupBy(*LOCALITY_KEY)
        .count()
    )
    return suggest_spellings(counts, "locality_name", by=["region"]).select(
        *LOCALITY_KEY,
        "suggested_name",
        F.col("count").alias("name_rows"),
        F.col("suggested_count").alias("suggested_rows")
    )


@job
def same_building_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids of the same building, using connected components over equal addresses or positions."""
    return group_buildings(
        read_houses(
            spark, data_dir, ["latitude", "longitude", *LOCALITY_KEY, "address"]
        )
    )
