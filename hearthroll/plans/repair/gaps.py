"""Find gaps in house numbering, which may indicate houses missing from the register."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.addresses import (
    parse_address,
    normalize_address,
    normalize_name,
    extract_street_type,
)
from hearthroll.operators.cleaning import drop_nulls
from hearthroll.operators.joins import join_lookup
from hearthroll.operators.spelling import correct_spelling
from hearthroll.schema import LOCALITY_KEY
from hearthroll.sources.tables import read_houses
from hearthroll.storage.workspace import stage

_NAME_COLUMNS = (*LOCALITY_KEY, "street")
_STREET_SIDE_KEY = ("shown", "parity")
# Each street side is split into blocks of 2**_BLOCK_BITS numbers. Gaps are found within blocks, then between them.
_BLOCK_BITS = 16


def _parse_house_numbers(houses: DataFrame) -> DataFrame:
    """Return each house's normalized names, ``street_type``, ``number`` and original ``spelling``."""
    address, parts = F.col("address"), F.col("parts")
    street = F.nullif(F.get(parts, 0), F.lit(""))
    parsed_df = houses.withColumn("parts", normalize_address(address)).select(
        *(normalize_name(F.col(name)).alias(name) for name in LOCALITY_KEY),
        street.alias("street"),
        extract_street_type(address).alias("street_type"),
        F.regexp_substr(F.get(parts, 1), F.lit(r"\A[0-9]+"))
        .try_cast("bigint")
        .alias("number"),
        F.struct(
            *LOCALITY_KEY,
            F.coalesce(parse_address(address)["street_name"], street).alias("name"),
        ).alias("spelling"),
    )
    return stage(
        correct_spelling(
            drop_nulls(stage(parsed_df), *_NAME_COLUMNS, "number"), _NAME_COLUMNS
        )
    )


def _get_distinct_street_numbers(parsed_df: DataFrame) -> DataFrame:
    """Return each street's distinct house numbers, with the street's most common spelling in ``shown``."""
    number = F.col("number")
    street_type = F.col("kind")
    spelling = F.col("spelling")
    name_window = Window.partitionBy(*_NAME_COLUMNS).orderBy(
        street_type.isNull(), F.desc("houses"), street_type
    )
    display_name = F.struct(
        *(spelling[name].alias(name) for name in LOCALITY_KEY),
        street_type,
        spelling["name"],
    )
    streets = (
        parsed_df.groupBy(*_NAME_COLUMNS, F.col("street_type").alias("kind"))
        .agg(
            F.count("*").alias("houses"),
            F.mode("spelling", deterministic=True).alias("spelling"),
            F.min(number).alias("lowest"),
            F.max(number).alias("highest"),
        )
        .withColumn("is_main", F.row_number().over(name_window) == 1)
        .filter(F.col("is_main") | street_type.isNotNull())
        .select(
            *_NAME_COLUMNS,
            "kind",
            "is_main",
            "lowest",
            "highest",
            display_name.alias("shown"),
        )
    )
    is_fallback_match = F.col("is_main") | number.between(
        F.col("lowest"), F.col("highest")
    )
    is_match = F.when(F.isnull("street_type"), is_fallback_match).otherwise(
        F.col("street_type") == street_type
    )
    return (
        join_lookup(parsed_df, streets, _NAME_COLUMNS)
        .filter(is_match)
        .select("shown", "number")
        .distinct()
    )


def find_numbering_gaps(houses: DataFrame) -> DataFrame:
    """Return each range of missing numbers between two registered houses on the odd or even side of a street.

    Street matching tolerates case, homoglyphs, rare misspellings and free-form addresses such as ``Мира 7``,
    but distinguishes street types, such as lane and street. A house with no street type is assigned to the
    same-named street with the most houses, and also fills a gap on the others. Only the leading digits of a
    house number are used, so 7 and 7А are the same.
    """
    number = F.col("number")
    street_numbers = stage(
        _get_distinct_street_numbers(_parse_house_numbers(houses))
    ).withColumns({"parity": number % 2, "block": F.shiftright(number, _BLOCK_BITS)})
    block_window = Window.partitionBy(*_STREET_SIDE_KEY, "block").orderBy(number)
    within_block_pairs = street_numbers.select(
        "shown", number, F.lead(number).over(block_window)
    )
    cross_block_pairs = (
        street_numbers.groupBy(*_STREET_SIDE_KEY, "block")
        .agg(F.min(number).alias("first"), F.max(number).alias("last"))
        .select(
            "shown",
            "last",
            F.lead("first").over(
                Window.partitionBy(*_STREET_SIDE_KEY).orderBy("block")
            ),
        )
    )
    adjacent_pairs = within_block_pairs.union(cross_block_pairs).toDF(
        "shown", "number", "next"
    )
    step = F.col("next") - number
    return (
        adjacent_pairs.filter(step > 2)
        .select("shown.*", number + 2, F.col("next") - 2, F.shiftright(step, 1) - 1)
        .toDF(
            *LOCALITY_KEY,
            "street_type",
            "street_name",
            "first_missing",
            "last_missing",
            "missing_numbers",
        )
    )


@job
def street_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each street's house numbers, which may indicate houses missing from the register."""
    return find_numbering_gaps(read_houses(spark, data_dir, [*LOCALITY_KEY, "address"]))
