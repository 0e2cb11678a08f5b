"""Extract house attributes that appear only in the register's free-text description."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.parsing import text_or_null
from hearthroll.operators.cleaning import get_column_parsers
from hearthroll.sources.tables import read_houses

# Match the lowercase Russian phrases for "floors: N", "walls: ..." and "roof renewed in NNNN".
FLOORS_PATTERN = "этажей: ([0-9]+)"
WALLS_PATTERN = "стены:([^.,]*)"
ROOF_RENEWAL_PATTERN = "кровля обновлена в ([0-9]{4}) году"


def with_description_attributes(houses: DataFrame) -> DataFrame:
    """Add ``floors``, ``wall_material`` and ``roof_year`` from the first match of each; null if missing or invalid."""
    text = F.lower("description")
    floors, walls, roof_year = (
        F.regexp_extract(text, pattern, 1)
        for pattern in (FLOORS_PATTERN, WALLS_PATTERN, ROOF_RENEWAL_PATTERN)
    )
    parse_year = get_column_parsers(houses.sparkSession)["maintenance_year"]
    return houses.withColumns(
        {
            "floors": floors.try_cast("int"),
            "wall_material": text_or_null(walls),
            "roof_year": parse_year(roof_year),
        }
    )


@job
def description_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each house's floor count, wall material and year of roof renewal from its description."""
    return with_description_attributes(
        read_houses(spark, data_dir, ["description"])
    ).drop("description")
