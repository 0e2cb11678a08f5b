"""Column definitions and table schemas for the housing register."""

from collections.abc import Mapping

# The columns of a register file, in file order, with their data types after cleaning.
REGISTER_TYPES = {
    "house_id": "bigint",
    "latitude": "double",
    "longitude": "double",
    "maintenance_year": "int",
    "square": "double",
    "population": "int",
    "region": "string",
    "locality_name": "string",
    "address": "string",
    "full_address": "string",
    "communal_service_id": "bigint",
    "description": "string",
}
REGISTER_COLUMNS = tuple(REGISTER_TYPES)
VALUE_COLUMNS = REGISTER_COLUMNS[1:]
TEXT_COLUMNS = tuple(
    name for name, dtype in REGISTER_TYPES.items() if dtype == "string"
)
NUMERIC_COLUMNS = tuple(name for name in REGISTER_COLUMNS if name not in TEXT_COLUMNS)

# Localities need a composite key because their names are not unique across regions.
LOCALITY_KEY = ("region", "locality_name")
# House columns included in rankings and extracts.
LISTING_COLUMNS = (
    "house_id",
    "region",
    "locality_name",
    "address",
    "square",
    "maintenance_year",
)

RAW_TYPES = dict.fromkeys(REGISTER_COLUMNS, "string")
LOAD_TYPES = {**REGISTER_TYPES, "decade": "int", "source_filename": "string"}
SERVING_TYPES = {**LOAD_TYPES, "loaded_at": "timestamp"}

MIN_VALID_YEAR = 1800


def to_ddl(types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())
