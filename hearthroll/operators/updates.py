"""Operators for the update feed and the register table it is merged into.

An update is either a full replacement record or a withdrawal. Updates can arrive late, duplicated
and out of order, so the latest is the one with the greatest ``changed_at``, then ``update_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthroll.functions.parsing import is_valid_id, to_id
from hearthroll.operators.cleaning import drop_nulls, filter_valid_ids
from hearthroll.operators.deduplication import latest_rows
from hearthroll.schema import REGISTER_TYPES, VALUE_COLUMNS, to_ddl
from hearthroll.storage.versions import MergeTable, VersionedTable

UPDATE_ORDER = ("changed_at", "update_id")
_CHANGE_TYPES = {
    "update_id": "bigint",
    "changed_at": "timestamp",
    "withdrawn": "boolean",
}


def get_rejected_updates(raw_updates: DataFrame) -> DataFrame:
    """Return the raw updates that cannot be applied, with a ``reason`` of ``invalid_id`` or ``no_time``."""
    reason = F.when(~is_valid_id(to_id(F.col("house_id"))), "invalid_id").when(
        F.isnull("changed_at"), "no_time"
    )
    return drop_nulls(raw_updates.withColumn("reason", reason), "reason")


def usable(
    cleaned_updates: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Keep updates with a valid id and non-null ``changed_at``, selecting the id, change metadata and ``columns``."""
    return drop_nulls(filter_valid_ids(cleaned_updates), "changed_at").select(
        "house_id", *_CHANGE_TYPES, *columns
    )


def to_initial_state(houses: DataFrame) -> DataFrame:
    """Convert export rows to the update schema. Their ``changed_at`` is null, so any real update supersedes them."""
    null_metadata = {
        name: F.lit(None).cast(data_type) for name, data_type in _CHANGE_TYPES.items()
    }
    return houses.withColumns({**null_metadata, "withdrawn": F.lit(False)})


def latest_per_house(updates: DataFrame) -> DataFrame:
    return latest_rows(updates, ["house_id"], UPDATE_ORDER)


def filter_active(states: DataFrame) -> DataFrame:
    """Return the houses that have not been withdrawn."""
    return states.filter(~F.col("withdrawn"))


def open_register_table(
    spark: SparkSession, path: str, columns: Sequence[str] = VALUE_COLUMNS
) -> MergeTable:
    """Open the table that holds the latest update for each house.

    Withdrawals are kept as tombstones so that an older, late-arriving update cannot undo them.
    """
    types = {
        "house_id": "bigint",
        **_CHANGE_TYPES,
        **{name: REGISTER_TYPES[name] for name in columns},
    }
    return MergeTable(VersionedTable(spark, path, to_ddl(types)), latest_per_house)
