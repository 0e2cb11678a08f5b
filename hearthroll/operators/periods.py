"""Build validity periods (SCD Type 2) from state events, without sorting a key's full history in one task.

Each key's events are split into time buckets of bounded size (the ``stretch`` column) and processed in three
window passes. The first detects changes within each bucket. The second links a key's buckets, using only
their first and last events. The third propagates the resulting version numbers to the events in between.
Only a digest of each state passes through the windows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthroll.functions.dates import periods_since_epoch, epoch_hour
from hearthroll.functions.rows import row_fingerprint
from hearthroll.operators.cleaning import drop_nulls
from hearthroll.operators.joins import join_lookup, join_null_safe, union_all
from hearthroll.settings import get_rows_per_salt
from hearthroll.storage.workspace import stage


def with_time_buckets(events: DataFrame, key: str) -> DataFrame:
    """Add the time bucket ``stretch``: the event's hour, split by row count if the key has too many events in it."""
    limit = get_rows_per_salt(events.sparkSession)
    event_time = F.col("valid_from")
    # A key has at most one event per microsecond, so no slot exceeds the row limit.
    slotted = events.withColumns(
        {"hour": epoch_hour(event_time), "slot": periods_since_epoch(event_time, limit)}
    )
    cum_count = F.sum("count").over(Window.partitionBy(key, "hour").orderBy("slot"))
    parts = (
        slotted.groupBy(key, "hour", "slot")
        .count()
        .withColumn("part", F.floor(cum_count / limit))
        .drop("count")
    )
    return (
        join_lookup(
            slotted, parts.filter(F.col("part") > 0), [key, "hour", "slot"], "left"
        )
        .withColumn("stretch", F.struct("hour", "part"))
        .drop("hour", "slot", "part")
    )


def _compute_period_bounds(events: DataFrame, key: str) -> DataFrame:
    state = F.col("state")
    is_first = F.col("opens")
    is_repeat = F.col("is_repeat")

    by_bucket = Window.partitionBy(key, "stretch").orderBy("valid_from")
    changes = (
        events.withColumns(
            {
                "opens": F.row_number().over(by_bucket) == 1,
                "previous": F.lag(state).over(by_bucket),
            }
        )
        .filter(is_first | ~state.eqNullSafe(F.col("previous")))
        .withColumns(
            {
                "valid_to": F.lead("valid_from").over(by_bucket),
                "begun_since_opening": F.count_if(~is_first & state.isNotNull()).over(
                    by_bucket
                ),
            }
        )
    )

    # A bucket's interior events get their own window partition (``lane``), so this pass does not affect them.
    by_lane = Window.partitionBy(key, "lane")
    ascending_window = by_lane.orderBy("valid_from")
    lookahead_window = by_lane.orderBy(F.desc("valid_from")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    new_periods = F.when(
        is_first, (state.isNotNull() & ~is_repeat).cast("int")
    ).otherwise(F.col("begun_since_opening"))
    first_change = F.when(is_repeat, F.col("valid_to")).otherwise(F.col("valid_from"))
    linked_changes = (
        changes.withColumn(
            "lane", F.when(~is_first & F.isnotnull("valid_to"), F.col("stretch"))
        )
        .withColumn(
            "is_repeat",
            is_first & state.eqNullSafe(F.lag(state).over(ascending_window)),
        )
        .withColumn("begun_so_far", F.sum(new_periods).over(ascending_window))
        .withColumn(
            "valid_to",
            F.coalesce("valid_to", F.min(first_change).over(lookahead_window)),
        )
    )

    version = F.first("begun_so_far").over(by_bucket) + F.col("begun_since_opening")
    return (
        linked_changes.withColumn("version", version.cast("int"))
        .filter(state.isNotNull() & ~is_repeat)
        .select(key, "version", "valid_from", "valid_to")
    )


def build_validity_periods(
    events: DataFrame, key: str, initial: DataFrame | None = None
) -> DataFrame:
    """Return ``version``, ``valid_from``, ``valid_to`` and ``state`` for each period of unchanged state.

    ``events`` must have at most one ``state`` per key and ``valid_from``. A null state is a tombstone: it
    closes a period without opening a new one. Null timestamps sort first. ``valid_to`` is exclusive, and
    null for open periods.

    Events without a timestamp may be passed separately as ``initial``. They are not staged, and go through
    the windows only for keys that have later events. In that case, events with a null key are dropped.
    """
    state_type = events.schema["state"].dataType
    fields = {
        f"state.{field.name}": field.dataType.simpleString()
        for field in getattr(state_type, "fields", ())
    }
    digest = F.when(
        F.isnotnull("state"),
        row_fingerprint(fields or {"state": state_type.simpleString()}),
    )
    events = stage(events.withColumn("digest", digest))
    states = events.select(key, "valid_from", "state")
    digests = with_time_buckets(
        events.select(key, "valid_from", F.col("digest").alias("state")), key
    )
    if initial is None:
        return join_null_safe(
            _compute_period_bounds(digests, key), states, [key, "valid_from"]
        )

    # Spark would filter null keys from only one branch. Filtering both lets them reuse scans and shuffles.
    initial = drop_nulls(initial, key, "state")
    digests = drop_nulls(digests, key)
    changed_keys = stage(events.select(key).distinct())
    initial_digests = initial.join(changed_keys, key).select(
        key, "valid_from", digest.alias("state")
    )
    bounds = _compute_period_bounds(union_all([digests, initial_digests]), key)
    initial_bounds = bounds.filter(F.isnull("valid_from")).drop("valid_from")
    initial_periods = initial.join(initial_bounds, key, "left").fillna({"version": 1})
    return union_all(
        [join_null_safe(bounds, states, [key, "valid_from"]), initial_periods]
    )
