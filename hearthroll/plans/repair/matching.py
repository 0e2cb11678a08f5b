"""Fuzzy-match the records of the same building across exports and ids.

Names are first normalized, and rare misspellings are corrected. Two records then
match under any of these rules, and matches are transitive:

``id``        the same id in both exports, confirmed by position, address or area
``address``   the same region, locality, street and number
``nearby``    the same street and number at nearby positions, regardless of locality name
``position``  the same number at exactly the same position, regardless of street name
``typo``      the same number at nearby positions, with street names one edit apart, regardless of frequency

Each rule is a key that matching records share, which avoids pairwise comparison without dropping candidates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.functions.addresses import normalize_address, normalize_name
from hearthroll.functions.geo import AXES, cartesian, distance_m, is_located, position
from hearthroll.operators.cleaning import drop_nulls
from hearthroll.operators.components import cluster_members, build_edges_by_key
from hearthroll.operators.joins import join_sparse, repartition_for_output
from hearthroll.operators.spelling import correct_spelling, with_edit_patterns
from hearthroll.schema import LOCALITY_KEY
from hearthroll.sources.tables import CURRENT_EXPORT, PRIOR_EXPORT, read_houses
from hearthroll.storage.workspace import stage

# Positions within this distance always count as nearby.
SHIFT_TOLERANCE_M = 150.0
# Neighbouring streets can have similar names, so the typo rule uses a shorter distance.
TYPO_TOLERANCE_M = 50.0
# A position with more addresses than this is a geocoder's default point, not a building.
MAX_ADDRESSES_PER_POSITION = 5

_NAME_COLUMNS = (*LOCALITY_KEY, "street")
_MATCH_KEY_COLUMNS = ("rule", "high", "low")
_COORDINATES = ("latitude", "longitude")
# A record key is the house id, with the sign bit set for the current export so that its records sort first.
_CURRENT_EXPORT_BIT = -(2**63)
_NUM_GRIDS = 4
# Width of a spatial block in cubes, large enough that most records have all their cubes in one block.
_CUBES_PER_BLOCK_SIDE = 32


def _normalize(houses: DataFrame, is_current: bool) -> DataFrame:
    parts = F.col("parts")
    return houses.withColumn("parts", normalize_address(F.col("address"))).select(
        "house_id",
        (F.col("house_id") + (_CURRENT_EXPORT_BIT if is_current else 0)).alias(
            "record"
        ),
        *(normalize_name(F.col(name)).alias(name) for name in LOCALITY_KEY),
        F.nullif(F.get(parts, 0), F.lit("")).alias("street"),
        F.get(parts, 1).alias("number"),
        *(
            F.when(is_located(position()), F.col(name)).alias(name)
            for name in _COORDINATES
        ),
        "square",
    )


def _combine_exports(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Combine the records of both exports. ``id_matched`` is null where corrections could still change the result."""

    def field_matches(name: str) -> Column:
        return F.col(f"prior.{name}") == F.col(f"current.{name}")

    def pack_as_struct(records: DataFrame, name: str) -> DataFrame:
        return records.select(
            "house_id", F.struct(*records.drop("house_id").columns).alias(name)
        )

    # Identical names get the same spelling correction, so these matches are final.
    is_confirmed = (
        field_matches("region")
        & field_matches("locality_name")
        & (
            (field_matches("street") & field_matches("number"))
            | field_matches("square")
        )
    )
    id_matched = F.when(F.isnull("prior") | F.isnull("current"), False).when(
        is_confirmed, True
    )
    joined_df = pack_as_struct(_normalize(prior_df, is_current=False), "prior").join(
        pack_as_struct(_normalize(current_df, is_current=True), "current"),
        "house_id",
        "full",
    )
    return drop_nulls(
        joined_df.select(
            F.inline(F.array("prior", "current")), id_matched.alias("id_matched")
        ),
        "record",
    )


def _house_id(record_col: str) -> Column:
    return F.col(record_col).bitwiseAND(~_CURRENT_EXPORT_BIT)


def _export(record_col: str) -> Column:
    return F.when(F.col(record_col) < 0, CURRENT_EXPORT).otherwise(PRIOR_EXPORT)


def _find_placeholder_positions(records: DataFrame) -> DataFrame:
    """Return positions shared by many distinct addresses in one export. An address with several ids counts once."""
    export = _export("record").alias("export")
    geocoded_df = drop_nulls(records, "latitude", "street").withColumn(
        "point", F.xxhash64(*_COORDINATES)
    )
    # Prefilter by record count so that addresses are shuffled only for the few positions over the threshold.
    candidate_points = (
        geocoded_df.groupBy("point")
        .count()
        .filter(F.col("count") > MAX_ADDRESSES_PER_POSITION)
        .select("point")
    )
    addresses = join_sparse(geocoded_df, candidate_points, ["point"]).select(
        *_COORDINATES, export, "street", "number"
    )
    address_counts = addresses.distinct().groupBy(*_COORDINATES, "export").count()
    return (
        address_counts.filter(F.col("count") > MAX_ADDRESSES_PER_POSITION)
        .select(*_COORDINATES)
        .distinct()
    )


def _nullify_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    flagged_df = join_sparse(
        records, positions.withColumn("forget", F.lit(True)), _COORDINATES, "left"
    )
    return flagged_df.withColumns(
        {name: F.when(F.isnull("forget"), F.col(name)) for name in _COORDINATES}
    ).drop("forget")


def _match_by_id(records: DataFrame) -> DataFrame:
    """Add ``node``, which the two records of an id share if they are ``id_matched``."""

    def field_matches(name: str) -> Column:
        return F.col(name) == F.col(f"twin.{name}")

    is_confirmed = (
        (distance_m(position(), position("twin.")) <= SHIFT_TOLERANCE_M)
        | (field_matches("number") & (F.levenshtein("street", "twin.street", 2) >= 0))
        | (field_matches("locality_name") & field_matches("square"))
    )
    # An id has at most one record in each export.
    id_window = Window.partitionBy(_house_id("record")).orderBy("record")
    match_fields = F.struct(
        *_COORDINATES, "street", "number", "locality_name", "square"
    )
    resolved_df = (
        records.filter(F.isnull("id_matched"))
        .withColumn(
            "twin",
            F.coalesce(
                F.lag(match_fields).over(id_window),
                F.lead(match_fields).over(id_window),
            ),
        )
        .withColumn("id_matched", is_confirmed.eqNullSafe(True))
        .drop("twin")
    )
    node = F.when(F.col("id_matched"), _house_id("record")).otherwise(F.col("record"))
    return (
        drop_nulls(records, "id_matched")
        .unionByName(resolved_df)
        .withColumn("node", node)
        .drop("square")
    )


def _cell(tolerance_m: float) -> dict[str, Column]:
    """Return a record's grid cell index on each axis, using the tolerance as the cell size."""
    return {
        axis: F.floor(metres / tolerance_m)
        for axis, metres in cartesian(position()).items()
    }


def _shifted_grid_cubes() -> list[list[Column]]:
    """Return a cell's cube in four grids offset by a quarter cube. Each axis splits nearby points in at most one grid."""
    return [
        [F.lit(shift), *(F.floor((F.col(axis) + shift) / _NUM_GRIDS) for axis in AXES)]
        for shift in range(_NUM_GRIDS)
    ]


def _spatial_block(cube: Sequence[Column]) -> list[Column]:
    return [F.floor(index / _CUBES_PER_BLOCK_SIDE) for index in cube[1:]]


def _match_key(
    rule: str,
    fields: Sequence[Column | str],
    condition: Column,
    cube: Sequence[Column] = (),
) -> Column:
    """Build a match key from the rule name and a 128-bit hash of the fields and the cube.

    Equal keys also share the blocking key ``rough``, a shorter hash that uses the spatial block instead of the cube.
    """
    digests = {
        half: F.xxhash64(F.lit(half), *fields, *cube) for half in ("high", "low")
    }
    digests["rough"] = F.xxhash64(F.lit(rule), *fields, *_spatial_block(cube))
    return F.struct(
        F.lit(rule).alias("rule"),
        *(F.when(condition, value).alias(name) for name, value in digests.items()),
    )


def _explode_coarse_digests(keys: Sequence[Column]) -> Column:
    return F.explode(F.array_distinct(F.array(*(key["rough"] for key in keys)))).alias(
        "rough"
    )


def _match_by_keys(records: DataFrame) -> DataFrame:
    """Return edges between nodes that share a match key, each labelled with its ``rule``."""
    has_street = F.isnotnull("street")
    has_position = F.isnotnull("latitude")
    keys = [
        _match_key(
            "address",
            [*_NAME_COLUMNS, "number"],
            has_street & F.isnotnull("region") & F.isnotnull("locality_name"),
        ),
        _match_key("position", [*_COORDINATES, "number"], has_position),
        *(
            _match_key("nearby", ["street", "number"], has_street & has_position, cube)
            for cube in _shifted_grid_cubes()
        ),
    ]
    gridded_df = drop_nulls(records, "number").withColumns(_cell(SHIFT_TOLERANCE_M))
    # Most nodes share no blocking key, so filter them out to avoid shuffling their full keys.
    shared_blocks = (
        drop_nulls(gridded_df.select("node", _explode_coarse_digests(keys)), "rough")
        .groupBy("rough")
        .agg((F.min("node") < F.max("node")).alias("is_shared"))
        .filter("is_shared")
    )
    candidates = join_sparse(
        gridded_df.select("node", F.inline(F.array(*keys))),
        shared_blocks.select("rough"),
        ["rough"],
    )
    return (
        build_edges_by_key(stage(candidates.drop("rough")), "node", _MATCH_KEY_COLUMNS)
        .select("a", "b", "rule")
        .distinct()
    )


def _match_by_typos(records: DataFrame) -> DataFrame:
    """Return edges for the ``typo`` rule. Digits in street names must match exactly: 1st Lane is not 2nd Lane."""
    digits = F.regexp_replace("street", "[^0-9]+", "")
    keys = [
        _match_key("typo", ["number", "digits"], F.lit(True), cube)
        for cube in _shifted_grid_cubes()
    ]
    key_columns = ("rough", *_MATCH_KEY_COLUMNS)
    min_node = F.min("node").alias("node")
    # Records with the same street, number and cell already match, so keep one representative node.
    addresses = (
        drop_nulls(records, "number", "street", "latitude")
        .withColumns(_cell(TYPO_TOLERANCE_M))
        .groupBy("street", "number", *AXES)
        .agg(min_node)
        .withColumn("digits", digits)
        .select("*", _explode_coarse_digests(keys))
    )
    # Partition by blocking key up front to avoid shuffling the exploded match keys and edit patterns.
    streets = (
        repartition_for_output(addresses, "rough", records.count() * _NUM_GRIDS)
        .withColumn("spot", F.explode(F.array(*keys)))
        .filter(F.col("spot.rough") == F.col("rough"))
        .select(
            "rough", *(f"spot.{name}" for name in _MATCH_KEY_COLUMNS), "street", "node"
        )
        .groupBy(*key_columns, "street")
        .agg(min_node)
    )
    # Generate edit patterns only for the few match keys that have more than one street.
    candidates = streets.withColumn(
        "streets", F.count("*").over(Window.partitionBy(*key_columns))
    ).filter(F.col("streets") > 1)
    hub_node = F.min("node").over(Window.partitionBy(*key_columns, "at", "remainder"))
    edges = with_edit_patterns(candidates, "street").select(
        F.col("node").alias("a"), hub_node.alias("b"), "rule"
    )
    return edges.filter(F.col("a") != F.col("b")).distinct()


def _cluster_records(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``leader``, ``group_size`` and ``rules`` of each ``record`` whose node has an edge."""
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "rule")
    node_rules = endpoints.groupBy("node").agg(
        F.sort_array(F.collect_set("rule")).alias("rules")
    )
    members = stage(
        join_sparse(
            records.select(F.col("record").alias("member"), "node"),
            node_rules,
            ["node"],
        )
    )
    clusters = cluster_members(members.drop("rules"), edges)
    return clusters.join(members.drop("node"), "member").withColumnRenamed(
        "member", "record"
    )


def match_buildings(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return one row per house per export, with the building that it belongs to.

    ``building_export`` and ``building_id`` identify the building's canonical record: the lowest id
    in the current export, if it has one there. ``records`` is the building's record count, and
    ``matched_by`` lists the rules that link this record to others.
    """
    records = correct_spelling(
        stage(_combine_exports(prior_df, current_df)), _NAME_COLUMNS
    )
    records = stage(
        _match_by_id(_nullify_positions(records, _find_placeholder_positions(records)))
    )
    edges = stage(_match_by_keys(records).unionByName(_match_by_typos(records)))

    # A node with no edges is its own building: a single record or an id-matched pair.
    default_leader = F.when(
        F.col("id_matched"), F.col("record").bitwiseOR(_CURRENT_EXPORT_BIT)
    ).otherwise(F.col("record"))
    clustered_df = join_sparse(
        records, _cluster_records(records, edges), ["record"], "left"
    )
    return clustered_df.withColumn(
        "leader", F.coalesce("leader", default_leader)
    ).select(
        _export("record").alias("export"),
        _house_id("record").alias("house_id"),
        _export("leader").alias("building_export"),
        _house_id("leader").alias("building_id"),
        F.coalesce("group_size", 1 + F.col("id_matched").cast("bigint")).alias(
            "records"
        ),
        F.nullif(
            F.concat_ws(",", F.when(F.col("id_matched"), "id"), "rules"), F.lit("")
        ).alias("matched_by"),
    )


@job
def fuzzy_building_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match building records across both exports, tolerating typos, free-form addresses and shifted positions."""
    columns = [*_COORDINATES, "square", *LOCALITY_KEY, "address"]
    return match_buildings(
        read_houses(spark, data_dir, columns, PRIOR_EXPORT),
        read_houses(spark, data_dir, columns),
    )
