"""Exact spatial distance searches that are robust to skew in dense areas.

Houses with identical coordinates are deduplicated into a *site*, and sites are bucketed into cubic
grid cells. Each cell is summarized by the bounding box of its sites and one *representative* site.
The box gives a lower bound on distance and the representative an upper bound, which resolves most
cells without scanning their sites. The rest are subdivided into smaller cells, or into single sites
once few remain, and evaluated again. Join fan-out is therefore bounded regardless of house density.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthroll.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    cartesian,
    chord_m,
    cube,
    distance_m,
    position,
)
from hearthroll.operators.components import cluster_members, prune_redundant_pairs
from hearthroll.operators.joins import (
    join_lookup,
    join_sparse,
    repartition_for_output,
    union_all,
)
from hearthroll.storage.workspace import (
    stage,
    stage_and_measure,
    stage_partitioned_by_flag,
)

# A cell is split into this many parts per axis, or into single sites if it has only a few.
_SPLITS_PER_AXIS = 4
_SMALL_CELL_SITES = 32
# Floating-point tolerance for comparing a bound with a distance; also the minimum cell size.
_TOLERANCE_M = 1e-6
_INDEX_BITS = 21
# Tile width in blocks. A power of two makes the two grids nest exactly.
_BLOCKS_PER_TILE = 16
# Approximate number of blocks within the search radius of a cell.
_BLOCKS_IN_RANGE = 5

_HOUSE_COLUMNS = ("house_id", "latitude", "longitude")

# The (min, max) coordinates on each axis.
_BoundingBox = list[tuple[Column, Column]]


def _bounding_box(prefix: str) -> _BoundingBox:
    return [
        (F.col(f"{prefix}low_{axis}"), F.col(f"{prefix}high_{axis}")) for axis in AXES
    ]


def _point_box() -> _BoundingBox:
    return [(F.col(axis), F.col(axis)) for axis in AXES]


def _min_box_distance_m(box_a: _BoundingBox, box_b: _BoundingBox) -> Column:
    """Return a lower bound on site distance: the Euclidean distance between two boxes minus the tolerance."""
    gaps = [
        F.greatest(low_a - high_b, low_b - high_a, F.lit(0.0))
        for (low_a, high_a), (low_b, high_b) in zip(box_a, box_b)
    ]
    return F.sqrt(sum(gap * gap for gap in gaps)) - _TOLERANCE_M


def _containing_cube(cell_size_m: float) -> Column:
    return cube([F.col(axis) for axis in AXES], cell_size_m)


def _assign_sites_to_grid(
    houses: DataFrame, cell_size_m: float, cells_per_block: int
) -> DataFrame:
    """Keep the house with the lowest id at each position and assign its grid ``cell`` and ``parent`` block."""
    site_aggs = [
        F.min_by(name, "house_id").alias(name)
        for name in houses.drop("latitude", "longitude").columns
    ]
    return (
        stage(houses.groupBy("latitude", "longitude").agg(*site_aggs))
        .withColumns(cartesian(position()))
        .withColumn("cell", _containing_cube(cell_size_m))
        .withColumn(
            "parent",
            cube([F.col("cell")[index] for index in range(3)], cells_per_block),
        )
    )


def _summarize_cubes(sites: DataFrame) -> DataFrame:
    """Return each ``cell`` with its ``parent``, ``sites`` count, bounding box and representative's columns."""
    representative_aggs = [
        F.min_by(name, "house_id").alias(name)
        for name in sites.drop("parent", "cell", *AXES).columns
    ]
    box_aggs = [
        agg_fn(axis).alias(f"{name}_{axis}")
        for name, agg_fn in (("low", F.min), ("high", F.max))
        for axis in AXES
    ]
    return sites.groupBy("parent", "cell").agg(
        F.count("*").alias("sites"), *representative_aggs, *box_aggs
    )


def _prefix_columns(cubes: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column except the join key ``parent`` to identify its side of the join."""
    return cubes.toDF(
        *(name if name == "parent" else prefix + name for name in cubes.columns)
    )


def _subdivide_cells(
    sites: DataFrame, cells: DataFrame, cell_size_m: float
) -> DataFrame:
    """Reassign the sites in ``cells`` (rows of cell and site count) to smaller or single-site cells."""
    matched_sites = join_sparse(
        sites.drop(*AXES), cells.toDF("cell", "sites").distinct(), ["cell"]
    )
    point = cartesian(position())
    split_into_sites = (F.col("sites") <= _SMALL_CELL_SITES) | F.lit(
        cell_size_m < _TOLERANCE_M
    )
    child_cell = F.when(split_into_sites, F.array("house_id")).otherwise(
        cube(list(point.values()), cell_size_m)
    )
    return stage(
        matched_sites.withColumns({"parent": F.col("cell"), "cell": child_cell}).drop(
            "sites"
        )
    ).withColumns(point)


def _explode_nearby_blocks(
    df: DataFrame, box: _BoundingBox, search_radius_m: Column, block_size_m: float
) -> DataFrame:
    """Explode each row into one row per ``parent`` block within the search radius of its box on all axes."""
    search_radius_m = search_radius_m + _TOLERANCE_M
    index_columns = [f"block_{axis}" for axis in AXES]
    for index_column, (low, high) in zip(index_columns, box):
        block_range = F.sequence(
            F.floor((low - search_radius_m) / block_size_m),
            F.floor((high + search_radius_m) / block_size_m),
        )
        df = df.withColumn(index_column, F.explode(block_range))
    return df.withColumn("parent", F.array(*index_columns)).drop(*index_columns)


def find_nearest_within_radius(
    query_points: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Find each query point's nearest target within ``radius_m``, omitting points with no match.

    Returns ``house_id``, ``distance_m`` and ``neighbour`` (a struct of the target's row).
    Both inputs need a unique ``house_id``, plus ``latitude`` and ``longitude``. Ties go to the lowest id.
    """
    cell_size_m, cells_per_block = radius_m / 4, 4
    sites = _assign_sites_to_grid(targets, cell_size_m, cells_per_block)
    cubes, size = stage_and_measure(_prefix_columns(_summarize_cubes(sites), "target_"))
    query_columns = (*_HOUSE_COLUMNS, *AXES, "best_m")
    best_m = F.col("best_m")
    representative_distance_m = distance_m(position(), position("target_"))

    # In dense areas, the distance to the representative of a point's own cell prunes nearly all nearby cells.
    representatives = cubes.select("target_cell", "target_latitude", "target_longitude")
    queries = query_points.withColumns(cartesian(position())).withColumn(
        "target_cell", _containing_cube(cell_size_m)
    )
    # The cell and position are five of a summary's sixteen or more numbers, so under a third of its size.
    queries = join_lookup(
        queries, representatives, ["target_cell"], "left", size=size // 3
    )
    queries = stage(
        queries.withColumn(
            "best_m", F.least(representative_distance_m + _TOLERANCE_M, F.lit(radius_m))
        ).select(*query_columns)
    )
    queries = _explode_nearby_blocks(
        queries, _point_box(), best_m, cell_size_m * cells_per_block
    )

    is_within_bound = F.col("gap_m") <= best_m
    min_distance_m = F.min("distance_m").over(Window.partitionBy("house_id"))
    matches = []
    while True:
        candidates = (
            join_lookup(queries, cubes, ["parent"], size=size)
            .withColumn(
                "gap_m", _min_box_distance_m(_point_box(), _bounding_box("target_"))
            )
            .filter(is_within_bound)
            .withColumn("distance_m", representative_distance_m)
            .withColumn("best_m", F.least(best_m, min_distance_m))
            .filter(is_within_bound)
            .select(
                *query_columns,
                "distance_m",
                *(f"target_{name}" for name in ("cell", "sites", *targets.columns)),
            )
        )
        candidates = stage_partitioned_by_flag(
            candidates.withColumn("settled", F.col("target_sites") == 1), "settled"
        )
        # An unresolved cell's representative reappears as the representative of one of its child cells.
        matches.append(
            candidates.filter(F.col("settled") & (F.col("distance_m") <= best_m))
        )
        unresolved = candidates.filter(~F.col("settled"))
        if unresolved.isEmpty():
            break
        cell_size_m /= _SPLITS_PER_AXIS
        sites = _subdivide_cells(
            sites, unresolved.select("target_cell", "target_sites"), cell_size_m
        )
        cubes, size = stage_and_measure(
            _prefix_columns(_summarize_cubes(sites), "target_")
        )
        queries = unresolved.select(
            *query_columns, F.col("target_cell").alias("parent")
        )

    neighbour = F.struct(
        *(F.col(f"target_{name}").alias(name) for name in targets.columns)
    )
    nearest = F.min(F.struct("distance_m", neighbour.alias("neighbour")))
    return (
        union_all(matches)
        .groupBy("house_id")
        .agg(nearest.alias("nearest"))
        .select("house_id", "nearest.*")
    )


def _cube_id(cell: Column) -> Column:
    """Pack a cell's three indexes into one bigint for use as a graph node id."""
    return sum(cell[index] * 2 ** (_INDEX_BITS * index) for index in range(3))


def _join_neighbouring_cubes(
    sites: DataFrame, radius_m: float, block_size_m: float
) -> DataFrame:
    """Pair each cell (``one_`` columns) with every cell (``other_`` columns) in the blocks within the radius.

    Each cell is shuffled to the tiles in range, usually one, and exploded into blocks only after the shuffle.
    The grid bounds the number of cells per tile and per block, regardless of the number of houses.
    """
    cubes = _summarize_cubes(sites).withColumnRenamed("parent", "home")
    search_radius_m = F.lit(radius_m)
    tiled = _explode_nearby_blocks(
        cubes, _bounding_box(""), search_radius_m, block_size_m * _BLOCKS_PER_TILE
    )
    tiled = repartition_for_output(
        tiled.withColumnRenamed("parent", "tile"),
        "tile",
        sites.count() * _BLOCKS_IN_RANGE,
    )
    block = F.col("parent")
    columns = cubes.drop("home").columns
    cube_in_block = F.when(
        block == F.col("home"),
        F.struct(*(F.col(name).alias(f"other_{name}") for name in columns)),
    )
    return (
        _explode_nearby_blocks(tiled, _bounding_box(""), search_radius_m, block_size_m)
        .filter(
            cube([block[index] for index in range(3)], _BLOCKS_PER_TILE)
            == F.col("tile")
        )
        .withColumn(
            "residents",
            F.collect_list(cube_in_block).over(Window.partitionBy("tile", "parent")),
        )
        .select(
            *(F.col(name).alias(f"one_{name}") for name in columns),
            F.inline("residents"),
        )
    )


def _find_cube_edges(
    houses: DataFrame, radius_m: float, cell_size_m: float
) -> DataFrame:
    """Return edges ``(a, b)`` between the ids of cells that have houses within the radius of each other."""
    cells_per_block, prefixes = 5, ("one_", "other_")
    sites = _assign_sites_to_grid(houses, cell_size_m, cells_per_block)
    pairs = (
        _join_neighbouring_cubes(sites, radius_m, cell_size_m * cells_per_block)
        .withColumns(
            {"a": _cube_id(F.col("one_cell")), "b": _cube_id(F.col("other_cell"))}
        )
        .filter(F.col("a") < F.col("b"))
    )

    is_connected = F.col("touch")
    subdivision_columns = [
        F.when(~is_connected, F.col(prefix + name)).alias(prefix + name)
        for prefix in prefixes
        for name in ("cell", "sites")
    ]
    edges = []
    while True:
        candidates = (
            pairs.filter(
                _min_box_distance_m(_bounding_box("one_"), _bounding_box("other_"))
                <= radius_m
            )
            .withColumn(
                "touch", distance_m(position("one_"), position("other_")) <= radius_m
            )
            .select("a", "b", "touch", *subdivision_columns)
        )
        # In dense areas, most neighbouring cells are transitively connected and need no subdivision.
        candidates = stage(
            candidates if edges else prune_redundant_pairs(candidates, "touch")
        )
        edges.append(candidates.filter(is_connected).select("a", "b"))
        unresolved = candidates.filter(
            ~is_connected & (F.greatest("one_sites", "other_sites") > 1)
        )
        if unresolved.isEmpty():
            return union_all(edges)
        if len(edges) > 1:
            unresolved = unresolved.join(edges[-1], ["a", "b"], "left_anti")
        cell_size_m /= _SPLITS_PER_AXIS
        cells = [
            unresolved.select(f"{prefix}cell", f"{prefix}sites") for prefix in prefixes
        ]
        sites = _subdivide_cells(sites, cells[0].union(cells[1]), cell_size_m)
        pairs = unresolved.select("a", "b", "one_cell", "other_cell")
        for prefix in prefixes:
            child_cubes = _prefix_columns(_summarize_cubes(sites), prefix)
            pairs = (
                pairs.withColumnRenamed(f"{prefix}cell", "parent")
                .join(child_cubes, "parent")
                .drop("parent")
            )


def cluster_by_distance(houses: DataFrame, radius_m: float) -> DataFrame:
    """Cluster houses transitively connected by distances of at most ``radius_m``; see ``cluster_members``.

    A cell's diagonal equals the radius, so its houses share a cluster without pairwise comparison, and
    only neighbouring cells need checking (Gan and Tao, "DBSCAN Revisited", SIGMOD 2015).
    """
    cell_size_m = (chord_m(radius_m) - _TOLERANCE_M) / math.sqrt(3)
    if cell_size_m * (2 ** (_INDEX_BITS - 1) - 1) < EARTH_RADIUS_M:
        raise ValueError(
            f"A radius of {radius_m} m is too small for the grid; use 11 m or more"
        )
    houses = stage(houses.select(*_HOUSE_COLUMNS))
    members = houses.withColumns(cartesian(position())).select(
        F.col("house_id").alias("member"),
        _cube_id(_containing_cube(cell_size_m)).alias("node"),
    )
    return cluster_members(members, _find_cube_edges(houses, radius_m, cell_size_m))
