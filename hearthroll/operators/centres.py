"""Geometric medians: the point that minimizes the mean great-circle distance to a group's houses.

On a sphere the mean distance can have several local minima, so the search uses branch and bound. A
square around an initial estimate is subdivided into cells. One aggregation over the houses computes the mean
distance from each cell's centre and, from its gradient, a lower bound on the mean within the cell. Only cells
that could improve on the best point by more than the tolerance are subdivided again. The search ends when
none remain, which guarantees the result is within tolerance. Houses are never collected per group, so a
large city is distributed across tasks like any other data.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthroll.functions.geo import AXES, EARTH_RADIUS_M, cartesian, position
from hearthroll.operators.joins import join_lookup, union_all
from hearthroll.storage.workspace import stage

Vector = Sequence[Column]

# Number of subdivisions along each side of a cell.
_SPLITS_PER_AXIS = 4
# ``east`` and ``north`` are a cell's offsets from its group's initial estimate, and ``half_side`` is half
# its width. All values are in radians.
_CELL_COLUMNS = ("guess_latitude", "guess_longitude", "east", "north", "half_side")


def _vector_columns(prefix: str) -> Vector:
    return [F.col(prefix + axis) for axis in AXES]


def _length(vector: Vector) -> Column:
    return F.sqrt(sum(coord * coord for coord in vector))


def _to_lat_lon_radians(vector: Vector) -> tuple[Column, Column]:
    x, y, z = vector
    return F.atan2(z, F.hypot(x, y)), F.atan2(y, x)


def _cell_centre() -> dict[str, Column]:
    """Return a cell's centre as a unit vector. This plane-to-sphere projection never increases distances."""
    latitude, longitude, east, north = map(F.col, _CELL_COLUMNS[:4])
    arc = F.hypot(east, north)
    scale = F.coalesce(F.try_divide(F.sin(arc), arc), F.lit(1.0))
    radial = F.cos(arc) * F.cos(latitude) - scale * north * F.sin(latitude)
    return {
        "middle_x": radial * F.cos(longitude) - scale * east * F.sin(longitude),
        "middle_y": radial * F.sin(longitude) + scale * east * F.cos(longitude),
        "middle_z": F.cos(arc) * F.sin(latitude) + scale * north * F.cos(latitude),
    }


def _evaluate_cells(houses: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each cell's ``mean`` distance, its lower ``bound`` within the cell, and the group's ``best`` mean so far."""
    cells = cells.select("group", *_CELL_COLUMNS, "best").withColumns(_cell_centre())
    radius, distance, sine, cosine = F.col("half_side") * math.sqrt(2), *map(
        F.col, ("distance", "sine", "cosine")
    )
    house = _vector_columns("")
    centre = _vector_columns("middle_")
    # Distance is convex up to pi/2, so its tangent is a lower bound. Beyond that, correct for concavity.
    correction = (
        F.when(distance + radius <= math.pi / 2, 0.0)
        .when(
            distance + radius < math.pi,
            F.least(2 * radius, radius**2 / 2 * F.tan(distance + radius - math.pi / 2)),
        )
        .otherwise(2 * radius)
    )
    gradient_norm = _length(
        [
            F.avg(F.zeroifnull(F.try_divide(coord, sine)))
            for coord in _vector_columns("toward_")
        ]
    )
    return (
        join_lookup(houses, cells, ["group"])
        .withColumn("cosine", sum(h * c for h, c in zip(house, centre)))
        .withColumns(
            {
                f"toward_{axis}": h - cosine * c
                for axis, h, c in zip(AXES, house, centre)
            }
        )
        .withColumn("sine", _length(_vector_columns("toward_")))
        .withColumn("distance", F.atan2(sine, cosine))
        .groupBy(*cells.columns)
        .agg(
            F.avg(distance).alias("mean"),
            (F.avg(distance - correction) - radius * gradient_norm).alias("bound"),
        )
        .withColumn(
            "best", F.least("best", F.min("mean").over(Window.partitionBy("group")))
        )
    )


def _subdivide_cells(cells: DataFrame) -> DataFrame:
    offsets = [
        (2 * index + 1) / _SPLITS_PER_AXIS - 1 for index in range(_SPLITS_PER_AXIS)
    ]
    subcell_offset = F.col("part")
    half_side = F.col("half_side")
    return cells.withColumn(
        "part", F.explode(F.lit([list(pair) for pair in product(offsets, repeat=2)]))
    ).withColumns(
        {
            "east": F.col("east") + subcell_offset[0] * half_side,
            "north": F.col("north") + subcell_offset[1] * half_side,
            "half_side": half_side / _SPLITS_PER_AXIS,
        }
    )


def approx_geometric_medians(
    houses: DataFrame,
    by: Sequence[str],
    tolerance: float = 0.01,
    tolerance_m: float = 1.0,
) -> DataFrame:
    """Return each group's ``houses`` count, geometric median (``latitude``, ``longitude``) and ``mean_distance_m``.

    The mean distance exceeds the optimum by at most ``tolerance`` (relative) or ``tolerance_m`` (absolute),
    whichever is larger. Every house must have coordinates. ``houses`` is read more than once, so it should
    be a plain scan or a staged DataFrame.
    """
    unit_vector = {
        axis: metres / EARTH_RADIUS_M for axis, metres in cartesian(position()).items()
    }
    points = houses.withColumns(unit_vector).select(*by, *AXES)
    estimate = _to_lat_lon_radians(
        [F.percentile_approx(axis, 0.5, 100) for axis in AXES]
    )
    groups = stage(
        points.groupBy(*by)
        .agg(
            F.count("*").alias("houses"),
            *(angle.alias(name) for angle, name in zip(estimate, _CELL_COLUMNS)),
        )
        .withColumn("group", F.monotonically_increasing_id())
    )
    points = stage(
        join_lookup(points, groups.select(*by, "group"), by).select("group", *AXES)
    )

    initial_cell = {
        "east": F.lit(0.0),
        "north": F.lit(0.0),
        "half_side": F.lit(0.0),
        "best": F.lit(math.pi),
    }
    # By the triangle inequality, any better point lies within twice the mean distance of the initial estimate.
    search_region = {
        "half_side": F.least(2 * F.col("mean"), F.lit(math.pi)),
        "bound": F.lit(0.0),
    }
    levels = [
        stage(
            _evaluate_cells(points, groups.withColumns(initial_cell)).withColumns(
                search_region
            )
        )
    ]
    bound = F.greatest("bound", F.lit(0.0))
    can_improve = F.col("best") > bound + F.greatest(
        bound * tolerance, F.lit(tolerance_m / EARTH_RADIUS_M)
    )
    while not (candidates := levels[-1].filter(can_improve)).isEmpty():
        levels.append(stage(_evaluate_cells(points, _subdivide_cells(candidates))))

    best = (
        union_all(levels)
        .groupBy("group")
        .agg(F.min(F.struct("mean", *_vector_columns("middle_"))).alias("winner"))
    )
    latitude, longitude = map(
        F.degrees, _to_lat_lon_radians(_vector_columns("winner.middle_"))
    )
    mean_distance = (F.col("winner.mean") * EARTH_RADIUS_M).alias("mean_distance_m")
    return groups.join(best, "group").select(
        *by,
        "houses",
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        mean_distance,
    )
