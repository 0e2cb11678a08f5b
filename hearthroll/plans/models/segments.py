"""Cluster houses into building types with k-means on age, size and occupancy.

Most k-means iterations run on a weighted grid summary whose size does not grow with the number
of houses. A few passes over the full dataset then refine the result.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hearthroll.catalog import job
from hearthroll.sources.tables import read_houses
from hearthroll.storage.versions import publish
from hearthroll.storage.workspace import resolve_output_folder, stage

_INPUT_COLUMNS = ("maintenance_year", "square", "population")
_FEATURES = ("age", "size", "occupancy")
_CELLS_PER_STDDEV = 8
# Refinement stops once at most this fraction of houses would change segment.
_CONVERGENCE_TOLERANCE = 0.01


def _standardize(houses: DataFrame) -> DataFrame:
    """Add ``_FEATURES`` with mean 0 and variance 1; a constant feature becomes 0."""
    features = dict(
        zip(
            _FEATURES,
            (F.col("maintenance_year"), F.log("square"), F.log1p("population")),
        )
    )
    moments = houses.agg(
        *(
            F.struct(F.avg(value), F.stddev_pop(value), F.min(value) < F.max(value))
            for value in features.values()
        )
    ).first()
    return houses.withColumns(
        {
            name: (value - mean) / stddev if has_variance else F.lit(0.0)
            for (name, value), (mean, stddev, has_variance) in zip(
                features.items(), moments
            )
        }
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``index``."""
    distances = [
        sum(
            (F.col(name) - x) * (F.col(name) - x)
            for name, x in zip(_FEATURES, centroid)
        )
        for centroid in centroids
    ]
    candidates = [
        F.struct(distance.alias("distance"), F.lit(index).alias("index"))
        for index, distance in enumerate(distances)
    ]
    return F.array_min(F.array(*candidates))


def _fit_initial_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    cells = points.groupBy(
        *(
            F.floor(F.col(name) * _CELLS_PER_STDDEV).alias(f"{name}_cell")
            for name in _FEATURES
        )
    )
    summary = stage(
        cells.agg(
            F.array(*map(F.avg, _FEATURES)).alias("mean"), F.count("*").alias("weight")
        )
    )
    if len(first_cells := summary.take(k + 1)) <= k:
        return sorted(cell.mean for cell in first_cells)
    summary = summary.withColumn("features", array_to_vector("mean"))
    model = KMeans(k=k, weightCol="weight", seed=seed, maxIter=50, tol=0.01).fit(
        summary
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _collect_cluster_stats(points: DataFrame, assignment: Column) -> list[Row]:
    """Collect one row of statistics per non-empty cluster, ordered by minimum house id."""
    clusters = points.groupBy(assignment.alias("centre")).agg(
        F.min("house_id").alias("lowest_id"),
        F.array(*map(F.avg, _FEATURES)).alias("mean"),
        F.greatest(*(F.min(name) < F.max(name) for name in _FEATURES)).alias(
            "is_divisible"
        ),
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.lowest_id)


def _refine_segments(points: DataFrame, centroids: list[list[float]], k: int) -> Column:
    """Run Lloyd's algorithm until up to ``k`` non-empty clusters converge, and return each house's segment."""
    while True:
        assignment = _nearest_centroid(centroids)["index"]
        clusters = _collect_cluster_stats(points, assignment)
        segment = F.array_position(
            F.lit([cluster.centre for cluster in clusters]), assignment
        ).cast("int")
        centroids = [cluster.mean for cluster in clusters]
        splittable = [cluster.centre for cluster in clusters if cluster.is_divisible]
        if len(clusters) < k and splittable:
            farthest = F.max_by(
                F.array(*_FEATURES),
                F.struct(_nearest_centroid(centroids)["distance"], "house_id"),
            )
            centroids.append(
                points.filter(assignment.isin(splittable)).agg(farthest).first()[0]
            )
            continue
        is_reassigned = (_nearest_centroid(centroids)["index"] + 1 != segment).cast(
            "int"
        )
        if points.agg(F.avg(is_reassigned)).first()[0] <= _CONVERGENCE_TOLERANCE:
            return segment


def segment_houses(houses: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Add a ``segment`` from 1 to ``k`` to the houses that have a year, an area and a population.

    Segments are numbered by minimum id. There are ``k`` of them unless there are fewer distinct feature vectors.
    """
    houses = stage(
        houses.filter(
            F.isnotnull("maintenance_year")
            & (F.col("square") > 0)
            & (F.col("population") >= 0)
        )
    )
    if houses.isEmpty():
        return houses.withColumn("segment", F.lit(1))
    points = _standardize(houses)
    return points.withColumn(
        "segment", _refine_segments(points, _fit_initial_centroids(points, k, seed), k)
    ).drop(*_FEATURES)


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's house count and approximate median year, area and population."""
    medians = [
        F.percentile_approx(name, 0.5, 1_000).alias(f"typical_{name}")
        for name in _INPUT_COLUMNS
    ]
    return segmented.groupBy("segment").agg(F.count("*").alias("houses"), *medians)


@job
def house_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster houses into six segments by age, size and occupancy, and publish a profile of each segment."""
    segmented = segment_houses(read_houses(spark, data_dir, _INPUT_COLUMNS))
    publish(
        describe_segments(segmented),
        f"{resolve_output_folder(spark, output_dir, 'segments')}/segment_profiles",
    )
    return segmented.select("house_id", "segment")
