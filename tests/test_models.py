import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from hearthroll.plans.models.regions import predict_regions, region_from_coordinates
from hearthroll.plans.models.segments import house_segments
from hearthroll.plans.models.years import (
    _target_encode_groups,
    predict_years,
    year_prediction,
)
from hearthroll.sources.tables import read_houses, read_located_houses
from tests.by_hand import lower_median
from tests.support import (
    assert_same_rows,
    latest,
    raw_row,
    measure_shuffle,
    to_tuples,
    write_tables,
)


def _expected_split(houses, target):
    """Return the training labels and the (id, role, actual value) of each house that needs a prediction."""
    houses = to_tuples(houses.select("house_id", target))
    training_labels = [
        value for house_id, value in houses if value is not None and house_id % 5
    ]
    rows_to_predict = [
        (house_id, "missing" if value is None else "holdout", value)
        for house_id, value in houses
        if value is None or not house_id % 5
    ]
    return training_labels, rows_to_predict if training_labels else []


def _replace_holdout_target(houses, target, value):
    is_holdout = (F.col("house_id") % 5 == 0) & F.isnotnull(target)
    return houses.withColumn(target, F.when(is_holdout, value).otherwise(F.col(target)))


def test_year_model_predicts_valid_year_for_all_non_training_houses(spark, data_dir):
    predictions = to_tuples(year_prediction(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in predictions],
        _expected_split(read_houses(spark, data_dir), "maintenance_year")[1],
    )
    assert all(1800 <= row[3] <= 2025 for row in predictions)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_year_model_beats_median_baseline_on_holdout(spark, data_root, scale, tmp_path):
    data_dir = str(data_root / scale)
    holdout = np.array(
        [
            row[2:]
            for row in to_tuples(year_prediction(spark, data_dir, str(tmp_path)))
            if row[1] == "holdout"
        ]
    )
    median = lower_median(
        _expected_split(read_houses(spark, data_dir), "maintenance_year")[0]
    )
    model_mae = np.abs(holdout[:, 0] - holdout[:, 1]).mean()
    baseline_mae = np.abs(holdout[:, 0] - median).mean()
    assert model_mae < 0.6 * baseline_mae
    assert to_tuples(latest(spark, tmp_path / "holdout_error")) == [
        pytest.approx((len(holdout), model_mae, baseline_mae))
    ]


def test_holdout_years_do_not_leak_into_model(spark, data_root):
    houses = read_houses(spark, str(data_root / "sf0.001"))
    original, perturbed = (
        predict_years(df)[0]
        for df in (houses, _replace_holdout_target(houses, "maintenance_year", 1801))
    )
    assert_same_rows(perturbed.drop("actual_year"), original.drop("actual_year"))


@pytest.mark.parametrize("years", [[1950], [1950, 1950, 1950], [1900, 2000]])
def test_year_model_handles_minimal_training_data(spark, tmp_path, years):
    rows = [
        raw_row(house_id, maintenance_year=year)
        for house_id, year in enumerate(years, start=1)
    ] + [raw_row(9)]
    predictions = year_prediction(spark, write_tables(tmp_path, houses_raw=rows))
    assert to_tuples(predictions) == [(9, "missing", None, pytest.approx(1950))]


def test_models_return_no_predictions_without_training_data(spark, tmp_path):
    rows = [
        raw_row(5, latitude=1, longitude=1, maintenance_year=1950, region="Юг"),
        raw_row(6, latitude=1, longitude=1),
    ]
    data_dir = write_tables(tmp_path, houses_raw=rows)
    assert (
        year_prediction(spark, data_dir).isEmpty()
        and region_from_coordinates(spark, data_dir).isEmpty()
    )


def test_region_model_predicts_known_region_for_all_located_non_training_houses(
    spark, data_dir
):
    predictions = to_tuples(region_from_coordinates(spark, data_dir))
    training_labels, rows_to_predict = _expected_split(
        read_located_houses(spark, data_dir, ["region"]), "region"
    )
    assert_same_rows([row[:3] for row in predictions], rows_to_predict)
    assert {row[3] for row in predictions} <= set(training_labels)


def test_region_model_predicts_for_house_far_from_training_data(spark, tmp_path):
    rows = [
        raw_row(1, latitude=60, longitude=100, region="Север"),
        raw_row(2, latitude=-60, longitude=-100),
    ]
    assert to_tuples(
        region_from_coordinates(spark, write_tables(tmp_path, houses_raw=rows))
    ) == [(2, "missing", None, "Север")]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_region_model_is_accurate_on_holdout(spark, data_root, scale, tmp_path):
    predictions = to_tuples(
        region_from_coordinates(spark, str(data_root / scale), str(tmp_path))
    )
    hits = [
        actual == predicted
        for _, role, actual, predicted in predictions
        if role == "holdout"
    ]
    assert np.mean(hits) > 0.95
    assert to_tuples(latest(spark, tmp_path / "holdout_accuracy")) == [
        pytest.approx((len(hits), np.mean(hits)))
    ]


def test_holdout_regions_do_not_leak_into_model(spark, sample_dir):
    houses = read_located_houses(spark, sample_dir, ["region"])
    original, perturbed = (
        predict_regions(df)
        for df in (houses, _replace_holdout_target(houses, "region", "Нигде"))
    )
    assert_same_rows(perturbed.drop("actual_region"), original.drop("actual_region"))


def _check_segments(spark, data_dir, output_dir):
    """Assert the clustering invariants and return the ratio of within-cluster variance to total variance."""
    segments = dict(to_tuples(house_segments(spark, data_dir, str(output_dir))))
    houses = to_tuples(
        read_houses(
            spark, data_dir, ["maintenance_year", "square", "population"]
        ).orderBy("house_id")
    )
    houses = [
        house
        for house in houses
        if None not in house and house[2] > 0 and house[3] >= 0
    ]
    assert sorted(segments) == [house[0] for house in houses]
    if not houses:
        return 0.0

    labels = np.array([segments[house[0]] for house in houses])
    points = np.array(
        [
            (year, np.log(square), np.log1p(population))
            for _, year, square, population in houses
        ]
    )
    points = (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf
    )
    distinct_count = len(np.unique(points, axis=0))
    segment_ids = list(range(1, min(6, distinct_count) + 1))
    assert list(dict.fromkeys(labels)) == segment_ids
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == distinct_count
    centroids = np.array(
        [points[labels == segment_id].mean(axis=0) for segment_id in segment_ids]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == labels).mean() >= 0.95
    sizes = dict(
        latest(spark, output_dir / "segment_profiles")
        .select("segment", "houses")
        .collect()
    )
    assert sizes == {
        segment_id: (labels == segment_id).sum() for segment_id in segment_ids
    }
    return ((points - centroids[labels - 1]) ** 2).sum() / max((points**2).sum(), 1)


def test_segments_are_well_formed(spark, data_dir, tmp_path):
    _check_segments(spark, data_dir, tmp_path)


def test_segments_explain_most_of_the_variance(spark, data_root, tmp_path):
    assert _check_segments(spark, str(data_root / "sf0.001"), tmp_path) < 0.25


@pytest.mark.parametrize(
    "squares",
    [[76.1] * 7, [50, 50, 900], [100 + step / 1000 for step in range(7)] + [1e6]],
    ids=["identical", "two kinds", "nearly identical"],
)
def test_segmentation_handles_identical_and_near_identical_features(
    spark, tmp_path, squares
):
    rows = [
        raw_row(house_id, maintenance_year=1970, square=square, population=3)
        for house_id, square in enumerate(squares)
    ]
    _check_segments(spark, write_tables(tmp_path / "data", houses_raw=rows), tmp_path)


def test_target_encoding_does_not_shuffle_input_rows(spark):
    rows = [
        (house_id, "training", 1950 + house_id % 2 * 20, house_id % 2, None)
        for house_id in range(2_000)
    ]
    schema = "house_id bigint, role string, maintenance_year int, street bigint, company bigint"
    houses = spark.createDataFrame([*rows, (-1, "holdout", 1800, 1, 9)], schema)
    passthrough_cols = houses.columns[:3]
    group_cols = houses.columns[3:]
    features, shuffled_rows, _ = measure_shuffle(
        spark,
        lambda: to_tuples(
            _target_encode_groups(houses, passthrough_cols, group_cols, 1960.0)
        ),
    )
    expected = [(*row[:3], (row[2] - 1960) * 999 / 999.5, 0.0) for row in rows]
    assert_same_rows(
        features, [*expected, (-1, "holdout", 1800, 10 * 1000 / 1000.5, 0.0)]
    )
    assert shuffled_rows < len(rows) / 4
