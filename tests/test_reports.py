"""Test reports against hand-calculated results for nine houses. Unlike the SQL tests, these also check row order."""

import json

import pytest

from hearthroll.plans.quality.profiles import missing_value_profile
from hearthroll.plans.reports import national
from tests.support import raw_row, to_tuples, write_tables

COLUMNS = (
    "house_id",
    "latitude",
    "longitude",
    "maintenance_year",
    "square",
    "region",
    "locality_name",
)
HOUSES = [
    (1, "55,75", "37.61", "1970", "2 661.10", "Север", "Бор"),
    (2, "55.1", None, "1979", "2661,1", "Север", "Бор"),
    (3, None, None, "1980.0", "60", " Север ", "Омск"),
    (4, "50", "40", "1800", "60,01", "Юг", "Бор"),
    (5, "50", "40", "1799", "0", "Юг", None),
    (6, "50", "40", "2026", "—", "Юг", "Омск"),
    (7, "50", "40", "2025", "100", "Восток", "Яр"),
    (8, "50", "40", "1 969", "500", None, "Яр"),
    (9, "50", "40", "н/д", None, "Запад", "Азов"),
]
REGIONS = [("Север", 3), ("Юг", 3), ("Восток", 1), ("Запад", 1)]
CITIES = [("Бор", 3), ("Омск", 2), ("Яр", 2), ("Азов", 1)]
EXTREMES = [
    ("Восток", "max", 7),
    ("Восток", "min", 7),
    ("Север", "max", 1),
    ("Север", "min", 3),
    ("Юг", "max", 4),
    ("Юг", "min", 5),
]
DECADES = [(1800, 1), (1960, 1), (1970, 2), (1980, 1), (2020, 1)]


@pytest.fixture(scope="module")
def nine(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("nine"),
        houses_raw=[raw_row(**dict(zip(COLUMNS, house))) for house in HOUSES],
    )


def test_missing_coordinates_are_counted_once_per_row(spark, nine):
    assert to_tuples(missing_value_profile(spark, nine)) == [(9, 3, 2, 2)]


def test_year_statistics_use_lower_median(spark, nine):
    assert to_tuples(national.year_statistics(spark, nine)) == [
        (pytest.approx(1953.83333), 1970)
    ]


def test_rankings_group_by_name_and_break_ties_alphabetically(spark, nine):
    assert to_tuples(national.top_10_regions(spark, nine).drop("position")) == REGIONS
    assert to_tuples(national.top_10_cities(spark, nine).drop("position")) == CITIES


def test_area_extremes_break_ties_by_lowest_id(spark, nine):
    assert (
        to_tuples(
            national.area_extremes_by_region(spark, nine).select(
                "region", "extreme", "house_id"
            )
        )
        == EXTREMES
    )


def test_area_ranges_are_clamped_only_for_plotting(spark, nine):
    assert to_tuples(national.area_range_by_region(spark, nine)) == [
        ("Юг", 1, 0.0, 60.01, 0.01, 60.01),
        ("Восток", 2, 100.0, 100.0, 100.0, 100.0),
        ("Север", 3, 60.0, 2661.1, 60.0, 2661.1),
    ]


def test_decades_without_buildings_are_omitted(spark, nine):
    assert to_tuples(national.buildings_by_decade(spark, nine)) == DECADES
