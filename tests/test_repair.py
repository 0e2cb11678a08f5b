"""Tests for the repair jobs. The invalid records defined here are synthetic."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from hearthroll.functions.addresses import (
    normalize_address,
    normalize_name,
    extract_street_type,
)
from hearthroll.plans.places.neighbours import compute_median_centres
from hearthroll.plans.repair.gaps import street_number_gaps
from hearthroll.plans.repair.register import repair_houses, repaired_register
from hearthroll.schema import LOCALITY_KEY, VALUE_COLUMNS
from hearthroll.sources.tables import read_houses
from hearthroll.storage.workspace import stage
from tests.by_hand import lower_median
from tests.support import (
    assert_same_rows,
    configured,
    raw_row,
    measure_shuffle,
    to_tuples,
    write_tables,
)

VALID_HOUSE = {
    "latitude": 55.5,
    "longitude": 37.5,
    "maintenance_year": 1970,
    "square": 100.0,
    "region": "Север",
    "locality_name": "Борисово",
}
NO_POSITION = {"latitude": None, "longitude": None}
# Each case is (input overrides, expected overrides, expected repair note). Overrides apply to VALID_HOUSE.
CASES = [
    *[({}, {}, None)] * 8,
    ({"region": "север"}, {}, "region:respelled"),
    ({"latitude": 37.5, "longitude": 55.5}, {}, "position:swapped"),
    ({"latitude": 0, "longitude": 0}, NO_POSITION, "position:zero"),
    ({"square": 100_000}, {"square": None}, "square:too_large"),
    ({"maintenance_year": "н/д"}, {}, "maintenance_year:from_locality"),
    (
        {"maintenance_year": None, "description": "Построен в 1961 году"},
        {"maintenance_year": 1961},
        "maintenance_year:from_description",
    ),
    (
        {"locality_name": "Борисова", "latitude": 70},
        NO_POSITION,
        "locality_name:respelled,position:far",
    ),
    (
        {"region": "Юг", "maintenance_year": None},
        {"region": "Юг", "maintenance_year": None},
        None,
    ),
]


def test_invalid_values_are_repaired_and_annotated(spark, tmp_path):
    rows = [
        raw_row(house_id, **{**VALID_HOUSE, **overrides})
        for house_id, (overrides, _, _) in enumerate(CASES)
    ]
    expected = [
        (house_id, *{**VALID_HOUSE, **overrides}.values(), note)
        for house_id, (_, overrides, note) in enumerate(CASES)
    ]
    repaired_df = repaired_register(spark, write_tables(tmp_path, houses_raw=rows))
    assert_same_rows(repaired_df.select("house_id", *VALID_HOUSE, "repairs"), expected)


def test_repair_preserves_all_houses_and_annotates_every_change(spark, data_dir):
    original_by_id = {
        house.house_id: house for house in read_houses(spark, data_dir).collect()
    }
    repaired_rows = repaired_register(spark, data_dir).collect()
    assert sorted(house.house_id for house in repaired_rows) == sorted(original_by_id)
    for house in repaired_rows:
        changed_cols = {
            name
            for name in VALUE_COLUMNS
            if house[name] != original_by_id[house.house_id][name]
        }
        annotated_fields = set(re.findall(r"(\w+):", house.repairs or ""))
        assert {
            "position" if name in NO_POSITION else name for name in changed_cols
        } == annotated_fields


def _run_street_number_gaps(spark, data_dir, addresses):
    rows = [
        raw_row(house_id, **VALID_HOUSE, address=address)
        for house_id, address in enumerate(addresses)
    ]
    return street_number_gaps(spark, write_tables(data_dir, houses_raw=rows)).drop(
        *LOCALITY_KEY
    )


def test_gap_detection_separates_odd_and_even_and_handles_large_numbers(
    spark, tmp_path
):
    addresses = [
        f"ул. Мира, д. {number}"
        for number in ["1", "3А", "3", "9/2", "2", "6", "8", "б/н", "9" * 30]
    ]
    addresses += [
        "пер. Мира, д. 5",
        *(f"наб. Длинная, д. {number}" for number in (9997, 10003, 2**63 - 1)),
    ]
    expected = [
        ("ул", "Мира", 5, 7, 2),
        ("ул", "Мира", 4, 4, 1),
        ("наб", "Длинная", 9999, 10001, 2),
        ("наб", "Длинная", 10005, 2**63 - 3, 2**62 - 5003),
    ]
    assert_same_rows(_run_street_number_gaps(spark, tmp_path, addresses), expected)


def test_gap_detection_matches_street_spelling_variants(spark, tmp_path):
    addresses = [f"ул. Мира, д. {number}" for number in (1, 13, 17)] + [
        "пер. Мира, д. 3",
        "переулок Мира дом 7",
    ]
    addresses += [
        "ул. МИРА, д. 3",
        "Мира 5",
        "улица Миpa дом 7",
        "ул. Мирра, д. 9",
        "Мира 11",
    ]
    assert_same_rows(
        _run_street_number_gaps(spark, tmp_path, addresses), [("ул", "Мира", 15, 15, 1)]
    )


def test_gaps_exclude_numbers_registered_under_any_spelling(spark, data_dir):
    locality_cols = [normalize_name(F.col(name)) for name in LOCALITY_KEY]
    address = F.col("address")
    houses = read_houses(spark, data_dir, [*LOCALITY_KEY, "address"])
    numbers_by_street = defaultdict(set)
    for *locality, street_type, parts in to_tuples(
        houses.select(
            *locality_cols, extract_street_type(address), normalize_address(address)
        )
    ):
        if parts and len(parts) > 1 and (digits := re.match("[0-9]+", parts[1])):
            numbers_by_street[*locality, parts[0], street_type].add(int(digits[0]))
    street = normalize_name(F.col("street_name"))
    gaps = street_number_gaps(spark, data_dir).select(
        *locality_cols, street, "street_type", "first_missing", "last_missing"
    )
    for *street, street_type, first, last in to_tuples(gaps):
        numbers = (
            numbers_by_street[*street, street_type] | numbers_by_street[*street, None]
        )
        assert not any(number in range(first, last + 1, 2) for number in numbers)


def test_locality_centre_is_computed_without_shuffling_all_points(spark):
    rng = random.Random(1)
    points = [
        (55.5 + rng.uniform(0, 0.02), 37.5 + rng.uniform(0, 0.02)) for _ in range(5_000)
    ]
    houses = spark.createDataFrame(
        [("Север", "Яр", *point) for point in points],
        [*LOCALITY_KEY, "latitude", "longitude"],
    )
    centres, shuffled_rows, _ = measure_shuffle(
        spark, lambda: to_tuples(compute_median_centres(houses.coalesce(2)))
    )
    assert centres == [
        ("Север", "Яр", *(lower_median(list(axis)) for axis in zip(*points)))
    ]
    assert shuffled_rows < len(points)


def test_repairs_are_applied_without_shuffling_descriptions(spark, tmp_path):
    # Use random hex strings to simulate incompressible descriptions.
    rng = random.Random(2)
    descriptions = {house_id: rng.randbytes(1_000).hex() for house_id in range(1, 501)}
    data_dir = write_tables(
        tmp_path,
        houses_raw=[
            raw_row(house_id, description=text)
            for house_id, text in descriptions.items()
        ],
    )
    houses = stage(read_houses(spark, data_dir))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        repaired_rows, _, shuffled_bytes = measure_shuffle(
            spark, lambda: repair_houses(houses).collect()
        )
    assert {row.house_id: row.description for row in repaired_rows} == descriptions
    assert shuffled_bytes < 100 * len(descriptions)
