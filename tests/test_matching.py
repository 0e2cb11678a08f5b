"""Tests for fuzzy building matching. The misspelled names and addresses are synthetic."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hearthroll.functions.addresses import normalize_address, normalize_name
from hearthroll.plans.repair.matching import fuzzy_building_match
from hearthroll.sources.tables import read_houses
from tests.support import raw_row, read_rows, measure_shuffle, to_tuples, write_tables

ADDRESSES = {
    "ул. Мира, д. 7, к. 2": ["мира", "7к2"],
    "УЛ.МИРА ,  Д.7 ,  К.2": ["мира", "7к2"],
    "улица Миpa дом 7 к2": ["мира", "7к2"],
    "пос. Яр, Мира 7А": ["мира", "7а"],
    "с. Яр, пр-кт. Зелёный, д. 14/2": ["зеленыи", "14/2"],
    "ул. 8 Марта 5": ["8марта", "5"],
    "мкр. Дубрава квартал 1, д. 18": ["дубраваквартал1", "18"],
    "Садовая": ["садовая"],
}


def test_normalize_address_extracts_street_and_number(spark):
    addresses_df = spark.createDataFrame(
        [(address,) for address in ADDRESSES], "address string"
    )
    assert (
        dict(
            addresses_df.select(
                "address", normalize_address(F.col("address"))
            ).collect()
        )
        == ADDRESSES
    )


def test_name_variants_normalize_to_same_value(spark):
    variants = [
        "посёлок Тёплый",
        "ПОСЕЛОК ТЕПЛЫЙ",
        "Tеплыи\N{COMBINING BREVE}\t",
        "пос. Тёплый.",
    ]
    names_df = spark.createDataFrame([(name,) for name in variants], "name string")
    assert set(to_tuples(names_df.select(normalize_name(F.col("name"))))) == {
        ("теплыи",)
    }


def _house_row(
    house_id,
    address,
    latitude=None,
    locality="Борисово",
    region="Северный край",
    square=None,
):
    return raw_row(
        house_id,
        address=address,
        latitude=latitude,
        longitude=40,
        locality_name=locality,
        region=region,
        square=square,
    )


def test_each_rule_matches_only_expected_records(spark, tmp_path):
    current_rows = [
        _house_row(
            house_number, f"ул. Садовая, д. {house_number}", 50 + house_number / 5000
        )
        for house_number in range(1, 21)
    ]
    current_rows += [
        _house_row(40 + index, f"ул. {street}, д. 1", 55)
        for index, street in enumerate(["Аа", "Бб", "Вв", "Гг", "Жж", "Зз"])
    ]
    prior_rows = [
        _house_row(1, "ул. Прежняя, д. 90", 50.0003),
        _house_row(2, "ул. Чужая, д. 3", 60, locality="Омск"),
        _house_row(103, "Садвая 3", locality="БОРИСОВА", region="Северный кай"),
        _house_row(104, "ул.Садовая, д.4", 50.0018, locality=None),
        _house_row(105, "ул. Переименованная, д. 5", 50.001),
        _house_row(106, "ул. Садовая, д. 6", 60, locality="Омск"),
        _house_row(107, "ул. Садовая, д. 7, к. 1", 50.0014),
        _house_row(108, None),
    ]
    matches = fuzzy_building_match(
        spark, write_tables(tmp_path, houses_raw=current_rows, houses_prior=prior_rows)
    ).collect()
    cross_export_matches = {
        row.house_id: (row.building_id, row.matched_by)
        for row in matches
        if row.export != row.building_export
    }
    assert cross_export_matches == {
        1: (1, "id"),
        103: (3, "address"),
        104: (4, "nearby"),
        105: (5, "position"),
    }
    assert Counter(row.records for row in matches) == {
        2: 8,
        1: len(current_rows) + len(prior_rows) - 8,
    }


def test_matches_typo_with_coordinate_offset_and_building_with_multiple_ids(
    spark, tmp_path
):
    current_rows = [
        _house_row(1, "Садовая 7", 50),
        _house_row(2, "ул. 1-я Линия, д. 3", 51),
        *(_house_row(house_id, "Мира 1", 52) for house_id in range(10, 16)),
    ]
    prior_rows = [
        _house_row(101, "Садвая 7", 50.0001),
        _house_row(102, "ул. 2-я Линия, д. 3", 51.0001),
        _house_row(110, "Ленина 1", 52),
    ]
    matches = fuzzy_building_match(
        spark, write_tables(tmp_path, houses_raw=current_rows, houses_prior=prior_rows)
    ).collect()
    cross_export_matches = {
        row.house_id: (row.building_id, row.matched_by)
        for row in matches
        if row.export != row.building_export
    }
    assert cross_export_matches == {101: (1, "typo"), 110: (10, "position")}


def test_every_record_belongs_to_one_building(spark, data_dir):
    rows_by_building = defaultdict(list)
    for row in fuzzy_building_match(spark, data_dir).collect():
        rows_by_building[row.building_export, row.building_id].append(row)
    record_keys = [
        (export, row.house_id)
        for export in ("houses_prior", "houses_raw")
        for row in read_houses(spark, data_dir, ["square"], export).collect()
    ]
    assert sorted(
        (row.export, row.house_id) for rows in rows_by_building.values() for row in rows
    ) == sorted(record_keys)
    for building_key, rows in rows_by_building.items():
        assert building_key in [(row.export, row.house_id) for row in rows]
        assert all(
            row.records == len(rows) and (row.matched_by is None) == (len(rows) == 1)
            for row in rows
        )


def test_matches_houses_across_exports_without_shared_ids(spark, sample_dir, tmp_path):
    id_offset = 10**9
    prior_rows = [
        {**row, "house_id": str(int(row["house_id"]) + id_offset)}
        for row in read_rows(sample_dir, "houses_prior")
        if (row["house_id"] or "").isdecimal()
    ]
    data_dir = write_tables(
        tmp_path,
        houses_raw=read_rows(sample_dir, "houses_raw"),
        houses_prior=prior_rows,
    )
    building_by_record = {
        row[:2]: row[2:4] for row in to_tuples(fuzzy_building_match(spark, data_dir))
    }
    building_pairs = [
        (building_key, building_by_record["houses_prior", house_id + id_offset])
        for (export, house_id), building_key in building_by_record.items()
        if export == "houses_raw"
        and ("houses_prior", house_id + id_offset) in building_by_record
    ]
    assert sum(
        current_key == prior_key for current_key, prior_key in building_pairs
    ) > 0.97 * len(building_pairs)
    assert len({current_key for current_key, _ in building_pairs}) > 0.97 * len(
        building_pairs
    )


def test_typo_patterns_for_long_street_names_are_not_shuffled(spark, tmp_path):
    streets = ["Краснопролетарская", "Краснопролетарекая", "Староконюшенная"]
    current_rows = [
        _house_row(
            3 * house_number + index,
            f"ул. {street}, д. {house_number}",
            50 + house_number / 100 + index / 100_000,
        )
        for house_number in range(1, 201)
        for index, street in enumerate(streets)
    ]
    data_dir = write_tables(tmp_path, houses_raw=current_rows)
    matches, rows_shuffled, _ = measure_shuffle(
        spark, lambda: fuzzy_building_match(spark, data_dir).collect()
    )
    assert Counter((row.records, row.matched_by) for row in matches) == {
        (2, "typo"): 400,
        (1, None): 200,
    }
    assert rows_shuffled < 25 * len(current_rows)
