"""Small cases with hand-computed results, covering ties, nulls and each job's invariants. All rows are synthetic."""

import hashlib
from datetime import date

import pytest

from hearthroll.catalog import get_all_jobs
from tests.deliveries import FIRST, ReleaseBuilder
from tests.support import assert_same_rows, raw_row, to_tuples, update_row, write_tables

DOUBLE_EXACT_INT_LIMIT = 2**53


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, houses=(), **tables):
        return get_all_jobs()[job_name](
            spark, write_tables(tmp_path, houses_raw=houses, **tables)
        )

    return run_job


def test_archive_checksum_audit(run):
    abc_md5 = "900150983cd24fb0d6963f7d28e17f72"
    empty_md5 = "d41d8cd98f00b204e9800998ecf8427e"
    builder = (
        ReleaseBuilder().add(FIRST, content=b"abc").add(FIRST, content=b"", md5=abc_md5)
    )
    builder.add(FIRST, content=b"abc", received=False).add(None, content=b"abc")
    expected = [
        (1, abc_md5, abc_md5, 3, "ok"),
        (2, abc_md5, empty_md5, 0, "mismatch"),
        (3, abc_md5, None, None, "missing"),
        (4, None, abc_md5, 3, "unlisted"),
    ]
    assert_same_rows(run("archive_checksum_audit", **builder.tables()), expected)


def test_column_profile(run):
    rows = [
        raw_row(DOUBLE_EXACT_INT_LIMIT, region="Юг😀"),
        raw_row(DOUBLE_EXACT_INT_LIMIT + 1, region="юг😀"),
        raw_row("x", region=" Юг😀 "),
    ]
    profile = {
        name: tuple(metrics)
        for name, *metrics in to_tuples(run("column_profile", rows))
    }
    assert len(profile) == 12
    assert profile["house_id"] == (
        1,
        2,
        1,
        float(DOUBLE_EXACT_INT_LIMIT),
        float(DOUBLE_EXACT_INT_LIMIT),
        None,
    )
    assert profile["region"] == (0, 2, 2, None, None, 3)
    assert profile["square"] == profile["address"] == (3, 0, 0, None, None, None)


def test_deduplication_keeps_most_complete_row_and_breaks_ties_by_smallest_values(run):
    rows = [
        *(
            raw_row("7", square=1),
            raw_row("07", square=10, region="б"),
            raw_row("7.0", square=9, region="я"),
        ),
        *(
            raw_row(8, region="а"),
            raw_row(8, square=99),
            raw_row(8, square=99),
            raw_row(-1),
            raw_row(),
        ),
    ]
    deduplicated_df = run("deduplicate_houses", rows).select(
        "house_id", "square", "region", "source_rows"
    )
    assert_same_rows(deduplicated_df, [(7, 9.0, "я", 3), (8, 99.0, None, 3)])


def test_duplicate_addresses(run):
    def make_house(house_id, address, square=None, locality="Бор"):
        return raw_row(
            house_id,
            region="Юг",
            locality_name=locality,
            address=address,
            square=square,
        )

    rows = [
        make_house(5, "ул. Мира, 7/2", 10),
        make_house(3, "УЛ МИРА 7/2", 10),
        make_house(9, "ул.Мира,7/2"),
    ]
    rows += [
        make_house(3, "ул. Мира 7/2"),
        make_house(10, "ул. Мира, 72"),
        make_house(11, "ул. Мира, 7/2", locality="бор"),
    ]
    rows += [make_house(12, "—"), make_house(13, "—")]
    assert to_tuples(run("duplicate_addresses", rows)) == [
        ("Юг", "Бор", "улмира7/2", 3, 3, 9, 1)
    ]


def test_duplicate_key_report(run):
    rows = [raw_row("7", square="1,0"), raw_row(" 7", square=1), raw_row("7", square=1)]
    rows += [
        raw_row(-2),
        raw_row(-2, square=1),
        raw_row(DOUBLE_EXACT_INT_LIMIT),
        raw_row(DOUBLE_EXACT_INT_LIMIT + 1),
        raw_row(),
        raw_row(),
    ]
    assert_same_rows(
        run("duplicate_key_report", rows), [(7, 3, 2, 1, False), (-2, 2, 1, 2, True)]
    )


def test_feed_delay_profile(run):
    publish_times = [
        "2025-01-31 23:00",
        "2025-02-01 01:00",
        "2025-02-01 01:00:01",
        "2025-12-01",
    ]
    updates = [
        update_row(i, 1, "2025-02-01", published_at)
        for i, published_at in enumerate(publish_times)
    ]
    updates += [updates[1], update_row(8, 1, None), update_row(9, -1, "2025-02-01")]
    profile = {
        hours: tuple(metrics)
        for hours, *metrics in to_tuples(
            run("feed_delay_profile", house_updates=updates)
        )
    }
    assert [profile[hours] for hours in (0, 1, 6, 2160)] == [
        (1, 3, 0.25),
        (2, 2, 0.5),
        (3, 1, 0.75),
        (3, 1, 0.75),
    ]


def test_map_grid_density_floors_positive_and_negative_coordinates(run):
    rows = [
        raw_row(1, latitude=-0.01, longitude=0.5, population=4, maintenance_year=1900),
        raw_row(2, latitude=-1, longitude=0.5, population=-4),
        raw_row(3, latitude=0, longitude=0),
        raw_row(4, latitude=91, longitude=0),
    ]
    expected = [
        (1, -1, 0, 2, 4, 1900.0),
        *((8, -1, 4, 1, 4, 1900.0), (8, -8, 4, 1, 0, None)),
        *((64, -1, 32, 1, 4, 1900.0), (64, -64, 32, 1, 0, None)),
    ]
    assert_same_rows(run("map_grid_density", rows), expected)


def test_month_end_stock_reflects_region_changes_and_withdrawals(run):
    updates = [
        update_row(1, 1, "2025-02-01 00:00", region="Юг", population=-3),
        update_row(3, 1, "2025-03-31 23:59:59", withdrawn=True),
        update_row(2, 1, "2025-03-31 23:59:59", region="Запад"),
        update_row(4, 1, "2025-06-30", "2025-01-01"),
    ]
    expected = [
        (date(2025, 1, 31), "Север", 1, 50.0, None),
        (date(2025, 2, 28), "Юг", 1, None, -3),
        (date(2025, 6, 30), None, 1, None, None),
    ]
    assert_same_rows(
        run(
            "month_end_stock",
            [raw_row(1, region="Север", square=50)],
            house_updates=updates,
        ),
        expected,
    )


def test_each_value_has_exactly_one_parse_outcome(run):
    years = [
        None,
        "\t\N{NO-BREAK SPACE}",
        "н/д",
        "1799",
        "1e999",
        "2026",
        "1 970,9",
        "1970",
        "2025.9",
        "18e2",
    ]
    profile = to_tuples(
        run(
            "parse_outcome_profile",
            [raw_row(1, maintenance_year=year) for year in years],
        )
    )
    assert (None, "maintenance_year", 2, 1, 3, 4) in profile
    assert [sum(row[2:]) for row in profile] == [len(years)] * 7


def test_region_decade_growth_fills_in_empty_decades(run):
    houses = [(1800, 10), (1809, -5), (1820, None), (2025, 7), (None, 100)]
    rows = [
        raw_row(i, region="Юг", maintenance_year=year, square=area)
        for i, (year, area) in enumerate(houses)
    ]
    expected = [
        ("Юг", 1800, 2, 10.0, 2, 0.5),
        ("Юг", 1810, 0, 0.0, 2, 0.5),
        ("Юг", 1820, 1, 0.0, 3, 0.75),
    ]
    expected += [
        *(("Юг", decade, 0, 0.0, 3, 0.75) for decade in range(1830, 2020, 10)),
        ("Юг", 2020, 1, 7.0, 4, 1.0),
    ]
    assert_same_rows(
        run("region_decade_growth", [*rows, raw_row(9, maintenance_year=1900)]),
        expected,
    )


def test_region_scorecard_uses_lower_medians_and_earliest_modal_decade(run):
    houses = [
        (1971, -2, "Бор"),
        (1979, 0, "Бор"),
        (1990, 30, "бор"),
        (1990, 40, None),
        *[(None, None, None)] * 3,
    ]
    rows = [
        raw_row(
            1,
            region="Юг",
            maintenance_year=year,
            square=area,
            locality_name=name,
            latitude=area,
            longitude=1,
        )
        for year, area, name in houses
    ]
    expected = [
        ("Юг", 7, 2, 3, 3, 3, 1982.5, 1979, 0.0, 1970),
        (None, 1, 0, 1, 1, 1, None, None, None, None),
    ]
    assert_same_rows(run("region_scorecard", [*rows, raw_row()]), expected)


def test_audit_sample_is_reproducible_outside_spark(run):
    rows = [
        *(raw_row(f"0{house_id}", region="Юг") for house_id in range(75)),
        raw_row(99, full_address=" Бор "),
    ]
    sampled_ids = sorted(
        range(75),
        key=lambda house_id: hashlib.md5(f"audit:{house_id}".encode()).hexdigest(),
    )[:50]
    expected = [
        (house_id, "Юг", rank, None, 1.5)
        for rank, house_id in enumerate(sampled_ids, start=1)
    ]
    assert_same_rows(
        run("regional_audit_sample", rows), [*expected, (99, None, 1, "Бор", 1.0)]
    )


def test_rejected_value_ranking_is_limited_to_top_20(run):
    raw_values = [
        "нет",
        " нет ",
        "Нет",
        "\t",
        " ",
        "5",
        *(f"x{i:02}" for i in range(25)),
    ]
    expected = [
        ("square", 1, "нет", 2),
        ("square", 2, "\t", 1),
        *(("square", i + 3, f"x{i:02}", 1) for i in range(18)),
    ]
    assert_same_rows(
        run("rejected_value_ranking", [raw_row(1, square=text) for text in raw_values]),
        expected,
    )


def test_residents_model_recovers_power_law(run):
    rows = [
        raw_row(area, region="Юг", square=area, population=3 * area**2)
        for area in range(1, 11)
    ]
    rows += [
        raw_row(11, region="Юг", square=20),
        raw_row(12, region="Юг", square=20, population=0),
    ]
    rows += [
        raw_row(20 + area, region="Мало", square=area, population=area)
        for area in range(1, 10)
    ]
    rows += [
        raw_row(40 + area, region="Ровно", square=area, population=5)
        for area in range(1, 11)
    ]
    assert_same_rows(
        run("residents_by_area_model", rows),
        [("Юг", 10, 1.0986122886681, 2.0, 1.0, 1200.0)],
    )


def test_service_portfolio(run):
    rows = [
        raw_row(
            1,
            communal_service_id=7,
            region="Юг",
            square=10,
            population=2,
            maintenance_year=1990,
        ),
        raw_row(
            2,
            communal_service_id="7.0",
            region="Север",
            square=-1,
            population=-1,
            maintenance_year=1950,
        ),
        *(raw_row(house_id, region="Север") for house_id in (3, 4, 5)),
        raw_row(6, communal_service_id=8),
    ]
    expected = [
        (7, 2, 2, 10.0, 2, 1950, "Север", 0.25),
        (8, 1, 0, 0.0, 0, None, None, None),
    ]
    assert_same_rows(run("service_portfolio", rows), expected)


def test_snapshot_diff_ignores_formatting_but_is_case_sensitive(run):
    prior = [
        raw_row(1, square="1 000,5", region="Юг "),
        raw_row(2, square=5, region="Юг"),
        raw_row(3, square=3),
    ]
    current = [
        raw_row("01", square=1000.5, region="Юг"),
        raw_row(2, region="юг"),
        raw_row(4),
    ]
    expected = [
        (2, "changed", "square,region", 5.0, None),
        (3, "removed", None, 3.0, None),
    ]
    expected += [(4, "added", None, None, None)]
    assert_same_rows(run("snapshot_diff", current, houses_prior=prior), expected)


def test_snapshot_drift(run):
    prior = [raw_row(maintenance_year=year) for year in (1950, 1959, 1955, 1960)]
    current = [
        *(raw_row(maintenance_year=year) for year in (1960, 1970, None, None)),
        raw_row(region="Юг"),
    ]
    expected = [(None, 4, 4, 0.0, 0.5, 0.75), ("Юг", 0, 1, None, 1.0, None)]
    assert_same_rows(run("snapshot_drift", current, houses_prior=prior), expected)


def test_stock_rollup_distinguishes_null_keys_from_totals(run):
    rows = [
        raw_row(1, region="Юг", locality_name="Бор", square=100, population=4),
        raw_row(2, region="Юг", square=50, population=0),
        raw_row(3, square=-1, population=6),
    ]
    expected = [
        ("locality", "Юг", "Бор", 1, 100.0, 4, 25.0),
        ("locality", "Юг", None, 1, 50.0, 0, None),
        ("locality", None, None, 1, 0.0, 6, None),
        ("region", "Юг", None, 2, 150.0, 4, 25.0),
        ("region", None, None, 1, 0.0, 6, None),
        ("total", None, None, 3, 150.0, 10, 25.0),
    ]
    assert_same_rows(run("stock_rollup", rows), expected)


def test_top_houses_per_region_truncates_ties_at_limit(run):
    rows = [raw_row(house_id, region="Юг", square=70) for house_id in [*range(30), 0]]
    rows += [
        raw_row(40, region="Юг", square="1e9"),
        raw_row(41, region="Север", square=60),
        raw_row(42, square=99),
    ]
    ranking_df = run("top_houses_per_region", rows).select(
        "region", "position", "house_id"
    )
    assert_same_rows(
        ranking_df,
        [
            ("Юг", rank, house_id)
            for rank, house_id in enumerate([40, *range(24)], start=1)
        ],
    )


def test_locality_share_denominator_includes_null_localities(run):
    rows = [
        raw_row(region="Юг", locality_name=name)
        for name in [*"яяабвгдежзиК", *[None] * 8]
    ]
    expected = [("Юг", 1, "я", 2, 0.1)]
    expected += [
        ("Юг", rank, name, 1, 0.05) for rank, name in enumerate("Кабвгдежз", start=2)
    ]
    ranking_df = run(
        "top_localities_per_region", [*rows, raw_row(region="Север", locality_name="я")]
    )
    assert_same_rows(ranking_df, [*expected, ("Север", 1, "я", 1, 1.0)])


def test_description_attributes_extracts_only_first_match(run):
    cases = {
        "ЭТАЖЕЙ: 009, Стены:  Кирпич красный . Кровля обновлена в 2025 году": (
            9,
            "кирпич красный",
            2025,
        ),
        "этажей: 99999999999, этажей: 5, стены: , стены: брус": (None, None, None),
        "этажей:  5; кровля обновлена в 2026 году, кровля обновлена в 2000 году": (
            None,
            None,
            None,
        ),
        "я" * 50_000
        + " этажей: 2-3 стены:\tбрус\nи камень": (2, "\tбрус\nи камень", None),
        None: (None, None, None),
    }
    rows = [raw_row(i, description=text) for i, text in enumerate(cases)]
    assert_same_rows(
        run("description_attributes", rows),
        [(i, *attrs) for i, attrs in enumerate(cases.values())],
    )
