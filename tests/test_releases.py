import hashlib
import io
import json
import zipfile
from collections import Counter
from datetime import date

import pytest
from hearthroll.plans.intake.archives import zip_member_scan
from hearthroll.plans.quality.gates import quality_gate, row_count_check
from hearthroll.plans.releases.copies import release_working_copies
from hearthroll.plans.releases.salvage import partial_release_merge
from hearthroll.plans.releases.turnover import release_turnover
from hearthroll.schema import LISTING_COLUMNS
from tests import by_hand
from tests.deliveries import DAMAGED, FIRST, OVERLAPPING, SECOND, ReleaseBuilder, record
from tests.support import assert_same_rows, latest, to_tuples, write_tables


@pytest.fixture(scope="session")
def archives(data_dir):
    return by_hand.load_validated_archives(data_dir)


def _get_latest_passing_release(archives):
    return next(reversed(by_hand.get_passing_releases(archives).values()), [])


def _expected_gate_rows(archives):
    passing_releases = by_hand.get_passing_releases(archives)
    return [
        (
            archive.archive_id,
            archive.release_date,
            archive.verdict,
            archive.release_date in passing_releases,
        )
        for archive in archives
    ]


def _expected_report(archives):
    houses = [house for archive in archives for house in archive.houses]
    years = [house["maintenance_year"] for house in houses if house["maintenance_year"]]

    def get_top_10(column):
        counts = Counter(house[column] for house in houses if house[column])
        return [
            {column: name, "count": counts[name]}
            for name in sorted(counts, key=lambda name: (-counts[name], name))[:10]
        ]

    houses_with_area = [
        house for house in houses if house["region"] and house["square"] is not None
    ]
    extremes = []
    for region in sorted({house["region"] for house in houses_with_area}):
        for extreme, sign in (("max", -1), ("min", 1)):
            region_houses = (
                house for house in houses_with_area if house["region"] == region
            )
            house = min(
                region_houses,
                key=lambda house: (sign * house["square"], house["house_id"]),
            )
            details = {
                name: house[name]
                for name in ("region", "house_id", "locality_name", "address", "square")
            }
            extremes.append({**details, "extreme": extreme})
    return {
        "source": archives[0].release_date.isoformat(),
        "row_count": len(houses),
        "physical_line_count_including_header": len(houses) + len(archives),
        "blank_line_count": 0,
        "empty_record_count": 0,
        "numeric_quality": {
            "missing_years": len(houses) - len(years),
            "missing_squares": sum(house["square"] is None for house in houses),
            "missing_coordinates": sum(
                None in (house["latitude"], house["longitude"]) for house in houses
            ),
        },
        "year_statistics": {
            "average_year": sum(years) / len(years) if years else None,
            "median_year": by_hand.lower_median(years),
        },
        "top_10_regions": get_top_10("region"),
        "top_10_cities": get_top_10("locality_name"),
        "area_extremes_by_region": extremes,
        "buildings_by_decade": [
            {"decade": decade, "count": count}
            for decade, count in sorted(
                Counter(year // 10 * 10 for year in years).items()
            )
        ],
    }


def _expected_top_25(archives):
    large_houses = [
        house
        for archive in archives
        for house in archive.houses
        if (house["square"] or 0) > 60
    ]
    large_houses.sort(key=lambda house: (-house["square"], house["house_id"]))
    return [
        {name: house[name] for name in LISTING_COLUMNS} for house in large_houses[:25]
    ]


def test_zip_member_scan(spark, data_dir, archives):
    expected = []
    for archive in archives:
        lines, error = by_hand.read_member_lines(archive.content, archive.member_name)
        numbered_lines = [(0, None)] if error else enumerate(lines, start=1)
        expected += [
            (archive.archive_id, line_no, line, error)
            for line_no, line in numbered_lines
        ]
    assert_same_rows(zip_member_scan(spark, data_dir), expected)


def test_row_count_check(spark, tmp_path):
    builder = ReleaseBuilder().add(FIRST, record(1), record(2)).add(FIRST, record(3))
    builder.add(SECOND, record(1), rows=2).add(SECOND, record(3), received=False)
    builder.add(OVERLAPPING, record(1), record(2), record(3), rows=2).add(
        OVERLAPPING, record(4), rows=2
    )
    builder.add(DAMAGED, rows=0, content=b"not a ZIP")
    counts = row_count_check(spark, write_tables(tmp_path, **builder.tables()))
    expected = [
        (FIRST, 3, 3, True),
        (SECOND, 3, 1, False),
        (OVERLAPPING, 4, 4, False),
        (DAMAGED, 0, 0, False),
    ]
    assert_same_rows(counts, expected)


def _check_turnover(spark, data_dir):
    expected, prior_date, prior = [], None, {}
    for release_date, archives in by_hand.get_passing_releases(
        by_hand.load_validated_archives(data_dir)
    ).items():
        current = {
            house["house_id"]: house for archive in archives for house in archive.houses
        }
        changed_count = sum(
            current[house_id] != prior[house_id] for house_id in current.keys() & prior
        )
        expected.append(
            (
                release_date,
                prior_date,
                len(current),
                len(current.keys() - prior),
                len(prior.keys() - current),
                changed_count,
            )
        )
        prior_date, prior = release_date, current
    assert_same_rows(release_turnover(spark, data_dir), expected)


def test_turnover_between_passing_releases(spark, data_dir):
    _check_turnover(spark, data_dir)


def test_house_reappearing_after_empty_release_counts_as_added(spark, tmp_path):
    builder = (
        ReleaseBuilder()
        .add(FIRST, record(1), record(2))
        .add(SECOND)
        .add(date(2025, 1, 1), record(1, "5"))
    )
    _check_turnover(spark, write_tables(tmp_path, **builder.tables()))


def _check_salvage(spark, data_dir, output_dir):
    archives = by_hand.load_validated_archives(data_dir)
    baseline_date = max(by_hand.get_passing_releases(archives), default=date.min)
    candidates = sorted(
        (archive for archive in archives if archive.release_date >= baseline_date),
        key=lambda archive: archive.release_date,
    )
    latest_by_house_id = {
        house["house_id"]: (*house.values(), archive.release_date, archive.archive_id)
        for archive in candidates
        if archive.verdict == "ok"
        for house in archive.houses
    }
    assert_same_rows(
        partial_release_merge(spark, data_dir, str(output_dir)),
        list(latest_by_house_id.values()),
    )
    skipped = [
        (archive.archive_id, archive.release_date, archive.verdict)
        for archive in candidates
        if archive.verdict != "ok"
    ]
    assert_same_rows(latest(spark, output_dir / "skipped_archives"), skipped)


def test_partial_merge_applies_valid_archives_from_later_releases(
    spark, data_dir, tmp_path
):
    _check_salvage(spark, data_dir, tmp_path)


def test_partial_merge_is_idempotent_without_passing_release(spark, tmp_path):
    builder = ReleaseBuilder().add(FIRST, record(1), record(2)).add(FIRST, "bad")
    builder.add(SECOND, record(2, "")).add(SECOND, "bad")
    data_dir = write_tables(tmp_path / "data", **builder.tables())
    _check_salvage(spark, data_dir, tmp_path)
    _check_salvage(spark, data_dir, tmp_path)
