"""Streaming results must not depend on arrival order, micro-batch boundaries, redeliveries or failures."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthroll.catalog import load_reference_sql
from hearthroll.operators.cleaning import clean
from hearthroll.operators.updates import usable
from hearthroll.sources.tables import (
    ARCHIVES,
    MANIFEST,
    UPDATES,
    read_houses,
    read_table,
)
from hearthroll.storage import versions
from hearthroll.streaming import arrivals, feed, rankings, runner
from hearthroll.streaming.runner import run_available_now, read_inbox
from tests import by_hand
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    raw_row,
    read_rows,
    run_sql,
    to_tuples,
    update_row,
    write_tables,
)


@pytest.fixture
def rough_ride(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream three shuffled, overlapping batches, injecting one failure just before ``last_output`` is published."""

    def run_with_failure(table, make_writer, last_output):
        rows = read_rows(awkward_dir, table)
        random.Random(7).shuffle(rows)
        inbox = tmp_path / "deliveries"
        third = len(rows) // 3
        inbox.mkdir()
        create_file = versions.create_file

        def fail_on_commit_marker(session, path, text):
            if f"/{last_output}/_published/" in path:
                raise OSError("made-up outage")
            create_file(session, path, text)

        for batch_id, batch in enumerate(
            [rows[:third], rows[third // 2 : 2 * third], rows[:5] + rows[2 * third :]]
        ):
            pq.write_table(
                make_arrow_table(table, batch + batch[-2:]),
                inbox / f"{batch_id}.parquet",
            )
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made-up outage"
                ):
                    patch.setattr(versions, "create_file", fail_on_commit_marker)
                    run_available_now(
                        make_writer(read_inbox(spark, str(inbox), table), str(tmp_path))
                    )
            run_available_now(
                make_writer(read_inbox(spark, str(inbox), table), str(tmp_path))
            )

    return run_with_failure


def _expected_archive_outcomes(data_dir):
    listed = {
        archive.archive_id: archive
        for archive in by_hand.load_validated_archives(data_dir, scope="archive_id")
    }
    outcomes, records = [], []
    for archive_id in (row["archive_id"] for row in read_rows(data_dir, ARCHIVES)):
        archive = listed.get(archive_id)
        houses = archive.houses if archive and archive.verdict == "ok" else []
        areas = [house["square"] for house in houses if house["square"] is not None]
        outcomes.append(
            (
                archive_id,
                archive.verdict if archive else "unlisted",
                len(houses),
                sum(areas) if areas else None,
            )
        )
        records += [
            (archive_id, archive.release_date, *house.values()) for house in houses
        ]
    return outcomes, records


def test_archive_ingest(spark, data_dir):
    assert_same_rows(
        arrivals.stream_archive_ingest(spark, data_dir),
        _expected_archive_outcomes(data_dir)[0],
    )


def test_each_archive_is_stored_exactly_once(spark, awkward_dir, tmp_path, rough_ride):
    rough_ride(
        ARCHIVES,
        partial(
            arrivals.archive_writer, manifest=read_table(spark, awkward_dir, MANIFEST)
        ),
        "verdicts",
    )
    outcomes, records = _expected_archive_outcomes(awkward_dir)
    assert_same_rows(
        arrivals.get_archive_verdicts_table(spark, str(tmp_path)).read(),
        [outcome[:2] for outcome in outcomes],
    )
    assert_same_rows(
        arrivals.get_archive_records_table(spark, str(tmp_path)).read(), records
    )


def test_each_update_is_in_exactly_one_output(spark, awkward_dir, tmp_path, rough_ride):
    rough_ride(UPDATES, feed.typed_log_writer, "quarantine")
    expected = to_tuples(
        run_sql(awkward_dir, load_reference_sql(feed.stream_clean_append))
    )
    raw_by_id = {
        row[0]: row for row in to_tuples(read_table(spark, awkward_dir, UPDATES))
    }
    accepted = [
        (update_id, *values)
        for update_id, outcome, *values in expected
        if outcome == "accepted"
    ]
    rejected = [
        (*raw_by_id[update_id], outcome)
        for update_id, outcome, *_ in expected
        if outcome != "accepted"
    ]
    assert_same_rows(
        feed.get_accepted_updates_table(spark, str(tmp_path)).read(), accepted
    )
    assert_same_rows(
        feed.get_quarantined_updates_table(spark, str(tmp_path)).read(), rejected
    )


def test_append_table_batches_are_compacted(
    spark, awkward_dir, tmp_path, rough_ride, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
    rough_ride(UPDATES, feed.typed_log_writer, "quarantine")
    accepted_table = feed.get_accepted_updates_table(spark, str(tmp_path))
    assert [
        (version.first, version.number) for version in accepted_table.current()
    ] == [(1, 2), (3, 3)]
    expected_df = usable(clean(read_table(spark, awkward_dir, UPDATES))).distinct()
    assert_same_rows(accepted_table.read().select(expected_df.columns), expected_df)


def test_bulk_redeliveries_are_deduplicated_before_state_store(spark, tmp_path):
    updates = [update_row(7 if i % 3 else i, 1, "2025-02-01") for i in range(30_000)]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    pq.write_table(make_arrow_table(UPDATES, updates), inbox / "storm.parquet")
    writer = feed.typed_log_writer(
        read_inbox(spark, str(inbox), UPDATES), str(tmp_path)
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert (
        feed.get_accepted_updates_table(spark, str(tmp_path)).read().count() == 10_001
    )
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_latest_state(spark, awkward_dir, tmp_path, rough_ride):
    rough_ride(UPDATES, feed.latest_state_writer, "latest_states")
    assert_same_rows(
        feed.latest_states(spark, str(tmp_path)).read(),
        run_sql(awkward_dir, load_reference_sql(feed.stream_latest_state)),
    )


def test_late_updates_revise_metrics_for_their_event_date(
    spark, awkward_dir, tmp_path, rough_ride
):
    rough_ride(UPDATES, feed.daily_quality_writer, "daily_figures")
    metrics_df = feed.daily_figures(spark, str(tmp_path)).read().drop("revision")
    assert_same_rows(
        metrics_df, run_sql(awkward_dir, load_reference_sql(feed.stream_daily_quality))
    )


@pytest.mark.parametrize(
    ("make_ranking", "job"),
    [
        (rankings.RegionRanking, rankings.stream_region_statistics),
        (partial(rankings.LargestHousesRanking, reserve=3), rankings.stream_top_25),
    ],
    ids=["regions", "largest houses"],
)
def test_rankings(spark, awkward_dir, tmp_path, rough_ride, make_ranking, job):
    ranking = make_ranking(spark, str(tmp_path))
    ranking.open(read_houses(spark, awkward_dir, ranking.columns))
    rough_ride(UPDATES, partial(rankings.ranking_writer, ranking=ranking), "register")
    assert_same_rows(ranking.read(), run_sql(awkward_dir, load_reference_sql(job)))


def test_regions_are_ranked_before_first_update(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", houses_raw=[raw_row(1, region="Юг", maintenance_year=1970)]
    )
    ranking = rankings.RegionRanking(spark, str(tmp_path))
    ranking.open(read_houses(spark, data_dir, ranking.columns))
    assert to_tuples(ranking.read()) == [("Юг", 1, 1, 1970.0, 1970)]


def test_houses_outside_candidate_set_are_promoted_to_top_k(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        houses_raw=[
            raw_row(house_id, square=1000 - house_id) for house_id in range(1, 9)
        ],
    )
    ranking = rankings.LargestHousesRanking(spark, str(tmp_path), k=2, reserve=1)
    ranking.open(read_houses(spark, data_dir, ranking.columns))
    batches = [
        (update_row(1, 1, "2025-02-01", square=70), [2, 3]),
        (update_row(2, 2, "2025-02-01", withdrawn=True), [3, 4]),
        (update_row(3, 2, "2025-01-01", square=5000), [3, 4]),
        (update_row(4, 8, "2025-03-01", square=997), [3, 8]),
    ]
    for version, (update, expected_ids) in enumerate(batches, start=1):
        ranking.apply(
            usable(
                clean(spark.createDataFrame(make_arrow_table(UPDATES, [update]))),
                ranking.columns,
            ),
            version,
        )
        assert [
            row.house_id for row in ranking.read().orderBy("position").collect()
        ] == expected_ids
