"""Rankings over the whole register, maintained incrementally from the update feed.

Updates can reduce a house's area, change its region or withdraw it, so a running aggregate is not enough.
Each stream keeps a column-pruned copy of the register, looks up only the houses in a batch, and applies the
delta to a small summary table. The copy is merged last, so a replayed batch still reads the pre-batch state.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hearthroll.catalog import job
from hearthroll.operators.cleaning import clean, drop_nulls
from hearthroll.operators.joins import union_all
from hearthroll.operators.ranking import (
    LARGEST_HOUSES_LIMIT,
    largest_houses,
    with_position,
)
from hearthroll.operators.statistics import year_averages
from hearthroll.operators.updates import (
    to_initial_state,
    latest_per_house,
    filter_active,
    open_register_table,
    usable,
)
from hearthroll.schema import LISTING_COLUMNS, REGISTER_TYPES, to_ddl
from hearthroll.sources.tables import UPDATES, read_houses
from hearthroll.storage.versions import VersionedTable
from hearthroll.storage.workspace import resolve_output_folder, stage
from hearthroll.streaming.runner import build_batch_writer, consume_stream

_HISTOGRAM_SCHEMA = "region string, maintenance_year int, houses bigint"
_RANKING_SCHEMA = (
    "region string, position int, houses bigint, average_year double, median_year int"
)


class RegionRanking:
    """Ranking of regions by house count, with their mean and median year built."""

    columns = ("maintenance_year", "region")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.register = open_register_table(
            spark, f"{output_dir}/register", self.columns
        )
        self.histogram = VersionedTable(
            spark, f"{output_dir}/histogram", _HISTOGRAM_SCHEMA
        )
        self.ranking = VersionedTable(spark, f"{output_dir}/ranking", _RANKING_SCHEMA)

    def open(self, houses_df: DataFrame) -> None:
        """Initialize from an export. If already initialized, raise ``SourceChangedError`` if the export differs."""
        self.register.table.start_with(to_initial_state(houses_df))
        self._publish([self._signed(self.register.read(), +1)], version=0)

    def apply(self, updates: DataFrame, version: int) -> None:
        """Subtract the updated houses' previous states from the histogram and add their new states."""
        updates = stage(latest_per_house(updates))
        before_df = stage(self.register.read_keys(updates.select("house_id")))
        after_df = latest_per_house(before_df.unionByName(updates))
        self._publish(
            [
                self.histogram.read(),
                self._signed(before_df, -1),
                self._signed(after_df, +1),
            ],
            version,
        )
        self.register.merge(updates, version)

    def read(self) -> DataFrame:
        return self.ranking.read()

    def _signed(self, states_df: DataFrame, sign: int) -> DataFrame:
        return drop_nulls(filter_active(states_df), "region").select(
            *self.columns, F.lit(sign).alias("houses")
        )

    def _publish(self, count_dfs: Sequence[DataFrame], version: int) -> None:
        """Sum the signed counts into a new histogram, and publish it with the ranking derived from it."""
        counts_df = (
            union_all(count_dfs)
            .groupBy(*self.columns)
            .agg(F.sum("houses").alias("houses"))
        )
        self.histogram.replace(counts_df.filter(F.col("houses") > 0), version)
        regions_df = (
            self.histogram.read()
            .groupBy("region")
            .agg(F.sum("houses").alias("houses"), *year_averages("houses"))
        )
        self.ranking.replace(
            with_position(regions_df, [F.desc("houses"), F.asc("region")]), version
        )


class LargestHousesRanking:
    """The ``k`` largest houses above the area threshold.

    A longer shortlist is stored, which is always the head of the full ranking. Houses that drop out
    are replaced from it, and the register is ranked afresh only when it runs short.
    """

    columns = LISTING_COLUMNS[1:]

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        k: int = LARGEST_HOUSES_LIMIT,
        reserve: int = 1_000,
    ) -> None:
        self.k, self.length = k, k + reserve
        self.register = open_register_table(
            spark, f"{output_dir}/register", self.columns
        )
        listing_ddl = to_ddl({name: REGISTER_TYPES[name] for name in LISTING_COLUMNS})
        self.shortlist = VersionedTable(
            spark, f"{output_dir}/shortlist", f"position int, {listing_ddl}"
        )

    def open(self, houses_df: DataFrame) -> None:
        """Initialize from an export. If already initialized, raise ``SourceChangedError`` if the export differs."""
        self.register.table.start_with(to_initial_state(houses_df))
        self.shortlist.replace(
            largest_houses(self.register.read(), self.length), number=0
        )

    def apply(self, updates: DataFrame, version: int) -> None:
        updates = stage(latest_per_house(updates))
        shortlist_df = self._corrected_shortlist(updates)
        if shortlist_df.count() < self.k:
            all_houses_df = latest_per_house(
                self.register.table.read().unionByName(updates)
            )
            shortlist_df = largest_houses(filter_active(all_houses_df), self.length)
        self.shortlist.replace(shortlist_df, version)
        self.register.merge(updates, version)

    def read(self) -> DataFrame:
        return self.shortlist.read().filter(F.col("position") <= self.k)

    def _corrected_shortlist(self, updates: DataFrame) -> DataFrame:
        shortlist_df = self.shortlist.read()
        cutoff = shortlist_df.orderBy(F.desc("position")).first()
        if cutoff is None:
            return shortlist_df
        updated_ids_df = updates.select("house_id")
        updated_df = filter_active(
            latest_per_house(
                self.register.read_keys(updated_ids_df).unionByName(updates)
            )
        )
        # Exclude houses ranked below the previous last entry, since houses outside the shortlist may outrank them.
        square = F.col("square")
        meets_cutoff = (square > cutoff.square) | (
            (square == cutoff.square) & (F.col("house_id") <= cutoff.house_id)
        )
        candidates_df = union_all(
            [
                shortlist_df.join(updated_ids_df, "house_id", "left_anti"),
                updated_df.filter(meets_cutoff),
            ]
        )
        return stage(largest_houses(candidates_df, self.length))


Ranking = RegionRanking | LargestHousesRanking


def ranking_writer(
    updates: DataFrame, output_dir: str, ranking: Ranking
) -> DataStreamWriter:
    """Update and republish an initialized ranking after each micro-batch of the feed."""
    return build_batch_writer(
        usable(clean(updates), ranking.columns), output_dir, ranking.apply
    )


def _update_ranking_from_feed(
    spark: SparkSession, data_dir: str, folder: str, ranking: Ranking, inbox: str | None
) -> DataFrame:
    ranking.open(read_houses(spark, data_dir, ranking.columns))
    consume_stream(
        spark,
        data_dir,
        UPDATES,
        folder,
        partial(ranking_writer, ranking=ranking),
        inbox,
    )
    return ranking.read()


@job
def stream_region_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain the region ranking and year statistics as houses are added, corrected, moved and withdrawn."""
    folder = resolve_output_folder(spark, output_dir, "region-ranking")
    return _update_ranking_from_feed(
        spark, data_dir, folder, RegionRanking(spark, folder), inbox
    )


@job
def stream_top_25(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Keep the 25 largest houses above 60 square metres current as areas are corrected and houses leave."""
    folder = resolve_output_folder(spark, output_dir, "largest-houses")
    return _update_ranking_from_feed(
        spark, data_dir, folder, LargestHousesRanking(spark, folder), inbox
    )
