"""Find the most frequent spelling among names within edit distance 1, without pairwise comparison.

Each name is expanded into patterns with one wildcard, either substituted for a character or inserted.
Two names share a pattern if and only if they are at most one edit apart, so grouping by pattern finds
all similar names with no false positives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthroll.functions.aggregates import total
from hearthroll.functions.rows import hash_if_long
from hearthroll.operators.cleaning import drop_nulls
from hearthroll.operators.joins import join_lookup, join_sparse, repartition_for_output
from hearthroll.storage.workspace import stage

# A name is treated as a misspelling if a name one edit away is at least this many times as frequent.
MISSPELLING_RATIO = 4


def with_edit_patterns(
    df: DataFrame, column: str, pattern_filter: Column | bool = True
) -> DataFrame:
    """Explode each name into case-insensitive patterns: the wildcard index ``at`` and the ``remainder``.

    ``pattern_filter`` can reference ``at`` and ``replaced``, the number of characters the wildcard replaces.
    """
    lowercased = F.col("folded")
    wildcard_index = F.col("at")
    remainder = F.concat(
        F.left(lowercased, wildcard_index),
        F.substr(lowercased, wildcard_index + 1 + F.col("replaced")),
    )
    return (
        df.withColumn("folded", F.lower(column))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length(lowercased))))
        .withColumn("replaced", F.explode(F.lit([0, 1])))
        .filter(
            (wildcard_index + F.col("replaced") <= F.length(lowercased))
            & pattern_filter
        )
        .withColumn("remainder", remainder)
        .select(*df.columns, "at", hash_if_long(F.col("remainder")).alias("remainder"))
    )


def _colocate_patterns(names: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Generate all edit patterns, with equal patterns in the same partition.

    A wildcard leaves one ``half`` of a name unchanged, and equal patterns share that half. Partitioning by it
    shuffles four rows per name regardless of length, and the patterns are generated after the shuffle.
    """
    lowercased = F.lower(column)
    midpoint = F.col("middle")
    keeps_prefix = F.col("keeps_start")
    (pattern_count,) = names.agg(total(2 * F.length(lowercased) + 1)).first()
    remainder_length = F.length(lowercased) - F.col("dropped")
    unchanged_half = F.when(keeps_prefix, F.left(lowercased, midpoint)).otherwise(
        F.right(lowercased, remainder_length - midpoint)
    )
    keyed_names = (
        names.withColumn("dropped", F.explode(F.lit([0, 1])))
        .withColumn("keeps_start", F.explode(F.lit([False, True])))
        .withColumn("middle", F.shiftright(remainder_length + 1, 1))
        .withColumn(
            "half", F.xxhash64(*by, remainder_length, keeps_prefix, unchanged_half)
        )
    )
    matches_key = (F.col("replaced") == F.col("dropped")) & (
        (F.col("at") >= midpoint) == keeps_prefix
    )
    return with_edit_patterns(
        repartition_for_output(keyed_names, "half", pattern_count), column, matches_key
    )


def suggest_spellings(
    counts: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return names that have a more frequent similar name, adding ``suggested_name`` and ``suggested_count``.

    ``counts`` has one ``count`` per group and name. Matching is case-insensitive. The most frequent
    similar name is suggested, with ties broken lexicographically.
    """
    patterns = _colocate_patterns(stage(counts), column, by)
    # Names are distinct, so the alphabet size bounds the number of rows per window partition.
    pattern_window = Window.partitionBy("half", *by, "at", "remainder")
    rank_key = F.struct((-F.col("count")).alias("rarity"), F.col(column).alias("name"))
    return (
        patterns.withColumn("best", F.min(rank_key).over(pattern_window))
        .filter(-F.col("best.rarity") > F.col("count"))
        .groupBy(*counts.columns)
        .agg(
            F.min("best")["name"].alias("suggested_name"),
            (-F.min("best")["rarity"]).alias("suggested_count"),
        )
    )


def correct_spelling(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correct clear misspellings in hierarchical columns, such as regions and then localities within regions.

    Corrections are computed on the distinct names. ``df`` is read more than once, so it should
    be a plain scan or a staged DataFrame.
    """
    name_struct = F.struct(*columns)
    names = stage(df.groupBy(*columns).count().withColumn("written", name_struct))
    is_misspelling = F.col("suggested_count") >= F.col("count") * MISSPELLING_RATIO
    for depth, column in enumerate(columns):
        parent_columns = columns[:depth]
        counts = (
            drop_nulls(names, column)
            .groupBy(*parent_columns, column)
            .agg(F.sum("count").alias("count"))
        )
        corrections = (
            suggest_spellings(counts, column, parent_columns)
            .filter(is_misspelling)
            .select(*parent_columns, column, "suggested_name")
        )
        names = join_lookup(names, corrections, [*parent_columns, column], "left")
        names = names.withColumn(column, F.coalesce("suggested_name", column)).drop(
            "suggested_name"
        )
    correction_lookup = names.select("written", name_struct.alias("meant")).filter(
        F.col("written") != F.col("meant")
    )
    return (
        join_sparse(
            df.withColumn("written", name_struct),
            correction_lookup,
            ["written"],
            "left",
        )
        .withColumns({name: F.coalesce(f"meant.{name}", name) for name in columns})
        .drop("written", "meant")
    )
