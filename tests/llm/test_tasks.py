import pyarrow as pa
from pyspark.sql import functions as F

from hearthroll.llm.tasks import (
    WordCache,
    with_kernel_columns,
    group_slices,
    map_groups,
)
from tests.support import assert_same_rows, configured


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int32())

    cache = WordCache(compute_lengths, most_bytes=100)
    for words in (["a", "bb"], [], ["ccc", "a"], ["bb", "d" * 100], ["a"]):
        assert cache(pa.array(words, pa.string())).to_pylist() == list(map(len, words))
    assert cache_misses == ["a", "bb", "ccc", "d" * 100, "a"]


def test_kernel_receives_bounded_slices_and_results_align_with_rows(spark):
    def kernel(texts):
        return [len(text) for text in texts.to_pylist()], [
            len(texts) == 1 or texts.nbytes <= 300
        ] * len(texts)

    text_col = F.repeat(F.lit("x"), F.col("id").cast("int"))
    result_df = with_kernel_columns(
        spark.range(500, numPartitions=2),
        [text_col],
        kernel,
        "size bigint, bounded boolean",
        slice_bytes=300,
    )
    assert_same_rows(result_df, [(i, i, True) for i in range(500)])


def test_kernel_receives_complete_groups_across_batch_boundaries(spark):
    def count_by_key(keys):
        groups = list(group_slices(keys))
        return [keys[group.start].as_py() for group in groups], [
            group.stop - group.start for group in groups
        ]

    keys_df = spark.range(2_000).select(F.floor(F.sqrt("id")).alias("key"))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        counts_df = map_groups(
            keys_df, "key", count_by_key, "key bigint, count bigint", slice_bytes=64
        )
        assert_same_rows(counts_df, keys_df.groupBy("key").count())
