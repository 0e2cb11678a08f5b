import math

import numpy as np
import pytest

from hearthroll.llm.neighbours import InvertedIndex, PermutationIndex
from hearthroll.llm.queries import nearest_embeddings
from tests.support import assert_same_rows, read_rows


def _vectors(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(3)
    permutations = np.array([rng.permutation(20)[:6] for _ in range(50)])
    ranks = np.full((50, 20), 6)
    np.put_along_axis(ranks, permutations, np.arange(6), axis=1)
    expected = np.abs(ranks - ranks[7]).sum(axis=1)
    assert (
        InvertedIndex(permutations, 20).footrule(permutations[7].tolist()).tolist()
        == expected.tolist()
    )


def test_recall_against_brute_force_with_exact_scores(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    ids, vectors = zip(
        *(
            (row["vec_id"], row["embedding"])
            for row in read_rows(corpus_dir, "embeddings")
        )
    )
    normalized = dict(
        zip(ids, np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True))
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in ids
        if query_id % 50 == 0
        for vec_id in sorted(
            set(ids) - {query_id},
            key=lambda vec_id: -normalized[query_id] @ normalized[vec_id],
        )[:5]
    }
    rows = nearest_embeddings(spark, corpus_dir).orderBy("query_id", "rank").collect()
    assert [row.rank for row in rows] == [1, 2, 3, 4, 5] * (len(ground_truth) // 5)
    assert all(
        row.score
        == pytest.approx(normalized[row.query_id] @ normalized[row.vec_id], abs=1e-12)
        for row in rows
    )
    assert sum((row.query_id, row.vec_id) in ground_truth for row in rows) >= 0.9 * len(
        ground_truth
    )


def test_breaks_duplicate_vector_ties_by_smallest_id_across_shards(spark):
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, [0.3, -0.7, 0.1] if vec_id % 3 == 0 else rng.normal(size=3).tolist())
        for vec_id in range(600)
    ]
    vectors_df = _vectors(spark, rows[::-1])
    neighbours_df = PermutationIndex.build(vectors_df, pivot_count=32, depth=8).search(
        vectors_df.filter("vec_id % 3 = 0"), k=3, least_reranked=5, tile_rows=150
    )
    expected = [
        (query_id, rank, vec_id)
        for query_id in range(0, 600, 3)
        for rank, vec_id in enumerate(
            [vec_id for vec_id in (0, 3, 6, 9) if vec_id != query_id][:3], start=1
        )
    ]
    assert_same_rows(neighbours_df.drop("score"), expected)


def test_recall_holds_when_a_third_of_vectors_are_near_duplicates(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3_000, 64))
    matrix[::3] = matrix[0] + 0.01 * matrix[::3]
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3_000, 50)
        for vec_id in np.argsort(-normalized @ normalized[query_id])[1:6]
    }
    vectors_df = _vectors(spark, list(enumerate(matrix.tolist())))
    neighbours = (
        PermutationIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id % 50 = 0"))
        .collect()
    )
    assert sum(
        (row.query_id, row.vec_id) in ground_truth for row in neighbours
    ) >= 0.95 * len(ground_truth)


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = _vectors(spark, rows + list(enumerate(invalid_vectors, start=10)))
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (2, 3)")
    )
    assert_same_rows(neighbours_df, [(1, 1, 2, math.sqrt(0.5)), (1, 2, 3, -1.0)])
