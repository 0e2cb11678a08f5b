"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Nearby vectors rank a set of pivots in nearly the same order. Each vector is therefore added to the
posting lists of its nearest pivots, along with each pivot's rank. A query reads only the posting lists
of its own nearest pivots, ranks candidates by Spearman's footrule, and reranks the best by exact cosine
(Amato, Gennaro and Savino, "MI-File: using inverted files for scalable approximate similarity search", 2014).

The index is sharded by a hash of the id, so hot pivots and heavily duplicated vectors cannot
cause task skew. Each task searches one shard for one block of queries.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthroll.llm.arrays import lengths_to_offsets
from hearthroll.llm.tasks import WorkerSingleton, with_kernel_columns
from hearthroll.storage.workspace import stage

# Vectors within this fraction of the maximum footrule distance are near duplicates, which the pivots cannot rank.
_NEAR_TIE_THRESHOLD = 0.25


def get_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return one valid ``embedding`` of doubles per ``vec_id``, keeping the smallest if an id has several.

    Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or
    non-finite component.
    """
    vectors = rows.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    valid_vectors = vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _scale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their L2 norms. Scaling by a power of two is exact and prevents overflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _select_farthest_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` pivots from a sample of unit vectors by farthest-first traversal.

    Near-duplicate pivots would fill the permutations of nearby vectors without distinguishing them, so pivots
    are discarded once their distance to earlier ones falls to a fraction of the typical distance.
    """
    selected = []
    pivot_distances = []
    min_distances = np.full(len(sample), 2.0)
    for _ in range(min(max_pivots, len(sample))):
        selected.append(min_distances.argmax())
        pivot_distances.append(min_distances[selected[-1]])
        min_distances = np.minimum(min_distances, 1 - sample @ sample[selected[-1]])
    return sample[
        [
            row
            for row, distance in zip(selected, pivot_distances)
            if distance >= pivot_distances[len(pivot_distances) // 4] / 4
        ]
    ]


def _rank_pivots(
    embeddings: pa.Array, pivots: np.ndarray, depth: int
) -> list[pa.Array]:
    distances = -(_scale_with_norms(_to_matrix(embeddings))[0] @ pivots.T)
    nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
    ordered = np.take_along_axis(
        nearest, np.argsort(np.take_along_axis(distances, nearest, 1), axis=1), 1
    )
    return [
        pa.ListArray.from_arrays(
            np.arange(len(ordered) + 1) * depth, ordered.ravel().astype(np.int32)
        )
    ]


class InvertedIndex:
    """Maps each pivot to the vectors that rank it among their nearest, each weighted by ``depth - rank``."""

    def __init__(self, permutations: np.ndarray, pivot_count: int) -> None:
        self._size, self._depth = permutations.shape
        self.greatest_distance = self._depth * (self._depth + 1)
        vector_indices, ranks = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), self._depth
        )
        offsets = lengths_to_offsets(
            np.bincount(permutations.ravel(), minlength=pivot_count)
        )[1:-1]
        self._vectors, self._leads = np.split(vector_indices, offsets), np.split(
            (self._depth - ranks).astype(float), offsets
        )

    def footrule(self, permutation: list[int]) -> np.ndarray:
        """Return the footrule distance to every vector, ranking unlisted pivots just after the last listed one.

        Disjoint permutations have the maximum distance. Each shared pivot subtracts twice its smaller weight.
        """
        vector_indices = np.concatenate([self._vectors[pivot] for pivot in permutation])
        weights = [
            np.minimum(self._leads[pivot], self._depth - rank)
            for rank, pivot in enumerate(permutation)
        ]
        return self.greatest_distance - 2 * np.bincount(
            vector_indices, np.concatenate(weights), self._size
        )


def _search_shard(
    queries: pa.Table,
    shard: pa.Table,
    pivot_count: int,
    k: int,
    rerank_share: float,
    least_reranked: int,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(shard):
        ids, (vectors, norms) = shard["vec_id"].to_numpy(), _scale_with_norms(
            _to_matrix(shard["embedding"])
        )
        index = InvertedIndex(_to_matrix(shard["permutation"]), pivot_count)
        cutoff_rank = (
            min(
                len(ids), 1 + max(k, least_reranked, math.ceil(rerank_share * len(ids)))
            )
            - 1
        )
        query_rows = zip(
            queries["vec_id"].to_numpy(),
            *_scale_with_norms(_to_matrix(queries["embedding"]))
        )
        for (query_id, query, norm), permutation in zip(
            query_rows, _to_matrix(queries["permutation"])
        ):
            distances = index.footrule(permutation.tolist())
            radius = max(
                np.partition(distances, cutoff_rank)[cutoff_rank],
                _NEAR_TIE_THRESHOLD * index.greatest_distance,
            )
            candidates = np.flatnonzero((distances <= radius) & (ids != query_id))
            scores = (vectors[candidates] * query).sum(axis=1) / (
                norms[candidates] * norm
            )
            top_k = np.lexsort((ids[candidates], -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _with_permutations(vectors: DataFrame, pivots: np.ndarray, depth: int) -> DataFrame:
    shared_pivots = WorkerSingleton(vectors.sparkSession, lambda: pivots)
    return with_kernel_columns(
        vectors.filter(F.size("embedding") == pivots.shape[1]),
        [F.col("embedding")],
        lambda embeddings: _rank_pivots(embeddings, shared_pivots.get(), depth),
        "permutation array<int>",
        slice_bytes=4096 * pivots.shape[1],
    )


def _replicate_to_tiles(
    rows: DataFrame,
    partition_col: str,
    partition_count: int,
    replica_col: str,
    replica_count: int,
) -> DataFrame:
    """Hash each row to one value of ``partition_col`` and replicate it across all values of ``replica_col``."""
    partition_id = F.pmod(F.xxhash64("vec_id"), partition_count).cast("int")
    return rows.withColumn(partition_col, partition_id).withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(replica_count - 1)))
    )


@dataclass(frozen=True)
class PermutationIndex:
    """An index of unit-length ``pivots`` and staged ``entries``, which hold each vector's ``depth`` nearest pivots."""

    pivots: np.ndarray
    depth: int
    entries: DataFrame

    @classmethod
    def build(
        cls, rows: DataFrame, pivot_count: int = 2048, depth: int = 128
    ) -> "PermutationIndex":
        """Index the vectors from ``get_valid_vectors`` that have the most common dimension. Other columns are ignored.

        Pivots are selected farthest-first from a sample of at most twice ``pivot_count`` distinct vectors. The sample
        is drawn by hashing all vectors into that many buckets and keeping the one with the minimum hash in each.
        """
        vectors = stage(get_valid_vectors(rows))
        dimension_counts = vectors.groupBy(
            F.size("embedding").alias("dimension")
        ).count()
        dimension, _ = dimension_counts.orderBy(
            F.desc("count"), "dimension"
        ).first() or (1, 0)
        digest = F.xxhash64("embedding")
        buckets = vectors.filter(F.size("embedding") == dimension).groupBy(
            F.pmod(digest, 2 * pivot_count)
        )
        sample = sorted(
            buckets.agg(
                F.min(F.struct(digest, "embedding"))["embedding"].alias("embedding")
            ).collect()
        )
        scaled_sample, norms = _scale_with_norms(
            np.array([row.embedding for row in sample]).reshape(-1, dimension)
        )
        pivots = _select_farthest_pivots(scaled_sample / norms[:, None], pivot_count)
        depth = min(depth, len(pivots))
        return cls(pivots, depth, stage(_with_permutations(vectors, pivots, depth)))

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        rerank_share: float = 0.05,
        least_reranked: int = 128,
        tile_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

        Each shard reranks its top ``rerank_share`` by footrule distance (at least ``least_reranked`` vectors), plus
        ties at the cutoff and near duplicates of the query. Reranking a fraction keeps recall stable as
        the index grows. Shards and query blocks have about ``tile_rows`` rows.

        A query never matches its own id, and ties go to the smaller id. If there are fewer than ``k`` candidates, all
        are returned. Queries that fail ``get_valid_vectors`` or differ from the index's dimension produce no rows.
        """
        query_entries = stage(
            _with_permutations(get_valid_vectors(queries), self.pivots, self.depth)
        )
        block_count, shard_count = (
            max(1, math.ceil(df.count() / tile_rows))
            for df in (query_entries, self.entries)
        )
        search_shard = partial(
            _search_shard,
            pivot_count=len(self.pivots),
            k=k,
            rerank_share=rerank_share,
            least_reranked=least_reranked,
        )
        # Tiles are small but expensive, so repartition explicitly to get a task per tile and avoid coalescing by size.
        query_tiles, index_tiles = (
            df.repartition(2 * block_count * shard_count, "block", "shard").groupBy(
                "block", "shard"
            )
            for df in (
                _replicate_to_tiles(
                    query_entries, "block", block_count, "shard", shard_count
                ),
                _replicate_to_tiles(
                    self.entries, "shard", shard_count, "block", block_count
                ),
            )
        )
        shard_results = query_tiles.cogroup(index_tiles).applyInArrow(
            lambda block, shard: search_shard(block, shard),
            "query_id bigint, vec_id bigint, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)
