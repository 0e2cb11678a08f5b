"""Near-duplicate document clustering with BagMinHash, LSH banding and exact verification.

1. Identical texts collapse into one *node*. Each band of a node's signature hashes it to an LSH *bucket*.
2. A node that shares buckets is compared only with its representative (``home``), the best-connected node in
   those buckets. If they are similar, it joins that node's local cluster (``family``). This resolves a group of
   n near duplicates in n comparisons.
3. Buckets that still span several local clusters are searched exhaustively, so step 2 loses no edges. Hot buckets
   are first split by their members' rarest shingles (prefix filtering), which never separates a similar pair.
4. Signatures are compared in tiles of bounded size. Nodes with a candidate match are tiled again with their
   shingles. A tile emits only edges between clusters it has not yet merged, so pairs are never materialized as rows.
5. The final clusters are the connected components of all edges.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthroll.llm.arrays import to_numpy_views, flatten_bytes
from hearthroll.llm.bag_minhash import (
    bag_to_set,
    build_shingle_bags,
    compute_signatures,
    jaccard_similarity,
)
from hearthroll.llm.documents import document_key, valid_utf8_text
from hearthroll.llm.shingle_counts import with_shared_shingles
from hearthroll.llm.tasks import (
    with_kernel_columns,
    group_slices,
    map_groups,
    temp_column_name,
)
from hearthroll.operators.components import connected_components
from hearthroll.storage.workspace import keeps_only_result, stage

# Skip verification for signatures this many standard deviations below the threshold. Misses at most 1 in 10^6 true edges.
_PREFILTER_STDDEVS = 5.5
# Shingle budget for one side of a tile, per node of block capacity.
_SHINGLES_PER_NODE = 8_192
_HOT_BUCKET_THRESHOLD = 16
# Filters relax the threshold by this much so that rounding errors cannot drop a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9
# ``overlap`` is an upper bound on the shingles that a node shares with a candidate in that tile.
_TILE_COLUMNS = ("tile", "signature", "block", "family", "size", "overlap")

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    With 40 bands of 6 rows, LSH misses a pair with similarity exactly 0.8 with probability 1 in 190,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 6

    @property
    def signature_size(self) -> int:
        return self.bands * self.band_rows

    def sign(self, texts: pa.Array) -> list[list[bytes]]:
        """Compute BagMinHash signatures, truncated to 16 bits per component."""
        hashes = compute_signatures(
            build_shingle_bags(texts, self.shingle_words), self.signature_size
        )
        return [[row.tobytes() for row in hashes.astype("<u2")]]

    def buckets(self, signature_col: str) -> Column:
        band_bytes = 2 * self.band_rows
        return F.array(
            *(
                F.xxhash64(
                    F.lit(band),
                    F.substring(signature_col, band * band_bytes + 1, band_bytes),
                )
                for band in range(self.bands)
            )
        )

    def shingle(self, texts: pa.Array) -> list[list[np.ndarray]]:
        return [
            [
                bag_to_set(bag).view(np.int64)
                for bag in build_shingle_bags(texts, self.shingle_words)
            ]
        ]

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        return (
            jaccard_similarity(left.view(np.uint64), right.view(np.uint64))
            >= self.threshold
        )

    def is_enough(self, overlap: Counts, total_size: Counts) -> Counts:
        """Check whether two bags with ``total_size`` shingles combined and ``overlap`` in common meet the threshold."""
        return overlap * (1 + self.threshold) >= total_size * (
            self.threshold - _ROUNDING_TOLERANCE
        )

    def plausible_pairs(
        self, columns: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tile's candidate pairs: rows from its two blocks with different clusters and similar signatures.

        ``columns`` must match ``_TILE_COLUMNS``.
        """
        tiles, packed_signatures, *numeric_columns = columns
        block, cluster, size, overlap = (
            column.to_numpy() for column in numeric_columns
        )
        expected_matches = self.signature_size * self.threshold
        min_matches = expected_matches - _PREFILTER_STDDEVS * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        hashes = (
            flatten_bytes(packed_signatures)[0]
            .view("<u2")
            .reshape(-1, self.signature_size)
        )
        is_left, is_right = (
            tiles.field(side).to_numpy() == block for side in ("left", "right")
        )
        for rows in group_slices(tiles):
            left, right = (
                rows.start + np.flatnonzero(side[rows]) for side in (is_left, is_right)
            )
            is_new_pair = (
                np.less
                if is_left[rows.start] and is_right[rows.start]
                else np.not_equal
            )
            max_overlap = np.minimum(overlap[left, None], overlap[right])
            could_match = self.is_enough(max_overlap, size[left, None] + size[right])
            left_idx, right_idx = np.nonzero(
                could_match & is_new_pair(cluster[left, None], cluster[right])
            )
            left, right = left[left_idx], right[right_idx]
            if (
                is_candidate := (hashes[left] == hashes[right]).sum(axis=1)
                >= min_matches
            ).any():
                yield left[is_candidate], right[is_candidate]


def _text_digest() -> Column:
    return F.unhex(F.sha2(valid_utf8_text(), 256))


def _tile_key(block_a: Column, block_b: Column) -> Column:
    return F.struct(
        F.least(block_a, block_b).alias("left"),
        F.greatest(block_a, block_b).alias("right"),
    )


def _explode_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select(F.explode("buckets").alias("bucket"), *columns)


def _join_skew_aware(df: DataFrame, summary: DataFrame, join_key: str) -> DataFrame:
    """Join to a summary with one row per bigint ``join_key``, allowing AQE to split a hot key across tasks.

    AQE handles skew only if both sides come directly from a shuffle. Joining on the key's bitwise complement forces
    a separate shuffle of the summary, even if its aggregation has already partitioned it by the key.
    """
    complemented = (
        summary.withColumn("complement", F.bitwise_not(join_key))
        .drop(join_key)
        .hint("merge")
    )
    return df.join(complemented, F.bitwise_not(join_key) == F.col("complement")).drop(
        "complement"
    )


def _build_signature_nodes(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with its first document's ``doc`` and ``doc_id`` and its count of ``rows``."""
    return stage(
        with_kernel_columns(texts, [F.col("text")], likeness.sign, "signature binary")
        .groupBy(_text_digest().alias("digest"), "signature")
        .agg(
            F.min(F.struct("doc", "doc_id")).alias("first"), F.count("*").alias("rows")
        )
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "first.*",
            "rows",
            "signature",
        )
    )


def _assign_primary_buckets(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each ``node`` that shares a bucket, with its shared ``buckets`` and its representative (``home``)."""
    members = _explode_buckets(
        nodes.withColumn("buckets", likeness.buckets("signature")), "node"
    )
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    buckets = F.collect_list("bucket").alias("buckets")
    connectivity = F.struct(F.sum("count").alias("company"), "node").alias("standing")
    candidates = stage(
        _join_skew_aware(members, shared_buckets, "bucket")
        .groupBy("node")
        .agg(buckets, connectivity)
    )
    leaders = (
        _explode_buckets(candidates, "standing")
        .groupBy("bucket")
        .agg(F.max("standing").alias("leader"))
    )
    representative = F.max("leader")["node"].alias("home")
    return (
        _join_skew_aware(_explode_buckets(candidates, "node"), leaders, "bucket")
        .groupBy("node")
        .agg(buckets, representative)
    )


def _with_shingles(
    texts: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    deduplicated = (
        texts.select("doc", "text")
        .join(candidates.hint("shuffle_hash"), "doc")
        .dropDuplicates(["node"])
    )
    shingled = with_kernel_columns(
        deduplicated, [F.col("text")], likeness.shingle, "shingles array<bigint>"
    )
    return stage(
        shingled.select(
            "node",
            "home",
            "buckets",
            "signature",
            "shingles",
            F.size("shingles").alias("size"),
        )
    )


def _assign_local_clusters(
    shingled: DataFrame, likeness: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Assign each node a local cluster (``family``) and a bounded batch (``parcel``) of nodes with the same ``home``."""
    batches_needed = (
        F.sum(F.greatest(F.col("size") / _SHINGLES_PER_NODE, F.lit(1))) / block_nodes
    )
    batch_counts = shingled.groupBy("home").agg(F.ceil(batches_needed).alias("parcels"))
    representatives = (
        shingled.select("node", "shingles")
        .toDF("home", "home_shingles")
        .join(batch_counts, "home")
    )

    def compare_shingles(left: pa.Array, right: pa.Array) -> list[list[bool]]:
        return [
            list(map(likeness.are_similar, to_numpy_views(left), to_numpy_views(right)))
        ]

    inputs = [F.col("shingles"), F.col("home_shingles")]
    compared = with_kernel_columns(
        _join_skew_aware(shingled, representatives, "home"),
        inputs,
        compare_shingles,
        "similar boolean",
    )
    cluster = (
        F.when(F.col("similar"), F.col("home")).otherwise(F.col("node")).alias("family")
    )
    batch = F.xxhash64("home", F.pmod(F.xxhash64("node"), "parcels")).alias("parcel")
    return stage(
        compared.select("node", cluster, batch, "size", "buckets", "signature")
    )


def _bucket_by_rare_shingles(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Rebucket nodes by shingle so that any two similar nodes share the bucket of their rarest common shingle.

    Such a pair can share only that shingle and more frequent ones, which bounds its ``overlap``. A node is excluded
    from a bucket if that bound is too low to match even the smallest member. This keeps loose variants of one text,
    or texts that share one passage, out of the buckets for their common content (Xiao, Wang, Lin and Yu, "Efficient
    similarity joins for near duplicate detection", 2008).
    """
    size, overlap = F.col("size"), F.col("overlap")
    min_overlap = F.greatest(
        F.ceil(size * (likeness.threshold - _ROUNDING_TOLERANCE)).cast("int"), F.lit(1)
    )
    rare_shingles = F.posexplode(F.slice("shared", min_overlap, size)).alias(
        "overlap", "bucket"
    )
    members = stage(
        nodes.select("node", "family", "size", rare_shingles).withColumn(
            "overlap", min_overlap + overlap
        )
    )
    min_sizes = members.groupBy("bucket").agg(F.min(size).alias("smallest"))
    could_match = likeness.is_enough(overlap, size + F.col("smallest"))
    return (
        _join_skew_aware(members, min_sizes, "bucket")
        .filter(could_match)
        .drop("smallest")
    )


def _find_cross_cluster_candidates(
    local_clusters: DataFrame, shingled: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``bucket`` and ``node`` rows covering all similar pairs that share a band but not a local cluster."""
    member_cols = ("node", "family", "size", "parcel")
    members = _explode_buckets(local_clusters, *member_cols)
    spans_clusters = F.min("family") != F.max("family")
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(
            F.when(spans_clusters, F.count("*") > _HOT_BUCKET_THRESHOLD).alias(
                "crowded"
            )
        )
        .dropna()
    )
    members = stage(_join_skew_aware(members, mixed_buckets, "bucket"))
    small_bucket_members = (
        members.filter(~F.col("crowded"))
        .withColumn("overlap", F.col("size"))
        .drop("crowded", "parcel")
    )
    hot_bucket_nodes = members.filter("crowded").select(*member_cols).distinct()
    if not (total_shingles := hot_bucket_nodes.agg(F.sum("size")).first()[0]):
        return small_bucket_members
    hot_bucket_nodes = with_shared_shingles(
        hot_bucket_nodes.join(shingled.select("node", "shingles"), "node"),
        total_shingles,
    )
    return stage(
        small_bucket_members.unionByName(
            _bucket_by_rare_shingles(hot_bucket_nodes, likeness)
        )
    )


def _assign_tiles(members: DataFrame, block_nodes: int) -> DataFrame:
    """Replicate each member of a multi-cluster bucket to every ``tile`` in which it is compared.

    Members outside the bucket's largest cluster fill its first ``stray_blocks`` blocks. Every tile has one of these
    minority blocks on its left side. A bucket that fits in one block becomes a single tile.
    """
    bucket_size = F.sum("count")
    max_cluster_size = F.max("count")
    layouts = (
        members.groupBy("bucket", "family")
        .count()
        .groupBy("bucket")
        .agg(
            F.when(
                bucket_size > block_nodes, F.max(F.struct("count", "family"))["family"]
            ).alias("main"),
            F.when(bucket_size > block_nodes, F.ceil(max_cluster_size / block_nodes))
            .otherwise(0)
            .alias("main_blocks"),
            F.ceil((bucket_size - max_cluster_size) / block_nodes).alias(
                "stray_blocks"
            ),
        )
        .filter("stray_blocks > 0")
    )
    is_main = F.col("family") == F.col("main")
    minority_blocks = F.col("stray_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(
        is_main, minority_blocks + F.pmod(node_hash, "main_blocks")
    ).otherwise(F.pmod(node_hash, minority_blocks))
    tile_count = F.when(is_main, minority_blocks).otherwise(
        minority_blocks + F.col("main_blocks")
    )
    return (
        _join_skew_aware(members, layouts, "bucket")
        .withColumns(
            {"block": block, "partner": F.explode(F.sequence(F.lit(0), tile_count - 1))}
        )
        .withColumn(
            "tile",
            _tile_key(F.col("block"), F.col("partner")).withField(
                "bucket", F.col("bucket")
            ),
        )
    )


def _prefilter_candidates(
    nodes: pa.Array,
    parcels: pa.Array,
    *tile_columns: pa.Array,
    likeness: SimilarityConfig,
) -> tuple:
    """Pair each node with the batches that contain a candidate match for it."""
    batch_ids, batch_codes = np.unique(parcels.to_numpy(), return_inverse=True)
    encoded_pairs = [np.empty(0, np.int64)]
    for left, right in likeness.plausible_pairs(tile_columns):
        encoded_pairs += [
            np.unique(src * len(batch_ids) + batch_codes[dst])
            for src, dst in ((left, right), (right, left))
        ]
    rows, target_codes = np.divmod(np.concatenate(encoded_pairs), len(batch_ids))
    return nodes.take(rows), batch_ids[target_codes]


def _verify_candidates(
    shingles: pa.Array, *tile_columns: pa.Array, likeness: SimilarityConfig
) -> tuple:
    """Return edges between the local clusters of verified matches, using union-find to skip redundant edges."""
    shingle_sets = to_numpy_views(shingles)
    clusters = tile_columns[_TILE_COLUMNS.index("family")].to_pylist()
    parents: dict[int, int] = {}

    def find_root(cluster: int) -> int:
        while (parent := parents.get(cluster, cluster)) != cluster:
            parents[cluster] = parents.get(parent, parent)
            cluster = parent
        return cluster

    for left, right in likeness.plausible_pairs(tile_columns):
        for i, j in zip(left.tolist(), right.tolist()):
            a = find_root(clusters[i])
            b = find_root(clusters[j])
            if a != b and likeness.are_similar(shingle_sets[i], shingle_sets[j]):
                parents[a] = b
    return list(parents), list(parents.values())


def _find_cross_cluster_edges(
    local_clusters: DataFrame,
    shingled: DataFrame,
    likeness: SimilarityConfig,
    block_nodes: int,
) -> DataFrame:
    tiles = (
        _assign_tiles(
            _find_cross_cluster_candidates(local_clusters, shingled, likeness),
            block_nodes,
        )
        .join(local_clusters.select("node", "parcel", "signature"), "node")
        .select("node", "parcel", *_TILE_COLUMNS)
    )
    candidates = (
        map_groups(
            tiles,
            "tile",
            partial(_prefilter_candidates, likeness=likeness),
            "node bigint, visited bigint",
        )
        .groupBy("node")
        .agg(F.collect_set("visited").alias("visited"))
        .join(local_clusters, "node")
        .join(shingled.select("node", "shingles"), "node")
        .withColumns(
            {
                "visited": F.explode("visited"),
                "block": F.col("parcel"),
                "overlap": F.col("size"),
            }
        )
        .withColumn("tile", _tile_key(F.col("parcel"), F.col("visited")))
        .select("shingles", *_TILE_COLUMNS)
    )
    return map_groups(
        candidates,
        "tile",
        partial(_verify_candidates, likeness=likeness),
        "a bigint, b bigint",
    )


@keeps_only_result
def duplicate_texts(
    docs: DataFrame, likeness: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return ``digest``, ``keeper``, ``class_id`` and ``class_size`` for each text in a multi-row cluster."""
    texts = docs.filter(F.isnotnull("text")).select(
        document_key().alias("doc"),
        F.col("doc_id").cast("bigint"),
        valid_utf8_text().alias("text"),
    )
    nodes = _build_signature_nodes(texts, likeness)
    shingled = _with_shingles(
        texts, _assign_primary_buckets(nodes, likeness).join(nodes, "node"), likeness
    )
    local_clusters = _assign_local_clusters(shingled, likeness, block_nodes)
    local_edges = (
        local_clusters.filter(F.col("node") != F.col("family"))
        .select("node", "family")
        .toDF("a", "b")
    )
    edges = stage(
        local_edges.unionByName(
            _find_cross_cluster_edges(local_clusters, shingled, likeness, block_nodes)
        )
    )

    labelled = stage(
        nodes.join(connected_components(edges), "node", "left")
        .filter(F.isnotnull("component") | (F.col("rows") > 1))
        .select(
            "digest",
            "doc",
            "doc_id",
            "rows",
            F.coalesce("component", "node").alias("component"),
        )
    )
    clusters = labelled.groupBy("component").agg(
        F.min("doc").alias("keeper"),
        F.min("doc_id").alias("class_id"),
        F.sum("rows").alias("class_size"),
    )
    return _join_skew_aware(labelled, clusters, "component").select(
        "digest", "keeper", "class_id", "class_size"
    )


def _with_duplicate_cluster(
    docs: DataFrame, output_col: str, likeness: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Add ``output_col``, a struct of ``class_id``, ``class_size`` and ``keep``."""
    cluster = F.col(output_col)
    key_col = temp_column_name()
    digest_col = temp_column_name()
    duplicates = (
        duplicate_texts(docs, likeness, block_nodes)
        .select("digest", F.struct("*"))
        .toDF(digest_col, output_col)
    )
    result = F.struct(
        F.coalesce(cluster["class_id"], F.col("doc_id").cast("bigint")).alias(
            "class_id"
        ),
        F.coalesce(cluster["class_size"], F.lit(1)).alias("class_size"),
        F.coalesce(cluster["keeper"] == F.col(key_col), F.lit(True)).alias("keep"),
    )
    # Compute both digests before the join, so the text is shuffled only if it is used downstream.
    hashed_docs = docs.withColumns(
        {key_col: document_key(), digest_col: _text_digest()}
    )
    return (
        hashed_docs.join(duplicates.hint("shuffle_hash"), digest_col, "left")
        .withColumn(output_col, result)
        .drop(key_col, digest_col)
    )


def cluster_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = 256,
) -> DataFrame:
    """Add ``class_id`` (the minimum ``doc_id`` in the row's cluster), ``class_size`` (its row count) and ``keep``.

    Two texts share an edge if the weighted Jaccard similarity of their bags of word shingles meets the threshold,
    and clusters are the connected components. Every edge is verified exactly. ``keep`` marks the first document
    of each cluster. ``block_nodes`` limits how many texts are compared per tile, not which texts are compared.

    Returns one row per input row, so empty input gives empty output. Texts are never truncated. A text shorter than
    one shingle matches only texts with the same words, so all blank texts form one cluster. A row with null text is
    a singleton cluster. Duplicate rows count as one document and get the same result. Null ids sort last, so
    ``class_id`` is null only if every id in the cluster is null; different texts with the same id are ordered by
    hash. Existing columns with the three output names are replaced. All others pass through, including nulls.
    """
    cluster_col = temp_column_name()
    output_columns = {
        field: F.col(cluster_col)[field] for field in ("class_id", "class_size", "keep")
    }
    return (
        _with_duplicate_cluster(docs, cluster_col, likeness, block_nodes)
        .withColumns(output_columns)
        .drop(cluster_col)
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = 256,
) -> DataFrame:
    """Keep one row per cluster found by ``cluster_near_duplicates``, with its columns unchanged.

    The first document is kept. If it has several rows that differ in other columns, ties break on the smallest JSON.
    """
    cluster_col = temp_column_name()
    row = F.struct("*")
    canonical_docs = _with_duplicate_cluster(
        docs, cluster_col, likeness, block_nodes
    ).filter(F.col(cluster_col)["keep"])
    is_singleton = F.col(cluster_col)["class_size"] == 1
    deduplicated = (
        canonical_docs.filter(~is_singleton)
        .groupBy(document_key())
        .agg(F.min_by(row, F.to_json(row)).alias("row"))
    )
    return (
        canonical_docs.filter(is_singleton)
        .union(deduplicated.select("row.*"))
        .drop(cluster_col)
    )
