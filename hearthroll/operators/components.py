"""Connected components by iterative graph contraction.

Each task merges the nodes connected by the edges in its partition. Nodes that appear in several
partitions link the local components, and those links form the next, smaller graph. Representatives are
chosen in a new pseudo-random order each iteration, so even a long chain shrinks by a constant factor per pass
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthroll.operators.joins import join_lookup
from hearthroll.storage.workspace import stage


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node in the component of each node ``0..node_count-1``."""
    root = np.arange(node_count)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def _contract_partition(
    batches: Iterable[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    """Map each node in a partition to its local root. The result is independent of edge order."""
    edge_arrays = [batch.to_numpy() for batch in batches]
    if edge_arrays:
        nodes, positions = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        permutation = np.argsort(pd.util.hash_array(nodes ^ seed))
        ranks = np.argsort(permutation)[positions]
        nodes = nodes[permutation]
        yield pd.DataFrame(
            {
                "node": nodes,
                "root": nodes[
                    _find_component_roots(ranks[0::2], ranks[1::2], len(nodes))
                ],
            }
        )


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its local ``roots`` (at most one per partition) and the smallest as ``parent``."""
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    # Rebalancing co-locates a node's edges but splits high-degree nodes to keep partition sizes bounded.
    rebalanced = edges.select(F.inline(both_directions)).hint("rebalance", "a")
    local_roots = rebalanced.mapInPandas(
        partial(_contract_partition, seed=seed), "node bigint, root bigint"
    )
    return local_roots.groupBy("node").agg(
        F.min("root").alias("parent"), F.collect_set("root").alias("roots")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their ``component`` label, defaulting to the node's own id."""
    labelled = join_lookup(
        df, labels.withColumnRenamed("node", column), [column], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", column)).drop(
        column
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` of the undirected edges ``(a, b)``. Node ids are bigints."""
    levels: list[DataFrame] = []
    while not levels or not levels[-1].where(F.size("roots") > 1).isEmpty():
        levels.append(stage(_contract_edges(edges, seed=len(levels))))
        root_edges = levels[-1].select(
            F.col("parent").alias("a"), F.explode("roots").alias("b")
        )
        edges = root_edges.where(F.col("a") != F.col("b")).distinct()

    labels = levels.pop().select("node", F.col("parent").alias("component"))
    for level in reversed(levels):
        labels = _relabel(level.select("node", "parent"), "parent", labels)
    return labels


def _prune_pair_batches(
    batches: Iterable[pa.RecordBatch], is_edge: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, positions = np.unique(
            np.concatenate([batch["a"], batch["b"]]), return_inverse=True
        )
        (left, right), edge_mask = np.split(positions, 2), batch[is_edge].to_numpy(
            zero_copy_only=False
        )
        root = _find_component_roots(left[edge_mask], right[edge_mask], len(nodes))
        yield batch.filter(root[left] != root[right])
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        star_edges = {
            field.name: pa.nulls(len(leaves), field.type) for field in batch.schema
        }
        star_edges |= {
            "a": nodes[root[leaves]],
            "b": nodes[leaves],
            is_edge: np.ones(len(leaves), bool),
        }
        yield pa.RecordBatch.from_pydict(star_edges, batch.schema)


def prune_redundant_pairs(pairs: DataFrame, is_edge: str) -> DataFrame:
    """Prune pairs ``(a, b)``, each a confirmed edge or a candidate, without shuffling or changing any component.

    Each batch's edges are replaced by at most one per node, with nulls in any extra columns. Candidates already
    connected by those edges are dropped. Pruning is most effective when nearby rows share nodes.
    """
    return pairs.mapInArrow(partial(_prune_pair_batches, is_edge=is_edge), pairs.schema)


def build_edges_by_key(
    df: DataFrame, node: str, keys: Sequence[str], max_group_size: int | None = None
) -> DataFrame:
    """Build edges ``(a, b)`` from each node to the smallest node with the same key, rather than between all pairs.

    The edges retain the key columns. Keys with more than ``max_group_size`` rows produce no edges.
    """
    is_shared = F.min(node) < F.max(node)
    if max_group_size is not None:
        is_shared &= F.count("*") <= max_group_size
    hubs = (
        df.groupBy(*keys)
        .agg(F.when(is_shared, F.min(node)).alias("b"))
        .where(F.isnotnull("b"))
    )
    return join_lookup(df.select(F.col(node).alias("a"), *keys), hubs, keys).where(
        F.col("a") != F.col("b")
    )


def cluster_members(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Cluster ``(member, node)`` rows and return each member's ``leader`` and ``group_size``.

    A cluster contains the members of all nodes in a connected component. Its leader is its smallest member.
    """
    labelled = _relabel(members, "node", connected_components(edges))
    clusters = labelled.groupBy("component").agg(
        F.min("member").alias("leader"), F.count("*").alias("group_size")
    )
    return join_lookup(
        labelled, clusters.where(F.col("group_size") > 1), ["component"], "left"
    ).select(
        "member",
        F.coalesce("leader", "member").alias("leader"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


# Serialize this module with each task's closure so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
