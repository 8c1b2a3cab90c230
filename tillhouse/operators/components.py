"""Connected components by iterative graph contraction.

Each iteration ranks the nodes by a reseeded hash and merges every node into its lowest-ranked
neighbour. This removes a constant fraction of the nodes regardless of path length, so the number
of iterations is logarithmic (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Before each contraction, every task applies path compression to its local batch
of edges, which avoids a long tail of iterations once the graph is small.
"""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime import materialise, materialise_with_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` in the edges ``(a, b)``, ignoring self-loops.

    Each component is identified by an arbitrary one of its nodes.
    """
    edges_df, edge_count = materialise_with_count(edges_df.where("a <> b").distinct())
    mapping_dfs = []
    for seed in count():
        if not edge_count:
            break
        star_edges_df = materialise(_compress_paths(edges_df, seed))
        mapping_df = materialise(_find_min_neighbours(star_edges_df))
        mapping_dfs.append(mapping_df)
        edges_df, edge_count = materialise_with_count(
            _contract_edges(star_edges_df, mapping_df)
        )
    if not mapping_dfs:
        return edges_df.toDF("node", "component")

    # Resolve backwards from the last (smallest) mapping so that each is joined only once.
    components_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        resolved_df = components_df.toDF("component", "final")
        components_df = mapping_df.join(resolved_df, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components_df


def _compress_paths(edges_df: DataFrame, seed: int) -> DataFrame:
    """Link each node to the lowest-ranked node reachable in its batch, preserving components."""

    def to_star_edges(batches):
        for batch in batches:
            # Index the batch's nodes in rank order.
            endpoint_codes, nodes = pd.factorize(pd.concat([batch["a"], batch["b"]]))
            ranks = np.empty(len(nodes), dtype=np.int64)
            ranks[endpoint_codes] = np.concatenate([batch["rank_a"], batch["rank_b"]])
            rank_order = np.argsort(ranks)
            a, b = np.split(np.argsort(rank_order)[endpoint_codes], 2)
            # Union-find: attach each edge's higher root to its lower root and compress paths,
            # until both endpoints of every edge share a root.
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = root != np.arange(len(nodes))
            leaf_idx = rank_order[is_leaf]
            root_idx = rank_order[root[is_leaf]]
            yield pd.DataFrame(
                {
                    "a": nodes[leaf_idx],
                    "b": nodes[root_idx],
                    "rank_a": ranks[leaf_idx],
                    "rank_b": ranks[root_idx],
                }
            )

    ranked_df = edges_df.withColumns(
        {f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    return ranked_df.mapInPandas(to_star_edges, ranked_df.schema)


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to a ``component``: the lowest-ranked of itself and its neighbours."""
    min_endpoint = F.least(
        *(
            F.struct(
                F.col(f"rank_{endpoint}").alias("rank"), F.col(endpoint).alias("node")
            )
            for endpoint in "ab"
        )
    )
    return (
        edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lower_end")
        )
        .groupBy("node")
        .agg(F.min("lower_end")["node"].alias("component"))
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Relabel endpoints using ``mapping_df``, then drop self-loops and duplicate edges."""
    return (
        edges_df.join(mapping_df.toDF("a", "new_a"), "a")
        .join(mapping_df.toDF("b", "new_b"), "b")
        .where("new_a <> new_b")
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
