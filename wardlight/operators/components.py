"""Connected components of an undirected graph given as (`first`, `second`) rows."""

from itertools import count
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import skew_safe_join
from wardlight.operators.lineage import materialize_and_clean_shuffle
from wardlight.operators.summaries import explode_records

_EDGES_PER_TASK = 100_000


def symmetrize_edges(edges: DataFrame, *columns: str) -> DataFrame:
    """Return each edge in both directions, as `node` and `neighbour`."""
    first, second = F.col("first"), F.col("second")
    return edges.select(
        explode_records(
            [{"node": first, "neighbour": second}, {"node": second, "neighbour": first}]
        ),
        *columns,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` linked to another node, with its component's smallest node (`component`) and `size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node merges
    into the member of its neighbourhood with the smallest hash. The graph shrinks by a constant factor
    each time, so even a path graph needs only a logarithmic number of progressively cheaper iterations.
    """
    mappings = []
    edges = materialize_and_clean_shuffle(_simplify_edges(edges))
    for seed in count():
        edge_count = edges.count()
        if mappings and not edge_count:
            break
        # Most iterations are tiny, so coalesce to avoid running one task per shuffle partition.
        num_partitions = max(ceil(edge_count / _EDGES_PER_TASK), 1)
        hashed_endpoints = (
            F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("id"))
            for endpoint in ("node", "neighbour")
        )
        mapping = materialize_and_clean_shuffle(
            symmetrize_edges(edges)
            .groupBy("node")
            .agg(F.min(F.least(*hashed_endpoints))["id"].alias("root"))
            .coalesce(num_partitions)
        )
        mappings.append(mapping)
        edges = materialize_and_clean_shuffle(
            _simplify_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "first", mapping), "second", mapping
                )
            ).coalesce(num_partitions)
        )

    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = materialize_and_clean_shuffle(_relabel_nodes(mapping, "root", roots))
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_safe_join(roots, components, ["root"]).drop("root")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    sorted_endpoints = F.least("first", "second").alias("first"), F.greatest(
        "first", "second"
    ).alias("second")
    return (
        edges.filter(F.col("first") != F.col("second"))
        .select(*sorted_endpoints)
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root in `mapping`, leaving unmapped nodes unchanged."""
    lookup = mapping.select(F.col("node").alias(column), F.col("root").alias("_into"))
    return (
        skew_safe_join(df, lookup, [column])
        .withColumn(column, F.coalesce("_into", column))
        .drop("_into")
    )
