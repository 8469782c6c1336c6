"""PageRank on the item co-occurrence graph, where edges connect items that share a basket.

Regular-sized baskets are aggregated into weighted edges once, so the cost per iteration does not grow
with the number of baskets. Large baskets are never expanded into edges. They are kept as membership
lists, and each member receives the basket total minus its own contribution.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.baskets import LARGE_BASKET_THRESHOLD, count_pairs
from wardlight.operators.components import symmetrize_edges
from wardlight.operators.ids import id_bit, id_block
from wardlight.operators.joins import broadcast_if_small, skew_safe_join, union_by_name
from wardlight.operators.lineage import checkpoint, materialize


def page_rank(
    baskets: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    ordinary_size: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return `node`, `neighbours`, `strength` and PageRank `score` for each item that co-occurs with another.

    Scores sum to 1, and each is within a relative `tolerance` of the exact solution.
    """
    size = F.size("items")
    edges = symmetrize_edges(
        materialize(count_pairs(baskets.filter(size <= ordinary_size), ordinary_size)),
        "baskets",
    )
    members = baskets.filter(size > ordinary_size).select(
        "basket", size.alias("size"), F.explode("items").alias("node")
    )
    has_large_baskets = not members.isEmpty()

    def propagate(contribs: DataFrame) -> DataFrame:
        edge_contribs = skew_safe_join(
            edges, contribs.toDF("neighbour", "share"), ["neighbour"], "inner"
        )
        inflows = [edge_contribs.selectExpr("node", "baskets * share AS inflow")]
        if has_large_baskets:
            member_contribs = skew_safe_join(members, contribs, ["node"], "inner")
            basket_totals = member_contribs.groupBy("basket").agg(
                F.sum("share").alias("all_shares")
            )
            inflows.append(
                skew_safe_join(member_contribs, basket_totals, ["basket"]).selectExpr(
                    "node", "all_shares - share AS inflow"
                )
            )
        return union_by_name(inflows)

    return _solve_conjugate_gradient(
        _compute_degrees(edges, members), propagate, damping, tolerance
    )


def _compute_degrees(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each node's degree and weighted degree, deduplicating neighbours with bitmasks of 64 nodes each."""
    basket_masks = members.groupBy("basket", id_block("node").alias("block")).agg(
        F.bit_or(id_bit("node")).alias("everyone")
    )
    self_bit = F.when(F.col("block") == id_block("node"), id_bit("node")).otherwise(0)
    neighbour_mask = F.col("everyone").bitwiseXOR(self_bit)
    masks = edges.select(
        "node", id_block("neighbour"), id_bit("neighbour"), "baskets"
    ).union(
        members.join(basket_masks, "basket").select(
            "node", "block", neighbour_mask, F.bit_count(neighbour_mask)
        )
    )
    return (
        masks.toDF("node", "block", "mask", "weight")
        .groupBy("node", "block")
        .agg(
            F.bit_count(F.bit_or("mask")).alias("neighbours"),
            F.sum("weight").alias("weight"),
        )
        .groupBy("node")
        .agg(F.sum("neighbours").alias("neighbours"), F.sum("weight").alias("strength"))
    )


def _solve_conjugate_gradient(
    nodes: DataFrame,
    propagate: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Solve for PageRank by conjugate gradient, which takes about a third as many iterations as the power method.

    The method applies because the linear system of an undirected graph is symmetric once scaled by strength.
    If every node's residual is within some fraction of the teleport term, that fraction also bounds the
    relative error of every score. Normalizing the scores to sum to 1 can double the error.
    """
    score, residual, direction, matvec = map(
        F.col, ("score", "residual", "direction", "image")
    )
    state = checkpoint(
        nodes.withColumns(
            {"score": F.lit(0.0), "residual": F.lit(1.0), "direction": F.lit(1.0)}
        )
    )
    convergence_aggs = (
        F.count("*"),
        _inner_product(residual, residual),
        F.max(F.abs(residual)),
        F.sum(score),
    )
    node_count, squared_norm, max_residual, total_score = state.agg(
        *convergence_aggs
    ).first()
    while node_count and max_residual > tolerance / (2 + tolerance):
        contribs = state.select("node", (direction / F.col("strength")).alias("share"))
        inflows = propagate(broadcast_if_small(contribs, node_count))
        terms = union_by_name(
            [
                state.withColumn("image", direction),
                inflows.select("node", (-damping * F.col("inflow")).alias("image")),
            ]
        )
        state = checkpoint(
            terms.groupBy("node").agg(
                *(F.sum(name).alias(name) for name in terms.columns[1:])
            )
        )

        step_size = (
            squared_norm / state.agg(_inner_product(direction, matvec)).first()[0]
        )
        state = state.withColumns(
            {
                "score": score + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        previous_squared_norm = squared_norm
        node_count, squared_norm, max_residual, total_score = state.agg(
            *convergence_aggs
        ).first()
        state = state.withColumn(
            "direction", residual + squared_norm / previous_squared_norm * direction
        )
    return state.select(
        "node", "neighbours", "strength", (score / (total_score or 1.0)).alias("score")
    )


def _inner_product(left: Column, right: Column) -> Column:
    return F.sum(left * right / F.col("strength"))
