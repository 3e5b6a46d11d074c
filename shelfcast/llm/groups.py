"""Skew-tolerant group operations, for data where one key may account for a large share of the rows."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame

from shelfcast.functions.literals import exprs
from shelfcast.sources.workspace import stage

_NUM_SALT_BUCKETS = 64


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, *agg_exprs: str, min_rows: int = 1
) -> DataFrame:
    """Group by ``key`` and add ``agg_exprs`` to each row, dropping groups with fewer than ``min_rows`` rows.

    Aggregates are partially computed before the shuffle and joined back using a salt derived from ``salt_by``. A
    group's aggregates are replicated only for the salts present in its rows, so small groups add no overhead, and Spark
    can split the join further. ``df`` is read twice.
    """
    salted = df.selectExpr(
        "*", f"int(pmod(xxhash64({salt_by}), {_NUM_SALT_BUCKETS})) AS _salt"
    )
    aggregates = (
        salted.groupBy(key)
        .agg(
            *exprs(
                *agg_exprs,
                "count(*) AS _rows",
                "bit_or(shiftleft(1L, _salt)) AS _salts",
            )
        )
        .where(f"_rows >= {min_rows}")
        .selectExpr(
            "* EXCEPT (_rows, _salts)",
            f"explode(filter(sequence(0, {_NUM_SALT_BUCKETS - 1}), salt -> getbit(_salts, salt) = 1)) AS _salt",
        )
    )
    return salted.join(aggregates, [key, "_salt"]).drop("_salt")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    adjacency = with_group_aggregates(
        _symmetrize_edges(edges), "node", "neighbour", "min(neighbour) AS smallest"
    )
    return adjacency.where("neighbour > node").selectExpr(
        "neighbour AS high", "least(node, smallest) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    smaller_neighbours = with_group_aggregates(
        edges, "high", "low", "min(low) AS smallest"
    )
    return smaller_neighbours.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    )


def _has_converged(edges: DataFrame) -> bool:
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*exprs("min(neighbour) AS smallest", "count(*) AS degree"))
    )
    return nodes.where("smallest < node AND degree > 1").isEmpty()


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` and its ``component``, identified by its minimum node. The minimum nodes are omitted.

    Alternates the small-star and large-star steps of Kiveris et al. (2014), which never increase the edge count and
    collapse long chains in a polylogarithmic number of steps. Each step is materialised to shared storage.
    """
    endpoints = f"{src_col}, {dst_col}"
    edges = pairs.selectExpr(
        f"greatest({endpoints}) AS high", f"least({endpoints}) AS low"
    ).where("high > low")
    for step in cycle([_small_star, _large_star]):
        if _has_converged(edges := stage(step(edges).distinct(), "edges")):
            break
    return edges.selectExpr("high AS node", "low AS component")
