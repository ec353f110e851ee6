"""Connected components, computed either across the cluster or locally within one tile."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from starloom.operators.lookups import HotKeys, join_lookup
from starloom.storage import ScratchSpace


def connected_components(pairs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``id`` to the ``smallest`` id in its component, omitting self-mappings.

    A vertex's parent is its smallest neighbour. Each iteration points every vertex at its grandparent
    and moves its other edges to the parents, until only star graphs remain (Liu and Tarjan, "Simple
    concurrent labeling algorithms for connected components", 2019). Path lengths halve in each iteration,
    the edge count never grows, and no component is ever collected into a single task.
    """
    edges = scratch.keep(_edges(pairs, col("a"), col("b")))
    while not (parents := scratch.keep(_parents_outside_stars(edges))).isEmpty():
        joined = edges
        hot_keys = HotKeys(edges, ["high"], ["low"])
        for endpoint in ("high", "low"):
            joined = join_lookup(
                joined,
                parents.toDF(endpoint, f"{endpoint}_parent"),
                [endpoint],
                "left",
                hot=hot_keys,
            )
        new_high = when(col("high_parent") != col("low"), col("high_parent")).otherwise(
            col("high")
        )
        edges = scratch.keep(_edges(joined, new_high, coalesce("low_parent", "low")))
    return edges.toDF("id", "smallest")


def with_component(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id in each row's component, defaulting to the row's own id."""
    joined = join_lookup(
        df, components.toDF(id_column, "component_id"), [id_column], "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", id_column))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the index pairs in place. ``roots`` maps each index to the smallest index in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _edges(pairs: DataFrame, src: Column, dst: Column) -> DataFrame:
    canonical_edges = pairs.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return canonical_edges.filter("high > low").distinct()


def _parents_outside_stars(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``parent`` for each vertex that has a parent and at least one other edge."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (id, smaller)")
    vertices = endpoints.groupBy("id").agg(
        F.min("smaller").alias("parent"), count("*").alias("links")
    )
    return vertices.filter("parent IS NOT NULL AND links > 1").select("id", "parent")
