"""Connected components of a document graph, computed by randomised contraction.

Each iteration ranks nodes in a new random order, maps each node to the lowest-ranked of itself and
its neighbours, and relabels the edges. The node count shrinks by a constant factor per iteration in
expectation, even on a path graph, and the edge count never grows (Bögeholz, Brand and Todor, 2020).
Skew from high-degree nodes is handled by map-side aggregation and adaptive skew joins.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from garoa.llm.corpus import scratch_dir, stored
from garoa.operators.relational import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in the edges ``(a, b)`` with its component's minimum id as ``class_id``."""
    with scratch_dir(edges.sparkSession) as tmp_dir:
        merge_maps = []
        for step in count():
            merge_maps.append(
                stored(_select_merge_targets(edges, step), f"{tmp_dir}/merges-{step}")
            )
            relabelled = _relabel_nodes(
                _relabel_nodes(edges.select("a", "b"), "a", merge_maps[-1]),
                "b",
                merge_maps[-1],
            )
            endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
            remaining_edges = (
                relabelled.filter(col("a") != col("b")).select(*endpoints).distinct()
            )
            edges = stored(remaining_edges, f"{tmp_dir}/edges-{step}")
            if edges.isEmpty():
                break

        # Resolve roots in reverse iteration order so that the small tables are joined first.
        roots = merge_maps.pop()
        for merge_map in reversed(merge_maps):
            roots = _relabel_nodes(merge_map, "into", roots)
        roots = stored(roots, f"{tmp_dir}/roots")
        min_ids = roots.groupBy("into").agg(F.min("node").alias("class_id"))
        components = lookup_join(roots, min_ids, ["into"])
        return stored(components.select(col("node").alias("doc_id"), "class_id"))


def _select_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` to its merge target ``into``. Step 0 ranks by id to collapse star graphs."""

    def rank(node: str) -> Column:
        return xxhash64(lit(step), node) if step else col(node)

    min_endpoint = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("into")
    )
    return candidates.groupBy("node").agg(min_by("into", rank("into")).alias("into"))


def _relabel_nodes(df: DataFrame, column: str, merge_map: DataFrame) -> DataFrame:
    labels = merge_map.select(col("node").alias(column), col("into").alias("new_name"))
    joined = df.join(labels, column, "left")
    return joined.withColumn(column, coalesce("new_name", column)).drop("new_name")
