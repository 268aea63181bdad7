"""Distributed connected components.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which turn every component into a star around its smallest node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from stayscope.llm.frames import salted_left_join
from stayscope.session import register_pickle_by_value
from stayscope.storage import materialize

register_pickle_by_value(__name__)

TASK_LINKS = 500_000


def links_to_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = node_indices[: len(src)], node_indices[len(src) :]
    parent = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _contract_links(edges: DataFrame) -> DataFrame:
    """Contract edges into stars, about ``TASK_LINKS`` at a time per task, and materialize them."""

    def contract_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        return pa.record_batch(list(links_to_stars(*endpoints)), ["node", "parent"])

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > TASK_LINKS:
                yield contract_batches(buffer)
                buffer = []
        if buffer:
            yield contract_batches(buffer)

    return materialize(edges.mapInArrow(contract_partition, "node long, parent long"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS tangled")
    )
    return flags.filter("tangled").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component_id`` for every node except the smallest in each component.

    ``edges`` has two non-null long columns, and ``component_id`` is the smallest reachable node.
    Each iteration is checkpointed, and the iteration count is logarithmic in the component size.
    Once at most ``TASK_LINKS`` edges remain, they are contracted in a single task.
    """
    edges = _contract_links(edges)
    while not (is_small := edges.count() <= TASK_LINKS) and not _is_star_forest(edges):
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        reparented = salted_left_join(
            edges, grandparents, "parent", spread_by="node"
        ).select("node", coalesce("grandparent", "parent"))
        edges = _contract_links(
            reparented.repartition("node").sortWithinPartitions("node")
        )
    return (_contract_links(edges.coalesce(1)) if is_small else edges).toDF(
        "node", "component_id"
    )
