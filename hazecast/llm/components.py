"""Compute connected components from an edge list, without collecting any component into a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazecast.llm.batches import rebatch_by_key
from hazecast.operators.frames import aggregate
from hazecast.operators.joins import salted_join
from hazecast.operators.tasks import register_module_by_value
from hazecast.storage.scratch import materialize

LINK_SCHEMA = "node long, parent long"

# Number of links a task merges at a time. Larger chunks need fewer iterations.
_CHUNK_LINKS = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as its ``parent``.

    ``links`` holds undirected edges in ``LINK_SCHEMA``. Each iteration repoints every link to its parent's smallest
    parent, then merges the links of each node (large-star and small-star; Kiveris et al., 2014). Tasks also merge
    all their other links locally, so few iterations are needed. A high-degree node stays distributed across tasks.
    Every iteration is materialized to scratch storage, as are the input links: a task that produced them in Python
    would otherwise need a second worker to merge them.
    """
    forest = materialize(
        materialize(links, "links").mapInArrow(_contract, LINK_SCHEMA), "links"
    )
    while True:
        grandparents = aggregate(forest, ["node"], "min(parent)").toDF(
            "parent", "grandparent"
        )
        relinked = salted_join(
            forest, grandparents, ["parent"], "node", "left"
        ).selectExpr("node", "coalesce(grandparent, parent) AS parent")
        by_node = (
            relinked.repartition("node")
            .coalesce(forest.count() // _CHUNK_LINKS + 1)
            .sortWithinPartitions("node")
        )
        forest = materialize(by_node.mapInArrow(_contract, LINK_SCHEMA), "links")
        roles = forest.selectExpr(
            "stack(2, node, true, parent, false) AS (member, is_child)"
        )
        if (
            not aggregate(
                roles, ["member"], "any(is_child) AND count(*) > 1 AS unsettled"
            )
            .where("unsettled")
            .count()
        ):
            return forest


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge linked components in place. ``roots`` maps each node to the smallest node in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for links in rebatch_by_key(batches, "node", _CHUNK_LINKS):
        nodes, edges = np.unique(
            np.stack([links["node"].to_numpy(), links["parent"].to_numpy()]),
            return_inverse=True,
        )
        roots = np.arange(len(nodes))
        union_components(roots, *edges.reshape(2, -1))
        is_child = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[is_child], "parent": nodes[roots[is_child]]}
        )


register_module_by_value(__name__)
