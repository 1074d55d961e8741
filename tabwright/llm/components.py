"""Connected components of an edge list via iterative graph contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.tasks import Columns, map_batches
from tabwright.llm.workspace import Materializer
from tabwright.operators.skew import lookup_join

EDGES_PER_TASK = 1_000_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components joined by edges ``(left, right)``. Each label is the smallest node index in its component."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def _label_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        yield nodes, nodes[
            merge_labels(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        ]


def _remap_column(df: DataFrame, name: str, mapping_df: DataFrame) -> DataFrame:
    """Remap column ``name`` using the (old value, new value) rows of ``mapping_df``. Unmatched values are unchanged."""
    joined_df = lookup_join(df, mapping_df.toDF(name, "new_name"), name, "left")
    return joined_df.withColumn(name, F.coalesce("new_name", name)).select(*df.columns)


def connected_components(
    edges_df: DataFrame,
    materializer: Materializer,
    links_per_task: int = EDGES_PER_TASK,
    depth: int = 0,
) -> DataFrame:
    """Return each ``node`` and its ``component``, identified by the smallest node in that component.

    ``edges_df`` must be materialized and have the columns ``node`` and ``other``.

    Each iteration merges every node into the neighbour with the smallest hash. This shrinks both star and path graphs
    by a constant factor, using only partial aggregation and skew-aware joins. Once at most ``links_per_task`` edges
    remain, a single task labels the remaining graph.
    """
    if edges_df.count() <= links_per_task:
        return materializer(
            map_batches(
                edges_df.select("node", "other").repartition(1),
                _label_local_components,
                "node long, component long",
            )
        )
    neighbours_df = edges_df.select(
        F.explode(F.array("node", "other")).alias("node"),
        F.least(
            *[
                F.struct(
                    F.xxhash64(endpoint, F.lit(depth)), F.col(endpoint).alias("end")
                )
                for endpoint in ("node", "other")
            ]
        ).alias("least"),
    )
    leaders_df = materializer(
        neighbours_df.groupBy("node").agg(F.min("least")["end"].alias("component"))
    )
    contracted_df = _remap_column(
        materializer(_remap_column(edges_df, "node", leaders_df)), "other", leaders_df
    ).filter("node != other")
    contracted_df = contracted_df.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).distinct()
    leader_components_df = connected_components(
        materializer(contracted_df), materializer, links_per_task, depth + 1
    )
    components_df = materializer(
        _remap_column(leaders_df, "component", leader_components_df)
    )
    return materializer(
        _remap_column(
            components_df,
            "component",
            materializer(
                components_df.groupBy("component").agg(F.min("node").alias("first"))
            ),
        )
    )
