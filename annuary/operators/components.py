"""Compute connected components by alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges
always point from a larger ``node`` to a smaller ``root``. The edge count never grows, and a chain
converges in a polylogarithmic number of iterations. Before each iteration, tasks also merge
components locally within each Arrow batch, which saves most iterations when components are small.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from annuary.operators.joins import join_broadcast_or_salted
from annuary.session import portable
from annuary.storage.scratch import ScratchSpace, materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given node pairs, map each ``node`` to ``root``, the smallest node in its component.

    Roots themselves get no row. Every iteration is checkpointed to shared storage, so losing an
    executor only requires recomputing part of the current iteration.
    """
    endpoint_cols = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    with ScratchSpace(pairs_df.sparkSession) as scratch:
        while True:
            edges_df, n_edges = scratch.save_counted(_merge_local_components(edges_df))
            min_roots_df = (
                edges_df.groupBy("node").agg(F.min("root")).toDF("root", "least")
            )
            min_roots_df, size = scratch.save_sized(min_roots_df)
            two_hop_df = join_broadcast_or_salted(
                edges_df, min_roots_df, size, ["root"], spread_by="node", how="left"
            )
            # Converged to stars: every node has one root, and no root has an outgoing edge.
            if size.rows == n_edges and two_hop_df.dropna(subset=["least"]).isEmpty():
                return materialize(edges_df)
            large_star_df = two_hop_df.select(
                "node", coalesce("least", "root").alias("root")
            )
            edges_df = _small_star(large_star_df)


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's smallest root.

    Local merging leaves each node at most one edge per Arrow batch, so window partitions are small.
    """
    distinct_df = edges_df.repartition("node").distinct()
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return distinct_df.withColumn(
        "least", F.min("root").over(Window.partitionBy("node"))
    ).select(new_node.alias("node"), col("least").alias("root"))


def _merge_local_components(edges_df: DataFrame) -> DataFrame:
    no_self_loops_df = edges_df.filter(col("node") != col("root"))
    return no_self_loops_df.mapInArrow(
        settle_batches, no_self_loops_df.schema.toNullable()
    )


@portable
def settle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each Arrow batch with one star per connected component."""
    for batch in batches:
        endpoints = pa.concat_arrays(batch.columns)
        node_ids = endpoints.unique().sort()
        edge_index = (
            pc.index_in(endpoints, value_set=node_ids).to_numpy().reshape(2, -1)
        )
        parent = np.arange(len(node_ids))
        while (parent[edge_index[0]] != parent[edge_index[1]]).any():
            np.minimum.at(
                parent, parent[edge_index].max(axis=0), parent[edge_index].min(axis=0)
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(len(node_ids)))
        yield pa.record_batch(
            {"node": node_ids.take(non_roots), "root": node_ids.take(parent[non_roots])}
        )
