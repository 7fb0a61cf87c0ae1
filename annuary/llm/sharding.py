"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A key maps to the next node clockwise, and
overflows to subsequent nodes until it finds a shard with spare capacity.

Keys are sorted by ring position, so those that share a node and a partition form a contiguous range.
Each range is allocated as a unit and is split only when it fills a shard. Allocation therefore needs
only the range sizes, and the number of ranges is at most the number of nodes plus partitions.
"""

import math
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from annuary.llm.corpus import apply_arrow_udf, unique_column_name
from annuary.operators.joins import SizeEstimate, broadcast_if_small
from annuary.storage.scratch import ScratchSpace, materialize

VIRTUAL_NODES = 256

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


class HashRing(NamedTuple):
    """The positions of the virtual nodes in ascending order, and the shard that owns each."""

    positions: np.ndarray
    owners: np.ndarray


def build_ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> HashRing:
    """Build a hash ring with ``virtual_nodes`` nodes per shard.

    A node's position depends only on its shard and index, so adding shards never moves a node.
    """
    names = (
        f"{shard}/{node}" for shard in range(shards) for node in range(virtual_nodes)
    )
    hashes = np.array(
        [xxh64_intdigest(name.encode()) for name in names], np.uint64
    ).view(np.int64)
    order = np.argsort(hashes, kind="stable")
    return HashRing(hashes[order], order // virtual_nodes)


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add ``shard``, ``slot`` (consecutive from 0 per shard) and ``home_shard`` (before overflow).

    Each shard is capped at ``1 + slack`` times the mean row count, rounded up. With no slack, row
    counts differ by at most one. More slack keeps more keys on their home shard, so fewer are
    reassigned when shards or rows are added.

    Every row gets a unique slot. Null keys are treated like any other key. Rows with equal keys are
    adjacent, in unspecified order, and overflow normally however frequent the key is. Existing
    columns with the three output names are replaced. Other columns are preserved and shuffled, so
    pass only those you need.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = build_ring(shards, virtual_nodes)
    position_col = unique_column_name(df, "place")
    allocation_col = unique_column_name(df, "plan")
    ranked_df = _rank_by_ring_position(df, key, ring, position_col)
    arc = col(position_col)["arc"]
    rank = col(position_col)["rank"]
    partition_id = shiftright(rank, _ROW_BITS)
    key_ranges = sorted(
        ranked_df.groupBy(arc, partition_id).agg(F.min(rank), F.count("*")).collect()
    )
    capacities = _shard_capacities(
        sum(key_range[-1] for key_range in key_ranges), shards, slack
    )

    allocations = np.array(
        list(_allocate_ranges(key_ranges, ring.owners.tolist(), capacities)), np.int64
    )
    columns = ["arc", "part", "first", "count", "shard", "slot", "home_shard"]
    allocations_df = df.sparkSession.createDataFrame(
        pa.table(list(allocations.reshape(-1, 7).T), columns)
    )
    allocation = col(allocation_col)
    offset = rank - allocation["first"]
    join_condition = (
        (arc == allocation["arc"])
        & (partition_id == allocation["part"])
        & offset.between(0, allocation["count"] - 1)
    )
    size = SizeEstimate(len(allocations), allocations.nbytes)
    return (
        ranked_df.join(
            broadcast_if_small(
                allocations_df.select(struct("*").alias(allocation_col)), size
            ),
            join_condition,
        )
        .withColumn("shard", allocation["shard"].cast("int"))
        .withColumn("slot", allocation["slot"] + offset)
        .withColumn("home_shard", allocation["home_shard"].cast("int"))
        .drop(position_col, allocation_col)
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write rows to a new folder as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _rank_by_ring_position(
    df: DataFrame, key: str, ring: HashRing, position_col: str
) -> DataFrame:
    """Materialize rows in ring order, with ``arc`` and ``rank`` in the ``position_col`` struct."""
    # Row ids let range partitioning split a skewed key. Materializing keeps them stable on retries.
    row_id = monotonically_increasing_id()
    sort_key = struct(xxhash64(key).alias("hash"), row_id.alias("row"))
    sort_cols = [col(position_col)["hash"], col(position_col)["row"]]
    arc_and_rank = struct(
        _arc_index(sort_cols[0], ring).alias("arc"), row_id.alias("rank")
    )
    with ScratchSpace(df.sparkSession) as scratch:
        staged_df = scratch.save(
            df.withColumn(position_col, sort_key).drop("shard", "slot", "home_shard")
        )
        sorted_df = staged_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        return materialize(sorted_df.withColumn(position_col, arc_and_rank))


def _arc_index(position: Column, ring: HashRing) -> Column:
    """Count the nodes before a position. The arc past the last node belongs to the first node."""

    def find_arcs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for positions in batches:
            yield pa.array(np.searchsorted(ring.positions, positions.to_numpy()))

    return apply_arrow_udf(find_arcs, "long", position)


def _shard_capacities(num_rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / shards)] * shards
    return [num_rows // shards + (shard < num_rows % shards) for shard in range(shards)]


def _allocate_ranges(
    key_ranges: list[tuple], owners: list[int], capacities: list[int]
) -> Iterator[tuple]:
    """Allocate key ranges to shards, trying every key's home node before placing any overflow."""
    loads = [0] * len(capacities)
    queue = deque((key_range[0], *key_range) for key_range in key_ranges)
    while queue:
        node, arc, partition_id, first_rank, count = queue.popleft()
        shard = owners[node % len(owners)]
        allocated = min(count, capacities[shard] - loads[shard])
        if allocated:
            yield arc, partition_id, first_rank, allocated, shard, loads[shard], owners[
                arc % len(owners)
            ]
            loads[shard] += allocated
        if allocated < count:
            queue.append(
                (node + 1, arc, partition_id, first_rank + allocated, count - allocated)
            )
