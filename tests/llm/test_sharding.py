"""Tests for consistent hashing with bounded loads against a sequential reference."""

from bisect import bisect_left
from collections import Counter, deque

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from annuary.llm.sharding import assign_shards, build_ring, write_shards
from annuary.session import settings
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_rows, collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_shard_assignments(spark, num_keys, shards, slack):
    assigned_df = assign_shards(spark.range(num_keys), shards, "id", slack)
    return dict(collect_sorted_rows(assigned_df.select("id", "shard")))


def test_assigns_keys_to_first_clockwise_shard_with_capacity(spark):
    keys_df = spark.range(1003)
    ring = build_ring(7, virtual_nodes=3)
    positions = ring.positions.tolist()
    owners = ring.owners.tolist()
    hashed_keys = sorted(keys_df.select(xxhash64("id"), "id").collect())
    queue = deque(
        (key, bisect_left(positions, position)) for position, key in hashed_keys
    )
    loads, expected = Counter(), []
    while queue:
        key, node = queue.popleft()
        shard = owners[node % len(owners)]
        if loads[shard] < 143 + (shard < 2):
            expected.append((key, shard, loads[shard]))
            loads[shard] += 1
        else:
            queue.append((key, node + 1))
    with settings(spark, NO_COALESCE_CONF):
        assert_rows(
            assign_shards(keys_df, 7, "id", virtual_nodes=3).drop("home_shard"),
            expected,
        )


@pytest.mark.parametrize("shards", [4, 400])
def test_balances_edge_case_rows_and_hot_key_with_contiguous_slots(spark, shards):
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, *[(9, "the same row")] * 200])
    with settings(spark, NO_COALESCE_CONF):
        assigned_df = assign_shards(docs_df, shards)
    assert_rows(
        assigned_df.drop("shard", "slot", "home_shard"),
        collect_sorted_rows(docs_df.drop("shard")),
    )
    expected_slots = [
        (n % shards, n // shards) for n in range(len(EDGE_CASE_ROWS) + 200)
    ]
    assert_rows(assigned_df.select("shard", "slot"), expected_slots)


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.16), (0.25, 0.11)])
def test_adding_a_shard_reassigns_few_keys(spark, slack, most_moved):
    before, after = (
        get_shard_assignments(spark, 11_000, shards, slack) for shards in (10, 11)
    )
    assert max(Counter(after.values()).values()) <= 1000 * (1 + slack)
    assert sum(before[key] != after[key] for key in before) <= most_moved * len(before)


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    with settings(spark, NO_COALESCE_CONF):
        write_shards(assign_shards(spark.range(90), 3, "id"), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [n for file in files for n in pq.read_table(file)["slot"].to_pylist()]
        assert slots == list(range(30))
