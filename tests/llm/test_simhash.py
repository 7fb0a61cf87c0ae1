"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from annuary.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from annuary.operators import joins
from annuary.session import settings
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, make_df

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, f"{generate_text(n % 3, 300)} {generate_text(n, 1)}") for n in range(20, 50)),
    (50, "again " * 70_000),
]


def signed(bits):
    return bits - (bits >> 63 << 64)


def simhash(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return signed(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def pairs_within_hamming_distance(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


@pytest.fixture(scope="module")
def expected():
    """Return (doc ID, fingerprint, minimum ID in group, group size, group) for each row."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in ROWS]
    distinct = {bits for _, bits in fingerprints}
    groups = components(distinct, pairs_within_hamming_distance(distinct, 2))
    assert max(map(len, groups.values())) > 2
    doc_ids = {
        fp: [doc_id for doc_id, bits in fingerprints if bits in groups[fp]]
        for fp in distinct
    }
    return [
        (
            doc_id,
            bits,
            min(set(doc_ids[bits]) - {None}, default=None),
            len(doc_ids[bits]),
            groups[bits],
        )
        for doc_id, bits in fingerprints
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_fingerprints_and_groups_match_reference(
    spark, expected, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", broadcast_rows)
    result_df = find_near_duplicates(make_documents_df(spark, ROWS))
    assert_rows(result_df.drop("doc_key"), [row[:4] for row in expected])


def test_deduplication_keeps_one_complete_row_per_group(spark, expected):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    min_ids = {row[4]: row[2] for row in expected}
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.drop("text"),
        [(n, *["mine"] * len(CONFLICTING_COLUMNS)) for n in min_ids.values()],
    )


@pytest.mark.parametrize(
    ("radius", "cell_size", "tile_size"), [(0, 50, 4), (2, 50, 2), (5, 999, 9)]
)
def test_cell_and_tile_partitioning_preserves_connected_components(
    spark, radius, cell_size, tile_size
):
    rng = Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(400):
        bits_to_flip = rng.sample(range(64), rng.randint(1, radius + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint long")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        edges = link_fingerprints(
            fingerprints_df, radius, cell_size, tile_size
        ).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, pairs_within_hamming_distance(fingerprints, radius)
    )
