"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming distance search.

A tile holds distinct fingerprints with the same popcount (number of set bits). Tile pairs are
compared with XOR and popcount, and are skipped if their popcounts differ by more than the radius.

That alone would be quadratic in the corpus size, so tiles are built within hash buckets (cells) of
a fixed expected size. Fingerprints within Hamming distance r agree on at least one of r + 1 bit
blocks, and each fingerprint is bucketed once per block by that block's value. Every pair within
the radius therefore shares a cell, so there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from annuary.llm.arrays import (
    offsets_from_sizes,
    get_offsets,
    get_data_buffer,
    slice_batches,
    split_lowercase_words,
    concat_ranges,
)
from annuary.llm.corpus import (
    apply_arrow_udf,
    document_key,
    unique_column_name,
    sanitized_text,
)
from annuary.operators.components import connected_components, settle_batches
from annuary.operators.joins import join_broadcast_or_salted
from annuary.storage.scratch import ScratchSpace, materialize_lookup, materialize

HASH_SEED = 42
CELL_SIZE = 8192
TILE_SIZE = 1024

_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within ``radius`` bits.

    Returns, for every input row, ``doc_id``, ``doc_key``, ``fingerprint`` (see :func:`fingerprint`),
    ``component_id`` (the cluster's minimum ``doc_id``) and ``component_size``. Null texts and texts
    with no words have fingerprint 0 and are clustered normally. Duplicate rows all count toward the
    size. ``component_id`` is null only if every ``doc_id`` in the cluster is null. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    simhash = fingerprint(shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(document_key().alias("doc_key"), simhash))
    with ScratchSpace(spark) as scratch:
        distinct_fingerprints = scratch.save(
            fingerprints.groupBy("fingerprint").agg(
                F.min("doc_key.doc_id").alias("least"), count("*").alias("copies")
            )
        )
        edges = scratch.save(
            link_fingerprints(distinct_fingerprints.select("fingerprint"), radius)
        )
        roots = connected_components(edges)
        members = distinct_fingerprints.join(
            materialize_lookup(roots.toDF("fingerprint", "root")), "fingerprint", "left"
        )
        members = members.withColumn("root", coalesce("root", "fingerprint"))
        clusters = members.groupBy("root").agg(
            F.min("least").alias("component_id"),
            F.sum("copies").alias("component_size"),
        )
        duplicate_clusters = scratch.save_sized(
            clusters.filter(col("component_size") > 1)
        )
        labels = join_broadcast_or_salted(
            members, *duplicate_clusters, ["root"], spread_by="fingerprint"
        )
        labels = ScratchSpace(spark).save_sized(labels.drop("root", "least", "copies"))
    return join_broadcast_or_salted(
        fingerprints, *labels, ["fingerprint"], spread_by="doc_key", how="left"
    ).select(
        "doc_key.doc_id",
        "doc_key",
        "fingerprint",
        coalesce("component_id", "doc_key.doc_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Deduplicate to one row per :func:`find_near_duplicates` cluster, preserving all columns.

    Keeps the row with the minimum ``doc_id``, breaking ties arbitrarily.
    """
    clustered_docs = find_near_duplicates(docs, shingle_words, radius)
    key_col = unique_column_name(docs, "doc_key")
    canonical_col = unique_column_name(docs, "leads")
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    duplicate_keys = (
        clustered_docs.filter(col("component_size") > 1)
        .select("doc_key", is_canonical)
        .distinct()
    )
    flagged_docs = docs.withColumn(key_col, document_key()).join(
        materialize_lookup(duplicate_keys.toDF(key_col, canonical_col)), key_col, "left"
    )
    singletons = flagged_docs.filter(col(canonical_col).isNull())
    return singletons.union(
        flagged_docs.filter(canonical_col).dropDuplicates([key_col])
    ).drop(key_col, canonical_col)


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full ``text`` as a signed integer.

    Text is split on ASCII whitespace, and A-Z is lowercased. Shingles are ``shingle_words``
    consecutive words joined by spaces, including duplicates; a shorter text is a single shingle. A
    bit is set if it is set in the XXH64 hash of more than half of the shingles.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            hashes, bounds = _shingle_hashes(texts, shingle_words)
            bit_counts = np.array(
                [_count_bits(hashes[start:end]) for start, end in pairwise(bounds)]
            )
            majority_bits = 2 * bit_counts > np.diff(bounds)[:, None]
            yield pa.array(np.packbits(majority_bits).view(np.int64))

    return apply_arrow_udf(compute_fingerprints, "long", sanitized_text())


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    radius: int,
    cell_size: int = CELL_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges with the same connected components as all fingerprint pairs within ``radius``.

    Matches between two tiles are reduced to a spanning forest within their task. A skewed cell
    gets more tiles rather than larger ones, so its comparisons are distributed across all tasks.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be between 0 and 63")
    num_cells = distinct_fingerprints.count() // cell_size + 1
    simhash = col("fingerprint")
    block_bounds = [64 * block // (radius + 1) for block in range(radius + 2)]
    blocks = (
        shiftrightunsigned(shiftleft(simhash, a), 64 - (b - a))
        for a, b in pairwise(block_bounds)
    )
    cell_ids = (
        i * num_cells + pmod(xxhash64(block), lit(num_cells))
        for i, block in enumerate(blocks)
    )
    bucketed_df = distinct_fingerprints.select(
        simhash,
        bit_count(simhash).alias("population"),
        explode(array(*cell_ids)).alias("cell"),
    )
    return (
        _candidate_tile_pairs(materialize(_build_tiles(bucketed_df, tile_size)), radius)
        .select("members", "other_members")
        .mapInArrow(partial(_compare_tiles, radius=radius), "node long, root long")
    )


def _build_tiles(bucketed_df: DataFrame, tile_size: int) -> DataFrame:
    """Sort the fingerprints globally and split them into tiles with unique ids."""
    sort_cols = ["cell", "population", "fingerprint"]
    return (
        bucketed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
        .withColumn("rank", monotonically_increasing_id())
        .groupBy("cell", "population", expr(f"rank div {tile_size}").alias("cut"))
        .agg(F.min("rank").alias("tile"), collect_list("fingerprint").alias("members"))
        .drop("cut")
    )


def _candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return pairs of tiles in the same cell whose popcounts differ by at most ``radius``.

    The self-join pairs only tile ids. Members are joined back by tile id afterwards, so no single
    task holds all the fingerprints of a skewed cell.
    """
    tile_keys = tiles.drop("members")
    members = tiles.select("tile", "members")
    candidate_popcount = explode(sequence("population", col("population") + radius))
    other_tile_keys = tile_keys.withColumnRenamed("tile", "other_tile")
    return (
        tile_keys.withColumn("population", candidate_popcount)
        .join(materialize_lookup(other_tile_keys), ["cell", "population"])
        .filter(col("tile") <= col("other_tile"))
        .join(members.hint("merge"), "tile")
        .join(members.toDF("other_tile", "other_members").hint("merge"), "other_tile")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    def find_pairs_within_radius() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, other_tile in zip(*batch.columns):
                left = tile.values.to_numpy()
                right = other_tile.values.to_numpy()
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                rows, columns = np.divmod(
                    np.flatnonzero(distances <= radius), len(right)
                )
                if (left[rows] != right[columns]).any():
                    yield pa.record_batch(
                        [left[rows], right[columns]], ["node", "root"]
                    )

    return settle_batches(find_pairs_within_radius())


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the offsets that delimit each text's hashes."""
    word_lists = split_lowercase_words(texts)
    padded_words = pc.binary_join_element_wise(word_lists.flatten(), "", " ")
    data = get_data_buffer(padded_words).tobytes()
    byte_offsets = get_offsets(padded_words)
    word_offsets = get_offsets(word_lists)
    widths = np.minimum(np.diff(word_offsets), shingle_words)
    counts = np.diff(word_offsets) - widths + (widths > 0)
    first_words = concat_ranges(word_offsets[:-1], counts)
    starts = byte_offsets[first_words]
    ends = byte_offsets[first_words + np.repeat(widths, counts)] - 1
    shingles = (data[start:end] for start, end in zip(starts.data, ends.data))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(first_words)
    )
    return hashes, offsets_from_sizes(counts)


def _count_bits(hashes: np.ndarray) -> np.ndarray:
    """Count how many hashes have each of the 64 bits set."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return counts
