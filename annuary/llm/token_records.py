"""Store token ids in binary record files, with an index for random access.

    <folder>/records/part-<n>.rec   framed records, in ascending doc_id order across the files
    <folder>/index/                 Parquet: file, offset, length, doc_id, start, n_tokens

A payload holds the doc_id (8 bytes), a non-null flag for it (1), the token id width (1) and the
token ids, all little-endian. The index is written last, so a folder without one is incomplete.
"""

import struct
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from annuary.llm.arrays import (
    SLICE_SIZE,
    offsets_from_sizes,
    get_offsets,
    to_list_array,
    slice_batches,
    pack_ids,
    chunk_by_size,
)
from annuary.llm.corpus import sanitized_text
from annuary.llm.framing import encode_record, decode_record
from annuary.llm.tokenizing import WordwiseEncoder, validate_wordwise_encoding
from annuary.storage.filesystem import Location
from annuary.storage.scratch import ScratchSpace, materialize_lookup

_HEADER_FORMAT = "<q?B"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)
_INDEX_SCHEMA = (
    "file int, offset long, length long, doc_id long, start long, n_tokens long"
)
_FILES_PER_GROUP = 1024
_SLICE_BYTES = 8 << 20


def write_token_records(
    docs: DataFrame,
    tokenizer_path: str | Path,
    folder: str,
    end_id: int,
    text_bytes_per_file: int = 160 << 20,
) -> None:
    """Tokenize each text without truncation, append ``end_id`` and write the records and index.

    ``folder`` must be new, and on a file system that both Spark and Arrow can access from every
    executor. Each task writes one file from about ``text_bytes_per_file`` of text, or less if
    cores would be idle. Token ids take two bytes if all fit, otherwise four. Each file is written
    to a temporary path and renamed on completion, so task retries are safe.

    Every row produces a record, including duplicates. A null or empty text has only ``end_id``.
    Null doc_ids sort first, and ties are broken by a hash of the text. Empty input produces an
    empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = Location(spark, folder).claim()
    uri_parts = _split_uri(target)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    validate_wordwise_encoding(Tokenizer.from_str(tokenizer_json.value))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = filter(len, batches)
        if (first_batch := next(batches, None)) is None:
            return
        fs, root = _connect(uri_parts)
        path = _record_file_path(root, first_batch["file"][0].as_py())
        temp_path = f"{path}.{uuid4().hex}.unfinished"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_SIZE
        ) as stream:
            writer = _RecordWriter(
                stream, Tokenizer.from_str(tokenizer_json.value), end_id
            )
            yield from map(writer.write, chain([first_batch], batches))
        fs.move(temp_path, path)

    texts_df = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    text_bytes = (
        texts_df.agg(F.sum(octet_length("text") + _HEADER_SIZE)).first()[0] or 0
    )
    min_partitions = min(
        spark.sparkContext.defaultParallelism, text_bytes // SLICE_SIZE
    )
    n_files = max(text_bytes // text_bytes_per_file + 1, min_partitions)
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    (target / "records").make_folder()
    with ScratchSpace(spark) as scratch:
        index_df = sorted_df.withColumn("file", spark_partition_id()).mapInArrow(
            write_partition, _INDEX_SCHEMA
        )
        _add_global_offsets(scratch.save(index_df)).write.parquet(
            (target / "index").path
        )


def read_record_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, one row per record. ``start`` is the record's global token offset."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        (Location(spark, folder) / "index").path
    )


def shuffle_index(index_df: DataFrame, seed: int) -> DataFrame:
    """Return the index entries in a seeded random order, without moving any token data."""
    return index_df.orderBy(xxhash64(lit(seed), "start"))


def read_token_records(
    index_df: DataFrame, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``token_ids`` for the given index entries, preserving order.

    Each record is fetched by offset and verified; a corrupt record fails the job. With ``packed``,
    the ids are returned as the bytes of little-endian unsigned 32-bit integers instead of an array.
    """
    uri_parts = _split_uri(Location(index_df.sparkSession, folder))

    def fetch_records(
        entries: pa.RecordBatch,
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        fs, root = _connect(uri_parts)
        spans = zip(
            *(entries[name].to_pylist() for name in ("file", "length", "offset"))
        )
        for file_id, file_spans in groupby(spans, itemgetter(0)):
            with fs.open_input_file(_record_file_path(root, file_id)) as source:
                yield from (
                    parse_payload(decode_record(source.read_at(*span[1:])))
                    for span in file_spans
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_by_size(
                offsets_from_sizes(batch["length"].to_numpy()), SLICE_SIZE
            ):
                doc_ids, sequences = zip(*fetch_records(batch[row_slice]))
                id_lists = to_list_array(
                    np.concatenate(sequences),
                    offsets_from_sizes([len(ids) for ids in sequences]),
                )
                tokens = pack_ids(id_lists) if packed else id_lists
                columns = [
                    pa.array(doc_ids, pa.int64()),
                    batch["start"][row_slice],
                    tokens,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "token_ids"])

    entries_df = index_df.select("file", "offset", "length", "start")
    token_ids_type = "binary" if packed else "array<int>"
    return entries_df.mapInArrow(
        read_partition, f"doc_id long, start long, token_ids {token_ids_type}"
    )


def parse_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    """Parse a record payload into its doc_id and token ids."""
    doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=_HEADER_SIZE)
    return doc_id if has_id else None, ids.astype(np.int32)


class _RecordWriter:
    """Appends tokenized documents to one record file and returns their index entries."""

    def __init__(self, stream: pa.NativeFile, tokenizer: Tokenizer, end_id: int):
        self._stream = stream
        self._encoder = WordwiseEncoder(tokenizer)
        max_id = max(end_id, *tokenizer.get_vocab().values())
        self._id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._end = np.array(end_id, self._id_type).tobytes()
        self._bytes = self._tokens = 0

    def write(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths, token_counts = [], []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), self._sequences(batch["text"])
        ):
            header = struct.pack(
                _HEADER_FORMAT, doc_id or 0, doc_id is not None, self._id_type.itemsize
            )
            lengths.append(
                self._stream.write(encode_record(header + ids.tobytes() + self._end))
            )
            token_counts.append(len(ids) + 1)
        offsets = self._bytes + offsets_from_sizes(lengths)
        starts = self._tokens + offsets_from_sizes(token_counts)
        self._bytes, self._tokens = offsets[-1], starts[-1]
        columns = [
            batch["file"],
            offsets[:-1],
            lengths,
            batch["doc_id"],
            starts[:-1],
            token_counts,
        ]
        return pa.record_batch(
            columns, ["file", "offset", "length", "doc_id", "start", "n_tokens"]
        )

    def _sequences(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in slice_batches([texts], _SLICE_BYTES):
            for id_lists in self._encoder.encode(chunk):
                ids = id_lists.flatten().to_numpy().astype(self._id_type)
                yield from np.split(ids, get_offsets(id_lists)[1:-1])


def _add_global_offsets(index_df: DataFrame) -> DataFrame:
    """Convert ``start`` from a per-file to a global token offset using a two-level prefix sum."""
    tokens = col("tokens")
    files_df = index_df.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    files_df = files_df.withColumn("group", floor(col("file") / _FILES_PER_GROUP))
    groups_df = files_df.groupBy("group").agg(F.sum(tokens).alias("tokens"))
    group_offset = F.sum(tokens).over(Window.orderBy("group")) - tokens
    offset_in_group = (
        F.sum(tokens).over(Window.partitionBy("group").orderBy("file")) - tokens
    )
    offsets_df = files_df.join(
        groups_df.select("group", group_offset.alias("earlier")), "group"
    ).select("file", (col("earlier") + offset_in_group).alias("earlier"))
    joined_df = index_df.join(materialize_lookup(offsets_df), "file")
    return joined_df.withColumn("start", col("start") + col("earlier")).drop("earlier")


def _split_uri(folder: Location) -> tuple[str, str]:
    """Split a location into its file system URI and its path, which may not be URI-safe."""
    scheme, _, path = folder.qualified().partition(":")
    host, _, path = (
        path[2:].partition("/") if path.startswith("//") else ("", "", path[1:])
    )
    return f"{'s3' if scheme == 's3a' else scheme}://{host}/", path


def _connect(uri_parts: tuple[str, str]) -> tuple[FileSystem, str]:
    fs, root = FileSystem.from_uri(uri_parts[0])
    return fs, f"{root.rstrip('/')}/{uri_parts[1]}"


def _record_file_path(folder: str, file_id: int) -> str:
    return f"{folder}/records/part-{file_id:07d}.rec"
