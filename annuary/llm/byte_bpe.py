"""Byte-level BPE encoding (with offsets) and decoding, based on a merge ranks file.

The tokenizers library merges characters, not bytes, so every byte is mapped to a printable
character. Decoding applies the inverse mapping.
"""

from base64 import b64decode
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from annuary.llm.arrays import (
    offsets_from_sizes,
    get_offsets,
    get_data_buffer,
    to_binary_array,
    to_list_array,
    slice_batches,
    pack_ids,
    segment_sums,
)
from annuary.llm.corpus import apply_arrow_udf, sanitized_text, with_struct_fields
from annuary.llm.tokenizing import WordwiseEncoder, validate_wordwise_encoding

# Contractions, words, numbers, punctuation and whitespace; no token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Visible Latin-1 characters map to themselves; other bytes map to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CHARACTER = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_SLICE_BYTES = 4 << 20


def load_ranks(path: str | Path) -> Tokenizer:
    """Build a BPE tokenizer from a ``.tiktoken`` file with a base64 token and its rank per line."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {
        b64decode(token).decode("latin-1").translate(_BYTE_TO_CHARACTER): int(rank)
        for token, rank in entries
    }
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(ranks, key=ranks.get)
        for split_index in range(1, len(token))
        if token[:split_index] in ranks and token[split_index:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the arrays ``token_ids``, ``token_starts`` and ``token_ends``, without special tokens.

    Offsets are in code points and end-exclusive. Tokens that share a character all span it.
    Each row is encoded independently and without truncation; null or empty text has no tokens.
    Existing columns with these names are replaced, and all others are preserved.
    """
    return _encode(docs, tokenizer, and_decode=False)


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the columns of both :func:`encode_documents` and :func:`decode_documents`.

    Both steps share one Python worker per task, which greatly reduces executor memory use. Also
    adds ``packed_ids``, the ids serialized as little-endian unsigned 32-bit integers.
    """
    return _with_decoded_text(_encode(docs, tokenizer, and_decode=True))


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into the columns ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    If a sequence starts or ends mid-character, the bytes are still exact and the text contains
    U+FFFD. A null or unknown id decodes to U+FFFD, and a null sequence is treated as empty.
    Existing columns with the two output names are replaced, and all others are preserved.
    """
    vocabulary = _Vocabulary(tokenizer)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, slice_batches(batches))

    ids = coalesce(col("token_ids").cast("array<int>"), array())
    decoded = apply_arrow_udf(decode, "binary", ids)
    return _with_decoded_text(
        encoded_df.drop("decoded_bytes").withColumn("decoded_bytes", decoded)
    )


def _encode(docs: DataFrame, tokenizer: Tokenizer, *, and_decode: bool) -> DataFrame:
    validate_wordwise_encoding(tokenizer)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    vocabulary = _Vocabulary(tokenizer)
    fields = dict.fromkeys(["token_ids", "token_starts", "token_ends"], "array<int>")
    if and_decode:
        fields |= dict.fromkeys(["packed_ids", "decoded_bytes"], "binary")

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordwiseEncoder(Tokenizer.from_str(broadcast_tokenizer.value))
        for texts in slice_batches(batches, _SLICE_BYTES):
            for ids in encoder.encode(texts):
                columns = [ids, *vocabulary.offsets(ids)]
                if and_decode:
                    columns += [pack_ids(ids), vocabulary.decode(ids)]
                yield pa.StructArray.from_arrays(columns, list(fields))

    return_type = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return with_struct_fields(
        docs, apply_arrow_udf(encode, return_type, sanitized_text())
    )


def _with_decoded_text(df: DataFrame) -> DataFrame:
    text = make_valid_utf8(col("decoded_bytes").cast("string"))
    return df.drop("decoded_text").withColumn("decoded_text", text)


class _Vocabulary:
    """Lookup table from token id to bytes, with a final fallback entry for unknown ids."""

    def __init__(self, tokenizer: Tokenizer):
        token_to_id = tokenizer.get_vocab()
        token_bytes = [_REPLACEMENT_BYTES] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            token_bytes[token_id] = token.translate(_CHARACTER_TO_BYTE).encode(
                "latin-1"
            )
        self._spellings = pa.array(token_bytes)
        byte_offsets = get_offsets(self._spellings)
        is_char_start = get_data_buffer(self._spellings) & 0xC0 != 0x80
        self._characters_begun = segment_sums(is_char_start, byte_offsets, np.int32)
        self._continues_character = ~is_char_start[byte_offsets[:-1]]

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        ids = sequences.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(np.minimum(ids.view(np.uint32), unknown_id))
        return to_binary_array(
            get_data_buffer(tokens), get_offsets(tokens)[get_offsets(sequences)]
        )

    def offsets(self, sequences: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Compute each token's start and end character offsets by counting UTF-8 leading bytes."""
        ids = sequences.flatten().to_numpy()
        offsets = get_offsets(sequences)
        char_counts = self._characters_begun.take(ids)
        char_pos = offsets_from_sizes(char_counts)
        ends = (
            char_pos[1:] - np.repeat(char_pos[offsets[:-1]], np.diff(offsets))
        ).astype(np.int32)
        starts = ends - char_counts - self._continues_character.take(ids)
        return to_list_array(starts, offsets), to_list_array(ends, offsets)
