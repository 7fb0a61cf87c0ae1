"""Tokenize Arrow batches, caching the token ids of each distinct word."""

import os
from array import array
from collections.abc import Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from annuary.llm.arrays import (
    offsets_from_sizes,
    get_offsets,
    get_data_buffer,
    to_binary_array,
    to_list_array,
    chunk_by_size,
    segment_sums,
)

_MAX_REMEMBERED_BYTES = 24 << 20
_PIECES_PER_CALL = 128
_PIECES_PER_RESULT = 1 << 16

# Lookup tables for UTF-8 lead bytes of possible whitespace, and for punctuation that ends a word.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*,-./:;?'))

# Sample text that covers every type of pre-tokenization boundary.
_PROBE_TEXT = 'It is one of the  words, "well-known" (e.g. a/b): see example.com!\nNext.\n\n 12; é end'


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def validate_wordwise_encoding(tokenizer: Tokenizer) -> None:
    """Raise ``ValueError`` if word-by-word and whole-text encoding differ on the probe text."""
    expected_ids = (
        _without_post_processing(tokenizer)
        .encode(_PROBE_TEXT, add_special_tokens=False)
        .ids
    )
    (wordwise_ids,) = WordwiseEncoder(tokenizer).encode(pa.array([_PROBE_TEXT]))
    if wordwise_ids.to_pylist() != [expected_ids]:
        raise ValueError(
            "the tokenizer must treat words and punctuation apart, and add no prefix"
        )


class WordwiseEncoder:
    """Produces the same ids as the wrapped tokenizer, using a per-word cache for speed.

    Texts are split into pieces before a word's leading space and between a lowercase letter and
    punctuation. The tokenizer must never merge across these boundaries, which holds for those that
    pre-tokenize into words, numbers and punctuation. Pieces are cached up to a fixed size limit.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = _without_post_processing(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield each text's token ids, one chunk of texts at a time. Texts must not be null."""
        pieces, piece_offsets = _pre_tokenize(texts)
        cache_indices = self._learn(pieces)
        for row_slice in chunk_by_size(piece_offsets, _PIECES_PER_RESULT):
            offsets = piece_offsets[row_slice.start : row_slice.stop + 1]
            ids = self._ids.take(cache_indices[offsets[0] : offsets[-1]])
            yield to_list_array(ids.flatten(), get_offsets(ids)[offsets - offsets[0]])

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Tokenize and cache any uncached pieces, and return each piece's cache index."""
        if self._pieces.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        dict_encoded = pieces.dictionary_encode()
        # Build the hash table from this batch and probe it with the cache to keep the table small.
        matches = pc.index_in(self._pieces, value_set=dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_new = cache_indices < 0
        new_pieces = dict_encoded.dictionary.filter(is_new)
        cache_indices[is_new] = len(self._pieces) + np.arange(len(new_pieces))
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(new_pieces)])
        pa.default_memory_pool().release_unused()
        return cache_indices.take(dict_encoded.indices.to_numpy())

    def _tokenize(self, pieces: pa.Array) -> pa.ListArray:
        """Tokenize concatenated pieces to amortize call overhead, then split the ids by offset."""
        data = get_data_buffer(pieces)
        offsets = get_offsets(pieces)
        joins_previous = _is_leading_space(data, offsets[:-1]) & (np.diff(offsets) > 1)
        # Normalization can shift offsets in a non-Latin-1 piece, so such a piece ends its chunk.
        joins_previous[1:] &= ~segment_sums(data >= 0xC4, offsets)[:-1]
        joins_previous[::_PIECES_PER_CALL] = False
        chunk_offsets = np.flatnonzero(np.append(~joins_previous, True))
        ids = array("i")
        token_starts = array("q")
        token_counts = []
        for chunk in (
            to_binary_array(data, offsets[chunk_offsets]).view(pa.string()).to_pylist()
        ):
            encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
            ids.fromlist(encoding.ids)
            token_starts.extend(map(itemgetter(0), encoding.offsets))
            token_counts.append(len(encoding))
        char_offsets = offsets_from_sizes(pc.utf8_length(pieces).to_numpy())
        token_positions = (
            np.repeat(char_offsets[chunk_offsets[:-1]], token_counts) + token_starts
        )
        return to_list_array(
            np.array(ids, np.int32), np.searchsorted(token_positions, char_offsets)
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))


def _without_post_processing(tokenizer: Tokenizer) -> Tokenizer:
    """Return the tokenizer without truncation, padding or offset-shifting post-processing."""
    if tokenizer.post_processor or tokenizer.truncation or tokenizer.padding:
        tokenizer = Tokenizer.from_str(tokenizer.to_str())
        tokenizer.post_processor = None
        tokenizer.no_truncation()
        tokenizer.no_padding()
    return tokenizer


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pieces and return it with each text's offsets into it."""
    data = get_data_buffer(texts)
    text_offsets = get_offsets(texts)
    left, right = data[:-1], data[1:]
    spaces = np.flatnonzero(left <= ord(" "))
    word_ends = np.flatnonzero(
        (left >= ord("a")) & (left <= ord("z")) & (right - ord("!") < 31)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = _is_leading_space(data, spaces)
    # Trailing whitespace must not count as the leading space of the next text's first word.
    is_boundary[text_offsets - 1] = False
    is_boundary[word_ends + 1] = _IS_PUNCTUATION[right[word_ends]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


def _is_leading_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position holds a space or newline followed by non-whitespace."""
    byte_values = data[positions]
    is_space = (byte_values == ord(" ")) | (byte_values == ord("\n"))
    return is_space & ~_MAY_BE_SPACE[data.take(positions + 1, mode="clip")]
