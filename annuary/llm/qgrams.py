"""Approximate matching of passages from many items at once, using a q-gram filter.

By the q-gram lemma, a match of an m-character passage with k edits shares at least m - q + 1 - kq
of its q-grams, and its alignment stays within k + 1 adjacent diagonals. Q-gram hits against a whole
item are therefore grouped into half-overlapping diagonal bands and counted in a sliding window
along each band. Windows below the threshold cannot contain a match and are pruned. The lemma holds
for every q, so the remaining windows are filtered again with half-length grams, which removes most
false positives, and then verified by banded alignment.
See Rasmussen, Stoye and Myers, "Efficient q-Gram Filters" (2006).
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from annuary.llm.arrays import (
    SLICE_SIZE,
    offsets_from_sizes,
    concat_ranges,
    chunk_by_size,
)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREFILTER_BITS = 22
_WINDOWS_AT_ONCE = 1024
_BANDS_AT_ONCE = 4096


class Occurrences(NamedTuple):
    """Matches as parallel arrays. Spans are end-exclusive character offsets across all texts."""

    text: np.ndarray
    item: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edits: np.ndarray


class PassageIndex:
    """A q-gram index over items, each an array of at least q non-zero character codes.

    ``passages_of`` returns the start offsets and lengths (at least q) of an item's passages. Each
    item is indexed once, even if its passages overlap. By default, an item is a single passage.

    A match may have up to ``error_rate`` edits per character, capped so that at least one q-gram
    stays intact. Q-grams are compared by hash; a collision can only add a band to verify.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        error_rate: float,
        q: int,
        passages_of: Callable[[np.ndarray], tuple] = lambda item: ([0], [len(item)]),
    ):
        self._q, self._short_q = q, (q + 1) // 2
        self._codes = np.concatenate(items)
        item_bounds = offsets_from_sizes(list(map(len, items)))
        starts, lengths = zip(*map(passages_of, items))
        self._owners = np.repeat(np.arange(len(items)), list(map(len, starts)))
        starts = np.concatenate(starts) + item_bounds[self._owners]
        order = np.argsort(starts)
        self._starts = starts[order]
        self._lengths = np.concatenate(lengths)[order]
        self._begun_before = offsets_from_sizes(
            np.bincount(starts, minlength=len(self._codes))
        )

        self.budgets = np.minimum(
            (error_rate * self._lengths).astype(int), self._lengths // q - 1
        )
        self._longest, self._half_band = (
            int(self._lengths.max()),
            int(self.budgets.max()) + 1,
        )
        # Padding between texts, so that no window in a band spans two texts.
        self._gap = 2 * (self._longest + 2 * self._half_band)
        self._offset_bits = (len(self._codes) + self._longest).bit_length()
        _, self._least_needed = self._needed_grams(q)
        self._short_needed, self._least_short_needed = self._needed_grams(self._short_q)
        self._short_grams = self._short_grams_around(self._codes)

        offsets = concat_ranges(item_bounds[:-1], np.diff(item_bounds) - q + 1)
        hashes = _gram_hashes(self._codes, q)[offsets]
        order = np.argsort(hashes)
        self._offsets = offsets[order]
        self._grams = hashes[order]
        counts = np.bincount(
            hashes >> 32 - _PREFILTER_BITS, minlength=1 << _PREFILTER_BITS
        )
        self._sieve = counts > 0
        self._bucket_bounds = offsets_from_sizes(counts).astype(np.int32)

    def search(self, codes: np.ndarray, bounds: np.ndarray) -> Occurrences:
        """Return one match per (text, item) pair where the text contains a passage of the item.

        ``bounds`` delimits the texts. Each match spans all passages found and reports their
        minimum edit distance.
        """
        matches = np.zeros((5, 0), np.int64)
        for candidates in self._candidates(codes, bounds):
            for batch_start in range(0, candidates.shape[1], _BANDS_AT_ONCE):
                text, passage, band_starts = candidates[
                    :, batch_start : batch_start + _BANDS_AT_ONCE
                ]
                *span, edits = self._align(
                    codes, bounds[text], bounds[text + 1], passage, band_starts
                )
                aligned = np.stack([text, self._owners[passage], *span, edits])
                matches = _merge_occurrences(
                    np.hstack([matches, aligned[:, edits <= self.budgets[passage]]])
                )
        return Occurrences(*matches)

    def _needed_grams(self, q: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's q-gram threshold and the minimum threshold at each item offset."""
        counts = self._lengths - q + 1
        thresholds = counts - self.budgets * q
        min_thresholds = np.full(len(self._codes), self._longest)
        for shift in range(counts.max()):
            np.minimum.at(
                min_thresholds, self._starts + np.minimum(shift, counts - 1), thresholds
            )
        return thresholds, min_thresholds

    def _short_grams_around(self, codes: np.ndarray) -> np.ndarray:
        """Return sliding windows of short-gram hashes.

        Row ``position + gap`` starts one maximum passage length before ``position``.
        """
        hashes = (_gram_hashes(codes, self._short_q) >> 16).astype(np.uint16)
        padded = np.pad(hashes, self._gap + self._longest)
        return sliding_window_view(padded, 2 * (self._longest + self._half_band))

    def _candidates(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidates that pass both filters, with rows (text, passage, band start)."""
        padded_starts = bounds[:-1] + self._gap * np.arange(1, len(bounds))
        short_grams = self._short_grams_around(codes)
        buffer = []
        count = 0
        for hits in self._hits(codes, bounds):
            windows = np.hstack(
                [self._windows(*hits, shift) for shift in (0, self._half_band)]
            )
            for batch_start in range(0, windows.shape[1], _WINDOWS_AT_ONCE):
                positions, offsets, min_starts = windows[
                    :, batch_start : batch_start + _WINDOWS_AT_ONCE
                ]
                texts = (
                    np.searchsorted(padded_starts, positions + self._gap // 2, "right")
                    - 1
                )
                positions = positions - self._gap * (texts + 1)
                selected, passages = self._recount(
                    short_grams[positions + self._gap], offsets, min_starts
                )
                band_starts = (
                    positions[selected] - offsets[selected] + self._starts[passages]
                )
                buffer.append(np.stack([texts[selected], passages, band_starts]))
                count += len(selected)
                if count >= 4 * _BANDS_AT_ONCE:
                    yield np.hstack(buffer)
                    buffer, count = [], 0
        if buffer:
            yield np.hstack(buffer)

    def _hits(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each q-gram hit's diagonal and item offset, in chunks that overlap by a window."""
        hashes = _gram_hashes(codes, self._q)
        positions = np.flatnonzero(self._sieve.take(hashes >> 32 - _PREFILTER_BITS))
        hashes = hashes[positions]
        buckets = hashes >> 32 - _PREFILTER_BITS
        bucket_starts = self._bucket_bounds.take(buckets)
        sizes = self._bucket_bounds.take(buckets + 1) - bucket_starts
        counts_per_text = np.diff(np.searchsorted(positions, bounds))
        positions += np.repeat(self._gap * np.arange(1, len(bounds)), counts_per_text)
        for base_chunk in chunk_by_size(offsets_from_sizes(sizes), SLICE_SIZE // 8):
            chunk = slice(
                base_chunk.start,
                np.searchsorted(
                    positions, positions[base_chunk.stop - 1] + self._gap // 2
                ),
            )
            entries = concat_ranges(bucket_starts[chunk], sizes[chunk])
            is_shared = self._grams[entries] == np.repeat(hashes[chunk], sizes[chunk])
            offsets = self._offsets[entries[is_shared]]
            yield np.repeat(positions[chunk], sizes[chunk])[
                is_shared
            ] - offsets, offsets

    def _windows(
        self, diagonals: np.ndarray, offsets: np.ndarray, shift: int
    ) -> np.ndarray:
        """Find hits that start a window meeting the q-gram threshold, in every other band.

        The returned rows are the position on the band's lowest diagonal, the item offset, and the
        earliest start of a passage for which this is the first hit.
        """
        width = 2 * self._half_band
        max_span = self._longest - self._q
        keys = np.sort((diagonals + shift) // width << self._offset_bits | offsets)
        offsets = keys & (1 << self._offset_bits) - 1
        last_hits = np.arange(-1, len(keys) - 1) + self._least_needed[offsets]
        selected = np.flatnonzero(
            (keys.take(last_hits, mode="clip") - keys <= max_span)
            & (last_hits < len(keys))
        )
        lookback = np.where(
            selected > 0,
            np.minimum(keys[selected] - keys[selected - 1] - 1, max_span),
            max_span,
        )
        offsets = offsets[selected]
        positions = (keys[selected] >> self._offset_bits) * width - shift + offsets
        min_starts = np.maximum(offsets - lookback, 0)
        has_passages = self._begun_before[min_starts] < self._begun_before[offsets + 1]
        return np.stack([positions, offsets, min_starts])[:, has_passages]

    def _recount(
        self, text_grams: np.ndarray, offsets: np.ndarray, min_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (window, passage) pairs that meet the short-gram threshold within the band."""
        width = 2 * self._half_band
        # Flattening mixes adjacent rows only in their last columns, which no passage reaches.
        flat_item_grams = self._short_grams[offsets + self._gap].ravel()[:-width]
        flat_text_grams = text_grams.ravel()
        is_shared = np.zeros(text_grams.shape, bool)
        flat_mask = is_shared.ravel()[:-width]
        for diagonal in range(width):
            flat_mask |= flat_text_grams[diagonal : diagonal - width] == flat_item_grams
        totals = np.bitwise_count(np.packbits(is_shared, axis=1)).sum(
            axis=1, dtype=np.int32
        )
        selected = np.flatnonzero(totals >= self._least_short_needed[offsets])
        cumsums = is_shared[selected].cumsum(axis=1, dtype=np.int32)

        first_passages = self._begun_before[min_starts[selected]]
        sizes = self._begun_before[offsets[selected] + 1] - first_passages
        passages = concat_ranges(first_passages, sizes)
        base_offsets = (
            np.arange(len(selected)) * cumsums.shape[1]
            + self._longest
            - offsets[selected]
        )
        starts = np.repeat(base_offsets, sizes) + self._starts[passages]
        shared_counts = cumsums.take(
            starts + self._lengths[passages] - self._short_q
        ) - cumsums.take(starts - 1)
        meets_threshold = shared_counts >= self._short_needed[passages]
        return np.repeat(selected, sizes)[meets_threshold], passages[meets_threshold]

    def _align(
        self,
        codes: np.ndarray,
        text_starts: np.ndarray,
        text_ends: np.ndarray,
        passages: np.ndarray,
        band_starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and edit distance of each passage's best banded alignment.

        Each dynamic programming cell is encoded as ``edits * width + start_diagonal``.
        """
        width = 2 * self._half_band
        starts = self._starts[passages]
        lengths = self._lengths[passages]
        positions = band_starts + np.arange(lengths.max() + width)[:, None]
        in_bounds = (positions >= text_starts) & (positions < text_ends)
        window = np.where(in_bounds, codes.take(positions, mode="clip"), 0)
        edit_cost = np.min_scalar_type(width * (self._longest + width + 1)).type(width)
        costs = np.repeat(
            np.arange(width, dtype=edit_cost.dtype)[:, None], len(passages), axis=1
        )
        last_row = np.zeros(costs.shape, np.int64)
        for row in range(lengths.max()):
            passage_codes = self._codes.take(starts + row, mode="clip")
            prev_costs = costs
            costs = costs + edit_cost * (window[row : row + width] != passage_codes)
            costs[:-1] = np.minimum(costs[:-1], prev_costs[1:] + edit_cost)
            for step in (1 << power for power in range((width - 1).bit_length())):
                costs[step:] = np.minimum(
                    costs[step:], costs[:-step] + step * edit_cost
                )
            completed = np.flatnonzero(lengths == row + 1)
            last_row[:, completed] = costs[:, completed]
        edits, start_diagonal = np.divmod(last_row.min(axis=0), width)
        start = band_starts + start_diagonal
        end = band_starts + lengths + last_row.argmin(axis=0)
        return np.maximum(start, text_starts), np.minimum(end, text_ends), edits


def _merge_occurrences(matches: np.ndarray) -> np.ndarray:
    """Merge matches into one column per (text, item). Rows are the :class:`Occurrences` fields."""
    matches = matches[:, np.lexsort(matches[1::-1])]
    group_starts = np.flatnonzero(np.diff(matches[:2], prepend=-1).any(axis=0))
    minima = Occurrences(*np.minimum.reduceat(matches, group_starts, axis=1))
    return np.stack(
        minima._replace(
            end=np.maximum.reduceat(Occurrences(*matches).end, group_starts)
        )
    )


def _gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for shift in range(q):
        hashes += codes[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes
