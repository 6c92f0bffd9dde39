"""Anchors (minimizers) for co-partitioning identical byte windows without shuffling every window.

A window's anchor is the minimum hash over its substrings of a fixed, shorter length. Identical windows have the same
anchor and adjacent windows usually share one, so a text splits into a few *runs* of windows with a common anchor.
"""

from collections.abc import Iterable, Iterator

import numpy as np

# Runs are split at multiples of this many windows, which bounds their length even for a single repeated byte.
MAX_RUN_WINDOWS = 4096

_WINDOWS_PER_SLICE = 16 * MAX_RUN_WINDOWS
_HASH_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class AnchorFinder:
    """Finds runs of ``window_bytes``-long windows that share an ``anchor_bytes``-long anchor."""

    def __init__(self, window_bytes: int, anchor_bytes: int):
        self._window = window_bytes
        self._anchor = anchor_bytes
        max_batch_bytes = 2 * _WINDOWS_PER_SLICE + window_bytes
        self._weights = _powers(_HASH_BASE, max_batch_bytes + 1)[1:]
        self._unweights = _powers(pow(_HASH_BASE, -1, 1 << 64), max_batch_bytes)
        self._places = np.arange(max_batch_bytes, dtype=np.uint64)
        self._place_bits = np.uint64((1 << max_batch_bytes.bit_length()) - 1)

    def runs(self, texts: Iterable[memoryview]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of each run's text index, first window, window count, anchor, ``lead`` and ``places``.

        ``lead`` is the anchor's offset in the first window. ``places`` is the number of anchor occurrences, each
        attributed to exactly one run. A window can only be a duplicate if its anchor occurs twice in the corpus.
        """
        slices, batch_bytes = [], 0
        for text_index, text in enumerate(texts):
            for start in range(0, len(text) - self._window + 1, _WINDOWS_PER_SLICE):
                slices.append(
                    (
                        text_index,
                        start,
                        text[start : start + _WINDOWS_PER_SLICE + self._window - 1],
                    )
                )
                batch_bytes += len(slices[-1][2])
                if batch_bytes >= _WINDOWS_PER_SLICE // 2:
                    yield self._runs_of(slices)
                    slices, batch_bytes = [], 0
        if slices:
            yield self._runs_of(slices)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the polynomial rolling hash of every anchor-length substring using prefix sums."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._weights[: len(data)], out=prefix_sums[1:])
        return (
            prefix_sums[self._anchor :] - prefix_sums[: -self._anchor]
        ) * self._unweights[: len(prefix_sums) - self._anchor]

    def _runs_of(
        self, slices: list[tuple[int, int, memoryview]]
    ) -> tuple[np.ndarray, ...]:
        text_indices, first_windows, chunks = zip(*slices, strict=True)
        boundaries = np.cumsum([0, *map(len, chunks)])
        slice_starts = boundaries[:-1]
        slice_ends = boundaries[1:] - self._window + 1
        hashes = self._hashes(np.frombuffer(b"".join(chunks), np.uint8))
        packed_hashes = hashes & ~self._place_bits | self._places[: len(hashes)]
        minimizers = _sliding_minimum(packed_hashes, self._window - self._anchor + 1)

        splits = [
            pos
            for start, end in zip(slice_starts, slice_ends, strict=True)
            for pos in range(start, end, MAX_RUN_WINDOWS)
        ]
        is_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_start[splits] = True
        starts = np.flatnonzero(is_start)
        slice_indices = slice_starts.searchsorted(starts, "right") - 1
        in_bounds = starts < slice_ends[slice_indices]
        starts = starts[in_bounds]
        slice_indices = slice_indices[in_bounds]
        offsets = starts - slice_starts[slice_indices]
        anchors = hashes[minimizers[starts] & self._place_bits].view(np.int64)
        run_heads = np.flatnonzero(
            (offsets % MAX_RUN_WINDOWS == 0) | (np.diff(anchors, prepend=0) != 0)
        )
        occurrence_counts = np.add.reduceat(
            (offsets == 0) | (minimizers[starts] != minimizers[starts - 1]), run_heads
        )
        starts = starts[run_heads]
        slice_indices = slice_indices[run_heads]
        window_counts = (
            np.minimum(np.append(starts[1:], slice_ends[-1]), slice_ends[slice_indices])
            - starts
        )
        anchor_offsets = (minimizers[starts] & self._place_bits).view(np.int64) - starts
        first_windows = np.array(first_windows)[slice_indices] + offsets[run_heads]
        return (
            np.array(text_indices)[slice_indices],
            first_windows,
            window_counts,
            anchors[run_heads],
            anchor_offsets,
            occurrence_counts,
        )
