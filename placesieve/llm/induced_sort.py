"""Suffix array and longest common prefix (LCP) array construction for texts that may not fit in memory.

Implements external-memory induced sorting (Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in
External Memory", 2013). An *LMS* (leftmost S-type) position starts a run of one symbol that is smaller than the
symbols on both sides. Given the order of the LMS suffixes, one ascending and one descending pass sort all other
suffixes: popping a suffix from a priority queue pushes the suffix that starts one position earlier. The LMS suffixes
are sorted by recursing on a reduced text, at most half as long, in which each LMS substring is replaced by its rank.

Each suffix is represented by a tuple holding its LCP with the previous tuple and a window of preceding symbols, so
the text is only reread for LMS substrings longer than that window. Tuples are processed in blocks. Memory use is
bounded for any input size; the sort is efficient as long as the text has fewer blocks than a block has rows.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from placesieve.llm.spill import (
    BucketQueue,
    SpillArea,
    BlockSequence,
    rechunk_blocks,
    gather_rows,
    stable_argsort,
)

# Tuple fields. COMMON is the LCP, _RUN the length of the leading run and _STEPS the distance to the next LMS position.
POSITION, COMMON, _SYMBOL, _PREVIOUS, _RUN, _STEPS, _ORIGIN, _CONTEXT = range(8)
_WINDOW_SIZE = 9
_TUPLE_WIDTH = _CONTEXT + _WINDOW_SIZE
_WINDOW_DTYPE = np.dtype((np.void, 4 * _WINDOW_SIZE))

# _ORIGIN values: how a tuple entered its bucket. Tuples with the same symbol sort in this order.
_QUEUED, _IN_RANGE, _SEED = range(3)

_INT32_MAX = np.iinfo(np.int32).max

Blocks = Iterable[np.ndarray]


class PagedText:
    """A text of fewer than 2**31 positive symbols plus a zero sentinel, stored in pages that support windowed reads."""

    def __init__(self, area: SpillArea, symbols: Blocks):
        self.area = area
        self.length = 1
        padded = chain(
            [np.zeros(_WINDOW_SIZE, np.int32)],
            self._counted(symbols),
            [np.zeros(1 + _WINDOW_SIZE, np.int32)],
        )
        self.pages = BlockSequence(
            area, rechunk_blocks(padded, area.block_rows, overlap=_WINDOW_SIZE)
        )

    def _counted(self, symbols: Blocks) -> Iterator[np.ndarray]:
        for block in symbols:
            self.length += len(block)
            if self.length + 2 * _WINDOW_SIZE > _INT32_MAX:
                raise OverflowError(
                    "a text to be sorted must have fewer than 2**31 symbols"
                )
            yield block

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Return the window of symbols that ends just before each position."""
        windows = np.empty(len(positions), _WINDOW_DTYPE)
        page_ids, offsets = np.divmod(positions, self.area.block_rows)
        for page_id in np.flatnonzero(np.bincount(page_ids)):
            page = self.pages[page_id]
            indices = np.flatnonzero(page_ids == page_id)
            sliding_windows = np.ndarray(
                len(page) - _WINDOW_SIZE + 1, _WINDOW_DTYPE, page, strides=page.strides
            )
            windows.put(indices, sliding_windows[offsets[indices]])
        return windows.view(np.int32).reshape(-1, _WINDOW_SIZE)

    def after(self, positions: np.ndarray) -> np.ndarray:
        """Return the window of symbols that starts at each position."""
        return self.before(positions + _WINDOW_SIZE)

    def valleys(self) -> Iterator[np.ndarray]:
        """Yield the position and run length of every LMS suffix in text order, ending with the sentinel."""
        run_starts = np.array([-_WINDOW_SIZE])
        symbols = np.array([0])
        for page_id, page in enumerate(self.pages):
            boundaries = np.flatnonzero(
                np.diff(page[: self.area.block_rows], prepend=symbols[-1])
            )
            run_starts = np.append(
                run_starts[-2:],
                page_id * self.area.block_rows - _WINDOW_SIZE + boundaries,
            )
            symbols = np.append(symbols[-2:], page[boundaries])
            lms_idx = 1 + np.flatnonzero(
                (symbols[1:-1] < symbols[:-2]) & (symbols[1:-1] < symbols[2:])
            )
            yield np.column_stack(
                [run_starts[lms_idx], run_starts[lms_idx + 1] - run_starts[lms_idx]]
            )
        yield np.array([[self.length - 1, 1]])


def _build_lms_tuples(text: PagedText, lms_blocks: Blocks) -> Iterator[np.ndarray]:
    """Yield a tuple for each LMS suffix. Until they are sorted, those with the same first symbol have an LCP of 1."""
    for block in lms_blocks:
        rows = np.zeros((len(block), _TUPLE_WIDTH), np.int32)
        rows[:, POSITION], rows[:, _RUN], rows[:, COMMON] = block[:, 0], block[:, 1], 1
        rows[:, _CONTEXT:] = text.before(block[:, 0])
        rows[:, _SYMBOL], rows[:, _PREVIOUS] = (
            text.after(block[:, 0])[:, 0],
            rows[:, -1],
        )
        yield rows


def _query_range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` over each inclusive range ``[first, last]``, using a sparse table."""
    levels = np.frexp(last - first + 1)[1].astype(np.intp) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + first),
        table.take(row_offsets + last + 1 - (1 << levels)),
    )


def _argsort_with_successors(keys: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Argsort by ``keys``, breaking ties by the rank of each row's successor using prefix doubling.

    Tied rows that are their own successor keep their input order.
    """
    order = np.argsort(keys, kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    unresolved = np.flatnonzero(successors[order] != order)
    keys = keys[order[unresolved]]
    while len(unresolved):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[order[unresolved]] = np.maximum.accumulate(
            np.where(is_group_start, unresolved, 0)
        )
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = order[unresolved]
        keys = ranks[tied] * len(order) + ranks[successors[tied]]
        key_order = np.argsort(keys)
        order[unresolved], keys, successors = (
            tied[key_order],
            keys[key_order],
            successors[successors],
        )
    return order


class _InductionPass:
    """One induced sorting pass: ascending if ``sign`` is 1, or descending, on negated symbols, if it is -1.

    The queue is bucketed by symbol range. Each of the ``splitters`` has its own FIFO bucket of unbounded size. The
    buckets between splitters hold at most one block of tuples.
    """

    def __init__(self, text: PagedText, splitters: np.ndarray, sign: int):
        self._text, self._sign = text, sign
        self._ends = np.append(
            np.union1d(sign * splitters, sign * splitters + 1), _INT32_MAX
        ).astype(np.int32)
        self._queue = BucketQueue(text.area)
        self._least_since_push = np.full(len(self._ends), -1, np.int32)

    def run(self, seeds: Blocks) -> Iterator[np.ndarray]:
        """Yield the seeds and all tuples induced from them, in sorted order."""
        seed_queue = BucketQueue(self._text.area)
        for rows in seeds:
            rows[:, _ORIGIN] = _SEED
            rows[:, _SYMBOL] *= self._sign
            rows[:, _PREVIOUS] *= self._sign
            seed_queue.push(self._ends.searchsorted(rows[:, _SYMBOL], "right"), rows)
        for bucket, end in enumerate(self._ends):
            blocks = chain(self._queue.pop(bucket), seed_queue.pop(bucket))
            is_single_symbol = bucket > 0 and self._ends[bucket - 1] == end - 1
            for rows in (
                self._stream(blocks)
                if is_single_symbol
                else self._order_range(list(blocks), end)
            ):
                self._push_longer(
                    rows,
                    self._induces(rows)
                    & (is_single_symbol | (rows[:, _PREVIOUS] >= end)),
                )
                yield rows

    @staticmethod
    def _induces(rows: np.ndarray) -> np.ndarray:
        return (
            rows[:, _PREVIOUS] >= rows[:, _SYMBOL] + (rows[:, _ORIGIN] == _SEED)
        ) & (rows[:, POSITION] > 0)

    def _longer(self, rows: np.ndarray, indices: np.ndarray, origin: int) -> np.ndarray:
        """Return tuples for the suffixes that start one position before those in ``rows[indices]``."""
        rows = rows.take(indices, 0)
        rows[:, _RUN] = (rows[:, _PREVIOUS] == rows[:, _SYMBOL]) * rows[:, _RUN] + 1
        rows[:, _SYMBOL], rows[:, _ORIGIN] = rows[:, _PREVIOUS], origin
        rows[:, POSITION] -= 1
        rows[:, _STEPS] += 1
        consumed = rows[:, _STEPS] % _WINDOW_SIZE
        if len(refill_idx := np.flatnonzero(consumed == 0)):
            rows[refill_idx, _CONTEXT:] = self._text.before(rows[refill_idx, POSITION])
        rows[:, _PREVIOUS] = self._sign * rows.take(
            np.arange(_TUPLE_WIDTH - 1, rows.size, _TUPLE_WIDTH) - consumed
        )
        return rows

    def _push_longer(self, rows: np.ndarray, is_inducing: np.ndarray) -> None:
        """Enqueue induced suffixes. The LCP of adjacent ones is 1 plus the minimum LCP between their source rows."""
        indices = np.flatnonzero(is_inducing)
        buckets = self._ends.searchsorted(rows[:, _PREVIOUS][indices], "right")
        order = stable_argsort(buckets)
        indices, buckets = indices[order], buckets[order]
        heads = np.flatnonzero(np.diff(buckets, prepend=-1))
        lcp = np.append(rows[:, COMMON], np.int32(_INT32_MAX))
        starts = np.roll(indices, 1) + 1
        tail_starts = np.roll(starts[heads], -1)
        starts[heads] = 0
        min_lcp = _query_range_minima(
            lcp,
            np.append(starts, tail_starts),
            np.append(indices, np.full_like(heads, len(rows))),
        )
        min_lcp[heads] = np.minimum(
            min_lcp[heads], self._least_since_push[buckets[heads]]
        )
        np.minimum(self._least_since_push, lcp.min(), out=self._least_since_push)
        self._least_since_push[buckets[heads]] = min_lcp[len(indices) :]
        induced = self._longer(rows, indices, _QUEUED)
        induced[:, COMMON] = min_lcp[: len(indices)] + 1
        self._queue.push(buckets, induced)

    @staticmethod
    def _stream(blocks: Blocks) -> Iterator[np.ndarray]:
        """Yield the tuples of a single-symbol bucket.

        At the boundary between induced tuples and seeds, one suffix is L-type and the other S-type, so their LCP is
        the shorter of their run lengths.
        """
        prev_row = None
        for rows in blocks:
            if prev_row is None:
                rows[0, COMMON] = 0
            elif prev_row[_ORIGIN] != rows[0, _ORIGIN]:
                rows[0, COMMON] = min(prev_row[_RUN], rows[0, _RUN])
            prev_row = rows[-1].copy()
            yield rows

    def _order_range(self, blocks: list[np.ndarray], end: int) -> Iterator[np.ndarray]:
        """Yield the tuples of a multi-symbol bucket, including those induced within it, as one sorted block."""
        if not blocks:
            return
        layers = [np.concatenate(blocks)]
        layer_successors = [np.arange(len(layers[0]))]
        offset = 0
        while len(
            indices := np.flatnonzero(
                self._induces(layers[-1]) & (layers[-1][:, _PREVIOUS] < end)
            )
        ):
            layer_successors.append(offset + indices)
            offset += len(layers[-1])
            layers.append(self._longer(layers[-1], indices, _IN_RANGE))
        rows = np.concatenate(layers)
        successors = np.concatenate(layer_successors)
        keys = rows[:, _SYMBOL].astype(np.int64) << 2 | rows[:, _ORIGIN]
        order = _argsort_with_successors(keys, successors)

        left = order[:-1].copy()
        right = order[1:].copy()
        lcp = np.zeros(len(order) - 1, np.int32)
        num_inputs = len(layers[0])
        active = np.flatnonzero(left >= num_inputs)
        while len(
            active := active[
                (keys[left[active]] == keys[right[active]])
                & (left[active] >= num_inputs)
            ]
        ):
            left[active], right[active] = (
                successors[left[active]],
                successors[right[active]],
            )
            lcp[active] += 1
        key_xor = keys[left] ^ keys[right]
        same_key = np.flatnonzero(key_xor == 0)
        mixed_origin = np.flatnonzero((key_xor > 0) & (key_xor < 4))
        lcp[same_key] += _query_range_minima(
            layers[0][:, COMMON], left[same_key] + 1, right[same_key]
        )
        lcp[mixed_origin] += np.minimum(
            rows[left[mixed_origin], _RUN], rows[right[mixed_origin], _RUN]
        )
        rows = rows.take(order, 0)
        rows[:, COMMON] = np.append(0, lcp)
        yield rows


def _reverse_tuples(area: SpillArea, blocks: Blocks) -> Iterator[np.ndarray]:
    """Yield the tuples in reverse order, shifting each LCP so that it refers to the new predecessor."""
    carry = 0
    for rows in BlockSequence(area, blocks).unwind():
        rows = rows[::-1].copy()
        lcp = np.append(carry, rows[:, COMMON])
        rows[:, COMMON], carry = lcp[:-1], lcp[-1]
        yield rows


def _induce_from_lms(
    text: PagedText, splitters: np.ndarray, lms_tuples: Blocks
) -> Iterator[np.ndarray]:
    """Induce all tuples except the sentinel's, in descending order, from the LMS tuples in ascending order."""
    l_type = (
        rows.compress(rows[:, _ORIGIN] != _SEED, 0)
        for rows in _InductionPass(text, splitters, 1).run(lms_tuples)
    )
    return _InductionPass(text, splitters, -1).run(_reverse_tuples(text.area, l_type))


def _build_reduced_text(
    text: PagedText, splitters: np.ndarray, lms_blocks: BlockSequence
) -> tuple[PagedText, np.ndarray]:
    """Replace each LMS substring with its rank, and return the reduced text and its splitters."""
    block_rows = text.area.block_rows
    position_queue = BucketQueue(text.area)
    samples = []
    min_lcp = prev_length = num_ranks = num_seen = 0
    for rows in _induce_from_lms(text, splitters, _build_lms_tuples(text, lms_blocks)):
        lms_idx = np.flatnonzero(
            (rows[:, _ORIGIN] != _SEED) & (rows[:, _PREVIOUS] < rows[:, _SYMBOL])
        )
        lcp = np.minimum.reduceat(
            np.concatenate([[min_lcp], rows[:, COMMON], [_INT32_MAX]]),
            np.append(0, lms_idx + 2),
        )
        lengths = np.append(prev_length, rows[lms_idx, _STEPS])
        desc_ranks = np.cumsum(
            np.append(num_ranks, (np.diff(lengths) != 0) | (lcp[:-1] <= lengths[1:]))
        )
        positions = rows[lms_idx, POSITION]
        position_queue.push(
            positions // (2 * block_rows), np.column_stack([positions, desc_ranks[1:]])
        )
        samples += desc_ranks[1 + -num_seen % block_rows :: block_rows].tolist()
        min_lcp, prev_length, num_ranks, num_seen = (
            lcp[-1],
            lengths[-1],
            desc_ranks[-1],
            num_seen + len(lms_idx),
        )
    reduced_symbols = (
        num_ranks + 1 - rows[np.argsort(rows[:, 0]), 1]
        for rows in position_queue.pop_all()
    )
    return PagedText(text.area, reduced_symbols), num_ranks + 1 - np.array(
        samples[1:], np.int64
    )


def _compute_pairwise_lcp(
    text: PagedText, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of suffixes, where a suffix is given as its position and first window of symbols."""
    lcp = np.zeros(len(left), np.int32)
    active = np.flatnonzero(left[:, 0] != right[:, 0])
    mismatches = (left != right).take(active, 0)[:, 1:]
    while len(active):
        first_mismatch = mismatches.argmax(1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lcp[active] += np.where(has_mismatch, first_mismatch, _WINDOW_SIZE)
        active = active[~has_mismatch]
        mismatches = text.after(left[active, 0] + lcp[active]) != text.after(
            right[active, 0] + lcp[active]
        )
    return lcp


def _expand_lms_order(
    text: PagedText, lms_blocks: BlockSequence, order: BlockSequence
) -> Iterator[np.ndarray]:
    """Yield the LMS tuples in the reduced text's suffix ``order``, with LCPs converted to original text symbols."""

    def iter_mismatch_indices() -> Iterator[np.ndarray]:
        prev_idx = np.zeros(1, np.int32)
        for block in order:
            lms_idx, reduced_lcp = block.T
            yield np.append(
                lms_idx + reduced_lcp, np.append(prev_idx, lms_idx[:-1]) + reduced_lcp
            )
            prev_idx = lms_idx[-1:]

    tuples = gather_rows(
        text.area,
        _build_lms_tuples(text, lms_blocks),
        (block[:, POSITION] for block in order),
    )
    prefixes = (
        np.column_stack([block[:, 0], text.after(block[:, 0])]) for block in lms_blocks
    )
    for rows, mismatches in zip(
        tuples, gather_rows(text.area, prefixes, iter_mismatch_indices()), strict=True
    ):
        current, previous = np.split(mismatches, 2)
        rows[:, COMMON] = (
            current[:, 0]
            - rows[:, POSITION]
            + _compute_pairwise_lcp(text, current, previous)
        )
        yield rows


def _sort_recursively(text: PagedText, splitters: np.ndarray) -> Iterator[np.ndarray]:
    area = text.area
    if text.length > 1:
        lms_blocks = BlockSequence(
            area, rechunk_blocks(text.valleys(), area.block_rows)
        )
        order = BlockSequence(
            area,
            rechunk_blocks(
                _sort_recursively(*_build_reduced_text(text, splitters, lms_blocks)),
                area.block_rows,
            ),
        )
        for rows in _induce_from_lms(
            text,
            splitters,
            _reverse_tuples(area, _expand_lms_order(text, lms_blocks, order)),
        ):
            yield rows[:, : COMMON + 1].copy()
        lms_blocks.release()
        order.release()
    text.pages.release()
    yield np.array([[text.length - 1, 0]], np.int32)


def sort_suffixes(
    area: SpillArea, symbols: Blocks, alphabet_size: int
) -> Iterator[np.ndarray]:
    """Yield blocks of (``POSITION``, ``COMMON``) rows for all suffixes in descending order, ending with the empty one.

    ``COMMON`` is the LCP with the previous suffix. Symbols must be between 1 and ``alphabet_size``.
    """
    text = PagedText(area, symbols)
    counts = sum(
        np.bincount(page[: area.block_rows], minlength=alphabet_size + 1)
        for page in text.pages
    )
    return _sort_recursively(
        text, np.flatnonzero(np.diff(np.cumsum(counts) // area.block_rows, prepend=0))
    )
