"""Build and search the suffix array of one shard of training text. Token ids start at 1, and 0 is the stop token."""

from collections.abc import Callable

import numpy as np

from touchline.llm.batches import run_start_mask

STOP_TOKEN = 0


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the text's suffixes in sorted order. The text must end with a stop token.

    Suffixes are compared up to their first stop token. Each pass doubles the compared prefix length of tied suffixes.
    """
    size = len(text)
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    keys = np.where(text == STOP_TOKEN, order - size, text)
    prefix_length = 1
    while len(tied):
        by_key = np.argsort(keys)
        order[tied] = suffixes = order[tied][by_key]
        is_run_start = run_start_mask(keys[by_key])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order


class SuffixIndex:
    """Suffix array index for matching the suffixes of a ``query`` against a text. A *slot* is a suffix array position.

    Slots that share a prefix form a contiguous range. Binary search extends the match by an n-gram, narrowing the range
    to slots whose remaining suffix falls in that n-gram's range. Ranges are precomputed for all query n-grams of length
    1, 2, 4, ..., so a match of any length takes one search per bit of that length.
    """

    def __init__(self, text: np.ndarray, query: np.ndarray):
        self.text = text
        self.order = build_suffix_array(text)
        self.slot_of = np.empty_like(self.order)
        self.slot_of[self.order] = np.arange(len(text))
        # Append a sentinel that never occurs in the text, so no match extends past the end of the query.
        query = np.append(query, -1)
        low, high = (
            np.searchsorted(text[self.order], query, side).astype(np.int32)
            for side in ("left", "right")
        )
        self.ranges = []
        while (low < high).any():
            self.ranges.append((low, high))
            depth = np.full(len(query), 2 ** (len(self.ranges) - 1))
            low, high = self._continued(
                low, high, depth, np.arange(len(query)), self.ranges[-1]
            )

    def search(
        self, starts: np.ndarray, max_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the length (up to ``max_length``) and slot range of each query suffix's longest matching prefix."""
        depth = np.zeros_like(starts)
        low = np.zeros_like(starts)
        high = np.full(len(starts), len(self.order))
        for level in reversed(range(min(len(self.ranges), max_length.bit_length()))):
            new_low, new_high = self._continued(
                low, high, depth, starts, self.ranges[level]
            )
            extends = (new_low < new_high) & (depth + 2**level <= max_length)
            low[extends], high[extends], depth[extends] = (
                new_low[extends],
                new_high[extends],
                depth[extends] + 2**level,
            )
        return depth, low, high

    def longest_matches(
        self, starts: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each slot's longest match length over the given query suffixes, and the earliest start achieving it.

        ``slots`` must list, in order, every slot that shares a prefix of some fixed length with one of the suffixes.
        Lengths come from the nearest query suffix on either side, capped by the minimum LCP between it and the slot.
        """
        depth, low, high = self.search(starts, len(self.text))
        low = np.searchsorted(slots, low)
        last = np.searchsorted(slots, high - 1)
        indices = np.arange(len(slots))
        min_lcp = _build_range_min_query(self._common_prefixes(slots, int(depth.max())))
        by_low = np.lexsort([depth, low])
        by_last = np.lexsort([-depth, last])
        left = by_low.take(
            np.searchsorted(low[by_low], indices, "right") - 1, mode="clip"
        )
        right = by_last.take(np.searchsorted(last[by_last], indices), mode="clip")

        def get_lcp(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            return min_lcp(np.minimum(i, j) + 1, np.maximum(i, j) + 1)

        lengths = np.maximum(
            np.minimum(depth[left], get_lcp(low[left], indices)),
            np.minimum(depth[right], get_lcp(last[right], indices)),
        )
        # All equally long matches fall in the range of slots that share a prefix of that length with this slot.
        range_starts = _vectorized_binary_search(
            0 * indices, indices, lambda i, mid: get_lcp(mid, i) >= lengths[i]
        )
        range_stops = _vectorized_binary_search(
            indices,
            0 * indices + len(indices),
            lambda i, mid: get_lcp(mid, i) < lengths[i],
        )
        keys = (low * len(self.text) + depth)[by_low]
        tie_bounds = np.searchsorted(
            keys,
            [range_starts * len(self.text) + lengths, range_stops * len(self.text)],
        )
        return lengths, _build_range_min_query(starts[by_low])(*tie_bounds)

    def _continued(
        self,
        low: np.ndarray,
        high: np.ndarray,
        depth: np.ndarray,
        starts: np.ndarray,
        ngram_ranges: tuple,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow the ranges matching ``depth`` tokens from ``starts`` to the slots that also match the next n-gram."""

        def find_lower_bound(targets: np.ndarray) -> np.ndarray:
            return _vectorized_binary_search(
                low,
                high,
                lambda i, mid: self.slot_of[self.order[mid] + depth[i]] >= targets[i],
            )

        next_low, next_high = (
            bounds.take(starts + depth, mode="clip") for bounds in ngram_ranges
        )
        high = np.where(next_low < next_high, high, low)
        return find_lower_bound(next_low), find_lower_bound(next_high)

    def _common_prefixes(self, slots: np.ndarray, max_length: int) -> np.ndarray:
        """Return each slot's longest common prefix (LCP) length with the previous slot, up to ``max_length`` (Kasai, 2001)."""
        text_order = np.argsort(self.order[slots])
        positions = self.order[slots[text_order]]
        predecessors = self.order[slots[text_order] - 1]
        text = memoryview(self.text)
        lengths = []
        match_end = 0
        for position, predecessor in zip(positions.tolist(), predecessors.tolist()):
            # Resume from the previous match end: a later suffix matches its predecessor at least that far.
            match_end = max(match_end, position)
            while (
                match_end - position < max_length
                and text[match_end]
                == text[match_end - position + predecessor]
                != STOP_TOKEN
            ):
                match_end += 1
            lengths.append(match_end - position)
        return np.array(lengths)[np.argsort(text_order)]


def _vectorized_binary_search(
    low: np.ndarray, high: np.ndarray, predicate: Callable
) -> np.ndarray:
    """Return the first index in each range where the monotonic predicate is true, or the range's end if there is none."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = low[active] + (high[active] - low[active]) // 2
        found = predicate(active, mid)
        high[active[found]], low[active[~found]] = mid[found], mid[~found] + 1
        active = active[low[active] < high[active]]
    return low


def _build_range_min_query(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a sparse table and return a range minimum query function. Empty ranges return the int32 maximum."""
    table = np.full(
        (len(values).bit_length(), len(values) + 1), np.iinfo(np.int32).max, np.int32
    )
    table[0, :-1] = values
    for level, (row, next_row) in enumerate(zip(table, table[1:])):
        np.minimum(row[: -(2**level)], row[2**level :], out=next_row[: -(2**level)])

    def query_min(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        level = np.frexp(np.maximum(stops - starts, 1))[1] - 1
        return np.where(
            starts < stops,
            np.minimum(table[level, starts], table[level, stops - 2**level]),
            table[0, -1],
        )

    return query_min
