"""Build the suffix and longest common prefix (LCP) arrays of a shard by external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009), with the priority queues of Bingmann, Fischer and
Osipov (2013) in place of the buckets. A leftmost S-type (LMS) position, or valley, is one where the
symbols have just decreased and will next increase. Given the sorted LMS suffixes, an upward sweep
induces the order of the L-type suffixes, and a downward sweep that of the S-type suffixes. The LMS
suffixes are sorted by naming the LMS substrings and recursing on the reduced text of those names.

Arrays of more than `memory_items` entries are never held in memory. They are memory-mapped and
processed block by block.
"""

from collections.abc import Callable, Iterator

import numpy as np

from tillwatch.llm.support import arrays, spill

MEMORY_ITEMS = 2**20
MAX_SYMBOLS = 2**31 - 1

# A queue key packs the suffix's first symbol and a seed flag, which together identify its bucket,
# followed by its successor's rank.
_SYMBOL_SHIFT = 32
_SEED_FLAG = 1 << 31
_RANK_MASK = _SEED_FLAG - 1
_INT64_MAX = np.iinfo(np.int64).max
_FEWEST_PER_RUN, _MOST_PER_RUN = 32, 2**13


def block_slices(length: int, block_size: int) -> Iterator[slice]:
    """Yield slices of at most `block_size` that cover `length` items."""
    return (
        slice(start, min(start + block_size, length))
        for start in range(0, length, block_size)
    )


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the LCP of each pair of distinct suffixes by direct comparison. Intended for short prefixes."""
    lcp = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    depth = 0
    while len(active):
        active = active[text[left[active] + depth] == text[right[active] + depth]]
        lcp[active] = depth = depth + 1
    return lcp


def _expand_symbol_runs(
    block: np.ndarray, repeats: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add the suffixes formed by prepending up to `repeats` copies of each suffix's first symbol.

    These stay in the same bucket, ordered by repeat count, so they can bypass the queue.
    Also returns each one's source index and whether it is the longest extension of that source.
    """
    parents = arrays.parent_indices(repeats + 1)
    offsets = arrays.concat_ranges(0, repeats + 1)
    order = np.argsort(block[0, parents] & ~_RANK_MASK | offsets, kind="stable")
    parents, offsets = parents[order], offsets[order]
    expanded = block.take(parents, axis=1)
    expanded[1] -= offsets
    parent_lcp = np.minimum.reduceat(np.append(block[2], 0), parents + 1)[:-1]
    expanded[2, 1:] = np.where(
        offsets[1:] == 0,
        expanded[2, 1:],
        offsets[1:] + parent_lcp * (offsets[1:] == offsets[:-1]),
    )
    return expanded, parents, offsets == repeats[parents]


class _LcpTracker:
    """Tracks the LCP of each induced suffix with the previous one induced for the same symbol.

    This is one more than the minimum LCP in the range between their two successors.
    """

    def __init__(self, alphabet_size: int, memory_items: int):
        self._after_last = spill.zeros(memory_items, alphabet_size)
        # Monotonic stack: only ranks whose value is below all later ones can still be a range minimum.
        self._ranks = self._values = np.empty(0, np.int64)

    def advance(
        self, rank: int, lcp: np.ndarray, successors: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the induced LCPs for a block starting at `rank`, whose `successors` induce the sorted `symbols`."""
        padded = np.append(lcp, MAX_SYMBOLS).astype(np.int32)
        min_lcp = np.empty(len(successors), np.int64)
        is_first = arrays.is_run_start(symbols)
        min_lcp[1:] = np.minimum.reduceat(padded, successors + 1)[:-1]
        prev_min = np.append(self._values, MAX_SYMBOLS)[
            self._ranks.searchsorted(self._after_last[symbols[is_first]])
        ]
        min_lcp[is_first] = np.minimum(
            prev_min, np.minimum.accumulate(lcp)[successors[is_first]]
        )
        self._after_last[symbols] = rank + successors + 1

        tail_min = np.minimum.accumulate(padded[::-1])[::-1]
        new_minima = np.flatnonzero(lcp < tail_min[1:])
        n_retained = self._values.searchsorted(tail_min[0])
        self._ranks = np.concatenate((self._ranks[:n_retained], rank + new_minima))
        self._values = np.concatenate((self._values[:n_retained], lcp[new_minima]))
        return min_lcp + 1


class _RecursionLevel:
    """One level of the SA-IS recursion. All symbols are below `alphabet_size`, and only the last one is 0."""

    def __init__(self, text: np.ndarray, alphabet_size: int, memory_items: int):
        self.text = text
        self.symbols = alphabet_size
        self.memory_items = memory_items
        # For each position, the number of identical symbols immediately before it.
        self._repeats = self._zeros(len(text))
        run_start = 0
        for block in self._blocks(len(text) - 1):
            positions = np.arange(block.start, block.stop) + 1
            run_starts = np.maximum.accumulate(
                np.where(text[1:][block] != text[block], positions, run_start)
            )
            self._repeats[1:][block], run_start = positions - run_starts, run_starts[-1]

    def _zeros(self, length: int) -> np.ndarray:
        return spill.zeros(self.memory_items, length)

    def _blocks(self, length: int) -> Iterator[slice]:
        return block_slices(length, self.memory_items)

    def _symbols_at(self, positions: np.ndarray, downward: bool) -> np.ndarray:
        symbols = self.text[positions].astype(np.int64)
        return self.symbols - 1 - symbols if downward else symbols

    def _valleys(self) -> np.ndarray:
        lms = self._zeros(len(self.text) // 2 + 1)
        count = 0
        run_starts = np.empty(0, np.int64)
        for block in self._blocks(len(self.text) - 1):
            positions = (
                np.flatnonzero(self.text[1:][block] != self.text[block])
                + block.start
                + 1
            )
            run_starts = np.concatenate((run_starts[-1:], positions))
            is_descent = self.text[run_starts] < self.text[run_starts - 1]
            positions = run_starts[:-1][is_descent[:-1] & ~is_descent[1:]]
            lms[count : count + len(positions)] = positions
            count += len(positions)
        lms[count] = len(self.text) - 1
        return lms[: count + 1]

    def _queue(
        self, seeds: np.ndarray, seed_lcp: np.ndarray, downward: bool
    ) -> spill.DiskQueue:
        run = spill.zeros(self.memory_items, 3, len(seeds), dtype=np.int64)
        for block in self._blocks(len(seeds)):
            symbols = self._symbols_at(seeds[block], downward)
            run[0, block] = (
                symbols << _SYMBOL_SHIFT
                | _SEED_FLAG
                | np.arange(block.start, block.stop)
            )
            run[1, block], run[2, block] = seeds[block], seed_lcp[block]
        return spill.DiskQueue(self.memory_items, run)

    def _look_ahead(
        self, block: np.ndarray, last_key: int, has_more: bool, downward: bool
    ) -> tuple[np.ndarray, ...]:
        """Inspect the predecessors of the leading suffixes in `block` whose order is final.

        For each suffix, returns the number of repeats of its first symbol to expand at once, the
        symbol preceding them, and whether this sweep induces the suffix starting at that symbol.
        """
        buckets = block[0] // _SEED_FLAG
        is_truncated = (buckets == buckets[-1]) & has_more
        is_expandable = (
            (buckets % 2 == 0) & (buckets != last_key // _SEED_FLAG) & ~is_truncated
        )
        repeats = self._repeats[block[1]] * is_expandable
        repeats *= repeats.sum() <= self.memory_items
        symbols = self._symbols_at(block[1] - repeats - 1, downward)
        induces = (2 * symbols >= buckets) & (block[1] > repeats)
        # A bucket is not final if it must wait for a suffix that the block itself induces.
        is_final = buckets < np.minimum.accumulate(
            np.where(induces, np.maximum(2 * symbols, buckets + 1), _INT64_MAX)
        )
        size = np.count_nonzero(is_final & ~is_truncated) or len(buckets)
        return repeats[:size], symbols[:size], induces[:size]

    def _sweep(
        self, seeds: np.ndarray, seed_lcp: np.ndarray, downward: bool
    ) -> Iterator[np.ndarray]:
        """Yield blocks of (key, position, LCP with the previous suffix) for `seeds` and all suffixes they induce."""
        queue = self._queue(seeds, seed_lcp, downward)
        tracker = _LcpTracker(self.symbols, self.memory_items)
        rank = 0
        per_run = 1
        previous = np.full((3, 1), -1)
        while queue:
            popped = queue.pop(per_run)
            repeats, symbols, induces = self._look_ahead(
                popped, previous[0, 0], bool(queue), downward
            )
            block = popped[:, : len(symbols)]
            deferred = popped[:, len(symbols) :]
            per_run = min(
                _MOST_PER_RUN, _FEWEST_PER_RUN + 2 * per_run * block.size // popped.size
            )
            if deferred.size:
                queue.push(deferred)
            if repeats.any():
                block, parents, is_longest = _expand_symbol_runs(block, repeats)
                symbols = symbols[parents]
                induces = induces[parents] & is_longest

            keys = np.sort(symbols[induces] << _SYMBOL_SHIFT | induces.nonzero()[0])
            successors = keys & _RANK_MASK
            self._mend_seams(previous, block)
            lcp = tracker.advance(rank, block[2], successors, symbols[successors])
            if len(successors):
                queue.push(np.array((keys + rank, block[1, successors] - 1, lcp)))
            rank = rank + block.shape[1]
            previous = block[:, -1:]
            yield block

    def _mend_seams(self, previous: np.ndarray, block: np.ndarray) -> None:
        """Fix the LCPs at bucket boundaries, where the first symbol changes or seeds follow induced suffixes."""
        preceding = np.concatenate((previous[:2], block[:2, :-1]), axis=1)
        bucket_diff = (preceding[0] ^ block[0]) // _SEED_FLAG
        block[2] *= bucket_diff == 0
        boundaries = np.flatnonzero(bucket_diff == 1)
        block[2, boundaries] = _common_prefix_lengths(
            self.text, preceding[1, boundaries], block[1, boundaries]
        )

    def _induce(
        self, sorted_lms: np.ndarray, lms_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Induce the full suffix and LCP arrays from the sorted LMS suffixes and their LCPs."""
        length = len(self.text)
        l_suffixes = self._zeros(length)
        l_lcp = self._zeros(length + 1)
        count = 0
        for block in self._sweep(sorted_lms, lms_lcp, downward=False):
            l_entries = block[1:].compress(
                (block[0] & _SEED_FLAG == 0) | (block[1] == length - 1), axis=1
            )
            dest = slice(count, count := count + l_entries.shape[1])
            l_suffixes[dest], l_lcp[dest] = l_entries
        order = self._zeros(length)
        lcp = self._zeros(length + 1)
        offset = 0
        for block in self._sweep(
            l_suffixes[:count][::-1], l_lcp[count:0:-1], downward=True
        ):
            dest = slice(offset, offset := offset + block.shape[1])
            order[dest], lcp[dest] = block[1:]
        return order[::-1], lcp[:0:-1]

    def _in_key_order(
        self, items: np.ndarray, key_fn: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[tuple]:
        """Sort `items` with an external merge sort, yielding blocks of (key, item, previous key)."""
        queue = spill.DiskQueue(self.memory_items, np.empty((2, 0), np.int64))
        last_key = -1
        for block in self._blocks(len(items)):
            run = np.array((key_fn(items[block]), items[block]), np.int64)
            queue.push(run.take(run[0].argsort(), axis=1))
        while queue:
            keys, sorted_items = queue.pop(self.memory_items)
            yield keys, sorted_items, np.append(last_key, keys[:-1])
            last_key = keys[-1]

    def _numbers(self, count: int) -> np.ndarray:
        indices = self._zeros(count)
        for block in self._blocks(count):
            indices[block] = np.arange(block.start, block.stop)
        return indices

    def _rank_stretches(self, lms: np.ndarray) -> np.ndarray:
        """Rank each LMS substring by the number of smaller ones, comparing a few symbols at a time.

        If one substring ends where another continues, the first ends in an S-type position and sorts last.
        """
        ranks = self._zeros(len(lms))
        tied = self._numbers(len(lms))
        bits = self.symbols.bit_length()
        depth, width = 0, 63 // bits

        def build_sort_keys(indices: np.ndarray) -> np.ndarray:
            keys = ranks[indices].astype(np.int64)
            starts = lms[indices]
            ends = lms.take(indices + 1, mode="clip")
            for step in range(depth, depth + width):
                symbols = self.text.take(starts + step, mode="clip")
                keys = keys << bits | np.where(
                    starts + step <= ends, symbols, self.symbols
                )
            return keys

        while len(tied):
            offset = n_tied = old_start = new_start = 0
            for keys, indices, prev_keys in self._in_key_order(tied, build_sort_keys):
                positions, old_ranks = (
                    np.arange(offset, offset := offset + len(keys)),
                    keys >> width * bits,
                )
                old_starts = np.maximum.accumulate(
                    np.where(
                        old_ranks != prev_keys >> width * bits, positions, old_start
                    )
                )
                new_starts = np.maximum.accumulate(
                    np.where(keys != prev_keys, positions, new_start)
                )
                ranks[indices] = old_ranks + new_starts - old_starts
                old_start = old_starts[-1]
                new_start = new_starts[-1]
                may_tie = (keys == prev_keys) | np.append(
                    keys[1:] == keys[:-1], offset < len(tied)
                )
                indices = indices[may_tie & (keys % (1 << bits) != self.symbols)]
                tied[n_tied : (n_tied := n_tied + len(indices))] = indices
            tied, depth, width = tied[:n_tied], depth + width, _SYMBOL_SHIFT // bits
        return ranks

    def _name_stretches(self, lms: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the LMS substrings' sort order, their lexicographic names, and the number of distinct names."""
        ranks = self._rank_stretches(lms)
        order = self._zeros(len(lms))
        names = self._zeros(len(lms))
        offset = name_count = 0
        for keys, indices, prev_keys in self._in_key_order(
            self._numbers(len(lms)), ranks.take
        ):
            dense_ranks = name_count + np.cumsum(keys != prev_keys)
            order[offset : offset + len(keys)], names[indices] = (
                indices,
                dense_ranks - 1,
            )
            offset = offset + len(keys)
            name_count = int(dense_ranks[-1])
        return order, names, name_count

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix and LCP arrays. An LCP in the reduced text counts whole LMS substrings at this level."""
        lms = self._valleys()
        order, names, name_count = self._name_stretches(lms)
        reduced_lcp = self._zeros(len(lms))
        if name_count < len(lms):
            order, reduced_lcp = _RecursionLevel(
                names, name_count, self.memory_items
            ).sort()
        sorted_lms = self._zeros(len(lms))
        lcp = self._zeros(len(lms))
        sorted_lms[0] = lms[-1]
        for block in self._blocks(len(lms) - 1):
            previous = order[block]
            current = order[1:][block]
            n_shared = reduced_lcp[1:][block]
            extra_lcp = _common_prefix_lengths(
                self.text, lms[previous + n_shared], lms[current + n_shared]
            )
            sorted_lms[1:][block], lcp[1:][block] = (
                lms[current],
                lms[current + n_shared] - lms[current] + extra_lcp,
            )
        return self._induce(sorted_lms, lcp)


def suffix_array(
    data: np.ndarray, memory_items: int = MEMORY_ITEMS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `data` and the LCP of each suffix with the previous one.

    `data` must hold bytes, or other integers from 0 up to about its length.
    """
    if len(data) >= MAX_SYMBOLS:
        raise ValueError(f"A shard must have fewer than {MAX_SYMBOLS:,} symbols")
    text = spill.zeros(memory_items, len(data) + 1)
    for block in block_slices(len(data), memory_items):
        text[block] = data[block].astype(np.int32) + 1
    order, lcp = _RecursionLevel(text, int(text.max()) + 1, memory_items).sort()
    return order[1:], lcp[1:]
