"""A compressed FM-index over the words of one shard, vectorized to run thousands of searches at once."""

import numpy as np

from tierforge.llm.batches import lengths_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """An integer sequence stored as one packed bit vector per bit position, partitioned zeros-first at each level.

    Methods take ``bounds``, a two-row array holding the start and end of one range per column.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(max(1, int(values.max()).bit_length()))):
            is_set = (values & (1 << bit)) != 0
            bit_vector = np.packbits(
                np.pad(is_set, (0, 64 - len(is_set) % 64)), bitorder="little"
            ).view("<u8")
            block_ranks = lengths_to_offsets(np.bitwise_count(bit_vector))
            self._levels.append(
                (bit, bit_vector, block_ranks, len(values) - block_ranks[-1])
            )
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    @staticmethod
    def _rank(
        bit_vector: np.ndarray, block_ranks: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        block = positions >> 6
        return block_ranks.take(block) + np.bitwise_count(
            bit_vector.take(block) & _LOW_BIT_MASKS.take(positions & 63)
        )

    def follow(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Map each range's occurrences of its value to bounds in the bottom level, where equal values are adjacent."""
        for bit, bit_vector, block_ranks, n_zeros in self._levels:
            rank1 = self._rank(bit_vector, block_ranks, bounds)
            bounds = np.where(
                (values & (1 << bit)) != 0, n_zeros + rank1, bounds - rank1
            )
        return bounds

    def smallest(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty range."""
        min_values = np.zeros(bounds.shape[1], np.int64)
        for _, bit_vector, block_ranks, n_zeros in self._levels:
            rank1 = self._rank(bit_vector, block_ranks, bounds)
            rank0 = bounds - rank1
            all_ones = rank0[0] == rank0[1]
            min_values = 2 * min_values + all_ones
            bounds = np.where(all_ones, n_zeros + rank1, rank0)
        return min_values


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Terminators rank by position, so comparisons never cross texts."""
    n = len(symbols)
    terminators = np.flatnonzero(symbols == 0)
    ranks = symbols.astype(np.int64) + len(terminators)
    ranks[terminators] = np.arange(len(terminators))
    suffix_array, prefix_length = np.argsort(ranks), 1
    while True:
        rank_pairs = (ranks << 32 | np.roll(ranks, -prefix_length))[suffix_array]
        sort_order = np.argsort(rank_pairs, kind="stable")
        suffix_array = suffix_array[sort_order]
        rank_pairs = rank_pairs[sort_order]
        ranks[suffix_array] = lengths_to_offsets(rank_pairs[1:] != rank_pairs[:-1])
        if ranks[suffix_array[-1]] == n - 1:
            return suffix_array
        prefix_length *= 2


class FMIndex:
    """An FM-index over 0-terminated texts of positive ``symbols``. ``doc_ids`` gives the document at each position.

    The texts and their suffix array are not retained. Only the Burrows-Wheeler transform and the document id of
    each suffix are stored, as wavelet trees.
    """

    def __init__(self, symbols: np.ndarray, doc_ids: np.ndarray):
        suffix_array = _build_suffix_array(symbols)
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._owners = WaveletTree(doc_ids[suffix_array])
        first_rows = lengths_to_offsets(np.bincount(symbols))[:-1]
        self._shifts = first_rows - self._preceding.follow(
            np.arange(len(first_rows)), np.zeros_like(first_rows)
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        query_doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``symbols[start:end]`` that occurs in an earlier document.

        A document is earlier if its id is less than the query's entry in ``query_doc_ids``.
        """
        lengths = np.zeros(len(ends), np.int64)
        match_length = 0
        active = np.flatnonzero(starts < ends)
        bounds = np.repeat([[0], [self._size]], len(active), axis=1)
        while active.size:
            match_length += 1
            prev_symbols = symbols[ends[active] - match_length]
            n_occurrences = bounds[1] - bounds[0]
            bounds = (
                self._preceding.follow(prev_symbols, bounds)
                + self._shifts[prev_symbols]
            )
            has_match = bounds[0] < bounds[1]
            # The earliest document can only change when the range narrows, so only those ranges are rechecked.
            narrowed = np.flatnonzero(
                has_match & (bounds[1] - bounds[0] < n_occurrences)
            )
            has_match[narrowed] = (
                self._owners.smallest(bounds.take(narrowed, axis=1))
                < query_doc_ids[active[narrowed]]
            )
            lengths[active[has_match]] = match_length
            can_extend = has_match & (ends[active] - match_length > starts[active])
            active = active[can_extend]
            bounds = bounds.compress(can_extend, axis=1)
        return lengths
