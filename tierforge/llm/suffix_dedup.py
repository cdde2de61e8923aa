"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus, using suffix arrays.

:mod:`tierforge.llm.windows` routes all copies of a string to the same shard, aligned on their anchor. Each shard
builds two suffix arrays: one for the suffixes starting at the anchors, and one over the reversed text for the bytes
preceding the anchors. Two windows are equal if and only if they fall in the same run of both arrays. Suffixes are
sorted with a mergesort that compares two suffixes in logarithmic time, by binary searching for their longest common
prefix (LCP) on polynomial prefix hashes. The result is verified against the raw bytes and recomputed with another
base after a hash collision, so collisions affect run time but not correctness.
"""

import random
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tierforge.llm.batches import lengths_to_offsets, run_boundaries
from tierforge.llm.frames import unpack_columns, to_utf8_bytes
from tierforge.llm.windows import WindowSearchConfig, merge_spans, with_repeats

_PRIME = 2**31 - 1
_SHARD_BYTES = 2**20
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_REMOVAL_RESULT_TYPE = pa.struct(
    [("removed", _SPANS_TYPE), ("kept_bytes", pa.binary()), ("kept_text", pa.string())]
)

_PASSAGE_WORD_THRESHOLD = 51
_PASSAGE_BYTE_THRESHOLD = 400
# The shortest possible passage consists of one-byte words separated by single spaces.
_MIN_PASSAGE_BYTES = 2 * _PASSAGE_WORD_THRESHOLD - 1

RunFilter = Callable[[bytes, int, int], bool]


def _modular_powers(base: int, n: int) -> np.ndarray:
    powers, n_computed = np.ones(n, np.int64), 1
    while n_computed < n:
        chunk = powers[n_computed : 2 * n_computed]
        np.multiply(powers[: len(chunk)], pow(base, n_computed, _PRIME), out=chunk)
        chunk %= _PRIME
        n_computed *= 2
    return powers


class HashedSuffixes:
    """Suffixes of ``data``, truncated to ``lengths``. Methods compare arrays of suffix indices element-wise."""

    def __init__(self, data: bytes, starts: np.ndarray, lengths: np.ndarray, base: int):
        self._data = data
        self._starts = starts
        self._lengths = lengths
        self._bytes = np.frombuffer(data + b"\0", np.uint8)
        sums = _modular_powers(base, len(data) + 1)
        self._scales = sums[starts]
        # The prefix sums may overflow, but their differences are exact for ranges under 16 MB.
        sums[1:] *= self._bytes[:-1]
        self._sums = np.cumsum(sums, out=sums)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the hash-based LCP length of each pair. It is never too low, and too high only on a collision."""
        a = self._starts[left]
        b = self._starts[right]
        scale_a = self._scales[left]
        scale_b = self._scales[right]
        prefix_a, prefix_b = self._sums[a], self._sums[b]
        limit = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros_like(limit)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            hash_a = (self._sums[a + candidate] - prefix_a) % _PRIME * scale_b
            hash_b = (self._sums[b + candidate] - prefix_b) % _PRIME * scale_a
            lcp = np.where((hash_a - hash_b) % _PRIME == 0, candidate, lcp)
        return lcp

    def _byte_after(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.where(
            offsets < self._lengths[suffixes],
            self._bytes[self._starts[suffixes] + offsets],
            np.int16(-1),
        )

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(left, right)
        return self._byte_after(left, lcp) < self._byte_after(right, lcp)

    def confirms(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair shares its first ``lcp`` bytes and is in sorted order."""
        pairs = zip(
            self._starts[left].tolist(), self._starts[right].tolist(), lcp.tolist()
        )
        in_order = np.all(self._byte_after(left, lcp) <= self._byte_after(right, lcp))
        return in_order and all(
            self._data[a : a + n] == self._data[b : b + n] for a, b, n in pairs
        )


def _mergesort(suffixes: HashedSuffixes, group_positions: np.ndarray) -> np.ndarray:
    """Sort all groups at once, bottom up. ``group_positions`` is each suffix's zero-based index within its group."""
    order, width = np.arange(len(group_positions)), 1
    while (right_slots := np.flatnonzero(group_positions & width)).size:
        # Binary search the left run for each right-run suffix's insertion point. Left-run suffixes then fill the gaps.
        run_offsets = group_positions[right_slots] & (width - 1)
        low = right_slots - run_offsets - width
        high = right_slots - run_offsets
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            is_less = suffixes.precedes(order[right_slots[active]], order[middle])
            high[active[is_less]], low[active[~is_less]] = (
                middle[is_less],
                middle[~is_less] + 1,
            )
        merged = np.full_like(order, -1)
        # A hash collision can leave insertion points out of order. The running maximum keeps the slots distinct.
        merged[np.maximum.accumulate(low) + run_offsets] = order[right_slots]
        merged[merged < 0] = np.delete(order, right_slots)
        order, width = merged, 2 * width
    return order


def sort_suffixes(
    data: bytes,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    bases: Iterator[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of each run of equal ``groups``. A group's first entry has an LCP of -1."""
    boundaries = run_boundaries(groups)
    group_positions = np.arange(len(groups)) - np.repeat(
        boundaries[:-1], np.diff(boundaries)
    )
    non_first = np.flatnonzero(group_positions)
    bases = bases or map(random.Random(0).randrange, repeat(256), repeat(_PRIME))
    while True:
        suffixes = HashedSuffixes(data, starts, lengths, next(bases))
        order = _mergesort(suffixes, group_positions)
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(
            order[non_first - 1], order[non_first]
        )
        if suffixes.confirms(order[non_first - 1], order[non_first], lcp[non_first]):
            return order, lcp


def _match_windows(shard: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the duplicate windows in a shard and of the first occurrence of each distinct window."""
    n = shard.num_rows
    leads = shard["lead"].to_numpy()
    sizes = shard["size"].to_numpy()
    n_copies = pc.list_value_length(shard["starts"]).to_numpy()
    data = b"".join(shard["text"].to_pylist())
    anchors = lengths_to_offsets(sizes)[:-1] + leads
    groups = np.unique(shard["route"].to_numpy(), return_inverse=True)[1]
    order, lcp = sort_suffixes(
        data + data[::-1],
        np.concatenate([anchors, 2 * len(data) - anchors]),
        np.concatenate([sizes - leads, leads]),
        np.concatenate([groups, n + groups]),
    )
    forward_ranks = np.argsort(order[:n])
    backward_ranks = np.argsort(order[n:])

    offsets = lengths_to_offsets(sizes - size + 1)
    is_duplicate, is_first = np.zeros((2, offsets[-1]), bool)
    for lead in range(leads.max() + 1):
        segments = np.flatnonzero((leads >= lead) & (sizes - leads >= size - lead))
        suffix_ids = np.cumsum(lcp[:n] < size - lead)[forward_ranks[segments]]
        prefix_ids = np.cumsum(lcp[n:] < lead)[backward_ranks[segments]]
        _, first_idx, inverse = np.unique(
            suffix_ids * (n + 1) + prefix_ids, return_index=True, return_inverse=True
        )
        windows = offsets[segments] + leads[segments] - lead
        is_duplicate[windows] = np.bincount(inverse, n_copies[segments])[inverse] > 1
        is_first[windows[first_idx]] = True
    return is_duplicate, is_first


def _remove_spans(
    texts: pa.Array, repeats: pa.Array, only: RunFilter | None
) -> pa.Array:
    def remove_from_text(
        text: bytes, starts: list[int], ends: list[int]
    ) -> tuple | None:
        runs = [run for run in zip(starts, ends) if only is None or only(text, *run)]
        if not runs:
            return None
        starts, ends = zip(*runs)
        kept_parts = [
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        ]
        return (
            runs,
            b"".join(kept_parts),
            "".join(part.decode(errors="ignore") for part in kept_parts),
        )

    rows = zip(texts, repeats)
    return pa.array(
        [
            (
                remove_from_text(text.as_py(), *merge_spans(spans))
                if spans.is_valid
                else None
            )
            for text, spans in rows
        ],
        _REMOVAL_RESULT_TYPE,
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    key: str = "doc_id",
    text: str = "text",
    lane_documents: int = 512,
    only: RunFilter | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs elsewhere, in the same or another document.

    All occurrences are removed, including overlapping ones, and matches never cross document boundaries. Adds
    ``removed``, the maximal duplicate runs as ``start`` and ``end`` byte offsets; ``kept_bytes``, the remaining bytes
    concatenated; and ``kept_text``, those bytes decoded, dropping any partially removed characters. The optional
    predicate ``only`` is called with a text's bytes and the start and end of each maximal run, and the run is removed
    only if it returns true.

    Null texts are treated as empty, and texts may be of any length. Duplicate rows count as separate occurrences. IDs
    may be null or non-unique. At most about ``lane_documents`` documents sharing a passage are compared in one group.
    """
    config = WindowSearchConfig(
        min_bytes,
        False,
        min_bytes - min_bytes // 4,
        lane_documents,
        _SHARD_BYTES,
        _match_windows,
    )
    original = to_utf8_bytes(F.col("row")[text])
    # Texts without duplicates stay in the JVM. Marking the UDF nondeterministic stops a later filter from rerunning it.
    remove_spans_udf = F.arrow_udf(
        lambda texts, spans: _remove_spans(texts, spans, only),
        from_arrow_type(_REMOVAL_RESULT_TYPE),
    ).asNondeterministic()
    removal_result = remove_spans_udf(
        F.when(F.col("repeats").isNotNull(), original), "repeats"
    )
    return unpack_columns(
        with_repeats(docs, key, text, config).withColumn("cut", removal_result),
        removed=F.coalesce("cut.removed", F.array()),
        kept_bytes=F.coalesce("cut.kept_bytes", original),
        kept_text=F.coalesce("cut.kept_text", original.cast("string")),
    )


def _is_passage(text: bytes, start: int, end: int) -> bool:
    """Return whether a run meets the byte or word threshold. Partial words at either end are not counted."""
    if end - start >= _PASSAGE_BYTE_THRESHOLD:
        return True
    run = text[start:end].decode(errors="ignore")
    before = text[max(start - 4, 0) : start].decode(errors="ignore")
    after = text[end : end + 4].decode(errors="ignore")
    boundary_chars = (run[:1], before[-1:]), (run[-1:], after[:1])
    n_partial_words = sum(
        outside.isalnum() and not inside.isspace() for inside, outside in boundary_chars
    )
    return len(run.split()) - n_partial_words >= _PASSAGE_WORD_THRESHOLD


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every run of duplicate text that has more than 50 words or at least 400 bytes.

    Adjacent or overlapping duplicates of at least 101 bytes are merged into one run, regardless of where their other
    copies occur. See :func:`remove_repeated_bytes` for the added columns and the handling of nulls and duplicate rows.
    """
    return remove_repeated_bytes(docs, _MIN_PASSAGE_BYTES, key, text, only=_is_passage)
