"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a text: each step emits the
current word, then advances or stays based on a random bit derived from the word and the step. Walks over two similar
texts resynchronize after an edit, so a small edit distance becomes a small Hamming distance. Sampling a few positions
of the embedding gives a locality-sensitive hash (LSH) that such texts are likely to share. Items and all item-sized
document windows are hashed with enough repetitions to meet the target recall, and every collision is verified by its
exact edit distance. Items too short to allow an edit use exact matching instead.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tierforge.llm.batches import (
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    chunk_texts,
)
from tierforge.llm.frames import stored, to_utf8_bytes
from tierforge.llm.grams import normalize_texts

_MAX_PASSAGE_WORDS = 63
_SAMPLED_POSITIONS = 4
_WALK_BATCH_SIZE = 2**13
_CALIBRATION_TRIALS = 1000
_MAX_REPETITIONS = 4096
_BIGRAM_HASH_BITS = 20
_PHRASE_HASH_BITS = 22
_FOREIGN, _PAST_THE_END = 0, 1
_LEAKS_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
# Thai, kana and Chinese are written without spaces, so each character is tokenized as one word.
_UNSPACED_SCRIPT_PATTERN = re.compile("[฀-๿぀-ヿ㐀-鿿]")


class LeakTolerance(NamedTuple):
    """Fuzzy matching thresholds for leak detection.

    A leak has at most ``edit_rate`` edits per word, and ``recall`` is the target detection rate at that limit.
    Items with fewer than ``min_words`` words must match exactly, since fuzzy matches would occur by chance.
    """

    edit_rate: float = 0.2
    recall: float = 0.98
    min_words: int = 8


def _split_words(code_points: np.ndarray) -> list[str]:
    text = code_points.tobytes().decode("utf-32-le")
    return (
        _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text)
        if code_points.max() >= 0x0E00
        else text
    ).split()


def least_edits(passage: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from a passage to any substring of a text (Myers' bit-vector algorithm)."""
    match_masks = {}
    for position, word in enumerate(passage):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(passage)) - 1
    last_bit = len(passage) - 1
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(passage)
    for word in text:
        match_mask = match_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


def compute_cgk_signatures(windows: np.ndarray, repetitions: int) -> np.ndarray:
    """Return one signature per window and repetition, by hashing a few sampled positions of its CGK embedding."""
    n_windows, size = windows.shape
    # The walk advances every other step on average, so it needs about twice as many steps as there are words.
    rng = np.random.default_rng(size)
    n_steps = 2 * size
    step_multipliers = rng.integers(
        2**32, size=(n_steps, repetitions, 1), dtype=np.uint32
    )
    sampled_steps = rng.random((n_steps, repetitions)).argsort(axis=0)[
        :_SAMPLED_POSITIONS
    ]
    hash_coeffs = rng.integers(2**64, size=(*sampled_steps.shape, 1), dtype=np.uint64)

    hashes = np.empty((repetitions, n_windows), np.uint64)
    for chunk in slice_by_weight(np.full(n_windows, repetitions), _WALK_BATCH_SIZE):
        padded = np.pad(
            windows[chunk], [(0, 0), (0, size)], constant_values=_PAST_THE_END
        )
        # Hash word ids to odd integers, so that their product with a random multiplier has an unbiased top bit.
        word_hashes = (2 * padded.ravel().astype(np.uint32) + 1) * np.uint32(0x9E3779B1)
        word_hashes ^= word_hashes >> 16 << 1
        positions = np.tile(np.arange(0, len(word_hashes), n_steps), (repetitions, 1))
        embedding = np.empty((n_steps, *positions.shape), np.uint32)
        for step_output, multiplier in zip(embedding, step_multipliers):
            positions += (
                word_hashes.take(positions, out=step_output, mode="clip") * multiplier
                >> 31
            )
        hashes[:, chunk] = (
            embedding[sampled_steps, np.arange(repetitions)] * hash_coeffs
        ).sum(axis=0)
    return hashes.T


def _apply_random_edits(
    passage: np.ndarray, n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a copy with random substitutions, insertions and deletions, padded or truncated to the original length."""
    words = passage.tolist()
    for position in sorted(
        rng.choice(len(words), n_edits, replace=False), reverse=True
    ):
        words[position : position + 1] = ([_FOREIGN], [words[position], _FOREIGN], [])[
            rng.integers(3)
        ]
    return (words + [_FOREIGN] * n_edits)[: len(passage)]


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent words."""
    return (words[..., :-1] * np.uint32(0x85EBCA6B) + words[..., 1:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - _BIGRAM_HASH_BITS)


def _phrases(windows: np.ndarray) -> np.ndarray:
    """Return one hash per window of words."""
    hashes = np.zeros(len(windows), np.uint32)
    for words in windows.T:
        hashes = (hashes + words) * np.uint32(0x9E3779B1)
    return hashes >> (32 - _PHRASE_HASH_BITS)


class BenchmarkIndex:
    """An in-memory LSH index over a bounded number of benchmark items.

    Long items are split into passages of near-equal length, and a match on any passage counts as a leak.
    """

    def __init__(
        self, item_ids: Sequence[int | None], texts: pa.Array, tolerance: LeakTolerance
    ):
        self._edit_rate = tolerance.edit_rate
        self._vocabulary = {}
        self._item_ids = {}
        passages_by_size = {}
        self._short_items = {}
        for item_id, code_points in zip(item_ids, normalize_texts(texts)):
            words = [
                self._vocabulary.setdefault(word, len(self._vocabulary) + 2)
                for word in _split_words(code_points)
            ]
            if len(words) >= tolerance.min_words:
                for passage in np.array_split(
                    np.array(words, np.uint32), -(-len(words) // _MAX_PASSAGE_WORDS)
                ):
                    passages_by_size.setdefault(len(passage), []).append(passage)
                    self._item_ids.setdefault(len(passage), []).append(item_id)
            elif words:
                self._short_items.setdefault(len(words), {}).setdefault(
                    tuple(words), []
                ).append(item_id)
        self._passages = {
            size: np.array(passages) for size, passages in passages_by_size.items()
        }
        self._phrases = {
            size: _phrases(np.array(list(items), np.uint32))
            for size, items in self._short_items.items()
        }

        self.repetitions = 32
        while self.measured_recall() < tolerance.recall:
            self.repetitions += self.repetitions // 4
            if self.repetitions > _MAX_REPETITIONS:
                raise ValueError(
                    f"No practical number of repetitions reaches {tolerance}."
                )
        self._tables = {}
        for size, passages in self._passages.items():
            hashes = compute_cgk_signatures(passages, self.repetitions).ravel()
            order = np.argsort(hashes)
            self._tables[size] = hashes[order], (order // self.repetitions).astype(
                np.int32
            )

    def _allowed_edits(self, size: int) -> int:
        return int(self._edit_rate * size + 1e-9)

    def measured_recall(self) -> float:
        """Return the fraction of simulated leaks, each with the maximum edits, that collide with their passage."""
        rng, detected = np.random.default_rng(0), []
        n_passages = sum(map(len, self._passages.values()))
        for size, passages in self._passages.items():
            originals = rng.choice(
                passages, -(-_CALIBRATION_TRIALS * len(passages) // n_passages)
            )
            edited = [
                _apply_random_edits(passage, self._allowed_edits(size), rng)
                for passage in originals
            ]
            original_sigs, edited_sigs = np.split(
                compute_cgk_signatures(
                    np.vstack([originals, edited]), self.repetitions
                ),
                2,
            )
            detected.extend((original_sigs == edited_sigs).any(axis=1))
        return float(np.mean(detected)) if detected else 1.0

    def _possible_windows(
        self, words: np.ndarray, size_masks_by_bigram: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield sizes and starts of candidate windows, skipping those sharing too few bigrams with same-size passages.

        An edit breaks at most two bigrams, so this prefilter avoids computing embeddings without reducing recall.
        """
        size_masks = size_masks_by_bigram.take(_hash_bigrams(words))
        hit_positions = np.flatnonzero(size_masks)
        size_masks = size_masks[hit_positions]
        for size in self._passages:
            min_shared = size - 1 - 2 * self._allowed_edits(size)
            shared_positions = hit_positions.compress(
                size_masks & np.uint64(1 << size) != 0
            )
            # Each run of ``min_shared`` shared bigrams fits in the windows that start from ``lower`` to ``upper``.
            lower = shared_positions[min_shared - 1 :] - (size - 2)
            upper = shared_positions[: len(lower)]
            lower[1:] = np.maximum(lower[1:], upper[:-1] + 1)
            starts = concat_ranges(
                lower[lower <= upper], (upper - lower + 1)[lower <= upper]
            )
            for chunk in slice_by_weight(np.full(len(starts), self.repetitions), 2**20):
                yield size, starts[chunk]

    def _collisions(
        self, words: np.ndarray, size: int, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (passage index, first start, last start) for each run of nearby windows that collide with a passage."""
        hashes, passage_indices = self._tables[size]
        probes = compute_cgk_signatures(
            words[starts[:, None] + np.arange(size)], self.repetitions
        ).ravel()
        bucket_starts = hashes.searchsorted(probes)
        hits = np.flatnonzero(hashes.take(bucket_starts, mode="clip") == probes)
        counts = hashes.searchsorted(probes[hits], "right") - bucket_starts[hits]
        candidates = (
            passage_indices[concat_ranges(bucket_starts[hits], counts)].astype(np.int64)
            << 32
        )
        candidates = np.unique(
            candidates | np.repeat(starts[hits // self.repetitions], counts)
        )
        bounds = (
            np.flatnonzero(np.diff(candidates, prepend=-(2**32), append=2**62) > size)
            if candidates.size
            else []
        )
        for first, end in pairwise(bounds):
            yield candidates[first] >> 32, candidates[first] & 0xFFFFFFFF, candidates[
                end - 1
            ] & 0xFFFFFFFF

    def _short_leaks(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int | None]]:
        """Yield (row, item id) for each exact match of a short item. ``offsets`` delimits the rows in ``words``."""
        for size, items in self._short_items.items():
            if size <= len(words):
                windows = np.lib.stride_tricks.sliding_window_view(words, size)
                starts = np.flatnonzero(
                    np.isin(_phrases(windows), self._phrases[size], kind="table")
                )
                for row, start in zip(
                    offsets.searchsorted(starts, "right") - 1, starts
                ):
                    yield from zip(
                        repeat(row), items.get(tuple(windows[start].tolist()), ())
                    )

    def leaks(self, texts: pa.Array) -> Iterator[dict[int | None, int]]:
        """Yield a dict per text, mapping each matched item id to the minimum edit distance among its passages."""
        size_masks_by_bigram = np.zeros(2**_BIGRAM_HASH_BITS, np.uint64)
        for size, passages in self._passages.items():
            size_masks_by_bigram[_hash_bigrams(passages)] |= np.uint64(1 << size)
        # Pad with out-of-vocabulary tokens so that no window, or the context used to verify it, spans two texts.
        padding = np.full(_MAX_PASSAGE_WORDS, _FOREIGN, np.uint32)
        for chunk in chunk_texts(texts, 2**21):
            encoded = (
                map(self._vocabulary.get, _split_words(codes), repeat(_FOREIGN))
                for codes in normalize_texts(pa.array(chunk))
            )
            rows = [
                np.concatenate(
                    [padding, np.fromiter(words, np.uint32), padding, padding]
                )
                for words in encoded
            ]
            words, offsets = np.concatenate(rows), lengths_to_offsets(
                [len(row) for row in rows]
            )
            matches = [{} for _ in rows]
            for row, item_id in self._short_leaks(words, offsets):
                matches[row][item_id] = 0
            for size, starts in self._possible_windows(words, size_masks_by_bigram):
                for passage_idx, first_start, last_start in self._collisions(
                    words, size, starts
                ):
                    row = offsets.searchsorted(first_start, "right") - 1
                    context = words[
                        max(first_start - size, offsets[row]) : min(
                            last_start + 2 * size, offsets[row + 1]
                        )
                    ]
                    edits = least_edits(
                        self._passages[size][passage_idx].tolist(), context.tolist()
                    )
                    if edits <= self._allowed_edits(size):
                        item_id = self._item_ids[size][passage_idx]
                        matches[row][item_id] = min(
                            edits, matches[row].get(item_id, edits)
                        )
            yield from matches


def _build_leaks_column(
    items: pa.Table, text_col: str, tolerance: LeakTolerance
) -> Column:
    items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
    index = BenchmarkIndex(
        items["item_id"].to_pylist(), items["text"].combine_chunks(), tolerance
    )

    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def detect_leaks(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(matches.items()) for matches in index.leaks(texts)], _LEAKS_TYPE
        )

    return detect_leaks(to_utf8_bytes(text_col))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: LeakTolerance = LeakTolerance(),
    text_col: str = "text",
    bytes_per_pass: int = 8 * 2**20,
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and ``edits`` of each benchmark item found in a text, sorted by id.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Matching ignores case and punctuation. The
    items are shipped to the executors, so documents are never shuffled. A benchmark larger than ``bytes_per_pass`` is
    split into parts, and the documents are scanned once per part.

    Null or empty documents and items never match. Duplicate items are reported once, even if their id is null.
    Duplicate documents each get their own result.
    """
    if not (0 <= tolerance.edit_rate <= 0.3 and tolerance.min_words >= 2):
        raise ValueError(
            "The edit rate must be from 0 to 0.3, and an edited item needs at least two words."
        )
    items = benchmark.select(
        F.col("item_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).distinct()
    n_passes = (
        1
        + (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0)
        // bytes_per_pass
    )
    for pass_idx in range(n_passes):
        pass_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_idx
        )
        leaks_col = _build_leaks_column(pass_items.toArrow(), text_col, tolerance)
        if pass_idx:
            docs = stored(docs)
            leaks_col = F.concat("leaks", leaks_col)
        docs = docs.withColumn("leaks", F.sort_array(leaks_col))
    return docs
