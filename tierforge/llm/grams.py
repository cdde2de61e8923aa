"""Text normalization, character n-gram hashing, and distributed per-class n-gram counting."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierforge.llm.batches import lengths_to_offsets, chunk_texts

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_BATCH = 2**16
_BUCKETS_PER_ROW = 2**12


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else _SPACE
    )


def normalize_texts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each UTF-8 text as lowercase code points, with one space around every run of letters, marks and digits."""
    for chunk in chunk_texts(texts, 2**18):
        padded = [f" {text.decode(errors='replace')} " for text in chunk]
        offsets = lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        lookup_table = np.bincount(code_points).astype(np.uint32)
        distinct_codes = np.flatnonzero(lookup_table)
        lookup_table[distinct_codes] = [
            _normalize_code_point(code) for code in distinct_codes.tolist()
        ]
        code_points = lookup_table.take(code_points)
        keep_mask = code_points != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1]] = True
        for start, end in pairwise(offsets.tolist()):
            yield code_points[start:end][keep_mask[start:end]]


def saturate_counts(counts: np.ndarray) -> np.ndarray:
    """Apply sublinear scaling to a text's n-gram counts: 1 for one occurrence, growing logarithmically up to 3."""
    return np.minimum(np.log2(1 + counts), 3)


class NgramHasher(NamedTuple):
    """Hashes character n-grams of length ``shortest`` to ``longest`` into ``2 ** bits`` buckets.

    An n-gram may begin or end with a space but never spans two words.
    """

    shortest: int
    longest: int
    bits: int

    def runs(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the bucket indices of all n-grams in a normalized text, in batches of bounded size."""
        for start in range(0, len(code_points), _CHARS_PER_BATCH):
            chunk = code_points[start : start + _CHARS_PER_BATCH + self.longest - 1]
            hashes = chunk * _HASH_MULTIPLIER
            is_valid = np.arange(len(chunk)) < _CHARS_PER_BATCH
            hashes_by_length = [hashes[is_valid]]
            for offset in range(1, self.longest):
                hashes = (hashes[:-1] ^ chunk[offset:]) * _HASH_MULTIPLIER
                hashes_by_length.append(hashes[is_valid[:-1]])
                is_valid = is_valid[:-1] & (chunk[offset:] != _SPACE)
            yield (
                np.concatenate(hashes_by_length[self.shortest - 1 :])
                >> (32 - self.bits)
            ).astype(np.intp)


def count_ngrams(
    examples: DataFrame, n_classes: int, hasher: NgramHasher, damp: bool
) -> np.ndarray:
    """Count hashed n-grams per class over rows with an integer ``label`` and a binary ``text``.

    If ``damp`` is set, each text's counts are scaled with :func:`saturate_counts`. Each task counts into dense arrays,
    which are split into blocks and summed across the cluster. The result has one row per class and one column per
    bucket, regardless of the number of examples.
    """
    schema = "label int, stretch int, counts binary"
    block_size = min(_BUCKETS_PER_ROW, 2**hasher.bits)

    def to_record_batch(label: int, blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        key_columns = pa.repeat(np.int32(label), len(blocks)), pa.array(
            list(blocks), pa.int32()
        )
        counts = pa.array(
            [counts.astype(np.float32).tobytes() for counts in blocks.values()],
            pa.binary(),
        )
        return pa.record_batch([*key_columns, counts], ["label", "stretch", "counts"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = defaultdict(lambda: np.zeros(2**hasher.bits))
        for batch in batches:
            for label, code_points in zip(
                batch["label"].to_pylist(), normalize_texts(batch["text"])
            ):
                if damp:
                    buckets, counts = np.unique(
                        np.concatenate(list(hasher.runs(code_points))),
                        return_counts=True,
                    )
                    tables[label][buckets] += saturate_counts(counts)
                else:
                    for buckets in hasher.runs(code_points):
                        np.add.at(tables[label], buckets, 1.0)
        for label, table in tables.items():
            yield to_record_batch(
                label,
                {
                    i: counts
                    for i, counts in enumerate(table.reshape(-1, block_size))
                    if counts.any()
                },
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: defaultdict(lambda: np.zeros(block_size)))
        for batch in batches:
            for label, block_idx, counts in zip(*batch.columns):
                totals[label.as_py()][block_idx.as_py()] += np.frombuffer(
                    counts.as_buffer(), np.float32
                )
        for label, blocks in totals.items():
            yield to_record_batch(label, blocks)

    partial_df = examples.select("label", "text").mapInArrow(count_partition, schema)
    table = np.zeros((n_classes, 2**hasher.bits // block_size, block_size), np.float32)
    for label, block_idx, counts in (
        partial_df.repartition("label", "stretch")
        .mapInArrow(merge_counts, schema)
        .collect()
    ):
        table[label, block_idx] = np.frombuffer(counts, np.float32)
    return table.reshape(n_classes, 2**hasher.bits)
