"""Co-locate identical windows of a corpus in one shard without shuffling every window.

A window is a fixed number of consecutive bytes or words. Its *anchor* is a minimizer: a substring contained in the
window that starts at whichever of the first ``reach`` positions has the lowest hash of its leading bytes. Identical
windows therefore have identical anchors. Adjacent windows usually share an anchor and are shuffled together as one
*segment*. Anchors are counted across the corpus, and only segments with a duplicate anchor are routed to a shard,
where a matcher compares them exactly.

To limit skew, the segments of a hot anchor (flagged ``crowded``) are salted into groups of bounded size, called
*lanes*. Each lane resolves its own duplicates and leaves one copy of each window unresolved. Unresolved windows go
through further passes with longer anchors until none remain.
"""

from collections.abc import Callable
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tierforge.llm.batches import lengths_to_offsets, run_boundaries, rebatch_by_group
from tierforge.llm.frames import null_safe_id, pack_columns, stored, to_utf8_bytes

_BLOCK_BYTES = 2 * 2**20
_BLOCKS_PER_BUCKET = 8
_CACHED_POSITIONS = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Anchor counts are shuffled as one packed value per block and bucket; one row per anchor would cost several times more.
_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<u8"), ("count", "<u4")])
_ANCHOR_COUNTS_SCHEMA = "bucket long, block long, tallies binary"
_SEGMENTS_SCHEMA = "route long, crowded boolean, doc long, variant int, starts array<long>, lead long, size long, text binary"
_MATCHES_SCHEMA = (
    "doc long, variant int, starts array<long>, shift long, size long, text binary"
)


class WindowSearchConfig(NamedTuple):
    """The window definition, partitioning limits and matcher for a duplicate search.

    ``match`` receives a shard's segments, sorted by ``route``, and the window size. A segment has ``size`` units, of
    which ``lead`` precede the anchor, and occurs in document ``doc`` at each offset in ``starts``. The matcher returns
    two masks over all windows of all segments: the duplicates, and those that still need comparing across lanes.
    """

    size: int
    by_words: bool
    reach: int
    lane_documents: int
    shard_bytes: int
    match: Callable[[pa.RecordBatch, int], tuple[np.ndarray, np.ndarray]]


def _find_minimizers(
    prefixes: np.ndarray, prefix_bytes: int, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions at which the anchor changes, and the new anchor's position at each change."""
    changes = [np.zeros(1, np.int64)]
    anchors = [np.zeros(1, np.int64)]
    for offset in range(0, len(prefixes) - reach + 1, _CACHED_POSITIONS):
        chunk = prefixes[offset : offset + _CACHED_POSITIONS + reach - 1] & np.uint64(
            256**prefix_bytes - 1
        )
        minima = (chunk * _HASH_MULTIPLIER >> 32 << 32) | np.arange(
            len(chunk), dtype=np.uint64
        )
        width = 1
        while width < reach:
            step = min(width, reach - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = run_boundaries(minima)[:-1]
        changes.append(offset + run_starts)
        anchors.append(offset + (minima[run_starts] & 0xFFFFFFFF).astype(np.int64))
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors)
    run_starts = run_boundaries(anchors)[:-1]
    return changes[run_starts], anchors[run_starts]


def _split_into_segments(
    fragments: pa.Table, windows: WindowSearchConfig, seed: int
) -> tuple[bytes, dict[str, np.ndarray]]:
    """Return a block's concatenated texts and their segments. In word mode, each word is followed by one space."""
    texts = fragments["text"].to_pylist()
    if windows.by_words:
        texts = [b" ".join([*text.split(), b""]) for text in texts]
    data = b"".join([*texts, bytes(8)])
    prefixes = np.ndarray(len(data) - 8, "<u8", data, strides=1)
    offsets = lengths_to_offsets([len(text) for text in texts])
    anchor_size = min_anchor_bytes = windows.size - windows.reach + 1
    to_byte_offsets = np.asarray
    if windows.by_words:
        word_starts = np.concatenate(
            [[0], np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1]
        )
        prefixes = prefixes[word_starts[:-1]]
        offsets = np.searchsorted(word_starts, offsets)
        to_byte_offsets = word_starts.take
        min_anchor_bytes *= 2

    changes, anchors = _find_minimizers(
        prefixes, min(8, min_anchor_bytes), windows.reach
    )
    splits = np.sort(np.concatenate([changes, offsets]))
    rows = np.searchsorted(offsets[:-1], splits[:-1], "right") - 1
    ends = np.minimum(splits[1:] - 1 + windows.size, offsets[rows + 1])
    has_window = ends - splits[:-1] >= windows.size
    rows = rows[has_window]
    starts = splits[:-1][has_window]
    ends = ends[has_window]
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    anchor_bounds = zip(
        to_byte_offsets(anchors).tolist(),
        to_byte_offsets(anchors + anchor_size).tolist(),
    )
    return data, {
        "anchor": np.array(
            [xxh3_64_intdigest(data[low:high], seed) for low, high in anchor_bounds],
            np.uint64,
        ),
        "row": rows,
        "start": starts - offsets[rows],
        "lead": anchors - starts,
        "size": ends - starts,
        "low": to_byte_offsets(starts),
        "high": to_byte_offsets(ends),
    }


def _pack_counts_by_destination(
    tallies: np.ndarray, destinations: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the destination of each run of equal ``destinations``, and its counts packed into one binary value."""
    bounds = run_boundaries(destinations)
    return destinations[bounds[:-1]], pa.array(
        [tallies[a:b].tobytes() for a, b in pairwise(bounds)], pa.binary()
    )


def _unpack_counts(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["tallies"].to_pylist()), _ANCHOR_COUNT_DTYPE)


def _count_block_anchors(
    fragments: pa.Table, windows: WindowSearchConfig, seed: int, n_buckets: int
) -> pa.Table:
    """Compute each anchor's document frequency in a block. Anchors repeated within a document count as at least 2."""
    _, segments = _split_into_segments(fragments.sort_by("doc"), windows, seed)
    order = np.argsort(segments["anchor"], kind="stable")
    anchors = segments["anchor"][order]
    doc_ids = np.sort(fragments["doc"].to_numpy())[segments["row"][order]]
    bounds = run_boundaries(anchors)
    doc_changes = lengths_to_offsets(doc_ids[1:] != doc_ids[:-1])
    counts = np.empty(len(bounds) - 1, _ANCHOR_COUNT_DTYPE)
    counts["anchor"] = anchors[bounds[:-1]]
    counts["count"] = 1 + np.maximum(
        doc_changes[bounds[1:] - 1] - doc_changes[bounds[:-1]], np.diff(bounds) > 1
    )
    buckets, packed = _pack_counts_by_destination(
        counts, ((counts["anchor"] >> 32) * n_buckets >> 32).astype(np.int64)
    )
    return pa.table(
        {
            "bucket": buckets,
            "block": pa.repeat(fragments["block"][0], len(buckets)),
            "tallies": packed,
        }
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's anchor counts across blocks and return, for each block, the totals of its duplicate anchors."""
    counts = _unpack_counts(bucket).copy()
    blocks = np.repeat(
        bucket["block"].to_numpy(),
        pc.binary_length(bucket["tallies"]).to_numpy() // _ANCHOR_COUNT_DTYPE.itemsize,
    )
    _, inverse = np.unique(counts["anchor"], return_inverse=True)
    counts["count"] = np.bincount(inverse, counts["count"]).clip(max=2**32 - 1)[inverse]
    is_duplicate = counts["count"] > 1
    blocks, packed = _pack_counts_by_destination(
        counts[is_duplicate], blocks[is_duplicate]
    )
    return pa.table(
        {
            "bucket": pa.repeat(bucket["bucket"][0], len(blocks)),
            "block": blocks,
            "tallies": packed,
        }
    )


def _route_block(
    fragments: pa.Table, anchor_totals: pa.Table, windows: WindowSearchConfig, seed: int
) -> pa.Table:
    """Return a block's segments that have a duplicate anchor, each with a salted ``route`` key.

    Identical segments within a text are collapsed into one row, which keeps the output small for periodic texts.
    """
    data, segments = _split_into_segments(fragments, windows, seed)
    totals = _unpack_counts(anchor_totals)
    match_idx = (
        pc.index_in(segments["anchor"], pa.array(totals["anchor"].copy()))
        .fill_null(-1)
        .to_numpy()
    )
    segments = {name: values[match_idx >= 0] for name, values in segments.items()}
    counts = totals["count"][match_idx[match_idx >= 0]].astype(np.uint64)

    fragment_starts = fragments["starts"].to_pylist()
    distinct_segments = {}
    locations = zip(
        *[segments[name].tolist() for name in ("row", "start", "low", "high")]
    )
    for index, (row, start, low, high) in enumerate(locations):
        _, starts = distinct_segments.setdefault((row, data[low:high]), (index, []))
        for fragment_start in fragment_starts[row]:
            starts.append(fragment_start + start)
    first_idx = np.array([index for index, _ in distinct_segments.values()], np.int64)

    doc_keys = fragments.select(["doc", "variant"]).take(segments["row"][first_idx])
    n_lanes = (counts[first_idx] - 1) // windows.lane_documents + 1
    salts = (
        doc_keys["doc"].to_numpy().view(np.uint64) * _HASH_MULTIPLIER >> 32
    ) % n_lanes
    return pa.table(
        {
            "route": (segments["anchor"][first_idx] + salts).view(np.int64),
            "crowded": n_lanes > 1,
            "doc": doc_keys["doc"],
            "variant": doc_keys["variant"],
            "starts": pa.array(
                [starts for _, starts in distinct_segments.values()],
                pa.list_(pa.int64()),
            ),
            "lead": segments["lead"][first_idx],
            "size": segments["size"][first_idx],
            "text": pa.array([text for _, text in distinct_segments], pa.binary()),
        }
    )


def _flags_to_spans(
    shard: pa.RecordBatch,
    flags: np.ndarray,
    windows: WindowSearchConfig,
    with_text: bool,
) -> pa.RecordBatch:
    """Convert each run of flagged windows into the span it covers within its segment."""
    offsets = lengths_to_offsets(shard["size"].to_numpy() - windows.size + 1)
    splits = np.union1d(run_boundaries(flags), offsets)
    run_starts = splits[:-1][flags[splits[:-1]]]
    run_lengths = np.diff(splits)[flags[splits[:-1]]]
    segments = np.searchsorted(offsets, run_starts, "right") - 1
    shifts = run_starts - offsets[segments]
    sizes = run_lengths + windows.size - 1

    def slice_text(text: bytes, shift: int, size: int) -> bytes:
        return (
            b" ".join(text.split()[shift : shift + size])
            if windows.by_words
            else text[shift : shift + size]
        )

    texts = pa.nulls(len(segments), pa.binary())
    if with_text:
        texts = pa.array(
            list(
                map(slice_text, shard["text"].take(segments).to_pylist(), shifts, sizes)
            ),
            pa.binary(),
        )
    source_columns = {
        name: shard[name].take(segments) for name in ("doc", "variant", "starts")
    }
    return pa.record_batch(
        source_columns | {"shift": shifts, "size": sizes, "text": texts}
    )


def _search_shards(segments: pa.Table, windows: WindowSearchConfig) -> pa.Table:
    """Return the duplicate spans with null text, and the unresolved spans with their text for the next pass."""
    span_batches = []
    for shard in rebatch_by_group(
        segments.sort_by("route").to_batches(), "route", windows.shard_bytes
    ):
        is_duplicate, needs_recheck = windows.match(shard, windows.size)
        is_salted = np.repeat(
            np.asarray(shard["crowded"]), shard["size"].to_numpy() - windows.size + 1
        )
        span_batches.append(
            _flags_to_spans(shard, is_duplicate, windows, with_text=False)
        )
        span_batches.append(
            _flags_to_spans(shard, needs_recheck & is_salted, windows, with_text=True)
        )
    return pa.Table.from_batches(span_batches)


def _search_pass(
    fragments: DataFrame, n_bytes: int, windows: WindowSearchConfig, seed: int
) -> DataFrame:
    # Scale the number of groups with the input size to bound each group and keep the small later passes to a few tasks.
    n_blocks = 1 + n_bytes // _BLOCK_BYTES
    n_buckets = 1 + n_blocks // _BLOCKS_PER_BUCKET
    # Repartition once so that counting and routing reuse the same shuffle.
    partitioned_df = fragments.withColumn(
        "block", F.pmod(F.xxhash64("doc", "variant"), F.lit(n_blocks))
    ).repartition("block")
    anchor_totals_df = (
        partitioned_df.groupBy("block")
        .applyInArrow(
            lambda block: _count_block_anchors(block, windows, seed, n_buckets),
            _ANCHOR_COUNTS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _ANCHOR_COUNTS_SCHEMA)
    )
    return (
        partitioned_df.groupBy("block")
        .cogroup(anchor_totals_df.groupBy("block"))
        .applyInArrow(
            lambda block, totals: _route_block(block, totals, windows, seed),
            _SEGMENTS_SCHEMA,
        )
        .withColumn("destination", F.pmod("route", F.lit(n_blocks)))
        .groupBy("destination")
        .applyInArrow(
            lambda segments: _search_shards(segments, windows), _MATCHES_SCHEMA
        )
        .selectExpr(
            "doc",
            "variant",
            "transform(starts, start -> start + shift) AS starts",
            "size",
            "text",
        )
    )


def with_repeats(
    docs: DataFrame, key: str, text: str, windows: WindowSearchConfig
) -> DataFrame:
    """Return the packed rows with a ``repeats`` column of duplicate spans, which is null if there are none.

    The spans may overlap and are flattened as ``[start, end, start, end, ...]``.
    """
    if not 1 <= windows.reach <= windows.size or windows.lane_documents < 8:
        raise ValueError(
            "A window needs at least one unit, and a lane at least eight documents."
        )
    # The variant is a hash of the text that distinguishes different documents with the same ID.
    join_keys = {"doc": null_safe_id(key), "variant": F.hash(text)}
    full_text_columns = {"starts": F.expr("array(0L)"), "text": to_utf8_bytes(text)}
    fragments = docs.select(
        *[
            column.alias(name)
            for name, column in (join_keys | full_text_columns).items()
        ]
    )
    repeats = fragments.selectExpr("doc", "variant", "starts", "0L AS size").limit(0)
    for seed in count():
        n_bytes = fragments.agg(F.sum(F.octet_length("text"))).first()[0]
        if not n_bytes:
            break
        spans_df = stored(_search_pass(fragments, n_bytes, windows, seed))
        repeats = repeats.union(spans_df.filter("text IS NULL").drop("text"))
        fragments = spans_df.filter("text IS NOT NULL").drop("size")
        windows = windows._replace(reach=1 + windows.reach // 20)

    repeats_by_doc = (
        repeats.selectExpr("doc", "variant", "explode(starts) AS start", "size")
        .repartition(*join_keys)
        .groupBy(*join_keys)
        .agg(F.expr("flatten(collect_list(array(start, start + size))) AS repeats"))
    )
    return pack_columns(docs, **join_keys).join(repeats_by_doc, list(join_keys), "left")


def merge_spans(repeats: pa.ListScalar) -> tuple[list[int], list[int]]:
    """Merge the overlapping or adjacent spans in a document's ``repeats`` and return their starts and ends."""
    starts, ends = np.sort(repeats.values.to_numpy().reshape(-1, 2), axis=0).T
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return starts[np.append(0, gaps + 1)].tolist(), ends[np.append(gaps, -1)].tolist()
