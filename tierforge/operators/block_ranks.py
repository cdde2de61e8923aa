"""Exact dense ranks for many numeric columns, shuffling arrays of values instead of individual cells.

Rows are grouped into blocks. Each block's distinct values are range-partitioned into slices per feature, so a frequent
value is shuffled only once per block. Each slice is ranked separately, and the ranks are joined back to the blocks.
"""

import sys
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.sql_text import quoted
from tierforge.session import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VALUES_PER_SLICE = 500_000
# Number of values sampled per slice to choose the range boundaries. The boundaries do not affect the ranks.
_BOUNDARY_SAMPLES_PER_SLICE = 16


def _dense_rank(
    values: np.ndarray, residues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the distinct values in ascending value order, and each value's zero-based dense rank."""
    order = np.lexsort((residues, values)) if residues.any() else values.argsort()
    values, residues = values[order], residues[order]
    is_new = np.append(
        True, (values[1:] != values[:-1]) | (residues[1:] != residues[:-1])
    )
    ranks = np.empty_like(order)
    ranks[order] = is_new.cumsum() - 1
    return order[is_new], ranks


def _to_feature_blocks(
    batches: Iterator[pa.RecordBatch], marked_share: float
) -> Iterator[pa.RecordBatch]:
    """Emit one row per batch and feature. Only the first feature stores the keys, and all-zero residues are omitted."""
    for batch_idx, batch in enumerate(filter(len, batches)):
        block_id, (keys, values, residues) = (
            TaskContext.get().partitionId() << 32 | batch_idx,
            batch.columns,
        )
        values = values.flatten().to_numpy().reshape(len(keys), -1).T.copy()
        residue_matrix = np.zeros(values.shape, np.int64)
        rng = np.random.default_rng(block_id)
        rows = []
        residue_matrix[:, np.asarray(residues.value_lengths()) > 0] = (
            residues.flatten().to_numpy().reshape(-1, len(values)).T
        )
        for feature, (col_values, col_residues) in enumerate(
            zip(values, residue_matrix)
        ):
            unique_idx, local_ranks = _dense_rank(col_values, col_residues)
            rows.append(
                {
                    "block": block_id,
                    "feature": feature,
                    "values": col_values[unique_idx].tobytes(),
                    "residues": (
                        col_residues[unique_idx].tobytes()
                        if col_residues.any()
                        else b""
                    ),
                    "places": local_ranks.astype(
                        np.min_scalar_type(len(keys))
                    ).tobytes(),
                    "marks": col_values[
                        rng.choice(
                            unique_idx, rng.binomial(len(unique_idx), marked_share)
                        )
                    ],
                }
            )
        key_lists = pa.ListArray.from_arrays([0, *[len(keys)] * len(rows)], keys)
        yield pa.RecordBatch.from_pylist(rows).append_column("keys", key_lists)


def _pieces(
    batches: Iterator[pa.RecordBatch], borders: Mapping[int, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Split each block's distinct values at the range boundaries of their feature."""
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        byte_offsets = 8 * np.searchsorted(
            np.frombuffer(row["values"]), borders.get(row["feature"], [])
        )
        yield pa.RecordBatch.from_pylist(
            [
                row
                | {
                    "values": row["values"][start:end],
                    "residues": row["residues"][start:end],
                    "slice": slice_id,
                }
                for slice_id, (start, end) in enumerate(
                    pairwise([0, *byte_offsets, len(row["values"])])
                )
                if start < end
            ]
        )


def _rank_slice(pieces: pa.Table) -> pa.Table:
    """Replace the values with their zero-based dense ranks within the slice, and add the slice's distinct count."""
    values = pieces["values"].to_pylist()
    residues = [
        res_buf or bytes(len(buf))
        for buf, res_buf in zip(values, pieces["residues"].to_pylist())
    ]
    unique_idx, slice_ranks = _dense_rank(
        np.frombuffer(b"".join(values)), np.frombuffer(b"".join(residues), np.int64)
    )
    ranks = np.split(
        slice_ranks.astype(np.uint32), np.cumsum([len(buf) // 8 for buf in values])[:-1]
    )
    rank_cols = {
        "ranks": [piece_ranks.tobytes() for piece_ranks in ranks],
        "size": [len(unique_idx)] * len(ranks),
    }
    return pa.table(
        {name: pieces[name] for name in ("block", "feature", "slice")} | rank_cols
    )


def rank_arrays(packed_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Convert rows of (key, ``values``, ``residues``) to the key plus one dense rank column for each of ``names``."""
    key, key_type = packed_df.dtypes[0]
    base_schema = "block long, feature long, values binary, residues binary"
    # Spark's Arrow writer rescans a run of null arrays for every row. Empty arrays avoid that cost.
    packed_df = packed_df.withColumn("residues", F.expr("coalesce(residues, array())"))
    # Blocks depend on Arrow batch boundaries, which can change on recomputation, so checkpoint them before reuse.
    blocks_df = checkpoint(
        packed_df.mapInArrow(
            partial(
                _to_feature_blocks,
                marked_share=_BOUNDARY_SAMPLES_PER_SLICE / _VALUES_PER_SLICE,
            ),
            f"{base_schema}, places binary, marks array<double>, keys array<{key_type}>",
        )
    )
    samples_df = (
        blocks_df.selectExpr("feature", "explode(marks) AS mark")
        .groupBy("feature")
        .agg(F.collect_list("mark"))
    )
    boundaries = {
        feature: np.sort(sample)[
            _BOUNDARY_SAMPLES_PER_SLICE::_BOUNDARY_SAMPLES_PER_SLICE
        ]
        for feature, sample in samples_df.collect()
    }
    ranked_df = checkpoint(
        blocks_df.select("block", "feature", "values", "residues")
        .mapInArrow(partial(_pieces, borders=boundaries), f"{base_schema}, slice long")
        .groupBy("feature", "slice")
        .applyInArrow(
            _rank_slice, "block long, feature long, slice long, ranks binary, size long"
        )
    )
    rank_offsets, running_counts = {}, Counter()
    for feature, slice_id, size in sorted(
        ranked_df.select("feature", "slice", "size").distinct().collect()
    ):
        rank_offsets[feature, slice_id] = running_counts[feature] + 1
        running_counts[feature] += size

    def pivot_block(block: pa.Table, ranked_pieces: pa.Table) -> pa.Table:
        ranks = [[] for _ in names]
        for piece in ranked_pieces.sort_by("slice").to_pylist():
            offset = np.int64(rank_offsets[piece["feature"], piece["slice"]])
            ranks[piece["feature"]].append(
                offset + np.frombuffer(piece["ranks"], np.uint32)
            )
        keys = block["keys"].combine_chunks().flatten()
        dtype = np.min_scalar_type(len(keys))
        local_ranks = [
            np.frombuffer(buf.as_py(), dtype)
            for buf in block.sort_by("feature")["places"]
        ]
        return pa.table(
            [
                keys,
                *[np.concatenate(parts)[idx] for parts, idx in zip(ranks, local_ranks)],
            ],
            [key, *names],
        )

    schema = ", ".join(
        [f"{quoted(key)} {key_type}", *[f"{quoted(name)} long" for name in names]]
    )
    by_block = blocks_df.select("block", "feature", "places", "keys").groupBy("block")
    return by_block.cogroup(ranked_df.groupBy("block")).applyInArrow(
        pivot_block, schema
    )
