"""Executor-side random forest routines on Arrow batches: feature binning, tree training and prediction."""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Histogram chunk size (rows * candidate features), small enough to fit in the CPU cache.
_CELLS_AT_ONCE = 16_384


def to_feature_major(rows: pa.Array, n_features: int) -> np.ndarray:
    """Convert an Arrow array with one list per row to a matrix of shape (n_features, n_rows)."""
    return rows.flatten().to_numpy().reshape(-1, n_features).T.copy()


def to_row_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per data row. Inverse of :func:`to_feature_major`."""
    return pa.ListArray.from_arrays(
        np.arange(matrix.shape[1] + 1, dtype=np.int32) * len(matrix), matrix.T.ravel()
    )


def bin_codes(values: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Map each value to its feature's bin index. Bins are right-inclusive, and each row's codes are contiguous."""
    dtype = np.min_scalar_type(max(map(len, edges)))
    return np.array(
        [
            np.searchsorted(bounds, column).astype(dtype)
            for column, bounds in zip(values, edges)
        ],
        order="F",
    )


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values: all if they fit in ``n_bins``, else those at the quantiles."""
    distinct, counts = np.unique(values, return_counts=True)
    lower = np.arange(len(distinct) - 1)
    if len(distinct) > n_bins:
        lower = np.unique(
            np.searchsorted(
                counts.cumsum(), np.arange(1, n_bins) * len(values) / n_bins
            ).clip(0, lower[-1])
        )
    midpoints = distinct[lower] / 2 + distinct[lower + 1] / 2
    return np.where(midpoints < distinct[lower + 1], midpoints, distinct[lower])


def bin_inputs(table: pa.Table, n_bins: int) -> pa.Table:
    """Bin one band of features and return a single row of edges, bin codes and labels, with samples ordered by key."""
    table = table.sort_by("key")
    values = to_feature_major(table["values"].combine_chunks(), len(table["values"][0]))
    edges = [_bin_edges(column, n_bins) for column in values]
    codes = bin_codes(values, edges).astype(np.min_scalar_type(n_bins))
    labels = table["label"].to_numpy().tobytes()
    return pa.table(
        {
            "band": table["band"][:1],
            "edges": [edges],
            "codes": [codes.tobytes()],
            "labels": [labels],
        }
    )


def _histogram(
    codes: np.ndarray,
    rows: np.ndarray,
    groups: np.ndarray,
    weights: np.ndarray,
    candidates: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Sum the row weights by group, candidate feature and bin. ``candidates`` lists the features for each group."""
    flat_codes = codes.T.ravel()
    row_offsets = rows * len(codes)
    histogram = np.zeros(candidates.size * n_bins, weights.dtype)
    bin_offsets = np.arange(0, len(histogram), n_bins).reshape(candidates.shape)
    chunk_size = math.ceil(_CELLS_AT_ONCE / candidates.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        code_idx = candidates.take(groups[chunk], 0)
        hist_idx = bin_offsets.take(groups[chunk], 0)
        code_idx += row_offsets[chunk, None]
        hist_idx += flat_codes.take(code_idx)
        np.add.at(
            histogram, hist_idx.ravel(), weights[chunk].repeat(candidates.shape[1])
        )
    return histogram


def _find_best_splits(left: np.ndarray, min_leaf: int) -> tuple[np.ndarray, ...]:
    """Return each node's best split: Gini gain, candidate feature index, threshold bin and left child's class counts.

    ``left`` holds row counts by class, bin, candidate feature and node. It is overwritten with its cumulative sum
    along the bin axis. The threshold bin is the last one that goes to the left child.
    """
    for code in range(1, left.shape[1]):
        left[:, code] += left[:, code - 1]
    n_left = left.sum(0)
    totals = left[:, -1, 0]
    nodes = np.arange(left.shape[-1])
    sizes = totals.sum(0)
    n_right = sizes - n_left
    # In binary classification both classes contribute equally to the gain, so only one is computed.
    gains = sum(
        np.square(left[label] * sizes - totals[label] * n_left)
        for label in range(len(left) == 2, len(left))
    )
    gains /= np.maximum(n_left * n_right, 1)
    if min_leaf > 1:
        gains[np.minimum(n_left, n_right) < min_leaf] = 0
    best_idx = gains.max(0).argmax(0)
    thresholds = gains[:, best_idx, nodes].argmax(0)
    return (
        gains[thresholds, best_idx, nodes] / sizes,
        best_idx,
        thresholds,
        left[:, thresholds, best_idx, nodes].astype(int),
    )


def grow_tree(
    codes: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
    max_depth: int,
    min_leaf: int,
) -> tuple[bytes, tuple[int, int], np.ndarray]:
    """Train a decision tree on a bootstrap sample.

    All nodes of a level are split at once, each on the best of sqrt(n_features) randomly chosen features.
    Returns the serialized :class:`Tree`, its depth and leaf count, and each feature's share of the Gini gain.
    """
    codes = np.asfortranarray(codes)
    (n_features, n_rows), n_classes, n_bins = (
        codes.shape,
        labels.max() + 1,
        int(codes.max()) + 1,
    )
    n_candidates = math.ceil(math.sqrt(n_features))
    weight_dtype = np.float32 if n_rows < 2**24 else np.float64
    weights = np.bincount(rng.integers(n_rows, size=n_rows), minlength=n_rows).astype(
        weight_dtype
    )
    rows = np.flatnonzero(weights)
    node = np.zeros_like(rows)
    counts = np.bincount(labels, weights).astype(int)[:, None]
    levels, importances = [], np.zeros(n_features)
    while n_nodes := counts.shape[1]:
        level = np.vstack([np.zeros((3, n_nodes), int), counts])
        is_splittable = (counts.max(0) < counts.sum(0)) & (len(levels) < max_depth)
        levels.append(level)
        if not (n_splittable := is_splittable.sum()):
            break
        active = np.flatnonzero(is_splittable[node])
        rows = rows[active]
        node = (is_splittable.cumsum() - 1)[node[active]]
        candidates = rng.random((n_splittable, n_features), np.float32).argpartition(
            n_candidates - 1
        )[:, :n_candidates]
        groups = labels.take(rows) * n_splittable + node
        histogram = _histogram(
            codes,
            rows,
            groups,
            weights.take(rows),
            np.tile(candidates, (n_classes, 1)),
            n_bins,
        )
        by_bin = (
            histogram.reshape(n_classes, n_splittable, n_candidates, n_bins)
            .transpose(0, 3, 2, 1)
            .copy()
        )
        gains, best_idx, thresholds, left = _find_best_splits(by_bin, min_leaf)

        features = candidates[np.arange(n_splittable), best_idx]
        is_split = gains > 0
        level[:3, is_splittable] = is_split, features, thresholds
        importances += np.bincount(features, gains, n_features)
        counts = np.stack([left, counts[:, is_splittable] - left], -1)[
            :, is_split
        ].reshape(n_classes, -1)
        active = np.flatnonzero(is_split[node])
        rows, node = rows[active], node[active]
        node = (2 * is_split.cumsum() - 2)[node] + (
            codes.T.take(rows * n_features + features[node]) > thresholds[node]
        )
    nodes = np.hstack(levels)
    return (
        _serialize_nodes(nodes),
        (len(levels) - 1, (nodes.shape[1] + 1) // 2),
        importances / (importances.sum() or 1),
    )


def _serialize_nodes(nodes: np.ndarray) -> bytes:
    names = [
        "splits",
        "input",
        "cut",
        *[f"n_class{label}" for label in range(len(nodes) - 3)],
    ]
    batch = pa.record_batch(
        [column.astype(np.min_scalar_type(column.max())) for column in nodes], names
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


class Tree:
    """A decision tree stored in level order: the k-th split has children 2k - 1 and 2k, and a leaf points to itself."""

    def __init__(self, serialized: bytes):
        batch = pa.ipc.open_stream(
            serialized, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        splits, features, self._cuts, *counts = [
            column.to_numpy() for column in batch.columns
        ]
        self.splits = splits > 0
        self.inputs = features.astype(np.intp)
        self.shares = np.array(counts) / np.sum(counts, 0)
        self._left = np.where(
            self.splits, 2 * self.splits.cumsum() - 1, np.arange(len(splits))
        )

    def descend(
        self, codes: np.ndarray, stride: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse ``stride`` levels at a time, yielding the active rows and their nodes before and after each step."""
        code_bits = 8 * codes.itemsize
        max_code = np.iinfo(codes.dtype).max
        feature_shift = code_bits + len(self.splits).bit_length()
        # Bit-pack each node's feature, left child and headroom above its threshold into one integer. Adding a code
        # greater than the threshold carries into the child index, which selects the right child.
        headroom = (max_code - self._cuts.astype(np.intp)) * self.splits
        packed_nodes = self.inputs << feature_shift | self._left << code_bits | headroom
        rows = np.arange(codes.shape[1])
        flat_codes = codes.T.ravel()
        node = np.zeros_like(rows)
        while len(active := np.flatnonzero(self.splits.take(node))):
            if len(active) < len(rows):
                rows, node = rows.take(active), node.take(active)
            prev_node, row_offsets = node, rows * len(codes)
            for _ in range(stride):
                node = packed_nodes.take(node)
                code_idx = node >> feature_shift
                code_idx += row_offsets
                node += flat_codes.take(code_idx)
                node &= 2**feature_shift - 1
                node >>= code_bits
            yield rows, prev_node, node

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Return the class distribution of each row's leaf, with shape (n_classes, n_rows)."""
        leaves = np.zeros(codes.shape[1], np.intp)
        for rows, _, node in self.descend(codes, stride=5):
            leaves[rows] = node
        return self.shares.take(leaves, 1)


def forest_probabilities(
    values: np.ndarray, edges: Sequence[np.ndarray], trees: Sequence[bytes]
) -> np.ndarray:
    """Return class probabilities averaged over the serialized trees, with shape (n_classes, n_rows)."""
    codes = bin_codes(values, edges)
    return sum(Tree(serialized).probabilities(codes) for serialized in trees) / len(
        trees
    )
