"""Approximate nearest neighbour search by inner product, using an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of the vectors are quantised separately, and each pair of centroids defines a cell. A query probes cells
in order of summed distance, using a heap to avoid enumerating all pairs, and the entries in those cells are reranked
by exact score. Cells are laid out contiguously across evenly sized shards, so an oversized cell spans several shards.
The number of cells to probe is calibrated by first running a brute-force search on a sample of the queries.
"""

import heapq
import logging
import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tierforge.llm.batches import lengths_to_offsets, concat_ranges, run_boundaries
from tierforge.llm.frames import stored
from tierforge.operators.lookup import lookup_join

log = logging.getLogger(__name__)

_ENTRIES_PER_CELL = 16
_K_MEANS_STEPS = 12
_ROWS_PER_BATCH = 2048


class Codebooks(NamedTuple):
    """Two equally sized sets of centroids, one for each half of the vectors."""

    first: np.ndarray
    second: np.ndarray

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, [self.first.shape[1]], axis=-1)

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return _to_matrix(vectors, self.first.shape[1] + self.second.shape[1])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = map(_nearest_centroids, self._halves(vectors), self)
        return first * len(self.second) + second

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. Distance is the negated inner product, so it is additive across halves."""
        distances = [
            -(centroids @ half) for centroids, half in zip(self, self._halves(query))
        ]
        rows, columns = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        size = len(rows)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * size + columns[column]
            if column + 1 < size:
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < size:
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


class MultiIndex(NamedTuple):
    """Materialised ``entries`` (``id``, ``vector``, ``cell``), with the codebooks and the entry count per cell."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = np.square(centroids).sum(axis=1) / 2
    blocks = np.array_split(points, 1 + len(points) // _ROWS_PER_BATCH)
    return np.concatenate(
        [np.argmin(half_norms - block @ centroids.T, axis=1) for block in blocks]
    )


def _fit_k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    # Deduplicate first, since repeated vectors would put several centroids on the same point.
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = np.resize(points, (n_centroids, points.shape[1]))
    for _ in range(_K_MEANS_STEPS):
        nearest = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=n_centroids)[:, None]
        centroids = np.where(counts > 0, sums / counts.clip(min=1), centroids)
    return centroids


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    typed_df = df.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = typed_df.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def build_index(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    sample_size: int = 50_000,
    max_centroids: int = 1024,
) -> MultiIndex:
    """Index all valid rows, fitting codebooks of up to ``max_centroids`` each on up to ``sample_size`` rows.

    A row is skipped if its id is null, or its vector is null, zero or has a null or non-finite component. Shorter
    vectors are zero-padded. Rows that share an id are deduplicated, keeping the vector that sorts first.
    """
    valid_df = stored(_filter_valid_vectors(df, key, vector))
    n_rows, width = valid_df.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(2))
    ).first()
    n_centroids = int(np.clip(np.sqrt(n_rows / _ENTRIES_PER_CELL), 1, max_centroids))
    points = _to_matrix(
        valid_df.orderBy(F.xxhash64("id")).limit(sample_size).toArrow()["vector"], width
    )
    codebooks = Codebooks(
        *[
            _fit_k_means(half, n_centroids)
            for half in np.split(points, [width // 2], axis=1)
        ]
    )

    @F.arrow_udf("long")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(codebooks.matrix(vectors)))

    entries = stored(valid_df.withColumn("cell", assign_cells("vector")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(n_centroids**2, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, codebooks, cell_sizes)


def _top_k_entries(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the row indices and scores of the top ``k`` entries, excluding the query's own id."""
    rows = np.flatnonzero(ids != query_id)
    if len(rows) > k:
        approx_scores = (vectors @ query)[rows]
        rows = rows[
            approx_scores
            >= np.partition(approx_scores, -k)[-k] - 1e-9 * np.abs(approx_scores).max()
        ]
    # Unlike a matrix product, summing left to right gives equal vectors equal scores regardless of row position.
    scores = np.cumsum(vectors[rows] * query, axis=1)[:, -1]
    top_k = np.lexsort([ids[rows], -scores])[:k]
    return rows[top_k], scores[top_k]


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def estimate_cells_for_recall(
    index: MultiIndex, queries: pa.Table, k: int, recall: float
) -> int:
    """Estimate how many cells the sample ``queries`` must probe to reach ``recall`` against a brute-force search."""
    codebooks = index.codebooks
    sample = dict(zip(queries["id"].to_pylist(), codebooks.matrix(queries["vector"])))

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch["id"].to_numpy(), codebooks.matrix(batch["vector"])
            rows, scores = zip(
                *[
                    _top_k_entries(query_id, query, ids, vectors, k)
                    for query_id, query in sample.items()
                ]
            )
            results = {
                "query_id": np.repeat(list(sample), list(map(len, rows))),
                "score": np.concatenate(scores),
            }
            yield pa.record_batch(
                results
                | {
                    name: batch[name].take(np.concatenate(rows))
                    for name in ("id", "cell")
                }
            )

    if not sample:
        return 1
    ground_truth = _rank_top_k(
        index.entries.mapInArrow(
            brute_force_search, "query_id long, score double, id long, cell long"
        ),
        k,
    )
    depths = []
    for query_id, cells in (
        ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
    ):
        remaining_cells = set(cells)
        probe_order = enumerate(codebooks.traverse(sample[query_id]), 1)
        while remaining_cells:
            depth, cell = next(probe_order)
            if cell in remaining_cells:
                remaining_cells.remove(cell)
                depths += [depth] * cells.count(cell)
    return int(np.quantile(depths or [1], recall, method="higher"))


def _build_probes(
    queries: DataFrame, index: MultiIndex, n_cells: int, k: int, shard_rows: int
) -> DataFrame:
    """Return one row per query and probed shard, listing the cells to scan in that shard."""
    codebooks = index.codebooks
    sizes = index.cell_sizes

    def select_cells(query: np.ndarray, cell_sizes: list[int]) -> np.ndarray:
        cells, n_entries = [], 0
        for cell in codebooks.traverse(query):
            cells.append(cell)
            n_entries += cell_sizes[cell]
            if len(cells) >= n_cells and n_entries > k:
                break
        return np.sort(cells)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = lengths_to_offsets(sizes)
        cell_sizes = sizes.tolist()
        first_shards = offsets[:-1] // shard_rows
        n_shards = np.where(
            sizes > 0, (offsets[1:] - 1) // shard_rows - first_shards + 1, 0
        )
        for batch in batches:
            for row, query in enumerate(codebooks.matrix(batch["vector"])):
                cells = select_cells(query, cell_sizes)
                shards, cells = concat_ranges(
                    first_shards[cells], n_shards[cells]
                ), np.repeat(cells, n_shards[cells])
                boundaries = run_boundaries(shards)
                cell_lists = pa.array(
                    [cells[start:end] for start, end in pairwise(boundaries)],
                    pa.list_(pa.int64()),
                )
                replicas = batch.take(np.full(len(cell_lists), row))
                yield replicas.append_column(
                    "shard", pa.array(shards[boundaries[:-1]])
                ).append_column("cells", cell_lists)

    return queries.mapInArrow(
        route_to_shards, "id long, vector array<double>, shard long, cells array<long>"
    )


def _shard_entries(index: MultiIndex, shard_rows: int) -> DataFrame:
    sizes = index.cell_sizes
    offsets = lengths_to_offsets(index.cell_sizes)

    @F.arrow_udf("long")
    def assign_shards(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            (offsets[cells.to_numpy()] + hashes.to_numpy() % sizes[cells.to_numpy()])
            // shard_rows
        )

    return index.entries.withColumn("shard", assign_shards("cell", F.xxhash64("id")))


def _rerank(
    entries: pa.Table, probes: pa.Table, codebooks: Codebooks, k: int
) -> pa.Table:
    entries = entries.sort_by("cell")
    ids = entries["id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = codebooks.matrix(entries["vector"])
    results = [(ids[:0], ids[:0], np.zeros(0))]
    for query_id, query, probe_cells in zip(
        probes["id"].to_numpy(), codebooks.matrix(probes["vector"]), probes["cells"]
    ):
        starts, ends = (
            cells.searchsorted(probe_cells.values.to_numpy(), side)
            for side in ("left", "right")
        )
        candidates = concat_ranges(starts, ends - starts)
        rows, scores = _top_k_entries(
            query_id, query, ids[candidates], vectors.take(candidates, axis=0), k
        )
        results.append((np.full(len(rows), query_id), ids[candidates[rows]], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "id", "score"],
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    key: str = "vec_id",
    vector: str = "embedding",
    recall_sample_size: int = 256,
    shard_rows: int = 8192,
    block_queries: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` entries by inner product, as ``query_id``, ``rank``, the entry's id and ``score``.

    Scores are exact, ties go to the smaller id, and the entry with the query's own id is excluded. If there are
    fewer than ``k`` other entries, all are returned. Queries are validated as in :func:`build_index`. Enough cells
    are probed to reach ``recall`` on a sample of up to ``recall_sample_size`` queries. Each task ranks up to
    ``shard_rows`` entries for about ``block_queries`` queries at a time, regardless of skew in entries or queries.
    """
    valid_queries = stored(_filter_valid_vectors(queries, key, vector))
    n_cells = estimate_cells_for_recall(
        index,
        valid_queries.orderBy(F.hash("id"), "id").limit(recall_sample_size).toArrow(),
        k,
        recall,
    )
    log.info(
        "Visiting %d of %d cells gives the sampled queries a recall of %s",
        n_cells,
        len(index.cell_sizes),
        recall,
    )

    n_entries = max(1, index.cell_sizes.sum())
    shard_rows = math.ceil(n_entries / math.ceil(n_entries / shard_rows))
    partitioned_queries = valid_queries.repartition(
        valid_queries.sparkSession.sparkContext.defaultParallelism, "id"
    )
    probes = stored(_build_probes(partitioned_queries, index, n_cells, k, shard_rows))
    probe_counts = stored(
        probes.groupBy("shard")
        .count()
        .withColumn("blocks", F.ceil(F.col("count") / block_queries))
    )

    def group_by_block(df: DataFrame, block_expr: str) -> GroupedData:
        joined_df = lookup_join(df, probe_counts, ["shard"], "count")
        return joined_df.selectExpr(*df.columns, f"{block_expr} AS block").groupBy(
            "shard", "block"
        )

    grouped_entries = group_by_block(
        _shard_entries(index, shard_rows), "explode(sequence(0, blocks - 1))"
    )
    grouped_probes = group_by_block(probes, "pmod(xxhash64(id), blocks)")
    codebooks = index.codebooks
    candidates = grouped_entries.cogroup(grouped_probes).applyInArrow(
        lambda entries, probe_block: _rerank(entries, probe_block, codebooks, k),
        "query_id long, id long, score double",
    )
    return _rank_top_k(candidates, k).select(
        "query_id", "rank", F.col("id").alias(key), "score"
    )
