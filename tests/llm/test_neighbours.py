from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import with_clashing_columns
from tests.support import table_to_tuples
from tierforge.llm import queries
from tierforge.llm.neighbours import Codebooks, build_index, search
from tierforge.session import create_local_df


def embeddings(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def check_and_compute_recall(result_df, vectors, query_ids, k):
    """Validate the ranks and scores of a search result and return its recall@k against brute-force search."""
    neighbours_by_query, n_hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted(table_to_tuples(result_df)):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    assert list(neighbours_by_query) == query_ids
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        exact = sorted(
            (-np.dot(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        n_hits += len(
            {vec_id for _, vec_id in neighbours} & {vec_id for _, vec_id in exact[:k]}
        )
    return n_hits / (k * len(neighbours_by_query))


def test_recall_on_full_table(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    vectors = {
        vec_id: np.array(vector)
        for vec_id, vector, _ in table_to_tuples(
            queries.read_table(spark, sf_dir, "embeddings")
        )
    }
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 20 == 0)
    assert (
        check_and_compute_recall(
            queries.nearest_neighbours(spark, sf_dir), vectors, query_ids, 20
        )
        >= 0.9
    )


def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 9)) * rng.lognormal(0, 0.4, size=(1500, 1))
    matrix[::3] = matrix[1]
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    result_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 10 = 0"),
        k=5,
        shard_rows=200,
        block_queries=40,
    )
    assert (
        check_and_compute_recall(
            result_df, dict(enumerate(matrix)), list(range(0, 1500, 10)), 5
        )
        >= 0.9
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [1.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    vectors_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert sorted(table_to_tuples(result_df)) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 3.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    query_df = embeddings(spark, [(1, [1.0, 2.0, 3.0])])
    assert search(build_index(query_df.limit(0)), query_df).collect() == []


def test_traverse_yields_all_cells_by_descending_similarity():
    rng = np.random.default_rng(2)
    codebooks = Codebooks(rng.normal(size=(6, 2)), rng.normal(size=(6, 3)))
    query = rng.normal(size=5)
    similarity = np.add.outer(codebooks.first @ query[:2], codebooks.second @ query[2:])
    assert list(codebooks.traverse(query)) == np.argsort(-similarity.ravel()).tolist()
