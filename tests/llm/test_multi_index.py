"""Test multi-index vector search against brute-force search."""

import math

import numpy as np
import pytest

from courselake.llm import queries
from courselake.llm.multi_index import Cells, MultiIndex, nearest_neighbours
from tests.support import read_rows, values


def make_vectors_df(spark, rows):
    """Build a DataFrame from (ID, vector) rows, adding columns that collide with search columns."""
    extra_schema = ", ".join(
        f"{name} string" for name in ("cell", "shard", "score", "rank", "query_id")
    )
    rows = [(*row, *"abcde") for row in rows]
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<double>, {extra_schema}"
    )


def brute_force_search(rows, query_rows, k):
    neighbours = []
    for query_id, query in sorted(query_rows):
        scores = np.cumsum(np.array([vector for _, vector in rows]) * query, axis=1)[
            :, -1
        ]
        ranked = sorted(
            (-score, vec_id)
            for (vec_id, _), score in zip(rows, scores)
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def test_nearest_cells_are_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    cells = Cells(
        (rng.normal(size=(9, 3)), rng.normal(size=(9, 2))), rng.integers(0, 4, 81), 10
    )
    query = rng.normal(size=5)
    order = np.argsort(np.add.outer(*cells.distances(query)).ravel())
    order = order[cells.counts[order] > 0]
    assert cells.nearest(query, 10**6).tolist() == order.tolist()
    probe_count = np.searchsorted(np.cumsum(cells.counts[order]), 20) + 1
    assert cells.nearest(query, 20).tolist() == order[:probe_count].tolist()


def test_reaches_target_recall_without_full_scan(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 9))
    points = centres[rng.integers(30, size=3000)] + rng.normal(size=(3000, 9)) / 3
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = MultiIndex(make_vectors_df(spark, rows), sample_rows=1000, shard_rows=200)
    queries_df = make_vectors_df(spark, rows[::10])
    ground_truth = brute_force_search(rows, rows[::10], 10)
    assert index.cells.shards()[1].max() > 1
    assert (
        values(index.search(queries_df, 10, len(rows), block_queries=100))
        == ground_truth
    )
    candidate_count = index.candidates_for(
        queries_df, 10, recall=0.95, sample_queries=100
    )
    actual = index.search(queries_df, 10, candidate_count)
    hits = set(values(actual, "query_id", "vec_id")) & {
        (row[0], row[2]) for row in ground_truth
    }
    assert candidate_count < len(rows) / 2 and len(hits) >= 0.9 * len(ground_truth)
    assert index.measure_recall(queries_df, actual, 10, 1000) == pytest.approx(
        len(hits) / len(ground_truth)
    )


def test_ignores_invalid_and_duplicate_vector_rows(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [-2.0, 0.5]), (4, [0.0, -0.25])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        valid_rows[0],
        (4, [9.0, 9.0]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    assert values(nearest_neighbours(vectors_df, vectors_df, 20)) == brute_force_search(
        valid_rows, valid_rows, 20
    )


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert (
        nearest_neighbours(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows), 5
        ).collect()
        == []
    )


def test_reaches_target_recall_on_sample_embeddings(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(sample_dir, "embeddings")
    ]
    ground_truth = brute_force_search(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )
    actual = values(queries.similar_embeddings(spark, sample_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in ground_truth]
    hits = {(row[0], *row[2:]) for row in actual} & {
        (row[0], *row[2:]) for row in ground_truth
    }
    assert len(hits) >= 0.9 * len(ground_truth)
