import math

import numpy as np
import pytest

from ridegain.llm import neighbours
from tests.support import create_df, rows, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 22, 29, 64])
def test_probing_finds_all_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(0)
    flip_masks = (
        np.packbits(rng.random((5_000, 64)) < rng.random((5_000, 1)), axis=1)
        .view(np.uint64)
        .ravel()
    )
    query_code = rng.integers(2**64, dtype=np.uint64)
    matches = neighbours.SubstringTables(flip_masks ^ query_code).within(
        query_code, radius
    )
    assert (
        matches.tolist()
        == np.flatnonzero(np.bitwise_count(flip_masks) <= radius).tolist()
    )


@pytest.mark.parametrize("dimension", [24, 100])
def test_recall_on_vectors_with_unequal_norms(spark, dimension):
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(30, dimension))[
        rng.integers(30, size=3_000)
    ] + rng.normal(size=(3_000, dimension))
    embeddings = (
        (clustered * rng.uniform(0.5, 1.5, (3_000, 1)))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors_df = create_df(spark, VECTOR_SCHEMA, list(enumerate(embeddings.tolist())))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = neighbours.Index.build(vectors_df, max_sample=1_000)
    radius = index.radius_for(queries_df, 10)
    neighbours_df = index.search(queries_df, 10, radius, tile_rows=700)

    scores = embeddings @ embeddings.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3_000, 20)
        for vec_id in np.argsort(-scores[query_id])[:10]
    }
    hits = rows(neighbours_df, "query_id", "rank")
    recall = len(
        ground_truth & {(hit["query_id"], hit["vec_id"]) for hit in hits}
    ) / len(ground_truth)
    assert radius < 32 and recall >= 0.9
    assert index.recall_of(neighbours_df, queries_df, 10) == pytest.approx(recall)
    assert [hit["rank"] for hit in hits] == list(range(1, 11)) * 150
    assert [hit["score"] for hit in hits] == pytest.approx(
        [scores[hit["query_id"], hit["vec_id"]] for hit in hits]
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, (None, [5.0, 0.0]), *enumerate(invalid_vectors, 10)],
    ).selectExpr("*", "'x' AS code")
    neighbours_df = neighbours.Index.build(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), k=20, radius=0
    )
    assert collect_sorted_tuples(
        neighbours_df, "query_id", "rank", "vec_id", "score"
    ) == [(0, 1, 2, 2.0), (0, 2, 4, 2.0), (0, 3, 3, -1.0)]


@pytest.mark.parametrize("table", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, table):
    vectors_df = create_df(spark, VECTOR_SCHEMA, table)
    index = neighbours.Index.build(vectors_df)
    neighbours_df = index.search(vectors_df, 5, index.radius_for(vectors_df, 5))
    assert (
        neighbours_df.collect() == []
        and index.recall_of(neighbours_df, vectors_df, 5) == 1
    )
