from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sensorloom.llm import queries
from sensorloom.llm.neighbours import (
    SearchConfig,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from sensorloom.llm.stable_hashing import HashTables
from tests.support import dicts, frame, sorted_tuples


def embeddings(spark, rows):
    return frame(
        spark,
        "vec_id long, embedding array<float>",
        ({"vec_id": k, "embedding": v} for k, v in rows),
    )


def brute_force_neighbours(vectors, k=20):
    """Return the exact top-k (query_id, rank, vec_id, score) tuples, using every 20th vector as a query."""
    vectors = np.array(vectors, np.float32).astype(float)
    rows = []
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def collect_neighbours(neighbours_df):
    return sorted_tuples(neighbours_df, "query_id", "rank", "vec_id", "score")


def test_corpus_search_meets_recall_target_with_exact_scores(spark, data_root):
    data_dir = data_root / "sf0.1"
    embedding_rows = dicts(
        queries.read_corpus_table(spark, data_dir, "embeddings"), "vec_id"
    )
    expected = brute_force_neighbours([row["embedding"] for row in embedding_rows])
    actual = collect_neighbours(queries.embedding_neighbours(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    hits = {(query_id, vec_id, score) for query_id, _, vec_id, score in actual} & {
        (q, v, score) for q, _, v, score in expected
    }
    assert len(hits) >= 0.93 * len(expected)


def test_handles_clustered_vectors_with_varying_norms_and_heavy_skew(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 16))[rng.integers(30, size=3000)] + 0.1 * rng.normal(
        size=(3000, 16)
    )
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = 3 * vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    exact_df = exact_neighbours(queries_df, embeddings_df)
    approx_df = nearest_neighbours(
        queries_df, embeddings_df, SearchConfig(tuning_queries=100)
    )
    assert collect_neighbours(exact_df) == brute_force_neighbours(vectors)
    assert recall(approx_df, exact_df) >= 0.9
    assert [
        row[2] for row in collect_neighbours(approx_df.filter("query_id = 0"))
    ] == list(range(3, 63, 3))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (2, [2.0]),
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    ).withColumn("score", lit("x"))
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10"),
        embeddings_df,
        SearchConfig(recall=0.1, probes=1),
    )
    assert collect_neighbours(neighbours_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    neighbours_df = nearest_neighbours(embeddings(spark, []), embeddings(spark, []))
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert collect_neighbours(neighbours_df) == []


@pytest.mark.parametrize("probes", [1, 30])
def test_probes_buckets_in_order_of_distance(probes):
    hash_tables = HashTables.draw(
        dimensions=3, max_norm=1.0, tables=1, cuts=5, probes=probes, seed=1
    )
    query = np.array([0.6, 0.0, 0.8])
    slots, fractions = np.divmod(
        query @ hash_tables.directions[:3, 0] + hash_tables.offsets[0], 1
    )
    perturbations = np.array(list(product((-1, 0, 1), repeat=5)))
    costs = (
        (perturbations == -1) * fractions**2
        + (perturbations == 1) * (1 - fractions) ** 2
    ).sum(axis=1)
    bucket_keys = (slots.astype(int) + perturbations) @ hash_tables.multipliers[
        0, :-1
    ] + hash_tables.multipliers[0, -1]
    assert (
        hash_tables.probed_buckets(query[None]).ravel().tolist()
        == bucket_keys[np.argsort(costs)[:probes]].tolist()
    )
