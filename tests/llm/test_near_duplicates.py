import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sensorloom.llm import queries
from sensorloom.llm.components import connected_components
from sensorloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_duplicates,
)
from sensorloom.llm.weighted_sampling import weighted_minhash
from tests.llm.support import column, documents, prose
from tests.support import dicts, frame, sorted_tuples


def smallest_connected(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def brute_force_clusters(texts):
    texts = [text or "" for text in texts]

    def count_shingles(text):
        words = text.lower().split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )

    distinct_texts = set(texts)
    doc_freqs = Counter(
        shingle for text in distinct_texts for shingle in count_shingles(text)
    )
    smoothing = 1 + 0.01 * len(distinct_texts)
    idf = {
        shingle: 1 + math.log((len(distinct_texts) + smoothing) / (freq + smoothing))
        for shingle, freq in doc_freqs.items()
    }
    vectors = [
        {shingle: tf * idf[shingle] for shingle, tf in count_shingles(text).items()}
        for text in texts
    ]
    total_weights = [sum(vector.values()) for vector in vectors]

    def is_near_duplicate(a, b):
        overlap = sum(
            min(vectors[a][shingle], vectors[b][shingle])
            for shingle in vectors[a].keys() & vectors[b]
        )
        return overlap / (total_weights[a] + total_weights[b] - overlap) >= 0.8

    return smallest_connected(
        len(texts),
        [
            pair
            for pair in combinations(range(len(texts)), 2)
            if is_near_duplicate(*pair)
        ],
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_clusters_match_brute_force(spark):
    rng = random.Random(3)
    edit_chain = [prose(1, 120)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    boilerplate = prose(2, 80)
    boilerplate_texts = [
        f"{boilerplate} {prose(100 + variant, 16)}" for variant in range(15)
    ]
    texts = [
        *edit_chain,
        *(apply_random_edits(prose(3, 150), rng.randint(0, 5), rng) for _ in range(80)),
        *boilerplate_texts,
        *(f"{text} end" for text in boilerplate_texts),
        *(prose(200 + seed, 60) for seed in range(30)),
        *(
            prose(4, 40_000),
            apply_random_edits(prose(4, 40_000), 100, rng),
            prose(4, 20_000),
        ),
        *(
            "la " * 100,
            "la " * 90,
            "la " * 50,
            "Two words",
            "two  WORDS",
            "two",
            "",
            None,
            " \n",
        ),
    ]
    rng.shuffle(texts)
    cluster_ids = column(
        cluster_duplicates(documents(spark, texts), SimilarityConfig(tile_rows=4)),
        "class_id",
    )
    assert cluster_ids == brute_force_clusters(texts)
    assert 50 < len(set(cluster_ids)) < 110


def test_corpus_clusters_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = dicts(queries.read_corpus_table(spark, data_dir, "documents"), "doc_id")
    expected = [
        rows[index]["doc_id"]
        for index in brute_force_clusters([row["text"] for row in rows])
    ]
    assert (
        column(queries.near_duplicate_classes(spark, data_dir), "class_id") == expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(1, 100)
    rows = [
        (9, text),
        (-(2**62), f"{text} more"),
        (5, "alone"),
        (5, "alone"),
        (None, text),
        (None, text),
        (7, text),
    ]
    docs_df = frame(
        spark,
        "doc_id long, text string",
        ({"doc_id": doc_id, "text": text} for doc_id, text in rows),
    )
    docs_df = docs_df.withColumns(
        {name: lit("own") for name in ("class_id", "digest", "row", "place")}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_tuples(deduplicated_df, "doc_id", "digest") == [
        (None, "own"),
        (None, "own"),
        (-(2**62), "own"),
        (5, "own"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert dicts(cluster_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("scale", [1.0, 0.8, 0.3])
def test_minhash_collision_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(0)
    elements = np.arange(600, dtype=np.uint64)
    weights = rng.uniform(0.5, 20, 600)
    collision_rate = (
        weighted_minhash(elements, weights, 4000)
        == weighted_minhash(elements[60:], scale * weights[60:], 4000)
    ).mean()
    assert collision_rate == pytest.approx(
        scale * weights[60:].sum() / weights.sum(), abs=0.025
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(70, 99)),
        (65, 65),
        (66, 67),
        (67, 66),
    ]
    components_df = connected_components(
        frame(spark, "a long, b long", ({"a": a, "b": b} for a, b in edges))
    )
    expected = [
        (node, root)
        for node, root in enumerate(smallest_connected(100, edges))
        if node != root
    ]
    assert sorted_tuples(components_df, "node", "root") == expected
