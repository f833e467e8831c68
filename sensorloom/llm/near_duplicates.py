"""Near-duplicate detection using weighted MinHash over TF-IDF shingles, verified by weighted Jaccard similarity.

1. Exact duplicates are removed by digest, so each distinct text is weighted and counted once.
2. A text whose fraction of weight shared with the rest of the corpus is below the threshold cannot match and is
   pruned. The others get a signature from consistent weighted sampling, which is split into LSH bands.
3. Each member of an LSH bucket is verified against a single pivot, which resolves duplicate groups in linear time.
4. If a bucket still contains several clusters, members of different clusters are compared in tiles of bounded size.
   The result is the connected components of all verified pairs that share a bucket, without enumerating those pairs.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from sensorloom.llm.columns import whole_text
from sensorloom.llm.components import connected_components
from sensorloom.llm.shingle_weights import WeightedText, map_weighted_texts
from sensorloom.llm.weighted_sampling import band_keys, weighted_minhash, splitmix64
from sensorloom.operators.skew import skew_safe_join, broadcast_if_small
from sensorloom.scratch import materialize

_PROFILE_SCHEMA = (
    "doc_id long, rarity double, buckets array<long>, "
    "vector struct<shingles:binary,weights:binary,shared:double,total:double>"
)
_EPSILON = 1e-6
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search parameters for near-duplicate detection.

    A shingle is ``shingle_words`` consecutive lowercased, whitespace-separated words. With the default bands, a pair
    at the default threshold shares a bucket with probability 0.99995, and a pair at 0.85 with 0.9999996.
    ``idf_smoothing`` is the fraction of the corpus size added to each document frequency: boilerplate more common
    than that is downweighted, while a text is not treated as boilerplate just because it has duplicates. A tile
    holds about twice ``tile_rows`` texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    idf_smoothing: float = 0.01
    tile_rows: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows, self.tile_rows) < 1
        ):
            raise ValueError(
                "The threshold must lie above 0 and at most at 1, and all sizes must be positive."
            )


def cluster_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id`` and ``copy_of`` for each document.

    ``class_id`` is the smallest id in the document's cluster, and ``copy_of`` the smallest id with identical text.
    A cluster is a connected component of near-duplicate pairs. Null texts and texts without words form one cluster.
    Rows with a null key are ignored. Rows with the same integer key are treated as one document, using the text with
    the smallest digest.
    """
    texts = docs.select(
        col(key).cast("long").alias("doc_id"), whole_text(text).alias("text")
    ).dropna()
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    canonical_ids = materialize(_find_exact_duplicates(texts))
    profiles = _build_profiles(texts, canonical_ids, similarity)

    pivot_pairs = materialize(_assign_bucket_pivots(profiles))
    pivot_components = connected_components(
        _find_pivot_edges(pivot_pairs, profiles, similarity)
    )
    members = _relabel_clusters(
        pivot_pairs.withColumn("class_id", col("doc_id")), pivot_components
    )
    tile_components = connected_components(
        _find_cross_cluster_edges(materialize(members), profiles, similarity)
    )

    clusters = canonical_ids.select(
        "doc_id", "copy_of", col("copy_of").alias("class_id")
    )
    return _relabel_clusters(
        _relabel_clusters(clusters, pivot_components), tile_components
    ).select("doc_id", "class_id", "copy_of")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest key per cluster and all null-key rows, unchanged."""
    representative_ids = (
        cluster_duplicates(docs, similarity, key, text)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    digest = sha2(whole_text(text), 256).alias("digest")
    keyed_docs = docs.select(
        col(key).cast("long").alias("doc_id"), digest, struct("*").alias("row")
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy("digest"))
    deduped = (
        keyed_docs.join(representative_ids, "doc_id", "left_semi")
        .withColumn("place", row_num)
        .filter("place = 1")
    )
    return deduped.select("row.*").union(docs.filter(isnull(key)))


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    digests = texts.select("doc_id", "digest", octet_length("text").alias("bytes"))
    digests = digests.groupBy("doc_id").agg(
        F.min("digest").alias("digest"), F.max("bytes").alias("bytes")
    )
    digests = materialize(digests)
    min_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("copy_of"))
    return skew_safe_join(digests, min_ids, ["digest"], "inner").drop("digest")


def _build_profiles(
    texts: DataFrame, canonical_ids: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    is_canonical = col("doc_id") == col("copy_of")
    [[count, total_bytes]] = (
        canonical_ids.filter(is_canonical)
        .select(F.count("*"), zeroifnull(F.sum("bytes")))
        .collect()
    )
    distinct_texts = texts.join(
        broadcast_if_small(canonical_ids.filter(~is_canonical).select("doc_id")),
        "doc_id",
        "left_anti",
    )
    profiles = map_weighted_texts(
        distinct_texts,
        partial(_build_profile, similarity=similarity),
        _PROFILE_SCHEMA,
        count=count,
        total_bytes=total_bytes,
        width=similarity.shingle_words,
        smoothing=1 + similarity.idf_smoothing * count,
    )
    return _materialize_and_clean_shuffle(profiles)


def _build_profile(text: WeightedText, similarity: SimilarityConfig) -> dict | None:
    """Compute a text's LSH buckets and weight vector, or return None if it shares too little weight to match.

    Shingles unique to this text are merged into one element with their total weight, which preserves all similarities.
    """
    shingles = text.shingles[text.shared]
    weights = text.weights[text.shared]
    shared_weight = weights.sum()
    unique_weight = text.weights[~text.shared].sum()
    if shared_weight < (similarity.threshold - _EPSILON) * (
        shared_weight + unique_weight
    ):
        return None
    vector = (
        shingles.tobytes(),
        weights.astype(np.float32).tobytes(),
        shared_weight,
        shared_weight + unique_weight,
    )
    if unique_weight:
        shingles = np.append(
            shingles, splitmix64(np.array([text.doc_id]).view(np.uint64))
        )
        weights = np.append(weights, unique_weight)
    signature = weighted_minhash(
        shingles, weights, similarity.bands * similarity.band_rows, similarity.seed
    )
    buckets = band_keys(signature, similarity.bands)
    return {
        "doc_id": text.doc_id,
        "rarity": text.weights.mean(),
        "buckets": buckets,
        "vector": vector,
    }


def _assign_bucket_pivots(profiles: DataFrame) -> DataFrame:
    """Pair each non-pivot bucket member with the bucket's ``pivot``, the member with the lowest mean shingle weight."""
    members = profiles.select(
        "doc_id", "rarity", posexplode("buckets").alias("band", "bucket")
    )
    pivot = F.min(struct("rarity", "doc_id"))["doc_id"].alias("pivot")
    pivots = (
        members.groupBy("bucket")
        .agg(pivot, F.count("*").alias("size"))
        .filter("size > 1")
    )
    pivot_pairs = skew_safe_join(members, pivots, ["bucket"], "inner").filter(
        "doc_id != pivot"
    )
    return pivot_pairs.select("doc_id", "band", "bucket", "pivot")


def _find_pivot_edges(
    pivot_pairs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches):
        for batch in batches:
            pairs = zip(batch["vector"].to_pylist(), batch["pivot_vector"].to_pylist())
            is_match = pa.array(
                [_is_near_duplicate(a, b, similarity.threshold) for a, b in pairs],
                pa.bool_(),
            )
            yield batch.select(["doc_id", "pivot"]).filter(is_match)

    vectors = profiles.select("doc_id", "vector")
    candidates = (
        pivot_pairs.groupBy("doc_id")
        .agg(collect_set("pivot").alias("pivots"))
        .join(vectors, "doc_id")
    )
    candidates = candidates.select("doc_id", "vector", explode("pivots").alias("pivot"))
    pairs = skew_safe_join(
        candidates, vectors.toDF("pivot", "pivot_vector"), ["pivot"], "inner"
    )
    return pairs.mapInArrow(verify_pairs, "doc_id long, pivot long")


def _find_cross_cluster_edges(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find near-duplicate edges between different clusters that share a bucket.

    Members outside a bucket's largest cluster are hashed into the first ``outer`` slices, and members of that cluster
    into the remaining ``inner`` slices. A tile is a pair of slices, at least one of which is an outer slice.
    """
    cluster_sizes = members.groupBy("bucket", "class_id").count()
    outer_slices = ceil((F.sum("count") - F.max("count")) / similarity.tile_rows)
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("count", "class_id"))["class_id"].alias("largest"),
        outer_slices.alias("outer"),
        ceil(F.max("count") / similarity.tile_rows).alias("inner"),
    )
    n_outer = col("outer")
    n_inner = col("inner")
    in_largest = col("class_id") == col("largest")
    doc_hash = xxhash64("doc_id")
    sliced = skew_safe_join(
        members, bucket_stats.filter(n_outer > 0), ["bucket"], "inner"
    ).withColumns(
        {
            "slice": when(in_largest, n_outer + pmod(doc_hash, n_inner)).otherwise(
                pmod(doc_hash, n_outer)
            ),
            "other": explode(
                sequence(
                    lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
                )
            ),
        }
    )
    low = least("slice", "other").alias("low")
    high = greatest("slice", "other").alias("high")
    tiles = sliced.select(
        "bucket", low, high, "slice", "band", "doc_id", "class_id"
    ).join(profiles, "doc_id")
    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        lambda tile: _find_tile_edges(tile, similarity.threshold),
        "one long, other long",
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the edges between clusters within one tile.

    Skips pairs that are already connected, collided in an earlier band, or cannot share enough weight to match.
    """
    band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
    slices = tile["slice"].to_numpy()
    clusters = tile["class_id"].to_numpy().copy()
    prev_buckets = (
        tile["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1)[:, :band]
    )
    vectors = tile["vector"].to_pylist()
    shared, total = (
        np.array([vector[name] for vector in vectors]) for name in ("shared", "total")
    )
    pending, edges = slices == high, []
    for i in np.flatnonzero(slices == low):
        pending[i] = False
        can_match = _meets_jaccard_threshold(
            np.minimum(shared, shared[i]), total + total[i], threshold
        )
        for j in np.flatnonzero(
            pending
            & can_match
            & (clusters != clusters[i])
            & (prev_buckets != prev_buckets[i]).all(axis=1)
        ):
            if clusters[i] != clusters[j] and _is_near_duplicate(
                vectors[i], vectors[j], threshold
            ):
                edges.append((clusters[i], clusters[j]))
                clusters[clusters == clusters[j]] = clusters[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])


def _is_near_duplicate(a: dict, b: dict, threshold: float) -> bool:
    shingles = [np.frombuffer(vector["shingles"], np.uint64) for vector in (a, b)]
    _, *common_indices = np.intersect1d(
        *shingles, assume_unique=True, return_indices=True
    )
    weights = [
        np.frombuffer(vector["weights"], np.float32)[indices]
        for vector, indices in zip((a, b), common_indices)
    ]
    return bool(
        _meets_jaccard_threshold(
            np.minimum(*weights).sum(dtype=float), a["total"] + b["total"], threshold
        )
    )


def _meets_jaccard_threshold(
    overlap: np.ndarray, combined_weight: np.ndarray, threshold: float
) -> np.ndarray:
    """Check whether weighted Jaccard similarity, sum(min weights) / sum(max weights), reaches ``threshold``."""
    return overlap >= (threshold - _EPSILON) * (combined_weight - overlap)


def _relabel_clusters(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_safe_join(
        df, components.withColumnRenamed("node", "class_id"), ["class_id"]
    )
    return joined.withColumn("class_id", coalesce("root", "class_id")).drop("root")


def _materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files right away, not at a later garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        materialized = materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialized
