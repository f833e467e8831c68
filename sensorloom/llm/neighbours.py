"""Nearest neighbour search by inner product, using multi-probe LSH for candidates and exact scores for ranking.

Buckets from all hash tables are partitioned into cells of bounded size, and hot buckets are salted across several
cells. Each query is routed to the cells that contain its probed buckets. A task holds one cell's vectors in memory
and streams the queries against them, so candidate pairs are never materialized as rows.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
    zeroifnull,
)

from sensorloom.llm.batches import iter_group_bounds, split_batches_by_key
from sensorloom.llm.learning import bounded_sample
from sensorloom.llm.stable_hashing import HashTables
from sensorloom.llm.weighted_sampling import splitmix64
from sensorloom.scratch import materialize

_CELL_ASSIGNMENT_SCHEMA = "cell long, is_query boolean, vec_id long, vector array<double>, buckets array<long>"
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_VALUES_PER_CELL = 2**21
_MAX_HOT_BUCKETS = 100_000
_QUERY_BATCH_SIZE = 256
_EPSILON = 1e-10


@dataclass(frozen=True)
class SearchConfig:
    """LSH search settings. Each query probes ``probes`` buckets in each of ``tables`` hash tables.

    The slot width is tuned so that a sample of ``tuning_queries`` queries reaches ``recall`` against brute force.
    """

    neighbours: int = 20
    recall: float = 0.96
    tables: int = 8
    probes: int = 64
    tuning_queries: int = 256
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    config: SearchConfig = SearchConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the approximate nearest neighbours of each query as ``query_id, rank, vec_id, score``.

    ``score`` is the double-precision inner product of the original vectors, and ties go to the smaller id. A candidate
    with the same id as the query is excluded. Queries with too few LSH results fall back to brute force, so each gets
    ``config.neighbours`` rows, or one per candidate if there are fewer.

    Rows are dropped if their key is null, or their vector is null, all zeros or contains a null or non-finite value.
    Duplicate keys are resolved by keeping the smallest vector. Shorter vectors are treated as zero-padded.
    """
    queries, candidates = (
        materialize(_select_valid_vectors(df, key, vector))
        for df in (queries, candidates)
    )
    stats = _compute_index_stats(candidates)
    tables = _fit_hash_tables(queries, candidates, stats, config)
    lsh_matches = materialize(
        _probe(queries, candidates, tables, stats, config.neighbours)
    )
    complete_query_ids = lsh_matches.filter(col("rank") == config.neighbours).select(
        col("query_id").alias("vec_id")
    )
    fallback_queries = materialize(
        queries.join(complete_query_ids, "vec_id", "left_anti")
    )
    if fallback_queries.count() == 0:
        return lsh_matches
    complete_matches = lsh_matches.join(
        fallback_queries.select(col("vec_id").alias("query_id")),
        "query_id",
        "left_anti",
    )
    return complete_matches.unionByName(
        _scan(fallback_queries, candidates, stats, config.neighbours)
    )


def exact_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    neighbours: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the ground truth for ``nearest_neighbours``, using a blockwise brute-force search."""
    candidates = materialize(_select_valid_vectors(candidates, key, vector))
    return _scan(
        _select_valid_vectors(queries, key, vector),
        candidates,
        _compute_index_stats(candidates),
        neighbours,
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    hits = exact.join(
        approximate.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.select(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


@dataclass(frozen=True)
class _IndexStats:
    rows: int
    dimensions: int
    max_norm: float
    cores: int

    def cells(self, replication_factor: int) -> int:
        return max(
            3 * self.cores,
            math.ceil(
                replication_factor * self.rows * self.dimensions / _VALUES_PER_CELL
            ),
        )


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    df = df.select(
        col(key).cast("long").alias("vec_id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    valid_df = df.filter(
        isnotnull("vec_id") & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _compute_index_stats(candidates: DataFrame) -> _IndexStats:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    num_rows, dimensions, max_norm = candidates.select(
        count("*"), F.max(F.size("vector")), sqrt(F.max(squared_norm))
    ).first()
    return _IndexStats(
        num_rows,
        dimensions or 1,
        max_norm or 1.0,
        candidates.sparkSession.sparkContext.defaultParallelism,
    )


def _fit_hash_tables(
    queries: DataFrame, candidates: DataFrame, size: _IndexStats, config: SearchConfig
) -> HashTables:
    """Build hash tables tuned to the target recall. Projections per table grow with row count to keep buckets small."""
    num_projections = math.ceil(0.75 * math.log2(size.rows + 2))
    tables = HashTables.draw(
        size.dimensions,
        size.max_norm,
        config.tables,
        num_projections,
        config.probes,
        config.seed,
    )
    sample = (
        bounded_sample(queries, config.tuning_queries, "vec_id")
        .toArrow()
        .sort_by("vec_id")
    )
    ground_truth = _scan(
        queries.sparkSession.createDataFrame(sample, queries.schema),
        candidates,
        size,
        config.neighbours,
    )
    true_neighbours = (
        candidates.join(broadcast(ground_truth), "vec_id")
        .select("query_id", "vector")
        .toArrow()
    )
    if true_neighbours.num_rows == 0:
        return tables
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), true_neighbours["query_id"].to_numpy()
    )
    return tables.tuned(
        *(_to_matrix(rows, size.dimensions) for rows in (sample, true_neighbours)),
        query_indices,
        config.recall,
    )


def _probe(
    queries: DataFrame,
    candidates: DataFrame,
    tables: HashTables,
    size: _IndexStats,
    neighbours: int,
) -> DataFrame:
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        keys = tables.buckets(
            _to_matrix(pa.table({"vector": vectors}), tables.dimensions)
        )
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
            pa.list_(pa.int64())
        )

    hashed = materialize(
        candidates.withColumn(
            "buckets", arrow_udf(compute_buckets, "array<long>")("vector")
        )
    )
    entries = hashed.select("vec_id", "vector", explode("buckets").alias("bucket"))
    num_tables = len(tables.offsets)
    num_cells = size.cells(num_tables)
    hot_threshold = math.ceil(
        num_tables * (size.rows + 1) / min(4 * num_cells, _MAX_HOT_BUCKETS)
    )
    hot_buckets = (
        entries.groupBy("bucket").count().filter(col("count") > hot_threshold).toArrow()
    )
    hot_keys, hot_counts = (column.to_numpy() for column in hot_buckets.columns)

    def get_salt_counts(buckets: np.ndarray) -> np.ndarray:
        """Return the number of consecutive cells that each bucket is salted across."""
        row_counts = (
            pc.take(hot_counts, pc.index_in(buckets, pa.array(hot_keys)))
            .fill_null(1)
            .to_numpy()
        )
        return np.minimum(num_cells, -(-row_counts // hot_threshold))

    def assign_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            salts = splitmix64(batch["vec_id"].to_numpy().view(np.uint64)).view(
                np.int64
            ) % get_salt_counts(buckets)
            yield _build_assignment_batch(
                batch,
                (buckets % num_cells + salts) % num_cells,
                False,
                np.arange(len(batch) + 1),
                buckets,
            )

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                chunk = batch[start : start + _QUERY_BATCH_SIZE]
                probed = tables.probed_buckets(
                    _to_matrix(chunk, tables.dimensions)
                ).ravel()
                salt_counts = get_salt_counts(probed)
                probe_indices = np.repeat(np.arange(len(probed)), salt_counts)
                salts = (
                    np.arange(len(probe_indices))
                    - (np.cumsum(salt_counts) - salt_counts)[probe_indices]
                )
                query_indices, cell_ids = (
                    probe_indices // (len(probed) // len(chunk)),
                    (probed[probe_indices] % num_cells + salts) % num_cells,
                )
                order = np.lexsort((cell_ids, query_indices))
                starts = [
                    start
                    for start, _ in iter_group_bounds(
                        query_indices[order], cell_ids[order]
                    )
                ]
                first_indices = order[starts]
                offsets = np.array([*starts, len(order)])
                yield _build_assignment_batch(
                    chunk.take(query_indices[first_indices]),
                    cell_ids[first_indices],
                    True,
                    offsets,
                    probed[probe_indices[order]],
                )

    return _rank(
        entries.mapInArrow(assign_candidates, _CELL_ASSIGNMENT_SCHEMA).union(
            queries.mapInArrow(route_queries, _CELL_ASSIGNMENT_SCHEMA)
        ),
        num_cells,
        size,
        neighbours,
    )


def _build_assignment_batch(
    batch: pa.RecordBatch,
    cell_ids: np.ndarray,
    is_query: bool,
    offsets: np.ndarray,
    buckets: np.ndarray,
) -> pa.RecordBatch:
    columns = {
        "cell": cell_ids,
        "is_query": np.full(len(batch), is_query),
        "vec_id": batch["vec_id"],
    }
    return pa.record_batch(
        columns
        | {
            "vector": batch["vector"],
            "buckets": pa.ListArray.from_arrays(offsets, buckets),
        }
    )


def _scan(
    queries: DataFrame, candidates: DataFrame, size: _IndexStats, neighbours: int
) -> DataFrame:
    """Run a brute-force search by treating all candidates as a single bucket salted across all cells."""
    num_cells = size.cells(1)
    bucket = array(lit(0).cast("long")).alias("buckets")
    cell_id = pmod(xxhash64("vec_id"), lit(num_cells)).alias("cell")
    assigned_candidates = candidates.select(
        cell_id, lit(False).alias("is_query"), "vec_id", "vector", bucket
    )
    replicated_queries = queries.select(
        explode(sequence(lit(0), lit(num_cells - 1))),
        lit(True),
        "vec_id",
        "vector",
        bucket,
    )
    return _rank(
        assigned_candidates.union(replicated_queries), num_cells, size, neighbours
    )


def _rank(
    assignments: DataFrame, num_cells: int, size: _IndexStats, neighbours: int
) -> DataFrame:
    """Search each cell and merge the top-k results. Duplicates from different tables share a rank and are removed."""
    partitioned = assignments.repartition(num_cells, "cell").sortWithinPartitions(
        "cell", "is_query"
    )
    matches = partitioned.mapInArrow(
        partial(_search_cells, size=size, neighbours=neighbours), _MATCH_SCHEMA
    )
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= neighbours).distinct()


def _search_cells(
    batches: Iterable[pa.RecordBatch], size: _IndexStats, neighbours: int
) -> Iterator[pa.RecordBatch]:
    loaded_cell_id = None
    for (cell_id, is_query), keyed_batches in groupby(
        split_batches_by_key(batches, "cell", "is_query"), lambda pair: pair[0]
    ):
        if not is_query:
            loaded_cell_id, index = cell_id, _CellIndex(
                pa.Table.from_batches([batch for _, batch in keyed_batches]), size
            )
        elif loaded_cell_id == cell_id:
            yield from (index.best_for(batch, neighbours) for _, batch in keyed_batches)


class _CellIndex:
    """In-memory index of one cell's vectors, sorted by bucket."""

    def __init__(self, entries: pa.Table, size: _IndexStats):
        self._size = size
        self._ids, first_indices, inverse = np.unique(
            entries["vec_id"].to_numpy(), return_index=True, return_inverse=True
        )
        self._vectors = _to_matrix(entries.take(first_indices), size.dimensions)
        buckets = pc.list_flatten(entries["buckets"]).to_numpy()
        order = np.argsort(buckets)
        self._buckets = buckets[order]
        self._members = inverse[order]

    def best_for(self, queries: pa.RecordBatch, neighbours: int) -> pa.RecordBatch:
        ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(queries, self._size.dimensions)
        probed = (buckets.values.to_numpy() for buckets in queries["buckets"])
        match_indices, scores = zip(
            *map(partial(self._best, neighbours), ids, vectors, probed)
        )
        query_ids = np.repeat(ids, [len(indices) for indices in match_indices])
        columns = [
            query_ids,
            self._ids[np.concatenate(match_indices)],
            np.concatenate(scores),
        ]
        return pa.record_batch(columns, names=["query_id", "vec_id", "score"])

    def _best(
        self, k: int, query_id: int, query: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts, stops = (
            np.searchsorted(self._buckets, buckets, side) for side in ("left", "right")
        )
        sizes = stops - starts
        is_candidate = np.zeros(len(self._ids), bool)
        is_candidate[
            self._members[
                np.repeat(stops - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
            ]
        ] = True
        indices = np.flatnonzero(is_candidate)
        indices = indices[self._ids[indices] != query_id]
        if len(indices) > k:
            # Rounding in a matrix product depends on row position, so use it only to prefilter candidates.
            approx_scores = self._vectors[indices] @ query
            tolerance = _EPSILON * self._size.max_norm * np.linalg.norm(query)
            indices = indices[
                approx_scores >= np.partition(approx_scores, -k)[-k] - tolerance
            ]
        scores = np.cumsum(self._vectors[indices] * query, axis=1)[:, -1]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return indices[top_k], scores[top_k]


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Convert the ``vector`` column to a matrix, zero-padding or truncating each row to ``dimensions``.

    Truncation does not affect scores, because every candidate is zero beyond ``dimensions``.
    """
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    mask = np.arange(lengths.max(initial=dimensions)) < lengths[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = pc.list_flatten(rows["vector"]).to_numpy()
    return matrix[:, :dimensions]
