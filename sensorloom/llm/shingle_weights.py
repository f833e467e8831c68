"""Corpus-wide TF-IDF weights for word shingles, with exact document frequencies.

One row per shingle would shuffle many times the input size, so documents are hash-partitioned into blocks of a few
megabytes instead. Each block pre-aggregates its shingle counts and sends them, packed, to the task for their hash
range, which returns corpus-wide counts in the same order. Even a very common shingle is sent only once per block.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from sensorloom.llm.batches import iter_group_bounds

BLOCK_BYTES = 2**22

_HASH_MULTIPLIER = np.uint64(0x9FB21C651E98DF25)


class WeightedText(NamedTuple):
    """A text's sorted shingle hashes, their TF-IDF weights, and a mask of those that also occur in another text."""

    doc_id: int
    shingles: np.ndarray
    weights: np.ndarray
    shared: np.ndarray


def map_weighted_texts(
    texts: DataFrame,
    function: Callable[[WeightedText], dict | None],
    schema: str,
    *,
    count: int,
    total_bytes: int,
    width: int,
    smoothing: float,
) -> DataFrame:
    """Apply ``function`` to each TF-IDF-weighted text and return the resulting rows, skipping ``None``.

    ``texts`` holds ``count`` texts with columns ``doc_id``, ``digest`` and ``text``. A shingle with term frequency tf
    and document frequency df has weight tf * (1 + ln((count + smoothing) / (df + smoothing))).
    """
    num_blocks = max(
        math.ceil(total_bytes / BLOCK_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def count_block_shingles(block: pa.Table) -> pa.Table:
        all_shingles = np.concatenate(
            [shingles for _, shingles, _ in _shingle_documents(block, width)]
        )
        distinct_shingles, counts = np.unique(all_shingles, return_counts=True)
        range_ids = ((distinct_shingles >> 32) * np.uint64(num_blocks) >> 32).astype(
            np.int64
        )
        bounds = list(iter_group_bounds(range_ids))
        return pa.table(
            {
                "range": [range_ids[start] for start, _ in bounds],
                "block": pa.repeat(block["block"][0], len(bounds)),
                "shingles": [
                    _pack(distinct_shingles[start:stop]) for start, stop in bounds
                ],
                "counts": [
                    _pack(counts[start:stop].astype(np.uint32))
                    for start, stop in bounds
                ],
            }
        )

    def apply_weights(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        doc_ids, shingles, term_frequencies = zip(*_shingle_documents(block, width))
        counts = np.concatenate(
            [
                _unpack(data, np.int64)
                for data in global_counts.sort_by("range")["counts"].to_pylist()
            ]
        )
        _, inverse = np.unique(np.concatenate(shingles), return_inverse=True)
        doc_frequencies = np.split(
            counts[inverse], np.cumsum([len(doc_shingles) for doc_shingles in shingles])
        )
        rows = (
            function(
                WeightedText(
                    doc_id,
                    doc_shingles,
                    tf * (1 + np.log((count + smoothing) / (df + smoothing))),
                    df > 1,
                )
            )
            for doc_id, doc_shingles, tf, df in zip(
                doc_ids, shingles, term_frequencies, doc_frequencies
            )
        )
        return pa.Table.from_pylist(
            [row for row in rows if row is not None], arrow_schema
        )

    partitioned = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_blocks))
    ).repartition(num_blocks, "block")
    partial_counts = partitioned.groupBy("block").applyInArrow(
        count_block_shingles, "range long, block long, shingles binary, counts binary"
    )
    by_range = partial_counts.repartition(num_blocks, "range").groupBy("range")
    global_counts = by_range.applyInArrow(
        _count_document_frequencies, "range long, block long, counts binary"
    )
    return (
        partitioned.groupBy("block")
        .cogroup(global_counts.groupBy("block"))
        .applyInArrow(apply_weights, schema)
    )


def _count_document_frequencies(questions: pa.Table) -> pa.Table:
    shingles = [_unpack(data, np.uint64) for data in questions["shingles"].to_pylist()]
    counts = np.concatenate(
        [_unpack(data, np.uint32) for data in questions["counts"].to_pylist()]
    )
    _, inverse = np.unique(np.concatenate(shingles), return_inverse=True)
    totals = np.bincount(inverse, counts).astype(np.int64)[inverse]
    totals_by_block = np.split(
        totals,
        np.cumsum([len(block_shingles) for block_shingles in shingles[:-1]], dtype=int),
    )
    return questions.select(["range", "block"]).append_column(
        "counts", pa.array(map(_pack, totals_by_block), pa.binary())
    )


def _shingle_documents(
    block: pa.Table, width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each document's id, distinct shingles and their counts. A text under ``width`` words forms one shingle."""
    block = block.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
    doc_ids = block["doc_id"].to_numpy()
    texts = block["text"].to_pylist()
    for start, _ in iter_group_bounds(doc_ids):
        words = texts[start].lower().split()
        words += [""] * (width - len(words))
        hashes = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
        )
        shingles = hashes[: len(words) - width + 1]
        for offset in range(1, width):
            shingles = (shingles ^ shingles >> 29) * _HASH_MULTIPLIER + hashes[
                offset : offset + len(shingles)
            ]
        yield int(doc_ids[start]), *np.unique(shingles, return_counts=True)


def _pack(values: np.ndarray) -> bytes:
    """Serialize ``values`` by byte plane, so the high bytes shared by adjacent values compress well in the shuffle."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.frombuffer(planes.T.tobytes(), dtype)
