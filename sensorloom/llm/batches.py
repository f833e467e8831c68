"""Helpers for processing Arrow batches in Python in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sensorloom.llm.columns import whole_text

_CHUNK_BYTES = 2**21


def chunk_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Yield the texts in order, in chunks of about 2 MiB. A text is never split across chunks."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    for start, stop in iter_group_bounds(end_offsets // _CHUNK_BYTES):
        yield texts[start:stop].to_pylist()


def map_texts(
    func: Callable[[list[str]], Iterable], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF. It must return one result per text; null counts as empty."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(list(func(chunk)), arrow_type) for chunk in chunk_texts(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(map_batch, return_type)(whole_text(text))


def iter_group_bounds(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) indices of each run of equal keys. All ``keys`` must have the same length."""
    boundaries = (
        np.flatnonzero(np.logical_or.reduce([key[1:] != key[:-1] for key in keys])) + 1
    )
    return pairwise([0, *boundaries.tolist(), len(keys[0])] if len(keys[0]) else [])


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at key boundaries. A key that spans several batches yields one slice per batch."""
    for batch in batches:
        key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        for start, stop in iter_group_bounds(*key_columns):
            yield tuple(column[start] for column in key_columns), batch[start:stop]
