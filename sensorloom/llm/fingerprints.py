"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, 2017).

Texts that compress well together produce similar LZ78 dictionaries. The Jaccard similarity of their phrase sets
therefore behaves like a compression distance, and can be estimated from a small bottom-k MinHash signature per text.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    arrow_udf,
    lower,
    lpad,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from xxhash import xxh32_intdigest

from sensorloom.llm.batches import chunk_texts
from sensorloom.llm.columns import whole_text, with_struct_fields

SIGNATURE_SIZE = 128


def with_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add fingerprint columns. ``columns`` maps output columns to text columns, by default ``fingerprint`` to ``text``.

    A fingerprint holds the ``size`` smallest 32-bit phrase hashes of the full text, in ascending order. Identical texts
    have identical fingerprints and are parsed once per batch. Null or empty text gives an empty fingerprint.
    """
    columns = columns or {"fingerprint": "text"}
    output_cols = list(columns)

    def fingerprint_batch(*texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(texts).dictionary_encode()
        signatures = [
            _compute_signature(text, size)
            for chunk in chunk_texts(encoded.dictionary)
            for text in chunk
        ]
        signature_array = pa.array(signatures, pa.list_(pa.int32()))
        indices_by_column = np.split(encoded.indices.to_numpy(), len(texts))
        return pa.StructArray.from_arrays(
            [signature_array.take(indices) for indices in indices_by_column],
            output_cols,
        )

    schema = StructType(
        [StructField(name, ArrayType(IntegerType())) for name in output_cols]
    )
    return with_struct_fields(
        docs, arrow_udf(fingerprint_batch, schema)(*map(whole_text, columns.values()))
    )


def likeness(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from fingerprints of the given ``size``.

    The estimate is the fraction of the union's smallest hashes that occur in both. Two empty texts have similarity 1.
    """
    union_signature = F.slice(sort_array(array_union(left, right)), 1, size)
    shared_hashes = array_intersect(union_signature, array_intersect(left, right))
    return when(array_size(union_signature) == 0, 1.0).otherwise(
        array_size(shared_hashes) / array_size(union_signature)
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per hash."""
    hex_hashes = transform(
        fingerprint, lambda value: lpad(F.hex(value.cast("long") + 2**31), 8, "0")
    )
    return lower(array_join(hex_hashes, ""))


def _compute_signature(text: str, size: int) -> np.ndarray:
    """Return the ``size`` smallest distinct LZ78 phrase hashes. Each phrase is the shortest unseen prefix of the rest."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    hashes = np.fromiter(
        map(xxh32_intdigest, map(str.encode, phrases)), np.uint32, len(phrases)
    ).view(np.int32)
    hashes.sort()
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))[:size].copy()
