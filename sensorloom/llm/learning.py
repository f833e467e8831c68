"""Shared utilities for training small models: word shapes, a bounded cache, deterministic sampling and an optimizer."""

import pickle
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

_MAX_CACHE_ENTRIES = 2**18
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1++")


class BoundedCache(dict):
    """Memoize a single-argument function. The cache is cleared when full to bound memory use."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._function(key)
        return value


def _character_class(code: int) -> str:
    character = chr(code)
    if character.isalpha():
        return "X" if character.isupper() else "x"
    return "d" if character.isdigit() else character


_CHARACTER_CLASS_CACHE = BoundedCache(_character_class)


def full_shape(word: str) -> str:
    """Replace uppercase letters with X, other letters with x and digits with d: ``Ab-12`` becomes ``Xx-dd``."""
    return word.translate(_CHARACTER_CLASS_CACHE)


def short_shape(shape: str) -> str:
    """Collapse runs of the same character in a full shape: ``Xx-dd`` becomes ``Xx-d``."""
    return _REPEATED_CHAR_PATTERN.sub(r"\1", shape)


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows, selected by a hash of ``keys``."""
    return df.orderBy(xxhash64(*keys), *keys).limit(size)


def fit_on_executor(sample: DataFrame, fit_fn: Callable[[pa.Table], dict]) -> dict:
    """Run ``fit_fn`` on a bounded ``sample`` in a single task, collecting only the model fields to the driver."""

    def fit_partition(batches):
        if batches := list(batches):
            yield pa.record_batch(
                {"fields": [pickle.dumps(fit_fn(pa.Table.from_batches(batches)))]}
            )

    results = sample.repartition(1).mapInArrow(fit_partition, "fields binary").collect()
    return (
        pickle.loads(results[0].fields)
        if results
        else fit_fn(to_arrow_schema(sample.schema).empty_table())
    )


def minimize(
    gradient: Callable[[np.ndarray], np.ndarray],
    x0: np.ndarray,
    l1: np.ndarray | float = 0.0,
    steps: int = 100,
) -> np.ndarray:
    """Minimize a smooth loss with an ``l1`` penalty using resilient propagation (Rprop), starting from ``x0``.

    Each weight has its own step size, which grows while its gradient keeps the same sign and shrinks when the sign
    flips, so features need no scaling. A penalized weight is clipped to zero instead of crossing it, and stays at
    zero while the magnitude of its gradient does not exceed the penalty.
    """
    weights = x0.astype(float)
    step_sizes = np.full(len(x0), 0.02)
    last_direction = np.zeros(len(x0))
    for _ in range(steps):
        grad = gradient(weights)
        direction = np.sign(
            np.where(
                weights == 0,
                grad - np.clip(grad, -l1, l1),
                grad + l1 * np.sign(weights),
            )
        )
        sign_flipped = direction * last_direction < 0
        step_sizes = np.clip(
            step_sizes
            * np.select(
                [sign_flipped, direction * last_direction > 0], [0.5, 1.2], 1.0
            ),
            1e-6,
            1.0,
        )
        last_direction = np.where(sign_flipped, 0.0, direction)
        new_weights = weights - last_direction * step_sizes
        weights = np.where((new_weights * weights < 0) & (l1 > 0), 0.0, new_weights)
    return weights
