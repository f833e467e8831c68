"""Locality-sensitive hashing (LSH) for maximum inner product search, using Gaussian projections (Datar et al., 2004)
and query-directed multi-probing (Lv et al., 2007)."""

from dataclasses import dataclass, replace

import numpy as np

_WIDTH_EXPONENTS = (-14.0, 10.0)
_BISECTION_STEPS = 10


@dataclass(frozen=True)
class HashTables:
    """LSH tables that quantize random projections into slots of ``width``. A bucket combines one slot per projection.

    Indexed vectors are divided by ``max_norm`` and mapped onto the unit sphere with an extra coordinate, which is 0
    for queries. This reduces maximum inner product search to Euclidean nearest neighbour search (Bachrach et al., 2014).
    """

    directions: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    max_norm: float
    probes: int
    width: float = 1.0

    @classmethod
    def draw(
        cls,
        dimensions: int,
        max_norm: float,
        tables: int,
        cuts: int,
        probes: int,
        seed: int,
    ) -> "HashTables":
        rng = np.random.default_rng(seed)
        multipliers = rng.integers(-(2**63), 2**63, (tables, cuts + 1), np.int64)
        directions = rng.standard_normal((dimensions + 1, tables, cuts))
        return cls(
            directions, rng.random((tables, cuts)), multipliers, max_norm, probes
        )

    @property
    def dimensions(self) -> int:
        return len(self.directions) - 1

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        scaled = vectors / self.max_norm
        extra_coordinate = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return self._keys(
            np.floor(self._positions(np.column_stack([scaled, extra_coordinate])))
        )

    def probed_buckets(self, queries: np.ndarray) -> np.ndarray:
        """Return the keys of the ``probes`` lowest-cost buckets for each query and table, best first.

        A probed bucket is at most one slot away in each projection. Its cost is the sum of squared distances to the
        slot boundaries crossed; the higher the cost, the less likely it is to contain a neighbour. Costs never
        decrease, so pruning to the best ``probes`` after each projection still gives the global optimum.
        """
        normalized = queries / np.maximum(
            np.linalg.norm(queries, axis=1, keepdims=True), np.finfo(float).tiny
        )
        slots, fractions = np.divmod(
            self._positions(np.column_stack([normalized, np.zeros(len(normalized))])), 1
        )
        keys = self._keys(slots)[..., None]
        costs = np.zeros(keys.shape)
        for projection in range(slots.shape[2]):
            lower_distance = fractions[..., projection, None]
            key_step = self.multipliers[:, projection, None]
            costs = np.concatenate(
                [costs, costs + lower_distance**2, costs + (1 - lower_distance) ** 2],
                axis=2,
            )
            keys = np.concatenate([keys, keys - key_step, keys + key_step], axis=2)
            top_indices = np.argsort(costs, axis=2, kind="stable")[..., : self.probes]
            costs = np.take_along_axis(costs, top_indices, 2)
            keys = np.take_along_axis(keys, top_indices, 2)
        return keys

    def recall(
        self, queries: np.ndarray, neighbours: np.ndarray, query_indices: np.ndarray
    ) -> float:
        """Return the fraction of ``neighbours`` in a bucket probed by their query, ``queries[query_indices]``."""
        hits = (
            self.probed_buckets(queries)[query_indices]
            == self.buckets(neighbours)[..., None]
        )
        return hits.any(axis=(1, 2)).mean()

    def tuned(
        self,
        queries: np.ndarray,
        neighbours: np.ndarray,
        query_indices: np.ndarray,
        target_recall: float,
    ) -> "HashTables":
        """Return a copy with roughly the smallest slot width that reaches ``target_recall``, minimizing candidates."""
        low, high = _WIDTH_EXPONENTS
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            meets_target = (
                replace(self, width=2**mid).recall(queries, neighbours, query_indices)
                >= target_recall
            )
            low, high = (low, mid) if meets_target else (mid, high)
        return replace(self, width=2**high)

    def _positions(self, augmented_vectors: np.ndarray) -> np.ndarray:
        return (
            np.tensordot(augmented_vectors, self.directions, 1) / self.width
            + self.offsets
        )

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        """Hash slots to bucket keys. The hash is linear modulo 2^64, so moving to the next slot adds a constant."""
        return (slots.astype(np.int64) * self.multipliers[:, :-1]).sum(
            axis=2
        ) + self.multipliers[:, -1]
