"""Improved consistent weighted sampling (Ioffe, 2010).

The probability that two weighted sets produce the same sample equals their weighted Jaccard similarity.
"""

import numpy as np

_CHUNK_SIZE = 256
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values to pseudorandom ones with the SplitMix64 mixing function."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, num_samples: int, seed: int = 0
) -> np.ndarray:
    """Return a signature of ``num_samples`` 64-bit hashes for a set of 64-bit ``elements`` with positive ``weights``."""
    sample_seeds = splitmix64(
        splitmix64(np.full(num_samples, seed, np.uint64))
        + np.arange(num_samples, dtype=np.uint64)
    )[:, None]
    sample_idx = np.arange(num_samples)
    min_log_a = np.full(num_samples, np.inf)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(elements), _CHUNK_SIZE):
        chunk = elements[start : start + _CHUNK_SIZE]
        hashes = splitmix64(sample_seeds ^ chunk)
        u = [
            _bits_to_uniform(bits >> shift)
            for bits in (hashes, splitmix64(hashes))
            for shift in (0, 21, 42)
        ]
        r = -np.log(u[0] * u[1])
        c = -np.log(u[2] * u[3])
        beta = u[4]
        t = np.floor(
            np.log(weights[start : start + _CHUNK_SIZE], dtype=np.float32) / r + beta
        )
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=1)
        chunk_signature = splitmix64(chunk[min_idx]) + t[sample_idx, min_idx].astype(
            np.int64
        ).view(np.uint64)
        signature = np.where(
            log_a[sample_idx, min_idx] < min_log_a, chunk_signature, signature
        )
        min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
    return signature


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed 64-bit key per LSH band, hashed from the band index and all of the band's samples."""
    keys = splitmix64(np.arange(num_bands, dtype=np.uint64))
    for row in signature.reshape(-1, num_bands):
        keys = splitmix64(keys ^ row)
    return keys.view(np.int64)


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Map the lowest 21 bits to a float in the open interval (0, 1)."""
    return ((bits.astype(np.int32) & 0x1FFFFF).astype(np.float32) + 0.5) * 2.0**-21
