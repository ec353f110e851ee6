"""A cuckoo filter over 64-bit keys (Fan et al., "Cuckoo filter: practically better than Bloom", 2014)."""

from __future__ import annotations

import numpy as np

from starloom.llm.arrays import mix64

SLOTS, FINGERPRINT_BITS = 4, 16
MAX_KICKS = 500


class CuckooFilter:
    """Approximate membership filter with no false negatives and a false positive rate of about 1 in 10,000.

    A key's fingerprint is stored in one of two buckets, each of which can be derived from the other and
    the fingerprint. This allows fingerprints to be relocated without their keys, and supports deletion.
    """

    def __init__(self, data: bytes):
        self._table = np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter from distinct keys, with spare capacity for nearly as many more."""
        num_buckets = 1 << (2 * len(keys) // SLOTS).bit_length()
        while not (
            cuckoo := cls(bytes(num_buckets * SLOTS * FINGERPRINT_BITS // 8))
        ).insert(keys):
            num_buckets *= 2
        return cuckoo

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(keys)
        candidates = np.hstack(
            [self._table[buckets], self._table[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys that are not yet present. Return False on overflow, after which the filter must be rebuilt."""
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket. A full bucket evicts an entry, which moves to its alternate bucket.
            targets, indices = np.unique(buckets, return_index=True)
            is_free = self._table[targets] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS, size=len(targets)),
            )
            self._table[targets, slots], fingerprints[indices] = (
                fingerprints[indices],
                self._table[targets, slots],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                self._other(buckets, fingerprints)[fingerprints != 0],
            )
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys, which must be present in the filter."""
        fingerprints, buckets = self._locate(keys)
        for _ in range(2):
            while (matches := self._table[buckets] == fingerprints[:, None]).any():
                match_indices = np.flatnonzero(matches.any(axis=1))
                to_delete = match_indices[
                    np.unique(buckets[match_indices], return_index=True)[1]
                ]
                self._table[buckets[to_delete], matches[to_delete].argmax(axis=1)] = 0
                fingerprints = np.delete(fingerprints, to_delete)
                buckets = np.delete(buckets, to_delete)
            buckets = self._other(buckets, fingerprints)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys.astype(np.uint64))
        fingerprints = np.maximum(hashes >> np.uint64(64 - FINGERPRINT_BITS), 1).astype(
            np.uint16
        )
        return fingerprints, hashes % np.uint64(len(self._table))

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ mix64(fingerprints.astype(np.uint64)) % np.uint64(
            len(self._table)
        )
