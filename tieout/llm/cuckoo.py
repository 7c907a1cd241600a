"""A cuckoo filter: a compact probabilistic set that supports deletion, with false positives but no false negatives.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom" (2014). Members are 64-bit
hashes. With four 16-bit fingerprints per bucket, the false positive rate is at most about 1 in 8,000.
"""

import random
from collections.abc import Iterator

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500

# An odd multiplier that spreads a fingerprint across the bits of a bucket index.
_HASH_MULTIPLIER = 0x9E3779B1


class CuckooFilter:
    """A cuckoo filter with a power-of-two number of buckets. Fingerprint 0 marks an empty slot."""

    def __init__(self, table: bytes | bytearray) -> None:
        """Wrap ``table`` without copying it. The filter is mutable only if ``table`` is a bytearray."""
        self._buckets = np.frombuffer(table, "<u2").reshape(-1, _SLOTS_PER_BUCKET)
        self._mask = len(self._buckets) - 1

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter containing ``hashes``, with capacity for at least twice as many members."""
        num_buckets = 1 << (2 * len(hashes) // _SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo_filter := cls(bytearray(2 * _SLOTS_PER_BUCKET * num_buckets))
        ).insert(hashes):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the bucket table in the format the constructor accepts."""
        return self._buckets.tobytes()

    def _other(self, bucket, fingerprint):
        """Return a fingerprint's alternate bucket, which can be computed without the original hash."""
        return (bucket ^ fingerprint * _HASH_MULTIPLIER) & self._mask

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fingerprints = (hashes >> 40) % 0xFFFF + 1
        primary = hashes & self._mask
        return fingerprints, primary, self._other(primary, fingerprints)

    def _each_place(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        return zip(*(values.tolist() for values in self._places(hashes)))

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._buckets[bucket].tolist()
        if old in fingerprints:
            self._buckets[bucket, fingerprints.index(old)] = new
        return old in fingerprints

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False means it is definitely absent."""
        fingerprints, primary, alternate = self._places(hashes)
        return (
            (self._buckets[primary] == fingerprints[:, None])
            | (self._buckets[alternate] == fingerprints[:, None])
        ).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add members. Return False if the filter is full, in which case it has lost a member and must be rebuilt."""
        rng = random.Random(0)
        for fingerprint, primary, bucket in self._each_place(hashes):
            if self._swap(primary, 0, fingerprint):
                continue
            for _ in range(_MAX_EVICTIONS):
                if self._swap(bucket, 0, fingerprint):
                    break
                slot = rng.randrange(_SLOTS_PER_BUCKET)
                fingerprint, self._buckets[bucket, slot] = (
                    int(self._buckets[bucket, slot]),
                    fingerprint,
                )
                bucket = self._other(bucket, fingerprint)
            else:
                return False
        return True

    def delete(self, hashes: np.ndarray) -> None:
        """Remove members. Each hash must be present, or another member's fingerprint could be removed instead."""
        for fingerprint, primary, alternate in self._each_place(hashes):
            if not self._swap(primary, fingerprint, 0):
                self._swap(alternate, fingerprint, 0)
