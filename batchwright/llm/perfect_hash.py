"""A minimal perfect hash function over one block of SHA-256 digests (Limasset et al., 2017).

Each level is a bit array. A digest that hashes to a position without a collision sets that bit,
and colliding digests move on to the next level. A digest's slot is the rank of its bit (the number
of set bits before it), so `n` digests fill slots 0 to `n - 1`, using about 3.3 bits each.
"""

from dataclasses import dataclass

import numpy as np

from batchwright.llm.arrays import mix, lengths_to_offsets

_BITS_PER_DIGEST = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as level sizes in bits and bit arrays in 64-bit words.

    Digests are passed as rows of four 64-bit words.
    """

    level_sizes: list[int]
    words: np.ndarray

    @classmethod
    def build(cls, digests: np.ndarray) -> "PerfectHash":
        """Build the hash function for `digests`, which must be distinct."""
        levels: list[np.ndarray] = []
        while len(digests):
            size = (len(digests) * _BITS_PER_DIGEST // 64 + 1) * 64
            positions = _hash_to_positions(digests, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            digests = digests[~levels[-1][positions]]
        bits = b"".join(
            np.packbits(level, bitorder="little").tobytes() for level in levels
        )
        return cls([len(level) for level in levels], np.frombuffer(bits, "<u8"))

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot. An unknown digest maps to -1 or to an arbitrary valid slot."""
        word_ranks = lengths_to_offsets(np.bitwise_count(self.words))
        slots = np.full(len(digests), -1)
        unresolved = np.arange(len(digests))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes)
        ):
            word_idx, bit_idx = np.divmod(
                start + _hash_to_positions(digests[unresolved], level, size), 64
            )
            word = self.words[word_idx]
            mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = (word & mask) != 0
            rank = word_ranks[word_idx] + np.bitwise_count(word & (mask - 1))
            slots[unresolved[is_set]] = rank[is_set]
            unresolved = unresolved[~is_set]
        return slots


def _hash_to_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashed = np.uint64(level)
    for word in digests.T:
        hashed = mix(word + hashed)
    return (hashed % size).astype(np.int64)
