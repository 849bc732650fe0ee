"""Per-document signatures for near-duplicate detection: shingles, LSH half keys, parity sketch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from batchwright.errors import InputError
from batchwright.llm.arrays import (
    to_list_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
    find_run_bounds,
    hash_words,
)
from batchwright.llm.corpus import map_texts

_SIGNATURE_SCHEMA = "n_shingles long, halves array<long>, sketch array<long>"
_SHINGLES_PER_CHUNK = 2048
_MIN_SKETCH_BITS = 1024
_SKETCH_WORDS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of `shingle_words` words, split on ASCII
    whitespace, with A-Z lowercased. A shorter text is a single shingle, and a text with no words
    has an empty set. Two texts match if their Jaccard similarity is at least `min_percent` percent.

    Banding is tensored (Andoni and Indyk, 2006). Each text gets two groups of `n_halves` half
    keys, each built from `hashes_per_half` minhashes, and every pair of a left and a right half is
    the key of one hash table. By default, 128 minhashes give 256 tables of 8 rows, which would take
    2048 with standard banding. The false negative rate is 1 in 2300 at exactly 80% similarity and
    1 in 13 million at 90%. Lower `hashes_per_half` along with `min_percent`; see `miss_probability`.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_halves: int = 16
    hashes_per_half: int = 4

    def __post_init__(self):
        if not 50 <= self.min_percent <= 100:
            raise InputError("min_percent must lie between 50 and 100")
        if min(self.shingle_words, self.n_halves, self.hashes_per_half) < 1:
            raise InputError("shingles, collections and half keys cannot be empty")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no LSH bucket."""
        p_no_shared_half = (1 - similarity**self.hashes_per_half) ** self.n_halves
        return 1 - (1 - p_no_shared_half) ** 2

    def profile(self, text: Column) -> Column:
        """Return the signature: a struct of `n_shingles`, `halves` (left, then right), `sketch`."""
        return map_texts(self._profiles, _SIGNATURE_SCHEMA, text)

    def ceilings(
        self, signatures: pa.StructArray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the similarity, in percent, of each pair of rows `a` and `b`.

        Each shingle flips one bit of its text's sketch, so the Hamming distance of two sketches is
        at most the size of the sets' symmetric difference (Sandes et al., 2020). A pair whose bound
        is below `min_percent` can therefore be pruned safely. The sets must not be empty.
        """
        sizes = signatures.field("n_shingles").to_numpy()
        total = sizes[a] + sizes[b]
        min_diff = np.abs(sizes[a] - sizes[b])
        passes_size_filter = 100 * (total - min_diff) >= self.min_percent * (
            total + min_diff
        )
        distances = _hamming_distances(
            signatures.field("sketch"), a[passes_size_filter], b[passes_size_filter]
        )
        min_diff[passes_size_filter] = np.maximum(
            min_diff[passes_size_filter], distances
        )
        return 100 * (total - min_diff) / (total + min_diff)

    def links(self, text: Column, other_text: Column) -> Column:
        """Return whether two binary texts match by exact Jaccard similarity. Both must have words."""

        def verify_pairs(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
            matches = []
            for pair in zip(texts, other_texts):
                a, b = (self._shingles(scalar.as_py()) for scalar in pair)
                n_common = len(a & b)
                matches.append(
                    100 * n_common >= self.min_percent * (len(a) + len(b) - n_common)
                )
            return pa.array(matches, pa.bool_())

        return F.arrow_udf(verify_pairs, "boolean")(text, other_text)

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _shingle_hashes(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text."""
        word_hashes, n_words = hash_words(texts)
        counts = np.maximum(n_words - self.shingle_words + 1, np.minimum(n_words, 1))
        starts = concat_ranges(lengths_to_offsets(n_words)[:-1], counts)
        text_lengths = n_words.repeat(counts)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            hashes = mix(
                hashes
                + word_hashes.take(starts + offset, mode="clip")
                * (offset < text_lengths)
            )
        sorted_hashes = map(np.sort, np.split(hashes, lengths_to_offsets(counts)[1:-1]))
        return [
            text_hashes[find_run_bounds(text_hashes)[:-1]]
            for text_hashes in sorted_hashes
        ]

    def _profiles(self, texts: list[bytes]) -> pa.Array:
        shingle_sets = self._shingle_hashes(texts)
        n_halves = 2 * self.n_halves
        seeds = np.arange(1, n_halves * self.hashes_per_half + 1, dtype=np.uint64)
        multipliers = (mix(seeds).astype(np.uint32) | 1)[:, None]
        minhashes = np.full((len(shingle_sets), len(seeds)), 2**32 - 1, np.uint32)
        for text_minhashes, shingles in zip(minhashes, shingle_sets):
            high_bits = (shingles >> 32).astype(np.uint32)
            for start in range(0, len(high_bits), _SHINGLES_PER_CHUNK):
                permuted = multipliers * high_bits[start : start + _SHINGLES_PER_CHUNK]
                np.minimum(text_minhashes, permuted.min(axis=1), out=text_minhashes)

        halves = mix(seeds[:n_halves])
        for part in np.split(minhashes, self.hashes_per_half, axis=1):
            halves = mix(halves + part)
        sketches = [_build_parity_sketch(shingles) for shingles in shingle_sets]
        return pa.StructArray.from_arrays(
            [
                pa.array(map(len, shingle_sets), pa.int64()),
                to_list_array(
                    halves.view(np.int64).ravel(), [n_halves] * len(shingle_sets)
                ),
                to_list_array(
                    np.concatenate(sketches), [len(sketch) for sketch in sketches]
                ),
            ],
            ["n_shingles", "halves", "sketch"],
        )


def _build_parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a parity bitmap with two to four bits per shingle and a power-of-two total size."""
    n_bits = max(_MIN_SKETCH_BITS, 2 << len(shingles).bit_length())
    flip_counts = np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits)
    return np.packbits((flip_counts & 1).astype(bool)).view(np.int64)


def _hamming_distances(
    sketches: pa.ListArray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance of each pair of sketches.

    A sketch that is twice as wide as the other is XOR-folded to half its width.
    """
    words = sketches.values.to_numpy().view(np.uint64)
    offsets = sketches.offsets.to_numpy()
    lengths = np.diff(offsets)
    widths = np.minimum(lengths[a], lengths[b])
    distances = np.empty(len(widths), np.int64)
    for width in np.unique(widths).tolist():
        windows = sliding_window_view(words, width)
        pairs = (widths == width).nonzero()[0]
        for chunk in np.array_split(
            pairs, len(pairs) * width // _SKETCH_WORDS_PER_CHUNK + 1
        ):
            diff_bits = np.zeros((len(chunk), width), np.uint64)
            for side in (a[chunk], b[chunk]):
                diff_bits ^= windows[offsets[side]]
                is_wider = lengths[side] > width
                diff_bits[is_wider] ^= windows[offsets[side[is_wider]] + width]
            distances[chunk] = np.bitwise_count(diff_bits).sum(axis=1)
    return distances
