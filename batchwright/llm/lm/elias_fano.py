"""Partitioned Elias-Fano encoding of a non-decreasing sequence (Ottaviano and Venturini, 2014).

The sequence is split into pages. Each page stores its values relative to the last value of the
previous page, as fixed-width low bits and unary-coded high bits. This takes about
`2 + log2(mean gap)` bits per value. Lookups are batched and decode only the pages they access.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from batchwright.llm.arrays import (
    sliding_int64_view,
    lengths_to_offsets,
    find_run_bounds,
    argsort_rows,
)

VALUES_PER_PAGE = 4096

_MAX_LOW_BITS = 56


@dataclass(frozen=True)
class EliasFano:
    """Array views of an encoded sequence, possibly backed by a memory-mapped file.

    Attributes:
        counts: the number of values in each page.
        lasts: the last value of each page, used as a skip index for searches.
        starts: the byte offset of each page in `data`, followed by the end offset of the last page.
        data: the encoded bytes of all pages.
    """

    counts: np.ndarray
    lasts: np.ndarray
    starts: np.ndarray
    data: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array of non-negative 64-bit integers."""
        pages = np.split(values, range(VALUES_PER_PAGE, len(values), VALUES_PER_PAGE))
        last_values = np.array([page[-1] for page in pages])
        encoded_pages = [
            _encode_page(page - base) for page, base in zip(pages, [0, *last_values])
        ]
        data = np.frombuffer(b"".join([*encoded_pages, bytes(8)]), np.uint8)
        counts = np.array([len(page) for page in pages])
        return cls(
            counts,
            last_values,
            lengths_to_offsets([len(page) for page in encoded_pages]),
            data,
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at `positions`."""
        values = np.empty(len(positions), np.int64)
        for page, indices in self._by_page(positions // VALUES_PER_PAGE):
            values[indices] = self._decode(page)[
                positions[indices] - page * VALUES_PER_PAGE
            ]
        return values

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and value of the first element >= each target, capped at the maximum."""
        targets = np.minimum(targets, self.lasts[-1])
        positions, values = np.empty((2, len(targets)), np.int64)
        for page, indices in self._by_page(self.lasts.searchsorted(targets)):
            decoded = self._decode(page)
            offsets = decoded.searchsorted(targets[indices])
            positions[indices], values[indices] = (
                offsets + page * VALUES_PER_PAGE,
                decoded[offsets],
            )
        return positions, values

    @staticmethod
    def _by_page(pages: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        sort_order = argsort_rows(pages)
        bounds = find_run_bounds(pages[sort_order]).tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield int(pages[sort_order[start]]), sort_order[start:end]

    def _decode(self, page: int) -> np.ndarray:
        count = int(self.counts[page])
        base = int(self.lasts[page - 1]) if page else 0
        start, end = self.starts[page : page + 2]
        low_width = _get_low_bit_width(int(self.lasts[page]) - base, count)
        indices = np.arange(count)
        bit_offsets = indices * low_width
        words = sliding_int64_view(self.data[start : end + 8]).view(np.int64)
        low_bits = words[bit_offsets >> 3] >> (bit_offsets & 7) & ((1 << low_width) - 1)
        unary = self.data[start + (count * low_width + 7) // 8 : end]
        high_bits = (
            np.unpackbits(unary, bitorder="little").view(bool).nonzero()[0] - indices
        )
        return (high_bits << low_width | low_bits) + base


def _get_low_bit_width(universe: int, count: int) -> int:
    return min(max((universe // count).bit_length() - 1, 0), _MAX_LOW_BITS)


def _encode_page(values: np.ndarray) -> bytes:
    low_width = _get_low_bit_width(int(values[-1]), len(values))
    value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    low_bits = np.unpackbits(value_bytes, axis=1, count=low_width, bitorder="little")
    set_bit_positions = (values >> low_width) + np.arange(len(values))
    unary = np.zeros(set_bit_positions[-1] + 1, bool)
    unary[set_bit_positions] = True
    return b"".join(
        np.packbits(bits, bitorder="little").tobytes() for bits in (low_bits, unary)
    )
