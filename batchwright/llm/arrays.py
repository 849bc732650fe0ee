"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITE_SPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")

# Byte translation table that lowercases A-Z and maps all ASCII whitespace to spaces.
WHITESPACE_TRANSLATION = bytes(
    _SPACE if b in _WHITE_SPACE else b for b in range(256)
).lower()


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(lengths)


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the stable lexicographic sort order of rows of non-negative 64-bit integers.

    The first column is the primary sort key. Keys and row indices are bit-packed into single
    integers where they fit, since sorting those is several times faster than an indirect sort.
    """
    row_bits = len(columns[0]).bit_length()
    key, *rest = columns
    while rest and _max_bit_length(key) + _max_bit_length(rest[0]) + row_bits < 64:
        key = key << _max_bit_length(rest[0]) | rest.pop(0)
    secondary_order = argsort_rows(*rest) if rest else None
    if rest:
        key = key[secondary_order]
    if _max_bit_length(key) + row_bits < 64:
        order = np.sort(key << row_bits | np.arange(len(key))) & ((1 << row_bits) - 1)
    else:
        order = key.argsort(kind="stable")
    return secondary_order[order] if rest else order


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row, in sorted order, and each row's group code."""
    order = argsort_rows(*columns)
    bounds = find_run_bounds(*[column[order] for column in columns])
    codes = np.empty(len(order), np.int64)
    codes[order] = np.arange(len(bounds) - 1).repeat(np.diff(bounds))
    return order[bounds[:-1]], codes


def sliding_int64_view(data: bytes) -> np.ndarray:
    """Return a view of `data` whose element `i` is the uint64 stored in bytes `i` to `i + 7`."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def hash_words(
    texts: list[bytes], translation_table: bytes = WHITESPACE_TRANSLATION
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in `texts`, in order, and the word count of each text.

    Texts are split on spaces after applying `translation_table`.
    """
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    word_bounds = find_run_bounds(np.frombuffer(data, np.uint8) == _SPACE)[1:-1]
    starts = word_bounds[0::2]
    lengths = word_bounds[1::2] - word_bounds[0::2]
    n_words = np.diff(
        starts.searchsorted(lengths_to_offsets([len(text) + 1 for text in texts]))
    )

    n_blocks = (lengths + 7) >> 3
    block_offsets = concat_ranges(0, n_blocks) << 3
    remaining_bytes = (lengths.repeat(n_blocks) - block_offsets).view(np.uint64)
    blocks = sliding_int64_view(data)[starts.repeat(n_blocks) + block_offsets]
    blocks <<= (8 - np.minimum(remaining_bytes, 8)) << 3
    return (
        np.add.reduceat(
            mix(mix(blocks) + remaining_bytes), lengths_to_offsets(n_blocks)[:-1]
        ),
        n_words,
    )


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed `target_size` by at most their last item."""
    bounds = find_run_bounds(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, bounds, bounds[1:])


def chunk_texts(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split non-null `texts` into slices of about `target_bytes` bytes."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.Array:
    """Build an Arrow list array by splitting `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()
