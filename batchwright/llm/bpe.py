"""Byte-level BPE as a tree reduction: encode each half, then join them at the boundary.

Encodings form a monoid under `Tokenizer.join`. This relies on the following property: a token
sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of its own
bytes, since the first merge across a boundary would also happen with those two tokens alone. So
once a window around the boundary has been re-encoded and the pairs at both of its edges encode to
themselves, all pairs do, and the tokens outside the window cannot change.

Halves and boundary windows repeat far more often than whole words, so they are cached per task.
"""

import base64
import itertools
import os
from array import array
from collections.abc import Callable, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.errors import InputError
from batchwright.llm.arrays import to_list_array, lengths_to_offsets
from batchwright.llm.corpus import map_texts, text_bytes

# Pre-tokenization pattern for byte-level vocabularies. It matches English contractions, then runs
# of letters, digits or other symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

LEAF_BYTES = 4
LEAF_TOKENS = 512

_CACHE_MAX_ENTRIES = 300_000
_CACHE_MAX_KEY_LENGTH = 32
# Bytes that can start UTF-8 whitespace: control characters, the space and four lead bytes.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_ASCII_LETTERS = bytes(bytes([byte]).isalpha() for byte in range(256))

Tokens = tuple[int, ...]


class _BoundedCache(dict):
    """Cache that memoizes `compute` for short keys and is cleared when full."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            if len(self) >= _CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value


class Tokenizer:
    """Byte-level BPE tokenizer. A token's value in `ranks` is both its ID and merge priority."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InputError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.pattern = pattern
        self._bytes_of = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._splits_words = pattern == SPLIT_PATTERN
        self._words = _BoundedCache(self._packed_tokens)
        self._pieces = _BoundedCache(self._encode_piece)
        self._halves = _BoundedCache(self.encode_bytes)
        self._windows = _BoundedCache(lambda window: self._merge(self.decode(window)))

    def __reduce__(self):
        return type(self), (self.ranks, self.pattern)

    @classmethod
    def load(
        cls, file_name: str = MULTILINGUAL_RANKS_FILE, folder: str | None = None
    ) -> "Tokenizer":
        """Load a file of `<base64 token> <rank>` lines. `folder` defaults to `$TOKENIZER_DIR`."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise InputError("pass the folder of the vocabulary, or set TOKENIZER_DIR")
        with open(os.path.join(folder, file_name), "rb") as ranks_file:
            entries = (line.rsplit(b" ", 1) for line in ranks_file if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, text: str) -> list[int]:
        """Tokenize `text` without special tokens, encoding each pattern match independently."""
        return list(
            itertools.chain.from_iterable(
                map(self._pieces.__getitem__, self._split(text))
            )
        )

    def encode_all(self, texts: list[bytes]) -> pa.ListArray:
        """Tokenize a batch of UTF-8 texts like `encode`, encoding each distinct word only once."""
        data = b"".join(texts)
        text_bounds = lengths_to_offsets([len(text) for text in texts])
        word_bounds = (
            _find_word_bounds(data, text_bounds) if self._splits_words else text_bounds
        )
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_bounds) - 1, buffers
        ).dictionary_encode()
        packed = list(
            map(
                self._words.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        token_ids = np.frombuffer(b"".join(packed), np.int32)
        lengths = (
            np.fromiter(map(len, packed), np.int64, len(packed)) // token_ids.itemsize
        )
        encoded = to_list_array(token_ids, lengths).take(words.indices)
        offsets = encoded.offsets.take(word_bounds.searchsorted(text_bounds))
        return pa.ListArray.from_arrays(offsets, encoded.values)

    def encode_bytes(self, data: bytes) -> Tokens:
        """Encode `data` as a single piece by recursively encoding and joining its halves."""
        if len(data) <= LEAF_BYTES:
            return self._merge(data)
        middle = len(data) // 2
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes.

        Re-encodes a window around the boundary, doubling either side until its edge pair is stable.
        """
        cache, n_left, n_right = self._windows, 1, 1
        while True:
            prefix, suffix = left[:-n_left], right[n_right:]
            window = cache[left[-n_left:] + right[:n_right]]
            if prefix and cache[edge_pair := (prefix[-1], window[0])] != edge_pair:
                n_left *= 2
            elif suffix and cache[edge_pair := (window[-1], suffix[0])] != edge_pair:
                n_right *= 2
            else:
                return prefix + window + suffix

    def decode(self, tokens: Sequence[int]) -> bytes:
        """Decode `tokens` to bytes, recursively splitting long sequences in half."""
        if len(tokens) <= LEAF_TOKENS:
            return b"".join(map(self._bytes_of.__getitem__, tokens))
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])

    def knows(self, tokens: Sequence[int | None]) -> bool:
        """Check whether all `tokens` are in the vocabulary."""
        return all(map(self._bytes_of.__contains__, tokens))

    def _packed_tokens(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        is_single_piece = self._splits_words and text.removeprefix(" ").isalpha()
        return array(
            "i", self._encode_piece(text) if is_single_piece else self.encode(text)
        ).tobytes()

    def _encode_piece(self, piece: str) -> Tokens:
        """Encode a piece. Exact vocabulary matches stay one token, even if unreachable by merges."""
        data = piece.encode()
        return (self.ranks[data],) if data in self.ranks else self.encode_bytes(data)

    def _merge(self, data: bytes) -> Tokens:
        """Merge adjacent pairs, lowest rank first and leftmost on ties, until none can merge."""
        size, get_rank = len(data), self.ranks.get
        end_by_start = list(range(1, size + 1))
        start_by_end = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = end_by_start[start]
            if start < middle < end and end_by_start[middle] == end:
                end_by_start[start], end_by_start[middle], start_by_end[end] = (
                    end,
                    0,
                    start,
                )
                if (
                    start
                    and (rank := get_rank(data[start_by_end[start] : end])) is not None
                ):
                    heappush(heap, (rank, start_by_end[start], end))
                if (
                    end < size
                    and (rank := get_rank(data[start : end_by_start[end]])) is not None
                ):
                    heappush(heap, (rank, start, end_by_start[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(end_by_start) if end]
        )


def encode_documents(
    docs_df: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Add `token_ids` for each full text and, if `round_trip` is set, the `decoded` bytes.

    Null text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    without a shuffle, regardless of their IDs; only the fixed-size vocabulary is sent to executors.
    """
    fields = {"token_ids": "array<int>"} | ({"decoded": "binary"} if round_trip else {})

    def encode(texts: list[bytes]) -> pa.Array:
        columns = [tokenizer.encode_all(texts)]
        if round_trip:
            encodings = (row.values.to_numpy().tolist() for row in columns[0])
            columns.append(pa.array(map(tokenizer.decode, encodings), pa.binary()))
        return pa.StructArray.from_arrays(columns, list(fields))

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    encoded_col = map_texts(encode, schema, text_bytes())
    return docs_df.withColumns({name: encoded_col[name] for name in fields})


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the `decoded` bytes of `token_ids`, or null if the list is null or has an unknown ID."""

    def decode(token_lists: pa.Array) -> pa.Array:
        decoded = []
        for tokens in (scalar.as_py() for scalar in token_lists):
            is_valid = tokens is not None and tokenizer.knows(tokens)
            decoded.append(tokenizer.decode(tokens) if is_valid else None)
        return pa.array(decoded, pa.binary())

    return encoded_df.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def _find_word_bounds(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Return `text_bounds` plus offsets where texts can be split without changing their pieces.

    Under `SPLIT_PATTERN`, a piece always starts at a space followed by non-whitespace, and always
    ends after the last letter of a run. Text before such an offset is pre-tokenized as if the
    input ended there.
    """
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = (byte_values[:-1] == ord(" ")).nonzero()[0]
    is_boundary[text_bounds] = True
    is_boundary[
        spaces[
            ~_IS_WHITESPACE_LEAD_BYTE[byte_values[spaces + 1]]
            & ~is_boundary[spaces + 1]
        ]
    ] = True
    is_letter = np.frombuffer(data.translate(_ASCII_LETTERS), bool)
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (byte_values[1:] < 0x80)
    return is_boundary.nonzero()[0]
