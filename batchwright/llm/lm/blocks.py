"""Tokenise documents into blocks, each a single row covering a few megabytes of text.

Blocks are dictionary-encoded: distinct words are stored once, and tokens are codes into that
dictionary. Code 0 is the boundary token, which ends every document and pads the context of its
first words. Counts and lookup requests are deduplicated within each block, so a frequent word or
n-gram produces only one record per block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.llm.arrays import (
    factorize_rows,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    chunk_texts,
    hash_words,
)
from batchwright.llm.corpus import doc_id, text_bytes
from batchwright.llm.parcels import coalesce_batches, pack, unpack, get_byte_width

BOUNDARY_ID = 0
BLOCK_BYTES = 6 << 20

_BLOCK_SCHEMA = (
    "doc_ids array<long>, learn array<boolean>, lengths array<long>, codes binary, hashes binary,"
    " n_words long, n_tokens long, n_learned_tokens long, n_learned_docs long"
)
_CHUNK_BYTES = 1 << 18
# Number of low bits in monotonically_increasing_id() that hold the row number within a partition.
_ROW_BITS = 33


def tokenise(
    docs: DataFrame, is_training: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenise `docs` into blocks keyed by `sender`; `is_training` flags the documents to count."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_bytes = min(block_bytes, _CHUNK_BYTES)
        chunks = (
            batch[span]
            for batch in batches
            for span in chunk_texts(batch["text"], chunk_bytes)
        )
        return map(_encode_block, coalesce_batches(chunks, block_bytes))

    input_df = docs.select(
        doc_id(),
        is_training.eqNullSafe(True).alias("learn"),
        text_bytes().alias("text"),
    )
    return input_df.mapInArrow(encode_partition, _BLOCK_SCHEMA).withColumn(
        "sender", F.monotonically_increasing_id()
    )


def split_blocks(blocks: DataFrame, n_splits: int) -> list[DataFrame]:
    """Split `blocks` round-robin into roughly equal DataFrames, offset by partition id."""
    split_id = F.pmod(
        F.shiftright("sender", _ROW_BITS) + F.col("sender"), F.lit(n_splits)
    )
    return [blocks.where(split_id == i) for i in range(n_splits)]


class Block:
    """Accessor for one row of a blocks DataFrame, which may hold any subset of its columns."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.row = row

    def number(self, name: str) -> int:
        """Return the value of a numeric column."""
        return self.row[name][0].as_py()

    def values(self, name: str) -> np.ndarray:
        """Return the value of a list column as a NumPy array."""
        return self.row[name][0].values.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return the 62-bit word hashes in code order, starting at code 1."""
        return unpack(self.row["hashes"], 8)

    def codes(self) -> np.ndarray:
        """Return the dictionary code of each token."""
        return unpack(self.row["codes"], get_byte_width(self.number("n_words")))

    def learned(self) -> np.ndarray:
        """Return a boolean mask of the tokens that belong to training documents."""
        return self.values("learn").repeat(self.values("lengths"))

    def ngrams(self, order: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return distinct n-grams as word id columns, and the index of the one ending at each token."""
        codes = self.codes()
        positions = concat_ranges(0, self.values("lengths"))
        columns = [
            np.roll(codes, lag) * (positions >= lag) for lag in reversed(range(order))
        ]
        first_indices, ngram_indices = factorize_rows(*columns)
        word_ids = self.values("ids")
        return [word_ids[column[first_indices]] for column in columns], ngram_indices


def map_blocks(
    blocks: DataFrame, func: Callable[[Block], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each block and return the resulting rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(Block(batch[i : i + 1]))
            for batch in batches
            for i in range(len(batch))
        )

    return blocks.mapInArrow(map_partition, schema)


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    texts = docs["text"]
    hashed_chunks = [
        hash_words(texts[span].to_pylist()) for span in chunk_texts(texts, _CHUNK_BYTES)
    ]
    hashes, n_words = map(np.concatenate, zip(*hashed_chunks))
    words = pa.array((hashes >> 2).view(np.int64)).dictionary_encode()
    codes = np.insert(
        words.indices.to_numpy() + 1, lengths_to_offsets(n_words)[1:], BOUNDARY_ID
    )
    is_training = docs["learn"].to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "doc_ids": to_list_array(docs["doc_id"], [len(docs)]),
            "learn": to_list_array(is_training, [len(docs)]),
            "lengths": to_list_array(n_words + 1, [len(docs)]),
            "codes": pack(codes, get_byte_width(len(words.dictionary))),
            "hashes": pack(words.dictionary.to_numpy(), 8),
            "n_words": [len(words.dictionary)],
            "n_tokens": [len(codes)],
            "n_learned_tokens": [(n_words + 1)[is_training].sum()],
            "n_learned_docs": [is_training.sum()],
        }
    )
