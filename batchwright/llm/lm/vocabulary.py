"""The model vocabulary: single-level tries that map each word hash to its id and count."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.llm.arrays import to_list_array
from batchwright.llm.lm import shards
from batchwright.llm.lm.blocks import BOUNDARY_ID, Block, map_blocks
from batchwright.llm.lm.trie import Trie
from batchwright.llm.parcels import PackedMessageFormat, get_byte_width
from batchwright.llm.scratch import settle

UNKNOWN_ID = 1

_FIRST_WORD_ID = 2


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary shard metadata and training token totals, including end-of-document tokens."""

    folder: str
    n_shards: int
    largest_id: int
    n_distinct: int
    n_tokens: int
    n_docs: int

    def number(self, blocks: DataFrame, shard_size: int) -> DataFrame:
        """Replace each block's word hashes with vocabulary `ids` and `counts`, indexed by code."""
        request_format = PackedMessageFormat([8])
        response_format = PackedMessageFormat(
            [get_byte_width(self.largest_id), get_byte_width(self.n_tokens)]
        )

        def build_requests(block: Block) -> pa.RecordBatch:
            hashes = block.hashes()
            return request_format.send(
                block.number("sender"), hashes % self.n_shards, [hashes]
            )

        def look_up(trie: Trie, hashes: list[np.ndarray]) -> list[np.ndarray]:
            (nodes,) = trie.find(hashes)
            return [
                trie.values("ids", nodes, UNKNOWN_ID),
                trie.values("counts", nodes, 0),
            ]

        def add_ids_and_counts(row: pa.Table, responses: pa.Table) -> pa.Table:
            shard_ids = Block(row).hashes() % self.n_shards
            ids, counts = shards.restore_request_order(
                responses, response_format, shard_ids
            )
            for name, boundary_value, values in (
                ("ids", BOUNDARY_ID, ids),
                ("counts", self.n_docs, counts),
            ):
                row = row.append_column(
                    name,
                    to_list_array(np.append(boundary_value, values), [len(values) + 1]),
                )
            return row.drop_columns("hashes")

        n_entries = blocks.agg(F.sum("n_words")).first()[0] or 1
        responses_df = shards.run_shard_lookups(
            map_blocks(
                blocks.select("sender", "hashes"), build_requests, request_format.schema
            ),
            request_format,
            response_format,
            lambda shard: (self.folder, shards.file_name(1, shard)),
            look_up,
            n_readers=math.ceil(n_entries / (self.n_shards * shard_size)),
        )
        schema = (
            blocks.drop("hashes").schema.toDDL()
            + ", ids array<long>, counts array<long>"
        )
        cogrouped = blocks.groupBy("sender").cogroup(responses_df.groupBy("sender"))
        return cogrouped.applyInArrow(add_ids_and_counts, schema)


def fit_vocabulary(blocks: DataFrame, folder: str, shard_size: int) -> Vocabulary:
    """Count the words in the training documents and write the vocabulary tries to `folder`.

    Each shard ranks its words by descending count, and ids are interleaved across shards. This
    gives frequent words small ids, and therefore short encodings, without a global sort.
    """
    totals = blocks.agg(
        *map(F.sum, ("n_words", "n_learned_tokens", "n_learned_docs"))
    ).first()
    n_entries, n_tokens, n_docs = (total or 0 for total in totals)
    n_shards = max(1, math.ceil(n_entries / shard_size))
    message_format = PackedMessageFormat([8, 4])

    def count_words(block: Block) -> pa.RecordBatch:
        hashes = block.hashes()
        counts = np.bincount(block.codes()[block.learned()], minlength=len(hashes) + 1)[
            1:
        ]
        hashes = hashes[counts > 0]
        counts = counts[counts > 0]
        return message_format.send(
            block.number("sender"), hashes % n_shards, [hashes, counts]
        )

    def write_shard(
        shard: int, hashes: list[np.ndarray], counts: np.ndarray
    ) -> pa.RecordBatch:
        ids = np.empty_like(counts)
        ids[np.argsort(-counts, kind="stable")] = np.arange(len(ids)) * n_shards + shard
        trie = Trie.build(hashes, ids=ids + _FIRST_WORD_ID, counts=counts)
        trie.write(folder, shards.file_name(1, shard))
        return pa.record_batch({"n_words": [len(ids)]})

    counts_df = map_blocks(blocks.drop("doc_ids"), count_words, message_format.schema)
    sizes_df = settle(
        shards.sum_counts_by_shard(
            counts_df, message_format, range(n_shards), write_shard, "n_words long"
        )
    )
    n_words, max_shard_words = sizes_df.agg(F.sum("n_words"), F.max("n_words")).first()
    largest_id = _FIRST_WORD_ID + max_shard_words * n_shards
    return Vocabulary(
        folder, n_shards, largest_id, n_words + (n_docs > 0), n_tokens, n_docs
    )
