"""Store the n-grams of one order, with quantised probabilities, in tries sharded by context.

Smoothing uses interpolated absolute discounting (Ney et al., 1994). Each leaf stores the n-gram's
discounted probability `(count - D) / total`, and each context node stores the backoff weight
`D * successors / total` for the lower order. Both are quantised to one byte on a logarithmic scale
that is most precise near 1. The scale is fixed, so scores do not depend on the sharding.

Each context maps to a single shard, except frequent contexts, which are salted with the last word
to avoid skew. Their successors are spread across all shards, and their totals and backoff weights
are kept in a small lookup table that is serialised with each task.
"""

import math
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.llm.arrays import mix, find_run_bounds
from batchwright.llm.lm import shards
from batchwright.llm.lm.blocks import BOUNDARY_ID, Block, map_blocks
from batchwright.llm.lm.trie import NOT_FOUND, Trie
from batchwright.llm.lm.vocabulary import Vocabulary
from batchwright.llm.parcels import PackedMessageFormat, get_byte_width
from batchwright.llm.scratch import settle

# A frequent context must account for more than 1/N of all tokens, which caps their number at N.
MAX_FREQUENT_CONTEXTS = 1 << 20

_ONE, _ZERO = 0, 255
_QUANTISATION_DECADES = 16
_QUANTISATION_LEVELS = np.append(
    10 ** (-_QUANTISATION_DECADES * (np.arange(_ZERO) / (_ZERO - 1)) ** 2), 0.0
)

_RESPONSE_FORMAT = PackedMessageFormat([1, 1])
_REPORT_SCHEMA = "is_context boolean, hash long, n long"
_REQUIRED_COLUMNS = ["sender", "n_words", "lengths", "codes", "ids"]


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise positive probabilities to one-byte codes."""
    levels = np.sqrt(-np.log10(probabilities) / _QUANTISATION_DECADES) * (_ZERO - 1)
    return np.minimum(levels.round(), _ZERO - 1).astype(np.uint8)


def dequantise(codes: np.ndarray) -> np.ndarray:
    """Convert one-byte codes back to probabilities."""
    return _QUANTISATION_LEVELS[codes]


def hash_contexts(words: list[np.ndarray]) -> np.ndarray:
    """Return a non-negative hash for each row of word ids."""
    hashes = np.uint64(len(words))
    for column in words:
        hashes = mix(hashes + column.view(np.uint64))
    return (hashes >> 2).view(np.int64)


def get_frequent_threshold(vocabulary: Vocabulary, shard_size: int) -> int:
    """Return the count above which a context is salted across all shards."""
    return max(shard_size // 16, vocabulary.n_tokens // MAX_FREQUENT_CONTEXTS + 1)


@dataclass(frozen=True)
class NgramTable:
    """Shard metadata for one n-gram `order`, with its `frequent` contexts and their backoff `weights`."""

    vocabulary: Vocabulary
    order: int
    n_shards: int
    frequent: list[int]
    weights: list[int]

    def answers(self, blocks: DataFrame, n_tokens: int, shard_size: int) -> DataFrame:
        """Look up each block's distinct n-grams in the tries and return responses keyed by `sender`."""
        request_format = PackedMessageFormat(self._widths())

        def build_requests(block: Block) -> pa.RecordBatch:
            words, _ = block.ngrams(self.order)
            return request_format.send(
                block.number("sender"), self._shards(words), words
            )

        def look_up(trie: Trie, words: list[np.ndarray]) -> list[np.ndarray]:
            *_, context_nodes, leaf_nodes = trie.find(words)
            return [
                trie.values("probabilities", leaf_nodes, _ZERO),
                trie.values("weights", context_nodes, _ONE),
            ]

        return shards.run_shard_lookups(
            map_blocks(
                blocks.select(*_REQUIRED_COLUMNS), build_requests, request_format.schema
            ),
            request_format,
            _RESPONSE_FORMAT,
            lambda shard: (self.vocabulary.folder, shards.file_name(self.order, shard)),
            look_up,
            n_readers=max(1, round(n_tokens / (self.n_shards * shard_size))),
        ).withColumn("order", F.lit(self.order))

    def interpolate(
        self, block: Block, responses: pa.Table, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability at this order, interpolated with `lower_order_probs`."""
        words, ngram_indices = block.ngrams(self.order)
        order_responses = responses.filter(pc.field("order") == self.order)
        probabilities, weights = shards.restore_request_order(
            order_responses, _RESPONSE_FORMAT, self._shards(words)
        )
        frequent_index = self._frequent_index(hash_contexts(words[:-1]))
        weights = np.where(
            frequent_index == NOT_FOUND,
            weights,
            np.array([*self.weights, _ONE])[frequent_index],
        )
        return (
            dequantise(probabilities)[ngram_indices]
            + dequantise(weights)[ngram_indices] * lower_order_probs
        )

    def _widths(self) -> list[int]:
        return [get_byte_width(self.vocabulary.largest_id)] * self.order

    def _frequent_index(self, context_hashes: np.ndarray) -> np.ndarray:
        index = pc.index_in(context_hashes, pa.array(self.frequent, pa.int64()))
        return index.fill_null(NOT_FOUND).to_numpy()

    def _shards(self, words: list[np.ndarray]) -> np.ndarray:
        bounds = find_run_bounds(*words[:-1])
        context_hashes = hash_contexts([column[bounds[:-1]] for column in words[:-1]])
        is_salted = (self._frequent_index(context_hashes) != NOT_FOUND).repeat(
            np.diff(bounds)
        )
        shard_keys = context_hashes.repeat(np.diff(bounds))
        shard_keys[is_salted] ^= hash_contexts([words[-1][is_salted]])
        return shard_keys % self.n_shards


def fit_ngrams(
    blocks: DataFrame,
    vocabulary: Vocabulary,
    order: int,
    frequent_counts: dict[int, int],
    discount: float,
    shard_size: int,
    n_passes: int,
) -> tuple[NgramTable, dict[int, int]]:
    """Count and store the n-grams of the training documents in `blocks`, which must have word ids.

    `frequent_counts` maps the hash of each frequent n-gram of the previous order to its count. The
    same mapping for this order is returned with the table. Each of the `n_passes` shuffles the
    counts for a disjoint subset of the shards.
    """
    threshold = get_frequent_threshold(vocabulary, shard_size)
    if vocabulary.n_docs > threshold:
        start_context_hash = hash_contexts([np.array([BOUNDARY_ID])] * (order - 1))
        frequent_counts = frequent_counts | {
            int(start_context_hash[0]): vocabulary.n_docs
        }
    n_shards = max(1, math.ceil(vocabulary.n_tokens / shard_size))
    table = NgramTable(vocabulary, order, n_shards, list(frequent_counts), [])
    frequent_totals = np.array([*frequent_counts.values(), 0])
    message_format = PackedMessageFormat([*table._widths(), 4])

    def count_ngrams(pass_shards: range, block: Block) -> pa.RecordBatch:
        words, ngram_indices = block.ngrams(order)
        counts = np.bincount(ngram_indices[block.learned()], minlength=len(words[0]))
        shard_ids = table._shards(words)
        selected = (
            (counts > 0) & (shard_ids % pass_shards.step == pass_shards.start)
        ).nonzero()[0]
        records = [column[selected] for column in (*words, counts)]
        return message_format.send(block.number("sender"), shard_ids[selected], records)

    def write_shard(
        shard: int, words: list[np.ndarray], counts: np.ndarray
    ) -> pa.RecordBatch:
        bounds = find_run_bounds(*words[:-1])
        context_hashes = hash_contexts([column[bounds[:-1]] for column in words[:-1]])
        frequent_index = table._frequent_index(context_hashes)
        n_successors = np.diff(bounds)
        is_salted = frequent_index != NOT_FOUND
        totals = np.where(
            is_salted,
            frequent_totals[frequent_index],
            np.add.reduceat(counts, bounds[:-1]),
        )
        Trie.build(
            words,
            probabilities=quantise((counts - discount) / totals.repeat(n_successors)),
            weights=quantise(discount * n_successors / totals),
        ).write(vocabulary.folder, shards.file_name(order, shard))

        is_frequent = (counts > threshold) & (words[-1] != BOUNDARY_ID)
        next_context_hashes = hash_contexts([column[is_frequent] for column in words])
        return pa.record_batch(
            {
                "is_context": np.repeat(
                    [True, False], [is_salted.sum(), is_frequent.sum()]
                ),
                "hash": np.concatenate(
                    [context_hashes[is_salted], next_context_hashes]
                ),
                "n": np.concatenate([n_successors[is_salted], counts[is_frequent]]),
            }
        )

    def run_pass(pass_shards: range) -> DataFrame:
        counts_df = map_blocks(
            blocks.select(*_REQUIRED_COLUMNS, "learn"),
            partial(count_ngrams, pass_shards),
            message_format.schema,
        )
        return settle(
            shards.sum_counts_by_shard(
                counts_df, message_format, pass_shards, write_shard, _REPORT_SCHEMA
            )
        )

    shard_ranges = [range(start, n_shards, n_passes) for start in range(n_passes)]
    reports_df = reduce(DataFrame.union, map(run_pass, shard_ranges))
    report_rows = (
        reports_df.groupBy("is_context", "hash").agg(F.sum("n").alias("n")).collect()
    )
    successor_counts = {row.hash: row.n for row in report_rows if row.is_context}
    weights = np.array(
        [
            discount * successor_counts[key] / total
            for key, total in frequent_counts.items()
        ]
    )
    fitted_table = replace(table, weights=quantise(weights).tolist())
    return fitted_table, {row.hash: row.n for row in report_rows if not row.is_context}
