"""Shuffles between blocks and shards for count aggregation and trie lookups."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from batchwright.llm.arrays import lengths_to_offsets, find_run_bounds, argsort_rows
from batchwright.llm.lm.trie import Trie, mapped_trie
from batchwright.llm.parcels import PackedMessageFormat, coalesce_batches, pack, unpack

_MIN_BATCH_BYTES = 8 << 20


def file_name(order: int, shard: int) -> str:
    """Return the file name of a shard's trie within the model folder."""
    return f"order-{order}-shard-{shard:08d}.arrow"


def sum_counts_by_shard(
    counts_df: DataFrame,
    message_format: PackedMessageFormat,
    shard_ids: range,
    finalise: Callable[[int, list[np.ndarray], np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Sum counts by key and call `finalise` with each shard's sorted keys and totals.

    `finalise` runs for every shard in `shard_ids`, including empty ones. The last column of each
    message is the count. Batches are aggregated incrementally, so a task holds only the distinct
    keys of one shard, however often they occur in the input.
    """

    def aggregate_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = [np.empty(0, np.int64)] * len(message_format.widths)
        for batch in coalesce_batches(batches, _MIN_BATCH_BYTES):
            *keys, counts = map(np.concatenate, zip(totals, message_format.open(batch)))
            sort_order = argsort_rows(*keys)
            keys = [column[sort_order] for column in keys]
            run_starts = find_run_bounds(*keys)[:-1]
            totals = [
                *(column[run_starts] for column in keys),
                np.add.reduceat(counts[sort_order], run_starts),
            ]
        yield finalise(group_key[0].as_py(), totals[:-1], totals[-1])

    placeholder_exprs = [
        "id AS shard",
        "id AS sender",
        *(f"X'' AS {name}" for name in message_format.widths),
    ]
    shard_ids_df = counts_df.sparkSession.range(
        shard_ids.start, shard_ids.stop, shard_ids.step, numPartitions=1
    )
    placeholders_df = shard_ids_df.selectExpr(*placeholder_exprs)
    return (
        counts_df.unionByName(placeholders_df)
        .groupBy("shard")
        .applyInArrow(aggregate_shard, schema)
    )


def run_shard_lookups(
    requests_df: DataFrame,
    request_format: PackedMessageFormat,
    response_format: PackedMessageFormat,
    get_trie_location: Callable[[int], tuple[str, str]],
    look_up: Callable[[Trie, list[np.ndarray]], list[np.ndarray]],
    n_readers: int,
) -> DataFrame:
    """Run `look_up` against each shard's trie and return one response per request message.

    Each shard's requests are salted across `n_readers` groups, so a small model does not limit
    parallelism when scoring a large corpus.
    """

    def handle_requests(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with mapped_trie(*get_trie_location(group_key[0].as_py())) as trie:
            for batch in coalesce_batches(batches, _MIN_BATCH_BYTES):
                offsets = lengths_to_offsets(request_format.sizes(batch))
                results = zip(
                    response_format.widths.items(),
                    look_up(trie, request_format.open(batch)),
                    strict=True,
                )
                packed = {
                    name: pack(values, width, offsets)
                    for (name, width), values in results
                }
                yield pa.record_batch(
                    {"shard": batch["shard"], "sender": batch["sender"], **packed}
                )

    salted_df = requests_df.selectExpr(
        "*", f"pmod(xxhash64(sender), {n_readers}) AS reader"
    )
    return salted_df.groupBy("shard", "reader").applyInArrow(
        handle_requests, response_format.schema
    )


def restore_request_order(
    responses: pa.Table, response_format: PackedMessageFormat, shard_ids: np.ndarray
) -> list[np.ndarray]:
    """Unpack one block's responses into request order, given the target shard of each request."""
    sorted_responses = responses.sort_by("shard")
    request_indices = argsort_rows(shard_ids)
    columns = np.empty((len(response_format.widths), len(shard_ids)), np.int64)
    for column, (name, width) in zip(columns, response_format.widths.items()):
        column[request_indices] = unpack(sorted_responses[name], width)
    return list(columns)
