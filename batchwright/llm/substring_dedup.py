"""Exact substring deduplication: use suffix arrays to remove passages seen earlier in the corpus.

A suffix array of a large corpus does not fit on one machine, and most of the text is unique, so
the work is filtered and partitioned:

1. Windows whose anchor occurs only once in the corpus are unique and are filtered out.
2. The rest are bucketed by the location of one occurrence of their anchor. Identical windows have
   the same anchor and therefore the same bucket, and a repeated passage reaches it in long spans.
3. A suffix array is built per bucket, making identical windows adjacent. They are compared byte by
   byte, and all but the first occurrence are removed.
4. An oversized bucket is split into parts that are sorted separately. The first occurrences from
   each part are then deduplicated by 128-bit digest, giving the same result as the unsplit bucket.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.errors import InputError
from batchwright.llm.anchors import ANCHOR_RUNS_SCHEMA, MIN_WINDOW, compute_anchor_runs
from batchwright.llm.arrays import (
    sliding_int64_view,
    lengths_to_offsets,
    concat_ranges,
    find_run_bounds,
    chunk_by_size,
)
from batchwright.llm.corpus import doc_id, map_texts, text_bytes, text_digest
from batchwright.llm.parcels import PackedMessageFormat, coalesce_batches
from batchwright.llm.scratch import scratch, settle
from batchwright.llm.suffix_array import build_suffix_arrays
from batchwright.operators.joins import broadcast_if_small, lookup_join
from batchwright.operators.ordered import top_n_per_group

WINDOW_BYTES = 100
PART_BYTES = 16_384

# The document key, which also defines corpus order: the id, then a text hash as tie-breaker.
_DOC_KEY_COLUMNS = ["rank", "tie"]
_CUTS_SCHEMA = "rank long, tie long, start long, end long"
_SPANS_SCHEMA = "bucket long, rank long, tie long, start long, data binary"
_CLEANED_SCHEMA = "kept_bytes binary, removed array<struct<start: long, end: long>>"
_CANDIDATE_FORMAT = PackedMessageFormat([8, 8, 8, 8, 4])

_CELL_BYTES = 512
_CELL_BITS = 20
_MAX_SPAN_WINDOWS = 4096
_BYTES_PER_SORT = 1 << 20
_CANDIDATES_PER_SHARD = 1 << 20
_MIN_BATCH_BYTES = 8 << 20


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Add each text's `removed` byte ranges (`end` exclusive) and its remaining `kept_bytes`.

    A byte is removed if it lies in a sequence of `window` bytes that also starts earlier, either in
    a document with a smaller id or at a lower offset in the same one. Matches never cross document
    boundaries and are evaluated against the original input. A removed range may split a multi-byte
    character, so `kept_bytes` is binary. Null text is treated as empty.

    Rows with the same id and text count as one document and get the same result. Other rows that
    share an id are ordered by text hash, and null ids sort last.
    """
    if window < MIN_WINDOW:
        raise InputError(f"a repeated passage must have at least {MIN_WINDOW} bytes")
    rank = F.coalesce(doc_id(), F.lit(2**63 - 1))
    doc_key = [rank.alias("rank"), F.xxhash64(text_bytes()).alias("tie")]
    texts = docs.select(
        *doc_key, text_digest().alias("digest"), text_bytes().alias("data")
    )
    with scratch(docs.sparkSession) as persist:
        ranges = _find_cuts(texts.where(F.length("data") >= window), window, part_bytes)
        cuts = persist(
            ranges.groupBy(_DOC_KEY_COLUMNS).agg(
                F.collect_set(F.struct("start", "end")).alias("cuts")
            )
        )

    rows = docs.select(*doc_key, F.struct("*").alias("row"))
    data = F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary")
    cleaned = F.arrow_udf(_apply_cuts, _CLEANED_SCHEMA)(
        F.when(F.isnotnull("cuts"), data), "cuts"
    )
    row = (
        F.col("row")
        .withField("removed", cleaned["removed"])
        .withField("kept_bytes", F.coalesce(cleaned["kept_bytes"], data))
    )
    joined = lookup_join(rows, broadcast_if_small(cuts), _DOC_KEY_COLUMNS, "left")
    return joined.select(row.alias("row")).select("row.*")


def _find_cuts(texts: DataFrame, window: int, part_bytes: int) -> DataFrame:
    """Return the byte ranges to remove (the cuts), which may overlap."""
    with scratch(texts.sparkSession) as persist:
        runs = map_texts(
            lambda chunk: compute_anchor_runs(chunk, window),
            ANCHOR_RUNS_SCHEMA,
            F.col("data"),
        )
        size = F.length("data").cast("long").alias("end")
        anchored = settle(
            texts.select(*_DOC_KEY_COLUMNS, "digest", size, runs.alias("runs"))
        )
        duplicate_docs = persist(_find_duplicate_documents(anchored))
        originals = lookup_join(
            anchored, broadcast_if_small(duplicate_docs), _DOC_KEY_COLUMNS, "left_anti"
        )
        shared_runs = settle(_find_shared_runs(originals))
        spans = persist(_extract_spans(texts, shared_runs, window))

    n_parts = F.ceil(F.sum(F.length("data")) / part_bytes).alias("n_parts")
    large_buckets = settle(spans.groupBy("bucket").agg(n_parts).where("n_parts > 1"))
    split_bytes = (large_buckets.agg(F.sum("n_parts")).first()[0] or 1) * part_bytes
    n_shards = math.ceil(split_bytes / _CANDIDATES_PER_SHARD)
    results = settle(
        _sort_parts(_group_into_parts(spans, large_buckets), window, n_shards)
    )

    within_parts = results.where(F.isnotnull("cut")).select("cut.*")
    candidates = results.where(F.isnotnull("finalists")).select("finalists.*")
    return duplicate_docs.unionByName(within_parts).unionByName(
        _find_repeats_across_parts(candidates, window)
    )


def _find_duplicate_documents(anchored: DataFrame) -> DataFrame:
    """Return a full-length cut for each exact duplicate of an earlier document.

    A duplicate cannot contain the first occurrence of any window, so later steps can skip it.
    """
    digest_stats = anchored.groupBy("digest").agg(
        F.min("rank").alias("first"), F.count("*").alias("n")
    )
    duplicated = lookup_join(
        anchored.drop("runs"), digest_stats.where("n > 1"), "digest"
    )
    start = F.lit(0).cast("long").alias("start")
    return (
        duplicated.where("rank > first")
        .select(*_DOC_KEY_COLUMNS, start, "end")
        .distinct()
    )


def _find_shared_runs(anchored: DataFrame) -> DataFrame:
    """Return each document's sorted `runs` of possibly duplicated windows, with their `bucket`."""
    runs = anchored.select(*_DOC_KEY_COLUMNS, F.inline("runs"))
    cell = F.shiftleft("tie", _CELL_BITS).bitwiseOR(
        F.floor(F.col("start") / _CELL_BYTES)
    )
    occurrences = F.sum(F.col("recurs").cast("int") + 1).alias("occurrences")
    anchors = runs.groupBy("anchor").agg(F.min(cell).alias("bucket"), occurrences)
    shared_anchors = settle(anchors.where("occurrences > 1").drop("occurrences"))
    run = F.struct("start", "n_windows", "bucket")
    return (
        lookup_join(runs, shared_anchors.hint("shuffle_hash"), "anchor")
        .groupBy(_DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set(run)).alias("runs"))
    )


def _extract_spans(texts: DataFrame, shared_runs: DataFrame, window: int) -> DataFrame:
    """Extract the bytes of each span of consecutive `shared_runs` windows in the same bucket."""

    def slice_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_idx = batch["runs"].value_parent_indices().to_numpy()
            start, n_windows, bucket = (
                c.to_numpy() for c in batch["runs"].flatten().flatten()
            )
            window_offsets = lengths_to_offsets(n_windows)
            merged_bounds = find_run_bounds(
                doc_idx, bucket, start - window_offsets[:-1]
            )
            lengths = np.diff(window_offsets[merged_bounds])

            n_spans = -(-lengths // _MAX_SPAN_WINDOWS)
            run_idx, span_offsets = (
                merged_bounds[:-1].repeat(n_spans),
                concat_ranges(0, n_spans) * _MAX_SPAN_WINDOWS,
            )
            starts = start[run_idx] + span_offsets
            remaining = lengths.repeat(n_spans) - span_offsets
            sizes = np.minimum(remaining, _MAX_SPAN_WINDOWS) + window - 1
            data = batch["data"].to_pylist()
            spans = [
                data[i][pos : pos + size]
                for i, pos, size in zip(doc_idx[run_idx], starts, sizes)
            ]
            keys = {
                name: batch[name].take(doc_idx[run_idx]) for name in _DOC_KEY_COLUMNS
            }
            yield pa.record_batch(
                {"bucket": bucket[run_idx], **keys, "start": starts, "data": spans}
            )

    distinct_texts = top_n_per_group(
        texts.drop("digest"), _DOC_KEY_COLUMNS, [F.col("rank")], 1
    )
    return distinct_texts.join(shared_runs, _DOC_KEY_COLUMNS).mapInArrow(
        slice_spans, _SPANS_SCHEMA
    )


def _group_into_parts(spans: DataFrame, large_buckets: DataFrame) -> DataFrame:
    """Group spans into one row per suffix array, with the spans in corpus order.

    Rows are sorted by size because parts that are suffix-sorted together wait for the slowest one.
    """
    part = F.pmod(F.xxhash64(*_DOC_KEY_COLUMNS, "start"), F.col("n_parts")).alias(
        "part"
    )
    return (
        lookup_join(spans, broadcast_if_small(large_buckets), "bucket", "left")
        .select(
            "bucket",
            part,
            F.struct(*_DOC_KEY_COLUMNS, "start", "data").alias("stretch"),
        )
        .repartition("bucket", "part")
        .groupBy("bucket", "part")
        .agg(
            F.sort_array(F.collect_list("stretch")).alias("stretches"),
            F.sum(F.length("stretch.data")).alias("size"),
        )
        .select("stretches", "size", F.isnotnull("part").alias("is_split"))
        .sortWithinPartitions("size")
    )


def _sort_parts(parts: DataFrame, window: int, n_shards: int) -> DataFrame:
    """Suffix-sort each part, returning rows with a `cut` or packed candidates in `finalists`."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(batch["size"].to_numpy(), _BYTES_PER_SORT):
                results = _find_repeats_within_parts(batch[chunk], window, n_shards)
                cuts, candidates = (rows.to_struct_array() for rows in results)
                names = ["cut", "finalists"]
                yield pa.record_batch(
                    [cuts, pa.nulls(len(cuts), candidates.type)], names
                )
                yield pa.record_batch(
                    [pa.nulls(len(candidates), cuts.type), candidates], names
                )

    return parts.mapInArrow(
        sort_partition,
        f"cut struct<{_CUTS_SCHEMA}>, finalists struct<{_CANDIDATE_FORMAT.schema}>",
    )


def _find_repeats_within_parts(
    parts: pa.RecordBatch, window: int, n_shards: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the cuts within each part and the candidates for deduplication across parts.

    A candidate is the first occurrence of a window in one part of a split bucket.
    """
    *location_columns, spans = parts["stretches"].flatten().flatten()
    rank, tie, start = (column.to_numpy() for column in location_columns)
    span_to_part = parts["stretches"].value_parent_indices().to_numpy()
    data = b"".join(spans.to_pylist())
    lengths = pc.binary_length(spans).to_numpy()
    offsets = lengths_to_offsets(lengths)
    byte_to_span = np.arange(len(lengths), dtype=np.int32).repeat(lengths)
    is_window = np.zeros(len(data), bool)
    is_window[concat_ranges(offsets[:-1], lengths - window + 1)] = True

    suffixes = build_suffix_arrays(
        np.frombuffer(data, np.uint8), lengths_to_offsets(parts["size"].to_numpy())
    )
    suffixes = suffixes[is_window[suffixes]]
    is_group_start = np.zeros(len(suffixes), bool)
    is_group_start[find_run_bounds(span_to_part[byte_to_span[suffixes]])[:-1]] = True
    words = sliding_int64_view(data).copy()
    for word_offset in [*range(0, window - 8, 8), window - 8]:
        word = words[word_offset:].take(suffixes)
        is_group_start[1:] |= word[1:] != word[:-1]
    first_occurrences = np.minimum.reduceat(suffixes, is_group_start.nonzero()[0])

    def to_doc_locations(positions: np.ndarray) -> list[np.ndarray]:
        span_idx = byte_to_span[positions]
        return [
            rank[span_idx],
            tie[span_idx],
            start[span_idx] + positions - offsets[span_idx],
        ]

    is_window[first_occurrences] = False
    run_starts, run_ends = (
        np.diff(is_window, prepend=False).nonzero()[0].reshape(-1, 2).T
    )
    *doc_key, first_start = to_doc_locations(run_starts)
    last_start = first_start + run_ends - run_starts - 1
    cuts = pa.record_batch(
        [*doc_key, first_start, last_start + window],
        [*_DOC_KEY_COLUMNS, "start", "end"],
    )

    is_split = parts["is_split"].to_numpy(zero_copy_only=False)
    candidates = first_occurrences[
        is_split[span_to_part[byte_to_span[first_occurrences]]]
    ]
    digests = b"".join(
        xxhash.xxh3_128_digest(data[pos : pos + window]) for pos in candidates.tolist()
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return cuts, _CANDIDATE_FORMAT.send(
        0, low % n_shards, [high, low, *to_doc_locations(candidates)]
    )


def _find_repeats_across_parts(candidates: DataFrame, window: int) -> DataFrame:
    """Return cuts for all but the earliest candidate with each digest."""

    def deduplicate_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        earliest = np.empty((len(_CANDIDATE_FORMAT.widths), 0), np.int64)
        for batch in coalesce_batches(batches, _MIN_BATCH_BYTES):
            combined = np.concatenate([earliest, _CANDIDATE_FORMAT.open(batch)], axis=1)
            sorted_hashes = np.sort(combined[0])
            repeated_hashes = pa.array(
                sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
            )
            match_idx = pc.indices_nonzero(
                pc.is_in(combined[0], repeated_hashes)
            ).to_numpy()
            match_idx = match_idx[np.lexsort(combined[::-1, match_idx])]
            duplicate_idx = np.delete(
                match_idx, find_run_bounds(*combined[:2, match_idx])[:-1]
            )
            earliest = np.delete(combined, duplicate_idx, axis=1)
            rank, tie, start = combined[2:, duplicate_idx]
            yield pa.record_batch(
                {"rank": rank, "tie": tie, "start": start, "end": start + window}
            )

    return candidates.groupBy("shard").applyInArrow(deduplicate_shard, _CUTS_SCHEMA)


def _apply_cuts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Merge each text's cuts and remove those bytes.

    Texts without cuts are passed in as null and get null `kept_bytes`.
    """
    ranges = iter(
        zip(*(column.to_numpy().tolist() for column in cuts.flatten().flatten()))
    )
    cleaned = []
    for text, n_cuts in zip(
        texts.to_pylist(), cuts.value_lengths().fill_null(0).to_pylist()
    ):
        bounds: list[int] = []
        for start, end in sorted(itertools.islice(ranges, n_cuts)):
            if not bounds or start > bounds[-1]:
                bounds += [start, end]
            elif end > bounds[-1]:
                bounds[-1] = end
        starts, ends = bounds[0::2], bounds[1::2]
        kept_bytes = text and b"".join(
            text[a:b] for a, b in zip([0, *ends], [*starts, None])
        )
        cleaned.append((kept_bytes, list(zip(starts, ends))))
    range_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.array(
        cleaned, pa.struct({"kept_bytes": pa.binary(), "removed": pa.list_(range_type)})
    )
