"""Remove exact duplicates using a perfect-hash index of previously seen documents.

Texts are compared after ASCII lowercasing, and null is treated as empty. Only SHA-256 digests and
ids are shuffled, and each distinct digest is looked up once, however many rows share it.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.llm.corpus import (
    doc_id,
    select_kept_rows,
    map_texts,
    text_bytes,
    text_digest,
)
from batchwright.llm.perfect_hash import PerfectHash
from batchwright.llm.scratch import settle
from batchwright.operators.joins import lookup_join

DIGESTS_PER_BLOCK = 8192

_BLOCK_SCHEMA = (
    "block long, n_blocks long, level_sizes array<long>, bits binary,"
    " digests binary, winners array<long>"
)


@dataclass(frozen=True)
class DigestIndex:
    """An index that maps each distinct text in a corpus to the id of the document kept for it.

    Digests are hash-partitioned into evenly sized blocks. Each block is one row containing a
    minimal perfect hash function and its slots, which hold the full digest and the kept id. Lookups
    are shuffled to their block, so the index is never broadcast.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, docs: DataFrame, block_size: int = DIGESTS_PER_BLOCK
    ) -> "DigestIndex":
        """Build an index of `docs`, keeping the largest id for each text."""
        fingerprints = _compute_fingerprints(docs)
        return _build_index(fingerprints, fingerprints.count(), block_size)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an index that `save` wrote to `path`."""
        blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
        first_row = blocks.select("n_blocks").first()
        return cls(blocks, first_row.n_blocks if first_row else 1)

    def save(self, path: str) -> None:
        """Write the index as a new Parquet table."""
        self.blocks.write.parquet(path)

    def extended(
        self, docs: DataFrame, block_size: int = DIGESTS_PER_BLOCK
    ) -> "DigestIndex":
        """Return a new index that also covers `docs`, without rereading the earlier texts.

        Texts that are already indexed keep their id. For each new text, the largest id is kept.
        """
        existing = settle(
            self.blocks.mapInArrow(
                _iter_index_entries, "fingerprint binary, doc_id long"
            )
        )
        incoming = (
            _compute_fingerprints(docs)
            .groupBy("fingerprint")
            .agg(F.max("doc_id").alias("doc_id"))
        )
        entries = existing.union(
            settle(incoming.join(existing, "fingerprint", "left_anti"))
        )
        return _build_index(entries, entries.count(), block_size)

    def look_up(self, probes: DataFrame) -> DataFrame:
        """Add `member` (whether the digest is indexed) and `winner` (its kept id) to `probes`.

        The digests in the `fingerprint` column must be distinct.
        """
        output_template = probes.withColumns(
            {"member": F.lit(True), "winner": F.lit(None).cast("long")}
        )
        probes_by_block = probes.withColumn(
            "block", _assign_block(self.n_blocks)
        ).groupBy("block")
        return probes_by_block.cogroup(self.blocks.groupBy("block")).applyInArrow(
            _probe_index, output_template.schema
        )


def find_exact_duplicates(
    docs: DataFrame,
    history: DigestIndex | None = None,
    block_size: int = DIGESTS_PER_BLOCK,
) -> DataFrame:
    """Group exact duplicates and flag the rows to keep.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `fingerprint` and `digest` for every row.

    If a text is in `history`, only the document recorded there can be kept. The remaining texts are
    deduplicated among themselves, keeping the largest id. Without a history, an index of the upper
    half of the id range is used instead. Those documents take precedence, so the largest id is kept
    for every text.

    `group_size` is the number of rows in `docs` with the same text. Null ids rank below all others.
    If several rows share the kept id, exactly one is marked `kept`. `fingerprint` is the digest of
    the lowercased text, and `digest` is the digest of the original text.
    """
    fingerprints = _compute_fingerprints(docs)
    if history is None:
        n_rows, min_id, max_id = fingerprints.agg(
            F.count("*"), F.min("doc_id"), F.max("doc_id")
        ).first()
        upper_half = fingerprints.where(
            F.col("doc_id") >= ((min_id or 0) + (max_id or 0)) // 2
        )
        history = _build_index(upper_half, n_rows, block_size)

    probes = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("group_size"))
    rows = settle(lookup_join(fingerprints, history.look_up(probes), "fingerprint"))

    is_eligible = ~F.col("member") | F.col("doc_id").eqNullSafe(F.col("winner"))
    kept_rows = (
        rows.where(is_eligible)
        .groupBy("fingerprint")
        .agg(F.max(F.struct("doc_id", "digest", "row_id")).alias("stayer"))
    )
    return lookup_join(rows, kept_rows, "fingerprint", "left").select(
        "doc_id",
        F.when(F.col("member"), F.col("winner"))
        .otherwise(F.col("stayer.doc_id"))
        .alias("keep_id"),
        "group_size",
        F.col("row_id").eqNullSafe(F.col("stayer.row_id")).alias("kept"),
        "fingerprint",
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, history: DigestIndex | None = None
) -> DataFrame:
    """Return the rows of `docs` that `find_exact_duplicates` marks as kept, unchanged."""
    return select_kept_rows(docs, find_exact_duplicates(docs, history).where("kept"))


def _compute_fingerprints(docs: DataFrame) -> DataFrame:
    def hash_texts(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [hashlib.sha256(text.lower()).digest() for text in texts], pa.binary()
        )

    fingerprint = map_texts(hash_texts, "binary", text_bytes()).alias("fingerprint")
    fingerprints = docs.select(doc_id(), fingerprint, text_digest().alias("digest"))
    return settle(fingerprints.withColumn("row_id", F.monotonically_increasing_id()))


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("fingerprint"), F.lit(n_blocks))


def _build_index(
    fingerprints: DataFrame, max_rows: int, block_size: int
) -> DigestIndex:
    n_blocks = max(1, math.ceil(max_rows / block_size))
    blocks = (
        fingerprints.groupBy("fingerprint")
        .agg(F.max("doc_id").alias("winner"))
        .withColumns(
            {"block": _assign_block(n_blocks), "n_blocks": F.lit(n_blocks).cast("long")}
        )
        .groupBy("block")
        .applyInArrow(_build_block, _BLOCK_SCHEMA)
    )
    return DigestIndex(settle(blocks), n_blocks)


def _build_block(entries: pa.Table) -> pa.Table:
    digests = _to_uint64_words(b"".join(entries["fingerprint"].to_pylist()))
    perfect_hash = PerfectHash.build(digests)
    slot_order = perfect_hash.slots(digests).argsort()
    kept_ids = entries["winner"].take(slot_order).combine_chunks()
    return pa.table(
        {
            "block": entries["block"][:1],
            "n_blocks": entries["n_blocks"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.words.tobytes()],
            "digests": [digests[slot_order].tobytes()],
            "winners": pa.ListArray.from_arrays([0, len(kept_ids)], kept_ids),
        }
    )


def _iter_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for blocks in batches:
        for digests, kept_ids in zip(blocks["digests"], blocks["winners"]):
            fingerprints = [
                words.tobytes() for words in _to_uint64_words(digests.as_py())
            ]
            yield pa.record_batch(
                {"fingerprint": fingerprints, "doc_id": kept_ids.values}
            )


def _probe_index(probes: pa.Table, blocks: pa.Table) -> pa.Table:
    """Look up `probes` in their index block, adding the `member` and `winner` columns.

    A digest that is not indexed can still hash to a slot, so the full digest must be compared.
    """
    is_member = np.zeros(len(probes), bool)
    kept_ids = pa.nulls(len(probes), pa.int64())
    for block in blocks.to_pylist():
        digests = _to_uint64_words(b"".join(probes["fingerprint"].to_pylist()))
        perfect_hash = PerfectHash(
            block["level_sizes"], np.frombuffer(block["bits"], "<u8")
        )
        slots = perfect_hash.slots(digests)
        is_member = (slots >= 0) & (
            _to_uint64_words(block["digests"])[slots] == digests
        ).all(axis=1)
        kept_ids = pa.array(block["winners"], pa.int64()).take(
            pa.array(slots, mask=~is_member)
        )
    result = probes.drop_columns("block").append_column("member", pa.array(is_member))
    return result.append_column("winner", kept_ids)


def _to_uint64_words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, 4)
