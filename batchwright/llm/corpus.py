"""Column expressions and DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.errors import InputError
from batchwright.llm.arrays import chunk_texts
from batchwright.operators.joins import broadcast_if_small
from batchwright.operators.ordered import top_n_per_group
from batchwright.storage.folders import join_path

MAX_LABELS = 500

_CHUNK_BYTES = 1 << 20
_SMALL_TABLE_BYTES = 64 << 20
_ROWS_PER_STRATUM = 25


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<folder>/<name>.parquet`.

    A small single-file table is repartitioned across cores, since Spark would read it in one task.
    """
    df = spark.read.parquet(join_path(folder, f"{name}.parquet"))
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    n_partitions = min(
        size_bytes // _CHUNK_BYTES, spark.sparkContext.defaultParallelism
    )
    if (
        n_partitions > 1
        and size_bytes <= _SMALL_TABLE_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(n_partitions)
    return df


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def text_digest() -> Column:
    """Return the SHA-256 of `text_bytes`, used as a join key in place of the text."""
    return F.unhex(F.sha2(text_bytes(), 256))


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the decimal id's CRC-32 modulo `n_folds` equals `fold`; false for null ids."""
    return (F.crc32(doc_id().cast("string").cast("binary")) % n_folds).eqNullSafe(fold)


def deterministic_uniform(*seeds: Column) -> Column:
    """Return a uniform value in (0, 1) that depends only on `seeds`, so retries reproduce it."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2**52


def make_temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Prefix `names` so that they cannot collide with any column of `df`."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + name for name in names]


def map_texts(
    func: Callable[[list[bytes]], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` to the non-null `text` column as an Arrow UDF.

    `func` must return one value of `return_type` per text. It receives whole texts in chunks of
    about a megabyte, regardless of Spark's batch size.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_texts(batch, _CHUNK_BYTES):
                yield func(batch[chunk].to_pylist())

    return F.arrow_udf(apply_in_chunks, return_type)(text)


def select_kept_rows(docs: DataFrame, kept_keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `doc_id` and text `digest` in `kept_keys`.

    Among rows with the same key, keep the one whose other columns sort first when cast to string.
    """
    # A single struct key makes the join null-safe and lets it reuse the window's partitioning.
    key = F.struct(doc_id(), text_digest().alias("digest")).alias("key")
    tiebreaker = F.col("row").dropFields("text").cast("string")
    deduplicated = top_n_per_group(
        docs.select(key, F.struct("*").alias("row")), ["key"], [tiebreaker], 1
    )
    join_keys = broadcast_if_small(
        kept_keys.select(F.struct("doc_id", "digest").alias("key"))
    )
    return deduplicated.join(join_keys, "key", "left_semi").select("row.*")


def count_by_label(labelled_df: DataFrame) -> dict:
    """Return the row count for each `label`, sorted by label.

    Raises:
        InputError: there are more than `MAX_LABELS` labels, so the column is unlikely to be a
            class label.
    """
    counts = labelled_df.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1)
    if len(counts) > MAX_LABELS:
        raise InputError(f"a classifier can learn at most {MAX_LABELS} labels")
    return dict(counts)


def sample_per_label(
    labelled_df: DataFrame, counts: dict, sample_size: int, key: Column
) -> DataFrame:
    """Sample close to, but at most, `sample_size` rows per `label` in `counts` by hashing `key`.

    Each label's quota is split across many small strata, so its rows are not shuffled to one task.
    """
    fractions = F.create_map(
        *[F.lit(x) for label, n in counts.items() for x in (label, 2 * sample_size / n)]
    )
    with_draw = labelled_df.withColumn("draw", deterministic_uniform(key))
    candidates = with_draw.where(F.col("draw") <= fractions[F.col("label")])
    n_strata = math.ceil(sample_size / _ROWS_PER_STRATUM)
    stratified = candidates.withColumn(
        "stratum", F.pmod(F.xxhash64("draw"), F.lit(n_strata))
    )
    sample = top_n_per_group(
        stratified, ["label", "stratum"], [F.col("draw")], sample_size // n_strata
    )
    return sample.select(labelled_df.columns)
