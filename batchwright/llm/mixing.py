"""Mix sources to target weights using Poisson sampling with replacement.

A source's sampling rate is its target size divided by its actual size. Each document is replicated
a Poisson-distributed number of times with that mean, drawn by inverse transform sampling from a
hash of the document. Documents are sampled independently, so a large source is never collected in
one place, and a retried task produces the same copies.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.errors import InputError
from batchwright.llm.corpus import (
    doc_id,
    text_bytes,
    deterministic_uniform,
    make_temp_column_names,
)
from batchwright.llm.scratch import settle
from batchwright.operators.joins import broadcast_if_small

COPIES_PER_CHUNK = 256

_TAIL_STD_DEVS = 9
_TAIL_MARGIN = 25


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each `source` with its `size`, target `share` of the mix and sampling `rate`.

    A document's size is its UTF-8 byte length plus one, and the mix is `epochs` times the size of
    the corpus. Null is treated as a regular source. Sources missing from `weights` get zero weight,
    and weights are normalized over the sources present in `docs`. Without `weights`, a source's
    weight is its size to the power `1 / temperature`, which downweights dominant sources.

    Raises:
        InputError: a setting is negative or not finite, or all sources in `docs` have zero weight.
    """
    settings = [*(weights or {}).values(), temperature, epochs]
    if not temperature or not all(0 <= value < math.inf for value in settings):
        raise InputError(
            "weights, temperature and epochs must be finite and not negative"
        )

    size = F.sum(F.octet_length(text_bytes()) + 1).alias("size")
    sizes = settle(docs.groupBy(_source_column()).agg(size))
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _get_source_weight(weights)
    )
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum(weight)).first()
    if total_weight == 0:
        raise InputError("none of the sources has a weight")
    share = weight / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / F.col("size")
    return sizes.withColumns({"share": share, "rate": rate})


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """Resample `docs` at the rates from `compute_source_rates` and shuffle the result globally.

    If `numbered`, add a zero-based `copy` index and the `shuffle_key` that the result is sorted by.
    Sampling depends on the seed, id and text, so duplicate rows get the same number of copies; id
    and text may be null. Target shares hold in expectation, and are matched more closely the more
    documents a source has.
    """
    rates = compute_source_rates(docs, weights, temperature, epochs).select(
        "source", "rate"
    )
    temp_cols = make_temp_column_names(
        docs, "source", "rate", "identity", "last", "first", "copy", "origin"
    )
    (
        source_col,
        rate_col,
        hash_col,
        last_copy_col,
        chunk_start_col,
        copy_col,
        partition_col,
    ) = temp_cols

    join_condition = _source_column().eqNullSafe(F.col(source_col))
    n_copies = F.arrow_udf(_sample_poisson_counts, "long")(
        deterministic_uniform(F.col(hash_col)), rate_col
    )
    chunk_starts = F.when(
        F.col(last_copy_col) >= 0,
        F.sequence(F.lit(0), last_copy_col, F.lit(COPIES_PER_CHUNK)),
    )
    chunks = (
        docs.join(broadcast_if_small(rates.toDF(source_col, rate_col)), join_condition)
        .withColumn(hash_col, F.xxhash64(F.lit(seed), doc_id(), text_bytes()))
        .withColumn(last_copy_col, n_copies - 1)
        .withColumn(chunk_start_col, F.explode(chunk_starts))
    )
    if not rates.where(F.col("rate") > COPIES_PER_CHUNK).isEmpty():
        # A few documents make up much of the mix, so spread their copies over tasks to avoid skew.
        chunks = chunks.repartition(hash_col, chunk_start_col)
    copy_indices = F.sequence(
        chunk_start_col,
        F.least(F.col(chunk_start_col) + COPIES_PER_CHUNK - 1, last_copy_col),
    )
    copies = chunks.withColumn(copy_col, F.explode(copy_indices))

    # Duplicate rows have equal keys; the partition id tiebreaker lets range partitioning split them.
    shuffle_key = F.xxhash64(hash_col, copy_col)
    mixed = copies.withColumn(partition_col, F.spark_partition_id()).orderBy(
        shuffle_key, partition_col
    )
    extra_cols = (
        {"copy": F.col(copy_col), "shuffle_key": shuffle_key} if numbered else {}
    )
    return mixed.withColumns(extra_cols).drop(*temp_cols)


def poisson_quantiles(probabilities: np.ndarray, mean: float) -> np.ndarray:
    """Return the smallest count whose Poisson CDF reaches each of the given probabilities.

    The CDF is built from probability ratios around the mean, because `exp(-mean)` underflows for
    large means.
    """
    if mean == 0:
        return np.zeros(len(probabilities), np.int64)
    half_width = _TAIL_STD_DEVS * math.sqrt(mean) + _TAIL_MARGIN
    counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
    log_mass = np.concatenate([[0.0], np.log(mean / counts[1:]).cumsum()])
    cumulative = np.exp(log_mass - log_mass.max()).cumsum()
    return counts[cumulative.searchsorted(probabilities * cumulative[-1])]


def _sample_poisson_counts(draws: pa.Array, rates: pa.Array) -> pa.Array:
    probabilities = draws.to_numpy()
    means = rates.to_numpy()
    counts = np.empty(len(probabilities), np.int64)
    for mean in np.unique(means):
        counts[means == mean] = poisson_quantiles(probabilities[means == mean], mean)
    return pa.array(counts)


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _get_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.create_map(
        *[F.lit(x) for entry in named_weights.items() for x in entry]
    )
    mapped_weight = F.coalesce(
        weight_map.cast("map<string, double>")[F.col("source")], F.lit(0.0)
    )
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )
