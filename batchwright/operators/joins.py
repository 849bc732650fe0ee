"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 * 1024 * 1024

_KEY_HASH = "_key_hash"
_ROWS_PER_SALT = 16
_MAX_SALTS = 8192


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if Spark's size estimate for `df` is at most `max_bytes`."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if estimated_bytes <= max_bytes else df


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `lookup` of any size with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but only if both sides
    come directly from a shuffle and no later step relies on the join's partitioning. A lookup is
    usually an aggregate on the same keys, so Spark would reuse its partitioning and leave the hot
    key in one task. Adding a hash of the keys to the join keys matches the same rows but forces a
    separate shuffle, so skewed partitions can always be split.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.hash(*keys)
    return (
        rows.withColumn(_KEY_HASH, key_hash)
        .join(lookup.withColumn(_KEY_HASH, key_hash), [*keys, _KEY_HASH], how)
        .drop(_KEY_HASH)
    )


def salted_join(
    rows: DataFrame,
    other_rows: DataFrame,
    key: str,
    row_id_col: str,
    all_rows: DataFrame,
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed on `key`, salting the hot keys.

    AQE splits partitions by input size, which is a poor predictor of a many-to-many join's output
    size. For hot keys only, `rows` is salted by a hash of `row_id_col` and `other_rows` is
    replicated for every salt value. Key frequencies are computed from `all_rows`, a superset of
    `rows` that is cheaper to read.
    """
    n_salts = F.least(F.ceil(F.count("*") / _ROWS_PER_SALT), F.lit(_MAX_SALTS)).cast(
        "int"
    )
    hot_keys = (
        all_rows.groupBy(key).agg(n_salts.alias("_n_salts")).where("_n_salts > 1")
    )
    n_buckets = F.coalesce("_n_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(df, hot_keys, key, "left")
            .withColumn("_salt", salt)
            .drop("_n_salts")
        )

    salted = add_salt(rows, F.pmod(F.hash(row_id_col), n_buckets))
    replicated = add_salt(other_rows, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def flag_matches(
    rows: DataFrame, other_rows: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add the boolean column `flag_col`, true if the row's `key` exists in `other_rows`."""
    existing_keys = (
        other_rows.select(key).dropna().distinct().withColumn(flag_col, F.lit(True))
    )
    return lookup_join(rows, existing_keys, key, "left").fillna({flag_col: False})


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
