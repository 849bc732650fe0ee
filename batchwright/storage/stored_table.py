"""Versioned Parquet tables that support overwrite, append and upsert on immutable files.

Each write goes to a new numbered folder, which is committed once Spark writes its `_SUCCESS`
marker. Interrupted writes are therefore invisible, and a job can read the table it is about to
modify. A table supports only one writer at a time.

A version is a snapshot (`full`), a delta (`changes`), or a compaction of all deltas since the last
snapshot (`folded`).
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchwright.errors import InputError
from batchwright.operators.joins import null_safe_join
from batchwright.storage.folders import (
    ManagedFolders,
    list_child_names,
    exists,
    get_folder_size,
    join_path,
)

MAX_PENDING_CHANGES = 16
MAX_CHANGED_FRACTION = 0.25

_MAX_LISTED_IDS = 10_000
_MAX_ID_RANGES = 128
_MIN_SKIPPED_IDS = 1000
_VERSION_NAME_PATTERN = re.compile(r"v(\d{8})-(full|changes|folded)")
_VERSION_COLUMN = "_version"
_TOMBSTONE_COLUMN = "_removed"


def list_version_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the version folders in `folder`, newest first, including uncommitted ones."""
    names = [
        name
        for name in list_child_names(spark, folder)
        if _VERSION_NAME_PATTERN.fullmatch(name)
    ]
    return [join_path(folder, name) for name in reversed(names)]


def get_next_version(
    spark: SparkSession, folder: str, kind: str = "full"
) -> tuple[int, str]:
    """Return the number and path of the next unused version in `folder`."""
    matches = filter(
        None, map(_VERSION_NAME_PATTERN.fullmatch, list_child_names(spark, folder))
    )
    version_number = 1 + max((int(match[1]) for match in matches), default=0)
    return version_number, join_path(folder, f"v{version_number:08d}-{kind}")


def write_with_success_marker(rows: DataFrame, path: str) -> None:
    """Write a new Parquet folder with a `_SUCCESS` marker, regardless of the cluster default."""
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(path)


class StoredTable:
    """A versioned Parquet table stored at `<folder>/<name>`.

    A table written with `keys` holds one row per key, using null-safe equality. The key column
    names are stored in the schema metadata, so readers do not need to specify them.

    A frequently merged table can be sorted by an id column, `ordered_by`, which enables data
    skipping in `read_around`. With `expire`, this instance deletes the versions it wrote once they
    have been superseded for a full compaction cycle. Nothing else is ever deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        keys: Sequence[str] = (),
        ordered_by: str | None = None,
        expire: bool = False,
    ):
        self.spark = spark
        self.path = join_path(folder, name)
        self.keys = list(keys)
        self.ordered_by = ordered_by
        self.expire = expire
        self._written = ManagedFolders(spark)
        self._file_schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current_versions())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._read_where(F.lit(True))

    def read_around(self, lookup_rows: DataFrame) -> DataFrame:
        """Return a superset of the rows whose `ordered_by` id appears in `lookup_rows`.

        The ids are pushed down as range predicates, so Parquet skips the pages between them.
        """
        ids = (
            lookup_rows.select(self.ordered_by)
            .dropna()
            .distinct()
            .take(_MAX_LISTED_IDS + 1)
        )
        if len(ids) > _MAX_LISTED_IDS:
            return self.read()
        ranges = _compute_covering_ranges(sorted(row[0] for row in ids))
        return self._read_where(_in_any_range(F.col(self.ordered_by), ranges))

    def replace(self, rows: DataFrame) -> "StoredTable":
        """Overwrite the table with `rows`."""
        self._write(rows.withColumn(_TOMBSTONE_COLUMN, F.lit(False)), "full")
        return self

    def read_or_create(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first creating it from `build()` if it does not exist."""
        if not self.exists():
            self.replace(build())
        return self.read()

    def merge(self, rows: DataFrame, remove: DataFrame | None = None) -> "StoredTable":
        """Upsert `rows` and delete the keys in `remove`. Without `keys`, rows are appended.

        Only the delta is written. Deltas are compacted once enough have accumulated, and the whole
        table is rewritten only when they reach `MAX_CHANGED_FRACTION` of the base snapshot's size.
        """
        versions = self._current_versions()
        if not versions:
            return self.replace(rows)
        changes = rows.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if remove is not None:
            tombstones = remove.select(*self.keys, F.lit(True).alias(_TOMBSTONE_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes, "changes")
        if self.keys and len(versions) >= MAX_PENDING_CHANGES:
            self._fold()
        return self

    def _fold(self) -> None:
        *delta_paths, base_path = self._current_versions()
        delta_bytes = sum(
            get_folder_size(self.spark, version) for version in delta_paths
        )
        if delta_bytes >= MAX_CHANGED_FRACTION * get_folder_size(self.spark, base_path):
            self.replace(self.read())
        else:
            self._write(
                _get_latest_changes(self._scan(delta_paths), self.keys).drop(
                    _VERSION_COLUMN
                ),
                "folded",
            )

    def _read_where(self, key_predicate: Column) -> DataFrame:
        versions = self._current_versions()
        if not versions:
            raise InputError(f"no table has been stored at {self.path}")
        *delta_paths, base_path = versions
        rows = self._scan([base_path]).where(key_predicate)
        if delta_paths:
            rows = _apply_changes(rows, self._scan(delta_paths).where(key_predicate))
        return rows.drop(_VERSION_COLUMN, _TOMBSTONE_COLUMN)

    def _current_versions(self) -> list[str]:
        """Return the committed versions that have not been superseded, newest first."""
        current, is_compacted = [], False
        for version in list_version_folders(self.spark, self.path):
            is_full = version.endswith("-full")
            if (is_full or not is_compacted) and exists(
                self.spark, join_path(version, "_SUCCESS")
            ):
                current.append(version)
                is_compacted = version.endswith("-folded")
                if is_full:
                    break
        return current

    def _write(self, rows: DataFrame, kind: str) -> None:
        version_number, path = get_next_version(self.spark, self.path, kind)
        if self.expire and kind != "changes":
            self._written.remove_all_but(self._current_versions())
        if self.ordered_by:
            # Sorting by the other keys as well spreads a skewed id across many tasks.
            rows = rows.orderBy(self.ordered_by, *self.keys)
        versioned = rows.select(
            "*",
            F.lit(version_number).alias(_VERSION_COLUMN, metadata={"keys": self.keys}),
        )
        self._written.create(path, lambda: write_with_success_marker(versioned, path))
        self._file_schema = versioned.schema

    def _scan(self, versions: list[str]) -> DataFrame:
        reader = self.spark.read
        if self._file_schema is not None:
            reader = reader.schema(self._file_schema)
        return reader.parquet(*versions)


def _apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in `changes` to `base`.

    Only the changes are grouped by key, so `base` is not shuffled if they can be broadcast.
    """
    keys = base.schema[_VERSION_COLUMN].metadata["keys"]
    if not keys:
        return base.unionByName(changes)
    upserts = _get_latest_changes(changes, keys).where(~F.col(_TOMBSTONE_COLUMN))
    return null_safe_join(base, changes.select(keys), keys, "left_anti").unionByName(
        upserts
    )


def _get_latest_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    latest_row = F.max_by(F.struct(*changes.columns), _VERSION_COLUMN).alias("newest")
    return changes.groupBy(keys).agg(latest_row).select("newest.*")


def _compute_covering_ranges(ids: list[int]) -> list[tuple[int, int]]:
    """Cover the sorted `ids` with at most `_MAX_ID_RANGES` ranges, split at the widest gaps."""
    gap_indices = [
        i for i in range(1, len(ids)) if ids[i] - ids[i - 1] > _MIN_SKIPPED_IDS
    ]
    widest_first = sorted(gap_indices, key=lambda i: ids[i - 1] - ids[i])
    starts = [0, *sorted(widest_first[: _MAX_ID_RANGES - 1])] if ids else []
    return [
        (ids[start], ids[end - 1])
        for start, end in zip(starts, [*starts[1:], len(ids)])
    ]


def _in_any_range(value: Column, ranges: list[tuple[int, int]]) -> Column:
    if len(ranges) < 2:
        return value.between(*ranges[0]) if ranges else F.lit(False)
    middle = len(ranges) // 2
    return _in_any_range(value, ranges[:middle]) | _in_any_range(value, ranges[middle:])
