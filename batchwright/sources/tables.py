"""Look up a job's input tables by name."""

from collections.abc import Callable, Container, Iterable

from pyspark.sql import DataFrame, SparkSession

from batchwright.errors import InputError
from batchwright.sources.schemas import OPTIONAL_COLUMNS, SCHEMAS, resolve_schema
from batchwright.storage.folders import (
    exists,
    is_folder,
    read_parquet_columns,
    join_path,
)


class Tables:
    """A catalog that exposes the tables in `SCHEMAS` as attributes, such as `tables.cases`.

    Each table is loaded lazily from `<folder>/<name>.parquet` (a file or a folder), unless a
    DataFrame was passed under its name. Soft-deleted rows are kept because some jobs need them.

    Missing columns are never filled with nulls. A missing required column raises on first access.
    Missing `OPTIONAL_COLUMNS` are omitted, so only the jobs that reference them fail.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        unknown = sorted(overrides.keys() - SCHEMAS.keys())
        if unknown:
            raise InputError(f"unknown tables: {', '.join(unknown)}")
        self.spark = spark
        self.folder = folder
        self._given = overrides
        self._scans: dict[str, DataFrame] = {}
        self._derived: dict[Callable, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._scans:
            self._scans[name] = self._scan(name)
        return self._scans[name]

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(self.spark, self.folder, **{**self._given, **overrides})

    def derived(self, build: Callable[["Tables"], DataFrame]) -> DataFrame:
        """Return the memoized result of `build(self)`."""
        if build not in self._derived:
            self._derived[build] = build(self)
        return self._derived[build]

    def verify(
        self, names: Iterable[str], optional: Container[str] = OPTIONAL_COLUMNS
    ) -> None:
        """Fail fast, before anything is written, if a table is missing a required column."""
        for name in names:
            resolve_schema(name, self[name].columns, optional)

    def stream(self, name: str, files_per_delivery: int | None = None) -> DataFrame:
        """Read a table as a file stream, or return the streaming DataFrame passed for it."""
        if name in self._given:
            if not self._given[name].isStreaming:
                raise InputError(f"the frame passed for {name} is not a stream")
            return self._given[name]
        if not exists(self.spark, self._path(name)):
            raise InputError(f"there is no table at {self._path(name)}")
        reader = self.spark.readStream.schema(self._scan(name).schema)
        if files_per_delivery is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_delivery)
        if is_folder(self.spark, self._path(name)):
            return reader.parquet(self._path(name))
        # The file stream source only accepts a single file as a glob pattern, hence the braces.
        return reader.parquet(self._path(f"{{{name}}}"))

    def _scan(self, name: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        actual_columns = read_parquet_columns(df)
        if actual_columns is None or actual_columns.issuperset(SCHEMAS[name].names):
            return df
        return df.select(resolve_schema(name, actual_columns).names)

    def _path(self, name: str) -> str:
        if self.folder is None:
            raise InputError(f"no frame and no folder was given for table {name}")
        return join_path(self.folder, f"{name}.parquet")


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's `source`, either a folder of Parquet tables or a `Tables` instance."""
    return source if isinstance(source, Tables) else Tables(spark, str(source))
