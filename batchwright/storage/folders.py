"""Path and folder utilities for any Hadoop-compatible file system that Spark uses."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from batchwright.errors import InputError

_application_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("staging_scope", default=None)


def join_path(folder: str, *names: str) -> str:
    """Join `names` onto `folder`, which may be a plain path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    file_system, hadoop_path = _locate(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves identically on every node."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def read_parquet_columns(df: DataFrame) -> set[str] | None:
    """Return the footer and partition column names of a Parquet scan's first file.

    Returns None if there are no input files. Unlike schema inference, this triggers no Spark job.
    """
    files = df._jdf.inputFiles()
    spark = df.sparkSession
    if not len(files):
        return None
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(
        spark._jvm.java.net.URI(files[0])
    )
    reader_class = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    footer = reader_class.readFooter(
        spark._jsparkSession.sessionState().newHadoopConf(), hadoop_path
    )
    fields = footer.getFileMetaData().getSchema().getFields().toArray()
    return {field.getName() for field in fields} | set(re.findall(r"/(\w+)=", files[0]))


def resolve_output_folder(spark: SparkSession, requested: str | None) -> str:
    """Return a job's output folder: `requested` if given, else a new path on shared storage."""
    if requested is not None:
        return str(requested)
    return join_path(_get_shared_root(spark), f"batchwright-output-{uuid.uuid4().hex}")


def new_staging_folder(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result.

    It is deleted when the enclosing `staging_scope` exits, or otherwise on application exit.
    """
    return join_path(
        _scope.get() or _get_application_staging_dir(spark), uuid.uuid4().hex
    )


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated staging folder within this context and delete it on exit."""
    staging_folder = new_staging_folder(spark)
    file_system, hadoop_path = _locate(spark, staging_folder)
    file_system.mkdirs(hadoop_path)
    token = _scope.set(staging_folder)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system.delete(hadoop_path, True)


class ManagedFolders:
    """Tracks the folders created through this instance and only ever deletes those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()

    def create(self, path: str, write: Callable[[], None]) -> None:
        """Call `write` to create the folder at `path`, which must not already exist."""
        if exists(self._spark, path):
            raise InputError(f"{path} exists already")
        write()
        self._created.add(path)

    def remove_all_but(self, retained_paths: Iterable[str]) -> None:
        """Delete all tracked folders except `retained_paths`."""
        for path in self._created.difference(retained_paths):
            file_system, hadoop_path = _locate(self._spark, path)
            file_system.delete(hadoop_path, True)
            self._created.remove(path)


def _get_application_staging_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        staging_folder = join_path(
            _get_shared_root(spark), f"batchwright-staging-{uuid.uuid4().hex}"
        )
        file_system, hadoop_path = _locate(spark, staging_folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _application_folders[app_id] = staging_folder
    return _application_folders[app_id]


def _get_shared_root(spark: SparkSession) -> str:
    """The cluster's `spark.checkpoint.dir`. Only a local session can do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="batchwright-")


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
