"""Save and load small models as single-row Parquet tables on any Spark-supported file system."""

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from batchwright.errors import InputError


def save_arrays(
    spark: SparkSession, path: str, kind: str, **arrays: np.ndarray
) -> None:
    """Write a model's named `arrays` to a new table at `path`, tagged with the model `kind`."""
    archive = io.BytesIO()
    np.savez(archive, **arrays)
    table = pa.table({"kind": [kind], "arrays": [archive.getvalue()]})
    spark.createDataFrame(table).write.parquet(path)


def load_arrays(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`. Pickle is disabled, so a file cannot execute code.

    Raises:
        InputError: the table at `path` does not contain a model of this `kind`.
    """
    row = spark.read.schema("kind string, arrays binary").parquet(path).first()
    if row is None or row.kind != kind:
        raise InputError(f"there is no {kind} model at {path}")
    return dict(np.load(io.BytesIO(row.arrays), allow_pickle=False))
