"""Serialize named NumPy arrays to a binary value, or to Parquet on any Hadoop file system."""

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

Arrays = dict[str, np.ndarray]


def pack_arrays(**arrays: ArrayLike) -> bytes:
    """Serialize arrays to bytes, preserving their names, dtypes and shapes."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def unpack_arrays(cell: pa.BinaryScalar) -> Arrays:
    """Deserialize the output of `pack_arrays`. Pickle is disabled to prevent code execution."""
    return dict(np.load(io.BytesIO(cell.as_py()), allow_pickle=False))


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write the arrays to a new folder. A path that exists already is refused."""
    spark.createDataFrame(pa.table({"arrays": [pack_arrays(**arrays)]})).write.parquet(
        path
    )


def load_arrays(spark: SparkSession, path: str) -> Arrays:
    """Load the arrays written by `save_arrays`."""
    return unpack_arrays(spark.read.parquet(path).toArrow()["arrays"][0])
