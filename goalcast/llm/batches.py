"""Shared helpers for operators that run on Python workers: import path setup and Arrow batch slicing."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_python_workers(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH, and cap the Arrow batch size unless the session already sets it.

    Spark's defaults let a batch of documents grow to tens of megabytes, held in memory by both the JVM and the worker.
    Workers import the package from the same path as the driver; a cluster also needs `--py-files`.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), root]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices holding at most `SLICE_BYTES` of `column` plus one row. The column must be non-null."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()
