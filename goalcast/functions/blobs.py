"""Serialize arrays to compressed blobs, which Spark transfers far more cheaply than one row per element.

Blobs are only passed between tasks of the same run and are never published.
"""

import pickle
import sys

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module's functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def serialize_compressed(value: object) -> bytes:
    pickled = pickle.dumps(value)
    return len(pickled).to_bytes(8, "little") + pa.compress(
        pickled, "zstd", asbytes=True
    )


def unpacked(value: bytes) -> object:
    return pickle.loads(
        pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd")
    )
