import pyarrow as pa
from pyspark.sql import functions as F

from goalcast.llm.batches import (
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    configure_python_workers,
    slice_batches,
)


def test_slice_batches_preserves_rows_and_splits_after_reaching_byte_limit():
    sizes = [0, SLICE_BYTES // 2, SLICE_BYTES // 2, 3 * SLICE_BYTES, 1, 0]
    batch = pa.record_batch({"text": ["x" * size for size in sizes]})
    actual = [
        list(map(len, batch_slice["text"].to_pylist()))
        for batch_slice in slice_batches(iter([batch.slice(0, 0), batch]), "text")
    ]
    assert actual == [sizes[:3], sizes[3:4], sizes[4:]]


def test_worker_config_limits_arrow_batch_size_for_long_texts(spark):
    def count_rows(batches):
        return (pa.record_batch({"size": [len(batch)]}) for batch in batches)

    session = spark.newSession()
    configure_python_workers(session)
    texts = session.range(20, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), SLICE_BYTES // 4, "x")
    )
    batch_sizes = [
        row.size
        for row in texts.toDF("text").mapInArrow(count_rows, "size long").collect()
    ]
    assert sum(batch_sizes) == 20 and max(batch_sizes) <= 5


def test_worker_config_preserves_explicit_batch_size(spark, configure):
    configure({BATCH_BYTES_SETTING: "12345678"})
    configure_python_workers(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "12345678"
