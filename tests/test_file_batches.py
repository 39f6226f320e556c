"""Tests that task memory stays bounded regardless of file count. The files are synthetic."""

import tracemalloc

import pyarrow as pa
from skyripple.sources.files import iter_rows
from skyripple.sources.pieces import _run_tasks


def test_small_files_are_emitted_in_bounded_batches(spark):
    def measure_batch_sizes(batches):
        yield pa.record_batch({"n": [len(batch) for batch in process_batches(batches)]})

    tasks_df = spark.range(5000, numPartitions=1).selectExpr("string(id) AS uri")
    original_map_in_arrow, tasks_df.mapInArrow = (
        tasks_df.mapInArrow,
        lambda func, schema: func,
    )
    process_batches = _run_tasks(
        tasks_df, lambda task, size: [{"data": b"x"}], "data binary"
    )
    batch_sizes = [
        n for (n,) in original_map_in_arrow(measure_batch_sizes, "n bigint").collect()
    ]
    assert sum(batch_sizes) == 5000 and max(batch_sizes) <= 256


def test_iter_rows_does_not_materialize_entire_batch():
    batch = pa.record_batch({"uri": [f"{n:0200}" for n in range(20_001)]})
    tracemalloc.start()
    n_in_order = sum(int(row["uri"]) == n for n, row in enumerate(iter_rows([batch])))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_in_order == len(batch) and peak_bytes < batch.nbytes / 4
