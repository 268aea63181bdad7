"""Distributed sums of fixed-shape NumPy arrays, such as gradients or Gram matrices."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from stayscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Tree aggregation: partial sums are merged FAN_IN at a time until they fit in COLLECTED_BYTES.
FAN_IN = 64
COLLECTED_BYTES = 16 << 20
SLICE_CELLS = 1 << 16

_SLICES = "task long, start long, cells binary"


def _sum_slices(slices: pa.Table) -> pa.Table:
    total = sum(map(np.frombuffer, slices["cells"].to_pylist()))
    return (
        slices.slice(0, 1)
        .drop_columns("cells")
        .append_column("cells", [[total.tobytes()]])
    )


def sum_over_batches(
    rows: DataFrame,
    summand: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``summand`` over all Arrow batches of ``rows``, which must be stored or checkpointed.

    Each task emits one partial sum, split into slices, so neither a merge task nor the driver holds
    much more than the result itself, regardless of the number of tasks.
    """
    size = math.prod(shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(summand, batches), np.zeros(shape)).ravel()
        for start in range(0, size, SLICE_CELLS):
            cells = total[start : start + SLICE_CELLS].tobytes()
            yield pa.record_batch({"start": [start], "cells": [cells]})

    partition_id = spark_partition_id().cast("long").alias("task")
    slices = rows.mapInArrow(sum_partition, "start long, cells binary").select(
        partition_id, "*"
    )
    num_partial_sums = rows.rdd.getNumPartitions()
    while num_partial_sums > 1 and 8 * size * num_partial_sums > COLLECTED_BYTES:
        rekeyed = slices.withColumn("task", expr(f"task DIV {FAN_IN}"))
        slices = rekeyed.groupBy("task", "start").applyInArrow(_sum_slices, _SLICES)
        num_partial_sums = math.ceil(num_partial_sums / FAN_IN)

    total = np.zeros(size)
    for _, start, cells in slices.collect():
        total[start : start + SLICE_CELLS] += np.frombuffer(cells)
    return total.reshape(shape)
