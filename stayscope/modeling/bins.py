"""Binned training examples stored in blocks, and the histograms used to find tree splits.

Each term takes one byte per customer, and each block of customers is one Spark row. This keeps
scans small and lets Spark pass the data to tasks with no per-customer overhead.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayscope.session import register_pickle_by_value
from stayscope.storage import materialize

register_pickle_by_value(__name__)

MAX_BINS = 32
BLOCK_ROWS = 50_000
# Target (min, max) examples per task. Within these bounds, work is spread across all cores.
TASK_ROWS = (10_000, 4_000_000)
# Maximum number of bin combinations for columns bundled into one joint histogram.
JOINT_BINS = 1024


def bin_edges(sample: np.ndarray) -> np.ndarray:
    """Return the midpoints that split a sample into at most ``MAX_BINS`` quantile bins."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= MAX_BINS:
        return midpoints
    edges = []
    for midpoint, rank in zip(midpoints, counts.cumsum()[:-1] + counts[1:] / 2):
        if rank > (len(edges) + 1) * len(sample) / MAX_BINS:
            edges.append(midpoint)
    return np.array(edges)


def to_column_matrix(values: pa.ListArray, width: int) -> np.ndarray:
    """Convert rows of ``width`` values to a matrix of shape (columns, customers)."""
    return values.flatten().to_numpy().reshape(len(values), width).T


@dataclass(frozen=True)
class Bins:
    """Bin layout: one column per term with ``edges``, then one per high-cardinality predictor.

    ``levels`` gives those predictors' cardinalities. Each of their columns holds a category index
    that represents all the predictor's indicators. Terms are indexed in the same order.
    """

    edges: Sequence[np.ndarray]
    levels: Sequence[int]

    @cached_property
    def column_sizes(self) -> list[int]:
        return [count + 1 for count in (*map(len, self.edges), *self.levels)]

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of bins per term."""
        return np.array(self.column_sizes[: len(self.edges)] + [2] * sum(self.levels))

    @cached_property
    def flags(self) -> np.ndarray:
        """The indices of binary terms that have a dedicated column."""
        return np.flatnonzero(self.sizes[: len(self.edges)] == 2)

    @cached_property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(max(self.column_sizes))

    @cached_property
    def _column(self) -> np.ndarray:
        return np.arange(len(self.column_sizes)).repeat(
            [*[1] * len(self.edges), *self.levels]
        )

    @cached_property
    def _level(self) -> np.ndarray:
        return np.concatenate(
            [np.full(len(self.edges), -1), *map(np.arange, self.levels)]
        )

    @cached_property
    def _bundles(self) -> list[list[int]]:
        bundles, combinations = [], math.inf
        for column in np.argsort(self.column_sizes).tolist():
            if combinations * self.column_sizes[column] > JOINT_BINS:
                bundles.append([])
                combinations = 1
            bundles[-1].append(column)
            combinations *= self.column_sizes[column]
        return bundles

    def encode(
        self, values: pa.ListArray, one_hot_sizes: Sequence[int] = ()
    ) -> np.ndarray:
        """Encode values as a matrix of bin indices with shape (columns, customers).

        ``one_hot_sizes`` optionally gives a size per input column. A nonzero size marks the column
        as a category index to expand into that many one-hot columns.
        """
        binned = []
        one_hot_sizes = one_hot_sizes or [0] * len(self.column_sizes)
        for column, count in zip(
            to_column_matrix(values, len(one_hot_sizes)), one_hot_sizes
        ):
            if count:
                binned.extend(
                    column.astype(np.int32) == np.arange(count, dtype=np.int32)[:, None]
                )
            elif len(binned) < len(self.edges):
                binned.append(np.searchsorted(self.edges[len(binned)], column))
            else:
                binned.append(column)
        return np.stack(binned, dtype=self.dtype, casting="unsafe")

    def column_of(self, term: int) -> int:
        return int(self._column[term])

    def of_term(
        self, codes: np.ndarray | Mapping[int, np.ndarray], term: int
    ) -> np.ndarray:
        """Return each customer's bin for ``term``; ``codes`` only needs that term's column."""
        column_codes = codes[self.column_of(term)]
        return (
            column_codes if self._level[term] < 0 else column_codes == self._level[term]
        )

    def at_nodes(
        self, codes: np.ndarray, rows: np.ndarray, nodes: np.ndarray, terms: np.ndarray
    ) -> np.ndarray:
        """Return each row's bin for the term that ``terms`` assigns to its node."""
        return self._look_up(codes, rows, terms, lambda values: values.take(nodes))

    def in_runs(
        self,
        codes: np.ndarray,
        rows: np.ndarray,
        lengths: np.ndarray,
        terms: np.ndarray,
    ) -> np.ndarray:
        """Like ``at_nodes``, but for ``rows`` grouped into one contiguous run per term."""
        return self._look_up(codes, rows, terms, lambda values: values.repeat(lengths))

    def _look_up(
        self,
        codes: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        expand_to_rows: Callable,
    ) -> np.ndarray:
        flat_indices = expand_to_rows(self._column[terms] * codes.shape[1])
        flat_indices += rows
        row_codes = codes.take(flat_indices)
        if not self.levels:
            return row_codes
        levels = expand_to_rows(self._level[terms])
        return np.where(levels < 0, row_codes, row_codes == levels)

    def histograms(
        self, codes: np.ndarray, targets: np.ndarray, groups: np.ndarray, count: int
    ) -> np.ndarray:
        """Compute customer counts and target sums per term and bin for each of ``count`` groups."""
        column_hists = {}
        for bundle in self._bundles:
            sizes = [self.column_sizes[column] for column in bundle]
            num_cells = count * math.prod(sizes)
            joint_codes = groups.astype(
                np.promote_types(np.min_scalar_type(num_cells), codes.dtype)
            )
            for column, size in zip(bundle, sizes):
                joint_codes *= size
                joint_codes += codes[column]
            joint_codes = joint_codes.astype(np.intp)
            hist = np.stack(
                [
                    np.bincount(joint_codes, weights, num_cells)
                    for weights in (None, targets)
                ]
            )
            for column, size in zip(bundle, sizes):
                hist = hist.reshape(2, count, size, -1)
                column_hists[column], hist = hist.sum(axis=3), hist.sum(axis=2)
        return self.by_term(column_hists)

    def by_term(self, column_hists: Mapping[int, np.ndarray]) -> np.ndarray:
        """Convert per-column histograms to concatenated per-term histograms."""
        hists = dict(column_hists)
        num_groups = column_hists[0].shape[1]
        for column in range(len(self.edges), len(hists)):
            present = hists[column][..., :-1]
            absent = hists[column].sum(axis=2, keepdims=True) - present
            hists[column] = np.stack([absent, present], axis=3).reshape(
                2, num_groups, -1
            )
        return np.concatenate([hists[column] for column in sorted(hists)], axis=2)


@dataclass(frozen=True)
class Block:
    """Hashed ids, binary labels and bin indices for a block of customers."""

    keys: np.ndarray
    labels: np.ndarray
    codes: np.ndarray


def read_blocks(batch: pa.RecordBatch, bins: Bins) -> Iterator[Block]:
    """Deserialise blocks from a batch of rows written by ``checkpoint_blocks``."""
    for row in zip(*batch.columns):
        buffers = (field.as_py() for field in row)
        keys, labels, codes = map(
            np.frombuffer, buffers, (np.uint64, np.uint8, bins.dtype)
        )
        yield Block(keys, labels, codes.reshape(-1, len(keys)))


@dataclass(frozen=True)
class BinnedDataset:
    """Checkpointed blocks and the bins used to encode them."""

    blocks: DataFrame
    bins: Bins


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= BLOCK_ROWS:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def checkpoint_blocks(
    df: DataFrame, bins: Bins, size: int, one_hot_sizes: Sequence[int] = ()
) -> BinnedDataset:
    """Bin all ``size`` rows of ``key, label, x`` and checkpoint them in balanced partitions."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, batch in enumerate(_coalesce_batches(batches)):
            yield pa.record_batch(
                {
                    "number": [block_index],
                    "keys": [batch["key"].to_numpy().tobytes()],
                    "labels": [batch["label"].to_numpy().astype(np.uint8).tobytes()],
                    "codes": [bins.encode(batch["x"], one_hot_sizes).tobytes()],
                }
            )

    cores, (min_rows, max_rows) = (
        df.sparkSession.sparkContext.defaultParallelism,
        TASK_ROWS,
    )
    num_partitions = min(
        math.ceil(size / min_rows), cores * math.ceil(size / (cores * max_rows))
    )
    blocks = (
        df.mapInArrow(
            serialize_blocks, "number long, keys binary, labels binary, codes binary"
        )
        .withColumn("number", expr("int(number + spark_partition_id())"))
        .repartitionById(num_partitions, "number")
        .drop("number")
    )
    return BinnedDataset(materialize(blocks), bins)
