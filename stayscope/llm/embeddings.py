"""Near-duplicate vector detection by exact cosine similarity, with an int8 prefilter.

Distinct vectors are hash-partitioned into tiles, and every pair of tiles is compared as int8 codes.
A rigorous error bound selects the candidate vectors that may have a link in that pair. Only
candidates are fetched at full precision, and only pairs that the bound cannot decide are
recomputed. Tasks return link counts and star graphs, never the pairs themselves.

There are no false negatives, so the prefilter is quadratic in the number of distinct vectors. Tiles
are grouped into blocks and each task compares all tiles of two blocks, which limits how many copies
of a tile are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from stayscope.functions.sql import named_columns
from stayscope.llm.components import connected_components, links_to_stars
from stayscope.llm.frames import salted_left_join
from stayscope.session import register_pickle_by_value
from stayscope.storage import materialize

register_pickle_by_value(__name__)

MIN_COSINE = 0.9
TILE_ROWS = 4096
BLOCK_BYTES = 32 << 20

_QUANTISATION_LEVELS = 127
_ROW_BYTES = 24
_CHUNK_ROWS = 256
_CHUNK_VALUES = 1 << 21
# Allows for floating-point rounding when evaluating an error bound.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Quantised:
    """Unit vectors approximated as ``scales * codes``, with each one's quantisation error norm."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / _QUANTISATION_LEVELS
        codes = np.rint(unit_vectors / scales[:, None])
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(codes.astype(np.int8), scales, errors)

    def possible_links(
        self, other: "Quantised", min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield index pairs whose cosine may reach ``min_cosine``, and a mask of certain matches.

        By Cauchy-Schwarz, errors with norms a and b change a cosine by at most a + b + ab. A tile
        compared with itself yields each pair once.
        """
        # These integer dot products are exact in floating point, so BLAS can compute them.
        dtype = (
            np.float32
            if self.codes.shape[1] * _QUANTISATION_LEVELS**2 < 1 << 24
            else np.float64
        )
        columns = other.codes.T.astype(dtype)
        column_scales = other.scales.astype(dtype)
        max_bounds = (
            (1 + self.errors) * (1 + other.errors.max()) - 1 + _ROUNDING_TOLERANCE
        )
        thresholds = ((min_cosine - max_bounds) / self.scales).astype(dtype)
        for start in range(0, len(self.codes), _CHUNK_ROWS):
            rows = slice(start, start + _CHUNK_ROWS)
            products = self.codes[rows].astype(dtype) @ columns
            products *= column_scales
            candidates = np.flatnonzero(products >= thresholds[rows, None])
            left = start + candidates // len(other.codes)
            right = candidates % len(other.codes)
            cosines = products.ravel()[candidates] * self.scales[left]
            bounds = (
                (1 + self.errors[left]) * (1 + other.errors[right])
                - 1
                + _ROUNDING_TOLERANCE
            )
            possible = (cosines + bounds >= min_cosine) & (
                (left < right) | (other is not self)
            )
            yield left[possible], right[possible], (cosines - bounds >= min_cosine)[
                possible
            ]


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the vectors as float64, scaled by powers of two so that squaring cannot overflow."""
    vectors = (
        pc.list_flatten(rows["vector"]).to_numpy().astype(float).reshape(len(rows), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    results = []
    for chunk in np.array_split(
        np.arange(len(left)), len(left) * vectors.shape[1] // _CHUNK_VALUES + 1
    ):
        a, b = left[chunk], right[chunk]
        products = np.einsum("ij,ij->i", vectors[a], vectors[b])
        results.append(products / np.sqrt(squared_norms[a] * squared_norms[b]))
    return np.concatenate(results)


def _pack_tile(rows: pa.Table) -> pa.Table:
    tile = Quantised.of(_to_scaled_matrix(rows))
    packed = {
        "slots": [rows["slot"].to_numpy()],
        "codes": [tile.codes.tobytes()],
        "scales": [tile.scales],
        "errors": [tile.errors],
    }
    return pa.table(
        {name: rows[name][:1] for name in ("width", "blocks", "tile")} | packed
    )


def _unpack_tile(row: pa.StructScalar) -> tuple[int, np.ndarray, Quantised]:
    slots, scales, errors = (
        row[name].values.to_numpy() for name in ("slots", "scales", "errors")
    )
    codes = np.frombuffer(row["codes"].as_buffer(), np.int8).reshape(len(slots), -1)
    return row["tile"].as_py(), slots, Quantised(codes, scales, errors)


def _generate_candidates(
    packed: pa.Table, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate vectors for each tile pair across two blocks, or within one block."""
    blocks, *block_ids = (
        packed[name][0].as_py() for name in ("blocks", "low_block", "high_block")
    )
    tiles = map(_unpack_tile, packed.sort_by("tile").to_struct_array())
    for pair in combinations_with_replacement(tiles, 2):
        tile_ids, slots, (low, high) = zip(*pair)
        if sorted(tile_id % blocks for tile_id in tile_ids) != block_ids:
            continue
        is_candidate = [np.zeros(len(tile_slots), np.bool_) for tile_slots in slots]
        for left, right, _ in low.possible_links(high, min_cosine):
            is_candidate[0][left] = is_candidate[1][right] = True
        candidates = np.union1d(slots[0][is_candidate[0]], slots[1][is_candidate[1]])
        columns = [
            *(np.full(len(candidates), tile_id) for tile_id in tile_ids),
            candidates,
        ]
        yield pa.record_batch(columns, ["low_tile", "high_tile", "slot"])


def _link_candidates(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Return each candidate's number of linked rows and the smallest id in its local component."""
    rows = rows.sort_by("tile")
    vectors = _to_scaled_matrix(rows)
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    high_start = pc.index(rows["tile"], rows["high_tile"][0]).as_py()
    high = Quantised.of(vectors[high_start:])
    low = Quantised.of(vectors[:high_start]) if high_start else high

    link_counts = np.zeros(len(rows), np.int64)
    stars = (nodes[:0], nodes[:0])
    for left, right, linked in low.possible_links(high, min_cosine):
        right = right + high_start
        linked[~linked] = (
            _cosine_similarities(vectors, left[~linked], right[~linked]) >= min_cosine
        )
        left, right = left[linked], right[linked]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        stars = links_to_stars(np.append(stars[0], left), np.append(stars[1], right))
    roots = np.arange(len(rows))
    roots[stars[0]] = stars[1]
    min_ids = nodes.copy()
    np.minimum.at(min_ids, roots, nodes)
    return pa.table(
        {
            "slot": rows["slot"],
            "links": link_counts,
            "node": nodes,
            "parent": min_ids[roots],
        }
    )


def _tile_layout(tile_rows: int, spark: SparkSession) -> list[Column]:
    """Build aggregates for one vector width: its ``tiles`` and enough ``blocks`` for all cores."""
    for_cores = math.ceil(2 * math.sqrt(spark.sparkContext.defaultParallelism))
    for_memory = f"ceil(count(*) * (width + {_ROW_BYTES}) / {BLOCK_BYTES})"
    tiles = f"ceil(count(*) / {tile_rows})"
    return named_columns(
        tiles=tiles, blocks=f"least({tiles}, greatest({for_memory}, {for_cores}))"
    )


def _find_tile_links(tiled_df: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``slot, links, node, parent`` for each vector and tile pair in which it has links."""

    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _generate_candidates(pa.Table.from_batches(batches), min_cosine)

    tile_pair_cols = ["width", "low_tile", "high_tile"]
    candidates_df = (
        tiled_df.groupBy("width", "tile")
        .applyInArrow(
            _pack_tile,
            "width int, blocks long, tile long, slots array<long>, codes binary,"
            " scales array<double>, errors array<double>",
        )
        .selectExpr(
            "*", "tile % blocks AS block", "explode(sequence(0, blocks - 1)) AS other"
        )
        .selectExpr(
            "*",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
        .groupBy("width", "low_block", "high_block")
        .applyInArrow(prefilter, "low_tile long, high_tile long, slot long")
    )
    return materialize(
        candidates_df.join(tiled_df, "slot")
        .groupBy(*tile_pair_cols)
        .applyInArrow(
            lambda rows: _link_candidates(rows, min_cosine),
            "slot long, links long, node long, parent long",
        )
        .filter("links > 0")
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    tile_rows: int = TILE_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Returns each row's id, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether it has that id). Identical
    vectors are deduplicated before comparison. A row has no links if its id is null, or if its
    vector is null, empty, all zeros or contains a null or non-finite value. Vectors of different
    lengths never link. Duplicate rows link to each other, other columns are ignored, and empty
    input gives empty output.
    """
    if not -1 <= min_cosine <= 1 or tile_rows < 1:
        raise ValueError(
            "min_cosine must lie between -1 and 1, and tile_rows must be positive"
        )
    is_valid = expr(
        "id IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    digest = expr(
        "struct(xxhash64(vector) AS high, xxhash64(size(vector), vector) AS low)"
    )
    df = embeddings.select(
        embeddings[id_col].cast("long").alias("id"),
        embeddings[vector_col].alias("vector"),
    ).withColumn("digest", when(is_valid, digest))
    distinct_df = materialize(
        df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*named_columns(node="min(id)", copies="count(*)", vector="first(vector)"))
        .selectExpr(
            "*", "size(vector) AS width", "monotonically_increasing_id() AS slot"
        )
    )
    # Safe to broadcast: one row per vector length, so the longest vector bounds the row count.
    layout_df = distinct_df.groupBy("width").agg(
        *_tile_layout(tile_rows, embeddings.sparkSession)
    )
    tiled_df = distinct_df.drop("digest").join(broadcast(layout_df), "width")
    links = _find_tile_links(
        tiled_df.withColumn("tile", pmod(xxhash64("slot"), "tiles")), min_cosine
    )

    components_df = (
        distinct_df.join(
            links.groupBy("slot").agg(F.sum("links").alias("links")), "slot", "left"
        )
        .join(connected_components(links.select("node", "parent")), "node", "left")
        .selectExpr(
            "digest",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component_id, node) AS component_id",
        )
    )
    component_id = coalesce("component_id", "id")
    return salted_left_join(
        df.drop("vector"), components_df, "digest", spread_by="id"
    ).select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )
