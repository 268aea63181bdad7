"""Whiten embeddings so that their components are uncorrelated and have unit variance.

Spark aggregates the mean and covariance over all vectors. Only the covariance matrix, whose size
depends on the dimension alone, is decomposed on the driver; the projection needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    forall,
    lit,
    struct,
    when,
)

from stayscope.llm.arrays import prefix_sums
from stayscope.llm.eigenvectors import eigendecomposition
from stayscope.llm.frames import SelfContainedModel, with_struct_fields
from stayscope.operators.array_sums import sum_over_batches
from stayscope.session import register_pickle_by_value
from stayscope.storage import staged

register_pickle_by_value(__name__)

# At this dimension the covariance matrix takes 128 MB.
MAX_DIMENSION = 4096
# Components below this fraction of the largest variance are mostly rounding error.
NEGLIGIBLE_VARIANCE = 1e-11

_STORAGE_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "variance": pa.float64(),
        "vector": pa.list_(pa.float64()),
    }
)


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty with only finite elements. The result is never null."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite & (F.size(vector) > 0), lit(False))


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Stack the non-null vectors as rows of a float64 matrix, with NaN for null elements."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(
        len(vectors) - vectors.null_count, dimension
    )


@dataclass(frozen=True)
class Moments:
    """Count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    def identity_error(self) -> float:
        """Return the covariance's maximum absolute deviation from the identity, or 0 if empty."""
        return float(np.abs(self.covariance - np.eye(len(self.mean))).max(initial=0))

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets, allowing incremental updates without a full rescan."""
        if not self.count or not other.count:
            return self if self.count else other
        if len(self.mean) != len(other.mean):
            raise ValueError(
                f"the dimensions {len(self.mean)} and {len(other.mean)} do not mix"
            )
        count = self.count + other.count
        self_weight = self.count / count
        other_weight = other.count / count
        delta = other.mean - self.mean
        within_cov = self_weight * self.covariance + other_weight * other.covariance
        return Moments(
            count,
            self.mean + other_weight * delta,
            within_cov + self_weight * other_weight * np.outer(delta, delta),
        )


def _augmented_gram_matrix(
    vectors: DataFrame, centre: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return the first ``num_rows`` rows of ``sum(z z')``, where ``z = [1, vector - centre]``."""

    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        batch_matrix = _to_matrix(batch["vector"], len(centre))
        augmented = np.insert(
            batch_matrix[np.isfinite(batch_matrix).all(axis=1)] - centre, 0, 1.0, axis=1
        )
        return augmented[:, :num_rows].T @ augmented

    gram = sum_over_batches(vectors, compute_batch_gram, (num_rows, len(centre) + 1))
    if not np.isfinite(gram).all():
        raise OverflowError(
            "the vectors are too large for a covariance in double precision"
        )
    return gram


def compute_moments(embeddings: DataFrame, vector_col: str = "embedding") -> Moments:
    """Compute the moments of valid vectors with the most common dimension (the largest on ties).

    Uses the corrected two-pass algorithm: vectors are centred before multiplying and the residual
    mean from rounding is removed afterwards, so a large common offset causes no loss of precision.
    """
    vectors = embeddings.select(embeddings[vector_col].alias("vector"))
    size = F.size("vector")
    dimension_counts_df = (
        vectors.filter(is_valid_vector(col("vector")))
        .groupBy(size.alias("dimension"))
        .count()
    )
    most_common = dimension_counts_df.orderBy(desc("count"), desc("dimension")).first()
    if most_common is None:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    dimension, count = most_common
    if dimension > MAX_DIMENSION:
        raise ValueError(
            f"vectors have {dimension} entries, and the limit is {MAX_DIMENSION}"
        )

    vectors = vectors.filter(size == dimension)
    centre = _augmented_gram_matrix(vectors, np.zeros(dimension), 1)[0, 1:] / count
    mean_gram = _augmented_gram_matrix(vectors, centre, dimension + 1) / count
    residual_mean = mean_gram[0, 1:]
    second_moments = (mean_gram + mean_gram.T)[1:, 1:] / 2
    return Moments(
        count,
        centre + residual_mean,
        second_moments - np.outer(residual_mean, residual_mean),
    )


@dataclass(frozen=True)
class _AffineMap:
    """Computes ``(vector - origin) @ matrix + shift``; invalid or wrong-length vectors give null."""

    origin: np.ndarray | float
    matrix: np.ndarray
    shift: np.ndarray | float

    def add_to(self, df: DataFrame, vector_col: str, output_col: str) -> DataFrame:
        affine_map_bc = df.sparkSession.sparkContext.broadcast(SelfContainedModel(self))

        @arrow_udf("array<double>")
        def transform_vectors(vectors: pa.Array) -> pa.Array:
            return affine_map_bc.value.apply(vectors)

        vector = df[vector_col]
        size_checked_vector = when(F.size(vector) == (len(self.matrix) or None), vector)
        return with_struct_fields(
            df, struct(transform_vectors(size_checked_vector).alias(output_col))
        )

    def apply(self, vectors: pa.Array) -> pa.Array:
        batch_matrix = _to_matrix(vectors, len(self.matrix))
        is_finite = np.isfinite(batch_matrix).all(axis=1)
        transformed = (batch_matrix[is_finite] - self.origin) @ self.matrix + self.shift
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        is_valid[is_valid] = is_finite
        offsets = prefix_sums(is_valid * transformed.shape[1]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, transformed.ravel(), mask=pa.array(~is_valid)
        )


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model: the mean, principal ``axes`` as columns, and descending ``variances``."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(
        self,
        embeddings: DataFrame,
        vector_col: str = "embedding",
        keep_axes: bool = False,
    ) -> DataFrame:
        """Add a ``whitened`` array column with each vector's standardised principal components.

        With ``keep_axes``, the result is rotated back to the original basis (ZCA whitening). ZCA
        stays closest to the input vectors, and refitting cannot reorder its elements or flip signs.

        The result is null for vectors that are null, have the wrong length, or contain a null or
        non-finite element. An existing column with this name is overwritten, and empty input gives
        empty output.
        """
        matrix = self.axes / np.sqrt(self.variances)
        affine_map = _AffineMap(
            self.mean, matrix @ self.axes.T if keep_axes else matrix, 0.0
        )
        return affine_map.add_to(embeddings, vector_col, "whitened")

    def restore(self, embeddings: DataFrame, vector_col: str = "whitened") -> DataFrame:
        """Add a ``restored`` column with the inverse transform; dropped components take the mean.

        If all components were kept, this undoes ``transform``. Edge cases are handled the same way.
        """
        matrix = (self.axes * np.sqrt(self.variances)).T
        return _AffineMap(0.0, matrix, self.mean).add_to(
            embeddings, vector_col, "restored"
        )


def whitening_from_moments(
    moments: Moments, components: int | None = None
) -> Whitening:
    """Build a whitening model from ``moments``, keeping at most ``components`` components.

    Directions with negligible variance cannot be scaled and are dropped.
    """
    if components is not None and components < 1:
        raise ValueError("at least one component must be kept")
    if not moments.count:
        return Whitening(moments.mean, moments.covariance, np.zeros(0), 0.0)
    variances, axes = eigendecomposition(moments.covariance)
    top_indices = np.flatnonzero(variances > NEGLIGIBLE_VARIANCE * abs(variances[0]))[
        :components
    ]
    total_variance = float(np.trace(moments.covariance))
    return Whitening(
        moments.mean, axes[:, top_indices], variances[top_indices], total_variance
    )


def fit_whitening(
    embeddings: DataFrame, components: int | None = None, vector_col: str = "embedding"
) -> Whitening:
    """Fit a whitening model on all valid vectors with the most common dimension.

    Other columns are ignored, and vectors are not deduplicated. Empty input, or input whose vectors
    are all identical, gives a model with no components. The order of components with equal
    variance is unspecified.
    """
    return whitening_from_moments(compute_moments(embeddings, vector_col), components)


def save_whitening(spark: SparkSession, model: Whitening, path: str) -> None:
    """Write a model to Parquet: one row per component, plus row 0 for mean and total variance."""
    variances = [model.total_variance, *model.variances]
    columns = [np.arange(len(variances)), variances, [model.mean, *model.axes.T]]
    with staged(spark, path) as staging_path:
        spark.createDataFrame(pa.table(columns, schema=_STORAGE_SCHEMA)).write.parquet(
            staging_path
        )


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    """Load a saved model, which projects new vectors into the same space as its training data."""
    table = spark.read.parquet(path).toArrow().sort_by("component")
    vectors = np.array([row.values.to_numpy() for row in table["vector"]])
    variances = table["variance"].to_numpy()
    return Whitening(vectors[0], vectors[1:].T, variances[1:], float(variances[0]))


def save_moments(spark: SparkSession, moments: Moments, path: str) -> None:
    """Write moments to Parquet, one row per dimension, for later incremental updates."""
    dimension = len(moments.mean)
    columns = {
        "dimension": np.arange(dimension),
        "count": np.full(dimension, moments.count),
        "mean": moments.mean,
        "covariance": pa.array(list(moments.covariance), pa.list_(pa.float64())),
    }
    with staged(spark, path) as staging_path:
        spark.createDataFrame(pa.table(columns)).write.parquet(staging_path)


def load_moments(spark: SparkSession, path: str) -> Moments:
    """Load moments written by ``save_moments``."""
    table = spark.read.parquet(path).toArrow().sort_by("dimension")
    covariance = _to_matrix(table["covariance"].combine_chunks(), len(table))
    count = int(table["count"].to_numpy().max(initial=0))
    return Moments(count, table["mean"].to_numpy(), covariance)
