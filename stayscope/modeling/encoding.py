"""Encoding predictors as model terms: imputation, scaling and one-hot encoding.

An encoding is a small table of terms, so it is stored as plain Parquet and applied as SQL to both
batch and streaming data. Every category gets a term, but a row needs only one lookup per predictor.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, fields

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr

from stayscope.checks import DataCheckError
from stayscope.functions.sql import (
    MAX_INLINE_LABELS,
    literal,
    lookup_by_label,
    named_columns,
    translate,
)
from stayscope.operators.ordering import add_running_totals
from stayscope.operators.profiles import mode_sql
from stayscope.operators.quantiles import quantile_sql
from stayscope.operators.reshape import (
    create_constant_table,
    group_by_each,
    union_tables,
)
from stayscope.schema import BLANK_LABELS, CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS
from stayscope.session import run_concurrently
from stayscope.storage import materialize

TERM_SCHEMA = (
    "term string, kind string, feature string, level string, "
    "if_null double, center double, scale double"
)

# Sentinel held-out fold for a fit that uses all folds.
NO_FOLD = -1


@dataclass(frozen=True)
class Term:
    """One model input, ``(x - center) / scale``.

    ``x`` is the predictor value for kind 'numeric' and an indicator of ``level`` for kind
    'level'. Nulls are imputed with ``if_null``; an unseen category sets no indicator.
    """

    term: str
    kind: str
    feature: str
    level: str
    if_null: float
    center: float
    scale: float

    @classmethod
    def from_row(cls, row: Row) -> "Term":
        return cls(*(row[field.name] for field in fields(cls)))

    def raw(self, source: str | None = None) -> str:
        """Build SQL for ``x`` from the predictor's column or another ``source`` expression."""
        source = source or self.feature
        if self.kind == "level" and self.if_null == 0:
            return f"double({source} <=> {literal(self.level)})"
        value_sql = (
            source if self.kind == "numeric" else f"{source} = {literal(self.level)}"
        )
        return f"coalesce(double({value_sql}), {literal(self.if_null)})"

    def scaled(self, x: str) -> str:
        if (self.center, self.scale) == (0, 1):
            return x
        return f"(({x} - {literal(self.center)}) * {literal(1 / self.scale)})"

    def value(self, source: str | None = None) -> str:
        return self.scaled(self.raw(source))

    def value_at(self, x: float) -> float:
        """Apply the same scaling as ``scaled`` to a Python number."""
        return (x - self.center) * (1 / self.scale)


# Ordered mapping from each term to the number of training customers it was observed in.
Encoding = Mapping[Term, int]


def group_by_feature(terms: Iterable[Term]) -> dict[str, list[Term]]:
    grouped = defaultdict(list)
    for term in terms:
        grouped[term.feature].append(term)
    return dict(grouped)


def split_by_cardinality(terms: Iterable[Term]) -> tuple[list[Term], list[list[Term]]]:
    """Return all low-cardinality predictors' terms, and one list per high-cardinality predictor."""
    groups = group_by_feature(terms).values()
    low_cardinality = [
        term for group in groups if len(group) <= MAX_INLINE_LABELS for term in group
    ]
    return low_cardinality, [
        group for group in groups if len(group) > MAX_INLINE_LABELS
    ]


def level_index(levels: Sequence[Term], if_null: int) -> str:
    """Build SQL for a row's index in one predictor's ``levels``, or ``len(levels)`` if unseen."""
    index_by_level = {term.level: index for index, term in enumerate(levels)}
    return f"int({lookup_by_label(levels[0].feature, index_by_level, len(levels), if_null)})"


def with_feature_vector(
    df: DataFrame, dense_sql: str, width: int, one_hot: Sequence[Sequence[Term]]
) -> DataFrame:
    """Add Spark ML's ``features``: an SQL array of ``width`` values, then sparse one-hot vectors."""
    if not one_hot:
        return df.withColumn("features", array_to_vector(expr(dense_sql)))
    index_cols, one_hot_cols = (
        [f"_{prefix}_{n}" for n in range(len(one_hot))] for prefix in ("place", "hot")
    )
    dense_metadata = {"ml_attr": {"num_attrs": width}}
    columns = [
        array_to_vector(expr(dense_sql)).alias("_dense", metadata=dense_metadata)
    ]
    for name, levels in zip(index_cols, one_hot):
        null_index = next(
            (index for index, term in enumerate(levels) if term.if_null), len(levels)
        )
        # Declaring the cardinality in metadata lets the encoder fit without scanning the data.
        index_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(levels) + 1}}
        columns.append(
            expr(level_index(levels, null_index)).alias(name, metadata=index_metadata)
        )
    indexed = df.select("*", *columns)
    encoded = (
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
        .fit(indexed)
        .transform(indexed)
    )
    assembler = VectorAssembler(
        inputCols=["_dense", *one_hot_cols], outputCol="features"
    )
    return assembler.transform(encoded).drop("_dense", *index_cols, *one_hot_cols)


def terms_table(spark: SparkSession, terms: Iterable[Term]) -> DataFrame:
    return create_constant_table(spark, map(astuple, terms), TERM_SCHEMA)


def collect_terms(table: DataFrame) -> list[Row]:
    """Collect and sort a model's terms. Like any Spark ML model, it must fit in driver memory."""
    return sorted(table.collect(), key=lambda row: (row.feature, row.level, row.term))


def _fit_numeric_terms(counts: DataFrame) -> DataFrame:
    """Impute nulls with the exact median, then standardise by the population standard deviation."""
    keys = ["held_out", "feature"]
    weighted = counts.selectExpr(
        "*", "if(value IS NULL, 0, n) AS known", "nvl(value * n, 0) AS mass"
    )
    mean = "try_divide(total_mass, total_known)"
    moments = (
        add_running_totals(weighted, ["value"], ["known", "mass"], keys)
        .groupBy(*keys)
        .agg(
            *named_columns(
                size="sum(n)",
                filled="1 - sum(known) / sum(n)",
                median=f"coalesce({quantile_sql(0.5, 'known')}, 0D)",
                mean=f"max({mean})",
                squares=f"sum(known * pow(value - {mean}, 2))",
                constant="count(value) <= 1",
            )
        )
    )
    variance = "squares / size + filled * (1 - filled) * pow(median - mean, 2)"
    return moments.select(
        "held_out",
        *named_columns(
            term="feature",
            kind="'numeric'",
            feature="feature",
            level="''",
            if_null="median",
            center="if(constant, median, mean + filled * (median - mean))",
            scale=f"if(constant, 1D, sqrt({variance}))",
            customers="size",
        ),
    )


def _fit_categorical_terms(counts: DataFrame) -> DataFrame:
    """Impute nulls with the mode, then one-hot encode; binary predictors get a single indicator."""
    keys = ["held_out", "feature"]
    counts = materialize(counts)
    predictor_stats = counts.groupBy(*keys).agg(
        *named_columns(
            fill=f"coalesce({translate('feature', BLANK_LABELS)}, {mode_sql('value', 'n')})",
            dropped="if(count(value) = 2, min(value), NULL)",
        )
    )
    return (
        counts.join(broadcast(predictor_stats), keys)
        .filter("value IS NOT NULL AND NOT value <=> dropped")
        .select(
            "held_out",
            *named_columns(
                term="concat(feature, '_', value)",
                kind="'level'",
                feature="feature",
                level="value",
                if_null="double(value = fill)",
                center="0D",
                scale="1D",
                customers="n",
            ),
        )
    )


def _fit_terms_with_counts(training: DataFrame, held_out: Sequence[int]) -> DataFrame:
    """Fit terms and their ``customers`` counts from a single count by value and fold."""
    fill_values = {
        c: label for c, label in BLANK_LABELS.items() if c in CATEGORICAL_PREDICTORS
    }
    training = training.fillna(fill_values)
    fold_counts_sql = ", ".join(
        f"{fold}, count(*)" if fold == NO_FOLD else f"{fold}, count_if(fold <> {fold})"
        for fold in held_out
    )

    def count_values(columns: Sequence[str], value_type: str) -> DataFrame:
        return (
            group_by_each(
                training,
                columns,
                value_type,
                named_columns(fits=f"map({fold_counts_sql})"),
            )
            .selectExpr("feature", "value", "explode(fits) AS (held_out, n)")
            .filter("n > 0")
        )

    return union_tables(
        run_concurrently(
            training.sparkSession,
            lambda: _fit_numeric_terms(count_values(NUMERIC_PREDICTORS, "double")),
            lambda: _fit_categorical_terms(
                count_values(CATEGORICAL_PREDICTORS, "string")
            ),
        )
    )


def fit_terms(training: DataFrame, held_out: Sequence[int] = (NO_FOLD,)) -> DataFrame:
    """Fit the encoding terms for each ``held_out`` fold, using only the other folds."""
    return _fit_terms_with_counts(training, held_out).drop("customers")


def fit_encodings(
    training: DataFrame, held_out: Sequence[int] = (NO_FOLD,)
) -> dict[int, Encoding]:
    """Like ``fit_terms``, but return encodings keyed by held-out fold."""
    encodings = defaultdict(dict)
    for row in collect_terms(_fit_terms_with_counts(training, held_out)):
        encodings[row.held_out][Term.from_row(row)] = row.customers
    if len(encodings) < len(held_out):
        raise DataCheckError("there are too few customers to train on")
    return dict(encodings)
