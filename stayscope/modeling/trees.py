"""Tree-based candidate models, fitted on all training customers with the logistic model's terms."""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit

from stayscope.checks import DataCheckError, require_columns
from stayscope.modeling.bins import (
    Bins,
    BinnedDataset,
    to_column_matrix,
    bin_edges,
    checkpoint_blocks,
)
from stayscope.modeling.encoding import (
    Encoding,
    Term,
    group_by_feature,
    collect_terms,
    level_index,
    split_by_cardinality,
    terms_table,
)
from stayscope.modeling.growing import (
    Trees,
    train_boosted_trees,
    grow_forest,
    grow_tree,
)
from stayscope.modeling.splits import SEED
from stayscope.operators.reshape import create_constant_table
from stayscope.session import map_concurrently
from stayscope.storage import staged

# Hyperparameters of the candidate models, keyed by their Spark ML names.
TREE_SETTINGS = {"maxDepth": 6, "minInstancesPerNode": 25}
FOREST_SETTINGS = {
    "numTrees": 400,
    "maxDepth": 10,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "sqrt",
}
BOOSTING_SETTINGS = {
    "maxIter": 180,
    "stepSize": 0.05,
    "maxDepth": 2,
    "minInstancesPerNode": 20,
}

# Approximate sample size for finding candidate split points. Splits are evaluated on all customers.
BIN_EDGE_SAMPLE_ROWS = 10_000

_FEATURE_SUBSET_STRATEGIES = {"sqrt": math.sqrt}
_TREE_SCHEMA = "tree int, terms array<int>, cuts array<int>, gains array<double>, leaves array<double>"


def _feature_values_sql(terms: Sequence[Term]) -> tuple[str, list[int]]:
    """Return SQL for an array of one value per predictor, and ``indicators`` for ``Bins.encode``."""

    def build_value_sql(group: Sequence[Term]) -> str:
        if group[0].kind == "numeric":
            return group[0].value()
        null_index = next(
            (index for index, term in enumerate(group) if term.if_null), len(group)
        )
        return level_index(group, null_index)

    low_cardinality, high_cardinality = split_by_cardinality(terms)
    groups = list(group_by_feature(low_cardinality).values())
    indicators = [sum(term.kind == "level" for term in group) for group in groups]
    return (
        f"array({', '.join(map(build_value_sql, groups + high_cardinality))})",
        indicators + [0] * len(high_cardinality),
    )


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree or tree ensemble, with all encoding terms and their bins."""

    name: str
    encoding: tuple[Term, ...]
    bins: Bins
    trees: Trees

    @classmethod
    def load(cls, name: str, terms: DataFrame, path: str) -> "TreeModel":
        reader = terms.sparkSession.read
        encoding = tuple(map(Term.from_row, collect_terms(terms)))
        edges, levels = reader.parquet(f"{path}/bins").first()
        _, *arrays = map(
            np.array, zip(*sorted(reader.parquet(f"{path}/trees").collect()))
        )
        return cls(
            name, encoding, Bins(list(map(np.array, edges)), levels), Trees(*arrays)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        bins = [([edges.tolist() for edges in self.bins.edges], self.bins.levels)]
        trees = zip(range(len(self.trees.leaves)), *astuple(self.trees))
        tables = {
            "terms": terms_table(spark, self.encoding).withColumn(
                "model", lit(self.name)
            ),
            "bins": create_constant_table(
                spark, bins, "edges array<array<double>>, levels array<int>"
            ),
            "trees": create_constant_table(spark, trees, _TREE_SCHEMA),
        }
        with staged(spark, path) as staging_path:
            map_concurrently(
                spark,
                lambda key: tables[key].write.parquet(f"{staging_path}/{key}"),
                tables,
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` column."""
        require_columns(df, (term.feature for term in self.encoding), "scoring")
        bins = self.bins
        trees = self.trees
        is_boosted = self.name == "boosted"
        features_sql, indicators = _feature_values_sql(self.encoding)

        @arrow_udf("double")
        def predict_probability(values: pa.Array) -> pa.Array:
            total = trees.total(bins, bins.encode(values, indicators))
            return pa.array(
                (1 + np.tanh(total)) / 2 if is_boosted else total / len(trees.leaves)
            )

        return df.withColumn("probability", predict_probability(expr(features_sql)))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank all terms by their share of the total impurity decrease; unused terms get 0.

        Trees in a forest are weighted equally, and boosted trees by their impurity decrease.
        """
        gains = self.trees.gains
        if self.name == "forest":
            tree_gains = gains.sum(axis=1, keepdims=True)
            gains = gains / np.where(tree_gains > 0, tree_gains, 1)
        term_gains = np.bincount(
            self.trees.terms.ravel(), gains.ravel(), len(self.encoding)
        )
        low_cardinality, high_cardinality = split_by_cardinality(self.encoding)
        shares = zip(
            chain(low_cardinality, *high_cardinality),
            (term_gains / (term_gains.sum() or 1)).tolist(),
            strict=True,
        )
        ranked = sorted(
            shares, key=lambda pair: (-pair[1], pair[0].feature, pair[0].level)
        )
        return create_constant_table(
            spark,
            (
                (t.feature, t.level, share, rank)
                for rank, (t, share) in enumerate(ranked, start=1)
            ),
            "feature string, level string, importance double, importance_rank int",
        )


def _fit_bins(training: DataFrame, encoding: Encoding) -> Bins:
    low_cardinality, high_cardinality = split_by_cardinality(encoding)
    numeric_terms = [term for term in low_cardinality if term.kind == "numeric"]
    if non_finite := [t.feature for t in numeric_terms if not math.isfinite(t.center)]:
        raise DataCheckError(f"trees need finite values of {', '.join(non_finite)}")
    features_sql, _ = _feature_values_sql(numeric_terms)
    sample = (
        training.filter(
            f"pmod(xxhash64(customer_id), {max(encoding.values())}) < {BIN_EDGE_SAMPLE_ROWS}"
        )
        .selectExpr(f"{features_sql} AS x")
        .limit(2 * BIN_EDGE_SAMPLE_ROWS)
    )
    columns = to_column_matrix(
        sample.toArrow()["x"].combine_chunks(), len(numeric_terms)
    )
    edges = dict(zip(numeric_terms, map(bin_edges, columns)))
    return Bins(
        [edges.get(term, np.array([0.5])) for term in low_cardinality],
        list(map(len, high_cardinality)),
    )


def build_tree_examples(training: DataFrame, encoding: Encoding) -> BinnedDataset:
    """Build the dataset of labels and binned terms once, for reuse by all three tree learners."""
    features_sql, indicators = _feature_values_sql(tuple(encoding))
    examples = training.selectExpr(
        "xxhash64(customer_id) AS key", "churn_flag AS label", f"{features_sql} AS x"
    )
    return checkpoint_blocks(
        examples, _fit_bins(training, encoding), max(encoding.values()), indicators
    )


def _get_tree_limits(settings: dict) -> tuple[int, int]:
    return settings["maxDepth"], settings["minInstancesPerNode"]


def fit_tree(examples: BinnedDataset, encoding: Encoding) -> TreeModel:
    tree = grow_tree(examples, *_get_tree_limits(TREE_SETTINGS))
    return TreeModel("tree", tuple(encoding), examples.bins, tree)


def fit_forest(examples: BinnedDataset, encoding: Encoding) -> TreeModel:
    num_trees = FOREST_SETTINGS["numTrees"]
    strategy = FOREST_SETTINGS["featureSubsetStrategy"]
    max_features = math.ceil(_FEATURE_SUBSET_STRATEGIES[strategy](len(encoding)))
    forest = grow_forest(
        examples, num_trees, *_get_tree_limits(FOREST_SETTINGS), max_features, SEED
    )
    return TreeModel("forest", tuple(encoding), examples.bins, forest)


def fit_boosted(examples: BinnedDataset, encoding: Encoding) -> TreeModel:
    num_rounds = BOOSTING_SETTINGS["maxIter"]
    learning_rate = BOOSTING_SETTINGS["stepSize"]
    boosted = train_boosted_trees(
        examples, num_rounds, learning_rate, *_get_tree_limits(BOOSTING_SETTINGS)
    )
    return TreeModel("boosted", tuple(encoding), examples.bins, boosted)


TREE_LEARNERS = {"tree": fit_tree, "forest": fit_forest, "boosted": fit_boosted}
