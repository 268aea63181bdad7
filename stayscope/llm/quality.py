"""An interpretable quality classifier based on a sparse ensemble of weighted rules.

Follows Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008): every path in a
shallow random forest is a candidate rule, and lasso logistic regression selects a small subset.
"""

import json
import math
import re
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exp,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from stayscope.llm.frames import with_struct_fields
from stayscope.llm.text_statistics import STATISTICS, text_statistics
from stayscope.storage import materialize

ACCEPT_THRESHOLD = 0.3
GRADIENT_TOLERANCE = 1e-6

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of matching rules.

    Each rule is a SQL predicate on the fields of the ``statistics`` column.
    """

    intercept: float
    rules: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as a single column expression."""
        terms = [
            when(expr(rule), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        ]
        terms.append(lit(self.intercept))
        # Sum pairwise to keep the expression tree shallow even with many rules.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + exp(-terms[0]))

    def score(
        self,
        documents: DataFrame,
        threshold: float = ACCEPT_THRESHOLD,
        text_col: str = "text",
    ) -> DataFrame:
        """Add ``statistics``, ``score`` and ``predicted`` (1 if ``score >= threshold``) columns.

        Null text is scored as empty, and duplicate rows get the same result. Existing output
        columns are overwritten, and empty input gives empty output. Each text is processed in full,
        using about 16 times its size in memory. The corpus is not shuffled.
        """
        statistics = struct(text_statistics(documents[text_col]).alias("statistics"))
        scored = with_struct_fields(documents, statistics).withColumn(
            "score", self.probability()
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, json_str: str) -> "RuleEnsemble":
        return cls(**json.loads(json_str))


def parse_tree_paths(debug_string: str) -> list[str]:
    """Parse a forest's debug string into distinct SQL predicates, one per root-to-node path."""
    rules, path = set(), []
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = [step for step in path if step[0] < len(indent)]
        path.append(
            (
                len(indent),
                f"statistics.{STATISTICS[int(feature)]} {comparison}",
                threshold,
            )
        )
        # For splits on the same feature in the same direction, the deepest has the tightest bound.
        tightest_bounds = {condition: bound for _, condition, bound in path}
        rules.add(
            " AND ".join(
                f"{condition} {bound}D"
                for condition, bound in sorted(tightest_bounds.items())
            )
        )
    return sorted(rules, key=lambda rule: (rule.count(" AND "), rule))


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit an intercept and weights minimising mean log loss plus ``penalty`` * L1 norm of weights.

    Uses accelerated proximal gradient descent with restarts. Both classes must be present.
    """
    sample_weights = counts / counts.sum()
    means = sample_weights @ features
    design = np.column_stack([np.ones(len(labels)), features - means])
    step_size = 4 / np.linalg.eigvalsh(design.T * sample_weights @ design)[-1]
    shrinkage = step_size * penalty * (np.arange(design.shape[1]) > 0)
    weights = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    while True:
        residuals = (1 + np.tanh(design @ lookahead / 2)) / 2 - labels
        updated = lookahead - step_size * (residuals * sample_weights @ design)
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(updated - lookahead).max() <= step_size * GRADIENT_TOLERANCE:
            return float(updated[0] - means @ updated[1:]), updated[1:]
        momentum_steps = (
            momentum_steps + 1 if (updated - lookahead) @ (updated - weights) > 0 else 0
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)


def _fit_rule_weights(
    examples: DataFrame, rules: list[str], penalty: float
) -> RuleEnsemble:
    """Fit the lasso on the sample's distinct rule activation patterns to keep the matrix small."""
    rule_matches = expr(f"array({', '.join(rules)})").alias("holding")
    patterns = examples.groupBy("label", rule_matches).count().toArrow()
    activations = (
        pc.list_flatten(patterns["holding"]).to_numpy().reshape(len(patterns), -1)
    )
    # Deduplicate rules with identical or complementary activations, keeping the first (shortest).
    _, unique_indices = np.unique(
        np.packbits(activations ^ activations[0], axis=0), axis=1, return_index=True
    )
    labels = patterns["label"].to_numpy()
    counts = patterns["count"].to_numpy()
    intercept, weights = fit_lasso_logistic(
        activations[:, unique_indices], labels, counts, penalty
    )
    indexed_weights = sorted(zip(unique_indices, weights.tolist()))
    return RuleEnsemble(
        intercept, {rules[index]: weight for index, weight in indexed_weights if weight}
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Return statistics and labels for up to ``limit`` documents, sampled and sorted by id hash."""
    id_hash = xxhash64(lit(seed), "id")
    sampled_labels = (
        labels.filter("label IN (0, 1)")
        .join(texts, "id", "left_semi")
        .distinct()
        .orderBy(id_hash, "label")
        .limit(limit)
    )
    examples = texts.join(broadcast(sampled_labels), "id").select(
        "id", "label", text_statistics(col("text")).alias("statistics")
    )
    return materialize(
        examples.distinct().orderBy(id_hash, "label", "statistics").limit(limit)
    )


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    trees: int = 12,
    depth: int = 4,
    penalty: float = 0.001,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> RuleEnsemble:
    """Train a rule ensemble on at most ``max_examples`` documents labelled 1 (good) or 0 (bad).

    The sample and the model do not depend on row order or partitioning. Other labels, null ids and
    duplicate rows are dropped. If either class is missing, or no statistic separates the classes,
    the model has no rules and predicts the smoothed fraction of good examples for every text.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    texts = documents.select(
        documents[id_col].alias("id"), documents[text_col].alias("text")
    )
    numeric_labels = labels.select(
        labels[id_col], labels[label_col].cast("double")
    ).toDF("id", "label")
    examples = _sample_examples(texts, numeric_labels, max_examples, seed)
    n_good, n_bad = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    baseline_model = RuleEnsemble(math.log((n_good + 1) / (n_bad + 1)), {})
    if not n_good or not n_bad:
        return baseline_model

    # On 0/1 labels, regression gives the same splits as Gini but does not merge same-class leaves.
    forest = RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        maxBins=512,
        featureSubsetStrategy="0.5",
        seed=seed,
    ).fit(
        examples.select(
            "label", array_to_vector(array("statistics.*")).alias("features")
        )
    )
    rules = parse_tree_paths(forest.toDebugString)
    return _fit_rule_weights(examples, rules, penalty) if rules else baseline_model
