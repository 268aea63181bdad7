"""Toxicity classifier trained with non-negative positive-unlabelled (nnPU) learning.

Moderators confirm toxic texts (positives); everything else is unlabelled. Given the class prior,
the risk on negatives equals the risk on the whole corpus minus the prior-weighted risk on
positives. Overfitting drives this estimate below zero, in which case training takes a gradient
ascent step on it (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The corpus is partitioned into size-bounded shards. Each task trains a classifier on its shard and
the confirmed examples, and the final model averages their parameters.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from stayscope.llm.arrays import to_list_array
from stayscope.llm.cues import extract_cue_phrases, build_cue_matrix, select_cues
from stayscope.llm.frames import with_struct_fields
from stayscope.llm.words import map_texts
from stayscope.session import register_pickle_by_value
from stayscope.storage import materialize

register_pickle_by_value(__name__)

THRESHOLD = 0.3
TRAINING_STEPS = 400
LEARNING_RATE = 0.2
# L1 penalty per unit of weight, measured in misclassified examples.
PENALTY = 0.02

_MOMENTUM, _MEMORY = 0.9, 0.99


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class Sample:
    """Sparse (COO) text-by-cue matrix, with rows deduplicated and weighted by ``shares``."""

    rows: np.ndarray
    columns: np.ndarray
    strengths: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, patterns: pa.Table) -> "Sample":
        """Build from distinct ``cues`` lists and their ``count``; ``order`` fixes the row order."""
        patterns = patterns.sort_by("order")
        cues = patterns["cues"].combine_chunks()
        counts = patterns["count"].to_numpy()
        entries = (field.to_numpy() for field in cues.flatten().flatten())
        return cls(
            pc.list_parent_indices(cues).to_numpy(), *entries, counts / counts.sum()
        )

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating every text as negative.

        ``parameters`` holds the cue weights followed by the intercept.
        """
        contributions = parameters[self.columns] * self.strengths
        scores = _sigmoid(
            np.bincount(self.rows, contributions, len(self.shares)) + parameters[-1]
        )
        logit_grads = self.shares * scores * (1 - scores)
        weight_grads = np.bincount(
            self.columns, logit_grads[self.rows] * self.strengths, len(parameters) - 1
        )
        return np.sum(self.shares * scores), np.append(weight_grads, logit_grads.sum())


def non_negative_risk(
    parameters: np.ndarray, positives: Sample, unlabelled: Sample, prior: float
) -> tuple[float, np.ndarray]:
    """Return the nnPU risk estimate and the gradient for the next descent step.

    While the estimated negative-class risk is below zero, the step raises that risk instead.
    """
    positive_score, positive_grad = positives.mean_score(parameters)
    unlabelled_score, unlabelled_grad = unlabelled.mean_score(parameters)
    positive_risk = prior * (1 - positive_score)
    negative_risk = unlabelled_score - prior * positive_score
    negative_risk_grad = unlabelled_grad - prior * positive_grad
    if negative_risk < 0:
        return positive_risk, -negative_risk_grad
    return positive_risk + negative_risk, negative_risk_grad - prior * positive_grad


def train_classifier(
    positives: Sample,
    unlabelled: Sample,
    prior: float,
    num_cues: int,
    l1_penalty: float,
) -> np.ndarray:
    """Fit non-negative weights and an intercept using Adam with linear learning rate decay."""
    parameters = np.append(np.ones(num_cues), math.log(prior / (1 - prior)))
    first_moment = np.zeros(num_cues + 1)
    second_moment = np.zeros(num_cues + 1)
    for step in range(1, TRAINING_STEPS + 1):
        _, gradient = non_negative_risk(parameters, positives, unlabelled, prior)
        gradient[:-1] += l1_penalty
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        scale = (1 - _MOMENTUM**step) * np.sqrt(
            second_moment / (1 - _MEMORY**step)
        ) + 1e-12
        parameters -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * first_moment / scale
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose logit is ``intercept`` plus the weighted strengths of sorted ``cues``."""

    cues: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(
        self, documents: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Add a ``score`` in [0, 1] and ``predicted``, which is 1 when ``score >= threshold``.

        The score depends only on the text, which is never truncated. Long texts are split at
        whitespace and use at most four times their size in memory. Null and empty texts have no
        cues and get the minimum score. Duplicate rows get the same score, existing columns with
        these names are overwritten, and empty input gives empty output. No shuffle is required.
        """

        def classify(texts: pa.Array) -> pa.Array:
            rows, columns, strengths = build_cue_matrix(texts, self.cues)
            contributions = self.weights[columns] * strengths
            scores = _sigmoid(
                np.bincount(rows, contributions, len(texts)) + self.intercept
            )
            predicted = (scores >= threshold).astype(np.int32)
            return pa.StructArray.from_arrays(
                [scores, predicted], ["score", "predicted"]
            )

        prediction = map_texts(
            classify, "score double, predicted int", documents[text_col]
        )
        return with_struct_fields(documents, prediction)

    def explain(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``cues`` array of ``wording, effect`` structs that explains each prediction.

        The effects sum to the score's log-odds minus the intercept. Entries are sorted by effect
        descending, then by wording; a stem is shown as the first word that matches it. Null and
        empty texts get an empty array. Other edge cases are handled as in ``score``.
        """

        def explain_batch(texts: pa.Array) -> pa.Array:
            rows, columns, strengths = build_cue_matrix(texts, self.cues)
            phrase_lookup = extract_cue_phrases(texts, self.cues)
            phrases = pa.array(
                [phrase_lookup[key] for key in zip(rows, columns)], pa.string()
            )
            contributions = self.weights[columns] * strengths
            matches = pa.record_batch(
                {"row": rows, "wording": phrases, "effect": contributions}
            ).sort_by(
                [
                    ("row", "ascending"),
                    ("effect", "descending"),
                    ("wording", "ascending"),
                ]
            )
            entries = matches.drop_columns("row").to_struct_array()
            return to_list_array(entries, np.bincount(rows, minlength=len(texts)))

        return_type = "array<struct<wording: string, effect: double>>"
        cues = map_texts(explain_batch, return_type, documents[text_col])
        return with_struct_fields(documents, struct(cues.alias("cues")))

    def to_json(self) -> str:
        fields = {"cues": self.cues.tolist(), "weights": self.weights.tolist()}
        return json.dumps(fields | {"intercept": self.intercept})

    @classmethod
    def from_json(cls, json_str: str) -> "ToxicityModel":
        fields = json.loads(json_str)
        cues = np.array(fields["cues"], np.int64)
        weights = np.array(fields["weights"])
        return cls(cues, weights, fields["intercept"])


def estimate_prior_from_labels(labels: DataFrame, label_col: str = "toxic") -> float:
    """Estimate the fraction of toxic texts from a random sample with 0/1 labels.

    A pseudocount of 0.5 per class keeps the estimate from being 0 or 1. Other labels are ignored.
    """
    label = labels[label_col].try_cast("double")
    n_toxic, n_clean = labels.select(count_if(label == 1), count_if(label == 0)).first()
    return (n_toxic + 0.5) / (n_toxic + n_clean + 1)


def _sample_examples(
    texts: DataFrame, confirmed: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Return the texts for at most ``limit`` confirmed ids, sampled by hash."""
    sort_key = xxhash64(lit(seed), "id")
    sampled_ids_df = (
        confirmed.distinct()
        .join(texts, "id", "left_semi")
        .orderBy(sort_key)
        .limit(limit)
    )
    return materialize(
        texts.join(broadcast(sampled_ids_df), "id", "left_semi").distinct()
    )


def _count_cue_patterns(
    texts: DataFrame, cues: np.ndarray, *group_cols: str
) -> DataFrame:
    """Count texts per distinct cue pattern. Most texts have no cues and collapse into one row."""

    def extract_cues(chunk: pa.Array) -> pa.Array:
        rows, *entries = build_cue_matrix(chunk, cues)
        entries = pa.StructArray.from_arrays(entries, ["cue", "strength"])
        return to_list_array(entries, np.bincount(rows, minlength=len(chunk)))

    pattern = map_texts(
        extract_cues, "array<struct<cue: long, strength: double>>", col("text")
    )
    counts_df = (
        texts.select(*group_cols, pattern.alias("cues"))
        .groupBy(*group_cols, "cues")
        .count()
    )
    return counts_df.withColumn("order", xxhash64("cues"))


def fit_toxicity_model(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_examples: int = 10_000,
    max_cues: int = 2048,
    shard_texts: int = 50_000,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit on up to ``max_examples`` ``confirmed`` positives, with all ``documents`` as unlabelled.

    ``prior`` is the fraction of documents that are toxic; see ``estimate_prior_from_labels``. The
    model has at most ``max_cues`` weights, and each task trains on about ``shard_texts`` documents.

    Null, unmatched and duplicate confirmed ids are ignored. Null texts are treated as empty, and
    documents are not deduplicated. If there are no positives, or no cue distinguishes them from the
    corpus (as with empty input), the model scores every text 0.
    """
    if not 0 < prior < 1:
        raise ValueError(f"the prior is a share between 0 and 1 and cannot be {prior}")
    text = make_valid_utf8(documents[text_col].cast("string"))
    texts = documents.select(documents[id_col].alias("id"), text.alias("text"))
    examples = _sample_examples(
        texts, confirmed.select(confirmed[id_col].alias("id")), max_examples, seed
    )
    n_examples = examples.count()
    n_texts = texts.count()
    cues = select_cues(examples, texts, n_examples / max(n_texts, 1), prior, max_cues)
    if not len(cues):
        return ToxicityModel(cues, np.zeros(0), -math.inf)

    positives_bc = documents.sparkSession.sparkContext.broadcast(
        _count_cue_patterns(examples, cues).toArrow()
    )
    l1_penalty = PENALTY * prior / n_examples

    def train_shard(shard: pa.Table) -> pa.Table:
        samples = Sample.of(positives_bc.value), Sample.of(shard)
        shard_parameters = train_classifier(*samples, prior, len(cues), l1_penalty)
        shard_weight = pc.sum(shard["count"]).as_py() / n_texts
        return pa.table(
            {
                "place": np.arange(len(shard_parameters)),
                "value": shard_weight * shard_parameters,
            }
        )

    num_shards = math.ceil(n_texts / shard_texts)
    shard_id = pmod(xxhash64(lit(seed), "id", "text"), lit(num_shards)).cast("int")
    averaged_df = (
        _count_cue_patterns(texts.withColumn("shard", shard_id), cues, "shard")
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "place long, value double")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
    )
    parameters = averaged_df.toArrow().sort_by("place")["value"].to_numpy()
    is_active = parameters[:-1] > 0
    return ToxicityModel(
        cues[is_active], parameters[:-1][is_active], float(parameters[-1])
    )
