"""Estimate the toxic class prior of a corpus without a labelled random sample.

The fraction of the corpus above any score threshold is at least the prior times the fraction of
toxic texts above it. The ratio of the two fractions is therefore an upper bound on the prior, and
is tight when only toxic texts exceed the threshold. The threshold is chosen to balance tightness
against sampling error (best-bin estimation; Garg, Wu, Smola, Balakrishnan and Lipton, 2021).
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, log, xxhash64

from stayscope.functions.sql import named_columns, total
from stayscope.llm.toxicity import fit_toxicity_model

INITIAL_PRIOR = 0.25
# Scores are binned by log-odds, so at most ``2 * MAX_BIN + 1`` rows are collected to the driver.
BINS_PER_UNIT = 10
MAX_BIN = 300
# Probability that sampling error exceeds the confidence bound used to select the threshold.
RISK = 0.1


def best_bin_estimate(corpus_counts: np.ndarray, positive_counts: np.ndarray) -> float:
    """Estimate the prior from corpus and confirmed-positive histograms, highest score first."""
    corpus_tail, positive_tail = (
        np.cumsum(counts) / counts.sum() for counts in (corpus_counts, positive_counts)
    )
    error_bound = sum(
        math.sqrt(math.log(4 / RISK) / (2 * c.sum()))
        for c in (corpus_counts, positive_counts)
    )
    best_bin = np.argmax(positive_tail / (corpus_tail + error_bound))
    return float(corpus_tail[best_bin] / positive_tail[best_bin])


def estimate_prior(
    documents: DataFrame,
    positives: DataFrame,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> float:
    """Estimate the toxic fraction of ``documents`` from an unbiased sample of confirmed toxic ids.

    Half of ``positives`` train an initial model that scores every document; the other half are held
    out to estimate the score distribution of unseen toxic texts. If moderators confirm only blatant
    cases, the result is the fraction of such cases. Null, unknown and duplicate ids are ignored,
    null text is treated as empty, and duplicate documents count once per occurrence. Raises
    ``ValueError`` if the positives are indistinguishable from the corpus, e.g. for empty input.
    """
    positive_ids = positives.select(positives[id_col].alias("doc_id")).distinct()
    texts = documents.select(
        documents[id_col].alias("doc_id"), documents[text_col].alias("text")
    )
    is_train = xxhash64(lit(seed), lit("half"), "doc_id") < 0
    model = fit_toxicity_model(
        texts, positive_ids.filter(is_train), INITIAL_PRIOR, seed=seed
    )

    epsilon = 1 / (1 + math.exp(MAX_BIN / BINS_PER_UNIT))
    clipped_score = least(greatest("score", lit(epsilon)), lit(1 - epsilon))
    score_bin = F.round(BINS_PER_UNIT * log(clipped_score / (1 - clipped_score))).alias(
        "bin"
    )
    histogram = (
        model.score(texts)
        .groupBy("doc_id", score_bin)
        .count()
        .join(
            positive_ids.filter(~is_train).withColumn("unseen", lit(True)),
            "doc_id",
            "left",
        )
        .groupBy("bin")
        .agg(
            *named_columns(
                corpus=total("`count`"), confirmed=total("`count`", "unseen")
            )
        )
        .toArrow()
        .sort_by([("bin", "descending")])
    )
    corpus_counts = histogram["corpus"].to_numpy()
    held_out_counts = histogram["confirmed"].to_numpy()
    if (
        not held_out_counts.any()
        or (prior := best_bin_estimate(corpus_counts, held_out_counts)) >= 1
    ):
        raise ValueError(
            "the confirmed texts cannot be told from the others; audit a sample"
        )
    return prior
