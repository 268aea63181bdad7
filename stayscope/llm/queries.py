"""Queries that run each corpus operator on a full standard table, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from stayscope.llm.decontamination import contamination_report
from stayscope.llm.embeddings import near_duplicate_vectors
from stayscope.llm.language import fit_language_model
from stayscope.llm.licenses import scan_licenses, strictest_family
from stayscope.llm.lines import remove_repeated_lines
from stayscope.llm.mixing import fit_mixture
from stayscope.llm.periodic import collapse_periodic_runs, remove_loops
from stayscope.llm.quality import RuleEnsemble, fit_rule_ensemble
from stayscope.llm.simhash import near_duplicate_groups
from stayscope.llm.substrings import remove_repeated_substrings
from stayscope.llm.topics import fit_topics
from stayscope.llm.toxicity import estimate_prior_from_labels, fit_toxicity_model
from stayscope.llm.whitening import fit_whitening
from stayscope.sources.outputs import publish
from stayscope.sources.tables import read_table
from stayscope.storage import new_scratch_path


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    fields = ("kind", "start", "end")
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    model = fit_language_model(documents.filter(~is_held_out))
    return model.predict(documents.select("doc_id", "text")).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality rule ensemble on the labelled documents, holding out 20%."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return fit_rule_ensemble(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it is accepted."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality_model(spark, data_dir).score(documents)
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item and, if so, the closest match."""
    documents = read_table(spark, data_dir, "documents")
    return contamination_report(documents, read_table(spark, data_dir, "benchmark"))


def build_balanced_mix(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a balanced sample with the mixture's ``residual``, and the mixture's marginals."""
    labelled = fit_topics(documents).label(documents)
    mixture = fit_mixture(labelled)
    return (
        mixture.sample(labelled).withColumn("residual", lit(mixture.residual)),
        mixture.margins,
    )


def balanced_sample(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Sample 50% of tokens with uniform sources, flattened languages and an unchanged topic mix.

    If ``report_dir`` is set, publish the target and achieved marginals as ``mixing_margins``.
    """
    sampled, margins = build_balanced_mix(read_table(spark, data_dir, "documents"))
    if report_dir:
        publish(report_dir, parquet={"mixing_margins": margins})
    return sampled.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "residual"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is the one to keep."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, strictest applicable license family and match locations."""
    licenses = array_sort(array_distinct("license_matches.license"))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_join(licenses, ",").alias("licenses"),
        strictest_family(col("license_matches")).alias("family"),
        array_max("license_matches.coverage").alias("coverage"),
        to_json("license_matches").alias("matches"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, holding out 25% of the labels.

    Non-toxic labels are used only to estimate the class prior.
    """
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = fit_toxicity_model(
        documents, labels.filter("toxic = 1"), estimate_prior_from_labels(labels)
    )
    return model.score(documents.select("doc_id", "text")).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten vectors into uncorrelated unit-variance components, highest eigenvalue first."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return fit_whitening(embeddings).transform(embeddings).select("vec_id", "whitened")


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with every run collapsed to one period."""
    return collapse_periodic_runs(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "runs", "n_removed", "collapsed_text"
    )


def documents_without_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with each loop collapsed to one period, preserving formatting."""
    return remove_loops(read_table(spark, data_dir, "documents")).withColumn(
        "n_chars", when(size("loops") > 0, length("text")).otherwise(col("n_chars"))
    )
