"""From raw documents to a training mix: filter, deduplicate, decontaminate and sample.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of standard tables.
It selects ``COLUMNS`` from ``docs`` and drops any other columns. All stages accept nulls and empty
input. Duplicate rows are removed in the near-deduplication stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, length, when, xxhash64

from stayscope.checks import DataCheckError
from stayscope.llm.decontamination import decontaminate
from stayscope.llm.lines import remove_repeated_lines
from stayscope.llm.queries import build_balanced_mix, quality_model
from stayscope.llm.simhash import drop_near_duplicates
from stayscope.session import get_session
from stayscope.sources.tables import read_table, table_path
from stayscope.storage import is_published, new_scratch_path, staged

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
INPUTS = ("documents", "labels", "benchmark")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier trained on labelled documents; null text is empty text."""
    scored_df = quality_model(spark, sf_dir).score(docs.select(COLUMNS))
    return scored_df.filter("predicted = 1").select(COLUMNS)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars`` and drop documents that become blank.

    Each line is kept in the document with the smallest id. Texts that were already null or blank
    pass through unchanged.
    """
    deduped_df = remove_repeated_lines(docs.select(COLUMNS))
    is_changed = col("n_removed") > 0
    return (
        deduped_df.filter(~is_changed | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
        .select(COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group; blank texts form one group.

    Line deduplication removes the lines that near-duplicates share, so documents are compared on
    both their current and their original text.
    """
    original_df = read_table(spark, sf_dir, "documents")
    return drop_near_duplicates(docs.select(COLUMNS), originals=original_df)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts never match."""
    return decontaminate(docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens into a balanced mix; texts without words are never sampled.

    Adds each document's ``n_tokens``, ``topic`` and sampling ``probability``, plus ``residual``,
    the mix's deviation from its targets when they conflict. A null source or language is treated
    as a separate category.
    """
    sampled_df, _ = build_balanced_mix(docs.select(COLUMNS))
    return sampled_df


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def _compute_input_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a single-row hash of the path, size and modification time of all input files."""
    files = spark.read.load(
        [table_path(sf_dir, name) for name in INPUTS],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return files.agg(
        bit_xor(xxhash64("path", "length", "modificationTime")).alias("inputs")
    )


def _bind_output_to_inputs(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Save or verify the input fingerprint, so a run never resumes from another corpus's output."""
    path = f"{output_dir}/inputs"
    fingerprint = _compute_input_fingerprint(spark, sf_dir)
    if not is_published(spark, path):
        with staged(spark, path) as staging_dir:
            fingerprint.write.parquet(staging_dir)
    elif spark.read.parquet(path).first() != fingerprint.first():
        raise DataCheckError(
            f"{output_dir} holds a run on other inputs than those in {sf_dir}"
        )


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, with each stage reading the previous stage's output.

    Outputs are published under ``output_dir``, which defaults to a new directory in shared storage.
    A rerun with the same directory resumes after the last completed stage, or raises
    ``DataCheckError`` if the input files have changed.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    _bind_output_to_inputs(spark, sf_dir, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not is_published(spark, path):
            with staged(spark, path) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder that gets one Parquet table per stage")
    arguments = parser.parse_args()
    print(
        f"{run(get_session(), arguments.tables, arguments.output).count()} documents in the mix"
    )
