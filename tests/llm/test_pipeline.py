"""Tests for the pipeline stages that turn raw documents into a training mix."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES, run
from stayscope.checks import DataCheckError
from stayscope.llm.quality import RuleEnsemble
from stayscope.llm.simhash import near_duplicate_groups
from stayscope.sources.tables import read_table
from tests.llm.made_up import generate_text, table, with_clashing_columns

MIXING_COLUMNS = ["n_tokens", "topic", "probability", "residual"]


def test_pipeline_filters_corpus_by_stage_and_resumes_from_checkpoints(
    spark, small_dir, data_dir, tmp_path, monkeypatch
):
    training_mix = run(spark, small_dir, str(tmp_path)).collect()
    input_df = read_table(spark, small_dir, "documents")
    for name, _ in STAGES:
        output_df = spark.read.parquet(str(tmp_path / name)).drop(*MIXING_COLUMNS)
        assert output_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in output_df.collect()} <= {
            row.doc_id for row in input_df.collect()
        }
        input_df = output_df

    lines = [line for row in training_mix for line in row.text.split("\n") if line]
    benchmark_items = [
        row.text for row in read_table(spark, small_dir, "benchmark").collect()
    ]
    assert len(training_mix) > 50 and len(lines) == len(set(lines))
    assert all(row.n_chars == len(row.text) for row in training_mix)
    assert not any(item in row.text for row in training_mix for item in benchmark_items)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name, _ in STAGES])
    assert sorted(run(spark, small_dir, str(tmp_path)).collect()) == sorted(
        training_mix
    )
    with pytest.raises(DataCheckError, match="other inputs"):
        run(spark, data_dir, str(tmp_path))


@pytest.fixture
def fixed_rules(monkeypatch):
    model = RuleEnsemble(5.0, {"statistics.symbol_share > 0.5": -10.0})
    monkeypatch.setattr(corpus_pipeline, "quality_model", lambda spark, data_dir: model)


@pytest.mark.usefixtures("fixed_rules")
def test_each_stage_drops_expected_documents_from_edge_case_input(spark, small_dir):
    rng = random.Random(21)
    clean_text = generate_text(rng, 50, ["ka", "lo", "mi"])
    long_text = generate_text(rng, 50_000)
    benchmark_text = read_table(spark, small_dir, "benchmark").first().text
    texts = [
        clean_text,
        "### $$$",
        clean_text,
        clean_text.upper(),
        f"ka {benchmark_text}",
        None,
        "",
        f"{clean_text}\n{long_text}",
    ]
    rows = [*enumerate(texts), *[(8, "said twice")] * 2, (None, "no id")]
    for (_, stage), dropped_ids in zip(STAGES, [[1], [2], [3, 6, 8], [4]]):
        output_df = stage(spark, with_clashing_columns(table(spark, rows)), small_dir)
        assert output_df.columns == COLUMNS
        expected = Counter(row[0] for row in rows) - Counter(dropped_ids)
        rows = output_df.collect()
        assert Counter(row.doc_id for row in rows) == expected
    assert (7, long_text, None, None, len(long_text)) in rows
    sampled_rows = STAGES[-1][1](
        spark, with_clashing_columns(table(spark, rows)), small_dir
    ).collect()
    assert sampled_rows and {row.doc_id for row in sampled_rows} <= {0, 7, 8, None}
    assert all(row.probability == pytest.approx(0.5) for row in sampled_rows)


def test_keeps_one_document_per_near_duplicate_group(spark, tmp_path):
    rng, rows = random.Random(24), []
    for group in range(8):
        lines = [generate_text(rng, 500) for _ in range(4)]
        for variant in range(3):
            edited_lines = [
                f"{line} edited" if i + 1 == variant else line
                for i, line in enumerate(lines)
            ]
            rows.append((10 * group + variant, "\n".join(edited_lines)))
    documents = table(spark, rows)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    component_ids = {
        row.component_id for row in near_duplicate_groups(documents).collect()
    }
    for _, stage in STAGES[1:3]:
        documents = table(spark, stage(spark, documents, str(tmp_path)).collect())
    assert (
        sorted(row.doc_id for row in documents.collect()) == sorted(component_ids)
        and len(component_ids) < 14
    )

    rewritten_df = table(
        spark, [(doc_id, generate_text(rng, 30)) for doc_id, _ in rows]
    )
    assert STAGES[2][1](spark, rewritten_df, str(tmp_path)).count() == len(rows)


def test_learned_quality_rules_handle_edge_cases(spark, small_dir):
    positive_labels = read_table(spark, small_dir, "labels").filter("quality = 1")
    text = (
        read_table(spark, small_dir, "documents")
        .join(positive_labels, "doc_id")
        .first()
        .text
    )
    rows = [*[(None, text)] * 2, (1, None), (2, "")]
    output_df = STAGES[0][1](
        spark, with_clashing_columns(table(spark, rows)), small_dir
    )
    id_counts = Counter(row.doc_id for row in output_df.collect())
    assert id_counts[None] == 2 and id_counts[1] == id_counts[2]


@pytest.mark.usefixtures("fixed_rules")
def test_every_stage_handles_empty_input(spark, small_dir):
    assert not any(
        stage(spark, table(spark, []), small_dir).collect() for _, stage in STAGES
    )
