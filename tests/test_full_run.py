"""End-to-end tests for the full pipeline and for running its jobs individually from the CLI."""

import pytest
from pytest import approx

from stayscope.checks import DataCheckError
from stayscope.cli import main
from stayscope.operators.campaign import INTERVENTIONS
from stayscope.operators.decisions import Policy
from stayscope.plans import full_run
from stayscope.plans.full_run import run_all
from tests import brute_force, made_up
from tests.compare import assert_rows, read_published

pytestmark = pytest.mark.slow

POLICY = Policy(budget=900, capacity=40)


def _files(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Run the pipeline, fail the campaign stage after it writes its output, then resume."""
    base_dir = tmp_path_factory.mktemp("run")
    lines = made_up.to_csv_lines(made_up.generate_customers(900, faults=0.002))
    input_dir = made_up.write_files(base_dir / "in", {"a.csv": lines})
    output_dir = base_dir / "out"
    original_export = full_run.export_campaign

    def write_then_fail(*args):
        original_export(*args)
        raise DataCheckError("made-up failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        DataCheckError, match="made-up"
    ):
        patch.setattr(full_run, "export_campaign", write_then_fail)
        run_all(spark, input_dir, str(output_dir), POLICY)
    files_after_failure = _files(output_dir)
    return (
        input_dir,
        output_dir,
        files_after_failure,
        run_all(spark, input_dir, str(output_dir), POLICY).toPandas(),
    )


def test_failed_stage_leaves_no_output_and_resume_skips_completed_stages(spark, run):
    input_dir, output_dir, files_after_failure, contacts = run
    stages = {path.relative_to(output_dir).parts[0] for path in files_after_failure}
    assert "evaluation" in stages and not stages & {"campaign", "decision"}
    files_after_resume = _files(output_dir)
    assert files_after_failure.items() < files_after_resume.items()
    assert_rows(
        run_all(spark, input_dir, str(output_dir), POLICY),
        contacts.itertuples(index=False),
    )
    assert _files(output_dir) == files_after_resume


def test_resume_rejects_different_policy(spark, run):
    input_dir, output_dir, *_ = run
    with pytest.raises(DataCheckError, match="another input folder or policy"):
        run_all(spark, input_dir, str(output_dir))


def test_contact_list_is_consistent_with_clean_customer_data(run):
    _, output_dir, _, contacts = run
    customers = read_published(output_dir, "preparation/clean")
    customers["optimum"] = brute_force.compute_reference_scores(customers, customers)
    ranked = contacts.merge(customers).sort_values("decision_rank")
    churn_prob = ranked.predicted_churn_probability
    offer_cost = ranked.primary_intervention.map(
        {i.name: i.base_offer_cost for i in INTERVENTIONS}
    )
    net_benefit = (
        churn_prob * 0.375 * 0.35 * ranked.monthly_charge * 12 * 0.7
        - 4
        - 0.375 * offer_cost
    )

    assert list(ranked.decision_rank) == list(range(1, len(contacts) + 1))
    assert (
        0 < len(ranked) <= POLICY.capacity
        and ranked.expected_cost.sum() <= POLICY.budget
    )
    assert (ranked.active_flag == 1).all() and (
        churn_prob >= ranked.selected_threshold
    ).all()
    assert abs(churn_prob - ranked.optimum).mean() < 0.005
    assert list(ranked.expected_net_benefit) == approx(list(net_benefit))
    assert ranked.expected_net_benefit.is_monotonic_decreasing and net_benefit.min() > 0


def test_cli_commands_can_be_chained(run, tmp_path, capsys):
    _, output_dir, _, contacts = run
    features_path = f"{output_dir}/features/features"
    model_path = f"{output_dir}/evaluation/model"
    scores_path = f"{output_dir}/evaluation/scores"
    threshold = contacts.selected_threshold[0]
    for command in (
        f"score {features_path} {model_path} {tmp_path}",
        f"dashboard {features_path} {scores_path} {tmp_path}",
        f"campaign {features_path} {tmp_path}/scores {tmp_path} --threshold {threshold}",
        f"decide {tmp_path}/campaign {tmp_path} --budget 900 --capacity 40 --contacts {tmp_path}",
        f"explain-customer {features_path} {model_path} {contacts.customer_id[0]}",
    ):
        main(command.split())
    assert set(read_published(tmp_path, "contact_list").customer_id) == set(
        contacts.customer_id
    )
    assert contacts.customer_id[0] in capsys.readouterr().out


def test_output_tables_include_units_lifetime_value_and_sparse_flag(run):
    output_dir = run[1]
    units = (
        read_published(output_dir, "explanation/coefficients").set_index("feature").unit
    )
    assert (units["monthly_charge"], units["married"]) == (
        "standard deviation",
        "label present",
    )
    total_cltv = read_published(output_dir, "campaign/interventions").total_cltv.sum()
    assert total_cltv == read_published(output_dir, "campaign/campaign").cltv.sum()
    associations = read_published(output_dir, "associations/categorical_associations")
    assert (
        associations.has_sparse_cells == (associations.minimum_expected_count < 5)
    ).all()


def test_cli_select_pilot_simulate_and_sensitivity_commands(run, tmp_path, capsys):
    output_dir = run[1]
    campaign_path = f"{output_dir}/campaign/campaign"
    main(
        [
            "select",
            f"{output_dir}/features/features",
            str(tmp_path),
            "--where",
            '{"age": [40, 41]}',
        ]
    )
    main(["pilot", campaign_path, str(tmp_path), "--control-share", "1"])
    assert set(read_published(tmp_path, "assignment").arm) == {"control"}
    match_count = (
        read_published(output_dir, "features/features").age.isin([40, 41]).sum()
    )
    assert (
        list(read_published(tmp_path, "selection").customers)
        == [match_count] * match_count
    )
    free_offer_args = "--offer-cost-multiplier 0 --contact-cost-per-target 1111"
    main(f"simulate {campaign_path} --size 7 {free_offer_args}".split())
    assert "7777.0" in capsys.readouterr().out
    main(f"sensitivity {campaign_path} --incremental-save-rate 0.4321".split())
    assert "0.4321" in capsys.readouterr().out
