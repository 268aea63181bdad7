"""Resumable end-to-end pipeline, from raw input files to the contact list.

Each stage writes to a hidden staging directory, which is renamed to the stage name once all checks
and writes succeed. A directory with a stage's name is therefore complete and is skipped on restart.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayscope.checks import DataCheckError
from stayscope.modeling.candidates import ChurnModel, load_model
from stayscope.operators.decisions import DEFAULT_POLICY, Policy
from stayscope.operators.reshape import create_constant_table
from stayscope.operators.scores import get_current_scores
from stayscope.plans.analysis import (
    export_associations,
    export_findings,
    export_segmentation,
)
from stayscope.plans.evaluation import evaluate_model
from stayscope.plans.explanation import export_explanations
from stayscope.plans.preparation import build_features, prepare_customers
from stayscope.plans.retention import export_action_plan, export_campaign
from stayscope.plans.training import train_and_select
from stayscope.session import map_concurrently
from stayscope.sources.outputs import publish_and_read_first
from stayscope.storage import is_published, staged

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _PipelineRun:
    """Pipeline stages. Each writes to the given directory and reads only persisted upstream output."""

    spark: SparkSession
    source: str | DataFrame
    root: str
    policy: Policy
    strict: bool

    def settings(self, output_dir: str) -> None:
        run_config = create_constant_table(
            self.spark, [self.describe()], "input_dir string, policy string"
        )
        publish_and_read_first(output_dir, given=run_config)

    def preparation(self, output_dir: str) -> None:
        prepare_customers(self.spark, self.source, output_dir, self.strict)

    def features(self, output_dir: str) -> None:
        build_features(self.table("preparation/clean"), output_dir, self.strict)

    def segmentation(self, output_dir: str) -> None:
        export_segmentation(self.feature_table(), output_dir)

    def associations(self, output_dir: str) -> None:
        export_associations(self.feature_table(), output_dir)

    def findings(self, output_dir: str) -> None:
        export_findings(self.feature_table(), output_dir)

    def training(self, output_dir: str) -> None:
        train_and_select(self.feature_table(), output_dir, names=["logistic"])

    def evaluation(self, output_dir: str) -> None:
        split_members = self.table("training/membership")
        evaluate_model(
            self.feature_table(),
            self.model("training"),
            split_members,
            output_dir,
            strict=True,
        )

    def explanation(self, output_dir: str) -> None:
        split_members = self.table("training/membership")
        production_model = self.model("evaluation")
        holdout_model = self.model("training")
        export_explanations(
            self.feature_table(),
            production_model,
            split_members,
            output_dir,
            holdout_model,
        )

    def campaign(self, output_dir: str) -> None:
        scores = get_current_scores(self.table("evaluation/scores"))
        export_campaign(self.feature_table(), scores, output_dir, self.threshold())

    def decision(self, output_dir: str) -> None:
        campaign = self.table("campaign/campaign")
        export_action_plan(campaign, output_dir, self.policy, contacts_dir=output_dir)

    def describe(self) -> tuple[str, str]:
        """Return the input directory (or a hash of a DataFrame's file paths) and the JSON settings."""
        settings = json.dumps(self.policy.settings() | {"strict": self.strict})
        if isinstance(self.source, str):
            return self.source.rstrip("/"), settings
        return (
            sha256(json.dumps(sorted(self.source.inputFiles())).encode()).hexdigest(),
            settings,
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def feature_table(self) -> DataFrame:
        return self.table("features/features")

    def model(self, stage: str) -> ChurnModel:
        return load_model(self.spark, f"{self.root}/{stage}/model")

    def threshold(self) -> float:
        report = self.spark.read.json(
            f"{self.root}/evaluation/report", "selected_threshold double"
        )
        return report.first().selected_threshold

    def finish(self, stages: list[Callable[[str], None]]) -> None:
        """Run the stages in order, skipping any that have already completed."""
        for stage in stages:
            output_dir = f"{self.root}/{stage.__name__}"
            if is_published(self.spark, output_dir):
                log.info("skipping the finished stage %s", stage.__name__)
                continue
            log.info("running the stage %s", stage.__name__)
            with staged(self.spark, output_dir) as staging_dir:
                stage(staging_dir)


def run_all(
    spark: SparkSession,
    source: str | DataFrame,
    output_root: str,
    policy: Policy = DEFAULT_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Run or resume all stages and return the contact list.

    ``source`` is a directory of CSV files or a DataFrame of raw lines. With ``strict``, any record
    that would be quarantined or any feature problem fails the run. An output root is tied to one
    input, policy and mode; resuming with different ones raises ``DataCheckError``.
    """
    run = _PipelineRun(spark, source, output_root, policy, strict)
    run.finish([run.settings])
    if tuple(run.table("settings/given").first()) != run.describe():
        raise DataCheckError(
            f"{output_root} holds a run with another input folder or policy"
        )

    # Branches within a phase are independent, so they run concurrently on the cluster.
    phases = (
        [[run.preparation, run.features]],
        [
            [run.training, run.evaluation],
            [run.segmentation, run.associations, run.findings],
        ],
        [[run.explanation], [run.campaign]],
        [[run.decision]],
    )
    for branches in phases:
        map_concurrently(spark, run.finish, branches)

    return run.table("decision/contact_list").select(
        "customer_id",
        "decision_rank",
        "primary_intervention",
        "predicted_churn_probability",
        lit(run.threshold()).alias("selected_threshold"),
        "expected_cost",
        "expected_net_benefit",
    )
