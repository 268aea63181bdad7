"""Command-line interface with one subcommand per job, taking input and output paths."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, timedelta

import pandas as pd
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from stayscope.modeling.candidates import LEARNERS, load_model
from stayscope.modeling.contributions import Explainer
from stayscope.modeling.splits import SEED
from stayscope.operators.alerts import OVERDUE_AFTER
from stayscope.operators.decisions import (
    DEFAULT_POLICY,
    Policy,
    compute_save_rate_sensitivity,
)
from stayscope.operators.drilldown import (
    DRILL_DIMENSIONS,
    aggregate_churn_with_subtotals,
    rollup_groupings,
)
from stayscope.operators.economics import BASE_ASSUMPTIONS, Assumptions
from stayscope.operators.filters import (
    COMPARISON_DIMENSIONS,
    compare_selection,
    filter_customers_with_kpis,
)
from stayscope.operators.geography import MAP_MIN_CUSTOMERS
from stayscope.operators.history import (
    WARNING_PERIOD,
    label_requests,
    audit_record_freshness,
    compare_requests_to_records,
    summarize_pre_churn_warnings,
)
from stayscope.operators.lateness import DELAY_HOURS, compare_feed_delays
from stayscope.operators.metrics import MINIMUM_RECALL
from stayscope.operators.scores import HIGH_RISK_THRESHOLD, get_current_scores
from stayscope.operators.sessions import SESSION_GAP
from stayscope.operators.uplift import STEPS
from stayscope.plans import analysis, preparation, retention
from stayscope.plans.dashboard import refresh_dashboard
from stayscope.plans.evaluation import evaluate_model, score_records
from stayscope.plans.explanation import export_explanations
from stayscope.plans.full_run import run_all
from stayscope.plans.history import export_history, export_revenue_bridge
from stayscope.plans.monitoring import monitor_inputs, monitor_model
from stayscope.plans.pilot import CONTROL_SHARE, export_pilot
from stayscope.plans.pilot_results import HORIZON_DAYS, evaluate_pilot
from stayscope.plans.pilot_safety import (
    COMPARED_ATTRIBUTES,
    REVIEW_DAYS,
    check_guardrails,
    compare_groups,
)
from stayscope.plans.pilot_tracking import LAST_DAY, evaluate_targeting, track_pilot
from stayscope.plans.recalibration import recalibrate_model
from stayscope.plans.reconciliation import reconcile_delivery
from stayscope.plans.refresh import merge_updates
from stayscope.plans.rollout import plan_rollout
from stayscope.plans.training import train_and_select
from stayscope.queries.catalogue import QUERY_MODULES, QUERIES
from stayscope.session import get_session
from stayscope.sources.delivery import Delivery
from stayscope.sources.outputs import publish_and_read_first
from stayscope.sources.tables import require_inputs
from stayscope.streaming.alerts import RiskAlerting
from stayscope.streaming.feeds import read_requests, read_updates
from stayscope.streaming.requests import DailyRiskMonitor, RequestScoring
from stayscope.streaming.sessions import SessionTracking
from stayscope.streaming.updates import Rescoring, UpdateValidation
from stayscope.streaming.windows import ALLOWED_DELAY, WINDOW_DAYS, SlidingRiskMonitor

Job = Callable[[SparkSession, Namespace], DataFrame | None]

# Arguments that are Parquet table paths. They are loaded as DataFrames before the job runs.
TABLE_ARGUMENTS = "clean features records scores split campaign assignment lift updates requests".split()


def duration(text: str) -> timedelta:
    """Parse a duration with an explicit unit, such as '30 minutes' or '2 days'."""
    if not text[-1:].isalpha():
        raise ValueError(f"{text} has no unit")
    return pd.Timedelta(text).to_pytimedelta()


def _duration_option(default: timedelta, help_text: str) -> dict:
    return {
        "type": duration,
        "default": default,
        "help": f"{help_text}; default: %(default)s",
    }


OPTIONS = {
    "strict": {
        "action": "store_true",
        "help": "stop instead of setting bad data aside",
    },
    "models": {"nargs": "+", "choices": list(LEARNERS), "default": list(LEARNERS)},
    "seed": {"type": int, "default": SEED},
    "minimum_recall": {"type": float, "default": MINIMUM_RECALL},
    "threshold": {"type": float, "default": HIGH_RISK_THRESHOLD},
    "expected_size": {
        "type": int,
        "help": "stop unless the campaign has this many customers",
    },
    "contacts": {"help": "folder for the contact list, which names customers"},
    "interval": {"help": "keep running with a batch this often, such as '1 minute'"},
    "files_per_batch": {"type": int},
    "map_minimum": {
        "type": int,
        "default": MAP_MIN_CUSTOMERS,
        "help": "smallest place on the map",
    },
    "size": {"type": int, "required": True, "help": "number of customers to contact"},
    "control_share": {"type": float, "default": CONTROL_SHARE},
    "interventions": {"nargs": "+", "help": "pilot only these; all by default"},
    "where": {
        "type": json.loads,
        "default": {},
        "help": 'such as {"contract": ["One Year"]}',
    },
    "compare_by": {"nargs": "+", "default": COMPARISON_DIMENSIONS},
    "dimensions": {"nargs": "+", "default": DRILL_DIMENSIONS},
    "hierarchy": {
        "action": "store_true",
        "help": "subtotals from the last dimension up only",
    },
    "start": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day, as YYYY-MM-DD",
    },
    "horizons": {
        "nargs": "+",
        "type": int,
        "default": HORIZON_DAYS,
        "help": "days from the start",
    },
    "days": {
        "type": int,
        "default": REVIEW_DAYS,
        "help": "from the start; default: %(default)s",
    },
    "last_day": {
        "type": int,
        "default": LAST_DAY,
        "help": "of the pilot; default: %(default)s",
    },
    "steps": {
        "type": int,
        "default": STEPS,
        "help": "points on the curve; default: %(default)s",
    },
    "attributes": {"nargs": "+", "default": COMPARED_ATTRIBUTES},
    "period": _duration_option(WARNING_PERIOD, "how far to look, such as '14 days'"),
    "delay_hours": {
        "nargs": "+",
        "type": int,
        "default": DELAY_HOURS,
        "help": "delays to compare",
    },
    "window_days": {"type": int, "default": WINDOW_DAYS},
    "allowed_delay": _duration_option(
        ALLOWED_DELAY, "a request that takes longer is set aside"
    ),
    "max_disorder": _duration_option(
        timedelta(0), "how far files may be out of arrival order"
    ),
    "gap": _duration_option(SESSION_GAP, "a longer pause ends a session"),
    "overdue_after": _duration_option(
        OVERDUE_AFTER, "how long high risk may go without an update"
    ),
    "save_to": {"help": "folder to store the result in"},
    **{
        name: {"type": type(value), "default": value, "help": "default: %(default)s"}
        for name, value in DEFAULT_POLICY.settings().items()
    },
}
_POLICY_OPTIONS = " ".join(DEFAULT_POLICY.settings())
_STREAM_OPTIONS = "interval files_per_batch"


def _build_assumptions(a: Namespace) -> Assumptions:
    return Assumptions(
        **{name: getattr(a, name) for name in BASE_ASSUMPTIONS.settings()}
    )


def _build_policy(a: Namespace) -> Policy:
    return Policy(a.budget, a.capacity, a.objective, _build_assumptions(a))


def _make_streaming_job(job_class: type, read_stream: Callable[..., DataFrame]) -> Job:
    def run_stream(spark: SparkSession, a: Namespace) -> None:
        settings = {
            f.name: getattr(a, f.name) for f in fields(job_class) if f.name in a
        }
        job = job_class(spark, a.output, **settings)
        if "records" in a:
            job.start_from(a.records)
        job.follow(read_stream(spark, a.feed, a.files_per_batch), a.interval)

    return run_stream


def _select(_: SparkSession, a: Namespace) -> DataFrame:
    selection = filter_customers_with_kpis(a.features, a.where)
    comparison = compare_selection(a.features, a.where, a.compare_by)
    return publish_and_read_first(a.output, selection=selection, comparison=comparison)


def _drill(_: SparkSession, a: Namespace) -> DataFrame:
    groupings = rollup_groupings(a.dimensions) if a.hierarchy else None
    return publish_and_read_first(
        a.output,
        subtotals=aggregate_churn_with_subtotals(a.features, a.dimensions, groupings),
    )


def _list_queries() -> None:
    for module in QUERY_MODULES:
        print(f"\n{module.__doc__.splitlines()[0]}")
        for name, query in QUERIES.items():
            if query.__module__ == module.__name__:
                print(f"  {name:28}{query.__doc__}")


def _query(spark: SparkSession, a: Namespace) -> DataFrame:
    if a.name not in QUERIES:
        raise ValueError(
            f"there is no query {a.name}; the command 'queries' lists them"
        )
    result = QUERIES[a.name](spark, a.data_dir)
    return (
        publish_and_read_first(a.save_to, **{a.name: result}) if a.save_to else result
    )


# Command name -> (description, space-separated argument and option names, job).
COMMANDS: dict[str, tuple[str, str, Job]] = {
    "run": (
        "run or resume every stage from delivered files to the contact list",
        f"input output strict {_POLICY_OPTIONS}",
        lambda spark, a: run_all(spark, a.input, a.output, _build_policy(a), a.strict),
    ),
    "load": (
        "type delivered CSV files and set unreadable ones aside",
        "input output",
        lambda spark, a: preparation.load_delivery(spark, a.input, a.output),
    ),
    "prepare": (
        "validate delivered CSV files and write the clean table",
        "input output strict",
        lambda spark, a: preparation.prepare_customers(
            spark, a.input, a.output, a.strict
        ),
    ),
    "reconcile": (
        "account for every delivered record between its file and the clean table",
        "input clean output",
        lambda spark, a: reconcile_delivery(
            Delivery.of(spark, a.input), a.clean, a.output
        ),
    ),
    "features": (
        "add the engineered features to the clean table",
        "clean output strict",
        lambda _, a: preparation.build_features(a.clean, a.output, a.strict),
    ),
    "segments": (
        "write risk segments, cohorts and hotspots",
        "features output",
        lambda _, a: analysis.export_segmentation(a.features, a.output),
    ),
    "associations": (
        "test every field against churn",
        "features output",
        lambda _, a: analysis.export_associations(a.features, a.output),
    ),
    "findings": (
        "put confidence intervals on the headline claims",
        "features output",
        lambda _, a: analysis.export_findings(a.features, a.output),
    ),
    "dashboard": (
        "publish the tables behind the dashboard",
        "features scores output threshold map_minimum",
        lambda _, a: refresh_dashboard(
            a.features,
            get_current_scores(a.scores),
            a.output,
            a.threshold,
            a.map_minimum,
        ),
    ),
    "select": (
        "write the customers that meet a filter, with their KPI cards and their churn by segment",
        "features output where compare_by",
        _select,
    ),
    "drill": (
        "write churn and revenue by several dimensions, with subtotals",
        "features output dimensions hierarchy",
        _drill,
    ),
    "train": (
        "cross-validate candidate models and keep the simplest good one",
        "features output models seed",
        lambda _, a: train_and_select(a.features, a.output, a.models, a.seed),
    ),
    "evaluate": (
        "choose the threshold, audit the holdout, refit and score everybody",
        "features model split output minimum_recall strict",
        lambda _, a: evaluate_model(
            a.features, a.model, a.split, a.output, a.minimum_recall, a.strict
        ),
    ),
    "score": (
        "score customers with a saved model",
        "records model output threshold",
        lambda _, a: score_records(a.model, a.records, a.output, a.threshold),
    ),
    "explain": (
        "write a logistic model's global and per-customer explanations",
        "features model split output",
        lambda _, a: export_explanations(a.features, a.model, a.split, a.output),
    ),
    "explain-customer": (
        "show what raises and lowers one customer's score",
        "features model customer_id",
        lambda _, a: Explainer.fit(a.model, a.features).explain_customer(
            a.features, a.customer_id
        ),
    ),
    "campaign": (
        "assign interventions to high-risk customers and cost the scenarios",
        "features scores output threshold expected_size",
        lambda _, a: retention.export_campaign(
            a.features,
            get_current_scores(a.scores),
            a.output,
            a.threshold,
            a.expected_size,
        ),
    ),
    "simulate": (
        "show the impact of contacting the riskiest campaign customers",
        f"campaign size {' '.join(BASE_ASSUMPTIONS.settings())}",
        lambda _, a: retention.simulate_campaign(
            a.campaign, a.size, _build_assumptions(a)
        ),
    ),
    "pilot": (
        "randomise campaign customers into treatment and control",
        "campaign output control_share seed interventions",
        lambda _, a: export_pilot(
            a.campaign, a.output, a.control_share, a.seed, a.interventions
        ),
    ),
    "pilot-lift": (
        "measure each piloted intervention's retention against its control",
        "assignment updates output start horizons",
        lambda _, a: evaluate_pilot(
            a.assignment, a.updates, a.start, a.output, a.horizons
        ),
    ),
    "pilot-guardrails": (
        "test whether a pilot makes customers downgrade, drop services or grow less satisfied",
        "assignment records updates output start days",
        lambda _, a: check_guardrails(
            a.assignment, a.records, a.updates, a.start, a.output, a.days
        ),
    ),
    "pilot-groups": (
        "compare a pilot's lift between groups of customers",
        "assignment features updates output start days attributes",
        lambda _, a: compare_groups(
            a.assignment, a.features, a.updates, a.start, a.output, a.days, a.attributes
        ),
    ),
    "pilot-progress": (
        "follow a pilot day by day, with a test that allows stopping on any day",
        "assignment updates output start last_day",
        lambda _, a: track_pilot(
            a.assignment, a.updates, a.start, a.output, a.last_day
        ),
    ),
    "pilot-targeting": (
        "show whether the riskiest customers are also those whom a pilot saves",
        "assignment updates output start days steps",
        lambda _, a: evaluate_targeting(
            a.assignment, a.updates, a.start, a.output, a.days, a.steps
        ),
    ),
    "rollout": (
        "cost the campaign with a pilot's measured saves, and decide what to scale",
        f"campaign lift output {' '.join(BASE_ASSUMPTIONS.settings())}",
        lambda _, a: plan_rollout(a.campaign, a.lift, a.output, _build_assumptions(a)),
    ),
    "monitor": (
        "judge a saved model by the churn reported after the snapshot",
        "records updates model output threshold",
        lambda _, a: monitor_model(
            a.records, a.updates, a.model, a.output, a.threshold
        ),
    ),
    "drift": (
        "measure how far the submitted records have moved from the snapshot",
        "records requests output",
        lambda _, a: monitor_inputs(a.records, a.requests, a.output),
    ),
    "recalibrate": (
        "correct a saved model by the churn reported since, and rescore",
        "records updates model output threshold",
        lambda _, a: recalibrate_model(
            a.records, a.updates, a.model, a.output, a.threshold
        ),
    ),
    "decide": (
        "select campaign customers under a budget and a capacity",
        f"campaign output contacts {_POLICY_OPTIONS}",
        lambda _, a: retention.export_action_plan(
            a.campaign, a.output, _build_policy(a), a.contacts
        ),
    ),
    "sensitivity": (
        "show a policy's selection under lower and higher save rates",
        f"campaign {_POLICY_OPTIONS}",
        lambda _, a: compute_save_rate_sensitivity(a.campaign, _build_policy(a)),
    ),
    "history": (
        "write every customer's dated versions",
        "records updates output",
        lambda _, a: export_history(a.records, a.updates, a.output),
    ),
    "revenue": (
        "explain each month's change in recurring revenue",
        "records updates output",
        lambda _, a: export_revenue_bridge(a.records, a.updates, a.output),
    ),
    "point-in-time": (
        "compare each scoring request with the record in force at the time",
        "requests records updates model output",
        lambda _, a: publish_and_read_first(
            a.output,
            compared=compare_requests_to_records(
                a.requests, a.records, a.updates, a.model
            ),
        ),
    ),
    "staleness": (
        "find the scoring requests whose record in force had not arrived yet",
        "requests records updates model output threshold",
        lambda _, a: publish_and_read_first(
            a.output,
            staleness=audit_record_freshness(
                a.requests, a.records, a.updates, a.model, a.threshold
            ),
        ),
    ),
    "lateness": (
        "weigh the rows that each allowed delay sets aside against the state that it needs",
        "requests updates output delay_hours",
        lambda _, a: publish_and_read_first(
            a.output, lateness=compare_feed_delays(a.requests, a.updates, a.delay_hours)
        ),
    ),
    "lookback": (
        "find the warnings that came before each reported churn",
        "updates requests model output threshold period",
        lambda _, a: publish_and_read_first(
            a.output,
            warnings=summarize_pre_churn_warnings(
                a.updates, a.requests, a.model, a.threshold, a.period
            ),
        ),
    ),
    "outcomes": (
        "label each scoring request with the churn that followed it",
        "requests records updates model output period",
        lambda _, a: publish_and_read_first(
            a.output,
            outcomes=label_requests(
                a.requests, a.records, a.updates, a.model, a.period
            ),
        ),
    ),
    "merge": (
        "upsert changed records into a stored copy of the snapshot",
        "records updates output",
        lambda _, a: merge_updates(a.records, a.updates, a.output),
    ),
    "stream-scores": (
        "score submitted records as they arrive",
        f"feed model output threshold {_STREAM_OPTIONS}",
        _make_streaming_job(RequestScoring, read_requests),
    ),
    "stream-daily-risk": (
        "keep daily totals of the submitted records' risk",
        f"feed model output threshold {_STREAM_OPTIONS}",
        _make_streaming_job(DailyRiskMonitor, read_requests),
    ),
    "stream-sliding-risk": (
        "close sliding windows of risk and set late requests aside",
        f"feed model output threshold window_days allowed_delay max_disorder {_STREAM_OPTIONS}",
        _make_streaming_job(SlidingRiskMonitor, read_requests),
    ),
    "stream-sessions": (
        "group each customer's requests into sessions",
        f"feed model output gap {_STREAM_OPTIONS}",
        _make_streaming_job(SessionTracking, read_requests),
    ),
    "stream-alerts": (
        "alert when customers enter or leave high risk, or are overdue",
        f"feed records model output threshold overdue_after {_STREAM_OPTIONS}",
        _make_streaming_job(RiskAlerting, read_updates),
    ),
    "stream-rescore": (
        "keep customers' scores in step with their changed records",
        f"feed model output threshold {_STREAM_OPTIONS}",
        _make_streaming_job(Rescoring, read_updates),
    ),
    "stream-validate": (
        "route changed records to accepted and quarantine tables",
        f"feed output {_STREAM_OPTIONS}",
        _make_streaming_job(UpdateValidation, read_updates),
    ),
    "query": (
        "run a ready-made query on the standard tables",
        "name data_dir save_to",
        _query,
    ),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("stayscope", description="Churn analytics on Apache Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (description, arg_names, job) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            if arg_name in OPTIONS:
                subparser.add_argument(
                    f"--{arg_name.replace('_', '-')}", **OPTIONS[arg_name]
                )
            else:
                subparser.add_argument(arg_name)
    subparsers.add_parser("queries", help="list the ready-made queries").set_defaults(
        job=None
    )
    return parser


def _load_inputs(spark: SparkSession, args: Namespace) -> None:
    """Check that all table and model paths exist, then replace them with the loaded objects."""
    paths = {n: getattr(args, n) for n in (*TABLE_ARGUMENTS, "model") if n in args}
    require_inputs(spark, *paths.values())
    for name, path in paths.items():
        loaded = (
            load_model(spark, path) if name == "model" else spark.read.parquet(path)
        )
        setattr(args, name, loaded)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stayscope").setLevel(logging.INFO)
    spark = get_session()
    try:
        _load_inputs(spark, args)
        result = args.job(spark, args)
    except (ValueError, OSError, SparkRuntimeException) as exc:
        parser.exit(1, f"stayscope: {exc}\n")
    if result is not None:
        result.show(truncate=40)
