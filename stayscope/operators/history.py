"""Customer change history (SCD Type 2) and point-in-time analysis of scoring requests."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayscope.checks import require_columns
from stayscope.functions.sql import (
    count_true,
    case_when,
    literal,
    named_columns,
    translate,
)
from stayscope.functions.times import days_between, interval, timestamp_literal
from stayscope.modeling.candidates import ChurnModel
from stayscope.operators.repeats import split_duplicate_candidates
from stayscope.operators.reshape import add_summary_columns
from stayscope.operators.scores import HIGH_RISK_THRESHOLD
from stayscope.operators.sequences import (
    AdjacentValue,
    RunningAggregate,
    over_sequences,
)
from stayscope.operators.time_joins import (
    as_known_join,
    as_of_join,
    trailing_window_join,
)
from stayscope.schema import (
    BLANK_LABELS,
    PREDICTORS,
    REQUEST_ORDER,
    SNAPSHOT_COLUMNS,
    UPDATE_ORDER,
)
from stayscope.storage import materialize

WARNING_PERIOD = timedelta(days=30)


def _once_each(feed: DataFrame, order: Sequence[str]) -> DataFrame:
    # The event ID alone is enough to deduplicate; the other two keys allow predicate pushdown.
    return feed.dropDuplicates([*reversed(order), "customer_id"])


def versions(
    snapshot: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the selected columns of the snapshot and the deduplicated updates.

    Snapshot rows have a null timestamp and update ID. Rows without a customer ID are dropped.
    """
    columns = list(dict.fromkeys(["customer_id", *columns]))
    require_columns(snapshot, columns, "the snapshot")
    require_columns(updates, [*UPDATE_ORDER, *columns], "the update feed")
    deduped_updates = _once_each(updates.select(*UPDATE_ORDER, *columns), UPDATE_ORDER)
    all_versions = deduped_updates.unionByName(
        snapshot.select(*columns), allowMissingColumns=True
    )
    return all_versions.filter("customer_id IS NOT NULL")


def build_change_history(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with version numbers, validity intervals and changed columns.

    The snapshot row is the first version and has a null ``valid_from``. ``valid_to`` is exclusive
    and is null for the current version. No-op and zero-duration versions are retained; duplicate
    deliveries and updates without a customer ID are dropped.

    Records are wide, so unnecessary shuffles are avoided: customers with a single record skip
    sorting, and updates delivered only once skip deduplication.
    """
    require_columns(snapshot, SNAPSHOT_COLUMNS, "the snapshot")
    require_columns(updates, [*UPDATE_ORDER, *SNAPSHOT_COLUMNS], "the update feed")
    records = snapshot.select(*SNAPSHOT_COLUMNS).filter("customer_id IS NOT NULL")
    changes = updates.select(*UPDATE_ORDER, *SNAPSHOT_COLUMNS).filter(
        "customer_id IS NOT NULL"
    )
    multi_version_candidates, single_version_records = split_duplicate_candidates(
        records, "customer_id", changes
    )
    duplicate_candidates, unique_updates = split_duplicate_candidates(
        changes, "update_id"
    )
    ordered_versions = over_sequences(
        versions(
            multi_version_candidates, duplicate_candidates, SNAPSHOT_COLUMNS
        ).unionByName(unique_updates),
        ["customer_id"],
        UPDATE_ORDER,
        version=RunningAggregate("sum", "1"),
        previous=AdjacentValue(f"struct({', '.join(SNAPSHOT_COLUMNS)})"),
        valid_to=AdjacentValue("changed_at", following=True),
    )
    changed_columns_sql = ", ".join(
        f"if({c} <=> previous.{c}, NULL, '{c}')" for c in sorted(SNAPSHOT_COLUMNS)
    )
    history = ordered_versions.selectExpr(
        "version",
        "update_id",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        f"if(version > 1, concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
        *SNAPSHOT_COLUMNS,
    )
    single_version_history = single_version_records.selectExpr(
        "1L AS version", "true AS is_current", "*"
    )
    return history.unionByName(single_version_history, allowMissingColumns=True)


def _predictor_differs_sql(predictor: str) -> str:
    operands = (f"{alias}.{predictor}" for alias in ("request", "record"))
    if predictor in BLANK_LABELS:
        operands = (
            f"coalesce({operand}, {literal(BLANK_LABELS[predictor])})"
            for operand in operands
        )
    return f"NOT ({' <=> '.join(operands)})"


def compare_requests_to_records(
    requests: DataFrame, snapshot: DataFrame, updates: DataFrame, model: ChurnModel
) -> DataFrame:
    """Compare each distinct request with the customer's record as of its submission time.

    Uses the latest update at that time, falling back to the snapshot row. Changes with a later
    event time are ignored regardless of arrival time, so they cannot leak into model evaluation.
    """
    deduped_requests = _once_each(
        requests.select(*REQUEST_ORDER, "customer_id", *PREDICTORS), REQUEST_ORDER
    )
    customer_versions = versions(snapshot, updates, [*PREDICTORS, "churn_label"])
    with_records = as_of_join(
        deduped_requests,
        customer_versions,
        "customer_id",
        REQUEST_ORDER,
        UPDATE_ORDER,
        "record",
    )
    records = model.score(with_records).selectExpr(
        "struct(*) AS request", "record", "record.*"
    )
    source_cases = [("record IS NULL", "none"), ("update_id IS NULL", "snapshot")]
    return model.score(records).selectExpr(
        "request.request_id",
        "request.customer_id",
        f"{case_when(source_cases, 'update')} AS record_source",
        "update_id",
        "request.probability AS request_probability",
        "if(record IS NULL, NULL, probability) AS record_probability",
        "churn_label AS record_churn_label",
        f"if(record IS NULL, NULL, {count_true(map(_predictor_differs_sql, PREDICTORS))})"
        " AS differing_predictors",
    )


def audit_record_freshness(
    requests: DataFrame,
    snapshot: DataFrame,
    updates: DataFrame,
    model: ChurnModel,
    threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Compare the effective record with the latest available record as of each distinct request.

    ``knowledge`` is 'current' if they match, 'stale' if the effective record had not yet arrived,
    'missing' if no record had arrived, and 'no_record' if none existed. ``decision_differs`` is
    true when only one of the two shows an active customer at or above ``threshold``. For those
    requests, a backtest on effective records overstates production performance.
    """
    require_columns(updates, ["received_at"], "the update feed")
    initial_records = snapshot.withColumn("received_at", expr(timestamp_literal(None)))
    scored = model.score(
        versions(initial_records, updates, ["received_at", "churn_label", *PREDICTORS])
    )
    at_risk_sql = (
        f"churn_label = 'No' AND probability >= {literal(threshold)} AS at_risk"
    )
    records = materialize(
        scored.selectExpr(
            "customer_id", *UPDATE_ORDER, "received_at", "probability", at_risk_sql
        )
    )
    deduped_requests = requests.select(*REQUEST_ORDER, "customer_id").distinct()
    join_args = "customer_id", REQUEST_ORDER, UPDATE_ORDER
    with_records = materialize(
        as_of_join(deduped_requests, records, *join_args, "record")
    )
    freshness_cases = [
        ("record IS NULL", "no_record"),
        ("known IS NULL", "missing"),
        ("known.update_id <=> record.update_id", "current"),
    ]
    delay_days_sql = days_between("submitted_at", "record.received_at")
    return as_known_join(
        with_records, records, *join_args, "received_at", "known"
    ).select(
        "request_id",
        "customer_id",
        *named_columns(
            knowledge=case_when(freshness_cases, "stale"),
            update_id="record.update_id",
            known_update_id="known.update_id",
            record_probability="record.probability",
            known_probability="known.probability",
            days_until_known=f"if(record.received_at > submitted_at, {delay_days_sql}, NULL)",
            decision_differs="(record.at_risk IS TRUE) <> (known.at_risk IS TRUE)",
        ),
    )


def summarize_pre_churn_warnings(
    updates: DataFrame,
    requests: DataFrame,
    model: ChurnModel,
    threshold: float = HIGH_RISK_THRESHOLD,
    period: timedelta = WARNING_PERIOD,
) -> DataFrame:
    """Summarize the customer's scores in the lookback ``period`` before each distinct churn event.

    A request scoring at or above ``threshold`` is a warning, and ``lead_days`` is the time from the
    first warning to the event. A request counts toward every event whose window contains it.
    """
    churn_events = updates.filter("customer_id IS NOT NULL AND churn_label = 'Yes'")
    scored = model.score(requests).select(*REQUEST_ORDER, "customer_id", "probability")
    is_warning = f"probability >= {literal(threshold)}"
    lookback_stats = trailing_window_join(
        churn_events.select(*UPDATE_ORDER, "customer_id").distinct(),
        _once_each(scored, REQUEST_ORDER),
        "customer_id",
        UPDATE_ORDER,
        REQUEST_ORDER,
        period,
        requests=RunningAggregate("sum", "1"),
        max_probability=RunningAggregate("max", "probability"),
        warnings=RunningAggregate("sum", f"int({is_warning})"),
        first_warning_at=RunningAggregate(
            "min", f"if({is_warning}, submitted_at, NULL)"
        ),
    )
    return lookback_stats.selectExpr(
        "update_id",
        "customer_id",
        "changed_at AS reported_at",
        "coalesce(requests, 0) AS requests",
        "max_probability",
        "coalesce(warnings, 0) AS warnings",
        "first_warning_at",
        f"{days_between('first_warning_at', 'changed_at')} AS lead_days",
    )


def label_requests(
    requests: DataFrame,
    snapshot: DataFrame,
    updates: DataFrame,
    model: ChurnModel,
    period: timedelta = WARNING_PERIOD,
) -> DataFrame:
    """Score each distinct request and label it with its ``outcome`` over the following ``period``.

    The outcome is 'churned' if churn was reported after the request and by the end of the period,
    and 'stayed' otherwise. Only these two get a ``churn_flag`` for training or evaluation. The
    exceptions are 'no_record' and 'already_churned', based on the effective record, and 'censored'
    when the feed ends before the period does. Censored requests get no flag even if churn was
    observed: the flag could only be 1, which would inflate the churn rate in the most recent weeks.
    """
    scored = model.score(requests).select(*REQUEST_ORDER, "customer_id", "probability")
    deduped_requests = _once_each(scored, REQUEST_ORDER)
    customer_versions = versions(snapshot, updates, ["churn_label"])
    join_args = "customer_id", REQUEST_ORDER, UPDATE_ORDER
    with_records = materialize(
        as_of_join(deduped_requests, customer_versions, *join_args, "record")
    )
    churn_events = customer_versions.filter(
        "update_id IS NOT NULL AND churn_label = 'Yes'"
    )
    with_next_churn = as_of_join(
        with_records,
        churn_events,
        *join_args,
        "report",
        "forward",
        period,
        same_instant=False,
    )
    outcome_cases = [
        ("record IS NULL", "no_record"),
        ("record.churn_label = 'Yes'", "already_churned"),
        (f"(submitted_at + {interval(period)} <= feed_end) IS NOT TRUE", "censored"),
        ("report IS NOT NULL", "churned"),
    ]
    return add_summary_columns(
        with_next_churn, updates.select(*named_columns(feed_end="max(changed_at)"))
    ).select(
        "request_id",
        "customer_id",
        "submitted_at",
        "probability",
        *named_columns(
            outcome=case_when(outcome_cases, "stayed"),
            churn_flag=translate("outcome", {"churned": 1, "stayed": 0}),
            churn_update_id="report.update_id",
            days_to_churn=days_between("submitted_at", "report.changed_at"),
        ),
    )
