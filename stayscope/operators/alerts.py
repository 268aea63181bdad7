"""Alerts for customers who enter or leave high risk, or remain high risk without an update."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stayscope.functions.sql import literal
from stayscope.functions.times import interval, timestamp_literal
from stayscope.modeling.candidates import ChurnModel
from stayscope.operators.sequences import (
    AdjacentValue,
    RunningAggregate,
    over_sequences,
)
from stayscope.schema import UPDATE_ORDER
from stayscope.storage import materialize

OVERDUE_AFTER = timedelta(days=30)

_ARRIVAL_ORDER = ["is_new", "received_at", "update_id"]


def compute_risk_states(
    records: DataFrame, model: ChurnModel, threshold: float
) -> DataFrame:
    """Score each record and flag active customers at or above ``threshold`` as ``risky``."""
    return model.score(records).selectExpr(
        "customer_id",
        *UPDATE_ORDER,
        "received_at",
        "probability",
        f"churn_label <=> 'No' AND probability >= {literal(threshold)} AS risky",
    )


def _drop_stale_updates(initial_states: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the initial states plus updates newer than all the customer's earlier records."""
    combined = initial_states.withColumn("is_new", lit(False)).unionByName(
        updates.filter("customer_id IS NOT NULL").withColumn("is_new", lit(True))
    )
    version = f"struct({', '.join(UPDATE_ORDER)})"
    with_prior_version = over_sequences(
        combined,
        ["customer_id"],
        _ARRIVAL_ORDER,
        newest=RunningAggregate("max", version, with_own_row=False),
    )
    return with_prior_version.filter(f"newest IS NULL OR {version} > newest").drop(
        "newest"
    )


def generate_alerts(
    initial_states: DataFrame,
    updates: DataFrame,
    since: datetime | None,
    until: datetime | None,
    overdue_after: timedelta = OVERDUE_AFTER,
) -> DataFrame:
    """Return the alerts triggered as the feed's clock advances from ``since`` to ``until``.

    ``initial_states`` holds each known customer's starting risk state, and ``updates`` the distinct
    states received since; unknown customers start as not risky. An update that makes a customer
    risky emits 'raised', and the reverse emits 'cleared'. A risky state emits 'overdue' once its
    deadline passes without a newer state. Stale updates are ignored.
    """
    deadline = f"received_at + {interval(overdue_after)}"
    expired_at_start, expired_at_end = (
        f"({deadline} < {timestamp_literal(t)}) IS TRUE" for t in (since, until)
    )
    newly_expired = f"risky AND {expired_at_end} AND NOT {expired_at_start}"
    states_with_updates = initial_states.filter(f"NOT ({newly_expired})").join(
        updates, "customer_id", "left_semi"
    )
    affected_states = materialize(
        states_with_updates.unionByName(initial_states.filter(newly_expired))
    )
    states = over_sequences(
        materialize(_drop_stale_updates(affected_states, updates)),
        ["customer_id"],
        _ARRIVAL_ORDER,
        was_risky=AdjacentValue("risky"),
        replaced_at=AdjacentValue("received_at", following=True),
    )
    risk_changed = "is_new AND risky <> (was_risky IS TRUE)"
    is_overdue = f"{newly_expired} AND (replaced_at <= {deadline}) IS NOT TRUE"
    alerts = states.selectExpr(
        "update_id",
        f"""stack(2,
            if({risk_changed}, if(risky, 'raised', 'cleared'), NULL), received_at,
            if({is_overdue}, 'overdue', NULL), {deadline}) AS (alert, alert_at)""",
        "customer_id",
        "probability AS predicted_probability",
    )
    return alerts.filter("alert IS NOT NULL").select(
        "update_id", "alert", "customer_id", "alert_at", "predicted_probability"
    )
