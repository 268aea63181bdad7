"""DuckDB SQL for the historical reports, using window functions and range joins."""

from stayscope.queries.inputs_sql import SCORED_REQUESTS, model_scores_sql
from stayscope.schema import BLANK_LABELS, PREDICTORS, SNAPSHOT_COLUMNS

_VERSIONS = """(
    SELECT DISTINCT * FROM subscriber_updates WHERE customer_id NOT NULL
    UNION ALL BY NAME SELECT * FROM subscribers)"""
_NEWEST_FIRST = "changed_at DESC NULLS LAST, update_id DESC"

_CHANGES = ", ".join(
    f"if({column} IS DISTINCT FROM lag({column}) OVER in_order, '{column}', NULL)"
    for column in sorted(SNAPSHOT_COLUMNS)
)

CUSTOMER_CHANGE_HISTORY = f"""
SELECT customer_id, row_number() OVER in_order AS version, update_id, changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to, lead(update_id) OVER in_order IS NULL AS is_current,
    contract, monthly_charge, churn_label,
    if(row_number() OVER in_order > 1, concat_ws(',', {_CHANGES}), NULL) AS changed_columns
FROM {_VERSIONS}
WINDOW in_order AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST, update_id)
"""


def _active_customers_sql(cutoff: str) -> str:
    return f"""(
    SELECT month_start, customer_id, CASE WHEN abs(monthly_charge) < 1e13
        THEN monthly_charge::VARCHAR::DECIMAL(18, 2) ELSE 0 END AS amount
    FROM months JOIN {_VERSIONS} ON coalesce(changed_at < {cutoff}, true)
    QUALIFY row_number() OVER (PARTITION BY month_start, customer_id ORDER BY {_NEWEST_FIRST}) = 1
        AND churn_label = 'No')"""


MONTHLY_REVENUE_BRIDGE = f"""
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM {_VERSIONS}
), pairs AS (
    SELECT month_start, a.amount AS before, z.amount AS later
    FROM {_active_customers_sql("month_start")} a
    FULL JOIN {_active_customers_sql("month_start + INTERVAL 1 MONTH")} z USING (month_start, customer_id)
)
SELECT month_start, count(before) AS opening_customers, count(later) AS closing_customers,
    coalesce(sum(before), 0) AS opening_revenue,
    coalesce(sum(later) FILTER (before IS NULL), 0) AS gained_revenue,
    coalesce(sum(later - before) FILTER (later > before), 0) AS upgrades,
    coalesce(sum(before - later) FILTER (later < before), 0) AS downgrades,
    coalesce(sum(before) FILTER (later IS NULL), 0) AS lost_revenue,
    coalesce(sum(later), 0) AS closing_revenue
FROM months LEFT JOIN pairs USING (month_start) GROUP BY month_start
"""

_DIFFERENCES = " + ".join(
    (
        f"(coalesce(q.{c}, '{BLANK_LABELS[c]}') != coalesce(r.{c}, '{BLANK_LABELS[c]}'))::INT"
        if c in BLANK_LABELS
        else f"(q.{c} IS DISTINCT FROM r.{c})::INT"
    )
    for c in PREDICTORS
)

POINT_IN_TIME_REQUESTS = f"""
WITH versions AS MATERIALIZED (SELECT *, row_number() OVER () AS place FROM {_VERSIONS}),
records AS (SELECT * FROM versions JOIN {model_scores_sql("versions", "place")} ON id = place)
SELECT request_id, q.customer_id,
    CASE WHEN update_id NOT NULL THEN 'update' WHEN place NOT NULL THEN 'snapshot' ELSE 'none' END
        AS record_source,
    update_id, q.p AS request_probability, r.p AS record_probability,
    churn_label AS record_churn_label,
    if(place NOT NULL, {_DIFFERENCES}, NULL) AS differing_predictors
FROM {SCORED_REQUESTS} q LEFT JOIN records r
    ON q.customer_id = r.customer_id AND coalesce(changed_at, '-infinity') <= submitted_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {_NEWEST_FIRST}) = 1
"""

REQUEST_RECORD_STALENESS = f"""
WITH versions AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY {_NEWEST_FIRST}) AS place FROM {_VERSIONS}
), records AS (
    SELECT place, update_id, received_at, p,
        coalesce(churn_label = 'No' AND p >= 0.32, false) AS at_risk
    FROM versions JOIN {model_scores_sql("versions", "place")} ON id = place
), placed AS (
    SELECT request_id, q.customer_id, submitted_at, min(place) AS in_force,
        min(place) FILTER (coalesce(v.received_at <= submitted_at, true)) AS arrived
    FROM score_requests q LEFT JOIN versions v
        ON q.customer_id = v.customer_id AND coalesce(changed_at, '-infinity') <= submitted_at
    GROUP BY ALL
)
SELECT request_id, customer_id,
    CASE WHEN in_force = arrived THEN 'current' WHEN arrived NOT NULL THEN 'stale'
        WHEN in_force NOT NULL THEN 'missing' ELSE 'no_record' END AS knowledge,
    r.update_id, k.update_id AS known_update_id, r.p AS record_probability,
    k.p AS known_probability,
    if(knowledge IN ('stale', 'missing'),
        (epoch_us(r.received_at) - epoch_us(submitted_at)) / 86400e6, NULL) AS days_until_known,
    coalesce(r.at_risk, false) != coalesce(k.at_risk, false) AS decision_differs
FROM placed LEFT JOIN records r ON r.place = in_force LEFT JOIN records k ON k.place = arrived
"""

CHURN_WARNING_LOOKBACK = f"""
SELECT update_id, r.customer_id, changed_at AS reported_at, count(request_id) AS requests,
    max(p) AS max_probability, count(*) FILTER (p >= 0.32) AS warnings,
    min(submitted_at) FILTER (p >= 0.32) AS first_warning_at,
    (epoch_us(changed_at) - epoch_us(first_warning_at)) / 86400e6 AS lead_days
FROM {_VERSIONS} r LEFT JOIN {SCORED_REQUESTS} q ON q.customer_id = r.customer_id
    AND submitted_at >= changed_at - INTERVAL 720 HOUR AND submitted_at < changed_at
WHERE update_id NOT NULL AND churn_label = 'Yes'
GROUP BY update_id, r.customer_id, changed_at
"""

REQUEST_OUTCOMES = f"""
WITH placed AS (
    SELECT request_id, q.customer_id, submitted_at, p AS probability, churn_label,
        r.customer_id NOT NULL AS known, submitted_at + INTERVAL 720 HOUR AS ending
    FROM {SCORED_REQUESTS} q LEFT JOIN {_VERSIONS} r
        ON q.customer_id = r.customer_id AND coalesce(changed_at, '-infinity') <= submitted_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {_NEWEST_FIRST}) = 1
), followed AS (
    SELECT q.*, update_id, changed_at,
        coalesce(ending <= (SELECT max(changed_at) FROM subscriber_updates), false) AS observed
    FROM placed q LEFT JOIN (FROM subscriber_updates WHERE churn_label = 'Yes') u
        ON q.customer_id = u.customer_id AND changed_at > submitted_at AND changed_at <= ending
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at, update_id DESC) = 1
)
SELECT request_id, customer_id, submitted_at, probability,
    CASE WHEN NOT known THEN 'no_record' WHEN churn_label = 'Yes' THEN 'already_churned'
        WHEN NOT observed THEN 'censored' WHEN update_id NOT NULL THEN 'churned' ELSE 'stayed' END
        AS outcome,
    CASE outcome WHEN 'churned' THEN 1 WHEN 'stayed' THEN 0 END AS churn_flag,
    update_id AS churn_update_id,
    (epoch_us(changed_at) - epoch_us(submitted_at)) / 86400e6 AS days_to_churn
FROM followed
"""
