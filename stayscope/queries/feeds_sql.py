"""DuckDB batch queries that define the expected results of the merge and streaming jobs."""

from stayscope.queries.inputs_sql import (
    SCORED_REQUESTS,
    model_scores_sql,
    predictor_values_sql,
)
from stayscope.queries.quality_sql import VALIDATION_RULES
from stayscope.schema import PREDICTORS, SNAPSHOT_COLUMNS

_LATEST_UPDATES = """(
    SELECT DISTINCT ON (customer_id) * FROM subscriber_updates WHERE customer_id NOT NULL
    ORDER BY customer_id, changed_at DESC, update_id DESC)"""

_SCORED_REQUESTS = f"""(
    SELECT *, {" + ".join(f"({column} IS NULL)::INT" for column in PREDICTORS)} AS missing_inputs
    FROM {SCORED_REQUESTS})"""

MERGE_SUBSCRIBER_UPDATES = f"""
SELECT {", ".join(SNAPSHOT_COLUMNS)},
    if(customer_id IN (SELECT customer_id FROM subscribers), 'updated', 'inserted') AS merge_action,
    update_id
FROM {_LATEST_UPDATES}
UNION ALL
SELECT *, 'kept', NULL FROM subscribers ANTI JOIN subscriber_updates USING (customer_id)
"""

STREAM_SCORE_REQUESTS = f"""
SELECT request_id, customer_id, p AS predicted_probability, p >= 0.32 AS high_risk, missing_inputs
FROM {_SCORED_REQUESTS}
"""

STREAM_DAILY_RISK = f"""
SELECT submitted_at::DATE AS request_date, count(*) AS requests, avg(p) AS mean_probability,
    count(*) FILTER (p >= 0.32) AS high_risk_requests,
    count(*) FILTER (missing_inputs > 0) AS incomplete_requests
FROM {_SCORED_REQUESTS} GROUP BY request_date
"""

STREAM_RESCORE_UPDATES = f"""
SELECT customer_id, update_id, p AS predicted_probability,
    coalesce(churn_label = 'No' AND p >= 0.32, false) AS campaign_eligible
FROM {_LATEST_UPDATES} JOIN {model_scores_sql(_LATEST_UPDATES, "update_id")} ON id = update_id
"""

_VIOLATION_FLAGS = ", ".join(
    f"coalesce(({') OR ('.join(rules.values())}), false) AS {category}"
    for category, rules in VALIDATION_RULES.items()
)

STREAM_VALIDATE_UPDATES = f"""
SELECT DISTINCT update_id, {_VIOLATION_FLAGS}, NOT ({" OR ".join(VALIDATION_RULES)}) AS accepted FROM subscriber_updates
"""

FEED_LATENESS = """
WITH choices AS (
    SELECT *, date_trunc('hour', received_at) AS hour
    FROM (
        SELECT 'requests' AS feed, request_id, submitted_at AS sent, received_at FROM score_requests
        UNION SELECT 'updates', update_id, changed_at, received_at FROM subscriber_updates
    ), unnest([1, 6, 24, 72, 168, 720]) delays(delay_hours)
), held AS (
    SELECT *, count(*) OVER (PARTITION BY feed, delay_hours ORDER BY hour
        RANGE BETWEEN to_hours(delay_hours - 1) PRECEDING AND CURRENT ROW) AS ids
    FROM choices
)
SELECT feed, delay_hours, count(*) AS records,
    count_if(received_at > sent + to_hours(delay_hours)) AS late_records,
    late_records / records AS late_share, max(ids) AS peak_records
FROM held GROUP BY feed, delay_hours
"""

STREAM_SLIDING_RISK = f"""
SELECT submitted_at::DATE - back::INT AS window_start, window_start + 7 AS window_end,
    count(*) FILTER (NOT late) AS requests, avg(p) FILTER (NOT late) AS mean_probability,
    count(*) FILTER (NOT late AND p >= 0.32) AS high_risk_requests,
    count(*) FILTER (late) AS late_requests
FROM (SELECT *, received_at > submitted_at + INTERVAL 24 HOUR AS late FROM {SCORED_REQUESTS}),
    range(7) days(back)
GROUP BY window_start
"""

STREAM_REQUEST_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(submitted_at - lag(submitted_at) OVER in_order > INTERVAL 30 MINUTE, true)
        AS opens
    FROM {SCORED_REQUESTS} WHERE customer_id NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY submitted_at, request_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY submitted_at, request_id) AS n
    FROM marked
)
SELECT customer_id, min(submitted_at) AS session_start, max(submitted_at) AS session_end,
    count(*) AS requests, first(p ORDER BY submitted_at, request_id) AS first_probability,
    last(p ORDER BY submitted_at, request_id) AS last_probability, min(p) AS min_probability
FROM numbered GROUP BY customer_id, n
"""

_IS_HIGH_RISK = "coalesce(churn_label = 'No' AND p >= 0.32, false)"

STREAM_RISK_ALERTS = f"""
WITH updates AS MATERIALIZED (
    SELECT DISTINCT * FROM subscriber_updates WHERE customer_id NOT NULL
), accepted AS MATERIALIZED (
    SELECT * FROM updates u WHERE NOT EXISTS (
        SELECT 1 FROM updates earlier WHERE earlier.customer_id = u.customer_id
            AND (earlier.received_at, earlier.update_id) < (u.received_at, u.update_id)
            AND (earlier.changed_at, earlier.update_id) > (u.changed_at, u.update_id))
), at_first AS (
    SELECT customer_id, {_IS_HIGH_RISK} AS risky_at_first
    FROM subscribers JOIN {model_scores_sql("subscribers", "customer_id")} ON id = customer_id
), states AS MATERIALIZED (
    SELECT *, {_IS_HIGH_RISK} AS risky, received_at + INTERVAL 720 HOUR AS deadline,
        coalesce(lag({_IS_HIGH_RISK}) OVER in_order, risky_at_first, false) AS was_risky,
        lead(received_at) OVER in_order AS replaced_at
    FROM accepted JOIN {model_scores_sql("accepted", "update_id")} ON id = update_id
    LEFT JOIN at_first USING (customer_id)
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY received_at, update_id)
)
SELECT update_id, if(risky, 'raised', 'cleared') AS alert, customer_id, received_at AS alert_at,
    p AS predicted_probability
FROM states WHERE risky != was_risky
UNION ALL
SELECT update_id, 'overdue', customer_id, deadline, p FROM states
WHERE risky AND coalesce(replaced_at, (SELECT max(received_at) FROM subscriber_updates)) > deadline
"""


def _fill_blank_labels_sql(relation: str) -> str:
    return f"""(
    SELECT DISTINCT * REPLACE (
        coalesce(offer, 'No Offer') AS offer,
        coalesce(internet_type, 'No Internet') AS internet_type)
    FROM {relation})"""


PREDICTOR_DRIFT_REPORT = f"""
WITH known AS MATERIALIZED {predictor_values_sql(_fill_blank_labels_sql("subscribers"), "NULL::DATE")},
asked AS MATERIALIZED
    {predictor_values_sql(_fill_blank_labels_sql("score_requests"), "date_trunc('month', submitted_at)::DATE")},
seen AS (
    SELECT feature, list(DISTINCT label) AS labels, count(number) AS n,
        list(number ORDER BY number) FILTER (number NOT NULL) AS numbers
    FROM known GROUP BY feature
), limits AS MATERIALIZED (
    SELECT feature, labels, numbers[1] AS lowest, numbers[-1] AS highest,
        [numbers[(k * n + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM seen
), bins AS MATERIALIZED (
    SELECT id AS month_start, feature,
        CASE WHEN number NOT NULL THEN len([edge FOR edge IN edges IF edge < number])::VARCHAR
             WHEN label IS NULL THEN 'null' WHEN list_contains(labels, label) THEN '=' || label
             ELSE 'unseen' END AS bin,
        count(*) AS n,
        count(number) FILTER (NOT coalesce(number BETWEEN lowest AND highest, false)) AS outside
    FROM (FROM known UNION ALL FROM asked) JOIN limits USING (feature) GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT *, n / sum(n) OVER (PARTITION BY month_start, feature) AS share FROM bins
), paired AS (
    SELECT month_start, feature, bin, n, outside,
        greatest(share, 0.0001) AS r, greatest(expected, 0.0001) AS s
    FROM (FROM shares WHERE month_start NOT NULL) FULL JOIN (
        SELECT id AS month_start, feature, bin, share AS expected
        FROM shares, (SELECT DISTINCT id FROM asked) WHERE shares.month_start IS NULL
    ) USING (month_start, feature, bin)
)
SELECT month_start, feature, sum(n)::BIGINT AS requests,
    coalesce(sum(n) FILTER (bin = 'null'), 0)::BIGINT AS null_requests,
    sum(if(bin = 'unseen', n, outside))::BIGINT AS unseen_requests,
    sum((r - s) * ln(r / s)) AS stability_index
FROM paired GROUP BY month_start, feature
"""
