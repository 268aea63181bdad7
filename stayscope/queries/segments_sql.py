"""The segment, cohort and hotspot queries in DuckDB SQL."""

from stayscope.queries.inputs_sql import FEATURES, SEGMENT_RULES, union

_COUNT_AGGREGATES = """count(*) AS customers, count(*) FILTER (churn_flag = 1) AS churned_customers,
    count(*) FILTER (active_flag = 1) AS active_customers"""
_ACTIVE_CHARGES = (
    "coalesce(sum(active_flag * monthly_charge), 0) AS active_monthly_charge_exposure"
)
_LOCATION_ORDER = "ORDER BY sum(churn_flag) / count(*) DESC, count(*) DESC, location"

_SEGMENTS = union(
    f"""SELECT {index} AS place, '{segment_id}' AS segment_id, {_COUNT_AGGREGATES},
        avg(churn_flag) AS observed_churn_rate, {_ACTIVE_CHARGES},
        coalesce(sum(active_flag * cltv), 0)::BIGINT AS active_cltv,
        observed_churn_rate * active_monthly_charge_exposure AS opportunity_index
    FROM features WHERE {predicate}"""
    for index, (segment_id, predicate) in enumerate(SEGMENT_RULES.items())
)

SEGMENT_PRIORITY = f"""
WITH features AS {FEATURES}
SELECT segment_id,
    row_number() OVER (ORDER BY opportunity_index DESC NULLS LAST,
        observed_churn_rate DESC NULLS LAST, place)::INT AS priority_rank,
    * EXCLUDE (place, segment_id)
FROM ({_SEGMENTS})
"""

TENURE_COHORTS = union(
    f"""SELECT '{dimension}' AS dimension, tenure_group, {dimension} AS segment, {_COUNT_AGGREGATES},
        avg(churn_flag) AS observed_churn_rate,
        coalesce(sum(monthly_charge), 0) AS monthly_charge_exposure
    FROM {FEATURES} WHERE tenure_group NOT NULL AND segment NOT NULL
    GROUP BY tenure_group, segment"""
    for dimension in ("contract", "internet_type")
)

COHORT_CHURN_MATRIX = f"""
SELECT tenure_group, tenure_order,
    avg(churn_flag) FILTER (contract = 'Month-to-Month') AS month_to_month,
    avg(churn_flag) FILTER (contract = 'One Year') AS one_year,
    avg(churn_flag) FILTER (contract = 'Two Year') AS two_year,
    avg(churn_flag) FILTER (internet_type = 'No Internet') AS no_internet,
    avg(churn_flag) FILTER (internet_type = 'DSL') AS dsl,
    avg(churn_flag) FILTER (internet_type = 'Cable') AS cable,
    avg(churn_flag) FILTER (internet_type = 'Fiber Optic') AS fiber_optic
FROM (VALUES ('1–6 months', 1), ('7–12 months', 2), ('13–24 months', 3), ('25–48 months', 4),
        ('49–72 months', 5)) lifecycle(tenure_group, tenure_order)
    LEFT JOIN {FEATURES} USING (tenure_group)
GROUP BY tenure_group, tenure_order
"""

GEOGRAPHIC_HOTSPOTS = union(
    f"""SELECT '{geography}' AS geography, {geography} AS location,
        row_number() OVER ({_LOCATION_ORDER}) AS hotspot_rank, {_COUNT_AGGREGATES}, {_ACTIVE_CHARGES},
        avg(churn_flag) AS observed_churn_rate
    FROM {FEATURES} WHERE location NOT NULL GROUP BY location HAVING count(*) >= {min_customers}"""
    for geography, min_customers in (("city", 50), ("zip_code", 20))
)

CHURN_MAP_LOCATIONS = union(
    f"""SELECT '{geography}' AS geography, {geography} AS location, count(*) AS customers,
        sum(churn_flag)::BIGINT AS churned_customers, avg(churn_flag) AS churn_rate,
        avg(latitude) AS latitude, avg(longitude) AS longitude,
        row_number() OVER ({_LOCATION_ORDER}) <= 12 AS top_twelve
    FROM {FEATURES} WHERE location NOT NULL GROUP BY location HAVING count(*) >= 25"""
    for geography in ("city", "zip_code")
)

_METRIC_COLUMNS = "customers, churned_customers, active_customers, observed_churn_rate"

SEGMENTATION_EXPORT = f"""
SELECT 'segments' AS table_name, segment_id AS group_1, '' AS group_2, {_METRIC_COLUMNS}
FROM ({SEGMENT_PRIORITY})
UNION ALL
SELECT split_part(dimension, '_', 1) || '_cohorts', tenure_group, segment, {_METRIC_COLUMNS}
FROM ({TENURE_COHORTS})
UNION ALL
SELECT split_part(geography, '_', 1) || '_hotspots', location, '', {_METRIC_COLUMNS}
FROM ({GEOGRAPHIC_HOTSPOTS})
"""
