"""Row-level validation rules for customer records.

Each rule is a SQL condition that is true for an invalid record. Batch reports, the preparation job
and the update stream share these definitions, which keeps validation consistent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stayscope.functions.sql import holds, literal
from stayscope.schema import BLANK_LABELS, MEASURES, SNAPSHOT_COLUMNS, YES_NO_COLUMNS


def _flag_mismatch_sql(flag_column: str, condition: str) -> str:
    return f"({flag_column} <=> 'Yes') <> {holds(condition)}"


MISSING_RULES = {
    column: f"{column} IS NULL"
    for column in SNAPSHOT_COLUMNS
    if column not in BLANK_LABELS
}

DOMAIN_RULES = {column: f"{column} NOT IN ('Yes', 'No')" for column in YES_NO_COLUMNS}

CONSISTENCY_RULES = {
    "under_30": _flag_mismatch_sql("under_30", "age < 30"),
    "senior": _flag_mismatch_sql("senior_citizen", "age >= 65"),
    "dependents": _flag_mismatch_sql("dependents", "number_of_dependents > 0"),
    "referrals": _flag_mismatch_sql("referred_a_friend", "number_of_referrals > 0"),
    "status": _flag_mismatch_sql("churn_label", "customer_status = 'Churned'"),
    "phone_average": "phone_service = 'No' AND NOT avg_monthly_long_distance_charges <=> 0",
    "phone_total": "phone_service = 'No' AND NOT total_long_distance_charges <=> 0",
    "internet_download": "internet_service = 'No' AND NOT avg_monthly_gb_download <=> 0",
    "internet_type_present": "internet_service = 'No' AND internet_type IS NOT NULL",
    "internet_type_missing": "internet_service = 'Yes' AND internet_type IS NULL",
    "churn_details_present": (
        "churn_label = 'No' AND (churn_category IS NOT NULL OR churn_reason IS NOT NULL)"
    ),
    "churn_details_missing": (
        "churn_label = 'Yes' AND (churn_category IS NULL OR churn_reason IS NULL)"
    ),
}

RANGE_RULES = {
    **{column: f"{column} < 0" for column in (*MEASURES, "population")},
    "latitude": "(abs(latitude) <= 90) IS NOT TRUE",
    "longitude": "(abs(longitude) <= 180) IS NOT TRUE",
}

# Revenue must match its components within one cent, plus a relative tolerance for large accounts.
_EXPECTED_REVENUE = "(total_charges + total_long_distance_charges + total_extra_data_charges - total_refunds)"
REVENUE_GAP = f"abs(total_revenue - {_EXPECTED_REVENUE})"
REVENUE_RULE = (
    f"({REVENUE_GAP} <= 0.01D + 0.00001D * abs({_EXPECTED_REVENUE})) IS NOT TRUE"
)

RULE_FAMILIES = {
    "has_missing": MISSING_RULES,
    "bad_domain": DOMAIN_RULES,
    "bad_consistency": CONSISTENCY_RULES,
    "bad_range": RANGE_RULES,
    "bad_revenue": {"total_revenue": REVENUE_RULE},
}


def failure_reasons() -> Column:
    """Return the rules a record violates as an array of ``family:rule``; empty for a valid record."""
    reasons = (
        f"if({condition}, {literal(f'{family}:{rule}')}, '')"
        for family, rules in RULE_FAMILIES.items()
        for rule, condition in rules.items()
    )
    return expr(f"array_remove(array({', '.join(reasons)}), '')")
