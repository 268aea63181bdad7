"""The twelve business features. They are plain projections: unused ones cost nothing."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from stayscope.checks import require_columns
from stayscope.functions.bands import Bands
from stayscope.functions.sql import count_true, case_when, named_columns, translate
from stayscope.operators.cleaning import standardize

# Cut points and labels are fixed, so that a band means the same under every filter and in every
# quarter. The value cuts are the portfolio's lifetime-value quartiles when they were set.
TENURE_BANDS = Bands(
    "tenure_in_months",
    (6, 12, 24, 48),
    ("1–6 months", "7–12 months", "13–24 months", "25–48 months", "49–72 months"),
    minimum=0,
)
AGE_BANDS = Bands("age", (29, 44, 59, 69), ("19–29", "30–44", "45–59", "60–69", "70+"))
CHARGE_BANDS = Bands(
    "monthly_charge",
    (35, 70, 90),
    ("Under $35", "$35–$69.99", "$70–$89.99", "$90+"),
    upper_inclusive=False,
)
VALUE_BANDS = Bands(
    "cltv",
    (3469, 4527, 5380.5),
    ("Emerging Value", "Core Value", "High Value", "Premium Value"),
    upper_inclusive=False,
)
REFERRAL_BANDS = Bands(
    "number_of_referrals",
    (0, 2, 5),
    ("No Referrals", "1–2 Referrals", "3–5 Referrals", "6+ Referrals"),
    minimum=0,
)
RISK_BANDS = Bands(
    "descriptive_risk_points", (1, 2, 3), ("Lower", "Elevated", "High", "Very High")
)

# The risk label of each contract term.
CONTRACT_RISK = {
    "Month-to-Month": "Higher Contract Risk",
    "One Year": "Moderate Contract Risk",
    "Two Year": "Lower Contract Risk",
}

# The services that a customer can subscribe to.
PROTECTION_SERVICES = (
    "online_security",
    "online_backup",
    "device_protection_plan",
    "premium_tech_support",
)
SERVICES = (
    "phone_service",
    "internet_service",
    *PROTECTION_SERVICES,
    "streaming_tv",
    "streaming_movies",
    "streaming_music",
    "unlimited_data",
)

# Warning signs worth one point each. The points describe a customer; they are not a prediction.
RISK_INDICATORS = (
    "contract = 'Month-to-Month'",
    "tenure_in_months <= 12",
    "internet_type = 'Fiber Optic'",
    "premium_tech_support = 'No'",
    "monthly_charge >= 90",
)

_INPUT_COLUMNS = (
    *SERVICES,
    "age",
    "cltv",
    "contract",
    "internet_type",
    "monthly_charge",
    "number_of_referrals",
    "tenure_in_months",
    "total_revenue",
)

VALID_RANGES = {
    "service_count": f"BETWEEN 0 AND {len(SERVICES)}",
    "protection_support_service_count": f"BETWEEN 0 AND {len(PROTECTION_SERVICES)}",
    "descriptive_risk_points": f"BETWEEN 0 AND {len(RISK_INDICATORS)}",
    "avg_revenue_per_tenure_month": "> 0",
}


def _build_feature_expressions(value_bands: Bands) -> dict[str, str]:
    def subscribed(services: Sequence[str]) -> str:
        return count_true(f"{service} = 'Yes'" for service in services)

    engagement = [
        ("number_of_referrals > 0", "Advocate"),
        ("protection_support_service_count >= 2", "Protection Engaged"),
        ("service_count >= 5", "Multi-Service"),
    ]
    monthly_revenue_cents = "rint(try_divide(total_revenue, tenure_in_months) * 100)"
    return {
        "tenure_group": TENURE_BANDS.label(),
        "age_group": AGE_BANDS.label(),
        "monthly_charge_band": CHARGE_BANDS.label(),
        "customer_value_segment": value_bands.label(),
        "service_count": subscribed(SERVICES),
        "protection_support_service_count": subscribed(PROTECTION_SERVICES),
        "referral_group": REFERRAL_BANDS.label(),
        "contract_risk_group": translate("contract", CONTRACT_RISK),
        "descriptive_risk_points": count_true(RISK_INDICATORS),
        "descriptive_risk_segment": RISK_BANDS.label(),
        "avg_revenue_per_tenure_month": f"{monthly_revenue_cents} / 100",
        "customer_engagement_profile": case_when(engagement, "Basic Relationship"),
    }


ENGINEERED_FEATURES = tuple(_build_feature_expressions(VALUE_BANDS))


def add_features(
    customers: DataFrame, value_cuts: Sequence[float] = VALUE_BANDS.cuts
) -> DataFrame:
    """Add the engineered features, replacing any that are already there."""
    require_columns(customers, _INPUT_COLUMNS, "feature engineering")
    definitions = _build_feature_expressions(
        replace(VALUE_BANDS, cuts=tuple(value_cuts))
    )
    return customers.drop(*ENGINEERED_FEATURES).select(
        "*", *named_columns(**definitions)
    )


def feature_table(records: DataFrame, label_blanks: bool = True) -> DataFrame:
    """The 64-column feature table of snapshot records, valid or not."""
    return add_features(standardize(records, label_blanks))


def find_invalid_features(features: DataFrame) -> DataFrame:
    """One row per customer and engineered feature that is missing or out of range."""
    problems = {}
    for feature in ENGINEERED_FEATURES:
        cases = [(f"{feature} IS NULL", "missing")]
        if feature in VALID_RANGES:
            cases.append((f"NOT ({feature} {VALID_RANGES[feature]})", "out_of_range"))
        problems[feature] = case_when(cases)
    return (
        features.select("customer_id", *named_columns(**problems))
        .unpivot("customer_id", list(problems), "feature", "problem")
        .filter("problem IS NOT NULL")
    )
