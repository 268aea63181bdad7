"""The customer snapshot schema and its column groups."""

# The 50 snapshot fields as (source file header, column name, data type).
SNAPSHOT_FIELDS = (
    ("CustomerID", "customer_id", "string"),
    ("Gender", "gender", "string"),
    ("Age", "age", "bigint"),
    ("Under30", "under_30", "string"),
    ("SeniorCitizen", "senior_citizen", "string"),
    ("Married", "married", "string"),
    ("Dependents", "dependents", "string"),
    ("NumberofDependents", "number_of_dependents", "bigint"),
    ("Country", "country", "string"),
    ("State", "state", "string"),
    ("City", "city", "string"),
    ("ZipCode", "zip_code", "bigint"),
    ("Latitude", "latitude", "double"),
    ("Longitude", "longitude", "double"),
    ("Population", "population", "bigint"),
    ("Quarter", "quarter", "string"),
    ("ReferredaFriend", "referred_a_friend", "string"),
    ("Number_of_Referrals", "number_of_referrals", "bigint"),
    ("TenureinMonths", "tenure_in_months", "bigint"),
    ("Offer", "offer", "string"),
    ("PhoneService", "phone_service", "string"),
    ("AvgMonthlyLongDistanceCharges", "avg_monthly_long_distance_charges", "double"),
    ("MultipleLines", "multiple_lines", "string"),
    ("InternetService", "internet_service", "string"),
    ("InternetType", "internet_type", "string"),
    ("AvgMonthlyGBDownload", "avg_monthly_gb_download", "bigint"),
    ("OnlineSecurity", "online_security", "string"),
    ("OnlineBackup", "online_backup", "string"),
    ("DeviceProtectionPlan", "device_protection_plan", "string"),
    ("PremiumTechSupport", "premium_tech_support", "string"),
    ("StreamingTV", "streaming_tv", "string"),
    ("StreamingMovies", "streaming_movies", "string"),
    ("StreamingMusic", "streaming_music", "string"),
    ("UnlimitedData", "unlimited_data", "string"),
    ("Contract", "contract", "string"),
    ("PaperlessBilling", "paperless_billing", "string"),
    ("PaymentMethod", "payment_method", "string"),
    ("MonthlyCharge", "monthly_charge", "double"),
    ("TotalCharges", "total_charges", "double"),
    ("TotalRefunds", "total_refunds", "double"),
    ("TotalExtraDataCharges", "total_extra_data_charges", "double"),
    ("TotalLongDistanceCharges", "total_long_distance_charges", "double"),
    ("TotalRevenue", "total_revenue", "double"),
    ("SatisfactionScore", "satisfaction_score", "bigint"),
    ("CustomerStatus", "customer_status", "string"),
    ("ChurnLabel", "churn_label", "string"),
    ("ChurnScore", "churn_score", "bigint"),
    ("CLTV", "cltv", "bigint"),
    ("ChurnCategory", "churn_category", "string"),
    ("ChurnReason", "churn_reason", "string"),
)

HEADER_NAMES = tuple(header for header, _, _ in SNAPSHOT_FIELDS)
SNAPSHOT_TYPES = {column: data_type for _, column, data_type in SNAPSHOT_FIELDS}
SNAPSHOT_COLUMNS = tuple(SNAPSHOT_TYPES)

# Columns that may only hold 'Yes' or 'No'.
YES_NO_COLUMNS = (
    "under_30",
    "senior_citizen",
    "married",
    "dependents",
    "referred_a_friend",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection_plan",
    "premium_tech_support",
    "streaming_tv",
    "streaming_movies",
    "streaming_music",
    "unlimited_data",
    "paperless_billing",
    "churn_label",
)

# Fill values for columns where null means "not applicable" rather than missing data.
BLANK_LABELS = {
    "offer": "No Offer",
    "internet_type": "No Internet",
    "churn_category": "Not Applicable",
    "churn_reason": "Not Applicable",
}

GEOGRAPHY_COLUMNS = ("city", "zip_code", "latitude", "longitude", "population")

# Numeric customer attributes, excluding geography columns.
MEASURES = tuple(
    column
    for column, data_type in SNAPSHOT_TYPES.items()
    if data_type != "string" and column not in GEOGRAPHY_COLUMNS
)

# Model inputs: features known before a customer churns, excluding demographics and geography.
NUMERIC_PREDICTORS = (
    "number_of_dependents",
    "number_of_referrals",
    "tenure_in_months",
    "avg_monthly_long_distance_charges",
    "avg_monthly_gb_download",
    "monthly_charge",
    "total_refunds",
    "total_extra_data_charges",
)
CATEGORICAL_PREDICTORS = (
    "married",
    "offer",
    "phone_service",
    "multiple_lines",
    "internet_type",
    "online_security",
    "online_backup",
    "device_protection_plan",
    "premium_tech_support",
    "streaming_tv",
    "streaming_movies",
    "streaming_music",
    "unlimited_data",
    "contract",
    "paperless_billing",
    "payment_method",
)
PREDICTORS = NUMERIC_PREDICTORS + CATEGORICAL_PREDICTORS


def _build_schema_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{column} {SNAPSHOT_TYPES[column]}" for column in columns)


SNAPSHOT_SCHEMA = _build_schema_ddl(SNAPSHOT_COLUMNS)

# Feed timestamps are UTC stored as timestamp_ntz, so the session time zone never shifts them.
UPDATE_SCHEMA = f"update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, {SNAPSHOT_SCHEMA}"
REQUEST_SCHEMA = (
    "request_id bigint, submitted_at timestamp_ntz, received_at timestamp_ntz, "
    f"customer_id string, {_build_schema_ddl(PREDICTORS)}"
)

# Sort keys for selecting the latest record: event time, with ties broken by the higher ID.
UPDATE_ORDER = ("changed_at", "update_id")
REQUEST_ORDER = ("submitted_at", "request_id")
