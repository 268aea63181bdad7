"""Synthetic customers, files and event streams for tests, with deliberate data quality issues."""

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stayscope import schema
from stayscope.modeling.encoding import TERM_SCHEMA
from stayscope.operators.economics import BASE_ASSUMPTIONS
from stayscope.operators.features import feature_table

START = datetime(2024, 10, 1)

SCHEMAS = {
    "subscribers": schema.SNAPSHOT_SCHEMA,
    "snapshot_lines": "file_name string, line_no bigint, line string",
    "subscriber_updates": schema.UPDATE_SCHEMA,
    "score_requests": schema.REQUEST_SCHEMA,
    "risk_scores": (
        "customer_id string, scored_at timestamp_ntz, predicted_churn_probability double"
    ),
    "split_members": "customer_id string, split string",
    "model_terms": f"{TERM_SCHEMA}, coefficient double",
    "decision_policies": (
        "policy_id bigint, objective string, budget_per_candidate double, capacity_percent bigint, "
        + ", ".join(f"{name} double" for name in BASE_ASSUMPTIONS.settings())
    ),
    "saved_filters": "filter_id bigint, field string, choices array<string>",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_CATEGORY_VALUES = {
    "offer": [None, "Starter Deal", "It's $5 off \\ ${month}"],
    "internet_type": ["DSL", "Cable", "Fiber Optic"],
    "contract": ["Month-to-Month", "One Year", "Two Year"],
    "payment_method": ["Bank Withdrawal", "Credit Card", "Mailed Check"],
}


def customer(customer_id: str | None = "c", **changes: object) -> dict:
    """Build a valid customer record, then apply the field overrides in ``changes``."""
    record = dict.fromkeys(schema.SNAPSHOT_COLUMNS) | dict.fromkeys(
        schema.YES_NO_COLUMNS, "No"
    )
    record |= dict.fromkeys(schema.MEASURES, 0)
    record |= {
        "customer_id": customer_id,
        "gender": "Female",
        "age": 40,
        "country": "Velandry",
        "state": "Torrand Coast",
        "city": "Aston",
        "zip_code": 357,
        "latitude": 26.5,
        "longitude": -140.25,
        "population": 5000,
        "quarter": "Q3",
        "tenure_in_months": 20,
        "phone_service": "Yes",
        "internet_service": "Yes",
        "internet_type": "DSL",
        "contract": "One Year",
        "payment_method": "Credit Card",
        "monthly_charge": 50.0,
        "total_charges": 1000.0,
        "total_revenue": 1000.0,
        "customer_status": "Stayed",
        "cltv": 4000,
    }
    return record | changes


CHURNED_FIELDS = {
    "churn_label": "Yes",
    "customer_status": "Churned",
    "churn_category": "Cost",
    "churn_reason": 'Said "too dear", twice',
}


def generate_customers(size: int, seed: int = 1, faults: float = 0.0) -> list[dict]:
    """Generate customers whose churn depends on contract, tenure and monthly charge.

    A third of them live in one city and have identical predictors. Each field except the ID and
    quarter is set to null or corrupted with probability ``faults``.
    """
    rng = random.Random(seed)
    records = []
    for i in range(size):
        age = rng.randint(19, 80)
        total_charges = round(rng.uniform(50, 5000), 2)
        record = customer(
            f"{i * 7919 % 100_000:05d}-T",
            gender=rng.choice(["Female", "Male"]),
            age=age,
            under_30="Yes" if age < 30 else "No",
            senior_citizen="Yes" if age >= 65 else "No",
            city="Port Velmora",
            zip_code=rng.choice([357, 90210, 123456789]),
            contract="Month-to-Month",
            tenure_in_months=4,
            monthly_charge=95.0,
            total_charges=total_charges,
            total_revenue=total_charges,
            cltv=rng.randint(2000, 6500),
        )
        if i % 3:
            for column in schema.CATEGORICAL_PREDICTORS:
                record[column] = rng.choice(_CATEGORY_VALUES.get(column, ["Yes", "No"]))
            record["city"] = rng.choice(["Aston", "aston", "Zébar, Upper", "Ørby"])
            record["tenure_in_months"] = rng.randint(0, 80)
            record["monthly_charge"] = rng.randint(400, 2400) / 20
            record["avg_monthly_gb_download"] = rng.randint(0, 90)
        log_odds = (
            1.5 * (record["contract"] == "Month-to-Month")
            - record["tenure_in_months"] / 25
            + record["monthly_charge"] / 50
            - 2.5
        )
        if rng.random() < 1 / (1 + math.exp(-log_odds)):
            record |= CHURNED_FIELDS
        for column, data_type in list(schema.SNAPSHOT_TYPES.items())[1:]:
            if rng.random() < faults and column != "quarter":
                bad_values = ["yes", "", schema.BLANK_LABELS.get(column, "Yes ")]
                record[column] = rng.choice(
                    [None, *(bad_values if data_type == "string" else [-1])]
                )
        records.append(record)
    return records


def to_csv_lines(
    records: Iterable[Mapping], columns: Sequence[str] = schema.SNAPSHOT_COLUMNS
) -> list[str]:
    """Return a CSV header and one line per record, with the columns in the given order."""
    headers = dict(zip(schema.SNAPSHOT_COLUMNS, schema.HEADER_NAMES))
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [row[column] for column in columns] for row in (headers, *records)
    )
    return buffer.getvalue().splitlines()


def write_files(folder: Path, files: Mapping[str, Sequence[str]]) -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def update(update_id: int, record: Mapping, hour: int = 0) -> dict:
    event_ts = START + timedelta(hours=hour)
    return {
        "update_id": update_id,
        "changed_at": event_ts,
        "received_at": event_ts,
        **record,
    }


def request(request_id: int, record: Mapping, hour: int = 0) -> dict:
    event_ts = START + timedelta(hours=hour)
    return {
        "request_id": request_id,
        "submitted_at": event_ts,
        "received_at": event_ts,
        **record,
    }


def model_terms() -> list[tuple]:
    """Return saved model terms that also centre, scale and fractionally impute indicators."""
    rng = random.Random(2)
    fixed_weights = {"tenure_in_months": -0.9, "monthly_charge": 0.5}
    terms = [("intercept", "intercept", "", "", 1, 0, 1, -1.2)]
    for feature in schema.NUMERIC_PREDICTORS:
        weight = fixed_weights.get(feature, rng.gauss(0, 0.1))
        terms.append((feature, "numeric", feature, "", 3, 30, 25, weight))
    for feature in schema.CATEGORICAL_PREDICTORS:
        for level in _CATEGORY_VALUES.get(feature, ["Yes"]):
            level = level or schema.BLANK_LABELS[feature]
            encoding_params = rng.choice([(0, 0, 1), (1, 0, 1), (0.25, 0.5, 2)])
            weight = rng.gauss(0, 0.2)
            terms.append(
                (
                    f"{feature}_{level}",
                    "level",
                    feature,
                    level,
                    *encoding_params,
                    weight,
                )
            )
    return terms


def _make_edge_case_files(records: list[dict]) -> dict[str, list[str]]:
    conflicting = [record | {"customer_id": "demo"} for record in records[::3]]
    header, valid_line = to_csv_lines([customer()])
    return {
        "large.csv": [
            *to_csv_lines(records + conflicting),
            "",
            valid_line[:40],
            f"{valid_line},more",
        ],
        "reversed.csv": to_csv_lines(
            [*records[:40], customer(None)], schema.SNAPSHOT_COLUMNS[::-1]
        ),
        "words.csv": [
            header,
            valid_line.replace("4000", "many"),
            valid_line.replace("Aston", 'As"ton'),
        ],
        "renamed.csv": [header.replace("CLTV", "cltv"), valid_line],
        "header_only.csv": [header],
    }


def make_edge_case_tables(size: int = 600) -> dict[str, list]:
    rng = random.Random(3)
    records = generate_customers(size, faults=0.02)
    ids = [record["customer_id"] for record in records]
    skewed_ids = (
        ids[20:] + ids[::4] + [ids[30]] * (size // 2) + [None, None, "stranger"]
    )

    def sample_probability() -> float | None:
        return rng.choice(
            [0.0, 0.0, 0.29, 0.32, 0.5, 0.5, 1.0, 55.0, None, rng.random()]
        )

    updates = [
        update(
            update_id,
            rng.choice(records) | {"customer_id": customer_id},
            rng.randint(0, 5),
        )
        for update_id, customer_id in enumerate(skewed_ids[size // 2 :])
    ]
    requests = [request(i, record, i) for i, record in enumerate(records[:200])]
    requests.append(request(999, {}))
    policies = [
        ("net_benefit", 3.3, 60, {}),
        ("saves_per_dollar", 2.17, 90, {"offer_cost_multiplier": 1.13}),
        (
            "saves_per_dollar",
            0,
            30,
            {"offer_cost_multiplier": 0, "contact_cost_per_target": 0},
        ),
        ("churn_risk", 99, 1000, {}),
        ("churn_risk", 5, 0, {}),
        ("churn_risk", 5, 50, {"reach_rate": 80, "acceptance_rate": None}),
        ("profit", -1, 50, {"retention_horizon_months": 0}),
    ]
    return {
        "subscribers": records,
        "snapshot_lines": [
            (name, line_no, line)
            for name, lines in _make_edge_case_files(records).items()
            for line_no, line in enumerate(lines, start=1)
        ]
        + [("headless.csv", 2, "a,b")],
        "subscriber_updates": updates + updates[::9],
        "score_requests": requests + requests[:1] * 100,
        "risk_scores": [
            (
                customer_id,
                START + timedelta(days=rng.randint(0, 1)),
                sample_probability(),
            )
            for customer_id in skewed_ids
        ],
        "split_members": [
            (customer_id, rng.choice(["train", "train", "train", "test", "Test", None]))
            for customer_id in skewed_ids
        ],
        "model_terms": model_terms(),
        "decision_policies": [
            (
                policy_id,
                *policy_fields,
                *(BASE_ASSUMPTIONS.settings() | overrides).values(),
            )
            for policy_id, (*policy_fields, overrides) in enumerate(policies)
        ],
        "saved_filters": [
            (1, "contract", []),
            (1, "gender", None),
            (2, "contract", ["One Year", "Two Year", "Two Year", None]),
            (2, "contract", ["Two Year", "Month-to-Month", None]),
            (2, "internet_type", ["DSL", "No Internet"]),
            (3, "gender", ["Male"]),
            (3, "gender", ["Female"]),
            (4, "gender", ["Male"]),
            (4, "region", ["West"]),
            (5, "premium_tech_support", [""]),
            (6, "age_group", [None]),
        ],
    }


def make_event_stream_tables() -> dict[str, list]:
    """Generate five months of updates and requests in arrival order, with no December event times.

    One customer accounts for about a third of each stream. Timestamps fall on a coarse grid, or a
    microsecond off it, to cover ties and boundaries. Some events are days late or duplicated.
    """
    rng = random.Random(5)
    tick = timedelta(microseconds=1)
    records = generate_customers(60, faults=0.03)
    charges = [1.005, -2.675, 0.004, 9_999_999_999_999.99, 1e13, -1e300, None]
    for record, charge in zip(records, charges):
        record |= {"monthly_charge": charge, "churn_label": "No"}
    ids = [record["customer_id"] for record in records[:12]]
    skewed_ids = [*ids, *[ids[9]] * 7, "new", "", None]

    def make_event(time_column: str) -> dict:
        day = rng.choice([0, 1, 2, 8, 29, 30, 31, 32, 59, 92, 93, 122, 123])
        ts = (
            START
            + timedelta(day, minutes=30 * rng.randrange(5))
            + rng.choice([0, 0, 1]) * tick
        )
        delay = (
            timedelta(hours=rng.choice([0, 0, 0, 1, 24, 200]))
            + rng.choice([0, 0, 1]) * tick
        )
        fields = {
            time_column: ts,
            "received_at": ts + delay,
            "customer_id": rng.choice(skewed_ids),
        }
        return rng.choice(records) | fields

    def make_stream(id_column: str, time_column: str) -> list[dict]:
        rows = [
            {id_column: event_id, **make_event(time_column)} for event_id in range(500)
        ]
        return sorted(
            rows + rows[::9], key=lambda row: (row["received_at"], row[id_column])
        )

    return {
        "subscribers": records,
        "subscriber_updates": make_stream("update_id", "changed_at"),
        "score_requests": make_stream("request_id", "submitted_at"),
        "model_terms": model_terms(),
    }


def to_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with the named schema from mappings or tuples in column order."""
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    pa_schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(pa_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa_schema)


def write_tables(folder: Path, tables: Mapping[str, Iterable]) -> str:
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(name, rows), SCHEMAS[name])


def features(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return feature_table(table(spark, "subscribers", records))
