"""Deduplicate, validate and standardize raw records into the clean customer table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscope.checks import require_columns
from stayscope.functions.sql import literal, named_columns
from stayscope.operators.joins import join_lookup
from stayscope.operators.rules import failure_reasons
from stayscope.schema import BLANK_LABELS, SNAPSHOT_COLUMNS
from stayscope.storage import materialize

ZIP_CODE_WIDTH = 5


def flag_conflicting_ids(records: DataFrame, counted: str = "true") -> DataFrame:
    """Append a conflict to ``reasons`` for IDs with multiple rows matching the ``counted`` filter.

    ``records`` should be materialized. When an ID has conflicting records, the correct one cannot
    be determined, so all of them are flagged.
    """
    conflicts = materialize(
        records.filter(f"customer_id IS NOT NULL AND {counted}")
        .groupBy("customer_id")
        .agg(*named_columns(versions="count(*)"))
        .filter("versions > 1")
    )
    reasons_sql = (
        "if(versions > 1, array_append(reasons, 'conflicting_versions'), reasons)"
    )
    return join_lookup(
        records, conflicts, ["customer_id"], weight="versions"
    ).selectExpr(*records.drop("reasons").columns, f"{reasons_sql} AS reasons")


def deduplicate_and_validate(
    records: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate identical records and add their quarantine ``reasons``, if any.

    Records are compared on the snapshot columns and ``extra_keys``. ``copies`` counts the
    occurrences of each record.
    """
    deduped = records.groupBy(*SNAPSHOT_COLUMNS, *extra_keys).agg(
        *named_columns(copies="count(*)")
    )
    return flag_conflicting_ids(
        materialize(deduped.withColumn("reasons", failure_reasons()))
    )


def standardize(records: DataFrame, fill_nulls: bool = True) -> DataFrame:
    """Return the 52 clean columns, with ZIP codes as zero-padded strings and outcome flags added.

    ``fill_nulls`` replaces nulls that mean "none" with labels. No record is dropped, and whitespace
    and case are preserved. A label other than 'Yes' or 'No' counts as neither churned nor active.
    """
    require_columns(records, SNAPSHOT_COLUMNS, "cleaning")
    columns = {column: column for column in SNAPSHOT_COLUMNS}
    if fill_nulls:
        columns |= {
            c: f"coalesce({c}, {literal(label)})" for c, label in BLANK_LABELS.items()
        }
    zip_code = "string(zip_code)"
    columns["zip_code"] = (
        f"lpad({zip_code}, greatest(length({zip_code}), {ZIP_CODE_WIDTH}), '0')"
    )
    columns["churn_flag"] = "if(churn_label = 'Yes', 1, 0)"
    columns["active_flag"] = "if(churn_label = 'No', 1, 0)"
    return records.selectExpr(*(f"{expr} AS {name}" for name, expr in columns.items()))
