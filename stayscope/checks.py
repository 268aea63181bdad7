"""Checks that stop a job before it publishes something wrong."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


class DataCheckError(ValueError):
    """An input or a result breaks a rule that the job depends on."""


def require_columns(rows: DataFrame, columns: Iterable[str], purpose: str) -> None:
    """Fail, without running a job, if ``rows`` lacks any of ``columns``."""
    missing = sorted(set(columns) - set(rows.columns))
    if missing:
        raise DataCheckError(
            f"{purpose} needs the missing columns {', '.join(missing)}"
        )


def expect(rows: DataFrame, subject: str, expectations: Mapping[str, str]) -> None:
    """Evaluate named boolean SQL aggregates in one job and fail naming all that are false.

    An aggregate that is null, such as ``every(...)`` over no rows, counts as met.
    """
    results = rows.selectExpr(*expectations.values()).first()
    unmet = [name for name, met in zip(expectations, results) if met is False]
    if unmet:
        raise DataCheckError(f"{subject} failed these checks: {'; '.join(unmet)}")


def require_unique_customers(
    rows: DataFrame, subject: str, size: int | None = None
) -> None:
    """Fail unless customer ids are present and unique and, if given, ``size`` in number."""
    expectations = {
        "ids are present": "every(customer_id IS NOT NULL)",
        "ids are unique": "every(`count` = 1)",
    }
    if size is not None:
        expectations[f"there are {size} customers"] = f"count(*) = {size}"
    expect(rows.groupBy("customer_id").count(), subject, expectations)


def require_no_customer_ids(tables: Mapping[str, DataFrame]) -> None:
    """Fail if a table meant for a wide audience carries customer ids."""
    exposed = [name for name, table in tables.items() if "customer_id" in table.columns]
    if exposed:
        raise DataCheckError(
            f"customer ids must not be published in {', '.join(exposed)}"
        )
