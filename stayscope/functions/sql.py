"""Helpers for writing column logic as Spark SQL expressions.

Business rules are kept as SQL text: analysts can read and extend them, and they can be declared as
constants before any Spark session exists.
"""

import json
import math
import re
import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

Scalar = str | int | float | bool | None

# Up to this many labels, a CASE expression is faster than a hash lookup.
MAX_INLINE_LABELS = 8


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal, escaping strings and preserving double precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # The dollar sign is escaped because Spark substitutes ${...} before parsing.
        escaped = re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value)
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def sql_literals(values: Iterable[Scalar]) -> str:
    """Return comma-separated literals for ``IN (...)``, ``array(...)`` and ``struct(...)``."""
    return ", ".join(map(literal, values))


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name=SQL`` pairs to aliased columns. Expressions may reference earlier aliases."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def record(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to SQL expressions."""
    return (
        f"struct({', '.join(f'{value} AS `{name}`' for name, value in fields.items())})"
    )


def case_when(cases: Iterable[tuple[str, Scalar]], otherwise: Scalar = None) -> str:
    """Build a CASE expression that returns the value for the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases
    )
    return (
        f"CASE {branches} ELSE {literal(otherwise)} END"
        if branches
        else literal(otherwise)
    )


def translate(
    column: str, mapping: Mapping[Scalar, Scalar], otherwise: Scalar = None
) -> str:
    """Build a CASE expression that maps a column's values using a small, static mapping."""
    cases = ((f"{column} = {literal(key)}", value) for key, value in mapping.items())
    return case_when(cases, otherwise)


def lookup_by_label(
    column: str, mapping: Mapping[str, float], otherwise: float, if_null: float
) -> str:
    """Build an expression that maps a column's labels to numbers in constant time per row.

    Large mappings are encoded as a hash table in two constant arrays, which Spark parses once per
    query.
    """
    if len(mapping) <= MAX_INLINE_LABELS:
        cases = [
            (f"{column} = {literal(label)}", value) for label, value in mapping.items()
        ]
        return case_when([(f"{column} IS NULL", if_null), *cases], otherwise)
    buckets = [[] for _ in range(len(mapping) // 2)]
    for label in mapping:
        buckets[zlib.crc32(label.encode()) % len(buckets)].append(label)
    bucket_values = [
        [otherwise, *(mapping[label] for label in bucket)] for bucket in buckets
    ]
    labels, values = (
        f"from_json({literal(json.dumps(table))}, 'array<array<{element_type}>>')"
        f"[int(crc32({column}) % {len(buckets)})]"
        for table, element_type in ((buckets, "string"), (bucket_values, "double"))
    )
    return f"coalesce({values}[int(array_position({labels}, {column}))], {literal(if_null)})"


def holds(condition: str) -> str:
    """Wrap a condition in ``IS TRUE`` so that null evaluates to false."""
    return f"(({condition}) IS TRUE)"


def any_true(conditions: Iterable[str]) -> str:
    """Combine conditions with OR, treating null as false."""
    return holds(" OR ".join(f"({condition})" for condition in conditions))


def count_true(conditions: Iterable[str]) -> str:
    """Build an expression that counts the true conditions in each row."""
    return f"({' + '.join(f'if({condition}, 1, 0)' for condition in conditions)})"


def total(amount: str, where: str | None = None) -> str:
    """Build an optionally filtered sum that returns 0 instead of null for empty input."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({amount}){filter_clause}, 0)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Build a division that returns 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def sigmoid(log_odds: str) -> str:
    """Build an expression that converts log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"
