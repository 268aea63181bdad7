"""The findings register: key findings with their supporting evidence and caveats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscope.functions.sql import literal, named_columns
from stayscope.operators.reshape import union_tables

FINDING_CAVEATS = {
    "overall": "One snapshot shows the level of churn, not where it is heading.",
    "comparison": "The groups differ in other ways too, so this does not show what causes churn.",
    "measure": "A gap between groups neither explains churn nor describes any one customer.",
}

# Per kind: the format string, its leading label columns, and a scale for the estimate and bounds.
_EVIDENCE_TEMPLATES = {
    "overall": ("%.1f%% of customers churned (interval %.1f%% to %.1f%%).", (), 100),
    "comparison": (
        "Churn where %s, minus churn where %s, is %+.1f points (interval %+.1f to %+.1f).",
        ("exposed_group", "reference_group"),
        100,
    ),
    "measure": (
        "The %s %s of the churned, minus that of the others, is %+.2f (interval %+.2f to %+.2f).",
        ("statistic", "feature"),
        1,
    ),
}


def _format_findings(
    results: DataFrame, kind: str, finding_id: str, numbers: Sequence[str], status: str
) -> DataFrame:
    estimate, lower, upper = numbers
    template, label_cols, scale = _EVIDENCE_TEMPLATES[kind]
    format_args = ", ".join(
        [*label_cols, *(f"{scale} * {column}" for column in numbers)]
    )
    evidence = f"format_string({literal(template)}, {format_args})"
    return results.select(
        *named_columns(
            kind=literal(kind),
            finding_id=finding_id,
            estimate=estimate,
            ci_lower=lower,
            ci_upper=upper,
            status=status,
            evidence=f"if({estimate} IS NULL, 'There are too few customers to tell.', {evidence})",
            interpretation_limit=literal(FINDING_CAVEATS[kind]),
        )
    )


def build_findings_register(
    rates: DataFrame, comparisons: DataFrame, measures: DataFrame
) -> DataFrame:
    """Format ``compute_rate_intervals``, ``compare_groups`` and ``bootstrap_intervals`` output as findings."""
    overall_findings = _format_findings(
        rates.filter("side = 'all'"),
        kind="overall",
        finding_id="comparison_id",
        numbers=("churn_rate", "ci_lower", "ci_upper"),
        status="'descriptive'",
    )
    comparison_findings = _format_findings(
        comparisons,
        kind="comparison",
        finding_id="comparison_id",
        numbers=("risk_difference", "difference_lower", "difference_upper"),
        status="if(validated_difference, 'validated', 'inconclusive')",
    )
    measure_findings = _format_findings(
        measures,
        kind="measure",
        finding_id="feature",
        numbers=("difference", "ci_lower", "ci_upper"),
        status="if(excludes_zero, 'validated', 'inconclusive')",
    )
    return union_tables([overall_findings, comparison_findings, measure_findings])
