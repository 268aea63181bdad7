"""Exact, parallel greedy selection of ranked candidates under budget and capacity limits.

The policy is defined sequentially: iterate in rank order, skip candidates that exceed the remaining
budget, and stop at capacity. The remaining budget only decreases, so a cost that is unaffordable
once stays unaffordable. The result is therefore determined by a few cutoffs: the candidates at
which the maximum affordable cost drops, and the one that fills the capacity.

Each pass finds every plan's next cutoff from the totals of ranked blocks, and scans individual
candidates only in the block containing that cutoff. A pass rules out at least one distinct cost,
and costs come from a small catalogue, so few passes are needed. Once the cutoffs are known, each
candidate's outcome is a row-level expression that needs no ranking.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, row_number

from stayscope.functions.sql import case_when, sql_literals, named_columns
from stayscope.operators.ordering import BLOCK, ordered_blocks

# Costs are summed as integer millionths of a dollar, so summation order cannot change a decision.
UNITS_PER_DOLLAR = 1_000_000
_COST = f"bigint(rint(expected_cost * {UNITS_PER_DOLLAR}))"
BUDGET_SLACK = Fraction(1, 10**9)

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _max_spendable_units(budget: float) -> int:
    """Convert the budget plus slack to whole cost units, rounding down. Exact at any magnitude."""
    return math.floor((Fraction(budget) + BUDGET_SLACK) * UNITS_PER_DOLLAR)


@dataclass
class _PlanCursor:
    """One plan's progress through the ranking. Positions are SQL structs of the sort keys."""

    position: str
    budget: int
    seats: int
    cheapest: int = 0
    block: int | None = 0
    ceilings: list[tuple[str, int]] = field(default_factory=list)
    last_seat: str | None = None

    def is_open(self) -> bool:
        return (
            self.block is not None and self.seats > 0 and self.budget >= self.cheapest
        )

    def undecided(self) -> str:
        """Return a SQL predicate matching the candidates that could still be selected."""
        if not self.ceilings:
            return "true"
        cutoff, max_cost = self.ceilings[-1]
        return f"_cost <= {max_cost} AND {self.position} > {cutoff}"

    def take_whole_blocks(self, blocks: Sequence[Row]) -> None:
        """Select whole blocks, stopping at the first that exceeds the budget or fills capacity."""
        self.cheapest = min((block.cheapest for block in blocks), default=0)
        self.block = None
        for block in blocks:
            if block.cost > self.budget or block.candidates >= self.seats:
                self.block = block[BLOCK]
                return
            self.budget -= block.cost
            self.seats -= block.candidates

    def turn_at(self, candidate: Row) -> None:
        """Select the block up to ``candidate``, which exceeds the budget or fills capacity."""
        cutoff = f"struct({sql_literals(candidate.position)})"
        if candidate.spent > self.budget:
            self.budget -= candidate.spent - candidate.cost
            self.seats -= candidate.seated - 1
            self.ceilings.append((cutoff, self.budget))
        else:
            self.seats, self.last_seat = 0, cutoff

    def outcome(self) -> str:
        rejection_rules = [("economically_eligible IS NOT TRUE", "non_positive")]
        if self.seats == 0:
            over_capacity = (
                f"{self.position} > {self.last_seat}" if self.last_seat else "true"
            )
            rejection_rules.append((over_capacity, "capacity"))
        for cutoff, max_cost in self.ceilings:
            over_budget = f"{_COST} > {max_cost} AND {self.position} >= {cutoff}"
            rejection_rules.append((over_budget, "budget"))
        return case_when(rejection_rules, "selected")


def _case_by_plan_sql(expressions: Mapping[int, object]) -> str:
    return f"CASE plan {' '.join(f'WHEN {p} THEN {e}' for p, e in expressions.items())} END"


def _collect_block_totals(undecided: DataFrame) -> dict[int, list[Row]]:
    """Collect each plan's block totals in rank order, roughly one row per shuffle partition."""
    totals = undecided.groupBy("plan", BLOCK).agg(
        *named_columns(candidates="count(*)", cost="sum(_cost)", cheapest="min(_cost)")
    )
    blocks = defaultdict(list)
    for block in sorted(totals.collect()):
        blocks[block.plan].append(block)
    return blocks


def _find_cutoff_candidates(
    undecided: DataFrame, order_by: Sequence[str], cursors: Mapping[int, _PlanCursor]
) -> list[Row]:
    """Find the first candidate in each plan's block that exceeds the budget or fills capacity."""
    window = Window.partitionBy("plan").orderBy(*order_by)
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cutoff_conditions = {
        plan: f"spent > {min(cursor.budget, sys.maxsize)} OR seated = {min(cursor.seats, sys.maxsize)}"
        for plan, cursor in cursors.items()
    }
    first_candidate = f"min(struct(seated, spent, _cost AS cost, struct({', '.join(order_by)}) AS position))"
    return (
        undecided.filter(
            _case_by_plan_sql(
                {p: f"{BLOCK} = {cursor.block}" for p, cursor in cursors.items()}
            )
        )
        .withColumns(
            {
                "seated": count("*").over(cumulative),
                "spent": F.sum("_cost").over(cumulative),
            }
        )
        .filter(_case_by_plan_sql(cutoff_conditions))
        .groupBy("plan")
        .agg(*named_columns(candidate=first_candidate))
        .collect()
    )


def select_within_limits(
    candidates: DataFrame,
    order_by: Sequence[str],
    limits: Mapping[int, tuple[float, int]],
) -> DataFrame:
    """Add each candidate's ``outcome``: 'selected', 'non_positive', 'capacity' or 'budget'.

    ``candidates`` has ``plan``, ``expected_cost``, ``economically_eligible`` and the non-null
    ``order_by`` columns, which rank a plan's rows in ascending order without ties. ``limits`` maps
    each plan to its budget in dollars and its capacity. Plans are evaluated independently.
    """
    cursors = {
        plan: _PlanCursor(
            f"struct({', '.join(order_by)})", _max_spendable_units(budget), capacity
        )
        for plan, (budget, capacity) in limits.items()
    }
    eligible = candidates.filter("economically_eligible").select(
        "plan", *order_by, *named_columns(_cost=_COST)
    )

    # Among candidates of equal cost, only the top `capacity` can be selected, and they alone
    # determine the cutoffs. Pruning the rest avoids sorting them, but the window has few partition
    # keys, so it is used only when Spark can push the limit into each task before the shuffle.
    max_capacity = max(cursor.seats for cursor in cursors.values())
    if max_capacity <= int(candidates.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rank = row_number().over(Window.partitionBy("plan", "_cost").orderBy(*order_by))
        eligible = (
            eligible.withColumn("_place", rank)
            .filter(f"_place <= {max_capacity}")
            .drop("_place")
        )
    eligible = ordered_blocks(eligible, ["plan", *order_by])

    while active := {
        plan: cursor for plan, cursor in cursors.items() if cursor.is_open()
    }:
        undecided = eligible.filter(
            _case_by_plan_sql({p: cursor.undecided() for p, cursor in active.items()})
        )
        blocks = _collect_block_totals(undecided)
        for plan, cursor in active.items():
            cursor.take_whole_blocks(blocks[plan])
        if at_cutoff := {
            plan: cursor for plan, cursor in active.items() if cursor.block is not None
        }:
            for plan, candidate in _find_cutoff_candidates(
                undecided, order_by, at_cutoff
            ):
                cursors[plan].turn_at(candidate)

    outcomes = {plan: cursor.outcome() for plan, cursor in cursors.items()}
    return candidates.withColumn("outcome", expr(_case_by_plan_sql(outcomes)))
