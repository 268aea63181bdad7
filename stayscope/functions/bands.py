"""Binning of numeric columns into fixed, labelled bands."""

from dataclasses import dataclass

from stayscope.functions.sql import case_when, literal, sql_literals


@dataclass(frozen=True)
class Bands:
    """Bins ``column`` into ``len(cuts) + 1`` labelled bands using the ascending edges in ``cuts``.

    A value equal to an edge falls in the lower band if ``upper_inclusive``, else in the upper band.
    Nulls and values below ``minimum`` get a null label.
    """

    column: str
    cuts: tuple[float, ...]
    labels: tuple[str, ...]
    upper_inclusive: bool = True
    minimum: float | None = None

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.cuts) + 1 or list(self.cuts) != sorted(
            set(self.cuts)
        ):
            raise ValueError("bands need ascending cuts and one more label than cuts")

    def label(self) -> str:
        """Return a SQL expression for the band label."""
        operator = "<=" if self.upper_inclusive else "<"
        conditions = [f"{self.column} {operator} {literal(edge)}" for edge in self.cuts]
        cases = list(zip([*conditions, f"{self.column} IS NOT NULL"], self.labels))
        if self.minimum is not None:
            cases.insert(0, (f"{self.column} < {literal(self.minimum)}", None))
        return case_when(cases)

    def order(self, label_column: str) -> str:
        """Return SQL for a label's 1-based sort key; as strings, '13-24' sorts before '7-12'."""
        return (
            f"int(array_position(array({sql_literals(self.labels)}), {label_column}))"
        )
