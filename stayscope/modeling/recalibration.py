"""A model wrapper that recalibrates probabilities with a linear transform of the log-odds."""

from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stayscope.functions.sql import literal, sigmoid
from stayscope.operators.calibration import clip_probability_sql
from stayscope.operators.reshape import create_constant_table
from stayscope.storage import staged

_CALIBRATION_SCHEMA = "intercept double, slope double"


class SavedModel(Protocol):
    def score(self, df: DataFrame) -> DataFrame: ...

    def save(self, spark: SparkSession, path: str) -> None: ...


@dataclass(frozen=True)
class RecalibratedModel:
    """A model whose log-odds are ``intercept`` plus ``slope`` times those of the ``base`` model."""

    name: ClassVar[str] = "recalibrated"
    base: SavedModel
    intercept: float = 0.0
    slope: float = 1.0

    def corrected(self, probability: str) -> str:
        """Return a SQL expression that recalibrates a probability from the base model."""
        log_odds = f"ln({clip_probability_sql(probability)} / (1 - {clip_probability_sql(probability)}))"
        return sigmoid(
            f"{literal(self.intercept)} + {literal(self.slope)} * {log_odds}"
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the recalibrated ``probability`` column."""
        scored = self.base.score(df).drop("log_odds")
        return scored.withColumn("probability", expr(self.corrected("probability")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the coefficients with a copy of the base model, so the output is self-contained."""
        coefficients = create_constant_table(
            spark, [(self.intercept, self.slope)], _CALIBRATION_SCHEMA
        )
        with staged(spark, path) as staging_path:
            self.base.save(spark, f"{staging_path}/base")
            coefficients.write.parquet(f"{staging_path}/line")
