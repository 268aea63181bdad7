"""A common interface for candidate models: fit by name, ``score``, ``save`` and load."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from stayscope.checks import require_columns
from stayscope.modeling.encoding import NO_FOLD, Encoding, fit_encodings
from stayscope.modeling.logistic import LogisticModel, fit_logistic
from stayscope.modeling.packed import PackedCustomers
from stayscope.modeling.recalibration import RecalibratedModel
from stayscope.modeling.trees import TREE_LEARNERS, TreeModel, build_tree_examples
from stayscope.schema import PREDICTORS
from stayscope.session import run_concurrently
from stayscope.storage import Location, materialize

ChurnModel = LogisticModel | TreeModel | RecalibratedModel

TRAINING_COLUMNS = ("customer_id", "churn_flag", *PREDICTORS)


@dataclass(frozen=True)
class BaselineModel:
    """Predicts the training churn rate for every customer, as a benchmark for other models."""

    name: ClassVar[str] = "baseline"
    churn_rate: float

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probability", lit(self.churn_rate))


def fit_baseline(training: DataFrame, _encoding: Encoding) -> BaselineModel:
    return BaselineModel(training.agg(avg("churn_flag")).first()[0])


# Ordered from the simplest model to the most complex.
LEARNERS = {"baseline": fit_baseline, "logistic": fit_logistic, **TREE_LEARNERS}


def prepare_fits(
    names: Sequence[str],
    training: DataFrame,
    encoding: Encoding,
    packed: PackedCustomers | None = None,
) -> dict[str, Callable[[], ChurnModel]]:
    """Return a fit callable for each named learner; tree learners share one binned dataset."""
    examples = (
        build_tree_examples(training, encoding)
        if TREE_LEARNERS.keys() & names
        else None
    )
    learners = LEARNERS | {LogisticModel.name: partial(fit_logistic, packed=packed)}
    return {
        name: partial(
            learners[name], examples if name in TREE_LEARNERS else training, encoding
        )
        for name in names
    }


def select_model_inputs(customers: DataFrame) -> DataFrame:
    """Select only the id, label and predictors, so no other column can leak into a model."""
    require_columns(customers, TRAINING_COLUMNS, "training")
    return customers.selectExpr(*TRAINING_COLUMNS)


def checkpoint_for_training(df: DataFrame) -> DataFrame:
    """Checkpoint rows in balanced partitions and a deterministic order.

    Learners scan the data repeatedly, and their sums should not depend on shuffle order.
    """
    return materialize(
        df.repartition("customer_id").sortWithinPartitions("customer_id")
    )


def fit_models(names: Sequence[str], customers: DataFrame) -> list[ChurnModel]:
    """Fit a shared encoding on ``customers``, then fit the named learners concurrently."""
    training = checkpoint_for_training(select_model_inputs(customers))
    fit_tasks = prepare_fits(names, training, fit_encodings(training)[NO_FOLD])
    return run_concurrently(customers.sparkSession, *fit_tasks.values())


def fit_model(
    name: str, customers: DataFrame, encoding: Encoding | None = None
) -> ChurnModel:
    """Fit the encoding and the named learner on ``customers``.

    If ``customers`` is already checkpointed, pass its ``encoding`` to train on it directly.
    """
    if encoding is None:
        return fit_models([name], customers)[0]
    return prepare_fits([name], customers, encoding)[name]()


def load_model(spark: SparkSession, path: str) -> ChurnModel:
    """Load a model from a directory written by ``save`` or a standalone table of logistic terms."""
    if Location(spark, f"{path}/line").exists():
        calibration = spark.read.parquet(f"{path}/line").first()
        return RecalibratedModel(
            load_model(spark, f"{path}/base"), calibration.intercept, calibration.slope
        )
    if not Location(spark, f"{path}/terms").exists():
        return LogisticModel.from_table(spark.read.parquet(path))
    terms = spark.read.parquet(f"{path}/terms")
    name = terms.first().model
    if name == LogisticModel.name:
        return LogisticModel.from_table(terms)
    return TreeModel.load(name, terms, path)
