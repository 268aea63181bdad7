"""Streaming jobs that process scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stayscope.functions.sql import count_true, literal, named_columns
from stayscope.modeling.candidates import ChurnModel
from stayscope.operators.scores import HIGH_RISK_THRESHOLD
from stayscope.schema import PREDICTORS
from stayscope.sources.keyed_table import KeyedTable
from stayscope.streaming.feeds import ScoringJob, deduplicate_feed

SCORE_SCHEMA = (
    "request_id bigint, customer_id string, predicted_probability double, high_risk boolean, "
    "missing_inputs int, request_date date"
)
DAILY_SCHEMA = (
    "request_date date, requests bigint, mean_probability double, high_risk_requests bigint, "
    "incomplete_requests bigint"
)


def score_requests(
    requests: DataFrame, model: ChurnModel, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Score each distinct request in a streaming or batch DataFrame.

    Scoring runs first, so deduplication shuffles only the narrow result rows.
    """
    scores = model.score(requests).select(
        "request_id",
        "customer_id",
        *named_columns(
            predicted_probability="probability",
            high_risk=f"probability >= {literal(threshold)}",
            missing_inputs=count_true(
                f"{predictor} IS NULL" for predictor in PREDICTORS
            ),
            request_date="date(submitted_at)",
        ),
    )
    return deduplicate_feed(scores, "request_id")


class RequestScoring(ScoringJob):
    """Appends one score per request to ``scores``. The file sink commits each batch exactly once."""

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        scores = score_requests(feed, self.model, self.threshold)
        return scores.writeStream.format("parquet").option(
            "path", f"{self.folder}/scores"
        )

    def scores(self) -> DataFrame:
        return self.spark.read.schema(SCORE_SCHEMA).parquet(f"{self.folder}/scores")


class DailyRiskMonitor(ScoringJob):
    """Maintains daily aggregates of predicted risk and incomplete inputs to detect drift early.

    A late request updates the aggregates for its submission date.
    """

    def _table(self) -> KeyedTable:
        # A day's request count only increases, so it can serve as the row version.
        folder = f"{self.folder}/daily_risk"
        return KeyedTable(
            self.spark, folder, DAILY_SCHEMA, "request_date", version=["requests"]
        )

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        daily_metrics = (
            score_requests(feed, self.model, self.threshold)
            .groupBy("request_date")
            .agg(
                *named_columns(
                    requests="count(*)",
                    mean_probability="avg(predicted_probability)",
                    high_risk_requests="count_if(high_risk)",
                    incomplete_requests="count_if(missing_inputs > 0)",
                )
            )
        )
        writer = daily_metrics.writeStream.outputMode("update")
        return writer.foreachBatch(lambda batch_df, _: self._table().upsert(batch_df))

    def days(self) -> DataFrame:
        return self._table().read()
