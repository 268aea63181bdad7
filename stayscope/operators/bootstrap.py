"""Bootstrap confidence intervals for the difference between churned and non-churned customers.

Each replicate resamples both groups at full size without duplicating customer rows. Resampling only
changes the frequency of each distinct value, so it runs on value counts, split into slices that
tasks process independently. Each slice returns its additive share of every replicate's statistic.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stayscope.functions.intervals import CONFIDENCE
from stayscope.functions.sql import literal, named_columns, translate
from stayscope.operators.ordering import add_running_totals
from stayscope.operators.quantiles import quantile_sql, value_counts
from stayscope.operators.reshape import create_constant_table
from stayscope.session import register_pickle_by_value
from stayscope.storage import materialize

register_pickle_by_value(__name__)

# Skewed measures are compared by their medians.
STATISTICS = {
    "monthly_charge": "mean",
    "tenure_in_months": "median",
    "total_revenue": "median",
    "cltv": "median",
}
REPLICATES = 3000
VALUES_PER_SLICE = 512
# Cap the slices per group, as every task receives all slice sizes. Beyond the cap, slices grow.
MAX_SLICES = 4096

_SLICE = ("feature", "churn_flag", "slice")


@dataclass(frozen=True)
class _ResampleGroup:
    """Per-slice customer counts and the seed shared by all tasks, for one measure and outcome."""

    sizes: np.ndarray
    replicates: int
    seed: tuple[int, ...]

    def draws_in(self, own: int) -> np.ndarray:
        """Return the number of draws per replicate that fall in the slice at index ``own``.

        Draws are split binomially down a binary tree of slices. Each node has its own seed, so
        independent tasks compute identical splits and their counts sum to the group size.
        """
        start = 0
        end = len(self.sizes)
        draws = np.full(self.replicates, self.sizes.sum())
        while end - start > 1:
            middle = (start + end) // 2
            left_prob = self.sizes[start:middle].sum() / self.sizes[start:end].sum()
            left_draws = np.random.default_rng([*self.seed, start, end]).binomial(
                draws, left_prob
            )
            if own < middle:
                end, draws = middle, left_draws
            else:
                start, draws = middle, draws - left_draws
        return draws

    def mean_shares(
        self, own: int, values: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        rng = np.random.default_rng([*self.seed, own, own + 1])
        probabilities = counts / counts.sum()
        sums = [
            rng.multinomial(draws, probabilities) @ values
            for draws in self.draws_in(own)
        ]
        return np.array(sums) / self.sizes.sum()

    def middle_positions(self) -> np.ndarray:
        """Return the positions of each replicate's two middle draws in the group's sorted values.

        The k-th smallest of n uniform draws follows Beta(k, n - k + 1), so it is sampled directly.
        """
        rng = np.random.default_rng(self.seed)
        n = int(self.sizes.sum())
        k = (n + 1) // 2
        lower = rng.beta(k, n - k + 1, self.replicates)
        upper = (
            lower
            if n % 2
            else lower + (1 - lower) * rng.beta(1, n - k, self.replicates)
        )
        return np.minimum(np.floor(np.stack([lower, upper]) * n), n - 1).astype(
            np.int64
        )

    def middle_slices(self) -> np.ndarray:
        return np.searchsorted(
            self.sizes.cumsum(), self.middle_positions(), side="right"
        )

    def median_shares(
        self, own: int, values: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        positions = self.middle_positions() - self.sizes[:own].sum()
        in_slice = (positions >= 0) & (positions < self.sizes[own])
        samples = values[
            np.searchsorted(counts.cumsum(), positions * in_slice, side="right")
        ]
        return (samples * in_slice).mean(axis=0)


_SHARES = {"mean": _ResampleGroup.mean_shares, "median": _ResampleGroup.median_shares}


def _groups(
    slices: DataFrame, replicates: int, seed: int
) -> dict[tuple[str, int], _ResampleGroup]:
    sizes_by_group = defaultdict(list)
    for feature, churn_flag, _, size in sorted(
        slices.groupBy(*_SLICE).sum("n").collect()
    ):
        sizes_by_group[feature, churn_flag].append(size)
    return {
        (feature, churn_flag): _ResampleGroup(
            np.array(sizes), replicates, (seed, crc32(feature.encode()), churn_flag)
        )
        for (feature, churn_flag), sizes in sizes_by_group.items()
    }


def _compute_replicate_differences(
    slices: DataFrame, statistics: Mapping[str, str], replicates: int, seed: int
) -> DataFrame:
    """Return the churned minus non-churned statistic for each feature and replicate."""
    groups = _groups(slices, replicates, seed)

    def build_slice_filter(feature: str, churn_flag: int) -> str:
        """Return a SQL predicate for a group's slices; a median needs only the middle ones."""
        group_filter = f"feature = {literal(feature)} AND churn_flag = {churn_flag}"
        if statistics[feature] == "mean":
            return group_filter
        median_slices = groups[feature, churn_flag].middle_slices()
        return f"{group_filter} AND slice BETWEEN {median_slices.min()} AND {median_slices.max()}"

    def resample_slice(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        feature, churn_flag, slice_id = key
        pdf = pdf.sort_values("value")
        shares = _SHARES[statistics[feature]](
            groups[feature, churn_flag],
            int(slice_id),
            pdf["value"].to_numpy(),
            pdf["n"].to_numpy(),
        )
        signed = shares if churn_flag else -shares
        return pd.DataFrame(
            {"feature": feature, "replicate": range(replicates), "share": signed}
        )

    # Sum the shares in sorted order so results are bitwise reproducible. Set the partition count
    # explicitly because Spark sizes partitions by bytes, and these are small but compute-heavy.
    sorted_sum_sql = (
        "aggregate(sort_array(collect_list(share)), 0D, (sum, one) -> sum + one)"
    )
    return (
        slices.where(
            " OR ".join(build_slice_filter(*group) for group in groups) or "false"
        )
        .select(*_SLICE, "value", "n")
        .repartition(slices.sparkSession.sparkContext.defaultParallelism, *_SLICE)
        .groupBy(*_SLICE)
        .applyInPandas(resample_slice, "feature string, replicate long, share double")
        .groupBy("feature", "replicate")
        .agg(*named_columns(redrawn=sorted_sum_sql))
    )


def bootstrap_intervals(
    features: DataFrame,
    statistics: Mapping[str, str] = STATISTICS,
    replicates: int = REPLICATES,
    seed: int = 42,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return each measure's churned minus non-churned mean or median, with its interval."""
    if not set(statistics.values()) <= set(_SHARES):
        raise ValueError(f"choose statistics from {', '.join(_SHARES)}")
    group_keys = ["feature", "churn_flag"]
    counts = value_counts(features, list(statistics), ["churn_flag"]).withColumn(
        "step", lit(1)
    )
    slice_width = f"greatest({VALUES_PER_SLICE}, ceil(total_step / {MAX_SLICES}))"
    slices = materialize(
        add_running_totals(counts, ["value"], ["n", "step"], group_keys)
        .withColumn("slice", expr(f"(running_step - 1) DIV {slice_width}"))
        .drop("step", "running_step", "total_step")
    )
    is_mean = f"{translate('feature', statistics)} = 'mean'"
    observed = (
        slices.groupBy(*group_keys)
        .agg(
            *named_columns(
                level=f"if({is_mean}, sum(value * n) / sum(n), {quantile_sql(0.5)})"
            )
        )
        .groupBy("feature")
        .agg(
            *named_columns(
                sides="count(*)", difference="sum(if(churn_flag = 1, level, -level))"
            )
        )
        .where("sides = 2")
        .drop("sides")
    )
    bounds = (
        _compute_replicate_differences(slices, statistics, replicates, seed)
        .groupBy("feature")
        .agg(
            *named_columns(
                ci_lower=f"percentile(redrawn, {literal((1 - confidence) / 2)})",
                ci_upper=f"percentile(redrawn, {literal((1 + confidence) / 2)})",
            )
        )
    )
    spark = features.sparkSession
    return (
        create_constant_table(
            spark, statistics.items(), "feature string, statistic string"
        )
        .join(observed.join(bounds, "feature"), "feature", "left")
        .withColumn("excludes_zero", expr("(ci_lower > 0 OR ci_upper < 0) IS TRUE"))
    )
