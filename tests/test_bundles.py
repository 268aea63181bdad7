"""Test that boosting reads dictionary-encoded data and matches a brute-force tree search."""

from unittest.mock import Mock

import numpy as np
import pytest
from pytest import approx

from stayscope.modeling import bins, growing
from stayscope.modeling.bins import Bins, checkpoint_blocks
from tests.test_forest import examples
from tests.test_tallies import FLAG


def test_boosting_pass_reads_under_two_bits_per_term(spark, monkeypatch):
    num_rows = 40_000
    num_predictors = 15
    num_categories = 4
    indicators = [
        f"double(pmod(xxhash64(id, {predictor}), {num_categories}) = {category})"
        for predictor in range(num_predictors)
        for category in range(num_categories)
    ]
    training_df = spark.range(num_rows).selectExpr(
        "id AS key", "int(id % 3 = 0) AS label", f"array({', '.join(indicators)}) AS x"
    )
    monkeypatch.setattr(bins, "TASK_ROWS", (num_rows, num_rows))
    monkeypatch.setattr(
        growing, "sum_over_batches", sum_spy := Mock(wraps=growing.sum_over_batches)
    )
    blocks = checkpoint_blocks(
        training_df, Bins([FLAG] * len(indicators), []), num_rows
    )
    growing.train_boosted_trees(blocks, rounds=2, rate=0.05, depth=2, least=20)
    assert sum_spy.call_args.args[0].toArrow().nbytes < num_rows * len(indicators) / 4
