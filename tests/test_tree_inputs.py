"""Test that tree inputs with one value per feature yield the same bins as one value per term."""

import numpy as np

from stayscope.modeling import trees
from stayscope.modeling.bins import Bins, to_column_matrix
from stayscope.modeling.encoding import Term


def levels(feature, categories, fill_value):
    return [
        Term(f"{feature}_{x}", "level", feature, x, float(x == fill_value), 0, 1)
        for x in categories
    ]


def test_compact_encoding_matches_one_hot_including_null_and_unseen_categories(spark):
    numeric_term = Term("amount", "numeric", "amount", "", 2.0, 1.0, 2.0)
    terms = [*levels("few", "abc", "b"), numeric_term, *levels("two", "b", "a")]
    edges = [
        np.array([0.25, 1.25] if term is numeric_term else [0.5]) for term in terms
    ]
    terms += levels("many", "abcdefghijkl", "c")
    categories = ["a", "b", "c", "l", "B", "", None]
    df = spark.createDataFrame(
        [(x, x, x, amount) for x in categories for amount in (0.0, 9.0, None)],
        "few string, two string, many string, amount double",
    )
    feature_values_sql, indicators = trees._feature_values_sql(terms)
    term_values_sql = f"array({', '.join(term.value() for term in terms)})"
    table = df.selectExpr(
        f"{feature_values_sql} AS short", f"{term_values_sql} AS full"
    ).toArrow()
    feature_values, term_values = (column.combine_chunks() for column in table.columns)
    assert len(feature_values[0]) == 4

    bins = Bins(edges, [12])
    codes = bins.encode(feature_values, indicators)
    for term_index, values in enumerate(to_column_matrix(term_values, len(terms))):
        expected = (
            np.searchsorted(edges[term_index], values)
            if term_index < len(edges)
            else values
        )
        assert np.array_equal(bins.of_term(codes, term_index), expected)
