"""Tests for near-duplicate detection on embedding vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayscope.llm import queries_sql
from stayscope.llm.embeddings import Quantised, near_duplicate_vectors
from stayscope.llm.queries import embedding_groups
from tests.compare import assert_matches_sql
from tests.llm.made_up import components, table, with_clashing_columns

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def make_clustered_vectors(dim):
    """Generate clusters with cosine similarities around 0.9, a large tight one, and duplicates."""
    rng = np.random.default_rng(18)
    centres = rng.normal(size=(14, dim))
    loose_clusters = centres[rng.integers(2, 14, 300)] + 0.36 * rng.normal(
        size=(300, dim)
    )
    tight_cluster = centres[0] + 0.01 * rng.normal(size=(150, dim))
    return rng.permutation(
        np.vstack([loose_clusters, tight_cluster, [loose_clusters[0]] * 100])
    ).astype(np.float32)


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("width", [3, 64, 1100])
def test_quantisation_bound_has_full_recall_and_confirms_only_true_pairs(width):
    vectors = make_clustered_vectors(width)
    similarities = cosine_similarity_matrix(vectors)
    tile = Quantised.of(vectors.astype(float))
    left, right, is_confirmed = map(
        np.concatenate, zip(*tile.possible_links(tile, 0.9))
    )
    assert set(zip(*np.nonzero(np.triu(similarities >= 0.9, 1)))) <= set(
        zip(left, right)
    )
    assert (
        similarities[left, right][is_confirmed] >= 0.9
    ).all() and not is_confirmed.all()
    assert (similarities[left, right] > 0.85).all()


@pytest.mark.usefixtures("like_a_cluster")
def test_tiled_search_matches_brute_force(spark):
    vectors = make_clustered_vectors(32)
    adjacency = cosine_similarity_matrix(vectors) >= 0.9
    groups = components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    result_df = near_duplicate_vectors(
        table(spark, enumerate(vectors), VECTOR_SCHEMA), tile_rows=80
    )
    assert sorted(result_df.collect()) == [
        (vec_id, adjacency[vec_id].sum() - 1, group_id, vec_id == group_id)
        for vec_id, group_id in groups.items()
    ]


def test_edge_case_rows_match_expected_groups(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [0, 0],
        [1, None],
        [1, np.nan],
        [np.inf, 0],
        [np.inf, 0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1, 0]),
        (10, [1, 0]),
        (11, [3e38, 0]),
        (12, [1e-44, 0]),
    ]
    rows += [(13, [4, 3]), (14, [1, 0, 0]), *[(15, [-1, 0])] * 2]
    result_df = near_duplicate_vectors(
        with_clashing_columns(table(spark, rows, VECTOR_SCHEMA)), 0.8
    )
    assert result_df.orderBy("vec_id").collect() == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *((vec_id, 3, 10, vec_id == 10) for vec_id in (10, 11, 12, 13)),
        (14, 0, 14, True),
        *[(15, 1, 15, True)] * 2,
    ]


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)).collect() == []


def test_report_matches_reference_sql(spark, tmp_path):
    vectors = [*make_clustered_vectors(16), None, np.zeros(16, np.float32)]
    arrow_table = pa.table([list(range(len(vectors))), vectors], schema=VECTOR_SCHEMA)
    pq.write_table(arrow_table, tmp_path / "embeddings.parquet")
    input_dir = str(tmp_path)
    assert_matches_sql(
        embedding_groups(spark, input_dir), queries_sql.EMBEDDING_GROUPS, input_dir
    )
