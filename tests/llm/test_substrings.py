"""Tests for substring deduplication."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from stayscope.llm import merge_tree, queries_sql, substrings
from stayscope.llm.merge_tree import MergeTree
from stayscope.llm.queries import repeated_substrings
from stayscope.llm.substrings import Sketch, remove_repeated_substrings
from tests.compare import assert_matches_sql
from tests.llm.made_up import generate_text, table, with_clashing_columns


def remove_duplicate_spans_brute_force(rows, size):
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    ngrams_per_doc = [
        list(zip(*(words[i:] for i in range(size)))) for _, words in tokenized
    ]
    sort_keys = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    first_seen = {}
    for key, ngrams in zip(sort_keys, ngrams_per_doc):
        first_seen.update(
            {ngram: min(key, first_seen.get(ngram, key)) for ngram in ngrams}
        )
    for (doc_id, words), key, ngrams in zip(tokenized, sort_keys, ngrams_per_doc):
        duplicate_starts = [
            i for i, ngram in enumerate(ngrams) if first_seen[ngram] < key
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(size)
        }
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), len(removed), tuple(sorted(removed)), kept_text


def listed(df):
    for doc_id, n_words, n_removed, spans, text in df.collect():
        yield doc_id, n_words, n_removed, tuple(
            i for span in spans for i in range(*span)
        ), text


def make_edge_case_rows():
    rng = random.Random(8)
    passages = [generate_text(rng, n_words) for n_words in (5, 12, 13, 14, 60, 60)]
    texts = [
        rng.choice(" \n\t").join(
            rng.choice([*passages, generate_text(rng, 20)])
            for _ in range(rng.randrange(6))
        )
        for _ in range(150)
    ]
    long_text = generate_text(rng, 60_000)
    texts += [
        None,
        "",
        "echo " * 500,
        "echo " * 13,
        long_text,
        f"new {long_text[-400:]}",
        *[passages[4]] * 80,
    ]
    repeated = generate_text(rng, 30)
    rows = list(zip(rng.sample(range(-100, 900), len(texts)), texts))
    return [
        *rows,
        *[(1000, f"{repeated} {repeated}")] * 2,
        (None, repeated),
        (1001, repeated.upper()),
    ]


@pytest.mark.parametrize(
    ("size", "block_bytes"), [(13, 1 << 23), (13, 1 << 15), (2, 1 << 16)]
)
def test_matches_brute_force_across_block_sizes(spark, size, block_bytes):
    rows = make_edge_case_rows()
    result = remove_repeated_substrings(
        with_clashing_columns(table(spark, rows)), size, block_bytes
    )
    assert Counter(listed(result)) == Counter(
        remove_duplicate_spans_brute_force(rows, size)
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_saturated_sketch_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(substrings, "COUNTERS_PER_BYTE", 0)
    rows = make_edge_case_rows()
    result = remove_repeated_substrings(table(spark, rows), block_bytes=1 << 16)
    assert Counter(listed(result)) == Counter(
        remove_duplicate_spans_brute_force(rows, 13)
    )


def test_multi_level_merge_matches_brute_force_and_shuffles_texts_once(
    spark, monkeypatch
):
    monkeypatch.setattr(merge_tree, "MAX_FAN", 3)
    rows = make_edge_case_rows()
    result = remove_repeated_substrings(table(spark, rows), block_bytes=1 << 15)
    assert Counter(listed(result)) == Counter(
        remove_duplicate_spans_brute_force(rows, 13)
    )
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert len(re.findall(r"- Exchange \S*block#", plan)) == 1


def test_merge_tree_scales_linearly_with_block_count():
    for n_blocks in (0, 1, 100, 5000, 200_000, 12_000_000):
        tree = MergeTree.over(n_blocks)
        assert n_blocks <= tree.nodes <= 1.1 * n_blocks + 1
        assert tree.hops <= 2 and tree.fan <= merge_tree.MAX_FAN


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    keys = np.random.default_rng(9).integers(0, 400_000, 60_000, dtype=np.uint64)
    sketches = [
        Sketch.counting(part, 4, 180_000).merge()[0] for part in np.split(keys, 6)
    ]
    merged, _, _ = Sketch.unpack(
        [sketch.pack(0, len(sketch)) for sketch in sketches]
    ).merge()
    cells = Sketch.counting(keys, 4, 180_000).cells.reshape(substrings.SKETCH_DEPTH, -1)
    flagged = merged.full[np.searchsorted(merged.cells, cells)].all(axis=0)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    assert (
        flagged[counts[inverse] > 1].all()
        and flagged[counts[inverse] == 1].mean() < 0.01
    )


def test_handles_duplicate_free_and_empty_tables(spark):
    rows = [(1, None), (2, " too  short "), (3, generate_text(random.Random(10), 13))]
    assert sorted(listed(remove_repeated_substrings(table(spark, rows)))) == list(
        remove_duplicate_spans_brute_force(rows, 13)
    )
    assert remove_repeated_substrings(table(spark, [])).collect() == []


def test_repeated_substrings_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        repeated_substrings(spark, small_dir),
        queries_sql.REPEATED_SUBSTRINGS,
        small_dir,
    )


def test_duplicate_rows_are_balanced_across_blocks_and_preserved(spark):
    rng = random.Random(31)
    passage = generate_text(rng, 20)
    suffix = generate_text(rng, 15)
    unique_rows = [(doc_id, generate_text(rng, 35)) for doc_id in range(1, 400)]
    documents = table(
        spark, [(0, passage), *unique_rows, *[(None, f"{passage} {suffix}")] * 400]
    )

    blocks_df, tree = substrings._assign_blocks(
        documents.selectExpr("doc_id AS id", "text"), 20_000
    )
    sizes = [row["count"] for row in blocks_df.groupBy("block").count().collect()]
    assert tree.nodes > 8 and sum(sizes) == 800 and max(sizes) < 2 * 800 / tree.nodes
    result = remove_repeated_substrings(documents, block_bytes=20_000).filter(
        "n_removed > 0"
    )
    assert (
        result.select("doc_id", "n_removed", "kept_text").collect()
        == [(None, 20, suffix)] * 400
    )
