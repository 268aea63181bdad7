"""Tests for shared helpers: tokenization, hashing, connected components and salted joins."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayscope.llm.arrays import rolling_hashes
from stayscope.llm.components import connected_components
from stayscope.llm.frames import salted_left_join
from stayscope.llm.words import PIECE_BYTES, PIECE_ROWS, Words, pieces
from tests.llm.made_up import components, table

PAIR_SCHEMA = pa.schema({"left": pa.int64(), "right": pa.int64()})


def decode_words(words):
    return [
        words.data[pos : pos + size].decode()
        for pos, size in zip(words.starts, words.lengths)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é😀  \t\n\x0b\x0c\r\x1c", max_size=60), min_size=1))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words.verbatim(pa.array(texts))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert decode_words(words) == sum(expected, [])
    hashed = set(zip(decode_words(words), words.hashes()))
    assert (
        len(hashed)
        == len({word for word, _ in hashed})
        == len({value for _, value in hashed})
    )


def test_hashes_depend_on_every_byte_and_word_order():
    variants = ["x" * pos + "y" + "x" * (99 - pos) for pos in range(100)]
    assert len(set(Words.verbatim(pa.array(variants)).hashes())) == 100
    sequences = [" ".join(f"{bits:013b}") for bits in range(1 << 13)]
    words = Words.verbatim(pa.array(sequences))
    assert len(np.unique(rolling_hashes(words.hashes(), 13)[words.runs(13)[0]])) == len(
        sequences
    )


def test_normalised_words_ignore_case_and_punctuation():
    words = Words.normalised(pa.array(["“Ça VA”—très bien, 2.0!"]))
    assert decode_words(words) == ["ça", "va", "très", "bien", "2", "0"]


def test_chunks_respect_size_limits_without_splitting_texts():
    texts = [None, "x" * 3 * PIECE_BYTES, *["y" * 1000] * 700, *[""] * 2 * PIECE_ROWS]
    chunks = [chunk.to_pylist() for chunk in pieces(pa.array(["skipped", *texts])[1:])]
    assert sum(chunks, []) == ["", *texts[1:]]
    assert all(len(chunk) <= PIECE_ROWS for chunk in chunks)
    assert all(
        len(chunk) == 1 or len("".join(chunk)) <= PIECE_BYTES for chunk in chunks
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("task_links", [20, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, task_links
):
    monkeypatch.setattr("stayscope.llm.components.TASK_LINKS", task_links)
    rng = random.Random(1)
    chain = rng.sample(range(-50, 100), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(700, 900)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(200, 600), rng.randrange(200, 600)) for _ in range(250)]
    rng.shuffle(edges)
    expected = components({node for edge in edges for node in edge}, edges)
    actual = connected_components(table(spark, edges, PAIR_SCHEMA)).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_salted_left_join_preserves_rows_with_hot_or_null_keys(spark):
    rows = [(7 if i % 2 else [None, i][i % 4 // 2], i) for i in range(400)]
    lookup_df = table(spark, [(7, 70), (2, 20)], PAIR_SCHEMA).toDF("left", "value")
    joined = salted_left_join(
        table(spark, rows, PAIR_SCHEMA), lookup_df, "left", spread_by="right"
    )
    expected = [(key, i, {7: 70, 2: 20}.get(key)) for key, i in rows]
    assert joined.orderBy("right").collect() == expected
