"""Tests for SimHash fingerprints, the covering code and near-duplicate grouping."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stayscope.llm import simhash as fingerprinting
from stayscope.llm import words as splitting
from stayscope.llm.covering import AnchorEnumerator
from stayscope.llm.queries import simhash_groups
from stayscope.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
    simhash,
)
from stayscope.sources.tables import read_table
from tests.llm.made_up import components, generate_text, table, with_clashing_columns

FINGERPRINT_SCHEMA = pa.schema({"fingerprint": pa.int64()})


def fingerprint(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in set_bits)


def find_pairs_within_distance(fingerprints, distance):
    pairs = combinations(sorted(fingerprints), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]


def to_int64(values):
    return np.array(values, np.uint64).view(np.int64)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_probes_cover_anchor_of_every_fingerprint_within_distance(distance):
    rng = random.Random(5)
    index_enumerator = AnchorEnumerator(0)
    probe_enumerator = AnchorEnumerator(distance)
    bits = [1 << bit for bit in range(64)]
    masks = [
        sum(subset)
        for size in range(distance + 1)
        for subset in combinations(bits, size)
    ]
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]:
        row_indices, neighbour_anchors = index_enumerator.near(
            to_int64([value ^ mask for mask in masks])
        )
        probes = probe_enumerator.near(to_int64([value]))[1].tolist()
        assert row_indices.tolist() == list(range(len(masks)))
        assert len(set(probes)) == len(probes) and set(
            neighbour_anchors.tolist()
        ) <= set(probes)


@pytest.mark.parametrize("distance", [2, 3])
def test_links_match_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(6)
    fingerprints = [0, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = list(set(fingerprints))
    signed_to_unsigned = dict(zip(to_int64(fingerprints).tolist(), fingerprints))
    links = fingerprint_links(
        table(spark, zip(signed_to_unsigned), FINGERPRINT_SCHEMA), distance
    ).collect()
    assert {tuple(sorted(link)) for link in links} == set(
        find_pairs_within_distance(signed_to_unsigned, distance)
    )


def test_groups_match_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").collect()
    fingerprints = {row.doc_id: fingerprint(row.text) for row in rows}
    groups = components(fingerprints, find_pairs_within_distance(fingerprints, 2))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(simhash_groups(spark, small_dir).collect()) == expected


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_edge_cases_and_large_duplicate_group(spark):
    long_text = generate_text(random.Random(7), 20_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É two",
        "é two",
        "a b c d",
        long_text,
        long_text + " more",
    ]
    rows = [*enumerate(texts + ["the same words again"] * 300), (4, "oNE")]
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    groups = components(fingerprints, find_pairs_within_distance(fingerprints, 2))
    assert [groups[doc_id] for doc_id in range(11)] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
        10,
    ]

    documents = with_clashing_columns(
        table(spark, [*rows, (None, "one"), (None, "alone")])
    )
    actual = (
        near_duplicate_groups(documents).orderBy("doc_id", "component_id").collect()
    )
    assert [row.component_id for row in actual[:2]] == [None, 3]
    assert actual[2:] == sorted(
        (doc_id, to_int64(fingerprints[doc_id]).item(), groups[doc_id])
        for doc_id, _ in rows
    )
    deduplicated_df = drop_near_duplicates(documents).orderBy("doc_id")
    assert deduplicated_df.columns == documents.columns
    assert [row.doc_id for row in deduplicated_df.collect()] == [
        None,
        0,
        3,
        5,
        6,
        7,
        8,
        10,
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rng = random.Random(8)
    text = generate_text(rng, 300)
    candidates = (f"{text} {generate_text(rng, 1)}" for _ in range(100))
    near_duplicate = next(
        t
        for t in candidates
        if 0 < (fingerprint(t) ^ fingerprint(text)).bit_count() <= 2
    )
    duplicates = [(1, "said many times")] * 3 + [(None, "nobody's own")] * 2
    rows = [
        *duplicates,
        (2, "SAID many times"),
        (2, "only shares an id"),
        (3, text),
        (None, near_duplicate),
    ]
    deduplicated_df = drop_near_duplicates(with_clashing_columns(table(spark, rows)))
    assert deduplicated_df.select("doc_id", "text").orderBy("doc_id").collect() == [
        (None, "nobody's own"),
        (1, "said many times"),
        (2, "only shares an id"),
        (3, text),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


def test_chunking_does_not_change_fingerprint(spark, monkeypatch):
    monkeypatch.setattr(splitting, "PIECE_BYTES", 3)
    texts = [
        generate_text(random.Random(size), size).replace(" ", " \n  ")
        for size in range(12)
    ]
    documents = table(spark, enumerate(texts))
    actual = [row[0] for row in documents.select(simhash(documents.text)).collect()]
    assert actual == to_int64(list(map(fingerprint, texts))).tolist()


def test_tiled_comparison_of_large_cluster_finds_all_links(spark, monkeypatch):
    monkeypatch.setattr(fingerprinting, "TILE_FINGERPRINTS", 40)
    monkeypatch.setattr(fingerprinting, "COUNTED_ONE_IN", 4)
    rng = random.Random(7)
    base_fingerprint = rng.getrandbits(63)
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(0, 63, 3), 3))
        for _ in range(300)
    }
    links = fingerprint_links(
        table(spark, [(value,) for value in fingerprints], FINGERPRINT_SCHEMA)
    ).collect()
    assert {tuple(sorted(link)) for link in links} == set(
        find_pairs_within_distance(dict(zip(fingerprints, fingerprints)), 2)
    )
