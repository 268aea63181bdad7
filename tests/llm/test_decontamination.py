"""Tests for benchmark contamination detection. All benchmark items here are synthetic."""

import pickle
import random
import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stayscope.llm import decontamination
from stayscope.llm import words as splitting
from stayscope.llm.arrays import to_bits, rolling_hashes
from stayscope.llm.decontamination import (
    BenchmarkIndex,
    BenchmarkBloomFilter,
    FingerprintIndex,
    MatchConfig,
    contamination_report,
    decontaminate,
    find_benchmark_items,
)
from stayscope.llm.frames import SelfContainedModel
from stayscope.llm.queries import benchmark_contamination
from stayscope.llm.words import Words
from stayscope.sources.tables import read_table
from tests.llm.made_up import generate_text, table, with_clashing_columns

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def build_weighted_shingles(text, shingle_size):
    """Return each shingle with its weighted contribution to the 64 SimHash bits."""
    words = text.split()
    hashes = rolling_hashes(Words.verbatim(pa.array([text])).hashes(), shingle_size)
    shingles = zip(*(words[offset:] for offset in range(shingle_size)))
    return [
        (shingle, (2.0 * bits - 1) * len("".join(shingle).encode()))
        for shingle, bits in zip(shingles, to_bits(hashes))
    ]


def compare(window, item):
    """Return the SimHash Hamming distance and weighted Jaccard similarity of two shingle lists."""
    left, right = (
        sum(weights for _, weights in shingles) > 0 for shingles in (window, item)
    )
    bags = [Counter(), Counter()]
    for bag, shingles in zip(bags, (window, item)):
        for shingle, weights in shingles:
            bag[shingle] += abs(weights[0])
    return (left != right).sum(), (bags[0] & bags[1]).total() / (
        bags[0] | bags[1]
    ).total()


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(5, 0.8, 14),
        MatchConfig(2, 0.5, 11),
        MatchConfig(1, 0.7, 7),
    ],
)
def test_search_matches_brute_force_window_comparison(matching):
    rng = random.Random(11)
    items = [generate_text(rng, size) for size in (5, 9, 30, 30, 70)] + ["la li " * 8]
    texts = []
    for _ in range(40):
        words = " ".join(rng.choices(items, k=2)).split()
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = ["changed"] * rng.randrange(2)
        texts.append(
            " ".join(
                [
                    generate_text(rng, rng.choice([0, 20])),
                    *words,
                    generate_text(rng, rng.choice([0, 9])),
                ]
            )
        )
    for words in map(str.split, items):
        texts += [
            " ".join(truncated)
            for n in range(1, 9)
            for truncated in (words[n:], words[:-n])
        ]

    expected = []
    for text_idx, text in enumerate(texts):
        text_shingles = build_weighted_shingles(text, matching.shingle_words)
        for item_id, item in enumerate(
            build_weighted_shingles(item, matching.shingle_words) for item in items
        ):
            candidates = [
                (
                    text_idx,
                    item_id,
                    pos,
                    min(pos + len(items[item_id].split()), len(text.split())),
                    *compare(text_shingles[pos : pos + len(item)], item),
                )
                for pos in range(max(len(text_shingles) - len(item), 0) + 1)
                if text_shingles
            ]
            within_radius = [
                match for match in candidates if match[4] <= matching.radius
            ]
            best = max(within_radius, key=lambda match: match[5], default=None)
            expected += [best] if best and best[5] >= matching.min_similarity else []
    index = BenchmarkIndex(np.arange(len(items)), pa.array(items), matching)
    assert sorted(index.search(pa.array(texts))) == expected
    assert any(match[5] < 1 for match in expected)
    bloom_filter = BenchmarkBloomFilter(
        [pa.array(items[:3]), pa.array(items[3:])], matching
    )
    is_candidate = bloom_filter.suspects(pa.array(texts)).to_pylist()
    assert all(is_candidate[text_idx] for text_idx, *_ in expected)


@pytest.mark.parametrize(
    "bits, doubted", [(decontamination.SCREEN_BITS, False), (3, True)]
)
def test_bloom_filter_excludes_clean_texts_unless_saturated(monkeypatch, bits, doubted):
    monkeypatch.setattr(decontamination, "SCREEN_BITS", bits)
    rng = random.Random(14)
    item = generate_text(rng, 40)
    fragment = " ".join(
        [generate_text(rng, 50), *item.split()[:12], generate_text(rng, 50)]
    )
    texts = pa.array(
        [
            "",
            "two",
            item,
            f"{generate_text(rng, 500)} {item}",
            generate_text(rng, 500),
            fragment,
        ]
    )
    bloom_filter = BenchmarkBloomFilter([pa.array([item, "two words"])], MatchConfig())
    assert bloom_filter.suspects(texts).to_pylist() == [
        False,
        False,
        True,
        True,
        doubted,
        doubted,
    ]
    assert not any(
        BenchmarkBloomFilter([pa.array(["?!"])], MatchConfig())
        .suspects(texts)
        .to_pylist()
    )


def test_sharded_benchmark_scans_corpus_once(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 20_000)
    rng = random.Random(15)
    rows_read = spark.sparkContext.accumulator(0)
    items = [(item_id, generate_text(rng, 20)) for item_id in range(8)]
    documents = table(
        spark, [*items, *((doc_id, generate_text(rng, 30)) for doc_id in range(8, 50))]
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = documents.mapInArrow(count_rows, documents.schema)
    matches = find_benchmark_items(instrumented_df, table(spark, items, ITEM_SCHEMA))
    assert sorted(matches.select("doc_id", "item_id").collect()) == [
        (n, n) for n in range(8)
    ]
    assert rows_read.value == 50


@pytest.mark.parametrize("radius", [0, 4, 9, 14])
def test_block_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(12)
    index = FingerprintIndex(
        np.arange(1), pa.array([generate_text(rng, 20)]), MatchConfig(radius=radius)
    )
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + rng.randrange(2)))
        for _ in range(5000)
    ]
    fingerprints = (
        np.array(flip_masks, np.uint64).view(np.int64) ^ index.fingerprints[0]
    )
    windows, _, _ = index.within_radius(fingerprints, np.full(len(flip_masks), 18))
    assert windows.tolist() == [
        i for i, mask in enumerate(flip_masks) if mask.bit_count() <= radius
    ]


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 10_000])
def test_edge_case_rows_with_single_or_sharded_index(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    rng = random.Random(13)
    first = generate_text(rng, 20)
    second = generate_text(rng, 40)
    items = [
        (1, first),
        (1, first),
        (2, second),
        (0, second),
        (3, None),
        (4, "?!"),
        (None, first),
    ]
    halves = first.split()[:10], first.split()[10:]
    texts = [
        None,
        "",
        *map(" ".join, halves),
        f"{generate_text(rng, 100_000)} {first}",
        f"{second} {second}",
    ]
    rows = [
        *enumerate(texts),
        *[(6, ",\n".join(first.upper().split()))] * 2,
        (None, first),
    ]
    documents = with_clashing_columns(table(spark, rows))
    benchmark = table(spark, items, ITEM_SCHEMA)

    matches = find_benchmark_items(documents, benchmark)
    assert matches.orderBy("doc_id", "item_id").collect() == [
        (None, 1, 0, 20, 0, 1.0),
        (4, 1, 100_000, 100_020, 0, 1.0),
        (5, 0, 0, 40, 0, 1.0),
        (5, 2, 0, 40, 0, 1.0),
        *[(6, 1, 0, 20, 0, 1.0)] * 2,
    ]
    assert contamination_report(documents, benchmark).orderBy("doc_id").collect() == [
        (None, True, 1, 1, 1.0),
        *[(doc_id, False, 0, None, None) for doc_id in range(4)],
        (4, True, 1, 1, 1.0),
        (5, True, 2, 0, 1.0),
        *[(6, True, 1, 1, 1.0)] * 2,
    ]
    clean_df = decontaminate(documents, benchmark).orderBy("doc_id")
    assert [row.doc_id for row in clean_df.collect()] == [0, 1, 2, 3]


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 10_000])
def test_text_shorter_than_item_is_compared_in_full(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    words = [f"w{i:02}" for i in range(41)]
    benchmark = table(
        spark, [(size, " ".join(words[:size])) for size in (40, 41)], ITEM_SCHEMA
    )
    documents = table(spark, [(size, " ".join(words[:size])) for size in (2, 24, 39)])
    matches = find_benchmark_items(documents, benchmark).drop("distance")
    assert sorted(matches.collect()) == [
        (39, 40, 0, 39, 37 / 38),
        (39, 41, 0, 39, 37 / 39),
    ]
    assert sorted(
        row.doc_id for row in decontaminate(documents, benchmark).collect()
    ) == [2, 24]


def test_decontaminate_filters_by_text_regardless_of_doc_id(spark):
    contaminated = "ka lo mi ren tu vas"
    clean = "ne or shi pa ne or"
    documents = table(
        spark,
        [(doc_id, text) for doc_id in (None, 1) for text in (contaminated, clean)],
    )
    clean_df = decontaminate(documents, table(spark, [(1, contaminated)], ITEM_SCHEMA))
    assert clean_df.select("doc_id", "text").orderBy("doc_id").collect() == [
        (None, clean),
        (1, clean),
    ]


def test_broadcast_index_works_without_package_installed():
    index = BenchmarkIndex(np.arange(1), pa.array(["a b c d e"]), MatchConfig())
    script = (
        "import pickle, sys, pyarrow; sys.modules['stayscope'] = None;"
        "assert list(pickle.load(sys.stdin.buffer).search(pyarrow.array(['x a b c d e'])))"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickle.dumps(SelfContainedModel(index)),
        check=True,
    )


def test_empty_tables_and_items_without_words(spark):
    documents = table(spark, [(1, "ka lo mi ka lo mi")])
    assert decontaminate(documents, table(spark, [], ITEM_SCHEMA)).count() == 1
    assert (
        decontaminate(
            documents, table(spark, [(1, "?!"), (2, "")], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert (
        decontaminate(
            table(spark, []), table(spark, [(1, "a b c d e")], ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_report_flags_all_exact_matches_with_few_false_positives(spark, data_dir):
    def read_normalised_texts(table_name):
        rows = read_table(spark, data_dir, table_name).collect()
        return {
            row[0]: " {} ".format(" ".join(re.findall(r"\w+", row.text.lower())))
            for row in rows
        }

    items = read_normalised_texts("benchmark").values()
    expected_ids = {
        doc_id
        for doc_id, text in read_normalised_texts("documents").items()
        if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, data_dir).collect()
        if row.contaminated
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(expected_ids)
    )


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 10_000])
def test_finds_short_items_and_items_in_unsegmented_scripts(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    chinese_item = "一个长方形的周长是二十四厘米，宽是五厘米，它的面积是多少？"
    items = [
        "Who wrote Moby Dick?",
        "Define osmosis",
        "Xylophone",
        chinese_item,
        "แมวมีกี่ขา",
    ]
    expected = {
        "Who wrote Moby Dick?": 0,
        "First, DEFINE osmosis. Then rest.": 1,
        "a xylophone": 2,
        f"今天的作业如下{chinese_item}请大家完成": 3,
        chinese_item.replace("五", "六"): 3,
        "คำถามคือแมวมีกี่ขาครับ": 4,
        "Who wrote this? Define it, or osmosis and xylophones": None,
        "一个长方形很好看": None,
    }
    report = contamination_report(
        table(spark, enumerate(expected)), table(spark, enumerate(items), ITEM_SCHEMA)
    )
    assert [row.item_id for row in sorted(report.collect())] == list(expected.values())


def test_finds_items_spanning_chunk_boundaries(monkeypatch):
    rng = random.Random(16)
    items = [generate_text(rng, size) for size in (2, 12, 40, 90)]
    index = BenchmarkIndex(np.arange(4), pa.array(items), MatchConfig())
    texts = pa.array([" ".join(f"{generate_text(rng, 300)} {item}" for item in items)])
    unchunked_matches = sorted(index.search(texts))
    monkeypatch.setattr(splitting, "PIECE_BYTES", 50)
    assert (
        sorted(index.search(texts)) == unchunked_matches and len(unchunked_matches) == 4
    )
    assert (
        BenchmarkBloomFilter([pa.array(items[3:])], MatchConfig())
        .suspects(texts)[0]
        .as_py()
    )


def max_window_similarity(text, item, shingle_size):
    """Return the highest weighted Jaccard similarity of any window, without SimHash filtering."""

    def build_bag(words):
        shingle_counts = Counter(
            zip(*(words[offset:] for offset in range(shingle_size)))
        )
        return Counter(
            {
                shingle: n * len("".join(shingle).encode())
                for shingle, n in shingle_counts.items()
            }
        )

    item_bag = build_bag(item)
    windows = (
        build_bag(text[pos : pos + len(item)])
        for pos in range(len(text) - len(item) + 1)
    )
    return max(
        (window & item_bag).total() / (window | item_bag).total() for window in windows
    )


@pytest.mark.parametrize("removed, added", [(1, 1), (0, 1), (1, 0)])
def test_recall_stays_high_after_single_word_edit(spark, data_dir, removed, added):
    rng, matching = random.Random(17), MatchConfig()
    items = [row.text for row in read_table(spark, data_dir, "benchmark").collect()]
    texts, similar_pairs = [], set()
    for item_id, item in enumerate(re.findall(r"\w+", item.lower()) for item in items):
        pos = rng.randrange(len(item))
        edited_words = (
            ["x"] * 4
            + item[:pos]
            + ["changed"] * added
            + item[pos + removed :]
            + ["x"] * 4
        )
        texts.append(" ".join(edited_words))
        if (
            max_window_similarity(edited_words, item, matching.shingle_words)
            >= matching.min_similarity
        ):
            similar_pairs.add((item_id, item_id))
    index = BenchmarkIndex(np.arange(len(items)), pa.array(items), matching)
    matched_pairs = {
        (match.text, match.item_id) for match in index.search(pa.array(texts))
    }
    assert matched_pairs <= similar_pairs and len(matched_pairs) >= 0.95 * len(items)
