"""Tests for edit distance and line deduplication."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bit_count,
    col,
    length,
    levenshtein,
    lit,
    pmod,
    sort_array,
    when,
)

from stayscope.llm import frames, lines
from stayscope.llm.edit_distance import (
    EditThreshold,
    alphabet_keys,
    bounded_edit_distance,
    keys_at_cuts,
    segment_keys,
    signature,
)
from stayscope.llm.lines import remove_repeated_lines
from stayscope.llm.queries import deduplicated_lines
from stayscope.sources.tables import read_table
from tests.llm.made_up import edited, generate_text, table, with_clashing_columns

PAIR_SCHEMA = pa.schema({"left": pa.string(), "right": pa.string()})


def is_within_edit_distance(left, right, edits):
    """Return whether the distance is at most ``edits``, trying each edit at the first mismatch."""
    if abs(len(left) - len(right)) > edits:
        return False
    mismatch = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    steps = [(1, 1), (1, 0), (0, 1)]
    return mismatch is None or any(
        is_within_edit_distance(left[mismatch + a :], right[mismatch + b :], edits - 1)
        for a, b in steps
    )


def deduplicate_lines_brute_force(rows, edits=2, chars=10):
    def is_near_duplicate(line, other):
        return is_within_edit_distance(
            line, other, min(edits, max(len(line), len(other)) // chars)
        )

    seen = set()
    for doc_id, text in sorted(rows):
        retained_lines = []
        for raw_line in text.split("\n"):
            line = raw_line.strip(" \t\r")
            if not line or not (
                line in seen or any(is_near_duplicate(line, other) for other in seen)
            ):
                retained_lines.append(raw_line)
            seen.add(line)
        n_lines = text.count("\n") + 1
        yield doc_id, n_lines, n_lines - len(retained_lines), "\n".join(retained_lines)


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_distance_matches_levenshtein_and_near_duplicates_share_blocking_keys(
    spark, edits
):
    rng = random.Random(15)
    texts = [
        "".join(rng.choices("ab😀é", k=rng.randrange(0, 90, 3))) for _ in range(1500)
    ]
    pairs = [(text, edited(rng, text, rng.randrange(edits + 4))) for text in texts]
    pairs = table(
        spark, [sorted(pair, key=len) for pair in pairs], PAIR_SCHEMA
    ).repartition(2)
    left, right = col("left"), col("right")
    threshold = EditThreshold(edits, 6)
    left_length = length(left)
    index_keys = F.slice(segment_keys(left, left_length, threshold), 1, edits + 1)
    random_offsets = (pmod(F.hash(left, lit(i)), left_length + 1) for i in range(edits))
    n_splits = threshold.as_shorter(left_length)
    split_points = [
        when(i < n_splits, offset).otherwise(left_length)
        for i, offset in enumerate(random_offsets)
    ]
    left_keys, right_keys = (
        keys_at_cuts(text, length(text), col("cuts"), threshold)
        for text in (left, right)
    )
    result_df = pairs.withColumn(
        "cuts", sort_array(array(lit(0), *split_points, left_length))
    ).select(
        levenshtein(left, right),
        threshold.as_longer(length(right)),
        bounded_edit_distance(left, right, edits),
        bounded_edit_distance(right, left, edits),
        bit_count(signature(left).bitwiseXOR(signature(right))),
        arrays_overlap(index_keys, segment_keys(right, length(right), threshold)),
        arrays_overlap(
            F.filter(left_keys, lambda key: key["in_place"])["key"], right_keys["key"]
        ),
        arrays_overlap(alphabet_keys(left, edits), alphabet_keys(right, edits)),
    )
    for (
        distance,
        max_distance,
        forward,
        backward,
        hamming_distance,
        *key_overlaps,
    ) in result_df.collect():
        assert (
            forward == backward == min(distance, edits + 1)
            and hamming_distance <= 4 * distance
        )
        assert all(key_overlaps) or not 0 < distance <= max_distance


def make_near_duplicate_rows():
    rng = random.Random(16)
    base_lines = [generate_text(rng, size) for size in (1, 3, 4, 6, 30)]

    def generate_line():
        templated = f"posted in the general forum by {rng.randrange(10**5)}"
        return rng.choice(
            [
                "",
                templated,
                generate_text(rng, 5),
                edited(rng, rng.choice(base_lines), rng.randrange(5)),
            ]
        )

    return [
        (doc_id, "\n".join(generate_line() for _ in range(5)))
        for doc_id in rng.sample(range(500), 120)
    ]


def test_line_deduplication_matches_brute_force(spark):
    rows = make_near_duplicate_rows()
    result_df = remove_repeated_lines(table(spark, rows), max_edits=3, chars_per_edit=4)
    actual = result_df.select("doc_id", "n_lines", "n_removed", "text").collect()
    assert sorted(actual) == list(deduplicate_lines_brute_force(rows, edits=3, chars=4))


@pytest.mark.usefixtures("like_a_cluster")
def test_bucket_splitting_and_shuffle_joins_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lines, "CROWDED_LINES", 3)
    monkeypatch.setattr(lines, "TILE_LINES", 8)
    rows = make_near_duplicate_rows()
    result_df = remove_repeated_lines(table(spark, rows)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )
    assert sorted(result_df.collect()) == list(deduplicate_lines_brute_force(rows))


def test_line_deduplication_handles_edge_cases(spark):
    line = "twenty characters ok"
    long_line = generate_text(random.Random(17), 20_000)
    cases = [
        (1, f"{line}\n\nshort\n\n  {line}\r\nshirt", f"{line}\n\nshort\n\nshirt", [4]),
        (2, f"{line}ay\n{line}ay!!\n{line[:-1]}\n{line[:-3]}", line[:-3], [0, 1, 2]),
        (8, "read more\nread mole\nread more!", "read more\nread mole", [2]),
        *[(3, "once\nshort", "once", [1])] * 2,
        (4, None, None, []),
        (5, "", "", []),
        (6, long_line, long_line, []),
        (7, f"x{long_line}y\nxxx{long_line}yyy", f"xxx{long_line}yyy", [0]),
        (None, "once\nlast", "last", [0]),
    ]
    documents = with_clashing_columns(table(spark, [case[:2] for case in cases]))
    result_df = remove_repeated_lines(documents)
    assert set(result_df.columns) == {*documents.columns, "n_lines"}
    actual = [
        (row.doc_id, row.text, *row.removed_lines, row.id, row.version)
        for row in result_df.collect()
    ]
    expected = [
        (doc_id, text, *removed, "mine", "mine") for doc_id, _, text, removed in cases
    ]
    assert Counter(actual) == Counter(expected)


def test_duplicate_rows_are_compared_only_once(spark, monkeypatch):
    entry_counts = []
    original_near_repeats = lines._near_repeats

    def spy_near_repeats(entries, threshold):
        entry_counts.append(entries.count())
        return original_near_repeats(entries, threshold)

    monkeypatch.setattr(lines, "_near_repeats", spy_near_repeats)
    line = "a line that is long enough to be edited"
    for copies in (1, 5000):
        documents = table(spark, [(1, line), *[(None, f"{line}!\nown")] * copies])
        text_counts = remove_repeated_lines(documents).groupBy("text").count()
        assert dict(text_counts.collect()) == {line: 1, "own": copies}
    assert entry_counts[0] == entry_counts[1]


def test_templated_lines_generate_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_near_repeats = lines._near_repeats

    def spy_near_repeats(entries, threshold):
        candidate_counts.append(entries.agg(F.sum("owners")).first()[0])
        return original_near_repeats(entries, threshold)

    monkeypatch.setattr(lines, "_near_repeats", spy_near_repeats)
    rng = random.Random(18)
    codes = [f"{rng.randrange(10**18):018}" for _ in range(5000)]
    codes += [edited(rng, code, 2, "0123456789") for code in codes[:300]]
    template = (
        "Your parcel {} is on its way and should reach you within three working days."
    )
    result_df = remove_repeated_lines(
        table(spark, enumerate(map(template.format, codes)))
    )
    removed_df = result_df.filter("n_removed = 1").select("doc_id")
    assert sorted(row.doc_id for row in removed_df.collect()) == list(range(5000, 5300))
    assert candidate_counts[0] < 100 * len(codes)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []


def test_corpus_deduplication_matches_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert sorted(deduplicated_lines(spark, small_dir).collect()) == list(
        deduplicate_lines_brute_force(rows)
    )
