"""Tests for patience alignment and license scanning. The modified notices are synthetic."""

import pickle
import random
import re
import subprocess
import sys
from itertools import combinations, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stayscope.llm import words as splitting
from stayscope.llm.alignment import align, longest_increasing_subsequence
from stayscope.llm.frames import SelfContainedModel
from stayscope.llm.license_templates import (
    FULL_TEXTS,
    NOTICES,
    ALL_RIGHTS_RESERVED,
    Template,
)
from stayscope.llm.licenses import LicenseScanner, scan_licenses, strictest_family
from stayscope.llm.queries import license_findings
from stayscope.sources.tables import read_table
from tests.llm.made_up import generate_text, table, with_clashing_columns


def collect_license_matches(spark, texts, **options):
    scanned_df = scan_licenses(
        with_clashing_columns(table(spark, [(None, text) for text in texts])), **options
    )
    return [
        [
            (match.license, text[match.start : match.end], match.coverage)
            for match in matches
        ]
        for text, matches in scanned_df.select("text", "license_matches").collect()
    ]


@settings(deadline=None, database=None)
@given(st.permutations(range(7)))
def test_increasing_subsequence_has_maximum_length(values):
    lis = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert lis == sorted(lis) and tuple(lis) in combinations(values, len(lis))
    assert all(
        list(longer) != sorted(longer) for longer in combinations(values, len(lis) + 1)
    )


@settings(deadline=None, database=None)
@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[left] == template[right] for left, right in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_repeated_words_become_anchors_within_gaps():
    assert align("1a2X3a4", "5a6X7a8") == [(1, 1), (3, 3), (5, 5)]


def test_each_notice_matches_only_its_own_template(spark):
    rng = random.Random(19)
    texts = [
        f"{generate_text(rng, 30)}\n{template.text}\n{generate_text(rng, 30)}"
        for template in NOTICES
    ]
    assert collect_license_matches(spark, texts) == [
        [(template.license, template.text.rstrip("."), 1.0)] for template in NOTICES
    ]


def test_scan_handles_reworded_repeated_scattered_and_edge_case_texts(spark):
    scattered = f" {generate_text(random.Random(20), 9)} ".join(
        "under the MIT License".split()
    )
    cases = {
        None: [],
        "": [],
        scattered: [],
        "License MIT the under": [],
        "under the Apache License, Version 1.0": [],
        "İ😀 “ALL RIGHTS RESERVED” all rights reserved": [
            (ALL_RIGHTS_RESERVED, "ALL RIGHTS RESERVED", 1.0),
            (ALL_RIGHTS_RESERVED, "all rights reserved", 1.0),
        ],
        "Given under the terms of the MIT license.": [
            ("MIT", "under the terms of the MIT license", 1.0)
        ],
        "é " * 300_000
        + "under the Apache License 2.0": [
            ("Apache-2.0", "under the Apache License 2.0", 6 / 7)
        ],
    }
    assert collect_license_matches(spark, [*cases, *cases]) == [*cases.values()] * 2
    assert collect_license_matches(spark, []) == []


def get_notice_text(name):
    return next(template.text for template in NOTICES if template.license == name)


def test_license_paragraph_matching_tolerates_single_word_changes(spark):
    cases = {
        get_notice_text("MIT").replace("sublicense", variant): "MIT"
        for variant in ("sub license", "sublicence")
    }
    cases[get_notice_text("GPL-3.0").replace("GNU", "")] = "GPL-3.0"
    for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
        words = get_notice_text(name).split()
        for i in range(len(words)):
            cases[" ".join([*words[:i], "changed", *words[i + 1 :]])] = name
    actual = [
        [match[0] for match in matches]
        for matches in collect_license_matches(spark, cases)
    ]
    assert actual == [[name] for name in cases.values()]


def test_template_matches_any_word_subset_at_min_coverage(spark):
    words = "copying remains strictly limited to use inside our own walls".split()
    texts = [" ".join(subset) for subset in combinations(words, 8)]
    actual = collect_license_matches(
        spark, texts, templates=[Template("House", " ".join(words))]
    )
    assert actual == [[("House", text, 0.8)] for text in texts]


def test_rejects_paragraphs_with_wrong_name_wrong_version_or_missing_clause(spark):
    texts = [
        get_notice_text("GPL-3.0").replace("3", "1"),
        get_notice_text("Apache-2.0").replace("Apache", "Educational Community"),
        get_notice_text("ISC").partition(", provided")[0],
    ]
    assert collect_license_matches(spark, texts) == [[], [], []]


def test_supports_custom_templates_and_min_coverage(spark):
    templates = [Template("House", "for use inside our own walls only", "walls")]
    actual = collect_license_matches(
        spark, ["For use within our walls only"], templates=templates, min_coverage=0.7
    )
    assert actual == [[("House", "For use within our walls only", 5 / 7)]]


def test_license_findings_match_corpus_notices(spark, data_dir):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "under the MIT License",
    }
    findings_df = license_findings(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    families = {}
    for row in findings_df.collect():
        assert row.licenses == ",".join(
            name for name, phrase in notices.items() if phrase in row.text
        )
        families[row.licenses] = row.family
    assert [families[name] for name in ("", "MIT", "GPL-3.0")] == [
        None,
        "permissive",
        "copyleft",
    ]


def test_full_text_match_suppresses_nested_license_mentions(spark):
    rng = random.Random(25)
    names = [template.license for template in FULL_TEXTS]
    texts = [
        f"{generate_text(rng, 50)}\n{template.text}\n{generate_text(rng, 50)}"
        for template in FULL_TEXTS
    ]
    actual = [
        [(name, coverage) for name, _, coverage in doc_matches]
        for doc_matches in collect_license_matches(spark, texts)
    ]
    assert actual == [[(name, 1.0)] for name in names]

    def add_noise(text):
        return " ".join(
            rng.choice([word] * 27 + ["", "x", f"{word} x"]) for word in text.split()
        )

    combined_text = "\n".join(
        add_noise(template.text) for template in FULL_TEXTS for _ in range(2)
    )
    (matches,) = collect_license_matches(spark, [combined_text])
    assert [match[0] for match in matches] == [name for name in names for _ in range(2)]


def test_license_family_reflects_effective_terms(spark):
    reserved, tag = (
        "Copyright 2020 Nobody. All rights reserved.\n",
        "# SPDX-License-Identifier:",
    )
    cases = {
        reserved: ([ALL_RIGHTS_RESERVED], "restricted"),
        reserved
        + get_notice_text("BSD-3-Clause"): (
            [ALL_RIGHTS_RESERVED, "BSD-3-Clause"],
            "permissive",
        ),
        reserved
        + get_notice_text("Apache-2.0"): (
            [ALL_RIGHTS_RESERVED, "Apache-2.0"],
            "permissive",
        ),
        reserved
        + "far " * 300
        + get_notice_text("MIT"): ([ALL_RIGHTS_RESERVED, "MIT"], "restricted"),
        "Licensed under CC BY-NC 3.0": (["CC-BY-NC-3.0"], "restricted"),
        f"{tag} MIT OR GPL-3.0": (["MIT", "GPL-3.0"], "permissive"),
        f"{tag} MIT AND GPL-2.0+ */": (["MIT", "GPL-2.0"], "copyleft"),
        f"{tag} (GPL-2.0-only WITH Some-note OR ISC) AND cc0-1.0": (
            ["GPL-2.0", "ISC", "CC0-1.0"],
            "permissive",
        ),
        f"{tag} LicenseRef-House\nMIT": (["LicenseRef-House"], "unknown"),
        f"{tag} {'(' * 5000}MIT": (["MIT"], "permissive"),
        tag: ([], None),
    }
    result_df = scan_licenses(table(spark, enumerate(cases)))
    result_df = result_df.select(
        "license_matches.license", strictest_family(result_df.license_matches)
    )
    assert result_df.collect() == list(cases.values())


def test_match_offsets_are_preserved_across_chunk_boundaries(monkeypatch):
    rng = random.Random(26)
    scanner = LicenseScanner(NOTICES, 0.8)
    texts = pa.array(
        [
            " “İ” ".join(
                f"{generate_text(rng, 70)} {template.text}" for template in NOTICES[:20]
            )
        ]
    )
    unchunked_matches = scanner.scan(texts)
    monkeypatch.setattr(splitting, "PIECE_BYTES", 500)
    assert (
        scanner.scan(texts).equals(unchunked_matches)
        and len(unchunked_matches[0]) == 20
    )


def test_pivot_search_matches_brute_force_window_alignment():
    rng, outcomes = random.Random(27), []
    for name in ("ISC", "MIT"):
        template = re.findall(r"\w+", get_notice_text(name).lower())
        scanner = LicenseScanner([Template(name, get_notice_text(name))], 0.8)
        for _ in range(40):
            noisy_words = [rng.choice([word] * 9 + ["", "x"]) for word in template]
            words = " ".join(
                [
                    generate_text(rng, 15, "qz"),
                    *noisy_words,
                    generate_text(rng, 15, "qz"),
                ]
            ).split()
            windows = (
                words[start : start + 2 * len(template)] for start in range(len(words))
            )
            best_coverage = max(
                len(align(window, template)) for window in windows
            ) / len(template)
            coverages = [
                match["coverage"]
                for match in scanner.scan(pa.array([" ".join(words)]))[0]
            ]
            outcomes.append(best_coverage >= 0.8)
            assert (
                coverages[0].as_py() >= best_coverage
                if best_coverage >= 0.8
                else best_coverage > 0.75 or not coverages
            )
    assert 10 < sum(outcomes) < 70


def test_broadcast_scanner_works_without_package_installed():
    script = (
        "import pickle, sys, pyarrow; sys.modules['stayscope'] = None;"
        "assert pickle.load(sys.stdin.buffer).scan(pyarrow.array(['under CC0 1.0']))[0]"
    )
    pickled_scanner = pickle.dumps(
        SelfContainedModel(LicenseScanner(NOTICES + FULL_TEXTS, 0.8))
    )
    subprocess.run([sys.executable, "-c", script], input=pickled_scanner, check=True)
