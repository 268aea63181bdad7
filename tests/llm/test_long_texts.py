"""Tests that long texts are processed in chunks, keeping memory a small multiple of input size."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from stayscope.llm.cues import _count_features, build_cue_matrix
from stayscope.llm.decontamination import BenchmarkIndex, MatchConfig
from stayscope.llm.language import NGrams
from stayscope.llm.license_templates import TEMPLATES
from stayscope.llm.licenses import LicenseScanner
from tests.llm.made_up import generate_text

LICENSE_SUFFIX = "released under the MIT License"


def counts_every_ngram(texts):
    total_ngrams = sum(counts.sum() for _, _, counts in NGrams().count(texts))
    return total_ngrams == 3 * (len(texts[0].as_py()) + 1)


def finds_the_item(texts):
    return (
        len(
            BenchmarkIndex(
                np.arange(1), pa.array([LICENSE_SUFFIX]), MatchConfig()
            ).search(texts)
        )
        == 1
    )


def finds_the_license(texts):
    return LicenseScanner(TEMPLATES, 0.8).scan(texts).flatten().field(
        "license"
    ).tolist() == ["MIT"]


def finds_the_cues(texts):
    cues, _, _ = _count_features(pa.array([LICENSE_SUFFIX]))
    return len(build_cue_matrix(texts, cues)[0]) == len(cues)


@pytest.mark.parametrize(
    "reads_all", [counts_every_ngram, finds_the_item, finds_the_license, finds_the_cues]
)
def test_50_mb_text_is_fully_processed_in_bounded_memory(reads_all):
    texts = pa.array(
        [f"{generate_text(random.Random(1), 130_000)}\n" * 50 + LICENSE_SUFFIX]
    )
    tracemalloc.start()
    try:
        assert reads_all(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert texts.nbytes > 50e6 and peak_bytes < 4 * texts.nbytes
