"""Detect license texts and notices by aligning license templates against each full document.

Notices are aligned in both directions from each occurrence of one of their pivot words. Full
licenses are too long for that, so they are aligned where their unique word trigrams cluster.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_overlap,
    coalesce,
    lit,
    size,
    struct,
    when,
)

from stayscope.llm.alignment import align
from stayscope.llm.arrays import rolling_hashes, prefix_sums
from stayscope.llm.frames import SelfContainedModel, with_struct_fields
from stayscope.llm.license_tags import SPDX_TAG, parse_license_tags
from stayscope.llm.license_templates import (
    FAMILIES,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    Template,
)
from stayscope.llm.words import Words, iter_passages, map_texts
from stayscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_COVERAGE = 0.8
# Maximum words spanned per aligned word, so that scattered words do not match as a license.
MAX_SPAN_RATIO = 2
# Fraction of a span that adjacent matches may overlap, as both can align a word between them.
OVERLAP_TOLERANCE = 0.05
# Longer templates are full texts, aligned where this fraction of their trigrams agree on an offset.
NOTICE_WORDS = 300
MIN_TRIGRAM_SHARE = 0.05
# "All rights reserved" within this many characters of a grant is just part of its copyright line.
MAX_GRANT_DISTANCE = 1000
UNKNOWN_FAMILY = "unknown"

_FILTER_BITS = 23
_FINDINGS_SCHEMA = "array<struct<license string, start long, end long, coverage double, binding boolean>>"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
        "binding": pa.bool_(),
    }
)


class _Match(NamedTuple):
    """A template match. Its end-exclusive span starts as word offsets, later character offsets."""

    start: int
    end: int
    aligned: int
    coverage: float
    license: str


def _hash_words(text: str) -> list[int]:
    return Words.normalised(pa.array([text])).hashes().tolist()


@dataclass(frozen=True)
class _Pattern:
    """A template as word hashes; ``pivot`` is the index of the word that anchors the alignment."""

    license: str
    words: list[int]
    key_words: frozenset[int]
    pivot: int

    def match(
        self, hashes: np.ndarray, anchor: int, min_coverage: float
    ) -> _Match | None:
        """Align the template in both directions, with its pivot at word index ``anchor``."""
        start = max(anchor - MAX_SPAN_RATIO * (self.pivot + 1), 0)
        before = hashes[start:anchor][::-1].tolist()
        after = hashes[
            anchor : anchor + MAX_SPAN_RATIO * (len(self.words) - self.pivot)
        ].tolist()
        present = {*before, *after}
        min_words = min_coverage * len(self.words)
        if (
            not self.key_words <= present
            or sum(word in present for word in self.words) < min_words
        ):
            return None
        backward = align(before, self.words[: self.pivot][::-1])
        forward = align(after, self.words[self.pivot :])
        aligned = [anchor - 1 - i for i, _ in backward[::-1]] + [
            anchor + i for i, _ in forward
        ]
        return _validate_alignment(self, hashes, aligned, min_coverage)


def _validate_alignment(
    template: "_Pattern | _FullText",
    hashes: np.ndarray,
    aligned: list[int],
    min_coverage: float,
) -> _Match | None:
    """Return a match if the ``aligned`` words pass the coverage, span and keyword checks."""
    if len(aligned) < min_coverage * len(template.words):
        return None
    is_compact = aligned[-1] - aligned[0] < MAX_SPAN_RATIO * len(aligned)
    if not is_compact or not template.key_words <= {*hashes[aligned].tolist()}:
        return None
    coverage = len(aligned) / len(template.words)
    return _Match(aligned[0], aligned[-1] + 1, len(aligned), coverage, template.license)


def _build_patterns(template: Template, min_coverage: float) -> list[_Pattern]:
    """Build one pattern per pivot, with enough pivots that every match contains at least one.

    Every match contains the keywords, so the first one suffices unless it is a number, which is too
    common to anchor on. Otherwise use the most distinctive words, one more than a match may omit.
    """
    words = _hash_words(template.text)
    keywords = _hash_words(template.key_words)
    if not words or not set(keywords) <= set(words):
        raise ValueError(
            f"a template of {template.license} needs a text that has its key words"
        )
    if keywords and not template.key_words.lstrip()[0].isdigit():
        pivots = [i for i, word in enumerate(words) if word == keywords[0]]
    else:
        counts = Counter(words)
        lengths = Words.normalised(pa.array([template.text])).lengths
        ranked = sorted(range(len(words)), key=lambda i: -lengths[i] / counts[words[i]])
        pivots = ranked[: len(words) - math.ceil(min_coverage * len(words)) + 1]
    return [
        _Pattern(template.license, words, frozenset(keywords), pivot)
        for pivot in pivots
    ]


class _FullTextTemplate:
    """A long template as word hashes; ``triples`` holds its unique trigram hashes, sorted."""

    def __init__(self, template: Template) -> None:
        self.license = template.license
        self.words = _hash_words(template.text)
        self.key_words = frozenset(_hash_words(template.key_words))
        trigrams, positions, counts = np.unique(
            rolling_hashes(np.array(self.words, np.uint64), 3),
            return_index=True,
            return_counts=True,
        )
        self.triples = trigrams[counts == 1]
        self.places = positions[counts == 1]
        self.needed = max(MIN_TRIGRAM_SHARE * len(self.triples), 1)

    def regions(self, trigrams: np.ndarray) -> Iterator[slice]:
        """Yield candidate regions of a text. Each shared trigram votes for a start offset."""
        shared = np.flatnonzero(np.isin(trigrams, self.triples))
        bin_width = len(self.words) // 5
        votes = shared - self.places[np.searchsorted(self.triples, trigrams[shared])]
        bins, counts = np.unique(votes // bin_width, return_counts=True)
        bins = bins[counts >= self.needed]
        for run in (
            np.split(bins, np.flatnonzero(np.diff(bins) > 2) + 1) if len(bins) else ()
        ):
            first, last = (
                int(np.median(votes[votes // bin_width == b])) for b in run[[0, -1]]
            )
            for margin in (0, bin_width // 2):
                yield slice(
                    max(first - margin, 0), max(last + len(self.words) + margin, 0)
                )

    def match(
        self, hashes: np.ndarray, region: slice, min_coverage: float
    ) -> _Match | None:
        aligned = [
            region.start + i for i, _ in align(hashes[region].tolist(), self.words)
        ]
        return _validate_alignment(self, hashes, aligned, min_coverage)


def _resolve_overlaps(matches: Iterable[_Match]) -> list[_Match]:
    """Resolve overlaps by highest aligned words x coverage, then shortest span, then position."""
    ranked = sorted(
        matches, key=lambda m: (-m.aligned * m.coverage, m.end - m.start, m.start)
    )
    covered = np.zeros(max((match.end for match in ranked), default=0), np.bool_)
    selected = []
    for match in ranked:
        if covered[match.start : match.end].mean() <= OVERLAP_TOLERANCE:
            covered[match.start : match.end] = True
            selected.append(match)
    return selected


def _build_findings(matches: Iterable[_Match], tagged_text: str) -> list[tuple]:
    """Return ``license, start, end, coverage, binding`` per match and SPDX tag, in text order."""
    findings = [
        (m.license, m.start, m.end, m.coverage, True)
        for m in _resolve_overlaps(matches)
    ]
    findings += [
        (*tag, 1.0, binding) for *tag, binding in parse_license_tags(tagged_text)
    ]
    near_grant = np.zeros(
        max((end for _, _, end, _, _ in findings), default=0), np.bool_
    )
    for name, start, end, _, _ in findings:
        if name != ALL_RIGHTS_RESERVED:
            near_grant[
                max(start - MAX_GRANT_DISTANCE, 0) : end + MAX_GRANT_DISTANCE
            ] = True
    return [
        (
            name,
            start,
            end,
            coverage,
            binding and not (name == ALL_RIGHTS_RESERVED and near_grant[start]),
        )
        for name, start, end, coverage, binding in sorted(
            findings, key=lambda finding: finding[1]
        )
    ]


class LicenseScanner:
    """Indexes license templates so that alignment runs only at candidate positions in a text."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        if not 0 < min_coverage <= 1:
            raise ValueError("min_coverage must be above 0 and at most 1")
        self.min_coverage = min_coverage
        self.by_pivot = defaultdict(list)
        self.full_texts = []
        self.longest = 0
        self.maybe_triple = np.zeros(1 << _FILTER_BITS, np.bool_)
        for template in templates:
            num_words = len(_hash_words(template.text))
            self.longest = max(self.longest, num_words)
            if num_words > NOTICE_WORDS:
                self.full_texts.append(_FullTextTemplate(template))
                self.maybe_triple[
                    self.full_texts[-1].triples >> (64 - _FILTER_BITS)
                ] = True
            else:
                for pattern in _build_patterns(template, min_coverage):
                    self.by_pivot[pattern.words[pattern.pivot]].append(pattern)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of findings for each text in a batch."""
        matches = defaultdict(list)
        for words in iter_passages(
            texts, Words.normalised, MAX_SPAN_RATIO * (self.longest + 1)
        ):
            for row, match in self._matches(words):
                matches[row].append(match)
        tagged = np.flatnonzero(
            pc.match_substring(texts, SPDX_TAG, ignore_case=True)
        ).tolist()
        tagged_texts = dict(
            zip(tagged, texts.take(pa.array(tagged, pa.int64())).to_pylist())
        )
        results = [[] for _ in range(len(texts))]
        for row in {*matches, *tagged}:
            results[row] = _build_findings(matches[row], tagged_texts.get(row, ""))
        return pa.array(results, pa.list_(_FINDING_ARROW_TYPE))

    def _matches(self, words: Words) -> Iterator[tuple[int, _Match]]:
        """Yield ``(row index, match)`` pairs, with spans converted to character offsets."""
        hashes, bounds = words.hashes(), words.bounds
        candidates = chain(
            self._notices(hashes, bounds), self._full_texts(hashes, bounds)
        )
        if matches := [(row, match) for row, match in candidates if match]:
            char_offsets = prefix_sums(
                np.frombuffer(words.data, np.uint8) & 0xC0 != 0x80
            )
            starts = char_offsets[words.starts]
            ends = char_offsets[words.starts + words.lengths]
            for row, match in matches:
                origin = char_offsets[words.text_bounds[row]] - words.characters_before
                start = starts[bounds[row] + match.start]
                end = ends[bounds[row] + match.end - 1]
                yield row, match._replace(start=start - origin, end=end - origin)

    def _notices(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        pivots = np.flatnonzero(
            pc.is_in(hashes, pa.array(list(self.by_pivot), pa.uint64()))
        )
        rows = np.searchsorted(bounds, pivots, "right") - 1
        for position, row in zip(pivots.tolist(), rows.tolist()):
            row_hashes = hashes[bounds[row] : bounds[row + 1]]
            for pattern in self.by_pivot[int(hashes[position])]:
                yield row, pattern.match(
                    row_hashes, position - int(bounds[row]), self.min_coverage
                )

    def _full_texts(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        trigrams = rolling_hashes(hashes, 3)
        filter_hits = np.flatnonzero(self.maybe_triple[trigrams >> (64 - _FILTER_BITS)])
        hit_counts = np.diff(np.searchsorted(filter_hits, bounds))
        for template in self.full_texts:
            long_enough = np.diff(bounds) >= self.min_coverage * len(template.words)
            for row in np.flatnonzero(
                long_enough & (hit_counts >= template.needed)
            ).tolist():
                row_slice = slice(bounds[row], bounds[row + 1])
                for region in template.regions(trigrams[row_slice]):
                    yield row, template.match(
                        hashes[row_slice], region, self.min_coverage
                    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    text_col: str = "text",
) -> DataFrame:
    """Add ``license_matches``, an array of ``license, start, end, coverage, binding`` in text order.

    Coverage is the fraction of a template's words that align, ignoring case and punctuation.
    Offsets are in code points, end exclusive. Overlaps are resolved in favour of the longest and
    most complete match, then the shortest span, then the earliest, so a full license text
    suppresses the licenses it only mentions. SPDX tags are also parsed. A match is ``binding``
    unless it is the stricter operand of an ``OR``, or an "All rights reserved" near a grant.

    Null or empty text has no matches, duplicate rows get identical matches, an existing column of
    the same name is replaced, and empty input gives empty output. Long texts are scanned in
    overlapping passages, using a few times their size in memory. No shuffle is required.
    """
    local_scanner = LicenseScanner(templates, min_coverage)
    scanner = documents.sparkSession.sparkContext.broadcast(
        SelfContainedModel(local_scanner)
    )
    matches = map_texts(
        lambda texts: scanner.value.scan(texts), _FINDINGS_SCHEMA, documents[text_col]
    )
    return with_struct_fields(documents, struct(matches.alias("license_matches")))


def strictest_family(matches: Column) -> Column:
    """Return the most restrictive family among the binding ``license_matches``, or null if none.

    Any license not listed in ``FAMILIES`` gives ``unknown``, because it needs manual review.
    """
    licenses = F.filter(matches, lambda match: match["binding"])["license"]
    unlisted = array_except(licenses, lit(list(chain(*FAMILIES.values()))))
    return coalesce(
        when(size(unlisted) > 0, UNKNOWN_FAMILY),
        *(
            when(arrays_overlap(licenses, lit(members)), family)
            for family, members in reversed(FAMILIES.items())
        ),
    )
