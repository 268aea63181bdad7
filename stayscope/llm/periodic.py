"""Detect and collapse periodic runs (repetition loops) in text using string synchronising sets.

A run is a maximal sequence of words that repeats with some minimal period. Periods below
``MIN_SCALE`` are detected by comparing the words with a shifted copy. Longer periods are detected
at doubling scales. At scale ``t``, hashing samples about one position in ``t / 2``, based only on
the ``2 t`` words that start there (Kempa and Kociumaka, 2019). A run with four repeats of a period
from ``t`` to ``2 t - 1`` therefore contains two sampled positions, one period apart, with equal
contexts. Hashes only generate candidate pairs, which are then verified against the actual words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from stayscope.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    owners,
    rolling_hashes,
    prefix_sums,
)
from stayscope.llm.frames import with_struct_fields
from stayscope.llm.words import Words, map_texts
from stayscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_WORDS = 6
# With fewer repeats, a run may be too short to contain two full contexts one period apart.
MIN_REPEATS = 4
MIN_SCALE = 8

_RESULT_SCHEMA = (
    "n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "n_removed long, collapsed_text string"
)
_SENTINEL_HASH = np.iinfo(np.uint64).max


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def short_period_runs(symbols: np.ndarray) -> np.ndarray:
    """Return ``start, end, period`` for each run with a period below ``MIN_SCALE``."""
    runs_by_period = []
    for period in range(1, MIN_SCALE):
        edges = np.diff(
            symbols[period:] == symbols[:-period], prepend=False, append=False
        )
        starts, ends = np.flatnonzero(edges).reshape(-1, 2).T
        candidates = np.column_stack(
            [starts, ends + period, np.full(len(starts), period)]
        )
        runs_by_period.append(
            candidates[ends + period - starts >= MIN_REPEATS * period]
        )
    runs = np.concatenate(runs_by_period)
    # Deduplicate by span, since multiples of a run's period match the same span.
    return runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]


def synchronising_positions(
    window_hashes: np.ndarray, scale: int, runs: np.ndarray
) -> np.ndarray:
    """Return positions where the minimum of the next ``scale + 1`` hashes is the first or last.

    Windows inside highly periodic ``runs`` are excluded, as they would all tie and be selected.
    """
    starts, ends, periods = runs.T
    is_highly_periodic = (MIN_REPEATS * periods <= scale) & (ends - starts >= scale)
    excluded = _coverage_mask(
        len(window_hashes),
        starts[is_highly_periodic],
        ends[is_highly_periodic] - scale + 1,
    )
    ranks = np.where(excluded, _SENTINEL_HASH, window_hashes >> 1)
    min_ranks = _sliding_minimum(ranks, scale + 1)
    min_at_boundary = (min_ranks == ranks[:-scale]) | (min_ranks == ranks[scale:])
    return np.flatnonzero(min_at_boundary & (min_ranks != _SENTINEL_HASH))


def _find_candidate_periods(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> list[tuple[int, int]]:
    """Return sorted ``period, position`` pairs where a context recurs at a period of this scale."""
    order = np.argsort(context_hashes, kind="stable")
    positions = positions[order]
    context_hashes = context_hashes[order]
    periods = np.diff(positions)
    is_candidate = (
        (context_hashes[1:] == context_hashes[:-1])
        & (periods >= scale)
        & (periods < 2 * scale)
    )
    return sorted(
        zip(periods[is_candidate].tolist(), positions[:-1][is_candidate].tolist())
    )


def _periodic_match_length(symbols: np.ndarray, period: int) -> int:
    """Count the leading symbols equal to those one period later, in time linear in that count."""
    n_matched = 0
    step = 4 * period
    limit = len(symbols) - period
    while n_matched < limit:
        stop = min(n_matched + step, limit)
        mismatches = (
            symbols[n_matched:stop] != symbols[n_matched + period : stop + period]
        )
        if mismatches.any():
            return n_matched + int(mismatches.argmax())
        n_matched, step = stop, 2 * step
    return n_matched


def _verify_candidates(
    symbols: np.ndarray, candidates: list[tuple[int, int]]
) -> np.ndarray:
    """Extend candidates in both directions, once per span, and keep those with enough repeats.

    A candidate's period is minimal: with a shorter one, its context would have recurred earlier.
    """
    runs, scanned_until = [], (0, 0)
    for period, position in candidates:
        if (period, position + period) < scanned_until:
            continue
        start = position - _periodic_match_length(
            symbols[: position + period][::-1], period
        )
        end = position + period + _periodic_match_length(symbols[position:], period)
        scanned_until = (period, end)
        if end - start >= MIN_REPEATS * period:
            runs.append((start, end, period))
    return np.array(runs, np.int64).reshape(-1, 3)


def find_runs(symbols: np.ndarray, max_length: int) -> np.ndarray:
    """Return ``start, end, period`` of all runs up to ``max_length``, sorted by start and period."""
    runs = short_period_runs(symbols)
    scale = MIN_SCALE
    window_hashes = rolling_hashes(
        mix64(symbols.astype(np.uint64) + GOLDEN_GAMMA), scale
    )
    while MIN_REPEATS * scale <= max_length:
        context_hashes = mix64(
            window_hashes[:-scale] * GOLDEN_GAMMA + window_hashes[scale:]
        )
        positions = synchronising_positions(window_hashes, scale, runs)
        runs = np.vstack(
            [
                runs,
                _verify_candidates(
                    symbols,
                    _find_candidate_periods(
                        positions, context_hashes[positions], scale
                    ),
                ),
            ]
        )
        window_hashes, scale = context_hashes, 2 * scale
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text word counts."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return tokens.flatten().filter(is_word), np.bincount(
        text_indices, minlength=len(texts)
    )


def _find_runs_by_text(
    words: pa.Array, word_counts: np.ndarray, min_words: int, min_repeats: float
) -> tuple[np.ndarray, ...]:
    """Return each run's text index, start, end and period, using batch-wide word offsets."""
    offsets = prefix_sums(word_counts)
    text_indices = np.arange(len(word_counts))
    # Append a unique sentinel to each text so that runs cannot cross text boundaries.
    symbols = np.insert(
        words.dictionary_encode().indices.to_numpy(), offsets[1:], -1 - text_indices
    )
    runs = find_runs(symbols, word_counts.max())
    is_long_enough = runs[:, 1] - runs[:, 0] >= np.maximum(
        min_words, min_repeats * runs[:, 2]
    )
    starts, ends, periods = runs[is_long_enough].T
    run_text_indices = np.searchsorted(offsets[1:] + text_indices, starts)
    return run_text_indices, starts - run_text_indices, ends - run_text_indices, periods


def _validate_min_repeats(min_repeats: float) -> None:
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"runs of fewer than {MIN_REPEATS} periods cannot all be found"
        )


def _collapse_runs_batch(
    texts: pa.Array, min_words: int, min_repeats: float
) -> pa.Array:
    words, word_counts = _split(texts)
    text_indices, starts, ends, periods = _find_runs_by_text(
        words, word_counts, min_words, min_repeats
    )
    offsets = prefix_sums(word_counts)
    keep_mask = ~_coverage_mask(len(words), starts + periods, ends)
    n_kept = np.bincount(owners(word_counts)[keep_mask], minlength=len(texts))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - starts, periods],
        ["start", "length", "period"],
    )
    return pa.StructArray.from_arrays(
        [
            word_counts,
            to_list_array(spans, np.bincount(text_indices, minlength=len(texts))),
            word_counts - n_kept,
            pc.binary_join(to_list_array(words.filter(keep_mask), n_kept), " "),
        ],
        ["n_words", "runs", "n_removed", "collapsed_text"],
    )


def collapse_periodic_runs(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    min_repeats: float = MIN_REPEATS,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``runs``, ``n_removed`` and ``collapsed_text`` columns for each text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` lists the
    ``start, length, period`` of all runs of at least ``min_words`` words and ``min_repeats``
    periods, sorted by start and then period; runs may overlap or nest. The collapsed text drops
    every word past the first period of any run and joins the remaining words with single spaces.

    Null text is treated as empty: no words, no runs and an empty collapsed text. Duplicate rows get
    the same result, existing output columns are overwritten, and empty input gives empty output.
    No shuffle is required. Each text is processed in full, using about 100 bytes per word.
    """
    _validate_min_repeats(min_repeats)
    collapsed = map_texts(
        lambda texts: _collapse_runs_batch(texts, min_words, min_repeats),
        _RESULT_SCHEMA,
        documents[text_col],
    )
    return with_struct_fields(documents, collapsed)


def _remove_loops_batch(
    texts: pa.Array, is_null: pa.Array, min_words: int, min_repeats: float
) -> pa.Array:
    text_indices, starts, ends, periods = _find_runs_by_text(
        *_split(texts), min_words, min_repeats
    )
    words = Words.verbatim(texts)
    data = np.frombuffer(words.data, np.uint8)
    word_ends = words.starts + words.lengths
    byte_bounds = (
        words.starts[starts],
        word_ends[starts + periods - 1],
        word_ends[ends - 1],
    )

    keep_mask = ~_coverage_mask(len(data), *byte_bounds[1:])
    keep_mask[words.text_bounds[1:] - 1] = False
    sizes = np.add.reduceat(keep_mask, words.text_bounds[:-1], dtype=np.int32)
    offsets = prefix_sums(sizes).astype(np.int32)
    cleaned_texts = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data[keep_mask])
    )

    continuation_offsets = np.flatnonzero(data >> 6 == 0b10)
    text_starts, *char_bounds = (
        pos - np.searchsorted(continuation_offsets, pos)
        for pos in (words.text_bounds[text_indices], *byte_bounds)
    )
    loops = pa.StructArray.from_arrays(
        [pos - text_starts for pos in char_bounds], ["start", "cut", "end"]
    )
    return pa.StructArray.from_arrays(
        [
            pc.if_else(is_null, None, cleaned_texts),
            to_list_array(loops, np.bincount(text_indices, minlength=len(texts))),
        ],
        ["text", "loops"],
    )


def remove_loops(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    min_repeats: float = MIN_REPEATS,
    text_col: str = "text",
) -> DataFrame:
    """Remove the same words as ``collapse_periodic_runs`` while preserving text formatting.

    Each word is removed with its preceding whitespace, so line breaks and indentation outside loops
    are preserved, and text without loops is unchanged except for invalid UTF-8. ``loops`` gives
    each run's code point offsets in the original text: the first period spans ``start`` to ``cut``,
    and the removed text spans ``cut`` to ``end``.

    Null text stays null and has no loops. Duplicate rows get the same result, an existing ``loops``
    column is overwritten, and empty input gives empty output. No shuffle is required. Each text is
    processed in full, using about 100 bytes per word.
    """
    _validate_min_repeats(min_repeats)
    text = documents[text_col]
    loops_ddl = "loops array<struct<start: long, cut: long, end: long>>"
    cleaned = map_texts(
        lambda *arrays: _remove_loops_batch(*arrays, min_words, min_repeats),
        f"text string, {loops_ddl}",
        text,
        isnull(text),
    )
    return with_struct_fields(
        documents, cleaned.cast(f"struct<`{text_col}` string, {loops_ddl}>")
    )
