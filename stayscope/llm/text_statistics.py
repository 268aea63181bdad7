"""Language-agnostic, document-level text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from stayscope.llm.arrays import owners, rolling_hashes
from stayscope.llm.words import PIECE_ROWS, Words, map_texts
from stayscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

# ASCII character classes, each measured as a fraction of a text's non-whitespace bytes.
CHARACTER_SHARES = {
    "upper_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit_share": b"0123456789",
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = (
    "words",
    "mean_word_length",
    "words_per_line",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    *CHARACTER_SHARES,
)

_BYTE_CLASS_TABLES = {
    name: bytes(byte in characters for byte in range(256))
    for name, characters in CHARACTER_SHARES.items()
}
_ROW_BITS = (PIECE_ROWS - 1).bit_length()


def _count_row_hashes(
    row_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and frequency of each distinct (row, hash) pair."""
    keys = row_ids.astype(np.uint64) << (64 - _ROW_BITS) | hashes >> _ROW_BITS
    keys, frequencies = np.unique(keys, return_counts=True)
    return (keys >> (64 - _ROW_BITS)).astype(np.int64), frequencies


def _measure(texts: pa.Array) -> pa.Array:
    words = Words.verbatim(texts)
    row_ids = owners(words.counts)
    hashes = words.hashes()

    def sum_by_row(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, minlength=len(texts))

    distinct_word_rows, frequencies = _count_row_hashes(row_ids, hashes)
    top_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(top_frequency, distinct_word_rows, frequencies)
    starts, trigram_counts = words.runs(3)
    distinct_trigrams = sum_by_row(
        _count_row_hashes(row_ids[starts], rolling_hashes(hashes, 3)[starts])[0]
    )
    repeats_previous = (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    byte_counts = sum_by_row(row_ids, words.lengths)
    word_counts = np.maximum(words.counts, 1)

    stats = {
        "words": words.counts.astype(float),
        "mean_word_length": byte_counts / word_counts,
        "words_per_line": words.counts
        / (pc.count_substring(texts, "\n").to_numpy() + 1),
        "short_word_share": sum_by_row(row_ids[words.lengths <= 3]) / word_counts,
        "distinct_word_share": sum_by_row(distinct_word_rows) / word_counts,
        "top_word_share": top_frequency / word_counts,
        "stutter_share": sum_by_row(row_ids[1:][repeats_previous]) / word_counts,
        "repeated_trigram_share": (trigram_counts - distinct_trigrams)
        / np.maximum(trigram_counts, 1),
    }
    for name, lookup_table in _BYTE_CLASS_TABLES.items():
        positions = np.flatnonzero(
            np.frombuffer(words.data.translate(lookup_table), np.bool_)
        )
        stats[name] = np.diff(
            np.searchsorted(positions, words.text_bounds)
        ) / np.maximum(byte_counts, 1)
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def text_statistics(text: Column) -> Column:
    """Return a struct column of the ``STATISTICS``; all are 0 for null, empty or blank text.

    Lengths are in bytes. ``stutter_share`` is the fraction of words that repeat the previous word.
    """
    return map_texts(_measure, ", ".join(f"{name} double" for name in STATISTICS), text)
