"""Select the words, stems and bigrams that distinguish a set of examples from a corpus.

Each feature is identified by a 52-bit hash, and the most discriminative ones are selected as cues.
Scripts without spaces are tokenized by character, so their cues are character unigrams and bigrams.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, lit, xxhash64

from stayscope.functions.sql import named_columns
from stayscope.llm.arrays import to_bits, to_list_array, owners, rolling_hashes
from stayscope.llm.frames import materialize_for_join
from stayscope.llm.words import PIECE_ROWS, Words, iter_passages, map_texts, pieces
from stayscope.session import register_pickle_by_value
from stayscope.storage import materialize

register_pickle_by_value(__name__)

# Prefix lengths, in bytes, used to approximate the stems of longer words.
STEM_BYTES = (4, 5, 6, 7, 8, 10, 12)
# Minimum support (count and fraction of distinct examples) and log-likelihood ratio for a cue.
MIN_EXAMPLES = 2
MIN_SHARE = 0.002
MIN_EVIDENCE = 4.0
MAX_NOMINATIONS = 8
# A cue's value is the square root of its frequency per ``RATE_WORDS`` words. Text length is clipped
# to ``LENGTH_RANGE`` so that a long document does not dilute the signal from a relevant passage.
RATE_WORDS = 200
LENGTH_RANGE = (100, 2000)

_ROW_BITS = (PIECE_ROWS - 1).bit_length()
_FILTER_BITS = 1 << 24
_CUE_FILTER_BITS = 1 << 18
_MAX_PENDING_COUNTS = 1 << 21

# Sorted cell keys (feature hash in the high bits, row index in the low bits) and their counts.
_CellCounts = tuple[np.ndarray, np.ndarray]


def _split_passages(texts: pa.Array) -> Iterator[Words]:
    return iter_passages(texts, Words.segmented, overlap=1)


def _iter_occurrences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield a passage's cell keys, start word indices and n-gram size for each feature type.

    A word that overlaps the previous passage counts only as the start of a bigram.
    """
    hashes = words.hashes()
    rows = owners(words.counts).astype(np.uint64)
    indices, (bigrams, _) = np.arange(
        min(words.words_before, 1), len(hashes)
    ), words.runs(2)
    yield hashes[indices] << _ROW_BITS | rows[indices], indices, 1
    yield rolling_hashes(hashes, 2)[bigrams] << _ROW_BITS | rows[bigrams], bigrams, 2
    for size in STEM_BYTES:
        indices = indices[words.lengths[indices] > size]
        stems = replace(
            words, starts=words.starts[indices], lengths=np.full(len(indices), size)
        )
        yield stems.hashes(seed=1) << _ROW_BITS | rows[indices], indices, 1


def _unpack_features(keys: np.ndarray) -> np.ndarray:
    return (keys >> _ROW_BITS).view(np.int64)


def _unpack_rows(keys: np.ndarray) -> np.ndarray:
    return (keys & (PIECE_ROWS - 1)).view(np.int64)


def _merge_counts(partial_counts: list[_CellCounts]) -> _CellCounts:
    if len(partial_counts) == 1:
        return partial_counts[0]
    keys, counts = map(np.concatenate, zip(*partial_counts))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts).astype(np.int64)


def _count_features(
    texts: pa.Array, feature_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted ``feature, row, rate`` arrays for features that pass ``feature_filter``."""
    partial_counts = []
    for words in _split_passages(texts):
        keys = np.concatenate([keys for keys, _, _ in _iter_occurrences(words)])
        if feature_filter is not None:
            keys = keys[
                feature_filter[_unpack_features(keys) & (len(feature_filter) - 1)]
            ]
        partial_counts.append(np.unique(keys, return_counts=True))
        if sum(len(keys) for keys, _ in partial_counts) > 2 * len(partial_counts[0][0]):
            partial_counts = [_merge_counts(partial_counts)]
    keys, counts = _merge_counts(partial_counts)
    lengths = np.clip(words.words_before + words.counts, *LENGTH_RANGE)
    rows = _unpack_rows(keys)
    return _unpack_features(keys), rows, counts * RATE_WORDS / lengths[rows]


def build_cue_matrix(
    texts: pa.Array, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's sparse text-by-cue matrix as rows, columns and values.

    ``cues`` must be sorted.
    """
    cue_filter = np.zeros(_CUE_FILTER_BITS, np.bool_)
    cue_filter[cues % len(cue_filter)] = True
    features, rows, rates = _count_features(texts, cue_filter)
    hits = np.flatnonzero(np.isin(features, cues))
    hits = hits[np.argsort(rows[hits], kind="stable")]
    return rows[hits], np.searchsorted(cues, features[hits]), np.sqrt(rates[hits])


def extract_cue_phrases(
    texts: pa.Array, cues: np.ndarray
) -> dict[tuple[int, int], str]:
    """Map each row and column of ``build_cue_matrix`` to the first matching phrase, lowercased."""
    phrases = {}
    for words in _split_passages(texts):
        ends = words.starts + words.lengths
        for keys, starts, width in _iter_occurrences(words):
            hits = np.flatnonzero(np.isin(_unpack_features(keys), cues))
            keys, first_idx = np.unique(keys[hits], return_index=True)
            entries = zip(
                _unpack_rows(keys).tolist(),
                np.searchsorted(cues, _unpack_features(keys)).tolist(),
            )
            for entry, start in zip(entries, starts[hits[first_idx]]):
                ngram = (
                    words.data[words.starts[i] : ends[i]]
                    for i in range(start, start + width)
                )
                phrases.setdefault(entry, b" ".join(ngram).decode())
    return phrases


def _feature_lists(texts: pa.Array) -> pa.Array:
    features, rows, _ = _count_features(texts)
    return to_list_array(
        features[np.argsort(rows)], np.bincount(rows, minlength=len(texts))
    )


def _build_bitmap_filter(features: DataFrame) -> np.ndarray:
    """Build a fixed-size packed bitmap filter with no false negatives and few false positives."""
    grouped = features.groupBy(*named_columns(word=f"feature % {_FILTER_BITS} DIV 64"))
    words = grouped.agg(
        *named_columns(bits="bit_or(shiftleft(1L, int(feature % 64)))")
    ).toArrow()
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _with_corpus_counts(candidates: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add a ``texts`` column with each candidate feature's exact document frequency."""
    bitmap = corpus.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(candidates)
    )

    def sum_counts(pending: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(pending).group_by("feature", use_threads=False)
        return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_filter = to_bits(bitmap.value).ravel().view(np.bool_)
        pending = []
        for chunk in (chunk for batch in batches for chunk in pieces(batch["text"])):
            features, _, _ = _count_features(chunk, feature_filter)
            starts = np.flatnonzero(np.diff(features, prepend=-1))
            counts = np.diff(starts, append=len(features))
            pending.append(pa.table({"feature": features[starts], "n": counts}))
            if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
                pending = [sum_counts(pending)]
            if 2 * len(pending[0]) >= _MAX_PENDING_COUNTS:
                yield from pending.pop(0).to_batches()
        if pending:
            yield from sum_counts(pending).to_batches()

    partial = corpus.select("text").mapInArrow(count_partition, "feature long, n long")
    return candidates.join(
        partial.groupBy("feature").agg(*named_columns(texts="sum(n)")), "feature"
    )


def select_cues(
    examples: DataFrame,
    corpus: DataFrame,
    example_rate: float,
    prior: float,
    max_cues: int,
) -> np.ndarray:
    """Return the sorted hashes of up to ``max_cues`` features that predict the examples' class.

    ``example_rate`` is the number of examples per corpus text, and ``prior`` is the fraction of
    the corpus in their class. A feature's evidence is the log-likelihood ratio of two Poisson
    models for its count among the examples: it occurs only in the class, or it is independent of
    the class. Each distinct example votes for its top features, so that one text with thousands
    of duplicates cannot dominate the selection.
    """
    features = explode(map_texts(_feature_lists, "array<long>", col("text"))).alias(
        "feature"
    )
    deduped = materialize(
        examples.groupBy("text").agg(*named_columns(copies="count(*)"))
    )
    exploded = deduped.select(xxhash64("text").alias("example"), "copies", features)
    support = exploded.groupBy("feature").agg(
        *named_columns(examples="sum(copies)", different="count(*)")
    )
    min_support = max(MIN_EXAMPLES, MIN_SHARE * deduped.count())
    frequent = materialize(support.filter(col("different") >= min_support))

    excess_rate = example_rate * (1 / prior - 1)
    evidence = col("examples") * -math.log(prior) - col("texts") * excess_rate
    scored = _with_corpus_counts(frequent, corpus).select(
        "feature", evidence.alias("evidence")
    )
    scored = materialize_for_join(
        scored.filter(col("evidence") >= MIN_EVIDENCE), lit(64)
    )
    rank = expr(
        "row_number() OVER (PARTITION BY example ORDER BY evidence DESC, feature)"
    )
    selected = (
        exploded.join(scored, "feature")
        .withColumn("place", rank)
        .filter(col("place") <= MAX_NOMINATIONS)
        .groupBy("feature", "evidence")
        .count()
        .orderBy(desc("count"), desc("evidence"), "feature")
        .limit(max_cues)
    )
    return np.sort(selected.toArrow()["feature"].to_numpy())
